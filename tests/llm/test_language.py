"""Test language identification accuracy and calibration on held-out texts."""

import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from gablemark.llm import queries
from gablemark.llm.language import (
    LanguageSettings,
    identify_languages,
    train_language_model,
)
from gablemark.llm.sampling import SampleLimits, sample_labelled_documents
from tests.helpers import index_by_key, records
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    make_document,
    documents,
    prose,
    stored_rows,
)

FAST_LANGUAGE_SETTINGS = LanguageSettings(steps=200)
LABELLED_DOCUMENTS = [
    make_document(n, prose(n, 150, lang), lang)
    for n, lang in enumerate([*SYLLABLES] * 30)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, LABELLED_DOCUMENTS), FAST_LANGUAGE_SETTINGS
    )


def test_sample_is_bounded_balanced_and_keeps_full_texts(spark):
    rows = [
        make_document(n, prose(n, 20), "bb" if n < 15 else "aa") for n in range(900)
    ]
    docs_df = documents(spark, rows + rows[:300] + EDGE_CASE_DOCUMENTS[:2])
    labels_df = docs_df.select("doc_id", docs_df.lang.alias("label"))
    sample = sample_labelled_documents(docs_df, labels_df, SampleLimits(100), seed=1)
    assert Counter(sample["label"].to_pylist()) == {"aa": 85, "bb": 15}
    assert len({*sample["text"].to_pylist()} & {row["text"] for row in rows}) == 100
    capped_sample = sample_labelled_documents(
        docs_df.repartition(7), labels_df, SampleLimits(100, 2000), seed=1
    )
    assert 1800 < len("".join(capped_sample["text"].to_pylist())) <= 2000
    assert capped_sample == sample[: len(capped_sample)]


def test_prediction_uses_full_text(model):
    mixed_text = prose(0, 3000, "aa") + " " + prose(0, 12_000, "cc")
    assert model.predict(pa.array([mixed_text]))[0].tolist() == ["cc"]


def test_both_logit_code_paths_give_same_scores(model):
    texts = pa.array([prose(500, 3, lang) for lang in SYLLABLES])
    sum_first_model = replace(
        model, settings=replace(FAST_LANGUAGE_SETTINGS, dimensions=1)
    )
    assert sum_first_model.predict(texts)[1] == pytest.approx(
        model.predict(texts)[1], rel=1e-4
    )


def test_rejects_unknown_scripts_and_accepts_known_languages(spark, model):
    rows = [
        make_document(n, prose(n + 500, 12, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    unknown_script_rows = [
        make_document(-1, "это совсем другой язык " * 20),
        make_document(-2, "北京的房子很贵"),
    ]
    predictions = index_by_key(
        identify_languages(documents(spark, rows + unknown_script_rows), model),
        "doc_id",
    )
    assert [
        doc_id for doc_id in sorted(predictions) if predictions[doc_id]["rejected"]
    ] == [-2, -1]
    assert all(predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in rows)


def test_scores_are_calibrated_with_shared_vocabulary(spark):
    def make_mixed_text(seed: int, n_words: int, lang: str) -> str:
        lang_words = prose(seed, n_words, lang).split()
        shared_words = prose(seed, n_words, "cc").split()
        return " ".join(
            np.where(
                np.random.default_rng(seed).random(n_words) < 0.3,
                lang_words,
                shared_words,
            )
        )

    rows = [
        make_document(n, make_mixed_text(n, 400, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 100)
    ]
    model = train_language_model(documents(spark, rows))
    true_langs = np.array(["aa", "bb"] * 1000)
    test_texts = [
        make_mixed_text(1000 + n, 1 + n % 7, lang) for n, lang in enumerate(true_langs)
    ]
    docs_df = documents(
        spark, [make_document(n, text) for n, text in enumerate(test_texts)]
    )
    predictions = identify_languages(docs_df, model).toArrow().sort_by("doc_id")
    _, predicted_langs, scores, is_rejected = (
        column.to_numpy() for column in predictions.columns
    )
    is_correct = predicted_langs == true_langs
    is_accepted = ~is_rejected
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.05)
    assert is_correct[is_accepted].mean() > 0.95
    assert is_correct[~is_accepted].mean() < 0.65


def test_two_language_model_rejects_ambiguous_documents(spark):
    def make_rows(doc_ids: range) -> list[dict]:
        langs = {n: ["aa", "bb"][n % 2] for n in doc_ids}
        return [
            make_document(n, prose(n, 80, langs[n] if n % 3 else "cc"), langs[n])
            for n in doc_ids
        ]

    model = train_language_model(documents(spark, make_rows(range(600))))
    held_out = make_rows(range(1000, 1300))
    predictions = index_by_key(
        identify_languages(documents(spark, held_out), model), "doc_id"
    )
    accepted = [row for row in held_out if not predictions[row["doc_id"]]["rejected"]]
    assert not any(row["rejected"] for doc_id, row in predictions.items() if doc_id % 3)
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in accepted]
        )
        > 0.95
    )


def test_label_noise_does_not_cause_false_rejections(spark):
    rows = [
        row | {"lang": "aa"} if row["doc_id"] % 7 == 0 else row
        for row in LABELLED_DOCUMENTS
    ]
    model = train_language_model(documents(spark, rows), FAST_LANGUAGE_SETTINGS)
    predictions = index_by_key(
        identify_languages(documents(spark, rows), model), "doc_id"
    )
    actual = {
        doc_id: (row["lang_pred"], row["rejected"])
        for doc_id, row in predictions.items()
    }
    assert actual == {row["doc_id"]: (row["lang"], False) for row in LABELLED_DOCUMENTS}


def test_handles_edge_case_documents(spark):
    docs_df = documents(spark, LABELLED_DOCUMENTS + EDGE_CASE_DOCUMENTS)
    predictions = records(
        identify_languages(
            docs_df, train_language_model(docs_df, FAST_LANGUAGE_SETTINGS)
        )
    )
    assert len(predictions) == docs_df.count()
    actual = {row["doc_id"]: (row["lang_pred"], row["rejected"]) for row in predictions}
    assert {actual[doc_id] for doc_id in range(1001, 1005)} == {("und", True)}
    assert {row["score"] for row in predictions if row["lang_pred"] == "und"} == {0}
    expected = {1005: "aa", 1006: "aa", None: "aa", 1008: "bb", -1009: "cc"}
    assert all(actual[doc_id] == (lang, False) for doc_id, lang in expected.items())


@pytest.mark.parametrize("rows", [[], [make_document(1, "123")]], ids=len)
def test_model_without_usable_training_data_rejects_all_documents(spark, rows):
    model = train_language_model(documents(spark, rows))
    [prediction] = records(
        identify_languages(documents(spark, LABELLED_DOCUMENTS[:1]), model)
    )
    assert (prediction["lang_pred"], prediction["rejected"]) == ("und", True)
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_language_query_on_sample_data(spark, sample_dir):
    predictions = index_by_key(queries.document_languages(spark, sample_dir), "doc_id")
    docs = stored_rows(sample_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0]
    assert [doc for doc in docs if predictions[doc["doc_id"]]["held_out"]] == held_out
    assert (
        np.mean(
            [predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out]
        )
        >= 0.98
    )
