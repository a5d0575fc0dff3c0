"""Test the GRU gradients and the toxicity model's accuracy on unseen texts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from gablemark.llm import gru, queries
from gablemark.llm.toxicity import (
    ToxicitySettings,
    score_toxicity,
    train_toxicity_model,
    compute_window_starts,
)
from tests.helpers import index_by_key, records
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_corpus_df,
    make_document,
    documents,
    prose,
    stored_rows,
)

# Fictional words used only in tests.
INSULTS = ("grobnard", "fizzlewit", "dunderplonk")


def insulting(seed: int, n_words: int) -> str:
    words = prose(seed, n_words).split()
    rng = random.Random(seed)
    for _ in range(2):
        words.insert(rng.randrange(n_words), rng.choice(INSULTS))
    return " ".join(words)


def make_labelled_dfs(spark, texts: list[str], labels: list[int | None]):
    label_rows = [
        {"doc_id": doc_id, "toxic": label} for doc_id, label in enumerate(labels)
    ]
    label_rows += [
        {"doc_id": row["doc_id"], "toxic": 0}
        for row in EDGE_CASE_DOCUMENTS[:4]
        if texts
    ]
    docs = [
        make_document(doc_id, text) for doc_id, text in enumerate(texts)
    ] + EDGE_CASE_DOCUMENTS
    return documents(spark, docs), make_corpus_df(spark, "labels", label_rows)


@pytest.fixture(scope="module")
def model(spark):
    labels = [int(i % 5 == 0) for i in range(300)]
    texts = [
        (insulting if toxic else prose)(seed, 90) for seed, toxic in enumerate(labels)
    ]
    return train_toxicity_model(*make_labelled_dfs(spark, texts, [None, *labels[1:]]))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = {k: v.astype(float) for k, v in gru.init_parameters(3, 4, rng).items()}
    inputs = rng.standard_normal((5, 2, 3))
    weights = np.array([1.0, -2.0])
    is_word = np.arange(5)[:, None] < [5, 3]
    gradients, d_inputs = gru.forward(params, inputs, is_word, learning=True)[1](
        weights
    )
    for values, gradient in [
        *zip(params.values(), gradients.values()),
        (inputs, d_inputs),
    ]:
        perturbation = 1e-6 * rng.standard_normal(values.shape)
        before = gru.forward(params, inputs, is_word)[0] @ weights
        values += perturbation
        after = gru.forward(params, inputs, is_word)[0] @ weights
        assert after - before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_windows_overlap_and_cover_every_word():
    starts = compute_window_starts(
        np.array([0, 1, 64, 65, 112, 200]), ToxicitySettings()
    )
    assert [row.tolist() for row in starts] == [
        [],
        [0],
        [0],
        [0, 1],
        [0, 48],
        [0, 48, 96, 136],
    ]


def test_classifies_unseen_texts(model):
    toxic_scores, _, _ = model.predict(
        pa.array([insulting(seed, 200) for seed in range(1000, 1100)])
    )
    clean_scores, _, _ = model.predict(
        pa.array([prose(seed, 200) for seed in range(1000, 1100)])
    )
    assert clean_scores.max() < 0.3 < 0.7 < toxic_scores.min()


@pytest.mark.parametrize("place", [0, 63, 10_000, 30_000])
def test_detects_toxic_passage_anywhere_in_long_text(model, place):
    words = prose(1, 30_000).split()
    words[place:place] = INSULTS[:2]
    [score], [start], _ = model.predict(pa.array([" ".join(words)]))
    assert score > 0.7
    assert place - 64 < start <= place + 1


def test_character_features_detect_unseen_insult_variants(model):
    text = f"{prose(1, 20)} GROBNARDS, dunderplonkish fizzlewits"
    [score], _, _ = model.predict(pa.array([text]))
    assert score > 0.7


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [insulting(1, 5), prose(2, 300), "", insulting(3, 70)]
    unbatched_scores = [model.predict(pa.array([text]))[0][0] for text in texts]
    assert model.predict(pa.array(texts))[0] == pytest.approx(
        unbatched_scores, abs=1e-5
    )


def test_edge_case_documents(spark, model):
    actual = records(score_toxicity(documents(spark, EDGE_CASE_DOCUMENTS), model))
    assert len(actual) == len(EDGE_CASE_DOCUMENTS)
    assert all(0 <= row["score"] < 0.7 for row in actual)
    empty_doc_scores = {
        row["doc_id"]: row["score"] for row in actual if row["n_windows"] == 0
    }
    assert empty_doc_scores == {1001: 0, 1002: 0, 1003: 0}
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(("n_clean", "expected"), [(0, 0.5), (7, 0.1)])
def test_score_is_constant_without_toxic_examples(spark, n_clean, expected):
    texts = [prose(seed, 30) for seed in range(n_clean)]
    model = train_toxicity_model(*make_labelled_dfs(spark, texts, [0] * n_clean))
    assert model.predict(pa.array([insulting(1, 9), "ka"]))[0] == pytest.approx(
        [expected] * 2
    )


def test_toxicity_query_on_sample_data(spark, sample_dir):
    rows_by_id = index_by_key(queries.document_toxicity(spark, sample_dir), "doc_id")
    assert len(rows_by_id) == len(stored_rows(sample_dir, "documents"))
    for doc_id, row in rows_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert row["predicted"] == (row["score"] >= 0.7)
    labels = [
        row
        for row in stored_rows(sample_dir, "labels")
        if rows_by_id[row["doc_id"]]["held_out"]
    ]
    is_toxic = np.array([row["toxic"] == 1 for row in labels])
    predicted = np.array([rows_by_id[row["doc_id"]]["predicted"] for row in labels])
    assert predicted[is_toxic].mean() >= 0.7
    assert predicted[~is_toxic].mean() <= 0.03
