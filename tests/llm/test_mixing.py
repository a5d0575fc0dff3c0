"""Test that raking matches target marginals and sampling follows the fitted probabilities."""

import random

import numpy as np
import pandas as pd
import pytest

from gablemark.llm import queries
from gablemark.llm.mixing import fit_mixture
from gablemark.llm.profiles import profile_documents, with_topics
from gablemark.llm.raking import RakingSettings, rake
from gablemark.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import assert_same_rows, records, table
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    documents,
    of_texts,
)

PROFILES_SCHEMA = (
    "doc_id bigint, source string, lang string, topic string, n_tokens bigint"
)


@pytest.fixture(scope="module")
def profiles(spark):
    """Return skewed profiles: one source has two thirds of the rows, and language mix varies by source."""
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choice(["web"] * 4 + ["books", None])
        lang = rng.choice(["aa"] * (4 if source == "web" else 1) + ["bb"])
        other_fields = {"topic": rng.choice("xxyz"), "n_tokens": rng.randint(1, 900)}
        rows.append({"doc_id": doc_id, "source": source, "lang": lang, **other_fields})
    return table(spark, PROFILES_SCHEMA, rows)


def shares(
    mixed_pdf: pd.DataFrame, group_col: str, weight_col: str = "probability"
) -> dict:
    tokens = (
        (mixed_pdf.n_tokens * mixed_pdf[weight_col])
        .groupby(mixed_pdf[group_col].fillna("null"))
        .sum()
    )
    return (tokens / tokens.sum()).to_dict()


def test_mixture_matches_all_target_marginals(profiles):
    targets = {
        "source": {"web": 0.5, None: 0.2},
        "lang": {"aa": 0.6, "bb": 0.4},
        "topic": 0.0,
    }
    mixture = fit_mixture(profiles, targets, token_share=0.5)
    mixed_pdf = mixture.sample(profiles).toArrow().to_pandas()
    assert mixture.miss < 1e-6
    assert mixed_pdf.probability.max() == 1
    assert np.average(
        mixed_pdf.probability, weights=mixed_pdf.n_tokens
    ) == pytest.approx(0.5, abs=1e-6)
    expected = {
        "source": {"web": 0.5, "null": 0.2, "books": 0.3},
        "lang": targets["lang"],
        "topic": dict.fromkeys("xyz", 1 / 3),
    }
    for group_col, expected_shares in expected.items():
        assert shares(mixed_pdf, group_col) == pytest.approx(expected_shares, abs=1e-6)
        assert shares(mixed_pdf, group_col, "selected") == pytest.approx(
            expected_shares, abs=0.015
        )
    assert_same_rows(mixture.sample(profiles.repartition(7)), mixture.sample(profiles))


def test_raking_preserves_odds_ratio():
    tokens = np.array([400.0, 100, 200, 300])
    codes = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])
    a, b, c, d = tokens * rake(
        tokens, codes, np.array([[0.3, 0.7], [0.5, 0.5]]), budget=200
    )
    assert (a + b, a + c, a * d / (b * c)) == pytest.approx((60, 100, 6))


def test_undersized_source_is_fully_selected_and_shortfall_is_reported(profiles):
    mixture = fit_mixture(
        profiles, {"source": {"books": 0.9, None: 0}}, token_share=0.5
    )
    mixed_pdf = mixture.sample(profiles).toArrow().to_pandas()
    assert mixed_pdf.selected[mixed_pdf.source == "books"].all()
    assert not mixed_pdf.selected[mixed_pdf.source.isna()].any()
    assert np.average(
        mixed_pdf.probability, weights=mixed_pdf.n_tokens
    ) == pytest.approx(0.5)
    assert mixture.miss == pytest.approx(0.9 - shares(mixed_pdf, "source")["books"])


@pytest.mark.parametrize(
    ("targets", "max_sweeps", "broadcast_limit"),
    [
        ({"source": {"web": 0.5, None: 0.2}, "lang": {}, "topic": 0.3}, 2, "10m"),
        ({"source": {"books": 0.9, None: 0}}, 500, "-1"),
    ],
)
def test_distributed_raking_matches_in_memory_raking(
    profiles, set_conf, targets, max_sweeps, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    distributed, in_memory = (
        fit_mixture(
            profiles, targets, 0.5, RakingSettings(max_sweeps, cells_in_memory=n_cells)
        )
        for n_cells in (0, 100)
    )
    assert distributed.cells.inputFiles() and not in_memory.cells.inputFiles()
    assert distributed.miss == pytest.approx(in_memory.miss)
    assert_same_rows(distributed.cells, in_memory.cells)


@pytest.mark.parametrize("target", [{"web": 0.7, "books": 0.7}, {"web": -0.1}])
def test_rejects_invalid_target_shares(profiles, target):
    with pytest.raises(ValueError, match="target shares"):
        fit_mixture(profiles, {"source": target}, 0.5)


def test_assigns_topic_with_most_keyword_matches(spark):
    texts = [
        "API server price",
        "price, Court",
        "priceless",
        None,
        "x " * 50_000 + "vaccine",
    ]
    actual = records(
        profile_documents(of_texts(spark, texts), resolve_tokenizer_path()).orderBy(
            "doc_id"
        )
    )
    assert [row["topic"] for row in actual] == [
        "software",
        "legal",
        "general",
        "general",
        "health",
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_handles_edge_case_documents(spark):
    actual = records(queries.sample_standard_mix(documents(spark, EDGE_CASE_DOCUMENTS)))
    assert len(actual) == len(EDGE_CASE_DOCUMENTS)
    assert {row["doc_id"] for row in actual if row["probability"] == 0} == {1001, 1002}
    assert len({row["selected"] for row in actual if row["doc_id"] == 1006}) == 1
    assert queries.sample_standard_mix(documents(spark, [])).isEmpty()


@pytest.mark.usefixtures("no_broadcast")
def test_drawn_returns_selected_rows_with_all_columns(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS).where("text != ''")
    profiles_df = profile_documents(docs_df, resolve_tokenizer_path())
    mixture = fit_mixture(profiles_df, queries.MIX_TARGETS, token_share=0.5)
    candidates_df = with_topics(docs_df, keep=docs_df.columns)
    sampled_df = mixture.drawn(candidates_df)
    assert sampled_df.columns == candidates_df.columns
    selected = records(mixture.sample(profiles_df).where("selected").select("doc_id"))
    assert selected
    expected = [
        row | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "clash") for row in selected
    ]
    assert_same_rows(sampled_df.select("doc_id", *CONFLICTING_COLUMN_NAMES), expected)


def test_mixing_query_on_sample_data(spark, sample_dir):
    mixed_pdf = queries.mixed_documents(spark, sample_dir).toArrow().to_pandas()
    assert mixed_pdf.doc_id.is_unique
    for group_col, exponent in queries.MIX_TARGETS.items():
        weights = mixed_pdf.groupby(group_col).n_tokens.sum() ** exponent
        assert shares(mixed_pdf, group_col) == pytest.approx(
            (weights / weights.sum()).to_dict(), abs=1e-6
        )
