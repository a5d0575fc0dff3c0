"""Test each corpus pipeline stage in isolation and the full pipeline end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from gablemark.llm.queries import sample_standard_mix
from gablemark.llm.tables import CORPUS_TABLES, read_corpus
from gablemark.operators.lineage import scratch_table
from tests.helpers import assert_same_rows, records, table
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_document, documents, prose
from tests.llm.test_language import LABELLED_DOCUMENTS
from tests.llm.test_packing import validate_sequence_lengths
from tests.llm.test_pii import reference_pii_spans
from tests.llm.test_simhash import reference_components, reference_fingerprint

STAGES = dict(corpus_pipeline.STAGES)

# The email address is synthetic test data.
DOCUMENT_WITH_EMAIL = make_document(2000, f"{prose(2000, 40)} ann@mail.example")
INPUT_ROWS = [
    *LABELLED_DOCUMENTS,
    *EDGE_CASE_DOCUMENTS,
    DOCUMENT_WITH_EMAIL,
    make_document(2001, LABELLED_DOCUMENTS[0]["text"].upper(), "bb"),
]


def run_stage(spark, stage_name: str) -> list[dict]:
    result_df = STAGES[stage_name](spark, documents(spark, INPUT_ROWS), "")
    assert result_df.dtypes == table(spark, CORPUS_TABLES["documents"], []).dtypes
    return records(result_df)


def count_dropped_ids(output_rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in INPUT_ROWS) - Counter(
        row["doc_id"] for row in output_rows
    )


def test_language_stage_drops_only_rejected_documents(spark):
    output_rows = run_stage(spark, "language_id")
    assert count_dropped_ids(output_rows) == Counter([1001, 1002, 1003, 1004])
    assert [
        (row["doc_id"], row["lang"]) for row in output_rows if row not in INPUT_ROWS
    ] == [(1008, "bb")]


def test_dedup_stage_keeps_one_row_per_duplicate_group(spark):
    assert count_dropped_ids(run_stage(spark, "simhash_dedup")) == Counter(
        [1002, 1003, 1006, 2001, None]
    )


def test_masking_stage_modifies_only_pii(spark):
    masked_row = make_document(2000, f"{prose(2000, 40)} <EMAIL>")
    assert_same_rows(
        run_stage(spark, "pii"),
        [masked_row if row is DOCUMENT_WITH_EMAIL else row for row in INPUT_ROWS],
    )


def test_mixing_stage_samples_rows_without_modifying_them(spark):
    output_rows = run_stage(spark, "mixing")
    assert all(row in INPUT_ROWS and row["text"] for row in output_rows)
    assert (
        0
        < len({row["doc_id"] for row in output_rows} - {None})
        == len(output_rows)
        < len(INPUT_ROWS)
    )


def test_mixing_stage_returns_selected_rows_without_shuffling_text(spark):
    docs_df = scratch_table(documents(spark, LABELLED_DOCUMENTS))
    sampled_df = STAGES["mixing"](spark, docs_df, "")
    plan = sampled_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
    assert_same_rows(
        sampled_df.select("doc_id"),
        sample_standard_mix(docs_df).filter("selected").select("doc_id"),
    )


def test_packing_stage_packs_every_row(spark):
    pieces = records(STAGES["packing"](spark, documents(spark, INPUT_ROWS), ""))
    assert max(validate_sequence_lengths(pieces, INPUT_ROWS)) == 1024


@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_empty_output_for_empty_input(spark, name):
    assert scratch_table(STAGES[name](spark, documents(spark, []), "")).isEmpty()


def test_pipeline_end_to_end_on_sample_data(spark, sample_dir):
    docs_df = read_corpus(spark, sample_dir, "documents")
    stage_outputs = []
    n_docs = docs_df.count()
    for stage in STAGES.values():
        docs_df = scratch_table(stage(spark, docs_df, sample_dir))
        stage_outputs.append(records(docs_df))
    identified, deduplicated, masked, mixed, pieces = stage_outputs

    assert len(identified) >= 0.99 * n_docs
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"]) for row in identified
    }
    canonical_ids = sorted(set(reference_components(fingerprints, 2).values()))
    assert [
        sorted(row["doc_id"] for row in rows) for rows in (deduplicated, masked)
    ] == [canonical_ids] * 2
    assert any(reference_pii_spans(row["text"]) for row in deduplicated)
    assert not any(reference_pii_spans(row["text"]) for row in masked)
    assert 0.4 < len(mixed) / len(masked) < 0.6
    assert set(sorted(validate_sequence_lengths(pieces, mixed))[1:]) == {1024}
    assert_same_rows(corpus_pipeline.run(spark, sample_dir), pieces)
