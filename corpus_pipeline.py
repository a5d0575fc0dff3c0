"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but
the last return the ``documents`` schema and drop any extra columns. Every stage returns an empty
DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, length, when

from gablemark.llm.language import identify_languages, train_language_model
from gablemark.llm.mixing import fit_mixture
from gablemark.llm.packing import assemble_sequences, pack_related_documents
from gablemark.llm.pii import mask_pii
from gablemark.llm.profiles import profile_documents, with_topics
from gablemark.llm.queries import MIX_TARGETS, MIX_TOKEN_SHARE, with_checksums
from gablemark.llm.simhash import SimHashSettings, find_near_duplicate_groups
from gablemark.llm.tables import DOCUMENT_COLUMNS, deduplicate_by_id, read_corpus
from gablemark.llm.tokenizing import resolve_tokenizer_path
from gablemark.operators.lineage import drop_scratch_table, scratch_scope, scratch_table
from gablemark.operators.ranking import first_per_group
from gablemark.session import get_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents rejected by the language ID model and impute missing languages.

    The model is trained on rows with a ``lang`` label. Texts that are null, empty or contain no
    letters are rejected, as is every text if no row is labelled. Duplicate rows and rows with a
    null id are classified like any other.
    """
    classified_df = identify_languages(
        docs, train_language_model(docs), keep=DOCUMENT_COLUMNS
    )
    accepted_df = classified_df.filter(~col("rejected")).withColumn(
        "lang", coalesce("lang", "lang_pred")
    )
    return accepted_df.select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each SimHash group.

    Null, empty and blank texts form one group. Rows are also deduplicated by id, and rows with a
    null id are dropped because downstream results could not reference them.
    """
    groups_df = find_near_duplicate_groups(
        docs, SimHashSettings(shingle_words=3, max_distance=2)
    )
    canonical_ids_df = (
        groups_df.filter(col("doc_id") == col("component_id"))
        .select("doc_id")
        .distinct()
    )
    # Deduplication and the join both partition by doc_id, so the texts are shuffled only once.
    sort_order = [asc_nulls_last(name) for name in DOCUMENT_COLUMNS]
    deduplicated_df = first_per_group(
        docs.select(*DOCUMENT_COLUMNS), ["doc_id"], sort_order
    )
    return deduplicated_df.join(scratch_table(canonical_ids_df), "doc_id")


def mask_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` for modified texts.

    No rows are dropped. Texts without PII, including null and empty ones, are unchanged.
    """
    masked_df = docs.select(*DOCUMENT_COLUMNS, mask_pii(col("text")).alias("masked"))
    is_changed = col("masked") != col("text")
    n_chars = when(is_changed, length("masked")).otherwise(col("n_chars"))
    return masked_df.withColumns({"text": col("masked"), "n_chars": n_chars}).drop(
        "masked"
    )


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents using the default data mixture: half of the tokens, with rebalanced shares.

    Null sources and languages are treated as separate categories. Null and empty texts have no
    tokens and are never sampled. Only the first row per id is eligible, and rows with a null id
    are dropped. Sampling is map-side, so texts are shuffled only if there are duplicate ids.
    """
    mixture = fit_mixture(
        profile_documents(docs, resolve_tokenizer_path()), MIX_TARGETS, MIX_TOKEN_SHARE
    )
    candidates_df = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS), "doc_id").filter(
        col("text") != ""
    )
    return mixture.drawn(with_topics(candidates_df, keep=DOCUMENT_COLUMNS)).drop(
        "topic"
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks and their token ids, packed into sequences by language affinity.

    Every row is packed; a null or empty text is encoded as just the end-of-text token.
    """
    return with_checksums(
        pack_related_documents(docs, resolve_tokenizer_path(), affinity=col("lang"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("pii", mask_documents),
    ("mixing", mix_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    A stage's scratch tables and input are dropped when it completes, so at most two copies of the
    corpus are stored at a time. The data directory is never modified.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            with scratch_scope(lasting=True):
                materialized_df = scratch_table(result_df)
        drop_scratch_table(docs)
        docs = materialized_df
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out", help="a new folder for the padded sequences")
    args = parser.parse_args()
    chunks_df = run(get_session("gablemark corpus"), args.data_dir)
    assemble_sequences(chunks_df).write.parquet(args.out)
    drop_scratch_table(chunks_df)


if __name__ == "__main__":
    main()
