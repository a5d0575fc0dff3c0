"""Queries that run the corpus operators on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from gablemark.functions.columns import alias_columns
from gablemark.llm.embedding_dedup import find_embedding_duplicates
from gablemark.llm.language import identify_languages, train_language_model
from gablemark.llm.mixing import fit_mixture
from gablemark.llm.neighbours import find_nearest_neighbours
from gablemark.llm.packing import pack_related_documents
from gablemark.llm.pii import detect_pii
from gablemark.llm.pii_kinds import HIGH_CONFIDENCE_RECOGNIZERS
from gablemark.llm.profiles import profile_documents
from gablemark.llm.simhash import find_near_duplicate_groups
from gablemark.llm.tables import read_corpus
from gablemark.llm.token_counts import count_tokens
from gablemark.llm.tokenizing import resolve_tokenizer_path
from gablemark.llm.toxicity import score_toxicity, train_toxicity_model
from gablemark.operators.lineage import scratch_table

# The standard mix keeps half of the tokens. It rebalances sources the most and topics the least.
MIX_TARGETS = {"topic": 0.9, "lang": 0.7, "source": 0.5}
MIX_TOKEN_SHARE = 0.5

_QUERY_STRIDE = 100
_TOKEN_LIMIT = 512
_TOXICITY_THRESHOLD = 0.7


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    docs = read_corpus(spark, data_dir, "documents")
    pieces = pack_related_documents(
        docs, resolve_tokenizer_path(), affinity=col("lang")
    )
    return with_checksums(pieces).drop("token_ids")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate embeddings within each label and flag the ones to keep."""
    return find_embedding_duplicates(read_corpus(spark, data_dir, "embeddings"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability in the standard mix and its selection flag."""
    return sample_standard_mix(read_corpus(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours of every 100th embedding, with the distance as ``score``."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % _QUERY_STRIDE == 0)
    return find_nearest_neighbours(queries, embeddings).withColumnRenamed(
        "distance", "score"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence kinds."""
    kind_names = [recognizer.name for recognizer in HIGH_CONFIDENCE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    report = {f"n_{name}": size(filter_spans(name)).cast("long") for name in kind_names}
    report["base_sha256"] = sha2(format_spans(filter_spans(*kind_names)), 256)
    report["spans"] = format_spans(col("spans"))
    detected = detect_pii(read_corpus(spark, data_dir, "documents"))
    return detected.select("doc_id", *alias_columns(report))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = _is_in_fold(0, of=5)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counts = count_tokens(
        read_corpus(spark, data_dir, "documents"), resolve_tokenizer_path()
    )
    return counts.withColumn("over_limit", col("n_tokens") > _TOKEN_LIMIT)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=3)
    model = train_toxicity_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= _TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "worst_window",
        "n_windows",
    )


def sample_standard_mix(docs: DataFrame) -> DataFrame:
    """Count tokens, assign topics and sample the documents according to ``MIX_TARGETS``."""
    profiles = scratch_table(profile_documents(docs, resolve_tokenizer_path()))
    return fit_mixture(profiles, MIX_TARGETS, MIX_TOKEN_SHARE).sample(profiles)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 of each packed piece's token ids so that readers can verify them."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(*pieces.columns[:3], checksum, *pieces.columns[3:])


def _is_in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
