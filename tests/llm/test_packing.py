"""Test that sequence packing is lossless and retrieval scores match the BM25 formula."""

import math
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, octet_length, shiftright, when

from gablemark.llm import queries
from gablemark.llm.batches import ROW_OVERHEAD_BYTES, map_batches
from gablemark.llm.bm25 import TERM_BITS, ShardIndex, CorpusStats, compute_corpus_stats
from gablemark.llm.matches import _find_best_matches, _Postings, best_matches
from gablemark.llm.packing import (
    PackingSettings,
    assemble_sequences,
    compute_packing_order,
    pack_related_documents,
)
from gablemark.llm.ragged import RaggedArray
from gablemark.llm.routes import linearize_match_graph
from gablemark.llm.tokenizing import resolve_tokenizer_path
from gablemark.llm.words import TokenizedTexts
from tests.helpers import assert_same_rows, records
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    documents,
    of_texts,
    prose,
    stored_rows,
)
from tests.llm.test_token_counts import whole_encoder


def decode_token_ids(row: dict) -> list[int]:
    return np.frombuffer(row["token_ids"], "<u4").tolist()


def validate_sequence_lengths(pieces: list[dict], docs: list[dict]) -> list[int]:
    """Assert that each row's tokens are packed exactly once, without gaps; return sequence lengths."""
    token_ids = {
        row["doc_id"]: [*whole_encoder()(row["text"] or ""), 0] for row in docs
    }
    coverage = {doc_id: np.zeros(len(token_ids[doc_id])) for doc_id in token_ids}
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        doc_id, span = piece["doc_id"], slice(
            piece["start"], piece["start"] + piece["length"]
        )
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(token_ids[doc_id][span], "<u4")
        )
        assert piece["doc_tokens"] == len(token_ids[doc_id])
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        coverage[doc_id][span] += 1
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    row_counts = Counter(row["doc_id"] for row in docs)
    assert all((coverage[doc_id] == row_counts[doc_id]).all() for doc_id in token_ids)
    return list(sequence_lengths.values())


def test_scores_match_bm25_formula_with_global_corpus_stats(spark):
    texts = [prose(seed, 5 + seed % 40) for seed in range(120)]
    doc_freqs = Counter(word for text in texts for word in set(text.split()))
    shard_term_freqs = [Counter(text.split()) for text in texts[:60]]
    mean_length = np.mean([len(text.split()) for text in texts])

    def score_term(word: str, term_freqs: Counter) -> float:
        idf = math.log(
            1 + (len(texts) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5)
        )
        length_norm = 1.2 * (0.25 + 0.75 * term_freqs.total() / mean_length)
        return idf * term_freqs[word] * 2.2 / (term_freqs[word] + length_norm)

    grouped_df = of_texts(spark, texts).select(
        "text", (col("doc_id") % 2).alias("group")
    )
    corpus_stats, group_bytes = compute_corpus_stats(grouped_df, n_groups=3)
    sizes = [len(text.encode()) + ROW_OVERHEAD_BYTES for text in texts]
    assert group_bytes.tolist() == [sum(sizes[::2]), sum(sizes[1::2]), 0]

    index = ShardIndex(TokenizedTexts.of(pa.array(texts[:60])), corpus_stats)
    expected = [
        sum(score_term(word, term_freqs) for word in shard_term_freqs[59])
        for term_freqs in shard_term_freqs
    ]
    for step in (1, 2, 6, 60):
        candidate_scores = {doc_id: expected[doc_id] for doc_id in range(0, 59, step)}
        actual = dict(
            index.neighbours(59, ~np.isin(np.arange(60), list(candidate_scores)))
        )
        assert actual == pytest.approx(candidate_scores, rel=1e-5)
        assert list(actual.values()) == sorted(actual.values(), reverse=True)


def test_packing_order_picks_best_unused_neighbours_and_breaks_ties_by_index():
    texts = [
        "red apple pie",
        "blue sea",
        "apple",
        "red apple pie",
        "blue sea",
        "",
        "sea",
    ]
    index = ShardIndex(
        TokenizedTexts.of(pa.array(texts)),
        CorpusStats(np.ones(2**TERM_BITS, np.float32), 2),
    )
    assert compute_packing_order(index, np.full(7, 2), window=6).tolist() == [
        0,
        3,
        2,
        1,
        4,
        6,
        5,
    ]


def test_sequences_group_documents_by_topic(spark):
    texts = [
        f"{prose(doc_id, 6)} " + f"subject{doc_id % 8} theme{doc_id % 8} " * 3
        for doc_id in range(240)
    ]
    pieces_df = pack_related_documents(
        of_texts(spark, texts), resolve_tokenizer_path(), None, PackingSettings(128)
    )
    topics_by_sequence = defaultdict(list)
    for piece in records(pieces_df):
        topics_by_sequence[piece["sequence_id"]].append(piece["doc_id"] % 8)
    assert (
        np.mean(
            [
                max(map(topics.count, topics)) / len(topics)
                for topics in topics_by_sequence.values()
            ]
        )
        > 0.75
    )


def test_near_duplicates_are_colocated_with_many_shards(spark):
    texts = [
        f"{prose(doc_id % 150, 60)} {prose(1000 + doc_id, 3)}" for doc_id in range(300)
    ]
    settings = PackingSettings(window=64, shard_bytes=20_000)
    pieces = records(
        pack_related_documents(
            of_texts(spark, texts), resolve_tokenizer_path(), None, settings
        )
    )
    shard_by_doc = {piece["doc_id"]: piece["sequence_id"] >> 32 for piece in pieces}
    n_boundaries = len(set(shard_by_doc.values())) - 1
    assert n_boundaries >= 8
    assert (
        sum(shard_by_doc[doc_id] != shard_by_doc[doc_id + 150] for doc_id in range(150))
        <= n_boundaries
    )
    sequences_by_doc = defaultdict(set)
    for piece in pieces:
        sequences_by_doc[piece["doc_id"]].add(piece["sequence_id"])
    assert (
        np.mean(
            [
                bool(sequences_by_doc[doc_id] & sequences_by_doc[doc_id + 150])
                for doc_id in range(150)
            ]
        )
        > 0.9
    )


def test_sharded_best_matches_equal_single_index_results(spark):
    texts = [prose(seed, 5 + seed % 40) for seed in range(400)] + ["", "unmatched"]
    node = col("doc_id")
    shard = when(node < 400, node % 3).otherwise(node).cast("int")
    docs_df = of_texts(spark, texts).select(shard, node % 2, node, "text")
    docs_df = docs_df.toDF("shard", "group", "node", "text")
    corpus_stats, _ = compute_corpus_stats(docs_df, n_groups=2)
    matches_df = best_matches(
        docs_df.repartition("shard"), spark.sparkContext.broadcast(corpus_stats), 2**20
    )
    matches_by_node = {row["node"]: row for row in records(matches_df)}
    assert sorted(matches_by_node) == list(range(400))
    tokenized = TokenizedTexts.of(pa.array(texts))
    doc_ids = np.arange(len(texts))
    for doc_id, row in matches_by_node.items():
        is_excluded = (doc_ids % 2 != doc_id % 2) | (doc_ids == doc_id)
        scores = dict(
            ShardIndex(tokenized, corpus_stats).neighbours(doc_id, is_excluded)
        )
        best_score = pytest.approx(max(scores.values()), rel=1e-5)
        assert (row["score"], scores[row["match"]]) == (best_score, best_score)


def test_search_shards_group_texts_by_length(spark, monkeypatch):
    shard_text_lengths = []

    def spy_best_matches(shards_df, corpus_stats, max_bytes):
        lengths_df = shards_df.groupBy("shard").agg(collect_set(octet_length("text")))
        shard_text_lengths.extend(lengths for _, lengths in lengths_df.collect())
        return best_matches(shards_df.coalesce(1), corpus_stats, max_bytes)

    monkeypatch.setattr("gablemark.llm.packing.best_matches", spy_best_matches)
    texts = [
        f"word{doc_id % 7} " * (200 if doc_id % 2 else 10) for doc_id in range(200)
    ]
    settings = PackingSettings(shard_bytes=30_000)
    pieces = records(
        pack_related_documents(
            of_texts(spark, texts), resolve_tokenizer_path(), None, settings
        )
    )
    assert {piece["doc_id"] for piece in pieces} == set(range(200))
    assert len(shard_text_lengths) == 6
    assert sum(len(lengths) > 1 for lengths in shard_text_lengths) <= 1


def test_short_queries_do_not_copy_postings_of_common_terms(monkeypatch):
    terms = np.arange(40, dtype=np.uint64)
    queries_by_term = RaggedArray.of_lengths(np.arange(800), np.full(40, 20))
    docs_by_term = RaggedArray.of_lengths(np.tile(np.arange(50), 40), np.full(40, 50))
    query_postings = _Postings(np.arange(50, 850), terms, queries_by_term)
    doc_postings = _Postings(np.arange(50), terms, docs_by_term)
    term_scores = np.random.default_rng(0).integers(1, 99, (40, 50)).astype(np.float32)
    original_frombuffer = np.frombuffer
    bytes_read = []

    def spy_frombuffer(*args):
        bytes_read.append((values := original_frombuffer(*args)).nbytes)
        return values

    monkeypatch.setattr(np, "frombuffer", spy_frombuffer)
    _, best_ids, best_scores = _find_best_matches(
        query_postings, doc_postings, term_scores.ravel()
    )
    scores = term_scores.repeat(20, axis=0)
    assert (best_ids.tolist(), best_scores.tolist()) == (
        scores.argmax(1).tolist(),
        scores.max(1).tolist(),
    )
    assert sum(bytes_read) < scores.size


def test_terms_beyond_dense_matrix_limit_fall_back_to_postings(monkeypatch):
    monkeypatch.setattr("gablemark.llm.matches._MOST_DENSE_CELLS", 2_000)
    monkeypatch.setattr("gablemark.llm.matches._SCORES_AT_ONCE", 3_000)
    rng = np.random.default_rng(0)
    term_scores = rng.integers(1, 99, (60, 100)) * (rng.random((60, 100)) < 0.5)
    docs_by_term = RaggedArray.of_lengths(
        term_scores.nonzero()[1], np.count_nonzero(term_scores, axis=1)
    )
    postings = _Postings(np.arange(100), np.arange(60, dtype=np.uint64), docs_by_term)
    _, best_ids, best_scores = _find_best_matches(
        postings, postings, term_scores[term_scores > 0].astype(np.float32)
    )
    scores = (term_scores > 0).T @ term_scores
    np.fill_diagonal(scores, 0)
    assert (best_ids.tolist(), best_scores.tolist()) == (
        scores.argmax(1).tolist(),
        scores.max(1).tolist(),
    )


def test_tasks_receive_shard_pairs_in_bounded_batches(spark, monkeypatch):
    def checked_map_batches(df, func, schema):
        def check_batch_size(batch):
            assert batch.nbytes < 2 * 2**20
            return batch

        return map_batches(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr("gablemark.llm.matches.map_batches", checked_map_batches)
    docs_df = of_texts(
        spark, [prose(doc_id % 200, 200) for doc_id in range(400)]
    ).selectExpr("int(doc_id / 20) AS shard", "0L AS group", "doc_id AS node", "text")
    corpus_stats, _ = compute_corpus_stats(docs_df, n_groups=1)
    matches_df = best_matches(
        docs_df.coalesce(1), spark.sparkContext.broadcast(corpus_stats), 2**20
    )
    assert matches_df.sparkSession is spark
    assert matches_df.filter("match = (node + 200) % 400").count() == 400


def test_long_queries_copy_postings_with_bounded_peak_memory():
    rng = np.random.default_rng(0)
    terms = np.arange(2_000, dtype=np.uint64)
    doc_ids = np.concatenate([rng.permutation(1_000)[:50] for _ in terms])
    term_scores = rng.integers(1, 99, len(doc_ids)).astype(np.float32)
    doc_postings = _Postings(
        np.arange(1_000),
        terms,
        RaggedArray.of_lengths(doc_ids, np.full(len(terms), 50)),
    )
    queries_by_term = RaggedArray.of_lengths(
        np.tile(np.arange(8), len(terms)), np.full(len(terms), 8)
    )
    tracemalloc.start()
    try:
        _, best_ids, best_scores = _find_best_matches(
            _Postings(np.arange(1_000, 1_008), terms, queries_by_term),
            doc_postings,
            term_scores,
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    scores = np.bincount(doc_ids, term_scores)
    assert (best_ids.tolist(), best_scores.tolist()) == (
        [scores.argmax()] * 8,
        [scores.max()] * 8,
    )
    assert peak_bytes < 56 * len(doc_ids)


def test_linearization_handles_cycles_chains_and_isolated_nodes(spark, no_broadcast):
    cycle = [(1, 2, 5.0), (2, 3, 9.0), (3, 1, 4.0), (4, 2, 6.0), (5, 2, 1.0)]
    chain = [(node, node - 1, 2.0) for node in range(6, 15)]
    rows = [*chain, *cycle, (0, None, None)]
    edges_df = spark.createDataFrame(rows, "node bigint, match bigint, score float")
    node_order = [
        row["node"] for row in records(linearize_match_graph(edges_df).orderBy("turn"))
    ]
    assert node_order == [2, 4, 1, 3, *range(5, 15), 0]


def test_handles_edge_case_documents_and_skewed_groups_across_shards(spark):
    rows = EDGE_CASE_DOCUMENTS + [
        make_document(doc_id, prose(doc_id % 3, 300)) for doc_id in range(60)
    ]
    rows += [make_document(77, prose(77, 300), "bb")] * 90
    settings = PackingSettings(window=100, shard_bytes=60_000)

    def pack(docs_df):
        return queries.with_checksums(
            pack_related_documents(
                docs_df, resolve_tokenizer_path(), col("lang"), settings
            )
        )

    pieces = records(pack(documents(spark, rows)))
    lengths = validate_sequence_lengths(pieces, rows)
    assert max(lengths) == 100
    assert 10 < sum(length < 100 for length in lengths) < 25
    assert_same_rows(pack(documents(spark, rows[::-1]).repartition(5)), pieces)
    assert pack(documents(spark, [])).isEmpty()


def test_empty_documents_do_not_cause_shard_skew(spark):
    docs_df = spark.range(40_000).select(
        col("id").alias("doc_id"), lit("").alias("text")
    )
    pieces_df = pack_related_documents(
        docs_df, resolve_tokenizer_path(), None, PackingSettings(shard_bytes=2**20)
    )
    shard_counts_df = pieces_df.groupBy(shiftright("sequence_id", 32)).count()
    assert shard_counts_df.agg(F.sum("count"), F.max("count") < 4_500).first() == (
        40_000,
        True,
    )


@pytest.mark.parametrize(("n_words", "n_padding"), [(19, 0), (20, 11)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, n_words, n_padding):
    text = " the" * n_words
    pieces_df = pack_related_documents(
        of_texts(spark, [text]), resolve_tokenizer_path(), None, PackingSettings(16)
    )
    full, last = records(
        assemble_sequences(pieces_df, 16, pad_id=7).orderBy("sequence_id")
    )
    assert (full["n_padding"], last["n_padding"], last["doc_ids"]) == (
        0,
        n_padding,
        [0],
    )
    assert decode_token_ids(full) + decode_token_ids(last) == [
        *whole_encoder()(text),
        0,
        *[7] * n_padding,
    ]


def test_packing_query_on_sample_data(spark, sample_dir):
    pieces = records(queries.packed_pieces(spark, sample_dir))
    lengths = validate_sequence_lengths(pieces, stored_rows(sample_dir, "documents"))
    assert set(sorted(lengths)[1:]) == {1024}
