import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from bedledger.llm import search
from bedledger.llm.queries import read_documents, similar_documents
from bedledger.llm.search import BYTES_PER_STEP, ShardIndex, bm25_top_k
from tests.llm.corpus import (
    document,
    make_documents_df,
    nulls_last_key,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df

QUERIES_SCHEMA = "query_id long, text string"


def brute_force_search(docs, queries, k) -> list[tuple]:
    def count_terms(text):
        return Counter(
            regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").replace("İ", "i").lower())
        )

    doc_stats = [(row[0], tf := count_terms(row[1]), tf.total()) for row in docs]
    doc_freq = Counter(term for _, tf, _ in doc_stats for term in tf)
    idf = {
        t: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) for t, n in doc_freq.items()
    }
    avg_length = sum(length for _, _, length in doc_stats) / len(docs)
    expected = []
    for query_id, text in queries:
        query_terms, hits = count_terms(text).keys(), []
        for doc_id, tf, length in doc_stats:
            length_norm = 1.2 * (0.25 + 0.75 * length / avg_length)
            if matched_terms := query_terms & tf.keys():
                score = math.fsum(
                    idf[t] * tf[t] * 2.2 / (tf[t] + length_norm) for t in matched_terms
                )
                hits.append((doc_id, score))
        hits.sort(key=lambda hit: (-hit[1], nulls_last_key(hit[0])))
        expected += [(query_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1)]
    return expected


def assert_same_hits(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda row: (nulls_last_key(row[0]), row[1]))
        for rows in (actual.collect(), expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-6
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 9000, "block_bytes": 30_000}])
def test_bm25_top_k_matches_brute_force(spark, sizes):
    rng = random.Random(4)
    texts = [
        generate_text(rng, rng.randint(1, 90), "en" if n % 3 else "fr")
        for n in range(300)
    ]
    rows = [document(n, text) for n, text in enumerate(texts)]
    rows += [
        document(n, rows[5][1].upper()) for n in range(400, 420)
    ] + make_edge_case_documents()
    queries = [
        row[:2] for row in [*rows[:12], *make_edge_case_documents()] if row[0] != 9001
    ]
    queries += [(1000, "unheard-of"), (1001, "“the”"), (1001, "“the”")]
    docs = make_documents_df(spark, rows, clashing=True)
    queries_df = make_df(spark, QUERIES_SCHEMA, queries)
    assert_same_hits(
        bm25_top_k(docs, queries_df, 7, **sizes), brute_force_search(rows, queries, 7)
    )


def test_sample_corpus_search_matches_brute_force(spark, sample_folder):
    rows = read_documents(spark, sample_folder).collect()
    queries = [row[:2] for row in rows if row.doc_id % 50 == 0]
    assert_same_hits(
        similar_documents(spark, sample_folder), brute_force_search(rows, queries, 10)
    )


def test_pruning_skips_most_documents_without_changing_top_k():
    rng = np.random.default_rng(4)
    num_docs = 5000
    vocab_size = 400
    has_term = (
        rng.random((vocab_size, num_docs)) < 1 / np.arange(1, vocab_size + 1)[:, None]
    )
    impacts = (rng.uniform(0.5, 2, has_term.shape) * has_term).astype(np.float32)
    weights = 2**20 * np.log(1.1 * num_docs / has_term.sum(axis=1))
    index = ShardIndex(
        *np.nonzero(has_term), impacts[has_term], vocab_size, np.arange(num_docs)
    )
    for _ in range(20):
        terms = np.union1d([0, 1, 4], rng.choice(vocab_size, 6))
        scores = np.ceil(weights[terms, None] * impacts[terms]).sum(axis=0)
        top_docs, _ = index.top(terms, weights[terms], 10)
        assert top_docs.tolist() == np.argsort(-scores, kind="stable")[:10].tolist()
    assert index.evaluated < 0.3 * 20 * num_docs


def test_score_threshold_keeps_ties_and_skips_lower_scoring_documents():
    impacts = np.float32([0.5] * 997 + [1, 1, 2])
    index = ShardIndex(
        np.zeros(1000, int), np.arange(1000), impacts, 1, np.arange(1000)
    )
    terms = np.array([0])
    weights = np.array([2.0**20])
    assert index.top(terms, weights, 10, floor=2**20)[0].tolist() == [999, 997, 998]
    assert index.top(terms, weights, 10, floor=2**22)[0].tolist() == []
    assert index.evaluated < 10


def test_large_index_is_exact_and_builds_with_bounded_peak_memory():
    rng = np.random.default_rng(6)
    num_docs = 10_000
    doc_length = 200
    vocab_size = 20_000
    bounds = np.geomspace(1, vocab_size - doc_length, doc_length + 1).astype(
        int
    ) + np.arange(doc_length + 1)
    doc_terms = rng.integers(bounds[:-1], bounds[1:], (num_docs, doc_length), np.int32)
    impacts = rng.uniform(0.5, 2, doc_terms.shape).astype(np.float32)
    doc_indices = np.repeat(np.arange(num_docs, dtype=np.int32), doc_length)
    weights = 2**20 * rng.uniform(0.1, 9, vocab_size)
    tracemalloc.start()
    try:
        index = ShardIndex(
            doc_terms.ravel(),
            doc_indices,
            impacts.ravel(),
            vocab_size,
            np.arange(num_docs),
        )
        index.weigh(np.arange(vocab_size), weights)
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * retained_bytes
    for terms in doc_terms[::327]:
        scores = (
            np.ceil(weights[doc_terms] * impacts) * np.isin(doc_terms, terms)
        ).sum(axis=1)
        top_docs, top_scores = index.top(terms, weights[terms], 10)
        assert top_docs.tolist() == np.argsort(-scores, kind="stable")[:10].tolist()
        assert top_scores.tolist() == scores[top_docs].tolist()


def test_stored_postings_have_bounded_batch_and_row_group_sizes(spark, monkeypatch):
    original_answer = search._answer
    batch_bytes = []
    row_group_bytes = []

    def measure_batches(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    def answer_spy(block, postings, *args):
        batch_bytes.extend(
            row.bytes
            for row in postings.mapInArrow(measure_batches, "bytes long").collect()
        )
        for metadata in map(pq.read_metadata, postings.inputFiles()):
            row_groups = map(metadata.row_group, range(metadata.num_row_groups))
            row_group_bytes.extend(group.total_byte_size for group in row_groups)
        original_answer(block, postings, *args)

    monkeypatch.setattr(search, "_answer", answer_spy)
    text = F.lit(" ".join(map(str, range(1000))))
    original_conf = spark.conf.getAll
    docs = spark.range(5000, numPartitions=1).toDF("doc_id").withColumn("text", text)
    hits = bm25_top_k(docs, make_df(spark, QUERIES_SCHEMA, [(1, "7 8")]), 3)
    assert sorted(row.doc_id for row in hits.collect()) == [0, 1, 2]
    assert sum(batch_bytes) > 9 * BYTES_PER_STEP
    assert (
        max(batch_bytes) < 5 * BYTES_PER_STEP
        and max(row_group_bytes) < 3 * BYTES_PER_STEP
    )
    assert spark.conf.getAll == original_conf


def test_documents_are_scanned_once_across_query_blocks(spark):
    rng = random.Random(5)
    rows_read = spark.sparkContext.accumulator(0)
    rows = [(n, generate_text(rng, rng.randint(5, 60), "en")) for n in range(200)]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = make_df(spark, "doc_id long, text string", rows)
    docs = docs.mapInArrow(count_rows, docs.schema)
    queries_df = make_df(spark, QUERIES_SCHEMA, rows[:8])
    hits = bm25_top_k(docs, queries_df, 3, block_bytes=1200)
    assert_same_hits(hits, brute_force_search(rows, rows[:8], 3))
    assert rows_read.value == len(rows)


@pytest.mark.parametrize(
    ("rows", "queries"),
    [
        ([], [(1, "word")]),
        ([document(1, "word")], []),
        ([document(1, None)], [(1, "word")]),
    ],
)
def test_empty_corpus_or_queries_return_no_hits(spark, rows, queries):
    hits = bm25_top_k(
        make_documents_df(spark, rows), make_df(spark, QUERIES_SCHEMA, queries)
    )
    assert hits.columns == ["query_id", "rank", "doc_id", "score"] and hits.isEmpty()
