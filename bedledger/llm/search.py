"""Exact top-k BM25 search using a per-shard inverted index with block-max WAND pruning.

Document text is read once and never shuffled. Postings are materialized, and queries are broadcast
in blocks of bounded size. Document frequencies and the mean document length are computed over the
whole corpus first, so scores are independent of sharding and merging the per-shard top k gives the
global top k. The longest documents are searched first. A query's k-th score among them is the
minimum score for its hits in all other shards, most of which then score and return nothing for it.

Pruning follows Ding and Suel (SIGIR 2011), with blocks of documents of similar length. Pivots are
processed in batches rather than one at a time, so the algorithm can be vectorized. Every query
still runs against every shard, so the cost grows with the number of queries times shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedledger.functions.columns import column, sum_or_zero
from bedledger.llm.batches import (
    rebatch_by_bytes,
    flatten_to_bytes,
    concat_ranges,
    find_run_starts,
)
from bedledger.scratch import ScratchDir
from bedledger.session import clone_session

# Terms are lowercased runs of letters, marks and digits. Other characters are replaced with spaces.
NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"
SEPARATOR_TO_SPACE_TABLE = np.uint8(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)]
)

# Per-term score contributions are integer multiples of this unit, so sums are order-independent.
SCORE_UNIT = 2.0**-30
# A block is full when it reaches either limit, so a long document gets its own block.
DOCUMENTS_PER_BLOCK = 3
POSTINGS_PER_BLOCK = 600
# Posting lists with more postings per block than this are represented by their block maxima.
LONG_LIST_DENSITY = 1 / 12
# Block maxima are quantized upward to uint8; this many can be summed without overflowing uint16.
MAXIMA_PER_SUM = 256
# Fraction of the documents, longest first, that is searched in the first pass.
LEADING_SHARE = 1 / 32
# Target shard fill ratio for first-pass tasks, so that a task rarely needs a second shard.
LEADING_FILL = 0.8
# Maximum number of documents fully scored between threshold updates.
MAX_STRETCH_LENGTH = 1024
BYTES_PER_STEP = 4 * 2**20
# Postings processed at a time when building an index, to keep temporary arrays relatively small.
POSTINGS_PER_SLICE = 2**16
# Per-document overhead in a shard, excluding postings.
BYTES_PER_DOCUMENT = 64
# Each shard has a fixed cost per query, so small splits are coalesced to fill a few shards each.
SHARDS_PER_TASK = 4
SHARDS_PER_MERGE = 1000

# Each piece (chunk of postings) is a multi-megabyte row, but Spark expects to buffer thousands of
# rows. So a full piece gets its own row group, is read alone, and goes to Python in small batches.
PIECE_FILE_OPTIONS = {
    "parquet.block.size": str(2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    # Otherwise the writer holds each row group's min and max values until the file is closed.
    "parquet.column.statistics.enabled#postings": "false",
}
PIECE_READ_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * BYTES_PER_STEP),
}

TERM_COUNT_DTYPE = np.dtype([("term", "<i4"), ("count", "<i4")])
TERM_IMPACT_DTYPE = np.dtype([("term", "i4"), ("impact", "f4")])
DOCUMENT_BOUND_DTYPE = np.dtype([("document", "i4"), ("bound", "i4")])


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: ``k1`` controls term frequency saturation, ``b`` length normalization."""

    k1: float = 1.2
    b: float = 0.75

    def weights(self, documents: int, frequencies: np.ndarray) -> np.ndarray:
        return np.log1p((documents - frequencies + 0.5) / (frequencies + 0.5))

    def impacts(
        self, term_counts: np.ndarray, relative_lengths: np.ndarray
    ) -> np.ndarray:
        length_norm = self.k1 * (1 - self.b + self.b * relative_lengths)
        return (term_counts * (self.k1 + 1) / (term_counts + length_norm)).astype(
            np.float32
        )


@dataclass(frozen=True)
class _Postings:
    """The decoded postings of one piece, which counts as ``size`` bytes toward the shard limit."""

    ids: pa.Array
    terms: np.ndarray
    rows: np.ndarray
    impacts: np.ndarray
    size: int


def bm25_top_k(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    bm25: Bm25 = Bm25(),
    id_col: str = "doc_id",
    query_id_col: str = "query_id",
    text_col: str = "text",
    shard_bytes: int = 32 * 2**20,
    block_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Return each query's top ``k`` hits as query ID, 1-based ``rank``, document ID and ``score``.

    A query is the set of distinct terms in its full text, and a hit must contain at least one of
    them. Null queries and queries without terms produce no rows, but such documents still count
    toward the corpus statistics. Ties are broken by ID, nulls last. Duplicate documents are
    separate hits, and duplicate queries each get their own results. Other columns are ignored, and
    empty input produces an empty result.

    A task indexes ``shard_bytes`` of postings at a time, plus at most those of one text batch.
    Query terms are broadcast ``block_bytes`` at a time, plus at most one row. Neither setting
    affects the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = docs.sparkSession
    scratch = ScratchDir(docs.sparkSession)
    docs = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    query_terms = queries.select(
        column(query_id_col).alias("query"), _extract_term_sets(text_col).alias("terms")
    )
    query_terms = _assign_query_blocks(query_terms, block_bytes, scratch)
    query_terms, last_block = scratch.measured_table(query_terms, F.max("block"))
    results_path = f"{scratch.path}/answers"
    with ScratchDir(spark) as postings_scratch:
        pieces = _materialize_pieces(
            _build_posting_pieces(docs, min(shard_bytes, BYTES_PER_STEP)),
            postings_scratch,
        )
        for block_id in range((last_block or 0) + 1):
            block = (
                query_terms.filter(F.col("block") == block_id)
                .select("number", "terms")
                .toArrow()
            )
            _answer(block, pieces, k, bm25, shard_bytes, results_path)
    return (
        spark.read.parquet(results_path)
        .join(query_terms.select("number", "query"), "number")
        .select("query", F.posexplode("hits").alias("place", "hit"))
        .select("query", F.col("place") + 1, "hit.id", -F.col("hit.cost") * SCORE_UNIT)
        .toDF(query_id_col, "rank", id_col, "score")
    )


class ShardIndex:
    """An inverted index with the maximum score contribution of each posting list and block.

    Postings are passed as parallel arrays. Documents are numbered from 0, and ties are broken in
    favor of the lower ``precedence``. ``evaluated`` counts the documents that were fully scored.
    """

    def __init__(
        self,
        terms: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
        vocabulary_size: int,
        precedence: np.ndarray,
    ):
        self._precedence, self.evaluated = precedence, 0
        self._weights = np.full(vocabulary_size, np.nan)
        self._asked = np.zeros(vocabulary_size)
        sizes = _count_occurrences(documents, len(precedence))
        self._by_document = _RecordLists(sizes, TERM_IMPACT_DTYPE)
        self._top_impact = np.zeros(vocabulary_size, np.float32)
        for chunk in _iter_slices(len(terms)):
            self._by_document.add(documents[chunk], terms[chunk], impacts[chunk])
            np.maximum.at(self._top_impact, terms[chunk], impacts[chunk])

        order = np.argsort(sizes, kind="stable")
        block_widths = np.clip(
            POSTINGS_PER_BLOCK // np.maximum(sizes, 1), 1, DOCUMENTS_PER_BLOCK
        )
        block_starts = np.argsort(order) // block_widths * block_widths
        blocks, self._block_of = np.unique(block_starts, return_inverse=True)
        list_sizes = _count_occurrences(terms, vocabulary_size)
        is_long = list_sizes > LONG_LIST_DENSITY * len(blocks)
        self._short_sizes = np.where(is_long, 0, list_sizes)
        self._long_row = np.where(is_long, np.cumsum(is_long) - 1, -1).astype(np.int32)
        self._block_max = np.zeros((is_long.sum(), len(blocks)), np.uint8)

    def weigh(self, terms: np.ndarray, weights: np.ndarray) -> None:
        """Set the term weights and recompute the maxima, unless the weights are unchanged.

        Recomputing scans all postings, so set the weights for many queries in one call. Maxima are
        rounded up to integer multiples of a unit, so their sum never underestimates a score.
        """
        if (self._weights[terms] == weights).all():
            return
        self._weights[terms] = weights
        weights = np.nan_to_num(self._weights)
        sizes = self._by_document.sizes
        max_scores = np.ceil(weights * self._top_impact)
        uint8_scale = max_scores.max(initial=0, where=self._long_row >= 0) / 255
        self._unit = math.ceil(
            max(uint8_scale, max_scores.max(initial=0) * sizes.max() / 2**30, 1)
        )
        self._list_max = np.ceil(max_scores / self._unit).astype(np.int32)

        self._short = _RecordLists(self._short_sizes, DOCUMENT_BOUND_DTYPE)
        self._block_max.fill(0)
        num_blocks = np.int64(self._block_max.shape[1])
        for documents, postings in self._by_document.in_slices():
            term_ids = postings["term"].astype(np.intp)
            bounds = np.ceil(
                np.ceil(weights[term_ids] * postings["impact"]) / self._unit
            )
            rows = self._long_row[term_ids]
            long_idx = np.flatnonzero(rows >= 0)
            short_idx = np.flatnonzero(rows < 0)
            self._short.add(
                term_ids[short_idx], documents[short_idx], bounds[short_idx]
            )
            flat_idx = rows[long_idx] * num_blocks + self._block_of[documents[long_idx]]
            np.maximum.at(
                self._block_max.reshape(-1), flat_idx, bounds[long_idx].astype(np.uint8)
            )

    def top(
        self, terms: np.ndarray, weights: np.ndarray, k: int, floor: float = 1.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` documents scoring at least ``floor``, along with their scores.

        A score is the sum of ceil(weight x impact) over the matching terms.
        """
        self.weigh(terms, weights)
        top_docs = np.empty(0, np.int64)
        scores = np.empty(0)
        # WAND: there is no pivot unless the sum of the list maxima reaches the threshold.
        if not len(terms) or self._list_max[terms].sum() * self._unit < floor:
            return top_docs, scores
        # Block-max: skip pivots whose block maxima sum to less than the threshold.
        bounds = self._bounds(terms)
        threshold = floor
        batch_size = k
        pivots = np.flatnonzero(bounds >= math.ceil(threshold / self._unit))
        while len(pivots):
            if len(pivots) > batch_size:
                pivots = pivots[np.argpartition(-bounds[pivots], batch_size)]
            batch = pivots[:batch_size]
            pivots = pivots[batch_size:]
            batch_size = min(2 * batch_size, MAX_STRETCH_LENGTH)
            batch_scores = self._scores(batch, terms, weights)
            qualifies = batch_scores >= threshold
            top_docs = np.append(top_docs, batch[qualifies])
            scores = np.append(scores, batch_scores[qualifies])
            order = np.lexsort([self._precedence[top_docs], -scores])[:k]
            top_docs, scores = top_docs[order], scores[order]
            if len(top_docs) == k:
                threshold = scores[-1]
                pivots = pivots[bounds[pivots] >= math.ceil(threshold / self._unit)]
        return top_docs, scores

    def _bounds(self, terms: np.ndarray) -> np.ndarray:
        """Return an upper bound on each document's score, in quantization units.

        A short list rarely has two postings in one block, so its postings serve as block maxima.
        The postings of long lists, which make up most of the index, are not read.
        """
        rows = self._long_row[terms]
        rows = rows[rows >= 0]
        block_bounds = np.zeros(self._block_max.shape[1], np.int32)
        for start in range(0, len(rows), MAXIMA_PER_SUM):
            maxima = self._block_max.take(rows[start : start + MAXIMA_PER_SUM], axis=0)
            block_bounds += np.add.reduce(maxima, dtype=np.uint16)
        bounds = block_bounds.take(self._block_of)
        short_postings = self._short.joined(terms)
        # The fast path of ``np.add.at`` requires NumPy's own dtype objects, not unpickled copies.
        np.add.at(
            bounds,
            short_postings["document"].astype(np.intp),
            short_postings["bound"].view(np.int32),
        )
        return bounds

    def _scores(
        self, documents: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        self.evaluated += len(documents)
        postings = self._by_document.joined(documents)
        sizes = self._by_document.sizes[documents]
        self._asked[terms] = weights
        contributions = np.ceil(self._asked.take(postings["term"]) * postings["impact"])
        self._asked[terms] = 0
        return np.add.reduceat(
            np.append(contributions, 0), np.cumsum(sizes) - sizes
        ) * (sizes > 0)


class _RecordLists:
    """One list of records of dtype ``kind`` per key, preallocated to the given ``sizes``.

    Each list is an Arrow binary value, so it is copied in bulk rather than record by record.
    """

    def __init__(self, sizes: np.ndarray, kind: np.dtype):
        offsets = np.append(0, np.cumsum(sizes))
        self.entries = np.empty(offsets[-1], kind)
        self.sizes = sizes
        self._ends = offsets[:-1]
        buffers = [
            None,
            pa.py_buffer(offsets * kind.itemsize),
            pa.py_buffer(self.entries),
        ]
        self._lists = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)

    def add(self, keys: np.ndarray, *fields: np.ndarray) -> None:
        """Build records from ``fields`` and append each to the list for its key."""
        pairs = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
        records = _build_records(self.entries.dtype, *fields).take(pairs & 0xFFFFFFFF)
        starts = find_run_starts(pairs >> 32)
        keys = pairs[starts] >> 32
        counts = np.diff(starts, append=len(pairs))
        self.entries.put(concat_ranges(self._ends[keys], counts), records)
        self._ends[keys] += counts

    def in_slices(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel (keys, records) arrays, one slice at a time."""
        for chunk in _iter_slices(len(self.entries)):
            counts = np.diff(
                self._ends.clip(chunk.start, chunk.stop), prepend=chunk.start
            )
            yield np.repeat(np.arange(len(counts)), counts), self.entries[chunk]

    def joined(self, keys: np.ndarray) -> np.ndarray:
        """Return the concatenated lists for ``keys``."""
        lists = pc.call_function("array_take", [self._lists, pa.array(keys)])
        return np.frombuffer(lists.buffers()[2] or b"", self.entries.dtype)


def _iter_slices(count: int) -> Iterator[slice]:
    for start in range(0, count, POSTINGS_PER_SLICE):
        yield slice(start, start + POSTINGS_PER_SLICE)


def _count_occurrences(keys: np.ndarray, count: int) -> np.ndarray:
    """Count occurrences of each key below ``count``, avoiding the upcast copy in ``bincount``."""
    counts = np.zeros(count, np.int64)
    for chunk in _iter_slices(len(keys)):
        np.add.at(counts, keys[chunk], 1)
    return counts


def _build_records(kind: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), kind)
    for name, values in zip(kind.names, fields, strict=True):
        records[name] = values
    return records


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all terms in ``texts``, including duplicates, and the row index of each."""
    lowered = pc.utf8_lower(
        pc.replace_substring_regex(texts, NON_ASCII_SEPARATOR_PATTERN, " ")
    )
    data, offsets = flatten_to_bytes(lowered)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(SEPARATOR_TO_SPACE_TABLE)),
    ]
    tokens = pc.ascii_split_whitespace(
        pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
    )
    is_term = pc.not_equal(tokens.values, "")
    return (
        tokens.values.filter(is_term),
        pc.list_parent_indices(tokens).filter(is_term).to_numpy(),
    )


def _count_pairs(major: np.ndarray, minor: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct pairs as two arrays, plus a third with their counts."""
    pairs = np.sort(major.astype(np.int64) << 32 | minor)
    starts = find_run_starts(pairs)
    pair_counts = pairs[starts] >> 32, pairs[starts], np.diff(starts, append=len(pairs))
    return [values.astype(np.int32) for values in pair_counts]


def _extract_term_sets(text_col: str) -> Column:
    @F.arrow_udf("array<string>")
    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        term_sets = []
        for batch in rebatch_by_bytes(
            [pa.record_batch({"text": texts})], "text", BYTES_PER_STEP
        ):
            terms, rows = _tokenize(batch["text"])
            terms = terms.cast(pa.string()).dictionary_encode()
            rows, term_ids, _ = _count_pairs(rows, terms.indices.to_numpy())
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            term_sets.append(
                pa.ListArray.from_arrays(offsets, terms.dictionary.take(term_ids))
            )
        return pa.concat_arrays(term_sets)

    return extract_distinct_terms(column(text_col))


def _assign_query_blocks(
    queries: DataFrame, block_bytes: int, scratch: ScratchDir
) -> DataFrame:
    """Assign each query a unique ``number`` and a ``block`` based on its cumulative byte offset."""
    size = F.octet_length(F.array_join("terms", " ")) + 4 * F.size("terms") + 16
    id_columns = {
        "number": F.monotonically_increasing_id(),
        "part": F.spark_partition_id(),
    }
    queries = scratch.table(queries.withColumns(id_columns | {"size": size}))
    partition_sizes = queries.groupBy("part").agg(F.sum("size").alias("size"))

    def sum_preceding_bytes(window) -> Column:
        return F.sum("size").over(window) - F.col("size")

    partition_offsets = partition_sizes.select(
        "part", sum_preceding_bytes(Window.orderBy("part")).alias("start")
    )
    byte_offset = F.col("start") + sum_preceding_bytes(
        Window.partitionBy("part").orderBy("number")
    )
    return queries.join(partition_offsets, "part").withColumn(
        "block", F.floor(byte_offset / block_bytes)
    )


def _build_posting_pieces(docs: DataFrame, batch_bytes: int) -> DataFrame:
    """Encode each batch's postings as two rows: the longest (``leading``) documents and the rest."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", batch_bytes):
            order = np.argsort(-pc.binary_length(batch["text"]).fill_null(0).to_numpy())
            num_leading = math.ceil(LEADING_SHARE * len(batch))
            yield _encode_piece(batch.take(order[:num_leading]), leading=True)
            if num_leading < len(batch):
                yield _encode_piece(batch.take(order[num_leading:]), leading=False)

    return docs.mapInArrow(
        encode_partition,
        f"ids array<{docs.schema['id'].dataType.simpleString()}>, lengths array<long>, "
        "sizes array<long>, terms array<string>, frequencies array<long>, postings binary, "
        "documents long, length long, bytes long, leading boolean",
    )


def _encode_piece(docs: pa.RecordBatch, leading: bool) -> pa.RecordBatch:
    """Encode ``docs`` as one row holding their terms and their postings, ordered by document."""
    terms, rows = _tokenize(docs["text"])
    terms = terms.cast(pa.string()).dictionary_encode()
    documents, term_ids, counts = _count_pairs(rows, terms.indices.to_numpy())
    postings = _build_records(TERM_COUNT_DTYPE, term_ids, counts).tobytes()
    list_columns = {
        "ids": docs["id"],
        "lengths": np.bincount(rows, minlength=len(docs)),
        "sizes": np.bincount(documents, minlength=len(docs)),
        "terms": terms.dictionary,
        "frequencies": np.bincount(term_ids),
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(items)], items)
        for name, items in list_columns.items()
    }
    size = len(postings) + BYTES_PER_DOCUMENT * len(docs)
    totals = {"documents": [len(docs)], "length": [len(rows)], "bytes": [size]}
    return pa.record_batch(
        row | {"postings": [postings]} | totals | {"leading": [leading]}
    )


def _materialize_pieces(pieces: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Write the pieces to Parquet and read them back in a cloned session with small batch sizes."""
    path = f"{scratch.path}/pieces"
    pieces.write.options(**PIECE_FILE_OPTIONS).parquet(path)
    read_session = clone_session(pieces.sparkSession, PIECE_READ_SETTINGS)
    return read_session.read.schema(pieces.schema).parquet(path)


def _answer(
    block: pa.Table, pieces: DataFrame, k: int, bm25: Bm25, shard_bytes: int, path: str
) -> None:
    """Run one block of queries and append the (number, hits) rows to the table at ``path``."""
    sc = pieces.sparkSession.sparkContext
    term_lists = block["terms"].combine_chunks()
    terms = term_lists.flatten().cast(pa.large_string()).dictionary_encode()
    vocabulary = sc.broadcast(terms.dictionary)
    is_leading = F.col("leading")
    shard_fraction = F.col("bytes") / max(shard_bytes, BYTES_PER_STEP)
    sum_columns = [
        "documents",
        "length",
        F.when(is_leading, shard_fraction),
        F.when(~is_leading, shard_fraction),
    ]
    num_docs, total_length, leading_shards, other_shards = pieces.agg(
        *map(sum_or_zero, sum_columns)
    ).first()
    weights = (
        bm25.weights(num_docs, _count_document_frequencies(pieces, vocabulary))
        / SCORE_UNIT
    )
    vocabulary_size = len(weights)
    mean_length = max(total_length, 1) / max(num_docs, 1)
    queries = sc.broadcast(
        (
            block["number"].to_numpy(),
            term_lists.offsets.to_numpy(),
            terms.indices.to_numpy(),
            weights,
        )
    )
    id_type = pieces.schema["ids"].dataType.elementType.simpleString()
    hit_type = f"struct<cost: double, nameless: boolean, id: {id_type}>"

    def merge_top_k(hits: DataFrame, *keys: str) -> DataFrame:
        top_hits = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k)
        return hits.groupBy(*keys).agg(top_hits.alias("hits"))

    def search_pieces(pieces_df: DataFrame, min_scores: np.ndarray) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Workers are reused, and NumPy can't use memory that Arrow retained from tokenization.
            pa.default_memory_pool().release_unused()
            postings = _iter_postings(batches, vocabulary.value, bm25, mean_length)
            for first_piece in postings:
                index, ids = _build_next_shard(
                    chain([first_piece], postings), vocabulary_size, shard_bytes
                )
                yield _search_shard(index, ids, k, min_scores, *queries.value)
                del index

        shard_hits = pieces_df.drop("frequencies").mapInArrow(
            search_partition, f"number long, hits array<{hit_type}>"
        )
        shard_hits = shard_hits.withColumn(
            "group", F.floor(F.spark_partition_id() / SHARDS_PER_MERGE)
        )
        return merge_top_k(shard_hits, "number", "group").drop("group")

    with ScratchDir(pieces.sparkSession) as scratch:
        # Without a minimum score, each shard scores k documents per query, so use few shards here.
        leading_pieces = pieces.filter(is_leading).repartition(
            int(leading_shards / LEADING_FILL) + 1
        )
        num_waves = int(other_shards / SHARDS_PER_TASK / sc.defaultParallelism) + 1
        other_pieces = pieces.filter(~is_leading).coalesce(
            num_waves * sc.defaultParallelism
        )
        min_scores = np.ones(len(block))
        leading_hits = scratch.table(
            merge_top_k(search_pieces(leading_pieces, min_scores), "number")
        )
        kth_scores = leading_hits.filter(F.size("hits") == k).select(
            "number", -leading_hits.hits[k - 1].cost
        )
        query_numbers, scores = kth_scores.toArrow().columns
        min_scores[pc.index_in(query_numbers, block["number"]).to_numpy()] = (
            scores.to_numpy()
        )
        all_hits = leading_hits.unionByName(search_pieces(other_pieces, min_scores))
        merge_top_k(all_hits, "number").write.parquet(path, mode="append")
    vocabulary.destroy()
    queries.destroy()


def _lookup_term_indices(pieces: pa.RecordBatch, vocabulary: pa.Array) -> np.ndarray:
    """Return the ``vocabulary`` index of every term in every piece, or -1 if it is absent."""
    terms = pieces["terms"].flatten().cast(vocabulary.type)
    return pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()


def _count_document_frequencies(pieces: DataFrame, vocabulary: Broadcast) -> np.ndarray:
    """Return the corpus-wide document frequency of each vocabulary term."""
    vocabulary_size = len(vocabulary.value)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            term_ids = _lookup_term_indices(batch, vocabulary.value)
            frequencies = batch["frequencies"].flatten()
            np.add.at(
                counts, term_ids[term_ids >= 0], frequencies.to_numpy()[term_ids >= 0]
            )
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = pieces.select("terms", "frequencies").mapInArrow(
        count_partition, "place long, count long"
    )
    term_ids, totals = partial_counts.groupBy("place").sum("count").toArrow().columns
    counts = np.zeros(vocabulary_size, np.int64)
    counts[term_ids.to_numpy()] = totals.to_numpy()
    return counts


def _iter_postings(
    batches: Iterator[pa.RecordBatch],
    vocabulary: pa.Array,
    bm25: Bm25,
    mean_length: float,
) -> Iterator[_Postings]:
    """Yield each piece's postings for ``vocabulary`` terms, copied so the batch can be freed."""
    for batch in batches:
        term_ids = _lookup_term_indices(batch, vocabulary)
        for piece in batch.to_struct_array():
            postings = np.frombuffer(
                piece["postings"].as_buffer() or b"", TERM_COUNT_DTYPE
            )
            lengths, sizes = (
                piece[name].values.to_numpy() for name in ("lengths", "sizes")
            )
            terms = term_ids[postings["term"]]
            rows = np.arange(len(sizes), dtype=np.int32)
            ids = piece["ids"].values.take(rows)
            in_vocabulary = terms >= 0
            terms = terms[in_vocabulary]
            rows = np.repeat(rows, sizes)[in_vocabulary]
            impacts = bm25.impacts(
                postings["count"][in_vocabulary], lengths[rows] / mean_length
            )
            yield _Postings(ids, terms, rows, impacts, piece["bytes"].as_py())
            term_ids = term_ids[len(piece["terms"]) :]


def _build_next_shard(
    pieces: Iterator[_Postings], vocabulary_size: int, shard_bytes: int
) -> tuple[ShardIndex, pa.Array]:
    """Consume pieces until a shard is full, then return its index and document IDs."""
    ids = []
    terms = []
    rows = []
    impacts = []
    row_offset = 0
    total_bytes = 0
    for piece in pieces:
        ids.append(piece.ids)
        terms.append(piece.terms)
        rows.append(piece.rows + row_offset)
        impacts.append(piece.impacts)
        row_offset = row_offset + len(piece.ids)
        total_bytes = total_bytes + piece.size
        if total_bytes >= shard_bytes:
            break
    # Rebind one at a time so each list is freed before the next is copied.
    ids = pa.concat_arrays(ids)
    terms = np.concatenate(terms)
    rows = np.concatenate(rows)
    impacts = np.concatenate(impacts)
    return (
        ShardIndex(terms, rows, impacts, vocabulary_size, pc.rank(ids).to_numpy()),
        ids,
    )


def _search_shard(
    index: ShardIndex,
    ids: pa.Array,
    k: int,
    min_scores: np.ndarray,
    query_numbers: np.ndarray,
    offsets: np.ndarray,
    terms: np.ndarray,
    weights: np.ndarray,
) -> pa.RecordBatch:
    """Return one row per query with hits in the shard; the top hits are structs that sort by rank."""
    index.weigh(np.arange(len(weights)), weights)
    results = [(np.empty(0, np.int64), np.empty(0))]
    for (start, end), min_score in zip(pairwise(offsets), min_scores.tolist()):
        query_terms = terms[start:end].astype(np.intp)
        results.append(index.top(query_terms, weights[query_terms], k, min_score))
    documents, scores = map(np.concatenate, zip(*results))
    hit_ids = ids.take(documents)
    hit_offsets = np.cumsum([len(top_docs) for top_docs, _ in results])
    fields = {"cost": -scores, "nameless": hit_ids.is_null(), "id": hit_ids}
    hit_lists = pa.ListArray.from_arrays(
        hit_offsets, pa.record_batch(fields).to_struct_array()
    )
    return pa.record_batch({"number": query_numbers, "hits": hit_lists}).filter(
        np.diff(hit_offsets) > 0
    )
