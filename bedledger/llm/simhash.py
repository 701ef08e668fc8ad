"""Near-duplicate document detection with SimHash and a self-join of binary tries.

Fingerprints are deduplicated and then assigned to buckets. By the pigeonhole principle, two that
differ in at most d bits agree on one of any d + 1 disjoint bit masks, so they share a bucket. An
oversized bucket is split recursively in the same way, on the bits that still vary within it. Each
bucket becomes one trie. A task traverses pairs of its nodes and prunes a pair as soon as the two
prefixes differ in more than d bits. It emits a spanning forest instead of all matching pairs.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.functions.columns import ColumnOrName, column, constant
from bedledger.llm.batches import find_run_starts, rebatch_by_key
from bedledger.llm.rows import row_key, take_rows
from bedledger.operators.graph import connected_components
from bedledger.operators.joins import balanced_join
from bedledger.operators.relational import stack
from bedledger.scratch import ScratchDir, materialize
from bedledger.session import get_shuffle_partitions

SHINGLE_SEED = 42
# Approximate number of fingerprints and node pairs that a task holds in memory at a time.
FINGERPRINTS_PER_CHUNK = 50_000
PAIRS_PER_STEP = 50_000
# Text is hashed in chunks that end on a word boundary and whose per-bit counts fit in 16 bits.
TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,100000}\S*")


def simhash(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash fingerprint of the full text as a signed long.

    Words are split on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, including duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle. A text that is null or has no words hashes to 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return compute_fingerprints(column(text).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_size: int = 2000,
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each input row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Null and empty texts have
    fingerprint 0 and are matched like any other. Duplicate rows are preserved, null ids are skipped
    when choosing ``component_id``, and other columns are ignored. ``bucket_size`` limits the number
    of fingerprints per trie and does not affect the result.
    """
    fingerprint = simhash(text_col, shingle_words).alias("fingerprint")
    rows = materialize(docs.select(column(id_col).alias("id"), fingerprint))
    labelled = _with_representative(rows, F.col("id"), max_distance, bucket_size)
    component_id = F.col("leader").alias("component_id")
    return labelled.select(F.col("id").alias(id_col), "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_size: int = 2000,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_near_duplicate_groups`` group.

    The row with the smallest id is kept. Null ids sort last, and a row hash breaks ties.
    """
    rows = materialize(
        docs.select(
            column(id_col).alias("id"),
            row_key(docs, id_col).alias("key"),
            simhash(text_col, shingle_words).alias("fingerprint"),
        )
        .groupBy("id", "key", "fingerprint")
        .agg(F.count("*").alias("present"))
    )
    sort_key = F.struct(F.col("id").isNull().alias("nameless"), "id", "key")
    representatives = _with_representative(
        rows, sort_key, max_distance, bucket_size
    ).filter("key = leader.key")
    return take_rows(
        docs, id_col, representatives.select("key", "present", F.lit(1).alias("copies"))
    )


def find_hamming_components(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return (fingerprint, component) for each of the distinct ``fingerprints`` with a neighbor."""
    if max_distance < 0 or bucket_size < 1:
        raise ValueError(
            "max_distance can't be negative, and bucket_size must be positive"
        )
    spark = fingerprints.sparkSession
    with ScratchDir(spark) as scratch:
        edges = (
            _assign_buckets(fingerprints, max_distance, bucket_size, scratch)
            .repartition(get_shuffle_partitions(spark), "bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(
                partial(_find_spanning_edges, max_distance=max_distance),
                "a long, b long",
            )
        )
        return connected_components(edges).toDF("fingerprint", "component")


def _with_representative(
    rows: DataFrame, sort_key: Column, max_distance: int, bucket_size: int
) -> DataFrame:
    """Add a ``leader`` column with the minimum ``sort_key`` in each row's connected component."""
    min_keys = materialize(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = find_hamming_components(
        min_keys.select("fingerprint"), max_distance, bucket_size
    )
    members = materialize(
        min_keys.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    lookup = balanced_join(members, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    return balanced_join(rows, lookup, ["fingerprint"])


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_size: int, scratch: ScratchDir
) -> DataFrame:
    """Return (bucket, fingerprint) rows where any pair within ``max_distance`` shares a bucket."""
    fingerprint = F.col("fingerprint")
    num_masks = max_distance + 1
    # A bucket with fewer varying bits than masks cannot be split, and is necessarily small.
    needs_split = (F.col("size") > bucket_size) & (F.bit_count("varying") >= num_masks)
    mask_values = np.uint64(
        [sum(1 << bit for bit in range(i, 64, num_masks)) for i in range(num_masks)]
    )
    initial_masks = constant(mask_values.view(np.int64).tolist(), "array<long>")
    pending = fingerprints.withColumns(
        {"mask": F.lit(0).cast("long"), "bit_sets": initial_masks}
    )
    finalized = []
    while True:
        bucketed = (
            pending.select(fingerprint, "mask", F.explode("bit_sets").alias("bits"))
            .select(fingerprint, F.col("mask").bitwiseOR(F.col("bits")).alias("mask"))
            .withColumn(
                "bucket", F.xxhash64("mask", fingerprint.bitwiseAND(F.col("mask")))
            )
        )
        # Deduplicate, since different split orders can produce the same bucket.
        bucketed = scratch.table(bucketed.distinct() if finalized else bucketed)
        varying_bits = (
            F.bit_or(fingerprint).bitwiseXOR(F.bit_and(fingerprint)).alias("varying")
        )
        buckets = (
            bucketed.groupBy("bucket")
            .agg(F.count("*").alias("size"), varying_bits)
            .filter("size > 1")
        )
        split_masks = F.when(
            needs_split, _split_bits_round_robin(F.col("varying"), num_masks)
        ).alias("bit_sets")
        buckets = buckets.select("bucket", split_masks)
        buckets, num_oversized = scratch.measured_table(buckets, F.count("bit_sets"))
        members = balanced_join(bucketed, buckets, ["bucket"])
        finalized.append(
            members.filter("bit_sets IS NULL").select("bucket", "fingerprint")
        )
        if not num_oversized:
            return stack(*finalized)
        pending = members.filter("bit_sets IS NOT NULL")


def _split_bits_round_robin(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of a long round-robin across ``num_masks`` masks."""
    single_bits = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda position: F.call_function("shiftleft", F.lit(1).cast("long"), position),
    )

    def assign_bit(masks: Column, bit: Column) -> Column:
        return F.array_append(F.slice(masks, 2, num_masks - 1), masks[0].bitwiseOR(bit))

    empty_masks = F.array_repeat(F.lit(0), num_masks).cast("array<long>")
    return F.aggregate(
        F.filter(single_bits, lambda bit: bits.bitwiseAND(bit) != 0),
        empty_masks,
        assign_bit,
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)
        )
        bits = np.unpackbits(np.fromiter(hashes, "<u8").view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def _iter_shingles(
    text: bytes, shingle_words: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield, for each chunk of the text, the shingles that end in that chunk."""
    overlap, is_short = [], True
    for chunk in TEXT_CHUNK_PATTERN.finditer(text):
        words = overlap + chunk[0].lower().split()
        yield zip(*[words[offset:] for offset in range(shingle_words)])
        is_short &= len(words) < shingle_words
        overlap = words[max(len(words) - shingle_words + 1, 0) :]
    if is_short and overlap:
        yield [overlap]


class _Tries:
    """Path-compressed binary tries over ranges of sorted ``values``, with the roots stored first.

    For each node, ``first`` is the index of its first value and ``prefix`` masks the leading bits
    that all its values share. Internal nodes have two children, at ``child`` and ``child + 1``.
    """

    def __init__(self, values: np.ndarray, starts: np.ndarray):
        low = starts
        high = np.append(starts[1:], len(values)) - 1
        levels, num_nodes = [], len(starts)
        while len(low):
            suffix_mask = values[low] ^ values[high]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> shift
            is_internal = suffix_mask != 0
            levels.append(
                (
                    low,
                    ~suffix_mask,
                    np.where(
                        is_internal, num_nodes + 2 * np.cumsum(is_internal) - 2, -1
                    ),
                )
            )
            low = low[is_internal]
            high = high[is_internal]
            suffix_mask = suffix_mask[is_internal]
            split = _find_first_with_bit(
                values, low, high, suffix_mask ^ (suffix_mask >> 1)
            )
            low = np.column_stack([low, split]).ravel()
            high = np.column_stack([split - 1, high]).ravel()
            num_nodes += len(low)
        self.first, self.prefix, self.child = map(np.concatenate, zip(*levels))
        self._value = values[self.first]

    def close_pairs(self, max_distance: int) -> Iterator[np.ndarray]:
        """Yield index pairs (2 x n) of values in the same trie that are within ``max_distance``."""
        # Joining a node with itself reduces to pairing its two children.
        left_children = self.child[self.child >= 0]
        pending = [(left_children, left_children + 1)]
        while pending:
            a, b = pending.pop()
            if len(a) > PAIRS_PER_STEP:
                pending += zip(np.array_split(a, 2), np.array_split(b, 2))
                continue
            prefix_a = self.prefix[a]
            prefix_b = self.prefix[b]
            diff_bits = (self._value[a] ^ self._value[b]) & prefix_a & prefix_b
            candidates = np.flatnonzero(np.bitwise_count(diff_bits) <= max_distance)
            a = a[candidates]
            b = b[candidates]
            swap = prefix_a[candidates] > prefix_b[candidates]
            shallower = np.where(swap, b, a)
            deeper = np.where(swap, a, b)
            child = self.child[shallower]
            if (is_leaf := child < 0).any():
                yield self.first[np.stack([shallower[is_leaf], deeper[is_leaf]])]
                child, deeper = child[~is_leaf], deeper[~is_leaf]
            if len(child):
                pending.append((np.append(child, child + 1), np.append(deeper, deeper)))


def _find_first_with_bit(
    values: np.ndarray, low: np.ndarray, high: np.ndarray, bit: np.ndarray
) -> np.ndarray:
    """Binary search each range for the first value with ``bit`` set.

    The bit must be clear at ``low`` and set at ``high``.
    """
    while (high - low > 1).any():
        middle = (low + high) // 2
        is_set = values[middle] & bit != 0
        low = np.where(is_set, low, middle)
        high = np.where(is_set, middle, high)
    return high


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_key(batches, "bucket", FINGERPRINTS_PER_CHUNK):
        buckets = chunk["bucket"].to_numpy()
        values = chunk["fingerprint"].to_numpy()
        values = values[np.lexsort([values.view(np.uint64), buckets])]
        parent = np.arange(len(values))
        for pairs in _Tries(
            values.view(np.uint64), find_run_starts(buckets)
        ).close_pairs(max_distance):
            parent = _union_pairs(parent, pairs)
        non_roots = np.flatnonzero(parent != np.arange(len(values)))
        yield pa.record_batch({"a": values[non_roots], "b": values[parent[non_roots]]})


def _union_pairs(parent: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge ``pairs`` with vectorized union-find and return each element's root (set minimum)."""
    pairs = parent[pairs]
    while (pairs[0] != pairs[1]).any():
        np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        pairs = parent[pairs]
    return parent
