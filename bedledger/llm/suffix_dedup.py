"""Exact substring deduplication using suffix arrays and longest previous factors (LPF).

A suffix's LPF is the longest prefix that it shares with a suffix that starts earlier. That suffix
is the nearest one before or after it in suffix order with a smaller position (Crochemore and Ilie,
2008). Wherever the LPF reaches ``min_length``, the bytes duplicate an earlier passage.

A corpus has too many suffixes for one task to sort, so they are partitioned. The first
``min_length`` bytes of a suffix are its *window*, and the window's minimizer (its minimum n-gram
hash) is its *anchor*. Equal windows have equal anchors, so partitioning by anchor loses no matches.
Consecutive suffixes usually share an anchor and are shuffled together as one *segment* of text.

1. Only the anchors are shuffled, to find the segments whose anchor occurs more than once.
2. Those segments are grouped by anchor and deduplicated, keeping the earliest. Skewed anchors are
   split further by window hash. Each task sorts its suffixes, computes their LPFs, and emits the
   windows that have no earlier match.
3. All remaining windows of those segments are removed from their documents.

Hashes are used only for partitioning. Matches are determined by comparing bytes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.functions.columns import column, sum_or_zero
from bedledger.llm.batches import (
    rebatch_by_bytes,
    flatten_to_bytes,
    concat_ranges,
    find_run_starts,
    rebatch_by_key,
)
from bedledger.operators.joins import balanced_join
from bedledger.scratch import ScratchDir
from bedledger.session import get_shuffle_partitions

# Maximum windows per segment, so that a bitmask of them fits in one long.
WINDOWS_PER_SEGMENT = 64
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Batch sizes that control per-task memory use. None of them affects the result.
BYTES_PER_BUCKET = 32 * 2**20
BYTES_PER_CHUNK = 8 * 2**20
BYTES_PER_STEP = 2**15
SEGMENTS_PER_STEP = 4000


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_length: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    suffixes_per_task: int = 250_000,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller integer id, or at a smaller offset in the same one.
    Matches may overlap, never span documents, and are evaluated against the original input. Returns
    one row per input row: the id, ``n_bytes``, the maximal removed ``spans`` (start, end) as UTF-8
    byte offsets, and the ``kept`` bytes. A span boundary may fall inside a multi-byte character;
    ``decode_kept_bytes`` drops such partial characters.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and all get its result.
    Other columns are ignored, and empty input produces an empty result.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    spark = docs.sparkSession
    scratch = ScratchDir(docs.sparkSession)
    doc_id = column(id_col).cast("long")
    text = F.coalesce(column(text_col), F.lit("")).cast("binary")
    rows = docs.select(
        doc_id.alias("id"), text.alias("text"), F.xxhash64(doc_id, text).alias("doc")
    )
    doc_sizes, total_bytes = scratch.measured_table(
        rows.select("doc", F.length("text").alias("size")), sum_or_zero("size")
    )
    num_buckets = max(
        math.ceil(total_bytes / BYTES_PER_BUCKET), get_shuffle_partitions(spark)
    )
    tasks = _DedupTasks(min_length, num_buckets, suffixes_per_task)

    candidates = scratch.table(
        rows.mapInArrow(tasks.anchors, _DedupTasks.ANCHORS)
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket_rows: tasks.repeated(bucket_rows), _DedupTasks.MARKS
        )
    )
    candidates_by_doc = scratch.table(
        candidates.groupBy("doc").agg(F.collect_set("number").alias("numbers"))
    )
    skewed_anchors = scratch.table(
        candidates.filter("parts > 1").select("anchor", "parts")
    )

    candidate_docs = balanced_join(
        rows, candidates_by_doc, ["doc"], sample_from=doc_sizes
    )
    first_occurrences = (
        _assign_segment_groups(
            candidate_docs.mapInArrow(tasks.segments, _DedupTasks.SEGMENTS),
            skewed_anchors,
            min_length,
        )
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(tasks.first_windows, _DedupTasks.FIRSTS)
        .groupBy("doc")
        .agg(F.collect_list(F.struct("id", "start", "windows")).alias("firsts"))
    )
    # Keep both joins against the texts in one query plan so that they reuse the same shuffle.
    match_results = candidates_by_doc.join(first_occurrences, "doc", "left")
    annotated_docs = balanced_join(
        rows, match_results, ["doc"], "left", sample_from=doc_sizes
    )
    return annotated_docs.mapInArrow(tasks.cut, _DedupTasks.RESULT).withColumnRenamed(
        "id", id_col
    )


def decode_kept_bytes(kept: Column) -> Column:
    """Decode the ``kept`` bytes as UTF-8, dropping partial characters left at span boundaries."""

    @F.arrow_udf("string")
    def decode_utf8(values: pa.Array) -> pa.Array:
        return pa.array(
            [value.as_py().decode(errors="ignore") for value in values], pa.string()
        )

    return decode_utf8(kept)


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes.

    Returns their indexes in suffix order, and the LCP array: the length of each suffix's longest
    common prefix with its predecessor.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{depth}").ravel())
    prefixes = prefixes[suffix_array]
    mismatches = np.ones((len(suffix_array), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :-1])
    return suffix_array, mismatches.argmax(axis=1)


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return LPF lengths by position from ``build_suffix_array`` output; 0 if < ``min_length``."""
    lcp_before = _lcp_with_previous_smaller(suffix_array, lcp, min_length)
    lcp_after = _lcp_with_previous_smaller(
        suffix_array[::-1], np.roll(lcp, -1)[::-1], min_length
    )[::-1]
    factors = np.empty_like(lcp)
    factors[suffix_array] = np.maximum(lcp_before, lcp_after)
    return factors


def _lcp_with_previous_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the previous smaller position, using pointer jumping."""
    previous = np.arange(len(suffix_array)) - 1
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp >= min_length)
    while len(active := active[suffix_array[previous[active]] > suffix_array[active]]):
        skipped = previous[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        previous[active] = previous[skipped]
        active = active[min_lcp[active] >= min_length]
    return np.where(min_lcp >= min_length, min_lcp, 0)


def _assign_segment_groups(
    segments: DataFrame, skewed_anchors: DataFrame, window_length: int
) -> DataFrame:
    """Add each segment's ``group`` and a bitmask of its ``windows`` that belong to that group."""
    segment = F.col("segment")
    positions = F.sequence(F.lit(1), F.length(segment) - window_length + 1)
    windows = F.transform(
        positions, lambda position: F.substring(segment, position, window_length)
    )
    partition_ids = F.transform(windows, lambda window: F.pmod(F.hash(window), "parts"))

    def to_mask_bit(partition_id: Column, position: Column) -> Column:
        return F.call_function(
            "shiftleft", (partition_id == F.col("part")).cast("long"), position
        )

    window_mask = F.aggregate(
        F.transform("homes", to_mask_bit),
        F.lit(0).cast("long"),
        lambda acc, bit: acc.bitwiseOR(bit),
    )
    return (
        segments.join(skewed_anchors, "anchor", "left")
        .withColumn("homes", F.when(F.col("parts").isNotNull(), partition_ids))
        .withColumn("part", F.explode_outer(F.array_distinct("homes")))
        .withColumns(
            {
                "group": F.xxhash64("anchor", "part"),
                "windows": F.coalesce(window_mask, F.lit(-1)),
            }
        )
        .select("group", "id", "doc", "start", "segment", "windows")
    )


class _Segments(NamedTuple):
    """Each segment's row in a batch, number within that row, and position in the flattened bytes.

    ``recurs`` is true if the anchor repeats within the segment, as in periodic text. The segment's
    windows may then match each other.
    """

    row: np.ndarray
    number: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray

    def take(self, selector: np.ndarray | slice) -> Self:
        return self._make(values[selector] for values in self)

    def numbered(self, numbers: pa.ListArray) -> Self:
        """Filter to the segments listed in their row's ``numbers``."""
        selected_keys = (
            pc.list_parent_indices(numbers).to_numpy() << 32
            | numbers.flatten().to_numpy()
        )
        is_selected = pc.is_in(
            pa.array(self.row << 32 | self.number), pa.array(selected_keys)
        )
        return self.take(is_selected.to_numpy(zero_copy_only=False))


@dataclass(frozen=True)
class _DedupTasks:
    """Executor-side deduplication steps. An anchor is a bucket id followed by 32 more hash bits."""

    length: int
    buckets: int
    suffixes_per_task: int

    ANCHORS = (
        "bucket long, entries array<struct<"
        "rest: int, doc: long, number: int, size: int, repeats: boolean>>"
    )
    MARKS = "doc long, number int, anchor long, parts long"
    SEGMENTS = "id long, doc long, start long, segment binary, anchor long"
    FIRSTS = "id long, doc long, start long, windows long"
    RESULT = "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit an entry for every segment, grouped by bucket.

        When segments in a chunk share an anchor, one representative goes to the anchor's bucket
        with their total size. The others are already known to repeat, so they can go to any bucket.
        """
        for chunk in rebatch_by_bytes(batches, "text", BYTES_PER_CHUNK):
            segments = self._cut_up(*flatten_to_bytes(chunk["text"]))
            order = np.argsort(segments.anchor)
            starts = find_run_starts(segments.anchor[order])
            representatives = order[starts]
            doc_hashes = chunk["doc"].to_numpy()[segments.row]
            shuffle_key = doc_hashes % self.buckets << 32
            size = np.zeros(len(order), np.int32)
            shuffle_key[representatives] = segments.anchor[representatives]
            size[representatives] = np.add.reduceat(segments.size[order], starts)
            fields = {
                "rest": shuffle_key.astype(np.int32),
                "doc": doc_hashes,
                "number": segments.number.astype(np.int32),
                "size": size,
                "repeats": (size != segments.size) | segments.recurs,
            }
            order = np.argsort(shuffle_key >> 32, kind="stable")
            starts = find_run_starts(buckets := shuffle_key[order] >> 32)
            entries = pa.record_batch(fields).take(order).to_struct_array()
            bucket_entries = pa.ListArray.from_arrays(
                np.append(starts, len(order)), entries
            )
            yield pa.record_batch(
                {"bucket": buckets[starts], "entries": bucket_entries}
            )

    def repeated(self, bucket_rows: pa.Table) -> pa.Table:
        """Return the candidates in one bucket: the segments whose anchor repeats.

        One row per anchor carries the anchor's partition count in ``parts``.
        """
        entries = pa.Table.from_struct_array(pc.list_flatten(bucket_rows["entries"]))
        entries = entries.take(np.argsort(entries["rest"].to_numpy()))
        low_bits = entries["rest"].to_numpy().view(np.uint32).astype(np.int64)
        starts = find_run_starts(low_bits)
        counts = np.diff(starts, append=len(low_bits))
        num_partitions = np.zeros(len(low_bits), np.int64)
        sizes = np.add.reduceat(entries["size"].to_numpy(), starts, dtype=np.int64)
        num_partitions[starts] = sizes // self.suffixes_per_task + 1
        anchor = pa.array(
            bucket_rows["bucket"][0].as_py() << 32 | low_bits, mask=num_partitions < 2
        )
        fields = {name: entries[name] for name in ("doc", "number")}
        fields |= {"anchor": anchor, "parts": num_partitions}
        return pa.table(fields).filter(
            np.repeat(counts > 1, counts) | entries["repeats"].to_numpy()
        )

    def segments(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit the bytes and positions of the candidate segments."""
        for chunk in rebatch_by_bytes(batches, "text", BYTES_PER_CHUNK):
            data, offsets = flatten_to_bytes(chunk["text"])
            candidates = self._cut_up(data, offsets).numbered(chunk["numbers"])
            fields = {
                "id": chunk["id"].take(candidates.row),
                "doc": chunk["doc"].take(candidates.row),
                "start": candidates.start - offsets[candidates.row],
                "segment": _extract_substrings(
                    data, candidates.start, candidates.size + self.length - 1
                ),
                "anchor": candidates.anchor,
            }
            yield from _keep_first_occurrences(pa.table(fields), "segment").to_batches(
                10 * SEGMENTS_PER_STEP
            )

    def first_windows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit the segments containing first-occurrence windows, with a bitmask of those windows."""
        for chunk in rebatch_by_key(batches, "group", SEGMENTS_PER_STEP):
            rows = _keep_first_occurrences(pa.table(chunk), "segment", "windows")
            data, offsets = flatten_to_bytes(rows["segment"].combine_chunks())
            window_masks = rows["windows"].to_numpy() & _full_window_masks(
                np.diff(offsets) - self.length + 1
            )
            row, position = np.nonzero(
                window_flags := _unpack_window_masks(window_masks)
            )
            suffix_array, lcp = build_suffix_array(
                data, offsets[row] + position, self.length
            )
            window_flags[row, position] = (
                longest_previous_factors(suffix_array, lcp, self.length) == 0
            )
            first_masks = np.packbits(window_flags, bitorder="little").view(np.int64)
            result = rows.select(["id", "doc", "start"]).append_column(
                "windows", pa.array(first_masks)
            )
            yield from result.filter(first_masks != 0).to_batches()

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Remove all windows of the candidate segments except first occurrences."""
        for chunk in rebatch_by_bytes(batches, "text", BYTES_PER_CHUNK // 8):
            data, offsets = flatten_to_bytes(chunk["text"])
            row, start, end = self._later_spans(chunk, data, offsets)
            run_lengths = np.diff(
                np.column_stack([start, end]).ravel(), prepend=0, append=len(data)
            )
            kept_bytes = data[
                np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
            ]
            span_offsets = np.searchsorted(row, np.arange(len(offsets)))
            cumulative_removed = np.append(0, np.cumsum(end - start))[span_offsets]
            spans = pa.record_batch(
                {"start": start - offsets[row], "end": end - offsets[row]}
            )
            result = {
                "id": chunk["id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(
                    span_offsets, spans.to_struct_array()
                ),
                "kept": _to_binary_array(kept_bytes, offsets - cumulative_removed),
            }
            yield pa.record_batch(result)

    def _later_spans(
        self, chunk: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        candidates = self._cut_up(data, offsets).numbered(chunk["numbers"])
        duplicate_masks = _full_window_masks(candidates.size)
        row = pc.list_parent_indices(chunk["firsts"])
        first_occurrences = chunk["firsts"].flatten()
        # Guard against hash collisions: two documents may share a hash, but not the id as well.
        is_same_doc = pc.equal(
            first_occurrences.field("id").fill_null(0),
            chunk["id"].take(row).fill_null(0),
        )
        row = row.filter(is_same_doc).to_numpy()
        first_occurrences = first_occurrences.filter(is_same_doc)
        segment = np.searchsorted(
            candidates.start, offsets[row] + first_occurrences.field("start").to_numpy()
        )
        np.bitwise_and.at(
            duplicate_masks, segment, ~first_occurrences.field("windows").to_numpy()
        )

        segment, position = np.nonzero(_unpack_window_masks(duplicate_masks))
        row = candidates.row[segment]
        start = candidates.start[segment] + position
        is_span_start = (np.diff(row, prepend=-1) != 0) | (
            np.diff(start, prepend=0) > self.length
        )
        return (
            row[is_span_start],
            start[is_span_start],
            start[np.roll(is_span_start, -1)] + self.length,
        )

    def _cut_up(self, data: np.ndarray, offsets: np.ndarray) -> _Segments:
        """Split each text into segments: runs of consecutive windows with the same anchor."""
        change_points, hashes, recurrences = _find_minimizers(data, self.length)
        window_ends = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        boundaries = np.sort(np.concatenate([change_points, offsets, window_ends]))
        start, size = boundaries[:-1], np.diff(boundaries)
        start, size = start[size > 0], size[size > 0]
        row = np.searchsorted(offsets, start, "right") - 1
        # Runs that extend past the end of a text yield no segments; periodic runs can yield several.
        segment_counts = np.where(
            start < window_ends[row], -(-size // WINDOWS_PER_SEGMENT), 0
        )
        run = np.repeat(np.arange(len(start)), segment_counts)
        offset_in_run = (
            concat_ranges(np.zeros_like(segment_counts), segment_counts)
            * WINDOWS_PER_SEGMENT
        )
        row, start = row[run], start[run] + offset_in_run
        hashes = hashes[np.searchsorted(change_points, start, "right") - 1]
        anchor = (
            (hashes ^ hashes >> 32)
            * HASH_MULTIPLIER
            % np.uint64((self.buckets << 32) - 1)
        )
        number = (
            np.arange(len(row)) - np.searchsorted(row, np.arange(len(offsets)))[row]
        )
        size = np.minimum(size[run] - offset_in_run, WINDOWS_PER_SEGMENT)
        recurs = np.searchsorted(recurrences, start + size) > np.searchsorted(
            recurrences, start, "right"
        )
        return _Segments(row, number, start, size, anchor.view(np.int64), recurs)


def _find_minimizers(data: np.ndarray, window_length: int) -> list[np.ndarray]:
    """Return the window positions where the minimizer changes, its new values, and where it recurs."""
    num_ngrams = min(WINDOWS_PER_SEGMENT, math.ceil(window_length * 2 / 3))
    ngram_length = window_length - num_ngrams + 1
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data), "<u8", padded, strides=1)
    change_points, minimizers, recurrences = (
        [np.empty(0, dtype)] for dtype in (np.int64, np.uint64, np.int64)
    )
    for start in range(0, len(data) - window_length + 1, BYTES_PER_STEP):
        # Blocks overlap by one window to detect a minimizer change at the block boundary.
        block_start = max(start - 1, 0)
        block = words[block_start : start + BYTES_PER_STEP + window_length - 1].copy()
        if ngram_length < 8:
            block <<= 64 - 8 * ngram_length
        min_hashes = np.zeros(len(block) - ngram_length + 1, np.uint64)
        for shift in (*range(0, ngram_length - 8, 8), max(ngram_length - 8, 0)):
            min_hashes ^= block[shift : shift + len(min_hashes)]
            min_hashes *= HASH_MULTIPLIER
        incoming_hashes = min_hashes[num_ngrams:]
        covered = 1
        while shift := min(covered, num_ngrams - covered):
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
            covered = covered + shift
        run_starts = find_run_starts(min_hashes)[start - block_start :]
        change_points.append(block_start + run_starts)
        minimizers.append(min_hashes[run_starts])
        repeat_positions = np.flatnonzero(incoming_hashes == min_hashes[:-1])
        recurrences.append(block_start + 1 + repeat_positions)
    return [
        np.concatenate(arrays) for arrays in (change_points, minimizers, recurrences)
    ]


def _keep_first_occurrences(rows: pa.Table, *keys: str) -> pa.Table:
    """Deduplicate rows by ``keys``, keeping the first occurrence in corpus order."""
    rows = rows.sort_by([(name, "ascending") for name in ("id", "doc", "start")])
    ranked = rows.select(keys).append_column("rank", pa.array(np.arange(len(rows))))
    min_ranks = ranked.group_by(keys, use_threads=False).aggregate([("rank", "min")])
    return rows.take(np.sort(min_ranks["rank_min"].to_numpy()))


def _full_window_masks(sizes: np.ndarray) -> np.ndarray:
    """Return bitmasks that select the first ``sizes`` windows."""
    return (~np.uint64(0) >> (WINDOWS_PER_SEGMENT - sizes).astype(np.uint64)).view(
        np.int64
    )


def _unpack_window_masks(masks: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(masks.view(np.uint8), bitorder="little")
    return bits.view(bool).reshape(-1, WINDOWS_PER_SEGMENT)


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    max_length = lengths.max(initial=1)
    windows = sliding_window_view(
        np.append(data, np.zeros(max_length, np.uint8)), max_length
    )
    index_batches = np.array_split(
        np.arange(len(starts)), len(starts) // SEGMENTS_PER_STEP + 1
    )
    chunks = [
        windows[starts[batch]][np.arange(max_length) < lengths[batch, None]]
        for batch in index_batches
    ]
    return _to_binary_array(np.concatenate(chunks), np.append(0, np.cumsum(lengths)))


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
