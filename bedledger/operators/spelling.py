"""Exact nearest-match search within edit distance 2 that avoids an all-pairs comparison.

Two edits affect at most two of a string's ``SEGMENTS`` segments, so a query and its match are
identical in all the others. Each choice of two segments to exclude yields a blocking key, and only
strings in the same block are compared (based on the segment filter of Li et al., VLDB 2011).

Strings that differ in only one place, such as numbered names, produce oversized blocks. For these,
the prefix and suffix common to the block's known strings are stripped and the remainder is
segmented again, until the blocks are small. Each iteration reduces a string to a third of its
length or less. Blocks hold hashes and ids; the strings are joined back for comparison.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.functions.columns import constant
from bedledger.operators.blocks import (
    TILE_ROWS,
    compute_block_sizes,
    join_within_blocks,
)
from bedledger.operators.joins import balanced_join
from bedledger.operators.relational import stack
from bedledger.scratch import ScratchDir
from bedledger.session import get_shuffle_partitions

MAX_EDIT_DISTANCE = 2
SEGMENTS = 6
# Maximum number of blocks per known string and per query string, respectively.
KNOWN_BLOCKS, SOUGHT_BLOCKS = 15, 195
# Above this length, stripping common affixes first is cheaper than comparing the full strings.
LONG_TEXT_LENGTH = 60


def find_nearest_spellings(
    queries_df: DataFrame,
    known_df: DataFrame,
    group_col: str,
    text_col: str,
    split_threshold: float = 1,
) -> DataFrame:
    """Match each distinct (group, text) in ``queries_df`` to the closest known string in its group.

    Adds ``suggestion`` and ``distance``, the Levenshtein distance between the lowercased strings in
    code points. Ties go to the string that sorts first. Both columns are null if there is no match
    within two edits. A block is split if it has more than ``split_threshold`` pairs per row that
    the split would generate; this setting does not affect results.
    """
    scratch = ScratchDir(queries_df.sparkSession)

    def assign_ids(texts_df: DataFrame) -> DataFrame:
        return scratch.table(
            texts_df.toDF("group", "text").withColumn(
                "id", F.monotonically_increasing_id()
            )
        )

    probes_df = assign_ids(queries_df.select(group_col, text_col))
    entries_df = assign_ids(known_df.select(group_col, text_col).dropna().distinct())
    candidates_df = scratch.table(
        _generate_candidates(probes_df, entries_df, split_threshold, scratch)
    )
    pairs_df = candidates_df.repartition(
        get_shuffle_partitions(candidates_df.sparkSession), "probe", "entry"
    )
    for name, texts_df in (("probe", probes_df), ("entry", entries_df)):
        texts_df = texts_df.toDF(f"{name}_group", f"{name}_text", name)
        pairs_df = balanced_join(pairs_df, texts_df, [name], sample_from=candidates_df)
    distance = _bounded_edit_distance(F.lower("probe_text"), F.lower("entry_text"))
    best_matches_df = (
        pairs_df.filter("probe_group = entry_group")
        .select(
            "probe", distance.alias("distance"), F.col("entry_text").alias("suggestion")
        )
        .groupBy(F.col("probe").alias("id"))
        .agg(
            F.expr(
                "min(struct(distance, suggestion)) FILTER (WHERE distance >= 0) AS best"
            )
        )
    )
    result_df = probes_df.join(best_matches_df, "id", "left")
    result_df = result_df.select("group", "text", "best.suggestion", "best.distance")
    return result_df.toDF(group_col, text_col, "suggestion", "distance")


def _generate_candidates(
    probes_df: DataFrame,
    entries_df: DataFrame,
    split_threshold: float,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the distinct (probe, entry) id pairs that share a block."""
    num_partitions = get_shuffle_partitions(probes_df.sparkSession)
    pending_sides = [
        texts_df.select(
            "id", F.xxhash64("group").alias("block"), F.lower("text").alias("folded")
        )
        for texts_df in (probes_df, entries_df)
    ]
    split_cost = SOUGHT_BLOCKS * F.col("left_rows") + KNOWN_BLOCKS * F.col("right_rows")
    # Any two strings of two characters are within two edits, so splitting them would prune nothing.
    should_split = (F.col("pairs") > split_threshold * split_cost) & (
        F.col("left_out") > MAX_EDIT_DISTANCE
    )
    is_large = F.greatest("left_rows", "right_rows") > TILE_ROWS
    finalized_sides, large_blocks = [], []
    while True:
        # Each string explodes into many rows, so repartition across all tasks even for small inputs.
        sides = [
            _with_blocking_keys(
                texts_df.repartition(num_partitions, "id"), max_length_delta
            )
            for texts_df, max_length_delta in zip(pending_sides, (MAX_EDIT_DISTANCE, 0))
        ]
        sizes_df, (oversized_count, total_count) = scratch.measured_table(
            compute_block_sizes(*sides, "block", "left_out").filter(
                should_split | is_large
            ),
            F.struct(F.count_if(should_split), F.count("*")),
        )
        if total_count > oversized_count:
            large_blocks.append(sizes_df.filter(~should_split))
        if not oversized_count:
            break
        oversized_df = sizes_df.filter(should_split)
        finalized_sides.append(
            [side.join(oversized_df, "block", "left_anti") for side in sides]
        )
        pending_sides = _strip_common_affixes(
            *[side.join(oversized_df, "block", "left_semi") for side in sides], scratch
        )

    left_df, right_df = (
        stack(*levels).select("block", F.col("id").alias(name))
        for name, *levels in zip(("probe", "entry"), sides, *finalized_sides)
    )
    return join_within_blocks(
        left_df, right_df, stack(*large_blocks) if large_blocks else None
    ).distinct()


def _strip_common_affixes(
    probes_df: DataFrame, entries_df: DataFrame, scratch: ScratchDir
) -> list[DataFrame]:
    """Strip the prefix and suffix common to each block's known strings from both DataFrames.

    A query string with an edit in either affix yields one row per possible affix boundary. Blocks
    with the same known strings are merged.
    """
    folded = F.col("folded")
    reversed_text = F.reverse("folded")
    affixes_df = scratch.table(
        entries_df.groupBy("block").agg(
            _common_prefix(F.min(folded), F.max(folded)).alias("head"),
            F.reverse(_common_prefix(F.min(reversed_text), F.max(reversed_text))).alias(
                "tail"
            ),
            F.bit_xor(F.xxhash64("id")).alias("members"),
        )
    )

    def explode_shifts(affix_matches: Column) -> Column:
        max_shift = F.when(affix_matches, 0).otherwise(MAX_EDIT_DISTANCE)
        return F.explode(F.sequence(-max_shift, max_shift))

    start = F.greatest(F.length("head") + F.col("head_shift"), F.lit(0))
    stripped_text = _folded_substring(
        start, F.length(folded) - F.length("tail") + F.col("tail_shift")
    )
    return [
        scratch.table(
            texts_df.join(affixes_df, "block")
            .withColumn("head_shift", explode_shifts(folded.startswith(F.col("head"))))
            .withColumn("tail_shift", explode_shifts(folded.endswith(F.col("tail"))))
            .filter(F.abs("head_shift") + F.abs("tail_shift") <= MAX_EDIT_DISTANCE)
            .select(
                "id", F.col("members").alias("block"), stripped_text.alias("folded")
            )
            .distinct()
        )
        for texts_df in (probes_df, entries_df)
    ]


def _common_prefix(left: Column, right: Column) -> Column:
    return F.left(left, _common_prefix_length(left, right))


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two strings, using binary search."""

    def extend_prefix(length: Column, power: Column) -> Column:
        candidate_length = length + F.pow(2, power).cast("int")
        prefix_matches = (candidate_length <= F.length(left)) & right.startswith(
            F.left(left, candidate_length)
        )
        return F.when(prefix_matches, candidate_length).otherwise(length)

    return F.aggregate(
        F.sequence(F.floor(F.log2(F.length(left) + 1)), F.lit(0)),
        F.lit(0),
        extend_prefix,
    )


def _bounded_edit_distance(left: Column, right: Column) -> Column:
    """Return the edit distance, or -1 if it exceeds ``MAX_EDIT_DISTANCE``.

    Spark's ``levenshtein`` takes quadratic time, so long strings have their common prefix and
    suffix stripped first.
    """

    def strip_prefix_and_reverse(texts: Column, _: Column) -> Column:
        start = _common_prefix_length(texts[0], texts[1]) + 1
        return F.transform(texts, lambda text: F.reverse(F.substr(text, start)))

    def compute_distance(texts: Column) -> Column:
        return F.levenshtein(texts[0], texts[1], MAX_EDIT_DISTANCE)

    strip_passes = F.array_repeat(
        F.lit(0), F.when(F.length(left) > LONG_TEXT_LENGTH, 2).otherwise(0)
    )
    return F.aggregate(
        strip_passes, F.array(left, right), strip_prefix_and_reverse, compute_distance
    )


def _with_blocking_keys(texts_df: DataFrame, max_length_delta: int) -> DataFrame:
    """Return one row per string and sub-block, keeping only the excluded segments in ``folded``.

    Segment boundaries are based on the known string's length, and ``left_out`` is the number of its
    characters in the excluded segments. Query strings enumerate every way the two excluded
    segments could have changed length, by up to ``max_length_delta`` characters in total.
    """
    length_deltas = range(-max_length_delta, max_length_delta + 1)
    layouts = [
        {"first": first, "second": second, "first_growth": a, "second_growth": b}
        for (first, second), a, b in product(
            combinations(range(SEGMENTS), 2), length_deltas, length_deltas
        )
        if abs(a) + abs(b) <= max_length_delta
    ]
    layout_schema = (
        "array<struct<first:int,second:int,first_growth:int,second_growth:int>>"
    )
    first, second = F.col("first"), F.col("second")
    first_delta = F.col("first_growth")
    total_delta = F.col("first_growth") + F.col("second_growth")
    known_length = F.col("length") - total_delta

    def get_segment_start(segment: Column) -> Column:
        return F.floor(known_length * segment / SEGMENTS).cast("int")

    boundaries = {
        "first_start": get_segment_start(first),
        "first_end": get_segment_start(first + 1) + first_delta,
        "second_start": get_segment_start(second) + first_delta,
        "second_end": get_segment_start(second + 1) + total_delta,
    }
    first_start, first_end, second_start, second_end = map(F.col, boundaries)
    key_parts = [
        _folded_substring(F.lit(0), first_start),
        _folded_substring(first_end, second_start),
        _folded_substring(second_end, F.col("length")),
    ]
    first_length = first_end - first_start
    second_length = second_end - second_start
    block_key = F.xxhash64("block", known_length, first, second, *key_parts)
    excluded_text = F.concat(
        _folded_substring(first_start, first_end),
        _folded_substring(second_start, second_end),
    )
    excluded_length = first_length + second_length - total_delta
    return (
        texts_df.withColumn("length", F.length("folded"))
        .select("*", F.inline(constant(layouts, layout_schema)))
        .withColumns(boundaries)
        .filter(F.least(known_length, first_length, second_length) >= 0)
        .select(
            "id",
            block_key.alias("block"),
            excluded_text.alias("folded"),
            excluded_length.alias("left_out"),
        )
    )


def _folded_substring(start: Column, end: Column) -> Column:
    """Return the substring of ``folded`` in the 0-based range [``start``, ``end``)."""
    return F.substr(F.col("folded"), start + 1, end - start)
