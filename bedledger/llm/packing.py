"""Pack documents into training sequences of several allowed lengths.

Uses best-fit decreasing bin packing with variable bin sizes. Pieces are placed longest first, each
in the open sequence with the least space left afterwards, regardless of that sequence's length. If
none has space, a new sequence is opened at the length with the lowest cost per token. Finally, each
sequence is shrunk to the cheapest length that still holds its contents.

Pieces are hash-partitioned into groups, each packed by one task. A group is a random sample of the
corpus, so it packs as tightly as the full corpus would, and no source or set of duplicates can
cause skew.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.functions.columns import ColumnOrName, column
from bedledger.llm.rows import with_copy_index
from bedledger.llm.tokens import Tokenizer, token_ids
from bedledger.operators.joins import balanced_join
from bedledger.scratch import materialize

PLACEMENT_COLUMNS = ("sequence_id", "capacity", "offset")


def compute_training_costs(
    capacities: Sequence[int], overhead: float = 64, attention_span: float = 65_536
) -> dict[int, float]:
    """Return the cost, in tokens, of training on one sequence of each length.

    The cost is the token count plus a fixed ``overhead`` and a quadratic attention term, which
    equals the token count at a length of ``attention_span``.
    """
    return {
        length: overhead + length + length**2 / attention_span for length in capacities
    }


def plan_packing(
    docs: DataFrame,
    length: ColumnOrName,
    costs: Mapping[int, float],
    *,
    id_col: str = "doc_id",
    pieces_per_group: int = 20_000,
) -> DataFrame:
    """Assign every document's tokens to sequences. The keys of ``costs`` are the allowed lengths.

    Returns one row per piece: the id, ``copy``, ``token_start``, ``n_tokens``, ``sequence_id``, the
    sequence's ``capacity``, and the piece's ``offset`` in it. A document is split only if it
    exceeds the maximum sequence length, into full-length pieces and a remainder.

    A null, zero or negative ``length`` produces one empty piece with null placement columns. Rows
    with the same id and length are all packed, and numbered by ``copy``; the id may be null. Ties
    are broken by hash, so the plan doesn't depend on input order or partitioning. Other columns are
    ignored, and empty input produces an empty plan.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "costs must name at least one length, and all must be positive"
        )
    max_capacity = max(costs)
    token_count = F.col("tokens")
    lengths = docs.select(
        column(id_col), F.greatest(column(length).cast("long"), F.lit(0))
    )
    starts = F.sequence(
        F.lit(0).cast("long"),
        F.greatest(token_count - 1, F.lit(0)),
        F.lit(max_capacity),
    )
    pieces = (
        with_copy_index(lengths.toDF("id", "tokens"))
        .withColumn("token_start", F.explode(starts))
        .withColumn(
            "n_tokens", F.least(token_count - F.col("token_start"), F.lit(max_capacity))
        )
        .withColumn("draw", F.xxhash64("id", "tokens", "copy", "token_start"))
        .select("id", "copy", "token_start", "n_tokens", "draw")
    )
    num_groups = max(1, math.ceil(pieces.count() / pieces_per_group))

    def pack_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("n_tokens", "descending"), ("draw", "ascending")])
        sizes = [size for size in rows["n_tokens"].to_pylist() if size]
        bin_ids, offsets, capacities = pack_best_fit(sizes, costs)
        group_id = rows["group"][0].as_py()
        null_padding = [None] * (len(rows) - len(sizes))
        sequence_ids = [bin_id * num_groups + group_id for bin_id in bin_ids]
        placement = (sequence_ids, [capacities[bin_id] for bin_id in bin_ids], offsets)
        for name, values in zip(PLACEMENT_COLUMNS, placement):
            rows = rows.append_column(name, pa.array(values + null_padding, pa.int64()))
        return rows.drop_columns(["draw", "group"])

    output_template = pieces.drop("draw").withColumns(
        {name: F.lit(None).cast("long") for name in PLACEMENT_COLUMNS}
    )
    return (
        pieces.withColumn("group", F.pmod("draw", F.lit(num_groups)))
        .groupBy("group")
        .applyInArrow(pack_group, output_template.schema)
        .withColumnRenamed("id", id_col)
    )


def pack_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float],
    *,
    text_col: str = "text",
    pieces_per_group: int = 20_000,
) -> DataFrame:
    """Return the packed sequences: ``sequence_id``, ``capacity``, ``tokens`` and ``offsets``.

    ``tokens`` is not padded. ``offsets`` holds the start of each piece, for building an attention
    mask. Duplicate texts are tokenized once but packed once per row; null and empty texts are
    skipped.
    """
    texts = docs.select(column(text_col).alias("text")).filter("text != ''")
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    tokenized = texts.distinct().select(
        "digest", token_ids("text", tokenizer).alias("tokens")
    )
    encoded = materialize(tokenized.withColumn("length", F.size("tokens")))
    lengths = balanced_join(
        materialize(texts.drop("text")), encoded.drop("tokens"), ["digest"]
    )
    plan = plan_packing(
        lengths, "length", costs, id_col="digest", pieces_per_group=pieces_per_group
    )
    piece_tokens = F.slice(
        "tokens", (F.col("token_start") + 1).cast("int"), F.col("n_tokens").cast("int")
    )
    return (
        balanced_join(materialize(plan), encoded, ["digest"])
        .groupBy("sequence_id", "capacity")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("offset", piece_tokens.alias("tokens")))
            ).alias("pieces")
        )
        .withColumns(
            {"tokens": F.flatten("pieces.tokens"), "offsets": F.col("pieces.offset")}
        )
        .drop("pieces")
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack ``sizes``, which must be positive and in descending order, into bins.

    Returns each item's bin index, each item's offset, and each bin's capacity.
    """

    def choose_capacity(min_capacity: int, available_tokens: int) -> int:
        candidates = (length for length in sorted(costs) if length >= min_capacity)
        return min(
            candidates, key=lambda length: costs[length] / min(length, available_tokens)
        )

    bin_ids, offsets, loads = [], [], []
    free_spaces, bins_by_free_space = [], {}
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_fit_index = bisect_left(free_spaces, size)
        if best_fit_index < len(free_spaces):
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index], bins_by_free_space[free_space]
        else:
            free_space = choose_capacity(size, available_tokens=remaining_tokens)
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining_tokens -= size
        if free_space := free_space - size:
            if free_space not in bins_by_free_space:
                insort(free_spaces, free_space)
            bins_by_free_space.setdefault(free_space, []).append(bin_id)
    return (
        bin_ids,
        offsets,
        [choose_capacity(load, available_tokens=load) for load in loads],
    )
