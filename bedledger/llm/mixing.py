"""Mix sources to target weights, using a subset sum to match token budgets precisely.

Each source is first repeated for as many full epochs as its target allows. For the remaining
budget, documents are counted by exact length, a bounded knapsack decides how many of each length to
select, and a seeded ordering picks them. The knapsack only sees lengths and counts, not documents.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.functions.columns import ColumnOrName, column, sum_or_zero
from bedledger.llm.rows import with_copy_index, row_key, take_rows
from bedledger.operators.joins import balanced_join, join_on
from bedledger.operators.sequence import with_sequence
from bedledger.scratch import materialize

# The knapsack allocates about this many tokens per source. The rest is first sampled proportionally
# across lengths, which keeps the DP table small and preserves the length distribution.
MAX_KNAPSACK_TOKENS = 100_000


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(column(text), F.lit(r"\S+")), F.lit(0)).cast(
        "long"
    )


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return (source, weight), assigning ``weights`` round-robin to sorted sources, null last."""
    source = F.col("source")
    sources = docs.select(
        column(source_col).alias("source"), F.lit(0).alias("all")
    ).distinct()
    ranked = with_sequence(
        materialize(sources), ["all"], [source.isNull(), source], number="rank"
    )
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", F.lit(list(map(float, weights)))[weight_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: ColumnOrName | None = None,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return each row's id, ``source``, ``size``, ``source_size``, ``target`` and ``repeats``.

    ``budget``, by default the sum of all sizes, is split across sources in proportion to
    ``weights`` (source, weight). Each target is capped at ``max_epochs`` times its source's size,
    and the excess is redistributed. ``size`` defaults to the word count of ``text``; a null or
    negative size counts as 0.

    Null is treated as a regular source. Sources without a positive weight and documents of size 0
    are excluded from the mix: their ``repeats`` is 0. Duplicate rows count as separate documents.
    The result depends on ``seed``, but not on input order or partitioning. Other columns are
    ignored, and empty input produces an empty plan.
    """
    doc_sizes = _select_document_sizes(docs, column(id_col), source_col, size)
    return _build_mix_plan(
        doc_sizes, weights, budget, max_epochs, seed
    ).withColumnRenamed("id", id_col)


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: ColumnOrName | None = None,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return the mixed corpus: full rows of ``docs``, repeated as described in ``plan_mix``."""
    doc_sizes = _select_document_sizes(docs, row_key(docs, id_col), source_col, size)
    copy_counts = (
        _build_mix_plan(doc_sizes, weights, budget, max_epochs, seed)
        .groupBy(F.col("id").alias("key"))
        .agg(F.count("*").alias("present"), F.sum("repeats").alias("copies"))
    )
    return take_rows(docs, id_col, copy_counts)


def select_counts_for_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each positive length to select to total about ``budget``.

    For budgets up to ``MAX_KNAPSACK_TOKENS``, the total is the closest achievable one, with ties
    going to the lower total.
    """
    selected, carry = np.zeros_like(counts), 0.0
    sample_fraction = max(0, budget - MAX_KNAPSACK_TOKENS) / int(lengths @ counts)
    order = np.random.default_rng(seed % 2**64).permutation(len(lengths)).tolist()
    for index in order:
        carry += sample_fraction * counts[index] * lengths[index]
        selected[index] = min(counts[index], carry // lengths[index])
        carry -= selected[index] * lengths[index]

    remaining_budget = budget - int(lengths @ selected)
    items = [
        (index, count)
        for index in order
        for count in _binary_split(
            int(
                min(
                    counts[index] - selected[index],
                    2 * remaining_budget // lengths[index],
                )
            )
        )
    ]
    for item_index in _find_nearest_subset_sum(
        [int(lengths[index]) * count for index, count in items], remaining_budget
    ):
        index, count = items[item_index]
        selected[index] += count
    return selected


def _binary_split(count: int) -> Iterator[int]:
    """Yield 1, 2, 4, ... and a remainder, whose subset sums cover every number up to ``count``."""
    chunk_size = 1
    while count > 0:
        yield min(chunk_size, count)
        count = count - chunk_size
        chunk_size = chunk_size * 2


def _find_nearest_subset_sum(weights: Sequence[int], target: int) -> Iterator[int]:
    """Yield the indexes of the subset of ``weights`` whose sum is closest to ``target``."""
    reachable = np.zeros(2 * target + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    for index, weight in enumerate(weights):
        if reachable[target]:
            break
        new_sums = np.flatnonzero(reachable[:-weight] > reachable[weight:]) + weight
        reachable[new_sums], backpointers[new_sums] = True, index
    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - target).argmin()]
    while total:
        yield backpointers[total]
        total -= weights[backpointers[total]]


def _select_document_sizes(
    docs: DataFrame, id_expr: Column, source_col: str, size: ColumnOrName | None
) -> DataFrame:
    size = word_count("text") if size is None else column(size).cast("long")
    doc_sizes = docs.select(id_expr, column(source_col), F.greatest(size, F.lit(0)))
    return with_copy_index(doc_sizes.toDF("id", "source", "size"))


def _build_mix_plan(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: float | None,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    bucket_keys = ["source", "size"]
    counts = materialize(
        doc_sizes.groupBy(*bucket_keys).agg(F.count("*").alias("count"))
    )
    targets = _compute_source_targets(counts, weights, budget, max_epochs)
    length_buckets = join_on(counts, targets, ["source"], nulls_match=True)
    length_buckets = length_buckets.withColumns(
        {name: F.lit(0).cast("long") for name in ("epochs", "quota")}
    )
    # A source with n tokens has fewer than sqrt(2n) distinct lengths, so it fits in a single task.
    quotas = length_buckets.groupBy("source").applyInArrow(
        lambda rows: _with_quotas(rows, seed), length_buckets.schema.toNullable()
    )

    order = [F.xxhash64(F.lit(seed).cast("long"), "id", "copy"), "id", "copy"]
    ranked = with_sequence(doc_sizes, bucket_keys, order, number="rank")
    join = partial(balanced_join, nulls_match=True, sample_from=doc_sizes)
    repeats = F.col("epochs") + (F.col("rank") <= F.col("quota")).cast("long")
    return join(ranked, materialize(quotas), bucket_keys).select(
        "id", "source", "size", "source_size", "target", repeats.alias("repeats")
    )


def _compute_source_targets(
    counts: DataFrame, weights: DataFrame, budget: float | None, max_epochs: float
) -> DataFrame:
    """Compute each source's token target by water-filling.

    Increases the tokens per unit of weight until the uncapped sources use the remaining budget.
    """
    sizes = counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    sources = materialize(join_on(sizes, weights, ["source"], "left", nulls_match=True))
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight >= cap
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            sum_or_zero("source_size"),
            sum_or_zero(F.when(is_capped, cap)),
            sum_or_zero(F.when(~is_capped, weight)),
        ).first()
        remaining_budget = (total_tokens if budget is None else budget) - capped_tokens
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= tokens_per_weight
        ):
            target = F.least(weight * tokens_per_weight, cap)
            return sources.select("source", "source_size", target.alias("target"))
        tokens_per_weight = remaining_budget / uncapped_weight


def _with_quotas(length_buckets: pa.Table, seed: int) -> pa.Table:
    """Populate ``epochs`` and ``quota`` for the length buckets of a single source."""
    length_buckets = length_buckets.sort_by("size")
    lengths = length_buckets["size"].to_numpy()
    counts = length_buckets["count"].to_numpy()
    epochs = np.zeros_like(counts)
    quota = np.zeros_like(counts)
    is_nonempty = lengths > 0
    if is_nonempty.any():
        target = length_buckets["target"][0].as_py()
        source_size = length_buckets["source_size"][0].as_py()
        epochs[is_nonempty], remainder = divmod(round(target), source_size)
        quota[is_nonempty] = select_counts_for_budget(
            lengths[is_nonempty], counts[is_nonempty], remainder, seed
        )
    updated_columns = {"epochs": epochs, "quota": quota}
    return pa.table(
        {
            name: updated_columns.get(name, length_buckets[name])
            for name in length_buckets.column_names
        }
    )
