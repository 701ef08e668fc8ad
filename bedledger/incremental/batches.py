"""Split the unprocessed rows of an append-only table into batches.

A ledger records the batch assigned to each ID before that batch is applied. This ensures that
late-arriving rows are picked up, and that a batch retried after a failure contains the same rows.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from bedledger.functions.columns import column
from bedledger.functions.times import epoch_micros
from bedledger.operators.joins import apply_bloom_filter
from bedledger.sinks.snapshot import Snapshot


def plan_batches(
    df: DataFrame,
    key_col: str,
    range_col: str,
    ledger: Snapshot,
    num_batches: int,
    after: int | None = None,
) -> None:
    """Add new ``key_col`` values to the ledger, in up to ``num_batches`` equal ``range_col`` ranges.

    Only those two columns are read. Batch IDs continue from the ledger's last ID or from
    ``after``, whichever is greater.
    """
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    is_timestamp = isinstance(df.schema[range_col].dataType, TimestampNTZType)
    new_df = df.select(
        key_col,
        (epoch_micros if is_timestamp else column)(range_col)
        .cast("double")
        .alias("_at"),
    )
    write_ledger = ledger.replace
    last_batch_id = after or 0
    if ledger.is_current():
        write_ledger = ledger.append
        last_batch_id = max(last_batch_id, ledger.position())
        new_df = new_df.join(ledger.read(), key_col, "left_anti")
    min_value, max_value = new_df.agg(F.min("_at"), F.max("_at")).first()
    if max_value is not None:
        num_batches = int(min(num_batches, max_value - min_value + 1))
        range_index = F.floor(
            (F.col("_at") - min_value) / (max_value - min_value or 1) * num_batches
        )
        batch_id = last_batch_id + 1 + F.least(range_index, F.lit(num_batches - 1))
        write_ledger(
            new_df.select(key_col, batch_id.alias("batch")), last_batch_id + num_batches
        )


def iter_pending_batches(
    df: DataFrame, ledger: Snapshot, last_applied: int | None
) -> Iterator[tuple[DataFrame, int]]:
    """Yield (DataFrame, batch ID) for each batch in the ledger after ``last_applied``."""
    if not ledger.is_current():
        return
    for batch_id in range((last_applied or 0) + 1, ledger.position() + 1):
        ids_df = ledger.read().filter(F.col("batch") == batch_id).drop("batch")
        yield apply_bloom_filter(df, ids_df, ids_df.columns).join(
            ids_df, ids_df.columns, "left_semi"
        ), batch_id
