"""Row-level reshaping: derive label columns and explode delimited text. Neither shuffles."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.functions.columns import column
from bedledger.functions.labels import flag_if_label, value_if_label
from bedledger.functions.text import tokenize_delimited


@dataclass(frozen=True)
class LabelColumn:
    """Spec for a column that is populated when ``label`` is present.

    It takes its value from the column named by ``value``, or from ``constant`` if ``value`` is None.
    """

    name: str
    label: str
    value: str | None = None
    constant: str | None = None

    def cell(self, labels_col: str) -> Column:
        if self.value is None:
            return flag_if_label(labels_col, self.label, self.constant)
        return value_if_label(labels_col, self.label, self.value)


def with_label_columns(
    df: DataFrame, labels_col: str, specs: Iterable[LabelColumn]
) -> DataFrame:
    """Add one column per entry in ``specs``. Labels without a spec are ignored."""
    return df.withColumns({spec.name: spec.cell(labels_col) for spec in specs})


def explode_delimited(
    df: DataFrame,
    col_name: str,
    separator: str = ",",
    default: str = "",
    number: str | None = None,
) -> DataFrame:
    """Explode a delimited string column in place, into one row per trimmed, non-empty token.

    Rows without tokens are kept and filled with ``default``. If ``number`` is given, a column of
    that name holds each token's 1-based position within its source row.
    """
    tokens = F.posexplode_outer(tokenize_delimited(col_name, separator)).alias(
        "_index", "_token"
    )
    token = F.coalesce("_token", F.lit(default)).alias(col_name)
    output_cols = [token if name == col_name else column(name) for name in df.columns]
    if number:
        output_cols.append((F.coalesce("_index", F.lit(0)) + 1).alias(number))
    return df.select("*", tokens).select(*output_cols)
