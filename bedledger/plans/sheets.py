"""Detect cell values that a spreadsheet would alter or display incorrectly.

Exports do not sanitize values, so run this audit before sharing one.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.functions.columns import all_matching_names, quoted
from bedledger.functions.text import strip_padding
from bedledger.operators.relational import stack

# Maximum number of characters per cell in common spreadsheet applications.
MAX_CELL_LENGTH = 32_767
# Prefixes that make a cell evaluate as a formula. Excludes a lone dash and negative numbers.
FORMULA_PATTERN = r"\A(?:[=+@]|-(?![\d.]*\z))"
# Digit strings that lose leading zeros or precision when parsed as numbers.
LOSSY_NUMBER_PATTERN = r"\A(?:0\d+|\d{16,})\z"


def audit_cell_risks(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Count cells per report, string column and risk, with the minimum value as an example."""

    def unpivot_string_columns(report_name: str, df: DataFrame) -> DataFrame:
        string_columns = [
            quoted(name) for name, dtype in df.dtypes if dtype == "string"
        ]
        return df.unpivot([], string_columns, "column_name", "cell").withColumn(
            "report", F.lit(report_name)
        )

    cell = F.col("cell")
    risk_conditions = {
        "formula": cell.rlike(FORMULA_PATTERN),
        "lossy_number": cell.rlike(LOSSY_NUMBER_PATTERN),
        "too_long": F.length(cell) > MAX_CELL_LENGTH,
        "line_break": cell.contains("\n") | cell.contains("\r"),
        "hidden_padding": strip_padding(cell) != cell,
    }
    return (
        stack(
            *[
                unpivot_string_columns(report_name, df)
                for report_name, df in reports.items()
            ]
        )
        .withColumn("risk", F.explode(all_matching_names(risk_conditions)))
        .groupBy("report", "column_name", "risk")
        .agg(F.count("*").alias("cell_count"), F.min(cell).alias("example"))
    )
