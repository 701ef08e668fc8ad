"""Parse and validate the raw JSON lines of the rule feed into typed rule versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType, VariantType

from bedledger.functions.columns import first_matching_name
from bedledger.functions.documents import allow_duplicate_json_keys, parse_json_document
from bedledger.schemas import RULES_SCHEMA

# The only accepted timestamp format: 2025-01-08T09:30:00, with up to six fractional digits.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"

_PAYLOAD_SCHEMA = StructType(
    [StructField(name, VariantType()) for name in RULES_SCHEMA.names]
)
_NUMERIC_FIELDS = [
    field.name for field in RULES_SCHEMA if field.dataType == DoubleType()
]
_STRING_FIELDS = [name for name in RULES_SCHEMA.names if name not in _NUMERIC_FIELDS]


def parse_rule_feed(feed_df: DataFrame) -> DataFrame:
    """Parse the JSON ``payload`` column, adding ``reject_reason`` and the rule columns.

    The reason is the first failed check: 'malformed' (not a single JSON object), 'wrong_type' (a
    non-numeric percentage, or any other field that is not a string), 'no_id' or 'bad_time'.
    Accepted lines have a null reason and payload; rejected lines have null rule columns. Missing
    fields are treated as null and unknown fields are ignored. Supports batch and streaming
    DataFrames, and never fails on invalid input.
    """
    allow_duplicate_json_keys(feed_df.sparkSession)

    def validate_record(record: Column) -> Column:
        return F.struct(
            record.alias("_members"), _reject_reason(record).alias("reject_reason")
        )

    # The generator blocks predicate pushdown, so downstream filters don't re-parse the payload.
    parsed_columns = F.inline(
        F.transform(
            F.array(parse_json_document("payload").try_cast(_PAYLOAD_SCHEMA)),
            validate_record,
        )
    )
    cast_exprs = [
        f"if(reject_reason IS NULL, try_cast(_members.{name} AS {dtype}), NULL) AS {name}"
        for name, dtype in (
            (field.name, field.dataType.simpleString()) for field in RULES_SCHEMA
        )
    ]
    return (
        feed_df.select("*", parsed_columns)
        .selectExpr("*", *cast_exprs)
        .withColumn(
            "payload", F.when(F.col("reject_reason").isNotNull(), F.col("payload"))
        )
        .drop("_members")
    )


def get_accepted_lines(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid lines of a parsed feed, with ``extra_columns`` before the rule columns."""
    return parsed_df.filter(F.col("reject_reason").isNull()).select(
        *extra_columns, *RULES_SCHEMA.names
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with the columns needed to fix and replay them."""
    rejected_df = parsed_df.filter(F.col("reject_reason").isNotNull())
    return rejected_df.select("line_id", "received_at", "payload", "reject_reason")


def _reject_reason(record: Column) -> Column:
    def has_type_mismatch(field_names: list[str], type_pattern: str) -> Column:
        values = F.array(*[record[name] for name in field_names])
        return F.exists(
            values,
            lambda value: ~F.schema_of_variant(value).rlike(f"^(VOID|{type_pattern})"),
        )

    timestamp_str = record["updatedat"].try_cast("string")
    return first_matching_name(
        {
            "malformed": record.isNull(),
            "wrong_type": (
                has_type_mismatch(_STRING_FIELDS, "STRING")
                | has_type_mismatch(_NUMERIC_FIELDS, "BIGINT|DECIMAL|DOUBLE")
            ),
            "no_id": F.coalesce(record["id"].try_cast("string"), F.lit("")) == "",
            "bad_time": F.when(
                timestamp_str.rlike(TIMESTAMP_PATTERN),
                timestamp_str.try_cast("timestamp_ntz"),
            ).isNull()
            & timestamp_str.isNotNull(),
        }
    )
