"""Tolerant JSON parsing into Spark's variant type."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from bedledger.functions.columns import ColumnOrName, apply_sql_lambda, column
from bedledger.functions.oversized import SANITIZE_JSON_SQL

# Pre-check on the start and end of a JSON value. It rejects most truncated JSON and plain text,
# which is far cheaper than letting the parser raise an exception for them.
_JSON_SHAPE_PATTERN = (
    r'(?s)\A\s*+(?:\[.*\]|\{.*\}|".*"|[-\d]\S*+|true|false|null)\s*+\z'
)

# SQL that parses ``text`` into a variant. Spark's parser ignores anything after the first value,
# so the text is parsed as ``[text, checksum]`` and accepted only if the second element equals the
# checksum. Rejected text may be valid but exceed the parser's limits, so it is sanitized and retried.
PARSE_JSON_SQL = f"""
    CASE WHEN text RLIKE r'{_JSON_SHAPE_PATTERN}' THEN coalesce(
        try_variant_get(
            get(filter(
                array(try_parse_json('[' || text || ',' || CAST(xxhash64(text) AS string) || ']')),
                pair -> try_variant_get(pair, '$[1]', 'long') = xxhash64(text)
            ), 0),
            '$[0]'
        ),
        try_parse_json({SANITIZE_JSON_SQL})
    ) END
"""

# SQL that returns the JSON type of the variant ``value``.
_JSON_TYPE_SQL = """
    transform(array(substring_index(schema_of_variant(value), '<', 1)), type -> CASE
        WHEN type IN ('OBJECT', 'ARRAY', 'STRING', 'BOOLEAN') THEN lower(type)
        WHEN type = 'VOID' THEN 'null'
        WHEN type IS NOT NULL THEN 'number'
    END)[0]
"""


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key. Spark only offers this as a session setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_document(text: ColumnOrName) -> Column:
    """Parse text containing exactly one JSON value into a variant. Return null for anything else.

    Variants don't support 1,000 levels of nesting, so such input is flattened (see ``oversized``).
    """
    allow_duplicate_json_keys(SparkSession.active())
    return apply_sql_lambda(f"text -> {PARSE_JSON_SQL}", text)


def json_type_of(value: ColumnOrName) -> Column:
    """Return 'object', 'array', 'string', 'boolean', 'null' or 'number'. SQL null stays null."""
    return apply_sql_lambda(f"value -> {_JSON_TYPE_SQL}", value)


def document_shape(text: ColumnOrName) -> Column:
    """Classify the structure of a JSON string, e.g. as 'object_array', 'scalar' or 'malformed'."""
    types_sql = f"""value -> struct(
        {_JSON_TYPE_SQL} AS own,
        array_distinct(transform(try_cast(value AS array<variant>), value -> {_JSON_TYPE_SQL})) AS inside
    )"""
    shape_sql = """kinds -> CASE
        WHEN kinds.own IS NULL THEN 'malformed'
        WHEN kinds.own IN ('string', 'object') THEN kinds.own
        WHEN kinds.own != 'array' THEN 'scalar'
        WHEN size(kinds.inside) = 0 THEN 'empty_array'
        WHEN kinds.inside = array('object') THEN 'object_array'
        WHEN kinds.inside = array('string') THEN 'string_array'
        ELSE 'mixed_array'
    END"""
    shape = apply_sql_lambda(
        shape_sql, apply_sql_lambda(types_sql, parse_json_document(text))
    )
    return F.when(column(text).isNull(), "missing").otherwise(shape)
