"""Extract labels from label documents and derive report values from them.

A label document is the JSON saved by a form's multi-select field, normally
``[{"label": "Old Town", "value": "m1"}, ...]``. Labels are returned in document order, untrimmed and
including duplicates. A string yields itself, an object yields its non-null ``label`` field as a
string, and an array yields the labels of its elements recursively. Other values yield no labels.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from bedledger.functions.columns import ColumnOrName, apply_sql_lambda, column
from bedledger.functions.documents import PARSE_JSON_SQL, allow_duplicate_json_keys

LABEL_FIELD = "label"
ABSENT_PLACEHOLDER = "-"

# Fast path: most documents are a flat list of label/value objects without escape sequences. These
# are detected and extracted with regular expressions, at a third of the cost of parsing them.
_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_LABEL = f'"label": ?{_STRING_PATTERN}'
_VALUE = f'"value": ?{_STRING_PATTERN}'
_OPTION_PATTERN = rf"\{{(?:{_LABEL}, ?{_VALUE}|{_VALUE}, ?{_LABEL})\}}"
_PLAIN_DOCUMENT_PATTERN = rf"\A\[{_OPTION_PATTERN}(?:, ?{_OPTION_PATTERN})*+\]\z"
_PLAIN_LABEL_PATTERN = r'"label": ?"([^"]*)'

# The parser rounds integers longer than 38 digits, so such field values are quoted before parsing.
# The pattern skips string literals and other fields to reach the next long integer.
_SKIPPED_TEXT_PATTERN = (
    r'"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*+-?[1-9]\d{38,}+(?![.eE]))'
)
_LONG_INTEGER_PATTERN = rf"\G((?:{_SKIPPED_TEXT_PATTERN})*+:\s*+)(-?\d++)"
_QUOTE_LONG_INTEGERS_SQL = rf"""
    if(text RLIKE r'\d{{39}}', regexp_replace(text, r'{_LONG_INTEGER_PATTERN}', '$1"$2"'), text)
"""


def labels(text: ColumnOrName, field: str = LABEL_FIELD) -> Column:
    """Extract the labels from a JSON string. Null or malformed input yields an empty array."""
    regex_sql = f"regexp_extract_all(text, r'{_PLAIN_LABEL_PATTERN}')"
    return _extract_from_json_text(
        text, field, regex_sql, _build_traversal_sql(PARSE_JSON_SQL, "text", field)
    )


def extract_variant_labels(value: ColumnOrName, field: str = LABEL_FIELD) -> Column:
    """Extract the labels from a document that is already a variant."""
    return apply_sql_lambda(
        f"document -> {_build_traversal_sql('document', 'to_json(document)', field)}",
        value,
    )


def first_label(text: ColumnOrName, field: str = LABEL_FIELD) -> Column:
    """Return the label of a JSON array's first element if it is an object, otherwise null."""
    regex_sql = f"regexp_extract(text, r'{_PLAIN_LABEL_PATTERN}')"
    parser_sql = f"try_variant_get({PARSE_JSON_SQL}, '$[0]{_variant_path_segment(field)}', 'string')"
    return _extract_from_json_text(text, field, regex_sql, parser_sql)


def extract_column_labels(
    df: DataFrame, col_name: str, field: str = LABEL_FIELD
) -> Column:
    """Extract the labels from a column of ``df`` containing JSON strings or parsed values."""
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, StringType):
        allow_duplicate_json_keys(df.sparkSession)
        return labels(col_name, field)
    if _is_option_list(data_type, field):
        return F.coalesce(F.array_compact(column(col_name)[field]), F.array())
    return extract_variant_labels(_as_variant(column(col_name), data_type), field)


def extract_first_column_label(
    df: DataFrame, col_name: str, field: str = LABEL_FIELD
) -> Column:
    """Like ``first_label``, for a column of ``df`` containing JSON strings or parsed values."""
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, StringType):
        allow_duplicate_json_keys(df.sparkSession)
        return first_label(col_name, field)
    if _is_option_list(data_type, field):
        return F.get(column(col_name), 0)[field]
    return F.try_variant_get(
        _as_variant(column(col_name), data_type),
        f"$[0]{_variant_path_segment(field)}",
        "string",
    )


def join_labels(label_list: ColumnOrName, separator: str = ", ") -> Column:
    """Concatenate labels into a single string. An empty array yields ''."""
    return F.array_join(column(label_list), separator)


def has_label(label_list: ColumnOrName, label: str) -> Column:
    """Check for an exact match. Labels are not trimmed, case-folded or split."""
    return F.array_contains(column(label_list), label)


def flag_if_label(
    label_list: ColumnOrName, label: str, flag: str, default: str = ABSENT_PLACEHOLDER
) -> Column:
    """Return the literal ``flag`` if the label is present, otherwise ``default``."""
    return F.when(has_label(label_list, label), flag).otherwise(default)


def value_if_label(
    label_list: ColumnOrName,
    label: str,
    value: ColumnOrName,
    default: str = ABSENT_PLACEHOLDER,
) -> Column:
    """Return ``value`` as a string if the label is present, else ``default``. Nulls stay null."""
    return F.when(has_label(label_list, label), column(value).cast("string")).otherwise(
        default
    )


def _extract_from_json_text(
    text: ColumnOrName, field: str, regex_sql: str, parser_sql: str
) -> Column:
    """Evaluate ``regex_sql`` where the fast path applies, and fall back to ``parser_sql``."""
    allow_duplicate_json_keys(SparkSession.active())
    parser_sql = (
        f"transform(array({_QUOTE_LONG_INTEGERS_SQL}), text -> {parser_sql})[0]"
    )
    if field != LABEL_FIELD:
        return apply_sql_lambda(f"text -> {parser_sql}", text)
    return apply_sql_lambda(
        f"text -> if(text RLIKE r'{_PLAIN_DOCUMENT_PATTERN}', {regex_sql}, {parser_sql})",
        text,
    )


def _build_traversal_sql(document_sql: str, text: str, field: str) -> str:
    """Build SQL that flattens nested arrays one level at a time, then extracts the leaf labels.

    The number of opening brackets in the document's ``text`` bounds the number of iterations.
    """
    bracket_count_sql = (
        f"coalesce(octet_length({text}) - octet_length(replace({text}, '[')), 0)"
    )
    leaves_sql = f"""aggregate(
        array_repeat(0, {bracket_count_sql}),
        struct(array({document_sql}) AS nodes, true AS may_nest),
        (level, step) -> if(NOT level.may_nest, level, struct(
            flatten(transform(
                level.nodes, node -> coalesce(try_cast(node AS array<variant>), array(node))
            )) AS nodes,
            exists(level.nodes, node -> try_variant_get(node, '$[0]') IS NOT NULL) AS may_nest
        ))
    ).nodes"""
    label_sql = f"try_variant_get(leaf, '${_variant_path_segment(field)}')"
    return f"""array_compact(transform({leaves_sql}, leaf -> CASE
        WHEN {label_sql} IS NULL THEN if(schema_of_variant(leaf) = 'STRING', string(leaf), NULL)
        WHEN schema_of_variant({label_sql}) = 'BOOLEAN' THEN if(boolean({label_sql}), 'True', 'False')
        ELSE string({label_sql})
    END))"""


def _variant_path_segment(field: str) -> str:
    """Return the variant path segment that selects ``field``."""
    if not field or set(field) & set("\"'\\?"):
        raise ValueError(f"{field!r} can't be used as the name of a label member")
    return f'["{field}"]'


def _is_option_list(data_type: DataType, field: str) -> bool:
    return (
        isinstance(data_type, ArrayType)
        and isinstance(data_type.elementType, StructType)
        and field in data_type.elementType.names
        and isinstance(data_type.elementType[field].dataType, StringType)
    )


def _as_variant(document: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return F.to_variant_object(document)
    return document.cast("variant")
