"""String predicates, tokenization and case handling."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from bedledger.functions.columns import ColumnOrName, apply_sql_lambda, column

# Unicode whitespace. Stripping also removes the four ASCII separators, U+001C to U+001F.
WHITE_SPACE = r"\p{IsWhite_Space}"
STRIP_CHARS = WHITE_SPACE + r"\x1c-\x1f"
# Word characters: Unicode letters and digits.
WORD_CHARS = r"\p{L}\p{N}"


def lacks_substring(text: ColumnOrName, substring: str) -> Column:
    """Check that the text doesn't contain ``substring``. Null stays null, so filters drop it."""
    return ~column(text).contains(substring)


def lacks_suffix(text: ColumnOrName, suffix: str) -> Column:
    """Check that the text doesn't end with ``suffix``. Null stays null."""
    return ~column(text).endswith(suffix)


def split_text(text: ColumnOrName, separator: str = ",") -> Column:
    """Split at every occurrence of a literal separator, keeping empty tokens."""
    return F.split(column(text), re.escape(separator))


def strip_padding(text: ColumnOrName) -> Column:
    """Remove leading and trailing ``STRIP_CHARS``. ``trim`` only removes ASCII spaces."""
    return F.regexp_extract(
        column(text), f"(?s)[^{STRIP_CHARS}](?:.*[^{STRIP_CHARS}])?", 0
    )


def clean_tokens(tokens: ColumnOrName) -> Column:
    """Strip each token and drop empty ones, preserving order and duplicates."""
    return F.filter(
        F.transform(column(tokens), strip_padding), lambda token: token != ""
    )


def tokenize_delimited(text: ColumnOrName, separator: str = ",") -> Column:
    """Split a delimited string into stripped, non-empty tokens."""
    if len(separator) != 1:
        return clean_tokens(split_text(text, separator))
    escaped_sep = re.escape(separator)
    boundary_char = f"[^{escaped_sep}{STRIP_CHARS}]"
    return F.regexp_extract_all(
        column(text), F.lit(f"{boundary_char}(?:[^{escaped_sep}]*{boundary_char})?"), 0
    )


def or_default(tokens: ColumnOrName, default: str = "") -> Column:
    """Replace a null or empty array with ``[default]``."""
    non_empty_tokens = apply_sql_lambda(
        "tokens -> if(size(tokens) > 0, tokens, NULL)", tokens
    )
    return F.coalesce(non_empty_tokens, F.array(F.lit(default)))


def title_case(text: ColumnOrName) -> Column:
    """Capitalize each alphanumeric sequence: ``co-living`` becomes ``Co-Living``.

    Spark's ``initcap`` only starts a new word after a space, whereas SQL warehouses do so after
    any non-alphanumeric character.
    """

    def capitalize(segment: Column) -> Column:
        capitalized = F.concat(
            F.upper(F.left(segment, F.lit(1))), F.lower(F.substr(segment, F.lit(2)))
        )
        return F.when(segment.rlike(f"^[{WORD_CHARS}]"), capitalized).otherwise(segment)

    segments = F.regexp_extract_all(
        column(text), F.lit(f"[{WORD_CHARS}]+|[^{WORD_CHARS}]+"), 0
    )
    return F.array_join(F.transform(segments, capitalize), "")


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize case and whitespace for comparison, preserving accents."""
    return F.lower(F.trim(F.regexp_replace(column(text), f"{WHITE_SPACE}+", " ")))
