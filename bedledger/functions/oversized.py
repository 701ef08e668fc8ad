"""Rewrite valid JSON that exceeds the limits of Spark's parser so that it can be parsed.

The parser rejects 1,000 levels of nesting, 1,000-digit numbers and very long keys. Such input is
tokenized, then validated and re-serialized by a stack-based state machine that folds over the
tokens. Beyond ``MAX_RETAINED_DEPTH``, nested arrays are flattened into their parent array, and
object fields containing an array or object become null. Array elements therefore keep their order
and their scalar fields at any depth. Long numbers are rounded to the nearest double, and long keys
are replaced with their MD5 hash.
"""

from collections.abc import Iterator
from itertools import product

MAX_RETAINED_DEPTH = 100
# Documents and tokens shorter than this cannot exceed any parser limit.
MIN_OVERSIZED_BYTES = 990
# Buffer the output in chunks of this size to avoid copying all of it for every token.
CHUNK_BYTES = 4096

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
_TOKEN_PATTERN = rf"{_STRING_PATTERN}|{_NUMBER_PATTERN}|true|false|null|[^ \t\r\n]"

# The stack is encoded as a string. Its first character is the expected next token type.
VALUE, VALUE_OR_END, NAME, NAME_OR_END, COLON, COMMA_OR_END = "vVnNce"
# One character follows for each open container, innermost first, then one for the top level.
ARRAY, OBJECT, SPLICED_ARRAY, DROPPED_ARRAY, DROPPED_OBJECT, OUTSIDE = CONTAINERS = (
    "AOSao."
)
# Placeholders for any string and any other scalar in the transition tables.
STRING, SCALAR = '0"', "0"


def _generate_transitions(
    container: str, is_deep: bool
) -> Iterator[tuple[str, str, str, str | None]]:
    """Yield a container's valid transitions as (expected, token, new top, replacement text).

    The new top replaces the first two characters of the stack.
    """
    if container in (DROPPED_ARRAY, DROPPED_OBJECT) or (
        is_deep and container == OBJECT
    ):
        child_array = DROPPED_ARRAY
        child_object = DROPPED_OBJECT
        bracket_text = "null"
        brace_text = "null"
    elif is_deep:
        child_array = SPLICED_ARRAY
        child_object = OBJECT
        bracket_text = ""
        brace_text = None
    else:
        child_array = ARRAY
        child_object = OBJECT
        bracket_text = None
        brace_text = None
    for expected in (VALUE, VALUE_OR_END):
        yield expected, STRING, COMMA_OR_END + container, None
        yield expected, SCALAR, COMMA_OR_END + container, None
        yield expected, "[", VALUE_OR_END + child_array + container, bracket_text
        yield expected, "{", NAME_OR_END + child_object + container, brace_text
    if container in (OBJECT, DROPPED_OBJECT):
        yield NAME, STRING, COLON + container, None
        yield NAME_OR_END, STRING, COLON + container, None
        yield NAME_OR_END, "}", COMMA_OR_END, None
        yield COLON, ":", VALUE + container, None
        yield COMMA_OR_END, ",", NAME + container, None
        yield COMMA_OR_END, "}", COMMA_OR_END, None
    elif container != OUTSIDE:
        yield COMMA_OR_END, ",", VALUE + container, None
        yield COMMA_OR_END, "]", COMMA_OR_END, (
            "" if container == SPLICED_ARRAY else None
        )
        yield VALUE_OR_END, "]", COMMA_OR_END, (
            "null" if container == SPLICED_ARRAY else None
        )


def _build_transition_lookups() -> list[str]:
    """Build SQL lookups for the new stack top and the token's replacement (null if none).

    Encoding the transitions as two constant maps keeps the plan small for jobs that read JSON.
    """
    top_entries, replacement_entries = [], []
    for container, is_deep in product(CONTAINERS, (0, 1)):
        for expected, token, new_top, replacement in _generate_transitions(
            container, bool(is_deep)
        ):
            lookup_key = f"{expected}{container}{is_deep}{token}"
            top_entries.append(f"{lookup_key}={new_top}")
            if container in (DROPPED_ARRAY, DROPPED_OBJECT):
                replacement_entries.append(f"{lookup_key}=")
            elif replacement is not None:
                replacement_entries.append(f"{lookup_key}={replacement}")
    lookup_key = rf"""concat(
        substr(state.stack, 1, 2),
        if(octet_length(state.stack) > {MAX_RETAINED_DEPTH + 1}, '1', '0'),
        regexp_replace(token, r'(?s)(").+|..+|\d', '0$1')
    )"""
    return [
        f"str_to_map('{' '.join(table)}', ' ', '=')[{lookup_key}]"
        for table in (top_entries, replacement_entries)
    ]


_NEW_TOP, _REPLACEMENT = _build_transition_lookups()
_SHORTEN_TOKEN_SQL = f"""CASE
    WHEN octet_length(token) < {MIN_OVERSIZED_BYTES} THEN token
    WHEN state.stack RLIKE '^[{NAME}{NAME_OR_END}]' THEN concat('"', md5(token), '"')
    ELSE replace(string(try_cast(token AS double)), 'Infinity', '1e999')
END"""
_IS_CHUNK_FULL_SQL = f"octet_length(state.piece) > {CHUNK_BYTES}"

# SQL that rewrites ``text`` to fit the parser's limits. Returns null for short or invalid JSON.
SANITIZE_JSON_SQL = f"""CASE WHEN octet_length(text) >= {MIN_OVERSIZED_BYTES} THEN aggregate(
    regexp_extract_all(text, r'{_TOKEN_PATTERN}', 0),
    struct('{VALUE}{OUTSIDE}' AS stack, '' AS written, '' AS piece),
    (state, token) -> struct(
        {_NEW_TOP} || substr(state.stack, 3) AS stack,
        if({_IS_CHUNK_FULL_SQL}, state.written || state.piece, state.written) AS written,
        if({_IS_CHUNK_FULL_SQL}, '', state.piece) || coalesce({_REPLACEMENT}, {_SHORTEN_TOKEN_SQL}, token) AS piece
    ),
    state -> if(state.stack = '{COMMA_OR_END}{OUTSIDE}', state.written || state.piece, NULL)
) END"""
