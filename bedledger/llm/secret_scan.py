"""Secret detection and redaction.

Fixed patterns detect key-like strings. In addition, any value in a credential context is scored by
the estimated number of guesses needed to crack it, which separates real passwords from
placeholders. Each row is scanned independently, so there is no shuffle and duplicates are kept.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.functions.columns import ColumnOrName, column
from bedledger.llm.guessing import GuessModel

# (kind, pattern, minimum length of the pattern's last capture group)
BASE_PATTERNS = (
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+))""",
        12,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 18),
    ("hex", r"([0-9a-f]{16,})", 16),
)

_CREDENTIAL_NAME_PATTERN = (
    r"(?i:(?:pass(?:word|wd|phrase|code)|_pass|pwd|secret|token"
    r"|(?:api|access|secret|private)[_ -]?key)(?:_base|_value|_?\d)?)"
)
_QUOTED_VALUE_PATTERN = "|".join(
    rf"{quote}((?:[^{quote}\\\n]|\\.)+\\?){quote}" for quote in "\"'`"
)
# In a query string or connection string, an unquoted value ends at the next parameter.
_NEXT_PARAMETER_PATTERN = r"[;&][A-Za-z][a-z]{2}\w*(?: \w+)?="
_VALUE_PATTERN = rf"""(?:{_QUOTED_VALUE_PATTERN}|((?:(?!{_NEXT_PARAMETER_PATTERN})[^\s"'`])+(?<![.,;])))"""
# Contexts in which credentials appear, as (prefix pattern, value pattern) pairs. The value is the
# last capture group that participates in the match.
CREDENTIAL_CONTEXTS = (
    (
        rf"""{_CREDENTIAL_NAME_PATTERN}(?:["']\]?)?[ \t]*(?:=>|:=|[:=])[ \t]*""",
        _VALUE_PATTERN,
    ),
    (rf"--{_CREDENTIAL_NAME_PATTERN} +", _VALUE_PATTERN),
    (r"(?i:pass(?:word|phrase|code) is:? +)", _VALUE_PATTERN),
    (rf"<\w*{_CREDENTIAL_NAME_PATTERN}>", r"([^\s<]+)</"),
    (r"""(?i:authorization["']?: *["']?(?:bearer|basic) +)""", r"([\w+/.=~-]+)"),
    (r"://[^\s:/@]*:", r"([^\s/@]+)@"),
)
# Templates and unquoted calls, arguments and attributes reference a secret without containing it.
TEMPLATE_PATTERN = re.compile(r"\$\{|\$[A-Z_]+$|\{\{|%\(|<.*>$")
CODE_PATTERN = re.compile(
    rf"[A-Za-z_][\w.]*[(\[](?:[\w.,=()\[\]]*[()\[\]])?|[a-z_.]+\)+|[a-z]+\.[\w.]*{_CREDENTIAL_NAME_PATTERN}",
    re.ASCII,
)

FINDING_KINDS = ("assign", "access", "hex", "strong", "weak")
FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long, bits: double>>"


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets in text and classifies credential values by their guess cost in bits.

    Values are reported as weak at ``weak_bits`` or more, and as strong at ``strong_bits`` or more.
    Values below ``weak_bits``, such as ``changeme`` or ``xxxxxxxx``, are treated as placeholders.
    """

    weak_bits: float = 16.0
    strong_bits: float = 40.0
    guesses: GuessModel = field(default_factory=GuessModel)

    def findings(self, text: str) -> list[tuple[str, int, int, float | None]]:
        """Return (kind, start, end, bits) tuples sorted by start, then ``FINDING_KINDS`` order."""
        results = [
            (kind, *match.span(), None)
            for kind, pattern, min_length in BASE_PATTERNS
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[match.lastindex]) >= min_length
        ]
        for start, end in set(_find_credential_spans(text)):
            bits, _ = self.guesses.cheapest(text[start:end])
            if bits >= self.weak_bits:
                results.append(
                    ("strong" if bits >= self.strong_bits else "weak", start, end, bits)
                )
        return sorted(
            results, key=lambda item: (item[1], FINDING_KINDS.index(item[0]), item[2])
        )


def find_secrets(text: ColumnOrName, scanner: SecretScanner | None = None) -> Column:
    """Return the secrets in the full text as an array of (kind, start, end, bits) structs.

    Offsets are in code points, and the end is exclusive. For each base kind, matches are leftmost
    and non-overlapping, and the span covers the whole match. Weak and strong spans cover only the
    value, with its guess cost in ``bits``. Null or empty text has no findings.
    """
    scanner = scanner or SecretScanner()

    @F.arrow_udf(FINDINGS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        findings = [[]] * len(texts)
        for row in _find_candidate_rows(texts):
            findings[row] = scanner.findings(texts[row].as_py())
        fields = {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "bits": pa.float64(),
        }
        return pa.array(findings, pa.list_(pa.struct(fields)))

    return scan(column(text))


def scan_secrets(
    docs: DataFrame, text_col: str = "text", scanner: SecretScanner | None = None
) -> DataFrame:
    """Add or replace a ``secrets`` column with the ``find_secrets`` result for each row."""
    return docs.withColumn("secrets", find_secrets(text_col, scanner))


def redact_secrets(
    docs: DataFrame,
    text_col: str = "text",
    scanner: SecretScanner | None = None,
    marker: str = "<SECRET>",
) -> DataFrame:
    """Replace each contiguous span of text covered by findings with a single ``marker``.

    Null texts, texts without findings and all other columns are left unchanged.
    """
    scanner = scanner or SecretScanner()

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row in _find_candidate_rows(texts):
            text = texts[row].as_py()
            redacted[row] = marker.join(
                _split_around_findings(text, scanner.findings(text))
            )
        return pa.array(redacted, pa.string())

    # The UDF returns null for non-candidate rows, so few texts are serialized back from Python.
    return docs.withColumn(
        text_col, F.coalesce(redact(column(text_col)), column(text_col))
    )


def _find_candidate_rows(texts: pa.Array) -> np.ndarray:
    """Return the indices of rows matching a base pattern or credential prefix, in one regex pass."""
    patterns = [pattern for _, pattern, _ in BASE_PATTERNS]
    patterns += [prefix_pattern for prefix_pattern, _ in CREDENTIAL_CONTEXTS]
    return np.flatnonzero(
        pc.match_substring_regex(texts, "|".join(patterns)).fill_null(False)
    )


def _find_credential_spans(text: str) -> Iterator[tuple[int, int]]:
    for prefix_pattern, value_pattern in CREDENTIAL_CONTEXTS:
        for match in re.finditer(prefix_pattern + value_pattern, text, re.ASCII):
            start, end = match.span(match.lastindex)
            is_code = end == match.end() and CODE_PATTERN.fullmatch(text, start, end)
            is_reference = is_code or TEMPLATE_PATTERN.match(text, start, end)
            if not is_reference and not _is_prose(text, start, end):
                yield start, end


def _is_prose(text: str, start: int, end: int) -> bool:
    """Check if the span is a plain word in a sentence, as in "the secret: patience and time"."""
    word = text[start:end]
    prefix = text[max(0, start - 4) : start].lower()
    if not (word.isalpha() and (word.islower() or word.istitle())):
        return False
    return (
        prefix == " is "
        or prefix.endswith(": ")
        and text[end : end + 1] in (" ", ",", ".")
    )


def _split_around_findings(text: str, findings: list[tuple]) -> Iterator[str]:
    """Yield the text before, between and after the merged spans of the sorted ``findings``."""
    covered_end = None
    for _, start, end, _ in findings:
        if covered_end is None or start > covered_end:
            yield text[covered_end:start]
        covered_end = max(covered_end or 0, end)
    yield text[covered_end:]
