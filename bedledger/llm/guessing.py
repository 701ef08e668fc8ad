"""Estimate password guessability from its minimum-cost segmentation into known patterns.

Based on Wheeler (USENIX Security 2016). Costs are in bits, so they are additive across segments.
A run pattern has a fixed start cost plus a per-character cost, which keeps the dynamic programming
algorithm linear in the length of the value.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

# Common passwords, placeholders and words, in descending order of frequency.
COMMON_WORDS = """
    password admin secret test example changeme default your my the token key api pass user login
    root welcome letmein none null nil true false undefined empty string value here todo redacted
    placeholder sample dummy fake insert enter required optional hidden unknown invalid incorrect
    expired missing wrong correct reset new old access auth private public id name env config
    master guest demo temp dev prod local server database system hello love iloveyou dragon monkey
    shadow sunshine princess football baseball soccer hockey superman batman starwars freedom
    whatever trustno computer internet michael jordan jennifer jessica daniel thomas robert charlie
    andrew ashley michelle hunter ranger buster tigger pepper ginger cookie cheese banana orange
    apple coffee flower purple yellow silver golden black white green blue red horse battery staple
    spring summer autumn fall winter january february march april may june july august september
    october november december monday friday sunday london paris berlin company office family money
""".split()

# US keyboard rows, unshifted and shifted. Each is offset half a key to the right of the row above.
KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
NEIGHBOUR_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
KEY_POSITIONS = {
    key: (row, col)
    for layout in (KEYBOARD_ROWS, SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(layout)
    for col, key in enumerate(keys)
}

# Map leetspeak characters to letters. Since 1 can mean i or l, both are normalized to i.
LEET_SUBSTITUTIONS = str.maketrans("@4310$57!l", "aaeiosstii")

_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_ANY_YEAR_PATTERN = rf"(?:{_YEAR}|\d\d)"
_DATE_FIELD_ORDERS = (
    (_ANY_YEAR_PATTERN, _MONTH, _DAY),
    (_DAY, _MONTH, _ANY_YEAR_PATTERN),
    (_MONTH, _DAY, _ANY_YEAR_PATTERN),
)
YEAR_PATTERN = re.compile(_YEAR, re.ASCII)
DATE_PATTERN = re.compile(
    "|".join("[-/._]?".join(order) for order in _DATE_FIELD_ORDERS), re.ASCII
)
YEAR_BITS = math.log2(200)
DATE_BITS = math.log2(200 * 366)
MAX_DATE_LENGTH = 10

MAX_REPEAT_PERIOD = 16
# Per-segment overhead: the cost of encoding that another segment follows, and its kind.
SEGMENT_BITS = 2.0


class Segment(NamedTuple):
    kind: str
    start: int
    end: int


class RunPattern(NamedTuple):
    """A pattern of at least ``shortest`` characters, with costs for the first and later ones."""

    kind: str
    shortest: int
    first_bits: Callable[[str, int], float]
    next_bits: Callable[[str, int], float]


class GuessModel:
    """Model of a dictionary attacker who tries ``words`` in the given order."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS):
        ranked = reversed(list(enumerate(map(str.lower, words), 1)))
        self._words = {
            word.translate(LEET_SUBSTITUTIONS): (word, rank) for rank, word in ranked
        }
        self._longest = max([MAX_DATE_LENGTH, *map(len, self._words)])
        self.runs = [
            RunPattern("brute", 1, _character_bits, _character_bits),
            RunPattern("walk", 4, _key_bits, _keyboard_walk_bits),
            RunPattern("sequence", 4, _character_bits, _sequence_bits),
            *map(_build_repeat_pattern, range(1, MAX_REPEAT_PERIOD + 1)),
        ]

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the minimum cost of ``value`` in bits and its segmentation. '' costs 0."""
        min_bits, backpointers = [0.0], [None]
        # For each run pattern, the lowest-cost (bits, start) of a run reaching the current position.
        active_runs = [(math.inf, 0)] * len(self.runs)
        for end in range(1, len(value) + 1):
            candidates = [
                (min_bits[start] + SEGMENT_BITS + bits, start, kind)
                for start in range(max(0, end - self._longest), end)
                for kind, bits in self.whole_matches(value[start:end])
            ]
            for run_index, run in enumerate(self.runs):
                start, step_bits = end - run.shortest, run.next_bits(value, end - 1)
                if start < 0 or step_bits == math.inf:
                    active_runs[run_index] = math.inf, 0
                    continue
                new_run_bits = (
                    min_bits[start] + SEGMENT_BITS + run_bits(run, value, start, end)
                )
                bits, run_start = active_runs[run_index]
                active_runs[run_index] = min(
                    (bits + step_bits, run_start), (new_run_bits, start)
                )
                candidates.append((*active_runs[run_index], run.kind))
            bits, start, kind = min(candidates)
            min_bits.append(bits)
            backpointers.append(Segment(kind, start, end))
        segments, segment = [], backpointers[-1]
        while segment:
            segments.append(segment)
            segment = backpointers[segment.start]
        return min_bits[-1], segments[::-1]

    def whole_matches(self, substring: str) -> Iterator[tuple[str, float]]:
        """Yield (kind, bits) for each word or date that matches the entire ``substring``."""
        lower = substring.lower()
        if entry := self._words.get(lower.translate(LEET_SUBSTITUTIONS)):
            word, rank = entry
            substitutions = sum(
                actual != expected for actual, expected in zip(lower, word)
            )
            is_common_case = substring in (lower.upper(), lower.capitalize())
            case_bits = (
                0 if substring == lower else 1 if is_common_case else len(substring)
            )
            yield "word", math.log2(rank + 1) + substitutions + case_bits
        if YEAR_PATTERN.fullmatch(substring):
            yield "date", YEAR_BITS
        elif DATE_PATTERN.fullmatch(substring):
            yield "date", DATE_BITS


def run_bits(run: RunPattern, value: str, start: int, end: int) -> float:
    """Return the cost of ``value[start:end]`` as a single run, or infinity if it doesn't match."""
    remaining_bits = (run.next_bits(value, place) for place in range(start + 1, end))
    return run.first_bits(value, start) + sum(remaining_bits)


def _character_bits(value: str, place: int) -> float:
    character = value[place]
    if not character.isascii():
        return math.log2(100)
    return math.log2(10 if character.isdigit() else 26 if character.isalpha() else 33)


def _key_bits(value: str, place: int) -> float:
    return math.log2(len(KEY_POSITIONS)) if value[place] in KEY_POSITIONS else math.inf


def _key_offset(value: str, place: int) -> tuple[int, int] | None:
    if (
        place < 1
        or value[place - 1] not in KEY_POSITIONS
        or value[place] not in KEY_POSITIONS
    ):
        return None
    (row, col), (next_row, next_col) = (
        KEY_POSITIONS[value[place - 1]],
        KEY_POSITIONS[value[place]],
    )
    return next_row - row, next_col - col


def _keyboard_walk_bits(value: str, place: int) -> float:
    """Return the cost of one keyboard walk step.

    Continuing in the same direction is nearly free; a turn costs a choice among the adjacent keys.
    """
    offset = _key_offset(value, place)
    if offset not in NEIGHBOUR_OFFSETS:
        return math.inf
    return (
        0.25
        if offset == _key_offset(value, place - 1)
        else math.log2(len(NEIGHBOUR_OFFSETS))
    )


def _sequence_bits(value: str, place: int) -> float:
    return 0.5 if abs(ord(value[place]) - ord(value[place - 1])) == 1 else math.inf


def _build_repeat_pattern(period: int) -> RunPattern:
    """Build a pattern that repeats the characters ``period`` positions earlier.

    Its only cost is the choice of period and length.
    """

    def next_bits(value: str, place: int) -> float:
        return (
            0.0
            if place >= period and value[place] == value[place - period]
            else math.inf
        )

    def first_bits(value: str, place: int) -> float:
        return next_bits(value, place) + 3 + math.log2(period)

    return RunPattern("repeat", max(period, 2), first_bits, next_bits)
