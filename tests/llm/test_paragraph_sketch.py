import random
import re

import pytest

from bedledger.llm.paragraph_sketch import (
    compare_versions,
    diff_sketches,
    fingerprint,
    build_sketch,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import evaluate_expression, make_df, get_physical_plan

VERSIONS_SCHEMA = "old string, new string"


def lines(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_compare_versions_recovers_added_and_removed_paragraphs(spark):
    rng = random.Random(9)
    pairs = [
        tuple(lines(rng.sample(range(size), rng.randint(0, size))) for _ in "ab")
        for size in [*range(40), 300, 4000]
    ]
    pairs += [(None, None), (None, ""), (" \n", "a"), ("a\r\nb\n\nb", "b\na")] * 2
    pairs += [("é" * 200_000, None)]
    diff_df = compare_versions(
        with_conflicting_columns(make_df(spark, VERSIONS_SCHEMA, pairs)), "old", "new"
    )
    rows = diff_df.collect()
    assert len(rows) == len(pairs)
    for row in rows:
        old, new = (
            set(filter(str.strip, re.split("[\r\n]", text or ""))) for text in row[:2]
        )
        assert (sorted(row.removed), sorted(row.added)) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )


def test_sketch_width_scales_with_diff_size_not_text_length(spark):
    pairs = [
        (lines(range(2000)), lines(range(shift, 2000 + shift))) for shift in (2, 100)
    ]
    versions = make_df(spark, VERSIONS_SCHEMA, pairs).repartition(1)
    widths = versions.select(
        diff_sketches(build_sketch("old"), build_sketch("new")).width
    )
    small, large = sorted(width for (width,) in widths.collect())
    assert small == 8 and 200 / 3 < large <= 256
    assert "Python" not in get_physical_plan(
        widths
    ) and "Arrow" not in get_physical_plan(widths)


def test_fingerprints_match_for_equal_paragraph_sets_and_have_bounded_size(spark):
    texts = ["a\nb", "b\n\na\n", "a\nc", None, "", lines(range(5000))]
    base, reordered, changed, null, empty, long = evaluate_expression(
        spark, fingerprint(build_sketch("value")), texts
    )
    assert base == reordered != changed and null == empty == "," * 23
    assert len(long) < 24 * 32


def test_empty_input_returns_no_rows(spark):
    assert compare_versions(make_df(spark, VERSIONS_SCHEMA, []), "old", "new").isEmpty()
