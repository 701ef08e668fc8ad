import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bedledger.llm.queries import read_documents, repeated_passages
from bedledger.llm.suffix_dedup import (
    decode_kept_bytes,
    longest_previous_factors,
    remove_repeated_passages,
    build_suffix_array,
)
from tests.llm.corpus import (
    document,
    make_documents_df,
    nulls_last_key,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows


def reference_suffix_dedup(rows, min_length: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: nulls_last_key(row[0])
    ):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if data[i : i + min_length] in seen:
                removed_mask[i : i + min_length] = b"\1" * min_length
            seen.add(data[i : i + min_length])
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id, text] = (doc_id, len(data), spans, kept_bytes)
    return [results[row[:2]] for row in rows]


@settings(deadline=None, derandomize=True, database=None)
@given(st.text("ab\x00ÿ", min_size=6, max_size=60).map(str.encode))
def test_longest_previous_factors_match_brute_force(data):
    suffixes = [data[i : i + 6] for i in range(len(data) - 5)]
    expected = [
        max(
            (len(os.path.commonprefix([suffix, earlier])) for earlier in suffixes[:i]),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(data, np.uint8), np.arange(len(suffixes)), 6
    )
    assert [suffixes[i] for i in suffix_array] == sorted(suffixes)
    assert longest_previous_factors(suffix_array, lcp).tolist() == expected


@pytest.mark.parametrize(
    ("length", "per_task", "more_rows"),
    [
        (100, 250_000, make_edge_case_documents()),
        (100, 150, make_edge_case_documents()),
        (7, 400, []),
    ],
)
def test_removed_spans_match_sliding_window_reference(
    spark, as_if_large, length, per_task, more_rows
):
    rng = random.Random(8)
    passage = generate_text(rng, 200, "fr")

    def sample_excerpt(size):
        start = rng.randrange(len(passage) - size)
        return passage[start : start + size]

    texts = [
        generate_text(rng, 20)
        + sample_excerpt(rng.randint(60, 260))
        + generate_text(rng, 9)
        for _ in range(80)
    ]
    line = generate_text(rng, 40)
    texts += [f"{n}{line[:size]}{n}" for n, size in enumerate([100, 99, 100, 101])]
    texts += [passage] * 20 + ["ab" * 400, line[100:160], line[160:220], line[100:220]]
    texts += [
        "q" * 100,
        "r" * 101,
        f"{generate_text(rng, 30)}{'buy ' * 27}{generate_text(rng, 30)}",
    ]
    doc_ids = rng.sample(range(len(texts)), len(texts))
    rows = [*map(document, doc_ids, texts), *[document(3000, passage)] * 20, *more_rows]
    docs = make_documents_df(spark, rows, clashing=True)
    actual = remove_repeated_passages(
        docs, min_length=length, suffixes_per_task=per_task
    )
    assert_same_rows(actual, reference_suffix_dedup(rows, length))


def test_keeps_first_occurrence_and_drops_partial_utf8_characters(spark):
    docs = make_documents_df(spark, [document(2, "<abcdè>"), document(1, "abcdé")])
    result = remove_repeated_passages(docs, min_length=5)
    assert_same_rows(
        result.select("doc_id", "spans", decode_kept_bytes(result.kept)),
        [(1, [], "abcdé"), (2, [(1, 6)], "<>")],
    )


@pytest.mark.parametrize("rows", [[], [document(1, None), document(2, "short")]])
def test_corpus_with_no_text_reaching_min_length(spark, rows):
    assert_same_rows(
        remove_repeated_passages(make_documents_df(spark, rows)),
        reference_suffix_dedup(rows, 100),
    )


def test_sample_corpus_matches_reference(spark, sample_folder):
    rows = read_documents(spark, sample_folder).collect()
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_suffix_dedup(rows, 100)
    ]
    assert_same_rows(repeated_passages(spark, sample_folder), expected)
