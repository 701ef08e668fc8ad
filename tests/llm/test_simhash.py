import random
import re
from collections import defaultdict

import pytest
import xxhash

from bedledger.llm.simhash import (
    drop_near_duplicates,
    find_hamming_components,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.corpus import (
    document,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, to_multiset, evaluate_expression, make_df


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(values, max_distance: int) -> list[set[int]]:
    unvisited, components = set(values), []
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbors = {
                other
                for other in unvisited
                if (member ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            members += neighbors
        components.append(set(members))
    return components


def test_shingles_span_chunk_boundaries_in_long_text(spark):
    gap = " " * 150_000
    texts = [
        gap.join("AbC"),
        gap.join("abcdef"),
        "x" * 250_000 + " a b c d",
        "a " * 70_000,
        gap,
    ]
    expected = [to_signed_int64(reference_fingerprint(text)) for text in texts]
    assert evaluate_expression(spark, simhash("value"), texts) == expected


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(4, 2000), (4, 60), (1, 3), (0, 5)]
)
def test_hamming_components_match_all_pairs_comparison(spark, distance, bucket_size):
    rng = random.Random(7)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    values = [0, 1, 2**63, 2**64 - 1] + [
        flip_bits(centre, rng.randint(2, 6)) for _ in range(300)
    ]
    for _ in range(60):
        values.append(rng.getrandbits(64))
        for _ in range(6):
            values.append(flip_bits(values[-1], rng.randint(1, 5)))
    df = make_df(
        spark, "fingerprint long", [(to_signed_int64(value),) for value in set(values)]
    )
    actual = defaultdict(set)
    for value, component in find_hamming_components(
        df, distance, bucket_size
    ).collect():
        actual[component].add(value % 2**64)
    expected = [
        group for group in reference_components(values, distance) if len(group) > 1
    ]
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def make_near_duplicate_corpus() -> tuple[list[tuple], dict]:
    rng = random.Random(8)
    base_text = generate_text(rng, 1500)
    rows = [
        document(n, generate_text(rng, n)) for n in range(1, 20)
    ] + make_edge_case_documents()
    rows += [
        document(100 + n, f"{base_text} {generate_text(rng, n % 3)}") for n in range(30)
    ]
    rows += [document(None, base_text.upper().replace(" ", "\x0b "))]
    rows += [document(50, "É a"), document(51, "é a")]
    fingerprints = {
        text: reference_fingerprint(text) for text in {row[1] for row in rows}
    }
    group_ids = {}
    for members in reference_components(fingerprints.values(), 4):
        doc_ids = [
            row[0]
            for row in rows
            if fingerprints[row[1]] in members and row[0] is not None
        ]
        group_ids |= dict.fromkeys(members, min(doc_ids, default=None))
    return rows, {
        text: (to_signed_int64(value), group_ids[value])
        for text, value in fingerprints.items()
    }


def test_assigns_fingerprint_and_min_doc_id_of_group_to_every_row(spark, as_if_large):
    rows, expected = make_near_duplicate_corpus()
    assert {expected[row[1]][1] for row in rows if row[0] in range(100, 130)} == {100}
    actual = find_near_duplicate_groups(make_documents_df(spark, rows, clashing=True))
    assert_same_rows(actual, [(row[0], *expected[row[1]]) for row in rows])


def test_drop_near_duplicates_keeps_one_original_row_per_group(spark):
    rows, _ = make_near_duplicate_corpus()
    docs = make_documents_df(spark, rows, clashing=True)
    deduplicated = to_multiset(drop_near_duplicates(docs))
    assert deduplicated <= to_multiset(docs)
    expected_ids = [
        *range(1, 20),
        50,
        51,
        100,
        9000,
        9001,
        9001,
        9004,
        9005,
        9006,
        -7,
        None,
    ]
    assert_same_rows([row[:1] for row in deduplicated.elements()], zip(expected_ids))


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark)).isEmpty()
