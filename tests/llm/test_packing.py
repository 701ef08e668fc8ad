import os
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bedledger.llm.packing import (
    pack_best_fit,
    pack_sequences,
    plan_packing,
    compute_training_costs,
)
from bedledger.llm.tokens import Tokenizer, token_count
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, evaluate_expression, make_df

COSTS = {16: 24, 32: 36, 64: 80}
BYTE_TOKENIZER = Tokenizer({bytes([byte]): byte for byte in range(256)})


def test_best_fit_opens_bin_with_lowest_cost_per_token_then_downsizes_it():
    # Each 50 needs an expensive 64-token bin. 15 opens a 32-token bin, but 14 and 13 fit more
    # tightly in the other bins, so it is downsized to 16.
    bin_ids, offsets, capacities = pack_best_fit([50, 50, 15, 14, 13], COSTS)
    assert (bin_ids, offsets) == ([0, 1, 2, 1, 0], [0, 0, 0, 50, 50])
    assert capacities == [64, 64, 16]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 64), max_size=40))
def test_best_fit_matches_linear_scan_of_bins(sizes):
    sizes, free_space = sorted(sizes, reverse=True), []
    bin_ids, _, capacities = pack_best_fit(sizes, COSTS)
    for index, (size, bin_id) in enumerate(zip(sizes, bin_ids)):
        if candidates := [space for space in free_space if space >= size]:
            assert free_space[bin_id] == min(candidates)
        else:
            assert bin_id == len(free_space)
            remaining = sum(sizes[index:])
            _, capacity = min(
                (cost / min(c, remaining), c) for c, cost in COSTS.items() if c >= size
            )
            free_space.append(capacity)
        free_space[bin_id] -= size
    for bin_index, capacity in enumerate(capacities):
        load = sum(size for size, bin_id in zip(sizes, bin_ids) if bin_id == bin_index)
        assert capacity == min(length for length in COSTS if length >= load)


def test_every_token_is_placed_once_and_no_sequence_overflows(spark):
    rng = random.Random(1)
    rows = [(n, rng.randint(1, 40)) for n in range(600)] + [(7, 9)] * 300
    rows += [
        (None, 5),
        (None, 5),
        (700, None),
        (701, 0),
        (702, -3),
        (703, 64),
        (704, 1000),
    ]
    docs = with_conflicting_columns(make_df(spark, "doc_id long, tokens long", rows))
    plan = plan_packing(docs, "tokens", COSTS, pieces_per_group=200).collect()

    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for chunk in plan:
        by_document[chunk.doc_id] += range(
            chunk.token_start, chunk.token_start + chunk.n_tokens
        )
        if chunk.n_tokens:
            positions = range(chunk.offset, chunk.offset + chunk.n_tokens)
            by_sequence[chunk.sequence_id, chunk.capacity] += positions
    for doc_id in {doc_id for doc_id, _ in rows}:
        expected = [
            pos
            for row_id, tokens in rows
            if row_id == doc_id
            for pos in range(tokens or 0)
        ]
        assert Counter(by_document[doc_id]) == Counter(expected)
    for (_, capacity), positions in by_sequence.items():
        assert (
            sorted(positions) == list(range(len(positions)))
            and len(positions) <= capacity
        )
    assert len({sequence_id for sequence_id, _ in by_sequence}) == len(by_sequence)
    assert sum(map(len, by_sequence.values())) > 0.95 * sum(
        size for _, size in by_sequence
    )
    assert {chunk.doc_id for chunk in plan if chunk.sequence_id is None} == {
        700,
        701,
        702,
    }
    assert_same_rows(
        plan_packing(docs.repartition(5), "tokens", COSTS, pieces_per_group=200), plan
    )


def test_packed_sequences_decode_to_original_texts(spark):
    rows = make_edge_case_documents()
    costs = compute_training_costs([1024, 2**18])
    chunks = [
        sequence.tokens[start:end]
        for sequence in pack_sequences(
            make_documents_df(spark, rows, True), BYTE_TOKENIZER, costs
        ).collect()
        for start, end in pairwise([*sequence.offsets, None])
    ]
    assert {chunk[-1] for chunk in chunks} == {256}
    assert Counter(bytes(chunk[:-1]).decode() for chunk in chunks) == Counter(
        row[1] for row in rows if row[1]
    )


def test_empty_input_returns_empty_plan(spark):
    assert plan_packing(make_documents_df(spark), "n_chars", COSTS).isEmpty()


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)
def test_token_count_includes_eos_token(spark):
    count_expr = token_count("value", Tokenizer.load())
    assert evaluate_expression(
        spark, count_expr, [None, "", "Hello world", "<|endoftext|>"]
    ) == [0, 0, 3, 8]


def test_tokenizes_very_long_word_or_whitespace_run():
    for text in ("a" * 2_000_000, " " * 2_000_000 + "a"):
        assert len(BYTE_TOKENIZER.encoder()(text)) == len(text) + 1
