import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bedledger.llm.mixing import (
    assign_cyclic_weights,
    select_counts_for_budget,
    mix_documents,
    plan_mix,
    word_count,
)
from tests.llm.corpus import document, make_documents_df, make_edge_case_documents
from tests.support import assert_same_rows, to_multiset, evaluate_expression, make_df

WEIGHTS_SCHEMA = "source string, weight double"


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 6), min_size=1, max_size=4),
    st.data(),
)
def test_knapsack_finds_sum_closest_to_budget(histogram, data):
    lengths = np.array(list(histogram))
    counts = np.array(list(histogram.values()))
    budget = data.draw(st.integers(0, int(lengths @ counts)))
    reachable_sums = {
        lengths @ choice for choice in product(*[range(count + 1) for count in counts])
    }
    selected = select_counts_for_budget(lengths, counts, budget, seed=0)
    assert ((0 <= selected) & (selected <= counts)).all()
    assert lengths @ selected == min(
        reachable_sums, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 20_001)
    counts = 10**12 // lengths**2 + 10**4
    budget = int(lengths @ counts) // 3
    selected = select_counts_for_budget(lengths, counts, budget, seed=1)
    assert lengths @ selected == budget
    assert np.quantile(selected / counts, [0.01, 0.99]) == pytest.approx(
        1 / 3, abs=0.01
    )


def test_word_count_splits_on_ascii_whitespace(spark):
    texts = [None, "", " \t", "a\x0bb\x0c\r\nc ", "a\u00a0b\x1fc\x85d"]
    assert evaluate_expression(spark, word_count("value"), texts) == [0, 0, 0, 3, 1]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "é", "B", "b", ""]
    docs = make_documents_df(
        spark, [document(1, "", source=source) for source in sources], clashing=True
    )
    expected = [("", 1), ("B", 2), ("b", 3), ("é", 1), (None, 2)]
    assert_same_rows(assign_cyclic_weights(docs, [1, 2, 3]), expected)


def test_source_targets_are_capped_and_met_exactly(spark, as_if_large):
    rng = random.Random(10)
    sizes = {
        "tiny": [4, 6],
        "small": [25] * 8,
        None: [*range(40), 20],
        "hot": [1] * 99 + [0],
    }
    sizes |= {"hot": sizes["hot"] + [7] * 213, "unweighted": [30]}
    rows = [
        document(rng.choice([None, 1, n]), "w " * size, source=source)
        for source, doc_sizes in sizes.items()
        for n, size in enumerate(doc_sizes)
    ]
    docs = make_documents_df(spark, rows, clashing=True)
    weights = [
        ("tiny", 12.0),
        ("small", 2.0),
        (None, 3.0),
        ("hot", 1.0),
        ("absent", 5.0),
    ]
    plan = plan_mix(docs, make_df(spark, WEIGHTS_SCHEMA, weights)).collect()

    # Of 2,630 words, "tiny" is capped at 30, then "small" at 600. The remaining 2,000 are split 3:1.
    targets = {"tiny": 30, "small": 600, None: 1500, "hot": 500, "unweighted": 0}
    assert_same_rows([row[:2] for row in plan], [(row[0], row[3]) for row in rows])
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (sum(sizes[source]), target)
        }
        assert sum(row.size * row.repeats for row in source_rows) == target
        assert np.ptp([row.repeats for row in source_rows if row.size]) <= 1
    assert_same_rows(
        plan_mix(docs.repartition(5), make_df(spark, WEIGHTS_SCHEMA, weights)), plan
    )


def test_mix_documents_preserves_rows_and_depends_on_seed(spark):
    rows = [document(n, "two words", source="a") for n in range(200)]
    docs = make_documents_df(
        spark,
        rows + [row for row in make_edge_case_documents() if row[0] != 9005],
        True,
    )
    weights = make_df(spark, WEIGHTS_SCHEMA, [("a", 1.0), (None, 1.0), ("web", 100.0)])
    # The edge-case rows have 40 words with a null source and 321 from "web"; both are upsampled 3x.
    first, second = (
        to_multiset(mix_documents(docs, weights, budget=1283, seed=seed))
        for seed in (1, 2)
    )
    assert first.keys() <= to_multiset(docs).keys() and first != second
    assert Counter(row[3] for row in first.elements()) == {"a": 100, None: 3, "web": 18}


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(
        make_documents_df(spark), assign_cyclic_weights(make_documents_df(spark), [1])
    ).isEmpty()
