"""Tests for label extraction. The malformed documents are synthetic test data."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bedledger.functions import labels
from bedledger.functions.documents import (
    document_shape,
    json_type_of,
    parse_json_document,
)
from bedledger.operators.reshape import LabelColumn, with_label_columns
from tests.support import assert_same_rows, make_document, evaluate_expression

EXPECTED_LABELS = {
    None: [],
    "": [],
    "not json": [],
    "null": [],
    "42": [],
    "[]": [],
    '"A"': ["A"],
    ' \n["A"]\t': ["A"],
    '{"label":"A"}': ["A"],
    '[{"label":"A","value":"1"},{"label":"B"}]': ["A", "B"],
    '[{"value":"label","label":"value"}]': ["value"],
    '[{"value":"\\"label\\":\\"x","label":"A"}]': ["A"],
    '["A",{"label":"B"},7,true,null]': ["A", "B"],
    '[["A",[{"label":"B"}]],"C"]': ["A", "B", "C"],
    '[[],[[]],[[[[[["A"]]]]]]]': ["A"],
    '[[null,["A"]]]': ["A"],
    '[{"label":null},{"value":"x"},{"Label":"y"}]': [],
    '{"child":{"label":"A"}}': [],
    '[{"label":"A","options":[{"label":"B"}]}]': ["A"],
    '[{"label":""},{"label":0},{"label":-12}]': ["", "0", "-12"],
    '[{"label":123456789012345678901234567890}]': ["123456789012345678901234567890"],
    '[{"label":false},{"label":true},{"label":"true"}]': ["False", "True", "true"],
    '["A","A"," A "]': ["A", "A", " A "],
    '"[\\"A\\"]"': ['["A"]'],
    '[{"l\\u0061bel":"\\u00e9\\ud83c\\udfe0\\n"}]': ["é\U0001f3e0\n"],
    '{"label":"A","label":"B"}': ["B"],
    '{"label":"A","label":null}': [],
    '[{"label":"A"}': [],
    '[{"label":"raw\ttab","value":"v"}]': [],
    "['A']": [],
    '["A",]': [],
    '["A"] junk': [],
    '["A"]["B"]': [],
    '"A","B"': [],
    '["A"],1] ["B"]': [],
}

EXPECTED_SHAPES = {
    None: "missing",
    "": "malformed",
    "[1] [2]": "malformed",
    '"[]"': "string",
    '{"a":[1]}': "object",
    "1.5e3": "scalar",
    "true": "scalar",
    "null": "scalar",
    "[ ]": "empty_array",
    '[{},{"label":1}]': "object_array",
    '["a",""]': "string_array",
    '["a",null]': "mixed_array",
    "[[]]": "mixed_array",
}


def _combine_parts(parts: list[tuple]) -> tuple:
    return [value for value, _ in parts], [
        label for _, part_labels in parts for label in part_labels
    ]


# Generates (JSON value, expected labels) pairs.
LABELLED_VALUES = st.recursive(
    st.one_of(
        st.text().map(lambda text: (text, [text])),
        st.text().map(lambda text: ({"label": text, "value": text}, [text])),
        st.integers(-(10**30), 10**30).map(
            lambda number: ({"label": number}, [f"{number}"])
        ),
        st.text().map(lambda text: ({"options": [{"label": text}]}, [])),
        st.sampled_from([None, True, 1.5, {}]).map(lambda value: (value, [])),
    ),
    lambda children: st.lists(children, max_size=4).map(_combine_parts),
    max_leaves=10,
)


def test_extracts_labels_from_valid_and_malformed_json(spark):
    actual = evaluate_expression(spark, labels.labels("value"), EXPECTED_LABELS)
    assert dict(zip(EXPECTED_LABELS, actual)) == EXPECTED_LABELS


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(cases=st.lists(LABELLED_VALUES, min_size=15, max_size=30), escaped=st.booleans())
def test_labels_round_trip_through_random_documents(spark, cases, escaped):
    documents = [json.dumps(value, ensure_ascii=escaped) for value, _ in cases]
    assert evaluate_expression(spark, labels.labels("value"), documents) == [
        expected for _, expected in cases
    ]


def test_large_and_deeply_nested_documents_are_fully_parsed(spark):
    names = [f"Place {number}" for number in range(20_000)]
    documents = [
        make_document(*names),
        json.dumps([[name] for name in names]),
        nest_in_arrays('"A"', 1500),
    ]
    assert evaluate_expression(spark, labels.labels("value"), documents) == [
        names,
        names,
        ["A"],
    ]


def nest_in_arrays(text: str, depth: int) -> str:
    return "[" * depth + text + "]" * depth


def test_deep_array_nesting_preserves_labels(spark):
    expected = {
        text: expected_labels
        for text, expected_labels in EXPECTED_LABELS.items()
        if text
    }
    malformed = ['{"label" "A"}', '{"label":"A",}', '["A"}', '"A",01', '"A",-', '"A']
    expected |= dict.fromkeys(malformed, []) | {'"A","B"': ["A", "B"]}
    actual = evaluate_expression(
        spark, labels.labels("value"), [nest_in_arrays(text, 1000) for text in expected]
    )
    assert dict(zip(expected, actual)) == expected


def test_mutated_json_gives_same_labels_within_and_beyond_parser_limits(spark):
    rng = random.Random(3)
    tokens = '"A" , { "label" : "B" , "x" : [ 1 , { } , [ ] ] } , [ [ ] , "C" ] , null'.split()
    documents = []
    for _ in range(100):
        position = rng.randrange(len(tokens))
        inserted = rng.choices([*tokens, "#", '"', "tru"], k=rng.randint(0, 1))
        documents.append(
            " ".join(
                tokens[:position] + inserted + tokens[position + rng.randint(0, 2) :]
            )
        )
    shallow_labels, deep_labels = (
        evaluate_expression(
            spark,
            labels.labels("value"),
            [nest_in_arrays(text, depth) for text in documents],
        )
        for depth in (5, 1000)
    )
    assert deep_labels == shallow_labels and 10 < sum(map(bool, deep_labels)) < 90


def test_values_exceeding_parser_limits_do_not_drop_labels(spark):
    deep_object = '{"a":' * 1200 + "[1]" + "}" * 1200
    digits = "1" * 1100
    expected = {
        f'[{{"label":"A"}},{nest_in_arrays("", 2000)},"B"]': ["A", "B"],
        f'[{{"more":{deep_object},"label":"A"}}]': ["A"],
        f'[{{"label":"A","value":{digits}}},-{digits},0.{digits}]': ["A"],
        f'[{{"label":"A","{"n" * 60_000}":1}}]': ["A"],
        f'[{{"label":"A"}},{{"label": -{digits}}}]': ["A", f"-{digits}"],
        f'[{{"label":"A"}},"x:{digits}",{{"label":{"1" * 40}}}]': [
            "A",
            f"x:{digits}",
            "1" * 40,
        ],
    }
    extractors = (labels.labels, labels.first_label, document_shape)
    extracted_col = F.struct(*[extract("value") for extract in extractors])
    actual = evaluate_expression(spark, extracted_col, expected)
    assert [all_labels for all_labels, _, _ in actual] == list(expected.values())
    assert all(
        first_label == "A" and shape.endswith("_array")
        for _, first_label, shape in actual
    )


def test_duplicate_json_keys_are_parsed_in_new_session(spark):
    new_session = spark.newSession()
    df = new_session.sql("""SELECT '{"label":"A","label":"B"}' AS value""")
    assert df.select(labels.extract_column_labels(df, "value")).first()[0] == ["B"]


def test_first_label_requires_array_starting_with_object(spark):
    expected = {
        make_document("City", "Zone"): "City",
        make_document(""): "",
        '[ {"label" : "Ci\\u0074y"} ]': "City",
        '["City"]': None,
        '{"label":"City"}': None,
        '[[{"label":"City"}]]': None,
        '[{"value":1},{"label":"City"}]': None,
        '[{"label":"City"}] junk]': None,
        "[]": None,
        None: None,
    }
    assert (
        dict(
            zip(
                expected,
                evaluate_expression(spark, labels.first_label("value"), expected),
            )
        )
        == expected
    )


def test_label_field_is_configurable(spark):
    documents = ['[{"label":"A","value":"1"},{"value":2}]']
    assert evaluate_expression(
        spark, labels.labels("value", field="value"), documents
    ) == [["1", "2"]]
    assert evaluate_expression(
        spark, labels.first_label("value", field="value"), documents
    ) == ["1"]
    with pytest.raises(ValueError, match="label member"):
        labels.labels("value", field="it's")


@pytest.mark.parametrize(
    ("kind", "value", "every", "first"),
    [
        ("array<struct<label:string>>", [("A",), None, (None,), ("",)], ["A", ""], "A"),
        ("array<struct<label:string>>", [None, ("A",)], ["A"], None),
        ("array<struct<label:string>>", [], [], None),
        ("array<struct<label:int>>", [(7,)], ["7"], "7"),
        ("array<array<string>>", [["A", None], [], ["B"]], ["A", "B"], None),
        ("array<map<string,string>>", [{"label": "A"}, {"x": "B"}], ["A"], "A"),
        ("struct<label:boolean>", (True,), ["True"], None),
        ("int", 3, [], None),
    ],
)
def test_extracts_labels_from_typed_columns(spark, kind, value, every, first):
    df = spark.createDataFrame([(value,), (None,)], f"value {kind}")
    actual_df = df.select(
        labels.extract_column_labels(df, "value"),
        labels.extract_first_column_label(df, "value"),
    )
    assert actual_df.collect() == [(every, first), ([], None)]


def test_detects_document_shapes_and_json_types(spark):
    shapes = evaluate_expression(spark, document_shape("value"), EXPECTED_SHAPES)
    assert dict(zip(EXPECTED_SHAPES, shapes)) == EXPECTED_SHAPES
    documents = ["{}", "[]", '""', "-1", "false", "null", "?"]
    json_types = evaluate_expression(
        spark, json_type_of(parse_json_document(F.col("value"))), documents
    )
    assert json_types == [
        "object",
        "array",
        "string",
        "number",
        "boolean",
        "null",
        None,
    ]


def test_label_columns_require_exact_label_match(spark):
    df = spark.createDataFrame(
        [
            (["S21", "Hydra"], 40.0),
            (["Hydra"], None),
            (["hydra", "Hydra ", "S21, Hydra"], 1.0),
        ],
        "labels array<string>, `hydra%` double",
    )
    column_specs = [
        LabelColumn("S21", "S21", constant="100%"),
        LabelColumn("H", "Hydra", value="hydra%"),
    ]
    actual_df = with_label_columns(df, "labels", column_specs).drop("labels")
    assert_same_rows(
        actual_df, [(40.0, "100%", "40.0"), (None, "-", None), (1.0, "-", "-")]
    )
