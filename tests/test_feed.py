"""Tests for parsing and storing the rule feed. The corrupt lines are synthetic test data."""

import json
from datetime import datetime

from bedledger.functions.documents import parse_json_document
from bedledger.incremental.feed import FeedStore
from bedledger.plans.rules import PERCENTAGE_COLUMNS
from bedledger.sources.feed import get_accepted_lines, parse_rule_feed
from tests.support import (
    assert_same_rows,
    day,
    make_feed_line,
    get_physical_plan,
    make_rule,
    table,
)

PERCENTAGE_COLUMN = PERCENTAGE_COLUMNS[0]


def make_payload(**fields) -> str:
    return json.dumps({"id": "a"} | fields)


EXPECTED_REJECT_REASONS = {
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    f"[{make_payload()}]": "malformed",
    json.dumps(make_payload()): "malformed",
    make_payload()[:-1]: "malformed",
    make_payload() + make_payload(): "malformed",
    make_payload(id=7): "wrong_type",
    make_payload(location=[]): "wrong_type",
    make_payload(id=None, updatedat=5): "wrong_type",
    make_payload(**{PERCENTAGE_COLUMN: "40"}): "wrong_type",
    make_payload(**{PERCENTAGE_COLUMN: True}): "wrong_type",
    "{}": "no_id",
    '{"ID":"a"}': "no_id",
    make_payload(id="", updatedat="never"): "no_id",
    make_payload(updatedat=""): "bad_time",
    make_payload(updatedat="2025-01-08"): "bad_time",
    make_payload(updatedat="2025-01-08 09:30:00"): "bad_time",
    make_payload(updatedat="2025-02-29T09:30:00"): "bad_time",
    make_payload(updatedat="2025-01-08T24:00:00"): "bad_time",
    make_payload(updatedat="2025-01-08T23:59:60"): "bad_time",
    make_payload(updatedat="2025-01-08T09:30:00Z"): "bad_time",
    make_payload(updatedat="2025-01-08T09:30:00\n"): "bad_time",
    make_payload(updatedat="2025-01-08T09:30:00.1234567"): "bad_time",
    make_payload(updatedat="2024-02-29T09:30:00.5"): None,
    make_payload(updatedat=None, unknown={"id": 7}, location="[cut"): None,
    '{"id":7,"id":"a"}': None,
}


def make_feed_df(spark, payloads):
    return table(
        spark,
        "rule_feed",
        [make_feed_line(n, 1, payload) for n, payload in enumerate(payloads)],
    )


def test_reports_first_matching_reject_reason(spark):
    parsed_rows = (
        parse_rule_feed(make_feed_df(spark, EXPECTED_REJECT_REASONS))
        .orderBy("line_id")
        .collect()
    )
    assert (
        dict(zip(EXPECTED_REJECT_REASONS, [row.reject_reason for row in parsed_rows]))
        == EXPECTED_REJECT_REASONS
    )
    assert all(
        (row.id is None) == (row.reject_reason is not None) for row in parsed_rows
    )


def test_parsing_preserves_exact_values(spark):
    numbers = [40, 0.1, 33.33, 1e-7, 1e300, 2**70, 0.30000000000000004, -5]
    updated_at = "2024-03-10T02:30:00.000001"
    payloads = [
        make_payload(name=" é\n", updatedat=updated_at, **{PERCENTAGE_COLUMN: number})
        for number in numbers
    ]
    parsed_df = parse_rule_feed(make_feed_df(spark, payloads)).orderBy("line_id")
    expected = [
        (" é\n", datetime.fromisoformat(updated_at), float(number))
        for number in numbers
    ]
    assert (
        parsed_df.select("name", "updatedat", PERCENTAGE_COLUMN).collect() == expected
    )


def test_payload_is_parsed_only_once(spark, awkward_folder):
    feed_df = spark.read.parquet(f"{awkward_folder}/rule_feed.parquet")
    single_parse_plan = get_physical_plan(
        feed_df.select(parse_json_document("payload").alias("value"))
    )
    plan = get_physical_plan(get_accepted_lines(parse_rule_feed(feed_df)))
    assert plan.count("parseJson") == single_parse_plan.count("parseJson") > 0


def test_feed_load_is_idempotent(spark, target):
    first_rule = make_rule("1", "A", 1, "P")
    second_rule = make_rule("2", "B", None)
    store = FeedStore(spark, target)
    assert store.load(make_feed_df(spark, [first_rule, "{"])) == 2
    assert store.load(make_feed_df(spark, [first_rule, "{"])) == 0
    assert (
        store.load(make_feed_df(spark, [first_rule, "{", first_rule, second_rule])) == 2
    )
    assert_same_rows(store.accepted(), [first_rule, first_rule, second_rule])
    assert_same_rows(store.quarantine(), [(1, day(1), "{", "malformed")])
