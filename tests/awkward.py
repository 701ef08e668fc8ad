"""Small random tables with many ties, duplicates, nulls, hot keys and malformed documents.

All data is synthetic, including the corrupted strings.
"""

import json
import random
from datetime import datetime, timedelta

from bedledger.plans.rules import BOOKING_LABELS, LEVELS, PERCENTAGE_COLUMNS

RULE_NAMES = [
    None,
    "",
    "Blocked",
    "Blocked ",
    "blocked",
    " BLOCKED\u00a0",
    "Ünï",
    "\U0001f3e0",
    "Ａ",
]
RULE_NAMES += [f"Rule {i}" for i in range(40)]
CITY_NAMES = [
    "Arden",
    "Arden ",
    "Brill/West",
    "Côte",
    "",
    None,
    "__HIVE_DEFAULT_PARTITION__",
]
MICROMARKET_NAMES = ["Old Town", "Riverside", "Hill, Upper", "Docks", "Arden", None]
RESIDENCE_NAMES = [
    "Ash",
    "ash ",
    "Birch Dropped Wing",
    "Elm\nHouse",
    'Fir "A", B\\',
    "Gum dropped",
    "",
    None,
]
RESIDENCE_NAMES += [f"House {i}" for i in range(12)]
CORE_RESIDENCE_NAMES = ["Core"] * 9 + ["A Dropped", "Dropped ", "DROPPED", None]
MISSPELT_NAMES = [
    "Ardn",
    "ARDEN",
    "Riversde",
    "Hose 3",
    "Cote",
    "Nowhere",
    "\u2003Docks\x1f",
    " ",
    ",",
]
LOCATION_NAMES = [
    name
    for name in (*CITY_NAMES, *MICROMARKET_NAMES, *RESIDENCE_NAMES, *MISSPELT_NAMES)
    if name is not None
]
CATEGORIES = [
    "co-living",
    "CO-LIVING",
    "PREMIUM_PLUS",
    "2BHK flat",
    "men's éco",
    " a ",
    "",
    None,
]
STATUSES = ["ACTIVE"] * 12 + ["INACTIVE", "DRAFT", "active", " ACTIVE ", None]
PERCENTAGE_VALUES = [None, 0.0, 12.5, 25.0, 25.0, 33.33, 40.0, 100.0, -5.0, 120.0]
MALFORMED_DOCUMENTS = [
    None,
    "",
    "null",
    "42",
    "[]",
    "Arden, Docks",
    '[{"label":"Ard',
    '["A"] junk',
]
MALFORMED_LINES = [
    None,
    "",
    "[]",
    '{"id":"x"',
    '{"id":7}',
    '{"name":"A"}',
    '{"id":"x"} {}',
]
MALFORMED_LINES += ['{"id":"x","updatedat":"2025-02-30T00:00:00"}']
# Daylight saving time starts in New York on this date, so 02:00 to 03:00 does not exist.
START_TIME = datetime(2024, 3, 10, 1)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    draw = random.Random(seed)
    rules = _add_duplicates(
        draw, [_random_rule(draw, _random_text_document) for _ in range(260)]
    )
    rules[0] = rules[0] | {PERCENTAGE_COLUMNS[0]: float("nan")}
    changes = [_random_change(draw, change_id) for change_id in range(70)]
    return {
        "allocation_rules": rules,
        "decoded_rules": _add_duplicates(
            draw, [_random_rule(draw, _random_nested_document) for _ in range(150)]
        ),
        "rule_feed": [
            _random_feed_line(draw, line_id, rules[1:]) for line_id in range(90)
        ],
        "denylist": [
            ("city", "Blocked"),
            ("residence", "Blocked"),
            ("micromarket", "Rule 1"),
            ("residence", "Unused "),
            ("City", "Capital"),
            ("region", "Regional"),
        ],
        "residences": _add_duplicates(
            draw, [_random_residence(draw) for _ in range(90)]
        ),
        "residence_changes": _add_duplicates(draw, changes),
        "micromarkets": [
            (
                key,
                draw.choice(MICROMARKET_NAMES),
                draw.choice([None, *[f"c{n}" for n in range(8)]]),
            )
            for key in [None, "m0", "m1", *[f"m{i}" for i in range(11)]]
        ],
        "cities": [(None, "Keyless"), ("c0", "Twin"), ("c2", "Brill/West")]
        + [(f"c{i}", name) for i, name in enumerate(CITY_NAMES)],
    }


def _add_duplicates(draw: random.Random, rows: list) -> list:
    return rows + draw.choices(rows, k=len(rows) // 10) + [rows[-1]] * 15


def _skewed_choice(draw: random.Random, values: list):
    """Return the last value with probability 1/3, otherwise a uniformly random value."""
    return values[-1] if draw.random() < 1 / 3 else draw.choice(values)


def _random_timestamp(draw: random.Random) -> datetime:
    return START_TIME + timedelta(
        days=draw.choice([0, 0, 0, 1, 21, 22, 90]),
        minutes=30 * draw.randrange(5),
        microseconds=draw.choice([0, 0, 1]),
    )


def _random_text_document(draw: random.Random, labels: list[str]) -> str | None:
    options = [{"label": label, "value": "v"} for label in labels]
    irregular_options = [
        {"label": True},
        {"label": 7},
        {"label": None},
        {"in": [{"label": "x"}]},
        3,
        None,
        [],
    ]
    variants = [
        labels,
        [[options[:1]], labels[1:]],
        [draw.choice(irregular_options), *options],
        json.dumps(options),
        *options[:1],
    ]
    if draw.random() < 0.1:
        return draw.choice(MALFORMED_DOCUMENTS)
    document = draw.choice(variants) if draw.random() < 0.3 else options
    return json.dumps(
        document, ensure_ascii=draw.random() < 0.2, indent=draw.choice([None] * 9 + [1])
    )


def _random_nested_document(draw: random.Random, labels: list[str]) -> list | None:
    options = [
        {"label": label, "value": draw.choice(["v", "v", None])} for label in labels
    ]
    return draw.choice(
        [options] * 6 + [None, [None, *options], [{"label": None, "value": None}]]
    )


def _random_rule(draw: random.Random, make_document) -> dict:
    locations = draw.choices(LOCATION_NAMES, k=draw.choice([0, 1, 1, 1, 2, 3]))
    if draw.random() < 0.12:
        locations = draw.sample(LOCATION_NAMES[:9], draw.randint(7, 9))
    return {
        "id": draw.choice([None, "", "a", "b", "c", "d"]),
        "name": _skewed_choice(draw, RULE_NAMES),
        "entitytypeenum": draw.choice(STATUSES),
        "updatedat": None if draw.random() < 0.06 else _random_timestamp(draw),
        "location": make_document(
            draw, _skewed_choice(draw, [locations] * 9 + [["Arden"]])
        ),
        "locationtype": make_document(
            draw, [draw.choice([*LEVELS, *LEVELS, "Zone", ""])]
        ),
        "bookingtype": make_document(
            draw, draw.choices([*BOOKING_LABELS, "Hydra ", ""], k=3)
        ),
        **{name: draw.choice(PERCENTAGE_VALUES) for name in PERCENTAGE_COLUMNS},
    }


def _random_feed_line(draw: random.Random, line_id: int, rules: list[dict]) -> dict:
    version = (
        draw.choice(rules[:20])
        if draw.random() < 0.3
        else _random_rule(draw, _random_text_document)
    )
    payload = json.dumps(
        version, default=datetime.isoformat, sort_keys=draw.random() < 0.5
    )
    return {
        "line_id": line_id,
        "received_at": _random_timestamp(draw),
        "payload": draw.choice(MALFORMED_LINES) if draw.random() < 0.15 else payload,
    }


def _random_residence(draw: random.Random) -> dict:
    return {
        "residence_name": _skewed_choice(draw, RESIDENCE_NAMES),
        "core_residence_name": draw.choice(CORE_RESIDENCE_NAMES),
        "residence_category": draw.choice(CATEGORIES),
        "estate_gender": draw.choice(
            ["MALE", "FEMALE", "MIXED", " male ", "any", None]
        ),
        "room_count": draw.choice([None, -1, 0, 5, 10, 10, 40]),
        "bed_count": draw.choice([None, -1, 0, 10, 20, 20, 2**31 - 1]),
        "micromarket_id": _skewed_choice(
            draw, [None, "m1 ", "lost", *[f"m{n}" for n in range(11)]]
        ),
    }


def _random_change(draw: random.Random, change_id: int) -> dict:
    op = draw.choice(["UPSERT"] * 7 + ["DELETE"] * 2 + ["upsert", None])
    return {
        "change_id": change_id,
        "changed_at": _random_timestamp(draw),
        "op": op,
        **_random_residence(draw),
    }
