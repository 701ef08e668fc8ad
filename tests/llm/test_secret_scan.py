"""Tests for secret detection and redaction. All passwords, tokens and keys here are fake."""

import hashlib
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bedledger.llm.guessing import SEGMENT_BITS, GuessModel, run_bits
from bedledger.llm.queries import read_documents, secret_spans
from bedledger.llm.secret_scan import SecretScanner, redact_secrets, scan_secrets
from tests.llm.corpus import document, make_documents_df, make_edge_case_documents
from tests.support import assert_same_rows

GUESS_MODEL = GuessModel()
ACCESS_KEY = "AKIA" + "MADEUP23" * 2
EXPECTED_FINDINGS = {
    '\U0001f600 API_KEY\' : "xxxxxxxxxxxx"': [("assign", "API_KEY' : \"xxxxxxxxxxxx")],
    "token=xxxxxxxxxxx": [],
    "to\u212aen=xxxxxxxxxxxx": [],
    f"{ACCESS_KEY} AKIAMADEUP1234567": [("access", ACCESS_KEY)],
    "0123456789abcdef 0123456789abcde 0123456789ABCDEF": [("hex", "0123456789abcdef")],
    "secret=9f3c07be51d2a864": [
        ("assign", "secret=9f3c07be51d2a864"),
        ("hex", "9f3c07be51d2a864"),
        ("strong", "9f3c07be51d2a864"),
    ],
    "pwd: k9$Tq!x2#Lm": [("strong", "k9$Tq!x2#Lm")],
    "My password is Summer2024!.": [("weak", "Summer2024!")],
    "db://user:Dragon1987@host --password 'v8 Zq%1-pW'": [
        ("weak", "Dragon1987"),
        ("strong", "v8 Zq%1-pW"),
    ],
    "password: changeme\npassword = ${DB_PASS}\ntoken = get()\npwd=<yours>": [],
    "The password is forgotten. Her secret: patience and time.": [],
}


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ("P@ssw0rd1987", [("word", "P@ssw0rd"), ("date", "1987")]),
        ("zxcvbn24.12.1999", [("walk", "zxcvbn"), ("date", "24.12.1999")]),
        ("k7k7k7k7monkey", [("brute", "k7"), ("repeat", "k7k7k7"), ("word", "monkey")]),
        ("mnopqrs%Z", [("sequence", "mnopqrs"), ("brute", "%Z")]),
        ("", []),
    ],
)
def test_segments_value_into_patterns(value, expected):
    _, segments = GUESS_MODEL.cheapest(value)
    assert [(kind, value[start:end]) for kind, start, end in segments] == expected


@settings(deadline=None, derandomize=True, database=None, max_examples=60)
@given(
    st.lists(
        st.sampled_from(["my", "Key", "2001", "asdf", "cde", "aa", "7", "é"]),
        max_size=4,
    )
)
def test_segmentation_has_minimum_cost(fragments):
    value = "".join(fragments)[:10]

    def enumerate_costs(start):
        if start == len(value):
            yield 0.0
        for end in range(start + 1, len(value) + 1):
            match_bits = [
                bits for _, bits in GUESS_MODEL.whole_matches(value[start:end])
            ]
            runs = [run for run in GUESS_MODEL.runs if end - start >= run.shortest]
            match_bits += [run_bits(run, value, start, end) for run in runs]
            yield from (
                SEGMENT_BITS + min(match_bits) + suffix_cost
                for suffix_cost in enumerate_costs(end)
            )

    assert math.isclose(GUESS_MODEL.cheapest(value)[0], min(enumerate_costs(0)))


def test_scan_secrets_returns_expected_findings(spark):
    padding = "plain words " * 20_000
    expected = {**EXPECTED_FINDINGS, padding + ACCESS_KEY: [("access", ACCESS_KEY)]}
    rows = [document(n, text) for n, text in enumerate(expected)]
    rows += [row for row in make_edge_case_documents() if row[0] != -7]
    scanned = scan_secrets(make_documents_df(spark, rows, clashing=True)).collect()
    assert len(scanned) == len(rows)
    for row in scanned:
        actual = [
            (secret.kind, row.text[secret.start : secret.end]) for secret in row.secrets
        ]
        assert actual == expected.get(row.text, [])


def test_redacts_exactly_the_password_in_each_syntax(spark):
    templates = [
        "DB_PASS=VALUE",
        "SECRET_KEY_BASE: VALUE",
        "conf['password'] = 'VALUE'",
        "const pwd = `VALUE`;",
        "<dbPassword>VALUE</dbPassword>",
        "Server=db;Pwd=VALUE;User Id=ann;Database=sales",
        "https://host.test/?token=VALUE&pwd=VALUE&page=2",
        "redis://:VALUE@host:6379/0",
    ]
    cases = [
        (template, value)
        for template in templates
        for value in ("k9$Tq!x2#Lm", "k9(Tq!x&2;Lm)")
    ]
    cases += [
        ('{"pwd": "VALUE", "user": "ann"}', value)
        for value in (r"k9\"$Tq!x2", "Xk9(Tq7)")
    ]
    cases += [
        ("pwd='VALUE'", "k9$Tq!x2\\"),
        ('{"Authorization": "Bearer VALUE"}', "Zk39xQ1mPv"),
    ]
    rows = [
        document(n, template.replace("VALUE", value))
        for n, (template, value) in enumerate(cases)
    ]
    expected = [
        (n, template.replace("VALUE", "<SECRET>"))
        for n, (template, _) in enumerate(cases)
    ]
    assert_same_rows(
        redact_secrets(make_documents_df(spark, rows)).select("doc_id", "text"),
        expected,
    )


@pytest.mark.parametrize(
    "text",
    [
        "connect(pwd=user_input)",
        "pwd = options.db_password",
        "pwd = str(os.environ['DB'])",
        "password_file=/etc/keys/k9Tq password_length=4096",
        "https://host.test:8443/people/@ann",
        "<password>${DB_PASSWORD}</password>",
        "a mountain pass: Zirmsee-2741",
    ],
)
def test_no_false_positives_in_code_and_config(text):
    assert SecretScanner().findings(text) == []


def test_very_long_value_is_scored_without_truncation():
    assert SecretScanner().findings("pwd=" + "*" * 5000) == []
    ((kind, start, end, _),) = SecretScanner().findings(
        "pwd=" + "*" * 5000 + "k9$Tq!x2#Lm"
    )
    assert (kind, start, end) == ("strong", 4, 5015)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = {f"é secret=9f3c07be51d2a864 and {ACCESS_KEY}": "é <SECRET> and <SECRET>"}
    texts |= {"clean": "clean", "": "", None: None}
    docs = make_documents_df(
        spark, [document(1, text) for text in texts] * 2, clashing=True
    )
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    assert_same_rows(redacted.select("text"), list(zip(texts.values())) * 2)
    assert (
        redact_secrets(make_documents_df(spark)).isEmpty()
        and scan_secrets(make_documents_df(spark)).isEmpty()
    )


def test_sample_corpus_base_spans_match_regex_reference(spark, sample_folder):
    def hash_spans(text):
        assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
        spans = [
            (m.start(), 0, "assign", m.end())
            for m in re.finditer(assignment_pattern, text)
            if m[2][11:]
        ]
        spans += [
            (m.start(), 1, "access", m.end())
            for m in re.finditer("AKIA[A-Z0-9]{14,}", text)
        ]
        spans += [
            (m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]{16,}", text)
        ]
        serialized = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)
        )
        return hashlib.sha256(serialized.encode()).hexdigest()

    rows = read_documents(spark, sample_folder).collect()
    actual = secret_spans(spark, sample_folder).select("doc_id", "base_sha256")
    assert_same_rows(actual, [(row.doc_id, hash_spans(row.text)) for row in rows])
