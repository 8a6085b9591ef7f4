"""Tests for pattern- and novelty-based secret detection. All keys and passwords are synthetic."""

import hashlib
import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_by_doc_id, generate_text
from wardlens.llm import corpus, queries
from wardlens.llm.secret_scan import NoveltyRule, SecretScanner

ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
FRAGMENTS = [
    "token",
    "PassWd",
    "api_key",
    "APIKEY",
    "ſecret",
    "toKen",
    "=",
    ":",
    " ",
    '"',
    "'",
]
FRAGMENTS += ["AKIA", "ABCDEFG", "0123abcd", "x", "\n", "😀", "é", "token="]


@pytest.fixture(scope="module")
def scan():
    scanner = SecretScanner(NoveltyRule())
    return lambda text: scanner([text])[0][0]


def match_then_filter(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def novel(scan, text):
    return [text[start:end] for kind, start, end in scan(text) if kind == "novel"]


@settings(deadline=None, max_examples=600)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8).map("".join))
def test_patterns_are_matched_before_min_length_filter(scan, text):
    assert [span for span in scan(text) if span[0] != "novel"] == match_then_filter(
        text
    )


def test_keyword_consumed_as_short_value_is_not_rematched(scan):
    assert scan("secret: token: nopqrstuvwxyz") == match_then_filter(
        "secret: token: nopqrstuvwxyz"
    )


def test_offsets_count_code_points(scan):
    assert scan('😀é token = "0123456789abcdef"') == [
        ("assign", 3, 28),
        ("hex", 12, 28),
    ]


@pytest.mark.parametrize(
    "line",
    [
        "Authorization: Bearer {}",
        "db://admin:{}@host/main",
        "ssh_key => '{}'",
        "the password is {}.",
    ],
)
def test_random_keys_in_credential_context_are_novel(scan, line):
    rng, n_detected = random.Random(line), 0
    for length in (20, 32, 64, 300) * 10:
        key = "7" + "".join(rng.choices(string.ascii_letters + string.digits, k=length))
        padding = generate_text(rng, rng.choice([0, 300]))
        n_detected += novel(scan, f"{padding}\n{line.format(key)}\n{padding}") == [key]
    assert n_detected == 40


@pytest.mark.parametrize(
    "text",
    [
        "Authorization: Bearer getAccessTokenFromRequest",
        "the key is 1111111111111111XXXXXXXXXXXXXXXX1111",
        "def loadQuarzFlyweightJig(): ...\nsigning key -> loadQuarzFlyweightJig",
        "build Zq8vK2mXw9Lp4Rt7Yb3Nc6Hd finished",
        "password reset\nZq8vK2mXw9Lp4Rt7Yb3Nc6Hd",
    ],
)
def test_identifiers_placeholders_and_strings_without_credential_context_are_not_novel(
    scan, text
):
    assert novel(scan, text) == []


def test_reports_each_key_occurrence_as_novel_unless_it_matches_a_pattern(scan):
    key = "Zq8vK2mXw9Lp4Rt7Yb3Nc6Hd"
    assert novel(scan, f"Bearer {key}\nBearer {key}\ntoken = {key}") == [key, key]


def test_finds_all_keys_in_long_text(scan):
    rng = random.Random(4)
    keys = ["7" + "".join(rng.choices(string.ascii_letters, k=40)) for _ in range(5000)]
    assert novel(scan, "\n".join(f"Bearer {key}" for key in keys)) == keys


def test_secret_spans_query_counts_and_hashes_pattern_matches(spark, medium_dir):
    texts = collect_by_doc_id(corpus.documents(spark, medium_dir), "text")
    n_spans = 0
    for row in queries.secret_spans(spark, medium_dir).collect():
        spans = match_then_filter(texts.pop(row.doc_id))
        serialized = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert set(serialized) <= set(row.spans.split(","))
        n_spans += len(spans)
    assert n_spans and not texts
