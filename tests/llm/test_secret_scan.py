"""All credentials in this file are synthetic test data, mostly from a seeded random generator."""

import random
import re

import pytest
from pyspark.sql import functions as F

from crisol.llm.randomness import ALPHABETS, detect_encoding, randomness_p_value
from crisol.llm.secret_scan import (
    P_VALUE_THRESHOLDS,
    calibrate_thresholds,
    find_secrets,
    select_threshold,
    redact_text,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]


def brute_force_secret_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_chars in PATTERNS
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_chars
    ]
    return sorted(spans, key=lambda span: span[1])


def key(rng, encoding, length):
    return "".join(rng.choices(ALPHABETS[encoding], k=length))


def p_values(spark, tokens):
    tokens_df = documents(spark, list(enumerate(tokens)))
    p_value = randomness_p_value(F.col("text"), detect_encoding(F.col("text")))
    return [p for _, p in sorted(tokens_df.select("doc_id", p_value).collect())]


def test_known_secret_formats_match_brute_force(spark):
    rng = random.Random(13)
    parts = [
        "token",
        "API_key",
        "paſſword",
        "=",
        ":",
        " ",
        '"',
        "😀",
        "AKIA",
        "Q" * 8,
        "ab01" * 3,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(400)]
    texts.append("é ".join(key(rng, "hex", 24) for _ in range(5000)))
    rows = [*enumerate(texts), *make_edge_case_rows()]
    results = find_secrets(
        with_conflicting_columns(documents(spark, rows), "secrets"), {}
    ).collect()

    assert len(results) == len(rows)
    for row in results:
        assert [
            tuple(s) for s in row.secrets if s.kind != "random"
        ] == brute_force_secret_spans(row.text)


def test_whole_match_includes_keyword_but_min_length_applies_to_value(spark):
    cases = {
        f'😀 Token = "{"ab01" * 6}"': [("assign", 2, 35), ("hex", 11, 35)],
        "password: short": [],
        "apikey=sixsix": [("assign", 0, 13)],
    }
    result_df = find_secrets(
        documents(spark, list(enumerate(cases))), {}, whole_matches=True
    )
    assert {
        row.text: list(map(tuple, row.secrets)) for row in result_df.collect()
    } == cases


@pytest.mark.parametrize("length", [20, 64])
def test_random_keys_have_roughly_uniform_p_values(spark, length):
    rng = random.Random(length)
    values = p_values(
        spark,
        [key(rng, encoding, length) for encoding in ALPHABETS for _ in range(100)],
    )
    assert sum(p < 0.01 for p in values) < 0.03 * len(values)
    assert 0.4 < sum(p >= 0.5 for p in values) / len(values) < 0.65


def test_non_random_tokens_have_low_p_values(spark):
    patterns = (
        "00010002000300040005000a",
        "0123456789abcdef" * 3,
        "08192a3b4c5d6e7f" * 2,
    )
    names = [
        "AbstractSingletonProxyFactoryBean",
        "usr/share/locale/messages/index",
        "a+b_" * 6,
    ]
    assert max(p_values(spark, [*patterns, *names])) < 0.001


def test_flags_keys_of_unknown_format_but_not_prose(spark):
    rng = random.Random(14)
    secret_rows = [
        (n, f"{generate_text(rng, 9)} {key(rng, 'base64', 40)} {generate_text(rng, 9)}")
        for n in range(100)
    ]
    prose_rows = [
        (n, generate_text(rng, 9).replace(" ", rng.choice(["", "_", "-"])))
        for n in range(100, 400)
    ]
    docs_df = documents(spark, secret_rows + prose_rows)
    flagged_rows = (
        find_secrets(docs_df, calibrate_thresholds(docs_df))
        .filter(F.size("secrets") > 0)
        .collect()
    )
    assert len(flagged_rows) >= 97
    for row in flagged_rows:
        assert [row.text[s.start : s.end] for s in row.secrets] == [row.text.split()[9]]


def test_threshold_increases_with_false_positive_share():
    random_counts = [round(1000 * (1 - threshold)) for threshold in P_VALUE_THRESHOLDS]
    false_positive_counts = [5000, 2000, 900, 300, 20, 0, 0, 0, 0]
    assert select_threshold(random_counts, 0.05) == P_VALUE_THRESHOLDS[0]
    assert (
        select_threshold(
            [a + b for a, b in zip(random_counts, false_positive_counts)], 0.05
        )
        == 0.1
    )


def test_redaction_merges_overlapping_spans(spark):
    value = "0123456789abcdef01234567"
    cases = {
        f'😀 token = "{value}"\ufeff and {value}': '😀 token = "<SECRET>"\ufeff and <SECRET>',
        f"{value}\ufeffsecret=x.{value}.y z": "<SECRET>\ufeffsecret=<SECRET> z",
        "nothing here": "nothing here",
        None: None,
    }
    result_df = find_secrets(documents(spark, list(enumerate(cases))), {})
    assert (
        dict(
            result_df.select(
                "text", redact_text(F.col("text"), F.col("secrets"))
            ).collect()
        )
        == cases
    )


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert find_secrets(docs_df, calibrate_thresholds(docs_df)).collect() == []
