import random
import re
from collections import Counter

import pytest

from crisol.llm.quality_rules import apply_quality_rules
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)

SCHEMA = "doc_id long, text string, lang string, source string"
COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_quality_metrics(text):
    tokens = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(16)
    parts = [
        "a",
        "b😀",
        "<#>",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\u00a0",
        "a b a b ",
        "\x1c",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 90))) for _ in range(300)]
    texts += [generate_text(rng, 20_000) * 2]
    rows = [
        (doc_id, text, None, "web")
        for doc_id, text in [*enumerate(texts), *make_edge_case_rows()]
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows, SCHEMA), "kept", "n_words", "peers", "level0"
    )
    results = apply_quality_rules(docs_df).select("doc_id", "peers", *COLUMNS).collect()
    assert to_sorted_tuples(results) == to_sorted_tuples(
        (r[0], "other", *brute_force_quality_metrics(r[1])) for r in rows
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_outlier_thresholds_use_most_specific_peer_group(request, session):
    rng = random.Random(17)

    def generate_markup():
        return " ".join(f"<{word}>" for word in words(rng, 60))

    rows = [
        *((0, generate_text(rng, 60), "en", "news") for _ in range(400)),
        *((0, generate_markup(), "en", None) for _ in range(60)),
        (1, generate_markup(), "en", "news"),
        (2, generate_markup(), "en", "too small a source"),
        (3, generate_markup(), "xx", "news"),
        (4, " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=60)), "en", "news"),
        (5, generate_text(rng, 9), "en", "news"),
    ]
    result_df = apply_quality_rules(
        documents(request.getfixturevalue(session), rows, SCHEMA)
    )
    rejected_rows = result_df.filter("NOT kept").select("doc_id", "outliers").collect()
    assert dict(rejected_rows) == dict.fromkeys([1, 2, 3], ["symbols"]) | {
        4: ["word_length"],
        5: [],
    }


def test_only_base_rules_apply_without_peer_group(spark):
    rows = [(1, "# a | b $ c % d & e", None, None), (2, None, None, None)]
    result_df = apply_quality_rules(documents(spark, rows, SCHEMA))
    assert dict(result_df.select("doc_id", "kept").collect()) == {1: True, 2: False}


def test_empty_table(spark):
    assert apply_quality_rules(documents(spark, [], SCHEMA)).collect() == []
