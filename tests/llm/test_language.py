import random

import numpy as np
import pyarrow as pa
import pytest

from crisol.llm.language import (
    SLOT_BITS,
    LanguageFilters,
    identify_languages,
    train_language_filters,
)
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(5)
    rows = [
        (generate_text(rng, 80, lang), lang) for lang in SYLLABLES for _ in range(30)
    ]
    noisy_rows = [
        (generate_text(rng, 80, "es"), "en"),
        (generate_text(rng, 80), None),
        (None, "es"),
    ]
    return train_language_filters(documents(spark, rows + noisy_rows, LABELLED_SCHEMA))


def test_identifies_language_of_unseen_texts(spark, filters):
    rng = random.Random(6)
    rows = [
        (generate_text(rng, n, lang).upper(), lang)
        for lang in SYLLABLES
        for n in (3, 20, 50_000)
    ]
    results = identify_languages(
        documents(spark, rows, LABELLED_SCHEMA), filters
    ).collect()
    assert all(row.lang_pred == row.lang and 0.6 < row.score <= 1 for row in results)


def test_prediction_uses_full_text(filters):
    rng = random.Random(7)
    languages, _ = filters.identify(
        pa.array([f"{generate_text(rng, 2000)} {generate_text(rng, 9000, 'ru')}"])
    )
    assert languages.to_pylist() == ["ru"]


def test_handles_edge_case_rows(spark, filters):
    rows = make_edge_case_rows()
    results = identify_languages(
        with_conflicting_columns(documents(spark, rows), "score"), filters
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row.score <= has_letter


def test_tie_resolves_to_first_language(filters):
    languages, scores = filters.identify(pa.array(["日本語"]))
    assert (languages.to_pylist(), list(scores)) == (["en"], [0])


def test_saturated_filter_false_positives_do_not_change_prediction(filters):
    noise = np.random.default_rng(1).random(2**SLOT_BITS) < 0.9
    noisy_filters = LanguageFilters(
        [*filters.languages, "zz"],
        filters.slices | noise.astype(np.uint8) << 3,
        np.append(filters.false_positive_rates, 0.9**2),
    )
    rng = random.Random(8)
    languages, _ = noisy_filters.identify(
        pa.array([f"{generate_text(rng, 900)} {generate_text(rng, 600, 'ru')}"])
    )
    assert languages.to_pylist() == ["en"]


def test_supports_more_than_eight_languages(spark):
    rows = [(f"{letter * 5} {letter * 3}", f"l{letter}") for letter in "abcdefghijk"]
    docs_df = documents(spark, rows, LABELLED_SCHEMA)
    results = identify_languages(docs_df, train_language_filters(docs_df)).collect()
    assert all(row.lang_pred == row.lang for row in results)


def test_empty_training_set(spark):
    empty_df = documents(spark, [], LABELLED_SCHEMA)
    filters = train_language_filters(empty_df)
    assert identify_languages(empty_df, filters).collect() == []
    row = identify_languages(documents(spark, [(1, "words")]), filters).first()
    assert (row.lang_pred, row.score) == ("und", 0)
