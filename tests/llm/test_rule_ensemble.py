import random

import pytest

from crisol.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    train_rule_ensemble,
    score_quality,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def make_labelled_texts(seed, n_docs):
    """Yield ``(doc_id, text, quality)`` rows, corrupting low-quality texts in one of three ways."""
    rng = random.Random(seed)
    corruptions = [
        str.upper,
        lambda s: s.replace(" ", " ## "),
        lambda s: f"{s[:40]} " * 12,
    ]
    for doc_id in range(n_docs):
        text = generate_text(rng, rng.randint(30, 120))
        quality = int(rng.random() < 0.6)
        yield doc_id, text if quality else rng.choice(corruptions)(text), quality


@pytest.fixture(scope="module")
def model(spark):
    rows = list(make_labelled_texts(18, 500))
    labels = [(doc_id, quality ^ (doc_id % 40 == 0)) for doc_id, _, quality in rows]
    labels += [(None, 1), (9000, None), (9001, 7), (8999, 1), (8999, 1), (12345, 0)]
    docs_df = documents(spark, [row[:2] for row in rows] + make_edge_case_rows())
    docs_df = with_conflicting_columns(docs_df, "label", "quality")
    return train_rule_ensemble(
        docs_df,
        with_conflicting_columns(documents(spark, labels, LABEL_SCHEMA), "text"),
        max_rows=400,
    )


def test_classifies_unseen_texts_accurately(spark, model):
    docs_df = documents(
        spark,
        list(make_labelled_texts(19, 300)),
        "doc_id long, text string, quality int",
    )
    results = score_quality(docs_df, model).collect()
    assert sum((row.score >= 0.7) == row.quality for row in results) >= 0.95 * len(
        results
    )


def test_model_is_compact_and_json_serializable(model):
    assert 0 < len(model.weights) <= 60 and all(
        1 <= len(rule) <= 3 for rule in model.weights
    )
    assert RuleEnsemble.from_json(model.to_json()) == model
    assert "_share" in str(model)


def test_scores_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), (1, generate_text(random.Random(20), 100_000))]
    results = score_quality(
        with_conflicting_columns(documents(spark, rows), "score"), model
    ).collect()
    assert len(results) == len(rows) and all(0 <= row.score <= 1 for row in results)
    assert len({row.score for row in results if not row.text}) == 1


def test_greater_than_condition_excludes_threshold(spark):
    model = RuleEnsemble(0.0, {(Condition("n_words", True, 2.0),): 1000.0})
    scores_df = score_quality(documents(spark, [(1, "a b"), (2, "a b c")]), model)
    assert dict(scores_df.select("doc_id", "score").collect()) == {1: 0.5, 2: 1.0}


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 1), (2, 0)], 0.5)]
)
def test_insufficient_training_data_falls_back_to_prior(spark, labels, score):
    docs_df = documents(spark, [(1, "same"), (2, "same")])
    model = train_rule_ensemble(docs_df, documents(spark, labels, LABEL_SCHEMA))
    assert score_quality(docs_df, model).first().score == pytest.approx(score)
    assert score_quality(documents(spark, []), model).collect() == []
