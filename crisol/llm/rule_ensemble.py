"""An interpretable quality classifier built from a short list of weighted rules (RuleFit).

Shallow trees are trained on text statistics, and every path from a root is a candidate rule. Lasso
logistic regression selects a sparse subset (Friedman and Popescu, "Predictive Learning via Rule
Ensembles", 2008). The rules compile to one column expression, so scoring needs no Python UDF, no
shuffle and no model on the executors.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple, Self

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisol.llm import text_stats
from crisol.llm.columns import let, safe_ratio, total, text_or_empty, with_struct_fields
from crisol.sources.workspace import checkpoint

CHARACTER_RATIO_PATTERNS = {
    "symbol_share": text_stats.SYMBOL_PATTERN,
    "capital_share": r"\p{Lu}",
    "digit_share": "[0-9]",
    "stop_share": "[.!?]",
}

STATISTICS = [
    "n_words",
    "word_length",
    "words_per_line",
    "repeated_word_share",
    "repeated_line_share",
    *CHARACTER_RATIO_PATTERNS,
]


class Condition(NamedTuple):
    """A threshold predicate on one statistic: ``>`` if ``above``, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        terms = (
            _rule_indicator(rule, statistics) * weight
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-total(F.array(F.lit(self.intercept), *terms))))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        rules = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.3f}", *rules])

    def to_json(self) -> str:
        return json.dumps(
            {"intercept": self.intercept, "rules": list(self.weights.items())}
        )

    @classmethod
    def from_json(cls, text: str) -> Self:
        payload = json.loads(text)
        weights = {
            tuple(Condition(*c) for c in rule): weight
            for rule, weight in payload["rules"]
        }
        return cls(payload["intercept"], weights)


def train_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    n_trees: int = 16,
    max_depth: int = 3,
    l1_penalty: float = 0.003,
) -> RuleEnsemble:
    """Train a rule ensemble on the documents whose ``quality`` is labelled 0 or 1.

    Other labels and rows with a null id are ignored. Duplicate ids count once, using the minimum
    label and statistics. If there is only one class, the model has no rules and predicts the
    smoothed label mean for every text, or 0.5 if there are no labels.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        labels: Rows with ``doc_id`` and ``quality``.
        max_rows: Maximum number of training labels, sampled by id hash. This also bounds the size
            of the label broadcast and of the single sorted partition used for training, which
            makes the model independent of input partitioning and order.
        n_trees: Number of trees used to generate candidate rules.
        max_depth: Maximum tree depth, and therefore the maximum number of conditions per rule.
        l1_penalty: Lasso regularization strength. Higher values select fewer rules.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("quality").cast("double").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    train_df = checkpoint(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", text_statistics(F.col("text")).alias("statistics"))
        .repartition("doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .repartition(1)
        .sortWithinPartitions("doc_id")
    )
    n_rows, n_positive = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    rules = (
        _extract_tree_rules(train_df, n_trees, max_depth)
        if 0 < n_positive < n_rows
        else []
    )
    if not rules:
        return RuleEnsemble(math.log((n_positive + 1) / (n_rows - n_positive + 1)), {})

    lasso = LogisticRegression(
        elasticNetParam=1.0, regParam=l1_penalty, maxIter=50, tol=1e-5
    )
    model = lasso.fit(
        _with_features(
            train_df, [_rule_indicator(r, F.col("statistics")) for r in rules]
        )
    )
    weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a ``score`` column computed only from the text. Null text is treated as empty."""
    score = let(text_statistics(text_or_empty()), model.probability)
    return with_struct_fields(docs, F.struct(score.alias("score")))


def text_statistics(text: Column) -> Column:
    """Return the ``STATISTICS`` of a text as a struct. All are 0 for an empty text."""

    def build_statistics(parts: Column) -> Column:
        n_words = F.size(parts.words)
        n_lines = F.size(parts.lines)
        counts = (
            text_stats.count_characters(text, pattern)
            for pattern in CHARACTER_RATIO_PATTERNS.values()
        )
        values = [
            n_words.cast("double"),
            safe_ratio(parts.n_chars, n_words),
            safe_ratio(n_words, n_lines),
            safe_ratio(text_stats.count_duplicates(parts.words), n_words),
            safe_ratio(text_stats.count_duplicates(parts.lines), n_lines),
            *(safe_ratio(count, parts.n_chars) for count in counts),
        ]
        return F.struct(*(value.alias(name) for name, value in zip(STATISTICS, values)))

    words = text_stats.split_words(text)
    lines = text_stats.split_nonblank_lines(text)
    parts = F.struct(
        words.alias("words"), lines.alias("lines"), F.length(text).alias("n_chars")
    )
    return let(parts, build_statistics)


def _rule_indicator(rule: Rule, statistics: Column) -> Column:
    """Return 1 if all conditions of the rule are met, otherwise 0."""
    predicates = ((statistics[c.statistic] > c.threshold) == c.above for c in rule)
    return reduce(and_, predicates).cast("double")


def _with_features(train_df: DataFrame, features: Sequence[Column]) -> DataFrame:
    return train_df.select(
        "label", array_to_vector(F.array(*features)).alias("features")
    )


def _extract_tree_rules(
    train_df: DataFrame, n_trees: int, max_depth: int
) -> list[Rule]:
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, maxBins=128, minInstancesPerNode=3, seed=1
    ).fit(_with_features(train_df, [F.col("statistics")[name] for name in STATISTICS]))
    roots = (tree._java_obj.rootNode() for tree in forest.trees)
    return sorted({rule for root in roots for rule in _iter_descendant_rules(root, ())})


def _iter_descendant_rules(node: JavaObject, path: Rule) -> Iterator[Rule]:
    """Yield each descendant node's rule, keeping the tightest bound per statistic and direction."""
    if not node.numDescendants():
        return
    split = node.split()
    statistic = STATISTICS[split.featureIndex()]
    threshold = split.threshold()
    for above, child in ((False, node.leftChild()), (True, node.rightChild())):
        other_conditions = (
            c for c in path if (c.statistic, c.above) != (statistic, above)
        )
        rule = tuple(
            sorted([*other_conditions, Condition(statistic, above, threshold)])
        )
        yield rule
        yield from _iter_descendant_rules(child, rule)
