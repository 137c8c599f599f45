"""Quality rules with adaptive thresholds per language and source, using only built-in functions.

An outlier in a news feed can be normal in a forum, and word lengths differ between languages. Each
signal's quartiles are therefore sketched per language and source, and a document fails if it lies
far outside them (Tukey's fences). Unlike a fixed quantile cutoff, this leaves a clean source intact.
Per-source sketches are merged into language-level and corpus-level sketches.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisol.llm import quantiles, text_stats
from crisol.llm.columns import let, safe_ratio, text_or_empty, with_struct_fields
from crisol.operators.skew import lookup
from crisol.sources.workspace import checkpoint, checkpoint_with_stats

MIN_WORDS = 10
REPEAT_WINDOW_WORDS = 5
MAX_REPEAT_PERCENT = 20

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]

# Grouping columns of the peer groups a document is compared with, from most to least specific.
PEER_GROUPS = (("lang", "source"), ("lang",), ())

_SKETCH_KEY = ["peers", "signal"]


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts. High outliers are flagged, and low ones too if ``two_sided``.

    ``min_spread`` is a floor on the interquartile range (IQR), for groups with little variation.
    """

    name: str
    part: str
    whole: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return safe_ratio(F.col(self.part), F.col(self.whole))

    def is_outlier(self, quartiles: Column, iqr_multiplier: float) -> Column:
        margin = iqr_multiplier * F.greatest(
            quartiles[1] - quartiles[0], F.lit(self.min_spread)
        )
        too_high = self.value() > quartiles[1] + margin
        return (
            too_high | (self.value() < quartiles[0] - margin)
            if self.two_sided
            else too_high
        )


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", min_spread=0.75, two_sided=True),
    Signal("symbols", "n_symbols", "word_chars", min_spread=0.01),
    Signal("repeated_lines", "n_dup_lines", "n_lines", min_spread=0.1),
    Signal("repeated_words", "n_repeat_words", "n_words", min_spread=0.05),
)


def apply_quality_rules(
    docs: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_peers: int = 50,
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``base_failed``, ``outliers`` (signal names) and the ``kept`` flag.

    The base rules reject texts with fewer than ten words, including null and empty texts, or with
    over 20% of their words in repeated passages. These texts are excluded from the quartiles. A
    null language or source forms its own group, and duplicate rows are each counted. ``text`` is
    read once and dropped; all other columns are checkpointed with the counts before evaluation.

    Args:
        docs: Rows with ``text``, ``lang`` and ``source``.
        signals: The signals to compare with the peer group.
        iqr_multiplier: How many IQRs a signal may lie outside the quartiles. A value exactly on
            the threshold passes.
        min_peers: Minimum peer group size. A smaller language and source group falls back to the
            language, then to the corpus. If the corpus is also too small, only base rules apply.
    """
    counts_df = docs.select(
        F.inline(F.array(text_counts(text_or_empty()))),
        F.array(*(_peer_key(columns) for columns in PEER_GROUPS)).alias("peer_keys"),
        F.struct("*").dropFields("text").alias("row"),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    flagged_df = checkpoint(counts_df.withColumn("base_failed", base_failed))

    quartiles = checkpoint_with_stats(
        _compute_peer_quartiles(flagged_df, signals, min_peers)
    )
    level_columns = [f"level{level}" for level in range(len(PEER_GROUPS))]
    for level, level_column in enumerate(level_columns):
        flagged_df = lookup(
            flagged_df.withColumn("peers", F.col("peer_keys")[level]),
            quartiles.rows.withColumnRenamed("quartiles", level_column),
            ["peers"],
            "left",
            spread_by=COUNT_COLUMNS,
            table_bytes=quartiles.n_bytes,
        )
    peer_quartiles = F.coalesce(*level_columns)
    checks = (
        F.when(s.is_outlier(peer_quartiles[s.name], iqr_multiplier), s.name)
        for s in signals
    )
    outliers = F.array_compact(F.array(*checks))
    passed = ~F.col("base_failed") & (F.size(outliers) == 0)
    result = F.struct(
        *COUNT_COLUMNS, "base_failed", outliers.alias("outliers"), passed.alias("kept")
    )
    return with_struct_fields(flagged_df, result, unpack="row")


def text_counts(text: Column) -> Column:
    """Return the ``COUNT_COLUMNS`` of a text as a struct. Characters are counted as code points."""

    def build_counts(parts: Column) -> Column:
        values = [
            F.size(parts.words),
            F.length(F.array_join(parts.words, "")),
            text_stats.count_characters(text, text_stats.SYMBOL_PATTERN),
            F.size(parts.lines),
            text_stats.count_duplicates(parts.lines),
            let(
                parts.words,
                lambda w: text_stats.count_words_in_repeats(w, REPEAT_WINDOW_WORDS),
            ),
        ]
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(COUNT_COLUMNS, values)
            )
        )

    words = text_stats.split_words(text)
    lines = text_stats.split_nonblank_lines(text)
    return let(F.struct(words.alias("words"), lines.alias("lines")), build_counts)


def _peer_key(columns: Sequence[str]) -> Column:
    values = F.array(*(F.col(name).cast("string") for name in columns))
    return F.to_json(values.cast("array<string>"))


def _compute_peer_quartiles(
    counts_df: DataFrame, signals: Sequence[Signal], min_peers: int
) -> DataFrame:
    """Compute each signal's quartiles for every peer group with at least ``min_peers`` rows."""
    signal_map = F.create_map(
        *(item for s in signals for item in (F.lit(s.name), s.value()))
    )
    signal_values = counts_df.filter("NOT base_failed").select(
        "peer_keys", F.explode(signal_map).alias("signal", "value")
    )
    sketches = quantiles.build_sketch(signal_values, ["peer_keys", "signal"], "value")
    merged = quantiles.merge(
        sketches.withColumn("peers", F.explode("peer_keys")), _SKETCH_KEY
    )
    return (
        quantiles.quantiles(merged, _SKETCH_KEY, [0.25, 0.75])
        .filter(F.col("n") >= min_peers)
        .groupBy("peers")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("signal", "quantiles"))).alias(
                "quartiles"
            )
        )
    )
