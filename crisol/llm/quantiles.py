"""Mergeable quantile sketches stored as DataFrame rows, using only built-in functions.

A sketch counts values in buckets whose bounds grow by a constant factor (Masson et al., "DDSketch",
2019). Its size is logarithmic in the value range and independent of the row count. Sketches merge
by summing counts, so tasks pre-aggregate before the shuffle, a large group is distributed across
its buckets, and the quantiles do not depend on the input partitioning.
"""

import math
from collections.abc import Sequence
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisol.llm.columns import let, prefix_scan

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Return each bucket's ``middle`` and count ``n`` per group. Values must be non-negative."""
    upper_bound = F.pow(
        _BUCKET_GROWTH_FACTOR, F.ceil(F.log(column) / math.log(_BUCKET_GROWTH_FACTOR))
    )
    midpoint = F.when(F.col(column) > 0, upper_bound * (1 - RELATIVE_ERROR)).otherwise(
        0.0
    )
    return df.groupBy(*group_by, midpoint.alias("middle")).agg(
        F.count(column).alias("n")
    )


def merge(sketches: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Merge the sketches in each group by summing their bucket counts."""
    return sketches.groupBy(*group_by, "middle").agg(F.sum("n").alias("n"))


def quantiles(
    sketches: DataFrame, group_by: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return each group's count ``n`` and its ``quantiles``, accurate to ``RELATIVE_ERROR``."""

    def estimate_quantiles(buckets: Column) -> Column:
        def get_quantile(probability: float, cum_counts: Column) -> Column:
            target_rank = probability * F.element_at(cum_counts, -1)
            return buckets[
                F.size(F.filter(cum_counts, lambda n: n < target_rank))
            ].middle

        return let(
            prefix_scan(buckets.n, add),
            lambda cum_counts: F.array(
                *(get_quantile(p, cum_counts) for p in probabilities)
            ),
        )

    buckets = F.sort_array(F.collect_list(F.struct("middle", "n")))
    estimates = let(buckets, estimate_quantiles).alias("quantiles")
    return sketches.groupBy(*group_by).agg(estimates, F.sum("n").alias("n"))
