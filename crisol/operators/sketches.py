"""Approximate statistics from sketches that are built per task and are cheap to merge.

A large scan produces too many sketches for a single reducer, so they are merged in two stages:
first within buckets of partitions, then across the buckets.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crisol.fields import CODE
from crisol.functions import sql
from crisol.operators.extracts import (
    FILE_KEY,
    code,
    create_placeholder_rows,
    summarise_in_field_batches,
    union_sources,
    union_all,
)
from crisol.specs import Extracts

# Sketches of 2**14 entries have a standard error of about 0.8%.
SKETCH_BITS = 14

# The frequent-items sketch overcounts by no more than about 3.5 / TRACKED_CODES of all lines.
TRACKED_CODES = 10_000

MERGE_BUCKETS = 512

WIDTH_PERCENTILES = (50, 95, 99)
GOLDEN_SET = "golden"


def _merge_bucket() -> Column:
    return (F.spark_partition_id() % MERGE_BUCKETS).alias("lane")


def estimate_field_cardinality(extracts: Extracts) -> DataFrame:
    """Count non-empty values per source and field, and estimate cardinality with HyperLogLog."""

    def build_sketches(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
        sketches_sql = sql.array(
            f"struct({sql.literal(name)} AS field_name, "
            f"count(IF({sql.quoted(name)} <> '', 1, NULL)) AS n_values, "
            # The sketch itself skips null and empty strings.
            f"hll_sketch_agg({sql.quoted(name)}, {SKETCH_BITS}) AS sketch)"
            for name in fields
        )
        per_bucket = lines.groupBy(_merge_bucket()).agg(
            F.expr(f"inline({sketches_sql})")
        )
        return union_all(
            [
                per_bucket,
                create_placeholder_rows(lines.sparkSession, "field_name", fields),
            ]
        )

    return (
        summarise_in_field_batches(extracts, build_sketches)
        .groupBy("source", "field_name")
        .agg(
            F.expr("coalesce(sum(n_values), 0) AS n_values"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch, true)) AS est_distinct"),
        )
    )


def compute_width_quantiles(extracts: Extracts) -> DataFrame:
    """Compute byte-length quantiles of the non-empty values per source and field.

    Lengths have low cardinality, so an exact histogram is as small as a quantile sketch would be.
    """

    def build_histogram(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
        lengths_sql = sql.array(f"octet_length({sql.quoted(name)})" for name in fields)
        field_name_sql = f"{sql.array(map(sql.literal, fields))}[pos] AS field_name"
        exploded = lines.selectExpr(
            f"posexplode({lengths_sql}) AS (pos, n_bytes)"
        ).filter("n_bytes > 0")
        return (
            exploded.groupBy("pos", "n_bytes")
            .count()
            .selectExpr(field_name_sql, "n_bytes", "count")
        )

    field_window = Window.partitionBy("source", "field_name")
    return (
        summarise_in_field_batches(extracts, build_histogram)
        .withColumns(
            {
                "up_to": F.sum("count").over(field_window.orderBy("n_bytes")),
                "total": F.sum("count").over(field_window),
            }
        )
        .groupBy("source", "field_name")
        .agg(
            F.sum("count").alias("n_values"),
            F.max("n_bytes").alias("max_bytes"),
            *(
                F.expr(
                    f"min(IF(100 * up_to >= {p} * total, n_bytes, NULL)) AS p{p}_bytes"
                )
                for p in WIDTH_PERCENTILES
            ),
        )
    )


def estimate_hot_codes(extracts: Extracts, min_share: float = 0.01) -> DataFrame:
    """Find codes with at least ``min_share`` of a source's lines, using a frequent-items sketch.

    The threshold is lowered by 25% so that sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    return (
        union_sources(extracts, code())
        .groupBy("source", _merge_bucket())
        .agg(
            F.expr(f"approx_top_k_accumulate({CODE}, {TRACKED_CODES}) AS sketch"),
            F.expr("count(*) AS n_lines"),
        )
        .groupBy("source")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {TRACKED_CODES}) AS sketch"),
            F.expr("sum(n_lines) AS total_lines"),
        )
        .selectExpr(
            "source",
            f"inline(approx_top_k_estimate(sketch, {int(1 / threshold) + 1})) AS ({CODE}, est_lines)",
            "total_lines",
        )
        .filter(F.col("est_lines") >= threshold * F.col("total_lines"))
    )


def code_sketches(records: DataFrame, extracts: Extracts) -> DataFrame:
    """Build a theta sketch of the codes in each file, and in ``records`` as source ``golden``."""
    golden_codes = records.select(F.lit(GOLDEN_SET).alias("source"), code())
    # Hash the codes first because the sketch would skip the empty string.
    return (
        union_all([union_sources(extracts, "file_date", code()), golden_codes])
        .groupBy(*FILE_KEY, _merge_bucket())
        .agg(F.expr(f"theta_sketch_agg(xxhash64({CODE}), {SKETCH_BITS}) AS sketch"))
        .groupBy(*FILE_KEY)
        .agg(F.expr(f"theta_union_agg(sketch, {SKETCH_BITS}) AS sketch"))
    )


def estimate_overlaps(sketches: DataFrame, set_names: list[str]) -> DataFrame:
    """Estimate the union and intersection sizes for each pair of the named code sets."""
    merged = sketches.agg(
        *(
            F.expr(
                f"theta_union_agg(IF(source = {sql.literal(name)}, sketch, NULL), {SKETCH_BITS})"
            ).alias(name)
            for name in set_names
        )
    )
    pairs_sql = sql.array(
        f"struct({sql.literal(a)} AS set_a, {sql.literal(b)} AS set_b, "
        f"theta_sketch_estimate(theta_union({a}, {b}, {SKETCH_BITS})) AS est_union, "
        f"theta_sketch_estimate(theta_intersection({a}, {b})) AS est_shared)"
        for a, b in combinations(sorted(set_names), 2)
    )
    return merged.selectExpr(f"inline({pairs_sql})")
