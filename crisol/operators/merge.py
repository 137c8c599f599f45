"""Merge raw extracts into their warehouse tables.

Null codes never match, ``''`` is treated as a regular code, and values are left unchanged.
Warehouse rows have no ID, so the merge operators take ``spread_by``: the columns used to salt
the rows of a hot code so that they are distributed across tasks.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisol.fields import CODE, LINE_ORDER
from crisol.functions.values import fingerprint, field_values_array
from crisol.operators.extracts import code, union_sources, union_all
from crisol.operators.ordering import last_per_group
from crisol.operators.skew import (
    estimate_broadcast_bytes,
    lookup,
    shuffle_join,
    repartition_for_fanout,
)
from crisol.operators.squeezing import TextColumns
from crisol.specs import Extracts, SourceSpec


def find_matched_codes(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the codes present in both inputs, with their target row count as ``n_matches``."""
    target_counts = target.groupBy(CODE).agg(F.count("*").alias("n_matches"))
    return shuffle_join(target_counts, batch.select(CODE).distinct(), [CODE])


def delete_insert(
    target: DataFrame, batch: DataFrame, matches: DataFrame, *, spread_by: Sequence[str]
) -> DataFrame:
    """Delete the target rows for the codes from ``find_matched_codes``, then insert the batch.

    Each line is inserted once per target row it matched, or once if it matched none. Only the
    extra copies go through a join.
    """
    join_on_code = partial(
        lookup,
        on=[CODE],
        spread_by=spread_by,
        table_bytes=estimate_broadcast_bytes(matches),
    )
    unmatched_target = join_on_code(target, matches.select(CODE), how="left_anti")
    multi_match_lines = join_on_code(
        batch, matches.filter("n_matches > 1"), how="inner"
    )
    extra_copies = _replicate_rows(
        multi_match_lines, F.col("n_matches") - 1, spread_by
    ).drop("n_matches")
    return union_all([unmatched_target, batch, extra_copies])


def compute_merge_counts(
    before: Extracts, batches: Extracts, after: Extracts
) -> DataFrame:
    """Count the rows per source and code before the merge, in the batch and after the merge."""
    sides = {"n_before": before, "n_lines": batches, "n_after": after}
    counts = (F.count_if(F.col("side") == side).alias(side) for side in sides)
    tagged_dfs = (
        union_sources(tables, CODE, F.lit(side).alias("side"))
        for side, tables in sides.items()
        if tables
    )
    return union_all(tagged_dfs).groupBy("source", CODE).agg(*counts)


def _replicate_rows(
    df: DataFrame, n_copies: Column, spread_by: Sequence[str]
) -> DataFrame:
    """Repeat each row ``n_copies`` times, in two stages to distribute its copies across tasks."""
    chunk_size = F.ceil(F.sqrt(n_copies))
    start = F.col("_start")
    chunks = df.withColumn(
        "_start", F.explode(F.sequence(F.lit(1), n_copies, chunk_size))
    )
    return (
        repartition_for_fanout(chunks, *spread_by, start)
        .withColumn(
            "_copy",
            F.explode(F.sequence(start, F.least(start + chunk_size - 1, n_copies))),
        )
        .drop("_start", "_copy")
    )


def merge_latest_line(
    target: DataFrame, lines: DataFrame, *, spread_by: Sequence[str]
) -> DataFrame:
    """Upsert into the target, keeping only the latest line for each incoming non-null code.

    Rows retain their original ``line_id`` and ``file_date``, so replaying an old batch cannot
    overwrite newer data. Lines with a null code are skipped.
    """
    candidates = lines.filter(F.col(CODE).isNotNull())
    incoming_codes = candidates.select(CODE).distinct()
    if "line_id" in target.columns:
        candidates = union_all([candidates, target.filter("line_id IS NOT NULL")])
        target = target.filter("line_id IS NULL")
    unmatched_target = lookup(
        target, incoming_codes, [CODE], "left_anti", spread_by=spread_by
    )
    return union_all([unmatched_target, last_per_group(candidates, [CODE], LINE_ORDER)])


def merge_newest_delivery(
    target: DataFrame, lines: DataFrame, *, spread_by: Sequence[str]
) -> DataFrame:
    """Merge into the target, keeping only the lines of each delivered code's latest ``file_date``.

    Lines with a null code are appended. The result does not depend on how the lines are batched.
    """
    combined = union_all([target, lines])
    latest_dates = (
        combined.filter("file_date IS NOT NULL")
        .groupBy(CODE)
        .agg(F.max("file_date").alias("_newest"))
    )
    text_columns = TextColumns(combined, apart=[CODE, *spread_by])
    return text_columns.loosen(
        lookup(
            text_columns.squeeze(combined),
            latest_dates,
            [CODE],
            "left",
            spread_by=[*spread_by, "line_id"],
        )
        .filter("_newest IS NULL OR file_date = _newest")
        .drop("_newest")
    )


def reconcile(
    warehouse: Mapping[SourceSpec, DataFrame], records: DataFrame
) -> DataFrame:
    """Compare the sets of values in the warehouse and the golden records, per source and code.

    The comparison covers the delivered fields that the source replaces. Only their hashes are
    shuffled.
    """

    def hash_compared_fields(spec: SourceSpec) -> Column:
        replaced_fields = set(spec.replaced)
        compared_fields = [name for name in spec.copied if name in replaced_fields]
        return fingerprint(field_values_array(compared_fields)).alias("variant")

    row_hashes = union_sources(
        warehouse, code(), hash_compared_fields, F.lit(True).alias("in_warehouse")
    ).unionByName(
        union_sources(
            dict.fromkeys(warehouse, records),
            code(),
            hash_compared_fields,
            F.lit(False).alias("in_warehouse"),
        )
    )
    status = (
        F.when(F.col("n_golden") == 0, "only_warehouse")
        .when(F.col("n_warehouse") == 0, "only_golden")
        .when(F.col("all_shared"), "equal")
        .otherwise("different")
    )
    return (
        row_hashes.groupBy("source", CODE, "variant")
        .agg(
            F.count_if("in_warehouse").alias("warehouse_rows"),
            F.count_if(~F.col("in_warehouse")).alias("golden_rows"),
        )
        .groupBy("source", CODE)
        .agg(
            F.sum("warehouse_rows").alias("n_warehouse"),
            F.sum("golden_rows").alias("n_golden"),
            F.expr("every(warehouse_rows > 0 AND golden_rows > 0)").alias("all_shared"),
        )
        .select("source", CODE, "n_warehouse", "n_golden", status.alias("status"))
    )
