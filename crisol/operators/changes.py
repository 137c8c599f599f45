"""Change tracking for golden records, per file or between two versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crisol.fields import (
    CODE,
    LINE_ORDER,
    RECORD_ID,
    unescape_field_name,
    get_product_fields,
)
from crisol.functions import sql
from crisol.operators.ordering import last_per_group
from crisol.operators.packing import RecordLayout, block_column_name
from crisol.operators.skew import lookup, shuffle_join
from crisol.operators.turns import LOAD_STEP
from crisol.operators.upsert import (
    resolve_candidates,
    conditional_fields,
    pack_lines_with_load_step,
    candidate_aggregates,
)
from crisol.specs import Extracts


def field_changes(records: DataFrame, extracts: Extracts) -> DataFrame:
    """Return one row per stored record, file and changed field, without replaying the files.

    For fields that a source overwrites, the old value is the one that source last sent.
    """
    conditional_cols = conditional_fields(extracts)
    block_cols = [block_column_name(spec) for spec in extracts]
    preceding_window = _load_order_window().rowsBetween(Window.unboundedPreceding, -1)
    previous_blocks = {
        f"_before{block}": F.coalesce(
            F.last(block, True).over(preceding_window), f"_stored.{block}"
        )
        for block in block_cols
    }
    field_groups = [spec.replaced for spec in extracts] + [
        [name] for name in conditional_cols
    ]
    before_after_pairs = [
        *((f"_before{block}", block) for block in block_cols),
        *(
            (f"array(_before_{name})", f"array(_after_{name})")
            for name in conditional_cols
        ),
    ]
    indexed_pairs = sql.array(
        f"struct({index} AS group_no, {before} AS before, {after} AS after)"
        for index, (before, after) in enumerate(before_after_pairs)
    )
    field_names = sql.array(
        sql.array(map(sql.literal, group)) for group in field_groups
    )
    return (
        _updates(records, extracts, conditional_cols, block_cols, "inner")
        .withColumns(previous_blocks)
        .selectExpr(RECORD_ID, "file_date", "source", f"inline({indexed_pairs})")
        .filter("before <> after")
        .selectExpr("*", "posexplode(after)")
        .selectExpr(
            RECORD_ID,
            "file_date",
            "source",
            f"{field_names}[group_no][pos] AS field_name",
            f"{sql.text('before[pos]')} AS old_value",
            f"{sql.text('col')} AS new_value",
        )
        .filter("old_value <> new_value")
    )


def value_lineage(records: DataFrame, extracts: Extracts, field: str) -> DataFrame:
    """Return each record's final value of a conditional field and the line that last changed it."""
    is_changed = f"_before_{field} <> _after_{field}"
    line_struct = sql.struct([f"_after_{field} AS value", "source", *LINE_ORDER])
    return (
        _updates(records, extracts, [field], [], "left")
        .groupBy(CODE, RECORD_ID, F.col(f"_stored.{field}").alias("stored"))
        .agg(
            F.expr(f"int(count_if({is_changed})) AS n_changes"),
            F.expr(
                f"max_by({line_struct}, IF({is_changed}, {LOAD_STEP}, NULL)) AS latest"
            ),
        )
        .selectExpr(
            RECORD_ID,
            f"coalesce(latest.value, stored) AS {field}",
            "n_changes",
            "coalesce(latest.source, 'stored') AS source",
            "latest.file_date",
            "latest.line_id",
        )
    )


def _load_order_window() -> WindowSpec:
    return Window.partitionBy(CODE, RECORD_ID).orderBy(LOAD_STEP)


def _updates(
    records: DataFrame,
    extracts: Extracts,
    conditional_cols: Sequence[str],
    block_cols: Sequence[str],
    how: str,
) -> DataFrame:
    """Join each stored record to the last line for its code in each file.

    Rows contain the line's blocks, the stored values as ``_stored``, and each conditional field
    before and after the file. Cumulative windows keep the cost linear in the number of files.
    """
    columns = [*conditional_cols, *block_cols]
    packed_records = RecordLayout(records.columns, extracts).pack(records)
    lines = pack_lines_with_load_step(extracts).select(
        CODE, LOAD_STEP, "source", *LINE_ORDER, *columns
    )
    joined = lookup(
        packed_records.select(RECORD_ID, CODE, F.struct(*columns).alias("_stored")),
        last_per_group(lines, [CODE, LOAD_STEP], ["line_id"]),
        [CODE],
        how,
        spread_by=[RECORD_ID],
    )
    cumulative_window = _load_order_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    for name in conditional_cols:
        stored_col = f"_stored.{name}"
        after_col = f"_after_{name}"
        joined = (
            joined.withColumns(
                {
                    alias: agg.over(cumulative_window)
                    for alias, agg in candidate_aggregates(extracts, name).items()
                }
            )
            .withColumn(after_col, resolve_candidates(name, stored_col))
            .withColumn(
                f"_before_{name}",
                F.coalesce(F.lag(after_col).over(_load_order_window()), stored_col),
            )
        )
    return joined


def diff_versions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the records to ``insert``, ``update`` or ``delete`` between two versions.

    A missing record or field compares as empty. ``changed_fields`` lists the differing fields.
    """
    field_names = sorted(
        {*get_product_fields(old_df.columns), *get_product_fields(new_df.columns)}
    )

    def pack_fields(records: DataFrame, alias: str) -> DataFrame:
        columns = set(records.columns)
        values = (
            sql.text(sql.quoted(name)) if name in columns else "''"
            for name in field_names
        )
        return records.selectExpr(RECORD_ID, f"{sql.array(values)} AS {alias}")

    changed_fields_sql = (
        f"filter({sql.array(sql.literal(unescape_field_name(name)) for name in field_names)}, "
        f"(name, i) -> {sql.text('old[i]')} <> {sql.text('new[i]')})"
    )
    return (
        shuffle_join(
            pack_fields(old_df, "old"), pack_fields(new_df, "new"), [RECORD_ID], "full"
        )
        .filter("NOT old <=> new")
        .withColumn("differing", F.expr(changed_fields_sql))
        .selectExpr(
            RECORD_ID,
            f"coalesce(new, old)[{field_names.index(CODE)}] AS {CODE}",
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' "
            "ELSE 'update' END AS change_type",
            "size(differing) AS n_fields",
            "array_join(differing, ',') AS changed_fields",
        )
    )
