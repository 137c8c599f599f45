"""Golden collection maintenance: deduplication, deletion, repair and field backfills."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisol.fields import (
    CODE,
    ERP_NAME,
    LINE_ORDER,
    RECORD_ID,
    get_internal_columns,
    get_product_fields,
    escape_field_name,
)
from crisol.functions import sql
from crisol.functions.values import (
    diff_arrays,
    is_blank,
    field_names_array,
    text,
    field_values_array,
)
from crisol.operators.extracts import code
from crisol.operators.ordering import last_per_group
from crisol.operators.skew import lookup, rows_per_salt, shuffle_join
from crisol.operators.squeezing import loosen, squeeze
from crisol.operators.turns import LOAD_STEP
from crisol.specs import SOURCES

DELETION_FLAG = "peticionborrado"

_ADDED_FROM = "_added_from"
_LINE_TYPE = f"struct<{LOAD_STEP} bigint, line_id bigint, file_name string>"


def find_duplicates_by_code(records: DataFrame) -> DataFrame:
    """Find records that share a non-blank code, with their smallest id as ``survivor_id``."""
    records_with_code = records.select(RECORD_ID, CODE).filter(~is_blank(CODE))
    duplicate_groups = (
        records_with_code.groupBy(CODE)
        .agg(F.min(RECORD_ID).alias("survivor_id"), F.count("*").alias("n_records"))
        .filter("n_records > 1")
    )
    return lookup(
        records_with_code, duplicate_groups, [CODE], "inner", spread_by=[RECORD_ID]
    ).drop(CODE)


def merge_duplicates(records: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Merge each duplicate group into one record, keep all other records, and add ``_n_records``.

    ``duplicates`` has ``_id``, ``survivor_id`` and ``n_records`` for every member of a group. A
    survivor's blank fields take the group's first non-blank value in id order. Large groups are
    aggregated per field, so that a whole group is never shuffled to a single partition.
    """
    field_names = get_product_fields(records.columns)
    internal_cols = [
        name for name in get_internal_columns(records.columns) if name != "_n_records"
    ]
    # Spark infers no filter from a non-nullable id or an outer explode, so all joins below can
    # reuse the same shuffle of the records.
    keyed = records.withColumn(RECORD_ID, text(RECORD_ID))
    packed = squeeze(
        keyed.select(*internal_cols, field_values_array(field_names).alias("own")),
        ["own"],
    )
    non_survivors = duplicates.filter(F.col(RECORD_ID) != F.col("survivor_id"))
    records_to_merge = shuffle_join(packed, non_survivors, [RECORD_ID])
    array_sizes = {"own": len(field_names)}

    def get_first_non_blank_values(df: DataFrame) -> DataFrame:
        return (
            loosen(df, array_sizes)
            .select("survivor_id", RECORD_ID, F.posexplode_outer("own"))
            .filter(~is_blank("col"))
            .groupBy("survivor_id", "pos")
            .agg(F.min_by("col", RECORD_ID).alias("col"))
            .groupBy(F.col("survivor_id").alias(RECORD_ID))
            .agg(
                F.map_from_entries(F.collect_list(F.struct("pos", "col"))).alias(
                    "offered"
                )
            )
        )

    is_small_group = F.col("n_records") <= rows_per_salt(records.sparkSession)
    small_groups = records_to_merge.filter(is_small_group).repartition("survivor_id")
    large_groups = records_to_merge.filter(~is_small_group)
    fill_values = get_first_non_blank_values(small_groups).unionByName(
        get_first_non_blank_values(large_groups)
    )
    merged_values = F.transform(
        "own",
        lambda value, i: F.coalesce(
            F.when(is_blank(value), F.col("offered")[i]), value
        ),
    )
    survivors = shuffle_join(packed, duplicates, [RECORD_ID], "left").filter(
        f"survivor_id IS NULL OR survivor_id = {RECORD_ID}"
    )
    return (
        loosen(shuffle_join(survivors, fill_values, [RECORD_ID], "left"), array_sizes)
        .withColumn(
            "own",
            F.when(F.col("offered").isNull(), F.col("own")).otherwise(merged_values),
        )
        .selectExpr(
            *internal_cols,
            "coalesce(n_records, 1) AS _n_records",
            *sql.unpacked("own", field_names),
        )
    )


def is_deletion_requested(flag: Column | str) -> Column:
    """Return whether the flag marks the product for deletion."""
    return text(flag).isin("X", "x")


def mark_deletions(records: DataFrame, erp_lines: DataFrame) -> DataFrame:
    """Add the ``_purged`` flag and the ``_line_id`` of the ERP line that determined it, if any.

    The latest line per code takes precedence, so a later unflagged line cancels a deletion
    request. Records with a blank code or no matching line fall back to their stored flag.
    """
    lines_with_code = erp_lines.filter(~is_blank(CODE)).select(
        CODE, *LINE_ORDER, DELETION_FLAG
    )
    latest_flags = last_per_group(lines_with_code, [CODE], LINE_ORDER).selectExpr(
        CODE, "line_id AS _line_id", f"{DELETION_FLAG} AS _flag"
    )
    effective_flag = F.expr(f"IF(_line_id IS NULL, {DELETION_FLAG}, _flag)")
    return (
        lookup(records, latest_flags, [CODE], "left", spread_by=[RECORD_ID])
        .withColumn("_purged", is_deletion_requested(effective_flag))
        .drop("_flag")
    )


def _recomputed_fields() -> dict[str, Column]:
    """Return expressions for the derived fields that can be computed from the record alone."""
    derived_exprs = {
        name: derivation.column()
        for spec in SOURCES
        for name, derivation in spec.derived.items()
        if name in spec.replaced
    }
    # Records without ERP data have no composite id and must not be assigned one.
    has_erp_data = F.concat_ws("", "id", "desgrupoarticulo", ERP_NAME) != ""
    return derived_exprs | {
        "id": F.when(has_erp_data, derived_exprs["id"]).otherwise("")
    }


def find_stale_derived_fields(records: DataFrame) -> DataFrame:
    """Return one row per record and derived field whose stored and recomputed values differ."""
    derived_exprs = _recomputed_fields()
    stale_fields = diff_arrays(
        field_names_array(derived_exprs),
        field_values_array(derived_exprs),
        F.array(*derived_exprs.values()),
    )
    return records.select(RECORD_ID, F.inline(stale_fields))


def recompute_derived_fields(records: DataFrame) -> DataFrame:
    """Recompute the derived fields using the current rules."""
    return records.withColumns(_recomputed_fields())


def add_fields(
    records: DataFrame, values: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Add the named fields and backfill them by code, defaulting to ``''``.

    ``values`` has one row per code and ``field_name``, with ``field_value`` and its lineage: load
    step, ``line_id`` and ``file_name``. The lineage is stored by field name in ``_added_from``,
    so that subsequent calls never overwrite a value with one from an older line.
    """
    line_struct = F.struct(LOAD_STEP, "line_id", "file_name")

    def collect_field_map(value: Column) -> Column:
        return F.map_from_entries(F.collect_list(F.struct("field_name", value)))

    field_maps = F.struct(
        collect_field_map(F.col("field_value")).alias("value"),
        collect_field_map(line_struct).alias("line"),
    )
    values_by_code = values.groupBy(F.col(CODE).alias("_key")).agg(
        field_maps.alias("_added")
    )
    keyed = records.withColumn("_key", code())
    joined = lookup(keyed, values_by_code, ["_key"], "left", spread_by=[RECORD_ID])

    empty_map = F.map_from_entries(
        F.array().cast(f"array<struct<key string, value {_LINE_TYPE}>>")
    )
    old_lineage = (
        F.coalesce(_ADDED_FROM, empty_map)
        if _ADDED_FROM in records.columns
        else empty_map
    )
    new_lineage = F.coalesce("_added.line", empty_map)
    updates = {
        _ADDED_FROM: F.map_zip_with(
            old_lineage, new_lineage, lambda _, a, b: F.greatest(a, b)
        )
    }
    for name in names:
        column = escape_field_name(name)
        old_value = F.col(sql.quoted(column)) if column in records.columns else None
        should_update = F.coalesce(
            new_lineage[name] >= old_lineage[name], new_lineage[name].isNotNull()
        )
        updates[column] = text(
            F.when(should_update, F.col("_added.value")[name]).otherwise(old_value)
        )
    return joined.withColumns(updates).drop("_key", "_added")


def added_field_lineage(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row per record and field added by ``add_fields``, with the value's source line."""
    field_structs = sql.array(
        f"struct({sql.literal(name)} AS name, {sql.quoted(escape_field_name(name))} AS value, "
        f"{_ADDED_FROM}[{sql.literal(name)}] AS line)"
        for name in names
    )
    struct_schema = f"field_name string, field_value string, line {_LINE_TYPE}"
    unpivoted = records.selectExpr(
        RECORD_ID, f"inline(CAST({field_structs} AS array<struct<{struct_schema}>>))"
    )
    return unpivoted.select(
        RECORD_ID, "field_name", "field_value", "line.file_name", "line.line_id"
    )
