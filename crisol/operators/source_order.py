"""Check whether the load order of a day's sources affects the golden records."""

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisol.fields import CODE, PRODUCT_NAME, RECORD_ID, get_product_fields
from crisol.functions import sql
from crisol.functions.values import fingerprint, text
from crisol.operators.code_set import CodeSet
from crisol.operators.extracts import code, union_sources
from crisol.operators.packing import RecordLayout, block_column_name, pack_lines
from crisol.operators.upsert import apply_files
from crisol.specs import Extracts, SourceSpec


def find_order_sensitive_codes(
    records: DataFrame, daily_extracts: Extracts
) -> DataFrame:
    """Find the codes whose records depend on the order in which one day's files are applied.

    Only codes present in multiple sources can be affected. All source orders are evaluated in a
    single upsert, each on its own copy of those codes. Each source's replaced fields are hashed
    into one digest column to keep the copies narrow.
    """
    orders = list(permutations(daily_extracts))
    source_counts = (
        union_sources(daily_extracts, code()).distinct().groupBy(CODE).count()
    )
    shared_codes = CodeSet(source_counts.filter("count > 1"))

    def replicate_per_order(packed: DataFrame, specs: list[SourceSpec]) -> DataFrame:
        digests = {_digest_column_name(spec): _block_digest(spec) for spec in specs}
        return (
            packed.withColumns(digests)
            .withColumn("_order", F.explode(F.lit(list(range(len(orders))))))
            .withColumn(CODE, F.concat_ws(":", "_order", CODE))
        )

    simulated_extracts = {}
    for spec, lines in daily_extracts.items():
        unpacked_fields = sorted(set(spec.supplied) - set(spec.replaced))
        digest_spec = SourceSpec(
            spec.name,
            (CODE, _digest_column_name(spec), *unpacked_fields),
            rules=spec.rules,
        )
        load_position = F.lit([order.index(spec) for order in orders])[F.col("_order")]
        replicated = replicate_per_order(
            shared_codes.rows_within(pack_lines(lines, spec), "line_id"), [spec]
        )
        simulated_extracts[digest_spec] = replicated.withColumn(
            "file_date", F.date_from_unix_date(load_position)
        )
    packed = RecordLayout(records.columns, daily_extracts).pack(records)
    stored = replicate_per_order(
        shared_codes.rows_within(packed, RECORD_ID), list(daily_extracts)
    )
    simulated_fields = dict.fromkeys(
        name for spec in simulated_extracts for name in spec.fields
    )
    upserted = apply_files(
        stored.select(RECORD_ID, *simulated_fields), simulated_extracts, fields=()
    )
    return _compare_orders(upserted, len(orders))


def _digest_column_name(spec: SourceSpec) -> str:
    return f"{spec.name}_digest"


def _block_digest(spec: SourceSpec) -> Column:
    """Hash a block, or return ``''`` if all empty, as in a record inserted by another source."""
    values = F.transform(block_column_name(spec), lambda value: text(value))
    return F.when(
        F.concat_ws("", block_column_name(spec)) != "", fingerprint(values)
    ).otherwise("")


def _compare_orders(upserted: DataFrame, n_orders: int) -> DataFrame:
    """Return the codes whose records, compared as multisets, differ between source orders."""
    orders = range(n_orders)
    value_cols = [name for name in get_product_fields(upserted.columns) if name != CODE]
    match_cols = {(i, j): f"agrees_{i}_{j}" for j in orders for i in range(j)}
    per_record = (
        upserted.withColumn("_key", F.split(CODE, ":", 2))
        .groupBy(F.col("_key")[1].alias(CODE), *value_cols)
        .agg(*(F.expr(f"count_if(_key[0] = '{i}') AS n_{i}") for i in orders))
    )
    totals = [F.expr(f"sum(n_{i}) AS n_{i}") for i in orders]
    per_name = per_record.groupBy(CODE, PRODUCT_NAME).agg(
        *(
            F.expr(f"every(n_{i} = n_{j}) AS {name}")
            for (i, j), name in match_cols.items()
        ),
        *totals,
    )
    counts_sql = sql.array(f"n_{i}" for i in orders)
    per_code = per_name.groupBy(CODE).agg(
        F.expr(f"any(array_min({counts_sql}) = 0) AS name_differs"),
        *(F.expr(f"every({name}) AS {name}") for name in match_cols.values()),
        *totals,
    )
    is_new_outcome = (
        " AND ".join(["true", *(f"NOT {match_cols[i, j]}" for i in range(j))])
        for j in orders
    )
    return per_code.selectExpr(
        CODE,
        " + ".join(f"int({condition})" for condition in is_new_outcome)
        + " AS n_outcomes",
        f"array_min({counts_sql}) AS min_records",
        f"array_max({counts_sql}) AS max_records",
        "name_differs",
    ).filter("n_outcomes > 1")
