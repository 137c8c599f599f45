"""Dry-run reports that preview the effects of a load without applying it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisol.fields import CODE, LINE_ORDER, PRODUCT_NAME, RECORD_ID
from crisol.functions import sql
from crisol.functions.codes import normal_code
from crisol.functions.values import text, field_values_array
from crisol.operators.extracts import (
    FILE_KEY,
    code,
    field_names_by_source,
    join_file_stats,
    create_placeholder_rows,
    count_records_per_code,
    union_sources,
    union_all,
)
from crisol.operators.ordering import last_per_group
from crisol.operators.skew import lookup, salted_inner_join, shuffle_join
from crisol.operators.upsert import apply_line_sql
from crisol.sources.workspace import checkpoint
from crisol.specs import Extracts, SourceSpec


def _incoming_product_name(spec: SourceSpec) -> Column:
    derivation = spec.derived.get(PRODUCT_NAME)
    return (derivation.column() if derivation else F.lit("")).alias(PRODUCT_NAME)


def find_lines_to_insert(records: DataFrame, extracts: Extracts) -> DataFrame:
    """Find lines whose code matches no record, with the product name they would insert."""
    lines = union_sources(
        extracts, "line_id", "file_date", code(), _incoming_product_name
    )
    stored_codes = records.select(code()).distinct()
    return lookup(
        lines, stored_codes, [CODE], "left_anti", spread_by=["line_id"]
    ).select(lines.columns)


def join_lines_to_records(records: DataFrame, extracts: Extracts) -> DataFrame:
    """Join lines to records by code and compute the merged product name for each pair.

    ``wins`` marks the last line per code and file, which takes precedence.
    """
    lines = union_sources(
        extracts, "line_id", "file_date", code(), _incoming_product_name
    )
    winning_ids = lines.groupBy(*FILE_KEY, CODE).agg(F.max("line_id").alias("winner"))
    lines_with_winner = lookup(
        lines, winning_ids, [*FILE_KEY, CODE], "left", spread_by=["line_id"]
    )
    stored_names = records.select(
        RECORD_ID, code(), text(PRODUCT_NAME).alias("old_name")
    )
    pairs = salted_inner_join(
        lines_with_winner,
        stored_names,
        [CODE],
        spread_left_by=["line_id"],
        spread_right_by=[RECORD_ID],
    )
    merged_name = apply_line_sql(
        extracts, PRODUCT_NAME, "old_name", f"struct(source, {PRODUCT_NAME})"
    )
    return pairs.selectExpr(
        "source",
        "line_id",
        RECORD_ID,
        "file_date",
        CODE,
        "old_name",
        f"{PRODUCT_NAME} AS new_name",
        f"{merged_name} AS merged_name",
        "line_id = winner AS wins",
    )


def compute_join_fanout(records: DataFrame, extracts: Extracts) -> DataFrame:
    """Report codes with multiple line-record pairs per file, without materialising the pairs."""
    grouped_lines = union_sources(extracts, "file_date", code()).groupBy(
        *FILE_KEY, CODE
    )
    pair_counts = shuffle_join(
        grouped_lines.agg(F.count("*").alias("n_lines")),
        count_records_per_code(records),
        [CODE],
    ).withColumn("n_pairs", F.col("n_lines") * F.col("n_records"))
    file_totals = pair_counts.groupBy(*FILE_KEY).agg(
        F.sum("n_pairs").alias("file_pairs")
    )
    return join_file_stats(pair_counts.filter("n_pairs > 1"), file_totals).selectExpr(
        *FILE_KEY,
        CODE,
        "n_lines",
        "n_records",
        "n_pairs",
        "n_pairs / file_pairs AS pair_share",
    )


def _overwritten_fields(spec: SourceSpec) -> list[str]:
    return [name for name in spec.replaced if name not in spec.derived]


def compute_update_impact(records: DataFrame, extracts: Extracts) -> DataFrame:
    """Count the outcomes of applying each code's latest line, per source and overwritten field."""

    def get_incoming_values(spec: SourceSpec) -> Column:
        values = (
            "''" if name in spec.cleared else sql.text(sql.quoted(name))
            for name in _overwritten_fields(spec)
        )
        return F.expr(sql.array(values)).alias("new")

    def get_stored_values(spec: SourceSpec) -> Column:
        return field_values_array(_overwritten_fields(spec)).alias("old")

    lines = union_sources(extracts, code(), *LINE_ORDER, get_incoming_values)
    pairs = lookup(
        union_sources(
            dict.fromkeys(extracts, records), RECORD_ID, code(), get_stored_values
        ),
        last_per_group(lines, ["source", CODE], LINE_ORDER),
        ["source", CODE],
        "inner",
        spread_by=[RECORD_ID],
    )
    outcomes = pairs.selectExpr(
        "source", "posexplode(arrays_zip(old, new))"
    ).selectExpr(
        "source",
        "pos",
        "CASE WHEN col.old = col.new THEN 'same' WHEN col.new = '' THEN 'erased' "
        "WHEN col.old = '' THEN 'filled' ELSE 'replaced' END AS outcome",
    )
    field_names = field_names_by_source(extracts, _overwritten_fields)
    sources = create_placeholder_rows(
        records.sparkSession, "source", (spec.name for spec in extracts)
    )
    field_placeholders = sources.select("source", F.posexplode(field_names))
    count_cols = {
        f"n_{outcome}": outcome for outcome in ("same", "erased", "filled", "replaced")
    }
    return (
        union_all([outcomes, field_placeholders])
        .groupBy("source", "pos")
        .agg(
            *(
                F.count_if(F.col("outcome") == outcome).alias(name)
                for name, outcome in count_cols.items()
            )
        )
        .select("source", field_names[F.col("pos")].alias("field_name"), *count_cols)
    )


def find_near_miss_codes(records: DataFrame, extracts: Extracts) -> DataFrame:
    """Pair unmatched incoming codes with the stored codes they match after normalisation."""
    stored_codes = count_records_per_code(records)
    incoming_codes = (
        union_sources(extracts, code())
        .groupBy("source", CODE)
        .agg(F.count("*").alias("n_lines"))
    )
    normalised_code = normal_code(F.col(CODE))
    unmatched_codes = shuffle_join(
        incoming_codes, stored_codes, [CODE], "left_anti"
    ).withColumn("normal", normalised_code)
    golden_codes = stored_codes.withColumn("normal", normalised_code).withColumnRenamed(
        CODE, "golden_codsap"
    )
    return salted_inner_join(
        checkpoint(unmatched_codes.filter("normal <> ''")),
        checkpoint(golden_codes),
        ["normal"],
        spread_left_by=[CODE],
        spread_right_by=["golden_codsap"],
    ).select("source", CODE, "golden_codsap", "n_lines", "n_records")
