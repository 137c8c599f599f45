"""Data quality checks for golden records: missing values, distributions, barcodes and measures."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisol.fields import CODE, ERP_NAME, PRODUCT_NAME, RECORD_ID, get_product_fields
from crisol.functions import sql
from crisol.functions.codes import barcode_status
from crisol.functions.measures import MEASURES
from crisol.functions.values import is_blank, text, unless_blank
from crisol.operators.extracts import (
    FIELDS_PER_SCAN,
    code,
    create_placeholder_rows,
    union_all,
)
from crisol.operators.ordering import most_frequent
from crisol.operators.skew import lookup

# Maps each count column to the field it counts. A record is complete if none of the fields is blank.
COMPLETENESS_FIELDS = {
    "n_named": PRODUCT_NAME,
    "n_erp": ERP_NAME,
    "n_catalogue": "desnombrearticulocatalogo",
    "n_web": "deswebredes",
}


def profile_fields(records: DataFrame) -> DataFrame:
    """Profile each field: blank counts, and cardinality, max size and mode of non-blank values."""

    def count_values(fields: Sequence[str]) -> DataFrame:
        field_name_sql = f"{sql.array(map(sql.literal, fields))}[pos] AS field_name"
        exploded = records.selectExpr(
            f"posexplode({sql.array(map(sql.quoted, fields))})"
        )
        return (
            exploded.groupBy("pos", "col")
            .count()
            .selectExpr(field_name_sql, "col AS value", "count AS n")
        )

    field_names = get_product_fields(records.columns)
    placeholders = create_placeholder_rows(
        records.sparkSession, "field_name", field_names
    ).withColumn("n", F.lit(0))
    value_counts = union_all(
        [placeholders, *map(count_values, batched(field_names, FIELDS_PER_SCAN))]
    )
    per_field = value_counts.withColumn("real", unless_blank("value")).groupBy(
        "field_name"
    )
    return per_field.agg(
        F.expr("sum(IF(value IS NULL, n, 0)) AS n_null"),
        F.expr("sum(IF(value = '', n, 0)) AS n_empty"),
        F.expr("sum(IF(value = 'NA', n, 0)) AS n_na"),
        F.expr("count(real) AS n_distinct"),
        F.expr("coalesce(max(octet_length(real)), 0) AS max_bytes"),
        most_frequent(F.col("real"), F.col("n")).alias("top_value"),
        F.expr("max(IF(real IS NULL, 0, n)) AS top_count"),
    )


def compute_completeness(records: DataFrame) -> DataFrame:
    """Count records with each required field, per brand and category, per brand and overall."""
    presence_checks = {
        count_col: ~is_blank(name) for count_col, name in COMPLETENESS_FIELDS.items()
    }
    grain = F.lit(["category", "brand", "all"])[
        F.grouping("codmarca") + F.grouping("codcategoria")
    ]
    totals = (
        records.withColumns({name: text(name) for name in ("codmarca", "codcategoria")})
        .rollup("codmarca", "codcategoria")
        .agg(
            grain.alias("grain"),
            F.count("*").alias("n_records"),
            *(
                F.count_if(is_present).alias(count_col)
                for count_col, is_present in presence_checks.items()
            ),
            F.avg(F.least(*presence_checks.values()).cast("int")).alias(
                "complete_share"
            ),
        )
        .select(
            "grain",
            "codmarca",
            "codcategoria",
            "n_records",
            *presence_checks,
            "complete_share",
        )
    )
    # A rollup over empty input returns no grand total row, so add one in that case.
    overall = records.selectExpr("'all' AS grain", "count(*) AS n_records")
    return union_all([totals, overall.filter("n_records = 0")]).fillna(
        0, list(presence_checks)
    )


def validate_barcodes(records: DataFrame) -> DataFrame:
    """Return each record's barcode status and, if valid, how many product codes use the barcode."""
    barcodes = records.select(RECORD_ID, code(), "codean13")
    statuses = (
        barcodes.groupBy("codean13")
        .agg(F.count_distinct(CODE).alias("n_codes"))
        .withColumn("status", barcode_status(F.col("codean13")))
    )
    return lookup(
        barcodes, statuses, ["codean13"], "left", spread_by=[RECORD_ID]
    ).selectExpr(
        RECORD_ID,
        "codean13",
        "coalesce(status, 'missing') AS status",
        "IF(status = 'valid', n_codes, NULL) AS n_codes",
    )


def parse_measures(records: DataFrame) -> DataFrame:
    """Parse each record's measures into numbers in standard units and count the parse failures."""
    n_unreadable = sum(
        (F.col(name).isNull() & ~is_blank(measure.number_field)).cast("int")
        for name, measure in MEASURES.items()
    )
    parsed = records.withColumns(
        {name: measure.value() for name, measure in MEASURES.items()}
    )
    return parsed.select(RECORD_ID, *MEASURES, n_unreadable.alias("n_unreadable"))
