"""Monitoring jobs for the source streams.

None of these jobs sets a watermark, so late data is never dropped.
"""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crisol.fields import CODE
from crisol.functions.values import is_blank
from crisol.operators.code_set import CodeSet
from crisol.operators.extracts import (
    code,
    collect_file_dates,
    is_late,
    union_sources,
    union_all,
)
from crisol.operators.skew import shuffle_join
from crisol.sources.product_table import ProductTable
from crisol.sources.versioned import ROWS_PART, VersionedTable
from crisol.sources.workspace import checkpoint
from crisol.specs import SAP, WEBREDES, Extracts, SourceSpec
from crisol.streaming.sinks import versioned_sink

_HOURLY_GROUP_KEYS = ("source", "window_start")
_HOURLY_COUNT_COLUMNS = ("n_lines", "n_late", "n_blank_codes", "n_unknown")

DELIVERIES_PART = "deliveries"


def count_arrivals(
    streams: Extracts,
    known_codes: ProductTable,
    table: VersionedTable,
    checkpoint_dir: str,
) -> DataStreamWriter:
    """Maintain total, late, blank-code and unknown-code line counts per source and arrival hour.

    Each batch is pre-aggregated by code before the join with ``known_codes``, so a hot key
    contributes only one row per source and hour.
    """

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        counts_by_code = batch_df.groupBy(*_HOURLY_GROUP_KEYS, CODE).agg(
            F.count("*").alias("n_lines"), F.count_if("late").alias("n_late")
        )
        matched_codes = _lookup_known_codes(batch_df, known_codes).withColumn(
            "is_known", F.lit(True)
        )
        batch_counts = shuffle_join(
            counts_by_code, matched_codes, [CODE], "left"
        ).select(
            *_HOURLY_GROUP_KEYS,
            "n_lines",
            "n_late",
            F.when(is_blank(CODE), F.col("n_lines"))
            .otherwise(0)
            .alias("n_blank_codes"),
            F.expr("IF(is_known, 0, n_lines) AS n_unknown"),
        )
        totals = (F.sum(column).alias(column) for column in _HOURLY_COUNT_COLUMNS)
        combined_counts = hourly_arrivals(table).unionByName(batch_counts)
        table.commit(
            {ROWS_PART: combined_counts.groupBy(*_HOURLY_GROUP_KEYS).agg(*totals)},
            label,
        )

    window_start = F.expr(
        "make_timestamp_ntz(year(arrived_at), month(arrived_at), day(arrived_at), "
        "hour(arrived_at), 0, 0) AS window_start"
    )
    arrivals = union_sources(streams, window_start, code(), is_late().alias("late"))
    return versioned_sink(arrivals, table, checkpoint_dir, commit_batch)


def store_known_codes(records: DataFrame, folder: str) -> ProductTable:
    """Write the distinct product codes to a bucketed lookup table for the monitoring jobs."""
    known_codes = ProductTable(records.sparkSession, folder)
    known_codes.commit({ROWS_PART: records.select(code()).distinct()})
    return known_codes


def _lookup_known_codes(batch_df: DataFrame, known_codes: ProductTable) -> DataFrame:
    """Return a batch's known codes, reading only its buckets. A small batch shuffles only its own codes."""
    batch_codes = CodeSet(batch_df)
    return (
        batch_codes.rows_within(known_codes.rows_near(batch_codes.codes), CODE)
        .select(code())
        .distinct()
    )


def hourly_arrivals(table: VersionedTable) -> DataFrame:
    """Read the hourly counts written by ``count_arrivals``."""
    counts_schema = ", ".join(f"{column} bigint" for column in _HOURLY_COUNT_COLUMNS)
    return table.read(
        if_absent=f"source string, window_start timestamp_ntz, {counts_schema}"
    )


def track_launches(
    streams: Extracts,
    known_codes: ProductTable,
    table: VersionedTable,
    checkpoint_dir: str,
) -> DataStreamWriter:
    """Track the first arrival time per source for each code that is not in ``known_codes``.

    The table is the stream's only state. Each batch appends the times for its own unknown codes.
    """
    first_arrivals = [
        F.min(F.when(F.col("source") == spec.name, F.col("arrived_at"))).alias(column)
        for spec, column in zip(streams, _first_arrival_columns(streams))
    ]

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        arrivals_by_code = batch_df.groupBy(CODE).agg(*first_arrivals)
        new_products = shuffle_join(
            arrivals_by_code,
            _lookup_known_codes(batch_df, known_codes),
            [CODE],
            "left_anti",
        )
        table.commit({ROWS_PART: new_products}, label, append=[ROWS_PART])

    lines_with_code = union_sources(streams, CODE, "arrived_at").filter(~is_blank(CODE))
    return versioned_sink(lines_with_code, table, checkpoint_dir, commit_batch)


def compute_launch_readiness(
    table: VersionedTable, specs: Iterable[SourceSpec]
) -> DataFrame:
    """Return when each tracked product had arrived from all sources, and the wait since the first."""
    arrival_columns = _first_arrival_columns(specs)
    schema = ", ".join(
        [f"{CODE} string", *(f"{column} timestamp_ntz" for column in arrival_columns)]
    )
    first_arrivals = (F.min(column).alias(column) for column in arrival_columns)
    products = table.read(if_absent=schema).groupBy(CODE).agg(*first_arrivals)
    all_delivered = F.size(F.array_compact(F.array(*arrival_columns))) == len(
        arrival_columns
    )
    ready_at = F.when(all_delivered, F.array_max(F.array(*arrival_columns)))
    wait_seconds = (ready_at - F.array_min(F.array(*arrival_columns))).cast("long")
    return products.withColumns({"ready_at": ready_at, "wait_seconds": wait_seconds})


def _first_arrival_columns(specs: Iterable[SourceSpec]) -> list[str]:
    return [f"first_{spec.name.lower()}" for spec in specs]


def match_deliveries(
    erp_stream: DataFrame,
    web_stream: DataFrame,
    table: VersionedTable,
    checkpoint_dir: str,
    max_lag_days: int = 2,
) -> DataStreamWriter:
    """Append pairs of an ERP delivery and a web delivery of the same code up to ``max_lag_days`` later.

    A delivery is a distinct code and ``file_date``. A match can arrive arbitrarily late, so a
    stream-stream join could never evict its state. Deliveries are stored in the ``deliveries``
    part instead, partitioned by date, and each batch reads only the dates near its own.
    """
    delivery_keys = ["source", CODE, "file_date"]
    date_offsets = [timedelta(days) for days in range(-max_lag_days, max_lag_days + 1)]

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        nearby_dates = {
            day + offset
            for day in collect_file_dates(batch_df)
            for offset in date_offsets
        }
        existing = table.read(DELIVERIES_PART, if_absent=batch_df.schema).filter(
            F.col("file_date").isin(nearby_dates)
        )
        deliveries = checkpoint(
            union_all([batch_df, existing.withColumn("known", F.lit(True))])
            .groupBy(*delivery_keys)
            .agg(F.expr("count(known) = 0 AS is_new"))
        )
        parts = {
            ROWS_PART: _find_new_matches(deliveries, max_lag_days),
            DELIVERIES_PART: deliveries.filter("is_new").select(*delivery_keys),
        }
        table.commit(
            parts, label, append=parts, partition_by={DELIVERIES_PART: ["file_date"]}
        )

    lines_with_code = union_sources(
        {SAP: erp_stream, WEBREDES: web_stream}, CODE, "file_date"
    ).filter(~is_blank(CODE))
    return versioned_sink(lines_with_code, table, checkpoint_dir, commit_batch)


def read_delivery_matches(table: VersionedTable) -> DataFrame:
    """Read the matches written by ``match_deliveries``."""
    return table.read(
        if_absent=f"{CODE} string, sap_date date, web_date date, lag_days int"
    )


def _find_new_matches(deliveries: DataFrame, max_lag_days: int) -> DataFrame:
    """Return the matches in which at least one delivery is new.

    Each ERP delivery is exploded into one row per candidate web date, which turns the range join
    into an equi-join.
    """
    erp_candidates = (
        deliveries.filter(F.col("source") == SAP.name)
        .selectExpr(CODE, "file_date AS sap_date", "is_new AS sap_is_new")
        .withColumn("lag_days", F.expr(f"explode(sequence(0, {max_lag_days}))"))
        .withColumn("web_date", F.date_add("sap_date", F.col("lag_days")))
    )
    web_deliveries = deliveries.filter(F.col("source") == WEBREDES.name)
    return (
        shuffle_join(
            erp_candidates,
            web_deliveries.withColumnRenamed("file_date", "web_date"),
            [CODE, "web_date"],
        )
        .filter("sap_is_new OR is_new")
        .select(CODE, "sap_date", "web_date", "lag_days")
    )
