"""The daily job and its variants, which load dated source CSV files into the stored tables."""

import logging
from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crisol.operators.extracts import days_between
from crisol.plans import master
from crisol.plans.both_sinks import Sinks
from crisol.plans.environment import Environment
from crisol.plans.snapshots import publish_snapshots
from crisol.session import run_concurrently
from crisol.sources.daily_files import read_daily_files
from crisol.sources.product_table import ProductTable
from crisol.specs import (
    SOURCES,
    Extracts,
    FileKey,
    SourceSpec,
    select_sources,
    get_source_by_name,
)

log = logging.getLogger(__name__)


def open_sinks(spark: SparkSession, environment: Environment) -> Sinks:
    """Open the environment's collection and, if configured, its warehouse tables."""
    specs = SOURCES if environment.warehouse else ()
    tables = {
        spec: ProductTable(spark, f"{environment.warehouse}/{spec.name}")
        for spec in specs
    }
    return Sinks(ProductTable(spark, environment.collection), tables)


def expected_files(source: str, first: date, last: date) -> list[FileKey]:
    """List the candidate files in a date range for one source, or for ``all``."""
    return [
        (day, spec)
        for day in days_between(first, last)
        for spec in select_sources(source)
    ]


def read_files(
    spark: SparkSession, environment: Environment, files: Iterable[FileKey]
) -> Extracts:
    """Read the requested files that exist, omitting sources that have none."""
    days_by_source = defaultdict(list)
    for day, spec in files:
        days_by_source[spec].append(day)

    def read_source(spec: SourceSpec) -> DataFrame | None:
        base_path = environment.base(spec.name)
        return read_daily_files(
            spark, spec, base_path, days_by_source[spec], environment.csv_options
        )

    extracts = run_concurrently(
        spark,
        read_source,
        [spec for spec in environment.sources if spec in days_by_source],
    )
    return {spec: lines for spec, lines in extracts.items() if lines is not None}


def run_daily(
    spark: SparkSession,
    environment: Environment,
    source: str = "all",
    day: date | None = None,
) -> DataFrame:
    """Load one day's files (today's by default) and return the resulting stored collection."""
    day = day or date.today()
    reader = partial(read_files, spark, environment)
    extracts = reader(expected_files(source, day, day))
    sinks = open_sinks(spark, environment)
    if sinks.warehouse and extracts:
        for counts in sinks.load_day(extracts, reader).collect():
            log.info("loaded %s", counts.asDict())
    else:
        master.load(sinks.collection, extracts, reader)
    return master.read_stored_records(sinks.collection)


def run_backfill(
    spark: SparkSession,
    environment: Environment,
    first: date,
    last: date,
    source: str = "all",
) -> None:
    """Backfill both sinks over a date range, skipping reads of files already loaded into both."""
    sinks = open_sinks(spark, environment)
    reader = partial(read_files, spark, environment)
    loaded_files = sinks.finished_files()
    extracts = reader(
        file for file in expected_files(source, first, last) if file not in loaded_files
    )
    sinks.catch_up(extracts, first, last, reader)


def run_snapshots(
    spark: SparkSession, environment: Environment, first: date, last: date
) -> None:
    """Apply the files in a date range and publish a snapshot for each date that has files."""
    sinks = open_sinks(spark, environment)
    extracts = sinks.admit(
        read_files(spark, environment, expected_files("all", first, last))
    )
    publish_snapshots(sinks.collection, extracts)
    sinks.feed_warehouse(extracts)


def run_retraction(
    spark: SparkSession, environment: Environment, source: str, day: date
) -> None:
    """Retract one file. That file and all files applied with or after it must be unchanged."""
    reader = partial(read_files, spark, environment)
    open_sinks(spark, environment).retract((day, get_source_by_name(source)), reader)


def run_patch(
    spark: SparkSession,
    environment: Environment,
    source: str = "all",
    day: date | None = None,
) -> None:
    """Load one day's files as a field-level upsert, using the environment's patch policy."""
    day = day or date.today()
    reader = partial(read_files, spark, environment)
    sinks = open_sinks(spark, environment)
    if extracts := sinks.admit(reader(expected_files(source, day, day))):
        sinks.feed_warehouse(extracts)
        master.patch(sinks.collection, extracts, environment.patch_policy, reader)
