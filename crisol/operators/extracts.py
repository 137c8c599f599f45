"""Helpers for combining, filtering and summarising extracts from multiple sources."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crisol.fields import CODE
from crisol.functions import sql
from crisol.functions.values import field_names_array, text, field_values_array
from crisol.operators.skew import lookup
from crisol.sources.workspace import checkpoint_with_stats
from crisol.specs import SOURCES, Extracts, FileKey, SourceSpec

# Columns that identify a line's file once the sources are unioned.
FILE_KEY = ("source", "file_date")

# Spark only uses vectorised reads and whole-stage codegen for plans up to roughly this width.
FIELDS_PER_SCAN = 32


def code() -> Column:
    """Return the product code as the golden records' exact-match join key, with null as ``''``."""
    return text(CODE).alias(CODE)


def is_late() -> Column:
    """Return whether a line arrived after its file date."""
    return F.to_date("arrived_at") > F.col("file_date")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_placeholder_rows(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Create one row per name, to union into an aggregation's input so empty groups appear."""
    return spark.range(1, numPartitions=1).select(
        F.explode(field_names_array(names)).alias(column)
    )


def union_sources(
    extracts: Extracts, *columns: Column | str | Callable[[SourceSpec], Column]
) -> DataFrame:
    """Union the lines of all sources, selecting ``source`` and the given columns.

    Pass a source-specific column as a function of the source spec.
    """
    return union_all(
        lines.select(
            F.lit(spec.name).alias("source"),
            *(
                column if isinstance(column, Column | str) else column(spec)
                for column in columns
            ),
        )
        for spec, lines in extracts.items()
    )


def summarise_in_field_batches(
    extracts: Extracts, summarise: Callable[[DataFrame, Sequence[str]], DataFrame]
) -> DataFrame:
    """Apply ``summarise`` to each batch of fields and union the results, tagged with ``source``.

    Each call scans different columns, so together they read a columnar table only once.
    """
    return union_all(
        summarise(lines, fields).selectExpr(f"{sql.literal(spec.name)} AS source", "*")
        for spec, lines in extracts.items()
        for fields in batched(spec.fields, FIELDS_PER_SCAN)
    )


def field_values(spec: SourceSpec) -> Column:
    """Return all fields of a line as the array ``field_values``, with null as ``''``."""
    return field_values_array(spec.fields).alias("field_values")


def field_names_by_source(
    specs: Iterable[SourceSpec],
    get_fields: Callable[[SourceSpec], Sequence[str]] = lambda spec: spec.fields,
) -> Column:
    """Return the array of field names for each unioned line's ``source``."""
    return F.coalesce(
        *(
            F.when(F.col("source") == spec.name, field_names_array(get_fields(spec)))
            for spec in specs
        )
    )


def filter_date_range(
    extracts: Extracts, start: date | None, end: date | None
) -> Extracts:
    """Keep files dated from ``start`` to ``end``, inclusive. ``None`` means unbounded."""
    if start is not None:
        extracts = {
            spec: lines.filter(F.col("file_date") >= start)
            for spec, lines in extracts.items()
        }
    if end is not None:
        extracts = {
            spec: lines.filter(F.col("file_date") <= end)
            for spec, lines in extracts.items()
        }
    return extracts


def only_files(extracts: Extracts, files: Iterable[FileKey]) -> Extracts:
    """Filter the extracts to the given files, omitting sources with no file listed."""
    dates_by_source = defaultdict(list)
    for file_date, spec in files:
        dates_by_source[spec].append(file_date)
    return {
        spec: lines.filter(F.col("file_date").isin(dates_by_source[spec]))
        for spec, lines in extracts.items()
        if spec in dates_by_source
    }


def union_extracts(*batches: Extracts) -> Extracts:
    """Union batches of extracts per source, returning the sources in load order."""
    specs = sorted(
        {spec for extracts in batches for spec in extracts}, key=SOURCES.index
    )
    return {
        spec: union_all(batch[spec] for batch in batches if spec in batch)
        for spec in specs
    }


def days_between(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def collect_file_dates(lines: DataFrame) -> list[date]:
    """Collect the distinct file dates in ascending order."""
    return sorted(
        row.file_date for row in lines.select("file_date").distinct().collect()
    )


def list_delivered_files(extracts: Extracts) -> list[FileKey]:
    """List the non-empty files in load order, at most one per source and day."""
    if not extracts:
        return []
    file_keys = {
        tuple(row) for row in union_sources(extracts, "file_date").distinct().collect()
    }
    days = sorted({day for _, day in file_keys})
    return [
        (day, spec)
        for day in days
        for spec in extracts
        if (spec.name, day) in file_keys
    ]


def get_first_day_extracts(extracts: Extracts) -> tuple[date | None, Extracts]:
    """Return the earliest file date, if any, and the extracts for that date."""
    files = list_delivered_files(extracts)
    first_date = files[0][0] if files else None
    return first_date, only_files(
        extracts, (file for file in files if file[0] == first_date)
    )


def join_file_stats(
    df: DataFrame,
    files: DataFrame,
    how: str = "inner",
    spread_by: Sequence[str] = (CODE,),
) -> DataFrame:
    """Join per-file statistics, checkpointing them first and broadcasting them if small enough."""
    file_stats = checkpoint_with_stats(files)
    return lookup(
        df,
        file_stats.rows,
        FILE_KEY,
        how,
        spread_by=spread_by,
        table_bytes=file_stats.n_bytes,
    )


def count_records_per_code(records: DataFrame) -> DataFrame:
    """Count the stored records per code as ``n_records``."""
    return records.groupBy(code()).agg(F.count("*").alias("n_records"))
