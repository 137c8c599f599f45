"""Queries over the raw CSV drop folder, archived as ``landing_files`` and ``landing_lines``."""

from pyspark.sql import DataFrame, SparkSession

from crisol.fields import RECORD_ID
from crisol.functions import sql
from crisol.operators.cleanup import added_field_lineage
from crisol.operators.csv_checks import check_headers, count_lines, find_malformed_lines
from crisol.plans.both_sinks import Sinks
from crisol.plans.landing import adopt_new_fields, load_folder
from crisol.queries.layout import RAW_HEADLINE, format_loaded_records, other_fields
from crisol.sources.archive import restore_drop_folder
from crisol.sources.drop_folder import (
    DropFolder,
    IncomingFile,
    parse_field_values,
    number_lines,
)
from crisol.sources.parquet import write_parquet
from crisol.sources.tables import Tables
from crisol.sources.workspace import Workspace
from crisol.specs import SOURCES, get_source_by_name


def csv_header_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each file's header and report its status and any missing or extra fields."""
    files, lines = Tables(spark, sf_dir).landing()
    return count_lines(check_headers(files), lines).select(
        "file_name",
        "source",
        "file_date",
        "status",
        "missing_fields",
        "extra_fields",
        "n_lines",
    )


def csv_malformed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine and return raw lines that a permissive read would pad, truncate or misparse."""
    malformed = find_malformed_lines(*Tables(spark, sf_dir).landing())
    return write_parquet(malformed, Workspace(spark).path("quarantine")).drop(
        "line_text"
    )


def csv_read_extracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all accepted files from the drop folder, mapping columns by each file's header."""
    restored = restore_drop_folder(*Tables(spark, sf_dir).landing(), Workspace(spark))
    folder = DropFolder(spark, restored.path)
    files = folder.inspect()
    packed_fields = other_fields(
        (name for spec in SOURCES for name in spec.fields), RAW_HEADLINE
    )

    def get_fields_to_parse(file: IncomingFile) -> list[str | None]:
        source_fields = get_source_by_name(file.source).fields
        return [
            name if name in source_fields else None
            for name in (*RAW_HEADLINE, *packed_fields)
        ]

    lines = restored.with_archive_ids(number_lines(folder.read_text(files)))
    return parse_field_values(lines, files, get_fields_to_parse).selectExpr(
        "line_id",
        "source",
        "file_date",
        *sql.unpacked("values", RAW_HEADLINE),
        f"slice(values, {len(RAW_HEADLINE) + 1}, {len(packed_fields)}) AS other_fields",
    )


def master_load_from_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the accepted files and return the golden records; other files are only reported."""
    tables = Tables(spark, sf_dir)
    restored = restore_drop_folder(*tables.landing(), Workspace(spark))
    store = tables.golden_branch()
    load_folder(Sinks(store), DropFolder(spark, restored.path))
    return format_loaded_records(store.read())


def master_schema_evolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the files' new fields and return the value and source line per record and new field."""
    tables = Tables(spark, sf_dir)
    restored = restore_drop_folder(*tables.landing(), Workspace(spark))
    store = tables.golden_branch()
    new_fields = adopt_new_fields(store, DropFolder(spark, restored.path))
    lineage = added_field_lineage(store.read(), new_fields)
    return restored.with_archive_ids(lineage, spread_by=RECORD_ID).select(
        RECORD_ID, "field_name", "field_value", "line_id"
    )
