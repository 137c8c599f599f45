"""Exactly-once streaming ingestion of raw source files."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crisol.functions import sql
from crisol.functions.values import fingerprint
from crisol.operators.csv_checks import ACCEPTED
from crisol.operators.extracts import collect_file_dates, field_values
from crisol.operators.ordering import first_per_group
from crisol.operators.skew import shuffle_join
from crisol.operators.squeezing import loosen, squeeze
from crisol.plans.landing import log_skipped_files
from crisol.sources.drop_folder import (
    DropFolder,
    parse_extracts,
    build_file_status_table,
)
from crisol.sources.versioned import ROWS_PART, VersionedTable
from crisol.specs import SOURCES, Extracts, SourceSpec
from crisol.streaming.sinks import list_batch_files, versioned_sink

REGISTRY_PART = "register"


def ingest_folder(
    folder: DropFolder, raw_table: VersionedTable, checkpoint_dir: str
) -> DataStreamWriter:
    """Append each accepted file to its source's part of ``raw_table``, partitioned by ``file_date``.

    The ``register`` part records every file's status; an invalid file does not stop the stream.
    Each batch reads only its own files' headers and never reads data stored by earlier batches.
    """

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        # Empty files produce no rows, so get the file list from the stream's source log.
        paths = list_batch_files(raw_table.spark, checkpoint_dir, label)
        file_names = paths.select(folder.name_of("path")).distinct().collect()
        files = folder.inspect([unquote(name) for (name,) in file_names])
        log_skipped_files(files)
        accepted_sources = {file.source for file in files if file.status == ACCEPTED}
        parts = {
            spec.name: lines
            for spec, lines in parse_extracts(batch_df, files, folder.sources).items()
            if spec.name in accepted_sources
        }
        raw_table.commit(
            {**parts, REGISTRY_PART: build_file_status_table(raw_table.spark, files)},
            label,
            append=[*parts, REGISTRY_PART],
            partition_by=dict.fromkeys(parts, ["file_date"]),
        )

    return versioned_sink(folder.stream_text(), raw_table, checkpoint_dir, commit_batch)


def read_file_registry(raw_table: VersionedTable) -> DataFrame:
    """Return every file seen during ingestion, with its validation status."""
    return raw_table.read(
        REGISTRY_PART, if_absent=build_file_status_table(raw_table.spark, []).schema
    )


def read_ingested_extracts(raw_table: VersionedTable) -> Extracts:
    """Return the ingested lines, keyed by source."""
    metadata_schema = "file_name string, file_date date, line_id bigint"
    return {
        spec: raw_table.read(
            spec.name,
            if_absent=", ".join(
                [metadata_schema, *(f"{name} string" for name in spec.fields)]
            ),
        )
        for spec in SOURCES
    }


def deduplicate_lines(
    stream: DataFrame, spec: SourceSpec, table: VersionedTable, checkpoint_dir: str
) -> DataStreamWriter:
    """Append lines to the table, deduplicating across batches on ``file_date`` and field values.

    Duplicates can arrive arbitrarily late, so a state store could never evict a line. The output
    table holds the state instead: each batch reads only the digests for its own file dates.
    """

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        dedup_keys = ["file_date", "_digest"]
        deduplicated = first_per_group(
            squeeze(batch_df, ["field_values"]), dedup_keys, ["line_id"]
        )
        existing_lines = distinct_lines(table, spec).filter(
            F.col("file_date").isin(collect_file_dates(batch_df))
        )
        new_lines = shuffle_join(deduplicated, existing_lines, dedup_keys, "left_anti")
        sorted_lines = new_lines.sortWithinPartitions("file_date")
        output_df = loosen(sorted_lines, {"field_values": len(spec.fields)}).selectExpr(
            "line_id",
            *dedup_keys,
            *sql.unpacked("field_values", spec.fields),
        )
        table.commit(
            {ROWS_PART: output_df},
            label,
            append=[ROWS_PART],
            partition_by={ROWS_PART: ["file_date"]},
        )

    packed = stream.select("line_id", "file_date", field_values(spec))
    with_digest = packed.withColumn("_digest", fingerprint(F.col("field_values")))
    return versioned_sink(with_digest, table, checkpoint_dir, commit_batch)


def distinct_lines(table: VersionedTable, spec: SourceSpec) -> DataFrame:
    """Read the lines written by ``deduplicate_lines``."""
    fields_schema = ", ".join(f"{name} string" for name in spec.fields)
    return table.read(
        if_absent=f"line_id bigint, file_date date, _digest string, {fields_schema}"
    )
