"""Restore archived source data to its original file layout so that loads can be replayed."""

from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisol.fields import LINE_ORDER
from crisol.operators.ordering import add_row_numbers_sorted
from crisol.operators.skew import estimate_broadcast_bytes, lookup, shuffle_join
from crisol.sources.filesystem import FileSystem
from crisol.sources.handoff import LINES_PER_FILE, LOSSLESS_CSV
from crisol.sources.workspace import Workspace
from crisol.specs import SourceSpec

_HEADER_SCHEMA = pa.schema(
    {"file_no": pa.int32(), "file_name": pa.string(), "header": pa.string()}
)


def restore_daily_files(
    lines: DataFrame, spec: SourceSpec, workspace: Workspace
) -> str:
    """Write an extract as one dated CSV file per ``file_date`` and return their base path.

    Read the files back with the ``LOSSLESS_CSV`` options.
    """
    staging_dir = workspace.path(f"restoring/{spec.name}")
    base_path = workspace.path(f"daily/{spec.name}")
    (
        lines.repartitionByRange(*LINE_ORDER)
        .sortWithinPartitions(*LINE_ORDER)
        .selectExpr("file_date", *spec.fields)
        .write.partitionBy("file_date")
        .options(**LOSSLESS_CSV)
        .csv(staging_dir)
    )
    fs = FileSystem(workspace.spark)
    for entry in fs.entries(staging_dir):
        if entry.is_folder:
            date_suffix = entry.name.removeprefix("file_date=").replace("-", "")
            fs.move(entry.path, f"{base_path}-{date_suffix}.csv")
    return base_path


@dataclass(frozen=True)
class RestoredFolder:
    """A restored drop folder: its path, files in arrival order, and line-to-archive-ID mapping."""

    path: str
    file_names: list[str]
    places: DataFrame

    def with_archive_ids(
        self, df: DataFrame, spread_by: str | None = None
    ) -> DataFrame:
        """Replace ``line_id``, a line number within ``file_name``, with the line's archive ID.

        If many rows can come from one line, ``spread_by`` must distinguish them to avoid skew.
        """
        join_fn = partial(lookup, spread_by=[spread_by]) if spread_by else shuffle_join
        joined_df = join_fn(df, self.places, ["file_name", "line_id"], "left")
        return joined_df.drop("line_id").withColumnRenamed("archive_id", "line_id")


def restore_drop_folder(
    files_df: DataFrame,
    lines: DataFrame,
    workspace: Workspace,
    lines_per_part: int = LINES_PER_FILE,
) -> RestoredFolder:
    """Rebuild each ``file_name`` verbatim from its archived ``header`` and ``line_text``.

    A file with more than ``lines_per_part`` lines becomes a directory of part files, which are
    written in parallel.
    """
    file_records = [
        {"file_no": file_no, **row.asDict()}
        for file_no, row in enumerate(
            sorted(files_df.collect(), key=lambda row: row.arrived_at)
        )
    ]
    headers_df = workspace.spark.createDataFrame(
        pa.Table.from_pylist(file_records, _HEADER_SCHEMA)
    )
    n_bytes = estimate_broadcast_bytes(headers_df.coalesce(1))
    numbered_df = add_row_numbers_sorted(
        lines, ["file_name"], ["line_id"], "n"
    ).withColumn("part", F.expr(f"(n - 1) DIV {lines_per_part}"))
    line_expr = f"IF((n - 1) % {lines_per_part} = 0, concat(header, '\\n', line_text), line_text)"
    staging_dir = workspace.path("restoring/drop")
    drop_dir = workspace.path("drop")
    (
        lookup(
            numbered_df,
            headers_df,
            ["file_name"],
            "inner",
            spread_by=["n"],
            table_bytes=n_bytes,
        )
        .filter("header IS NOT NULL")
        .repartition("file_no", "part")
        .sortWithinPartitions("file_no", "part", "n")
        .selectExpr("file_no", "part", f"{line_expr} AS value")
        .write.partitionBy("file_no", "part")
        .text(staging_dir)
    )

    fs = FileSystem(workspace.spark)
    fs.make_folder(drop_dir)
    file_names = [_sanitize_file_name(file["file_name"]) for file in file_records]
    for file, name in zip(file_records, file_names):
        _move_staged_parts(
            fs,
            f"{staging_dir}/file_no={file['file_no']}",
            file["header"],
            f"{drop_dir}/{name}",
        )
    id_mapping_df = numbered_df.selectExpr(
        "file_name", "n + part + 1 AS line_id", "line_id AS archive_id"
    )
    return RestoredFolder(drop_dir, file_names, id_mapping_df)


def _sanitize_file_name(name: str) -> str:
    """Escape a file name to prevent path traversal. Valid file names are returned unchanged."""
    escaped = quote(name, safe="")
    return escaped if escaped[:1].isalnum() else f"%{escaped}"


def _move_staged_parts(
    fs: FileSystem, staging_dir: str, header: str | None, target: str
) -> None:
    part_paths = {
        int(part_dir.name.removeprefix("part=")): fs.entries(part_dir.path)[0].path
        for part_dir in fs.entries(staging_dir)
    }
    if not part_paths:
        fs.write_text(target, "" if header is None else f"{header}\n")
    for part_no, path in part_paths.items():
        fs.move(
            path, target if len(part_paths) == 1 else f"{target}/part-{part_no:08d}.csv"
        )
