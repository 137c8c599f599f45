"""Read a source's daily CSV files, named ``<base>-<yyyyMMdd>.csv``.

A large file may be a directory of that name containing part files that each start with the header,
as Spark writes them. Lines are then ordered by part file name.
"""

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from crisol.functions import sql
from crisol.operators.conform import require_fields
from crisol.operators.extracts import union_all
from crisol.operators.ordering import add_row_numbers_by_block
from crisol.session import run_concurrently
from crisol.sources.filesystem import FileSystem
from crisol.specs import SourceSpec

log = logging.getLogger(__name__)

_PATH_DATE_PATTERN = r"-([0-9]{8})\.csv(/[^/]*)?\z"


def dated_path(base_path: str, file_date: date) -> str:
    return f"{base_path}-{file_date:%Y%m%d}.csv"


def file_split() -> Column:
    """Return a struct that identifies a row's part file and input split and sorts in read order."""
    file_name = F.col("_metadata.file_name")
    return F.struct(
        F.length(file_name).alias("name_length"),
        file_name.alias("name"),
        F.col("_metadata.file_block_start").alias("start"),
    )


def read_daily_files(
    spark: SparkSession,
    spec: SourceSpec,
    base_path: str,
    file_dates: Iterable[date],
    options: Mapping[str, str] | None = None,
) -> DataFrame | None:
    """Read the source's fields as strings, adding ``file_date`` and the line number as ``line_id``.

    A missing file means that the source sent nothing that day; if no file exists, return ``None``.
    Any other problem, such as a missing column, raises an error. Files with the same header are
    read in a single scan. ``options`` are passed to Spark's CSV reader.
    """
    fs, paths = FileSystem(spark), []
    for path in (dated_path(base_path, file_date) for file_date in file_dates):
        if fs.exists(path):
            paths.append(path)
        else:
            log.warning("skipping %s: there is no file %s", spec.name, path)
    if not paths:
        return None

    def build_reader() -> DataFrameReader:
        return spark.read.options(
            **{"header": True, "encoding": "UTF-8", **(options or {})}
        )

    paths_by_schema = defaultdict(list)
    for path, file_df in run_concurrently(
        spark, lambda csv_path: build_reader().csv(csv_path), paths
    ).items():
        require_fields(file_df, spec, origin=path)
        paths_by_schema[file_df.schema].append(path)
    date_col = F.to_date(
        F.regexp_extract("_metadata.file_path", _PATH_DATE_PATTERN, 1), "yyyyMMdd"
    )
    field_exprs = [f"{name} AS {name}" for name in map(sql.quoted, spec.fields)]
    lines_df = union_all(
        build_reader()
        .csv(schema_paths, schema=schema)
        .withColumns({"_day": date_col, "_split": file_split()})
        .selectExpr("_day AS file_date", "_split", *field_exprs)
        for schema, schema_paths in paths_by_schema.items()
    )
    return add_row_numbers_by_block(
        lines_df, ["file_date"], F.col("_split"), "line_id"
    ).drop("_split")
