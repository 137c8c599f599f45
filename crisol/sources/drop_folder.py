"""Read CSV files from a drop folder, where each file can have a different header.

All accepted files are read in one scan, regardless of column case and order. As with daily
files, a large file may be a folder of part files that each begin with the header.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crisol.functions import sql
from crisol.functions.csv_text import cell_values, is_empty_line
from crisol.operators.csv_checks import ACCEPTED, check_headers
from crisol.operators.ordering import add_row_numbers_by_block
from crisol.operators.skew import estimate_broadcast_bytes, lookup
from crisol.session import run_concurrently
from crisol.sources.daily_files import file_split
from crisol.sources.filesystem import FileSystem
from crisol.sources.workspace import checkpoint
from crisol.specs import SOURCES, Extracts, FileKey, SourceSpec, get_source_by_name

# By default, Spark's file stream source skips files more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"

_LISTING_SCHEMA = pa.schema(
    {"file_name": pa.string(), "header": pa.string(), "crlf": pa.bool_()}
)
_FILE_FIELDS = {
    "file_name": pa.string(),
    "source": pa.string(),
    "file_date": pa.date32(),
}
_FILE_STATUS_SCHEMA = pa.schema(
    _FILE_FIELDS | {"status": pa.string(), "missing_fields": pa.string()}
)
_COLUMN_MAPPING_SCHEMA = pa.schema(
    _FILE_FIELDS
    | {
        "crlf": pa.bool_(),
        "names": pa.list_(pa.string()),
        "places": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class IncomingFile:
    """A file's name and header, with the validation result from ``check_headers``."""

    file_name: str
    status: str
    source: str | None
    file_date: date | None
    missing_fields: str | None
    columns: list[str]
    crlf: bool

    @property
    def delivery(self) -> FileKey:
        """The file's date and source. Requires a valid file name."""
        return self.file_date, get_source_by_name(self.source)


class DropFolder:
    """Reader for the files in a drop folder.

    Attributes:
        sources: Source specs that define the required header fields.
        from_spreadsheets: Whether to ignore a byte order mark before the header and a carriage
            return after each line. Otherwise they become part of the first and last column names.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sources: Sequence[SourceSpec] = SOURCES,
        from_spreadsheets: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.sources = sources
        self.from_spreadsheets = from_spreadsheets
        self._files = FileSystem(spark)

    def inspect(self, names: Collection[str] | None = None) -> list[IncomingFile]:
        """Validate the given files (all by default) using only their names and headers."""
        if names is None:
            names = [entry.name for entry in self._files.entries(self.path)]
        listing = []
        for name, header in run_concurrently(
            self.spark, self._first_line, names
        ).items():
            crlf = bool(self.from_spreadsheets and header and header.endswith("\r"))
            if self.from_spreadsheets and header:
                header = header.removeprefix("\N{BYTE ORDER MARK}").removesuffix("\r")
            listing.append({"file_name": name, "header": header, "crlf": crlf})
        headers_df = self.spark.createDataFrame(
            pa.Table.from_pylist(listing, _LISTING_SCHEMA)
        )
        status_df = check_headers(headers_df, self.sources)
        return [
            IncomingFile(*row)
            for row in status_df.select(*IncomingFile.__match_args__).collect()
        ]

    def name_of(self, path: Column | str) -> Column:
        """Extract the path segment directly below this folder from a URI, without decoding it."""
        depth = len(PurePosixPath(self._files.absolute(self.path)).parts)
        return F.split(F.regexp_replace(path, "^[^/]*(//[^/]*)?", ""), "/")[depth]

    def read_text(self, files: Sequence[IncomingFile]) -> DataFrame:
        """Read the raw lines of the accepted files."""
        paths = [
            f"{self.path}/{file.file_name}" for file in files if file.status == ACCEPTED
        ]
        return self._located(self.spark.read.text(paths, lineSep="\n"))

    def stream_text(self) -> DataFrame:
        """Stream the raw lines of all files as they arrive. Files must be moved in atomically."""
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
        )
        return self._located(reader.text(self.path, lineSep="\n"))

    def _located(self, text_df: DataFrame) -> DataFrame:
        return text_df.select(
            self.name_of("_metadata.file_path").alias("file_name"),
            file_split().alias("split"),
            F.col("value").alias("line_text"),
        )

    def _first_line(self, name: str) -> str | None:
        path = f"{self.path}/{name}"
        if not self._files.is_folder(path):
            return self._files.first_line(path)
        parts = self._files.entries(path)
        data_files = (
            part for part in parts if not part.is_folder and part.name[0] not in "_."
        )
        return next(
            filter(None, (self._files.first_line(part.path) for part in data_files)),
            None,
        )


def build_file_status_table(
    spark: SparkSession, files: Sequence[IncomingFile]
) -> DataFrame:
    """Return one row per file with its validation status."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(map(vars, files)), _FILE_STATUS_SCHEMA)
    ).coalesce(1)


def number_lines(text_df: DataFrame) -> DataFrame:
    """Add the per-file line number ``line_id``, counting headers, then drop the header lines."""
    lines = add_row_numbers_by_block(
        text_df, ["file_name"], F.col("split"), "line_id", mark_first_as="opens"
    )
    return lines.filter("NOT (opens AND split.start = 0)").drop("opens", "split")


def parse_field_values(
    lines: DataFrame,
    files: Sequence[IncomingFile],
    get_fields: Callable[[IncomingFile], Sequence[str]],
) -> DataFrame:
    """Parse the numbered lines of the accepted files into ``values`` for the requested ``names``.

    Empty lines are dropped. Malformed lines and lines with too few or too many fields are kept.
    A field name of ``None`` yields a null value.
    """

    def get_column_indices(file: IncomingFile) -> list[int | None]:
        return [name and file.columns.index(name) for name in get_fields(file)]

    column_mappings = [
        {**vars(file), "names": get_fields(file), "places": get_column_indices(file)}
        for file in files
        if file.status == ACCEPTED
    ]
    mapping_df = lines.sparkSession.createDataFrame(
        pa.Table.from_pylist(column_mappings, _COLUMN_MAPPING_SCHEMA)
    )
    line = F.when(F.col("crlf"), F.regexp_replace("line_text", r"\r\z", "")).otherwise(
        F.col("line_text")
    )
    mapping_bytes = estimate_broadcast_bytes(mapping_df.coalesce(1))
    return (
        lookup(
            lines,
            mapping_df,
            ["file_name"],
            "inner",
            spread_by=["line_id"],
            table_bytes=mapping_bytes,
        )
        .filter(~is_empty_line(line))
        # Without explode, Spark would inline the expression below and re-parse the line for every field.
        .withColumn("cells", F.explode(F.array(cell_values(line))))
        .selectExpr(
            "file_name",
            "source",
            "file_date",
            "line_id",
            "names",
            "transform(places, place -> get(cells, place)) AS values",
        )
    )


def parse_extracts(
    text_df: DataFrame,
    files: Sequence[IncomingFile],
    specs: Sequence[SourceSpec] = SOURCES,
) -> Extracts:
    """Parse accepted files into one DataFrame per source, with ``file_name`` and a column per field."""
    fields_by_source = {spec.name: spec.fields for spec in specs}
    values_df = parse_field_values(
        number_lines(text_df), files, lambda file: fields_by_source[file.source]
    )
    parsed_df = checkpoint(values_df.drop("names"))
    return {
        spec: parsed_df.filter(F.col("source") == spec.name).selectExpr(
            "file_name",
            "file_date",
            "line_id",
            *sql.unpacked("values", spec.fields),
        )
        for spec in specs
    }
