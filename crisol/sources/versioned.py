"""Versioned Parquet tables with atomic commits.

Data is staged in directories that are not yet visible to readers. A version is published by
renaming a small JSON manifest, which lists those directories, into the table's transaction log::

    <root>/_log/00000007.json
    <root>/<part>/_write=<random>/*.parquet

A version may have several parts, such as the records and their ledger, which are committed
together. A part named ``<part>.<name>`` belongs to ``<part>`` and is dropped when that part is
replaced. Files are never overwritten or deleted, so every version stays readable.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from crisol.session import run_concurrently
from crisol.sources.filesystem import FileSystem

ROWS_PART = "rows"

# Once a part has this many directories, the next append compacts the smallest half of them.
MAX_FOLDERS = 64

_WRITE = "_write"


class VersionConflict(RuntimeError):
    """Raised when a change conflicts with a table's published versions."""


@dataclass(frozen=True)
class Part:
    """One part of a version: its directory or file paths, schema as JSON, and bucket count."""

    paths: list[str]
    schema: dict
    n_buckets: int | None = None

    @property
    def columns(self) -> list[str]:
        return [field["name"] for field in self.schema["fields"]]


@dataclass(frozen=True)
class PartWrite:
    """A pending write to a part: the new ``rows`` and the existing paths to retain (``kept``).

    ``by_key`` tells a bucketed table that the rows are already partitioned by its key. Packed rows
    stay packed while the table sorts them; ``unpack`` then produces the output columns.
    """

    rows: DataFrame
    kept: Sequence[str] = ()
    by_key: bool = False
    unpack: Callable[[DataFrame], DataFrame] | None = None

    @property
    def unpacked(self) -> DataFrame:
        return self.unpack(self.rows) if self.unpack else self.rows


@dataclass(frozen=True)
class Version:
    """A snapshot of a table. Its optional label is unique within the table."""

    number: int
    label: str | None
    parts: dict[str, Part]

    def followed_by(
        self, new_parts: Mapping[str, Part], label: str | None
    ) -> "Version":
        """Return the next version, with ``new_parts`` replacing the matching existing parts."""
        retained_parts = {
            name: part
            for name, part in self.parts.items()
            if name.split(".")[0] not in new_parts
        }
        return Version(self.number + 1, label, {**retained_parts, **new_parts})


# The state of a table before anything is published.
EMPTY_VERSION = Version(0, None, {})


class VersionedTable:
    """A versioned table at ``root``, which need not exist yet.

    Attributes:
        current: The latest version as of the last open, refresh or publish through this object.
            A job therefore reads a consistent snapshot and cannot overwrite a concurrent commit
            that it has not seen.
    """

    file_format = "parquet"
    compression = "zstd"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.current = EMPTY_VERSION
        self._files = FileSystem(spark)
        self.refresh()

    def refresh(self) -> None:
        """Load the latest version. Numbers are contiguous, so the log need not be listed."""
        version_number, step = self.current.number, 1
        while step:
            if self._is_published(version_number + step):
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        self.current = self.version(version_number)

    def version(self, version_number: int) -> Version:
        """Load the given version from the transaction log."""
        if version_number == EMPTY_VERSION.number:
            return EMPTY_VERSION
        if not self._is_published(version_number):
            raise FileNotFoundError(f"{self.root} has no version {version_number}")
        manifest = json.loads(self._files.first_line(self._entry(version_number)))
        parts = {name: Part(**part) for name, part in manifest["parts"].items()}
        return Version(version_number, manifest["label"], parts)

    def history(self) -> Iterator[Version]:
        """Iterate from the current version back to the empty initial version."""
        return map(self.version, range(self.current.number, -1, -1))

    def has_label(self, label: str) -> bool:
        """Return whether a version with this label has been published."""
        candidate_versions = (
            int(entry.name) for entry in self._files.entries(self._claims_on(label))
        )
        return any(
            self._is_published(n) and self.version(n).label == label
            for n in candidate_versions
        )

    def read(
        self,
        part_name: str = ROWS_PART,
        version: Version | None = None,
        if_absent: StructType | str | None = None,
    ) -> DataFrame:
        """Read one part of a version (default: the current version).

        If the part is missing and ``if_absent`` provides a schema, return an empty DataFrame.
        """
        parts = (version or self.current).parts
        if part_name in parts:
            return self._read(part_name, parts[part_name])
        if if_absent is None:
            raise FileNotFoundError(f"{self.root} has no published {part_name}")
        return self.spark.createDataFrame([], if_absent).limit(0)

    def adopt(self, path: str) -> Version:
        """Register an existing Parquet table as the first version, without copying it."""
        schema = self.spark.read.parquet(path).schema
        return self.publish(
            EMPTY_VERSION.followed_by(
                {ROWS_PART: Part([path], schema.jsonValue())}, None
            )
        )

    def stage(
        self,
        parts: Mapping[str, DataFrame | PartWrite],
        label: str | None = None,
        *,
        append: Collection[str] = (),
        partition_by: Mapping[str, Sequence[str]] | None = None,
    ) -> Version:
        """Write the data for the next version, which stays invisible until it is published.

        The given parts replace the existing ones, except for those listed in ``append``, which
        are appended. All other parts are retained.
        """
        self._require_unused(label)
        parent = self.current

        def write_part(name: str) -> Part:
            part_write = (
                parts[name]
                if isinstance(parts[name], PartWrite)
                else PartWrite(parts[name])
            )
            if name in append and name in parent.parts:
                part_write = self._appended(
                    name, part_write.unpacked, parent.parts[name].paths
                )
            folder = self._write(
                name, part_write, list((partition_by or {}).get(name, ()))
            )
            part = self._part(name, folder, part_write.unpacked.schema.jsonValue())
            return replace(part, paths=[*part_write.kept, *part.paths])

        return parent.followed_by(
            run_concurrently(self.spark, write_part, parts), label
        )

    def stage_series(
        self, parts: Mapping[str, PartWrite], date_col: str, labels: Mapping[date, str]
    ) -> list[Version]:
        """Stage one version per date in ``labels`` with a single write partitioned by ``date_col``.

        Every part must have rows for every date.
        """
        for label in labels.values():
            self._require_unused(label)
        versions = [self.current]
        folders = run_concurrently(
            self.spark, lambda name: self._write(name, parts[name], [date_col]), parts
        )
        schemas = {
            name: part.unpacked.drop(date_col).schema.jsonValue()
            for name, part in parts.items()
        }
        for partition_date, label in labels.items():
            new_parts = {
                name: self._part(
                    name, f"{folder}/{date_col}={partition_date}", schemas[name]
                )
                for name, folder in folders.items()
            }
            versions.append(versions[-1].followed_by(new_parts, label))
        return versions[1:]

    def publish(self, version: Version) -> Version:
        """Make a staged version visible, failing if another writer has published first."""
        if version.label is not None:
            self._files.make_folder(
                f"{self._claims_on(version.label)}/{version.number}"
            )
        temp_path = f"{self.root}/_log/{uuid.uuid4().hex}.draft"
        self._files.write_text(temp_path, json.dumps(asdict(version)))
        try:
            self._files.move(temp_path, self._entry(version.number))
        except FileExistsError as error:
            raise VersionConflict(
                f"{self.root} already has a version {version.number}"
            ) from error
        self.current = version
        return version

    def commit(
        self,
        parts: Mapping[str, DataFrame | PartWrite],
        label: str | None = None,
        **how,
    ) -> Version:
        """Stage a version and publish it."""
        return self.publish(self.stage(parts, label, **how))

    def _entry(self, version_number: int) -> str:
        return f"{self.root}/_log/{version_number:08d}.json"

    def _is_published(self, version_number: int) -> bool:
        return self._files.exists(self._entry(version_number))

    def _claims_on(self, label: str) -> str:
        """Return the directory listing the version numbers of attempts to publish ``label``."""
        return f"{self.root}/_labels/label={quote(label, safe='')}"

    def _require_unused(self, label: str | None) -> None:
        if label is not None and self.has_label(label):
            raise VersionConflict(f"{self.root} already has a version {label!r}")

    def _appended(self, name: str, rows: DataFrame, folders: list[str]) -> PartWrite:
        if len(folders) < MAX_FOLDERS:
            return PartWrite(rows, folders)
        folders_to_compact = sorted(folders, key=self._files.size)[: len(folders) // 2]
        existing_df = self._read(
            name, Part(folders_to_compact, rows.schema.jsonValue())
        )
        return PartWrite(
            rows.unionByName(existing_df),
            [path for path in folders if path not in folders_to_compact],
        )

    def _reader(self, part: Part) -> DataFrameReader:
        return self.spark.read.format(self.file_format).schema(
            StructType.fromJson(part.schema)
        )

    def _read(self, name: str, part: Part) -> DataFrame:
        if len(part.paths) == 1:
            return self._reader(part).load(part.paths)
        return (
            self._reader(part)
            .load(part.paths, basePath=f"{self.root}/{name}")
            .drop(_WRITE)
        )

    def _write(self, name: str, part_write: PartWrite, partition_by: list[str]) -> str:
        folder = f"{self.root}/{name}/{_WRITE}={uuid.uuid4().hex}"
        writer = part_write.unpacked.write.partitionBy(*partition_by)
        writer.save(folder, self.file_format, compression=self.compression)
        return folder

    def _part(self, name: str, folder: str, schema: dict) -> Part:
        """Build the manifest entry for a newly written directory."""
        return Part([folder], schema)
