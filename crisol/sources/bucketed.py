"""Versioned tables that are hash-bucketed by key to limit how much data an update touches.

Rows are stored as plain files under ``_bucket=<number>``. Updates are copy-on-write: they scan the
keys in the affected buckets, rewrite the files that contain a matching key, and reuse all other
files. Reads are plain scans. The same layout is used regardless of table size.
"""

from dataclasses import replace
from itertools import accumulate
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisol.functions.values import text
from crisol.operators.skew import lookup
from crisol.operators.squeezing import TextColumns
from crisol.session import BUCKETS
from crisol.sources.versioned import ROWS_PART, Part, Version, VersionedTable, PartWrite
from crisol.sources.workspace import checkpoint_with_stats

BUCKET_COLUMN = "_bucket"

# A version with this label prefix contains the same rows as the previous version.
COMPACTION_LABEL_PREFIX = "compaction-of-"

# Approximate size of the footer and dictionaries in a file with a wide schema.
FILE_OVERHEAD_BYTES = 2**17


class BucketedTable(VersionedTable):
    """A table whose ``rows`` part is bucketed by the ``key`` column. Null keys count as ``''``."""

    key: str

    def bucket(self) -> Column:
        """Return the bucket ID column. The bucket count is fixed on the table's first write.

        The hash matches Spark's shuffle partitioning on the key with salt 0, so rows already
        partitioned that way can be written without another shuffle, a few buckets per task.
        """
        return F.pmod(F.hash(text(self.key), F.lit(0)), self._n_buckets()).alias(
            BUCKET_COLUMN
        )

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Return the bucket IDs for the keys in ``df``."""
        return {
            bucket_id for (bucket_id,) in df.select(self.bucket()).distinct().collect()
        }

    def rows_near(self, df: DataFrame, part_name: str = ROWS_PART) -> DataFrame:
        """Read only the buckets that can contain the keys in ``df`` (bucket pruning)."""
        return self._read(
            ROWS_PART, self._files_near(df, self.current.parts[part_name])
        )

    def divide(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the rows of files containing a key in ``df``, and the paths of all other files."""
        current_part = self.current.parts[ROWS_PART]
        if current_part.n_buckets is None:
            return self.read(), []
        pruned_part = self._files_near(df, current_part)
        join_key = text(self.key).alias(self.key)
        distinct_keys = checkpoint_with_stats(df.select(join_key).distinct())
        matched_df = lookup(
            self._read(ROWS_PART, pruned_part).select(join_key, "_metadata.file_name"),
            distinct_keys.rows,
            [self.key],
            "left_semi",
            spread_by=["file_name"],
            table_bytes=distinct_keys.n_bytes,
        )
        matched_files = set(
            map(
                tuple,
                matched_df.select(self.bucket(), "file_name").distinct().collect(),
            )
        )
        affected_paths = {
            path
            for path in pruned_part.paths
            if _parse_bucket_path(path) in matched_files
        }
        unaffected_paths = [
            path for path in current_part.paths if path not in affected_paths
        ]
        return (
            self._read(ROWS_PART, replace(current_part, paths=sorted(affected_paths))),
            unaffected_paths,
        )

    def is_large(self) -> bool:
        """Return whether the table size exceeds the overhead of one file per bucket per core.

        Only above this size is it worth skipping the repartition by bucket before a write.
        """
        n_files = self._n_buckets() * self.spark.sparkContext.defaultParallelism
        paths = (
            self.current.parts[ROWS_PART].paths
            if ROWS_PART in self.current.parts
            else []
        )
        cumulative_sizes = accumulate(map(self._files.size, paths))
        return any(
            n_bytes > n_files * FILE_OVERHEAD_BYTES for n_bytes in cumulative_sizes
        )

    def rows_written(self, version: Version) -> DataFrame:
        """Read the files that ``version`` added relative to the previous version."""
        new_part = version.parts[ROWS_PART]
        old_part = self.version(version.number - 1).parts.get(ROWS_PART)
        added_paths = set(new_part.paths).difference(old_part.paths if old_part else ())
        return self._read(ROWS_PART, replace(new_part, paths=sorted(added_paths)))

    def compact(self) -> None:
        """Rewrite all rows to merge the small files left by inserts."""
        if ROWS_PART in self.current.parts:
            self.commit(
                {ROWS_PART: self.read()},
                f"{COMPACTION_LABEL_PREFIX}{self.current.number}",
            )

    def _n_buckets(self) -> int:
        current_part = self.current.parts.get(ROWS_PART)
        return (current_part and current_part.n_buckets) or BUCKETS.of(self.spark)

    def _files_near(self, df: DataFrame, part: Part) -> Part:
        if part.n_buckets is None:
            return part
        buckets = self.buckets_of(df)
        return replace(
            part,
            paths=[
                path for path in part.paths if _parse_bucket_path(path)[0] in buckets
            ],
        )

    def _read(self, name: str, part: Part) -> DataFrame:
        if part.n_buckets is None:
            return super()._read(name, part)
        return self._reader(part).load(part.paths)

    def _write(self, name: str, part_write: PartWrite, partition_by: list[str]) -> str:
        if name != ROWS_PART:
            return super()._write(name, part_write, partition_by)
        df = part_write.rows.select("*", self.bucket())
        partition_cols = [*partition_by, BUCKET_COLUMN]
        text_columns = TextColumns(df, apart=partition_cols)
        packed_df = text_columns.squeeze(df)
        partitioned_df = (
            packed_df
            if part_write.by_key
            else packed_df.hint("rebalance", *partition_cols)
        )
        sorted_df = text_columns.loosen(
            partitioned_df.sortWithinPartitions(*partition_cols)
        )
        return super()._write(
            name, PartWrite(sorted_df, unpack=part_write.unpack), partition_cols
        )

    def _part(self, name: str, folder: str, schema: dict) -> Part:
        part = super()._part(name, folder, schema)
        if name != ROWS_PART:
            return part
        file_uris = (
            self._reader(part).load(folder, recursiveFileLookup=True).inputFiles()
        )
        return Part(sorted(map(unquote, file_uris)), schema, self._n_buckets())


def _parse_bucket_path(path: str) -> tuple[int, str]:
    """Return the bucket ID and file name from a data file path."""
    file_path = PurePosixPath(path)
    return int(file_path.parent.name.removeprefix(f"{BUCKET_COLUMN}=")), file_path.name
