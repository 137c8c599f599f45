"""Helpers for reading and writing Parquet tables."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisol.sources.filesystem import FileSystem

POSITION_COLUMN = "_position"

TYPICAL_ROW_GROUP_BYTES = 128 * 2**20


def with_position(df: DataFrame) -> DataFrame:
    """Add a hash of the Parquet file path and row index to distinguish duplicate rows."""
    return df.withColumn(
        POSITION_COLUMN, F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Rebalance ``df`` if its input files are too few and too small to use every core.

    Encoding wide rows costs far more than shuffling them, and a row group is read by a single
    task. Larger inputs already have enough parallelism and are not shuffled.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    fs = FileSystem(spark)
    if not 0 < len(paths) < n_cores:
        return df
    n_bytes = sum(fs.size(unquote(path)) for path in paths)
    return df.hint("rebalance") if n_bytes < n_cores * TYPICAL_ROW_GROUP_BYTES else df


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table, failing if the path exists, and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
