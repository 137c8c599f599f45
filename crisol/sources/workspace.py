"""Scratch space and checkpoints on the cluster's shared storage, which survives executor loss."""

import tempfile
import uuid
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crisol.functions.values import estimate_row_bytes
from crisol.sources.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

BYTES_PER_TASK = 2**24


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="crisol-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@dataclass(frozen=True)
class CheckpointResult:
    """Checkpointed rows, the count matching a condition, and the estimated total broadcast size."""

    rows: DataFrame
    n_counted: int
    n_bytes: int


def checkpoint_with_stats(df: DataFrame, count_where: str = "true") -> CheckpointResult:
    """Checkpoint a DataFrame, estimating its size and counting matching rows in the same pass.

    Small results are coalesced to a few partitions, regardless of how many tasks wrote them.
    Otherwise task startup overhead would dominate for the small tables of an iterative job.
    """
    observation = Observation()
    n_counted = F.expr(f"sum(bigint({count_where})) AS n_counted")
    checkpointed = checkpoint(
        df.observe(
            observation,
            n_counted,
            F.sum(estimate_row_bytes(df.schema)).alias("n_bytes"),
        )
    )
    metrics = {name: value or 0 for name, value in observation.get.items()}
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return CheckpointResult(
        checkpointed.coalesce(n_cores + metrics["n_bytes"] // BYTES_PER_TASK), **metrics
    )


class Workspace:
    """A unique per-run directory for intermediate tables and outputs.

    When used as a context manager, it deletes the directory on exit. Nothing outside it is deleted.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._root = (
            f"{get_checkpoint_dir(spark).rstrip('/')}/crisol-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate table, overwriting any with the same name, and read it back."""
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a table name")
        df.write.parquet(self.path(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        fs, root_path = FileSystem(self.spark).locate(self._root)
        fs.delete(root_path, True)
