"""Exactly-once streaming writes to a versioned table, and a helper to process all available data."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from crisol.sources.filesystem import FileSystem
from crisol.sources.versioned import VersionedTable


def versioned_sink(
    stream: DataFrame,
    table: VersionedTable,
    checkpoint_dir: str,
    commit_batch: Callable[[DataFrame, str], object],
) -> DataStreamWriter:
    """Return a writer that publishes one labelled version per batch via ``commit_batch(df, label)``.

    The label identifies the stream and batch, making commits idempotent. Spark replays an
    interrupted batch on restart; if its label is already in the table, the commit is skipped.
    """
    fs = FileSystem(table.spark)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(fs.first_line(f"{checkpoint_dir}/metadata"))["id"]
        label = f"stream-{stream_id}-batch-{batch_id}"
        table.refresh()
        if table.has_label(label):
            # The batch must still be evaluated so that the stream's own state is updated.
            batch_df.write.format("noop").mode("append").save()
        else:
            commit_batch(batch_df, label)

    return stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        write_batch
    )


def list_batch_files(spark: SparkSession, checkpoint_dir: str, label: str) -> DataFrame:
    """Read the ``path`` of each file in a labelled batch from the log of the stream's only source."""
    batch_id = int(label.rpartition("-")[2])
    log_glob = f"{checkpoint_dir}/sources/0/{{{batch_id},{batch_id}.compact}}"
    log_entries = spark.read.json(log_glob, schema="path string, batchId long")
    return log_entries.filter(f"batchId = {batch_id}").select("path")


def process_available_data(writer: DataStreamWriter) -> None:
    """Start or resume a stream, process all available data, and wait for it to stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
