"""Run vectorized code in Spark tasks over size-limited blocks of texts."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import batched
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crisol.llm.columns import with_struct_fields
from crisol.llm.packed import sizes_to_offsets, run_start_mask
from crisol.sources.filesystem import FileSystem
from crisol.sources.workspace import Workspace

Columns = Sequence[pa.Array | np.ndarray | Sequence]

# Intermediate arrays use tens of bytes per byte of text, and are fastest when they fit in cache.
BLOCK_BYTES = 2**17

# A batch sent to a task is held in several copies, outside the heap that Spark manages.
BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22

ROWS_PER_BATCH = 4096

_supplying, _supplied_contexts = Lock(), WeakSet()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and cast its output to ``schema``."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def annotate(
    docs: DataFrame,
    kernel: Callable[..., Columns],
    schema: str,
    *inputs: Column,
    block_size: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns that ``kernel`` computes from blocks of the inputs, without a shuffle.

    Only the input columns leave the JVM. The first must be a string or array column, and its value
    lengths determine the block boundaries.
    """
    _prepare_session(docs.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    @F.arrow_udf(schema)
    def apply_kernel(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in blocks(map(pa.RecordBatch.from_struct_array, structs), block_size):
            yield _to_record_batch(
                kernel(*block.columns), arrow_schema
            ).to_struct_array()

    aliased_inputs = (column.alias(f"input{i}") for i, column in enumerate(inputs))
    return with_struct_fields(docs, apply_kernel(F.struct(*aliased_inputs)))


def blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks by the size of their first column.

    Excluding its last row, a block holds at most ``size`` bytes or list elements in that column.
    """
    for batch in batches:
        first_column = batch.column(0)
        length_func = (
            pc.list_value_length
            if pa.types.is_list(first_column.type)
            else pc.binary_length
        )
        starts = sizes_to_offsets(length_func(first_column).fill_null(0).to_numpy())[
            :-1
        ]
        bounds = [*np.flatnonzero(run_start_mask(starts // size)).tolist(), len(batch)]
        yield from (batch[start:end] for start, end in zip(bounds, bounds[1:]))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``n_rows`` rows without splitting a key across batches.

    The input must be sorted by the integer column ``key``.
    """
    pending = []
    for batch in batches:
        for start in range(0, len(batch), n_rows):
            rows = pa.concat_batches([*pending, batch.slice(start, n_rows)])
            keys = rows[key].to_numpy()
            n_complete = int(np.searchsorted(keys, keys[-1]))
            if n_complete:
                yield rows[:n_complete]
            pending = [rows[n_complete:]]
    yield from pending


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of each batch as tuples of Python values."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield from zip(
                *(col.to_pylist() for col in batch.slice(start, ROWS_PER_BATCH).columns)
            )


def batch_rows(rows: Iterable[tuple]) -> Iterator[Columns]:
    """Group rows into columnar batches. Batches are sized by row count, so rows should be small."""
    return (list(zip(*batch)) for batch in batched(rows, ROWS_PER_BATCH))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size unless the user already has, and ship the package to executors."""
    if spark.conf.get(BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(BATCH_SIZE_SETTING, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors so it does not have to be installed on them."""
    context = spark.sparkContext
    with _supplying:
        if context in _supplied_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, files("crisol"), "crisol")
        path = Workspace(spark).path("crisol-sources.zip")
        FileSystem(spark).write_bytes(path, buffer.getvalue())
        context.addPyFile(FileSystem(spark).uri(path))
        _supplied_contexts.add(context)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
