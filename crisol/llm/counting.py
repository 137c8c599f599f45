"""Count hashed n-grams across a corpus, with map-side aggregation before the shuffle."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisol.llm.packed import KeyTable, run_start_mask
from crisol.llm.tasks import Columns, blocks, map_batches
from crisol.sources.workspace import checkpoint

KeyExtractor = Callable[[pa.RecordBatch], np.ndarray]

# Number of keys that a task aggregates at a time.
KEYS_PER_CHUNK = 2**22

# Caps the frequent-key table at 32 MiB.
MAX_FREQUENT_KEYS = 2**20


def count_keys(
    texts: DataFrame, extract_keys: KeyExtractor, min_per_chunk: int = 1
) -> DataFrame:
    """Return the count ``n`` of each 64-bit ``key`` that ``extract_keys`` finds in the row blocks.

    A chunk emits only keys that occur in it at least ``min_per_chunk`` times. Values above 1 make
    the count lossy: rare keys are never shuffled, and each chunk can undercount a key by up to
    ``min_per_chunk - 1``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        lag = min_per_chunk - 1
        for keys in _iter_chunks(map(extract_keys, blocks(batches))):
            keys.sort()
            current = keys[: max(len(keys) - lag, 0)]
            shifted = keys[lag:]
            starts = np.flatnonzero(run_start_mask(current) & (current == shifted))
            yield keys[starts].view(np.int64), np.searchsorted(
                keys, keys[starts], "right"
            ) - starts

    return (
        map_batches(texts, count, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )


def find_frequent_keys(
    texts: DataFrame, extract_keys: KeyExtractor, min_count: int, min_per_chunk: int
) -> KeyTable:
    """Return a broadcastable table of counts for the keys counted at least ``min_count`` times.

    The threshold doubles until at most ``MAX_FREQUENT_KEYS`` keys meet it. Use the table only for
    load balancing: results must not depend on which keys it contains.
    """
    counts = count_keys(texts, extract_keys, min(min_per_chunk, min_count))
    log2_bucket = F.floor(F.log2(F.col("n") / min_count))
    frequent = checkpoint(
        counts.filter(F.col("n") >= min_count).withColumn("level", log2_bucket)
    )
    n_keys, min_level = 0, 0
    for level, n_at_level in sorted(
        frequent.groupBy("level").count().collect(), reverse=True
    ):
        n_keys += n_at_level
        if n_keys > MAX_FREQUENT_KEYS:
            min_level = level + 1
            break
    table = frequent.filter(F.col("level") >= min_level).select("key", "n").toArrow()
    return KeyTable(table["key"].to_numpy().view(np.uint64), table["n"].to_numpy())


def _iter_chunks(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield the keys in chunks. The buffer is reused, so each chunk overwrites the previous one."""
    buffer = np.empty(KEYS_PER_CHUNK, np.uint64)
    n_filled = 0
    for array in arrays:
        while len(array):
            part, array = np.split(array, [KEYS_PER_CHUNK - n_filled])
            buffer[n_filled : n_filled + len(part)] = part
            n_filled += len(part)
            if n_filled == KEYS_PER_CHUNK:
                yield buffer
                n_filled = 0
    yield buffer[:n_filled]
