"""A two-level index that maps URLs to the archived records of their captures.

Captures are sorted by a reversed-host key, so that a site and its subdomains are contiguous, and
stored as CDXJ lines in compressed blocks. A sparse directory holds the first and last key of each
block. A lookup binary-searches the directory, reads only the blocks that overlap its key range,
and binary-searches those. Each index shard has its own directory, so a process only ever holds
one shard's directory and the shard list in memory.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, chain
from operator import attrgetter
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crisol.llm.columns import let
from crisol.llm.members import MemberLocation, MemberReader, MemberWriter
from crisol.llm.tasks import Columns, batch_rows, map_batches, iter_rows
from crisol.llm.warc import CAPTURE_SCHEMA, target_uri
from crisol.operators.skew import repartition_for_fanout
from crisol.sources.filesystem import FileSystem

# Cap the number of shards because the shard list is collected and broadcast.
MAX_SHARDS = 2**15

# Skips the scheme, user info and leading www, then captures host, port, path and query.
URL_PATTERN = r"(?s)\A[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#:]*)(:\d*)?([^?#]*)\??([^#]*)"

EXTENT_SCHEMA = "first string, last string, file string, offset long, length long"
BLOCK_READ_SCHEMA = "low string, high string, file string, offset long, length long"

MAX_UNICODE_CHAR = chr(0x10FFFF)


class Extent(NamedTuple):
    """The key range of a block or shard, and the location of the block or the shard's directory."""

    first: str
    last: str
    location: MemberLocation


def url_key(url: Column) -> Column:
    """The sort key of a URL, such as ``com,example,blog)/a?x=1&y=2``.

    Case, scheme, user, a leading ``www``, the usual ports, the fragment and the order of the
    arguments make no difference. What has no host is its own key. No key has white space.
    """

    def build_key(uri: Column) -> Column:
        host, port, path, query = (
            F.regexp_extract(uri, URL_PATTERN, n) for n in (1, 2, 3, 4)
        )
        sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
        surt_key = F.concat(
            F.array_join(F.reverse(F.array_remove(F.split(host, r"\."), "")), ","),
            F.when(port.isin(":", ":80", ":443"), "").otherwise(port),
            F.lit(")"),
            F.when(path == "", "/").otherwise(path),
            F.when(query == "", "").otherwise(F.concat(F.lit("?"), sorted_query)),
        )
        return F.when(host == "", uri).otherwise(surt_key)

    return let(F.lower(target_uri(url)), build_key)


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in a folder. Lookup results can be passed to ``warc.read_records``."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(cls, captures: DataFrame, folder: str, block_lines: int = 512) -> Self:
        """Build an index in a new folder. One URL's captures may span many blocks and shards."""
        spark = captures.sparkSession
        sort_cols = ["key", "timestamp", "file", "offset"]
        n_shards = min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_SHARDS)
        payload = F.to_json(
            F.struct("url", F.col("file").alias("filename"), "offset", "length")
        )
        lines = (
            captures.withColumn("key", url_key(F.col("url")))
            .repartitionByRange(n_shards, *sort_cols)
            .sortWithinPartitions(*sort_cols)
            .select("key", F.concat_ws(" ", "key", "timestamp", payload))
        )
        write = partial(
            _write_shard, folder=FileSystem(spark).uri(folder), block_lines=block_lines
        )
        map_batches(lines, write, EXTENT_SCHEMA).repartition(1).write.parquet(
            f"{folder}/shards"
        )
        return cls(spark, folder)

    def captures_of(self, urls: DataFrame) -> DataFrame:
        """Return the captures whose key matches that of any ``url``, once each."""
        key = url_key(F.col("url"))
        return self._search(urls.select(key.alias("low")), "\0")

    def captures_under(self, prefixes: DataFrame) -> DataFrame:
        """Return captures whose key starts with a ``prefix``, e.g. ``com,example)/`` for a site."""
        return self._search(
            prefixes.selectExpr("prefix AS low").dropna(), MAX_UNICODE_CHAR
        )

    def _search(self, keys: DataFrame, suffix: str) -> DataFrame:
        """Return the captures in the key range ``[low, low + suffix)`` for each ``low``."""
        shard_rows = (
            self.spark.read.schema(EXTENT_SCHEMA)
            .parquet(f"{self.folder}/shards")
            .collect()
        )
        shards = self.spark.sparkContext.broadcast(
            sorted(map(_parse_extent, shard_rows))
        )
        ranges = (
            keys.distinct()
            .orderBy("low")
            .withColumn("high", F.concat("low", F.lit(suffix)))
        )
        uri = FileSystem(self.spark).uri(self.folder)
        locate = partial(_locate_blocks, folder=uri, shards=shards)
        reads = repartition_for_fanout(
            map_batches(ranges, locate, BLOCK_READ_SCHEMA), "file", "offset"
        )
        search = partial(_search_blocks, folder=uri)
        return map_batches(
            reads.sortWithinPartitions("file", "offset"), search, CAPTURE_SCHEMA
        )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, block_lines: int
) -> Iterator[Columns]:
    """Write a shard's blocks and directory, then yield the extent of the whole shard."""
    blocks = batched(iter_rows(batches), block_lines)
    directory = []
    if (first_block := next(blocks, None)) is None:
        return
    with MemberWriter(folder, ".cdxj.gz") as shard_writer:
        for block in chain([first_block], blocks):
            location = shard_writer.append(
                "".join(f"{line}\n" for _, line in block).encode()
            )
            directory.append([block[0][0], block[-1][0], *location])
    with MemberWriter(folder, ".directory.json.gz") as directory_writer:
        location = directory_writer.append(json.dumps(directory).encode())
    yield from batch_rows([(directory[0][0], directory[-1][1], *location)])


def _locate_blocks(
    batches: Iterator[pa.RecordBatch], folder: str, shards: Broadcast[list[Extent]]
) -> Iterator[Columns]:
    with MemberReader(folder) as reader:

        @lru_cache(maxsize=1)
        def read_directory(shard: Extent) -> list[Extent]:
            return [
                _parse_extent(entry)
                for entry in json.loads(reader.read(shard.location))
            ]

        yield from batch_rows(
            (low, high, *block.location)
            for low, high in iter_rows(batches)
            for shard in _find_overlapping_extents(shards.value, low, high)
            for block in _find_overlapping_extents(read_directory(shard), low, high)
        )


def _search_blocks(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[Columns]:
    with MemberReader(folder) as reader:

        @lru_cache(maxsize=1)
        def read_block(block: MemberLocation) -> list[list[str]]:
            return [
                line.split(" ", 2)
                for line in reader.read(block).decode().split("\n")[:-1]
            ]

        def find_captures(low: str, high: str, *block: str | int) -> Iterator[tuple]:
            lines = read_block(MemberLocation(*block))
            for _, timestamp, text in lines[
                bisect_left(lines, [low]) : bisect_left(lines, [high])
            ]:
                entry = json.loads(text)
                yield entry["url"], timestamp, entry["filename"], entry[
                    "offset"
                ], entry["length"]

        yield from batch_rows(
            chain.from_iterable(find_captures(*row) for row in iter_rows(batches))
        )


def _find_overlapping_extents(
    extents: Sequence[Extent], low: str, high: str
) -> Sequence[Extent]:
    """Return the extents that overlap the key range ``[low, high)``. The input must be sorted."""
    start = bisect_left(extents, low, key=attrgetter("last"))
    return extents[start : bisect_left(extents, high, key=attrgetter("first"))]


def _parse_extent(entry: Sequence) -> Extent:
    first, last, *location = entry
    return Extent(first, last, MemberLocation(*location))
