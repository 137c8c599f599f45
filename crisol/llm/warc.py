"""Write pages to WARC 1.1 archives, index archives, and read records by byte range."""

import base64
import hashlib
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crisol.llm.members import MemberLocation, MemberReader, MemberWriter
from crisol.llm.tasks import (
    BATCH_BYTES,
    Columns,
    blocks,
    batch_rows,
    map_batches,
    iter_rows,
)
from crisol.operators.skew import lookup, shuffle_join
from crisol.sources.filesystem import FileSystem
from crisol.sources.parquet import write_parquet
from crisol.sources.workspace import checkpoint, checkpoint_with_stats

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Placeholder target URI for pages without a URL.
NO_URL = "about:blank"

CAPTURE_SCHEMA = "url string, timestamp string, file string, offset long, length long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, "
    "payload binary"
)

TIMESTAMP_FORMAT = "%Y%m%d%H%M%S"
BLANK_LINE = b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**30,
) -> DataFrame:
    """Write one WARC record per page to a new folder, and return the record locations.

    The payload is the UTF-8 encoded ``html``, or empty if that is null. Among pages with identical
    payloads, the one with the largest ``page_id`` is written as a response and the rest as
    revisits. Null ids sort first, and rows tied for the largest id are all responses. Only digests
    are shuffled to find duplicates; pages are shuffled only if the lookup table of originals is too
    large to broadcast.

    Args:
        pages: Rows with ``page_id``, ``url`` and ``html``.
        folder: Output folder for the ``.warc.gz`` files and the ``captures`` table that indexes
            them. Any file missing from that table is an orphan left by a lost task.
        captured_at: Capture timestamp for all records.
        min_revisit_bytes: Payloads smaller than this are always written in full.
        file_bytes: File size at which a task rolls over to a new file.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    content_hash = F.unhex(F.sha2(payload, 256)).alias("content")
    url = target_uri(F.col("url")).alias("url")
    pages = pages.select(
        payload.alias("payload"), F.col("page_id").cast("long"), url, content_hash
    )
    originals = checkpoint_with_stats(
        pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
        )
        .filter("n > 1")
        .selectExpr(
            "content", "original.page_id AS original_id", "original.url AS original_url"
        )
    )
    pages_with_originals = lookup(
        pages,
        originals.rows,
        ["content"],
        "left",
        spread_by=["page_id", "url"],
        table_bytes=originals.n_bytes,
    ).select("payload", "page_id", "url", "original_id", "original_url")
    uri = FileSystem(pages.sparkSession).uri(folder)
    write = partial(
        _write, folder=uri, at=captured_at.astimezone(UTC), file_bytes=file_bytes
    )
    return write_parquet(
        map_batches(pages_with_originals, write, CAPTURE_SCHEMA), f"{folder}/captures"
    )


def list_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location of each response and revisit in a crawler's ``.warc.gz`` files.

    Each file is streamed by one task, and must have one gzip member per record.
    """
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc.gz")
    names = files.select(F.substring_index("path", "/", -1))
    return map_batches(
        names,
        partial(_scan_archives, folder=FileSystem(spark).uri(folder)),
        CAPTURE_SCHEMA,
    )


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the record at each ``file``, ``offset`` and ``length`` into ``RECORD_SCHEMA``.

    The digest is the base32 SHA-1 of the full payload, without the algorithm prefix. A digest
    mismatch in a response fails the job. Revisits have a null payload.
    """
    locations = captures.select(*MemberLocation._fields).sortWithinPartitions(
        "file", "offset"
    )
    uri = FileSystem(captures.sparkSession).uri(folder)
    return map_batches(locations, partial(_read, folder=uri), RECORD_SCHEMA)


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's payload, or columns derived from it, from the response it refers to.

    The columns stay null if that response is not in ``records``.
    """
    is_response = F.col("record_type") == RESPONSE
    response_id = F.when(is_response, F.col("page_id")).otherwise(F.col("refers_to"))
    keyed = checkpoint(
        records.withColumn("key", F.concat_ws(" ", "payload_digest", response_id))
    )
    revisit_keys = keyed.filter(~is_response).select("key").distinct()
    responses = checkpoint_with_stats(
        shuffle_join(keyed.filter(is_response), revisit_keys, ["key"], "left_semi")
        .groupBy("key")
        .agg(F.first(F.struct(*columns)).alias("response"))
    )
    joined = lookup(
        keyed,
        responses.rows,
        ["key"],
        "left",
        spread_by=records.columns,
        table_bytes=responses.n_bytes,
    )
    filled_columns = {
        name: F.coalesce(name, F.col("response")[name]) for name in columns
    }
    return joined.withColumns(filled_columns).select(*records.columns)


def target_uri(url: Column) -> Column:
    """Return a page's WARC target URI, percent-encoding everything except visible ASCII."""

    def percent_encode(run: Column) -> Column:
        escaped = F.regexp_replace(F.hex(run), "..", "%$0")
        return F.when(run.rlike("[!-~]"), run).otherwise(escaped)

    uri = F.coalesce(F.nullif(F.trim(url.cast("string")), F.lit("")), F.lit(NO_URL))
    runs = F.regexp_extract_all(uri, F.lit("[!-~]+|[^!-~]+"), 0)
    return F.array_join(F.transform(runs, percent_encode), "")


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, at: datetime, file_bytes: int
) -> Iterator[Columns]:
    date = f"{at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = at.strftime(TIMESTAMP_FORMAT)
    pending_blocks = blocks(batches, min(BATCH_BYTES, file_bytes))
    for first_block in pending_blocks:
        with MemberWriter(folder, ".warc.gz") as writer:
            writer.append(_build_warcinfo_record(writer.name, date))
            for block in chain([first_block], pending_blocks):
                locations = [
                    writer.append(_build_page_record(*page, date))
                    for page in iter_rows([block])
                ]
                yield block["url"], [timestamp] * len(locations), *zip(*locations)
                if writer.n_bytes >= file_bytes:
                    break


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: crisol\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    payload: bytes,
    page_id: int | None,
    url: str,
    original_id: int | None,
    original_url: str | None,
    date: str,
) -> bytes:
    digest = _digest(payload)

    def build_record_id(page_id: int | None, url: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {page_id} {digest}').urn}>"

    fields = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": build_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    http_header = http_header % len(payload) + BLANK_LINE
    if original_id in (None, page_id):
        return _serialize_record(fields, http_header + payload)
    fields |= {
        "WARC-Type": REVISIT,
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original_id, original_url),
        "WARC-Refers-To-Target-URI": original_url,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original_id,
    }
    return _serialize_record(fields, http_header)


def _serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode()
    return b"".join([header, BLANK_LINE, block, BLANK_LINE])


def _scan_archives(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[Columns]:
    def iter_captures(reader: MemberReader, name: str) -> Iterator[tuple]:
        for location, content in reader.scan(name):
            fields, _ = _split(content)
            if fields["warc-type"] in (RESPONSE, REVISIT):
                captured_at = datetime.fromisoformat(fields["warc-date"])
                yield fields["warc-target-uri"], captured_at.strftime(
                    TIMESTAMP_FORMAT
                ), *location

    with MemberReader(folder) as reader:
        yield from batch_rows(
            row for (name,) in iter_rows(batches) for row in iter_captures(reader, name)
        )


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[Columns]:
    records, n_bytes = [], 0
    with MemberReader(folder) as reader:
        for location in map(MemberLocation._make, iter_rows(batches)):
            content = reader.read(location)
            records.append(_parse_record(content, location))
            n_bytes += len(content)
            if n_bytes >= BATCH_BYTES:
                yield list(zip(*records))
                records, n_bytes = [], 0
    if records:
        yield list(zip(*records))


def _split(record: bytes) -> tuple[dict[str, str], bytes]:
    """Split a record into its header fields, keyed by lowercase name, and its content block."""
    header, _, rest = record.partition(BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    return fields, rest[: int(fields["content-length"])]


def _parse_record(record: bytes, location: MemberLocation) -> tuple:
    fields, block = _split(record)
    algorithm, _, header_digest = fields.get("warc-payload-digest", "").partition(":")
    payload = None
    digest = header_digest if algorithm == "sha1" else None
    if fields["warc-type"] == RESPONSE:
        payload = block.partition(BLANK_LINE)[2]
        expected = digest
        if expected not in (None, digest := _digest(payload)):
            raise ValueError(f"the payload at {location} does not match its digest")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    return (
        page_id,
        fields["warc-target-uri"],
        fields["warc-type"],
        refers_to,
        digest,
        payload,
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()
