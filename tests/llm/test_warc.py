import base64
import gzip
import hashlib
import random
import re
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from crisol.llm.capture_index import CaptureIndex, url_key
from crisol.llm.members import MemberReader, MemberWriter
from crisol.llm.warc import (
    list_captures,
    read_records,
    resolve_revisits,
    write_archives,
)
from tests.llm.corpora import (
    documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 3, 4, 12, tzinfo=UTC)

ROWS = [
    *(
        (n, f"https://site{n % 7}.example/page/{n}", f"<p>page {n % 150}</p>")
        for n in range(200)
    ),
    *((n, "http://hot.example/", f"<p>version {n}</p>") for n in range(200, 300)),
    (300, None, None),
    (301, " ", ""),
    (302, "http://odd.example/ñ a\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n😀\0"),
    (303, "http://blog.site1.example/", generate_text(random.Random(21), 300_000)),
    *[(304, "http://twice.example/", "twice")] * 2,
    (None, "http://nameless.example/1", "twice"),
    (None, "http://nameless.example/2", "once"),
]


def brute_force_captures(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        matching_ids = [
            i
            for i, _, other_html in rows
            if (other_html or "") == (html or "") and i is not None
        ]
        original_id = max(matching_ids, default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, payload, digest, *type_and_ref


def archive(spark, rows, folder, **options):
    pages_df = with_conflicting_columns(
        documents(spark, rows, PAGE_SCHEMA), "payload", "content", "file", "offset"
    )
    captures_df = write_archives(pages_df, f"{folder}/archives", NOON, **options)
    return pages_df, CaptureIndex.build(captures_df, f"{folder}/index", block_lines=8)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("crawl")


@pytest.fixture(scope="module")
def index(spark, folder):
    return archive(spark, ROWS, folder, file_bytes=1000)[1]


def read_page_ids(captures_df, folder):
    return sorted(
        row.page_id for row in read_records(captures_df, f"{folder}/archives").collect()
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_round_trip_through_index(request, session, tmp_path):
    folder = f"file://{tmp_path}/with space"
    pages_df, index = archive(request.getfixturevalue(session), ROWS, folder)
    records_df = resolve_revisits(
        read_records(index.captures_of(pages_df), f"{folder}/archives")
    )
    result_df = records_df.select(
        "page_id", "payload", "payload_digest", "record_type", "refers_to"
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        brute_force_captures(ROWS)
    )


def test_archives_can_be_read_sequentially(index, folder):
    headers = []
    files = list((folder / "archives").glob("*.warc.gz"))
    for content in (gzip.decompress(file.read_bytes()) for file in files):
        assert content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        while content:
            raw_header, _, rest = content.partition(b"\r\n\r\n")
            headers.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_header.decode()))
            )
            rest = rest[int(headers[-1]["Content-Length"]) :]
            assert raw_header.startswith(b"WARC/1.1\r\n") and rest.startswith(
                b"\r\n\r\n"
            )
            content = rest[4:]
    assert len(files) > 3 and len(headers) == len(ROWS) + len(files)
    response_ids = {
        h["WARC-Record-ID"] for h in headers if h["WARC-Type"] == "response"
    }
    assert {
        h["WARC-Refers-To"] for h in headers if h["WARC-Type"] == "revisit"
    } < response_ids


def test_list_captures_matches_writer_manifest(spark, index, folder):
    manifest_rows = spark.read.parquet(f"{folder}/archives/captures").collect()
    assert sorted(list_captures(spark, f"{folder}/archives").collect()) == sorted(
        manifest_rows
    )


def test_indexes_and_reads_third_party_archive(spark, tmp_path):
    # Synthetic crawl with different header formatting and none of this library's custom headers.
    def make_record(record_type, block, *extra_headers):
        fields = [
            f"warc-type:{record_type}",
            "WARC-Target-URI: http://a.example/",
            *extra_headers,
        ]
        fields += ["WARC-Date: 2024-03-04T12:00:00Z", f"content-length: {len(block)}"]
        return gzip.compress(
            "\r\n".join(["WARC/1.0", *fields, "", block, "", ""]).encode()
        )

    digest_header = f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(b'hi').digest()).decode()}"
    response = make_record("response", "HTTP/1.1 200 OK\r\n\r\nhi")
    warc_bytes = (
        make_record("request", "GET /")
        + response
        + make_record("revisit", "", digest_header)
    )
    (tmp_path / "a crawl.warc.gz").write_bytes(warc_bytes)
    captures_df = list_captures(spark, str(tmp_path))
    matched_df = CaptureIndex.build(captures_df, f"{tmp_path}/index").captures_of(
        captures_df
    )
    records_df = resolve_revisits(read_records(matched_df, str(tmp_path))).select(
        "record_type", "payload"
    )
    assert sorted(records_df.collect()) == [("response", b"hi"), ("revisit", b"hi")]

    (tmp_path / "cut").write_bytes(warc_bytes[:-5])
    with pytest.raises(EOFError), MemberReader(tmp_path.as_uri()) as reader:
        list(reader.scan("cut"))


def test_lookups_by_url_and_by_site(spark, index, folder):
    urls = [
        "HTTP://www.site3.example:80/page/10#top",
        "http://hot.example",
        "http://no.example/",
    ]
    captures_df = index.captures_of(
        documents(spark, [(url,) for url in urls * 2], "url string")
    )
    assert read_page_ids(captures_df, folder) == [10, *range(200, 300)]

    site_captures_df = index.captures_under(
        documents(spark, [("example,site1",)], "prefix string")
    )
    assert read_page_ids(site_captures_df, folder) == [*range(1, 200, 7), 303]


def test_lookup_reads_only_matching_index_blocks(spark, tmp_path):
    _, index = archive(spark, ROWS[:200], tmp_path)
    # Zero out every block that lacks the key so that reading any of them would fail.
    for shard in (tmp_path / "index").glob("*.cdxj.gz"):
        blocks = re.split(b"(?=\x1f\x8b\x08\0\0\0\0\0)", shard.read_bytes())[1:]
        has_key = [
            b"example,site3)/page/10 " in gzip.decompress(block) for block in blocks
        ]
        shard.write_bytes(
            b"".join(b if keep else bytes(len(b)) for b, keep in zip(blocks, has_key))
        )
    urls_df = documents(spark, [("https://site3.example/page/10",)], "url string")
    assert read_page_ids(index.captures_of(urls_df), tmp_path) == [10]


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://me@WWW2.Blog.Example.com:443/A?y=2&x=1#top": "com,example,blog)/a?x=1&y=2",
        "http://example.com:8080": "com,example:8080)/",
        "http://a.example/ñ/%C3%B1": "example,a)/%c3%b1/%c3%b1",
        "not a url": "not%20a%20url",
        None: "about:blank",
    }
    urls_df = documents(spark, [(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key(F.col("url"))).collect()) == expected_keys


def test_small_payloads_are_not_written_as_revisits(spark, tmp_path):
    rows = [
        (n, "http://a.example/", html)
        for n, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    pages_df = documents(spark, rows, PAGE_SCHEMA)
    captures_df = write_archives(pages_df, str(tmp_path), NOON, min_revisit_bytes=3)
    records_df = read_records(captures_df, str(tmp_path)).select("page_id", "refers_to")
    assert dict(records_df.collect()) == {0: None, 1: None, 2: 3, 3: None}


def test_payload_digest_mismatch_raises(spark, tmp_path):
    # Synthetic record with an intentionally incorrect digest.
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha1:A\r\nContent-Length: 0"
    with MemberWriter(tmp_path.as_uri(), ".warc.gz") as writer:
        location = writer.append(record + b"\r\n\r\n" * 2)
    with pytest.raises(PythonException, match="does not match its digest"):
        read_records(spark.createDataFrame([location]), str(tmp_path)).collect()


def test_failed_task_does_not_commit_output_file(tmp_path):
    with pytest.raises(ZeroDivisionError), MemberWriter(
        tmp_path.as_uri(), ".warc.gz"
    ) as writer:
        writer.append(bytes(1 // 0))
    assert not list(tmp_path.glob("*.warc.gz"))


def test_empty_table(spark, tmp_path):
    pages_df, index = archive(spark, [], tmp_path)
    records_df = read_records(index.captures_of(pages_df), f"{tmp_path}/archives")
    assert resolve_revisits(records_df).collect() == []
