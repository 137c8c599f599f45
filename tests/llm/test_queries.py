"""Validate the corpus jobs on sample tables against SQL, brute-force results or held-out labels."""

import re
import zlib
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

from crisol.llm import queries, queries_sql
from crisol.llm.__main__ import main
from tests.llm import (
    test_bpe,
    test_quality_rules,
    test_repeats,
    test_secret_scan,
    test_warc,
)
from tests.llm.corpora import to_sorted_tuples


def table(folder, name, *columns):
    arrow_table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def digest(content):
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def texts(sample_dir):
    return table(sample_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.similar_document_groups, queries_sql.SIMILAR_DOCUMENT_GROUPS),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        result_df = query(spark, sample_dir)
        expected = conn.sql(sql)
        assert result_df.columns == expected.columns
        assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
            expected.fetchall()
        )


def test_repeated_strings(spark, sample_dir, texts):
    expected = (
        (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), digest(kept_bytes))
        for doc_id, n_bytes, spans, kept_bytes in test_repeats.brute_force_repeats(
            texts, 200
        )
    )
    assert to_sorted_tuples(
        queries.repeated_strings(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)


def test_repeated_lines(spark, sample_dir, texts):
    """At least 20 words are removed if a document has a repeated 48-gram, and only if it has a repeated 6-gram."""
    results = {
        row.doc_id: row for row in queries.repeated_lines(spark, sample_dir).collect()
    }
    seen_by_width = {6: set(), 48: set()}
    for doc_id, text in sorted(texts):
        row, words, has_repeat = results.pop(doc_id), text.lower().split(), {}
        for width, seen in seen_by_width.items():
            ngram_hashes = [
                hash(tuple(words[i : i + width])) for i in range(len(words) - width + 1)
            ]
            has_repeat[width] = len(set(ngram_hashes) - seen) < len(ngram_hashes)
            seen.update(ngram_hashes)
        assert has_repeat[48] <= (row.n_removed_words >= 20) <= has_repeat[6]
        assert len(row.kept_text.split()) == len(words) - row.n_removed_words
        assert len(row.kept_text.encode()) == len(text.encode()) - row.n_removed_bytes


def test_removes_duplicate_lines_after_first_occurrence(spark, sample_dir, texts):
    results = {
        row.doc_id: row for row in queries.repeated_lines(spark, sample_dir).collect()
    }
    seen = set()
    for doc_id, text in sorted(texts):
        spans = re.findall(r"(\d+):(\d+)", results[doc_id].removed_spans)
        for line in re.finditer(rb"\S(.*\S)?", text.encode()):
            words = tuple(line[0].decode().lower().encode().split())
            if words in seen:
                assert any(
                    int(start) <= line.start() and line.end() <= int(end)
                    for start, end in spans
                )
            seen.add(words)


def test_secret_spans(spark, sample_dir, texts):
    results = {
        row.doc_id: row for row in queries.secret_spans(spark, sample_dir).collect()
    }
    for doc_id, text in texts:
        row, spans = results.pop(doc_id), test_secret_scan.brute_force_secret_spans(
            text, whole_matches=True
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kinds = [span[0] for span in spans]
        assert row[1:4] == tuple(map(kinds.count, ["assign", "access", "hex"]))
        assert row.base_sha256 == digest(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_token_round_trip(spark, sample_dir, texts):
    encoding = test_bpe.tiktoken_encoding()
    expected = (
        (doc_id, len(token_ids), digest(",".join(map(str, token_ids))), digest(text))
        for doc_id, text in texts
        for token_ids in [encoding.encode_ordinary(text)]
    )
    assert to_sorted_tuples(
        queries.token_round_trip(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)


def test_document_languages(spark, sample_dir):
    languages = dict(table(sample_dir, "documents", "doc_id", "lang"))
    results = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in results} == {
        doc_id: is_held_out(doc_id) for doc_id in languages
    }
    correct = [
        row.lang_pred == languages[row.doc_id] for row in results if row.held_out
    ]
    assert sum(correct) >= 0.97 * len(correct)


def test_archived_pages(spark, sample_dir):
    pages = test_warc.brute_force_captures(
        table(sample_dir, "pages", "page_id", "url", "html")
    )
    expected = ((page_id, len(payload), *rest) for page_id, payload, *rest in pages)
    assert to_sorted_tuples(
        queries.archived_pages(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)


def test_quality_verdicts(spark, sample_dir, texts):
    results = queries.quality_verdicts(spark, sample_dir).collect()
    expected = (
        (doc_id, *test_quality_rules.brute_force_quality_metrics(text))
        for doc_id, text in texts
    )
    assert to_sorted_tuples(row[:7] for row in results) == to_sorted_tuples(expected)
    assert not any(row.kept and row.base_failed for row in results)

    labels = dict(table(sample_dir, "labels", "doc_id", "quality"))
    eval_rows = [row for row in results if row.doc_id in labels and not row.base_failed]
    correct = [row.kept == labels[row.doc_id] for row in eval_rows]
    assert sum(correct) >= 0.95 * len(correct)


def test_quality_scores(spark, sample_dir, texts):
    labels = dict(table(sample_dir, "labels", "doc_id", "quality"))
    results = queries.quality_scores(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in results} == {
        doc_id: is_held_out(doc_id) for doc_id, _ in texts
    }
    eval_rows = [row for row in results if row.held_out and row.doc_id in labels]
    correct = [row.predicted == labels[row.doc_id] for row in eval_rows]
    assert sum(correct) >= 0.95 * len(correct)


@pytest.mark.parametrize("query", [queries.secret_spans, queries.quality_verdicts])
def test_query_plan_has_no_python_udfs(spark, sample_dir, query, capsys):
    query(spark, sample_dir).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_cli_runs_job_by_name(spark, sample_dir, texts, tmp_path):
    main(["benchmark_overlap", sample_dir, f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(texts)
