import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_bpe import tiktoken_encoding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(random.Random(22), 15)


def write_tables(spark, folder, rows):
    full_rows = [
        (doc_id, text, lang, None, text and len(text) or None)
        for doc_id, text, lang in rows
    ]
    docs = with_conflicting_columns(
        documents(spark, full_rows, SCHEMA), "score", "spans", "secrets", "ids"
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark = documents(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(23)
    clean_rows = [
        (doc_id, generate_text(rng, 150, lang), lang)
        for doc_id, lang in enumerate(["en", "es"] * 15)
    ]
    dirty_rows = [
        (100, "12 34 !!", "en"),
        (101, generate_text(rng, 50, "ru"), None),
        (102, clean_rows[0][1], "en"),
        (103, f"{clean_rows[1][1]} que", "es"),
        (104, f"{generate_text(rng, 90)} {BENCHMARK_ITEM}", "en"),
        # Dummy password used only for this test.
        (105, f"password=not-a-real-one {generate_text(rng, 40)}", "en"),
        (106, generate_text(rng, 50_000), None),
    ]
    edge_case_rows = [(doc_id, text, None) for doc_id, text in make_edge_case_rows()]
    docs = write_tables(spark, tmp_path, clean_rows + dirty_rows + edge_case_rows)
    input_dtypes = docs.dtypes
    remaining_ids = {row[0] for row in clean_rows + dirty_rows}
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        dropped_by_stage[name] = remaining_ids - {
            row.doc_id for row in docs.select("doc_id").collect()
        }
        remaining_ids -= dropped_by_stage[name]

    assert list(dropped_by_stage.values()) == [
        {100, 101},
        {102, 103},
        {104},
        set(),
        set(),
    ]
    redacted = (
        spark.read.parquet(f"{tmp_path}/secret_scan").filter("doc_id = 105").first()
    )
    assert redacted.text == dirty_rows[5][1].replace("not-a-real-one", "<SECRET>")
    assert (redacted.n_chars, redacted.score) == (len(redacted.text), "other")
    assert (
        tiktoken_encoding().decode(docs.filter("doc_id = 105").first().ids)
        == redacted.text
    )
    assert docs.filter("NOT lossless").isEmpty()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    docs = write_tables(
        spark,
        tmp_path,
        [(doc_id, text, None) for doc_id, text in make_edge_case_rows()],
    )
    n_dropped = {"language_id": 6, "near_duplicates": 2}.get(name, 0)
    assert (
        len(stage(spark, docs, str(tmp_path)).collect())
        == len(make_edge_case_rows()) - n_dropped
    )


def test_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
