"""Tests for per-line shuffle size and memory usage in streaming jobs."""

from crisol.operators.newest import apply_newest
from crisol.operators.packing import pack_lines
from crisol.sources.versioned import VersionedTable
from crisol.sources.workspace import Workspace
from crisol.specs import SAP
from crisol.streaming.ingest import deduplicate_lines
from crisol.streaming.replay import replay_extracts
from tests.support import (
    to_multiset,
    extract,
    golden,
    make_sparse_lines,
    collect_stage_metrics,
)


def test_replay_batches_are_written_without_sorting(spark):
    extracts = {SAP: extract(spark, SAP, *make_sparse_lines(SAP, 20))}
    stages = collect_stage_metrics(
        spark, lambda: replay_extracts(extracts, Workspace(spark))
    )
    assert {
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
    } == {0}


def test_upsert_shuffles_few_bytes_for_sparse_lines(spark):
    packed_df = pack_lines(extract(spark, SAP, *make_sparse_lines(SAP, 1000)), SAP)
    stages = collect_stage_metrics(
        spark,
        lambda: to_multiset(apply_newest(golden(spark), packed_df, [SAP]), "gama"),
    )
    assert 0 < sum(stage.shuffleWriteBytes() for stage in stages) < 1000 * 300


def test_deduplication_shuffles_few_bytes_for_sparse_lines(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    lines = make_sparse_lines(SAP, 1000)
    streams, replay = replay_extracts(
        {SAP: extract(spark, SAP, *lines)}, Workspace(spark)
    )
    writer = deduplicate_lines(streams[SAP], SAP, table, replay.checkpoint)
    stages = collect_stage_metrics(spark, lambda: replay.run(writer))
    assert 0 < sum(stage.shuffleWriteBytes() for stage in stages) < 1000 * 350
    assert table.read().count() == 1000
