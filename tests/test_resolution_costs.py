"""Tests for entity resolution shuffle size and merge consistency across group sizes."""

import random

from crisol.fields import WEB_NAME
from crisol.learning import matching, resolution
from crisol.operators.cleanup import find_duplicates_by_code, merge_duplicates
from tests.support import to_multiset, golden, collect_stage_metrics


def test_blocking_shuffles_few_bytes_per_record(spark):
    rng = random.Random(5)
    names = [" ".join(f"w{rng.getrandbits(40)}" for _ in range(10)) for _ in range(500)]
    profiles = matching.build_profiles(
        golden(spark, *({WEB_NAME: name} for name in names))
    )
    stages = collect_stage_metrics(
        spark, lambda: resolution.generate_candidate_pairs(profiles.rows).count()
    )
    large_stages = [stage for stage in stages if stage.shuffleWriteRecords() > 5000]
    assert (
        max(
            stage.shuffleWriteBytes() / stage.shuffleWriteRecords()
            for stage in large_stages
        )
        < 16
    )


def test_large_and_small_groups_merge_identically(spark, strained):
    for session in (spark, strained):
        golden_df = golden(
            session, *({"codsap": "1", "gama": value} for value in ("NA", "", "a", "b"))
        )
        merged_df = merge_duplicates(golden_df, find_duplicates_by_code(golden_df))
        assert to_multiset(merged_df, "_id", "gama", "_n_records") == {
            ("r1", "a", 4): 1
        }
