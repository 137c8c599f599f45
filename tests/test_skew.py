"""Joins and row numbering stay correct and balanced when a hot key has a third of the rows."""

import pytest
from pyspark.sql import functions as F

from crisol.operators import skew
from crisol.operators.ordering import add_row_numbers_sorted
from crisol.operators.upsert import apply_files
from crisol.session import BROADCAST_BYTES, HOT_KEY_ROWS
from crisol.specs import SourceSpec
from tests.support import to_multiset, to_dicts, physical_plan

N_TASKS = 16


@pytest.fixture(scope="module")
def fixed_tasks(spark):
    """Return a session with a 50-row salting threshold and partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS.key, 50)
    session.conf.set("spark.sql.shuffle.partitions", N_TASKS)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def make_skewed_dataframe(spark, n_rows):
    """Build a DataFrame where key 0 has a third of the rows and all other keys are unique."""
    return spark.range(n_rows).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")


def max_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "full"])
def test_salted_lookup_matches_unsalted_join(strained, how):
    df = make_skewed_dataframe(strained, 60)
    if how != "full":
        df = df.withColumn("key", F.expr("IF(id % 10 = 1, NULL, key)"))
    lookup_df = strained.range(80).selectExpr("id DIV 2 * 2 AS key", "id AS value")
    salted_df = skew.lookup(df, lookup_df, ["key"], how, spread_by=["id"])
    assert to_multiset(salted_df) == to_multiset(df.join(lookup_df, "key", how))


def test_keys_beyond_hot_key_limit_are_still_joined(strained, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEYS_PER_PARTITION", 1)
    df = strained.range(6000).selectExpr("id % 600 AS key", "id")
    lookup_df = strained.range(400).selectExpr("id AS key")
    assert (
        skew.lookup(df, lookup_df, ["key"], "inner", spread_by=["id"]).count() == 4000
    )


def test_lookup_distributes_hot_key_across_partitions(fixed_tasks):
    lookup_df = fixed_tasks.range(9000).selectExpr("id AS key")
    joined_df = skew.lookup(
        make_skewed_dataframe(fixed_tasks, 9000),
        lookup_df,
        ["key"],
        "inner",
        spread_by=["id"],
    )
    assert max_partition_share(joined_df) < 2 / N_TASKS


def test_lookup_broadcasts_only_when_known_size_is_within_threshold(spark):
    df = make_skewed_dataframe(spark, 10)
    lookup_df = spark.range(5).selectExpr("id AS key")

    def is_broadcast(size_bytes):
        joined_df = skew.lookup(
            df, lookup_df, ["key"], "left", spread_by=["id"], table_bytes=size_bytes
        )
        return "BroadcastHashJoin" in physical_plan(joined_df)

    assert is_broadcast(skew.estimate_broadcast_bytes(lookup_df))
    assert not is_broadcast(BROADCAST_BYTES.of(spark) + 1)
    assert not is_broadcast(None)


def test_salted_join_is_complete_and_balanced_with_skew_on_both_sides(fixed_tasks):
    left_df = make_skewed_dataframe(fixed_tasks, 1500)
    right_df = left_df.withColumnRenamed("id", "other")
    pairs_df = skew.salted_inner_join(
        left_df, right_df, ["key"], spread_left_by=["id"], spread_right_by=["other"]
    )
    assert pairs_df.count() == pairs_df.distinct().count() == 500 * 500 + 1000
    assert max_partition_share(pairs_df) < 3 / N_TASKS


def test_upsert_is_balanced_with_skew_on_both_sides(fixed_tasks):
    source = SourceSpec("prices", ("codsap", "price"))
    df = make_skewed_dataframe(fixed_tasks, 9000).withColumn(
        "codsap", F.col("key").cast("string")
    )
    golden_df = df.selectExpr("string(id) AS _id", "codsap")
    lines_df = df.selectExpr(
        "id AS line_id",
        "DATE '2024-03-04' AS file_date",
        "codsap",
        "string(id) AS price",
    )
    updated_df = apply_files(golden_df, {source: lines_df}, fields=())
    assert to_multiset(updated_df.filter("codsap = '0'"), "price") == {("8997",): 3000}
    assert max_partition_share(updated_df) < 2 / N_TASKS


def test_group_rows_are_numbered_across_partitions(fixed_tasks):
    numbered_df = add_row_numbers_sorted(
        make_skewed_dataframe(fixed_tasks, 900), ["key"], [F.desc("id")], "n"
    )
    expected = {id_: 300 - id_ // 3 if id_ % 3 == 0 else 1 for id_ in range(900)}
    assert {row["id"]: row["n"] for row in to_dicts(numbered_df)} == expected
    assert max_partition_share(numbered_df) < 2 / N_TASKS
