"""Salted joins for skewed data, where one join key holds a large share of the rows.

Catch-all and blank product codes cause such skew. Adaptive query execution only handles it if both
sides of the join come directly from a shuffle, which a per-code aggregate does not, so these joins
salt explicitly. They count rows per key first and salt only the hot keys, in proportion to size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crisol.functions.values import estimate_row_bytes
from crisol.session import BROADCAST_BYTES, HOT_KEY_ROWS, run_concurrently

# The hot key list is capped at this many keys per shuffle partition. Any key beyond the cap has
# less than 1/16 of the rows of an average task and needs no salting.
HOT_KEYS_PER_PARTITION = 16

MAX_SALTS = 65_536

# Salt count for a key just above the hot key threshold. Fewer would often hash to the same task.
MIN_SALTS = 10

SALTS = "_salts"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    table_bytes: int | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has few rows per key.

    Without hot keys this is a plain join, which preserves the partitioning of an aggregated table.

    Args:
        rows: The potentially skewed side of the join.
        table: The lookup side, whose rows are replicated once per salt of their key.
        on: Join key columns, named the same on both sides.
        how: ``inner``, ``left``, ``left_semi``, ``left_anti``, or ``full`` if no key is null.
        spread_by: Columns of ``rows`` that vary within a key. Salts are hashed from them rather
            than generated randomly, so partitioning is deterministic across task retries.
        table_bytes: A measured upper bound on the table's size. If it is within the broadcast
            threshold, the table is broadcast and ``rows`` is not shuffled.
    """
    if how not in ("inner", "left", "left_semi", "left_anti", "full"):
        raise ValueError(f"a {how} join cannot be salted")
    spark = rows.sparkSession
    if (
        how != "full"
        and table_bytes is not None
        and table_bytes <= BROADCAST_BYTES.of(spark)
    ):
        return rows.join(F.broadcast(table), list(on), how)
    hot_keys = _find_hot_keys(rows, on, HOT_KEY_ROWS.of(spark))
    if hot_keys is None:
        return shuffle_join(rows, table, on, how)
    left = _add_salt_columns(
        rows,
        on,
        hot_keys,
        assign_salt(spread_by).alias("_salt"),
        F.lit(True).alias("_met"),
    )
    right = _add_salt_columns(
        table,
        on,
        hot_keys,
        explode_salts().alias("_salt"),
        F.col(SALTS).alias("_copies"),
    )
    joined = shuffle_join(left, right, [*on, "_salt"], how)
    if how == "full":
        joined = joined.filter("_met OR _copies IS NULL")
    return joined.drop("_salt", "_met", "_copies")


def estimate_broadcast_bytes(rows: DataFrame) -> int:
    """Estimate an upper bound on the broadcast size of materialised rows, in bytes."""
    return rows.agg(F.sum(estimate_row_bytes(rows.schema))).first()[0] or 0


def salted_inner_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    spread_left_by: Sequence[str],
    spread_right_by: Sequence[str],
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed, using two-dimensional salting."""
    # A task's output size is the product of its input sizes, so use a lower hot key threshold.
    spark = left.sparkSession
    sides = {"left": left, "right": right}
    hot_keys = run_concurrently(
        spark, lambda side: _find_hot_keys(sides[side], on, rows_per_salt(spark)), sides
    )
    left_hot_keys, right_hot_keys = hot_keys.values()
    salt_cols = []
    if left_hot_keys is not None:
        left = _add_salt_columns(
            left, on, left_hot_keys, assign_salt(spread_left_by).alias("_row")
        )
        right = _add_salt_columns(
            right, on, left_hot_keys, explode_salts().alias("_row")
        )
        salt_cols.append("_row")
    if right_hot_keys is not None:
        left = _add_salt_columns(
            left, on, right_hot_keys, explode_salts().alias("_column")
        )
        right = _add_salt_columns(
            right, on, right_hot_keys, assign_salt(spread_right_by).alias("_column")
        )
        salt_cols.append("_column")
    return shuffle_join(left, right, [*on, *salt_cols]).drop(*salt_cols)


def shuffle_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join for two sides that both grow with the data, so neither is broadcast.

    Spark's size estimate is unreliable here: it starts from the compressed size of sparse columns
    and counts an array as one element, so it can be too low by a factor of a thousand.
    """
    return left.join(right.hint("merge"), list(on), how)


def repartition_for_fanout(rows: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition before a fan-out, with an explicit count so AQE does not coalesce partitions."""
    return rows.repartition(_n_partitions(rows.sparkSession), *partition_cols)


def select_hot_keys(key_counts: DataFrame, max_rows: int) -> DataFrame | None:
    """Return the top keys with ``count`` above ``max_rows`` for broadcast, or ``None`` if none."""
    hot_keys = key_counts.filter(F.col("count") > max_rows)
    max_keys = HOT_KEYS_PER_PARTITION * _n_partitions(key_counts.sparkSession)
    top_keys = hot_keys.orderBy(F.desc("count")).limit(max_keys).drop("count").toArrow()
    return (
        F.broadcast(key_counts.sparkSession.createDataFrame(top_keys))
        if len(top_keys)
        else None
    )


def rows_per_salt(spark: SparkSession) -> int:
    """Return the target number of rows per salt of a hot key."""
    return max(HOT_KEY_ROWS.of(spark) // MIN_SALTS, 1)


def salt_count(spark: SparkSession, n_rows: Column) -> Column:
    """Return the number of salts for a key with ``n_rows`` rows, as the ``_salts`` column."""
    return (
        F.least(F.ceil(n_rows / rows_per_salt(spark)), F.lit(MAX_SALTS))
        .cast("int")
        .alias(SALTS)
    )


def assign_salt(spread_by: Sequence[str]) -> Column:
    """Return a deterministic salt in ``[0, _salts)``, or 0 if the row's key is not hot."""
    return F.coalesce(F.pmod(F.hash(*spread_by), SALTS), F.lit(0))


def explode_salts() -> Column:
    """Replicate each row once per salt in ``[0, _salts)``."""
    return F.expr(f"explode(sequence(0, coalesce({SALTS}, 1) - 1))")


def _n_partitions(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _find_hot_keys(
    rows: DataFrame, on: Sequence[str], max_rows: int
) -> DataFrame | None:
    key_counts = rows.groupBy(
        *(F.col(name).alias(_hot_column_name(name)) for name in on)
    ).count()
    return select_hot_keys(
        key_counts.select("*", salt_count(rows.sparkSession, F.col("count"))), max_rows
    )


def _hot_column_name(name: str) -> str:
    return f"_hot_{name}"


def _add_salt_columns(
    rows: DataFrame, on: Sequence[str], hot_keys: DataFrame, *salt_cols: Column
) -> DataFrame:
    joined = rows.join(
        hot_keys,
        [F.col(name).eqNullSafe(F.col(_hot_column_name(name))) for name in on],
        "left",
    )
    return joined.select("*", *salt_cols).drop(*hot_keys.columns)
