"""Select and number rows within groups without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crisol.functions import sql
from crisol.operators.skew import lookup
from crisol.sources.workspace import checkpoint, checkpoint_with_stats


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group, using partial aggregation before the shuffle."""
    return _select_per_group("max_by", df, keys, order_by)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, using partial aggregation before the shuffle."""
    return _select_per_group("min_by", df, keys, order_by)


def _select_per_group(
    agg_func: str, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    row_struct = sql.struct(sql.quoted(name) for name in df.columns if name not in keys)
    selected_row = F.expr(
        f"{agg_func}({row_struct}, {sql.struct(map(sql.quoted, order_by))})"
    )
    return (
        df.groupBy(*keys).agg(selected_row.alias("_picked")).select(*keys, "_picked.*")
    )


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate value counts to the most frequent non-null value, taking the smallest on ties."""
    return F.min_by(value, F.when(value.isNotNull(), F.struct(-count, value)))


def add_row_numbers_by_block(
    df: DataFrame,
    keys: Sequence[str],
    block_id: Column,
    output_col: str,
    mark_first_as: str | None = None,
) -> DataFrame:
    """Number rows from 1 within each group, in their existing physical order.

    Each group must consist of blocks, such as file splits: contiguous runs of rows within one
    partition, identified and ordered by ``block_id``. Only one count per block is shuffled.
    The input is checkpointed first so that the counts and the rows reflect the same partitioning.
    ``mark_first_as`` names an optional flag column that is true for the first row of each block.
    """
    indexed = checkpoint(
        df.select(
            "*",
            block_id.alias("_block"),
            F.monotonically_increasing_id().alias("_place"),
        )
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_block")
    row_offset = F.sum("_size").over(cumulative_window) - F.col("_size")
    block_offsets = checkpoint_with_stats(
        indexed.groupBy(*keys, "_block")
        .agg(F.count("*").alias("_size"), F.min("_place").alias("_start"))
        .select(*keys, "_block", "_start", row_offset.alias("_before"))
    )
    join_keys = [*keys, "_block"]
    joined = lookup(
        indexed,
        block_offsets.rows,
        join_keys,
        "inner",
        spread_by=["_place"],
        table_bytes=block_offsets.n_bytes,
    )
    new_columns = {output_col: F.expr("_before + _place - _start + 1")}
    if mark_first_as:
        new_columns[mark_first_as] = F.expr("_place = _start")
    return joined.withColumns(new_columns).drop("_block", "_place", "_start", "_before")


def add_row_numbers_sorted(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a ``row_number`` per group, range partitioning to split large groups across tasks."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return add_row_numbers_by_block(sorted_df, keys, F.spark_partition_id(), output_col)
