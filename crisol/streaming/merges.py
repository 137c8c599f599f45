"""Streaming upserts into the golden records and warehouse tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from crisol.fields import LINE_ORDER
from crisol.operators.extracts import union_all
from crisol.operators.merge import merge_newest_delivery
from crisol.operators.newest import apply_newest
from crisol.operators.packing import pack_lines
from crisol.plans.master import EMPTY_COLLECTION_SCHEMA
from crisol.plans.warehouse import select_raw_fields, revise_table
from crisol.sources.parquet import POSITION_COLUMN
from crisol.sources.product_table import ProductTable
from crisol.specs import Extracts, SourceSpec
from crisol.streaming.sinks import versioned_sink


def upsert_golden_records(
    streams: Extracts, table: ProductTable, checkpoint_dir: str
) -> DataStreamWriter:
    """Upsert each batch into the golden records. A late line never overwrites a newer one."""

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        upsert = partial(apply_newest, lines=batch_df, specs=streams)
        table.commit(
            table.revise(
                batch_df, upsert, EMPTY_COLLECTION_SCHEMA, by_key=table.is_large()
            ),
            label,
        )

    packed = union_all(pack_lines(lines, spec) for spec, lines in streams.items())
    return versioned_sink(packed, table, checkpoint_dir, commit_batch)


def merge_into_warehouse(
    stream: DataFrame, spec: SourceSpec, table: ProductTable, checkpoint_dir: str
) -> DataStreamWriter:
    """Merge each batch into the warehouse table, keeping the latest delivery per product code."""

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        merge = partial(
            merge_newest_delivery, lines=batch_df, spread_by=[POSITION_COLUMN]
        )
        table.commit(revise_table(table, batch_df, spec, merge), label)

    return versioned_sink(
        select_raw_fields(stream, spec, *LINE_ORDER),
        table,
        checkpoint_dir,
        commit_batch,
    )
