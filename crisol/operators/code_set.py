"""Filtering of wide rows by product code, broadcasting small code sets to avoid a shuffle."""

from functools import partial

from pyspark.sql import DataFrame

from crisol.fields import CODE
from crisol.operators.extracts import code
from crisol.operators.skew import lookup
from crisol.operators.squeezing import TextColumns
from crisol.session import BROADCAST_BYTES
from crisol.sources.workspace import checkpoint_with_stats


class CodeSet:
    """A DataFrame's distinct codes, checkpointed with size statistics. Null is treated as ``''``."""

    def __init__(self, rows: DataFrame):
        checkpointed = checkpoint_with_stats(rows.select(code()).distinct())
        self.codes = checkpointed.rows
        self.n_codes = checkpointed.n_counted
        self.n_bytes = checkpointed.n_bytes

    def rows_within(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Return rows whose code is in the set. ``spread_by`` distinguishes rows sharing a code."""
        return self._select(rows, "left_semi", spread_by)

    def rows_outside(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Return rows whose code is not in the set."""
        return self._select(rows, "left_anti", spread_by)

    def _select(self, rows: DataFrame, how: str, spread_by: str) -> DataFrame:
        keyed = rows.withColumn("_key", code())
        join_keys = self.codes.withColumnRenamed(CODE, "_key")
        join_codes = partial(
            lookup, table=join_keys, on=["_key"], how=how, spread_by=[spread_by]
        )
        if self.n_bytes <= BROADCAST_BYTES.of(rows.sparkSession):
            return join_codes(keyed, table_bytes=self.n_bytes).drop("_key")
        text_columns = TextColumns(keyed, apart=["_key", CODE, spread_by])
        return text_columns.loosen(join_codes(text_columns.squeeze(keyed))).drop("_key")
