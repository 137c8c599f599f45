"""Product tables, bucketed by product code."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crisol.fields import CODE, LINE_ORDER, get_product_fields
from crisol.sources.bucketed import BucketedTable
from crisol.sources.parquet import POSITION_COLUMN, with_position
from crisol.sources.versioned import ROWS_PART, PartWrite

Transform = Callable[[DataFrame], DataFrame]


class ProductTable(BucketedTable):
    """The golden records table, or the warehouse table for one source."""

    key = CODE

    def revise(
        self,
        incoming_df: DataFrame,
        transform: Transform,
        if_absent: StructType | str,
        *,
        by_key: bool = False,
    ) -> dict[str, PartWrite]:
        """Return the parts to stage in order to apply ``transform`` to the table.

        ``transform`` only receives rows from files that contain a code in ``incoming_df``, so it
        must not affect other codes. If it adds a field or declares a width, all files are
        rewritten to keep their schemas consistent. Each input row has a ``_position`` column that
        distinguishes duplicates. Set ``by_key`` if the output is already partitioned by code, to
        skip the shuffle on write.
        """
        if ROWS_PART not in self.current.parts:
            empty_df = self.read(if_absent=if_absent).withColumn(
                POSITION_COLUMN, F.lit(0).cast("long")
            )
            return {
                ROWS_PART: PartWrite(
                    transform(empty_df).drop(POSITION_COLUMN), by_key=by_key
                )
            }
        affected_df, unaffected_paths = self.divide(incoming_df)
        updated_df = transform(with_position(affected_df))
        if unaffected_paths and _get_field_metadata(updated_df) != _get_field_metadata(
            affected_df
        ):
            updated_df = transform(with_position(self.read()))
            unaffected_paths = []
        return {
            ROWS_PART: PartWrite(
                updated_df.drop(POSITION_COLUMN), unaffected_paths, by_key
            )
        }


def _get_field_metadata(df: DataFrame) -> dict[str, dict]:
    """Return the metadata of each product field. Other columns may be missing from a file."""
    product_fields = set(get_product_fields(df.columns)) - set(LINE_ORDER)
    return {
        field.name: field.metadata
        for field in df.schema
        if field.name in product_fields
    }
