"""Output layout for wide rows: a few named columns, with the rest packed into one array."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from crisol.fields import (
    CODE,
    ERP_NAME,
    ORIGIN,
    PRODUCT_NAME,
    RECORD_ID,
    VIDEO_IDS,
    WEB_NAME,
    get_product_fields,
)
from crisol.functions import sql
from crisol.operators.conform import fill_missing_fields

ERP_HEADLINE = (CODE, ERP_NAME, "desgrupoarticulo")
RAW_HEADLINE = (*ERP_HEADLINE, "destallamedidacatalogo", WEB_NAME)
RECORD_HEADLINE = (*RAW_HEADLINE, "id", PRODUCT_NAME, "tallaprevia", *VIDEO_IDS)

STORED_ID = f"IF({ORIGIN} IS NULL, {RECORD_ID}, NULL) AS stored_id"


def other_fields(fields: Iterable[str], headline_fields: Sequence[str]) -> list[str]:
    """Return the names of the fields packed into ``other_fields``, in array order."""
    return sorted(set(fields) - set(headline_fields))


def pack_other_fields(
    df: DataFrame,
    leading_exprs: Sequence[str],
    headline_fields: Sequence[str],
    fields: Iterable[str],
) -> DataFrame:
    """Select the leading expressions, the headline fields and an array of the other ``fields``."""
    array_expr = sql.array(map(sql.quoted, other_fields(fields, headline_fields)))
    return df.selectExpr(
        *leading_exprs, *headline_fields, f"{array_expr} AS other_fields"
    )


def format_records(records: DataFrame, *leading_exprs: str) -> DataFrame:
    """Format golden records for output, with the given expressions as the first columns."""
    return pack_other_fields(
        records, leading_exprs, RECORD_HEADLINE, get_product_fields(records.columns)
    )


def with_origin(records: DataFrame) -> DataFrame:
    """Conform records to the post-load schema, even if there was nothing to load."""
    if ORIGIN in records.columns:
        return records
    return fill_missing_fields(records).selectExpr("*", f"string(NULL) AS {ORIGIN}")


def format_loaded_records(records: DataFrame) -> DataFrame:
    """Format golden records after a load; ``stored_id`` is null for those inserted from a file."""
    return format_records(with_origin(records), RECORD_ID, STORED_ID)
