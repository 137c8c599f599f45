"""Column expressions shared by the corpus operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = ["row_id", "row_check"]

SPANS_TYPE = "array<struct<start: int, end: int>>"


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return the full text with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns, used to join results back to their documents.

    The key distinguishes rows even if ids are null or duplicated, and is deterministic across
    task retries. Only rows with the same id and text share a key.
    """
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()))
    return [row_id.alias("row_id"), F.hash(text_or_empty()).alias("row_check")]


def held_out(n_folds: int = 4, fold: int = 2) -> Column:
    """Flag documents in the holdout fold by the CRC-32 of their id. Null ids are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, clamping the denominator to at least 1 so that 0 / 0 returns 0."""
    return numerator / F.greatest(denominator, F.lit(1))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Sum a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative function, in O(n log n)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        max_exponent = F.floor(F.log2(F.size(array) + 1)).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), array, scan_step)

    return let(values, scan)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"work_{uuid.uuid4().hex}"


def with_struct_fields(
    docs: DataFrame, struct_col: Column, unpack: str | None = None
) -> DataFrame:
    """Add the fields of a struct as columns, overwriting existing columns with the same names.

    The struct is passed through ``explode`` so that a downstream filter on a field does not
    re-evaluate it. With ``unpack``, the fields of that column replace the input columns.
    """
    temp_name = temp_column_name()
    df = docs.select(
        f"{unpack}.*" if unpack else "*",
        F.explode(F.array(struct_col)).alias(temp_name),
    )
    return (
        df.drop(*df.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )
