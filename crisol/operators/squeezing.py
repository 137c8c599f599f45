"""Losslessly encode many short strings as one delimited string to reduce shuffle and sort size.

Spark gives each string in a row or array an eight-byte slot and pads it to a multiple of eight.
In sparse records this overhead is several times the data size, and the slots compress poorly.
"""

from collections.abc import Collection, Iterable, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crisol.functions import sql

_SEPARATOR, _NULL_MARK = r"'\u001f'", r"'\u001e'"

# The comma prevents collisions with column names read from a file header.
_TEXTS = "texts,squeezed"

# Encoding is not worthwhile for fewer columns than this.
MIN_COLUMNS = 8


def squeeze(rows: DataFrame, array_cols: Iterable[str]) -> DataFrame:
    """Encode each named array column as a single delimited element. This is idempotent.

    An array is left unchanged if it contains the separator, the null marker or invalid UTF-8.
    """

    def encode_sql(name: str) -> str:
        content = f"concat_ws(' ', {name})"
        has_reserved_char = (
            f"contains({content}, {_SEPARATOR}) OR contains({content}, {_NULL_MARK})"
        )
        joined = f"array_join({name}, {_SEPARATOR}, {_NULL_MARK})"
        is_encodable = f"size({name}) > 1 AND is_valid_utf8({content}) AND NOT ({has_reserved_char})"
        return f"IF({is_encodable}, array({joined}), {name})"

    return rows.withColumns(
        {name: F.expr(encode_sql(sql.quoted(name))) for name in array_cols}
    )


def loosen(rows: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
    """Decode arrays encoded by ``squeeze``, given their original sizes."""

    def decode_sql(name: str, size: int) -> str:
        tokens = f"split(get({name}, 0), {_SEPARATOR})"
        decoded = f"transform({tokens}, piece -> IF(piece = {_NULL_MARK}, NULL, piece))"
        return f"IF(size({name}) = {size}, {name}, {decoded})"

    return rows.withColumns(
        {
            name: F.expr(decode_sql(sql.quoted(name), size))
            for name, size in sizes.items()
        }
    )


class ConcatenatedArrays:
    """Concatenates encoded arrays of the given sizes into one string. Nulls may become ``''``.

    The string is built without decoding the arrays, and a single ``split`` recovers all values.
    A row is left unchanged if ``squeeze`` could not encode one of its arrays.
    """

    def __init__(self, sizes: Mapping[str, int]):
        self._sizes = {name: size for name, size in sizes.items() if size > 1}

    def join(self, rows: DataFrame) -> DataFrame:
        """Add the concatenated string column and set the arrays it replaces to null."""
        if not self._sizes:
            return rows
        array_sizes = {sql.quoted(name): size for name, size in self._sizes.items()}
        all_encoded = " AND ".join(
            f"({name} IS NULL OR size({name}) = 1)" for name in array_sizes
        )
        parts = ", ".join(
            f"coalesce(get({name}, 0), repeat({_SEPARATOR}, {size - 1}))"
            for name, size in array_sizes.items()
        )
        concat_sql = f"IF({all_encoded}, replace(concat_ws({_SEPARATOR}, {parts}), {_NULL_MARK}), NULL)"
        fallback_arrays = {
            name: F.when(F.isnull(_TEXTS), F.col(name)) for name in self._sizes
        }
        return rows.withColumn(_TEXTS, F.expr(concat_sql)).withColumns(fallback_arrays)

    def split(self, rows: DataFrame) -> DataFrame:
        """Split the concatenated string back into its arrays, with one value per element."""
        if not self._sizes:
            return rows
        starts = accumulate(self._sizes.values(), initial=1)
        arrays = {
            name: F.coalesce(name, F.slice(_TEXTS, start, size))
            for (name, size), start in zip(self._sizes.items(), starts)
        }
        tokens = F.expr(f"split({sql.quoted(_TEXTS)}, {_SEPARATOR})")
        return rows.withColumn(_TEXTS, tokens).withColumns(arrays).drop(_TEXTS)


class TextColumns:
    """Encodes the string columns of wide rows, excluding those in ``apart`` or with metadata."""

    def __init__(self, rows: DataFrame, apart: Collection[str]):
        self._columns = rows.columns
        string_cols = (
            field.name
            for field in rows.schema
            if field.dataType == StringType() and not field.metadata
        )
        names = [name for name in string_cols if name not in apart]
        self._names = names if len(names) >= MIN_COLUMNS else []

    def squeeze(self, rows: DataFrame) -> DataFrame:
        """Replace the selected string columns with a single encoded column."""
        if not self._names:
            return rows
        other_cols = (
            sql.quoted(name) for name in self._columns if name not in self._names
        )
        array_sql = sql.array(map(sql.quoted, self._names))
        return squeeze(
            rows.selectExpr(*other_cols, f"{array_sql} AS {sql.quoted(_TEXTS)}"),
            [_TEXTS],
        )

    def loosen(self, rows: DataFrame) -> DataFrame:
        """Restore the original columns, followed by any columns added since encoding."""
        if not self._names:
            return rows
        column_exprs = dict(
            zip(self._names, sql.unpacked(sql.quoted(_TEXTS), self._names))
        )
        names = (
            name
            for name in dict.fromkeys([*self._columns, *rows.columns])
            if name != _TEXTS
        )
        decoded = loosen(rows, {_TEXTS: len(self._names)})
        return decoded.selectExpr(
            *(column_exprs.get(name, sql.quoted(name)) for name in names)
        )
