"""Column expressions for missing values and for hashing, comparing and sizing rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from crisol.functions import sql


def text(value: Column | str) -> Column:
    """Coalesce null to an empty string."""
    return F.coalesce(value, F.lit(""))


def is_blank(value: Column | str) -> Column:
    """Check for null, an empty string or the exact placeholder ``NA``, without trimming."""
    return text(value).isin("", "NA")


def unless_blank(value: Column | str) -> Column:
    """Replace blank values with null."""
    return F.when(~is_blank(value), text(value))


def field_values_array(fields: Iterable[str]) -> Column:
    """Build an array of field values, replacing nulls with empty strings."""
    return F.expr(sql.array(sql.text(sql.quoted(field)) for field in fields))


def field_names_array(fields: Iterable[str]) -> Column:
    """Build a literal array of field names."""
    return F.expr(sql.array(map(sql.literal, fields)))


def fingerprint(values: Column) -> Column:
    """Compute a SHA-256 digest to use in place of the array in shuffles and comparisons."""
    return F.sha2(F.to_json(values), 256)


def count_differences(old: Column, new: Column) -> Column:
    """Count the positions where two arrays differ, or return null if either array is null."""
    return F.array_size(
        F.array_remove(F.zip_with(old, new, lambda a, b: a != b), False)
    )


def diff_arrays(names: Column, old: Column, new: Column) -> Column:
    """Diff two arrays into an array of (``field_name``, ``old_value``, ``new_value``) structs."""
    entries = F.arrays_zip(
        names.alias("field_name"), old.alias("old_value"), new.alias("new_value")
    )
    return F.filter(entries, lambda entry: entry["old_value"] != entry["new_value"])


def surrogate_id(*parts: Column | str) -> Column:
    """Hash the parts into a deterministic 24-digit hex ID that is stable across task retries."""
    return F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, 24)


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate an upper bound on each row's size in Spark memory, in bytes."""
    # Maximum bytes needed for a field's slot, null flag and value padding.
    overhead = "24L"

    def build_size_expr(expr: str, data_type: DataType) -> str:
        match data_type:
            case StringType() | BinaryType():
                return f"{overhead} + coalesce(octet_length({expr}), 0)"
            case StructType():
                field_sizes = (
                    build_size_expr(f"{expr}.{sql.quoted(field.name)}", field.dataType)
                    for field in data_type
                )
                return " + ".join([overhead, *field_sizes])
            case ArrayType():
                merge_expr = f"(total, item) -> total + {build_size_expr('item', data_type.elementType)}"
                return f"{overhead} + coalesce(aggregate({expr}, 0L, {merge_expr}), 0)"
            case MapType():
                keys_size = build_size_expr(
                    f"map_keys({expr})", ArrayType(data_type.keyType)
                )
                return f"{keys_size} + {build_size_expr(f'map_values({expr})', ArrayType(data_type.valueType))}"
        return overhead

    return F.expr(
        " + ".join(
            build_size_expr(sql.quoted(field.name), field.dataType) for field in schema
        )
    )
