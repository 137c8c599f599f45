"""Product code normalization and barcode validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crisol.functions.values import is_blank


def normal_code(code: Column) -> Column:
    """Strip spreadsheet artifacts: surrounding spaces, a trailing ``.0`` and leading zeros."""
    return F.regexp_replace(F.regexp_replace(F.trim(code), r"\.0\z", ""), r"\A0+", "")


def is_barcode(value: Column) -> Column:
    """Check that the value is exactly 13 digits and not all zeros."""
    return value.rlike(r"\A[0-9]{13}\z") & (value != "0" * 13)


def barcode_status(value: Column) -> Column:
    """Classify an EAN-13 barcode as ``missing``, ``malformed``, ``bad_check`` or ``valid``."""
    weighted_sum = sum(
        F.substring(value, index + 1, 1).try_cast("int") * (3 if index % 2 else 1)
        for index in range(13)
    )
    return (
        F.when(is_blank(value), "missing")
        .when(~is_barcode(value), "malformed")
        .when(weighted_sum % 10 != 0, "bad_check")
        .otherwise("valid")
    )
