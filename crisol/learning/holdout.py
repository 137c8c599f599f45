"""Deterministic holdout splits for model evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crisol.fields import CODE
from crisol.functions.values import text


def is_holdout_record() -> Column:
    """Flag about 20% of product codes as holdout. Records sharing a code get the same split."""
    return F.right(text(CODE), F.lit(1)).isin("0", "1").alias("held_out")


def is_holdout_pair() -> Column:
    """Flag about 25% of pairs as holdout. Duplicate and reversed pairs get the same split."""
    last_digit = F.right(F.least("id_a", "id_b"), F.lit(1))
    return last_digit.isin("0", "1", "2", "3").alias("held_out")
