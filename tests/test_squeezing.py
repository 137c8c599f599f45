"""Round-trip tests for the compact string encoding in ``squeeze`` and ``loosen``."""

from itertools import product

from pyspark.sql import functions as F

from crisol.operators.squeezing import TextColumns, loosen, squeeze
from crisol.specs import SAP
from tests.support import to_multiset, extract, make_sparse_lines


def test_arrays_round_trip_with_edge_case_values(spark):
    # Synthetic edge cases: the delimiter, the null sentinel and an invalid UTF-8 byte.
    values = [None, b"", "é ".encode(), b"\x1f", b"\x1e", b"\xff"]
    for size in range(4):
        arrays = [None, *product(values, repeat=size)]
        input_df = spark.createDataFrame(
            [(array,) for array in arrays], "given array<binary>"
        )
        df = input_df.withColumn("texts", F.col("given").cast("array<string>"))
        decoded_df = loosen(squeeze(squeeze(df, ["texts"]), ["texts"]), {"texts": size})
        actual = to_multiset(decoded_df, "given", F.col("texts").cast("array<binary>"))
        assert actual == {(array, array): 1 for array in arrays}


def test_wide_rows_round_trip_through_narrow_encoding(spark):
    lines_df = extract(spark, SAP, *make_sparse_lines(SAP, 5), {"gama": ""})
    text_columns = TextColumns(lines_df, apart=["codsap"])
    encoded_df = text_columns.squeeze(lines_df)
    assert len(encoded_df.columns) == 5
    assert text_columns.loosen(encoded_df).columns == lines_df.columns
    assert to_multiset(text_columns.loosen(encoded_df)) == to_multiset(lines_df)
