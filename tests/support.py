"""Test helpers for building small inputs and comparing results."""

import random
import re
from collections import Counter
from contextlib import redirect_stdout
from datetime import date, datetime
from io import StringIO
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa

from crisol.fields import RETIRED_FIELDS
from crisol.sources.product_table import ProductTable
from crisol.sources.versioned import ROWS_PART
from crisol.specs import GOLDEN_FIELDS

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (4, 5, 6))

RECORD_SCHEMA = pa.schema(
    {name: pa.string() for name in ("_id", *GOLDEN_FIELDS, *RETIRED_FIELDS)}
)


def raw_schema(spec):
    return pa.schema({name: pa.string() for name in spec.fields})


def extract_schema(spec):
    metadata_fields = {
        "line_id": pa.int64(),
        "file_date": pa.date32(),
        "arrived_at": pa.timestamp("us"),
    }
    return pa.schema([*metadata_fields.items(), *raw_schema(spec)])


def make_dataframe(spark, rows, schema=None):
    """Create a DataFrame from dictionaries. Missing keys become nulls."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


def extract(spark, spec, *lines):
    """Build a source extract, defaulting to sequential line IDs and a Monday file date."""
    defaults = {"file_date": MONDAY, "arrived_at": datetime(2024, 3, 4, 6)}
    rows = (
        {**defaults, "line_id": line_id, **line}
        for line_id, line in enumerate(lines, start=1)
    )
    return make_dataframe(spark, rows, extract_schema(spec))


def golden(spark, *records):
    """Build a DataFrame of golden records, with IDs defaulting to r1, r2 and so on."""
    rows = ({"_id": f"r{i}", **record} for i, record in enumerate(records, start=1))
    return make_dataframe(spark, rows, RECORD_SCHEMA)


def stored(df, folder):
    """Create a product table and commit the DataFrame as its first version."""
    table = ProductTable(df.sparkSession, str(folder))
    table.commit({ROWS_PART: df.coalesce(1)})
    return table


def write_csv(path, columns, *lines):
    """Write a CSV file with a header. Each line is a dict keyed by lowercase column name."""
    rows = [
        columns,
        *([line.get(name.lower(), "") for name in columns] for line in lines),
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text(
        "".join(",".join(row) + "\n" for row in rows), encoding="utf-8"
    )


def evaluate(spark, function, values):
    """Apply a column function to each input string and return the results as a list."""
    df = make_dataframe(
        spark, ({"text": value} for value in values), pa.schema({"text": pa.string()})
    )
    return [
        row["result"]
        for row in to_dicts(df.select(function(df["text"]).alias("result")))
    ]


def physical_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_stage_metrics(spark, job):
    """Run a job and return the metrics of its stages."""
    context = spark.sparkContext._jsc.sc()

    def iter_stages():
        context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        iterator = (
            context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )
        while iterator.hasNext():
            yield iterator.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    job()
    return list(takewhile(lambda stage: stage.stageId() > last_stage_id, iter_stages()))


def max_shuffle_columns(df):
    """Return the column count of the widest shuffle in the physical plan."""
    return max(map(int, re.findall(r"\) Exchange\nInput \[(\d+)\]", physical_plan(df))))


def make_sparse_lines(spec, n_lines):
    """Generate lines with a unique SAP code and short values in about a third of their fields."""
    rng = random.Random(n_lines)
    return [
        {name: rng.choice(["a", "bb"]) for name in spec.fields if rng.random() < 1 / 3}
        | {"codsap": str(i)}
        for i in range(n_lines)
    ]


def to_dicts(df):
    return df.toArrow().to_pylist()


def to_multiset(df, *columns):
    """Collect rows as a multiset of tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return Counter(
        _normalize_value(list(row.values())) for row in to_dicts(selected_df)
    )


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return _normalize_value(list(value.items()))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def run_sql(folder, statement, **parameters):
    """Run a DuckDB statement on a folder's Parquet tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        result = connection.sql(statement, params=parameters or None)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result_df, folder, statement):
    assert_same_rows(result_df, *run_sql(folder, statement))


def assert_same_rows(result_df, expected_columns, expected_rows):
    assert result_df.columns == expected_columns
    actual = to_multiset(result_df)
    expected = Counter(map(_normalize_value, expected_rows))
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (extra[:1], missing[:1]) == (
        [],
        [],
    ), f"{len(extra)} surplus, {len(missing)} missing"
