"""Read and write hand-off directories for warehouse loads: gzipped CSV files and a manifest."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crisol.operators.widths import get_declared_widths
from crisol.sources.filesystem import FileSystem

MANIFEST_FILE = "_manifest.json"

# CSV options that round-trip any string. Null is written as an empty field, and '' as "".
LOSSLESS_CSV = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": "\\",
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Gzip files are not splittable, so cap their size to allow parallel loading.
LINES_PER_FILE = 500_000


def write_handoff(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new directory. The manifest is written last, as a completion marker."""
    writer = df.write.options(**LOSSLESS_CSV, maxRecordsPerFile=LINES_PER_FILE)
    writer.csv(folder, compression="gzip")
    manifest = {
        "columns": df.columns,
        "widths": get_declared_widths(df),
        "csv": LOSSLESS_CSV,
        "schema": df.schema.jsonValue(),
    }
    FileSystem(df.sparkSession).write_text(
        f"{folder}/{MANIFEST_FILE}", json.dumps(manifest)
    )


def read_handoff(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows in a hand-off directory exactly as they were written."""
    manifest = json.loads(FileSystem(spark).first_line(f"{folder}/{MANIFEST_FILE}"))
    # Spark reads "" as null by default, so set nullValue to a sentinel that no field contains.
    reader = spark.read.options(**manifest["csv"], nullValue=uuid.uuid4().hex)
    return reader.schema(StructType.fromJson(manifest["schema"])).csv(folder)
