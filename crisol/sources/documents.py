"""Read and write JSON Lines, the format that document stores use for imports and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crisol.fields import RECORD_ID
from crisol.sources.bucketed import BucketedTable


class DocumentStore(BucketedTable):
    """A table of gzipped JSON documents, bucketed by ``_id``. Null fields are omitted."""

    key = RECORD_ID
    file_format = "json"
    compression = "gzip"


def write_documents(
    df: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    """Write one JSON document per row, omitting null fields, and read the output back."""
    df.write.json(folder, ignoreNullFields=True, compression=compression)
    return df.sparkSession.read.schema(df.schema).json(folder, mode="FAILFAST")


def read_collection(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read a schemaless collection as string columns, with null for missing fields.

    The schema is inferred from all documents, because sampling would miss rare fields.
    ``options`` are passed to Spark's JSON reader.
    """
    reader = spark.read.options(**options)
    documents_df = reader.json(
        path, primitivesAsString=True, samplingRatio=1.0, mode="FAILFAST"
    )
    return with_string_id(documents_df)


def with_string_id(df: DataFrame) -> DataFrame:
    """Cast the document ID to a string. Document stores export it as a single-field object."""
    if RECORD_ID not in df.columns:
        return df.withColumn(RECORD_ID, F.lit(None).cast("string"))
    id_col = F.col(RECORD_ID)
    id_type = df.schema[RECORD_ID].dataType
    if isinstance(id_type, StructType):
        (field_name,) = id_type.names
        id_col = id_col[field_name]
    return df.withColumn(RECORD_ID, id_col.cast("string"))
