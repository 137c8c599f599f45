"""Conform extract lines and stored documents to the golden schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisol.fields import LINE_ORDER, RECORD_ID, RETIRED_FIELDS, get_product_fields
from crisol.functions import sql
from crisol.operators.conform import fill_missing_fields, conform
from crisol.queries.layout import RECORD_HEADLINE, pack_other_fields, format_records
from crisol.sources.documents import read_collection, write_documents
from crisol.sources.parquet import repartition_for_parallelism
from crisol.sources.tables import Tables
from crisol.sources.workspace import Workspace
from crisol.specs import COMUNICACIONES, GOLDEN_FIELDS, SAP, WEBREDES, SourceSpec


def conform_sap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform ERP lines to the golden schema, deriving the composite id and product name."""
    return _conform_source(Tables(spark, sf_dir), SAP)


def conform_comunicaciones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform catalogue lines to the golden schema, extracting measurements from the size note."""
    return _conform_source(Tables(spark, sf_dir), COMUNICACIONES)


def conform_webredes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform web lines to the golden schema, deriving the product name and five video ids."""
    return _conform_source(Tables(spark, sf_dir), WEBREDES)


def _conform_source(tables: Tables, spec: SourceSpec) -> DataFrame:
    lines = conform(tables.extract(spec), spec)
    fields = set(lines.columns).difference(LINE_ORDER)
    return pack_other_fields(lines, ["line_id", "file_date"], RECORD_HEADLINE, fields)


def golden_schema_completion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load records from schemaless documents and fill missing fields, counted in ``n_added``."""
    folder = Workspace(spark).path("documents")
    write_documents(repartition_for_parallelism(Tables(spark, sf_dir).golden()), folder)
    documents = read_collection(spark, folder)
    field_values = sql.array(map(sql.quoted, get_product_fields(documents.columns)))
    records = fill_missing_fields(
        documents.withColumn("_n_held", F.size(F.array_compact(F.expr(field_values)))),
        (*GOLDEN_FIELDS, *RETIRED_FIELDS),
    )
    n_fields = len(get_product_fields(records.columns))
    return format_records(records, RECORD_ID, f"{n_fields} - _n_held AS n_added")
