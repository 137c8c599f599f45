"""Input tables, stored in a single directory as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crisol.session import run_concurrently
from crisol.sources.product_table import ProductTable
from crisol.sources.workspace import Workspace
from crisol.specs import SOURCES, Extracts, SourceSpec

GOLDEN_RECORDS = "golden_records"


@dataclass(frozen=True)
class Tables:
    """Reader for the extracts, golden records and warehouse tables in a directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def golden(self) -> DataFrame:
        return self.read(GOLDEN_RECORDS)

    def extract(self, spec: SourceSpec) -> DataFrame:
        return self.read(f"{spec.name.lower()}_extract")

    def extracts(self, *specs: SourceSpec) -> Extracts:
        """Read the extracts for the given sources (default: all)."""
        return run_concurrently(self.spark, self.extract, specs or SOURCES)

    def warehouse(self, spec: SourceSpec) -> DataFrame:
        return self.read(warehouse_name(spec))

    def landing(self) -> tuple[DataFrame, DataFrame]:
        """Read the archived drop folder's file listing and raw lines."""
        return self.read("landing_files"), self.read("landing_lines")

    def golden_branch(self) -> ProductTable:
        """Create a shallow clone of the golden records, leaving the original unchanged."""
        return self._branch(GOLDEN_RECORDS)

    def warehouse_branch(self, spec: SourceSpec) -> ProductTable:
        """Create a shallow clone of a source's warehouse table, leaving the original unchanged."""
        return self._branch(warehouse_name(spec))

    def _branch(self, name: str) -> ProductTable:
        table = ProductTable(self.spark, Workspace(self.spark).path(name))
        table.adopt(self.path(name))
        return table


def warehouse_name(spec: SourceSpec) -> str:
    return f"warehouse_{spec.name.lower()}"
