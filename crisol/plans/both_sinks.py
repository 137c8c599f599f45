"""Load files into both the warehouse and the golden record collection.

All files are validated before either sink is written. Each sink tracks the files it has loaded,
so if one write fails, rerunning the job only has work left to do for that sink.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crisol.fields import CODE, ORIGIN
from crisol.operators.conform import require_fields
from crisol.operators.extracts import (
    filter_date_range,
    list_delivered_files,
    only_files,
    union_all,
)
from crisol.operators.merge import compute_merge_counts
from crisol.plans import master, warehouse
from crisol.session import run_concurrently
from crisol.sources.product_table import ProductTable
from crisol.specs import Extracts, FileKey, ExtractReader, SourceSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Sinks:
    """The golden record collection and, if configured, one warehouse table per source."""

    collection: ProductTable
    warehouse: Mapping[SourceSpec, ProductTable] = field(default_factory=dict)

    def finished_files(self) -> set[FileKey]:
        """Return the files already loaded into every sink."""
        loaded_dates = {
            spec: warehouse.get_loaded_dates(table)
            for spec, table in self.warehouse.items()
        }
        applied = master.list_applied_files(self.collection)
        return {
            (day, spec)
            for day, spec in applied
            if spec not in loaded_dates or day in loaded_dates[spec]
        }

    def admit(self, extracts: Extracts) -> Extracts:
        """Drop retracted files from the extracts. Raise on a schema mismatch with either sink."""
        for spec, lines in extracts.items():
            require_fields(lines, spec)
        for spec, table in self._tables_of(extracts).items():
            warehouse.require_same_columns(
                table, warehouse.select_raw_fields(extracts[spec], spec)
            )
        return master.drop_retracted_files(self.collection, extracts)

    def load_day(
        self, extracts: Extracts, reread: ExtractReader | None = None
    ) -> DataFrame:
        """Merge one day's files into the warehouse via staging and upsert the golden records.

        Returns a report of row counts with one row per warehouse source. Totals are computed from
        the written tables.
        """
        extracts, store = self.admit(extracts), self.collection
        file_dates = {spec: day for day, spec in list_delivered_files(extracts)}
        merges = {}
        for spec, table in self.warehouse.items():
            if spec in file_dates:
                file = (file_dates[spec], spec)
                reader = partial(master.reread_all, reread)
                merges[spec] = partial(
                    warehouse.merge_file, table, extracts[spec], file, reader
                )
            else:
                log.warning("skipping %s: it sent no file", spec.name)

        rows_before = self._warehouse_rows()
        start_version = store.current
        results = self._run(
            *merges.values(), partial(master.load, store, extracts, reread)
        )
        merged_batches = {
            spec: extracts[spec] for spec, merge in merges.items() if results[merge]
        }
        origins = {f"{spec.name}-{day:%Y%m%d}" for spec, day in file_dates.items()}
        ledger_entries = master.read_stored_ledger(store).filter(
            (F.col("version") > start_version.number)
            & F.col("file_date").isin(set(file_dates.values()))
            & F.col("source").isin([spec.name for spec in file_dates])
        )
        return _build_report(
            [spec.name for spec in self.warehouse],
            _compute_merge_metrics(
                compute_merge_counts(
                    rows_before, merged_batches, self._warehouse_rows()
                )
            ),
            ledger_entries,
            _count_stored_by_source(
                master.read_stored_records(store, start_version),
                master.read_stored_records(store),
                origins,
            ),
        )

    def catch_up(
        self,
        extracts: Extracts,
        first: date | None = None,
        last: date | None = None,
        reread: ExtractReader | None = None,
    ) -> None:
        """Backfill each sink's missing files in a date range, including late-arriving ones."""
        extracts = self.admit(extracts)
        self._run(
            partial(self.feed_warehouse, filter_date_range(extracts, first, last)),
            partial(
                master.backfill, self.collection, extracts, first, last, reread=reread
            ),
        )

    def feed_warehouse(self, extracts: Extracts) -> None:
        """Merge the files not yet in the warehouse. Expects extracts validated by ``admit``."""
        tables = self._tables_of(extracts).items()
        self._run(
            *(
                partial(warehouse.catch_up, table, extracts[spec], spec)
                for spec, table in tables
            )
        )

    def retract(self, file: FileKey, reread: ExtractReader) -> None:
        """Retract a file from both sinks. Neither changes unless the records can be rebuilt."""
        _, spec = file
        if spec in self.warehouse and file in master.list_applied_files(
            self.collection
        ):
            reader = partial(master.reread_all, reread)
            reread = partial(
                only_files,
                reader(master.find_replay_baseline(self.collection, file)[1]),
            )
            warehouse.retract_file(self.warehouse[spec], file, reader)
        master.retract_file(self.collection, file, reread)

    def _tables_of(self, extracts: Extracts) -> dict[SourceSpec, ProductTable]:
        return {
            spec: table for spec, table in self.warehouse.items() if spec in extracts
        }

    def _warehouse_rows(self) -> Extracts:
        return {
            spec: table.read(if_absent=f"{CODE} string")
            for spec, table in self.warehouse.items()
        }

    def _run(self, *writes: Callable[[], object]) -> dict[Callable[[], object], object]:
        return run_concurrently(self.collection.spark, lambda write: write(), writes)


def _compute_merge_metrics(counts: DataFrame) -> DataFrame:
    """Compute the deleted, inserted and post-merge warehouse row counts for each code."""
    n_deleted = f"IF({CODE} IS NOT NULL AND n_lines > 0, n_before, 0)"
    return counts.selectExpr(
        "source",
        f"{n_deleted} AS n_deleted",
        f"n_after - n_before + {n_deleted} AS n_added",
        "n_after",
    )


def _count_stored_by_source(
    before_df: DataFrame, after_df: DataFrame, origins: set[str]
) -> DataFrame:
    """Return ``n_stored`` rows that sum to the number of records each source just inserted.

    All other records count under a null source, including those from an earlier run of the same file.
    """

    def tag_with_source(records: DataFrame) -> DataFrame:
        origin = F.col(ORIGIN) if ORIGIN in records.columns else F.lit("")
        source = F.when(origin.isin(origins), F.substring_index(origin, "-", 1))
        return records.select(source.alias("source"), F.lit(1).alias("n_stored"))

    preexisting = tag_with_source(before_df).dropna()
    count_adjustments = preexisting.withColumn("n_stored", F.lit(-1))
    return union_all(
        [tag_with_source(after_df), count_adjustments, preexisting.drop("source")]
    )


def _build_report(sources: list[str], *metrics: DataFrame) -> DataFrame:
    """Aggregate metrics into one row per source, with ``golden_total`` cumulative in source order."""
    columns = {
        "n_lines": "n_lines",
        "warehouse_deleted": "n_deleted",
        "warehouse_inserted": "n_added",
        "warehouse_total": "n_after",
        "golden_inserted": "n_inserted",
        "golden_updated": "n_updated",
        "golden_total": "n_stored",
    }
    source_order = metrics[0].sparkSession.range(1, numPartitions=1)
    source_order = source_order.select(
        F.posexplode(F.lit(sources)).alias("place", "source")
    )
    return (
        union_all([source_order, *metrics])
        .groupBy("source")
        .agg(
            F.max("place").alias("place"),
            *(
                F.coalesce(F.sum(metric), F.lit(0)).alias(name)
                for name, metric in columns.items()
            ),
        )
        .withColumn("golden_total", F.sum("golden_total").over(Window.orderBy("place")))
        .filter("place IS NOT NULL")
        .drop("place")
    )
