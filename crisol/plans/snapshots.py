"""Publish and look up snapshots of the collection, one version per run date."""

from datetime import date
from itertools import batched

from pyspark.sql import functions as F

from crisol.operators.extracts import list_delivered_files, only_files
from crisol.operators.ledger import build_ledger_entries
from crisol.operators.upsert import AS_OF, build_states_as_of
from crisol.plans.master import (
    LEDGER,
    list_applied_files,
    compute_shared_counts,
    read_stored_ledger,
    read_stored_records,
    drop_retracted_files,
)
from crisol.sources.product_table import ProductTable
from crisol.sources.versioned import ROWS_PART, Version, VersionConflict, PartWrite
from crisol.specs import Extracts

# Each pass collects all updates for a code into one row, so cap the days per pass to limit row size.
DAYS_PER_PASS = 14

_LABEL_PREFIX = "snapshot-"


def snapshots(store: ProductTable) -> dict[date, Version]:
    """Return the published snapshots, keyed by run date."""
    return {
        date.fromisoformat(version.label.removeprefix(_LABEL_PREFIX)): version
        for version in store.history()
        if version.label and version.label.startswith(_LABEL_PREFIX)
    }


def publish_snapshots(store: ProductTable, extracts: Extracts) -> None:
    """Publish an end-of-day snapshot of the collection for each date that has files.

    Raises ``VersionConflict`` before writing anything unless every date is later than all existing
    snapshots and loaded files. Retracted files are skipped.
    """
    files = list_delivered_files(drop_retracted_files(store, extracts))
    days = sorted({day for day, _ in files})
    latest_date = max(
        [*snapshots(store), *(day for day, _ in list_applied_files(store))],
        default=None,
    )
    if days and latest_date and days[0] <= latest_date:
        raise VersionConflict(
            f"{store.root} already has snapshots or files up to {latest_date}"
        )
    for batch_days in batched(days, DAYS_PER_PASS):
        batch_extracts = only_files(
            extracts, (file for file in files if file[0] in batch_days)
        )
        for version in _stage_snapshots(store, batch_extracts, list(batch_days)):
            store.publish(version)


def _stage_snapshots(
    store: ProductTable, extracts: Extracts, days: list[date]
) -> list[Version]:
    """Stage snapshots for several days using a single shuffle of the collection."""
    records = read_stored_records(store)
    ledger = read_stored_ledger(store)
    counts = compute_shared_counts(records, extracts)
    snapshot_date = F.explode(F.lit(days))
    entries = build_ledger_entries(ledger, counts, store.current.number + 1)
    ledger_snapshots = ledger.withColumn(AS_OF, snapshot_date).unionByName(
        entries.withColumn(AS_OF, snapshot_date).filter(f"file_date <= {AS_OF}")
    )
    states, unpack = build_states_as_of(records, extracts, days, counts)
    parts = {
        ROWS_PART: PartWrite(states, by_key=True, unpack=unpack),
        LEDGER: PartWrite(ledger_snapshots),
    }
    return store.stage_series(
        parts, AS_OF, {day: f"{_LABEL_PREFIX}{day}" for day in days}
    )


def version_as_of(store: ProductTable, day: date) -> Version:
    """Return the latest snapshot on or before ``day``."""
    published = snapshots(store)
    run_date = max(
        (run_date for run_date in published if run_date <= day), default=None
    )
    if run_date is None:
        raise FileNotFoundError(f"{store.root} has no snapshot as of {day}")
    return published[run_date]
