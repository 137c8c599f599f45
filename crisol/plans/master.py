"""Load extracts into the stored collection of golden records.

The collection is a versioned table holding the records and a ledger that tracks whether each file
was applied, patched or retracted. Both are committed atomically in one version, so a file is
recorded if and only if it took effect. Every loader checks the ledger: patched or retracted files
are not reapplied, and late-arriving files are replayed in order rather than overwriting newer data.
"""

import logging
from collections.abc import Collection, Iterable
from datetime import date
from functools import partial
from itertools import batched, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisol.fields import CODE, RECORD_ID
from crisol.operators.code_set import CodeSet
from crisol.operators.conform import fill_missing_fields, require_fields
from crisol.operators.extracts import (
    filter_date_range,
    days_between,
    list_delivered_files,
    only_files,
    union_sources,
    union_extracts,
    union_all,
)
from crisol.operators.ledger import (
    APPLIED,
    LEDGER_SCHEMA,
    OVERTAKEN,
    PATCHED,
    RETRACTED,
    compute_checksum,
    count_load_steps,
    extend_ledger,
    drop_superseded_lines,
)
from crisol.operators.patch import PatchPolicy, patch_records
from crisol.operators.upsert import apply_files
from crisol.sources.bucketed import COMPACTION_LABEL_PREFIX
from crisol.sources.product_table import Transform, ProductTable
from crisol.sources.versioned import ROWS_PART, Version, VersionConflict, PartWrite
from crisol.sources.workspace import checkpoint_with_stats
from crisol.specs import (
    Extracts,
    FileKey,
    ExtractReader,
    SourceSpec,
    load_order,
    get_source_by_name,
)

log = logging.getLogger(__name__)

LEDGER = "ledger"

EMPTY_COLLECTION_SCHEMA = f"{RECORD_ID} string, {CODE} string"


class LedgerEntry(NamedTuple):
    """A ledger event and the version that recorded it."""

    file: FileKey
    status: str
    checksum: str | None
    version: int


def read_stored_records(
    store: ProductTable, version: Version | None = None
) -> DataFrame:
    """Read the records at a version (current by default). A missing collection reads as empty."""
    return store.read(ROWS_PART, version, if_absent=EMPTY_COLLECTION_SCHEMA)


def read_stored_ledger(
    store: ProductTable, version: Version | None = None
) -> DataFrame:
    """Read the ledger as of a version, with one row per file load, patch or retraction."""
    return store.read(LEDGER, version, if_absent=LEDGER_SCHEMA)


def read_ledger_entries(
    store: ProductTable, version: Version | None = None
) -> list[LedgerEntry]:
    """Return the active ledger entries in load order, followed by the retracted ones."""
    if LEDGER not in (version or store.current).parts:
        return []
    rows = read_stored_ledger(store, version).collect()
    return [
        LedgerEntry(
            (row.file_date, get_source_by_name(row.source)),
            row.status,
            row.checksum,
            row.version,
        )
        for row in sorted(rows, key=lambda row: row.run_no or len(rows) + row.version)
    ]


def list_applied_files(
    store: ProductTable, version: Version | None = None
) -> list[FileKey]:
    """List the active files in load order, including patched files."""
    return [
        entry.file for entry in _active_entries(read_ledger_entries(store, version))
    ]


def drop_retracted_files(store: ProductTable, extracts: Extracts) -> Extracts:
    """Filter out retracted files, unless their checksum has changed since the retraction."""
    for (day, spec), status, checksum, _ in read_ledger_entries(store):
        matches_date = F.col("file_date") == day
        if status != RETRACTED or spec not in extracts:
            continue
        if compute_checksum(extracts[spec].filter(matches_date), spec) == checksum:
            log.warning("skipping %s of %s: it has been retracted", spec.name, day)
            extracts = {**extracts, spec: extracts[spec].filter(~matches_date)}
    return extracts


def load(
    store: ProductTable, extracts: Extracts, reread: ExtractReader | None = None
) -> None:
    """Upsert the files as a single new version.

    Files from the latest date can be reapplied in place. Any other file that sorts before one in
    the ledger triggers an in-order replay, for which ``reread`` must supply the other files.
    """
    _require_fields(extracts)
    entries = read_ledger_entries(store)
    late_files = []
    if entries:
        patched = {entry.file for entry in entries if entry.status == PATCHED}
        files = set(list_delivered_files(drop_retracted_files(store, extracts)))
        for day, spec in files & patched:
            log.warning("skipping %s of %s: it has been patched in", spec.name, day)
        extracts = only_files(extracts, files - patched)
        late_files = _find_late_files(files - patched, entries)
    if late_files:
        store.publish(_stage_late_load(store, extracts, reread))
    elif extracts:
        store.publish(stage_load(store, extracts))


def stage_load(store: ProductTable, extracts: Extracts) -> Version:
    """Stage the collection and ledger with the files applied, without publishing them."""
    counts = compute_shared_counts(read_stored_records(store), extracts)
    transform = partial(apply_files, extracts=extracts, counts=counts)
    records = _revise_records(store, extracts, transform, by_key=True)
    return _stage_version(store, records, _build_extended_ledger(store, counts))


def compute_shared_counts(records: DataFrame, extracts: Extracts) -> DataFrame:
    """Checkpoint ``count_load_steps`` so the upsert and the ledger share one computation."""
    return checkpoint_with_stats(count_load_steps(records, extracts)).rows


def backfill(
    store: ProductTable,
    extracts: Extracts,
    first: date | None = None,
    last: date | None = None,
    files_per_version: int = 100,
    reread: ExtractReader | None = None,
) -> int:
    """Apply the files in a date range that are missing from the ledger and return their count.

    Rerun to resume after an interruption. ``files_per_version`` trades the cost of writing a
    version against the work lost on failure. Files needed to replay a late arrival come from
    ``reread``, or from ``extracts`` by default.
    """
    delivered = list_delivered_files(
        drop_retracted_files(store, filter_date_range(extracts, first, last))
    )
    applied = set(list_applied_files(store))
    _log_missing_files(extracts, applied.union(delivered), first, last)
    pending = [file for file in delivered if file not in applied]
    for files in batched(pending, files_per_version):
        load(
            store, only_files(extracts, files), reread or partial(only_files, extracts)
        )
    return len(pending)


def patch(
    store: ProductTable,
    extracts: Extracts,
    policy: PatchPolicy,
    reread: ExtractReader | None = None,
) -> None:
    """Run a field-level upsert using the patch policy and publish a single new version.

    A line is skipped if its source has since sent a newer one for the same code.
    """
    _require_fields(extracts)
    extracts = drop_retracted_files(store, extracts)
    updates = _drop_superseded_by_ledger(store, extracts, reread)
    records = _revise_records(
        store, updates, lambda stored: patch_records(stored, updates, policy)
    )
    counts = count_load_steps(read_stored_records(store), extracts, PATCHED)
    store.publish(
        _stage_version(
            store, records, _build_extended_ledger(store, counts, status=PATCHED)
        )
    )


def retract_file(store: ProductTable, file: FileKey, reread: ExtractReader) -> None:
    """Publish a version of the collection as if the file had never been applied.

    Only records for that file's codes are rebuilt. The ledger keeps its checksum, so every loader
    skips it until a corrected file replaces it.
    """
    day, spec = file
    baseline, replay_files = find_replay_baseline(store, file)
    extracts = reread_all(reread, replay_files)
    retracted = only_files(extracts, [file])
    remaining = {**extracts, spec: extracts[spec].filter(F.col("file_date") != day)}
    entry = store.spark.range(1, numPartitions=1).select(
        F.lit(spec.name).alias("source"),
        F.lit(day).alias("file_date"),
        F.lit(RETRACTED).alias("status"),
        F.lit(compute_checksum(retracted[spec], spec)).alias("checksum"),
        F.lit(store.current.number + 1).alias("version"),
    )
    counts = compute_shared_counts(read_stored_records(store, baseline), remaining)
    ledger = union_all([_build_replayed_ledger(store, baseline, counts), entry])
    store.publish(
        _stage_version(
            store, _rebuild_codes(store, baseline, remaining, retracted, counts), ledger
        )
    )


def find_replay_baseline(
    store: ProductTable, file: FileKey
) -> tuple[Version, list[FileKey]]:
    """Return the latest version with only files preceding ``file``, and the files applied since.

    Replaying those files must reproduce the current state, so this raises ``VersionConflict`` if a
    patch or another job has modified the records in between.
    """
    if file not in list_applied_files(store):
        raise FileNotFoundError(
            f"the ledger of {store.root} lacks {file[1].name} of {file[0]}"
        )
    return _last_version_before(store, file)


def _last_version_before(
    store: ProductTable, file: FileKey
) -> tuple[Version, list[FileKey]]:
    current_entries = _active_entries(read_ledger_entries(store))
    for next_version, baseline in pairwise(store.history()):
        is_load = next_version.parts.get(LEDGER) != baseline.parts.get(LEDGER)
        if not is_load and not (next_version.label or "").startswith(
            COMPACTION_LABEL_PREFIX
        ):
            raise VersionConflict(
                f"version {next_version.number} is no load and cannot be replayed"
            )
        baseline_entries = _active_entries(read_ledger_entries(store, baseline))
        precedes_file = all(
            load_order(entry.file) < load_order(file) for entry in baseline_entries
        )
        if (
            precedes_file
            and baseline_entries == current_entries[: len(baseline_entries)]
        ):
            break
    replay_entries = current_entries[len(baseline_entries) :]
    if any(entry.status in (PATCHED, OVERTAKEN) for entry in replay_entries):
        raise VersionConflict(
            f"not all files after version {baseline.number} can be replayed"
        )
    return baseline, sorted({entry.file for entry in replay_entries}, key=load_order)


def reread_all(reread: ExtractReader | None, files: Collection[FileKey]) -> Extracts:
    """Reread previously loaded files, raising ``FileNotFoundError`` if any is missing."""
    extracts = reread(files) if reread and files else {}
    for day, spec in set(files).difference(list_delivered_files(extracts)):
        raise FileNotFoundError(
            f"{spec.name} of {day} is needed to rebuild the records"
        )
    return extracts


def replace_codes(records: DataFrame, codes: CodeSet, rebuilt: DataFrame) -> DataFrame:
    """Replace the records for ``codes`` with ``rebuilt``, keeping all other records."""
    return fill_missing_fields(
        union_all([rebuilt, codes.rows_outside(records, RECORD_ID)]), fields=()
    )


def _active_entries(entries: list[LedgerEntry]) -> list[LedgerEntry]:
    return [entry for entry in entries if entry.status != RETRACTED]


def _find_late_files(
    files: Iterable[FileKey], entries: list[LedgerEntry]
) -> list[FileKey]:
    """Return the files that sort before the latest applied file, except reruns of the latest date."""
    applied = {entry.file for entry in _active_entries(entries)}
    high_watermark = max(map(load_order, applied), default=(date.min, 0))
    rerunnable = {file for file in applied if file[0] == high_watermark[0]}
    return [
        file
        for file in files
        if load_order(file) < high_watermark and file not in rerunnable
    ]


def _stage_late_load(
    store: ProductTable, extracts: Extracts, reread: ExtractReader | None
) -> Version:
    """Stage late-arriving files by replaying their codes in date order from the preceding version.

    A redelivered file may no longer contain some of its codes, so it triggers a replay of all codes.
    If a replay is not possible, only lines not superseded by a newer file are applied.
    """
    files = list_delivered_files(extracts)
    try:
        baseline, replay_files = _last_version_before(store, files[0])
    except VersionConflict as error:
        log.warning(
            "%s; late lines are applied only where nothing newer has come", error
        )
        updates = _drop_superseded_by_ledger(store, extracts, reread)
        records = _revise_records(
            store, updates, lambda stored: apply_files(stored, updates), by_key=True
        )
        counts = count_load_steps(read_stored_records(store), extracts)
        return _stage_version(
            store, records, _build_extended_ledger(store, counts, status=OVERTAKEN)
        )
    replay_extracts = union_extracts(
        extracts, reread_all(reread, set(replay_files).difference(files))
    )
    baseline_records = read_stored_records(store, baseline)
    counts = compute_shared_counts(baseline_records, replay_extracts)
    if set(replay_files).isdisjoint(files):
        records = _rebuild_codes(store, baseline, replay_extracts, extracts, counts)
    else:
        records = PartWrite(
            apply_files(baseline_records, replay_extracts, counts=counts), by_key=True
        )
    return _stage_version(
        store, records, _build_replayed_ledger(store, baseline, counts)
    )


def _rebuild_codes(
    store: ProductTable,
    baseline: Version,
    replay_extracts: Extracts,
    changed_extracts: Extracts,
    counts: DataFrame,
) -> PartWrite:
    """Replay ``replay_extracts`` onto the baseline, for the codes in ``changed_extracts`` only."""
    affected = CodeSet(union_sources(changed_extracts, CODE))
    rebuilt = apply_files(
        affected.rows_within(read_stored_records(store, baseline), RECORD_ID),
        {
            spec: affected.rows_within(lines, "line_id")
            for spec, lines in replay_extracts.items()
        },
        counts=counts,
    )
    transform = partial(replace_codes, codes=affected, rebuilt=rebuilt)
    return store.revise(affected.codes, transform, EMPTY_COLLECTION_SCHEMA)[ROWS_PART]


def _drop_superseded_by_ledger(
    store: ProductTable, extracts: Extracts, reread: ExtractReader | None
) -> Extracts:
    """Drop lines whose code appears in a newer, already applied file from the same source."""
    applied = set(list_applied_files(store))
    files = list_delivered_files(extracts) if applied else []
    earliest_dates = {spec: day for day, spec in reversed(files)}
    newer_files = {
        (day, spec)
        for day, spec in applied.difference(files)
        if day > earliest_dates.get(spec, day)
    }
    newer_extracts = reread_all(reread, newer_files)
    return {
        spec: (
            drop_superseded_lines(lines, newer_extracts[spec])
            if spec in newer_extracts
            else lines
        )
        for spec, lines in extracts.items()
    }


def _require_fields(extracts: Extracts) -> None:
    for spec, lines in extracts.items():
        require_fields(lines, spec)


def _revise_records(
    store: ProductTable, extracts: Extracts, transform: Transform, by_key: bool = False
) -> PartWrite:
    return store.revise(
        union_sources(extracts, CODE), transform, EMPTY_COLLECTION_SCHEMA, by_key=by_key
    )[ROWS_PART]


def _build_extended_ledger(
    store: ProductTable,
    counts: DataFrame,
    baseline: Version | None = None,
    status: str = APPLIED,
) -> DataFrame:
    return extend_ledger(
        read_stored_ledger(store, baseline), counts, store.current.number + 1, status
    )


def _build_replayed_ledger(
    store: ProductTable, baseline: Version, counts: DataFrame
) -> DataFrame:
    is_retracted = F.col("status") == RETRACTED
    replayed = _build_extended_ledger(store, counts, baseline).filter(~is_retracted)
    return replayed.unionByName(read_stored_ledger(store).filter(is_retracted))


def _stage_version(
    store: ProductTable, records: PartWrite, ledger: DataFrame
) -> Version:
    version = store.stage({ROWS_PART: records, LEDGER: ledger.coalesce(1)})
    if log.isEnabledFor(logging.INFO):
        n_written = store.rows_written(version).count()
        log.info(
            "wrote %d records for version %d of %s",
            n_written,
            version.number,
            store.root,
        )
    return version


def _log_missing_files(
    specs: Iterable[SourceSpec],
    files: set[FileKey],
    first: date | None,
    last: date | None,
) -> None:
    days = [day for day, _ in files]
    first, last = first or min(days, default=date.max), last or max(
        days, default=date.min
    )
    for spec in specs:
        missing_days = [
            day for day in days_between(first, last) if (day, spec) not in files
        ]
        if missing_days:
            log.warning(
                "%s has no file for %s", spec.name, ", ".join(map(str, missing_days))
            )
