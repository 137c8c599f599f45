"""Load a drop folder of raw CSV files into the golden records and the warehouse."""

import logging
from collections import Counter
from collections.abc import Collection, Iterable
from functools import partial

import pyarrow as pa
from pyspark.sql import functions as F

from crisol.fields import CODE, RECORD_ID, get_product_fields, escape_field_name
from crisol.functions.values import text
from crisol.operators.cleanup import add_fields
from crisol.operators.csv_checks import ACCEPTED, IGNORED, REJECTED
from crisol.operators.extracts import only_files, union_extracts
from crisol.operators.ordering import last_per_group
from crisol.operators.turns import LOAD_STEP, load_step
from crisol.plans import master
from crisol.plans.both_sinks import Sinks
from crisol.sources.drop_folder import (
    DropFolder,
    IncomingFile,
    parse_field_values,
    number_lines,
    parse_extracts,
)
from crisol.sources.product_table import ProductTable
from crisol.specs import Extracts, FileKey, ExtractReader

log = logging.getLogger(__name__)

# Table part that tracks which files supplied values for each field added by schema evolution.
ADOPTED = "adopted"
_ADOPTED_FIELDS_SCHEMA = "file_name string, field_name string"


def log_skipped_files(files: Iterable[IncomingFile]) -> None:
    """Log each rejected or ignored file with the reason it was skipped."""
    for file in files:
        if file.status == REJECTED:
            log.warning(
                "rejecting %s: it lacks %s", file.file_name, file.missing_fields
            )
        elif file.status == IGNORED:
            log.warning(
                "ignoring %s: it is not named <source>-<yyyyMMdd>.csv", file.file_name
            )


def load_folder(
    sinks: Sinks, folder: DropFolder, fallback_reader: ExtractReader = lambda files: {}
) -> list[IncomingFile]:
    """Load accepted files missing from either sink in date order; return all validation results.

    ``fallback_reader`` reads files from outside this folder when a late arrival needs a replay.
    """
    files = folder.inspect()
    loaded_files = sinks.finished_files()
    log_skipped_files(files)
    accepted = {file.delivery: file for file in files if file.status == ACCEPTED}

    def read_extracts(requested: Collection[FileKey]) -> Extracts:
        folder_files = [accepted[file] for file in requested if file in accepted]
        extracts = (
            parse_extracts(folder.read_text(folder_files), folder_files, folder.sources)
            if folder_files
            else {}
        )
        return union_extracts(
            only_files(extracts, requested),
            fallback_reader(set(requested).difference(accepted)),
        )

    sinks.catch_up(read_extracts(accepted.keys() - loaded_files), reread=read_extracts)
    return files


def adopt_new_fields(store: ProductTable, folder: DropFolder) -> list[str]:
    """Evolve the collection's schema with the new columns found in accepted files.

    Each value comes from the latest line for the record's code among the files that have the field,
    whether they arrive in this call or a later one. Returns the fields written by this call.
    """
    already_adopted = set(
        map(tuple, store.read(ADOPTED, if_absent=_ADOPTED_FIELDS_SCHEMA).collect())
    )
    known_fields = {"", *get_product_fields(master.read_stored_records(store).columns)}
    known_fields -= {escape_field_name(name) for _, name in already_adopted}
    known_fields |= {
        escape_field_name(RECORD_ID),
        *(name for spec in folder.sources for name in spec.fields),
    }
    retracted = {entry.file for entry in master.read_ledger_entries(store)} - {
        *master.list_applied_files(store)
    }

    def find_new_fields(file: IncomingFile) -> list[str]:
        unique_columns = (name for name, n in Counter(file.columns).items() if n == 1)
        unknown_columns = (
            name
            for name in unique_columns
            if escape_field_name(name) not in known_fields
        )
        return [
            name
            for name in unknown_columns
            if (file.file_name, name) not in already_adopted
        ]

    accepted = (file for file in folder.inspect() if file.status == ACCEPTED)
    files = [
        file
        for file in accepted
        if file.delivery not in retracted and find_new_fields(file)
    ]
    file_field_pairs = [
        (file.file_name, name) for file in files for name in find_new_fields(file)
    ]
    field_names = sorted({name for _, name in file_field_pairs})
    if not field_names:
        return field_names

    lines = number_lines(folder.read_text(files))
    field_values = (
        parse_field_values(lines, files, lambda file: [CODE, *find_new_fields(file)])
        .select(
            text(F.col("values")[0]).alias(CODE),
            load_step(folder.sources).alias(LOAD_STEP),
            "file_name",
            "line_id",
            F.inline(F.arrays_zip("names", "values")).alias(
                "field_name", "field_value"
            ),
        )
        .filter(F.col("field_name") != CODE)
    )
    latest_values = last_per_group(
        field_values, [CODE, "field_name"], [LOAD_STEP, "line_id"]
    )
    add_new_fields = partial(add_fields, values=latest_values, names=field_names)
    lineage_table = pa.table(
        list(map(list, zip(*file_field_pairs))), ["file_name", "field_name"]
    )
    parts = {ADOPTED: store.spark.createDataFrame(lineage_table).coalesce(1)}
    store.commit(
        parts
        | store.revise(latest_values, add_new_fields, master.EMPTY_COLLECTION_SCHEMA),
        append=[ADOPTED],
    )
    return field_names
