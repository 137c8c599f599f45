"""Import the collection from an external store and keep external stores in sync.

Any Spark data source on the classpath is supported, including document store connectors.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisol.fields import RECORD_ID, unescape_field_name, get_product_fields
from crisol.functions import sql
from crisol.functions.values import fingerprint
from crisol.operators.conform import SchemaMismatch, fill_missing_fields
from crisol.operators.extracts import union_all
from crisol.operators.skew import shuffle_join
from crisol.operators.squeezing import TextColumns
from crisol.sources.documents import (
    DocumentStore,
    read_collection,
    with_string_id,
    write_documents,
)
from crisol.sources.product_table import ProductTable
from crisol.sources.versioned import ROWS_PART, VersionConflict, PartWrite
from crisol.sources.workspace import checkpoint, checkpoint_with_stats

# Row hash columns for change detection. The comma avoids collisions with names from a CSV header.
_OLD, _NEW = "digest,old", "digest,new"


def import_collection(
    store: ProductTable, source_format: str, options: Mapping[str, str]
) -> None:
    """Import an external store as the first version, filling in missing golden schema fields.

    Nothing is published unless every record has a unique, non-null ``_id``.
    """
    if ROWS_PART in store.current.parts:
        raise VersionConflict(f"{store.root} holds a collection already")
    if source_format == "json":
        documents = read_collection(store.spark, **options)
    else:
        documents = with_string_id(
            store.spark.read.load(format=source_format, **options)
        )
    staged = store.stage({ROWS_PART: fill_missing_fields(documents)})
    id_counts = store.read(version=staged).groupBy(RECORD_ID).count()
    if not id_counts.filter(f"{RECORD_ID} IS NULL OR count > 1").isEmpty():
        raise SchemaMismatch(f"some records lack an {RECORD_ID} or share one")
    store.publish(staged)


def to_documents(records: DataFrame) -> DataFrame:
    """Select ``_id`` and the product fields, unescaping their names for external systems."""
    fields = get_product_fields(records.columns)
    select_exprs = (
        f"{sql.quoted(name)} AS {sql.quoted(unescape_field_name(name))}"
        for name in fields
    )
    return records.selectExpr(RECORD_ID, *select_exprs)


def compute_change_set(documents: DataFrame, records: DataFrame) -> DataFrame:
    """Return the changes, keyed by ``_id``, that make the documents match the records.

    ``action`` is ``insert``, ``replace`` or ``delete``; the first two include the full ``document``.
    Unchanged documents are omitted. A field missing on either side is compared as ``''``.
    """
    desired = to_documents(records)
    field_names = sorted({*documents.columns, *desired.columns} - {RECORD_ID})

    def hash_rows(df: DataFrame, alias: str) -> Column:
        columns = set(df.columns)
        values = (
            sql.text(sql.quoted(name)) if name in columns else "''"
            for name in field_names
        )
        return fingerprint(F.expr(sql.array(values))).alias(alias)

    old_hash, new_hash = F.col(_OLD), F.col(_NEW)
    action = (
        F.when(old_hash.isNull(), "insert")
        .when(new_hash.isNull(), "delete")
        .otherwise("replace")
    )
    desired_with_hash = desired.select("*", hash_rows(desired, _NEW))
    text_columns = TextColumns(desired_with_hash, apart=[RECORD_ID, _NEW])
    stored_hashes = documents.select(RECORD_ID, hash_rows(documents, _OLD))
    joined = shuffle_join(
        stored_hashes, text_columns.squeeze(desired_with_hash), [RECORD_ID], "full"
    )
    document = F.when(
        new_hash.isNotNull(), F.expr(sql.struct(map(sql.quoted, desired.columns)))
    )
    return text_columns.loosen(joined.filter(~old_hash.eqNullSafe(new_hash))).select(
        RECORD_ID, action.alias("action"), document.alias("document")
    )


def apply_change_set(
    target: DocumentStore, changes: DataFrame, stale_ids: DataFrame | None = None
) -> None:
    """Apply a change set and commit a new version. Reapplying it leaves the documents unchanged.

    If known, pass the changed ids that already exist in the target as ``stale_ids``, so that
    the change set is read only once.
    """
    documents = changes.filter("action <> 'delete'").select("document.*")
    unaffected = []
    if ROWS_PART in target.current.parts:
        changed_ids = (
            checkpoint(changes.select(RECORD_ID)) if stale_ids is None else stale_ids
        )
        affected, unaffected = target.divide(changed_ids)
        text_columns = TextColumns(affected, apart=[RECORD_ID])
        unchanged = shuffle_join(
            text_columns.squeeze(affected), changed_ids, [RECORD_ID], "left_anti"
        )
        documents = union_all([documents, text_columns.loosen(unchanged)])
    target.commit({ROWS_PART: PartWrite(documents, unaffected)})


def sync(
    records: DataFrame, target: DocumentStore, *, actions_only: bool = False
) -> DataFrame:
    """Sync a store with the records, persisting the change set under the store's root.

    Returns the change set, or only its ``_id`` and ``action`` if ``actions_only`` is set. These are
    already checkpointed, whereas selecting them from the change set reparses every document.
    """
    documents = target.read(if_absent=f"{RECORD_ID} string")
    changes_path = (
        f"{target.root}/changes/after-{target.current.number}-{uuid.uuid4().hex}"
    )
    changes = write_documents(
        compute_change_set(documents, records), changes_path, target.compression
    )
    actions = checkpoint_with_stats(changes.select(RECORD_ID, "action"))
    if actions.n_counted:
        stale_ids = actions.rows.filter("action <> 'insert'").select(RECORD_ID)
        apply_change_set(target, changes, stale_ids)
    return actions.rows if actions_only else changes
