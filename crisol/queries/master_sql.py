"""DuckDB SQL for the golden record loads, replayed one file at a time."""

from crisol.fields import STEP_TEXTS, STEP_TITLES, WEB_NAME
from crisol.queries.common_sql import (
    ALL_LINES,
    CONFORMED_LINES,
    FIRST_DATE,
    FIELD_OWNERS,
    RECORDS,
    STORED_FIELDS,
    conform_sql,
    format_per_field,
    extract,
    pack_fields_sql,
    union_per_source,
    replay_sql,
    source_rank,
)
from crisol.queries.layout import RAW_HEADLINE, RECORD_HEADLINE
from crisol.specs import GOLDEN_FIELDS, SAP, SOURCES

_RECORD_COLUMNS = pack_fields_sql(RECORD_HEADLINE, STORED_FIELDS)


def _lines_where(condition: str) -> str:
    return f"SELECT * FROM ({CONFORMED_LINES}) WHERE {condition}"


def records_after(lines: str) -> str:
    return f"{replay_sql(lines)} SELECT _id, stored_id, {_RECORD_COLUMNS} FROM outcome"


_FIRST_DAY = _lines_where(f"file_date = {FIRST_DATE}")

RECORDS_AFTER_SAP = records_after(_lines_where("source = 'sap'"))

RECORDS_AFTER_COMUNICACIONES = records_after(_lines_where("source = 'comunicaciones'"))

RECORDS_AFTER_WEBREDES = records_after(_lines_where("source = 'webRedes'"))

RECORDS_AFTER_ALL_FILES = records_after(CONFORMED_LINES)

# Lines read from a file use their line number in that file as line_id.
RECORDS_AFTER_FIRST_DAY = records_after(f"""
    SELECT * REPLACE (row_number() OVER (PARTITION BY source ORDER BY line_id) AS line_id)
    FROM ({_FIRST_DAY})""")

_NO_RECORDS = (
    "SELECT " + format_per_field("'' AS {0}", ["_id", *STORED_FIELDS]) + " WHERE false"
)

RECORDS_OF_FIRST_DAY_ALONE = f"""
    {replay_sql(_FIRST_DAY, stored=_NO_RECORDS)}
    SELECT _id, {pack_fields_sql(RECORD_HEADLINE, GOLDEN_FIELDS)} FROM outcome"""

_FIRST_DAY_TWICE = f"SELECT unnest([1, 2]) AS pass, * FROM ({_FIRST_DAY})"

RECORDS_AFTER_FIRST_DAY_TWICE = f"""
    {replay_sql(_FIRST_DAY_TWICE, order=f"pass, {source_rank()}")}
    SELECT _id, stored_id, {_RECORD_COLUMNS} FROM outcome"""

RECORDS_WITHOUT_FIRST_SAP_FILE = records_after(
    _lines_where(
        "NOT (source = 'sap' AND file_date = (SELECT min(file_date) FROM sap_extract))"
    )
)

LEDGER = f"""
    {replay_sql(CONFORMED_LINES)}
    SELECT source, file_date, step::INT AS run_no, n_lines,
        (SELECT count(*) FROM inserts i WHERE i.step = f.step) AS n_inserted,
        (SELECT count(*) FROM states s JOIN winners w ON w.step = s.step + 1 AND w.codsap = s.codsap
         WHERE w.step = f.step) AS n_updated,
        (SELECT count(*) FROM states s WHERE s.step = f.step) AS n_records
    FROM files f"""

DAILY_SNAPSHOTS = f"""
    {replay_sql(CONFORMED_LINES)}
    SELECT run_date, stored_id, codsap, desnombreproducto, id, tallaprevia, deslinkvideoid001
    FROM states JOIN (SELECT file_date AS run_date, max(step) AS step FROM files GROUP BY 1)
        USING (step)"""

_PATCHED = [name for spec in SOURCES for name in spec.copied]
_LATEST_PRESENT = (
    "arg_max({0}, (file_date, line_id)) FILTER ({0} NOT IN ('', 'NA')) AS {0}"
)

PATCHED_RECORDS = f"""
    WITH patches AS (
        SELECT codsap, {format_per_field(_LATEST_PRESENT, _PATCHED)} FROM ({CONFORMED_LINES}) GROUP BY codsap),
    patched AS (
        SELECT _id AS stored_id, codsap, {format_per_field("coalesce(p.{0}, r.{0}, '') AS {0}", _PATCHED)}
        FROM ({RECORDS}) r FULL JOIN patches p USING (codsap))
    SELECT stored_id, {pack_fields_sql(RAW_HEADLINE, _PATCHED)} FROM patched"""

RECORDS_AFTER_SMALL_FILES = records_after(
    f"SELECT 'sap' AS source, * FROM ({conform_sql(SAP, 'sap_small_files')})"
)

_MATERIAL = "desmaterialmedidacatalogo"
_WIDER_LINES = union_per_source(
    lambda spec: conform_sql(spec, extract(spec), [_MATERIAL, *STEP_TEXTS])
)
_WIDER_OWNERS = {
    **{
        name: owner
        for name, owner in FIELD_OWNERS.items()
        if name not in ("codean13", *STEP_TITLES)
    },
    _MATERIAL: "comunicaciones",
    WEB_NAME: "webRedes",
}

RECORDS_UNDER_WIDENED_LISTS = f"""
    {replay_sql(_WIDER_LINES, f"SELECT *, '' AS {_MATERIAL} FROM ({RECORDS})", owners=_WIDER_OWNERS)}
    SELECT _id, stored_id, {pack_fields_sql([*RECORD_HEADLINE, _MATERIAL], STORED_FIELDS)} FROM outcome"""

SYNCED_DOCUMENTS = f"""
    {replay_sql(CONFORMED_LINES)},
    judged AS (
        SELECT m.*, CASE WHEN m.stored_id IS NULL THEN 'insert'
            WHEN [{format_per_field("m.{0}", STORED_FIELDS)}] = [{format_per_field("s.{0}", STORED_FIELDS)}] THEN 'keep'
            ELSE 'replace' END AS action
        FROM outcome m LEFT JOIN stored s ON s._id = m._id
        WHERE m.peticionborrado NOT IN ('X', 'x'))
    SELECT _id, stored_id, action, {_RECORD_COLUMNS} FROM judged WHERE action <> 'keep'
    UNION ALL
    SELECT _id, _id, 'keep', {_RECORD_COLUMNS} FROM golden_records
    WHERE _id IN (SELECT _id FROM judged WHERE action = 'keep')"""


def _arrived_by_run_date(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE arrived_at::DATE <= $run_date)"


# Covers a single run, selected by the $run_date parameter.
LATE_CODES_AFTER_RUN = f"""
    {replay_sql(union_per_source(lambda spec: conform_sql(spec, _arrived_by_run_date(extract(spec)))))}
    SELECT $run_date AS run_date, stored_id, {_RECORD_COLUMNS} FROM outcome
    WHERE codsap IN (
        SELECT codsap FROM ({ALL_LINES})
        WHERE arrived_at::DATE = $run_date AND file_date < $run_date)"""
