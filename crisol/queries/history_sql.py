"""DuckDB reference SQL for the change history and lineage queries."""

from crisol.queries.common_sql import (
    CONFORMED_LINES,
    STORED_FIELDS,
    format_per_field,
    extract,
    union_per_source,
    replay_sql,
)
from crisol.specs import SAP, SourceSpec

_REPLAY = replay_sql(CONFORMED_LINES)

# Join each updating line (w) to the stored record's state before (a) and after (b) the update.
_UPDATES = """
    winners w JOIN states a ON a.codsap = w.codsap AND a.step = w.step - 1
    JOIN states b ON b.codsap = w.codsap AND b.step = w.step AND b.stored_id = a.stored_id"""

_CHANGES = format_per_field(
    "CASE WHEN a.{0} <> b.{0} THEN ['{0}', a.{0}, b.{0}] END", STORED_FIELDS
)

FIELD_CHANGES = f"""
    {_REPLAY}
    SELECT _id, file_date, source, c[1] AS field_name, c[2] AS old_value, c[3] AS new_value
    FROM (SELECT a._id, w.file_date, w.source, unnest([{_CHANGES}]) AS c FROM {_UPDATES})
    WHERE c IS NOT NULL"""

_DIFFERING = format_per_field(
    "CASE WHEN o.{0} <> coalesce(s.{0}, '') THEN '{0}' END", sorted(STORED_FIELDS)
)

RECORDS_TO_WRITE = f"""
    {_REPLAY}
    SELECT stored_id, codsap, CASE WHEN stored_id IS NULL THEN 'insert' ELSE 'update' END
            AS change_type,
        len(differing)::INT AS n_fields, array_to_string(differing, ',') AS changed_fields
    FROM (SELECT stored_id, o.codsap, [f FOR f IN [{_DIFFERING}] IF f IS NOT NULL] AS differing
          FROM outcome o LEFT JOIN stored s USING (_id))
    WHERE stored_id IS NULL OR len(differing) > 0"""

NAME_LINEAGE = f"""
    {_REPLAY},
    last_change AS (
        SELECT a._id, w.source, w.file_date, w.line_id, count(*) OVER (PARTITION BY a._id) AS n
        FROM {_UPDATES} WHERE a.desnombreproducto <> b.desnombreproducto
        QUALIFY b.step = max(b.step) OVER (PARTITION BY a._id))
    SELECT _id, desnombreproducto, coalesce(n, 0)::INT AS n_changes,
        coalesce(source, 'stored') AS source, file_date, line_id
    FROM outcome LEFT JOIN last_change USING (_id) WHERE stored_id IS NOT NULL"""


def _last_line_per_file(spec: SourceSpec) -> str:
    return f"""
        SELECT coalesce(codsap, '') AS code, file_date, line_id,
            [{format_per_field("coalesce({0}, '')", spec.fields)}] AS cells
        FROM {extract(spec)} QUALIFY line_id = max(line_id) OVER (PARTITION BY code, file_date)"""


def _n_differing(left: str, right: str) -> str:
    return f"list_sum([(pair[1] <> pair[2])::INT FOR pair IN list_zip({left}, {right})])::INT"


SAP_VERSIONS = f"""
    SELECT code AS codsap, (row_number() OVER by_date)::INT AS version_no, file_date AS valid_from,
        lead(file_date) OVER by_date AS valid_to, line_id, cells[2] AS desproductosap,
        {_n_differing("cells", "earlier")} AS n_changed
    FROM (SELECT *, lag(cells) OVER (PARTITION BY code ORDER BY file_date) AS earlier
          FROM ({_last_line_per_file(SAP)}))
    WHERE cells IS DISTINCT FROM earlier
    WINDOW by_date AS (PARTITION BY code ORDER BY file_date)"""

DAILY_DELTA = union_per_source(lambda spec: f"""
        WITH lines AS ({_last_line_per_file(spec)}),
        days AS (
            SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS previous_date
            FROM (SELECT DISTINCT file_date FROM lines) QUALIFY previous_date IS NOT NULL),
        present AS (SELECT days.*, code, cells FROM days JOIN lines USING (file_date)),
        past AS (SELECT d.*, code, cells FROM days d JOIN lines l ON l.file_date = previous_date)
        SELECT file_date, code AS codsap, previous_date,
            CASE WHEN past.cells IS NULL THEN 'added' WHEN present.cells IS NULL THEN 'dropped'
                 ELSE 'changed' END AS change_type,
            {_n_differing("present.cells", "past.cells")} AS n_changed
        FROM present FULL JOIN past USING (file_date, previous_date, code)
        WHERE present.cells IS DISTINCT FROM past.cells""")

FLIP_FLOPS = union_per_source(lambda spec: f"""
        WITH daily AS (
            SELECT code, file_date, unnest({list(spec.fields)}) AS field_name, unnest(cells) AS cell
            FROM ({_last_line_per_file(spec)})),
        runs AS (
            SELECT * FROM daily QUALIFY cell IS DISTINCT FROM
                lag(cell) OVER (PARTITION BY code, field_name ORDER BY file_date)),
        judged AS (
            SELECT *, lag(cell, 2) OVER (PARTITION BY code, field_name ORDER BY file_date) AS former
            FROM runs)
        SELECT code AS codsap, field_name, count(*) - 1 AS n_changes,
            count(*) FILTER (cell = former) AS n_reverts, max(file_date) AS last_change
        FROM judged GROUP BY code, field_name HAVING n_reverts > 0""")

WEB_LINES_WITH_SAP = """
    WITH sap AS (
        SELECT *, coalesce(codsap, '') AS code FROM sap_extract
        QUALIFY line_id = max(line_id) OVER (PARTITION BY code, file_date)),
    described AS (
        SELECT code, file_date, line_id, coalesce(desproductosap, '') AS desproductosap,
            coalesce(codcategoria, '') AS codcategoria FROM sap),
    web AS (SELECT line_id, file_date, coalesce(codsap, '') AS codsap FROM webredes_extract)
    SELECT web.*, s.line_id AS sap_line_id, desproductosap, codcategoria,
        (web.file_date - s.file_date)::INT AS age_days
    FROM web ASOF LEFT JOIN described s ON web.codsap = s.code AND web.file_date >= s.file_date"""
