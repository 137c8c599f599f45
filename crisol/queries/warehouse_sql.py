"""DuckDB SQL for the warehouse merges and checks."""

from crisol.queries.common_sql import (
    ALL_LINES,
    CONFORMED_LINES,
    FIRST_DATE,
    FIELD_OWNERS,
    RECORDS_PER_CODE,
    STORED_FIELDS,
    format_per_field,
    extract,
    pack_fields_sql,
    union_per_source,
    replay_sql,
    source_rank,
    unpivot_fields_sql,
)
from crisol.queries.layout import ERP_HEADLINE
from crisol.specs import COMUNICACIONES, SAP, SOURCES, WEBREDES, SourceSpec


def _table_name(spec: SourceSpec) -> str:
    return f"warehouse_{spec.name.lower()}"


def _merge_sql(spec: SourceSpec) -> str:
    batch_sql = f"(SELECT {', '.join(spec.fields)} FROM {extract(spec)})"
    return f"""
        SELECT * FROM {_table_name(spec)} ANTI JOIN {batch_sql} USING (codsap)
        UNION ALL
        SELECT b.* FROM {batch_sql} b LEFT JOIN {_table_name(spec)} t ON b.codsap = t.codsap"""


MERGED_SAP = (
    f"SELECT {pack_fields_sql(ERP_HEADLINE, SAP.fields)} FROM ({_merge_sql(SAP)})"
)

MERGED_COMUNICACIONES = _merge_sql(COMUNICACIONES)

MERGED_WEBREDES = _merge_sql(WEBREDES)

ROWS_PER_CODE_AROUND_MERGE = union_per_source(lambda spec: f"""
        SELECT codsap, count(*) FILTER (side = 1) AS n_before,
            count(*) FILTER (side = 2) AS n_lines, count(*) FILTER (side = 3) AS n_after
        FROM (SELECT 1 AS side, codsap FROM {_table_name(spec)}
              UNION ALL SELECT 2, codsap FROM {extract(spec)}
              UNION ALL SELECT 3, codsap FROM ({_merge_sql(spec)}))
        GROUP BY codsap""")

LATEST_SAP_ROWS = f"""
    WITH latest AS (
        SELECT * FROM sap_extract WHERE codsap IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY codsap ORDER BY file_date DESC, line_id DESC) = 1)
    SELECT line_id, {pack_fields_sql(ERP_HEADLINE, SAP.fields)}
    FROM (SELECT * FROM latest
          UNION ALL BY NAME SELECT * FROM warehouse_sap ANTI JOIN latest USING (codsap))"""

CODES_WITH_DUPLICATES = union_per_source(lambda spec: f"""
        SELECT codsap, sum(n_copies)::BIGINT AS n_before, count(*) AS n_after
        FROM (SELECT *, count(*) AS n_copies FROM {_table_name(spec)} GROUP BY ALL)
        GROUP BY codsap HAVING max(n_copies) > 1""")

HANDOFF_LINES = "SELECT * EXCLUDE (arrived_at) FROM webredes_extract"


def _sink_counts_sql(spec: SourceSpec) -> str:
    rank = SOURCES.index(spec) + 1
    return f"""
        WITH batch AS (SELECT codsap FROM {extract(spec)} WHERE file_date = {FIRST_DATE}),
        day AS (SELECT codsap, {source_rank()} AS place FROM ({ALL_LINES})
                WHERE file_date = {FIRST_DATE}),
        records AS (
            SELECT coalesce(codsap, '') AS codsap, 0 AS place FROM golden_records
            UNION ALL
            SELECT * FROM day ANTI JOIN ({RECORDS_PER_CODE}) USING (codsap)
            QUALIFY place = min(place) OVER (PARTITION BY codsap))
        SELECT (SELECT count(*) FROM batch) AS n_lines,
            (SELECT count(*) FROM {_table_name(spec)} SEMI JOIN batch USING (codsap))
                AS warehouse_deleted,
            (SELECT count(*) FROM batch LEFT JOIN {_table_name(spec)} USING (codsap))
                AS warehouse_inserted,
            (SELECT count(*) FROM batch FULL JOIN {_table_name(spec)} USING (codsap)) AS warehouse_total,
            (SELECT count(*) FROM records WHERE place = {rank}) AS golden_inserted,
            (SELECT count(*) FROM records WHERE place < {rank}
             AND codsap IN (SELECT codsap FROM day WHERE place = {rank})) AS golden_updated,
            (SELECT count(*) FROM records WHERE place <= {rank}) AS golden_total"""


SINK_COUNTS = union_per_source(_sink_counts_sql)

LENGTH_VIOLATIONS = union_per_source(
    lambda spec: f"""
        SELECT line_id, field_name, codsap, strlen(cell)::INT AS n_bytes,
            length(cell)::INT AS n_chars
        FROM (SELECT line_id, codsap, {unpivot_fields_sql(list(spec.widths), ("{0}", "cell"))}
              FROM {extract(spec)})
        WHERE strlen(cell) > 1500""",
    (COMUNICACIONES, WEBREDES),
)


def _reconciliation_sql(spec: SourceSpec) -> str:
    compared_fields = [
        name
        for name in spec.fields
        if name in FIELD_OWNERS and not name.startswith("despaso")
    ]
    select_clause = f"""
        SELECT coalesce(codsap, '') AS codsap, count(*) AS n,
            list_sort(list(DISTINCT [{format_per_field("coalesce({0}, '')", compared_fields)}])) AS variants"""
    return f"""
        SELECT codsap, coalesce(w.n, 0) AS n_warehouse, coalesce(g.n, 0) AS n_golden,
            CASE WHEN g.n IS NULL THEN 'only_warehouse' WHEN w.n IS NULL THEN 'only_golden'
                 WHEN w.variants = g.variants THEN 'equal' ELSE 'different' END AS status
        FROM ({select_clause} FROM {_table_name(spec)} GROUP BY 1) w
        FULL JOIN ({select_clause} FROM golden_records GROUP BY 1) g USING (codsap)"""


RECONCILIATION = union_per_source(_reconciliation_sql)


def _backfill_sql(spec: SourceSpec) -> str:
    select_list = (
        f"'{_table_name(spec)}', NULL, {pack_fields_sql(['codsap'], spec.fields)}"
    )
    return f"""
        SELECT {select_list} FROM {_table_name(spec)} ANTI JOIN {extract(spec)} USING (codsap)
        UNION ALL
        SELECT {select_list} FROM {extract(spec)} l ANTI JOIN {extract(spec)} later
            ON later.codsap = l.codsap AND later.file_date > l.file_date"""


BACKFILLED_SINK_ROWS = f"""
    {replay_sql(CONFORMED_LINES)}
    SELECT 'golden_records' AS table_name, stored_id, {pack_fields_sql(["codsap"], STORED_FIELDS)}
    FROM outcome
    UNION ALL {" UNION ALL ".join(map(_backfill_sql, SOURCES))}"""
