"""DuckDB SQL for the streaming jobs' final results, computed in one batch over all input."""

from crisol.queries.common_sql import (
    ALL_LINES,
    CONFORMED_LINES,
    FIELD_OWNERS,
    RECORDS,
    RECORDS_PER_CODE,
    STORED_FIELDS,
    blank,
    filled,
    pack_fields_sql,
)
from crisol.queries.landing_sql import ACCEPTED_FILES, DELIVERED_FIELDS, LINES_BY_FIELD
from crisol.queries.layout import ERP_HEADLINE, RECORD_HEADLINE
from crisol.specs import SAP

_LATEST_FIELD_EXPRS = ", ".join(
    f"arg_max({name}, (file_date, line_id)) FILTER (source = '{owner}') AS {name}"
    for name, owner in FIELD_OWNERS.items()
)
_CURRENT_FIELD_EXPRS = {name: f"coalesce(r.{name}, '')" for name in STORED_FIELDS}
_CURRENT_FIELD_EXPRS |= {
    name: f"coalesce(l.{name}, r.{name}, '')" for name in FIELD_OWNERS
}
_CURRENT_FIELD_EXPRS["codsap"] = "codsap"
_CURRENT_FIELD_EXPRS[
    "desnombreproducto"
] = """coalesce(
    web_name, nullif(nullif(r.desnombreproducto, ''), 'NA'), sap_name, r.desnombreproducto, '')"""

CURRENT_RECORDS = f"""
    WITH latest AS (
        SELECT codsap, {_LATEST_FIELD_EXPRS},
            arg_max(desnombreproducto, (file_date, line_id))
                FILTER (source = 'webRedes' AND NOT {blank("desnombreproducto")}) AS web_name,
            arg_min(desnombreproducto, (file_date, line_id))
                FILTER (source = 'sap' AND NOT {blank("desnombreproducto")}) AS sap_name
        FROM ({CONFORMED_LINES}) GROUP BY codsap)
    SELECT coalesce(stored_id, left(sha256('stream|' || codsap), 24)) AS _id, stored_id,
        {pack_fields_sql(RECORD_HEADLINE, STORED_FIELDS)}
    FROM (SELECT _id AS stored_id, {", ".join(f"{expr} AS {name}" for name, expr in _CURRENT_FIELD_EXPRS.items())}
          FROM ({RECORDS}) r FULL JOIN latest l USING (codsap))"""

LATEST_WEB_DELIVERIES = """
    SELECT * EXCLUDE (arrived_at) FROM webredes_extract
    QUALIFY codsap IS NULL OR file_date = max(file_date) OVER (PARTITION BY codsap)
    UNION ALL BY NAME
    SELECT * FROM warehouse_webredes ANTI JOIN webredes_extract USING (codsap)"""

INGESTED_FILE_COUNTS = f"""
    SELECT file_name, f.source, f.file_date, count(line_id) AS n_rows,
        count(line_id) - count(codsap) AS n_null_codes, count(DISTINCT codsap) AS n_codes,
        sum(list_count([{", ".join(DELIVERED_FIELDS)}]))::BIGINT AS n_values
    FROM ({ACCEPTED_FILES}) f LEFT JOIN ({LINES_BY_FIELD}) USING (file_name) GROUP BY ALL"""

# Omit line_id because deduplication may keep any one of the duplicates.
DISTINCT_SAP_LINES = f"""
    SELECT file_date, {pack_fields_sql(ERP_HEADLINE, SAP.fields)}
    FROM (SELECT DISTINCT file_date, {filled(SAP.fields)} FROM sap_extract)"""

HOURLY_ARRIVALS = f"""
    SELECT source, date_trunc('hour', arrived_at) AS window_start, count(*) AS n_lines,
        count(*) FILTER (arrived_at::DATE > file_date) AS n_late,
        count(*) FILTER ({blank("codsap")}) AS n_blank_codes,
        count(*) FILTER (n_records IS NULL) AS n_unknown
    FROM ({ALL_LINES}) LEFT JOIN ({RECORDS_PER_CODE}) USING (codsap) GROUP BY ALL"""

LAUNCH_READINESS = f"""
    WITH firsts AS (
        SELECT codsap, source, min(arrived_at) AS arrival
        FROM ({ALL_LINES}) ANTI JOIN golden_records USING (codsap)
        WHERE NOT {blank("codsap")} GROUP BY ALL)
    SELECT codsap, min(arrival) FILTER (source = 'sap') AS first_sap,
        min(arrival) FILTER (source = 'comunicaciones') AS first_comunicaciones,
        min(arrival) FILTER (source = 'webRedes') AS first_webredes,
        CASE WHEN count(*) = 3 THEN max(arrival) END AS ready_at,
        (epoch_us(ready_at) - epoch_us(min(arrival))) // 1000000 AS wait_seconds
    FROM firsts GROUP BY codsap"""

DELIVERY_MATCHES = f"""
    SELECT codsap, sap_date, web_date, (web_date - sap_date)::INT AS lag_days
    FROM (SELECT DISTINCT codsap, file_date AS sap_date FROM sap_extract)
    JOIN (SELECT DISTINCT codsap, file_date AS web_date FROM webredes_extract) USING (codsap)
    WHERE NOT {blank("codsap")} AND lag_days BETWEEN 0 AND 2"""
