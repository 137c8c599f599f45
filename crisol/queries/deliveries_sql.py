"""DuckDB reference SQL for the delivery reports."""

from crisol.queries.common_sql import (
    ALL_LINES,
    RECORDS_PER_CODE,
    blank,
    format_per_field,
    extract,
    filled,
    union_per_source,
    unpivot_fields_sql,
)

CALENDAR = f"""
    WITH lines AS ({ALL_LINES}),
    days AS (
        SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE
            AS file_date FROM lines)
    SELECT source, file_date, source || '-' || strftime(file_date, '%Y%m%d') || '.csv' AS file_name,
        count(line_id) > 0 AS present, count(line_id) AS n_lines, count(DISTINCT codsap) AS n_codes,
        count(*) FILTER (arrived_at::DATE > file_date) AS n_late, max(arrived_at) AS last_arrival
    FROM (SELECT unnest(['sap', 'comunicaciones', 'webRedes']) AS source, file_date FROM days)
    LEFT JOIN lines USING (source, file_date)
    GROUP BY source, file_date"""

FIRST_LINES = union_per_source(lambda spec: f"""
        SELECT file_date, (row_number() OVER (PARTITION BY file_date ORDER BY line_id))::INT
            AS line_rank, line_id, codsap, {spec.name_field} AS raw_name
        FROM {extract(spec)} QUALIFY line_rank <= 20""")

COVERAGE = f"""
    WITH lines AS ({ALL_LINES})
    SELECT codsap, coalesce(any_value(n_records), 0) AS n_records,
        max(file_date) FILTER (source = 'sap') AS last_sap,
        max(file_date) FILTER (source = 'comunicaciones') AS last_comunicaciones,
        max(file_date) FILTER (source = 'webRedes') AS last_webredes,
        count(DISTINCT source)::INT AS n_sources,
        ((SELECT max(file_date) FROM lines) - max(file_date))::INT AS days_silent
    FROM lines FULL JOIN ({RECORDS_PER_CODE}) USING (codsap) GROUP BY codsap"""

FILL_DRIFT = union_per_source(lambda spec: f"""
        SELECT *, n_filled / n_lines AS fill_rate, lag(n_filled / n_lines) OVER w AS previous_rate,
            coalesce(2 * n_filled * lag(n_lines) OVER w < lag(n_filled) OVER w * n_lines, false)
                AS alert
        FROM (
            SELECT file_date, field_name, count(*) AS n_lines,
                count(*) FILTER (NOT {blank("cell")}) AS n_filled
            FROM (SELECT file_date, {unpivot_fields_sql(spec.fields, ("{0}", "cell"))} FROM {extract(spec)})
            GROUP BY ALL)
        WINDOW w AS (PARTITION BY field_name ORDER BY file_date)""")

KEY_CONFLICTS = union_per_source(lambda spec: f"""
        SELECT file_date, codsap, count(*) AS n_lines,
            count(DISTINCT [{", ".join(spec.fields)}]) AS n_variants,
            max(line_id) AS winning_line_id,
            concat_ws(',',
                {format_per_field("CASE WHEN min({0}) <> max({0}) THEN '{0}' END", sorted(spec.fields))})
                AS conflict_fields
        FROM (SELECT line_id, file_date, {filled(spec.fields)} FROM {extract(spec)})
        GROUP BY file_date, codsap HAVING count(*) > 1""")
