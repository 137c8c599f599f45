"""DuckDB reference SQL for the dry runs."""

from itertools import permutations

from crisol.fields import STEP_TITLES
from crisol.queries.common_sql import (
    ALL_LINES,
    CONFORMED_LINES,
    FIRST_DATE,
    FIELD_OWNERS,
    RECORDS,
    RECORDS_PER_CODE,
    STORED_FIELDS,
    blank,
    conform_sql,
    extract,
    union_per_source,
    replay_sql,
    source_rank,
    unpivot_fields_sql,
)
from crisol.specs import SOURCES, SourceSpec

LINES_TO_INSERT = f"""
    SELECT source, line_id, file_date, codsap, desnombreproducto
    FROM ({CONFORMED_LINES}) ANTI JOIN ({RECORDS_PER_CODE}) USING (codsap)"""

LINE_RECORD_PAIRS = f"""
    SELECT source, line_id, _id, file_date, codsap,
        r.desnombreproducto AS old_name, l.desnombreproducto AS new_name,
        CASE WHEN source = 'sap' AND {blank("old_name")} THEN new_name
             WHEN source = 'webRedes' AND NOT {blank("new_name")} THEN new_name
             ELSE old_name END AS merged_name,
        line_id = max(line_id) OVER (PARTITION BY source, file_date, codsap) AS wins
    FROM ({CONFORMED_LINES}) l JOIN ({RECORDS}) r USING (codsap)"""

FANOUT = f"""
    SELECT source, file_date, codsap, n_lines, n_records, n_lines * n_records AS n_pairs,
        n_pairs / sum(n_pairs) OVER (PARTITION BY source, file_date) AS pair_share
    FROM (SELECT source, file_date, codsap, count(*) AS n_lines FROM ({ALL_LINES}) GROUP BY ALL)
    JOIN ({RECORDS_PER_CODE}) USING (codsap)
    QUALIFY n_pairs > 1"""


def _update_impact_sql(spec: SourceSpec) -> str:
    fields = [
        name
        for name in (*spec.fields, *STEP_TITLES)
        if FIELD_OWNERS.get(name) == spec.name
    ]
    return f"""
        WITH latest AS (
            SELECT * FROM ({conform_sql(spec, extract(spec))}) QUALIFY
            row_number() OVER (PARTITION BY codsap ORDER BY file_date DESC, line_id DESC) = 1),
        cells AS (
            SELECT {unpivot_fields_sql(fields, ("r.{0}", "was"), ("l.{0}", "becomes"))}
            FROM ({RECORDS}) r JOIN latest l USING (codsap))
        SELECT field_name,
            count(*) FILTER (was = becomes) AS n_same,
            count(*) FILTER (was <> '' AND becomes = '') AS n_erased,
            count(*) FILTER (was = '' AND becomes <> '') AS n_filled,
            count(*) FILTER (was <> becomes AND was <> '' AND becomes <> '') AS n_replaced
        FROM (SELECT {unpivot_fields_sql(fields)}) LEFT JOIN cells USING (field_name) GROUP BY field_name"""


UPDATE_IMPACT = union_per_source(_update_impact_sql)

_NORMALISED_CODE = (
    r"ltrim(regexp_replace(trim(codsap, ' '), '\.0$', ''), '0') AS normal"
)

NEAR_MISSES = f"""
    WITH stored AS (SELECT *, {_NORMALISED_CODE} FROM ({RECORDS_PER_CODE})),
    incoming AS (
        SELECT source, codsap, {_NORMALISED_CODE}, count(*) AS n_lines
        FROM ({ALL_LINES}) ANTI JOIN stored USING (codsap) GROUP BY ALL)
    SELECT source, i.codsap, s.codsap AS golden_codsap, n_lines, n_records
    FROM incoming i JOIN stored s USING (normal) WHERE normal <> ''"""


def _outcome_per_code(order: tuple[SourceSpec, ...]) -> str:
    lines = f"SELECT * FROM ({CONFORMED_LINES}) WHERE file_date = {FIRST_DATE}"
    return f"""({replay_sql(lines, order=source_rank(order))}
        SELECT codsap, list_sort(list([{", ".join(STORED_FIELDS)}])) AS records,
            list_sort(list(DISTINCT desnombreproducto)) AS product_names
        FROM outcome GROUP BY codsap)"""


ORDER_SENSITIVE_CODES = f"""
    SELECT codsap, count(DISTINCT records)::INT AS n_outcomes, min(len(records)) AS min_records,
        max(len(records)) AS max_records, count(DISTINCT product_names) > 1 AS name_differs
    FROM ({" UNION ALL ".join(map(_outcome_per_code, permutations(SOURCES)))})
    GROUP BY codsap HAVING n_outcomes > 1"""
