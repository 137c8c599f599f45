"""DuckDB SQL for drop folder validation and loads, run directly on the archived text."""

from crisol.queries.common_sql import (
    STORED_FIELDS,
    conform_sql,
    format_per_field,
    pack_fields_sql,
    union_per_source,
    source_rank,
)
from crisol.queries.layout import RAW_HEADLINE
from crisol.queries.master_sql import records_after
from crisol.specs import SOURCES, SourceSpec

_FILES = rf"""
    SELECT *, CASE WHEN source IS NULL THEN 'ignored' WHEN missing_fields = '' THEN 'accepted'
                   ELSE 'rejected' END AS status
    FROM (
        SELECT file_name, source, CASE WHEN source IS NOT NULL THEN day END AS file_date, heads,
            array_to_string(list_sort(
                [f FOR f IN fields IF len([h FOR h IN heads IF h = f]) <> 1]
            ), ',') AS missing_fields,
            CASE WHEN source IS NOT NULL THEN array_to_string(list_sort(list_distinct(
                [h FOR h IN heads IF NOT list_contains(fields, h)])), ',') END AS extra_fields
        FROM (
            SELECT file_name, coalesce(string_split(lower(header), ','), []) AS heads,
                try_strptime(regexp_extract(file_name, '-(\d{{8}})\.csv$', 1), '%Y%m%d')::DATE
                    AS day
            FROM landing_files)
        LEFT JOIN ({union_per_source(lambda spec: f"SELECT {list(spec.fields)} AS fields")})
            ON file_name = source || '-' || strftime(day, '%Y%m%d') || '.csv')"""

ACCEPTED_FILES = f"SELECT * FROM ({_FILES}) WHERE status = 'accepted'"

_RAW_CELLS = (
    r"""regexp_extract_all(',' || line_text, '(?s),((?:"(?:[^"\\]|\\.?)*)?[^,]*)', 1)"""
)

_SPLIT_LINES = rf"""
    SELECT *, [nullif(CASE WHEN c LIKE '"%' THEN regexp_replace(
                   regexp_extract(c, '(?s)^"((?:[^"\\]|\\.?)*)', 1), '\\(["\\])', '\1', 'g')
               ELSE c END, '') FOR c IN {_RAW_CELLS}] AS cells,
        1 + row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no
    FROM landing_lines JOIN ({ACCEPTED_FILES}) USING (file_name)
    QUALIFY trim(line_text, ' ') <> ''"""


def _parsed_lines(spec: SourceSpec, line_id: str = "line_id") -> str:
    return f"""
        SELECT {line_id} AS line_id, file_name, file_date,
            {format_per_field("cells[list_position(heads, '{0}')] AS {0}", spec.fields)}
        FROM ({_SPLIT_LINES}) WHERE source = '{spec.name}'"""


DELIVERED_FIELDS = list(dict.fromkeys(name for spec in SOURCES for name in spec.fields))

LINES_BY_FIELD = union_per_source(_parsed_lines)

HEADER_CHECK_RESULTS = f"""
    SELECT file_name, source, file_date, status, missing_fields, extra_fields,
        (SELECT count(*) FROM landing_lines l WHERE l.file_name = f.file_name) AS n_lines
    FROM ({_FILES}) f"""

MALFORMED_LINES = rf"""
    SELECT line_id, file_name,
        CASE WHEN regexp_full_match(cells[-1], '(?s)"(?:[^"\\]|\\.)*\\?') THEN 'open_quote'
             WHEN len(cells) < n_expected THEN 'too_few'
             WHEN len(cells) > n_expected THEN 'too_many' END AS problem,
        len(cells)::INT AS n_cells, n_expected
    FROM (
        SELECT *, {_RAW_CELLS} AS cells, len(string_split(header, ','))::INT AS n_expected
        FROM landing_lines JOIN landing_files USING (file_name)
        WHERE header IS NOT NULL AND trim(line_text, ' ') <> '')
    WHERE problem IS NOT NULL"""

PARSED_LINES = f"""
    SELECT line_id, source, file_date, {pack_fields_sql(RAW_HEADLINE, DELIVERED_FIELDS)}
    FROM ({LINES_BY_FIELD})"""

RECORDS_AFTER_DROP_FOLDER = records_after(
    union_per_source(
        lambda spec: conform_sql(spec, f"({_parsed_lines(spec, 'line_no')})")
    )
)

NEW_FIELD_VALUES = f"""
    WITH new_fields AS (
        SELECT file_name, field_name
        FROM (SELECT file_name, unnest(heads) AS field_name FROM ({ACCEPTED_FILES}))
        WHERE NOT list_contains({["", "_id", *STORED_FIELDS, *DELIVERED_FIELDS]}, field_name)
        GROUP BY ALL HAVING count(*) = 1),
    latest AS (
        SELECT coalesce(cells[list_position(heads, 'codsap')], '') AS code, field_name,
            cells[list_position(heads, field_name)] AS field_value, line_id
        FROM ({_SPLIT_LINES}) JOIN new_fields USING (file_name)
        QUALIFY row_number() OVER (PARTITION BY code, field_name
                                   ORDER BY file_date DESC, {source_rank()} DESC, line_id DESC) = 1)
    SELECT _id, field_name, coalesce(field_value, '') AS field_value, line_id
    FROM (SELECT _id, coalesce(codsap, '') AS code,
              unnest((SELECT list(DISTINCT field_name) FROM new_fields)) AS field_name
          FROM golden_records)
    LEFT JOIN latest USING (code, field_name)"""
