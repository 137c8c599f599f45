"""DuckDB reference SQL for the schema conformance queries."""

from crisol.queries.common_sql import (
    STORED_FIELDS,
    conform_sql,
    format_per_field,
    extract,
    filled,
    pack_fields_sql,
)
from crisol.queries.layout import RECORD_HEADLINE
from crisol.specs import COMUNICACIONES, GOLDEN_FIELDS, SAP, WEBREDES, SourceSpec


def _conformed_lines(spec: SourceSpec, *excluded_fields: str) -> str:
    select_list = pack_fields_sql(
        RECORD_HEADLINE, set(GOLDEN_FIELDS).difference(excluded_fields)
    )
    return f"SELECT line_id, file_date, {select_list} FROM ({conform_sql(spec, extract(spec))})"


SAP_LINES = _conformed_lines(SAP, "deslinkvideo004", "deslinkvideo005")

COMUNICACIONES_LINES = _conformed_lines(
    COMUNICACIONES, "deslinkvideo004", "deslinkvideo005"
)

WEBREDES_LINES = _conformed_lines(WEBREDES)

COMPLETED_RECORDS = f"""
    SELECT _id, n_added, {pack_fields_sql(RECORD_HEADLINE, STORED_FIELDS)}
    FROM (
        SELECT _id, list_sum([{format_per_field("({0} IS NULL)::INT", STORED_FIELDS)}])::INT AS n_added,
            {filled(STORED_FIELDS)}
        FROM golden_records)"""
