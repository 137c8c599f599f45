"""DuckDB SQL for the maintenance jobs."""

from crisol.fields import VIDEO_IDS
from crisol.queries.common_sql import (
    DERIVED_EXPRESSIONS,
    RECORDS,
    STORED_FIELDS,
    blank,
    format_per_field,
    pack_fields_sql,
)
from crisol.queries.layout import RECORD_HEADLINE
from crisol.specs import COMUNICACIONES, SAP, WEBREDES

CONSOLIDATED_RECORDS = f"""
    SELECT survivor AS _id, n_records, {pack_fields_sql(RECORD_HEADLINE, STORED_FIELDS)}
    FROM (
        SELECT min(_id) AS survivor, count(*) AS n_records,
            {format_per_field("arg_min({0}, ({0} IN ('', 'NA'), _id)) AS {0}", STORED_FIELDS)}
        FROM ({RECORDS}) r GROUP BY r.codsap, CASE WHEN {blank("r.codsap")} THEN _id END)"""

DELETION_DECISIONS = f"""
    WITH latest AS (
        SELECT codsap, line_id, peticionborrado FROM sap_extract WHERE NOT {blank("codsap")}
        QUALIFY row_number() OVER (PARTITION BY codsap ORDER BY file_date DESC, line_id DESC) = 1)
    SELECT _id, r.codsap,
        coalesce(CASE WHEN line_id IS NULL THEN r.peticionborrado ELSE l.peticionborrado END
                 IN ('X', 'x'), false) AS purged,
        line_id
    FROM golden_records r LEFT JOIN latest l ON l.codsap = r.codsap"""

_RECOMPUTED_FIELD_EXPRS = {
    "id": f"""CASE WHEN id <> '' OR desgrupoarticulo <> '' OR desproductosap <> ''
              THEN {DERIVED_EXPRESSIONS[SAP]["id"]} ELSE id END""",
    **DERIVED_EXPRESSIONS[COMUNICACIONES],
    **{name: DERIVED_EXPRESSIONS[WEBREDES][name] for name in VIDEO_IDS},
}

STALE_DERIVED_VALUES = " UNION ALL ".join(
    f"""SELECT _id, '{name}' AS field_name, {name} AS old_value, {expr} AS new_value
        FROM ({RECORDS}) WHERE old_value <> new_value"""
    for name, expr in _RECOMPUTED_FIELD_EXPRS.items()
)
