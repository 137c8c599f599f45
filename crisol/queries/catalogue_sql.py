"""DuckDB reference SQL for the hierarchy and content queries."""

from crisol.fields import VIDEO_IDS, VIDEO_LINKS
from crisol.functions.derived import VIDEO_LINK_PATTERN
from crisol.operators.content import BENEFITS, CONTENT_FAMILIES, IMAGES
from crisol.operators.hierarchy import DIMENSIONS, INHERITED_FIELDS, PARENT_FIELDS
from crisol.queries.common_sql import blank, unpivot_fields_sql

DIMENSION_MEMBERS = " UNION ALL ".join(f"""
    SELECT '{name}' AS dimension, dim_code,
        first(title ORDER BY n DESC, title) FILTER (NOT {blank("title")}) AS dim_label,
        count(*) FILTER (NOT {blank("title")}) AS n_labels, sum(n)::BIGINT AS n_records
    FROM (SELECT cod{name} AS dim_code, des{name} AS title, count(*) AS n
          FROM golden_records GROUP BY ALL)
    WHERE NOT {blank("dim_code")} GROUP BY dim_code""" for name in DIMENSIONS)

PARENT_CONFLICTS = " UNION ALL ".join(f"""
    SELECT _id, '{child}' AS child_field, child_code, found_parent,
        first(found_parent) OVER (PARTITION BY child_code ORDER BY n_found DESC, found_parent)
            AS usual_parent,
        n_found, max(n_found) OVER (PARTITION BY child_code) AS n_usual
    FROM (SELECT _id, {child} AS child_code, {parent} AS found_parent,
              count(*) OVER (PARTITION BY {child}, {parent}) AS n_found
          FROM golden_records WHERE NOT {blank(child)} AND NOT {blank(parent)})
    QUALIFY found_parent <> usual_parent""" for child, parent in PARENT_FIELDS.items())

# Pair each product with itself and all its ancestors. Stop at the root or when a cycle is detected.
_ANCESTORS = f"""
    WITH RECURSIVE products AS MATERIALIZED (
        SELECT codsap, codproductogenerico AS generic, {", ".join(INHERITED_FIELDS)}
        FROM golden_records WHERE NOT {blank("codsap")}
        QUALIFY _id = min(_id) OVER (PARTITION BY codsap)),
    parents AS MATERIALIZED (
        SELECT codsap AS ancestor, generic AS parent FROM products
        WHERE generic <> codsap AND generic IN (SELECT codsap FROM products)),
    ancestors AS (
        SELECT codsap, codsap AS ancestor, 0 AS steps, [codsap] AS visited FROM products
        UNION ALL
        SELECT codsap, parent, steps + 1, list_append(visited, parent)
        FROM ancestors JOIN parents USING (ancestor) WHERE NOT list_contains(visited, parent))"""

GENERIC_ROOTS = f"""
    {_ANCESTORS},
    roots AS (SELECT * FROM ancestors ANTI JOIN parents USING (ancestor))
    SELECT p.codsap, ancestor AS root_codsap, steps AS depth,
        CASE WHEN ancestor IS NULL THEN 'cycle'
             WHEN NOT {blank("top.generic")} AND top.generic <> top.codsap THEN 'dangling'
             ELSE 'rooted' END AS status
    FROM products p LEFT JOIN roots r ON r.codsap = p.codsap
    LEFT JOIN products top ON top.codsap = ancestor"""

INHERITED_VALUES = f"""
    {_ANCESTORS},
    cells AS (SELECT codsap, {unpivot_fields_sql(INHERITED_FIELDS, ("{0}", "cell"))} FROM products),
    nearest AS (
        SELECT a.codsap, field_name, cell AS inherited_value, ancestor, steps
        FROM ancestors a JOIN cells c ON c.codsap = ancestor WHERE NOT {blank("cell")}
        QUALIFY steps = min(steps) OVER (PARTITION BY a.codsap, field_name))
    SELECT codsap, field_name, inherited_value, ancestor AS from_codsap, steps AS n_steps
    FROM cells LEFT JOIN nearest USING (codsap, field_name) WHERE {blank("cell")}"""

_SLOTS = " UNION ALL ".join(
    f"""SELECT _id, '{family}' AS family, {slot} AS slot,
            coalesce(destitulo{family}00{slot}, '') AS title,
            coalesce(des{family}00{slot}, '') AS body FROM golden_records"""
    for family, count in CONTENT_FAMILIES.items()
    for slot in range(1, count + 1)
)

CONTENT_BLOCKS = f"""
    SELECT _id, family, slot,
        (row_number() OVER (PARTITION BY _id, family ORDER BY slot))::INT AS block_no, title, body
    FROM ({_SLOTS}) WHERE title <> '' OR body <> ''"""

VIDEO_USAGE = f"""
    SELECT CASE WHEN recognised THEN regexp_extract(link, '{VIDEO_LINK_PATTERN}', 1) ELSE link END
            AS video_id,
        recognised, count(*) AS n_uses, count(DISTINCT link) AS n_links,
        count(DISTINCT coalesce(codsap, '')) AS n_codes
    FROM (SELECT *, regexp_matches(link, '{VIDEO_LINK_PATTERN}') AS recognised
          FROM (SELECT codsap, unnest([{", ".join(VIDEO_LINKS)}]) AS link FROM webredes_extract))
    WHERE link <> '' GROUP BY ALL"""


def _non_blank_values(fields: tuple[str, ...]) -> str:
    return f"[v FOR v IN [{', '.join(fields)}] IF NOT {blank('v')}]"


SHOP_DOCUMENTS = f"""
    SELECT codsap, _id, desnombreproducto AS product_name,
        CASE WHEN NOT {blank("desmarca")} THEN desmarca END AS brand,
        {_non_blank_values(IMAGES)} AS images, {_non_blank_values(VIDEO_IDS)} AS videos,
        {_non_blank_values(BENEFITS)} AS benefits
    FROM golden_records WHERE NOT {blank("codsap")} AND NOT {blank("desnombreproducto")}
    QUALIFY _id = min(_id) OVER (PARTITION BY codsap)"""
