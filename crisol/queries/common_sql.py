"""SQL fragments shared by the DuckDB reference queries."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from crisol.fields import (
    RETIRED_FIELDS,
    STEP_TEXTS,
    STEP_TITLES,
    VIDEO_IDS,
    VIDEO_LINKS,
)
from crisol.functions.derived import VIDEO_LINK_PATTERN
from crisol.queries.layout import other_fields
from crisol.specs import (
    COMUNICACIONES,
    GOLDEN_FIELDS,
    SAP,
    SOURCES,
    WEBREDES,
    SourceSpec,
)

STORED_FIELDS = (*GOLDEN_FIELDS, *RETIRED_FIELDS)


def blank(value: str) -> str:
    return f"coalesce({value}, '') IN ('', 'NA')"


def format_per_field(
    template: str, fields: Iterable[str], separator: str = ", "
) -> str:
    """Substitute each field for ``{0}`` in ``template`` and join the results."""
    return separator.join(template.format(name) for name in fields)


def filled(fields: Iterable[str]) -> str:
    return format_per_field("coalesce({0}, '') AS {0}", fields)


def pack_fields_sql(main_fields: Sequence[str], fields: Iterable[str]) -> str:
    return f"{', '.join(main_fields)}, [{', '.join(other_fields(fields, main_fields))}] AS other_fields"


def unpivot_fields_sql(fields: Sequence[str], *columns: tuple[str, str]) -> str:
    """Build a select list that unpivots ``fields`` into one row per field.

    Selects ``field_name`` plus one column for each ``(template, alias)`` pair in ``columns``.
    """
    projections = [("'{0}'", "field_name"), *columns]
    return ", ".join(
        f"unnest([{format_per_field(template, fields)}]) AS {name}"
        for template, name in projections
    )


def union_per_source(
    build_query: Callable[[SourceSpec], str], specs: Iterable[SourceSpec] = SOURCES
) -> str:
    """Union one query per source, with ``source`` as the first column."""
    return " UNION ALL BY NAME ".join(
        f"SELECT '{spec.name}' AS source, * FROM ({build_query(spec)})"
        for spec in specs
    )


def extract(spec: SourceSpec) -> str:
    return f"{spec.name.lower()}_extract"


def video_id(link: str) -> str:
    return f"coalesce(nullif(regexp_extract({link}, '{VIDEO_LINK_PATTERN}', 1), ''), {link})"


# These expressions assume nulls have already been replaced with ''.
DERIVED_EXPRESSIONS = {
    SAP: {
        "id": "desgrupoarticulo || ' - ' || codsap || ' - ' || desproductosap",
        "desnombreproducto": "desproductosap",
    },
    COMUNICACIONES: {
        "tallaprevia": "coalesce(nullif(regexp_extract(destallamedidacatalogo, '(?s)Medidas.*'),"
        " ''), destallamedidacatalogo)"
    },
    WEBREDES: {
        "desnombreproducto": "desnombreproductowebredes",
        **dict(zip(VIDEO_IDS, map(video_id, VIDEO_LINKS))),
        **dict.fromkeys(STEP_TITLES + STEP_TEXTS, "''"),
    },
}


def conform_sql(spec: SourceSpec, lines: str, extra_fields: Iterable[str] = ()) -> str:
    """Build a query that conforms one source's lines to the stored schema."""
    expressions = {
        name: name if name in spec.fields else "''" for name in STORED_FIELDS
    } | DERIVED_EXPRESSIONS[spec]
    expressions |= {
        name: name if name in spec.fields else "''" for name in extra_fields
    }
    return f"""
        SELECT line_id, file_date, {", ".join(f"{sql} AS {name}" for name, sql in expressions.items())}
        FROM (SELECT line_id, file_date, {filled(spec.fields)} FROM {lines})"""


# Maps each field to the source whose lines overwrite it.
FIELD_OWNERS = {
    name: spec.name
    for spec in SOURCES
    for name in (*spec.fields, *DERIVED_EXPRESSIONS[spec])
    if name in STORED_FIELDS
    and name not in ("codsap", "desnombreproducto", "desnombreproductowebredes")
}

CONFORMED_LINES = union_per_source(lambda spec: conform_sql(spec, extract(spec)))

ALL_LINES = union_per_source(
    lambda spec: f"SELECT line_id, file_date, arrived_at, {filled(['codsap'])} FROM {extract(spec)}"
)

RECORDS = f"SELECT _id, {filled(STORED_FIELDS)} FROM golden_records"

RECORDS_PER_CODE = "SELECT coalesce(codsap, '') AS codsap, count(*) AS n_records FROM golden_records GROUP BY 1"

FIRST_DATE = f"(SELECT min(file_date) FROM ({ALL_LINES}))"


def source_rank(order: Iterable[SourceSpec] = SOURCES) -> str:
    return f"list_position({[spec.name for spec in order]}, source)"


def replay_sql(
    lines: str,
    stored: str = RECORDS,
    order: str = f"file_date, {source_rank()}",
    owners: Mapping[str, str] = FIELD_OWNERS,
) -> str:
    """Build a ``WITH`` clause that upserts conformed lines into stored records, file by file.

    Its CTEs include ``files`` (numbered by ``step``), ``states`` (the records after each step) and
    ``outcome`` (the records after the final step).
    """
    update_expressions = {
        name: f"CASE WHEN w.source = '{owner}' THEN w.{name} ELSE s.{name} END"
        for name, owner in owners.items()
    }
    update_expressions["desnombreproducto"] = f"""CASE
        WHEN w.source = 'sap' AND {blank("s.desnombreproducto")} THEN w.desnombreproducto
        WHEN w.source = 'webRedes' AND NOT {blank("w.desnombreproducto")} THEN w.desnombreproducto
        ELSE s.desnombreproducto END"""
    field_names = list(dict.fromkeys([*STORED_FIELDS, *owners]))
    select_list = ", ".join(field_names)
    return f"""
    WITH RECURSIVE
    stored AS MATERIALIZED ({stored}),
    lines AS MATERIALIZED (SELECT dense_rank() OVER (ORDER BY {order}) AS step, * FROM ({lines})),
    files AS (SELECT step, source, file_date, count(*) AS n_lines FROM lines GROUP BY ALL),
    winners AS MATERIALIZED (
        SELECT * FROM lines QUALIFY line_id = max(line_id) OVER (PARTITION BY step, codsap)),
    inserts AS MATERIALIZED (
        SELECT * FROM lines WHERE codsap NOT IN (SELECT codsap FROM stored)
        QUALIFY step = min(step) OVER (PARTITION BY codsap)),
    births AS (
        SELECT 0::BIGINT AS step, _id, _id AS stored_id, {select_list} FROM stored
        UNION ALL
        SELECT step, left(sha256(concat_ws(
            '|', source || '-' || strftime(file_date, '%Y%m%d'), line_id, codsap)), 24),
            NULL, {select_list}
        FROM inserts),
    states AS (
        SELECT * FROM births
        UNION ALL
        SELECT s.step + 1, s._id, s.stored_id,
            {", ".join(update_expressions.get(name, f"s.{name}") for name in field_names)}
        FROM states s LEFT JOIN winners w ON w.step = s.step + 1 AND w.codsap = s.codsap
        WHERE s.step < (SELECT count(*) FROM files)),
    outcome AS (SELECT * FROM states WHERE step = (SELECT count(*) FROM files))"""
