"""DuckDB SQL for the data quality reports."""

from crisol.queries.common_sql import RECORDS, STORED_FIELDS, blank, unpivot_fields_sql

FIELD_PROFILE = f"""
    WITH cells AS (SELECT {unpivot_fields_sql(STORED_FIELDS, ("{0}", "cell"))} FROM golden_records),
    gaps AS (
        SELECT field_name, count(cells.field_name) FILTER (cell IS NULL) AS n_null,
            count(*) FILTER (cell = '') AS n_empty, count(*) FILTER (cell = 'NA') AS n_na
        FROM unnest({list(STORED_FIELDS)}) fields(field_name) LEFT JOIN cells USING (field_name)
        GROUP BY field_name),
    counted AS (SELECT *, count(*) AS n FROM cells WHERE NOT {blank("cell")} GROUP BY ALL)
    SELECT gaps.*, count(cell) AS n_distinct, coalesce(max(strlen(cell)), 0)::INT AS max_bytes,
        first(cell ORDER BY n DESC, cell) AS top_value, coalesce(max(n), 0) AS top_count
    FROM gaps LEFT JOIN counted USING (field_name) GROUP BY ALL"""

COMPLETENESS = f"""
    SELECT CASE grouping(codmarca, codcategoria) WHEN 0 THEN 'category' WHEN 1 THEN 'brand'
                ELSE 'all' END AS grain,
        codmarca, codcategoria, count(*) AS n_records, count(*) FILTER (is_named) AS n_named,
        count(*) FILTER (in_erp) AS n_erp, count(*) FILTER (in_catalogue) AS n_catalogue,
        count(*) FILTER (on_web) AS n_web,
        avg((is_named AND in_erp AND in_catalogue AND on_web)::INT) AS complete_share
    FROM (
        SELECT codmarca, codcategoria, NOT {blank("desnombreproducto")} AS is_named,
            NOT {blank("desproductosap")} AS in_erp,
            NOT {blank("desnombrearticulocatalogo")} AS in_catalogue,
            NOT {blank("deswebredes")} AS on_web
        FROM ({RECORDS}))
    GROUP BY ROLLUP (codmarca, codcategoria)"""

_IS_BARCODE = (
    "(regexp_full_match(codean13, '[0-9]{13}') AND codean13 <> '0000000000000')"
)

BARCODE_STATUSES = f"""
    SELECT _id, codean13, status,
        CASE WHEN status = 'valid'
             THEN count(DISTINCT coalesce(codsap, '')) OVER (PARTITION BY codean13) END AS n_codes
    FROM (
        SELECT *, CASE
            WHEN {blank("codean13")} THEN 'missing' WHEN NOT {_IS_BARCODE} THEN 'malformed'
            WHEN list_sum([try_cast(codean13[i] AS INT) * (3 - 2 * (i % 2)) FOR i IN range(1, 14)])
                % 10 <> 0 THEN 'bad_check' ELSE 'valid' END AS status
        FROM golden_records)"""

_LENGTH_UNIT_FACTORS = "WHEN 'MM' THEN 0.1 WHEN 'CM' THEN 1 WHEN 'M' THEN 100"
_MEASURES = {
    "length_cm": ("largo", "unidadlongitud", _LENGTH_UNIT_FACTORS),
    "width_cm": ("ancho", "unidadlongitud", _LENGTH_UNIT_FACTORS),
    "height_cm": ("alto", "unidadlongitud", _LENGTH_UNIT_FACTORS),
    "volume_cm3": (
        "volumen",
        "unidadvolumen",
        "WHEN 'CM3' THEN 1 WHEN 'ML' THEN 1 WHEN 'L' THEN 1000",
    ),
    "weight_g": ("pesobruto", "unidadpeso", "WHEN 'G' THEN 1 WHEN 'KG' THEN 1000"),
}
_PARSED_MEASURES = ", ".join(
    f"""CASE WHEN regexp_full_match(trim({value_col}, ' '), '[0-9]{{1,12}}([.,][0-9]{{1,12}})?')
        THEN nullif(try_cast(replace({value_col}, ',', '.') AS DOUBLE), 0)
            * (CASE upper(trim({unit_col}, ' ')) {factors} END)::DOUBLE END AS {name}"""
    for name, (value_col, unit_col, factors) in _MEASURES.items()
)
_UNPARSEABLE_COUNT = " + ".join(
    f"({name} IS NULL AND NOT {blank(value_col)})::INT"
    for name, (value_col, _, _) in _MEASURES.items()
)

TYPED_MEASURES = f"SELECT _id, {_PARSED_MEASURES}, {_UNPARSEABLE_COUNT} AS n_unreadable FROM golden_records"

# DuckDB computes edit distance in bytes, so first map each character in a pair to a single byte.
SIMILAR_NAMES = f"""
    WITH named AS (
        SELECT codmarca, trim(regexp_replace(upper(desproductosap), ' +', ' ', 'g'), ' ') AS title,
            count(*) AS n
        FROM golden_records WHERE NOT {blank("codmarca")} AND NOT {blank("desproductosap")}
            AND title <> ''
        GROUP BY codmarca, title),
    pairs AS MATERIALIZED (
        SELECT codmarca, a.title AS name_a, b.title AS name_b, a.n AS n_records_a,
            b.n AS n_records_b, list_distinct(string_split(name_a || name_b, '')) AS alphabet
        FROM named a JOIN named b USING (codmarca)
        WHERE a.title < b.title AND levenshtein(a.title, b.title) <= 8)
    SELECT codmarca, name_a, name_b,
        levenshtein(
            array_to_string([chr(list_position(alphabet, c)) FOR c IN split(name_a, '')], ''),
            array_to_string([chr(list_position(alphabet, c)) FOR c IN split(name_b, '')], '')
        )::INT AS distance,
        n_records_a, n_records_b
    FROM pairs WHERE distance <= 2"""

IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE keyed AS MATERIALIZED (
        SELECT _id, 'code ' || codsap AS link FROM golden_records WHERE NOT {blank("codsap")}
        UNION ALL SELECT _id, 'cuc ' || codcuc FROM golden_records WHERE NOT {blank("codcuc")}
        UNION ALL SELECT _id, 'barcode ' || codean13 FROM golden_records WHERE {_IS_BARCODE}),
    reached AS (
        SELECT _id, _id AS other FROM golden_records
        UNION
        SELECT r._id, b._id
        FROM reached r JOIN keyed a ON a._id = r.other JOIN keyed b USING (link))
    SELECT r._id, min(other) AS cluster_id, count(*) AS n_records,
        count(DISTINCT codsap) FILTER (NOT {blank("codsap")}) AS n_codes
    FROM reached r JOIN golden_records g ON g._id = r.other GROUP BY r._id"""

LABEL_CONFLICTS = """
    WITH RECURSIVE same AS MATERIALIZED (
        SELECT id_a, id_b FROM match_labels WHERE same_product
        UNION SELECT id_b, id_a FROM match_labels WHERE same_product),
    reached AS (
        SELECT id_a, id_b FROM same
        UNION SELECT r.id_a, s.id_b FROM reached r JOIN same s ON s.id_a = r.id_b),
    clusters AS (SELECT id_a, min(id_b) AS cluster_id FROM reached GROUP BY id_a),
    pairs AS (
        SELECT least(id_a, id_b) AS id_a, greatest(id_a, id_b) AS id_b,
            count(*) FILTER (same_product) AS n_same,
            count(*) FILTER (NOT same_product) AS n_different
        FROM match_labels GROUP BY 1, 2)
    SELECT pairs.*, CASE WHEN n_same > 0 THEN 'direct' ELSE 'chain' END AS contradiction, cluster_id
    FROM pairs JOIN reached USING (id_a, id_b) JOIN clusters USING (id_a)
    WHERE n_different > 0 AND id_a <> id_b"""
