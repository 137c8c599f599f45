"""Names of product fields and internal metadata columns."""


def numbered(prefix: str, count: int) -> tuple[str, ...]:
    """Return the field names ``<prefix>001`` through ``<prefix><count>``."""
    return tuple(f"{prefix}{index:03d}" for index in range(1, count + 1))


CODE = "codsap"
PRODUCT_NAME = "desnombreproducto"
ERP_NAME = "desproductosap"
WEB_NAME = "desnombreproductowebredes"

RECORD_ID = "_id"
ORIGIN = "_origin"

# Internal columns: metadata persisted with each record, and temporary columns added by jobs.
# Every other column is a product field, even if it starts with an underscore.
_STORED_COLUMNS = (
    RECORD_ID,
    ORIGIN,
    "_added_from",
    "_as_of",
    "_bucket",
    "_n_records",
    "_write",
)
_TEMP_COLUMNS = """
    _added _copies _flag _key _line_id _met _metadata _n_held _position _purged _salt _salts
    _bits _word_no
""".split()
_RESERVED_COLUMNS = frozenset([*_STORED_COLUMNS, *_TEMP_COLUMNS])
_RESERVED_PREFIXES = ("_hot_", "_mark_", "_patch_")

# The comma is the header delimiter, so no source column name can end with it.
_ESCAPE = ","

# Sort key for extract lines; higher values are more recent.
LINE_ORDER = ("file_date", "line_id")

VIDEO_LINKS = numbered("deslinkvideo", 5)
VIDEO_IDS = numbered("deslinkvideoid", 5)
STEP_TITLES = numbered("destitulopaso", 4)
STEP_TEXTS = numbered("despaso", 4)

# Legacy fields that exist in older documents but are no longer sent by any source.
RETIRED_FIELDS = ("codinsertado", "desproducto")

# The columns of the ERP's file, in file order.
SAP_FIELDS = tuple("""
    codsap desproductosap desgrupoarticulo unidadmedidabase codproducto codgrupoarticulo
    codunidadnegocio codjerq01 codmarca desmarca codigonegocio desnegocio codatributo1
    desatributo1 codatributo2 desatributo2 codatributo3 desatributo3 peticionborrado tipoean
    codean13 codcuc descripcioncuc codcuctono descripcioncuctono codlinea deslinea codjerq02
    desjerq02 codcategoria descategoria codsubcategoria dessubcategoria codtipo destipo
    codsubtipo dessubtipo codproductogenerico desproductogenerico codproductosupergenerico
    desproductosupergenerico largo ancho volumen pesobruto alto unidadlongitud unidadvolumen
    unidadpeso codclasemkt aplicacionlugaruso beneficio descaracteristicabulk edadobjetivo
    familiafragancia gama grupoproductoac mercado presentacionenvase sexo sexoedadobjetivo
    teoriacolor tipoestuche tipopielcabello tipoproducto contenidoneto umcontenido
    acabadoaccessorios acabadocajareloj acabadoluna adicional caracteristicastirasasas
    caracteristicasbijouterie cierrecomplementos clasificacionproductos colorcorrea colorluna
    colormarco colortono colortonocajareloj detallecaja detalleespecifi detalleproducto
    detallesuela detallebrazo detallemarcolentes dialacabado colorreloj disenocomplementos
    tipoestampado estiloaccesorio estiloropa formacaja grosorbrazo grupoproductoshogar
    insumocajareloj insumomaterialprimario insumocomplementario materialcajareloj modelolentes
    niveles nombregenericoaccesorio nombregenerico ocasionusoaccesorio ocasionusoropa
    origenaccesorio tipoplaneacion posicionamiento presentacionforma rotulosfila
    subtipoprodhogar subtipoprodcomplementos tallatamano tema tematico tipoluna tipomaterial
    tipomaterialropacalzado tipomaterialbrazolente tipotirasasas tipologiareloj tirasasas
    versatilidad
    """.split())

# The columns of the catalogue team's file, in file order.
COMUNICACIONES_FIELDS = tuple("""
    codsap desnombreelementocatalogo desnombrearticulocatalogo descapacidadcatalogo
    destallamedidacatalogo desbeneficiosslogancatalogo desnombrefantasiacatalogo
    descapacidadcatalogo001 descapacidadcatalogo002 desfamiliaolfativacatalogo
    desnombrelineacatalogo descomentarioscatalogo desmaestrocatalogo destipoproductocatalogo
    deshistoriaolfativatextoaprobado desmodousotextoaprobado destecnologiatextoaprobado
    desbeneficioprincipal desdisclaimerbeneficioprincipal desbeneficiosecundario001
    desdisclaimersecundario001 desbeneficiosecundario002 desdisclaimersecundario002
    desbeneficiosecundario003 desdisclaimersecundario003 desbeneficiosecundario004
    desdisclaimersecundario004 desbeneficiosecundario005 desdisclaimersecundario005
    desmaterialmedidacatalogo
    """.split())

# The columns of the web team's file, in file order.
WEBREDES_FIELDS = tuple("""
    codsap codcategoriawebredes desnombreproductowebredes deswebredes desdescubremas001
    desdescubremas002 desdescubremas003 destitulodescubremas001 destitulodescubremas002
    destitulodescubremas003 destitulotip001 destitulotip002 destitulotip003 destitulotip004
    destip001 destip002 destip003 destip004 deslinkvideo001 deslinkvideo002 deslinkvideo003
    deslinkvideo004 deslinkvideo005 desnombrecategoriawebredes desresumen desimagen001
    desimagen002 desimagen003 desimagen004 destextovideo001 destextovideo002 destextovideo003
    destextovideo004 destextovideo005 desnombrearchivovideo001 desnombrearchivovideo002
    desnombrearchivovideo003 desnombrearchivovideo004 desnombrearchivovideo005 descolorrgb
    despalabrasclave destituloperfumista001 destituloperfumista002 desperfumista001
    desperfumista002 destitulogeneralpasoapaso desvarianttype desdefaultvariant despaso001
    despaso002 despaso003 despaso004
    """.split())


def is_internal_column(column: str) -> bool:
    """Return whether a column is reserved for internal use rather than a product field."""
    return (
        column in _RESERVED_COLUMNS
        or column.startswith(_RESERVED_PREFIXES)
        and column[-1] != _ESCAPE
    )


def get_product_fields(columns: list[str]) -> list[str]:
    """Return the product field columns of a stored record."""
    return [column for column in columns if not is_internal_column(column)]


def get_internal_columns(columns: list[str]) -> list[str]:
    """Return the distinct internal columns of a stored record."""
    return [column for column in dict.fromkeys(columns) if is_internal_column(column)]


def escape_field_name(field: str) -> str:
    """Return the column name for a field, escaping it if the name is reserved."""
    return field + _ESCAPE if is_internal_column(field) else field


def unescape_field_name(column: str) -> str:
    """Return the original source field name for a column."""
    return column.removesuffix(_ESCAPE)
