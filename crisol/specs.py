"""Source schemas and the survivorship rules for merging each source into the golden records."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame

from crisol import fields
from crisol.fields import CODE, ERP_NAME, PRODUCT_NAME, WEB_NAME, numbered
from crisol.functions.derived import composite_id, size_suffix, unchanged, video_id
from crisol.functions.survivorship import Rule
from crisol.functions.values import text

# The declared width, in bytes, of the warehouse's long text columns.
LONG_TEXT_BYTES = 1500


@dataclass(frozen=True)
class Derivation:
    """A field derived from other fields of the same row. Null inputs are treated as ``''``."""

    function: Callable[..., Column]
    inputs: tuple[str, ...]

    def column(self) -> Column:
        return self.function(*map(text, self.inputs))


@dataclass(frozen=True, eq=False)
class SourceSpec:
    """Specification of a product data source. Equality and hashing use only the name.

    Attributes:
        name: The source name, also used as the prefix of its file names.
        fields: The columns required in every file.
        name_field: The field that holds the product name in this source.
        derived: Golden fields computed from each line.
        rules: Survivorship rules for supplied fields that do not use the default ``REPLACE``.
        warehouse_only: Source fields that are not copied to the golden records.
        cleared: Golden fields that the source owns and always sets to ``''``.
        widths: Declared warehouse column widths in bytes.
        fill: The fields present in every record, if different from ``GOLDEN_FIELDS``.
        shared: Fields also supplied by another source, for which load order matters.
    """

    name: str
    fields: tuple[str, ...] = field(repr=False)
    name_field: str = field(default=CODE, repr=False)
    derived: Mapping[str, Derivation] = field(default_factory=dict, repr=False)
    rules: Mapping[str, Rule] = field(default_factory=dict, repr=False)
    warehouse_only: tuple[str, ...] = field(default=(), repr=False)
    cleared: tuple[str, ...] = field(default=(), repr=False)
    widths: Mapping[str, int] = field(default_factory=dict, repr=False)
    fill: tuple[str, ...] = field(default=(), repr=False)
    shared: frozenset[str] = field(default=frozenset(), repr=False)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, SourceSpec) and other.name == self.name

    def __hash__(self) -> int:
        return hash(self.name)

    @property
    def copied(self) -> list[str]:
        """The source fields copied to the golden records, excluding the product code."""
        return [
            name
            for name in self.fields
            if name != CODE and name not in self.warehouse_only
        ]

    @property
    def supplied(self) -> list[str]:
        """All golden fields that this source supplies, excluding the product code."""
        return [*self.copied, *self.derived, *self.cleared]

    @property
    def replaced(self) -> list[str]:
        """The golden fields that every update overwrites and no other source supplies."""
        exclusive_fields = (name for name in self.supplied if name not in self.shared)
        return [name for name in exclusive_fields if self.rule(name) is Rule.REPLACE]

    @property
    def conditional(self) -> list[str]:
        """The golden fields whose merge result depends on the values or on other sources' files."""
        replaced = set(self.replaced)
        return [
            name
            for name in self.supplied
            if self.rule(name) is not Rule.KEEP and name not in replaced
        ]

    def rule(self, name: str) -> Rule:
        """Return the survivorship rule for a supplied field."""
        return self.rules.get(name, Rule.REPLACE)


# Maps each source to its lines, with ``line_id`` and ``file_date``. Files with the same date are
# applied in mapping order.
Extracts = Mapping[SourceSpec, DataFrame]

# Uniquely identifies a file, since a source sends at most one file per day.
FileKey = tuple[date, SourceSpec]

# Reads the lines of previously loaded files, where they are still available.
ExtractReader = Callable[[Collection[FileKey]], Extracts]

SAP = SourceSpec(
    name="sap",
    fields=fields.SAP_FIELDS,
    name_field=ERP_NAME,
    derived={
        "id": Derivation(composite_id, ("desgrupoarticulo", CODE, ERP_NAME)),
        PRODUCT_NAME: Derivation(unchanged, (ERP_NAME,)),
    },
    rules={PRODUCT_NAME: Rule.FILL_GAP},
)

COMUNICACIONES = SourceSpec(
    name="comunicaciones",
    fields=fields.COMUNICACIONES_FIELDS,
    name_field="desnombrearticulocatalogo",
    derived={"tallaprevia": Derivation(size_suffix, ("destallamedidacatalogo",))},
    warehouse_only=("desmaterialmedidacatalogo",),
    widths={"desmaterialmedidacatalogo": LONG_TEXT_BYTES},
)

WEBREDES = SourceSpec(
    name="webRedes",
    fields=fields.WEBREDES_FIELDS,
    name_field=WEB_NAME,
    derived={
        PRODUCT_NAME: Derivation(unchanged, (WEB_NAME,)),
        **{
            name: Derivation(video_id, (link,))
            for name, link in zip(fields.VIDEO_IDS, fields.VIDEO_LINKS, strict=True)
        },
    },
    rules={PRODUCT_NAME: Rule.OVERRIDE_UNLESS_BLANK, WEB_NAME: Rule.KEEP},
    warehouse_only=fields.STEP_TEXTS,
    cleared=fields.STEP_TITLES + fields.STEP_TEXTS,
    widths=dict.fromkeys(
        (
            "deswebredes",
            *numbered("desdescubremas", 3),
            *numbered("destip", 4),
            *numbered("destitulotip", 4),
            *fields.STEP_TEXTS,
        ),
        LONG_TEXT_BYTES,
    ),
)

# Listed in load order for files with the same date.
SOURCES = (SAP, COMUNICACIONES, WEBREDES)

# The configured golden record schema: the union of the fields supplied by all sources.
GOLDEN_FIELDS = (
    CODE,
    *dict.fromkeys(name for spec in SOURCES for name in spec.supplied),
)


def load_order(file: FileKey) -> tuple[date, int]:
    """Return the sort key for applying files: by date, then by source order."""
    file_date, spec = file
    return file_date, SOURCES.index(spec)


def get_source_by_name(name: str) -> SourceSpec:
    """Return the source whose name matches exactly."""
    for spec in SOURCES:
        if spec.name == name:
            return spec
    raise ValueError(
        f"unknown source {name!r}; known are {[spec.name for spec in SOURCES]}"
    )


def select_sources(name: str) -> tuple[SourceSpec, ...]:
    """Return the named source, or every source if ``name`` is ``all``."""
    return SOURCES if name == "all" else (get_source_by_name(name),)
