"""Pack wide records into a few array columns for joins and aggregations.

The fields that one source replaces always change together. Packing them into one array lets them
be selected with one expression and copied as one block. It also keeps the plan narrow enough for
whole-stage code generation, which Spark disables above 100 columns.
"""

from collections import Counter
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisol.fields import CODE, LINE_ORDER, get_product_fields
from crisol.functions import sql
from crisol.functions.values import text
from crisol.operators.conform import require_fields
from crisol.operators.extracts import code
from crisol.operators.squeezing import loosen, squeeze
from crisol.specs import GOLDEN_FIELDS, SourceSpec

_OTHER_FIELDS = "_other_values"


def block_column_name(spec: SourceSpec) -> str:
    """Return the name of the array column holding the fields that a source replaces."""
    return f"_{spec.name}_values"


def pack_lines(lines: DataFrame, spec: SourceSpec) -> DataFrame:
    """Select each line's source, position, code, packed block and remaining supplied fields."""
    require_fields(lines, spec)
    with_derived = lines.withColumns(
        {name: rule.column() for name, rule in spec.derived.items()}
    )
    available_fields = [*spec.copied, *spec.derived]
    return with_derived.select(
        F.lit(spec.name).alias("source"),
        *LINE_ORDER,
        code(),
        *(_loose(name, available_fields) for name in _unpacked_fields([spec])),
        _block(spec.replaced, available_fields).alias(block_column_name(spec)),
    )


class RecordLayout:
    """Packed layout for records with the given columns during updates from the given sources."""

    def __init__(
        self,
        columns: list[str],
        specs: Collection[SourceSpec],
        fields: Iterable[str] | None = None,
    ):
        _require_single_owners(specs)
        if fields is None:
            fields = [name for spec in specs for name in spec.fill] or GOLDEN_FIELDS
        supplied_fields = [name for spec in specs for name in spec.supplied]
        self._fields = list(
            dict.fromkeys([*get_product_fields(columns), *fields, *supplied_fields])
        )
        self._loose = _unpacked_fields(specs)
        self._blocks = {block_column_name(spec): spec.replaced for spec in specs}
        self._blocks[_OTHER_FIELDS] = sorted(
            set(self._fields) - {CODE, *supplied_fields}
        )

    @property
    def sizes(self) -> dict[str, int]:
        """The number of fields in each block."""
        return {block: len(names) for block, names in self._blocks.items()}

    def pack(self, records: DataFrame) -> DataFrame:
        """Pack records into the same layout as packed lines, keeping their internal columns."""
        product_fields = get_product_fields(records.columns)
        return records.select(
            *(name for name in records.columns if name not in product_fields),
            code(),
            *(_loose(name, product_fields) for name in self._loose),
            *(
                _block(names, product_fields).alias(block)
                for block, names in self._blocks.items()
            ),
        )

    def squeeze(self, packed: DataFrame) -> DataFrame:
        """Compact the blocks of packed records or lines. ``unpack`` reverses this."""
        return squeeze(
            packed, [block for block in self._blocks if block in packed.columns]
        )

    def unpack(self, packed: DataFrame, internal_columns: Iterable[str]) -> DataFrame:
        """Return ``internal_columns`` and one column per field, with null fields set to ``''``."""
        field_exprs = {
            name: f"get({block}, {index})"
            for block, names in self._blocks.items()
            for index, name in enumerate(names)
        }
        return loosen(packed, self.sizes).selectExpr(
            *internal_columns,
            *(
                f"{sql.text(field_exprs.get(name, sql.quoted(name)))} AS {sql.quoted(name)}"
                for name in self._fields
            ),
        )


def _require_single_owners(specs: Collection[SourceSpec]) -> None:
    source_counts = Counter(name for spec in specs for name in spec.supplied)
    conflicting_fields = sorted(
        {name for spec in specs for name in spec.replaced if source_counts[name] > 1}
    )
    if conflicting_fields:
        raise ValueError(
            f"one source replaces what another supplies: {', '.join(conflicting_fields)}"
        )


def _unpacked_fields(specs: Iterable[SourceSpec]) -> list[str]:
    return sorted(
        {name for spec in specs for name in set(spec.supplied) - set(spec.replaced)}
    )


def _loose(name: str, available_fields: Collection[str]) -> Column:
    return (text(name) if name in available_fields else F.lit("")).alias(name)


def _block(names: Iterable[str], available_fields: Collection[str]) -> Column:
    array_sql = sql.array(
        sql.quoted(name) if name in available_fields else "NULL" for name in names
    )
    return F.expr(array_sql).cast("array<string>")
