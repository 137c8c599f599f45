"""Conforming extract lines and stored documents to the golden schema."""

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from crisol.fields import CODE, VIDEO_LINKS, get_product_fields
from crisol.functions import sql
from crisol.specs import GOLDEN_FIELDS, SourceSpec

# Every conformed line has these fields. Only web lines include the last two video links.
COMMON_FIELDS = tuple(name for name in GOLDEN_FIELDS if name not in VIDEO_LINKS[3:])


class SchemaMismatch(ValueError):
    """Raised when a delivery does not have the required columns."""


def require_fields(
    lines: DataFrame, spec: SourceSpec, origin: str | None = None
) -> None:
    """Raise ``SchemaMismatch`` unless each source field appears exactly once, ignoring case."""
    column_counts = Counter(column.lower() for column in lines.columns)
    invalid_fields = [name for name in spec.fields if column_counts[name.lower()] != 1]
    if invalid_fields:
        raise SchemaMismatch(
            f"{origin or spec.name} lacks required columns: {', '.join(invalid_fields)}"
        )


def select_source_fields(
    lines: DataFrame,
    spec: SourceSpec,
    passthrough_cols: Sequence[str] = ("line_id", "file_date"),
) -> DataFrame:
    """Select the product code and the fields the source supplies, replacing null with ``''``."""
    require_fields(lines, spec)
    projected = lines.selectExpr(
        *passthrough_cols,
        *(
            f"{sql.text(name)} AS {name}"
            for name in map(sql.quoted, [CODE, *spec.copied])
        ),
        *(f"'' AS {name}" for name in map(sql.quoted, spec.cleared)),
    )
    return projected.select(
        "*", *(rule.column().alias(name) for name, rule in spec.derived.items())
    )


def conform(lines: DataFrame, spec: SourceSpec) -> DataFrame:
    """Convert each line to an insertable record, leaving other sources' fields empty."""
    source_df = select_source_fields(lines, spec)
    return source_df.selectExpr(
        "*", *_missing_field_exprs(spec.fill or COMMON_FIELDS, source_df.columns)
    )


def fill_missing_fields(
    records: DataFrame, fields: Iterable[str] = GOLDEN_FIELDS
) -> DataFrame:
    """Add any missing ``fields`` and cast product fields to string, replacing null with ``''``.

    Extra fields are preserved. Product field names are lowercased.
    """
    product_fields = get_product_fields(records.columns)
    return records.selectExpr(
        *(sql.quoted(name) for name in records.columns if name not in product_fields),
        *(
            f"{sql.text(f'CAST({sql.quoted(name)} AS STRING)')} AS {sql.quoted(name.lower())}"
            for name in product_fields
        ),
        *_missing_field_exprs(fields, product_fields),
    )


def _missing_field_exprs(required: Iterable[str], existing: Iterable[str]) -> list[str]:
    existing_lower = {name.lower() for name in existing}
    return [
        f"'' AS {sql.quoted(name)}" for name in required if name not in existing_lower
    ]
