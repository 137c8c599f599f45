"""Declare and validate the maximum widths of the warehouse's string columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisol.fields import CODE
from crisol.functions import sql
from crisol.operators.extracts import union_sources
from crisol.specs import Extracts, SourceSpec

WIDTH_KEY = "maxlength"


def declare_widths(rows: DataFrame, spec: SourceSpec) -> DataFrame:
    """Store the source's widths in column metadata for loaders. Values are not truncated."""
    return rows.select(
        *(
            (
                F.col(name).alias(name, metadata={WIDTH_KEY: spec.widths[name]})
                if name in spec.widths
                else name
            )
            for name in rows.columns
        )
    )


def get_declared_widths(rows: DataFrame) -> dict[str, int]:
    """Return the column widths declared in the schema metadata."""
    return {
        field.name: field.metadata[WIDTH_KEY]
        for field in rows.schema
        if WIDTH_KEY in field.metadata
    }


def find_overlong_values(extracts: Extracts) -> DataFrame:
    """Return one row per line and field whose UTF-8 byte length exceeds the declared width."""

    def explode_violations(spec: SourceSpec) -> Column:
        checks = (
            f"IF(octet_length({sql.quoted(name)}) > {width}, "
            f"struct({sql.literal(name)} AS field_name, {sql.quoted(name)} AS value), NULL)"
            for name, width in spec.widths.items()
        )
        return F.inline(F.array_compact(F.expr(sql.array(checks))))

    extracts_with_widths = {
        spec: lines for spec, lines in extracts.items() if spec.widths
    }
    return union_sources(
        extracts_with_widths, "line_id", CODE, explode_violations
    ).select(
        "source",
        "line_id",
        "field_name",
        CODE,
        F.octet_length("value").alias("n_bytes"),
        F.length("value").alias("n_chars"),
    )
