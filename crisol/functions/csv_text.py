"""Column expressions for parsing a raw CSV line into cells.

Cells are comma-delimited. A double quote opens a quoted value only at the start of a cell, and
within quotes a backslash escapes a quote or a backslash. ``from_csv`` parses the same dialect,
but it requires the cell count up front, hides whether a line had extra or missing cells, and
corrupts the last character of some truncated lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
_QUOTED_CONTENT_PATTERN = r'(?:[^"\\]++|\\["\\]?+)*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN})?+[^,]*+'


def is_empty_line(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return F.trim(line) == ""


def count_cells(line: Column) -> Column:
    """Count the cells in the line, including empty and trailing cells."""
    unquoted = F.regexp_replace(line, rf'"(?<![^,]"){_QUOTED_CONTENT_PATTERN}"?', "")
    return F.size(F.split(unquoted, ","))


def cell_values(line: Column) -> Column:
    """Parse the line into unquoted, unescaped cell values. Empty cells become null."""

    def parse_cell(cell: Column) -> Column:
        quoted_content = F.regexp_extract(cell, rf'\A"({_QUOTED_CONTENT_PATTERN})', 1)
        unescaped = F.regexp_replace(quoted_content, r'\\(["\\])', "$1")
        return F.nullif(
            F.when(cell.startswith('"'), unescaped).otherwise(cell), F.lit("")
        )

    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CELL_PATTERN})"), 1
    )
    return F.transform(raw_cells, parse_cell)


def ends_within_quotes(line: Column) -> Column:
    """Check whether the line ends inside an unterminated quoted cell."""
    return line.rlike(rf'\A(?:{_CELL_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z')
