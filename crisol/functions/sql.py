"""SQL fragments for projections over hundreds of columns.

Every ``Column`` operation is a round trip to the JVM, which adds up to about a second for one
projection of a golden record. Building the same projection as a SQL string is ten times faster.
"""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str) -> str:
    """Build an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def text(expression: str) -> str:
    """Build SQL that coalesces null to an empty string."""
    return f"coalesce({expression}, '')"


def is_blank(expression: str) -> str:
    """Build a predicate matching null, an empty string or the exact placeholder ``NA``."""
    return f"{text(expression)} IN ('', 'NA')"


def array(expressions: Iterable[str]) -> str:
    """Build a SQL array from the expressions."""
    return f"array({', '.join(expressions)})"


def struct(expressions: Iterable[str]) -> str:
    """Build a SQL struct, using each expression's name or alias as its field name."""
    return f"struct({', '.join(expressions)})"


def unpacked(values: str, names: Iterable[str]) -> list[str]:
    """Build select expressions that unpack an array into named columns."""
    return [
        f"get({values}, {index}) AS {quoted(name)}" for index, name in enumerate(names)
    ]
