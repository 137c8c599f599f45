"""An idempotent upsert whose result does not depend on the order in which lines arrive.

Each record stores markers for the last line applied from each source and for the priority of its
name. A line is applied only if it ranks above the marker, so late and replayed lines are safe.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisol.fields import CODE, LINE_ORDER, ORIGIN, get_internal_columns
from crisol.functions import sql
from crisol.functions.survivorship import Rule
from crisol.operators.packing import RecordLayout, block_column_name
from crisol.operators.patch import join_candidates
from crisol.operators.upsert import conditional_fields
from crisol.specs import SourceSpec

# Priority levels for non-blank values of a conditional field. Blank values have no priority.
_FILLS_A_GAP, _STORED, _OVERRIDES = 1, 2, 3


def apply_newest(
    records: DataFrame, lines: DataFrame, specs: Collection[SourceSpec]
) -> DataFrame:
    """Upsert packed lines from the given sources into the records, regardless of arrival order.

    The latest line per code and source supplies the fields that the source replaces. A conditional
    field takes the latest overriding value, falling back to the stored value and then to the
    earliest ``FILL_GAP`` value. Exactly one record is inserted for each new code.
    """
    layout = RecordLayout(records.columns, specs)
    priorities = {block_column_name(spec): _line_position_sql(spec) for spec in specs}
    priorities |= {
        name: _line_priority_sql(name, specs) for name in conditional_fields(specs)
    }
    candidate_exprs = (
        f"struct(max({priority}) AS claim, max_by({name}, {priority}) AS value) AS {_candidate_column_name(name)}"
        for name, priority in priorities.items()
    )
    candidates = layout.squeeze(lines).groupBy(CODE).agg(*map(F.expr, candidate_exprs))

    updates = {}
    for name in priorities:
        candidate = _candidate_column_name(name)
        marker = (
            _marker_column_name(name)
            if _marker_column_name(name) in records.columns
            else "NULL"
        )
        if name in conditional_fields(specs):
            marker = f"coalesce({marker}, IF({sql.is_blank(name)}, NULL, {_priority_sql(_STORED, '0', '0L')}))"
        should_update = f"{candidate}.claim IS NOT NULL AND coalesce({candidate}.claim > {marker}, true)"
        updates[name] = F.expr(f"IF({should_update}, {candidate}.value, {name})")
        updates[_marker_column_name(name)] = F.expr(
            f"IF({should_update}, {candidate}.claim, {marker})"
        )

    stored = layout.squeeze(layout.pack(records))
    merged = join_candidates(stored, candidates, "stream").withColumns(updates)
    return layout.unpack(
        merged,
        get_internal_columns(
            [*records.columns, ORIGIN, *map(_marker_column_name, priorities)]
        ),
    )


def _candidate_column_name(name: str) -> str:
    return f"_offer_{name.lstrip('_')}"


def _marker_column_name(name: str) -> str:
    return f"_mark_{name.lstrip('_')}"


def _line_position_sql(spec: SourceSpec) -> str:
    return f"IF(source = {sql.literal(spec.name)}, {sql.struct(LINE_ORDER)}, NULL)"


def _priority_sql(level: int, day_sql: str, line_sql: str) -> str:
    return f"struct({level} AS strength, {day_sql} AS day, {line_sql} AS line)"


def _line_priority_sql(name: str, specs: Collection[SourceSpec]) -> str:
    """Build SQL for a line's priority: later overrides and earlier gap fills rank higher."""
    priority_by_rule = {
        Rule.OVERRIDE_UNLESS_BLANK: _priority_sql(
            _OVERRIDES, "unix_date(file_date)", "line_id"
        ),
        Rule.FILL_GAP: _priority_sql(_FILLS_A_GAP, "~unix_date(file_date)", "~line_id"),
    }
    cases = " ".join(
        f"WHEN source = {sql.literal(spec.name)} THEN {priority_by_rule[spec.rule(name)]}"
        for spec in specs
        if name in spec.conditional
    )
    return f"CASE WHEN {sql.is_blank(name)} THEN NULL {cases} END"
