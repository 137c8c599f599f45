"""Upsert any number of daily files into the golden records in a single pass.

For each file, every line with a new code is inserted as a record. Every record with an existing
code is updated from that code's last line in the file, field by field, according to the source's
survivorship rules.

After a series of files, a replaced field therefore comes from the last update by the source that
owns it, and a field with a conditional rule from one of three candidate updates. This takes one
shuffle and one rewrite of the collection, regardless of the number of files.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisol.fields import ORIGIN, get_internal_columns
from crisol.functions import sql
from crisol.functions.survivorship import Rule
from crisol.operators.extracts import union_all
from crisol.operators.packing import RecordLayout, block_column_name, pack_lines
from crisol.operators.squeezing import ConcatenatedArrays
from crisol.operators.turns import (
    IS_UPDATE,
    LOAD_STEP,
    collect_update_values,
    last_update_value,
    records_with_updates,
    load_step,
)
from crisol.specs import Extracts, SourceSpec

AS_OF = "_as_of"


def apply_files(
    records: DataFrame,
    extracts: Extracts,
    *,
    fields: Iterable[str] | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Upsert all files into ``records``, ordered by date and then by source order in ``extracts``.

    The result contains ``fields``, none of them null. They default to the fill list, the supplied
    fields and any other existing fields. Stored records keep their ``_id``; inserted records have
    their source file in ``_origin``.

    If ``counts``, the materialised ``count_load_steps`` result for the same files, is provided,
    the input is read only once. It may include additional codes.
    """
    return apply_lines(
        records, pack_lines_with_load_step(extracts), extracts, fields, counts
    )


def apply_lines(
    records: DataFrame,
    lines: DataFrame,
    specs: Collection[SourceSpec],
    fields: Iterable[str] | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Upsert the output of ``pack_lines_with_load_step`` for ``specs``. See ``apply_files``."""
    layout = RecordLayout(records.columns, specs, fields)
    blocks = [block_column_name(spec) for spec in specs]
    aggregates = {f"_last{block}": last_update_value(F.col(block)) for block in blocks}
    resolved_cols = {block: F.coalesce(f"_last{block}", block) for block in blocks}
    for name in conditional_fields(specs):
        aggregates |= candidate_aggregates(specs, name, IS_UPDATE)
        resolved_cols[name] = resolve_candidates(name, sql.quoted(name))
    stored = layout.squeeze(layout.pack(records))
    merged = records_with_updates(stored, layout.squeeze(lines), aggregates, counts)
    return layout.unpack(
        merged.withColumns(resolved_cols),
        get_internal_columns([*records.columns, ORIGIN]),
    )


def candidate_aggregates(
    specs: Collection[SourceSpec], name: str, counts: str = "true"
) -> dict[str, Column]:
    """Build the three aggregates over ordered lines needed to resolve a conditional field.

    They are the last override, the first non-blank fill value and the last fill value, even if
    blank. Only lines that match the SQL predicate ``counts`` are included.
    """
    value_sql = sql.quoted(name)

    def rule_filter_sql(rule: Rule) -> str:
        sources = (
            spec.name
            for spec in specs
            if name in spec.supplied and spec.rule(name) is rule
        )
        return (
            f"{counts} AND source IN ({', '.join(map(sql.literal, sources)) or 'NULL'})"
        )

    is_present = f"NOT {sql.is_blank(value_sql)}"
    is_override = f"{rule_filter_sql(Rule.REPLACE)} OR {rule_filter_sql(Rule.OVERRIDE_UNLESS_BLANK)} AND {is_present}"
    candidates = {
        f"_override_{name}": ("last", is_override),
        f"_filler_{name}": (
            "first",
            f"{rule_filter_sql(Rule.FILL_GAP)} AND {is_present}",
        ),
        f"_attempt_{name}": ("last", rule_filter_sql(Rule.FILL_GAP)),
    }
    return {
        column: F.expr(f"{agg_func}(IF({condition}, {value_sql}, NULL), true)")
        for column, (agg_func, condition) in candidates.items()
    }


def resolve_candidates(name: str, current_sql: str) -> Column:
    """Resolve a conditional field from its ``candidate_aggregates`` and its current value."""
    non_blank_sql = f"IF({sql.is_blank(current_sql)}, NULL, {current_sql})"
    candidates = [
        f"_override_{name}",
        non_blank_sql,
        f"_filler_{name}",
        f"_attempt_{name}",
        current_sql,
    ]
    return F.expr(f"coalesce({', '.join(candidates)}, '')")


def build_states_as_of(
    records: DataFrame,
    extracts: Extracts,
    as_of_dates: Sequence[date],
    counts: DataFrame | None = None,
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Build a snapshot of the collection per ``_as_of`` date, applying the files up to that date.

    Returns the packed snapshots and a function that unpacks them. This way fields are encoded once
    per record and line rather than once per date, and snapshots can be sorted while still narrow.
    """
    layout = RecordLayout(records.columns, extracts)
    blocks = [block_column_name(spec) for spec in extracts]
    update_struct = F.struct(
        "source", "file_date", *conditional_fields(extracts), *blocks
    )
    updates_as_of = f"filter(_updates, it -> it.file_date <= {AS_OF})"
    resolved_cols = {
        block: F.expr(
            f"coalesce(try_element_at(array_compact({updates_as_of}.{block}), -1), {block})"
        )
        for block in blocks
    }
    aggregates = {"_updates": collect_update_values(update_struct)}
    stored = layout.squeeze(layout.pack(records))
    lines = layout.squeeze(pack_lines_with_load_step(extracts))
    snapshots = (
        records_with_updates(stored, lines, aggregates, counts)
        .withColumn(AS_OF, F.explode(F.lit(list(as_of_dates))))
        .filter(f"file_date IS NULL OR file_date <= {AS_OF}")
        .withColumns(resolved_cols | _fold_updates(extracts, updates_as_of))
        .select(*dict.fromkeys([*stored.columns, ORIGIN, AS_OF]))
    )
    array_codec = ConcatenatedArrays(layout.sizes)

    def unpack(packed: DataFrame) -> DataFrame:
        return layout.unpack(
            array_codec.split(packed), get_internal_columns(packed.columns)
        )

    return array_codec.join(snapshots), unpack


def pack_lines_with_load_step(extracts: Extracts) -> DataFrame:
    """Pack and union the lines of all sources, adding the load step of each line's file."""
    packed = union_all(pack_lines(lines, spec) for spec, lines in extracts.items())
    return packed.withColumn(LOAD_STEP, load_step(extracts))


def conditional_fields(specs: Iterable[SourceSpec]) -> list[str]:
    """Return the fields that have a conditional survivorship rule in at least one source."""
    return list(dict.fromkeys(name for spec in specs for name in spec.conditional))


def apply_line_sql(
    specs: Iterable[SourceSpec], name: str, current_sql: str, line_sql: str
) -> str:
    """Build SQL for the value of a conditional field after applying one line.

    ``current_sql`` is the current value; ``line_sql`` is a struct with ``source`` and the field.
    """
    cases = " ".join(
        f"WHEN {sql.literal(spec.name)} THEN "
        + spec.rule(name).survivor(current_sql, f"{line_sql}.{sql.quoted(name)}")
        for spec in specs
        if name in spec.conditional
    )
    return (
        f"CASE {line_sql}.source {cases} ELSE {current_sql} END"
        if cases
        else current_sql
    )


def _fold_updates(specs: Collection[SourceSpec], updates_sql: str) -> dict[str, Column]:
    """Resolve a record's conditional fields by applying a SQL array of updates in order."""
    resolved_cols = {}
    for name in conditional_fields(specs):
        current_sql = sql.text(sql.quoted(name))
        merge_sql = f"(so_far, line) -> {apply_line_sql(specs, name, 'so_far', 'line')}"
        resolved_cols[name] = F.expr(
            f"coalesce(aggregate({updates_sql}, {current_sql}, {merge_sql}), {current_sql})"
        )
    return resolved_cols
