"""Field-level upserts, where sparse lines partially update a record instead of replacing it.

Every survivorship rule is associative, so a code's lines are first reduced to a single *patch*.
That patch is then applied to each of the code's records in place of the individual lines.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisol.fields import (
    CODE,
    LINE_ORDER,
    ORIGIN,
    RECORD_ID,
    get_internal_columns,
    get_product_fields,
)
from crisol.functions import sql
from crisol.functions.survivorship import Rule
from crisol.functions.values import surrogate_id
from crisol.operators.code_set import CodeSet
from crisol.operators.conform import require_fields
from crisol.operators.extracts import code, union_all
from crisol.operators.skew import lookup, rows_per_salt
from crisol.sources.workspace import checkpoint_with_stats
from crisol.specs import GOLDEN_FIELDS, Extracts, SourceSpec


@dataclass(frozen=True)
class PatchPolicy:
    """A ``default`` survivorship rule, with per-field overrides in ``rules``."""

    default: Rule = Rule.OVERRIDE_UNLESS_BLANK
    rules: Mapping[str, Rule] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown_fields := sorted(set(self.rules) - set(GOLDEN_FIELDS)):
            raise ValueError(
                f"there are rules for unknown fields: {', '.join(unknown_fields)}"
            )

    def rule(self, name: str) -> Rule:
        return self.rules.get(name, self.default)


@dataclass(frozen=True)
class _FieldBlock:
    """Fields from one source that share a survivorship rule, packed into one array column."""

    spec: SourceSpec
    rule: Rule
    fields: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"_patch_{self.spec.name}_{self.rule.value}"

    def packed(self, columns: list[str]) -> str:
        return sql.array(
            sql.quoted(name) if name in columns else "''" for name in self.fields
        )

    def survivors(self, old: str, new: str) -> str:
        return (
            f"zip_with({old}, {new}, (old, new) -> {self.rule.survivor('old', 'new')})"
        )


def patch_records(
    records: DataFrame, extracts: Extracts, policy: PatchPolicy
) -> DataFrame:
    """Apply each line, oldest first, to the records with the same code according to ``policy``.

    Only delivered fields are patched. Exactly one record is inserted for each new code.
    """
    blocks = [
        _FieldBlock(spec, rule, fields)
        for spec in extracts
        for rule in Rule
        if (fields := tuple(name for name in spec.copied if policy.rule(name) is rule))
    ]
    product_fields = get_product_fields(records.columns)
    field_exprs = dict.fromkeys(GOLDEN_FIELDS, "''") | {
        name: sql.quoted(name) for name in product_fields
    }
    packed_columns, patched_columns = {}, {}
    for block in blocks:
        stored_col = f"{block.name}_stored"
        old_values = f"coalesce({stored_col}, array_repeat('', {len(block.fields)}))"
        packed_columns[stored_col] = F.expr(block.packed(product_fields))
        patched_columns[stored_col] = F.expr(
            f"coalesce({block.survivors(old_values, block.name)}, {stored_col})"
        )
        field_exprs |= {
            name: f"get({stored_col}, {index})"
            for index, name in enumerate(block.fields)
        }

    packed_records = records.withColumns(packed_columns).drop(
        *(name for block in blocks for name in block.fields)
    )
    return (
        join_candidates(packed_records, _build_patches(extracts, blocks), "patch")
        .withColumns(patched_columns)
        .selectExpr(
            *get_internal_columns([*records.columns, ORIGIN]),
            *(
                f"{sql.text(expr)} AS {sql.quoted(name)}"
                for name, expr in field_exprs.items()
            ),
        )
    )


def join_candidates(
    records: DataFrame, candidates: DataFrame, origin: str
) -> DataFrame:
    """Full outer join the records to ``candidates``, which has at most one row per code.

    Each unmatched candidate yields one new record with null fields and the given ``origin``.
    """
    is_new = F.col(RECORD_ID).isNull()
    existing_origin = F.col(ORIGIN) if ORIGIN in records.columns else None
    joined = lookup(
        records.withColumn(CODE, code()),
        candidates,
        [CODE],
        "full",
        spread_by=[RECORD_ID],
    )
    return joined.withColumns(
        {
            RECORD_ID: F.coalesce(RECORD_ID, surrogate_id(F.lit(origin), CODE)),
            ORIGIN: F.when(is_new, origin).otherwise(existing_origin),
        }
    )


def _build_patches(extracts: Extracts, blocks: list[_FieldBlock]) -> DataFrame:
    """Reduce each code's lines to one patch. A block is null if its source lacks the code."""
    source_dfs = []
    for spec, df in extracts.items():
        require_fields(df, spec)
        block_exprs = (
            f"{block.packed(spec.copied)} AS {block.name}"
            for block in blocks
            if block.spec is spec
        )
        position_sql = f"{sql.struct(LINE_ORDER)} AS _line"
        source_dfs.append(
            df.selectExpr(f"{sql.text(CODE)} AS {CODE}", position_sql, *block_exprs)
        )

    def build_collect_sql(block: _FieldBlock) -> str:
        line_struct = (
            f"IF({block.name} IS NULL, NULL, struct(_line, {block.name} AS block))"
        )
        return f"sort_array(collect_list({line_struct})).block AS {block.name}"

    def build_reduce_sql(block: _FieldBlock) -> str:
        merge_lambda = f"(so_far, line) -> {block.survivors('so_far', 'line')}"
        remaining_lines = f"slice({block.name}, 2, size({block.name}))"
        return f"aggregate({remaining_lines}, get({block.name}, 0), {merge_lambda}) AS {block.name}"

    return (
        _prune_redundant_lines(union_all(source_dfs), blocks)
        .repartition(CODE)
        .groupBy(CODE)
        .agg(*(F.expr(build_collect_sql(block)) for block in blocks))
        .selectExpr(CODE, *map(build_reduce_sql, blocks))
    )


def _prune_redundant_lines(lines: DataFrame, blocks: list[_FieldBlock]) -> DataFrame:
    """Prune each hot code to a few hundred lines without changing the resulting patch.

    Under any rule, a field's result depends only on its first and last blank and non-blank values.
    Keeping only those lines bounds the size of the list collected for one code.
    """
    hot_threshold = rows_per_salt(lines.sparkSession)
    hot_codes = CodeSet(
        lines.groupBy(CODE).count().filter(F.col("count") > hot_threshold)
    )
    if not hot_codes.n_codes:
        return lines
    blocks_sql = sql.array(block.name for block in blocks)
    group_keys = [CODE, "block_no", "pos", "is_blank"]
    first_and_last_sql = sql.array(
        f"{agg_func}(struct(file_date, {agg_func}_id AS line_id))"
        for agg_func in ("min", "max")
    )
    required_lines = checkpoint_with_stats(
        hot_codes.rows_within(lines, "_line")
        .selectExpr(CODE, "_line", f"posexplode({blocks_sql}) AS (block_no, block)")
        .selectExpr(CODE, "_line", "block_no", "posexplode(block)")
        .withColumn("is_blank", F.expr(sql.is_blank("col")))
        # Aggregate per day first: min/max on numbers uses hash aggregation, but structs need a sort.
        .groupBy(*group_keys, "_line.file_date")
        .agg(
            *(
                F.expr(f"{agg_func}(_line.line_id) AS {agg_func}_id")
                for agg_func in ("min", "max")
            )
        )
        .groupBy(*group_keys)
        .agg(F.expr(f"explode({first_and_last_sql}) AS _line"))
        .select(CODE, "_line")
        .distinct()
    )
    retained_hot_lines = lookup(
        lines,
        required_lines.rows,
        [CODE, "_line"],
        "left_semi",
        spread_by=["_line"],
        table_bytes=required_lines.n_bytes,
    )
    return hot_codes.rows_outside(lines, "_line").unionByName(retained_hot_lines)
