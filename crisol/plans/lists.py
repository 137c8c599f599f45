"""Load column and rule lists from a configuration file, so they can change without a release.

A source's ``select`` list names the fields to select from its lines, and its ``rules`` list those
that its updates overwrite, even with ``''``. The ``fill`` list names the fields present on every
record. Each list is given either in full or as overrides to the built-in default::

    fill.add = ["zona"]
    sap.select.add = ["zona"]
    sap.rules = { add = ["zona"], drop = ["codean13"] }
    comunicaciones.rules = ["descapacidadcatalogo", "tallaprevia"]
"""

import json
import logging
import re
import tomllib
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import replace
from importlib.resources.abc import Traversable
from typing import Any

from pyspark.sql import Window
from pyspark.sql import functions as F

from crisol.fields import CODE, LINE_ORDER, PRODUCT_NAME
from crisol.functions.survivorship import Rule
from crisol.operators.conform import conform
from crisol.specs import GOLDEN_FIELDS, SOURCES, Extracts, SourceSpec

log = logging.getLogger(__name__)

FIELD_NAME_PATTERN = re.compile("[a-z][a-z0-9_]*")

# Metadata columns carried alongside each line's data fields.
METADATA_COLUMNS = ("source", "file_name", "arrived_at", *LINE_ORDER)


def load_source_specs(config_file: Traversable) -> tuple[SourceSpec, ...]:
    """Build source specs from the lists in a TOML file."""
    return configure_sources(tomllib.loads(config_file.read_text(encoding="utf-8")))


def configure_sources(config: Mapping[str, Any]) -> tuple[SourceSpec, ...]:
    """Build source specs from the given lists. Derived fields and name rules are not configurable."""
    _require_known(config, ["fill", *(spec.name for spec in SOURCES)])
    fill_fields = (CODE, *_apply_list_overrides(GOLDEN_FIELDS, config.get("fill", {})))
    specs = [_configure_source(spec, config.get(spec.name, {})) for spec in SOURCES]
    source_counts = Counter(name for spec in specs for name in spec.supplied)
    shared_fields = frozenset(name for name, n in source_counts.items() if n > 1)
    return tuple(
        replace(spec, fill=fill_fields, shared=shared_fields) for spec in specs
    )


def show_conformed_lines(extracts: Extracts, n_lines: int = 20) -> None:
    """Log the first ``n_lines`` of each file as conformed records, without truncation."""
    file_window = Window.partitionBy("file_date").orderBy("line_id")
    for spec, lines in extracts.items():
        numbered = lines.withColumn("_number", F.row_number().over(file_window))
        preview = conform(numbered.filter(F.col("_number") <= n_lines), spec).toArrow()
        for line in preview.sort_by(
            [(name, "ascending") for name in LINE_ORDER]
        ).to_pylist():
            log.info(
                "%s: %s", spec.name, json.dumps(line, default=str, ensure_ascii=False)
            )


def _configure_source(spec: SourceSpec, config: Mapping[str, Any]) -> SourceSpec:
    _require_known(config, ["select", "rules"])
    selected = _apply_list_overrides(spec.copied, config.get("select", {}))
    updatable = _apply_list_overrides(
        [*spec.replaced, *spec.conditional], config.get("rules", {})
    )
    cleared = [
        name for name in updatable if name not in selected and name not in spec.derived
    ]
    if conflicts := sorted(
        {PRODUCT_NAME, *spec.derived}.intersection(selected + cleared)
    ):
        raise ValueError(
            f"{spec.name} cannot take over the derived {', '.join(conflicts)}"
        )
    preserved = [name for name in (*selected, *spec.derived) if name not in updatable]
    return replace(
        spec,
        fields=tuple(dict.fromkeys([*spec.fields, *selected])),
        warehouse_only=tuple(name for name in spec.fields if name not in selected),
        cleared=tuple(cleared),
        rules={name: spec.rule(name) for name in spec.conditional}
        | dict.fromkeys(preserved, Rule.KEEP),
    )


def _apply_list_overrides(
    defaults: Iterable[str], overrides: list[str] | Mapping[str, list[str]]
) -> list[str]:
    """Resolve a field list, excluding the product code, which is always present and immutable."""
    names = overrides
    if isinstance(overrides, Mapping):
        _require_known(overrides, ["add", "drop"])
        _require_known(overrides.get("drop", ()), defaults)
        retained = (name for name in defaults if name not in overrides.get("drop", ()))
        names = [*retained, *overrides.get("add", ())]
    for name in names:
        if not FIELD_NAME_PATTERN.fullmatch(name) or name in METADATA_COLUMNS:
            raise ValueError(f"{name!r} cannot be the name of a field")
    return [name for name in dict.fromkeys(names) if name != CODE]


def _require_known(names: Iterable[str], known: Iterable[str]) -> None:
    if unknown := sorted(set(names).difference(known)):
        raise ValueError(f"the lists have no {', '.join(unknown)}")
