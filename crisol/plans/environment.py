"""Per-deployment configuration of input paths and table locations."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field

from crisol.functions.survivorship import Rule
from crisol.operators.patch import PatchPolicy
from crisol.plans.lists import configure_sources
from crisol.specs import SOURCES, SourceSpec


class ConfigurationError(ValueError):
    """Raised when the configuration file does not define a valid environment."""


@dataclass(frozen=True)
class Environment:
    """The paths and settings of one deployment, such as test or production.

    Attributes:
        collection: Path of the versioned table of golden records.
        bases: Daily file path prefix (the part before ``-<yyyyMMdd>.csv``), keyed by source name.
        warehouse: Directory of the warehouse tables. If unset, the warehouse sink is disabled.
        raw: Path of the versioned table that files from a watched drop folder are appended to.
        csv_options: Options for Spark's CSV reader, for files that need non-default settings.
        patch_policy: Survivorship rules for the field-level upsert.
        sources: Source specs with the environment's column and rule lists applied.
    """

    collection: str
    bases: Mapping[str, str] = field(default_factory=dict)
    warehouse: str | None = None
    raw: str | None = None
    csv_options: Mapping[str, str] = field(default_factory=dict)
    patch_policy: PatchPolicy = field(default_factory=PatchPolicy)
    sources: tuple[SourceSpec, ...] = SOURCES

    def base(self, source: str) -> str:
        if source not in self.bases:
            raise ConfigurationError(f"the environment has no base path for {source}")
        return self.bases[source]


def load_environment(config_file: str, name: str) -> Environment:
    """Load an environment from the ``[name]`` table of a TOML file."""
    with open(config_file, "rb") as stream:
        environments = tomllib.load(stream)
    if name not in environments:
        raise ConfigurationError(
            f"{config_file} has {sorted(environments)}, but no {name!r}"
        )
    settings = dict(environments[name])
    try:
        rules = {
            key: Rule(value) for key, value in settings.pop("patch_rules", {}).items()
        }
        default_rule = rules.pop("default", PatchPolicy.default)
        sources = configure_sources(settings.pop("lists", {}))
        return Environment(
            **settings, patch_policy=PatchPolicy(default_rule, rules), sources=sources
        )
    except (TypeError, ValueError) as error:
        raise ConfigurationError(f"{config_file}, [{name}]: {error}") from error
