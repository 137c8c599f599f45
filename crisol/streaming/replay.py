"""Replay archived deliveries as streams, in arrival order."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crisol.operators.extracts import union_sources
from crisol.session import run_concurrently
from crisol.sources.archive import RestoredFolder
from crisol.sources.drop_folder import DropFolder
from crisol.sources.filesystem import FileSystem
from crisol.sources.parquet import repartition_for_parallelism
from crisol.sources.workspace import Workspace
from crisol.specs import Extracts, SourceSpec
from crisol.streaming.sinks import process_available_data

DEFAULT_WAVES = 3


@dataclass(frozen=True)
class Replay:
    """Groups (waves) of staged files to move into stream input directories, and a checkpoint path."""

    files: FileSystem
    waves: Sequence[dict[str, str]]
    checkpoint: str

    def run(self, writer: DataStreamWriter) -> None:
        """Deliver each wave and drain the stream, which resumes from its checkpoint each time."""
        for wave in self.waves:
            self.deliver(wave)
            process_available_data(writer)

    def deliver(self, wave: dict[str, str]) -> None:
        for source, target in wave.items():
            self.files.move(source, target)


def replay_extracts(
    extracts: Extracts, workspace: Workspace, n_waves: int = DEFAULT_WAVES
) -> tuple[Extracts, Replay]:
    """Return one stream per extract and a replay that feeds them in equal ``arrived_at`` intervals."""
    spark = workspace.spark
    fs = FileSystem(workspace.spark)
    epoch_seconds = F.expr("bigint(arrived_at - TIMESTAMP_NTZ '1970-01-01')")
    time_range = (
        union_sources(extracts, "arrived_at")
        .agg(F.min(epoch_seconds), F.max(epoch_seconds))
        .first()
    )
    start, end = (bound or 0 for bound in time_range)
    wave_expr = F.floor((epoch_seconds - start) * n_waves / (end - start + 1))

    # Scan once per wave, because a partitioned write would sort the wide rows.
    def stage_wave(source_wave: tuple[SourceSpec, int]) -> None:
        spec, wave_index = source_wave
        lines = repartition_for_parallelism(
            extracts[spec].filter(wave_expr == wave_index)
        )
        staging_dir = workspace.path(f"waiting/{spec.name}/wave={wave_index}")
        lines.write.parquet(staging_dir, compression="zstd")

    specs_by_name = {spec.name: spec for spec in extracts}
    source_waves = (
        union_sources(extracts, wave_expr.alias("wave")).dropna().distinct().collect()
    )
    run_concurrently(
        spark,
        stage_wave,
        [(specs_by_name[name], wave_index) for name, wave_index in source_waves],
    )
    for name in specs_by_name:
        fs.make_folder(workspace.path(f"arrived/{name}"))
    waves = [
        {
            entry.path: workspace.path(f"arrived/{spec.name}/{wave_index}-{entry.name}")
            for spec in extracts
            for entry in fs.entries(
                workspace.path(f"waiting/{spec.name}/wave={wave_index}")
            )
            if entry.name.endswith(".parquet")
        }
        for wave_index in range(n_waves)
    ]
    streams = {
        spec: spark.readStream.schema(lines.schema).parquet(
            workspace.path(f"arrived/{spec.name}")
        )
        for spec, lines in extracts.items()
    }
    return streams, Replay(fs, waves, workspace.path("checkpoint"))


def replay_drop_folder(
    restored: RestoredFolder, workspace: Workspace, n_waves: int = DEFAULT_WAVES
) -> tuple[DropFolder, Replay]:
    """Return an empty drop folder and a replay that moves the restored files into it."""
    fs = FileSystem(workspace.spark)
    watched_dir = workspace.path("watched")
    fs.make_folder(watched_dir)
    waves = [{} for _ in range(n_waves)]
    for index, name in enumerate(restored.file_names):
        wave = waves[index * n_waves // len(restored.file_names)]
        wave[f"{restored.path}/{name}"] = f"{watched_dir}/{name}"
    return DropFolder(workspace.spark, watched_dir), Replay(
        fs, waves, workspace.path("checkpoint")
    )
