"""End-to-end CLI tests, from CSV files on disk to the stored tables."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest

from crisol.cli import main
from crisol.fields import ERP_NAME, PRODUCT_NAME, WEB_NAME
from crisol.plans.exchange import apply_change_set
from crisol.sources.documents import DocumentStore
from crisol.sources.handoff import read_handoff
from crisol.sources.product_table import ProductTable
from crisol.sources.versioned import EMPTY_VERSION, VersionedTable
from crisol.specs import COMUNICACIONES, SAP, WEBREDES
from crisol.streaming.ingest import read_file_registry
from tests.support import to_multiset, to_dicts, write_csv

EXAMPLE_CONFIG = Path(__file__).parent.parent / "crisol.example.toml"

BACKFILL = "backfill --first 20240304 --last 20240306"

LATE_LINES = {"codsap": "1", ERP_NAME: "OLD"}, {"codsap": "2", ERP_NAME: "GEL"}


class Deployment:
    """A test deployment that runs the example configuration in an isolated directory."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.config = folder / "crisol.toml"
        self.config.write_text(
            EXAMPLE_CONFIG.read_text().replace('"data/', f'"{folder}/')
        )

    def deliver(self, spec, day, *lines, columns=None):
        write_csv(
            self.folder / f"incoming/{spec.name}-{day}.csv",
            columns or spec.fields,
            *lines,
        )

    def run(self, command):
        return main([*command.split(), "--config", str(self.config), "--env", "local"])

    def table(self, name="golden_records"):
        return ProductTable(self.spark, str(self.folder / name))

    def records(self, *fields):
        return sorted(to_multiset(self.table().read(), "codsap", *fields).elements())

    def raw_rows(self, spec, *fields):
        df = self.table(f"warehouse/{spec.name}").read()
        return sorted(to_multiset(df, "codsap", *fields).elements())


@pytest.fixture
def site(spark, tmp_path):
    return Deployment(spark, tmp_path)


def test_daily_loads_todays_files_into_both_sinks(site, caplog, capsys):
    today = f"{date.today():%Y%m%d}"
    site.deliver(
        SAP, today, {"codsap": "1", ERP_NAME: "CREMA"}, {"codsap": "2", ERP_NAME: "GEL"}
    )
    site.deliver(
        WEBREDES,
        today,
        {"codsap": "1", WEB_NAME: "Old"},
        {"codsap": "1", WEB_NAME: "New"},
    )
    site.deliver(COMUNICACIONES, "20240304", {"codsap": "3"})

    for _ in range(2):
        assert site.run("daily") == 0
        assert site.records(PRODUCT_NAME) == [("1", "New"), ("2", "GEL")]
        assert site.table("warehouse/webRedes").read().count() == 2
    assert "skipping comunicaciones" in caplog.text
    assert site.run("status") == 0
    assert "is at version 2" in capsys.readouterr().out


def test_daily_writes_nothing_for_missing_or_invalid_files(site, capsys):
    site.deliver(
        COMUNICACIONES, "20240304", {"codsap": "1"}, columns=COMUNICACIONES.fields[:-1]
    )
    assert site.run("daily --date 20240305") == 0
    assert site.run("daily --date 20240304 --source comunicaciones") == 1
    assert (
        "lacks required columns: desmaterialmedidacatalogo" in capsys.readouterr().err
    )
    assert site.table().current == EMPTY_VERSION


def test_retract_reverts_bad_file_after_backfill(site):
    site.deliver(SAP, "20240304", {"codsap": "1", ERP_NAME: "BAD"}, {"codsap": "2"})
    site.deliver(SAP, "20240306", {"codsap": "1", ERP_NAME: "GOOD"})
    assert site.run(BACKFILL) == 0
    assert site.records(PRODUCT_NAME) == [("1", "BAD"), ("2", "")]
    assert site.run("retract --source sap --date 20240304") == 0
    assert site.records(PRODUCT_NAME) == [("1", "GOOD")]
    assert site.raw_rows(SAP, ERP_NAME) == [("1", "GOOD")]
    assert site.run("retract --source sap --date 20240304") == 1

    for command in (
        BACKFILL,
        "daily --date 20240304",
        f"load-folder {site.folder}/incoming",
    ):
        assert site.run(command) == 0
        assert (
            site.records(PRODUCT_NAME)
            == site.raw_rows(SAP, ERP_NAME)
            == [("1", "GOOD")]
        )

    site.deliver(SAP, "20240304", {"codsap": "1", ERP_NAME: "MENDED"})
    assert site.run(BACKFILL) == 0
    assert site.records(PRODUCT_NAME, ERP_NAME) == [("1", "MENDED", "GOOD")]


@pytest.mark.parametrize(
    "command", [BACKFILL, "daily --date 20240304", "load-folder {}/incoming"]
)
def test_late_file_does_not_overwrite_newer_data_in_either_sink(site, command):
    site.deliver(SAP, "20240305", {"codsap": "1", ERP_NAME: "NEW"})
    assert site.run("daily --date 20240305") == 0
    site.deliver(SAP, "20240304", *LATE_LINES)
    assert site.run(command.format(site.folder)) == 0
    assert (
        site.records(ERP_NAME)
        == site.raw_rows(SAP, ERP_NAME)
        == [("1", "NEW"), ("2", "GEL")]
    )
    assert site.records(PRODUCT_NAME) == [("1", "OLD"), ("2", "GEL")]


def test_redelivered_file_replaces_original_delivery(site):
    site.deliver(SAP, "20240304", {"codsap": "1", ERP_NAME: "OLD"}, {"codsap": "gone"})
    site.deliver(SAP, "20240305", {"codsap": "1", ERP_NAME: "NEW"})
    assert site.run(BACKFILL) == 0
    site.deliver(SAP, "20240304", {"codsap": "1", ERP_NAME: "MENDED"})
    assert site.run("daily --date 20240304") == 0
    assert site.records(PRODUCT_NAME, ERP_NAME) == [("1", "MENDED", "NEW")]
    assert site.raw_rows(SAP, ERP_NAME) == [("1", "NEW")]


def test_late_file_preserves_newer_data_when_replay_is_unavailable(site):
    site.deliver(SAP, "20240305", {"codsap": "1", ERP_NAME: "NEW"})
    assert site.run(BACKFILL) == site.run("repair") == 0
    site.deliver(SAP, "20240304", *LATE_LINES)
    assert site.run(BACKFILL) == 0
    assert site.records(ERP_NAME) == [("1", "NEW"), ("2", "GEL")]


def test_load_folder_rerun_does_not_overwrite_newer_data(site):
    write_csv(
        site.folder / "drop/sap-20240304.csv",
        SAP.fields,
        {"codsap": "1", ERP_NAME: "OLD"},
    )
    site.deliver(SAP, "20240305", {"codsap": "1", ERP_NAME: "NEW"})
    load_folder = f"load-folder {site.folder}/drop"
    assert (
        site.run(load_folder)
        == site.run("daily --date 20240305")
        == site.run(load_folder)
        == 0
    )
    assert site.records(ERP_NAME) == site.raw_rows(SAP, ERP_NAME) == [("1", "NEW")]
    assert site.table().current.number == 2


def test_backfill_keeps_values_preserved_by_patch(site):
    site.deliver(SAP, "20240304", {"codsap": "1", "gama": "top"})
    site.deliver(SAP, "20240305", {"codsap": "1", ERP_NAME: "GEL"})
    for command in ("daily --date 20240304", "patch --date 20240305", BACKFILL):
        assert site.run(command) == 0
    assert site.records("gama", ERP_NAME) == [("1", "top", "GEL")]


def test_configured_lists_add_fields_and_share_them_across_sources(
    site, capsys, caplog
):
    lists_config = """
        [local.lists]
        fill.add = ["zona"]
        sap = { select.add = ["zona"], rules = ["zona"] }
        webRedes = { select.add = ["zona", "gama"], rules.add = ["zona", "gama"] }
    """
    site.config.write_text(site.config.read_text() + lists_config)
    columns = {SAP: [*SAP.fields, "zona"], WEBREDES: [*WEBREDES.fields, "zona", "gama"]}
    for spec, day, value in zip(
        [SAP, WEBREDES, SAP], ["20240304", "20240304", "20240305"], "abc"
    ):
        line = {"codsap": "1", "zona": value, "gama": value, "sexo": value}
        site.deliver(spec, day, line, columns=columns[spec])
    assert site.run(BACKFILL) == 0
    assert site.records("zona", "gama", "sexo") == [("1", "c", "b", "a")]

    assert site.run("preview --date 20240305") == 0
    assert '"zona": "c"' in caplog.messages[-1]
    site.deliver(SAP, "20240306", {"codsap": "1"})
    assert site.run(BACKFILL) == 1
    assert "lacks required columns: zona" in capsys.readouterr().err


def test_sync_propagates_inserts_updates_and_deletes_to_external_store(site):
    def sync_and_read():
        assert site.run(f"sync {site.folder}/outside") == 0
        store = DocumentStore(site.spark, f"{site.folder}/outside")
        return store.current.number, sorted(
            to_multiset(store.read(), "codsap", "gama").elements()
        )

    site.deliver(SAP, "20240304", *({"codsap": code} for code in "123"))
    assert site.run(BACKFILL) == 0
    assert sync_and_read() == (1, [("1", ""), ("2", ""), ("3", "")])
    lines = (
        {"codsap": "1", "gama": "top"},
        {"codsap": "2", "peticionborrado": "X"},
        {"codsap": "4"},
    )
    site.deliver(SAP, "20240305", *lines)
    assert site.run(BACKFILL) == site.run("purge --first 20240305 --last 20240305") == 0
    expected = [("1", "top"), ("3", ""), ("4", "")]
    assert sync_and_read() == sync_and_read() == (2, expected)

    changes_df = site.spark.read.json(f"{site.folder}/outside/changes/after-1-*")
    assert to_multiset(changes_df, "action") == {
        ("insert",): 1,
        ("replace",): 1,
        ("delete",): 1,
    }
    apply_change_set(DocumentStore(site.spark, f"{site.folder}/outside"), changes_df)
    assert sync_and_read() == (3, expected)


def test_incremental_export_after_import_writes_only_changes(site):
    documents = [
        {
            "_id": {"$oid": "a"},
            "codsap": "1",
            "deslinkvideoId001": "abcdefghijk",
            "rare": 7,
        },
        {"_id": {"$oid": "b"}, "codsap": "2"},
    ]
    (site.folder / "dump.json").write_text("\n".join(map(json.dumps, documents)))
    assert site.run(f"import --option path={site.folder}/dump.json") == 0
    assert site.run(f"import --option path={site.folder}/dump.json") == 1

    site.deliver(
        COMUNICACIONES,
        "20240304",
        {"codsap": "1", "desmaestrocatalogo": "x"},
        {"codsap": "2"},
    )
    assert site.run("snapshots --first 20240304 --last 20240305") == 0
    assert (
        site.run(f"export --as-of 20240309 --since 1 --option path={site.folder}/out")
        == 0
    )
    changes_df = site.spark.read.json(f"{site.folder}/out")
    assert to_multiset(changes_df, "_id", "action") == {("a", "replace"): 1}
    exported_df = changes_df.select("document.*")
    assert to_multiset(exported_df, "_id", "deslinkvideoid001", "rare") == {
        ("a", "abcdefghijk", "7"): 1
    }
    assert "_origin" not in exported_df.columns


def test_import_rejects_duplicate_ids(site):
    (site.folder / "dump.json").write_text('{"_id": "a", "codsap": "1"}\n' * 2)
    assert site.run(f"import --option path={site.folder}/dump.json") == 1
    assert site.table().current == EMPTY_VERSION


def test_patch_applies_configured_rules_and_maintenance_succeeds(site):
    site.deliver(
        SAP,
        "20240304",
        {"codsap": "1", "codean13": "first", "gama": "top"},
        {"codsap": "2"},
    )
    site.deliver(
        SAP,
        "20240305",
        {"codsap": "1", "codean13": "second", ERP_NAME: "GEL"},
        {"codsap": "2", "peticionborrado": "X"},
    )
    commands = [
        "patch --date 20240304",
        "patch --date 20240305",
        "repair",
        "consolidate",
    ]
    for command in [*commands, "purge --first 20240305 --last 20240305"]:
        assert site.run(command) == 0
    assert site.records("codean13", "gama", "id") == [
        ("1", "first", "top", " - 1 - GEL")
    ]


def test_load_folder_skips_invalid_files(site, caplog):
    columns = COMUNICACIONES.fields
    site.deliver(
        COMUNICACIONES,
        "20240304",
        {"codsap": "1", "zona": "sur"},
        columns=[*columns, "Zona"],
    )
    site.deliver(COMUNICACIONES, "20240305", {"codsap": "2"}, columns=columns[:-1])
    assert site.run(f"load-folder {site.folder}/incoming --new-fields") == 0
    assert site.records("zona") == [("1", "sur")]
    assert (
        "comunicaciones-20240305.csv: it lacks desmaterialmedidacatalogo" in caplog.text
    )


def test_new_fields_with_special_names_are_exported_with_latest_values(site):
    field_names = ["_code", "_nota", "_origin", "a.b", "source"]

    def deliver_and_load(day, value):
        line = dict.fromkeys(field_names, value)
        columns = [*COMUNICACIONES.fields, *field_names]
        site.deliver(COMUNICACIONES, day, {"codsap": "1", **line}, columns=columns)
        assert site.run(f"load-folder {site.folder}/incoming --new-fields") == 0

    for day, value in {
        "20240305": "first",
        "20240306": "newest",
        "20240304": "late",
    }.items():
        deliver_and_load(day, value)
    assert site.run(f"export --option path={site.folder}/out") == 0
    (document,) = to_dicts(site.spark.read.json(f"{site.folder}/out"))
    assert [document[name] for name in field_names] == ["newest"] * len(field_names)


def test_watch_folder_ingests_each_file_once(site):
    incoming_dir = site.folder / "incoming"
    site.deliver(COMUNICACIONES, "20240305", {"codsap": "1"})
    assert site.run(f"watch-folder {incoming_dir} --once") == 0
    site.deliver(COMUNICACIONES, "20240304", {"codsap": "2"})
    shutil.copy(incoming_dir / "comunicaciones-20240304.csv", incoming_dir / "copy.csv")
    assert site.run(f"watch-folder {incoming_dir} --once") == 0

    raw_table = VersionedTable(site.spark, str(site.folder / "raw"))
    assert to_multiset(raw_table.read("comunicaciones"), "codsap") == {
        ("1",): 1,
        ("2",): 1,
    }
    assert to_multiset(read_file_registry(raw_table), "status") == {
        ("accepted",): 2,
        ("ignored",): 1,
    }


def test_handoff_writes_daily_extract(site):
    site.deliver(COMUNICACIONES, "20240304", {"codsap": "1"})
    assert site.run(f"hand-off {site.folder}/out --date 20240304") == 0
    assert to_multiset(
        read_handoff(site.spark, f"{site.folder}/out/comunicaciones"), "codsap"
    ) == {("1",): 1}


def test_query_writes_named_report(spark, sample_dir, tmp_path):
    assert (
        main(["query", "extract_calendar", sample_dir, "--output", f"{tmp_path}/out"])
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out").select("source").distinct().count() == 3
    )


@pytest.mark.parametrize(
    ("written", "mistyped", "complaint"),
    [
        ("[local", "[other", "no 'local'"),
        ("warehouse =", "warehose =", "warehose"),
        ('"fill_gap"', '"fill"', "'fill'"),
        ("codean13 =", "codean31 =", "codean31"),
        ("sap =", "erp =", "no base path for sap"),
    ],
)
def test_invalid_config_reports_specific_error(
    site, capsys, written, mistyped, complaint
):
    site.config.write_text(site.config.read_text().replace(written, mistyped))
    assert site.run("daily") == 1
    assert complaint in capsys.readouterr().err
