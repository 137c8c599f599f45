"""Tests for reading daily files and drop folders from disk."""

import pytest

from crisol.operators.csv_checks import check_headers
from crisol.sources.archive import restore_drop_folder
from crisol.sources.daily_files import read_daily_files
from crisol.sources.drop_folder import DropFolder, parse_extracts
from crisol.sources.tables import Tables
from crisol.sources.workspace import Workspace
from crisol.specs import COMUNICACIONES
from tests.support import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    to_multiset,
    make_dataframe,
    write_csv,
)

FIELDS = COMUNICACIONES.fields


def read_folder(spark, path, **options):
    folder = DropFolder(spark, str(path), **options)
    files = folder.inspect()
    return parse_extracts(folder.read_text(files), files)[COMUNICACIONES]


@pytest.fixture(scope="module")
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2500)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    return session


def test_line_order_is_preserved_across_splits_and_part_files(small_splits, tmp_path):
    for part, codes in {9: range(1, 201), 10: range(201, 301)}.items():
        path = tmp_path / "catalogue-20240304.csv" / f"part-{part}.csv"
        write_csv(path, FIELDS, *({"codsap": str(code)} for code in codes))
    lines_df = read_daily_files(
        small_splits, COMUNICACIONES, str(tmp_path / "catalogue"), [MONDAY]
    )
    assert set(to_multiset(lines_df, "line_id", "codsap")) == {
        (n, str(n)) for n in range(1, 301)
    }


def test_each_daily_file_uses_its_own_header_and_line_numbers(spark, tmp_path):
    headers = {
        MONDAY: FIELDS,
        TUESDAY: [*reversed(FIELDS), "file_date"],
        WEDNESDAY: FIELDS,
    }
    for day, columns in headers.items():
        lines = ({"codsap": f"{day}/{line_id}"} for line_id in (1, 2))
        write_csv(tmp_path / f"catalogue-{day:%Y%m%d}.csv", columns, *lines)
    lines_df = read_daily_files(
        spark, COMUNICACIONES, str(tmp_path / "catalogue"), headers
    )
    expected = {
        (day, line_id, f"{day}/{line_id}"): 1 for day in headers for line_id in (1, 2)
    }
    assert to_multiset(lines_df, "file_date", "line_id", "codsap") == expected


def test_drop_folder_line_ids_match_file_line_numbers(small_splits, tmp_path):
    lines = ({"codsap": str(line_id)} for line_id in range(2, 302))
    write_csv(tmp_path / "a folder" / "comunicaciones-20240304.csv", FIELDS, *lines)
    lines_df = read_folder(small_splits, tmp_path / "a folder")
    assert set(to_multiset(lines_df, "line_id", "codsap")) == {
        (n, str(n)) for n in range(2, 302)
    }


def test_spreadsheet_export_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "comunicaciones-20240304.csv"
    columns = [*(name.upper() for name in reversed(FIELDS[1:])), "Extra", "CodSap"]
    write_csv(
        path, columns, {"codsap": "007", FIELDS[-1]: '"ñ, \\"x\\""', "extra": "dropped"}
    )
    path.write_bytes(b"\xef\xbb\xbf" + path.read_bytes().replace(b"\n", b"\r\n"))

    daily_df = read_daily_files(
        spark, COMUNICACIONES, str(tmp_path / "comunicaciones"), [MONDAY]
    )
    for lines_df in (daily_df, read_folder(spark, tmp_path, from_spreadsheets=True)):
        assert to_multiset(lines_df, "codsap", FIELDS[-1], FIELDS[1]) == {
            ("007", 'ñ, "x"', None): 1
        }


def test_header_validation_is_consistent_with_loader(spark):
    header = ",".join(FIELDS)
    headers = [
        f"\N{BYTE ORDER MARK}{header}",
        f"{header}\r",
        f" {header}",
        f"{header},extra\r",
    ]
    files_df = make_dataframe(
        spark,
        (
            {
                "file_name": f"comunicaciones-2024030{day}.csv",
                "arrived_at": day,
                "header": header,
            }
            for day, header in enumerate(headers, 1)
        ),
    )
    lines_df = files_df.selectExpr(
        "arrived_at AS line_id", "file_name", "'7' AS line_text"
    )
    restored = restore_drop_folder(files_df, lines_df, Workspace(spark))
    statuses = {
        (file.file_name, file.status)
        for file in DropFolder(spark, restored.path).inspect()
    }

    assert statuses == set(to_multiset(check_headers(files_df), "file_name", "status"))
    assert to_multiset(read_folder(spark, restored.path), "file_date") == {(MONDAY,): 1}


def test_empty_folder_returns_no_rows(spark, tmp_path):
    assert read_folder(spark, tmp_path).isEmpty()


def test_multipart_archive_restore_matches_single_part_restore(spark, awkward_dir):
    def restore_and_read(**options):
        restored = restore_drop_folder(
            *Tables(spark, awkward_dir).landing(), Workspace(spark), **options
        )
        return to_multiset(restored.with_archive_ids(read_folder(spark, restored.path)))

    expected = restore_and_read()
    assert expected and restore_and_read(lines_per_part=7) == expected
