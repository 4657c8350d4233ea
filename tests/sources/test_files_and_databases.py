"""Round-trip tests for text files, a relational database and the catalog."""

from decimal import Decimal

import pytest
from lakeworks.session import setting
from lakeworks.sources.catalog import CatalogDatabase
from lakeworks.sources.folders import Folder
from lakeworks.sources.options import read_options
from lakeworks.sources.text_files import (
    export_csv,
    read_csv,
    read_exported_csv,
    read_lines,
)
from tests.support.builders import assert_rows, parse_utc, table
from tests.support.odd_tables import TEXTS

SCHEMA = "note string, serial int, ratio double, price decimal(12,2), seen timestamp"
RECORDS = [
    *(
        (
            text,
            index,
            0.1 + 0.2,
            Decimal("-0.05"),
            parse_utc("2024-02-29 23:59:59.000001"),
        )
        for index, text in enumerate(TEXTS)
    ),
    *[(None, None, None, None, None)] * 2,
    ("old", -1, 1e-300, Decimal("9999999999.99"), parse_utc("1969-12-31 23:59:59.5")),
]


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_export_round_trips_all_values(spark, tmp_path, single_file):
    export_csv(table(spark, SCHEMA, RECORDS), str(tmp_path), single_file)
    assert_rows(read_exported_csv(spark, str(tmp_path), SCHEMA), RECORDS)
    assert (len(list(tmp_path.glob("*.csv"))) == 1) == single_file


def test_read_csv_tolerates_malformed_lines(spark, tmp_path):
    # The malformed lines are synthetic.
    (tmp_path / "part.csv").write_text(
        '1\n\n   \nn/a, a ,2\n3,"b,c",1.5,surplus\n4,null,\n'
    )
    expected = [(1, None, None), (None, " a ", 2), (3, "b,c", None), (4, "null", None)]
    assert_rows(read_csv(spark, str(tmp_path), "a int, b string, c int"), expected)


def test_line_numbers_are_consecutive_across_files_and_splits(
    spark, tmp_path, many_tasks
):
    lines = [f"line {number}" if number % 10 else "" for number in range(1, 301)]
    (tmp_path / "a.csv").write_text("\n".join(lines[:40]) + "\n")
    (tmp_path / "b.csv").write_text("\n".join(lines[40:]) + "\n")
    with setting(spark, "spark.sql.files.maxPartitionBytes", 300):
        assert_rows(read_lines(spark, str(tmp_path)), list(enumerate(lines, start=1)))


def test_catalog_replace_overwrites_managed_table(spark):
    catalog = CatalogDatabase.scratch(spark, "test")
    catalog.replace("things", spark.range(5))
    catalog.replace("things", table(spark, SCHEMA, RECORDS))
    assert_rows(spark.sql(f"SELECT * FROM {catalog.name}.things"), RECORDS)
    assert spark.catalog.getTable(f"{catalog.name}.things").tableType == "MANAGED"


def test_read_note_treats_truncated_file_as_missing(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_note("whole", ["first", "second"])
    assert folder.read_note("whole") == ["first", "second"]
    text = (tmp_path / "whole").read_text()
    for length in range(len(text)):
        (tmp_path / "cut").write_text(text[:length])
        assert folder.read_note("cut") is None


def test_read_options_parses_key_value_file(tmp_path):
    # The credentials are dummy values.
    (tmp_path / "options").write_text("# warehouse\nuser = loader\n\npassword=a=b\n")
    assert read_options(str(tmp_path / "options")) == {
        "user": "loader",
        "password": "a=b",
    }
