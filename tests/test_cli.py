"""Tests for the CLI, invoked as a scheduler would invoke it."""

from pathlib import Path

import pytest

from emberlake import cli, schemas
from emberlake.schemas import FACT_TABLE, KEY, STAGING_TABLE
from tests.building import make_feed_df, collect_as_map

EXAMPLE_CSV = Path(__file__).with_name("example_extract.csv")


@pytest.fixture(autouse=True)
def configured(warehouse, monkeypatch):
    monkeypatch.setenv(cli.WAREHOUSE_VARIABLE, warehouse.location)
    monkeypatch.setenv(cli.DATABASE_VARIABLE, "jdbc:derby:memory:commands;create=true")


def run(*args) -> None:
    cli.main(list(map(str, args)))


def test_load_publish_and_report_end_to_end(tmp_path, capsys):
    run("reset")
    run("load", EXAMPLE_CSV)
    run("star")
    run("publish", "--connections", 2)
    run("report", tmp_path / "report", "--from-database", "--format", "csv")
    stdout = capsys.readouterr().out
    assert (
        "10 rows read" in stdout
        and "$999.75" in stdout
        and "2024-01-05 to 2024-02-29" in stdout
    )


def test_refresh_then_merge_then_stream(spark, warehouse, tmp_path):
    custom_header_csv = tmp_path / "renamed.csv"
    custom_header_csv.write_text("No.,Suppression Units\n1,4\n2,5\n3,6\n")
    run("refresh", custom_header_csv, "--header", "No.=Incident Number", "--limit", 2)
    make_feed_df(spark, [{KEY: "2", "suppression_units": "7"}]).write.parquet(
        str(tmp_path / "corrections")
    )
    run("merge", tmp_path / "corrections")
    make_feed_df(spark, [{KEY: "9", "suppression_units": "8"}]).write.parquet(
        str(tmp_path / "landing")
    )
    run("stream", "facts", tmp_path / "landing")
    assert collect_as_map(
        warehouse.read(FACT_TABLE), "incident_id", "number_units_responding"
    ) == {1: 4, 2: 7, 9: 8}
    assert warehouse.read(STAGING_TABLE).columns == list(schemas.STAGING)


def test_query_exports_all_rows(spark, awkward_dataset, tmp_path):
    run("query", "type_violations", awkward_dataset, "--output", tmp_path)
    assert spark.read.parquet(str(tmp_path / "type_violations")).count() == len(
        schemas.DECLARED_TYPES
    )


@pytest.mark.parametrize(
    "arguments",
    [(), ("load",), ("query", "unknown", "."), ("load", ".", "--header", "a=b")],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        run(*arguments)
