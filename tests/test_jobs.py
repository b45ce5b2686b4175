"""End-to-end tests for the batch jobs: output, idempotency and state after a failure."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from emberlake import schemas
from emberlake.analytics.ignition import ignition_losses
from emberlake.operators.constraints import ConstraintError
from emberlake.plans import audit, refresh, report, star, upserts
from emberlake.plans.staging import load_staging
from emberlake.queries import audits, workspace
from emberlake.schemas import FACT_TABLE, KEY, QUARANTINE_TABLE, STAGING_TABLE
from emberlake.sources.extracts import Source, open_extract
from emberlake.sources.keyed import KeyedTable
from emberlake.sources.warehouse import Warehouse
from tests.building import (
    collect_sorted,
    make_feed_df,
    collect_as_map,
    records,
    settings,
    write_parquet,
)

# Synthetic ten-row extract with one duplicate key, one missing key and several malformed values.
EXAMPLE_SOURCE = Source(str(Path(__file__).with_name("example_extract.csv")), "csv")


def collect_refreshed_tables(warehouse: Warehouse) -> dict[str, list]:
    return {
        table: collect_sorted(df)
        for table, df in warehouse.read_all(refresh.REFRESH_SCHEMAS).items()
    }


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory) -> Warehouse:
    """Build a shared warehouse from the example extract. Tests that write should use ``example_copy``."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("example")))
    refresh.full_refresh(EXAMPLE_SOURCE, warehouse)
    return warehouse


@pytest.fixture
def example_copy(example, warehouse) -> Warehouse:
    warehouse.replace_all(example.read_all(refresh.REFRESH_SCHEMAS))
    return warehouse


def test_example_extract_produces_expected_staging_rows(example):
    columns = (
        "incident_datetime",
        "block",
        "street",
        "actions_taken",
        "longitude",
        "property_loss",
    )
    assert collect_as_map(example.read(STAGING_TABLE), KEY, *columns) == {
        "101": (
            datetime(2024, 1, 5, 8, 15, 30),
            "100",
            "Oak St",
            ["Extinguish", "Ventilate"],
            -122.41,
            15000.0,
        ),
        "102": (
            datetime(2024, 1, 5, 0, 2),
            "",
            "Oak St/Elm St",
            ["Investigate"],
            -122.42,
            0.0,
        ),
        "103": (
            datetime(2024, 1, 31, 23, 59, 59),
            "",
            "12A Pine St",
            ["Tow"],
            0.0,
            999.5,
        ),
        "104": (datetime(2024, 2, 29, 8), "", "", [], 0.0, 1000.0),
        "105": (None, "100", "Oak St", ["Investigate", "Investigate"], 0.0, 0.0),
        "106": (None, "", "500", ["Extinguish"], -122.3, -50.0),
        "107": (
            datetime(2024, 2, 14, 17, 45),
            "7",
            "Bay Ave",
            ["Extinguish", "Rescue", "Ventilate"],
            -122.39,
            10000.0,
        ),
        "108": (
            datetime(2024, 2, 16, 8, 30),
            "3",
            '"Old" Mill, Rear',
            [],
            -122.4,
            9999.5,
        ),
    }


def test_written_tables_match_declared_schemas(example):
    for table, df in example.read_all(refresh.REFRESH_SCHEMAS).items():
        assert df.dtypes == list(refresh.REFRESH_SCHEMAS[table].items())


@pytest.mark.parametrize("file_format", report.FORMATS)
def test_report_overwrites_previous_report(spark, example, tmp_path, file_format):
    output = report.ExportFolder(str(tmp_path), file_format)
    output.write("summary", spark.range(3))
    (tmp_path / "notes.txt").write_text("kept")
    report.write_warehouse_report(example, output)
    summary = [
        row["value"]
        for row in records(output.read(spark, "summary").orderBy("position"))
    ]
    assert summary == [
        "8",
        "8",
        "0",
        "1.00",
        "2024-01-05 to 2024-02-29",
        "0",
        "3.00",
        "$999.75",
        "37.5%",
    ]
    assert (
        collect_as_map(output.read(spark, "nulls"), "column_name", "null_pct")[
            "intersection_directions"
        ]
        == "87.50%"
    )
    assert output.read(spark, "chart_units_loss").count() == 8
    assert len(list(tmp_path.iterdir())) == 7 + 6 + 1


def test_audit_reports_source_line_numbers(spark, warehouse):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        audit.audit_extract(EXAMPLE_SOURCE, warehouse)

    def collect_findings(table: str, *columns: str) -> list[tuple]:
        return sorted(warehouse.read(table).select(*columns).collect())

    assert collect_findings(
        "audit_unreadable_cells", "line_no.line_no", "raw_value"
    ) == [
        (6, "(37.7, -122.4)"),
        *(
            (8, raw_value)
            for raw_value in ("1,200", "POINT (-122.5 abc)", "not a date", "x")
        ),
    ]
    dropped_rows = collect_findings(
        "quarantine_dropped_rows", "line_no.line_no", "reason", "kept_line_no.line_no"
    )
    assert dropped_rows == [(4, "conflict", 2), (5, "no_key", None)]
    assert collect_findings("audit_alarm_dates", KEY, "days_off") == [("102", 1)]
    assert not warehouse.exists(STAGING_TABLE)


def test_retry_recovers_from_partial_refresh(
    spark, example, awkward_dataset, monkeypatch
):
    warehouse = workspace.copy_warehouse(spark, awkward_dataset)
    errors = []
    original_take_in = Warehouse.take_in

    def fail_once(self, table, folder):
        if table == schemas.LOCATIONS.table and not errors:
            assert self.read(
                FACT_TABLE
            ).isEmpty(), "old facts must not stand beside new dimensions"
            raise OSError("no space left")
        original_take_in(self, table, folder)

    monkeypatch.setattr(Warehouse, "take_in", fail_once)
    counts_df = refresh.full_refresh(
        EXAMPLE_SOURCE,
        warehouse,
        retry=refresh.RetryPolicy(delay_seconds=0, on_error=errors.append),
    )
    expected = collect_refreshed_tables(example)
    assert [str(error) for error in errors] == ["no space left"]
    assert collect_refreshed_tables(warehouse) == expected
    assert collect_as_map(counts_df, "table_name", "row_count") == {
        table: len(rows) for table, rows in expected.items()
    }


def test_refresh_writes_staging_and_facts_once_and_removes_temp_output(
    warehouse, monkeypatch
):
    written_column_sets = []
    original_init = DataFrameWriter.__init__

    def record_write(self, df):
        written_column_sets.append(set(df.columns))
        original_init(self, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_write)
    refresh.full_refresh(EXAMPLE_SOURCE, warehouse)
    written_column_sets.remove(set(schemas.QUARANTINE))
    assert [
        sum(columns >= set(schema) for columns in written_column_sets)
        for schema in (schemas.STAGING, schemas.FACT)
    ] == [1, 1]
    assert not list(Path(warehouse.location).glob("draft*"))


def test_call_types_ignition_and_extra_time_formats_are_opt_in(
    spark, warehouse, tmp_path
):
    lines = [
        "Incident Number,Incident Date,Call Type,Ignition Cause",
        "1,2023-03-12 02:30,Fire,Arson",
    ]
    lines += [
        "2,31/12/2024,Alarm,NA",
        "3,1/2/2024,Fire",
        "1,,Dropped,Dropped",
        "PENDING,031/12/2024,Unfit,Lightning",
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    default_source = Source(str(tmp_path / "export.csv"), "csv")
    extended_source = default_source._replace(
        time_formats=["yyyy-MM-dd HH:mm", "d/M/yyyy"],
        detail_headers=schemas.UNSTAGED_HEADERS,
    )

    def refresh_and_collect(source: Source) -> tuple[dict, dict]:
        refresh.full_refresh(source, warehouse)
        facts_df = star.read_facts_with_names(warehouse, [schemas.CALL_TYPES])
        timestamped_df = warehouse.read(STAGING_TABLE).dropna(
            subset="incident_datetime"
        )
        return collect_as_map(
            facts_df, "incident_id", "call_type_id", "call_type"
        ), collect_as_map(timestamped_df, KEY, "incident_datetime")

    assert refresh_and_collect(extended_source) == (
        {1: (2, "Fire"), 2: (1, "Alarm"), 3: (2, "Fire")},
        {
            "1": datetime(2023, 3, 12, 2, 30),
            "2": datetime(2024, 12, 31),
            "3": datetime(2024, 1, 2),
        },
    )
    causes = collect_as_map(
        warehouse.read(schemas.DETAILS_TABLE), KEY, "ignition_cause"
    )
    assert causes == {"1": "Arson", "2": None, "3": None, "PENDING": "Lightning"}
    losses_df = ignition_losses(*open_extract(spark, extended_source)[:2])
    assert collect_as_map(losses_df, "ignition_cause", "incidents") == {
        "Arson": 1,
        "Lightning": 1,
        None: 2,
    }
    assert refresh_and_collect(default_source) == (
        dict.fromkeys([1, 2, 3], (None, None)),
        {"3": datetime(2024, 1, 2)},
    )
    assert warehouse.read(schemas.CALL_TYPES.table).isEmpty() and warehouse.read(
        schemas.DETAILS_TABLE
    ).columns == [KEY]


def test_last_error_propagates_when_retries_are_exhausted():
    errors = []
    with pytest.raises(ZeroDivisionError):
        refresh.RetryPolicy(times=2, delay_seconds=0, on_error=errors.append).run(
            lambda: 1 / 0
        )
    assert len(errors) == 3


@pytest.mark.parametrize("job", [load_staging, refresh.full_refresh])
def test_invalid_input_leaves_warehouse_unchanged(example, example_copy, tmp_path, job):
    write_parquet(
        tmp_path / "keyless" / "a.parquet", {"line_no": "bigint"}, [{"line_no": 1}]
    )
    write_parquet(
        tmp_path / "damaged" / "a.parquet",
        {"line_no": "bigint", KEY: "string"},
        [{"line_no": 1, KEY: "1"}],
    )
    # Deliberately not a Parquet file.
    (tmp_path / "damaged" / "b.parquet").write_text("cut off in transit")
    expected_errors = {
        "absent": "PATH_NOT_FOUND",
        "keyless": "no column incident_number",
        "damaged": "FAILED_READ_FILE",
    }
    for folder, message in expected_errors.items():
        with pytest.raises(Exception, match=message):
            job(Source(str(tmp_path / folder)), example_copy)
    assert collect_refreshed_tables(example_copy) == collect_refreshed_tables(example)


def test_staging_only_refresh_truncates_star_schema(example_copy):
    counts = collect_as_map(
        refresh.full_refresh(EXAMPLE_SOURCE, example_copy, load_star=False, limit=4),
        "table_name",
        "row_count",
    )
    assert counts == {**dict.fromkeys(refresh.REFRESH_SCHEMAS, 0), STAGING_TABLE: 2}


@pytest.mark.parametrize(
    ("table", "damage", "message"),
    [
        (FACT_TABLE, lambda df: df.union(df), "repeated_key"),
        (FACT_TABLE, lambda df: df.where("incident_id != 101"), "do not add up"),
        (schemas.BATTALIONS.table, lambda df: df.replace("B01", None), "null_key"),
        (schemas.CALENDAR_TABLE, lambda df: df.where("month = 1"), "date_time_key"),
    ],
)
def test_star_validation_rejects_constraint_violations(example, table, damage, message):
    tables = example.read_all(refresh.REFRESH_SCHEMAS)
    with pytest.raises(ConstraintError, match=message):
        star.validate_star(
            {**tables, table: damage(tables[table])}, tables[STAGING_TABLE]
        )


def test_tables_refreshed_in_namespace_are_queryable_with_sql(spark, tmp_path):
    for limit in (1, 2):
        refresh.full_refresh(
            EXAMPLE_SOURCE, Warehouse(spark, str(tmp_path), "fire"), limit=limit
        )
        assert (
            spark.sql(
                "FROM fire.fact_incident JOIN fire.dim_battalion USING (battalion_id)"
            ).count()
            == limit
        )


def test_reset_truncates_only_declared_warehouse_tables(spark, example, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "reset_twice")
    warehouse.replace_all(
        {"notes": spark.range(3), **example.read_all([STAGING_TABLE, FACT_TABLE])}
    )
    for _ in range(2):
        refresh.reset_warehouse(warehouse)
        metadata_df = (
            refresh.describe_warehouse(warehouse)
            .orderBy("table_name", "position")
            .drop("position")
        )
        declared_schemas = sorted(schemas.WAREHOUSE_SCHEMAS.items())
        assert metadata_df.collect() == [
            (table, *field, 0)
            for table, schema in declared_schemas
            for field in schema.items()
        ]
    assert {table.name for table in spark.catalog.listTables("reset_twice")} == {
        "notes",
        *schemas.WAREHOUSE_SCHEMAS,
    }
    assert spark.table("reset_twice.notes").count() == 3


def test_upserts_are_idempotent(spark, awkward_dataset):
    warehouse = workspace.copy_warehouse(spark, awkward_dataset)
    staging_df = workspace.staged(spark, awkward_dataset)

    def upsert_and_collect() -> dict[str, list]:
        upserts.upsert_staging(
            workspace.read_archived_feed(spark, awkward_dataset), warehouse
        )
        upserts.upsert_calendar(staging_df, warehouse)
        upserts.upsert_code_dimensions(staging_df, warehouse)
        upserts.upsert_locations(staging_df, warehouse)
        upserts.upsert_facts(
            staging_df,
            star.read_dimensions(warehouse, *schemas.STAGED_DIMENSIONS),
            warehouse,
        )
        return collect_refreshed_tables(warehouse)

    assert upsert_and_collect() == upsert_and_collect()
    assert upserts.upsert_locations(staging_df, warehouse).ranges == []
    assert (
        warehouse.read(upserts.KEYLESS_TABLE).count()
        and warehouse.read(QUARANTINE_TABLE).count()
    )


def test_out_of_order_feeds_preserve_star_schema_integrity(spark, example_copy):
    time_fields = {"incident_date": "2025-05-05", "alarm_dttm": "2025-05-05 10:00:00"}
    latest_delivery = {
        "delivery_id": 9,
        KEY: "101",
        "address": "1 New St",
        "battalion": "B77",
        **time_fields,
    }
    older_deliveries = [
        {"delivery_id": 1, KEY: "101", "address": "2 Old St"},
        {"delivery_id": 2, KEY: "900", "address": "500"},
    ]
    for deliveries in ([latest_delivery], older_deliveries):
        upserts.apply_feed(make_feed_df(spark, deliveries), example_copy)
    star.validate_star(
        example_copy.read_all(refresh.REFRESH_SCHEMAS), example_copy.read(STAGING_TABLE)
    )
    assert (
        records(audits.staging_fact_reconciliation(spark, example_copy.location)) == []
    )
    changed_df = star.read_facts_with_names(example_copy).where(
        col("incident_id").isin(101, 900)
    )
    assert collect_as_map(
        changed_df, "incident_id", "address", "battalion_name", "date_time_key"
    ) == {
        101: ("1 New St", "B77", date(2025, 5, 5)),
        900: ("500", None, None),
    }


def test_feeds_keep_fact_and_quarantine_tables_in_sync_with_staging(
    spark, example_copy
):
    invalid_delivery = {
        "delivery_id": 1,
        KEY: "101",
        "zipcode": "far too long a code",
        "estimated_property_loss": "7",
    }
    first_batch = [
        invalid_delivery,
        {"delivery_id": 2, KEY: "PENDING"},
        {"delivery_id": 3, "city": "No number"},
    ]
    second_batch = [{"delivery_id": 4, KEY: "101", "estimated_property_loss": "8"}]
    for deliveries, quarantined_keys, expected_losses in [
        (first_batch, {"101", "PENDING"}, {}),
        (second_batch, {"PENDING"}, {101: 8}),
    ]:
        upserts.apply_feed(make_feed_df(spark, deliveries), example_copy)
        tables = example_copy.read_all(
            [*refresh.REFRESH_SCHEMAS, upserts.KEYLESS_TABLE]
        )
        star.validate_star(tables, tables[STAGING_TABLE])
        assert (
            collect_as_map(tables[QUARANTINE_TABLE], KEY, "reason").keys()
            == quarantined_keys
        )
        assert (
            collect_as_map(
                tables[FACT_TABLE].where("incident_id = 101"),
                "incident_id",
                "property_loss_amount",
            )
            == expected_losses
        )
        assert collect_as_map(tables[upserts.KEYLESS_TABLE], "delivery_id", "city") == {
            3: "No number"
        }


def test_staging_is_scanned_only_when_location_loses_its_source_incident(
    spark, warehouse, monkeypatch
):
    refresh.full_refresh(EXAMPLE_SOURCE, warehouse)
    scanned_tables = []
    original_read = KeyedTable.read
    monkeypatch.setattr(
        KeyedTable,
        "read",
        lambda table: scanned_tables.append(table.name) or original_read(table),
    )

    def apply_feed_and_get_cities(*deliveries: tuple) -> tuple:
        rows = (
            dict(zip(("delivery_id", KEY, "address", "city"), delivery))
            for delivery in deliveries
        )
        upserts.apply_feed(make_feed_df(spark, rows), warehouse)
        cities = collect_as_map(
            warehouse.read(schemas.LOCATIONS.table), "address", "city"
        )
        return cities["100 Oak St"], cities["500"]

    assert apply_feed_and_get_cities(
        (1, "105", "100 Oak St", "Higher"), (2, "106", "500", "Own")
    ) == ("Metro", "Own")
    assert STAGING_TABLE not in scanned_tables
    assert apply_feed_and_get_cities(
        (3, "101", "1 New St", "Moved"), (4, "106", "1 New St", "Moved")
    ) == ("Higher", "Own")
    assert apply_feed_and_get_cities((5, "900", "500", "Successor")) == (
        "Higher",
        "Successor",
    )
    assert scanned_tables.count(STAGING_TABLE) == 1
