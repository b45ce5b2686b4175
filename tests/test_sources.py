"""Tests for CSV sources, warehouse tables, merges, database transfer and scratch storage. Malformed lines are synthetic."""

import gzip
import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from emberlake.plans import inferred
from emberlake.plans.staging import load_staging
from emberlake.queries import loading, report
from emberlake.runtime import scratch
from emberlake.schemas import HEADER_FIELDS, KEY, STAGING, STAGING_TABLE
from emberlake.sources import csv_table, datasets, extracts
from emberlake.sources.extracts import Source
from emberlake.sources.keyed import KeyedTable, serial_key_position
from emberlake.sources.line_archive import restore_exports
from emberlake.sources.warehouse import Warehouse
from emberlake.streaming.runner import sum_counts_rule
from tests.building import (
    make_extract_rows,
    collect_as_map,
    records,
    settings,
    make_staged_rows,
    table,
    write_dataset,
)

COUNTS_SCHEMA = {"id": "bigint", "n": "bigint"}


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(folder)


def test_each_export_is_parsed_with_its_own_header(tmp_path, warehouse, caplog):
    files = {
        "a.csv": '﻿Incident Number,zipcode,City\r\n1,04101,"Metro, ""Old"""\r\n\r\n2\r\n3,a"b\r\n4,1,2,3\r\n',
        "b.csv.gz": '"Town",Extra,"Incident Number"\nLater,x,1\nHarbor,x,005\n',
        "c.csv": "incident number\n6\n",
    }
    source = Source(
        write_files(tmp_path / "in", files), "csv", {**HEADER_FIELDS, "Town": "city"}
    )
    assert load_staging(source, warehouse) == 6
    assert collect_as_map(warehouse.read(STAGING_TABLE), KEY, "zip_code", "city") == {
        "1": ("04101", 'Metro, "Old"'),
        "2": (None, None),
        "5": (None, "Harbor"),
    }
    statuses = collect_as_map(
        warehouse.read(extracts.FILE_REPORT_TABLE), "file_name", "status"
    )
    assert statuses == {"a.csv": "loaded", "b.csv.gz": "loaded", "c.csv": "rejected"}
    malformed = collect_as_map(
        warehouse.read(extracts.MALFORMED_TABLE), "line_text", "file_name"
    )
    assert malformed == {'3,a"b': "a.csv", "4,1,2,3": "a.csv"}
    assert all(
        warning in caplog.text
        for warning in ("rejected 1 file(s)", "zipcode (1)", "2 line(s) go to")
    )


@pytest.mark.parametrize(("limit", "incidents"), [(None, 700), (250, 250)])
def test_line_order_is_preserved_across_splits(
    spark, tmp_path, warehouse, limit, incidents
):
    lines = "".join(f"{line % 700},{line}\n" for line in range(3000))
    folder = write_files(
        tmp_path / "in", {"long.csv": "Incident Number,City\n" + lines}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        load_staging(Source(folder, "csv"), warehouse, limit)
    assert collect_as_map(warehouse.read(STAGING_TABLE), KEY, "city") == {
        str(n): str(n) for n in range(incidents)
    }


def test_long_quoted_field_is_not_truncated(tmp_path, warehouse):
    note = 'said "stop", ' * 50_000
    quoted = '"' + note.replace('"', '""') + '"'
    folder = write_files(
        tmp_path / "in",
        {"a.csv": f"Incident Number,Address\n1,{quoted}\n2,{quoted[:-1]}\n"},
    )
    load_staging(Source(folder, "csv"), warehouse)
    assert collect_as_map(warehouse.read(STAGING_TABLE), KEY, "address") == {"1": note}


def test_multiline_csv_allows_newlines_in_fields(tmp_path, warehouse):
    folder = write_files(
        tmp_path / "in",
        {"a.csv": 'Incident Number,Note,Address\n1,x,"9 Oak St\nRear"\n1,x,Later\n'},
    )
    load_staging(Source(folder, "multiline-csv"), warehouse, limit=5)
    assert collect_as_map(warehouse.read(STAGING_TABLE), KEY, "street") == {
        "1": "Oak St\nRear"
    }


def test_row_with_more_fields_than_shared_header_is_rejected(
    spark, tmp_path, warehouse
):
    text = 'Incident Number,Address,City,Call Type\n1,9 Oak St, Rear,Metro,Fire\n2,"a,b,c,d"\n3,x,y,z\n'
    folder = write_files(tmp_path / "in", {"a.csv": text})
    assert load_staging(Source(folder, "multiline-csv"), warehouse) == 3
    assert collect_as_map(warehouse.read(STAGING_TABLE), KEY, "city") == {
        "2": None,
        "3": "y",
    }
    malformed = collect_as_map(
        warehouse.read(extracts.MALFORMED_TABLE), "line_text", "file_name"
    )
    assert malformed == {"1,9 Oak St, Rear,Metro,Fire": "a.csv"}
    with pytest.raises(ValueError, match="more fields than its header: 1,9 Oak St"):
        csv_table.read_csv(spark, folder)


def test_csv_type_inference_uses_all_rows(spark, tmp_path):
    folder = write_files(
        tmp_path / "in", {"a.csv": "code,n,gappy,late\n007,1,1,1\n008,2,NA,x\n"}
    )
    df = csv_table.read_csv(spark, folder, {"code": "string"}, infer_types=True)
    assert sorted(df.collect()) == [("007", 1, 1.0, "1"), ("008", 2, None, "x")]
    assert [data_type for _, data_type in df.dtypes] == [
        "string",
        "bigint",
        "double",
        "string",
    ]


def test_extract_types_are_inferred_and_catalog_lists_staging_columns(spark, tmp_path):
    raw_rows = [
        {KEY: "007", "zipcode": "NA", "city": "Metro"},
        {KEY: "8", "zipcode": "04101"},
    ]
    folder = write_dataset(
        tmp_path,
        {
            datasets.EXTRACT: make_extract_rows(raw_rows),
            datasets.STAGED: make_staged_rows([{}]),
        },
    )
    typed_df = loading.inferred_extract(spark, folder)
    assert collect_as_map(typed_df, KEY, "zipcode", "city") == {
        7: (None, "Metro"),
        8: (4101.0, None),
    }
    expected_columns = [
        (position, *field, 1) for position, field in enumerate(STAGING.items(), start=1)
    ]
    assert report.catalog_columns(spark, folder).collect() == expected_columns


def test_load_inferred_infers_schema_per_file_and_overwrites_previous_load(
    tmp_path, warehouse
):
    inferred.load_inferred(
        write_files(tmp_path / "old", {"old.csv": "x\n1\n"}), warehouse
    )
    files = {"a.csv": 'x,y\n"007",1\n\n1,2,3\n8\n', "later/a.csv": "x\nseven\n"}
    inferred.load_inferred(write_files(tmp_path / "new", files), warehouse)
    typed_df = inferred.read_file(warehouse, "a.csv")
    assert typed_df.dtypes == [
        ("record_no", "bigint"),
        ("x", "bigint"),
        ("y", "double"),
    ]
    assert sorted(typed_df.collect()) == [(1, 7, 1.0), (2, 8, None)]
    assert {
        row["file_name"] for row in records(inferred.read_stored_cells(warehouse))
    } == set(files)
    assert records(warehouse.read(inferred.MALFORMED_TABLE)) == [
        {"file_name": "a.csv", "line_text": "1,2,3"}
    ]


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    folder = write_files(
        tmp_path / "in", {"a.csv": "x,y\n1,2\n", "b.csv": "y,x\n2,1\n"}
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        csv_table.read_csv(spark, folder).collect()


def test_restore_exports_writes_balanced_ordered_part_files(
    spark, tmp_path, like_a_cluster
):
    lines = [("x.csv", 2**number, f"line {number}") for number in range(50)]
    archive_df = table(
        spark,
        {"file_name": "string", "line_no": "bigint", "line_text": "string"},
        lines[::-1],
    )
    restore_exports(archive_df, str(tmp_path / "out"))
    parts = [
        part.read_text().splitlines()
        for part in sorted(tmp_path.glob("out/*/*/part-*"))
    ]
    assert max(map(len, parts)) <= 10 and {part[0] for part in parts} == {"line 0"}
    assert [line for part in parts for line in part[1:]] == [
        text for _, _, text in lines[1:]
    ]


@pytest.mark.parametrize(
    ("location", "namespace", "name"),
    [("", None, "t"), ("w", "../up", "t"), ("w", None, "..")],
)
def test_warehouse_rejects_paths_outside_its_root(spark, location, namespace, name):
    with pytest.raises(ValueError):
        Warehouse(spark, location, namespace).path(name)


@pytest.fixture
def counts(warehouse) -> KeyedTable:
    return KeyedTable(
        warehouse,
        "counts",
        COUNTS_SCHEMA,
        ["id"],
        serial_key_position("id"),
        rows_per_range=10_000,
    )


def test_merge_rewrites_only_affected_range_partitions(spark, counts):
    counts.replace(spark.range(50_000).withColumn("n", lit(1)))
    files_before = set(counts.read().inputFiles())
    merge_result = counts.merge(table(spark, COUNTS_SCHEMA, [(7001, 5), (7002, None)]))
    assert len(files_before - set(counts.read().inputFiles())) == 1 < len(files_before)
    assert collect_as_map(counts.read_written(merge_result), "id", "n") == {
        7001: 5,
        7002: None,
    }
    assert counts.read().count() == 50_000


def test_growing_table_adds_range_partitions_without_rewriting_old_ones(spark, counts):
    def get_range_stats() -> dict[int, tuple]:
        stored_df = spark.read.parquet(counts.warehouse.path(counts.name))
        stats_df = stored_df.groupBy("_range").agg(
            count("*").alias("rows"), F.max("_metadata.file_name").alias("file")
        )
        return collect_as_map(stats_df, "_range", "rows", "file")

    before = {}
    for batch in range(8):
        counts.merge(spark.range(6_000 * batch, 6_000 * (batch + 1)))
        after = get_range_stats()
        assert all(after[start] == before[start] for start in sorted(before)[:-1])
        before = after
    row_counts = [row_count for row_count, _ in before.values()]
    assert sum(row_counts) == 48_000 and max(row_counts) < 15_000


def test_merge_deletes_can_empty_a_range_partition(spark, counts):
    counts.replace(spark.range(50_000))
    counts.merge(
        table(spark, COUNTS_SCHEMA, [(49_999, 1)]), removals=spark.range(-5, 49_998)
    )
    assert collect_as_map(counts.read(), "id", "n") == {49_998: None, 49_999: 1}


def test_merge_is_idempotent_for_same_merge_id(spark, counts):
    for merge_id, rows in [
        ("a", [(1, 10), (None, 1)]),
        ("b", [(1, 5), (2, 5)]),
        ("b", [(1, 5), (2, 5)]),
        ("c", []),
    ]:
        counts.merge(
            table(spark, COUNTS_SCHEMA, rows),
            updated_row=sum_counts_rule("n"),
            merge_id=merge_id,
        )
    assert collect_as_map(counts.read(), "id", "n") == {1: 15, 2: 5, None: 1}


def test_failed_merge_leaves_table_unchanged(spark, counts):
    counts.merge(table(spark, COUNTS_SCHEMA, [(1, 2**62), (5000, 1)]))
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        counts.merge(
            table(spark, COUNTS_SCHEMA, [(1, 2**62), (5000, 1)]),
            updated_row=sum_counts_rule("n"),
        )
    assert collect_as_map(counts.read(), "id", "n") == {1: 2**62, 5000: 1}


def test_replace_removes_stale_partitions_in_dynamic_overwrite_mode(spark, counts):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        counts.replace(spark.range(50_000))
        counts.replace(table(spark, COUNTS_SCHEMA, [(1, 1)]))
    assert collect_as_map(counts.read(), "id", "n") == {1: 1}


def test_failure_during_initial_partitioning_preserves_existing_rows(
    spark, counts, monkeypatch
):
    original_replace = Warehouse.replace

    def fail_partitioned_write(self, name, df, partition_by=()):
        original_replace(
            self,
            name,
            df.mapInArrow(lambda _: 1 / 0, df.schema) if partition_by else df,
            partition_by,
        )

    counts.warehouse.replace(counts.name, table(spark, COUNTS_SCHEMA, [(1, 1)]))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(Warehouse, "replace", fail_partitioned_write)
        counts.merge(table(spark, COUNTS_SCHEMA, [(2, 2)]))
    counts.merge(table(spark, COUNTS_SCHEMA, [(2, 2)]))
    assert collect_as_map(counts.read(), "id", "n") == {1: 1, 2: 2}


def test_catalog_stays_in_sync_with_namespaced_tables(spark, tmp_path):
    warehouse = Warehouse(
        spark, os.path.relpath(tmp_path / "it's 100% relative"), "brigade"
    )
    counts = KeyedTable(warehouse, "counts", COUNTS_SCHEMA, ["id"], col("id"))
    warehouse.recreate("counts", COUNTS_SCHEMA)
    warehouse.append("counts", table(spark, COUNTS_SCHEMA, [(1, 1)]))
    assert collect_as_map(spark.table("brigade.counts"), "id", "n") == {1: 1}
    counts.merge(table(spark, COUNTS_SCHEMA, ((number, 2) for number in range(2, 20))))
    assert collect_as_map(spark.table("brigade.counts"), "id", "n") == {
        1: 1,
        **dict.fromkeys(range(2, 20), 2),
    }
    warehouse.recreate("counts", COUNTS_SCHEMA)
    assert (
        records(spark.table("brigade.counts"))
        == records(warehouse.read("counts"))
        == []
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={scratch.CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert scratch.shared_root(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3), "kept")
    with scratch.scratch_scope():
        scoped_df = scratch.materialize(outer_df, "passing")
        folder = Path(urlparse(scoped_df.inputFiles()[0]).path).parent
        assert folder.is_relative_to(urlparse(scratch.shared_root(spark)).path)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        spark.read.parquet(str(folder))
    assert outer_df.count() == 3
