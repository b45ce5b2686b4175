"""Test WARC round trips, filter pushdown and third-party files. Pages and corrupt archives are synthetic."""

import gzip
import random
import zlib
from collections import Counter
from hashlib import sha1

import pytest

from emberlake.llm import warc
from emberlake.llm.http_messages import decoded
from emberlake.llm.warc_records import compress_record, format_head, format_record
from emberlake.llm.warc_source import SCHEMA, WarcReader, WarcWriter
from emberlake.runtime.scratch import materialize
from tests.building import get_executed_plan, collect_as_map, records, table

PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
EXTERNAL_WARC_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Type: application/warc-fields\r\n"
    b"Content-Length: 4\r\n\r\na: b\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.example/\r\nNote: one\r\n\ttwo\r\nNote: three\r\n"
    b"Content-Type: application/http\r\nContent-Length: 40\r\n\r\n"
    b"HTTP/1.0 404 No\r\nServer: x\r\n\r\nWARC/1.0\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: request\r\nWARC-Target-URI: https://b.example/x\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]


def test_pages_round_trip_and_large_payloads_are_deduplicated(
    spark, tmp_path, like_a_cluster
):
    large = "é" * 500
    small = "x" * 999
    huge = "\r\n\r\nWARC/1.1\r\n\0" * 600_000
    rows = [
        (1, "http://a/", large),
        (3, "a\r\nWARC-Type: x", large),
        (None, None, large),
    ]
    rows += [
        (4, "", small),
        (5, "u", small),
        (6, "u", None),
        (7, "u", ""),
        *[(8, "u", huge)] * 2,
        (2, "u", huge),
    ]
    warc.archive_pages(
        table(spark, PAGES_SCHEMA, rows).selectExpr("*", "1 AS payload", "2 AS page"),
        str(tmp_path),
    )
    revisit_targets = {1: "3", None: "3", 2: "8"}
    assert Counter(
        tuple(row)[:-1] for row in warc.page_inventory(spark, str(tmp_path)).collect()
    ) == Counter(
        (
            n and str(n),
            len(payload),
            sha1(payload).hexdigest(),
            "revisit" if n in revisit_targets else "response",
            revisit_targets.get(n),
        )
        for n, payload in ((n, (html or "").encode()) for n, _, html in rows)
    )
    archive_bytes = b"".join(
        gzip.decompress(archive.read_bytes()) for archive in tmp_path.glob("*.warc.gz")
    )
    assert (
        archive_bytes.count(large.encode()) == 1
        and b"WARC-Target-URI: a%0D%0AWARC-Type: x\r\n" in archive_bytes
    )


@pytest.fixture(scope="module")
def foreign(tmp_path_factory) -> str:
    """Write the same records four ways: uncompressed, gzipped per file, gzipped per record, and with some member lengths declared."""
    archive_dir = tmp_path_factory.mktemp("archives") / "100% foreign"
    archive_dir.mkdir()
    (archive_dir / "plain.warc").write_bytes(b"".join(EXTERNAL_WARC_RECORDS))
    (archive_dir / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(EXTERNAL_WARC_RECORDS))
    )
    (archive_dir / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_WARC_RECORDS))
    )
    (archive_dir / "mixed.warc.gz").write_bytes(
        compress_record(EXTERNAL_WARC_RECORDS[0], 1)
        + gzip.compress(b"".join(EXTERNAL_WARC_RECORDS[1:]))
    )
    (archive_dir / "_unfinished.warc.gz").write_bytes(b"half")
    return str(archive_dir)


def test_reads_third_party_archives(spark, foreign):
    actual = records(
        warc.read_warc(spark, foreign).selectExpr(
            "record_type", "headers.note", "http_line", "payload"
        )
    )
    assert Counter(tuple(row.values()) for row in actual) == {
        ("warcinfo", None, None, b"a: b"): 4,
        ("response", "one two, three", "HTTP/1.0 404 No", b"WARC/1.0\r\n"): 4,
        ("request", None, None, b""): 4,
    }


@pytest.fixture(scope="module")
def unfiltered(spark, foreign):
    return materialize(warc.read_warc(spark, foreign), "records")


@pytest.mark.parametrize(
    "condition",
    [
        "record_type IN ('request', 'warcinfo') AND content_length > 0",
        "NOT startswith(target_uri, 'https') AND contains(content_type, 'http')",
        "NOT target_uri <=> 'http://a.example/' AND refers_to IS NULL",
        "record_type != 'warcinfo' AND NOT http_status IN (200, 301) AND media_type IS NULL",
    ],
)
def test_header_filters_are_pushed_down_and_match_spark(
    spark, foreign, unfiltered, condition
):
    pushdown_df = warc.read_warc(spark, foreign, where=condition).select(
        "file", "record_type"
    )
    assert "Filter (" not in get_executed_plan(pushdown_df)
    assert (
        sorted(pushdown_df.collect())
        == sorted(unfiltered.where(condition).select("file", "record_type").collect())
        != []
    )


def test_dataframe_can_be_reused_with_different_filters(spark, foreign):
    warc_df = warc.read_warc(spark, foreign, ["record_type"])
    requests_df = warc_df.where("record_type = 'request'")
    non_requests_df = warc_df.where("record_type != 'request'")
    assert (requests_df.count(), warc_df.count()) == (4, 12)
    union_df = requests_df.repartition(2).union(non_requests_df.repartition(2))
    assert Counter(record_type for (record_type,) in union_df.collect()) == {
        "request": 4,
        "response": 4,
        "warcinfo": 4,
    }


def test_filtered_or_pruned_payloads_are_not_decoded(spark, tmp_path):
    corrupt_record = bytearray(
        compress_record(
            format_record(
                {"WARC-Type": "resource"}, random.Random(1).randbytes(99_999)
            ),
            1,
        )
    )
    corrupt_record[-5_000] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + compress_record(EXTERNAL_WARC_RECORDS[0], 1)
    )
    filtered_df = warc.read_warc(spark, str(tmp_path), where="record_type = 'warcinfo'")
    assert collect_as_map(filtered_df, "record_type", "payload") == {
        "warcinfo": b"a: b"
    }
    assert warc.read_warc(spark, str(tmp_path / "a.warc.gz"), ["headers"]).count() == 2
    with pytest.raises(Exception, match="a.warc.gz is damaged"):
        warc.read_warc(spark, str(tmp_path)).collect()


def response(status: int, headers: dict[str, str], payload: bytes) -> bytes:
    block = format_head(f"HTTP/1.1 {status}", headers) + payload
    return compress_record(
        format_record(
            {"WARC-Type": "response", "Content-Type": "application/http"}, block
        ),
        1,
    )


def test_http_filters_apply_before_payload_decoding(spark, tmp_path):
    headers = {"Content-Type": "Text/HTML; charset=utf-8", "Content-Encoding": "gzip"}
    corrupt_record = bytearray(
        response(200, {"Content-Type": "image/png"}, random.Random(1).randbytes(99_999))
    )
    corrupt_record[-5_000] ^= 0xFF
    pages = [
        (200, gzip.compress(b"<p>")),
        (404, gzip.compress(b"gone")),
        (203, b"not gzip"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record
        + b"".join(response(status, headers, body) for status, body in pages)
    )
    condition = "http_status < 300 AND media_type = 'text/html'"
    filtered_df = warc.read_warc(
        spark, str(tmp_path), where=condition, max_decoded_bytes=1_000
    )
    assert collect_as_map(filtered_df, "http_status", "payload") == {
        200: b"<p>",
        203: None,
    }


def chunked(content: bytes) -> bytes:
    return b"1;note\r\n%b\r\n%X\r\n%b\r\n0\r\nTrailer: x\r\n\r\n" % (
        content[:1],
        len(content) - 1,
        content[1:],
    )


def test_decodes_http_encodings_within_size_limit():
    content = b"0\r\n" * 100
    cases = [
        ("", "", content * 2, content * 2),
        ("identity", "Chunked", chunked(content), content),
        (
            "gzip",
            "chunked",
            chunked(gzip.compress(content[:7]) + gzip.compress(content[7:])),
            content,
        ),
        ("deflate, gzip", "", gzip.compress(zlib.compress(content)), content),
        ("deflate", "", zlib.compress(content, wbits=-zlib.MAX_WBITS), content),
        ("gzip", "chunked", b"", b""),
        ("gzip", "", gzip.compress(content + b"x"), None),
        ("gzip", "", gzip.compress(content)[:-3], None),
        ("br", "", content, None),
        *(
            ("", "chunked", malformed, None)
            for malformed in (
                chunked(content)[:200],
                b"-1\r\nx",
                b"1\r\nxy\r\n0",
                b"1\r\nx",
            )
        ),
    ]
    for content_encoding, transfer_encoding, body, expected in cases:
        assert (
            decoded(
                body,
                {
                    "content-encoding": content_encoding,
                    "transfer-encoding": transfer_encoding,
                },
                len(content),
            )
            == expected
        )


def test_small_archives_are_partitioned_evenly_across_cores(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    for i in range(3 * num_cores):
        (tmp_path / f"{i}.warc").write_bytes(EXTERNAL_WARC_RECORDS[0])
    partition_ids = (
        warc.read_warc(spark, str(tmp_path), ["file"])
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert list(Counter(partition_ids).values()) == [3] * num_cores


@pytest.mark.parametrize(
    "content",
    [
        EXTERNAL_WARC_RECORDS[1][:-9],
        compress_record(EXTERNAL_WARC_RECORDS[1], 1)[:-9],
        b"<html>",
        b"WARC/1.0\r\n\r\n",
    ],
)
def test_truncated_or_invalid_file_raises(tmp_path, content):
    (tmp_path / "a.warc").write_bytes(content)
    reader = WarcReader(str(tmp_path), SCHEMA[:1])
    with pytest.raises(ValueError, match="a.warc is damaged"):
        list(reader.read(*reader.partitions()))


def test_files_are_size_limited_bin_packed_and_hidden_until_commit(spark, tmp_path):
    df = spark.range(100).selectExpr(
        "'resource' AS record_type", "string(id) AS record_id", "'now' AS date"
    )
    batches = (
        df.selectExpr("*", "unhex(sha2(record_id, 512)) AS payload")
        .toArrow()
        .to_batches()
    )
    writer = WarcWriter(str(tmp_path), file_bytes=2_000)
    reader = WarcReader(str(tmp_path), SCHEMA, partition_bytes=7_000)
    _failed_attempt = writer.write(iter(batches))
    retry_attempt = writer.write(iter(batches))
    assert [partition.value for partition in reader.partitions()] == [[]]
    writer.commit([retry_attempt])
    assert max(archive.stat().st_size for archive in tmp_path.iterdir()) < 2_300
    assert 2 < len(reader.partitions()) < len(retry_attempt.names)
    assert (
        sum(
            batch.num_rows
            for partition in reader.partitions()
            for batch in reader.read(partition)
        )
        == 100
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    warc.archive_pages(table(spark, PAGES_SCHEMA, []), str(tmp_path / "new"))
    assert records(warc.page_inventory(spark, str(tmp_path / "new"))) == []
