"""Read and write WARC files, and archive a table of pages with large payloads deduplicated."""

from collections.abc import Sequence
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    length,
    lit,
    map_from_arrays,
    regexp_replace,
    sha1,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from emberlake.functions.columns import column
from emberlake.llm.documents import utf8_or_empty
from emberlake.llm.tasks import ship_package
from emberlake.llm.warc_source import SCHEMA, WarcDataSource
from emberlake.operators.joins import lookup_join
from emberlake.runtime import files
from emberlake.runtime.scratch import release_materialized, materialize

MIN_REVISIT_BYTES = 1_000
PAGE_ID_HEADER = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format and enable filter pushdown for Python data sources."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(SCHEMA.names),
    where: Column | str = "true",
    max_decoded_bytes: int = 0,
) -> DataFrame:
    """Read records from a WARC file or folder (see ``warc_source``). A corrupt file raises an error that names it.

    Header predicates in ``where`` are pushed down to the scan, but later filters are not: Spark 4.1 reuses the last
    pushed filters for all subsequent scans of a loaded table, which would drop rows if the table is used twice.

    Payloads are returned raw by default. If ``max_decoded_bytes`` is set, HTTP chunking and compression are decoded,
    and a payload is null if decoding fails or would exceed that size.
    """
    register(spark)
    options = {
        "partitionBytes": spark._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes(),
        "minPartitions": spark.sparkContext.defaultParallelism,
        "maxDecodedBytes": max_decoded_bytes,
    }
    reader = spark.read.format("warc").schema(
        StructType([SCHEMA[name] for name in columns])
    )
    filtered = reader.load(files.qualify_path(spark, path), **options).where(where)
    # observe() acts as a barrier that prevents later filters from being pushed down.
    return filtered.observe(f"warc-{uuid4().hex}", count("*").alias("records"))


def write_warc(records: DataFrame, folder: str, **options: int) -> None:
    """Append rows with a subset of the WARC schema's columns to ``folder``, creating it even for empty input."""
    spark = records.sparkSession
    register(spark)
    file_system, path = files.resolve_path(spark, folder)
    file_system.mkdirs(path)
    records.write.format("warc").mode("append").save(
        files.qualify_path(spark, folder), **options
    )


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per row, with the UTF-8 encoded HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes a ``response`` and
    the others become ``revisit`` records that refer to it and have no payload. Null ids sort first, null HTML is
    treated as empty, and a null id or URL omits its header. Duplicate rows produce duplicate records. Other columns
    are ignored.
    """
    captured_at = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    page_id = column(id_column)
    url = column(url_column).cast("string")
    payload = utf8_or_empty(html_column)
    # Deduplicate on SHA-256: archives record SHA-1, but it is vulnerable to crafted collisions.
    keyed = pages.select(
        struct(page_id.alias("id"), url.alias("url")).alias("page"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    large_pages = keyed.where(length("payload") >= min_revisit_bytes)
    by_content = large_pages.groupBy("content").agg(
        F.max("page").alias("original"), count("*").alias("pages")
    )
    originals = materialize(by_content.where("pages > 1").drop("pages"), "originals")

    def build_record_id(page_column: str) -> Column:
        return _uuid_urn(
            F.md5(
                to_json(array(lit(captured_at), to_json(page_column), F.hex("content")))
            )
        )

    is_revisit = col("original") != col("page")
    extra_headers = {
        PAGE_ID_HEADER: col("page.id"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
    }
    http_headers = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length("payload"),
    }
    records = lookup_join(keyed, originals, ["content"]).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        build_record_id("page").alias("record_id"),
        lit(captured_at).alias("date"),
        col("page.url").alias("target_uri"),
        when(is_revisit, build_record_id("original")).alias("refers_to"),
        concat(lit("sha1:"), sha1("payload")).alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        _header_map(extra_headers).alias("headers"),
        lit("HTTP/1.1 200 OK").alias("http_line"),
        _header_map(http_headers).alias("http_headers"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )
    write_warc(records, folder)
    release_materialized(originals)


def page_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List each page's ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``.

    Size and SHA-1 are computed from the stored payload; a revisit uses the payload of the response it refers to.
    ``refers_to`` is that response's page id. Ids are strings, as in the archive.
    """
    page_id = col("headers")[PAGE_ID_HEADER.lower()].alias("page_id")
    common_cols = ["record_type", "headers", "target_uri"]
    page_cols = [page_id, "record_type", col("target_uri").alias("url")]
    payload_stats = [
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    ]
    raw_responses = read_warc(
        spark,
        folder,
        [*common_cols, "record_id", "payload"],
        "record_type = 'response'",
    )
    responses = materialize(
        raw_responses.select(*page_cols, *payload_stats, "record_id"), "responses"
    )
    originals = responses.selectExpr(
        "record_id", "page_id AS refers_to", "payload_bytes", "payload_digest"
    ).distinct()
    raw_revisits = read_warc(
        spark, folder, [*common_cols, "refers_to"], "record_type = 'revisit'"
    )
    revisits = materialize(
        raw_revisits.select(*page_cols, col("refers_to").alias("record_id")), "revisits"
    )
    pages = responses.unionByName(
        lookup_join(revisits, originals, ["record_id"]), allowMissingColumns=True
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _header_map(headers: dict[str, Column]) -> Column:
    return map_from_arrays(
        lit(list(headers)), array(*(value.cast("string") for value in headers.values()))
    )


def _uuid_urn(md5: Column) -> Column:
    """Format an MD5 digest as a name-based UUID URN, in the angle brackets used by WARC record ids."""
    return regexp_replace(
        md5, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
