"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

A text's *content* is the text with whitespace removed, and its *key* is a hash of the content. The index's directory
maps the leading bits of a key to a bucket, so each bucket covers a key range. A bucket over capacity is split on its
next bit, and the directory doubles when that bucket's local depth already equals the global depth.

Each bucket is processed in one partition, its ``owner``. The contents under each key are sorted bytewise, and each
distinct content gets its own position (``link``) in the key's collision chain, so collisions never merge two texts.

Splitting cannot separate duplicates of one text, so a skewed key that would fill a quarter of a bucket is salted
into overflow pages across several partitions. Only the first duplicate on each page is then compared across pages.

Texts are shuffled once, and only built-in functions run on the executors.
"""

import json
from collections import deque
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    desc,
    expr,
    first,
    get,
    length,
    lit,
    octet_length,
    pmod,
    replace,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from emberlake.functions.columns import literal_array
from emberlake.llm.documents import (
    WHITE_SPACE,
    row_key,
    select_rows_by_key,
    text_or_empty,
)
from emberlake.operators.joins import lookup_join
from emberlake.runtime import files
from emberlake.runtime.scratch import release_materialized, materialize, scratch_folder
from emberlake.runtime.session import shuffle_partitions

BUCKET_BYTES = 256 << 20
KEY_BITS = 63
# Caps the directory size, and so the number of skewed keys, at about a million. Beyond that, buckets grow instead.
MAX_DEPTH = 20
PAGES_PER_BUCKET = 4
# Per-row overhead in a bucket, excluding the content.
ENTRY_BYTES = 100


@dataclass(frozen=True)
class Directory:
    """Maps each key prefix to a bucket. The number of ``slots`` is two to the power of the global depth."""

    key_bits: int
    slots: Sequence[int]

    @classmethod
    def grown(
        cls, key_bits: int, prefix_sizes: Sequence[int], capacity: int
    ) -> "Directory":
        """Split a single bucket until none exceeds ``capacity``, given the bytes under each maximum-depth prefix."""
        offsets = [0, *accumulate(prefix_sizes)]
        slots, num_buckets = [0], 1
        queue = deque([(0, 0, 0)])
        while queue:
            bucket, prefix, local_depth = queue.popleft()
            width = len(prefix_sizes) >> local_depth
            if (
                width == 1
                or offsets[(prefix + 1) * width] - offsets[prefix * width] <= capacity
            ):
                continue
            if len(slots) == 1 << local_depth:
                slots = [slot for slot in slots for _ in range(2)]
            half = len(slots) >> (local_depth + 1)
            slots[(2 * prefix + 1) * half : (2 * prefix + 2) * half] = [
                num_buckets
            ] * half
            queue += [
                (bucket, 2 * prefix, local_depth + 1),
                (num_buckets, 2 * prefix + 1, local_depth + 1),
            ]
            num_buckets += 1
        return cls(key_bits, slots)

    @property
    def depth(self) -> int:
        """The global depth: the number of leading key bits used to select a slot."""
        return len(self.slots).bit_length() - 1

    @property
    def buckets(self) -> int:
        """The number of buckets in the directory."""
        return max(self.slots) + 1

    def bucket_of(self, key: Column) -> Column:
        """Return the bucket whose range contains ``key``."""
        return get(
            literal_array(self.slots, "int"),
            shiftright(key, self.key_bits - self.depth).cast("int"),
        )


@dataclass(frozen=True)
class HashIndex:
    """A persisted index: the directory, ``entries`` partitioned by bucket, and the merged ``overflow`` pages."""

    directory: Directory
    entries: DataFrame
    overflow: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        id_column: str = "doc_id",
        text_column: str = "text",
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ) -> "HashIndex":
        """Write an index of all rows of ``docs`` to ``path``, which must be unused and accessible to all executors.

        Buckets are made smaller than ``bucket_bytes`` when needed to give every shuffle partition a bucket.
        """
        spark = docs.sparkSession
        keyed = _with_hash_key(docs, id_column, text_column, key_bits)
        size_bytes = F.sum(octet_length("content").cast("long") + ENTRY_BYTES).alias(
            "load"
        )
        key_sizes = materialize(keyed.groupBy("key").agg(size_bytes), "key-loads")
        directory, skewed_keys, num_partitions = _plan_buckets(
            key_sizes, bucket_bytes, key_bits
        )
        entries = _build_index_entries(
            _partition_by_bucket(keyed, directory, skewed_keys, num_partitions)
        )
        entries.write.partitionBy("bucket").parquet(f"{path}/buckets")
        release_materialized(key_sizes)
        stored_entries = spark.read.schema(entries.schema).parquet(f"{path}/buckets")
        overflow = _merge_overflow_pages(stored_entries)
        overflow.write.parquet(f"{path}/overflow")
        metadata = {
            "directory": asdict(directory),
            "entries": entries.schema.jsonValue(),
        }
        files.write_bytes(spark, f"{path}/index.json", json.dumps(metadata).encode())
        return cls(
            directory,
            stored_entries,
            spark.read.schema(overflow.schema).parquet(f"{path}/overflow"),
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "HashIndex":
        """Load the index written to ``path`` by a completed ``build``."""
        metadata = json.loads(files.read_bytes(spark, f"{path}/index.json"))
        entries = spark.read.schema(StructType.fromJson(metadata["entries"])).parquet(
            f"{path}/buckets"
        )
        return cls(
            Directory(**metadata["directory"]),
            entries,
            spark.read.parquet(f"{path}/overflow"),
        )

    def groups(self) -> DataFrame:
        """Return ``row_key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each indexed row."""
        return self._groups(self.entries)

    def copies_of(self, text: str) -> DataFrame:
        """Return the rows of ``groups`` that match the key and SHA-256 of ``text``. Reads a single bucket."""
        content = _remove_whitespace(lit(text))
        key = _hash_key(content, self.directory.key_bits)
        bucket_rows = self.entries.where(col("bucket") == self.directory.bucket_of(key))
        return self._groups(
            bucket_rows.where(
                (col("key") == key) & (col("text_sha256") == sha2(content, 256))
            )
        )

    def _groups(self, entries: DataFrame) -> DataFrame:
        return lookup_join(entries, self.overflow, ["owner", "key", "link"]).selectExpr(
            "row_key",
            "coalesce(merged_keeper, keeper).id AS keep_id",
            "coalesce(merged_copies, copies) AS group_size",
            "is_head AND coalesce(page_wins, true) AS kept",
            "text_sha256",
        )


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each row's id, ``keep_id`` (the retained row's id), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they match after removing whitespace, so null, empty and blank texts form one group.
    The longest original text is retained, with ties broken by smallest id, nulls last. Repeated rows count as
    duplicates, and exactly one row per group is ``kept``. Other columns are ignored.
    """
    groups = _build_scratch_index(docs, id_column, text_column).groups()
    return groups.select(
        col("row_key.id").alias(id_column),
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows that ``exact_duplicates`` marks as kept, with all columns unchanged."""
    retained_keys = (
        _build_scratch_index(docs, id_column, text_column)
        .groups()
        .where("kept")
        .select("row_key")
    )
    return select_rows_by_key(docs, retained_keys, id_column, text_column)


def _build_scratch_index(
    docs: DataFrame, id_column: str, text_column: str
) -> HashIndex:
    return HashIndex.build(
        docs, scratch_folder(docs.sparkSession, "hash-index"), id_column, text_column
    )


def _remove_whitespace(text: Column) -> Column:
    # Literal replacements work on the UTF-8 bytes, while a regular expression would first decode the text.
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)


def _hash_key(content: Column, key_bits: int) -> Column:
    return shiftrightunsigned(xxhash64(content), 64 - key_bits)


def _with_hash_key(
    docs: DataFrame, id_column: str, text_column: str, key_bits: int
) -> DataFrame:
    text = text_or_empty(text_column)
    normalized = docs.select(
        row_key(id_column, text_column).alias("row_key"),
        length(text).alias("length"),
        _remove_whitespace(text).alias("content"),
    )
    return normalized.withColumn("key", _hash_key(col("content"), key_bits))


def _plan_buckets(
    key_sizes: DataFrame, bucket_bytes: int, key_bits: int
) -> tuple[Directory, DataFrame, int]:
    """Return the directory, the number of overflow ``pages`` per skewed key, and the number of partitions."""
    total_bytes = key_sizes.agg(F.sum("load")).first()[0] or 1
    bytes_per_task = ceil(total_bytes / shuffle_partitions(key_sizes.sparkSession))
    page_bytes = max(
        ceil(min(bucket_bytes, bytes_per_task) / PAGES_PER_BUCKET),
        ceil(total_bytes / (1 << MAX_DEPTH)),
    )
    depth = min((ceil(total_bytes / page_bytes) - 1).bit_length(), key_bits)
    is_skewed = col("load") > page_bytes
    size_by_prefix = dict(
        key_sizes.where(~is_skewed)
        .groupBy(shiftright("key", key_bits - depth))
        .sum("load")
        .collect()
    )
    prefix_sizes = [size_by_prefix.get(prefix, 0) for prefix in range(1 << depth)]
    skewed_keys = key_sizes.where(is_skewed).select(
        "key", F.ceil(col("load") / page_bytes).cast("int").alias("pages")
    )
    capacity = page_bytes * PAGES_PER_BUCKET
    directory = Directory.grown(key_bits, prefix_sizes, capacity)
    return directory, skewed_keys, max(directory.buckets, ceil(total_bytes / capacity))


def _partition_by_bucket(
    keyed: DataFrame, directory: Directory, skewed_keys: DataFrame, num_partitions: int
) -> DataFrame:
    """Repartition rows by bucket, spreading a skewed key's overflow pages over the subsequent partitions."""
    page = pmod(F.hash("row_key", spark_partition_id()), col("pages"))
    bucketed = keyed.join(broadcast(skewed_keys), "key", "left").withColumns(
        {"bucket": directory.bucket_of(col("key")), "page": page}
    )
    with_partition_id = bucketed.withColumn(
        "owner", expr(f"(bucket + coalesce(page, 0)) % {num_partitions}")
    )
    return with_partition_id.drop("pages").repartitionById(num_partitions, "owner")


def _dedup_order() -> list[Column]:
    return [desc("length"), col("row_key")]


def _build_index_entries(partitioned: DataFrame) -> DataFrame:
    """Add each row's collision chain position (``link``) and its retained row (``keeper``) and count (``copies``)."""
    key_window = Window.partitionBy("owner", "key").orderBy("content")
    chained = partitioned.withColumn("link", dense_rank().over(key_window)).withColumns(
        {
            "text_sha256": sha2("content", 256),
            "content": expr("IF(page IS NOT NULL, content, NULL)"),
        }
    )
    dedup_window = Window.partitionBy("owner", "key", "link").orderBy(*_dedup_order())
    unbounded_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = chained.withColumns(
        {
            "is_head": row_number().over(dedup_window) == 1,
            "keeper": first("row_key").over(unbounded_window),
            "copies": count("*").over(unbounded_window),
        }
    )
    return ranked.withColumn("content", expr("IF(is_head, content, NULL)"))


def _merge_overflow_pages(entries: DataFrame) -> DataFrame:
    """For each duplicate group on an overflow page, compute the retained row and row count across all pages."""
    dedup_window = Window.partitionBy("key", "content").orderBy(
        *_dedup_order(), "owner"
    )
    unbounded_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return entries.where("content IS NOT NULL").select(
        "owner",
        "key",
        "link",
        (row_number().over(dedup_window) == 1).alias("page_wins"),
        first("row_key").over(unbounded_window).alias("merged_keeper"),
        F.sum("copies").over(unbounded_window).alias("merged_copies"),
    )
