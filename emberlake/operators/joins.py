"""Skew-resistant many-to-one joins, for data where a few keys (including null) account for most rows."""

from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import and_, eq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from emberlake.functions.columns import literal_map
from emberlake.operators.sketching import frequent_items
from emberlake.runtime.scratch import materialize
from emberlake.runtime.session import fits_broadcast, shuffle_partitions

# Keys below this share of the rows are left to adaptive query execution, so at most about 1,000 keys are salted.
MIN_HOT_KEY_SHARE = 0.001
# Salt buckets are hash-partitioned, so the load is only balanced if each task gets many buckets.
SALT_BUCKETS_PER_TASK = 16

# Keys per 64-bit Bloom filter word, giving a false positive rate of about 1 in 200.
KEYS_PER_WORD = 4
# Cap the filter's size because it is broadcast. More keys add false positives, but never false negatives.
MAX_SIEVE_WORDS = 1 << 20


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    keys_as_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key. ``how`` is ``"left"`` or ``"inner"``.

    If ``lookup_df`` is within the session's broadcast threshold, it is broadcast and ``rows`` is not shuffled.
    Otherwise a shuffle join is used, salting the hot keys of ``rows`` and replicating their lookup rows to
    every salt bucket. If the keys of ``rows`` are within the threshold, as in a small batch, only the
    matching lookup rows are shuffled.

    Inspecting the keys takes an extra scan; if ``rows`` is expensive to compute, pass a cheaper DataFrame with
    the same keys as ``keys_as_in``. With ``match_nulls``, keys are compared using null-safe equality.
    """
    _require_same_types(rows, lookup_df, on)
    if fits_broadcast(lookup_df):
        return _join(rows, broadcast(lookup_df), on, how, match_nulls)
    keys_df = (rows if keys_as_in is None else keys_as_in).select(*on)
    if fits_broadcast(keys_df):
        lookup_df = _join(
            lookup_df, broadcast(keys_df.distinct()), on, "left_semi", match_nulls
        )
    hot_keys = _hot_keys(keys_df, on)
    if not hot_keys:
        return _join(rows, lookup_df, on, how, match_nulls)
    key_hash = xxhash64(*on)
    is_hot = key_hash.isin(*hot_keys)
    num_buckets = literal_map(hot_keys)[key_hash]
    # Hashing the partition ID spreads out identical rows. Unlike a random salt, it is stable across task retries.
    salt = pmod(F.hash(spark_partition_id(), "*"), num_buckets)
    salted_df = rows.withColumn("_salt", when(is_hot, salt).otherwise(0))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_buckets - 1).otherwise(0)))
    )
    return _join(salted_df, replicated_df, [*on, "_salt"], how, match_nulls).drop(
        "_salt"
    )


def sieve(rows: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Apply a Bloom filter, keeping every row whose key is in ``keys_df`` plus a few false positives.

    Use it to prefilter wide rows before an exact operation shuffles them. ``rows`` is not shuffled, and
    ``keys_df`` is scanned twice. Each key sets four bits of one word.
    """
    _require_same_types(rows, keys_df, on)
    bloom_df, word_index, might_contain = _bloom_filter(keys_df, on)
    return (
        rows.withColumn("_word", word_index)
        .join(broadcast(bloom_df), "_word")
        .where(might_contain)
        .drop(*bloom_df.columns)
    )


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that pass ``sieve`` and the rest, whose keys are definitely not in ``keys_df``."""
    _require_same_types(rows, keys_df, on)
    bloom_df, word_index, might_contain = _bloom_filter(keys_df, on)
    joined_df = rows.withColumn("_word", word_index).join(
        broadcast(materialize(bloom_df, "sieve")), "_word", "left"
    )
    candidate_df = joined_df.where(might_contain)
    unmatched_df = joined_df.where(~might_contain.eqNullSafe(True))
    return candidate_df.drop(*bloom_df.columns), unmatched_df.drop(*bloom_df.columns)


def _bloom_filter(
    keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, Column, Column]:
    """Build a Bloom filter from ``keys_df``.

    Return the filter table (a ``_marks`` bitmask per ``_word``), the expression for a row's word index, and
    the membership predicate to evaluate after joining to the table.
    """
    num_words = min(keys_df.count() // KEYS_PER_WORD + 1, MAX_SIEVE_WORDS)
    key_hash = xxhash64(*on)
    word_index = pmod(shiftright(key_hash, 24), lit(num_words))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in range(0, 24, 6)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions),
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_marks")
    )
    return bloom_df, word_index, col("_marks").bitwiseAND(mask) == mask


def _require_same_types(
    rows: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> None:
    if any(
        rows.schema[key].dataType.simpleString()
        != right_df.schema[key].dataType.simpleString()
        for key in on
    ):
        raise TypeError(
            f"{', '.join(on)} must have the same type on both sides, or equal keys would hash apart"
        )


def _hot_keys(rows: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key that would fill over a quarter of a shuffle partition to its salt bucket count.

    Uses a fixed-size frequent-items sketch in a single pass. A missed key affects performance, not correctness.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    min_share = max(MIN_HOT_KEY_SHARE, 1 / (4 * num_partitions))
    frequent_keys = frequent_items(
        rows, xxhash64(*on), min_share, error=min_share / 4
    ).collect()
    return {
        key_hash: ceil(SALT_BUCKETS_PER_TASK * num_partitions * count / total)
        for key_hash, count, total in frequent_keys
    }


def _join(
    rows: DataFrame, right_df: DataFrame, on: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    right_keys = {key: f"_their_{key}" for key in on}
    equal = equal_null if match_nulls else eq
    conditions = (
        equal(col(key), col(right_key)) for key, right_key in right_keys.items()
    )
    return rows.join(
        right_df.withColumnsRenamed(right_keys), reduce(and_, conditions), how
    ).drop(*right_keys.values())
