"""Top-N selection, deduplication and row numbering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from emberlake.runtime.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row index in this many low bits and the partition ID in the upper bits.
_INDEX_BITS = 33


def index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id().bitwiseAND((1 << _INDEX_BITS) - 1)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based rank in ``rank_col``.

    Spark turns a rank filter into a group limit on both sides of the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``). Each map task emits at most ``n`` rows per
    group, so skewed groups are reduced before the shuffle.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(col(rank_col) <= n)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def head_rows(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``. Each task keeps only its local top N, avoiding a full sort."""
    return df.orderBy(*order_by).limit(n)


def head_rows_at_scale(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Like ``head_rows``, for ``n`` in the thousands and very many partitions. Sort columns must not contain nulls.

    At that scale, merging every task's top N would overload a single task, so the sort keys are first hashed
    into buckets. The ``n`` lowest bucket minima come from distinct rows, so the largest of them is an upper
    bound for the result. That cutoff lets the scan skip the rest of the table.
    """
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    bucket = pmod(xxhash64(sort_key), lit(2 * n + 1))
    bounds_df = df.groupBy(bucket).agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    cutoff_df = head_rows(bounds_df, ["first"], n).selectExpr(
        f"IF(count(*) = {n}, max(first), max(last))"
    )
    return head_rows(df.where(sort_key <= cutoff_df.scalar()), order_by, n)


def rank_top_rows(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with a leading ``position``. Only those rows go to a single task."""
    top_df = head_rows(df, order_by, n).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.select((index_in_partition() + 1).cast("int").alias("position"), "*")


def number_rows(
    df: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Number all rows consecutively by ``order_by``, in a leading bigint column ``output_col``.

    A global ``row_number`` would sort the table in one task. Instead, each range partition is sorted and
    indexed independently, then offset by the row count of the preceding partitions. Only one count per
    partition is collected. The indexed rows are materialized first, so executor loss cannot renumber them.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index_cols = {"_range": spark_partition_id(), "_index": index_in_partition()}
    indexed_df = materialize(sorted_df.withColumns(index_cols), "numbered")
    sizes = dict(indexed_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=start,
    )
    row_number = expr(
        f"get(array({', '.join(f'{offset}L' for offset in offsets)}), _range) + _index"
    )
    return indexed_df.select(row_number.alias(output_col), "*").drop(*index_cols)
