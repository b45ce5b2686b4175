"""Two-stage sketch aggregation.

A plain aggregation sends the sketch of every input task to one final task: hundreds of gigabytes for a
table with a million splits. To avoid that, sketches from adjacent tasks are first merged in parallel.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit

TASKS_PER_MERGE = 256

# For a frequent-items sketch that tracks n items, the count error is less than this factor * total rows / n.
_SKETCH_ERROR_FACTOR = 4


def partial_sketches(df: DataFrame, keys: list[str], *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` per group and batch of input tasks, to be merged by a second aggregation."""
    task_batch = expr(f"spark_partition_id() div {TASKS_PER_MERGE} AS _task_run")
    return df.groupBy(*keys, task_batch).agg(*aggregates).drop("_task_run")


def frequent_items(
    df: DataFrame, item: Column, min_support: float, error: float
) -> DataFrame:
    """Return each non-null ``item`` whose estimated ``count`` is at least ``min_support`` times the ``total``.

    Each count is off by less than ``error`` times the total. ``error`` must be well below ``min_support``.
    """
    max_tracked = ceil(_SKETCH_ERROR_FACTOR / error)
    items_df = df.select(item.alias("item")).dropna()
    partials_df = partial_sketches(
        items_df,
        [],
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(item, {max_tracked}) AS sketch"),
    )
    # Combining sketches fails on empty input. Grouping by a constant yields no groups in that case.
    merged_df = partials_df.groupBy(lit(True)).agg(
        F.sum("rows").alias("total"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {ceil(2 / min_support)}) AS top"
        ),
    )
    return merged_df.select(inline("top"), "total").where(
        col("count") >= min_support * col("total")
    )
