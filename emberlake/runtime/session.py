"""SparkSession creation, plus the settings and size estimates that operators use for tuning."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every expression triples the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh or micro-batch generates more classes than the default codegen cache holds, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
# Plan operators that can emit multiple rows per input row, which the optimizer's size estimate ignores.
_ROW_EXPANDING_OPERATOR_PATTERN = re.compile(
    r"^[ :+-]*(Generate|MapIn|FlatMap)", re.MULTILINE
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Query results do not depend on these settings."""
    builder = SparkSession.builder.appName("emberlake").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all executors share this machine's file system."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Scans use file sizes; joins tend to overestimate."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is known to be within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if estimated_bytes(df) > threshold:
        return False
    return not _ROW_EXPANDING_OPERATOR_PATTERN.search(
        df._jdf.queryExecution().optimizedPlan().toString()
    )
