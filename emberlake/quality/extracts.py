"""Raw extract audits for issues the load masks: missing and unparseable values, dropped rows and category drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    date_diff,
    explode,
    expr,
    first,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from emberlake import schemas
from emberlake.functions import cells, times
from emberlake.functions.columns import column
from emberlake.operators.cleaning import read_identifiers, with_incident_datetime
from emberlake.operators.joins import sieve
from emberlake.operators.profiling import summarize_values
from emberlake.operators.reshape import explode_records
from emberlake.plans.staging import deduplicate_extract
from emberlake.runtime.scratch import materialize
from emberlake.schemas import KEY

MISSING_TABLE = "audit_missing_cells"
ALARM_DATES_TABLE = "audit_alarm_dates"
UNREADABLE_TABLE = "audit_unreadable_cells"
DROPPED_TABLE = "quarantine_dropped_rows"

# Approximate rows per salt bucket for a skewed incident number. Does not affect the result.
ROWS_PER_PIECE = 10_000

DRIFT_COLUMNS = (
    "address",
    "battalion",
    "station_area",
    "prime_situation",
    "neighborhood_district",
    "supervisor_district",
    "city",
    "zip_code",
)

_PARSERS = {
    "incident_date": cells.time,
    "alarm_dttm": cells.time,
    "point": cells.point,
    **dict.fromkeys(
        [*schemas.AMOUNT_FIELDS.values(), *schemas.COUNT_FIELDS.values()], cells.number
    ),
}


def _text_columns(rows: DataFrame) -> list[str]:
    return [name for name, data_type in rows.dtypes if data_type == "string"]


def missing_profile(extract: DataFrame) -> DataFrame:
    """Count the empty, null-token, blank and distinct values in each string column.

    Values are aggregated first, so each distinct string is classified only once.
    """
    value_col = "value_0"

    def count_cells_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return summarize_values(
        extract.select(*_text_columns(extract)),
        count_cells_where(col("is_null") | (col(value_col) == "")).alias("empty_cells"),
        count_cells_where(cells.is_null_token(value_col)).alias("token_cells"),
        count_cells_where(cells.is_blank(value_col)).alias("blank_cells"),
        count(cells.value(value_col)).alias("distinct_values"),
    ).drop("position")


def is_unreadable(field: str, time_formats: Sequence[str] = ()) -> Column:
    """Check whether the field has a value that fails to parse as its expected timestamp, point or numeric type."""
    parsed = (
        cells.time(field, time_formats)
        if _PARSERS[field] is cells.time
        else _PARSERS[field](field)
    )
    return cells.value(field).isNotNull() & parsed.isNull()


def unreadable_cells(extract: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """List the unparseable values that the load would silently coerce to zero or null, with their line and column."""
    unparseable_cols = (
        when(is_unreadable(field, time_formats), col(field)).alias(field)
        for field in _PARSERS
    )
    errors_df = extract.select("line_no", *unparseable_cols)
    error_records = explode_records(
        {"column_name": field, "raw_value": col(field)} for field in _PARSERS
    )
    return errors_df.select("line_no", error_records).where(
        col("raw_value").isNotNull()
    )


def dropped_rows(extract: DataFrame) -> DataFrame:
    """Return the full rows that the load drops, with their ``reason``, ``read_number`` and ``kept_line_no``.

    The reason is ``no_key``, ``copy`` (matches the kept row, treating all missing values as equal) or ``conflict``.
    Duplicate keys are found from the key column alone, and a prefilter removes nearly all other rows, so few
    full rows are shuffled. Skewed keys are salted, with the kept row replicated to every bucket for comparison.
    """
    df = extract.withColumn("read_number", cells.identifier(KEY))
    has_key = col("read_number").isNotNull()
    keys_df = (
        read_identifiers(extract.select("line_no", KEY), KEY)
        .dropna()
        .withColumnRenamed(KEY, "read_number")
    )
    counts_df = keys_df.groupBy("read_number").agg(
        F.min("line_no").alias("_first_line"), count("*").alias("_rows")
    )
    duplicate_keys_df = materialize(counts_df.where("_rows > 1"), "repeated")
    candidates_df = sieve(
        df.dropna(subset=["read_number", "line_no"]), duplicate_keys_df, ["read_number"]
    )

    skewed_keys_df = duplicate_keys_df.where(col("_rows") > ROWS_PER_PIECE)
    num_buckets = coalesce(ceil(col("_rows") / ROWS_PER_PIECE), lit(1))
    row_salt = array(pmod(xxhash64("line_no"), num_buckets))
    salts = when(
        col("line_no") == col("_first_line"), sequence(lit(0), num_buckets - 1)
    ).otherwise(row_salt)
    salted_df = candidates_df.join(
        broadcast(skewed_keys_df), "read_number", "left"
    ).withColumn("_piece", explode(salts))

    window = (
        Window.partitionBy("read_number", "_piece")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    payload = struct(
        *(
            cells.value(name).alias(name)
            for name in _text_columns(extract)
            if name != KEY
        )
    )
    kept_line_no = first("line_no").over(window).alias("kept_line_no")
    reason = (
        when(payload == first(payload).over(window), "copy")
        .otherwise("conflict")
        .alias("reason")
    )
    duplicates_df = salted_df.select(
        *map(column, df.columns), kept_line_no, reason
    ).where("line_no != kept_line_no")
    return duplicates_df.unionByName(
        df.where(~has_key).withColumn("reason", lit("no_key")), allowMissingColumns=True
    )


def alarm_date_mismatches(
    extract: DataFrame, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Find incidents whose alarm date differs from their incident date, making the staged timestamp incorrect."""
    deduped_df = with_incident_datetime(deduplicate_extract(extract), time_formats)
    days_off = date_diff(
        col("alarm_dttm").cast("date"), col("incident_date").cast("date")
    )
    alarm_ts = times.truncate_to_seconds(col("alarm_dttm")).alias("alarm_datetime")
    return deduped_df.select(
        KEY, "incident_datetime", alarm_ts, days_off.alias("days_off")
    ).where("days_off != 0")


def category_drift(
    new_df: DataFrame, stored_df: DataFrame, names: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compare two staging tables per column: counts of added and removed values, and total variation distance."""

    def unpivot_with_weights(
        rows: DataFrame, new_weight: int, stored_weight: int
    ) -> DataFrame:
        values = explode_records(
            {"place": index, "value": col(name)} for index, name in enumerate(names)
        )
        return rows.select(
            values, lit(new_weight).alias("new"), lit(stored_weight).alias("stored")
        )

    # A zero-weight placeholder row keeps every column in the result when both tables are empty.
    placeholder_df = new_df.sparkSession.range(1, numPartitions=1).selectExpr(
        *(f"string(NULL) AS {name}" for name in names)
    )
    weighted_df = (
        unpivot_with_weights(new_df, 1, 0)
        .union(unpivot_with_weights(stored_df, 0, 1))
        .union(unpivot_with_weights(placeholder_df, 0, 0))
    )
    counts_df = weighted_df.groupBy("place", "value").agg(
        F.sum("new").alias("new"), F.sum("stored").alias("stored")
    )
    counts_df = materialize(counts_df, "categories")
    new_total, stored_total = (
        counts_df.where("place = 0").agg(F.sum("new"), F.sum("stored")).first()
    )
    frequency_diff = F.abs(
        try_divide("new", lit(new_total)) - try_divide("stored", lit(stored_total))
    )
    return counts_df.groupBy(lit(list(names))[col("place")].alias("column_name")).agg(
        expr("count_if(new > 0 AND stored = 0) AS new_values"),
        expr("count_if(stored > 0 AND new = 0) AS lost_values"),
        F.round(F.sum(frequency_diff) / 2, 15).alias("distance"),
    )
