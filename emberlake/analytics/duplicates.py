"""One event filed under several incident numbers, which deduplication by key cannot see."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from emberlake.analytics.addresses import filter_known_addresses
from emberlake.functions import geo, times
from emberlake.operators.components import with_component
from emberlake.operators.joins import lookup_join
from emberlake.operators.ordered import (
    OrderedGroups,
    max_before,
    sum_before,
    group_aggregate,
)
from emberlake.operators.proximity import RadiusMatches, sites_within
from emberlake.operators.reshape import explode_records
from emberlake.runtime.concurrency import run_concurrently
from emberlake.runtime.scratch import materialize
from emberlake.schemas import KEY

SAME_EVENT_SECONDS = 600
SAME_EVENT_RADIUS_M = 100.0

_LOCATION_SLOT_KEYS = ("latitude", "longitude", "slot")
_ADDRESS_SLOT_KEYS = ["address", "slot"]


def _with_time_slots(staging: DataFrame, span_micros: int) -> DataFrame:
    """Drop rows without a timestamp, then add epoch ``micros`` and ``slot``, a time bucket of width ``span_micros``."""
    timestamped = staging.where("incident_datetime IS NOT NULL")
    timestamped = timestamped.withColumn(
        "micros", times.epoch_micros(col("incident_datetime"))
    )
    return timestamped.withColumn("slot", times.floor_div(col("micros"), span_micros))


def _nearby_groups(
    reports: DataFrame, span_micros: int, radius_m: float
) -> RadiusMatches:
    """For each point and time slot, find the report groups within ``radius_m`` in the same or the previous slot."""
    site_aggs = {
        "reports": count("*"),
        "first": F.min("micros"),
        "last": F.max("micros"),
    }
    sites = materialize(
        reports.groupBy(*_LOCATION_SLOT_KEYS).agg(
            *(expr.alias(name) for name, expr in site_aggs.items())
        ),
        "sites",
    )
    search_slots = F.expr("explode(array(own_slot - 1, own_slot))")
    probes = sites.withColumnRenamed("slot", "own_slot").withColumn(
        "slot", search_slots
    )
    block_aggs = {
        "reports": F.sum("site.reports"),
        "first": F.min("site.first"),
        "last": F.max("site.last"),
    }
    is_outside_window = F.expr(
        f"first > probe.last OR last < probe.first - {span_micros}"
    )
    is_self_match = F.expr("reports = 1 AND near = 0 AND probe.slot = probe.own_slot")
    return sites_within(
        probes, sites, radius_m, ["slot"], block_aggs, is_outside_window | is_self_match
    )


def _build_timelines(
    reports: DataFrame, matches: RadiusMatches, span_micros: int
) -> OrderedGroups:
    """Build a timeline for each group in ``matches``, interleaving its reports with range queries from nearby reports.

    A ``member`` row is a report in the group. A report in the same slot queries the members ``until`` itself.
    One in the next slot queries those ``since`` the start of its lookback window, and sorts first on timestamp ties.
    """
    queries = matches.reach.selectExpr(
        "probe.latitude",
        "probe.longitude",
        "probe.own_slot AS slot",
        "group",
        "IF(probe.slot = probe.own_slot, 'until', 'since') AS role",
    )
    members = matches.members.selectExpr(
        *(f"site.{name}" for name in _LOCATION_SLOT_KEYS), "group", "'member' AS role"
    )
    entries = lookup_join(
        reports,
        materialize(queries.union(members), "roles"),
        _LOCATION_SLOT_KEYS,
        "inner",
    ).selectExpr(
        "group",
        "role",
        f"IF(role = 'since', micros - {span_micros}, micros) AS at",
        "role != 'since' AS among_reports",
        KEY,
        "role = 'member' AS is_member",
        f"struct(micros, {KEY}, latitude, longitude) AS report",
    )
    return OrderedGroups.of(
        entries, ["group"], ["at", "among_reports", KEY, "is_member"]
    )


def _count_group_candidates(timelines: OrderedGroups) -> DataFrame:
    """For each range query, return its ``report``, the number of ``candidates`` in the group and the latest one."""
    member_flag = col("is_member").cast("int")
    member_report = when(col("is_member"), col("report"))
    totals = timelines.with_columns(
        before=sum_before(member_flag),
        members=group_aggregate(F.sum, member_flag),
        last_before=max_before(member_report),
        last_member=group_aggregate(F.max, member_report),
    )
    return totals.rows.where("NOT is_member").selectExpr(
        "report",
        "IF(role = 'since', members - before, before) AS candidates",
        "IF(role = 'since', last_member, last_before) AS earlier",
    )


def nearby_earlier_reports(
    staging: DataFrame,
    window_seconds: int = SAME_EVENT_SECONDS,
    radius_m: float = SAME_EVENT_RADIUS_M,
) -> DataFrame:
    """Find incidents reported shortly after nearby ones, with the number of such ``candidates`` and the latest one.

    Candidates are counted without enumerating pairs. Each incident adds one range query to the timeline of
    every nearby report group, and running totals over those timelines evaluate all queries at once.
    """
    span_micros = window_seconds * times.MICROS_PER_SECOND
    reports = _with_time_slots(staging.where(geo.is_located()), span_micros).select(
        KEY, "micros", *_LOCATION_SLOT_KEYS
    )
    counts = _count_group_candidates(
        _build_timelines(
            reports, _nearby_groups(reports, span_micros, radius_m), span_micros
        )
    ).where("candidates > 0")
    summary = counts.groupBy("report").agg(
        F.max("earlier").alias("earlier"), F.sum("candidates").alias("candidates")
    )
    return summary.select(
        f"report.{KEY}",
        col(f"earlier.{KEY}").alias("earlier_number"),
        (F.expr("report.micros - earlier.micros") / times.MICROS_PER_SECOND).alias(
            "seconds_apart"
        ),
        geo.distance_m(col("report"), col("earlier")).alias("distance_m"),
        "candidates",
    )


def _shared_calls(staging: DataFrame) -> DataFrame:
    """Return call numbers shared by multiple incidents, with the smallest incident number as ``call_hub``."""
    by_call = staging.where("call_number IS NOT NULL").groupBy("call_number")
    hubs = by_call.agg(F.min(KEY).alias("call_hub"), count("*").alias("incidents"))
    return materialize(hubs.where("incidents > 1").drop("incidents"), "calls")


def _linked_slots(reports: DataFrame, span_micros: int) -> DataFrame:
    """Return the (address, slot) pairs that link reports, with the smallest incident number as ``slot_hub``.

    Reports in the same slot are always within the time window. A slot links to the previous slot's hub
    (``earlier_hub``) if its first report is within ``span_micros`` of that slot's last report.
    """
    slot_stats = reports.groupBy(*_ADDRESS_SLOT_KEYS).agg(
        F.min(KEY).alias("slot_hub"),
        count("*").alias("reports"),
        F.min("micros").alias("first"),
        F.max("micros").alias("last"),
    )
    slots = materialize(slot_stats, "slots")
    previous_slots = slots.selectExpr(
        "address", "slot + 1 AS slot", "slot_hub AS hub_before", "last AS last_before"
    )
    links = slots.join(previous_slots, _ADDRESS_SLOT_KEYS, "left").withColumn(
        "earlier_hub",
        when(col("first") - col("last_before") <= span_micros, col("hub_before")),
    )
    current_node = {
        "slot": col("slot"),
        "slot_hub": col("slot_hub"),
        "earlier_hub": col("earlier_hub"),
    }
    previous_node = {
        "slot": col("slot") - 1,
        "slot_hub": col("earlier_hub"),
        "earlier_hub": None,
    }
    nodes = links.where("reports > 1 OR earlier_hub IS NOT NULL").select(
        "address", explode_records([current_node, previous_node])
    )
    by_slot = nodes.where("slot_hub IS NOT NULL").groupBy(
        *_ADDRESS_SLOT_KEYS, "slot_hub"
    )
    return materialize(by_slot.agg(F.max("earlier_hub").alias("earlier_hub")), "slots")


def link_incidents_to_events(
    staging: DataFrame, window_seconds: int = SAME_EVENT_SECONDS
) -> DataFrame:
    """Group incidents into events, linking them transitively by call number or by address within the time window.

    Each group is identified by its smallest incident number. Connected components run over *hubs*, each of which
    represents a whole call or slot, so a placeholder call number with a billion incidents is a single node.
    """
    span_micros = window_seconds * times.MICROS_PER_SECOND
    reports = _with_time_slots(filter_known_addresses(staging), span_micros)
    calls, slots = run_concurrently(
        staging.sparkSession,
        [partial(_shared_calls, staging), partial(_linked_slots, reports, span_micros)],
    )
    by_call = lookup_join(
        staging.select(KEY, "call_number"), calls, ["call_number"], "inner"
    ).select(KEY, "call_hub")
    by_slot = lookup_join(
        reports.select(KEY, *_ADDRESS_SLOT_KEYS), slots, _ADDRESS_SLOT_KEYS, "inner"
    ).select(KEY, "slot_hub")
    hub = coalesce("call_hub", "slot_hub")
    members = materialize(
        by_call.join(by_slot, KEY, "full").withColumn("hub", hub), "members"
    )

    edges = (
        members.select("call_hub", "slot_hub")
        .union(slots.select("slot_hub", "earlier_hub"))
        .dropna()
        .distinct()
    )
    labelled = with_component(members.select(KEY, "hub"), "hub", edges)
    groups = labelled.groupBy("component").agg(
        F.min(KEY).alias("smallest"), count("*").alias("size")
    )
    linked = staging.select(KEY).join(
        lookup_join(labelled, materialize(groups, "groups"), ["component"]), KEY, "left"
    )
    return linked.selectExpr(
        KEY,
        f"coalesce(smallest, {KEY}) AS group_number",
        "coalesce(size, 1) AS group_size",
    )
