"""Near-repeat analysis of incidents that occur close together in space and time.

An *event* is a distinct point and day, regardless of its incident count. To avoid pairwise
comparison, events are grouped into *clusters* (``clump`` in column names), one per small grid cell
and time bucket, each with a centre and a radius. The grid bounds the number of clusters near an
event, and most lie entirely inside or outside its search radius. Only clusters that cross the
search boundary are expanded. Dense clusters are first split into smaller bounding boxes, and again
only those that cross the boundary are expanded.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import is_firearm
from blotter.functions.geo import is_within_km, geodesic_upper_bound_km, to_ecef
from blotter.functions.sql import double
from blotter.operators.components import with_components
from blotter.operators.joins import choose_join_strategy, lookup_join
from blotter.operators.proximity import LONGEST_DEGREE_KM, Grid, join_within
from blotter.operators.pyramid import Pyramid
from blotter.operators.rows import (
    count_by,
    filter_valid_dates,
    filter_valid_locations,
    sum_by,
    union_all,
)
from blotter.schemas import POINT_COLUMNS
from blotter.sources.tables import load_incidents
from blotter.workspace import checkpoint

_EVENT_KEYS = (*POINT_COLUMNS, "day")

# Use the minimum date as the epoch so that day numbers are never negative.
_FIRST_DAY = f"DATE '{date.min.isoformat()}'"

# A key-only row takes up to this many times its raw size in a broadcast hash table.
_KEY_OVERHEAD = 8


def count_near_repeats(
    incidents: DataFrame, radius_km: float = 0.25, days: int = 14
) -> DataFrame:
    """Count incidents 1 to ``days`` days after each event, at its point and within ``radius_km``."""
    events = _build_clustered_events(incidents, radius_km, clump_days=1)
    candidates = _find_nearby_clusters(events, radius_km, earliest=1, latest=days)
    cluster_matches = checkpoint(
        candidates.groupBy(*_EVENT_KEYS).agg(
            F.expr("sum(IF(is_inside, clump_total, 0)) AS followers"),
            F.expr("collect_list(IF(is_inside, NULL, clump)) AS cut_clumps"),
        )
    )
    boundary_probes = cluster_matches.selectExpr(
        *_EVENT_KEYS, "explode(cut_clumps) AS node"
    )
    boundary_matches = _expand_clusters(boundary_probes, events, radius_km, days)
    partial_counts = [
        events.selectExpr(*_EVENT_KEYS, "incidents_total", "0L AS followers"),
        cluster_matches.selectExpr(*_EVENT_KEYS, "0L", "followers"),
        boundary_matches.selectExpr(*_EVENT_KEYS, "0L", "other_total"),
    ]
    following_window = f"PARTITION BY lat, lon ORDER BY day RANGE BETWEEN 1 FOLLOWING AND {days} FOLLOWING"
    return (
        sum_by(union_all(partial_counts), _EVENT_KEYS, "incidents_total", "followers")
        .selectExpr(
            "*",
            f"coalesce(sum(incidents_total) OVER ({following_window}), 0) AS same_point_total",
        )
        .selectExpr(
            *POINT_COLUMNS,
            f"date_add({_FIRST_DAY}, day) AS occurred_on",
            "incidents_total",
            "same_point_total",
            "followers - same_point_total AS nearby_total",
        )
    )


def link_chains(
    incidents: DataFrame, radius_km: float = 0.25, days: int = 7
) -> DataFrame:
    """Assign each event to a chain by transitively linking events within ``radius_km`` and ``days``.

    A chain is identified by its first event. All events in a cluster are within both limits of each
    other, so clusters are the graph's nodes, and one matching pair is enough to connect two of them.
    """
    events = _build_clustered_events(incidents, radius_km, clump_days=days + 1)
    candidates = checkpoint(
        _find_nearby_clusters(events, radius_km, earliest=-days, latest=days)
        .filter("node < clump")
        .selectExpr(
            *_EVENT_KEYS, "node AS own_clump", "clump", "clump AS node", "is_inside"
        )
    )
    boundary_matches = _expand_clusters(
        candidates.filter("NOT is_inside"), events, radius_km, days
    )
    edge_columns = ["own_clump", "clump"]
    edges = (
        candidates.filter("is_inside")
        .select(*edge_columns)
        .union(boundary_matches.select(*edge_columns))
    )
    labelled_events = checkpoint(with_components(events, edges))
    chains = labelled_events.groupBy("component").agg(
        F.expr("min(struct(day, lat, lon)) AS first"),
        F.expr("max(day) AS last_day"),
        F.expr("sum(incidents_total) AS chain_total"),
    )
    return lookup_join(labelled_events, chains, ["component"]).selectExpr(
        *POINT_COLUMNS,
        f"date_add({_FIRST_DAY}, day) AS occurred_on",
        f"date_add({_FIRST_DAY}, first.day) AS chain_day",
        "first.lat AS chain_lat",
        "first.lon AS chain_lon",
        f"date_add({_FIRST_DAY}, last_day) AS chain_last_day",
        "chain_total",
    )


def near_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count firearm near repeats within two weeks of each point and day with firearm incidents."""
    return count_near_repeats(load_incidents(spark, data_dir).filter(is_firearm()))


def near_repeat_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chains by linking firearm incidents at most 250 metres and seven days apart."""
    return link_chains(load_incidents(spark, data_dir).filter(is_firearm()))


def _build_clustered_events(
    incidents: DataFrame, diameter_km: float, clump_days: int
) -> DataFrame:
    """Return events with their cluster ID as ``node``. Clusters are under ``diameter_km`` across."""
    day = f"datediff(occurred_on, {_FIRST_DAY}) AS day"
    num_buckets = date.max.toordinal() // clump_days + 1
    cluster_id = f"{Grid(diameter_km / math.sqrt(2)).cell()} * {num_buckets} + day DIV {clump_days} AS node"
    return checkpoint(
        count_by(
            filter_valid_dates(filter_valid_locations(incidents)), [*POINT_COLUMNS, day]
        ).selectExpr("*", cluster_id)
    )


def _find_nearby_clusters(
    events: DataFrame, radius_km: float, earliest: int, latest: int
) -> DataFrame:
    """Join each event to clusters overlapping its radius ``earliest`` to ``latest`` days later."""
    bounds = (
        events.withColumn("lon", F.expr("IF(lon = 180, -180, lon)"))
        .groupBy(F.expr("node AS clump"))
        .agg(
            F.expr("sum(incidents_total) AS clump_total"),
            *(
                F.expr(f"{agg_func}({column}) AS {agg_func}_{column}")
                for column in _EVENT_KEYS
                for agg_func in ("min", "max")
            ),
        )
    )
    # Time buckets and grid cells are twice as wide as the search range. Wider ones would shuffle
    # fewer copies of each cluster, but produce many more candidate pairs where events are dense.
    bucket_days = 2 * (latest - earliest + 1)
    width = "(max_lon - min_lon) * cos(radians(least(abs(min_lat), abs(max_lat))))"
    clusters = bounds.selectExpr(
        "clump",
        "clump_total",
        "(min_lat + max_lat) / 2 AS site_lat",
        "(min_lon + max_lon) / 2 AS site_lon",
        f"hypot(max_lat - min_lat, {width}) * {double(LONGEST_DEGREE_KM / 2)} AS spread_km",
        f"min_day - ({latest}) AS from_day",
        f"max_day - ({earliest}) AS to_day",
    )
    # Checkpoint because the join reads the clusters twice, first to measure their size.
    clusters = checkpoint(clusters).selectExpr(
        "*",
        f"explode(sequence(from_day DIV {bucket_days}, to_day DIV {bucket_days})) AS period_no",
    )
    pairs = join_within(
        events.selectExpr("*", f"day DIV {bucket_days} AS period_no"),
        clusters,
        1.5 * radius_km,
        keys=["period_no"],
        condition="day >= from_day AND day <= to_day",
        cell_km=4 * radius_km,
        site_km=f"{double(radius_km)} + spread_km",
    )
    return pairs.selectExpr(
        "*", f"distance_km + spread_km <= {double(radius_km)} AS is_inside"
    )


def _expand_clusters(
    probes: DataFrame, events: DataFrame, radius_km: float, days: int
) -> DataFrame:
    """Join each probe to the events of cluster ``node`` within ``radius_km`` and ``days`` of it.

    Each match is a single event or a whole bounding box, with its incident count as ``other_total``.
    A cluster spans at most ``days``, so a box that overlaps a probe's date range always contains an
    event in that range.
    """
    cluster_ids = checkpoint(probes.select("node").distinct())
    join = choose_join_strategy(cluster_ids, copies=_KEY_OVERHEAD)
    candidate_events = checkpoint(
        join(events, cluster_ids, ["node"], "left_semi")
    ).selectExpr(
        "node",
        "day AS first_day",
        "day AS last_day",
        "incidents_total AS other_total",
        f"{to_ecef()} AS site_at",
    )
    day_bounds = ["min(first_day) AS first_day", "max(last_day) AS last_day"]
    pyramid = Pyramid(candidate_events, *day_bounds, "sum(other_total) AS other_total")
    overlaps_date_range = f"first_day <= day + {days} AND last_day >= day - {days}"
    is_inside = f"greatest_chord <= {double(2 * radius_km)} - {geodesic_upper_bound_km(double(radius_km))}"
    crosses_boundary = f"{overlaps_date_range} AND least_chord <= {double(radius_km)} AND NOT {is_inside}"

    ecef_probes = probes.selectExpr("*", f"{to_ecef()} AS probe_at")
    matches = [
        boxes.filter(is_inside)
        for boxes in pyramid.boxes_met(ecef_probes, crosses_boundary)
    ]
    matches.append(
        pyramid.sites_met(ecef_probes, crosses_boundary).filter(
            is_within_km("probe_at", "site_at", radius_km)
        )
    )
    return union_all(
        df.filter(overlaps_date_range).select(*probes.columns, "other_total")
        for df in matches
    )
