"""Partition reporting districts into connected, load-balanced precincts near their stations.

Incidents are aggregated into a district adjacency graph. The map is recursively bisected, splitting
stations and load proportionally, until each region is small. Each task computes the initial
assignment for one region. Borders are then refined globally, across region boundaries, against a
single target load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geo import to_ecef
from blotter.functions.sql import double
from blotter.operators.joins import lookup_join
from blotter.operators.ordered import OrderedGroups
from blotter.operators.proximity import with_distance_km
from blotter.operators.rows import greatest_per_key
from blotter.schemas import POINT_COLUMNS
from blotter.settings import REGION_PRECINCTS
from blotter.siting.borders import refine_borders
from blotter.siting.districts import find_adjacent_districts, compute_district_centres
from blotter.siting.regions import PLAN_SCHEMA, make_region_planner
from blotter.stations.own_station import load_station_inputs, filter_valid_stations
from blotter.workspace import checkpoint

_REGION_DISTRICTS = 20_000


def balance_precincts(
    incidents: DataFrame,
    stations: DataFrame,
    detour_km: float = 20,
    tolerance: float = 0.15,
) -> DataFrame:
    """Return one row per reporting district with its newly assigned precinct, ``prec``.

    Each precinct is served by its station with the lowest ``fid``. Balancing never assigns a
    district to a station more than ``detour_km`` farther than its nearest one. ``distance_km`` is
    measured from the district's centre, and ``precinct_total`` is the new precinct's load.
    ``is_connected`` is false only for districts with no adjacency path to any precinct.
    ``is_even`` is false for precincts that no border district move brings within ``tolerance`` of
    the target load. Districts with no valid incident location are left unassigned.
    """
    base_stations = greatest_per_key(
        filter_valid_stations(stations), ["prec"], ["-fid"]
    )
    base_stations = base_stations.select("prec", "division", "x", "y")
    districts = checkpoint(compute_district_centres(incidents))
    located = districts.filter("lat IS NOT NULL").selectExpr("*", f"{to_ecef()} AS at")
    adjacency = (
        find_adjacent_districts(located)
        .groupBy("district_no")
        .agg(F.collect_list("neighbour_no"))
    )

    graph = located.join(
        adjacency.toDF("district_no", "neighbours"), "district_no", "left"
    )
    graph = checkpoint(graph.withColumnRenamed("incidents_total", "load"))
    target_load = _compute_target_load(graph, base_stations.count())
    members = graph.selectExpr(
        "false AS is_station",
        "district_no AS number",
        "load",
        "at",
        "neighbours",
    )
    members = members.union(
        base_stations.selectExpr("true", "prec", "1", to_ecef("y", "x"), "NULL")
    )
    initial_plan = (
        _with_regions(members, target_load)
        .groupBy("region")
        .applyInArrow(make_region_planner(detour_km, target_load), PLAN_SCHEMA)
    )
    plan = refine_borders(
        checkpoint(graph.join(initial_plan, "district_no")), base_stations, detour_km
    )
    plan = plan.select("district_no", "prec", "is_connected")

    assigned = districts.join(plan, "district_no", "left")
    loads = assigned.groupBy("prec").agg(
        F.expr("sum(incidents_total) AS precinct_total")
    )
    enriched = lookup_join(
        assigned, base_stations.join(loads, "prec"), ["prec"], "left", sized_by=stations
    )
    is_balanced = (
        f"abs(precinct_total / {double(target_load)} - 1) <= {double(tolerance)}"
    )
    return with_distance_km(enriched, POINT_COLUMNS, ("y", "x")).selectExpr(
        "district_no",
        "prec",
        "division",
        *POINT_COLUMNS,
        "incidents_total",
        "distance_km",
        "precinct_total",
        "coalesce(is_connected, false) AS is_connected",
        f"coalesce({is_balanced}, false) AS is_even",
    )


def balanced_precincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign reporting districts to connected precincts with balanced incident loads."""
    return balance_precincts(*load_station_inputs(spark, data_dir))


def _compute_target_load(districts: DataFrame, num_precincts: int) -> float:
    """Compute the target load per precinct.

    A district above the target fills a whole precinct, so both are excluded from the average.
    """
    remaining, num_excluded = districts, 0
    while True:
        [(load,)] = remaining.selectExpr("coalesce(sum(load), 0)").collect()
        target_load = max(load / max(num_precincts - num_excluded, 1), 1)
        is_overloaded = F.col("load") > target_load
        if not (num_overloaded := remaining.filter(is_overloaded).count()):
            return target_load
        remaining = districts.filter(~is_overloaded)
        num_excluded = num_excluded + num_overloaded


def _with_regions(members: DataFrame, target_load: float) -> DataFrame:
    """Add ``region`` by repeatedly bisecting large regions on the axis of highest station variance.

    A district uses at most one station, so its weight is capped at the target load.
    """
    max_precincts = REGION_PRECINCTS.value(members.sparkSession)
    variances = ", ".join(
        f"struct(var_pop(IF(is_station, at.{axis}, NULL)), '{axis}' AS axis)"
        for axis in "xyz"
    )
    members = members.selectExpr(
        "*", "1L AS region", f"least(load, {double(target_load)}) AS weight"
    )
    while True:
        members = checkpoint(members)
        large_regions = checkpoint(
            members.groupBy("region")
            .agg(
                F.expr("count_if(is_station) AS stations"),
                F.expr("count_if(NOT is_station) AS districts"),
                F.expr("sum(IF(is_station, 0, weight)) AS region_load"),
                F.expr(f"greatest({variances}).axis AS axis"),
            )
            .filter(
                f"stations > 1 AND (stations > {max_precincts} OR districts > {_REGION_DISTRICTS})"
            )
        )
        if large_regions.isEmpty():
            return members
        coordinate = (
            "CASE axis WHEN 'x' THEN at.x WHEN 'y' THEN at.y ELSE at.z END AS along"
        )
        projected = lookup_join(members, large_regions, ["region"], "left").selectExpr(
            "*", coordinate
        )
        cumulative_share = (
            "(reached - weight / 2) / IF(is_station, stations, region_load)"
        )
        child_region = (
            f"2 * region + IF({cumulative_share} > (stations DIV 2) / stations, 1, 0)"
        )
        members = (
            OrderedGroups(projected, ["region", "is_station"], ["along", "number"])
            .add_running_total("weight", "reached")
            .rows()
            .withColumn("region", F.expr(child_region))
            .select(*members.columns)
        )
