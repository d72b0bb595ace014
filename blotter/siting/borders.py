"""Refine precinct borders across the whole map using joins on the district adjacency graph.

``plan`` has one row per district: ``district_no``, its centre (``lat``, ``lon``, ``at``), ``load``,
``neighbours`` and ``prec``. ``base_stations`` has one row per precinct, with its station's ``x``
and ``y``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import to_ecef, squared_chord
from blotter.functions.sql import double
from blotter.operators.components import with_components
from blotter.operators.joins import Join, choose_join_strategy
from blotter.operators.nearest import with_nearest
from blotter.operators.proximity import join_within
from blotter.operators.rows import greatest_per_key, sum_by
from blotter.siting.regions import spare_districts
from blotter.workspace import checkpoint, new_scratch_path


def refine_borders(
    plan: DataFrame, base_stations: DataFrame, detour_km: float
) -> DataFrame:
    """Reconnect the precincts, add ``is_connected``, and reassign districts until convergence.

    Each batch of moves either reduces the sum of squared loads, or leaves it unchanged and reduces
    the distances, so the loop is guaranteed to terminate.
    """
    stations = checkpoint(
        base_stations.selectExpr(
            "prec", "y AS site_lat", "x AS site_lon", f"{to_ecef('y', 'x')} AS seat"
        )
    )
    join = choose_join_strategy(stations)
    plan = _enforce_detour_limit(plan, stations, detour_km, join)
    plan = _reconnect_precincts(plan, join)
    seeds = _find_empty_precinct_candidates(plan, stations, detour_km)
    while not (
        moves := checkpoint(
            _select_compatible_moves(_find_improving_moves(plan, stations, seeds, join))
        )
    ).isEmpty():
        plan = _apply_moves(plan, moves)
    return plan


def _km(station_column: str) -> str:
    return f"sqrt({squared_chord('at', station_column)})"


def _enforce_detour_limit(
    plan: DataFrame, stations: DataFrame, detour_km: float, join: Join
) -> DataFrame:
    """Add the ``nearest`` precinct and the distance limit, ``reach_km``.

    Districts whose assigned station is beyond the limit are reassigned to the nearest precinct.
    """
    sites = stations.selectExpr(
        "prec AS nearest", "site_lat", "site_lon", "seat AS nearest_seat"
    )
    joined = join(
        join(with_nearest(plan, sites, "nearest"), sites, ["nearest"]),
        stations,
        ["prec"],
    )
    return checkpoint(
        joined.withColumn(
            "reach_km", F.expr(f"{_km('nearest_seat')} + {double(detour_km)}")
        )
        .withColumn("prec", F.expr(f"IF({_km('seat')} <= reach_km, prec, nearest)"))
        .select(*plan.columns, "nearest", "reach_km")
    )


def _find_border_candidates(plan: DataFrame) -> DataFrame:
    """List the neighbours of each district (``anchor_no``), with its precinct as ``taker``."""
    return plan.selectExpr(
        "explode(neighbours) AS district_no",
        "district_no AS anchor_no",
        "prec AS taker",
    )


def _reconnect_precincts(plan: DataFrame, join: Join) -> DataFrame:
    """Keep each precinct's highest-load connected component and reassign the other districts.

    Disconnected districts are iteratively attached to the adjacent precinct with the lowest load.
    """
    internal_edges = plan.join(_find_border_candidates(plan), "district_no").filter(
        "prec = taker"
    )
    nodes = plan.selectExpr("*", "bigint(district_no) AS node")
    edges = internal_edges.selectExpr(
        "bigint(district_no) AS node", "bigint(anchor_no) AS other"
    )
    labelled = with_components(nodes, edges)
    cores = greatest_per_key(
        sum_by(labelled, ["prec", "component"], "load"), ["prec"], ["load"]
    )
    plan = checkpoint(
        join(
            labelled, cores.selectExpr("prec", "component AS core"), ["prec"]
        ).selectExpr(*plan.columns, "component = core AS is_connected")
    )
    while True:
        totals = sum_by(plan, ["prec"], "load").toDF("taker", "total")
        disconnected = plan.filter("NOT is_connected").select("district_no")
        candidates = checkpoint(
            disconnected.join(
                _find_border_candidates(plan.filter("is_connected")), "district_no"
            )
        )
        if candidates.isEmpty():
            return plan
        moves = greatest_per_key(
            join(candidates, totals, ["taker"]), ["district_no"], ["-total"]
        )
        plan = _apply_moves(plan, moves)


def _find_empty_precinct_candidates(
    plan: DataFrame, stations: DataFrame, detour_km: float
) -> DataFrame:
    """Find nearby seed districts for empty precincts, which have no border candidates."""
    empty_precincts = checkpoint(
        stations.join(plan.select("prec").distinct(), "prec", "left_anti")
    )
    if empty_precincts.isEmpty():
        return _find_border_candidates(plan).limit(0)
    empty_precincts = empty_precincts.withColumnRenamed("prec", "taker")
    nearest = plan.selectExpr("district_no", "nearest AS taker").join(
        empty_precincts, "taker", "left_semi"
    )
    in_radius = join_within(plan, empty_precincts, max(detour_km, 1)).select(
        "taker", "district_no"
    )
    seeds = in_radius.unionByName(nearest).distinct()
    return checkpoint(
        seeds.selectExpr("district_no", "district_no AS anchor_no", "taker")
    )


def _find_improving_moves(
    plan: DataFrame, stations: DataFrame, seeds: DataFrame, join: Join
) -> DataFrame:
    """Find moves that improve the plan without disconnecting a precinct.

    The ``move`` structs compare by load-balance gain relative to the added distance.
    """
    precinct_loads = stations.join(sum_by(plan, ["prec"], "load"), "prec", "left")
    sources = precinct_loads.selectExpr("prec", "seat", "coalesce(load, 0) AS total")
    targets = sources.toDF("taker", "taker_seat", "taker_total")
    connected = plan.filter("is_connected").select("prec", "district_no", "neighbours")
    removable = connected.groupBy("prec").applyInArrow(
        spare_districts, "district_no int"
    )
    candidates = plan.join(
        _find_border_candidates(connected).union(seeds), "district_no"
    )
    return (
        join(
            join(candidates.filter("prec != taker"), sources, ["prec"]),
            targets,
            ["taker"],
        )
        .filter(
            f"{_km('taker_seat')} <= reach_km AND (anchor_no != district_no OR taker_total = 0)"
        )
        .withColumn("gain", F.expr("total - taker_total - load"))
        .withColumn("added_km", F.expr(f"{_km('taker_seat')} - {_km('seat')}"))
        .filter("gain > 0 OR (gain = 0 AND added_km < 0)")
        .join(removable, "district_no", "left_semi")
        .withColumn("merit", F.expr("gain / (1 + greatest(added_km, 0))"))
        .selectExpr(
            "struct(merit, -added_km saved_km, district_no, anchor_no, prec, taker) move"
        )
    )


def _select_compatible_moves(moves: DataFrame) -> DataFrame:
    """Select the best non-conflicting moves.

    Each precinct loses at most one district and gains at most one, and no move reassigns another
    move's anchor district.
    """
    conflict_keys = """inline(array(
        named_struct('role', 'giver', 'number', move.prec),
        named_struct('role', 'taker', 'number', move.taker),
        named_struct('role', 'district', 'number', move.district_no),
        named_struct('role', 'district', 'number', move.anchor_no)))"""
    best_move = "max(move) OVER (PARTITION BY role, number) AS best"
    best_per_key = (
        moves.selectExpr("move", conflict_keys)
        .selectExpr("move", best_move)
        .filter("move = best")
    )
    return best_per_key.groupBy("move").count().filter("count = 4").select("move.*")


def _apply_moves(plan: DataFrame, moves: DataFrame) -> DataFrame:
    """Apply the moves and materialise the updated plan as Parquet.

    A checkpoint is avoided because its size estimate grows with every join.
    """
    updates = {
        "prec": F.expr("coalesce(taker, prec)"),
        "is_connected": F.expr("is_connected OR taker IS NOT NULL"),
    }
    joined = plan.join(moves.select("district_no", "taker"), "district_no", "left")
    path = new_scratch_path(plan.sparkSession, "precincts")
    joined.withColumns(updates).select(*plan.columns).write.parquet(path)
    return plan.sparkSession.read.schema(plan.schema).parquet(path)
