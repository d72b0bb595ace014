"""Geometric median per precinct: the site that minimizes mean geodesic distance to its incidents.

All precincts are optimized together. Each iteration scans the distinct points once, evaluates a few
candidate sites per precinct, and uses the gradient and Hessian at the best one to propose the next
candidates. A precinct has converged once its gradient bounds the error within the tolerance.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import is_firearm
from blotter.functions.geo import (
    EQUATOR_RADIUS_KM,
    local_frame,
    distance_and_direction,
    ecef_latitude,
    ecef_longitude,
    offset_position,
    to_ecef,
)
from blotter.functions.sql import double
from blotter.operators.joins import Join, choose_join_strategy
from blotter.operators.rows import count_by, greatest_per_key, filter_valid_locations
from blotter.schemas import POINT_COLUMNS
from blotter.sources.tables import load_incidents
from blotter.workspace import checkpoint

_MAX_ITERATIONS = 200
_CANDIDATES_PER_ITERATION = 6

# Points closer than this coincide with the site, where the distance is not differentiable.
_ON_SITE_KM = double(1e-7)

# Regularization that keeps the Hessian invertible when all points are collinear.
_RIDGE = double(1e-6)

# Minimum subgradient norm: the other points' gradient norm minus the weight of coincident points.
_SUBGRADIENT_NORM = "greatest(hypot(pull_east, pull_north) - hold, 0)"


def find_median_sites(incidents: DataFrame, tolerance_km: float = 0.001) -> DataFrame:
    """Return one site per ``area`` whose ``mean_km`` is within ``tolerance_km`` of the minimum."""
    point_counts = count_by(
        filter_valid_locations(incidents).filter("area IS NOT NULL"),
        ["area", *POINT_COLUMNS],
        "weight",
    )
    points = checkpoint(
        point_counts.selectExpr("area", "weight", f"{to_ecef()} AS point_at")
    )
    candidates = checkpoint(_init_candidates(points))
    join = choose_join_strategy(candidates, copies=_CANDIDATES_PER_ITERATION)
    best = checkpoint(
        _select_best_candidates(_evaluate_candidates(points, candidates, join))
    )

    # Error bound: the optimum is within twice the mean distance, and the slope flattens towards it.
    exceeds_tolerance = f"2 * mean_km * {_SUBGRADIENT_NORM} / incidents_total > {double(tolerance_km / 2)}"
    is_improving = f"previous_km - mean_km > {double(tolerance_km / 1e5)}"
    is_active = f"{exceeds_tolerance} AND {is_improving}"
    for _ in range(_MAX_ITERATIONS):
        if best.filter(is_active).isEmpty():
            return best.select(
                "area", "incidents_total", "site_lat", "site_lon", "mean_km"
            )
        evaluated = _evaluate_candidates(
            points, _propose_next_candidates(best.filter(is_active)), join
        )
        best = checkpoint(
            _select_best_candidates(
                best.withColumn("previous_km", F.col("mean_km")).union(evaluated)
            )
        )
    raise RuntimeError(f"the median sites did not settle in {_MAX_ITERATIONS} passes")


def precinct_median_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each precinct's station site that minimizes mean distance to its firearm incidents."""
    return find_median_sites(load_incidents(spark, data_dir).filter(is_firearm()))


def _init_candidates(points: DataFrame) -> DataFrame:
    """Return the centroid and highest-weight point per precinct and octant as initial candidates.

    Points on different continents can produce multiple local optima, so each octant is seeded.
    """
    octant = (
        "IF(point_at.x > 0, 4, 0) + IF(point_at.y > 0, 2, 0) + IF(point_at.z > 0, 1, 0)"
    )
    weighted_sums = ", ".join(
        f"sum(weight * point_at.{axis}) AS {axis}" for axis in "xyz"
    )
    octant_stats = points.groupBy("area", F.expr(f"{octant} AS octant")).agg(
        F.expr(f"struct({weighted_sums}) AS centre"),
        F.expr("max(struct(weight, point_at)).point_at AS busiest"),
    )
    seeds = "stack(2, octant, centre, octant + 8, busiest) AS (trial_no, target)"
    return _as_sites(
        octant_stats.selectExpr("area", "double('inf') AS previous_km", seeds)
    )


def _propose_next_candidates(best: DataFrame) -> DataFrame:
    """Generate the next candidates from the gradient and Hessian at the current best site.

    The Weiszfeld step (Vardi-Zhang variant) always improves but may converge slowly. The Cauchy
    step is fast when moving off a data point, and full or damped Newton steps are fast where the
    objective is smooth. The point with the highest weight-to-distance ratio is also a candidate,
    since the optimum often coincides with a data point.
    """
    cauchy_step_size = """(pow(down_east, 2) + pow(down_north, 2)) / (
        pow(down_east, 2) * xx + 2 * down_east * down_north * xy + pow(down_north, 2) * yy)"""
    newton_step_size = "least(previous_km / hypot(newton_east, newton_north), 1)"
    steps = f"""stack({_CANDIDATES_PER_ITERATION},
        1, NULL, down_east, down_north, 1 / stiffness,
        2, NULL, down_east, down_north, least({cauchy_step_size}, previous_km / hypot(down_east, down_north)),
        3, NULL, newton_east, newton_north, {newton_step_size},
        4, NULL, newton_east, newton_north, {newton_step_size} / 4,
        5, NULL, newton_east, newton_north, {newton_step_size} / 32,
        6, strongest_at, NULL, NULL, NULL) AS (trial_no, point_at, east, north, stride)"""
    target = f"coalesce(point_at, {offset_position('site', 'east * stride', 'north * stride')})"
    candidates = (
        best.selectExpr(
            "* EXCEPT (trial_no, previous_km)",
            "mean_km AS previous_km",
            f"{local_frame('site_lat', 'site_lon')} AS site",
            f"pull_east * {_SUBGRADIENT_NORM} / hypot(pull_east, pull_north) AS down_east",
            f"pull_north * {_SUBGRADIENT_NORM} / hypot(pull_east, pull_north) AS down_north",
        )
        .selectExpr(
            "*",
            "(yy * down_east - xy * down_north) / (xx * yy - xy * xy) AS newton_east",
            "(xx * down_north - xy * down_east) / (xx * yy - xy * xy) AS newton_north",
        )
        .selectExpr("*", steps)
        .selectExpr("*", f"{target} AS target")
    )
    return _as_sites(candidates)


def _as_sites(candidates: DataFrame) -> DataFrame:
    coordinate_exprs = [
        f"{ecef_latitude('target')} AS site_lat",
        f"{ecef_longitude('target')} AS site_lon",
    ]
    sites = candidates.selectExpr("area", "trial_no", "previous_km", *coordinate_exprs)
    return sites.selectExpr("*", f"{local_frame('site_lat', 'site_lon')} AS site")


def _evaluate_candidates(
    points: DataFrame, candidates: DataFrame, join: Join
) -> DataFrame:
    """Compute the mean distance, negative gradient (``pull_*``) and Hessian at each candidate."""
    dominant_point = ", ".join(
        f"max_by(point_at.{axis}, tension) AS {axis}" for axis in "xyz"
    )
    # On a sphere, the curvature of a distance contour falls to zero at a central angle of 90 degrees.
    angle = f"greatest(way.km / {double(EQUATOR_RADIUS_KM)}, 1e-9D)"
    candidate_columns = ["area", "trial_no", "previous_km", "site_lat", "site_lon"]
    return (
        join(points, candidates, ["area"])
        .selectExpr(
            *candidate_columns,
            "weight",
            "point_at",
            f"{distance_and_direction('site', 'point_at')} AS way",
        )
        .selectExpr("*", f"IF(way.km > {_ON_SITE_KM}, weight / way.km, 0) AS tension")
        .selectExpr("*", f"tension * greatest({angle} / tan({angle}), 0) AS bend")
        .groupBy(*candidate_columns)
        .agg(
            F.expr("sum(weight) AS incidents_total"),
            F.expr("sum(weight * way.km) / sum(weight) AS mean_km"),
            F.expr("sum(IF(tension = 0, weight, 0)) AS hold"),
            F.expr("sum(tension * way.km * way.east) AS pull_east"),
            F.expr("sum(tension * way.km * way.north) AS pull_north"),
            F.expr("sum(tension) AS stiffness"),
            F.expr(f"sum(bend * way.north * way.north + tension * {_RIDGE}) AS xx"),
            F.expr("-sum(bend * way.east * way.north) AS xy"),
            F.expr(f"sum(bend * way.east * way.east + tension * {_RIDGE}) AS yy"),
            F.expr(f"struct({dominant_point}) AS strongest_at"),
        )
    )


def _select_best_candidates(evaluated: DataFrame) -> DataFrame:
    return greatest_per_key(evaluated, ["area"], ["-mean_km"])
