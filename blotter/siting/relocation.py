"""Relocate all stations jointly by running k-means on the firearm incidents."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import is_firearm
from blotter.functions.sql import double
from blotter.operators.kmeans import fit_kmeans, with_nearest_centroid
from blotter.operators.pyramid import Pyramid
from blotter.operators.rows import count_by, filter_valid_locations
from blotter.schemas import POINT_COLUMNS
from blotter.settings import INLINE_CENTROIDS
from blotter.stations.own_station import load_station_inputs, filter_valid_stations
from blotter.workspace import checkpoint, create_literal_df

_SITE_SCHEMA = {
    "fid": "bigint",
    "site_lat": "double",
    "site_lon": "double",
    "incidents_total": "bigint",
}


def relocate_stations(
    incidents: DataFrame,
    stations: DataFrame,
    iterations: int = 10,
    radius_degrees: float = 1,
) -> DataFrame:
    """Return each station's site after k-means on the incidents, seeded with the current stations.

    Distances are planar degrees, with longitude scaled for the stations' mean latitude. Incidents
    more than ``radius_degrees`` from every current station are dropped as outliers. Up to
    ``INLINE_CENTROIDS`` stations are inlined into one aggregation per iteration; more use joins.
    """
    stations = filter_valid_stations(stations).select("fid", "y", "x")
    num_stations, mean_lat = stations.selectExpr(
        "count(*)", "coalesce(avg(y), 0)"
    ).first()
    scales = [1, math.cos(math.radians(mean_lat))]
    points = checkpoint(
        count_by(filter_valid_locations(incidents), POINT_COLUMNS, "weight")
    )
    if num_stations > INLINE_CENTROIDS.value(incidents.sparkSession):
        return _relocate_by_joins(
            points, stations, scales[1], iterations, radius_degrees
        )

    seeds = sorted(stations.collect())
    centroids = [(lat, lon) for _, lat, lon in seeds]
    within_radius = with_nearest_centroid(
        points, POINT_COLUMNS, centroids, scales
    ).filter(f"centre_distance <= {double(radius_degrees)}")
    inliers = checkpoint(within_radius.select(*points.columns))
    clusters = fit_kmeans(
        inliers, POINT_COLUMNS, centroids, iterations, "weight", scales
    )
    sites = [
        (seed.fid, *centroid, total)
        for seed, centroid, total in zip(seeds, *clusters, strict=True)
    ]
    return create_literal_df(incidents.sparkSession, sites, _SITE_SCHEMA)


def station_sites_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relocate all stations with ten iterations of k-means on the firearm incidents."""
    incidents, stations = load_station_inputs(spark, data_dir)
    return relocate_stations(incidents.filter(is_firearm()), stations)


def _relocate_by_joins(
    points: DataFrame,
    stations: DataFrame,
    lon_scale: float,
    iterations: int,
    radius_degrees: float,
) -> DataFrame:
    sites = stations.selectExpr("fid", "y", "x", "0L").toDF(*_SITE_SCHEMA)
    means = [
        F.expr(f"sum(weight * {axis}) / sum(weight) AS {axis}")
        for axis in POINT_COLUMNS
    ]
    for iteration in range(iterations):
        assigned = _with_nearest_site(points, sites, lon_scale)
        if iteration == 0:
            assigned = checkpoint(
                assigned.filter(f"nearest.distance <= {double(radius_degrees)}")
            )
            points = assigned.drop("nearest")
        centroids = assigned.groupBy("nearest.fid").agg(
            *means, F.sum("weight").alias("weight")
        )
        sites = checkpoint(
            sites.join(centroids, "fid", "left")
            .selectExpr(
                "fid", "nvl(lat, site_lat)", "nvl(lon, site_lon)", "nvl(weight, 0)"
            )
            .toDF(*_SITE_SCHEMA)
        )
    return sites


def _with_nearest_site(
    points: DataFrame, sites: DataFrame, lon_scale: float
) -> DataFrame:
    def to_planar(lat: str, lon: str) -> str:
        return f"struct({lat} AS x, {double(lon_scale)} * {lon} AS y, 0D AS z)"

    unique_sites = sites.groupBy("site_lat", "site_lon").agg(F.min("fid").alias("fid"))
    unique_sites = unique_sites.selectExpr(
        "*", f"{to_planar('site_lat', 'site_lon')} AS site_at", "0L AS node"
    )
    probes = points.selectExpr(
        "*", f"{to_planar(*POINT_COLUMNS)} AS probe_at", "double('inf') AS reach"
    )
    candidate_pairs = Pyramid(checkpoint(unique_sites)).contenders(
        probes,
        lambda df: df.selectExpr("*", "0L AS node"),
        lambda chord: f"{chord} + 1e-9D",
    )
    distance = (
        f"sqrt(pow(lat - site_lat, 2) + pow({double(lon_scale)} * (lon - site_lon), 2))"
    )
    nearest = F.expr(f"min(struct({distance} AS distance, fid)) AS nearest")
    return candidate_pairs.groupBy(*points.columns).agg(nearest)
