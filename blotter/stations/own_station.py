"""Distances from incidents to the stations of the precinct that recorded them."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.codes import is_firearm
from blotter.functions.geo import (
    geodesic_km,
    is_valid_coordinate,
    is_not_null_island,
    to_ecef,
)
from blotter.operators.joins import Join, lookup_join
from blotter.operators.ranking import compute_exact_stats
from blotter.operators.rows import filter_valid_dates, filter_valid_locations
from blotter.schemas import POINT_COLUMNS
from blotter.sources.tables import load, load_incidents

_DISTANCE_QUANTILES = {"median_km": Fraction(1, 2), "p90_km": Fraction(9, 10)}
_HISTOGRAM_BIN_KM = 0.05


def filter_valid_stations(stations: DataFrame) -> DataFrame:
    """Return the stations whose coordinates are in range."""
    return stations.filter(is_valid_coordinate("y", "x"))


def join_stations(
    df: DataFrame,
    stations: DataFrame,
    label: str = "division",
    join: Join = lookup_join,
) -> DataFrame:
    """Join each row to every station in its ``area``, adding ``label`` and ``distance_km``.

    ``label`` names a station column. The distance is null if a coordinate is null or out of range.
    """
    station_locations = stations.selectExpr(
        "prec AS area", label, f"{to_ecef('y', 'x')} AS station_at"
    )
    return (
        join(df, station_locations, ["area"])
        .selectExpr("*", f"{to_ecef()} AS incident_at")
        .selectExpr(
            "* EXCEPT (incident_at, station_at)",
            f"{geodesic_km('incident_at', 'station_at')} AS distance_km",
        )
    )


def get_valid_station_pairs(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the ``join_stations`` pairs where both sides have a valid location."""
    return join_stations(
        filter_valid_locations(incidents), filter_valid_stations(stations)
    )


def distances_per_incident(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the distance from each incident not at (0, 0) to each station in its precinct."""
    pairs = join_stations(incidents.filter(is_not_null_island()), stations, label="fid")
    return pairs.select("report_no", *POINT_COLUMNS, "fid", "distance_km")


def summarise_yearly_distances(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute mean, exact median, exact p90 and max distance per year, division and weapon kind."""
    pairs = get_valid_station_pairs(filter_valid_dates(incidents), stations).selectExpr(
        "year(occurred_on) AS year",
        "division",
        f"""CASE WHEN weapon_used_cd IS NULL THEN 'none'
                 WHEN {is_firearm()} THEN 'firearm'
                 ELSE 'other' END AS weapon_kind""",
        "distance_km",
    )
    group_keys = ["year", "division", "weapon_kind"]
    stats = compute_exact_stats(
        pairs, group_keys, "distance_km", _DISTANCE_QUANTILES, _HISTOGRAM_BIN_KM
    )
    return stats.selectExpr(
        *group_keys,
        "rows_total AS incidents_total",
        "mean AS mean_km",
        *_DISTANCE_QUANTILES,
        "largest AS max_km",
    )


def load_station_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the incidents and stations from ``data_dir``."""
    return load_incidents(spark, data_dir), load(spark, data_dir, "stations")


def incident_station_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's distance to its precinct's station."""
    return distances_per_incident(*load_station_inputs(spark, data_dir))


def station_distance_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise distances to the precinct's station by year, division and weapon kind."""
    return summarise_yearly_distances(*load_station_inputs(spark, data_dir))
