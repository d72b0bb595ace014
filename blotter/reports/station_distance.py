"""Firearm incident counts and distances to the station of the reporting precinct.

Incidents at (0, 0) are filtered out. Incidents with missing or invalid coordinates are counted, but
have a null distance and are excluded from the mean.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import is_firearm
from blotter.functions.geo import is_not_null_island
from blotter.operators.joins import (
    Join,
    choose_join_strategy,
    lookup_join,
    shuffle_join,
)
from blotter.operators.rows import count_by, greatest_per_key
from blotter.schemas import INCIDENT_SCHEMA, POINT_COLUMNS, STATION_SCHEMA
from blotter.sources.line_archive import restore_extracts
from blotter.sources.readers import Paths, read_csv, read_table
from blotter.sources.tables import load, period_paths, table_path
from blotter.stations.own_station import join_stations
from blotter.workspace import checkpoint

COLUMNS = ("area", "weapon_used_cd", "lat", "lon")


def aggregate_by_division(
    incidents: DataFrame, stations: DataFrame, join: Join = lookup_join
) -> DataFrame:
    """Compute ``distance_by_division`` without sorting. ``incidents`` may be a stream."""
    joined = join_stations(_select_firearm_points(incidents), stations, join=join)
    return joined.groupBy("division").agg(
        F.expr("count(*) AS incidents_total"),
        F.expr("round(avg(distance_km), 4) AS average_distance"),
    )


def distance_by_division(
    incidents: DataFrame, stations: DataFrame, join: Join = lookup_join
) -> DataFrame:
    """Return the incident count and mean distance per division name, by descending count.

    An incident is counted once per station in its precinct. ``join`` only affects the execution
    plan: ``lookup_join`` broadcasts the stations table if it is small, ``shuffle_join`` never does.
    """
    return aggregate_by_division(incidents, stations, join).orderBy(
        F.desc("incidents_total"), "division"
    )


def distance_by_precinct(
    incidents: DataFrame, stations: DataFrame, one_station: bool
) -> DataFrame:
    """Return the incident count and mean distance per precinct, by descending count.

    With ``one_station``, stations are deduplicated to the highest ``fid`` per precinct. Otherwise
    an incident is counted once per station in its precinct, the precinct is labelled with the
    alphabetically first division name, and neither table needs to be small.
    """
    points = _select_firearm_points(incidents)
    if one_station:
        deduped_stations = greatest_per_key(stations, ["prec"], ["fid"])
        joined = join_stations(
            points, deduped_stations, join=choose_join_strategy(stations)
        )
        joined = joined.withColumn("weight", F.lit(1))
    else:
        points = checkpoint(count_by(points, points.columns, "weight"))
        joined = join_stations(points, stations, join=shuffle_join)
    weighted_mean = (
        "sum(weight * distance_km) / sum(weight) FILTER (WHERE distance_km IS NOT NULL)"
    )
    totals = joined.groupBy(F.expr("area AS prec")).agg(
        F.expr("min(division) AS division"),
        F.expr("sum(weight) AS incidents_total"),
        F.expr(f"round({weighted_mean}, 4) AS average_distance"),
    )
    return totals.orderBy(F.desc("incidents_total"), "prec")


def distance_by_division_from_files(
    spark: SparkSession,
    incident_paths: Paths,
    station_paths: Paths,
    file_format: str = "parquet",
) -> DataFrame:
    """Build the division report from ``parquet`` or ``csv`` files."""
    return distance_by_division(
        read_table(spark, incident_paths, INCIDENT_SCHEMA, file_format, COLUMNS),
        read_table(spark, station_paths, STATION_SCHEMA, file_format),
    )


def distance_by_precinct_from_files(
    spark: SparkSession,
    csv_paths: Paths,
    station_paths: Paths,
    one_station: bool,
    station_format: str = "csv",
) -> DataFrame:
    """Build the precinct report from raw incident CSV files."""
    return distance_by_precinct(
        read_csv(spark, csv_paths, INCIDENT_SCHEMA, COLUMNS),
        read_table(spark, station_paths, STATION_SCHEMA, station_format),
        one_station,
    )


def station_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report firearm incident counts and mean distance to the responsible station, by division."""
    stations_path = table_path(data_dir, "stations")
    return distance_by_division_from_files(spark, period_paths(data_dir), stations_path)


def station_distance_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the division report directly from the raw CSV extracts, before ingestion."""
    incidents = read_csv(
        spark, restore_extracts(spark, data_dir).values(), INCIDENT_SCHEMA, COLUMNS
    )
    return distance_by_division(incidents, load(spark, data_dir, "stations"))


def precinct_distance_one_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report firearm incident distances from the CSV extracts, using one station per precinct."""
    return _report_from_extracts(spark, data_dir, one_station=True)


def precinct_distance_all_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report firearm incident distances from the CSV extracts, using all stations per precinct."""
    return _report_from_extracts(spark, data_dir, one_station=False)


def _report_from_extracts(
    spark: SparkSession, data_dir: str, one_station: bool
) -> DataFrame:
    csv_paths = restore_extracts(spark, data_dir).values()
    stations_path = table_path(data_dir, "stations")
    return distance_by_precinct_from_files(
        spark, csv_paths, stations_path, one_station, "parquet"
    )


def _select_firearm_points(incidents: DataFrame) -> DataFrame:
    return incidents.filter(f"{is_firearm()} AND {is_not_null_island()}").select(
        "area", *POINT_COLUMNS
    )
