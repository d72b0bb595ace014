"""Approximate incident-to-station distance statistics per division."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import is_firearm
from blotter.operators.joins import choose_join_strategy
from blotter.operators.ordered import OrderedGroups
from blotter.operators.proximity import with_distance_km
from blotter.operators.rows import count_by, filter_valid_locations
from blotter.schemas import POINT_COLUMNS
from blotter.stations.own_station import (
    load_station_inputs,
    get_valid_station_pairs,
    filter_valid_stations,
)
from blotter.workspace import checkpoint


def estimate_quantiles(
    incidents: DataFrame,
    stations: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate distance percentiles per division, with rank error at most ``1 / accuracy``."""
    percentiles_sql = f"array({', '.join(map(str, percentiles))})"
    fractions_sql = (
        f"array({', '.join(f'{percentile}D / 100' for percentile in percentiles)})"
    )
    division_stats = (
        get_valid_station_pairs(incidents, stations)
        .groupBy("division")
        .agg(
            F.expr("count(*) AS incidents_total"),
            F.expr(
                f"percentile_approx(distance_km, {fractions_sql}, {accuracy}) AS estimates"
            ),
        )
    )
    exploded = division_stats.selectExpr(
        "*",
        f"inline(arrays_zip({percentiles_sql}, estimates)) AS (percentile, distance_km)",
    )
    return exploded.select("division", "percentile", "incidents_total", "distance_km")


def estimate_mean_from_sample(
    incidents: DataFrame,
    stations: DataFrame,
    downsample_factor: int = 10,
    min_sample_size: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Estimate each division's mean distance and standard error from an exact-size sample.

    Samples one in ``downsample_factor`` incident-station pairs without replacement, and at least
    ``min_sample_size`` if the division has that many. The sample consists of the pairs with the
    smallest random keys. Pairs whose key is far too high to qualify are dropped before sorting
    (Meng, "Scalable simple random sampling and stratified sampling", 2013), and distances are
    computed only for sampled pairs.
    """
    valid_stations = filter_valid_stations(stations).selectExpr(
        "prec AS area", "division", "x", "y"
    )
    join = choose_join_strategy(valid_stations)
    pairs = join(
        filter_valid_locations(incidents).select("area", *POINT_COLUMNS),
        valid_stations,
        ["area"],
    )
    proportional_size = (
        f"(incidents_total + {downsample_factor - 1}) DIV {downsample_factor}"
    )
    size_sql = (
        f"greatest({proportional_size}, least(incidents_total, {min_sample_size}))"
    )
    sample_sizes = count_by(pairs, ["division"]).selectExpr(
        "*", f"{size_sql} AS sample_total"
    )
    # Oversample so that the probability of keeping too few pairs is below 1e-21.
    oversample_size = "sample_total + 50 + sqrt(2500 + 100 * sample_total)"
    candidates = checkpoint(
        join(pairs, sample_sizes, ["division"], null_safe=True)
        .withColumn("draw", F.rand(seed))
        .filter(f"draw * incidents_total < {oversample_size}")
    )
    ranked = (
        OrderedGroups(candidates, ["division"], ["draw"])
        .add_running_total("1", "place")
        .rows()
    )
    variance_factor = "1 / sample_total - 1 / incidents_total"
    return (
        with_distance_km(
            ranked.filter("place <= sample_total"), POINT_COLUMNS, ("y", "x")
        )
        .groupBy("division", "incidents_total", "sample_total")
        .agg(
            F.expr("avg(distance_km) AS mean_km"),
            F.expr(
                f"coalesce(stddev_samp(distance_km), 0) * sqrt({variance_factor}) AS standard_error"
            ),
        )
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the incident-to-station distance per division."""
    return estimate_quantiles(*load_station_inputs(spark, data_dir))


def sampled_station_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean firearm incident distance and standard error per division from a 10% sample."""
    incidents, stations = load_station_inputs(spark, data_dir)
    return estimate_mean_from_sample(incidents.filter(is_firearm()), stations)
