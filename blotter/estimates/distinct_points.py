"""Approximate distinct counts of incident locations from persisted HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.rows import filter_valid_dates, filter_valid_locations
from blotter.sources.snapshots import SnapshotTable
from blotter.sources.tables import load_incidents
from blotter.workspace import new_scratch_path

# 2**14 registers take at most 16 KiB and give a standard error of 0.8%.
_REGISTER_BITS = 14


def build_point_sketches(incidents: DataFrame) -> DataFrame:
    """Compute ``incidents_total`` and a mergeable ``sketch`` of points per precinct and year."""
    return (
        filter_valid_dates(filter_valid_locations(incidents).filter("area IS NOT NULL"))
        .selectExpr("area", "year(occurred_on) AS year", "xxhash64(lat, lon) AS point")
        .groupBy("area", "year")
        .agg(
            F.expr("count(*) AS incidents_total"),
            F.expr(f"hll_sketch_agg(point, {_REGISTER_BITS}) AS sketch"),
        )
    )


def estimate_distinct_points(sketches: DataFrame) -> DataFrame:
    """Merge sketches into estimates per precinct and year, per precinct, per year and overall.

    Rolled-up dimensions are null. The input may combine sketches from multiple loads.
    """
    return sketches.cube("area", "year").agg(
        F.expr("sum(incidents_total) AS incidents_total"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS points_estimate"),
    )


def approx_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct incident locations per precinct and year, with totals."""
    table = SnapshotTable(spark, new_scratch_path(spark, "point-sketches"))
    table.overwrite(build_point_sketches(load_incidents(spark, data_dir)))
    return estimate_distinct_points(table.read())
