"""Incident counts for every combination of year, precinct and part of day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import ROADWAY_PREMISES, day_part, is_firearm
from blotter.functions.dates import parse_year
from blotter.operators.joins import lookup_join
from blotter.operators.rows import count_by
from blotter.sources.tables import load_incidents
from blotter.workspace import checkpoint

_DIMENSIONS = ("year", "area", "day_part")


def build_cube(incidents: DataFrame) -> DataFrame:
    """Count rows, distinct reports, firearm rows and roadway rows for all eight grouping sets.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: year is 4, area 2 and part of day 1.

    A naive exact distinct count would shuffle every report number eight times. A single-row report
    counts once in each of its groups, so only the few reports with multiple rows need to carry
    their report number into the cube.
    """
    duplicate_counts = count_by(incidents, ["report_no"], "filings").filter(
        "filings > 1"
    )
    duplicate_keys = checkpoint(
        duplicate_counts.selectExpr("report_no", "report_no AS refiled_no")
    )
    facts = incidents.selectExpr(
        "report_no",
        f"{parse_year()} AS year",
        "area",
        f"{day_part()} AS day_part",
        f"{is_firearm()} AS is_firearm",
        f"premis_cd = {ROADWAY_PREMISES} AS is_roadway",
    )
    pre_aggregated = (
        lookup_join(facts, duplicate_keys, ["report_no"], "left")
        .groupBy(*_DIMENSIONS, "refiled_no")
        .agg(
            F.expr("count(*) AS incidents"),
            F.expr("count_if(is_firearm) AS firearm"),
            F.expr("count_if(is_roadway) AS roadway"),
        )
    )
    distinct_reports = (
        "sum(IF(refiled_no IS NULL, incidents, 0)) + count(DISTINCT refiled_no)"
    )
    cube = pre_aggregated.cube(*_DIMENSIONS).agg(
        F.expr("CAST(grouping_id() AS int) AS rolled_up"),
        F.expr("sum(incidents) AS incidents_total"),
        F.expr(f"{distinct_reports} AS reports_total"),
        F.expr("sum(firearm) AS firearm_total"),
        F.expr("sum(roadway) AS roadway_total"),
    )
    return cube.selectExpr("rolled_up", "* EXCEPT (rolled_up)")


def incident_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident counts by year, precinct and part of day, with all subtotals."""
    return build_cube(load_incidents(spark, data_dir))
