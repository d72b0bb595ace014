"""Reverse geocoding of coordinates to ZIP codes.

The geocoding table contains duplicate points, sometimes with conflicting ZIP codes. Each point
resolves to its smallest valid ZIP code. The table grows with the incident data, so it is never
assumed to be small enough to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import parse_zip_code
from blotter.operators.joins import equi_join, fits_broadcast, shuffle_join
from blotter.operators.nearest import nearest_within
from blotter.operators.rows import count_by, filter_valid_locations, sum_by
from blotter.schemas import POINT_COLUMNS
from blotter.sources.tables import load, load_incidents
from blotter.workspace import checkpoint


def get_point_zip_codes(geocodes: DataFrame) -> DataFrame:
    """Return one row per geocoded point with its ``zip_code``, or null if it has no valid code."""
    return (
        _parse_geocodes(geocodes)
        .groupBy(*POINT_COLUMNS)
        .agg(F.expr("min(zip_code) AS zip_code"))
    )


class ZipLookup:
    """Point-to-ZIP lookup, broadcast if small. Set ``reused`` to checkpoint it for repeated use."""

    def __init__(self, geocodes: DataFrame, reused: bool = False):
        self._is_small = fits_broadcast(_parse_geocodes(geocodes))
        point_zips = (
            checkpoint(get_point_zip_codes(geocodes))
            if reused
            else get_point_zip_codes(geocodes)
        )
        self._zips = F.broadcast(point_zips) if self._is_small else point_zips

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``zip_code``, null for unmatched rows. No rows are dropped or duplicated."""
        return (equi_join if self._is_small else shuffle_join)(
            df, self._zips, POINT_COLUMNS, "left"
        )

    def count_all(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Count all rows as ``incidents_total`` by ``group_cols``, ``zip_code`` and ``is_geocoded``.

        If the geocodes cannot be broadcast, rows are pre-aggregated by point to avoid join skew. A
        default address with a third of all incidents then contributes only a few rows to the join.
        """
        point_zips = self._zips.withColumn("is_geocoded", F.lit(True))
        keys = [*group_cols, "zip_code", "is_geocoded IS NOT NULL AS is_geocoded"]
        if self._is_small:
            return count_by(df.join(point_zips, list(POINT_COLUMNS), "left"), keys)
        point_counts = count_by(df, [*POINT_COLUMNS, *group_cols])
        return sum_by(
            point_counts.join(point_zips, list(POINT_COLUMNS), "left"),
            keys,
            "incidents_total",
        )

    def count(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Count rows with a ZIP code as ``incidents_total`` by ``group_cols`` and ``zip_code``."""
        return (
            self.count_all(df, group_cols)
            .filter("zip_code IS NOT NULL")
            .drop("is_geocoded")
        )


def resolve_points(geocodes: DataFrame) -> DataFrame:
    """Return each point's ZIP code, source row count and number of distinct valid ZIP codes."""
    candidates = count_by(
        _parse_geocodes(geocodes), [*POINT_COLUMNS, "zip_code"], "source_rows"
    )
    return candidates.groupBy(*POINT_COLUMNS).agg(
        F.expr("min(zip_code) AS zip_code"),
        F.expr("sum(source_rows) AS source_rows"),
        F.expr("count(zip_code) AS zip_choices"),
    )


def compute_zip_count_bounds(incidents: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Compute bounds on each ZIP code's incident count, given conflicting geocodes.

    ``certain_total`` counts incidents with no other candidate ZIP code, ``possible_total`` counts
    all that may have this one, and ``shared_total`` splits each incident evenly among its candidates.
    ``pairs_total`` is the row count of a join without deduplication. That join is never
    materialised: both sides are counted per point and the counts are multiplied.
    """
    valid_geocodes = _parse_geocodes(geocodes).filter("zip_code IS NOT NULL")
    candidates = count_by(
        valid_geocodes, [*POINT_COLUMNS, "zip_code"], "source_rows"
    ).selectExpr("*", "count(*) OVER (PARTITION BY lat, lon) AS choices")
    return (
        count_by(incidents, POINT_COLUMNS)
        .join(candidates, list(POINT_COLUMNS))
        .groupBy("zip_code")
        .agg(
            F.expr("sum(incidents_total * source_rows) AS pairs_total"),
            F.expr("sum(incidents_total) AS possible_total"),
            F.expr("sum(IF(choices = 1, incidents_total, 0)) AS certain_total"),
            F.expr("sum(incidents_total / choices) AS shared_total"),
        )
    )


def fill_from_nearest(
    incidents: DataFrame, geocodes: DataFrame, radius_km: float = 0.3
) -> DataFrame:
    """Fill missing ZIP codes of incident points from the nearest geocoded point within ``radius_km``."""
    geocoded_points = checkpoint(
        get_point_zip_codes(filter_valid_locations(geocodes)).filter(
            "zip_code IS NOT NULL"
        )
    )
    unmatched = checkpoint(
        count_by(filter_valid_locations(incidents), POINT_COLUMNS).join(
            geocoded_points, list(POINT_COLUMNS), "left_anti"
        )
    )
    sites = geocoded_points.toDF("site_lat", "site_lon", "zip_code")
    return unmatched.join(
        nearest_within(unmatched, sites, "zip_code", radius_km),
        list(POINT_COLUMNS),
        "left",
    )


def resolve_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the geocoding table to one ZIP code per point, with conflict counts."""
    return resolve_points(load(spark, data_dir, "geocodes"))


def zip_count_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum incident count per ZIP code, given conflicting geocodes."""
    return compute_zip_count_bounds(
        load_incidents(spark, data_dir), load(spark, data_dir, "geocodes")
    )


def nearest_geocode_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up ZIP codes for unmatched points from the nearest geocoded point within 300 metres."""
    return fill_from_nearest(
        load_incidents(spark, data_dir), load(spark, data_dir, "geocodes")
    )


def _parse_geocodes(geocodes: DataFrame) -> DataFrame:
    points = geocodes.filter("lat IS NOT NULL AND lon IS NOT NULL")
    return points.selectExpr(*POINT_COLUMNS, f"{parse_zip_code()} AS zip_code")
