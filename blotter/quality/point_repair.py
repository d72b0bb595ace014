"""Impute locations for incidents with missing or invalid coordinates.

The ZIP code and distance reports drop these incidents, although most locations are recoverable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geo import is_known_location
from blotter.functions.text import normalize_address
from blotter.operators.joins import semi_join, lookup_join
from blotter.operators.rows import count_by, filter_valid_locations
from blotter.schemas import POINT_COLUMNS
from blotter.sources.tables import load_incidents
from blotter.workspace import checkpoint

_ADDRESS_KEYS = ("district_no", "address_key")


def propose_point_repairs(incidents: DataFrame) -> DataFrame:
    """Propose ``new_lat`` and ``new_lon`` for each incident without a valid location.

    ``basis`` is ``swapped`` if swapping latitude and longitude gives a valid location. Otherwise it
    is ``address`` if more than half of the validly located incidents with the same address and
    district share one point. Otherwise it is ``none``, and the new coordinates are null.
    """
    keyed_incidents = incidents.selectExpr(
        "report_no",
        *POINT_COLUMNS,
        "district_no",
        f"nullif({normalize_address()}, '') AS address_key",
    )
    unlocated = checkpoint(keyed_incidents.filter(f"{is_known_location()} IS NOT TRUE"))
    address_matches = semi_join(
        filter_valid_locations(keyed_incidents), unlocated, _ADDRESS_KEYS
    )
    majority_points = checkpoint(
        count_by(address_matches, [*_ADDRESS_KEYS, *POINT_COLUMNS], "votes")
        .groupBy(*_ADDRESS_KEYS)
        .agg(
            F.expr("max(struct(votes, lat, lon)) AS usual"),
            F.expr("sum(votes) AS votes_total"),
        )
        .filter("2 * usual.votes > votes_total")
    )
    is_swapped = is_known_location("lon", "lat")
    return lookup_join(unlocated, majority_points, _ADDRESS_KEYS, "left").selectExpr(
        "report_no",
        *POINT_COLUMNS,
        f"""CASE WHEN {is_swapped} THEN 'swapped'
                 WHEN usual IS NOT NULL THEN 'address'
                 ELSE 'none' END AS basis""",
        f"IF({is_swapped}, lon, usual.lat) AS new_lat",
        f"IF({is_swapped}, lat, usual.lon) AS new_lon",
    )


def repair_incident_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose coordinates for unlocated incidents by swapping lat/lon or matching on address."""
    return propose_point_repairs(load_incidents(spark, data_dir))
