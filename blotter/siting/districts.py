"""Reporting district centres and adjacency, inferred from incident locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import (
    is_known_location,
    ecef_latitude,
    ecef_longitude,
    grid_index,
    to_ecef,
    squared_chord,
)
from blotter.operators.joins import shuffle_join
from blotter.workspace import checkpoint

# Incidents farther than this from their district's busiest grid cell are treated as outliers.
_OUTLIER_KM = 10

_SECTORS = 16

# Voronoi edges are unbounded at the edge of the city, so they are clipped to this length.
_MAX_BORDER_LENGTH = 2

# Districts are treated as separated by open water or land, and so not adjacent, if their distance
# exceeds both _OPEN_KM and _OPEN_SPACINGS times either district's nearest-neighbour distance.
_OPEN_KM = 15
_OPEN_SPACINGS = 1.8

# The neighbour search uses a multi-resolution 3D grid, with cubes from city-block to Earth scale.
# Each cube is split into _PARTS subcells per axis, with one representative district per subcell.
_CUBE_SIDES_KM = [0.125 * 4**level for level in range(10)]
_PARTS = 16


def compute_district_centres(incidents: DataFrame) -> DataFrame:
    """Compute each district's ``incidents_total`` and centre (``lat``, ``lon``).

    The centre is null if none of the district's incidents has a known location.
    """
    cell_keys = [
        F.expr(f"IF({is_known_location()}, {grid_index(axis)}, NULL) AS {axis}_cell")
        for axis in ("lat", "lon")
    ]
    cells = (
        incidents.filter("district_no IS NOT NULL")
        .groupBy("district_no", *cell_keys)
        .agg(
            F.expr("count(*) AS weight"),
            F.expr("avg(lat) AS lat"),
            F.expr("avg(lon) AS lon"),
        )
        .selectExpr("*", f"IF(lat_cell IS NULL, NULL, {to_ecef()}) AS at")
        .selectExpr(
            "*",
            """first(at) OVER (
                   PARTITION BY district_no ORDER BY at IS NULL, weight DESC, lat_cell, lon_cell
               ) AS busiest_at""",
        )
    )
    is_inlier = f"{squared_chord('at', 'busiest_at')} <= {_OUTLIER_KM**2}"
    weighted_sums = ", ".join(
        f"sum(IF({is_inlier}, weight * at.{axis}, NULL)) AS {axis}" for axis in "xyz"
    )
    districts = cells.groupBy("district_no").agg(
        F.expr("sum(weight) AS incidents_total"),
        F.expr(f"struct({weighted_sums}) AS mass"),
    )
    return districts.selectExpr(
        "* EXCEPT (mass)",
        f"{ecef_latitude('mass')} AS lat",
        f"{ecef_longitude('mass')} AS lon",
    )


def find_adjacent_districts(centres: DataFrame) -> DataFrame:
    """Return adjacent district pairs (``district_no``, ``neighbour_no``), in both directions.

    The data has no boundary polygons, so each district is approximated by its centre's Voronoi
    cell. Two districts are adjacent if part of their perpendicular bisector is closer to them than
    to any third centre. The test uses the nearest centre, at any distance, in each of sixteen
    angular sectors. ``centres`` must have ECEF positions in the ``at`` column.
    """
    east = "(pmod(site_lon - lon + 180, 360) - 180) * cos(radians(lat)) AS east"
    sector = f"pmod(round(atan2(north, east) / (2 * pi()) * {_SECTORS}), {_SECTORS})"

    def build_edge_length(side: int) -> str:
        """Build SQL for the Voronoi edge's extent on one side, in units of half the pair distance."""
        cross = f"({side} * (one.east * third.north - one.north * third.east))"
        dot = "(third.east * (third.east - one.east) + third.north * (third.north - one.north))"
        bound = f"IF({cross} = 0 AND {dot} < 0, -1e9D, {dot} / IF({cross} > 0, {cross}, NULL))"
        return f"least(array_min(transform(around, third -> {bound})), {_MAX_BORDER_LENGTH})"

    adjacent = (
        f"filter(around, one -> {build_edge_length(1)} + {build_edge_length(-1)} > 0)"
    )
    sector_neighbours = checkpoint(
        _find_candidate_neighbours(centres)
        .selectExpr("*", east, "site_lat - lat AS north")
        .groupBy("district_no", F.expr(sector))
        .agg(F.expr("min(struct(distance_km, neighbour_no, east, north)) AS nearest"))
        .groupBy("district_no")
        .agg(F.expr("sort_array(collect_list(nearest)) AS around"))
        .selectExpr(
            "*",
            f"greatest({_OPEN_KM}, {_OPEN_SPACINGS} * around[0].distance_km) gap_km",
        )
    )
    max_gaps = sector_neighbours.selectExpr(
        "district_no AS neighbour_no", "gap_km AS neighbour_gap_km"
    )
    return (
        sector_neighbours.selectExpr("district_no", "gap_km", f"inline({adjacent})")
        .join(max_gaps, "neighbour_no")
        .filter("distance_km <= least(gap_km, neighbour_gap_km)")
        .selectExpr("district_no AS a", "neighbour_no AS b")
        .selectExpr("stack(2, a, b, b, a) AS (district_no, neighbour_no)")
        .distinct()
    )


def _find_candidate_neighbours(centres: DataFrame) -> DataFrame:
    """Pair each district with a bounded set of others: all nearby ones, downsampled farther out."""
    probes = centres.selectExpr(
        "*", f"explode(array{tuple(_CUBE_SIDES_KM)}) AS side_km"
    )
    subcell_keys = [F.expr(f"floor(at.{axis} / side_km * {_PARTS})") for axis in "xyz"]
    site = "struct(district_no AS neighbour_no, lat AS site_lat, lon AS site_lon, at AS site_at)"
    sites = probes.groupBy("side_km", *subcell_keys).agg(F.expr(f"min({site}) AS site"))
    sites = sites.select("side_km", "site.*")
    for axis in "xyz":
        cube_index = f"floor(site_at.{axis} / side_km)"
        sites = sites.withColumn(
            axis, F.expr(f"explode(sequence({cube_index} - 1, {cube_index} + 1))")
        )
        probes = probes.withColumn(axis, F.expr(f"floor(at.{axis} / side_km)"))
    return (
        shuffle_join(
            probes, sites, ["side_km", *"xyz"], condition="district_no != neighbour_no"
        )
        .withColumn("distance_km", F.expr(f"sqrt({squared_chord('at', 'site_at')})"))
        .filter("distance_km <= side_km")
    )
