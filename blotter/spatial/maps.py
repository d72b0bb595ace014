"""Hot spot scoring, hot zone detection and kernel density estimation on the map grid."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geo import (
    CELLS_PER_DEGREE,
    MAX_LOCAL_KM,
    local_geodesic_km,
    to_ecef,
)
from blotter.functions.sql import double
from blotter.operators.components import with_components
from blotter.operators.joins import lookup_join
from blotter.operators.proximity import SHORTEST_DEGREE_KM, longitude_reach
from blotter.operators.rows import (
    CELL_COLUMNS,
    count_by,
    filter_valid_dates,
    filter_valid_locations,
    with_map_cell,
)
from blotter.schemas import POINT_COLUMNS
from blotter.sources.tables import load_incidents
from blotter.workspace import checkpoint

_MAX_LAT_CELLS = 90 * CELLS_PER_DEGREE
_MAX_LON_CELLS = 180 * CELLS_PER_DEGREE

# Larger than both grid dimensions, so cell IDs never wrap into the next grid row.
_STRIDE = 4 * _MAX_LON_CELLS


def explode_to_neighbours(cells: DataFrame, radius: int) -> DataFrame:
    """Explode each cell to one row per cell (``near_y``, ``near_x``) within ``radius`` steps."""
    df = cells.selectExpr(
        "*", f"explode(sequence(cell_y - {radius}, cell_y + {radius})) AS near_y"
    )
    return df.selectExpr(
        "*", f"explode(sequence(cell_x - {radius}, cell_x + {radius})) AS near_x"
    )


def score_hot_spots(incidents: DataFrame) -> DataFrame:
    """Compute the Getis-Ord ``z_score`` of each non-empty cell.

    The neighbourhood is the cell and up to eight non-empty neighbours. The score is null if all
    cells have equal counts or the neighbourhood contains every cell.
    """
    cells = checkpoint(
        count_by(with_map_cell(filter_valid_locations(incidents)), CELL_COLUMNS)
    )
    global_stats = cells.selectExpr(
        """struct(CAST(count(*) AS double) AS n, avg(incidents_total) AS mean,
                  stddev_pop(incidents_total) AS sd)"""
    )
    z_score = """
        IF(overall.sd > 0 AND near_cells < overall.n,
           (near_total - overall.mean * near_cells)
               / (overall.sd * sqrt(near_cells * (overall.n - near_cells) / (overall.n - 1))),
           NULL)"""
    return (
        explode_to_neighbours(cells, 1)
        .groupBy("near_y", "near_x")
        .agg(
            F.expr(
                "max(IF(near_y = cell_y AND near_x = cell_x, incidents_total, NULL)) AS own"
            ),
            F.expr("CAST(count(*) AS int) AS near_cells"),
            F.expr("sum(incidents_total) AS near_total"),
        )
        .filter("own IS NOT NULL")
        .toDF(*CELL_COLUMNS, "incidents_total", "near_cells", "near_total")
        .withColumn("overall", global_stats.scalar())
        .selectExpr("* EXCEPT (overall)", f"{z_score} AS z_score")
    )


def estimate_kernel_density(
    incidents: DataFrame, bandwidth_km: float = 0.5, min_density: float = 0.01
) -> DataFrame:
    """Estimate incidents per square kilometre at each grid node using a quartic kernel.

    Each distinct point is exploded to the few nodes around it, which avoids a join.
    """
    if not 0 < bandwidth_km <= MAX_LOCAL_KM:
        raise ValueError(f"bandwidth_km must be above 0 and at most {MAX_LOCAL_KM}")
    lat_delta = double(bandwidth_km / SHORTEST_DEGREE_KM)
    lon_delta = longitude_reach("lat", bandwidth_km)
    south = f"CAST(greatest(ceil((lat - {lat_delta}) * {CELLS_PER_DEGREE}), -{_MAX_LAT_CELLS}) AS int)"
    north = f"CAST(least(floor((lat + {lat_delta}) * {CELLS_PER_DEGREE}), {_MAX_LAT_CELLS}) AS int)"
    west = f"CAST(ceil((lon - {lon_delta}) * {CELLS_PER_DEGREE}) AS int)"
    east = f"CAST(floor((lon + {lon_delta}) * {CELLS_PER_DEGREE}) AS int)"
    east = f"least({east}, {west} + {2 * _MAX_LON_CELLS - 1})"
    node_ecef = to_ecef(f"node_y / {CELLS_PER_DEGREE}", f"node_x / {CELLS_PER_DEGREE}")
    distance = local_geodesic_km("point_at", "node_at")
    kernel_term = f"greatest(1 - pow({distance} / {double(bandwidth_km)}, 2), 0)"
    kernel_norm = double(3 / (math.pi * bandwidth_km**2))
    return (
        count_by(filter_valid_locations(incidents), POINT_COLUMNS, "weight")
        .selectExpr(
            "weight",
            f"{to_ecef()} AS point_at",
            f"sequence({south}, {north}) AS rows",
            f"sequence({west}, {east}) AS columns",
        )
        .selectExpr("* EXCEPT (rows)", "explode(rows) AS node_y")
        .selectExpr("* EXCEPT (columns)", "explode(columns) AS unwrapped")
        .selectExpr(
            "*",
            f"pmod(unwrapped + {_MAX_LON_CELLS}, {2 * _MAX_LON_CELLS}) - {_MAX_LON_CELLS} AS node_x",
        )
        .selectExpr("*", f"{node_ecef} AS node_at")
        .groupBy("node_y", "node_x")
        .agg(F.expr(f"{kernel_norm} * sum(weight * pow({kernel_term}, 2)) AS density"))
        .filter(f"density > 0 AND density >= {double(min_density)}")
    )


def find_hot_zones(incidents: DataFrame) -> DataFrame:
    """Group each year's hot cells into zones of cells connected by an edge or corner.

    A cell is hot if its count is at least the mean of that year's non-empty cells. Each zone is
    identified by its cell with the lowest ID.
    """
    gridded_incidents = with_map_cell(
        filter_valid_dates(filter_valid_locations(incidents))
    )
    cells = checkpoint(
        count_by(gridded_incidents, ["year(occurred_on) AS year", *CELL_COLUMNS])
    )
    # Years have four digits, so the table of yearly thresholds is small enough to broadcast.
    threshold = "(sum(incidents_total) + count(*) - 1) DIV count(*) AS least_busy"
    node_id = f"(year * {_STRIDE}L + cell_y + {_MAX_LAT_CELLS}) * {_STRIDE} + cell_x + {_MAX_LON_CELLS} AS node"
    hot_cells = (
        cells.join(F.broadcast(cells.groupBy("year").agg(F.expr(threshold))), "year")
        .filter("incidents_total >= least_busy")
        .selectExpr("* EXCEPT (least_busy)", node_id)
    )
    forward_neighbours = ", ".join(
        f"node + {offset}" for offset in (1, _STRIDE - 1, _STRIDE, _STRIDE + 1)
    )
    candidate_edges = hot_cells.selectExpr(
        "node AS start", f"explode(array({forward_neighbours})) AS node"
    )
    labelled_cells = checkpoint(
        with_components(hot_cells, candidate_edges.join(hot_cells, "node", "left_semi"))
    )
    zones = labelled_cells.groupBy("component").agg(
        F.expr("count(*) AS zone_cells"), F.expr("sum(incidents_total) AS zone_total")
    )
    return lookup_join(labelled_cells, zones, ["component"]).selectExpr(
        "year",
        *CELL_COLUMNS,
        "incidents_total",
        f"CAST(component DIV {_STRIDE} % {_STRIDE} - {_MAX_LAT_CELLS} AS int) AS zone_y",
        f"CAST(component % {_STRIDE} - {_MAX_LON_CELLS} AS int) AS zone_x",
        "zone_cells",
        "zone_total",
    )


def grid_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score grid cells as hot or cold spots using the Getis-Ord statistic."""
    return score_hot_spots(load_incidents(spark, data_dir))


def incident_density_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a smoothed heat map of incidents per square kilometre."""
    return estimate_kernel_density(load_incidents(spark, data_dir))


def hot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each year's adjacent hot cells into zones."""
    return find_hot_zones(load_incidents(spark, data_dir))
