"""Greedy maximum coverage: select new post sites to cover incidents far from every station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.proximity import join_within
from blotter.operators.rows import (
    CELL_COLUMNS,
    count_by,
    filter_valid_locations,
    sum_by,
    with_map_cell,
)
from blotter.schemas import POINT_COLUMNS
from blotter.spatial.maps import explode_to_neighbours
from blotter.stations.catchment import station_sites
from blotter.stations.own_station import load_station_inputs
from blotter.workspace import checkpoint, create_literal_df

_PICK_SCHEMA = {
    "pick_no": "int",
    "cell_y": "int",
    "cell_x": "int",
    "newly_covered": "bigint",
    "covered_total": "bigint",
}


def choose_posts(
    incidents: DataFrame,
    stations: DataFrame,
    max_posts: int = 10,
    service_radius_km: float = 2,
    radius_cells: int = 3,
) -> DataFrame:
    """Greedily select the grid cells that cover the most uncovered incidents.

    Incidents within ``service_radius_km`` of a station are excluded. A post covers the cells within
    ``radius_cells`` of its own. Ties are broken by lowest ``cell_y``, then ``cell_x``. Each
    candidate stores the few cells it covers, so each iteration is a single scan with no shuffle.
    """
    points = count_by(filter_valid_locations(incidents), POINT_COLUMNS, "weight")
    unserved = join_within(
        checkpoint(points), station_sites(stations), service_radius_km, "left_anti"
    )
    candidates = checkpoint(
        explode_to_neighbours(
            sum_by(with_map_cell(unserved), CELL_COLUMNS, "weight"), radius_cells
        )
        .groupBy("near_y", "near_x")
        .agg(
            F.expr("collect_list(struct(cell_y, cell_x, weight)) AS cells"),
            F.expr("sum(weight) AS full_gain"),
            F.expr("bool_or(near_y = cell_y AND near_x = cell_x) AS is_occupied"),
        )
        .filter("is_occupied")
    )
    results, selected_cells, covered_total = [], [], 0
    for pick_no in range(1, max_posts + 1):
        is_covered = _is_near(
            selected_cells, "cell.cell_y", "cell.cell_x", radius_cells
        )
        marginal_gain = f"aggregate(cells, 0L, (gain, cell) -> gain + IF({is_covered}, 0, cell.weight))"
        overlaps = _is_near(selected_cells, "near_y", "near_x", 2 * radius_cells)
        gains = candidates.selectExpr(
            "near_y", "near_x", f"IF({overlaps}, {marginal_gain}, full_gain) AS gain"
        )
        best = gains.orderBy(F.desc("gain"), "near_y", "near_x").first()
        if best is None or best.gain == 0:
            break
        selected_cells.append((best.near_y, best.near_x))
        covered_total += best.gain
        results.append((pick_no, *best, covered_total))
    return create_literal_df(incidents.sparkSession, results, _PICK_SCHEMA)


def greedy_coverage_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to ten new post sites covering the most incidents over 2 km from every station."""
    return choose_posts(*load_station_inputs(spark, data_dir))


def _is_near(cells: list[tuple[int, int]], y: str, x: str, radius: int) -> str:
    predicates = [
        f"greatest(abs({y} - {row}), abs({x} - {column})) <= {radius}"
        for row, column in cells
    ]
    return " OR ".join(predicates) or "false"
