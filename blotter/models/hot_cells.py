"""Predict which map cells will have the most incidents in a target year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.sql import double
from blotter.operators.ordered import with_global_row_number
from blotter.operators.rows import (
    CELL_COLUMNS,
    count_by,
    filter_valid_dates,
    filter_valid_locations,
    with_map_cell,
)
from blotter.sources.tables import load_incidents
from blotter.workspace import checkpoint

# Weight of each year relative to the next. The first is used when validation errors are tied.
_DECAY_FACTORS = (0.75, 0.85, 0.6, 0.4, 0.2)


def predict_cells(
    incidents: DataFrame, year: int = 2023, num_quantiles: int = 20
) -> DataFrame:
    """Return the predicted count (``score``) and ``actual_total`` per cell seen before ``year``.

    ``is_hot`` flags the top ``1 / num_quantiles`` of cells by score. The score is an exponentially
    weighted average of the cell's earlier yearly counts. The decay factor is tuned by backtesting
    on the last observed year.
    """
    valid_incidents = with_map_cell(
        filter_valid_dates(filter_valid_locations(incidents))
    )
    yearly_counts = checkpoint(
        count_by(valid_incidents, [*CELL_COLUMNS, "year(occurred_on) AS year"], "total")
    )
    history = yearly_counts.filter(f"year < {year}")
    [(first_year,)] = history.selectExpr(f"coalesce(min(year), {year})").collect()
    decay = _select_decay_factor(history, first_year, year - 1)
    cells = (
        yearly_counts.groupBy(*CELL_COLUMNS)
        .agg(
            F.expr(f"sum(IF(year = {year}, total, 0)) AS actual_total"),
            # Round so that cells with identical histories tie regardless of summation order.
            F.expr(
                f"round({_weighted_average_sql(decay, first_year, year)}, 9) AS score"
            ),
            F.expr(f"min(year) < {year} AS is_known"),
        )
        .filter("is_known")
    )
    ranked = with_global_row_number(cells, ["-score", *CELL_COLUMNS], "place")
    num_hot_cells = -(-ranked.count() // num_quantiles)
    return ranked.selectExpr(
        *CELL_COLUMNS, "actual_total", "score", f"place <= {num_hot_cells} AS is_hot"
    )


def predict_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the top 5% of map cells by predicted incident count for 2023."""
    return predict_cells(load_incidents(spark, data_dir))


def _weighted_average_sql(decay: float, first_year: int, target_year: int) -> str:
    total_weight = sum(decay**age for age in range(target_year - first_year)) or 1
    weighted_count = f"IF(year < {target_year}, total * pow({double(decay)}, {target_year} - year - 1), 0)"
    return f"sum({weighted_count}) / {double(total_weight)}"


def _select_decay_factor(
    history: DataFrame, first_year: int, validation_year: int
) -> float:
    """Return the decay factor with the lowest squared error on ``validation_year``.

    Errors are scaled by each cell's level so that the busiest cell does not dominate.
    """
    actual = f"sum(IF(year = {validation_year}, total, 0))"
    level = f"1 + {_weighted_average_sql(_DECAY_FACTORS[0], first_year, validation_year + 1)}"
    error_cols = [
        F.expr(
            f"pow({_weighted_average_sql(decay, first_year, validation_year)} - {actual}, 2) / ({level}) AS e{i}"
        )
        for i, decay in enumerate(_DECAY_FACTORS)
    ]
    sum_exprs = [
        f"round(coalesce(sum(e{i}), 0), 3)" for i in range(len(_DECAY_FACTORS))
    ]
    [total_errors] = (
        history.groupBy(*CELL_COLUMNS).agg(*error_cols).selectExpr(*sum_exprs).collect()
    )
    return _DECAY_FACTORS[total_errors.index(min(total_errors))]
