"""Forecast one year of monthly incident counts per precinct from the preceding years.

A forecast is the precinct's recent level plus a damped trend, multiplied by a seasonal factor.
Three hyperparameters are tuned by backtesting on the last observed year: the decay factor for
older years, the trend weight, and the weight of precinct seasonality relative to citywide
seasonality.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.sql import double
from blotter.operators.rows import sum_by
from blotter.sources.tables import load_incidents
from blotter.trends.area_series import compute_daily_counts
from blotter.workspace import checkpoint

# The first value of each hyperparameter is used when validation errors are tied.
_DECAY_FACTORS = (0.7, 0.85, 0.5, 0.1)
_TREND_WEIGHTS = (0.5, 0, 1)
_LOCAL_SEASONALITY_WEIGHTS = (0, 0.5, 1)


def forecast_months(incidents: DataFrame, year: int = 2023) -> DataFrame:
    """Return ``forecast`` and ``actual_total`` per month of ``year`` and previously seen precinct."""
    daily_counts = compute_daily_counts(incidents).selectExpr(
        "area",
        "year(occurred_on) AS year",
        "month(occurred_on) AS month",
        "incidents_total AS total",
    )
    actuals = sum_by(daily_counts, ["area", "year AS target", "month"], "total")
    components = checkpoint(
        _compute_forecast_components(daily_counts.filter(f"year < {year}"), year)
        .join(actuals, ["area", "target", "month"], "left")
        .selectExpr("* EXCEPT (total)", "coalesce(total, 0) AS actual_total")
    )
    decay, trend_weight, local_weight = _select_hyperparameters(
        components.filter(f"target = {year - 1}")
    )
    return components.filter(
        f"target = {year} AND memory = {double(decay)}"
    ).selectExpr(
        "area",
        "month",
        "actual_total",
        f"{_forecast_expr(trend_weight, local_weight)} AS forecast",
    )


def forecast_area_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each precinct's forecast and actual monthly incident counts for 2023."""
    return forecast_months(load_incidents(spark, data_dir))


def _forecast_expr(trend_weight: float, local_weight: float) -> str:
    seasonal_factor = f"{double(local_weight)} * own_season + {double(1 - local_weight)} * city_season"
    return f"greatest(level + {double(trend_weight)} * rise, 0) * ({seasonal_factor})"


def _compute_forecast_components(history: DataFrame, year: int) -> DataFrame:
    """Compute level, trend and both seasonal factors per precinct, month, decay and ``target`` year.

    The target years are ``year`` and ``year - 1``. Each uses only data from earlier years.
    """
    calendar = history.selectExpr(
        f"sequence(min(year * 12 + month - 1), {year * 12 - 1})"
    )
    zero_counts = (
        history.select("area")
        .distinct()
        .select("area", F.explode(calendar.scalar()).alias("month_no"))
        .selectExpr("area", "month_no DIV 12", "month_no % 12 + 1", "0")
    )
    # Zero-weight placeholder rows for the forecast year ensure all twelve months get a forecast.
    future_months = history.selectExpr(
        "area", f"{year}", "explode(sequence(1, 12))", "0"
    )
    moments = {
        "mass": "weight",
        "total": "weight * total",
        "age": "weight * (target - year)",
        "age_squared": "weight * pow(target - year, 2)",
        "age_total": "weight * (target - year) * total",
    }
    group_cols = ["target", "memory"]
    monthly_moments = (
        sum_by(
            history.union(zero_counts).union(future_months),
            ["area", "year", "month"],
            "total",
        )
        .selectExpr("*", f"explode(array({year - 1}, {year})) AS target")
        .selectExpr(
            "*", f"explode(array({', '.join(map(double, _DECAY_FACTORS))})) AS memory"
        )
        .selectExpr(
            "*", "IF(year < target, pow(memory, target - year - 1), 0) AS weight"
        )
        .groupBy(*group_cols, "area", "month")
        .agg(*(F.expr(f"sum({term}) AS {name}") for name, term in moments.items()))
    )
    area_window = "OVER (PARTITION BY target, memory, area)"
    means = [
        f"try_divide(sum({name}) {area_window}, sum(mass) {area_window}) AS mean_{name}"
        for name in moments
    ]
    variance = "mean_age_squared - mean_age * mean_age"
    slope = f"IF({variance} > 0.01, (mean_age_total - mean_age * mean_total) / ({variance}), 0)"
    area_components = checkpoint(
        monthly_moments.selectExpr("*", *means).selectExpr(
            *group_cols,
            "area",
            "month",
            "coalesce(mean_total, 0) AS level",
            f"coalesce(-mean_age * {slope}, 0) AS rise",
            "coalesce(try_divide(total, mass * mean_total), 1) AS own_season",
        )
    )
    # Small enough to broadcast: one row per target year, decay factor and month.
    city_seasonality = area_components.groupBy(*group_cols, "month").agg(
        F.expr(
            "coalesce(try_divide(sum(level * own_season), sum(level)), 1) AS city_season"
        )
    )
    return area_components.join(F.broadcast(city_seasonality), [*group_cols, "month"])


def _select_hyperparameters(validation: DataFrame) -> tuple[float, float, float]:
    """Return the decay, trend weight and local seasonality weight with the lowest absolute error."""
    weight_grid = [
        (trend, local)
        for trend in _TREND_WEIGHTS
        for local in _LOCAL_SEASONALITY_WEIGHTS
    ]
    error_exprs = ", ".join(
        f"round(sum(abs({_forecast_expr(*weights)} - actual_total)), 3)"
        for weights in weight_grid
    )
    errors = dict(
        validation.groupBy("memory").agg(F.expr(f"array({error_exprs})")).collect()
    )
    errors_by_params = {
        (decay, *weights): errors[decay][i] if errors else 0
        for decay in _DECAY_FACTORS
        for i, weights in enumerate(weight_grid)
    }
    return min(errors_by_params, key=errors_by_params.get)
