"""Predict ZIP codes from coordinates for points whose geocode has no valid ZIP code.

The model is a distance-weighted vote of nearby training points that avoids pairwise comparisons.
Each training point splits its vote across the four corners of its cell, at grid resolutions from
200 metres to the whole globe, and each corner is assigned the ZIP code with the most votes.
Prediction aggregates the votes at a point's own corners. Finer grids have much higher weights, so
coarse grids act only as a fallback when there are no training points nearby.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.sql import double
from blotter.operators.joins import lookup_join
from blotter.operators.rows import greatest_per_key, filter_valid_locations, sum_by
from blotter.postal.geocodes import get_point_zip_codes
from blotter.schemas import POINT_COLUMNS
from blotter.sources.tables import load
from blotter.workspace import checkpoint

_GRID_DEGREES = (0.002, 0.005, 0.0125, 0.03, 0.1, 1, 360)

# A grid's weight is inversely proportional to its cell size raised to this power.
_DISTANCE_DECAY = 4

_CORNER_KEYS = ("degrees", "corner_y", "corner_x")

# Hold out every fifth 0.001-degree latitude band to measure accuracy.
IS_HELD_OUT = "floor(abs(lat) * 1000) % 5 = 0"


def train_zip_model(points: DataFrame) -> DataFrame:
    """Build the model table: the top-voted ``zip_code`` and its ``votes`` for each grid corner."""
    votes_df = _with_grid_corners(points).selectExpr(
        "*", f"closeness / pow(degrees, {_DISTANCE_DECAY}) AS votes"
    )
    return _select_top_voted_zip(votes_df, _CORNER_KEYS)


def with_predicted_zip(points: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_zip`` to distinct, valid points. It is null only if the model is empty."""
    corners = lookup_join(_with_grid_corners(points), model, _CORNER_KEYS, "left")
    predictions = _select_top_voted_zip(
        corners.withColumn("votes", F.expr("closeness * votes")), points.columns
    )
    return predictions.selectExpr(*points.columns, "zip_code AS predicted_zip")


def fill_zip_codes(geocodes: DataFrame) -> DataFrame:
    """Predict ZIP codes for points without a ``known_zip`` and for labelled holdout points."""
    points = checkpoint(get_point_zip_codes(filter_valid_locations(geocodes)))
    is_training = f"zip_code IS NOT NULL AND NOT ({IS_HELD_OUT})"
    inference_df = points.filter(f"NOT ({is_training})").toDF(
        *POINT_COLUMNS, "known_zip"
    )
    return with_predicted_zip(
        inference_df, checkpoint(train_zip_model(points.filter(is_training)))
    )


def predict_zip_from_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load geocodes and predict ZIP codes for points without a valid one and for holdout points."""
    return fill_zip_codes(load(spark, data_dir, "geocodes"))


def _select_top_voted_zip(votes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    vote_totals = sum_by(votes_df, [*keys, "zip_code"], "votes")
    return greatest_per_key(vote_totals, keys, ["votes", "-zip_code"])


def _with_grid_corners(points: DataFrame) -> DataFrame:
    """Explode each point into its four cell corners per grid, with bilinear ``closeness``."""
    return (
        points.selectExpr(
            "*", f"explode(array({', '.join(map(double, _GRID_DEGREES))})) AS degrees"
        )
        .selectExpr(
            "*", "(lat + 90) / degrees AS y", "pmod(lon + 180, 360) / degrees AS x"
        )
        .selectExpr("*", "stack(2, floor(y), floor(y) + 1) AS corner_y")
        .selectExpr("*", "stack(2, floor(x), floor(x) + 1) AS corner_x")
        .selectExpr(
            "* EXCEPT (y, x)",
            "(1 - abs(y - corner_y)) * (1 - abs(x - corner_x)) AS closeness",
        )
    )
