"""Lloyd's k-means with explicit initial centroids, which MLlib's Python API does not support."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.sql import typed_literal, double

Centroid = Sequence[float]

# Above this many terms, the generated method is too large for the JVM to compile.
_MAX_CODEGEN_TERMS = 60


class Clusters(NamedTuple):
    """The final centroids and the total weight assigned to each in the last iteration."""

    centres: list[Centroid]
    weights: list[int]


def with_nearest_centroid(
    points: DataFrame,
    feature_cols: Sequence[str],
    centroids: Sequence[Centroid],
    scales: Sequence[float] | None = None,
) -> DataFrame:
    """Add the nearest centroid's index (``centre_no``) and distance (``centre_distance``).

    The distance is Euclidean, with each feature's difference multiplied by its scale. Ties go to
    the lowest index. Small sets of centroids are inlined for Spark's code generation; larger sets
    use ``transform`` over an array literal.
    """

    def distance_sql(centroid: Iterable[str]) -> str:
        axes = zip(
            feature_cols, centroid, scales or [1] * len(feature_cols), strict=True
        )
        return f"sqrt({' + '.join(f'pow({double(scale)} * ({a} - {b}), 2)' for a, b, scale in axes)})"

    if 0 < len(centroids) * len(feature_cols) <= _MAX_CODEGEN_TERMS:
        distances = f"array({', '.join(distance_sql(map(double, centroid)) for centroid in centroids)})"
    else:
        distance_expr = distance_sql(
            f"centre[{axis}]" for axis in range(len(feature_cols))
        )
        centroids_literal = typed_literal(centroids, "array<array<double>>")
        distances = f"transform({centroids_literal}, centre -> {distance_expr})"
    nearest_position = "coalesce(array_position(distances, array_min(distances)), 0)"
    return points.selectExpr("*", f"{distances} AS distances").selectExpr(
        "* EXCEPT (distances)",
        f"CAST({nearest_position} - 1 AS int) AS centre_no",
        "array_min(distances) AS centre_distance",
    )


def fit_kmeans(
    points: DataFrame,
    feature_cols: Sequence[str],
    centroids: Sequence[Centroid],
    max_iterations: int,
    weight: str = "1",
    scales: Sequence[float] | None = None,
) -> Clusters:
    """Run weighted k-means from ``centroids`` until convergence or ``max_iterations``.

    Each iteration is one aggregation that returns a row per centroid. ``points`` is read every
    time, so cache or checkpoint it. An empty cluster keeps its previous centroid.
    """
    clusters = Clusters(
        [tuple(centroid) for centroid in centroids], [0] * len(centroids)
    )
    means_sql = ", ".join(
        f"sum({weight} * {name}) / sum({weight})" for name in feature_cols
    )
    agg_exprs = [F.expr(f"array({means_sql})"), F.expr(f"sum({weight})")]
    for _ in range(max_iterations if centroids else 0):
        assignments = with_nearest_centroid(
            points, feature_cols, clusters.centres, scales
        )
        previous = clusters
        clusters = Clusters(list(clusters.centres), [0] * len(centroids))
        for i, centroid, total_weight in (
            assignments.groupBy("centre_no").agg(*agg_exprs).collect()
        ):
            clusters.centres[i], clusters.weights[i] = tuple(centroid), total_weight
        if clusters.centres == previous.centres:
            break
    return clusters
