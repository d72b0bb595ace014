"""Cluster reporting districts by their hourly incident distribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import hour_from_hhmm, is_valid_hhmm
from blotter.operators.kmeans import Centroid, fit_kmeans, with_nearest_centroid
from blotter.operators.rows import count_by
from blotter.sources.tables import load_incidents
from blotter.workspace import checkpoint, create_literal_df

_HOUR_COLUMNS = [f"hour_{hour}" for hour in range(24)]
_MEAN_PROFILE = f"array({', '.join(f'avg({hour})' for hour in _HOUR_COLUMNS)})"


def cluster_districts(
    incidents: DataFrame,
    num_clusters: int = 4,
    min_incidents: int = 20,
    max_iterations: int = 10,
) -> DataFrame:
    """Return each district's ``cluster_no`` and its hourly profile's distance to the cluster mean.

    Clusters are numbered in order of their lowest ``district_no``. K-means is initialised by
    grouping districts by peak period of the day, so the result is deterministic and never fits
    worse than that baseline.
    """
    profiles = checkpoint(
        _build_hourly_profiles(incidents).filter(f"incidents_total >= {min_incidents}")
    )
    centroids = fit_kmeans(
        profiles, _HOUR_COLUMNS, _init_centroids(profiles, num_clusters), max_iterations
    ).centres
    assignments = with_nearest_centroid(profiles, _HOUR_COLUMNS, centroids)
    summary = assignments.groupBy("centre_no").agg(
        F.expr("min(district_no)"), F.expr(_MEAN_PROFILE)
    )
    sorted_clusters = sorted(summary.collect(), key=lambda row: row[1])
    cluster_lookup = create_literal_df(
        incidents.sparkSession,
        [
            (centre_no, cluster_no, mean)
            for cluster_no, (centre_no, _, mean) in enumerate(sorted_clusters, 1)
        ],
        {"centre_no": "int", "cluster_no": "int", "mean": "array<double>"},
    )
    squared_distance = " + ".join(
        f"pow({name} - mean[{hour}], 2)" for hour, name in enumerate(_HOUR_COLUMNS)
    )
    return assignments.join(F.broadcast(cluster_lookup), "centre_no").selectExpr(
        "district_no",
        "incidents_total",
        "cluster_no",
        f"sqrt({squared_distance}) AS centre_distance",
    )


def district_time_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incidents and group reporting districts into four clusters by hourly profile."""
    return cluster_districts(load_incidents(spark, data_dir))


def _build_hourly_profiles(incidents: DataFrame) -> DataFrame:
    valid_df = incidents.filter(f"district_no IS NOT NULL AND {is_valid_hhmm()}")
    share_exprs = [
        F.expr(f"sum(IF(hour = {hour}, total, 0)) / sum(total) AS {name}")
        for hour, name in enumerate(_HOUR_COLUMNS)
    ]
    counts = count_by(valid_df, ["district_no", f"{hour_from_hhmm()} AS hour"], "total")
    return counts.groupBy("district_no").agg(
        F.expr("sum(total) AS incidents_total"), *share_exprs
    )


def _init_centroids(profiles: DataFrame, num_clusters: int) -> list[Centroid]:
    """Seed centroids with the mean profile per peak period, adding any others farthest-first."""
    periods = [
        _HOUR_COLUMNS[i * 24 // num_clusters : (i + 1) * 24 // num_clusters]
        for i in range(num_clusters)
    ]
    totals_sql = ", ".join(
        f"round(({' + '.join(hours)}) * incidents_total)" for hours in periods if hours
    )
    peak_period = F.expr(
        f"array_position(array({totals_sql}), array_max(array({totals_sql})))"
    )
    period_means = profiles.groupBy(peak_period).agg(F.expr(_MEAN_PROFILE)).collect()
    centroids = [mean for _, mean in sorted(period_means)]
    while 0 < len(centroids) < num_clusters:
        by_distance = with_nearest_centroid(profiles, _HOUR_COLUMNS, centroids).orderBy(
            F.desc("centre_distance"), "district_no"
        )
        farthest = by_distance.first()
        if farthest.centre_distance == 0:
            break
        centroids.append([farthest[hour] for hour in _HOUR_COLUMNS])
    return centroids
