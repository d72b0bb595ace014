"""Detect incidents that were probably entered under more than one report number.

Two rows match if they have the same location, offence and victim attributes and are at most 30
minutes apart. One incident duplicated a million times has half a trillion matching pairs, so report
pairs are never materialised. Instead, each row gets a fingerprint (``mark``) of its match columns
and timestamp, and each fingerprint has a match set: the reports that match it. A report's matches
are the union of the match sets of its fingerprints.

The union is computed in tiers of similarly sized match sets, largest first. Reports with the same
fingerprints down to a given tier share a match group (``circle``), which holds the matches that the
tier adds. Each group is materialised once and counted with running totals, so a report with a rare
fingerprint of its own never needs a separate copy of a large match set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import is_valid_hhmm, epoch_minutes
from blotter.operators.joins import (
    Join,
    equi_join,
    choose_join_strategy,
    lookup_join,
    shuffle_join,
)
from blotter.operators.ordered import OrderedGroups
from blotter.operators.rows import filter_valid_dates, filter_valid_locations
from blotter.sources.tables import load_incidents
from blotter.workspace import checkpoint

_MATCH_COLUMNS = ("lat", "lon", "offence_cd", "vict_age", "vict_sex", "vict_descent")

# Time bucket width, as a multiple of the match tolerance.
_BUCKET_WIDTH_FACTOR = 8

# Match set sizes within a tier differ by less than this factor.
_TIER_FACTOR = 16


def find_duplicate_reports(
    incidents: DataFrame, tolerance_minutes: int = 30
) -> DataFrame:
    """Return reports that match lower-numbered ones, with the lowest such number and their count.

    Matching is direct, not transitive.
    """
    candidates = checkpoint(_find_duplicate_candidates(incidents, tolerance_minutes))
    join = choose_join_strategy(candidates, copies=2 * tolerance_minutes + 1)
    match_sets = checkpoint(_find_matching_reports(candidates, tolerance_minutes, join))
    match_stats = match_sets.groupBy("mark").agg(
        F.expr(f"floor(log({_TIER_FACTOR}, count(*))) AS tier"),
        F.expr("min(other_no) AS first_no"),
    )
    fingerprints = checkpoint(
        join(candidates.select("report_no", "mark"), match_stats, ["mark"])
    )
    members = checkpoint(_assign_match_groups(fingerprints))

    group_rows = _find_group_matches(
        fingerprints, members, match_sets, join
    ).selectExpr(
        "circle", "other_no AS report_no", "1 AS is_match", "bigint(NULL) AS first_no"
    )
    group_rows = group_rows.union(
        members.selectExpr("circle", "report_no", "0", "first_no")
    )
    return (
        OrderedGroups(checkpoint(group_rows), ["circle"], ["report_no", "is_match"])
        .add_running_total("is_match", "smaller")
        .rows()
        .filter("is_match = 0")
        .groupBy("report_no")
        .agg(
            F.expr("min(first_no) AS first_report_no"),
            F.expr("sum(smaller) AS matches_total"),
        )
        .filter("matches_total > 0")
    )


def probable_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports that probably duplicate an incident entered under a lower report number."""
    return find_duplicate_reports(load_incidents(spark, data_dir))


def _time_bucket_sql(time_expr: str, tolerance_minutes: int) -> str:
    return f"floor(({time_expr}) / {_BUCKET_WIDTH_FACTOR * max(tolerance_minutes, 1)})"


def _find_duplicate_candidates(
    incidents: DataFrame, tolerance_minutes: int
) -> DataFrame:
    """Return distinct rows that share their match columns and a time bucket with another report.

    Only a hash of this blocking key is shuffled. Collisions add a few harmless extra candidates.
    """
    buckets_expr = f"sequence({_time_bucket_sql('moment', tolerance_minutes)}, {_time_bucket_sql(f'moment + {tolerance_minutes}', tolerance_minutes)})"
    bucketed = (
        filter_valid_dates(
            filter_valid_locations(incidents).filter(
                f"offence_cd IS NOT NULL AND {is_valid_hhmm()}"
            )
        )
        .selectExpr(
            "report_no", *_MATCH_COLUMNS, f"{epoch_minutes('occurred_on')} AS moment"
        )
        .selectExpr("*", f"explode({buckets_expr}) AS slot")
        .selectExpr(
            "* EXCEPT (slot)", f"xxhash64({', '.join(_MATCH_COLUMNS)}, slot) AS digest"
        )
    )
    shared_hashes = checkpoint(
        bucketed.groupBy("digest")
        .agg(F.expr("min(report_no) < max(report_no) AS is_contested"))
        .filter("is_contested")
        .select("digest")
    )
    candidates = (
        lookup_join(bucketed, shared_hashes, ["digest"], "left_semi")
        .drop("digest")
        .distinct()
    )
    return candidates.withColumn(
        "mark", F.unhex(F.md5(F.to_json(F.struct(*_MATCH_COLUMNS, "moment"))))
    )


def _find_matching_reports(
    candidates: DataFrame, tolerance_minutes: int, join: Join
) -> DataFrame:
    """Pair each fingerprint (``mark``) with every matching report number (``other_no``).

    The self-join is bounded because a bucket has at most one fingerprint per match key and minute.
    """
    fingerprints = candidates.drop("report_no").distinct()
    first_bucket, last_bucket = (
        _time_bucket_sql(f"moment {sign} {tolerance_minutes}", tolerance_minutes)
        for sign in "-+"
    )
    neighbours = fingerprints.selectExpr(
        *_MATCH_COLUMNS,
        f"explode(sequence({first_bucket}, {last_bucket})) AS slot",
        "moment AS near_moment",
        "mark AS near_mark",
    )
    pairs = equi_join(
        fingerprints.selectExpr(
            "*", f"{_time_bucket_sql('moment', tolerance_minutes)} AS slot"
        ),
        neighbours,
        [*_MATCH_COLUMNS, "slot"],
        condition=f"abs(moment - near_moment) <= {tolerance_minutes}",
        null_safe=True,
    )
    matches = join(candidates, pairs.select("mark", "near_mark"), ["mark"])
    return matches.selectExpr("near_mark AS mark", "report_no AS other_no").distinct()


def _assign_match_groups(fingerprints: DataFrame) -> DataFrame:
    """Assign a 128-bit group hash (``circle``) per report and tier, with higher tiers' in ``wider``."""
    tier_hashes = fingerprints.groupBy("report_no", "tier").agg(
        F.expr("bit_xor(xxhash64(1, mark)) AS high"),
        F.expr("bit_xor(xxhash64(2, mark)) AS low"),
        F.expr("min(first_no) AS first_no"),
    )
    window = "OVER (PARTITION BY report_no ORDER BY tier DESC)"
    group_expr = f"struct(bit_xor(high) {window} AS high, bit_xor(low) {window} AS low) AS circle"
    higher_groups_expr = f"array_remove(collect_list(circle) {window}, circle) AS wider"
    return tier_hashes.selectExpr(
        "report_no", "tier", "first_no", group_expr
    ).selectExpr("*", higher_groups_expr)


def _find_group_matches(
    fingerprints: DataFrame, members: DataFrame, match_sets: DataFrame, join: Join
) -> DataFrame:
    """Pair each group (``circle``) with the matches (``other_no``) not in its higher-tier groups."""
    representatives = members.groupBy("circle", "tier", "wider").agg(
        F.min("report_no").alias("report_no")
    )
    group_fingerprints = join(
        fingerprints, representatives, ["report_no", "tier"]
    ).select("circle", "wider", "mark")
    matches = checkpoint(
        join(match_sets, group_fingerprints, ["mark"]).drop("mark").distinct()
    )
    already_matched = shuffle_join(
        matches.selectExpr("circle", "other_no", "explode(wider) AS wider_circle"),
        matches.selectExpr("circle AS wider_circle", "other_no"),
        ["wider_circle", "other_no"],
        "left_semi",
    )
    return equi_join(
        matches,
        already_matched.drop("wider_circle"),
        ["circle", "other_no"],
        "left_anti",
    )
