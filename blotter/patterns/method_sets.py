"""Frequent itemset mining over method codes.

Uses Apriori (Agrawal and Srikant): candidates are generated by extending frequent itemsets one
code at a time. MLlib's FP-growth has no limit on itemset size, so a heavily duplicated row with 40
codes would make it enumerate all 2**40 subsets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codes import is_firearm, distinct_method_codes
from blotter.operators.joins import lookup_join
from blotter.operators.rows import sum_by, union_all
from blotter.sources.tables import load_incidents
from blotter.workspace import checkpoint

_TOTAL_COLUMNS = ("incidents_total", "firearm_total")


def find_frequent_method_sets(
    incidents: DataFrame, support_denominator: int = 200, max_set_size: int = 4
) -> DataFrame:
    """Find itemsets with support >= ``1 / support_denominator`` among incidents with a code."""
    coded_incidents = incidents.filter("trim(method_codes) != ''").selectExpr(
        "method_codes",
        "1 AS incidents_total",
        f"IF({is_firearm()}, 1, 0) AS firearm_total",
    )
    # Pre-aggregate identical strings before splitting, and identical baskets before exploding.
    raw_code_counts = sum_by(coded_incidents, ["method_codes"], *_TOTAL_COLUMNS)
    baskets = checkpoint(
        sum_by(
            raw_code_counts, [f"{distinct_method_codes()} AS codes"], *_TOTAL_COLUMNS
        )
    )
    [(coded_total,)] = baskets.selectExpr("coalesce(sum(incidents_total), 0)").collect()

    # Each row is an itemset in a basket; ``used`` is its last code's position in the sorted basket.
    candidates = baskets.selectExpr(
        "*", "CAST(NULL AS string) AS code_set", "0 AS used"
    )
    itemsets_by_size = []
    for set_size in range(1, max_set_size + 1):
        if itemsets_by_size:
            candidates = lookup_join(
                candidates,
                itemsets_by_size[-1].select("code_set"),
                ["code_set"],
                "left_semi",
            )
        candidates = (
            candidates.filter("used < size(codes)")
            .selectExpr(
                "* EXCEPT (used)", "explode(sequence(used + 1, size(codes))) AS used"
            )
            .withColumn("code_set", F.expr("concat_ws(' ', code_set, codes[used - 1])"))
        )
        frequent = sum_by(candidates, ["code_set"], *_TOTAL_COLUMNS).filter(
            f"incidents_total * {support_denominator} >= {coded_total}"
        )
        itemsets_by_size.append(
            checkpoint(
                frequent.selectExpr(
                    "code_set", f"{set_size} AS set_size", *_TOTAL_COLUMNS
                )
            )
        )
    return union_all(itemsets_by_size)


def frequent_method_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of up to four method codes, with their firearm incident counts."""
    return find_frequent_method_sets(load_incidents(spark, data_dir))
