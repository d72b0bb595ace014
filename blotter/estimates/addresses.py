"""Find the most frequent addresses, such as the default addresses that distort maps."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.sql import double
from blotter.functions.text import normalize_address
from blotter.operators.rows import sum_by
from blotter.sources.tables import load_incidents
from blotter.workspace import checkpoint

# A frequent-items sketch tracking k items over n rows has a count error below this factor * n / k.
_ERROR_FACTOR = 2.7


def find_frequent_addresses(
    incidents: DataFrame, least_share: float = 0.0002, error_share: float = 0.00005
) -> DataFrame:
    """Return every address in at least ``least_share`` of the rows, with an approximate count.

    Counts are accurate to ``error_share`` of the rows, and no address with a share below
    ``least_share - error_share`` is returned. Case and spacing are ignored. Each task builds a
    frequent-items sketch and emits only its top items, so the shuffle size does not grow with the
    number of distinct addresses.
    """
    # A task overcounts an address by at most ``epsilon`` of its rows, and omits only addresses with
    # at most ``2 * epsilon`` of them. Summed over tasks, the same bounds hold for the full dataset.
    epsilon = error_share / 3
    max_items_tracked = math.ceil(_ERROR_FACTOR / epsilon)
    top_k = math.ceil(1 / epsilon)
    summaries = checkpoint(
        incidents.filter("trim(address) != ''")
        .selectExpr(
            "spark_partition_id() AS task_no", f"{normalize_address()} AS address_key"
        )
        .groupBy("task_no")
        .agg(
            F.expr("count(*) AS rows_total"),
            F.expr(f"approx_top_k(address_key, {top_k}, {max_items_tracked}) AS head"),
        )
    )
    min_count = summaries.selectExpr(
        f"sum(rows_total) * {double(least_share - 2 * epsilon)}"
    )
    partial_counts = summaries.selectExpr(
        "inline(head) AS (address_key, count_estimate)"
    )
    totals = sum_by(partial_counts, ["address_key"], "count_estimate")
    return totals.filter(F.col("count_estimate") >= min_count.scalar())


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that account for at least 1 in 5,000 incidents, with approximate counts."""
    return find_frequent_addresses(load_incidents(spark, data_dir))
