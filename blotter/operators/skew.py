"""Skew detection: find hot keys that have too many rows for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.settings import HOT_KEY_ROWS

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_ROWS = 100

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> str | None:
    """Return a SQL predicate matching the hot keys in a sample of ``df``, or None if it has none.

    The predicate only controls partitioning. Misclassified keys affect performance, not results.
    """
    threshold = HOT_KEY_ROWS.value(df.sparkSession)
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_keys = (
        df.select(*keys)
        .sample(min(1.0, _SAMPLED_ROWS / threshold), seed=0)
        .groupBy(F.expr(key_hash))
        .count()
        .filter(f"count >= {min(threshold, _SAMPLED_ROWS)}")
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None
    return f"({key_hash} IN ({', '.join(f'{row[0]}L' for row in hot_keys)}))"
