"""Train/test splitting and sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FOLDS = 5


def is_held_out(key: str = "doc_id") -> Column:
    """Return whether a row is in the 20% test split. Rows with a null ID are never held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % NUM_FOLDS == 0, F.lit(False))


def select_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_rows`` labelled IDs in the training split.

    IDs are sampled deterministically by hash. Null IDs and labels other than 0 and 1 are ignored,
    and conflicting labels for an ID resolve to 1.
    """
    sampled_labels = (
        labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
        .filter(~is_held_out("key") & F.expr("key IS NOT NULL AND label IN (0, 1)"))
        .groupBy("key")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("key"), "key")
        .limit(max_rows)
    )
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return texts.join(F.broadcast(sampled_labels), "key").select("text", "label")
