"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa

from blotter.llm.jaccard import SETS_PER_BLOCK
from blotter.llm.neighbours import SHARD_ROWS
from tests.support import TINY_LIMITS

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Force the large-scale code paths on small inputs: nothing is broadcast and groups are split.
LARGE_SCALE_CONFIG = TINY_LIMITS | {SETS_PER_BLOCK.key: 6, SHARD_ROWS.key: 12}

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "key version place line lines context digest count rate seed weight salt piece_no rank id "
    "vector list_no payload content record_id leader carried_0 join_salt right_key"
).split()


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a three-partition DataFrame from ``rows`` without using a Python worker."""
    names = [field.split()[0] for field in schema.split(", ")]
    if not rows:
        return spark.createDataFrame([], schema)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema).repartition(3)


def with_conflicting_columns(df, *extra_names: str):
    """Add columns whose names collide with internal columns, plus one with a dot in its name."""
    names = [*INTERNAL_COLUMN_NAMES, "a.b", *extra_names]
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def assert_conflicting_columns_preserved(rows) -> None:
    assert all(
        row[name] == "mine" for row in rows for name in [*INTERNAL_COLUMN_NAMES, "a.b"]
    )


def random_text(rng: random.Random, n_words: int) -> str:
    syllables = "ba de fi go hu ka le mi no pu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
