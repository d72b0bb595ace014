"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. All but the last preserve the input columns.
Null and empty texts pass the filters, count as zero words in mixing and are packed as one token.
Null IDs sort last, a null source is treated as its own source, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.columns import PassthroughFrame
from blotter.llm.jaccard import drop_near_duplicates
from blotter.llm.line_dedup import dedup_lines
from blotter.llm.mixing import cyclic_weights, mix_sources
from blotter.llm.packing import pack_pieces
from blotter.llm.queries import TOXICITY_THRESHOLD, read_table, toxicity_lexicon
from blotter.llm.tokens import tokenize_pieces, resolve_tokenizer_path
from blotter.llm.toxicity import score_toxicity
from blotter.workspace import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic under the lexicon learned from labels in ``sf_dir``."""
    passthrough = PassthroughFrame(docs, text="text")
    scored = score_toxicity(passthrough.rows, toxicity_lexicon(spark, sf_dir))
    return passthrough.restore(scored.filter(F.col("score") < TOXICITY_THRESHOLD), {})


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and recompute ``n_chars``. Drop documents whose lines are all removed."""
    passthrough = PassthroughFrame(
        docs, doc_id="doc_id", text="text", n_chars="n_chars"
    )
    deduplicated = dedup_lines(passthrough.rows).withColumn(
        "removed", F.expr("n_exact + n_near")
    )
    updates = {"text": "text", "n_chars": "IF(removed > 0, length(text), n_chars)"}
    return passthrough.restore(
        deduplicated.filter("removed = 0 OR removed < n_lines"), updates
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ID, from each group of near or exact duplicates."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights cycling through 1, 2, 3. Copies keep their ID."""
    passthrough = PassthroughFrame(docs, doc_id="doc_id", text="text", source="source")
    return passthrough.restore(mix_sources(passthrough.rows, cyclic_weights(docs)), {})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk of each row, including copies, with its token IDs and sequence position."""
    packed = pack_pieces(tokenize_pieces(docs, resolve_tokenizer_path()))
    chunk_columns = [
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
    ]
    return packed.selectExpr(*chunk_columns, "sequence_id", "offset", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, saving each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
