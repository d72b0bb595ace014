"""Run the corpus operators with production settings on full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.sql import quoted
from blotter.llm.jaccard import jaccard_join
from blotter.llm.labels import is_held_out, select_training_examples
from blotter.llm.lexicon import learn_lexicon
from blotter.llm.line_dedup import dedup_lines
from blotter.llm.mixing import cyclic_weights, mix_sources, word_count
from blotter.llm.neighbours import build_index, search
from blotter.llm.packing import pack_pieces
from blotter.llm.quality import fit_quality_model, score_quality
from blotter.llm.secret_scan import BASE_RULES, scan_secrets
from blotter.llm.tokens import tokenize_pieces, resolve_tokenizer_path
from blotter.llm.toxicity import Lexicon, score_toxicity
from blotter.llm.warc import read_archives, resolve_revisits, write_archives
from blotter.sources.tables import table_path
from blotter.workspace import checkpoint, new_scratch_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

# Maximum number of labelled documents used to train each classifier.
MAX_QUALITY_EXAMPLES = 10_000
MAX_TOXICITY_EXAMPLES = 20_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Learn a toxicity lexicon from the training labels in ``data_dir``."""
    examples = _load_training_examples(spark, data_dir, "toxic", MAX_TOXICITY_EXAMPLES)
    return learn_lexicon(examples, MAX_TOXICITY_EXAMPLES)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a digest for base rules."""

    def format_spans(secrets_expr: str) -> str:
        return f"array_join(transform({secrets_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    kinds = [rule.kind for rule in BASE_RULES]
    base_secrets = f"filter(secrets, s -> s.kind IN ({', '.join(map(quoted, kinds))}))"
    return scan_secrets(
        read_table(spark, data_dir, "documents"), with_context=True
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(base_secrets)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's k-NN quality score, prediction and held-out flag."""
    model = fit_quality_model(
        _load_training_examples(spark, data_dir, "quality", MAX_QUALITY_EXAMPLES),
        MAX_QUALITY_EXAMPLES,
    )
    return _select_predictions(
        score_quality(read_table(spark, data_dir, "documents"), model),
        QUALITY_THRESHOLD,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    pieces = tokenize_pieces(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path()
    )
    columns = ["doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"]
    return pack_pieces(pieces.selectExpr(*columns))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document's text."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with source weights cycling 1, 2, 3."""
    documents = read_table(spark, data_dir, "documents")
    row_no = F.monotonically_increasing_id().alias("row_no")
    document_sizes = checkpoint(
        documents.select(row_no, "doc_id", "source", word_count().alias("size"))
    )
    mixed = mix_sources(
        document_sizes, cyclic_weights(document_sizes), F.col("size"), keep_unused=True
    )
    return (
        mixed.groupBy("row_no", "doc_id", "size", "source_size", "target")
        .agg(
            F.expr("size * count(copy_no) AS taken"), F.expr("count(copy_no) AS copies")
        )
        .drop("row_no")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten approximate nearest neighbours of every hundredth id."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(build_index(embeddings), embeddings.filter("vec_id % 100 = 0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, held-out flag and matched terms."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(documents, toxicity_lexicon(spark, data_dir))
    return _select_predictions(scored, TOXICITY_THRESHOLD, "terms")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir)
    with_payload_size = records.withColumn(
        "payload_bytes", F.length("payload").cast("bigint")
    )
    inherited_columns = ["payload_bytes", "payload_digest"]
    resolved = resolve_revisits(
        with_payload_size.drop("payload", "url"), inherited_columns
    )
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def _load_training_examples(
    spark: SparkSession, data_dir: str, label: str, max_rows: int
) -> DataFrame:
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return select_training_examples(documents, labels, label, max_rows)


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_columns: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_columns
    )
