"""End-to-end corpus pipeline tests. All documents, including the toxic ones, are synthetic."""

import random

import corpus_pipeline
from blotter.llm.queries import read_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    random_text,
    table,
    with_conflicting_columns,
)

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_each_stage_transforms_rows_and_preserves_schema(spark, tmp_path):
    rng = random.Random(0)
    texts = {
        doc_id: random_text(rng, 100) + " zorgling" * (doc_id < 30)
        for doc_id in range(150)
    }
    texts |= {
        200: texts[100],
        201: f"{texts[101]} and more",
        202: f"{texts[102]}\nits own line",
    }
    texts |= {203: None, 204: "", None: random_text(rng, 10_000)}
    rows = [
        (doc_id, text, None, ["a", "b", None][(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts.items()
    ]
    documents = table(
        spark, [*rows, rows[50], (205, "x", "en", "a", None)], CORPUS_SCHEMA
    )
    documents = with_conflicting_columns(documents, "score", "size", "removed")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = table(
        spark, [(doc_id, 1, int(doc_id < 30)) for doc_id in range(150)], LABEL_SCHEMA
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    docs = read_table(spark, str(tmp_path), "documents")
    results = {}
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        results[name] = docs.collect()

    ids = {name: {row.doc_id for row in result} for name, result in results.items()}
    assert ids["toxicity"] == {*texts, 205} - set(range(30))
    assert ids["line_dedup"] == ids["toxicity"] - {200}
    assert (202, "its own line", None, "b", 12) in [
        row[:5] for row in results["line_dedup"]
    ]
    assert ids["near_duplicates"] == ids["line_dedup"] - {201}
    assert len(results["near_duplicates"]) == len(ids["near_duplicates"])
    assert ids["packing"] == ids["mixing"] < ids["near_duplicates"]
    assert sum(row.start == 0 for row in results["packing"]) == len(results["mixing"])
    assert len(results["mixing"]) > len(ids["mixing"])
    assert_conflicting_columns_preserved(results["mixing"])


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    table(spark, [], CORPUS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
