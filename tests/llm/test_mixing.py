from collections import Counter, defaultdict

import pytest

from blotter.llm.mixing import cyclic_weights, mix_sources
from blotter.llm.queries import read_table, source_mix
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_executed_plan

SOURCED_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def test_targets_match_hand_computed_values_with_edge_case_rows(spark, any_limits):
    # Weights: B 1, a 2, b 3, é 1, null 2. Source b is capped at 30, then a at 600; é has no words.
    source_sizes = {"B": 1000, "a": 200, "b": 10, None: 620}
    rows = [
        (size * 1000 + i, "w\tx", source)
        for source, size in source_sizes.items()
        for i in range(size // 2)
    ]
    rows[0] = (None, *rows[0][1:])
    rows[1] = rows[2]
    rows += [(1, None, "é"), (2, " ", "é")]
    documents = with_conflicting_columns(
        table(spark, rows, SOURCED_DOCUMENT_SCHEMA), "target"
    )
    mixed = mix_sources(documents, cyclic_weights(documents))
    sampled_rows = mixed.collect()

    targets = {"B": 400, "a": 600, "b": 30, None: 800}
    assert {row.source: row.target for row in sampled_rows} == pytest.approx(targets)
    sampled_sizes = Counter(row.source for row in sampled_rows for _ in range(row.size))
    assert sampled_sizes == pytest.approx(targets, rel=0.02)
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, sampled_rows))
    assert "Python" not in get_executed_plan(mixed)
    assert_conflicting_columns_preserved(sampled_rows)


def test_seeded_bernoulli_sampling_is_independent_of_partitioning(spark):
    documents = table(
        spark,
        [(doc_id, "w", str(doc_id % 2)) for doc_id in range(20_000)],
        SOURCED_DOCUMENT_SCHEMA,
    )
    weights = table(
        spark, [("0", 1.0), ("unknown", 5.0)], "source string, weight double"
    )
    original_counts, repartitioned_counts = (
        Counter(
            row.doc_id
            for row in mix_sources(df, weights, budget=1.15, seeds=[7]).collect()
        )
        for df in (documents, documents.repartition(5))
    )
    assert original_counts == repartitioned_counts
    assert Counter(original_counts.values()) == pytest.approx(
        {2: 7000, 3: 3000}, abs=200
    )


def test_handles_long_text_and_empty_input(spark):
    long_df = table(spark, [(1, "word " * 500_000, "a")], SOURCED_DOCUMENT_SCHEMA)
    assert mix_sources(long_df, cyclic_weights(long_df)).select("size").collect() == [
        (500_000,)
    ]
    empty_df = table(spark, [], SOURCED_DOCUMENT_SCHEMA)
    assert mix_sources(empty_df, cyclic_weights(empty_df)).isEmpty()


def test_source_sizes_approximate_targets_on_sample_data(spark, sample_dir):
    documents = {
        row.doc_id: row for row in read_table(spark, sample_dir, "documents").collect()
    }
    rows_by_source = defaultdict(list)
    for row in source_mix(spark, sample_dir).collect():
        document = documents.pop(row.doc_id)
        assert row.size == len(split_words(document.text))
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        rows_by_source[document.source].append(row)
    assert not documents
    for rows in rows_by_source.values():
        assert sum(row.size for row in rows) == rows[0].source_size
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.1)
