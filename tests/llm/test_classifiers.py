"""Tests for the quality and toxicity classifiers. The toxic and low-quality texts are synthetic."""

import random
import zlib
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm.folding import TextNormalizer
from blotter.llm.labels import select_training_examples
from blotter.llm.lexicon import learn_lexicon
from blotter.llm.quality import fit_quality_model, score_quality, build_term_matrix
from blotter.llm.queries import quality_scores, read_table, toxicity_scores
from blotter.llm.toxicity import Lexicon, score_toxicity
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    random_text,
    table,
    with_conflicting_columns,
)

EXAMPLE_SCHEMA = "text string, label int"


def score_texts(score_fn, spark, texts, model):
    rows = [(i or None, text) for i, text in enumerate([*texts, texts[0]])]
    scored = score_fn(
        with_conflicting_columns(table(spark, rows), "score"), model
    ).collect()
    assert len(scored) == len(rows) and len(
        {(row.text, row.score) for row in scored}
    ) == len(texts)
    assert all(0 <= row.score <= 1 for row in scored)
    assert_conflicting_columns_preserved(scored)
    return {row.text: row.score for row in scored}


def test_training_examples_exclude_held_out_labels(spark):
    documents = table(
        spark, [(key, str(key)) for key in range(100)] + [(None, "no id")]
    )
    labels = [(key, 0) for key in range(3, 100)] + [
        (None, 1),
        (0, None),
        (1, 7),
        (4, 1),
    ]
    labels = table(spark, labels, "doc_id bigint, toxic int")
    expected = {
        str(key): int(key == 4) for key in range(3, 100) if zlib.crc32(b"%d" % key) % 5
    }
    assert (
        dict(select_training_examples(documents, labels, "toxic", 1000).collect())
        == expected
    )
    assert select_training_examples(documents, labels, "toxic", 10).count() == 10


@pytest.mark.parametrize(
    ("query", "label", "least_accuracy"),
    [(quality_scores, "quality", 0.95), (toxicity_scores, "toxic", 0.93)],
)
def test_held_out_accuracy_on_sample_data(
    spark, sample_dir, query, label, least_accuracy
):
    labels = dict(
        read_table(spark, sample_dir, "labels").select("doc_id", label).collect()
    )
    rows = query(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        fmean(row.predicted == labels[row.doc_id] for row in held_out) >= least_accuracy
    )


def test_quality_score_matches_weighted_knn_vote(spark):
    rng = random.Random(0)

    def make_text(is_good):
        words = random_text(rng, rng.randint(30, 200))
        bad = [words.replace(" ", " ## "), words.upper(), "buy " * 50]
        return words if is_good else rng.choice(bad)

    examples = [(make_text(n % 3), int(n % 3 > 0 and n % 20 > 0)) for n in range(200)]
    model = fit_quality_model(
        table(spark, [*examples, (None, 0), ("no label", None)], EXAMPLE_SCHEMA)
    )
    good = [make_text(True) for _ in range(300)]
    bad = list({make_text(False) for _ in range(30)})
    scores = score_texts(
        score_quality, spark, [*good, *bad, None, "", random_text(rng, 300_000)], model
    )
    assert min(map(scores.get, good)) > 0.5 > max(map(scores.get, bad))
    assert scores[None] == scores[""]

    vectors = build_term_matrix(pa.array(good)) @ model.projection
    cosines = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ model.vectors.T
    nearest = cosines.argsort()[:, -15:]
    votes = np.average(
        model.labels[nearest], axis=1, weights=np.sort(cosines)[:, -15:] ** 16
    )
    assert np.median(np.abs(np.array(votes) - list(map(scores.get, good)))) < 1e-3


def test_handles_empty_training_set_and_empty_input(spark):
    examples = table(spark, [], EXAMPLE_SCHEMA)
    model = fit_quality_model(examples)
    lexicon = learn_lexicon(examples)
    assert score_texts(score_quality, spark, ["text"], model) == {"text": 0.5}
    assert score_texts(score_toxicity, spark, ["text"], lexicon)["text"] < 0.1
    assert score_quality(table(spark, []), model).isEmpty()
    assert score_toxicity(table(spark, []), lexicon).isEmpty()


def test_normalizer_reverses_obfuscation_and_preserves_plain_text():
    normalize = TextNormalizer()
    confusables = ["іdіоt", "ｉｄｉｏｔ", "𝐢𝐝𝐢𝐨𝐭", "id\u200biot", "i\u0336diot"]
    for obfuscated in ["ID10T", "id!ot", "!idiot!!", *confusables]:
        assert normalize(obfuscated) == " idiot "
    assert normalize("a$$et, 2024: $5\n\nSchön!") == " asset 2024 $5 schön "
    assert normalize("") == " "


def test_toxicity_depends_on_term_weight_text_length_and_context(spark):
    lexicon = Lexicon({"scum": 5, "idiot*": 5, "shut up": 2}, ["pond scum"])
    toxic = [
        "you 5СUМ",
        "Idiotic",
        "pond scum and scum",
        "shut, up! " * 3,
        "scum " + "la " * 100,
    ]
    clean = ["Pond  scum.", "scumble", "shut up", "scum " + "la " * 500_000, "", None]
    scores = score_texts(score_toxicity, spark, toxic + clean, lexicon)
    assert min(map(scores.get, toxic)) > 0.5 > max(map(scores.get, clean))
    assert scores[clean[3]] > scores[None] == scores["Pond  scum."]


def test_learns_terms_stems_and_exceptions(spark):
    rng = random.Random(0)

    def make_text(*phrases):
        return " ".join(
            f"{random_text(rng, 20)} {phrase} {random_text(rng, 5)}"
            for phrase in phrases or [""]
        )

    rows = [(make_text(rng.choice(["trash", f"zorg{n}x"])), 1) for n in range(80)]
    rows += [(make_text("trash can"), 0) for _ in range(20)] + [
        (make_text(), 0) for _ in range(300)
    ]
    rows += [(make_text("trash", "innocent"), 1)] * 50 + [
        (None, 0),
        ("unlabelled", None),
    ]
    lexicon = learn_lexicon(table(spark, rows, EXAMPLE_SCHEMA))
    toxic = [make_text("tr4sh"), make_text("zorgling")]
    clean = [make_text("trash can"), make_text("innocent"), make_text()]
    scores = score_texts(score_toxicity, spark, toxic + clean, lexicon)
    assert min(map(scores.get, toxic)) > 0.5 > max(map(scores.get, clean))


def test_does_not_learn_stem_from_single_toxic_word(spark):
    rng = random.Random(0)

    def make_text(words):
        return f"{random_text(rng, 30)} {words}"

    rows = [(make_text(rng.choice(["pathetic", "worthless"])), 1) for _ in range(60)]
    rows += [(make_text(""), 0) for _ in range(300)]
    lexicon = learn_lexicon(table(spark, rows, EXAMPLE_SCHEMA))
    toxic = make_text("pathetic")
    clean = make_text("a path worth the pathos, worthy paths")
    scores = score_texts(score_toxicity, spark, [toxic, clean], lexicon)
    assert scores[toxic] > 0.5 > scores[clean]
    assert not [
        term for term in lexicon.weights if term[:3] in ("pat", "wor") and "*" in term
    ]
