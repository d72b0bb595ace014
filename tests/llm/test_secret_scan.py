"""Secret scanning tests. All credentials in this module are fake."""

import hashlib
import random
import re

import numpy as np
import pytest

from blotter.llm.automaton import build_forward_dfa, build_reverse_dfa
from blotter.llm.queries import read_table, secret_spans
from blotter.llm.secret_scan import BASE_RULES, RULES, Rule, scan_secrets
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    *(
        "password",
        "PassWD",
        "secret",
        "Token",
        "api_key",
        "APIKEY",
        "paſſword",
        "AKIA",
        "Bearer ",
    ),
    *(
        "=",
        ":",
        " = ",
        '"',
        "'",
        " ",
        "\n",
        "é",
        "😀",
        ".",
        "ghp_",
        "xoxb-",
        "eyJ",
        ".eyJ",
    ),
    *(
        "0123456789abcdef",
        "ABCDEFG234567",
        "deadbeef",
        "x+y/z_",
        "-----BEGIN EC PRIVATE KEY-----",
    ),
]


def scan_with_regex(text, rules=RULES, group=1):
    matches = [
        (match.start(group), rule_index, match.end(group))
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(
            f"(?:{rule.context})({rule.secret})", text or "", re.ASCII
        )
        if len(match[1]) >= rule.min_length
    ]
    return [
        (rules[rule_index].kind, start, end)
        for start, rule_index, end in sorted(matches)
    ]


def test_spans_match_per_rule_regex_search(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(200))) for _ in range(1500)]
    texts += [
        None,
        "",
        texts[0],
        "é" * 2_000_000 + " AKIA" + "Q" * 300_000 + " token=" + "a" * 12,
    ]
    input_rows = [(i % 9 or None, text) for i, text in enumerate(texts)]
    documents = with_conflicting_columns(table(spark, input_rows), "secrets")
    rows = scan_secrets(documents).collect()
    assert len(rows) == len(texts)
    assert all(
        list(map(tuple, row.secrets)) == scan_with_regex(row.text) for row in rows
    )
    assert {span.kind for row in rows for span in row.secrets} == {
        rule.kind for rule in RULES
    }
    assert_conflicting_columns_preserved(rows)


def test_spans_match_hand_computed_values(spark):
    expected = {
        'é "Token": "0123456789abcdef"': [("assign", 12, 28), ("hex", 12, 28)],
        "token: password: not-found-as-the-short-match-used-it-up": [],
        "AKIA" + "Z" * 13: [],
    }
    rows = scan_secrets(table(spark, list(enumerate(expected)))).collect()
    assert {row.text: list(map(tuple, row.secrets)) for row in rows} == expected
    assert scan_secrets(table(spark, [])).isEmpty()


def test_equivalent_patterns_compile_to_same_minimal_dfa():
    simple_dfa = build_forward_dfa(["[ab]*abb"])
    equivalent_dfa = build_forward_dfa(["(?:a*b*)*a(?:bb|b{2})"])
    assert len(simple_dfa.moves) == 5
    assert np.array_equal(simple_dfa.moves, equivalent_dfa.moves)


def test_vectorized_dfa_states_match_sequential_run():
    automaton = build_reverse_dfa(["a(?:[bc]{3})*d", "b{2,4}"])
    data = np.frombuffer(("a" + "bcb" * 700 + "d").encode() * 3, np.uint8)[::-1]
    state = 0
    assert automaton.run(data).tolist() == [
        state := automaton.moves[state, byte] for byte in data
    ]


def test_rejects_backreferences_and_rules_matching_empty_string(spark):
    with pytest.raises(re.error):
        build_forward_dfa([r"(a)\1"])
    with pytest.raises(ValueError, match="empty"):
        scan_secrets(table(spark, []), [Rule("nothing", "a*")])


def test_summary_matches_regex_search_on_sample_data(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    rows = secret_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = scan_with_regex(texts[row.doc_id], BASE_RULES, group=0)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(span[0] == rule.kind for span in spans) for rule in BASE_RULES
        )


def test_summary_reports_full_matches_but_applies_min_length_to_secret(spark, tmp_path):
    rng = random.Random(1)
    fragments = [*FRAGMENTS, *"\0\t\r\x85\xff\u0131\u2028\u212a\ufeff\uffff\U0010ffff"]
    texts = ['é "Token": "0123456789abcdef"', "password = elevenchars", None, ""]
    texts += [
        "".join(rng.choices(fragments, k=rng.randrange(600))) for _ in range(3000)
    ]
    documents = table(spark, list(enumerate(texts)))
    documents.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(secret_spans(spark, str(tmp_path)).collect())
    assert [row.spans for row in rows[:4]] == ["assign:3:28,hex:12:28", "", "", ""]
    for row, text in zip(rows, texts, strict=True):
        spans = scan_with_regex(text, BASE_RULES, group=0)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(span[0] == rule.kind for span in spans) for rule in BASE_RULES
        )
