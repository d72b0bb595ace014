"""Detect credentials in text using a single automaton for all rules."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.arrays import concat_utf8
from blotter.llm.automaton import BOUNDARY, build_forward_dfa, build_reverse_dfa
from blotter.llm.columns import map_text_columns


@dataclass(frozen=True)
class Rule:
    """A detection rule that matches the ``secret`` pattern immediately after ``context``.

    A secret shorter than ``min_length`` characters is not reported, but still consumes its input.
    """

    kind: str
    secret: str
    context: str = ""
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        context=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Published token and key formats.
FORMAT_RULES = (
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", min_length=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    Rule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=30),
    Rule("bearer", r"[A-Za-z0-9+/_.=-]+", context=r"Bearer\x20", min_length=20),
    Rule(
        "private_key",
        r"-----BEGIN (?:RSA |DSA |EC |OPENSSH |ENCRYPTED )?PRIVATE KEY-----",
    ),
)

RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    text: str = "text",
    with_context: bool = False,
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) ordered by start, then by rule.

    Offsets are zero-based code point positions, and ends are exclusive. A span covers only the
    secret, or the whole match if ``with_context`` is set. Each rule's matches are leftmost-longest
    and non-overlapping; matches of different rules may overlap. Every row is scanned in full and
    independently, without a shuffle, so duplicate rows get equal results. Null and empty texts give
    an empty array, and empty input gives empty output.
    """
    schema = "secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return map_text_columns(documents, [text], schema, _Scanner(rules, with_context))


class _Scanner:
    """Finds the match starts of all rules in one pass, then rescans only those matches."""

    def __init__(self, rules: Sequence[Rule], with_context: bool):
        self._rules = tuple(rules)
        self._with_context = with_context
        self._starts = build_reverse_dfa(
            [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
        )
        self._contexts = build_forward_dfa([rule.context for rule in rules])
        self._secrets = build_forward_dfa([rule.secret for rule in rules])
        if self._secrets.accepts[0]:
            raise ValueError("the secret of a rule must not match the empty text")

    def __call__(self, texts: pa.Array) -> tuple[list]:
        data, text_offsets = concat_utf8(texts, BOUNDARY)
        matches = np.array(sorted(self._matches(data)), np.int64).reshape(-1, 4)
        starts, rule_ids, secret_starts, ends = matches.T
        row_ids = np.searchsorted(text_offsets, starts, "right") - 1

        continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
        offsets = np.stack([text_offsets[row_ids], starts, secret_starts, ends])
        offsets -= np.searchsorted(continuation_bytes, offsets)

        spans_by_row = [[] for _ in range(len(texts))]
        for row_id, rule_id, match in zip(
            row_ids, rule_ids, offsets.T.tolist(), strict=True
        ):
            text_start, start, secret_start, end = match
            rule = self._rules[rule_id]
            if end - secret_start >= rule.min_length:
                spans_by_row[row_id].append(
                    (rule.kind, start - text_start, end - text_start)
                )
        return (spans_by_row,)

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield (span start, rule index, secret start, end) for each match, using byte offsets."""
        states = self._starts.run(data[::-1])[::-1]
        offsets = np.flatnonzero((self._starts.accepts != 0)[states])
        rule_masks = self._starts.accepts[states[offsets]]
        for rule_id in range(len(self._rules)):
            end = 0
            for offset in offsets[rule_masks >> rule_id & 1 == 1].tolist():
                if offset >= end:
                    start, end = next(self._secrets_from(rule_id, data, offset))
                    yield offset if self._with_context else start, rule_id, start, end

    def _secrets_from(
        self, rule_id: int, data: np.ndarray, offset: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the longest secret span after each context at ``offset``, longest context first."""
        for start in reversed(list(self._contexts.match_ends(rule_id, data, offset))):
            if end := max(self._secrets.match_ends(rule_id, data, start), default=0):
                yield start, end
