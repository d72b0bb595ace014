"""Compile multiple regular expressions into a single minimal DFA over bytes.

Patterns may use literals, character classes, groups, alternation, greedy quantifiers and
``(?i:...)``. They match UTF-8 bytes, so character classes and case folding cover ASCII only.
Anchors, lookaround, lazy quantifiers and backreferences are rejected.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from re import _compiler, _parser

import numpy as np

# This byte never occurs in valid UTF-8 and no pattern matches it, so it is a safe text separator.
BOUNDARY = b"\xff"

_MAX_STATES = 50_000
_MAX_PATTERNS = 63
_LANE_BYTES = 256


@dataclass(frozen=True)
class DFA:
    """Deterministic finite automaton with transition table ``moves[state, byte]`` and start state 0.

    Bit ``n`` of ``accepts[state]`` is set if the state accepts pattern ``n``. Bit ``n`` of
    ``alive[state]`` is set if it accepts that pattern or can reach a state that does.
    """

    moves: np.ndarray
    accepts: np.ndarray
    alive: np.ndarray

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte of ``data``.

        The input is split into lanes that run speculatively in lockstep from the start state. Each
        lane is then replayed from its actual initial state until the two runs converge, usually
        within a byte or two.
        """
        lanes = np.pad(data, (0, -len(data) % _LANE_BYTES)).reshape(-1, _LANE_BYTES)
        states_by_step = np.empty(lanes.T.shape, self.moves.dtype)
        current = np.zeros(len(lanes), self.moves.dtype)
        transitions = self.moves.ravel()
        for step, column in enumerate(np.ascontiguousarray(lanes.T)):
            current = states_by_step[step] = transitions.take(current * 256 + column)
        states = states_by_step.T.ravel()[: len(data)]

        state_view = states.data
        transition_view = transitions.data
        byte_view = lanes.ravel().data
        for offset in range(_LANE_BYTES, len(data), _LANE_BYTES):
            while offset < len(data):
                state = transition_view[
                    state_view[offset - 1] * 256 + byte_view[offset]
                ]
                if state == state_view[offset]:
                    break
                state_view[offset] = state
                offset += 1
        return states

    def match_ends(
        self, pattern_index: int, data: np.ndarray, start: int
    ) -> Iterator[int]:
        """Yield, in ascending order, the end offsets of a pattern's matches beginning at ``start``."""
        mask, state = 1 << pattern_index, 0
        transitions = self.moves.data
        accepts = self.accepts.data
        alive = self.alive.data
        if accepts[state] & mask:
            yield start
        for end, byte in enumerate(data.data[start:], start + 1):
            state = transitions[state, byte]
            if not alive[state] & mask:
                return
            if accepts[state] & mask:
                yield end


def build_forward_dfa(patterns: Sequence[str]) -> DFA:
    """Build an anchored DFA that scans forwards from the start of a match."""
    return _minimise(*_determinise(_NFA(patterns, backwards=False), restart=False))


def build_reverse_dfa(patterns: Sequence[str]) -> DFA:
    """Build an unanchored DFA that scans a text backwards and accepts at every match start."""
    return _minimise(*_determinise(_NFA(patterns, backwards=True), restart=True))


class _NFA:
    """NFA for the patterns, built by Thompson's construction. The start state is 0."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        if len(patterns) > _MAX_PATTERNS:
            raise ValueError(f"one automaton holds at most {_MAX_PATTERNS} patterns")
        self._backwards = backwards
        self._free: list[list[int]] = [[]]
        self.reads: dict[int, tuple[frozenset[int], int]] = {}
        self.finals: list[int] = []
        for pattern in patterns:
            parsed = _parser.parse(pattern.encode())
            self.finals.append(
                self._sequence(parsed, parsed.state.flags, self._after(0))
            )

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        """Return the epsilon closure of ``states``."""
        visited = set(states)
        stack = list(visited)
        while stack:
            new_states = set(self._free[stack.pop()]) - visited
            visited |= new_states
            stack += new_states
        return frozenset(visited)

    def _after(self, *sources: int) -> int:
        self._free.append([])
        for source in sources:
            self._free[source].append(len(self._free) - 1)
        return len(self._free) - 1

    def _sequence(self, nodes, flags: int, state: int) -> int:
        for node in reversed(nodes) if self._backwards else nodes:
            state = self._node(node, flags, state)
        return state

    def _node(self, node, flags: int, state: int) -> int:
        match node[0].name, node[1]:
            case "LITERAL" | "NOT_LITERAL" | "IN" | "ANY", _:
                byte_regex = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [node]), flags
                )
                allowed = b"".join(byte_regex.findall(bytes(range(ord(BOUNDARY)))))
                source, target = self._after(state), self._after()
                self.reads[source] = frozenset(allowed), target
                return target
            case "SUBPATTERN", (_, add_flags, del_flags, body):
                return self._sequence(body, (flags | add_flags) & ~del_flags, state)
            case "BRANCH", (_, branches):
                return self._after(
                    *(self._sequence(branch, flags, state) for branch in branches)
                )
            case "MAX_REPEAT", (min_repeats, max_repeats, body):
                for _ in range(min_repeats):
                    state = self._sequence(body, flags, state)
                if max_repeats == _parser.MAXREPEAT:
                    loop = self._after(state)
                    self._free[self._sequence(body, flags, loop)].append(loop)
                    return self._after(loop)
                for _ in range(max_repeats - min_repeats):
                    state = self._after(state, self._sequence(body, flags, state))
                return state
        raise re.error(f"{node[0].name} cannot be compiled into an automaton")


def _determinise(nfa: _NFA, restart: bool) -> tuple[np.ndarray, ...]:
    """Convert the NFA to DFA tables by subset construction over byte equivalence classes."""
    byte_sets = {allowed for allowed, _ in nfa.reads.values()} | {frozenset()}
    membership = [[byte in allowed for allowed in byte_sets] for byte in range(256)]
    _, representatives, byte_classes = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )

    subsets = [nfa.closure([0])]
    state_ids, transitions = {subsets[0]: 0}, []
    restart_states = subsets[0] if restart else frozenset()
    for subset in subsets:
        edges = [nfa.reads[state] for state in subset if state in nfa.reads]
        transitions.append([])
        for byte in representatives.tolist():
            next_subset = restart_states | nfa.closure(
                target for allowed, target in edges if byte in allowed
            )
            if next_subset not in state_ids:
                state_ids[next_subset] = len(subsets)
                subsets.append(next_subset)
            transitions[-1].append(state_ids[next_subset])
        if len(subsets) > _MAX_STATES:
            raise ValueError(
                "the patterns need too many states; use fewer counted repeats"
            )
    accepts = [
        sum(1 << index for index, final in enumerate(nfa.finals) if final in subset)
        for subset in subsets
    ]
    return np.array(transitions), np.array(accepts, np.int64), byte_classes


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray, byte_classes: np.ndarray
) -> DFA:
    """Merge equivalent DFA states using Moore's partition refinement algorithm."""
    groups, num_groups = accepts, 0
    while True:
        signatures = np.column_stack([groups, groups[transitions]])
        _, first_states, groups = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(first_states) == num_groups:
            break
        num_groups = len(first_states)
    representatives = np.sort(first_states)
    transitions = np.searchsorted(representatives, first_states)[
        groups[transitions[representatives]]
    ]
    alive = accepts[representatives]
    while not np.array_equal(
        next_alive := alive | np.bitwise_or.reduce(alive[transitions], axis=1), alive
    ):
        alive = next_alive
    return DFA(
        np.ascontiguousarray(transitions[:, byte_classes], np.int32),
        accepts[representatives],
        alive,
    )
