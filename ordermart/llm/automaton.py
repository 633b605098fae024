"""One minimal deterministic automaton for many regular expressions.

The patterns become one nondeterministic automaton that may begin a match at
every byte, subset construction makes it deterministic, and states that no
text can tell apart are merged. The result is a transition array over classes
of bytes that all patterns treat alike. Patterns may use literals, classes,
groups, alternatives and repetition, on ASCII text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np

#: With fewer texts than this still running, each is scanned alone.
FEW = 48


@dataclass
class Automaton:
    classes: np.ndarray  # byte -> class
    moves: np.ndarray  # state, class -> state; state 0 begins, 1 means that a pattern has matched
    resets: np.ndarray  # byte -> whether it ends every match that is under way
    shortest: int  # bytes of the shortest match

    def matches(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Which stretches data[begin:end] hold a match, in one pass over their bytes.

        All stretches advance together, the longest first, byte by byte.
        """
        order = np.argsort(begin - end, kind="stable")
        begin, length = begin[order], (end - begin)[order]
        width = self.moves.shape[1]
        moves, classes = (self.moves * width).ravel(), self.classes
        state, at, running = np.zeros(len(order), np.int64), 0, len(order)
        while running >= FEW:
            state[:running] = moves[state[:running] + classes[data[begin[:running] + at]]]
            at += 1
            while running and length[running - 1] <= at:
                running -= 1
        steps = moves.tolist()
        for k in range(running):
            s = int(state[k])
            for c in classes[data[begin[k] + at : begin[k] + length[k]]].tolist():
                s = steps[s + c]
            state[k] = s
        found = np.empty(len(order), bool)
        found[order] = state == width
        return found


def _codes(items: list, fold: bool) -> frozenset[int]:
    found = set()
    for kind, value in items:
        if kind is op.LITERAL:
            found.add(value)
        elif kind is op.RANGE:
            found.update(range(value[0], value[1] + 1))
        elif kind is not op.NEGATE:
            raise ValueError(f"unsupported in a class: {kind}")
    if fold:
        found |= {ord(x) for c in found if c < 128 for x in (chr(c).lower(), chr(c).upper())}
    return frozenset(set(range(128)) - found if items[0][0] is op.NEGATE else found)


class _Graph:
    """Nondeterministic automaton: free moves and moves on sets of bytes."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.on: list[tuple[frozenset[int], int] | None] = []
        self.runs: list[tuple[list[int], int]] = []  # nodes of a counted repetition, and where it ends

    def node(self) -> int:
        self.free.append([])
        self.on.append(None)
        return len(self.free) - 1

    def add(self, parsed, at: int, fold: bool) -> int:
        """Append a parsed expression behind node `at`; the node where it ends."""
        for kind, value in parsed:
            if kind in (op.LITERAL, op.IN):
                end = self.node()
                step = self.node()
                self.free[at].append(step)
                self.on[step] = (_codes([(kind, value)] if kind is op.LITERAL else value, fold), end)
                at = end
            elif kind is op.SUBPATTERN:
                at = self.add(value[3], at, (fold or bool(value[1] & re.I)) and not value[2] & re.I)
            elif kind is op.BRANCH:
                end = self.node()
                for choice in value[1]:
                    self.free[self.add(choice, at, fold)].append(end)
                at = end
            elif kind is op.MAX_REPEAT:
                least, most, inner = value
                run = []
                for _ in range(least):
                    at = self.add(inner, at, fold)
                    run.append(at)
                if len(inner) == 1 and inner[0][0] in (op.LITERAL, op.IN):
                    self.runs.append((run, at))
                end = self.node()
                self.free[at].append(end)
                if most is op.MAXREPEAT:
                    loop = self.node()
                    self.free[at].append(loop)
                    self.free[self.add(inner, loop, fold)] += [loop, end]
                else:
                    for _ in range(most - least):
                        at = self.add(inner, at, fold)
                        self.free[at].append(end)
                at = end
            else:
                raise ValueError(f"unsupported in a pattern: {kind}")
        return at

    def reach(self, nodes) -> frozenset[int]:
        seen, todo = set(nodes), list(nodes)
        while todo:
            for n in self.free[todo.pop()]:
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        return frozenset(seen)


    def leaders(self, ends: set[int]) -> dict[int, tuple[int, int]]:
        """For nodes of a repetition that ends a pattern: which one, and how far along.

        Whatever completes such a repetition from one node completes it from
        each later one too, and no later.
        """
        last = [(k, nodes) for k, (nodes, end) in enumerate(self.runs) if self.reach([end]) & ends]
        return {self.free[n][0]: (k, i) for k, nodes in last for i, n in enumerate(nodes[:-1])}


def _merged(moves: np.ndarray) -> np.ndarray:
    """The automaton with equivalent states merged; states 0 and 1 keep their places."""
    group = (np.arange(len(moves)) == 1).astype(np.int64)
    while True:
        _, first, finer = np.unique(np.column_stack([group, group[moves]]), axis=0, return_index=True, return_inverse=True)
        finer = finer.ravel()
        if len(first) == group.max() + 1:
            break
        group = finer
    rank = np.full(len(first), -1)
    rank[finer[0]], rank[finer[1]] = 0, 1
    rank[rank < 0] = np.arange(2, len(first))
    out = np.empty((len(first), moves.shape[1]), np.int64)
    out[rank[finer[first]]] = rank[finer[moves[first]]]
    return out


def compile_patterns(patterns: list[str]) -> Automaton:
    """The automaton that finds any of `patterns` anywhere in a text."""
    graph = _Graph()
    start = graph.node()
    ends = set()
    for pattern in patterns:
        parsed = parser.parse(pattern)
        ends.add(graph.add(parsed, start, bool(parsed.state.flags & re.I)))

    codes = {x[0] for x in graph.on if x}
    kinds: dict[tuple, int] = {}
    classes = np.array([kinds.setdefault(tuple(b in c for c in codes), len(kinds)) for b in range(256)])
    samples = [int(np.flatnonzero(classes == k)[0]) for k in range(len(kinds))]

    leaders = graph.leaders(ends)

    def needed(nodes: frozenset[int]) -> frozenset[int]:
        """Nodes that wait for a byte, of each closing repetition only the one furthest along."""
        furthest: dict[int, int] = {}
        for n in nodes & leaders.keys():
            k, i = leaders[n]
            furthest[k] = max(furthest.get(k, -1), i)
        return frozenset(n for n in nodes if graph.on[n] and (n not in leaders or furthest[leaders[n][0]] == leaders[n][1]))

    begin = needed(graph.reach([start]))
    states, todo, moves = {begin: 0, frozenset(): 1}, [begin], {1: [1] * len(kinds)}
    while todo:
        state = todo.pop()
        row = []
        for byte in samples:
            step = {graph.on[n][1] for n in state if graph.on[n] and byte in graph.on[n][0]}
            after = graph.reach(step)
            after = frozenset() if after & ends else needed(after | begin)
            if after not in states:
                states[after] = len(states)
                todo.append(after)
            row.append(states[after])
        moves[states[state]] = row
    table = _merged(np.array([moves[k] for k in range(len(states))]))

    shortest, layer = 0, {0}
    while 1 not in layer:
        layer, shortest = {int(s) for k in layer for s in table[k]}, shortest + 1
    resets = np.delete(table, 1, axis=0).max(0) == 0
    return Automaton(classes, table, resets[classes], shortest)
