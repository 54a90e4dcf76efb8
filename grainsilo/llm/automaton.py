"""One deterministic automaton for many regular expressions over bytes, run on whole batches at once.

The expressions become one nondeterministic automaton, subset construction makes it deterministic and
partition refinement makes it smallest.  Its transitions are one array.  It searches: every state also
stands for a match that starts at the next byte.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

LANES = 4096


class _Graph:
    """Nondeterministic automaton: ``steps[state]`` are (bytes, state), ``free[state]`` states reached without a byte."""

    def __init__(self):
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, parsed, start: int, fold: bool) -> int:
        """Append a parsed expression after ``start``; return its last state."""
        for op, value in parsed:
            name = str(op)
            if name in ("LITERAL", "IN"):
                end = self.state()
                self.steps[start].append((_bytes([(op, value)] if name == "LITERAL" else value, fold), end))
            elif name == "SUBPATTERN":
                _, on, off, inner = value
                end = self.add(inner, start, (fold or bool(on & re.IGNORECASE)) and not off & re.IGNORECASE)
            elif name == "BRANCH":
                end = self.state()
                for inner in value[1]:
                    self.free[self.add(inner, start, fold)].append(end)
            elif name == "MAX_REPEAT":
                low, high, inner = value
                end = start
                for _ in range(low):
                    end = self.add(inner, end, fold)
                if isinstance(high, int) and high < 1 << 16:
                    last = self.state()
                    self.free[end].append(last)
                    for _ in range(high - low):
                        end = self.add(inner, end, fold)
                        self.free[end].append(last)
                    end = last
                else:
                    loop = self.state()
                    self.free[end].append(loop)
                    self.free[self.add(inner, loop, fold)].append(loop)
                    end = loop
            else:
                raise ValueError(f"not supported in a scanning rule: {name}")
            start = end
        return start


def _bytes(items, fold: bool) -> frozenset[int]:
    found = set()
    for op, value in items:
        if str(op) == "LITERAL":
            found.add(value)
        elif str(op) == "RANGE":
            found.update(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"not supported in a scanning rule: {op}")
    if max(found) > 127:
        raise ValueError("scanning rules hold ASCII characters only")
    if fold:
        found |= {ord(c) for b in found for c in (chr(b).lower(), chr(b).upper())}
    return frozenset(found)


@dataclass
class Automaton:
    """``moves[state * width + kind[byte]]`` is the next state times ``width``; ``accepts[state]`` has the rules' bits."""

    kind: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray
    width: int

    def hits(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``data`` of the last bytes of the rules' shortest matches, and the rules' bits.

        The data is cut into lanes that advance together, a byte at a time.  A lane goes on into the next one
        until no match is under way; what both find there is given twice.
        """
        step = max(1, -(-len(data) // LANES))
        padded = np.full(step * (LANES + 1), ord("\n"), np.uint8)
        padded[: len(data)] = data
        columns = np.ascontiguousarray(self.kind[padded].reshape(LANES + 1, step).T)
        final = self.accepts > 0
        lanes, state, j, found = np.arange(LANES), np.zeros(LANES, np.int32), 0, []
        while len(lanes):
            over, column = divmod(j, step)
            if over:
                going = (state != 0) & (lanes + over <= LANES)
                lanes, state = lanes[going], state[going]
                if not len(lanes):
                    break
            state = self.moves[state + (columns[column][lanes + over] if over else columns[column][:LANES])]
            at = np.flatnonzero(final[state // self.width])
            if len(at):
                found.append(((lanes[at] + over) * step + column, self.accepts[state[at] // self.width]))
            j += 1
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def compile_rules(patterns: list[str]) -> Automaton:
    """Smallest deterministic automaton that searches for all ``patterns``; bit i of ``accepts`` is pattern i.

    Patterns may use literals, sets, groups, alternatives and greedy repeats.  None may match a newline, which
    therefore always leads back to the start.
    """
    graph = _Graph()
    start = graph.state()
    ends = {}
    for i, pattern in enumerate(patterns):
        # The standard library's own parser of regular expressions; it has no public name.
        parsed = re._parser.parse(pattern)
        first = graph.state()
        graph.free[start].append(first)
        ends[graph.add(parsed, first, False)] = 1 << i

    for end in ends:
        graph.steps[end] = []  # what goes on from here only makes a match longer
    sets = {chars for steps in graph.steps for chars, _ in steps}
    kinds: dict[tuple[bool, ...], int] = {}
    kind = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)], np.int32)
    sample = [int(np.flatnonzero(kind == k)[0]) for k in range(len(kinds))]

    def closed(states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for t in graph.free[todo.pop()]:
                if t not in seen:
                    seen.add(t)
                    todo.append(t)
        return frozenset(s for s in seen if graph.steps[s] or s in ends)

    reach = [[closed({t for chars, t in steps if b in chars}) for b in sample] for steps in graph.steps]
    begin = closed({start})
    numbers, todo, table = {begin: 0}, [begin], []
    for states in todo:
        row = []
        for k in range(len(sample)):
            to = begin.union(*(reach[s][k] for s in states))
            if to not in numbers:
                numbers[to] = len(todo)
                todo.append(to)
            row.append(numbers[to])
        table.append(row)
    moves = np.array(table, np.int64)
    accepts = np.array([sum({ends[s] for s in states if s in ends}) for states in todo], np.int64)

    # States stay together while they accept alike and lead to groups that are alike.
    group, count = np.unique(accepts, return_inverse=True)[1], 0
    while count != group.max() + 1:
        count = group.max() + 1
        group = np.unique(np.column_stack([group, group[moves]]), axis=0, return_inverse=True)[1].ravel()
    _, first, order = np.unique(group, return_index=True, return_inverse=True)
    rank = np.argsort(np.argsort(first))  # the start's group is number 0
    group, first = rank[order], np.sort(first)
    moves, accepts = group[moves[first]], accepts[first]
    if (moves[:, kind[ord("\n")]] != 0).any():
        raise ValueError("a scanning rule may not match a newline")
    width = len(kinds)
    return Automaton(kind, (moves * width).astype(np.int32).ravel(), accepts, width)
