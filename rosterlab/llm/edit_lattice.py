"""Find the minimum-cost edits that make a conversation's role order valid, as a shortest path.

A lattice node is the number of rows consumed and a *state*: the initial of the last role emitted.
Keeping, reassigning or deleting a row advances to the next layer, while an insertion stays in the
same layer. A path's *audit* is the concatenation of its edge labels. Bidirectional Dijkstra (Pohl,
1971) runs until no minimum-cost meeting point can remain, so ties resolve to the lexicographically
smallest audit.

Two equal-cost paths to a node have consumed the same rows, so neither audit is a prefix of the
other. The smallest audit through a meeting point is therefore the smallest prefix plus the smallest
suffix. For the same reason, `summarize_steps` can collapse a chunk of layers into a single layer.
"""

import heapq
import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT, CLOSE = "KRDI$"

# The state before the first role and after the last, and the initials that may follow each state.
INITIAL_STATE = "^"
NEXT_STATES = {INITIAL_STATE: "su", "s": "u", "u": "a", "a": "u"}
_ACCEPTING_STATES = (INITIAL_STATE, "a")

# A *step* encodes a layer: `INITIAL:FAULT` for a row, this sentinel after the last row, or a summary.
LAST_STEP = "end"

_Node = tuple[int, str]
_Path = tuple[int, str]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a truncated row."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


class LayerTransition(NamedTuple):
    """A path through one layer: its `entry` state, its `edits` and the state after each edit."""

    entry: str
    edits: str
    states: str
    cost: int


class _Edge(NamedTuple):
    source: str
    target: str
    letter: str
    cost: int

    @property
    def advance(self) -> int:
        return int(self.letter != INSERT)


class _Layer(NamedTuple):
    leaving: dict[str, list[_Edge]]
    entering: dict[str, list[_Edge]]


@lru_cache(1 << 12)
def find_min_cost_route(
    steps: tuple[str, ...], entry: str, exit_: str, costs: EditCosts
) -> list[LayerTransition]:
    """Find the minimum-cost path over `steps` between two states. Ties go to the smallest audit."""
    layers = [_build_layer(step, costs) for step in steps]
    _, audit = _search(layers, entry, exit_)
    route, state, transition = [], entry, LayerTransition(entry, "", "", 0)
    for letter in audit:
        edge = next(
            edge for edge in layers[len(route)].leaving[state] if edge.letter == letter
        )
        state, cost = edge.target, transition.cost + edge.cost
        transition = LayerTransition(
            transition.entry, transition.edits + letter, transition.states + state, cost
        )
        if edge.advance:
            route.append(transition)
            transition = LayerTransition(state, "", "", 0)
    return route


def summarize_steps(steps: Sequence[str], costs: EditCosts) -> str:
    """Collapse `steps` into one, with an edge per reachable state pair, labeled by audit rank."""
    layers = [_build_layer(step, costs) for step in steps]
    edges = []
    for entry in NEXT_STATES:
        # Every exit state is needed, so there is no single target for a reverse search.
        forward = _ForwardSearch(layers, (0, entry))
        while forward.heap:
            forward.settle_next()
        paths = {
            state: path
            for (layer_index, state), path in forward.paths.items()
            if layer_index == len(layers)
        }
        ranked_exits = enumerate(sorted(paths, key=lambda exit_: paths[exit_][1]))
        edges += [
            _Edge(entry, exit_, str(rank), paths[exit_][0])
            for rank, exit_ in ranked_exits
        ]
    return json.dumps(edges)


def _search(layers: Sequence[_Layer], entry: str, exit_: str) -> _Path | None:
    """Return the optimal path's cost and audit, or None if there is no path."""
    forward = _ForwardSearch(layers, (0, entry))
    reverse = _ReverseSearch(layers, (len(layers), exit_))
    best = None
    while forward.heap and reverse.heap:
        if best and forward.heap[0][0] + reverse.heap[0][0] > best[0]:
            break
        for search, opposite in ((forward, reverse), (reverse, forward)):
            for node, path in search.settle_next():
                if node in opposite.settled:
                    candidate = search.joined(path, opposite.paths[node])
                    best = min(best or candidate, candidate)
    return best


class _ForwardSearch:
    """Single-source Dijkstra search that breaks cost ties by the smallest audit."""

    def __init__(self, layers: Sequence[_Layer], origin: _Node) -> None:
        self._layers = layers
        self._first_layer = origin[0]
        self.paths: dict[_Node, _Path] = {origin: (0, "")}
        self.settled: set[_Node] = set()
        # On cost ties, settle the node nearer the origin first: it may have a zero-cost outgoing edge.
        self.heap = [(0, 0, origin)]

    def settle_next(self) -> list[tuple[_Node, _Path]]:
        """Settle the lowest-cost open node and return its neighbours with their paths through it."""
        *_, node = heapq.heappop(self.heap)
        if node in self.settled:
            return []
        self.settled.add(node)
        candidates = [
            (neighbour, self.joined(self.paths[node], (edge.cost, edge.letter)))
            for neighbour, edge in self._neighbours(*node)
        ]
        for neighbour, path in candidates:
            if neighbour not in self.paths or path < self.paths[neighbour]:
                self.paths[neighbour] = path
                distance = abs(neighbour[0] - self._first_layer)
                heapq.heappush(self.heap, (path[0], distance, neighbour))
        return candidates

    @staticmethod
    def joined(path: _Path, extension: _Path) -> _Path:
        return path[0] + extension[0], path[1] + extension[1]

    def _neighbours(self, layer: int, state: str) -> Iterator[tuple[_Node, _Edge]]:
        if layer < len(self._layers):
            for edge in self._layers[layer].leaving[state]:
                yield (layer + edge.advance, edge.target), edge


class _ReverseSearch(_ForwardSearch):
    """Dijkstra search over the reversed edges."""

    @staticmethod
    def joined(path: _Path, extension: _Path) -> _Path:
        return _ForwardSearch.joined(extension, path)

    def _neighbours(self, layer: int, state: str) -> Iterator[tuple[_Node, _Edge]]:
        for source_layer in range(max(layer - 1, 0), min(layer + 1, len(self._layers))):
            for edge in self._layers[source_layer].entering[state]:
                if source_layer + edge.advance == layer:
                    yield (source_layer, edge.source), edge


@lru_cache(1 << 10)
def _build_layer(step: str, costs: EditCosts) -> _Layer:
    if step == LAST_STEP:
        edges = [
            *_insertions(costs),
            *(_Edge(state, INITIAL_STATE, CLOSE, 0) for state in _ACCEPTING_STATES),
        ]
    elif step.startswith("[["):
        edges = [_Edge(*edge) for edge in json.loads(step)]
    else:
        initial, _, fault = step.rpartition(":")
        edges = [*_insertions(costs), *_row_edits(initial, fault, costs)]
    layer = _Layer(defaultdict(list), defaultdict(list))
    for edge in edges:
        layer.leaving[edge.source].append(edge)
        layer.entering[edge.target].append(edge)
    return layer


def _insertions(costs: EditCosts) -> Iterator[_Edge]:
    for state, next_states in NEXT_STATES.items():
        yield _Edge(state, next_states[-1], INSERT, costs.insert)


def _row_edits(initial: str, fault: str, costs: EditCosts) -> Iterator[_Edge]:
    penalty = costs.truncated if fault == "truncated" else 0
    for state, next_states in NEXT_STATES.items():
        yield _Edge(state, state, DELETE, costs.delete)
        if fault not in ("blank", "duplicate"):
            yield _Edge(state, next_states[-1], REROLE, costs.rerole + penalty)
            if initial and initial in next_states:
                yield _Edge(state, initial, KEEP, penalty)
