"""Min-cost flow allocation of tokens from document pools to source quotas.

A pool groups the documents that belong to the same set of sources and can supply any of them. Its
cost per token increases with each repetition step. All other edges have zero cost, so successive
shortest paths reduces to adding each pool's capacity for the next step and augmenting until no path
remains. An augmenting path may reassign a shared pool's tokens from one source to another.

The result is optimal for any cost that increases with each step, so no cost function is required.
"""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping

Source = Hashable
Pattern = tuple[Source, ...]

# A reassignment of a pool's tokens: (pool, from_source, to_source).
_Move = tuple[Pattern, Source, Source]


def solve_min_cost_flow(
    pools: Mapping[Pattern, int],
    quotas: Mapping[Source, int],
    epochs: int,
    steps_per_epoch: int,
) -> dict[tuple[Pattern, Source], int]:
    """Return the min-cost maximum flow as a token count per (pool, source) pair.

    Each pool supplies at most ``epochs`` times its size, and each source receives at most its
    quota. Ties between equal-cost flows are broken by pool order.
    """
    graph = _ResidualGraph(quotas)
    allocated = dict.fromkeys(pools, 0)
    for step in range(1, epochs * steps_per_epoch + 1):
        for pattern, size in pools.items():
            allocated[pattern] += graph.send(
                pattern, size * step // steps_per_epoch - allocated[pattern]
            )
    return {edge: tokens for edge, tokens in graph.flow.items() if tokens}


class _ResidualGraph:
    """Residual graph stored as source-to-source edges, so a search need not visit every pool."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.flow = defaultdict(int)
        self._lacking = defaultdict(int, quotas)
        # from_source -> to_source -> pools whose tokens can be reassigned.
        self._movable = defaultdict(lambda: defaultdict(dict))
        # Sources that can never reach an unfilled quota again, which later searches skip.
        self._closed = set()

    def send(self, pattern: Pattern, supply: int) -> int:
        """Route up to ``supply`` tokens from a pool and return the number allocated."""
        sent = 0
        while sent < supply and (path := self._path(pattern)):
            start_source, moves, end_source = path
            capacities = (self.flow[pool, source] for pool, source, _ in moves)
            tokens = min(supply - sent, self._lacking[end_source], *capacities)
            self._add(pattern, start_source, tokens)
            for pool, from_source, to_source in moves:
                self._add(pool, from_source, -tokens)
                self._add(pool, to_source, tokens)
            self._lacking[end_source] -= tokens
            sent += tokens
        return sent

    def _path(self, pattern: Pattern) -> tuple[Source, list[_Move], Source] | None:
        """Find the shortest augmenting path from a pool to an unfilled quota using BFS.

        Return ``(start_source, moves, end_source)``, or None if no path exists.
        """
        paths = {
            source: (source, []) for source in pattern if source not in self._closed
        }
        queue = deque(paths)
        while queue:
            source = queue.popleft()
            start_source, moves = paths[source]
            if self._lacking[source]:
                return start_source, moves, source
            for neighbour, pools in self._movable[source].items():
                if pools and neighbour not in paths and neighbour not in self._closed:
                    paths[neighbour] = start_source, [
                        *moves,
                        (next(reversed(pools)), source, neighbour),
                    ]
                    queue.append(neighbour)
        self._closed.update(paths)
        return None

    def _add(self, pattern: Pattern, source: Source, tokens: int) -> None:
        self.flow[pattern, source] += tokens
        for neighbour in pattern:
            if self.flow[pattern, source]:
                self._movable[source][neighbour][pattern] = None
            else:
                del self._movable[source][neighbour][pattern]
