"""Compute each source's quota in a mix, and allocate document tokens to fill those quotas.

This operates on aggregates: one total per source and one per membership pattern, which is a set of
sources that a group of documents all belong to.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
SourcePattern = tuple[Source, ...]

# The cost of repeating a pattern's tokens increases in this many steps per epoch.
COST_STEPS = 16


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_repeats: int,
) -> dict[Source, float]:
    """Allocate ``budget`` by weight, capping each source at ``max_repeats`` times its size.

    Any excess over a source's cap is redistributed to the other sources, also by weight.
    """
    targets = dict.fromkeys(sizes, 0.0)
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        target = min(
            remaining_budget * positive_weights[source] / remaining_weight,
            max_repeats * sizes[source],
        )
        targets[source] = float(target)
        remaining_budget -= target
        remaining_weight -= positive_weights[source]
    return targets


def allocate_tokens(
    sizes: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Source, Counter[SourcePattern]]:
    """Compute a min-cost max-flow of tokens from patterns to the quotas of their sources.

    Each pattern has parallel incoming arcs of increasing cost, with a total capacity of
    ``max_repeats`` times its size, which models a convex repetition cost. All other arcs have zero
    cost. Successive shortest paths then reduces to enabling the arcs in cost order and augmenting
    from each until no augmenting path remains.
    """
    network = _ResidualNetwork(quotas)
    flow_by_pattern = Counter()
    for step in range(1, max_repeats * COST_STEPS + 1):
        for pattern, size in sizes.items():
            capacity = size * step // COST_STEPS
            while amount := network.augment(
                pattern, capacity - flow_by_pattern[pattern]
            ):
                flow_by_pattern[pattern] += amount
    return network.flows


class _ResidualNetwork:
    """The residual network between patterns and sources."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.flows: dict[Source, Counter[SourcePattern]] = {
            source: Counter() for source in quotas
        }
        self._spare = dict(quotas)
        self._dead_ends: set[Source] = set()

    def augment(self, start: SourcePattern, limit: int) -> int:
        """Push up to ``limit`` tokens from ``start`` along one augmenting path; return the amount."""
        if limit == 0 or not (path := self._shortest_path(start)):
            return 0
        # Each later pattern on the path frees capacity by rerouting its flow to the next source.
        reverse_arcs = [
            (pattern, source) for (_, source), (pattern, _) in zip(path, path[1:])
        ]
        last_source = path[-1][1]
        reverse_capacities = [
            self.flows[source][pattern] for pattern, source in reverse_arcs
        ]
        amount = min(limit, self._spare[last_source], *reverse_capacities)
        for pattern, source in path:
            self.flows[source][pattern] += amount
        for pattern, source in reverse_arcs:
            self.flows[source][pattern] -= amount
        self._spare[last_source] -= amount
        return amount

    def _shortest_path(
        self, start: SourcePattern
    ) -> list[tuple[SourcePattern, Source]]:
        visited: set[Source] = set()
        frontier = deque([([], [start])])
        while frontier:
            path, patterns = frontier.popleft()
            for pattern in patterns:
                for source in pattern:
                    if source in visited or source in self._dead_ends:
                        continue
                    extended_path = [*path, (pattern, source)]
                    if self._spare[source]:
                        return extended_path
                    visited.add(source)
                    predecessors = (
                        predecessor
                        for predecessor, flow in self.flows[source].items()
                        if flow
                    )
                    frontier.append((extended_path, predecessors))
        self._dead_ends |= visited
        return []
