"""Naive in-memory reference implementations of the iterative jobs."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from statistics import fmean

Pair = tuple[Hashable, Hashable]


def group_by_key(pairs: Iterable[tuple]) -> dict[Hashable, list]:
    """Group (key, value) pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def components(edges: list[Pair]) -> list[set]:
    """Return the connected components of an undirected graph."""
    adjacency = group_by_key([*edges, *(edge[::-1] for edge in edges)])
    result = []
    while adjacency:
        component = set()
        frontier = [next(iter(adjacency))]
        while frontier:
            node = frontier.pop()
            component.add(node)
            frontier += adjacency.pop(node, [])
        result.append(component)
    return result


def page_rank(
    weights: Counter[Pair], iterations: int
) -> dict[Hashable, tuple[int, float]]:
    """Return each node's degree and PageRank score in an undirected weighted graph."""
    symmetric_weights = {
        **weights,
        **{pair[::-1]: weight for pair, weight in weights.items()},
    }
    adjacency = group_by_key(
        (src, (dst, weight)) for (src, dst), weight in symmetric_weights.items()
    )
    total_weights = {
        node: sum(weight for _, weight in edges) for node, edges in adjacency.items()
    }
    scores = {node: 1 / len(adjacency) for node in adjacency}
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85 * sum(scores[src] * w / total_weights[src] for src, w in edges)
            for node, edges in adjacency.items()
        }
    return {node: (len(adjacency[node]), score) for node, score in scores.items()}


def adjusted_rates(
    outcomes: list[tuple[str, str, int]], iterations: int
) -> list[tuple]:
    """Return each driver's count, raw rate and adjusted rate from (driver, passenger, 0/1) rows."""
    global_mean = fmean(y for *_, y in outcomes) if outcomes else 0

    def estimate_effects(residuals: Iterable[tuple[str, float]]) -> dict[str, float]:
        return {
            key: sum(values) / (len(values) + 10)
            for key, values in group_by_key(residuals).items()
        }

    driver_effects, passenger_effects = {}, {}
    for _ in range(iterations):
        driver_effects = estimate_effects(
            (d, y - global_mean - passenger_effects.get(p, 0)) for d, p, y in outcomes
        )
        passenger_effects = estimate_effects(
            (p, y - global_mean - driver_effects[d]) for d, p, y in outcomes
        )
    per_driver = group_by_key((d, y) for d, _, y in outcomes)
    return [
        (d, len(values), fmean(values), global_mean + driver_effects[d])
        for d, values in per_driver.items()
    ]
