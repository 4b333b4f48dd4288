"""Brute-force reference implementations for testing the distributed graph algorithms."""

from collections import Counter, defaultdict
from collections.abc import Collection


def components(edges: Collection[tuple]) -> list[tuple]:
    """Return each node with the smallest node in its connected component and the component's size."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    sizes = Counter(labels.values())
    return sorted((node, root, sizes[root]) for node, root in labels.items())


def arrivals(edges: Collection[tuple], origins: Collection) -> list[tuple]:
    """Return each reachable node's earliest arrival and minimum hops over paths with strictly increasing times."""
    out_edges = defaultdict(list)
    for source, target, time in edges:
        out_edges[source].append((target, time))
    visited = defaultdict(set)
    stack = [(origin, -1, 0) for origin in origins]
    while stack:
        node, arrival_time, hops = stack.pop()
        for target, time in out_edges[node]:
            if time > arrival_time and (time, hops + 1) not in visited[target]:
                visited[target].add((time, hops + 1))
                stack.append((target, time, hops + 1))
    return sorted(
        (node, *map(min, zip(*states)))
        for node, states in visited.items()
        if node not in origins
    )


def page_rank(edges: Collection[tuple]) -> dict:
    adjacency = {node: set() for edge in edges for node in edge}
    for source, target in edges:
        adjacency[source].add(target)
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(20):
        next_scores = dict.fromkeys(adjacency, 0.15 / len(adjacency))
        for node, score in scores.items():
            successors = adjacency[node] or adjacency
            for successor in successors:
                next_scores[successor] += 0.85 * score / len(successors)
        scores = next_scores
    return scores
