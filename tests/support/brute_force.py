"""Brute-force reference implementations for results that have no reference SQL."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterable


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between two strings."""
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            substitution_cost = prev_costs[j] + (char_a != char_b)
            costs.append(min(prev_costs[j + 1] + 1, costs[j] + 1, substitution_cost))
    return costs[-1]


def normalize_name(name: str) -> str:
    """Normalize a name to lowercase NFKC, trimming and collapsing spaces."""
    return " ".join(
        filter(None, unicodedata.normalize("NFKC", name).lower().split(" "))
    )


def components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, ignoring self-loops."""
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    component_by_node = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_by_node:
                component_by_node[node] = root
                stack += neighbours[node]
    return component_by_node
