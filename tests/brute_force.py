"""Simple pure-Python reference implementations of the distributed algorithms."""

from __future__ import annotations

from collections.abc import Iterable


def components(edges: Iterable[tuple[int, int]]) -> dict[int, tuple[int, int]]:
    """Map each connected node to the minimum node ID and the size of its component."""
    component_by_node: dict[int, set[int]] = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    return {
        node: (min(component), len(component))
        for node, component in component_by_node.items()
    }


def greedy_match(ranked_pairs: Iterable[tuple[int, int, int]]) -> set[tuple[int, int]]:
    """Greedily select one-to-one (left, right) matches in ascending (rank, left, right) order."""
    matches = set()
    matched_left = set()
    matched_right = set()
    for _, left, right in sorted(ranked_pairs):
        if left not in matched_left and right not in matched_right:
            matches.add((left, right))
            matched_left.add(left)
            matched_right.add(right)
    return matches


def trigram_similarity(a: str, b: str) -> float:
    """Return the Jaccard similarity of two strings' character trigram sets."""
    grams_a, grams_b = (
        {text[start : start + 3] for start in range(len(text) - 2)} for text in (a, b)
    )
    return (
        len(grams_a & grams_b) / len(grams_a | grams_b) if grams_a and grams_b else 0.0
    )
