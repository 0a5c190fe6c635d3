"""Brute-force reference implementations of the graph and similarity algorithms."""

from collections import Counter
from collections.abc import Iterable, Mapping


def find_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        larger, smaller = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})),
            key=len,
            reverse=True,
        )
        if larger is not smaller:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def compute_descendant_stats(parents: Mapping, weights: Mapping) -> dict[object, tuple]:
    """Walk every parent chain to get each ancestor's child count, descendant count, max depth and descendant weight."""
    descendants_by_ancestor = {}
    for start in parents:
        path = [start]
        while path[-1] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
            descendants_by_ancestor.setdefault(path[-1], []).append(
                (len(path) - 1, weights[start])
            )
    child_counts = Counter(parents.values())
    return {
        node: (
            child_counts[node],
            len(descendants),
            max(descendants)[0],
            sum(weight for _, weight in descendants),
        )
        for node, descendants in descendants_by_ancestor.items()
    }


def nearest(sets: Mapping[str, set], k: int, threshold: float) -> list[tuple]:
    """Compare all pairs and rank each member's top-k neighbours with Jaccard similarity of at least ``threshold``."""
    neighbours = []
    for member, items in sets.items():
        ranked = sorted(
            (-len(items & other_items) / len(items | other_items), other)
            for other, other_items in sets.items()
            if other != member
        )
        neighbours += [
            (member, other, rank, -neg_score)
            for rank, (neg_score, other) in enumerate(ranked[:k], 1)
            if -neg_score >= threshold
        ]
    return sorted(neighbours)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]
