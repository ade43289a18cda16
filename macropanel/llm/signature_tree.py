"""Per-task logic for the Jaccard join: build and traverse signature trees over a bounded number of sets."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import batched, chain, combinations, product
from operator import or_

import numpy as np

_FANOUT = 4


@dataclass(eq=False)
class Node:
    """Summary of the sets in a subtree. A leaf holds one set; ``member`` is the index of the subtree's first set."""

    bitmap: int
    smallest: int
    largest: int
    most_bits: int
    member: int
    children: Sequence["Node"] = ()
    is_united: bool = True


class UnionFind:
    """Union-find over set indices that tracks the connected components found so far."""

    def __init__(self, labels: Sequence[int]) -> None:
        root_by_label = {}
        self._parents = [
            root_by_label.setdefault(label, index) for index, label in enumerate(labels)
        ]

    def _root(self, member: int) -> int:
        parents = self._parents
        while parents[member] != member:
            parents[member] = parents[parents[member]]
            member = parents[member]
        return member

    def unite(self, first: int, second: int) -> None:
        self._parents[self._root(second)] = self._root(first)

    def of(self, node: Node) -> int | None:
        """Return the component known to contain every set under ``node``, or None if there is none."""
        root = self._root(node.member)
        if not node.is_united:
            node.is_united = all(
                child.is_united and self._root(child.member) == root
                for child in node.children
            )
        return root if node.is_united else None


def build_leaves(sets: Sequence[np.ndarray], threshold: Fraction) -> list[Node]:
    """Build a leaf for each set that shares enough tokens with the others to be a match candidate.

    Every token that appears in two or more sets gets its own bit, so the overlap between two leaves is exact.
    """
    _, token_ids, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    token_to_bit = np.argsort(np.argsort(-token_counts, kind="stable"))
    bitmap_width = int(np.count_nonzero(token_counts > 1))
    leaves = []
    for member, bits in enumerate(
        np.split(
            token_to_bit[token_ids],
            np.cumsum([len(tokens) for tokens in sets[:-1]], dtype=int),
        )
    ):
        shared = bits[bits < bitmap_width]
        if len(shared) * threshold.denominator >= len(bits) * threshold.numerator:
            flags = np.zeros(bitmap_width, bool)
            flags[shared] = True
            leaves.append(
                Node(
                    int.from_bytes(np.packbits(flags).tobytes()),
                    len(bits),
                    len(bits),
                    len(shared),
                    member,
                )
            )
    return leaves


def _build_parent(children: Sequence[Node]) -> Node:
    return Node(
        bitmap=reduce(or_, (child.bitmap for child in children)),
        smallest=min(child.smallest for child in children),
        largest=max(child.largest for child in children),
        most_bits=max(child.most_bits for child in children),
        member=children[0].member,
        children=children,
        is_united=False,
    )


def build_tree(leaves: Sequence[Node]) -> Node:
    """Build a tree from one or more leaves, grouped by set size and frequent tokens, and return its root."""
    level = sorted(leaves, key=lambda leaf: (leaf.smallest, leaf.bitmap))
    while len(level) > 1:
        level = [_build_parent(children) for children in batched(level, _FANOUT)]
    return level[0]


def traverse(
    left: Node, right: Node, threshold: Fraction, components: UnionFind | None = None
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of sets that meet the Jaccard threshold. Pass the same tree twice for a self-join.

    A node pair is pruned when its maximum possible overlap is too low even for its smallest sets. If ``components``
    is given, only pairs that merge two components are yielded and node pairs within one component are never
    expanded, so n near-duplicates take about n comparisons.
    """
    numerator, denominator = threshold.as_integer_ratio()
    stack = [(left, right)]
    while stack:
        a, b = stack.pop()
        if (
            a.largest * denominator < b.smallest * numerator
            or b.largest * denominator < a.smallest * numerator
        ):
            continue
        max_overlap = min((a.bitmap & b.bitmap).bit_count(), a.most_bits, b.most_bits)
        if (
            max_overlap * denominator
            < (a.smallest + b.smallest - max_overlap) * numerator
        ):
            continue
        if (
            components
            and (component := components.of(a)) is not None
            and component == components.of(b)
        ):
            continue
        if a is b:
            stack.extend(
                chain(combinations(a.children, 2), zip(a.children, a.children))
            )
        elif a.children or b.children:
            stack.extend(product(a.children or (a,), b.children or (b,)))
        else:
            yield a.member, b.member
            if components:
                components.unite(a.member, b.member)
