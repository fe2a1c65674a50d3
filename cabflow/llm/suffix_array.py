"""Suffix arrays of integer strings by linear grouping.

The Lyndon prefix of a suffix is its longest prefix that is smaller than all of that prefix's own
suffixes; it ends where the next smaller suffix begins. Suffixes are first grouped by Lyndon
prefix, then each group's order follows from the order of the smaller suffixes behind it. No
rank is ever assigned twice and nothing is sorted recursively.
"""

from __future__ import annotations

import numpy as np


def lyndon_groups(text: np.ndarray) -> tuple[list[int], list[int]]:
    """Start of each suffix's group in suffix order, and the nearest place to its left that
    begins a smaller suffix (-1 if none).

    Groups start as equal first symbols and are finished from the largest down. The members of
    a finished group extend the Lyndon prefix of the suffix that their pointer leads to: those
    suffixes leave their group for a new one right above it, the more copies they take up, the
    higher."""
    n = len(text)
    order = np.argsort(text, kind="stable")
    ranked = text[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    sizes = np.diff(np.append(first, n))
    group_of = np.empty(n, np.int64)
    group_of[order] = np.repeat(first, sizes)
    place_of = np.empty(n, np.int64)
    place_of[order] = np.arange(n)
    members, group, place = order.tolist(), group_of.tolist(), place_of.tolist()
    size = dict(zip(first.tolist(), sizes.tolist(), strict=True))
    smaller = [-1] * n
    end = n
    while end > 0:
        start = group[members[end - 1]]
        if end - start == 1:
            # A group of one, by far the most frequent kind.
            at = members[start]
            left = at - 1
            while left >= 0 and group[left] > start:
                left = smaller[left]
            smaller[at] = left
            counts = {left: 1} if left >= 0 else None
        else:
            counts = {}
            for at in sorted(members[start:end]):
                left = at - 1
                while left >= 0 and group[left] >= start:
                    left = smaller[left]
                smaller[at] = left
                if left >= 0:
                    counts[left] = counts.get(left, 0) + 1
        if counts:
            if len(counts) == 1:
                levels = (list(counts),)
            else:
                by_count: dict[int, list[int]] = {}
                for left, copies in counts.items():
                    by_count.setdefault(copies, []).append(left)
                levels = [by_count[c] for c in sorted(by_count, reverse=True)]
            for level in levels:
                leaving: dict[int, int] = {}
                for left in level:
                    # Swap to the upper end of its group.
                    old = group[left]
                    gone = leaving.get(old, 0) + 1
                    leaving[old] = gone
                    top, here = old + size[old] - gone, place[left]
                    other = members[top]
                    members[here], members[top] = other, left
                    place[other], place[left] = here, top
                for old, gone in leaving.items():
                    left_over = size[old] - gone
                    if left_over:
                        size[old] = left_over
                        new = old + left_over
                        size[new] = gone
                        for i in range(new, new + gone):
                            group[members[i]] = new
        end = start
    return group, smaller


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start places of the suffixes of ``text`` (integers) in lexicographic order. The end of
    the text counts as smaller than every symbol."""
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    group, smaller = lyndon_groups(np.asarray(text))
    free, order, placed = list(range(n)), [0] * n, bytearray(n)
    # Once a suffix has its place, those whose Lyndon prefix ends at it are next in their groups.
    at, i = n, 0
    while True:
        left = at - 1
        while left >= 0 and not placed[left]:
            placed[left] = 1
            start = group[left]
            order[free[start]] = left
            free[start] += 1
            left = smaller[left]
        if i == n:
            return np.array(order)
        at = order[i]
        i += 1
