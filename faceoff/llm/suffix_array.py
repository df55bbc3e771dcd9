"""Suffix arrays by grouping suffixes under their Lyndon prefixes, in linear time."""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """Start positions of all suffixes of `text` in lexicographic order.

    First, suffixes are grouped by their longest Lyndon prefix, the groups in
    order. Groups are finished from the highest down. Each finished suffix looks
    for the nearest suffix to its left in a lower group, which its own prefix
    then extends; the more prefixes a suffix gains, the higher it moves within
    its old group. After that, one pass from the smallest suffix up gives every
    suffix the next free place of its group: suffixes of a group are ordered as
    the suffixes that follow their prefixes.
    """
    letters = [*text, -1]  # the end is below every byte
    n = len(letters)
    order = sorted(range(n), key=letters.__getitem__)
    place, start, end = [0] * n, [0] * n, [0] * (n + 1)
    group = 0
    for at, i in enumerate(order):
        if letters[i] != letters[order[group]]:
            group = at
        place[i], start[i], end[group] = at, group, at + 1
    left, done = list(range(-1, n - 1)), bytearray(n)
    high = n
    while high:
        low = start[order[high - 1]]
        members, high = order[low:high], low
        for i in members:
            done[i] = 1
        gained: dict[int, int] = {}
        for i in members:
            p = left[i]
            while p >= 0 and done[p]:
                p = left[p]
            left[i] = p
            if p >= 0 and end[start[p]] - start[p] > 1:
                gained[p] = gained.get(p, 0) + 1
        if gained:
            _raise(gained, order, place, start, end)
    out, free, placed = [n - 1] * n, list(range(n)), bytearray(n)
    placed[n - 1] = 1
    for rank in range(n):
        i = out[rank] - 1
        while i >= 0 and not placed[i]:
            placed[i] = 1
            group = start[i]
            out[free[group]] = i
            free[group] += 1
            i = left[i]
    return out[1:]


def _raise(gained: dict[int, int], order: list, place: list, start: list, end: list) -> None:
    """Move suffixes to the top of their groups, those that gained most last."""
    by_gain: dict[int, list[int]] = {}
    for p, times in gained.items():
        by_gain.setdefault(times, []).append(p)
    for times in sorted(by_gain, reverse=True):
        moved: dict[int, int] = {}
        for p in by_gain[times]:
            group = start[p]
            top = end[group] - 1
            other, at = order[top], place[p]
            order[at], place[other], order[top], place[p] = other, at, p, top
            end[group] = top
            moved[group] = moved.get(group, 0) + 1
        begin = {group: end[group] for group in moved}
        for group, number in moved.items():
            end[begin[group]] = begin[group] + number
        for p in by_gain[times]:
            start[p] = begin[start[p]]
