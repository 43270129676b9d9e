"""Suffix order of a sequence in linear time by Lyndon-prefix groups.

Phase one starts with one group for each symbol and takes the groups from the
highest to the lowest. Every suffix of the current group points to the nearest
earlier suffix of a lower group (its previous smaller). Suffixes pointed to are
followed by the current group's prefix, so they rank above the rest of their own
group and leave it for a new group just above, the more such prefixes follow the
higher. In the end a group holds the suffixes that start with one Lyndon word.

Phase two reads the order from its start. The suffixes just before an emitted
one, found by following the same pointers, take the next free places of their
groups. Nothing is renamed or sorted again.
"""

from __future__ import annotations

from collections.abc import Sequence


def suffix_order(symbols: Sequence[int]) -> list[int]:
    """Start positions of all suffixes of `symbols`, in ascending order."""
    n = len(symbols)
    by_symbol: dict[int, list[int]] = {}
    for i, c in enumerate(symbols):
        by_symbol.setdefault(c, []).append(i)
    members = [by_symbol[c] for c in sorted(by_symbol)]
    # groups form a chain by rank; only groups below the current one get new neighbours
    lower = [*range(-1, len(members) - 1)]
    upper = [*range(1, len(members) + 1)]
    group = [0] * n
    for g, own in enumerate(members):
        for i in own:
            group[i] = g
    smaller = [-1] * n
    done = bytearray(n + 1)  # the entry at -1 stands for "before the start"
    ranked: list[tuple[int, int]] = []
    g = len(members) - 1
    while g >= 0:
        own = [i for i in members[g] if group[i] == g]
        own.sort()
        ranked.append((g, len(own)))
        followed: dict[int, int] = {}
        for i in own:
            j = i - 1
            while done[j]:
                j = smaller[j]
            smaller[i] = j
            done[i] = 1
            if j >= 0:
                followed[j] = followed.get(j, 0) + 1
        if followed:
            _raise(followed, group, members, lower, upper)
        g = lower[g]
    return _emit(n, ranked, len(members), group, smaller)


def _raise(followed: dict[int, int], group: list[int], members: list[list[int]], lower: list[int], upper: list[int]) -> None:
    """Move followed suffixes into new groups just above their own, the more often followed the higher."""
    moved: dict[tuple[int, int], list[int]] = {}
    for j, times in followed.items():
        key = (-times, group[j])
        if key in moved:
            moved[key].append(j)
        else:
            moved[key] = [j]
    for key in sorted(moved) if len(moved) > 1 else moved:
        below, new = key[1], len(members)  # the most followed first: later ones go in beneath them
        above = upper[below]
        members.append(moved[key])
        lower.append(below)
        upper.append(above)
        upper[below] = new
        lower[above] = new
        for j in moved[key]:
            group[j] = new


def _emit(n: int, ranked: list[tuple[int, int]], groups: int, group: list[int], smaller: list[int]) -> list[int]:
    free, total = [0] * groups, n
    for g, size in ranked:
        total -= size
        free[g] = total
    order = [0] * n
    placed = bytearray(n + 1)
    placed[-1] = 1
    s = n
    for k in range(n):
        j = s - 1
        while not placed[j]:
            g = group[j]
            order[free[g]] = j
            free[g] += 1
            placed[j] = 1
            j = smaller[j]
        s = order[k]
    return order
