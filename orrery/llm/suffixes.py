"""Linear-time suffix sorting by grouping, without recursion or renaming."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of all suffixes in ascending order. The last symbol must be the smallest and occur once.

    First, suffixes are grouped by their longest Lyndon prefix. Groups are taken in
    descending order; each member points to the nearest earlier suffix of a lower
    group, and the suffixes pointed to move to new groups right above their old
    ones, further up the more pointers they got. Then one ascending pass emits
    each suffix that precedes an emitted one, and those it points to, at the next
    free place of its group.
    """
    n = len(text)
    members: dict[int, set[int]] = defaultdict(set)
    for i, symbol in enumerate(text):
        members[symbol].add(i)
    number = {symbol: g for g, symbol in enumerate(sorted(members))}
    groups = [members[symbol] for symbol in number]
    group = [number[symbol] for symbol in text]
    below, above = list(range(-1, len(groups) - 1)), list(range(1, len(groups) + 1))
    done, previous, descending = [False] * len(groups), [-1] * n, []
    g = len(groups) - 1
    while g >= 0:
        done[g] = True
        descending.append(g)
        pointers: dict[int, int] = {}
        for i in sorted(groups[g]) if len(groups[g]) > 1 else groups[g]:
            p = i - 1
            while p >= 0 and done[group[p]]:
                p = previous[p]
            previous[i] = p
            if p >= 0:
                pointers[p] = pointers.get(p, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for p, count in pointers.items():
            if len(groups[group[p]]) > 1:
                moved.setdefault((count, group[p]), []).append(p)
        for count, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            suffixes, new, upper = moved[count, old], len(groups), above[old]
            if len(suffixes) == len(groups[old]):  # nothing would be left in the old group
                continue
            groups[old].difference_update(suffixes)
            groups.append(set(suffixes))
            done.append(False)
            below.append(old)
            above.append(upper)
            below[upper] = above[old] = new
            for p in suffixes:
                group[p] = new
        g = below[g]
    free, total = [0] * len(groups), 0
    for g in reversed(descending):
        free[g], total = total, total + len(groups[g])
    order, placed = [n - 1] * n, [False] * n
    placed[n - 1] = True
    for at in range(n):
        i = order[at] - 1
        while i >= 0 and not placed[i]:
            placed[i] = True
            order[free[group[i]]] = i
            free[group[i]] += 1
            i = previous[i]
    return order
