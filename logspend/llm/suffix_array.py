"""Suffix sorting by groups of equal Lyndon prefixes, in linear time and without renaming.

Suffixes start in groups by their first symbol, and groups are processed in
descending order. Each suffix of a group points to the nearest suffix before it
that is still in a lower group. The Lyndon prefix of that one grows by the
group's, so it moves to a new group right above its old one; suffixes that grow
several times move above those that grow fewer times. In the end a group holds
the suffixes that share their longest Lyndon prefix. A second pass goes up the
order: each suffix that has its place gives the next places of their groups to
the suffixes that lead to it by the same pointers.
"""

from __future__ import annotations

_OPEN = -2


def suffix_order(symbols) -> list[int]:
    """Starts of all suffixes of a sequence of small whole numbers, in ascending order."""
    if not len(symbols):
        return []
    pointers, group, descending = _grouped(symbols)
    return _emitted(pointers, group, descending)


def _grouped(symbols):
    """Pointer and final group of every suffix, and the groups' members in descending order."""
    count = max(symbols) + 1
    members: list = [[] for _ in range(count)]
    for at, symbol in enumerate(symbols):
        members[symbol].append(at)
    group = list(symbols)
    below, above = list(range(-1, count - 1)), [*range(1, count), -1]
    pointers = [_OPEN] * len(group)
    descending = []
    current = count - 1
    while current >= 0:
        own = [at for at in members[current] if group[at] == current]
        members[current] = None
        if own:
            descending.append(own)
            # Pointers of ascending suffixes never cross, so equal targets are neighbours.
            targets, times, last = [], [], -1
            for at in own:
                to = at - 1
                while to >= 0 and (further := pointers[to]) != _OPEN:
                    to = further
                pointers[at] = to
                if to >= 0:
                    if to == last:
                        times[-1] += 1
                    else:
                        targets.append(to)
                        times.append(1)
                        last = to
            for most in sorted(set(times), reverse=True):
                moved: dict = {}
                for to, n in zip(targets, times):
                    if n == most:
                        moved.setdefault(group[to], []).append(to)
                for old, starts in moved.items():
                    new, up = len(members), above[old]
                    members.append(starts)
                    for to in starts:
                        group[to] = new
                    below.append(old)
                    above.append(up)
                    above[old] = new
                    below[up] = new
        current = below[current]
    return pointers, group, descending


def _emitted(pointers, group, descending) -> list[int]:
    free, place = {}, 0
    for own in reversed(descending):
        free[group[own[0]]] = place
        place += len(own)
    order = [-1] * place
    placed = bytearray(place)
    start = place  # the empty suffix comes first
    for rank in range(place + 1):
        at = start - 1
        while at >= 0 and not placed[at]:
            own = group[at]
            order[free[own]] = at
            free[own] += 1
            placed[at] = 1
            at = pointers[at]
        if rank < place:
            start = order[rank]
    return order
