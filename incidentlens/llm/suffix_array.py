"""Suffix arrays by linear grouping.

First every suffix joins the group of its longest Lyndon prefix: groups are
taken from the greatest to the least, and each moves the suffixes that its
members' previous-smaller pointers name into a new group just above their old
one. Then one pass over the array under construction follows the same pointers
and writes each group's members in their final order. No step renames symbols
or sorts a shorter text recursively.
"""

from __future__ import annotations

from collections import defaultdict


class _Groups:
    """Groups of suffixes in ascending order, as a linked list."""

    def __init__(self, text: list[int]):
        symbols = sorted(set(text))
        number = {symbol: i for i, symbol in enumerate(symbols)}
        self.of = [number[symbol] for symbol in text]
        self.members: list[list[int]] = [[] for _ in symbols]
        for i, group in enumerate(self.of):
            self.members[group].append(i)
        self.below = list(range(-1, len(symbols) - 1))

    def move(self, suffixes: list[int], above: int, under: int) -> int:
        """Put ``suffixes`` of group ``above`` into a new group between it and ``under``, its upper neighbour."""
        new = len(self.members)
        self.members.append(suffixes)
        self.below.append(above)
        self.below[under] = new
        for i in suffixes:
            self.of[i] = new
        return new


def suffix_array(text: list[int]) -> list[int]:
    """Starts of all suffixes of ``text`` in lexicographic order; its last symbol must be its only least one."""
    groups = _Groups(text)
    of, members, below = groups.of, groups.members, groups.below
    smaller = [-1] * len(text)  # the nearest suffix to the left whose group is lower
    jump = list(range(-1, len(text) - 1))  # the same, shortened as groups are finished
    done = bytearray(len(text))
    upper = {}  # upper neighbours, needed where a group is split
    for group, lower in enumerate(below):
        upper[lower] = group
    order = []
    group = len(members) - 1
    while group >= 0:
        own = [i for i in members[group] if of[i] == group]
        members[group] = own
        order.append(group)
        for i in own:
            done[i] = 1
        pointers: dict[int, int] = defaultdict(int)
        for i in own:
            at = jump[i]
            while at >= 0 and done[at]:
                at = jump[at]
            step = i
            while step != at and step >= 0 and jump[step] != at:
                jump[step], step = at, jump[step]
            smaller[i] = at
            if at >= 0:
                pointers[at] += 1
        moved: dict[tuple[int, int], list[int]] = defaultdict(list)
        for i, count in pointers.items():
            moved[of[i], count].append(i)
        for old, count in sorted(moved, reverse=True):  # more pointers, higher group
            new = groups.move(moved[old, count], old, upper[old])
            upper[new], upper[old] = upper[old], new
        group = below[group]

    place = [0] * len(members)  # where the next member of each group goes
    total = 0
    for group in reversed(order):
        place[group] = total
        total += len(members[group])
    array = [-1] * len(text)
    array[0] = len(text) - 1
    written = bytearray(len(text))
    written[-1] = 1
    for rank in range(len(text)):
        i = array[rank] - 1
        while i >= 0 and not written[i]:
            group = of[i]
            array[place[group]] = i
            place[group] += 1
            written[i] = 1
            i = smaller[i]
    return array
