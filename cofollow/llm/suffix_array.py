"""Suffix arrays of many strings at once, by groups of Lyndon prefixes.

Suffixes start out grouped by their first symbol. Groups are taken from the highest down.
Each member points to the nearest suffix before it that stands in a lower group, and that
suffix grows by the group's prefix, once for each member that points to it; suffixes that
grew alike leave their group together and stand right above it. In the end a group holds
the suffixes that share their longest Lyndon prefix. Going up again, each group is put in
order by what follows that prefix, which is smaller and so already ordered. No suffix is
ever renamed, and every symbol is handled a constant number of times.

Strings are independent, so each step handles one group of every string by whole-array
operations.
"""

from __future__ import annotations

import numpy as np


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, one range after the other."""
    sizes = ends - starts
    firsts = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - firsts, sizes)


class SuffixGroups:
    """Suffixes of strings that are joined into ``symbols``, each closed by a 0.

    Other symbols are positive. ``symbols`` begins with a 0 of its own, so that every string
    has one on either side. After :meth:`sort`, ``order`` lists the suffixes of the first
    string in ascending order, then those of the second, and so on.
    """

    def __init__(self, symbols: np.ndarray):
        self.ends = np.flatnonzero(symbols == 0)
        string = np.cumsum(symbols == 0)
        real = np.flatnonzero(symbols)
        self.order = real[np.lexsort((symbols[real], string[real]))]
        self.place = np.full(len(symbols), -1)
        self.place[self.order] = np.arange(len(real))
        keys = string[self.order] * (int(symbols.max()) + 1) + symbols[self.order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        self.size = np.zeros(len(real) + 1, np.int64)
        self.size[first] = np.diff(first, append=len(real))
        #: The first place of each suffix's group, which names the group; -1 for the closing 0.
        self.group = np.full(len(symbols), -1)
        self.group[self.order] = np.repeat(first, self.size[first])
        self.before = np.arange(len(symbols)) - 1
        self.span = np.ones(len(symbols), np.int64)
        self._leaving = np.zeros(len(real), bool)
        lengths = np.diff(self.ends) - 1
        self.stops = np.cumsum(lengths)
        self.bases = self.stops - lengths

    def sort(self) -> np.ndarray:
        """Build the groups, order them, and return ``order``."""
        top, base = self.stops.copy(), self.bases
        while True:
            alive = top > base
            if not alive.any():
                break
            top, base = top[alive], base[alive]
            start = self.group[self.order[top - 1]]
            self._grow(self.order[ranges(start, top)])
            top = start
        self._order_groups()
        return self.order

    def _smaller_before(self, members: np.ndarray) -> np.ndarray:
        """The nearest suffix before each member that stands in a lower group."""
        group, before = self.group, self.before
        at, todo = members - 1, np.arange(len(members))
        while len(todo):
            todo = todo[group[at[todo]] >= group[members[todo]]]
            at[todo] = before[at[todo]]
            before[members[todo]] = at[todo]
        return at

    def _grow(self, members: np.ndarray) -> None:
        """Let the groups of one step extend the suffixes that their members point to."""
        before = self._smaller_before(members)
        self.before[members] = before
        inside = self.group[before] >= 0
        grown, one, times = np.unique(before[inside], return_index=True, return_counts=True)
        if not len(grown):
            return
        self.span[grown] += times * self.span[members[inside][one]]
        group = self.group[grown]
        turn = np.lexsort((times, group))
        grown, times, group = grown[turn], times[turn], group[turn]

        new = np.flatnonzero(np.diff(group, prepend=-1))
        counts = np.diff(new, append=len(group))
        low = group[new] + self.size[group[new]] - counts
        places = ranges(low, low + counts)
        low = np.repeat(low, counts)
        # Those that leave take the group's last places; who stood there moves into the gaps.
        old = self.place[grown]
        self._leaving[old] = True
        stay = self.order[places[~self._leaving[places]]]
        self._leaving[old] = False
        gaps = old[old < low]
        self.order[gaps], self.place[stay] = stay, gaps
        self.order[places], self.place[grown] = grown, places

        self.size[group[new]] -= counts
        split = np.flatnonzero((np.diff(group, prepend=-1) != 0) | (np.diff(times, prepend=-1) != 0))
        sizes = np.diff(split, append=len(group))
        self.size[places[split]] = sizes
        self.group[grown] = np.repeat(places[split], sizes)

    def _order_groups(self) -> None:
        """Put the suffixes of each group in order, from the lowest group up."""
        rank = self.group.copy()
        first = np.unique(self.group[self.order])
        first = first[self.size[first] > 1]
        string = np.searchsorted(self.stops, first, side="right")
        turn = np.arange(len(first)) - np.searchsorted(string, string)
        by_turn = np.argsort(turn, kind="stable")
        for groups in np.split(first[by_turn], np.flatnonzero(np.diff(turn[by_turn])) + 1) if len(first) else ():
            places = ranges(groups, groups + self.size[groups])
            members = self.order[places]
            own = self.group[members]
            # A prefix may repeat; with fewer repeats, what is smaller comes sooner.
            rest, repeats = members + self.span[members], np.zeros(len(members), np.int64)
            todo = np.flatnonzero(self.group[rest] == own)
            while len(todo):
                repeats[todo] += 1
                rest[todo] += self.span[rest[todo]]
                todo = todo[self.group[rest[todo]] == own[todo]]
            members = members[np.lexsort((rank[rest], repeats, own))]
            self.order[places] = members
            rank[members] = places


def repeated_windows(contexts: list[list[bytes]], width: int) -> list[list[np.ndarray]]:
    """For each context of each group, which of its windows stand elsewhere in the group.

    A mask has one entry for each start of a window of ``width`` bytes in its context.
    """
    flat = [c for group in contexts for c in group]
    last = np.zeros(len(flat), np.uint16)
    last[np.cumsum([len(g) for g in contexts]) - 1] = 1
    lengths = np.array([len(c) for c in flat])
    starts = 1 + np.cumsum(lengths + 1) - lengths - 1
    symbols = np.zeros(lengths.sum() + len(flat) + 1, np.uint16)
    inside = ranges(starts, starts + lengths)
    symbols[inside] = np.frombuffer(b"".join(flat), np.uint8).astype(np.uint16) + 2
    symbols[starts + lengths] = 1 - last
    order = SuffixGroups(symbols).sort()

    whole = np.zeros(len(symbols), bool)
    whole[ranges(starts, starts + np.maximum(lengths - width + 1, 0))] = True
    order = order[whole[order]]
    string = np.cumsum(symbols == 0)
    views = np.lib.stride_tricks.sliding_window_view(symbols, width)
    repeated = np.zeros(len(symbols), bool)
    for at in range(0, len(order) - 1, 1 << 14):
        a, b = order[at : at + (1 << 14)], order[at + 1 : at + 1 + (1 << 14)]
        a = a[: len(b)]
        same = (string[a] == string[b]) & (views[a] == views[b]).all(axis=1)
        repeated[a[same]] = repeated[b[same]] = True
    masks = iter(repeated[s : s + max(0, n - width + 1)] for s, n in zip(starts, lengths))
    return [[next(masks) for _ in group] for group in contexts]
