"""Signature tree over shingle sets: finds all pairs of a given Jaccard similarity that join components.

A leaf is one set with a bitmap of its hashes.  An inner node holds the OR of its children's bitmaps, the
range of their sizes, and the most hashes that any of them has beyond its set bits.  Two nodes can only hold
a linked pair if their sizes fit and their common bits, plus those extra hashes, reach the overlap that the
similarity asks for; all other node pairs are cut off without a look at their sets.
"""

import numpy as np

FANOUT = 8
PAIRS_AT_ONCE = 8192


class Groups:
    """Union-find over 0..n-1."""

    def __init__(self, labels: np.ndarray):
        self.parent = labels.copy()

    def find(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return int(x)

    def join(self, a: int, b: int) -> None:
        self.parent[max(a, b)] = min(a, b)

    def roots(self) -> np.ndarray:
        while True:
            up = self.parent[self.parent]
            if (up == self.parent).all():
                return up
            self.parent = up


class Level:
    """Nodes of one height: bitmaps, size range, greatest excess, and the first and last leaf of each."""

    def __init__(self, bits, low, high, excess, first, last):
        self.bits, self.low, self.high, self.excess, self.first, self.last = bits, low, high, excess, first, last

    def parents(self) -> "Level":
        at = np.arange(0, len(self.low), FANOUT)
        return Level(
            np.bitwise_or.reduceat(self.bits, at),
            np.minimum.reduceat(self.low, at),
            np.maximum.reduceat(self.high, at),
            np.maximum.reduceat(self.excess, at),
            self.first[at],
            self.last[np.minimum(at + FANOUT, len(self.last)) - 1],
        )

    def may_link(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Pairs of nodes whose greatest possible overlap reaches the similarity."""
        fits = (100 * self.high[a] >= percent * self.low[b]) & (100 * self.high[b] >= percent * self.low[a])
        a, b = a[fits], b[fits]
        common = np.bitwise_count(self.bits[a] & self.bits[b]).sum(1, dtype=np.int64)
        overlap = common + np.minimum(self.excess[a], self.excess[b])
        fits[fits] = (100 + percent) * overlap >= percent * (self.low[a] + self.low[b])
        return fits


def _leaves(sets: list[np.ndarray]) -> Level:
    sizes = np.array([len(s) for s in sets], np.int64)
    width = int(min(max(8, np.ceil(np.log2(4 * sizes.mean() + 1))), 16))
    owner = np.repeat(np.arange(len(sets)), sizes)
    flags = np.zeros((len(sets), 1 << width), bool)
    flags[owner, np.concatenate(sets) >> np.uint64(64 - width)] = True
    bits = np.packbits(flags, axis=1).view(np.uint64)
    at = np.arange(len(sets))
    return Level(bits, sizes, sizes, sizes - flags.sum(1), at, at)


def links(sets: list[np.ndarray], percent: int, labels: np.ndarray | None = None, within: np.ndarray | None = None, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs (i, j) with 100 * intersection >= percent * union, enough to connect all sets that such pairs connect.

    sets: sorted distinct hashes, none empty; put similar sets side by side.  labels: sets with one label are
    connected already.  within: only pairs of one value are looked at; ascending.  side: only pairs of two
    different values are looked at.
    """
    found: list[tuple[int, int]] = []
    if len(sets) < 2:
        return found
    within = np.zeros(len(sets), np.int64) if within is None else within
    first = np.arange(len(sets)) if labels is None else np.unique(labels, return_index=True)[1][np.unique(labels, return_inverse=True)[1]]
    groups = Groups(first)
    levels = [_leaves(sets)]
    while len(levels[-1].low) > 1:
        levels.append(levels[-1].parents())
    work = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while work:
        height, a, b = work.pop()
        level = levels[height]
        roots = groups.roots()
        low, high = np.minimum.reduceat(roots, level.first), np.maximum.reduceat(roots, level.first)
        open_ = (np.minimum(low[a], low[b]) != np.maximum(high[a], high[b])) & (within[level.last[a]] >= within[level.first[b]])
        a, b = a[open_], b[open_]
        fits = level.may_link(a, b, percent) | ((a == b) & (height > 0))
        a, b = a[fits], b[fits]
        if height:
            below = len(levels[height - 1].low)
            x = (a[:, None] * FANOUT + np.repeat(np.arange(FANOUT), FANOUT)).ravel()
            y = (b[:, None] * FANOUT + np.tile(np.arange(FANOUT), FANOUT)).ravel()
            good = (x < below) & (y < below) & ((x <= y) if height > 1 else (x < y))
            x, y = x[good], y[good]
            order = np.argsort(y - x, kind="stable")[::-1]  # near nodes are taken last, and so looked at first
            x, y = x[order], y[order]
            work += [(height - 1, x[k : k + PAIRS_AT_ONCE], y[k : k + PAIRS_AT_ONCE]) for k in range(0, len(x), PAIRS_AT_ONCE)]
            continue
        if side is not None:
            a, b = a[side[a] != side[b]], b[side[a] != side[b]]
        for i, j in zip(a.tolist(), b.tolist()):
            p, q = groups.find(i), groups.find(j)
            if p != q and within[i] == within[j]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                    groups.join(p, q)
                    found.append((i, j))
    return found
