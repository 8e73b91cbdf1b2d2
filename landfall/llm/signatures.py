"""Signature trees: find all pairs of similar token sets among a few thousand without comparing them all.

A leaf is a set with a bitmap of its tokens.  A node above holds the OR of its children's bitmaps and the range
of their sizes, which bound how much any set below it can share with any set below another node.  The
search walks down two nodes at a time and leaves out pairs of nodes that can't hold a similar pair.
"""

from __future__ import annotations

import numpy as np

BITS = 4096
FANOUT = 8
#: Pairs compared before sets found connected meanwhile are left out.
BATCH = 512
_CHUNK = 1 << 15


def bitmap(tokens: np.ndarray) -> np.ndarray:
    """A token set's bitmap, as 64-bit words."""
    bits = np.zeros(BITS, dtype=bool)
    bits[(tokens % np.uint64(BITS)).astype(np.int64)] = True
    return np.packbits(bits).view(np.uint64)


class Components:
    """Which sets are connected so far: every set's ``label`` is the position of its component's first set."""

    def __init__(self, size: int):
        self.label = np.arange(size)

    def join(self, a: int, b: int) -> None:
        low, high = sorted((self.label[a], self.label[b]))
        if low != high:
            self.label[self.label == high] = low


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    if len(a) > len(b):
        a, b = b, a
    places = np.searchsorted(b, a)
    places[places == len(b)] = 0
    return int(np.count_nonzero(b[places] == a))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted token sets share at least ``percent`` of their union."""
    shared = _overlap(a, b)
    return 100 * shared >= percent * (len(a) + len(b) - shared)


class _Level:
    def __init__(self, bits: np.ndarray, least: np.ndarray, most: np.ndarray, spare: np.ndarray):
        self.bits, self.least, self.most, self.spare = bits, least, most, spare

    def above(self) -> _Level:
        starts = np.arange(0, len(self.least), FANOUT)
        return _Level(np.bitwise_or.reduceat(self.bits, starts), np.minimum.reduceat(self.least, starts),
                      np.maximum.reduceat(self.most, starts), np.maximum.reduceat(self.spare, starts))

    def possible(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Which node pairs may hold sets that share ``percent`` of their union."""
        # Sizes first: the smaller set must have at least ``percent`` of the larger one's tokens.
        keep = (100 * self.most[a] >= percent * self.least[b]) & (100 * self.most[b] >= percent * self.least[a])
        a, b = a[keep], b[keep]
        out = np.flatnonzero(keep)
        fits = np.empty(len(a), dtype=bool)
        for k in range(0, len(a), _CHUNK):
            x, y = a[k : k + _CHUNK], b[k : k + _CHUNK]
            # Tokens that fall on one bit are counted once; ``spare`` is how many more there may be.
            most = np.bitwise_count(self.bits[x] & self.bits[y]).sum(axis=1, dtype=np.int64) + np.minimum(self.spare[x], self.spare[y])
            fits[k : k + _CHUNK] = (100 + percent) * most >= percent * (self.least[x] + self.least[y])
        return out[fits]


def connect_similar(sets: list[np.ndarray], percent: int, visitors: int = 0) -> np.ndarray:
    """Label the connected components of ``sets`` (sorted unique hashes), linking pairs at ``percent`` Jaccard similarity.

    Returns for every set the position of the first set of its component.  Pairs already connected through others
    aren't compared.  With ``visitors``, only pairs of one of the first ``visitors`` sets and one of the others
    are of interest.  Empty sets are linked with nothing.
    """
    found = Components(len(sets))
    # Similar sets tend to have the same smallest hash, so they become neighbours in the tree.
    order = np.array(sorted(range(len(sets)), key=lambda k: (int(sets[k][0]), len(sets[k])) if len(sets[k]) else (-1, 0)))
    order = order[[len(sets[k]) > 0 for k in order]] if len(order) else order
    if len(order) < 2:
        return found.label
    guest = order < visitors

    def compare(a: int, b: int) -> None:
        a, b = order[a], order[b]
        if found.label[a] != found.label[b] and similar(sets[a], sets[b], percent):
            found.join(a, b)

    for k in range(1, len(order)):
        if not visitors or guest[k] != guest[k - 1]:
            compare(k - 1, k)
    if len(order) == 2:
        return found.label
    bits = np.stack([bitmap(sets[k]) for k in order])
    sizes = np.array([len(sets[k]) for k in order])
    levels = [_Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64))]
    while len(levels[-1].least) > FANOUT:
        levels.append(levels[-1].above())

    def descend(depth: int, a: np.ndarray, b: np.ndarray) -> None:
        labels = found.label[order]
        if depth:
            starts = np.arange(0, len(order), FANOUT**depth)
            low, high = np.minimum.reduceat(labels, starts), np.maximum.reduceat(labels, starts)
            open_pairs = ~((low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b]))
        else:
            open_pairs = labels[a] != labels[b]
            if visitors:
                open_pairs &= guest[a] != guest[b]
        a, b = a[open_pairs], b[open_pairs]
        fits = levels[depth].possible(a, b, percent)
        a, b = a[fits], b[fits]
        if not depth:
            while len(a):
                for x, y in zip(a[:BATCH].tolist(), b[:BATCH].tolist(), strict=True):
                    compare(x, y)
                a, b = a[BATCH:], b[BATCH:]
                apart = found.label[order[a]] != found.label[order[b]]
                a, b = a[apart], b[apart]
            return
        below, step = len(levels[depth - 1].least), np.arange(FANOUT)
        for k in range(0, len(a), _CHUNK // FANOUT):
            left = (a[k : k + _CHUNK // FANOUT, None, None] * FANOUT + step[None, :, None]) + np.zeros(FANOUT, dtype=np.int64)
            right = (b[k : k + _CHUNK // FANOUT, None, None] * FANOUT + step[None, None, :]) + np.zeros((FANOUT, 1), dtype=np.int64)
            left, right = left.ravel(), right.ravel()
            real = (left < below) & (right < below) & ((left < right) if depth == 1 else (left <= right))
            descend(depth - 1, left[real], right[real])

    top = len(levels[-1].least)
    a, b = np.triu_indices(top, k=0 if len(levels) > 1 else 1)
    descend(len(levels) - 1, a, b)
    return found.label
