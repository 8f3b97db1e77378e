"""Linking similar sets through a prefix tree of their ordered elements."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Cells of the table that says which elements each walking set has, and elements looked up at once.
CELLS = 4 << 20


def least_overlap(size: int) -> int:
    """How many elements a set of this size shares with any set it is linked to, at least."""
    return -(-3 * size // 4)


def linked(overlap: np.ndarray, size: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the overlap is at least three quarters of the union."""
    return 7 * overlap >= 3 * (size + other)


class Groups:
    """Disjoint groups of numbered things."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, x: int, y: int) -> bool:
        """Put both in one group; false if they were in one already."""
        x, y = self.find(x), self.find(y)
        self.parent[y] = x
        return x != y

    def labels(self) -> np.ndarray:
        """One number for each thing, equal within a group."""
        labels = np.array(self.parent, np.int64)
        while (labels != (above := labels[labels])).any():
            labels = above
        return labels


@dataclass
class PrefixTree:
    """Branches, outermost first; each is a run of elements that the sets below it share.

    ``members`` are sorted, so the sets below a branch are those from ``low`` to ``high``; the
    first ``ends`` of them have no further elements. A branch's run is ``length`` elements from
    ``start``, its next branches are ``inner`` ones from ``first``. ``rest`` is the most elements
    any set has further down, ``smallest`` the least size of a set.
    """

    members: np.ndarray
    elements: np.ndarray
    outermost: int
    low: np.ndarray
    high: np.ndarray
    ends: np.ndarray
    start: np.ndarray
    length: np.ndarray
    first: np.ndarray
    inner: np.ndarray
    rest: np.ndarray
    smallest: np.ndarray

    @classmethod
    def of(cls, sets: list[np.ndarray], sizes: np.ndarray, members: list[int]) -> PrefixTree:
        members = sorted(members, key=lambda x: sets[x].astype(">u4").tobytes())
        lengths, sizes = np.array([len(sets[x]) for x in members]), sizes[members]
        shared = np.zeros(len(members), np.int64)  # with the next set, from the start
        for i, (x, y) in enumerate(zip(members[:-1], members[1:], strict=True)):
            n = min(len(sets[x]), len(sets[y]))
            same = sets[x][:n] == sets[y][:n]
            shared[i] = n if same.all() else int(same.argmin())

        def split(low: int, high: int, depth: int) -> list[tuple[int, int, int]]:
            cuts = [low, *(np.flatnonzero(shared[low : high - 1] == depth) + low + 1).tolist(), high]
            return [(a, b, depth) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

        branches = split(0, len(members), 0)
        outermost, runs, rows, start = len(branches), [], [], 0
        for low, high, depth in branches:  # grows as it goes
            end = int(shared[low : high - 1].min()) if high - low > 1 else int(lengths[low])
            ends = int((lengths[low:high] == end).sum())
            first = len(branches)
            if low + ends < high:
                branches += split(low + ends, high, end)
            runs.append(sets[members[low]][depth:end])
            rest, smallest = lengths[low:high].max() - end, sizes[low:high].min()
            rows.append((low, high, ends, start, end - depth, first, len(branches) - first, rest, smallest))
            start += end - depth
        return cls(np.array(members), np.concatenate(runs), outermost, *np.array(rows, np.int64).T)

    def in_one_group(self, labels: np.ndarray) -> np.ndarray:
        """Whether all sets below each branch have one label."""
        mine = labels[self.members]
        changes = np.r_[0, np.cumsum(mine[1:] != mine[:-1])]
        return changes[self.low] == changes[self.high - 1]


def spans(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of several spans, each with the number of its span."""
    which = np.repeat(np.arange(len(counts)), counts)
    return which, np.arange(len(which)) + (starts - np.cumsum(counts) + counts)[which]


def _together(walkers: list[int], lengths: np.ndarray, reach: np.ndarray) -> Iterator[list[int]]:
    """Cut the walking sets into lots: one, two, four and so on, as far as their tables allow.

    The first few connect most of a large family, so that later lots skip it. ``reach`` is how
    many sets each walker may meet.
    """
    low, most = 0, 1
    while low < len(walkers):
        held = np.cumsum(lengths[walkers[low : low + most]])
        cells = np.maximum(held * np.arange(1, len(held) + 1), np.cumsum(reach[low : low + most]))
        n = max(1, int(np.searchsorted(cells, CELLS, side="right")))
        yield walkers[low : low + n]
        low, most = low + n, 2 * most


def link_sets(sets: list[np.ndarray], sizes: list[int], here: list[int], there: list[int]) -> list[tuple[int, int]]:
    """Links that connect all linked pairs between the sets ``here`` and ``there``.

    Each set is an array of distinct elements in one global order; ``sizes`` may count further
    elements that no other set has. Pairs that earlier links connect already are left out.
    """
    if not here or not there:
        return []
    sizes, lengths = np.array(sizes, np.int64), np.array([len(s) for s in sets])
    names, elements = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(elements.astype(np.uint32), np.cumsum(lengths)[:-1])
    tree, groups, links = PrefixTree.of(sets, sizes, here), Groups(len(sets)), []

    # outermost branches by the elements of which a linked set must share one
    branch_of = np.repeat(np.arange(tree.outermost), (tree.high - tree.low)[: tree.outermost])
    which, deciding = _deciding(sets, sizes, tree.members)
    starts = np.unique(deciding * tree.outermost + branch_of[which])
    start_elements, start_branches = starts // tree.outermost, starts % tree.outermost
    which, deciding = _deciding(sets, sizes, np.array(there))
    below = np.r_[0, np.cumsum((tree.high - tree.low)[start_branches])]
    met = below[np.searchsorted(start_elements, deciding, side="right")] - below[np.searchsorted(start_elements, deciding)]
    reach = np.minimum(np.bincount(which, met, len(there)), len(here))

    column = np.zeros(len(names), np.int64)
    labels = groups.labels()
    settled = tree.in_one_group(labels)
    for lot in _together(there, lengths, reach):
        x = np.array(lot)
        owner, held = np.repeat(np.arange(len(lot)), lengths[x]), np.concatenate([sets[i] for i in lot])
        known = np.unique(held)
        column[known] = np.arange(1, len(known) + 1)
        has = np.zeros((len(lot), len(known) + 1), bool)
        has[owner, column[held]] = True
        columns = column[tree.elements]
        column[known] = 0

        which, deciding = _deciding(sets, sizes, x)
        begin = np.searchsorted(start_elements, deciding)
        pair, where = spans(begin, np.searchsorted(start_elements, deciding, side="right") - begin)
        walks = np.unique(which[pair] * tree.outermost + start_branches[where])
        walker, at = walks // tree.outermost, walks % tree.outermost
        overlap = np.zeros(len(at), np.int64)
        found = False
        while len(at):
            keep = ~(settled[at] & (labels[tree.members[tree.low[at]]] == labels[x[walker]]))
            walker, at, overlap = walker[keep], at[keep], overlap[keep]
            overlap = overlap + _shared(has, columns, tree, walker, at)
            keep = linked(overlap + tree.rest[at], sizes[x[walker]], tree.smallest[at])
            walker, at, overlap = walker[keep], at[keep], overlap[keep]
            pair, where = spans(tree.low[at], tree.ends[at])
            a, b = tree.members[where], x[walker[pair]]
            near = linked(overlap[pair], sizes[a], sizes[b]) & (labels[a] != labels[b])
            new = [link for link in zip(a[near].tolist(), b[near].tolist(), strict=True) if groups.join(*link)]
            links += new
            found |= bool(new)
            pair, where = spans(tree.first[at], tree.inner[at])
            walker, at, overlap = walker[pair], where, overlap[pair]
        if found:
            labels = groups.labels()
            settled = tree.in_one_group(labels)
    return links


def _shared(has: np.ndarray, columns: np.ndarray, tree: PrefixTree, walker: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many elements of its branch each walker has."""
    out, lengths = np.zeros(len(at), np.int64), tree.length[at]
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // CELLS)) + 1
    for low, high in zip([0, *cuts], [*cuts, len(at)], strict=True):
        pair, where = spans(tree.start[at[low:high]], lengths[low:high])
        hits = has.ravel()[(walker[low:high] * has.shape[1])[pair] + columns[where]]
        out[low:high] = np.bincount(pair[hits], minlength=high - low)
    return out


def _deciding(sets: list[np.ndarray], sizes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last elements of each chosen set, of which any linked set has at least one, with the set's position."""
    last = [sets[x][least_overlap(int(sizes[x])) - 1 :] for x in chosen]
    return np.repeat(np.arange(len(last)), [len(e) for e in last]), np.concatenate(last).astype(np.int64)
