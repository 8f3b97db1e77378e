"""Links between sets, against comparing every pair."""

from __future__ import annotations

import numpy as np
import pytest

from seedling.llm import prefix_tree
from seedling.llm.prefix_tree import Groups, least_overlap, link_sets


def _components(n: int, links: list[tuple[int, int]]) -> list[int]:
    groups = Groups(n)
    for link in links:
        groups.join(*link)
    return groups.labels().tolist()


def _same_partition(a: list[int], b: list[int]) -> bool:
    return len(set(zip(a, b, strict=True))) == len(set(a)) == len(set(b))


@pytest.mark.parametrize("cells", [50, prefix_tree.CELLS])
def test_links_connect_all_similar_sets(monkeypatch, cells):
    """Small tables force many lots; families of edited copies give deep trees, ties and equal sets."""
    monkeypatch.setattr(prefix_tree, "CELLS", cells)
    for seed in range(60):
        random = np.random.default_rng(seed)
        universe, n = int(random.choice([12, 60, 300])), int(random.integers(2, 50))
        names = random.permutation(universe).astype(np.uint64) << np.uint64(40)
        families = [set(random.integers(0, universe, random.integers(1, 40)).tolist()) for _ in range(3)]
        members, sizes = [], []
        for _ in range(n):
            edits = set(random.integers(0, universe, random.integers(0, 6)).tolist())
            members.append(families[random.integers(3)] ^ edits or {0})
            alone = int(random.integers(0, 3))  # elements that no other set has
            sizes.append(len(members[-1]) + (alone if len(members[-1]) >= least_overlap(len(members[-1]) + alone) else 0))
        half = n // 2
        here, there = (list(range(n)),) * 2 if seed % 2 else (list(range(half)), list(range(half, n)))

        def similar(a: int, b: int) -> bool:
            overlap = len(members[a] & members[b])
            return 4 * overlap >= 3 * (sizes[a] + sizes[b] - overlap)

        links = link_sets([names[sorted(m)] for m in members], sizes, here, there)
        assert all(similar(*link) for link in links)
        every = [(a, b) for a in here for b in there if a != b and similar(a, b)]
        assert _same_partition(_components(n, links), _components(n, every))
