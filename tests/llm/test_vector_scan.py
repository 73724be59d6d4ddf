"""The partial-distance scan against whole distances, for spread and clustered vectors."""

import numpy as np
import pytest

from sentikit.llm.vector_search import scan


@pytest.mark.parametrize("clusters", [1, 40])
def test_scan_finds_the_nearest(clusters):
    random = np.random.default_rng(5)
    centres = 20 * random.standard_normal((clusters, 65))
    vectors = centres[np.arange(800) % clusters] + random.standard_normal((800, 65))
    queries = vectors[:50] + 0.1 * random.standard_normal((50, 65))
    query, vector = scan(queries, vectors, k=5)
    whole = ((queries[:, None] - vectors) ** 2).sum(axis=2)
    nearest = {(q, v) for q, row in enumerate(np.argsort(whole, axis=1)[:, :5]) for v in row}
    found = set(zip(query.tolist(), vector.tolist()))
    assert len(nearest & found) >= 0.95 * len(nearest)
    assert len(found) < whole.size / 10


def test_fewer_vectors_than_asked_for_are_all_kept():
    random = np.random.default_rng(5)
    query, _ = scan(random.standard_normal((3, 20)), random.standard_normal((4, 20)), k=5)
    assert len(query) == 12
