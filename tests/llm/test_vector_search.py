"""Range search on a pruned graph, compared with all products."""

import numpy as np

from convorec.llm.vector_graph import range_search, robust_prune


def _graph(vectors):
    """Neighbours in both directions, as bounds and one flat array."""
    near = [set() for _ in vectors]
    for i, own in enumerate(robust_prune(vectors, degree=24, slack=1.2)):
        for j in map(int, own):
            near[i].add(j)
            near[j].add(i)
    lists = [np.array(sorted(own), dtype=np.int64) for own in near]
    return np.concatenate(([0], np.cumsum([len(own) for own in lists]))), np.concatenate(lists)


def _pairs(vectors):
    query, found = range_search(vectors, *_graph(vectors), threshold=0.9, beam=24)
    pairs = list(zip(query.tolist(), found.tolist(), strict=True))
    assert len(pairs) == len(set(pairs))
    return set(pairs)


def test_finds_a_large_group_and_single_vectors():
    random = np.random.default_rng(3)
    group = random.normal(size=64) + 0.2 * random.normal(size=(300, 64))
    vectors = np.concatenate((group, random.normal(size=(400, 64))))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    exact = set(zip(*(x.tolist() for x in np.nonzero(vectors @ vectors.T >= 0.9)), strict=True))
    found = _pairs(vectors)
    assert found <= exact
    assert len(found) >= 0.99 * len(exact)


def test_one_vector_finds_itself():
    assert _pairs(np.ones((1, 4)) / 2) == {(0, 0)}
