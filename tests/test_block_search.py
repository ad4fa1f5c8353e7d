"""Block products of the exact search: right hits, ties by seq, and few copies of each row."""

import numpy as np
import pyarrow as pa

from convorec.operators import search


def _table(vectors, **columns):
    flat = pa.array(vectors.astype(np.float32).ravel())
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    return pa.table({**columns, "embedding": pa.ListArray.from_arrays(pa.array(offsets), flat)})


def test_block_pair_matches_all_products():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    # Equal vectors, and some that differ from them by less than single precision resolves in a product.
    vectors[1000:1100] = vectors[0]
    vectors[1100:1200] = vectors[0] + rng.normal(size=(100, 64)) * 1e-6
    vectors = vectors.astype(np.float32).astype(np.float64)
    seqs, queries = rng.permutation(3000), vectors[:700]
    k = rng.integers(1, 16, size=700)
    got = search.block_pair(_table(queries, qid=[f"q{i}" for i in range(700)], k=k),
                            _table(vectors, seq=seqs, user_id=[f"u{s}" for s in seqs]), 15).to_pylist()
    want = []
    for i, q in enumerate(queries):
        similarity = np.einsum("ij,ij->i", np.repeat(q[None], 3000, axis=0), vectors)
        want += [(f"q{i}", seqs[j], f"u{seqs[j]}", similarity[j]) for j in np.lexsort((seqs, -similarity))[: k[i]]]
    assert [(r["qid"], r["hit_seq"], r["hit_user_id"], r["similarity"]) for r in got] == want


def test_large_inputs_are_copied_few_times():
    query_blocks, vector_blocks = search.block_counts(1_300_000, 7_200_000, 12)
    assert query_blocks * 7_200_000 + vector_blocks * 1_300_000 < 200_000_000
    assert query_blocks * vector_blocks >= 2 * 12


def test_small_inputs_need_no_empty_blocks():
    assert search.block_counts(0, 0, 12) == (1, 1) == search.block_counts(100, 200, 12)
