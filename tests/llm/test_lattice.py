"""Links and components of vectors against all cosines."""

import math

import numpy as np

from tidygrid.llm import lattice
from tidygrid.llm.graph import local_roots


def test_links_equal_all_cosines(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(150, 24))
    rows = [(b + rng.normal(size=24) * rng.choice([0.02, 0.1, 0.2])).tolist() for b in base for _ in range(4)]
    rows += [rows[0]] * 5 + [(2 * np.array(rows[1])).tolist()]
    odd = [None, [0.0] * 24, [math.nan] * 24, [math.inf] + [1.0] * 23, [None] + [1.0] * 23, [], [1.0, 2.0], [1.0, 2.0]]
    ids = rng.permutation(len(rows) + len(odd)).tolist()
    table = spark.createDataFrame(list(zip(ids, rows + odd)), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in lattice.near_vectors(table).collect()}
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    root = local_roots(len(rows), *np.nonzero(near))
    ids = np.array(ids)
    for i in range(len(rows)):
        r = got[ids[i]]
        assert r.n_links == near[i].sum() - 1
        assert r.component_id == ids[:len(rows)][root == root[i]].min() and r.kept == (r.component_id == r.vec_id)
    for i in ids[len(rows):-2].tolist():
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    assert got[ids[-1]].n_links == 1
    assert lattice.near_vectors(table.limit(0)).count() == 0
