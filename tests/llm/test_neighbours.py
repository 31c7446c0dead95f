"""Recall against all distances; exact scores, ties and odd vectors."""

import math

import numpy as np

from tidygrid.llm import neighbours
from tidygrid.llm.neighbours import build_index, nearest_vectors, search_index


def test_recall_and_scores(spark):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(3000, 16)).round(3).tolist()
    rows += [rows[0]] * 30
    odd = [None, [0.0] * 16, [math.nan] * 16, [None] + [1.0] * 15, [], [1.0, 2.0], [1.0, 4.0]]
    ids = rng.permutation(len(rows) + len(odd)).tolist()
    table = spark.createDataFrame(list(zip(ids, rows + odd)), "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_vectors(table, table.where("vec_id % 10 = 0 or size(embedding) = 2")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    vectors, ids = np.array(rows), np.array(ids)
    hits = total = 0
    for q in np.flatnonzero(ids[:len(rows)] % 10 == 0):
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        order = [i for i in np.lexsort([ids[:len(rows)], far]) if i != q][:10]
        found = sorted(got.pop(ids[q]))
        assert [r for r, _, _ in found] == list(range(1, 11))
        at = {ids[i]: far[i] for i in range(len(rows))}
        assert all(math.isclose(s, at[v], abs_tol=1e-12) for _, v, s in found)
        hits, total = hits + len({v for _, v, _ in found} & set(ids[order].tolist())), total + 10
    assert hits >= 0.95 * total
    a, b = ids[-2:].tolist()
    assert got == {a: [(1, b, 2.0)], b: [(1, a, 2.0)]}


def test_long_vectors_close_together(spark):
    rng = np.random.default_rng(6)
    vectors = 100 + rng.normal(size=(200, 16)) * 0.05
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in nearest_vectors(table, table.where("vec_id < 50")).collect()}
    far = ((vectors[:50, None] - vectors) ** 2).sum(2)
    want = {(q, int(v)) for q in range(50) for v in [v for v in np.argsort(far[q]) if v != q][:10]}
    assert len(got & want) >= 0.99 * len(want)


def test_shards_are_dealt_by_number(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 50)
    rows = np.random.default_rng(7).normal(size=(400, 4)).tolist()
    table = spark.createDataFrame(list(enumerate(rows)), "id long, vector array<double>")
    found = search_index(build_index(table, 3), table.where("id < 20"), 3)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert any("Join Inner" in line and "shard#" in line for line in plan.splitlines())
    got = {(r.query_id, r.vec_id) for r in found.collect()}
    far = ((np.array(rows)[:20, None] - np.array(rows)) ** 2).sum(2)
    assert got == {(q, int(v)) for q in range(20) for v in np.argsort(far[q])[1:4]}


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors(table, table).count() == 0
