"""Roots and proofs against a plain tree."""

import hashlib

import pytest

from tidygrid.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves):
    """(root, list of siblings per leaf) by hashing every three neighbours."""
    level, at, proofs = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for i, node in enumerate(at):
            first = node // 3 * 3
            proofs[i] += level[first:node] + level[node + 1:first + 3]
        at = [node // 3 for node in at]
        level = [h(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], proofs


def plain(rows):
    sources = {}
    for doc, text, source in sorted(rows, key=lambda r: (r[0] is not None, r[0], field(r[1]))):
        sources.setdefault(source, []).append((doc, h(field(doc), field(text))))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for _, leaf in sources[s]]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    return {(s, doc, leaf, trees[s][0], root, h(*trees[s][1][i], *above[k]))
            for k, s in enumerate(order) for i, (doc, leaf) in enumerate(sources[s])}


@pytest.mark.parametrize("run_levels", [6, 1])
def test_equals_a_plain_tree(spark, monkeypatch, run_levels):
    # Runs of one level make tall trees from few rows. Tasks read the setting when they are pickled by value.
    from pyspark.cloudpickle import cloudpickle
    cloudpickle.register_pickle_by_value(merkle)
    monkeypatch.setattr(merkle, "HEIGHT", run_levels)
    monkeypatch.setattr(merkle, "RUN", 3 ** run_levels)
    sizes = {"a": 1, "b": 2, "é": 3, "Z": 4, None: 28, "": 10, "big": 100, "c": 81}
    rows = [(i * 10 + k, None if i % 7 == 3 else f"é\n{i}" * (i % 5), s) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    docs = docs.withColumn("leaf", merkle.F.lit(1)).withColumn("root", merkle.F.lit(2))
    got = merkle.manifest(docs, ["doc_id", "text"], "source", "doc_id", keep=["source"])
    got = got.withColumn("sum", merkle.proof_digest(merkle.F.col("proof"))).withColumn("again", merkle.folded(merkle.F.col("leaf"), merkle.F.col("proof")))
    got = got.collect()
    assert len(got) == len(rows) and all(r.again == r.root for r in got)
    assert {(r.source, r.doc_id, r.leaf, r.subroot, r.root, r["sum"]) for r in got} == plain(rows)
    cloudpickle.unregister_pickle_by_value(merkle)


def test_odd_tables(spark):
    make = lambda rows: merkle.manifest(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["doc_id", "text"], "source", "doc_id").collect()
    assert make([]) == []
    one = make([(1, None, None)])[0]
    assert one.leaf == one.subroot == one.root == h("1:1", "-") and one.proof == []
    twice = make([(1, "x" * 3_000_000, "s")] * 2 + [(None, None, "s")])
    assert len(twice) == 3 and len({r.root for r in twice}) == 1
    changed = make([(1, "x" * 3_000_000, "s")] * 2 + [(None, "", "s")])
    assert changed[0].root != twice[0].root
