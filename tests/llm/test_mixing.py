"""Targets against a plain filling of sources, and the mix against its targets."""

from collections import defaultdict

from tidygrid.llm.mixing import mix, mixed_documents


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    left, full = float(sum(sizes.values())), {}
    while True:
        rest = {s: w for s, w in weight.items() if s not in full}
        level = left / sum(rest.values()) if rest else 0
        over = [s for s in rest if rest[s] * level > 3 * sizes[s]]
        if not over:
            return full | {s: w * level for s, w in rest.items()}
        for s in over:
            full[s] = 3.0 * sizes[s]
            left -= full[s]


def test_mix_meets_targets(spark):
    counts = {"a": 3, "b": 400, "Z": 900, "é": 30, None: 5, "": 60, "void": 1}
    rows, i = [], 0
    for source, n in counts.items():
        for k in range(n):
            rows.append((i, None if source == "void" else "word\x0b" * (1 + k * 7 % 50), source, 1))
            i += 1
    rows += rows[:2] + [(None, "x y", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    whole, pieces = mix(docs, block_words=64)
    got = whole.collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    want = plain_targets(sizes)
    for r in got:
        assert abs(r.target - want[r.source]) < 1e-6 * (1 + want[r.source])
        assert r.source_size == sizes[r.source] and 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    for source, n in taken.items():
        assert abs(n - want[source]) <= 1
    assert sorted(got, key=str) == sorted(mix(docs.repartition(5), block_words=64)[0].collect(), key=str)
    first = [r.doc_id for r in pieces.orderBy("slot", "from").collect()]
    assert len(set(first[:len(first) // 4])) > 50
    repeated = mixed_documents(docs, block_words=64)
    assert repeated.columns == docs.columns
    by_source = defaultdict(int)
    for r in repeated.collect():
        by_source[r.source] += len((r.text or "").split())
    assert all(abs(by_source[s] - want[s]) <= 100 for s in want)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix(docs)[0].count() == 0 and mixed_documents(docs).count() == 0
