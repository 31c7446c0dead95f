"""Fingerprints and components against a pairwise comparison."""

import random

from xxhash import xxh64_intdigest

from tidygrid.llm.simhash import drop_near_duplicates, near_duplicates


def plain_print(text, k=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits):
    group = {p: {p} for p in set(prints)}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= max_bits and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[b]:
                    group[p] = group[a]
    return group


def test_components_equal_a_pairwise_comparison(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["Éa", "ß"]
    texts = [None, "", " \t", "One", "one", "two words"]
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.choice([5, 80, 400]))
        for _ in range(6):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rows = [(i + 1, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[7:9], "doc_id long, text string, fingerprint string")
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows) + 2
    prints = {i: plain_print(t) for i, t, _ in rows}
    group = plain_components(prints.values(), 2)
    first = {id(g): min(i for i, p in prints.items() if p in g) for g in group.values()}
    for r in got:
        assert r.fingerprint % 2**64 == prints[r.doc_id]
        assert r.component_id == first[id(group[prints[r.doc_id]])]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(first.values()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0
    assert drop_near_duplicates(docs).count() == 0
