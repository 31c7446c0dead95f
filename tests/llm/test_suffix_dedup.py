"""Removed bytes against a plain table of all strings."""

import random

import numpy as np
import pytest
from pyspark.cloudpickle import cloudpickle

from tidygrid.llm import suffix_dedup
from tidygrid.llm.suffix_dedup import PassageFinder, remove_repeats, repeated_strings


def plain(rows, length):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = True
            seen.add(data[i:i + length])
        out[doc] = bytes(np.frombuffer(data, np.uint8)[~gone])
    return out


def test_suffix_array_finds_repeated_strings():
    rng = random.Random(1)
    passages = ["".join(rng.choices("ab", k=rng.randrange(0, 40))).encode() for _ in range(60)]
    which, start = repeated_strings(passages, 8)
    seen, want = set(), set()
    for i, p in enumerate(passages):
        for j in sorted(range(len(p) - 7), reverse=False):
            if p[j:j + 8] in seen and not any(p[j:j + 8] == p[k:k + 8] for k in range(len(p) - 7) if k != j):
                want.add((i, j))
        seen |= {p[j:j + 8] for j in range(len(p) - 7)}
    assert want <= set(zip(which.tolist(), start.tolist()))


def test_equal_strings_are_filed_alike():
    rng = np.random.default_rng(2)
    data = np.r_[rng.integers(97, 100, 500), np.tile([97, 98], 200), rng.integers(97, 100, 500)].astype(np.uint8)
    data = np.r_[data, data[100:1200]]
    key, _, first, number = PassageFinder(100, 32)(data, np.array([len(data)]))
    assert number.max() <= 69 and number.sum() == len(data) - 99
    filed = {}
    for k, f, n in zip(key.tolist(), first.tolist(), number.tolist()):
        for i in range(f, f + n):
            assert filed.setdefault(bytes(data[i:i + 100]), k) == k


def test_suffix_array_sorts_no_symbols_while_it_grows(monkeypatch):
    rng = random.Random(7)
    passages = ["".join(rng.choices("abcdé", k=150)).encode() for _ in range(40)]
    passages += [p[9:] + b"!" for p in passages[:20]]
    sorts = []
    monkeypatch.setattr(np, "argsort", lambda *a, sort=np.argsort, **k: sorts.append(1) or sort(*a, **k))
    which, start = repeated_strings(passages, 100)
    assert len(sorts) < 5
    seen = {p[i:i + 100] for p in passages[:40] for i in range(len(p) - 99)}
    want = {(j, i) for j in range(40, 60) for i in range(len(passages[j]) - 99) if passages[j][i:i + 100] in seen}
    assert want and set(zip(which.tolist(), start.tolist())) == want


def test_only_passages_that_can_share_a_string_are_compared():
    rng = np.random.default_rng(8)
    finder, texts = PassageFinder(100, 32), rng.integers(97, 123, (30, 400)).astype(np.uint8)
    texts[10:20, 150:300] = texts[:10, 150:300]  # share strings
    texts[20:30, 200:250] = texts[:10, 200:250]  # share choices alone
    rows = []
    for text in texts:
        key, _, first, number = finder(text, np.array([len(text)]))
        rows += [(k, bytes(text[f:f + n + 99])) for k, f, n in zip(key.view(np.int64).tolist(), first.tolist(), number.tolist())]
    may = finder.may_repeat([p for _, p in rows], np.array([k for k, _ in rows]))
    strings = {}
    for i, (_, p) in enumerate(rows):
        for j in range(len(p) - 99):
            strings.setdefault(p[j:j + 100], set()).add(i)
    sharing = {i for found in strings.values() if len(found) > 1 for i in found}
    assert sharing and sharing <= set(np.flatnonzero(may).tolist()) and may.sum() < len(rows) / 2


@pytest.mark.parametrize("crowded", [1000, 3])
def test_removed_bytes_equal_a_plain_table(spark, crowded):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé ", k=rng.randrange(2, 9))) for _ in range(500)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    line, passage = "the same line of some ninety bytes, found in many documents between other words again", text(40)
    rows = [(1, None), (2, ""), (3, "x" * 700), (4, "xy" * 300 + "x" * 120), (5, text(3000))]
    for i in range(6, 120):
        kind = i % 6
        base = text(rng.randrange(5, 120))
        if kind == 1:
            base = rows[rng.randrange(4, len(rows))][1]
        elif kind == 2:
            copy = rows[rng.randrange(4, len(rows))][1]
            cut = rng.randrange(len(copy))
            base = copy[:cut] + "Q" + copy[cut + 1:]
        elif kind == 3:
            base += line + text(9)
        elif kind == 4:
            base += passage + text(20) + passage
        rows.append((i, base))
    shuffled = rng.sample(rows, len(rows))
    docs = spark.createDataFrame([(d, t, 0) for d, t in shuffled + rows[5:7]], "doc_id long, text string, kept int").repartition(7)
    got = remove_repeats(docs, crowded=crowded).collect()
    want = plain(rows, 100)
    assert len(got) == len(rows) + 2
    for r in got:
        assert bytes(r.kept) == want[r.doc_id], r.doc_id
        assert r.n_bytes == r.n_removed + len(r.kept) and (r.n_spans > 0) == (r.n_removed > 0)
    assert sum(r.n_removed for r in got) > 10_000


def test_a_line_with_a_number_in_every_document_is_no_single_task(spark, monkeypatch):
    def small_array(passages, length, compare=repeated_strings):
        assert len(passages) < 100, "too many passages in one suffix array"
        return compare(passages, length)

    monkeypatch.setattr(suffix_dedup, "repeated_strings", small_array)
    monkeypatch.setattr(suffix_dedup, "PASSAGES_AT_ONCE", 50)
    cloudpickle.register_pickle_by_value(suffix_dedup)  # workers get the small limits too
    try:
        line = "".join(random.Random(5).choices("abcdefghijklmnop ", k=90))
        rows = [(i, f"{i * 7919 % 1000:09} {line}{i % 300:05} and {i * 31 % 1000:09}") for i in range(600)]
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        got = {r.doc_id: bytes(r.kept) for r in remove_repeats(docs, crowded=20).collect()}
    finally:
        cloudpickle.unregister_pickle_by_value(suffix_dedup)
    assert got == plain(rows, 100)
    assert sum(len(t) for _, t in rows) > sum(map(len, got.values())) + 10_000


def test_copies_of_a_passage_are_never_gathered_in_one_call(spark, monkeypatch):
    plans = []

    def noted(df, purpose, save=suffix_dedup.saved):
        plans.append(df._jdf.queryExecution().toString())
        return save(df, purpose)

    monkeypatch.setattr(suffix_dedup, "saved", noted)
    passage = "".join(random.Random(6).choices("abcdefghijklmnop ", k=300))
    docs = spark.createDataFrame([(i, passage) for i in range(50)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeats(docs).collect()) == [0] + [300] * 49
    assert plans and not any("FlatMapGroups" in plan for plan in plans)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
