"""Removed words against a plain table of all windows."""

import random

import numpy as np
import pytest
from pyspark.cloudpickle import cloudpickle

from tidygrid.llm import recompression
from tidygrid.llm.recompression import passages, remove_repeated_words, window_names


def plain(rows, length):
    """{doc_id: (words, removed, kept text)}."""
    texts = {doc: (text or "").encode().split() for doc, text in rows}
    first = {}
    for doc in sorted(texts):
        for i in range(len(texts[doc]) - length + 1):
            first.setdefault(tuple(texts[doc][i:i + length]), doc)
    out = {}
    for doc, words in texts.items():
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - length + 1):
            if first[tuple(words[i:i + length])] < doc:
                gone[i:i + length] = True
        out[doc] = (len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return out


@pytest.mark.parametrize("length", [50, 7, 16])
def test_windows_are_filed_by_their_own_words(length):
    rng = np.random.default_rng(length)
    base = rng.integers(0, 1 << 63, 400).astype(np.uint64)
    texts = []
    for i in range(300):
        kind = i % 5
        lo = rng.integers(0, 300)
        texts.append(base[lo:lo + rng.integers(1, 100)] if kind < 3 else np.tile(base[:kind - 2], rng.integers(1, 90)) if kind < 4
                     else np.r_[base[lo:lo + 60], base[5:6], base[lo:lo + 60]])
    ids, starts = np.concatenate(texts), np.cumsum([0, *[len(t) for t in texts[:-1]]])
    first, number, anchor, content = passages(ids, starts, length)
    covered = [f + k for f, n in zip(first.tolist(), number.tolist()) for k in range(n)]
    assert covered == [s + k for s, t in zip(starts.tolist(), texts) for k in range(len(t) - length + 1)]
    filed = {}
    for f, n, a in zip(first.tolist(), number.tolist(), anchor.tolist()):
        for i in range(f, f + n):
            assert filed.setdefault(ids[i:i + length].tobytes(), a) == a
    at = np.array(covered)
    names = window_names(ids, at, length)
    assert len(set(names.tolist())) == len({ids[i:i + length].tobytes() for i in covered})
    # Far fewer anchors than windows, but in repetitions of few words.
    if length == 50:
        assert len(first) < 0.2 * len(at)


@pytest.mark.parametrize("piece", [1 << 20, 64])
def test_removed_words_equal_a_plain_table(spark, monkeypatch, piece):
    # Tasks read the setting when the module is pickled by value.
    cloudpickle.register_pickle_by_value(recompression)
    monkeypatch.setattr(recompression, "PIECE", piece)
    rng = random.Random(piece)
    vocabulary = ["".join(rng.choices("abcdeé|.", k=rng.randrange(1, 9))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared, notice = text(120), text(45)
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "x " * 700), (4, "x y " * 200 + "x " * 80), (5, text(3000)), (6, " ".join(["z"] * 60)), (7, shared + " " + shared)]
    for i in range(8, 160):
        base = text(rng.randrange(5, 150))
        kind = i % 6
        if kind == 0:
            base += "\n" + " ".join(shared.split()[rng.randrange(60):][:rng.randrange(40, 70)]) + " " + text(9)
        elif kind == 1:
            base = f"{text(3)} {notice} {i} {text(20)}"
        elif kind == 2:
            words = rows[rng.randrange(3, i)][1].split(" ")
            words[rng.randrange(len(words))] = "changed"
            base = "\x0b".join(words)
        elif kind == 3:
            base = rows[5][1][500:9000] if i % 4 else rows[3][1]
        rows.append((i, base))
    ids = list(range(len(rows)))
    rng.shuffle(ids)
    rows = [(ids[i] * 1000, t) for i, (_, t) in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("first", recompression.F.lit("x")).repartition(5)
    for length in (50, 10):
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_words(docs, length).collect()}
        assert got == plain(rows, length)
    cloudpickle.unregister_pickle_by_value(recompression)


def test_odd_tables(spark):
    make = lambda rows: sorted(tuple(r)[:3] for r in remove_repeated_words(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect())
    assert make([]) == []
    long = " ".join(map(str, range(300_000)))
    assert make([(1, long), (2, long), (3, None)]) == [(1, 300_000, 0), (2, 300_000, 300_000), (3, 0, 0)]
    got = remove_repeated_words(spark.createDataFrame([(None, "a b c d e f"), (9, "a b c d e f")], "doc_id long, text string"), 5).collect()
    assert [r.n_removed for r in got] == [0, 0]
