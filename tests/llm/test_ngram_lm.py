"""The language model: probabilities sum to one, counts and base score are exact, held-out text scores better."""

import math
import random
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from tidygrid.llm import ngram_lm
from tidygrid.llm.graph import shuffles_deleted
from tidygrid.llm.ngram_lm import KeyFile, PairScorer, key_arrays, kinds_of, learn_pairs, mapped_arrays, score_texts, write_arrays


def test_scores(spark):
    rng = random.Random(1)
    chain = {f"w{i}": [f"w{rng.randrange(60)}" for _ in range(3)] for i in range(60)}

    def walk(n):
        word, out = "w0", []
        for _ in range(n):
            word = rng.choice(chain[word])
            out.append(word)
        return " ".join(out)
    texts = [walk(rng.randrange(1, 80)) for _ in range(400)] + [None, "", "W1\tw2\x0bw3"]
    train = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    folder = learn_pairs(train)
    tokens = Counter(w for t in texts for w in [*(t or "").lower().split(), None])
    total, distinct = sum(tokens.values()), len(tokens)

    held_out = [walk(60) for _ in range(20)] + ["", "new words w1", None]
    docs = spark.createDataFrame([*enumerate(held_out)], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, folder).collect()}
    for i, t in enumerate(held_out):
        words = [*(t or "").lower().split(), None]
        base = sum(math.log10((tokens[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(w in tokens for w in words))
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
    assert all(got[i].score > got[i].base_score + 10 for i in range(20))

    # After w1, all learned words and one unknown word share the whole probability.
    scorer = PairScorer(folder)
    ends = scorer.score([b"w1"])[3, 0]
    after = 0.0
    for word in [*filter(None, tokens), "unseen"]:
        rows, starts = scorer.words.rows([b"w1 " + word.encode()])
        after += 10 ** scorer.token_scores(rows, starts)[1]
    rows, starts = scorer.words.rows([b"w1"])
    after += 10 ** scorer.token_scores(rows, starts)[1]
    assert np.isfinite(ends) and math.isclose(after, 1, rel_tol=1e-6)


def plain_kneser_ney(texts, order):
    """log10 probability of a text by the textbook recursion over dictionaries."""
    def sequences(text):
        words = ["<"] * (order - 1) + (text or "").lower().split() + [">"]
        return [tuple(words[i:i + order]) for i in range(len(words) - order + 1)]

    counts = {order: Counter(s for t in texts for s in sequences(t))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(s[1:] for s in counts[n + 1])
    vocabulary = len(counts[1]) + 1
    taken, followers = {}, {}
    for n, known in counts.items():
        n1, n2, n3, n4 = (sum(c == i for c in known.values()) for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        taken[n] = [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        followers[n] = {}
        for s, c in known.items():
            followers[n].setdefault(s[:-1], []).append(c)

    def chance(s):
        if not s:
            return 1 / vocabulary
        cut, after = taken[len(s)], followers[len(s)].get(s[:-1])
        if not after:
            return chance(s[1:])
        c = counts[len(s)][s]
        return (c - cut[min(c, 3)] + sum(cut[min(a, 3)] for a in after) * chance(s[1:])) / sum(after)
    return lambda text: sum(math.log10(chance(s)) for s in sequences(text))


def test_scores_equal_the_textbook_recursion(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(f"w{int(rng.paretovariate(0.7)) % 900}" for _ in range(n))
    texts = [text(rng.randrange(40)) for _ in range(500)] + ["w1 w2 w3"] * 400 + [None]  # 400: counts beyond one byte
    docs = [text(rng.randrange(60)) for _ in range(40)] + [None, "", "w1 new w2 w3", "w1 w2 w3"]
    train = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    for order in (2, 3):
        expected = plain_kneser_ney(texts, order)
        got = score_texts(spark.createDataFrame([*enumerate(docs)], "doc_id long, text string"), learn_pairs(train, order=order)).collect()
        for r in got:
            assert math.isclose(r.score, expected(docs[r.doc_id]), rel_tol=1e-9), (order, docs[r.doc_id])


def test_files_are_mapped_not_copied(scratch):
    keys = np.sort(np.random.default_rng(1).integers(0, 1 << 63, 300_000).astype(np.uint64) * np.uint64(2))
    times = np.arange(len(keys)) % 300
    write_arrays(scratch, "2.0", key_arrays(keys, {"times": times}))
    before = pa.total_allocated_bytes()
    file = KeyFile(scratch, "2.0", ("times",))
    assert pa.total_allocated_bytes() - before < 10_000
    hit, at, (found,) = file.find(np.r_[keys[::7], keys[:5] + np.uint64(1 << 24)])
    assert np.array_equal(hit, np.arange(len(keys[::7]))) and np.array_equal(at, np.arange(0, len(keys), 7)) and np.array_equal(found, times[::7])


def test_two_words_before_tell_the_next(spark):
    # After "x" alone, b and d are equally likely; the word before it decides.
    train = spark.createDataFrame([("a x b",), ("c x d",)] * 50 + [("a y",), ("c z",)], "text string")
    docs = spark.createDataFrame([(1, "a x b"), (2, "a x d")], "doc_id long, text string")
    likely, unlikely = (r.score for r in score_texts(docs, learn_pairs(train)).orderBy("doc_id").collect())
    assert likely > unlikely + 1
    pairs = [r.score for r in score_texts(docs, learn_pairs(train, order=2)).orderBy("doc_id").collect()]
    assert math.isclose(*pairs, rel_tol=1e-9)


def test_words_that_share_half_their_hash_are_told_apart(spark):
    seen = {}
    word, twin = next((seen[h], w) for w in map("n{}".format, range(1_000_000)) if seen.setdefault(h := xxh64_intdigest(w) >> 32, w) != w)
    train = spark.createDataFrame([(f"a {word} b",)] * 20 + [("a c",), ("d b",)], "text string")
    docs = spark.createDataFrame([(1, f"a {twin} b"), (2, "a unseen b")], "doc_id long, text string")
    scores = [r.score for r in score_texts(docs, learn_pairs(train)).collect()]
    assert math.isclose(*scores, rel_tol=1e-9)


def test_each_sequence_is_looked_up_once(spark, monkeypatch):
    train = spark.createDataFrame([("a b c d",)] * 3 + [("b c a",), ("d",)], "text string")
    scorer = PairScorer(learn_pairs(train))
    texts = [b"a b c d a b", b"", b"c b new a"]
    apart = [scorer.score([t]) for t in texts]
    calls = []
    monkeypatch.setattr(ngram_lm, "distinct", lambda keys, find=ngram_lm.distinct: calls.append(len(keys)) or find(keys))
    assert np.allclose(scorer.score(texts), np.concatenate(apart, axis=1), rtol=1e-12)
    assert len([n for n in calls if n]) == 2  # pairs and triples; their contexts are the pairs and the words again


def test_sequences_counted_before_are_freed(spark, monkeypatch):
    left = []
    monkeypatch.setattr(ngram_lm, "stored", lambda df, path, store=ngram_lm.stored: left.append(store(df, path)) or left[-1])
    learn_pairs(spark.createDataFrame([("a b c",)], "text string"))
    assert len(left) == 3 and not any("Exchange" in df._jdf.queryExecution().executedPlan().toString() for df in left)


def test_shuffles_are_deleted_with_their_query(spark, scratch):
    def shuffles():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {f for f in files.mkString("\n").split("\n") if Path(f).name.startswith("shuffle")}
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    rows, before, set_before = spark.range(1000).repartition(5, "id"), shuffles(), spark.conf.get(setting, None)
    with shuffles_deleted(spark):
        rows.write.parquet(f"{scratch}/rows")
    end = time.monotonic() + 20
    while shuffles() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffles() - before and spark.conf.get(setting, None) == set_before
    assert spark.read.parquet(f"{scratch}/rows").count() == 1000


def test_contexts_take_little_space(spark):
    rng = random.Random(3)
    train = spark.createDataFrame([(" ".join(f"w{rng.randrange(900)}" for _ in range(100)),) for _ in range(300)], "text string")
    files = [mapped_arrays(str(f.parent), f.name) for f in Path(learn_pairs(train)).glob("c3.*")]
    assert sum(a.size for f in files for a in f.values()) < 6.5 * sum(f["keys"].size // 4 for f in files)


def test_kinds_stand_for_their_numbers():
    numbers = np.random.default_rng(2).geometric(0.2, (4, 5000)) - 1
    kinds, kind = kinds_of(numbers)
    assert np.array_equal(kinds[:, kind], numbers) and kinds.shape[1] == len(np.unique(numbers, axis=1).T) > 255
    assert np.all(np.diff(np.bincount(kind)) <= 0)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = learn_pairs(docs)
    assert score_texts(docs, folder).count() == 0
    assert score_texts(spark.createDataFrame([(1, "a b")], docs.schema), folder).first().n_known == 0
