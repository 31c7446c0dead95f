"""Each stage's decisions take effect, and clean documents come through."""

from collections import Counter

import corpus_pipeline


def test_pipeline(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    rows = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "stage-test")
        assert docs.columns == columns, name
        rows.append(docs.count())
        if name == "near duplicates":
            assert docs.select("doc_id").distinct().count() == rows[-1]
    assert rows[0] > rows[1] > rows[2] == rows[3] and rows[2] > rows[0] / 3
    assert max(Counter(r.doc_id for r in docs.select("doc_id").collect()).values()) <= 3
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.where("size(token_ids) = 0 and length(text) > 0").count() == 0 and tokens.count() == rows[-1]


def test_odd_rows_and_clashing_columns(spark, data_root):
    own = ["keep", "bad", "kept", "n_bytes", "n_removed", "n_spans", "copies", "size", "fingerprint"]
    prose = "the quick brown fox number {0} jumps over lazy dog {0} while rain falls on field {0} and farmers go home"
    texts = [prose.format(i) for i in range(30)] + [None, "", "one"] + [prose.format(99)] * 3
    rows = [(i if i < 33 else 33, t, "en", None if i % 5 == 0 else f"s{i % 2}", len(t or ""), *[f"{c}{t}" for c in own]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{c} string" for c in own))
    for table in (docs, docs.limit(0)):
        columns, original = table.columns, {r.keep: r for r in table.collect()}
        for name, stage in corpus_pipeline.STAGES[:-1]:
            table = corpus_pipeline.saved(stage(spark, table, f"{data_root}/sf0.001"), "odd-stage-test")
            assert table.columns == columns, name
            found = table.collect()
            assert bool(found) == bool(original), name
            assert all(r[c] == original[r.keep][c] for r in found for c in own), name
