"""The label model on made-up votes, and the classifier on held-out labelled documents."""

import numpy as np
from pyspark.sql import functions as F

from tidygrid.llm.quality import judge_quality, label_model, learn_quality


def test_label_model_finds_reliable_rules():
    rng = np.random.default_rng(1)
    bad = rng.random(4000) < 0.3
    right = [0.95, 0.9, 0.8, 0.6]
    votes = np.stack([np.where(rng.random(4000) < 0.2, -1, np.where(rng.random(4000) < p, bad, ~bad)) for p in right], axis=1)
    found, rates = label_model(votes)
    assert ((found > 0.5) == bad).mean() > 0.93
    assert np.allclose(rates[:, 1], right, atol=0.06) and np.allclose(rates[:, 0], 1 - np.array(right), atol=0.06)


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    seen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 > 0
    model = learn_quality(docs.where(seen), labels)
    got = judge_quality(docs.where(~seen), model).join(labels, "doc_id").select("keep", "quality", "toxic").collect()
    clean = [r.keep for r in got if r.quality == 1 and r.toxic == 0]
    rejected = [not r.keep for r in got if r.quality == 0 or r.toxic == 1]
    assert sum(clean) > 0.97 * len(clean) and sum(rejected) > 0.9 * len(rejected)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "y"), (None, "a", None)], "doc_id long, text string, keep string")
    model = learn_quality(docs.limit(0))
    assert judge_quality(docs, model).count() == 3 and judge_quality(docs.limit(0), model).count() == 0
    assert judge_quality(docs, learn_quality(docs)).columns == ["doc_id", "text", "bad", "keep"]
