"""Language models: held-out accuracy, probabilities that sum to one, and texts without letters."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tidygrid.llm.common import fold_of
from tidygrid.llm.language import CLASSES, LetterModel, language_job, learn_languages, predict_languages


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    groups, counts = np.unique(rng.integers(0, 9, (2000, 4)) @ (64 ** np.arange(3, -1, -1)), return_counts=True)
    model = LetterModel(groups, counts)
    for context in [int(groups[5] >> 6), 7 * 64 * 64 + 63, 62]:
        assert abs(model.probability(context * 64 + np.arange(CLASSES + 1)).sum() - 1) < 1e-9


def test_predictions(spark):
    rng = random.Random(2)
    syllables = {"aa": ["ka", "to", "ri", "mo"], "bb": ["sch", "ung", "ei", "ber"], "цц": ["ко", "ни", "ста"]}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(1, 5))) for _ in range(n))
    rows = [(i, text(lang, 30), lang) for i in range(60) for lang in syllables] + [(None, "x", None), (5, None, "aa")]
    models = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    test = [(lang, text(lang, n)) for lang in syllables for n in (3, 3000)] + [("und", t) for t in (None, "", "12 !?", " ")]
    got = predict_languages(spark.createDataFrame(test, "lang string, text string"), models).collect()
    assert [r.lang_pred for r in got] == [r.lang for r in got]
    assert all(0 <= r.score <= 1 for r in got) and not got[-1].accepted and got[1].accepted
    strange = predict_languages(spark.createDataFrame([("xqzw jjxv qqkk",)], "text string"), models).first()
    assert not strange.accepted and strange.lang_pred in syllables
    assert learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string")) is None


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lang = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    got = language_job(spark, folder).where("held_out").join(lang, "doc_id").where("lang is not null and lang_pred <> 'und'").collect()
    assert sum(r.lang == r.lang_pred for r in got) > 0.95 * len(got)


def test_usual_costs_come_from_all_texts(spark, scratch):
    """Made-up texts of one language, more than any small sample would hold."""
    rng = random.Random(3)
    rows = [(i, "".join(rng.choices("abcdefgh", range(1, 9), k=12)), "aa") for i in range(12000)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet").withColumn("held_out", fold_of(F.col("doc_id")) == 0)
    models = learn_languages(docs.where("not held_out"))
    want = {r.doc_id: r for r in predict_languages(docs, models).collect()}
    costs = sorted(r.cost for r in want.values() if not r.held_out)
    rank = math.ceil(0.995 * len(costs)) - 1  # the quantile may be off by a ten-thousandth of the ranks
    assert costs[rank - 1] <= models.usual[0] <= costs[rank + 1]
    got = language_job(spark, scratch).collect()
    assert len(got) == len(rows) and all(r.accepted == want[r.doc_id].accepted and r.cost == want[r.doc_id].cost for r in got)
