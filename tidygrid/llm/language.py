"""Language of a text by one character model per language.

Each language has an interpolated Kneser-Ney model of its words' letters, kept
as sorted arrays of packed letter groups. A text gets the language under which
its letters cost the fewest bits on average; a cost far above what texts of
that language usually have is marked as not accepted.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.llm.common import WordRows, add_arrow_columns, documents, fold_of, text_chunks
from tidygrid.session import materialize

#: Letters in a group. With CLASSES below 64, a group packs into 24 bits, which bounds every model.
ORDER = 4
#: Letters are told apart by their code point modulo this prime; other signs are class 0.
CLASSES = 61
UNKNOWN = "und"
#: Share of a language's texts whose cost counts as usual.
USUAL_SHARE = 0.995


def letter_table() -> np.ndarray:
    """Class of every code point: 0 unless it is a letter."""
    return np.array([1 + c % CLASSES if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint8)


class LetterGroups:
    """The packed letter groups of words, each word between blanks."""

    def __init__(self) -> None:
        self.table = letter_table()

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Groups of all words in a row; the first group of each word; whether it has a letter."""
        pad = "\0" * (ORDER - 1)
        classes = self.table[np.frombuffer((pad + pad.join(w + "\0" for w in words)).encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.int64)
        groups = sum(classes[i:len(classes) - ORDER + 1 + i] << 6 * (ORDER - 1 - i) for i in range(ORDER))
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        starts = np.cumsum(sizes + ORDER - 1) - (sizes + ORDER - 1)
        inside = np.ones(len(groups), bool)
        for i in range(ORDER - 1):  # groups that end in the blanks before a word
            inside[starts[1:] - 1 - i] = False
        return groups[inside], np.cumsum(sizes) - sizes, np.add.reduceat(classes[ORDER - 1:][inside] > 0, np.cumsum(sizes) - sizes) > 0


def group_counts(docs: DataFrame) -> DataFrame:
    """(lang, letters, n): how often each letter group occurs per language, over all rows (text, lang)."""
    def count(batches):
        groups_of = LetterGroups()
        for batch in batches:
            words: dict[str, Counter] = defaultdict(Counter)
            langs = iter(batch.column(1).to_pylist())
            for chunk in text_chunks(batch.column(0)):
                for text in chunk:
                    words[next(langs)].update(text.lower().split())
            for lang, counted in words.items():
                if counted:
                    groups, starts, _ = groups_of(list(counted))
                    times = np.repeat(np.fromiter(counted.values(), np.int64), np.diff(np.r_[starts, len(groups)]))
                    letters, place = np.unique(groups, return_inverse=True)
                    n = np.bincount(place, times).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(letters), pa.string()), pa.array(letters), pa.array(n)],
                                                     names=["lang", "letters", "n"])

    counts = docs.select("text", "lang").mapInArrow(count, "lang string, letters long, n long")
    return counts.groupBy("lang", "letters").agg(F.sum("n").alias("n"))


class LetterModel:
    """Kneser-Ney probabilities of one language: per order, sorted groups and sorted contexts."""

    def __init__(self, groups: np.ndarray, counts: np.ndarray) -> None:
        levels = [(groups, counts)]
        for order in range(ORDER - 1, 0, -1):  # below the top, a group counts the different letters before it
            levels.append(np.unique(levels[-1][0] & ((1 << 6 * order) - 1), return_counts=True))
        self.levels = []
        for keys, n in reversed(levels):
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = once / (once + 2 * twice) if once else 0.5
            contexts, first, place = np.unique(keys >> 6, return_index=True, return_inverse=True)
            total = np.add.reduceat(n, first)
            kept = np.append(discount * np.diff(np.r_[first, len(keys)]) / total, 1.0)
            below = self.probability(keys)
            self.levels.append((keys, (n - discount) / total[place] + kept[place] * below, contexts, kept))

    def probability(self, groups: np.ndarray) -> np.ndarray:
        """Of the last letter of each group after the others."""
        p = np.full(len(groups), 1 / (CLASSES + 1))
        for order, (keys, known, contexts, kept) in enumerate(self.levels, 1):
            own = groups & ((1 << 6 * order) - 1)
            at = np.searchsorted(keys, own).clip(max=len(keys) - 1)
            context = np.searchsorted(contexts, own >> 6).clip(max=len(contexts) - 1)
            context = np.where(contexts[context] == own >> 6, context, len(contexts))
            p = np.where(keys[at] == own, known[at], kept[context] * p)
        return p


@dataclass
class LanguageModels:
    """The languages' models; ``usual`` is the highest cost a letter usually has in texts of each language."""
    names: list[str]
    models: list[LetterModel]
    usual: np.ndarray


class LanguageScorer:
    def __init__(self, models: LanguageModels) -> None:
        self.models, self.groups_of = models, LetterGroups()
        self.forget()

    def forget(self) -> None:
        self.words, self.costs = WordRows(), np.zeros((0, len(self.models.names) + 1), np.float32)

    def costs_of(self, texts: list[str]) -> np.ndarray:
        """Per text the mean cost of a letter in each language, in bits; not a number without letters."""
        if self.words.full():
            self.forget()
        words: list[str] = []
        ends = [0]
        for text in texts:
            words += text.lower().split()
            ends.append(len(words))
        rows = self.words.rows(words)
        if new := self.words.take_new():
            groups, starts, lettered = self.groups_of(new)
            cost = [np.add.reduceat(-np.log2(m.probability(groups)), starts) for m in self.models.models]
            size = np.diff(np.r_[starts, len(groups)])
            self.costs = np.concatenate([self.costs, (np.stack([*cost, size], axis=1) * lettered[:, None]).astype(np.float32)])
        sums = np.concatenate([np.zeros((1, self.costs.shape[1])), np.cumsum(self.costs[rows], axis=0, dtype=np.float64)])[ends]
        sums = np.diff(sums, axis=0)
        return sums[:, :-1] / np.where(sums[:, -1:] > 0, sums[:, -1:], np.nan)


def letter_models(docs: DataFrame) -> LanguageModels | None:
    """Models of every non-null ``lang`` in the rows (text, lang), to which no cost is unusual yet; None without any."""
    table = group_counts(docs.where("lang is not null and text is not null")).orderBy("lang", "letters").toPandas()
    if table.empty:
        return None
    names = list(table["lang"].unique())
    parts = [table[table["lang"] == name] for name in names]
    return LanguageModels(names, [LetterModel(p["letters"].to_numpy(), p["n"].to_numpy()) for p in parts], np.full(len(names), math.inf))


def usual_costs(judged: DataFrame, names: list[str], usual_share: float = USUAL_SHARE) -> np.ndarray:
    """Per language the ``usual_share`` quantile of the costs of all its rows (lang, lang_pred, cost) that were told right."""
    costs = judged.where("lang = lang_pred").groupBy("lang").agg(F.percentile_approx("cost", usual_share).alias("usual"))
    usual = {r.lang: r.usual for r in costs.collect()}
    return np.array([usual.get(name) or math.inf for name in names])


def learn_languages(docs: DataFrame, usual_share: float = USUAL_SHARE) -> LanguageModels | None:
    """Models of every non-null ``lang`` in the rows (text, lang), with the usual costs of all these rows; None without any."""
    models = letter_models(docs)
    if models:
        models.usual = usual_costs(predict_languages(docs.where("lang is not null and text is not null"), models), models.names, usual_share)
    return models


def predict_languages(docs: DataFrame, models: LanguageModels | None, text: str = "text") -> DataFrame:
    """Append lang_pred, score, cost and accepted, judged by the whole text alone.

    score is the share of the chosen language if languages are weighed by two to
    the power of minus their cost of ten letters. A text without letters (also null) gets
    ``und`` with score 0, as does everything without models. Columns that
    ``docs`` has under these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def make():
        scorer = LanguageScorer(shared.value) if shared.value else None

        def compute(texts: pa.Array) -> list[pa.Array]:
            if not scorer:
                return [pa.array([UNKNOWN] * len(texts)), pa.array([0.0] * len(texts)), pa.nulls(len(texts), pa.float64()), pa.array([False] * len(texts))]
            cost = np.concatenate([scorer.costs_of(chunk) for chunk in text_chunks(texts)])
            known = ~np.isnan(cost[:, 0])
            best = np.where(known, np.argmin(np.where(known[:, None], cost, 0), axis=1), -1)
            least = cost[np.arange(len(cost)), best]
            score = np.where(known, 1 / np.exp2(-10 * (cost - least[:, None])).sum(1), 0.0)
            names = np.array([*scorer.models.names, UNKNOWN], object)
            return [pa.array(names[best], pa.string()), pa.array(score), pa.array(least, from_pandas=True),
                    pa.array(known & (np.nan_to_num(least) <= scorer.models.usual[best]))]
        return compute

    return add_arrow_columns(docs, text, "lang_pred string, score double, cost double, accepted boolean", make)


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out of learning.

    Each text is judged once: the usual costs come from the written predictions
    of all documents learned from, and then tell which predictions are accepted.
    """
    docs = documents(spark, folder).withColumn("held_out", fold_of(F.col("doc_id")) == 0)
    learned = "not coalesce(held_out, false)"
    models = letter_models(docs.where(learned))
    judged = materialize(predict_languages(docs.select("doc_id", "held_out", "lang", "text"), models)
                         .select("doc_id", "held_out", "lang", "lang_pred", "score", "cost"))
    accepted = F.lit(False)
    if models:
        for name, usual in zip(models.names, usual_costs(judged.where(learned), models.names)):
            accepted = accepted | ((F.col("lang_pred") == name) & (F.col("cost") <= float(usual)))
    return judged.select("doc_id", "held_out", "lang_pred", "score", "cost", F.coalesce(accepted, F.lit(False)).alias("accepted"))
