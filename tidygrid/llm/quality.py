"""Quality of documents, learned from rules that vote and often disagree.

Simple rules each call a document good, bad or leave it open; so do the people
who labelled some of them. Expectation-maximisation finds how reliable each of
these is from how they agree, and gives every document a probability of being
bad. These probabilities train a linear scorer over hashed words, beginnings of
words and traits of the text, which also judges what no rule knows, such as
insults in other languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from tidygrid.llm.common import WordRows, add_arrow_columns, documents, text_chunks
from tidygrid.sources.tables import read_table

#: Insults, any of which makes a document toxic if it takes a noticeable share of the words.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
#: A word that only begins like insults counts this much of one.
LEARNED_WEIGHT = 0.2
#: Hashed features of words and of their first letters.
FEATURES = 1 << 18
BEGINNING = 5
#: Weight of a word's share of its text against the traits, and the most that all words together may weigh.
SHARE_UNIT, MOST_BY_WORDS = 20.0, 2.0
#: Texts of the sample that are described at once.
TEXTS_AT_ONCE = 250
TRAITS = ("insults", "repeats", "capitals", "signs", "digits", "short", "few_words")


@dataclass
class TextTraits:
    """Shares (0 to 1) that describe each text, and its words."""
    values: np.ndarray
    words: np.ndarray
    beginnings: np.ndarray
    starts: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(np.r_[self.starts, len(self.words)])

    def examples(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each text's distinct features and their weighed shares."""
        out = []
        for start, size in zip(self.starts.tolist(), self.sizes().tolist()):
            features, times = np.unique(np.r_[self.words[start:start + size], self.beginnings[start:start + size]], return_counts=True)
            out.append((features.astype(np.int32), (SHARE_UNIT * times / size).astype(np.float32)))
        return out


class TraitFinder:
    """Describes texts; each distinct word is looked at once."""

    def __init__(self, insulting: np.ndarray | None = None) -> None:
        """``insulting`` marks the hashed beginnings of further insults."""
        self.insulting = np.zeros(FEATURES, bool) if insulting is None else insulting
        self.forget()

    def forget(self) -> None:
        self.words = WordRows()
        self.known = np.zeros((0, 7), np.float32)

    @staticmethod
    def look_at(word: str) -> tuple:
        plain = word.strip(".,;:!?\"'()*#$%&").lower()
        word_hash, beginning = (xxh32_intdigest(w.encode("utf-8", "surrogatepass")) % FEATURES for w in (plain, plain[:BEGINNING] + "*"))
        noise = not any(map(str.isalnum, word)) or len(word) > 1 and word[-1] == word[-2] and not word[-1].isalnum() and word[-1] != "."
        return word_hash, beginning, plain in INSULTS, len(word) > 1 and word.isupper(), noise, any(map(str.isdigit, word)), len(word)

    def __call__(self, texts: list[str]) -> TextTraits:
        if self.words.full():
            self.forget()
        words: list[str] = []
        starts = []
        for text in texts:
            starts.append(len(words))
            words += text.split() or [""]
        rows, starts = self.words.rows(words), np.array(starts)
        if new := self.words.take_new():
            seen = np.array([self.look_at(w) for w in new], np.float32)
            seen[:, 2] = np.maximum(seen[:, 2], LEARNED_WEIGHT * self.insulting[seen[:, 1].astype(np.int64)])
            self.known = np.concatenate([self.known, seen])
        sizes = np.diff(np.r_[starts, len(rows)])
        known = self.known[rows]
        insults, capitals, signs, digits, letters = (np.add.reduceat(known[:, i], starts, dtype=np.float64) / sizes for i in range(2, 7))
        same = np.r_[False, rows[1:] == rows[:-1]]
        same[starts] = False
        repeats = np.add.reduceat(same.astype(float), starts) / sizes
        return TextTraits(np.stack([insults, repeats, capitals, signs, digits, letters < 3, sizes < 5], axis=1), known[:, 0].astype(np.int64), known[:, 1].astype(np.int64), starts)


def votes(traits: np.ndarray) -> np.ndarray:
    """Each rule's vote on each text: 1 bad, 0 good, -1 open."""
    insults, repeats, capitals, signs, digits, short, few = traits.T
    rule = lambda bad, good: np.where(bad, 1, np.where(good, 0, -1))
    noisy = (repeats > 0.1) | (capitals > 0.3) | (signs > 0.15)
    return np.stack([
        rule(insults > 0.0025, insults < 0.001),
        rule(repeats > 0.1, repeats < 0.02),
        rule(capitals > 0.3, capitals < 0.05),
        rule(signs > 0.15, signs < 0.03),
        rule(digits > 0.4, digits < 0.1),
        rule((insults > 0.0025) | noisy, (insults < 0.001) & ~noisy & (few == 0) & (short == 0)),
    ], axis=1)


def label_model(votes: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each text to be bad, and how often each rule says so of (good, bad) texts.

    Starts from any bad vote, then in turn estimates the rules' reliability
    from the probabilities and the probabilities from the rules.
    """
    bad = np.clip((votes == 1).any(1), 0.05, 0.95)
    rates = np.zeros((votes.shape[1], 2))
    for _ in range(rounds):
        odds = np.full(len(votes), np.log((bad.sum() + 1) / (len(bad) - bad.sum() + 1)))
        for i, vote in enumerate(votes.T):
            for kind, weight in enumerate((1 - bad, bad)):
                rates[i, kind] = (weight[vote == 1].sum() + 1) / (weight[vote >= 0].sum() + 2)
            good, worse = rates[i]
            odds += np.choose(vote + 1, [0, np.log((1 - worse) / (1 - good)), np.log(worse / good)])
        bad = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return bad, rates


def scaled(traits: np.ndarray) -> np.ndarray:
    """Traits in units of what is noticeable, at most 1, and a constant."""
    return np.c_[np.minimum(traits / [0.003, 0.1, 0.3, 0.15, 0.4, 1, 1], 1) ** 2, np.ones(len(traits))]


class QualityModel:
    """A linear scorer: weights of the hashed features, then of the traits and the constant."""

    def __init__(self, insulting: np.ndarray | None = None) -> None:
        self.insulting = insulting
        self.weights = np.zeros(FEATURES + len(TRAITS) + 1)
        self.weights[-1] = -1

    def probabilities(self, found: TextTraits) -> np.ndarray:
        word = self.weights[found.words] + self.weights[found.beginnings]
        by_words = np.clip(SHARE_UNIT * np.add.reduceat(word, found.starts) / found.sizes(), -MOST_BY_WORDS, MOST_BY_WORDS)
        score = by_words + scaled(found.values) @ self.weights[FEATURES:]
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))

    def train(self, traits: np.ndarray, examples: list[tuple], bad: np.ndarray, rounds: int = 6, step: float = 0.3) -> None:
        """Fit to the probabilities text by text; steps shrink for features that were often adjusted."""
        traits, moved = scaled(traits), np.full(len(self.weights), 1e-2)
        own = FEATURES + np.arange(traits.shape[1])
        for _ in range(rounds):
            for (features, shares), row, target in zip(examples, traits, bad.tolist()):
                by_words = self.weights[features] @ shares
                score = min(max(by_words, -MOST_BY_WORDS), MOST_BY_WORDS) + self.weights[own] @ row
                error = target - 1 / (1 + np.exp(-min(max(score, -30), 30)))
                for where, values in ((own, row), (features, shares)) if abs(by_words) < MOST_BY_WORDS else ((own, row),):
                    moved[where] += (error * values) ** 2
                    self.weights[where] += step * error * values / np.sqrt(moved[where])


def learn_quality(docs: DataFrame, labels: DataFrame | None = None, sample_docs: int = 8000) -> QualityModel:
    """Learn from about ``sample_docs`` of the rows (doc_id, text), drawn by the hash of their id.

    ``labels`` (doc_id, quality, toxic), if given, votes as one more rule on the documents that it knows.
    """
    share = max(1, docs.count() // sample_docs)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if labels is None:
        sample = sample.withColumns({"poor": F.lit(None), "toxic": F.lit(None)})
    else:
        sample = sample.join(labels.groupBy("doc_id").agg(F.max(1 - F.col("quality")).alias("poor"), F.max("toxic").alias("toxic")), "doc_id", "left")
    rows = sample.select("text", F.coalesce("poor", F.lit(-1)).alias("poor"), F.coalesce("toxic", F.lit(-1)).alias("toxic")).orderBy("doc_id", "text")
    sampled = [(r.text, r.poor, r.toxic) for r in rows.toLocalIterator()]
    return learned_from(*map(list, zip(*sampled))) if sampled else QualityModel()


def learned_from(texts: list[str], poor: list[int], toxic: list[int], times: float = 30.0) -> QualityModel:
    """The model learned from texts and their labels (1 yes, 0 no, -1 unknown).

    Beginnings of words that are ``times`` as frequent in toxic texts as in
    others count as insults too.
    """
    parts = [slice(i, i + TEXTS_AT_ONCE) for i in range(0, len(texts), TEXTS_AT_ONCE)]
    finder, seen = TraitFinder(), np.zeros((2, FEATURES), np.int64)
    for part in parts:
        found = finder(texts[part])
        kind = np.repeat(toxic[part], found.sizes())
        for k in (0, 1):
            seen[k] += np.bincount(found.beginnings[kind == k], minlength=FEATURES)
    fine, bad = seen
    insulting = (bad >= 10) & (bad * max(fine.sum(), 1) > times * (fine + 1) * bad.sum())

    finder, model, traits, examples = TraitFinder(insulting), QualityModel(insulting), [], []
    for part in parts:
        found = finder(texts[part])
        traits.append(found.values)
        examples += found.examples()
    traits = np.concatenate(traits)
    model.train(traits, examples, label_model(np.c_[votes(traits), np.maximum(poor, toxic)])[0])
    return model


def judge_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Append bad (probability of being low-quality or toxic) and keep (whether it is below one half), from the whole text.

    Null and empty texts are judged as one empty word. Columns that ``docs``
    has under these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        own = shared.value
        finder = TraitFinder(own.insulting)

        def compute(texts: pa.Array) -> list[pa.Array]:
            bad = np.concatenate([own.probabilities(finder(chunk)) for chunk in text_chunks(texts)])
            return [pa.array(bad), pa.array(bad < 0.5)]
        return compute

    return add_arrow_columns(docs, text, "bad double, keep boolean", make)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document."""
    docs = documents(spark, folder).select("doc_id", "text")
    return judge_quality(docs, learn_quality(docs, read_table(spark, folder, "labels"))).select("doc_id", "bad", "keep")
