"""Scoring texts with a language model over sequences of words.

The model is an interpolated modified Kneser-Ney model, of order three unless
asked otherwise. A first pass counts the words; their places in its sorted files
number them. Tasks then count the longest sequences of numbers and hand them on
packed, by ranges of their contexts, which are all words but the last. Other
tasks add them up, write each range as sorted arrays to a folder that all workers
see, and hand on the sequences without their first word, until single words are
left. Workers map these files into memory and look sequences up in sorted order.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from copy import copy
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidygrid.llm.common import WordRows, add_arrow_columns, documents, fold_of, text_chunks
from tidygrid.llm.graph import shuffles_deleted
from tidygrid.session import require_checkpoint_root

#: A text's beginning and end, which no word of a text can equal.
START, END = b" start", b" end"
#: Sequences that a task gathers before it hands them on.
GRAMS_AT_ONCE = 1 << 20
#: Files of a level besides its sequences' own: the raw counts of words, and in how many different places words follow another.
RAW, FOLLOWING = 0, 1
#: What a model knows of the words after a context: how many there are, and how many different ones came once, twice and more often.
FOLLOWERS = ("times", "of1", "of2", "of3")
#: Bytes of text for each range of sequences, which one task sorts in memory.
TEXT_PER_RANGE = 8 << 20
#: Numbers from here on do not fit into a byte of their column and are kept apart.
LARGE = 255


def shared_folder(spark: SparkSession) -> str:
    """A new folder for one model below the checkpoint folder, which has to be mounted on every machine."""
    root = urlparse(require_checkpoint_root(spark))
    if root.scheme not in ("", "file"):
        raise ValueError(f"workers can't map files below {root.geturl()} into memory; pass a mounted folder as model_folder")
    return os.path.join(root.path, f"word-model-{uuid.uuid4().hex}")


def write_arrays(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """The arrays as one Arrow file that can be mapped. A repeated task replaces the file with an equal one."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    row = pa.record_batch([pa.array([a.tobytes()], pa.large_binary()) for a in arrays.values()], names=list(arrays))
    with pa.OSFile(f"{path}.{os.getpid()}", "wb") as sink, pa.ipc.new_file(sink, row.schema) as writer:
        writer.write(row)
    os.replace(f"{path}.{os.getpid()}", path)


def mapped_arrays(folder: str, name: str) -> dict[str, pa.Buffer]:
    """The bytes of each array, left in the file: taking them as Arrow values would copy them."""
    row = pa.ipc.open_file(pa.memory_map(os.path.join(folder, name))).get_batch(0)
    buffers = {field: column.buffers() for field, column in zip(row.schema.names, row.columns)}
    return {field: (data or pa.py_buffer(b"")).slice(0, int(np.frombuffer(ends, np.int64)[1])) for field, (_, ends, data) in buffers.items()}


def shortened(keys: np.ndarray, bits: int, kept: np.dtype) -> np.ndarray:
    """The keys without their first ``bits`` bits, cut to the size of ``kept``."""
    return (keys << np.uint64(bits) >> np.uint64(64 - 8 * np.dtype(kept).itemsize)).astype(kept)


def key_arrays(keys: np.ndarray, columns: dict[str, np.ndarray], kept: type = np.uint32) -> dict[str, np.ndarray]:
    """Sorted keys and their numbers in little space.

    Some ten neighbours share their first bits, which only a list of starts
    tells. 32 more bits are kept, so an unknown sequence is taken for a known one
    about once in 400 million times; with 64 bits, never.
    """
    bits = max(len(keys).bit_length() - 4, 1)
    starts = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    arrays = {"starts": np.r_[starts, len(keys)].astype(np.uint32), "keys": shortened(keys, bits, kept)}
    for field, numbers in columns.items():
        large = np.flatnonzero(numbers >= LARGE)
        arrays |= {field: np.minimum(numbers, LARGE).astype(np.uint8), f"{field} at": large, f"{field} large": numbers[large].astype(np.int64)}
    return arrays


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal ranges the last half of each hash is in; the first half sorts the keys of a range."""
    return ((hashes & np.uint64(0xFFFFFFFF)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def part_order(part: np.ndarray, parts: int) -> np.ndarray:
    """What sorts the part numbers and leaves equal ones in order; small numbers sort faster in few bytes."""
    return np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, a place of each, and which of them stands at every place."""
    order = np.argsort(keys)
    keys = keys[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(fresh) - 1
    return keys[fresh], order[fresh], number


def kinds_of(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns of ``numbers``, the most frequent first, and which of them stands at every place."""
    _, one, place = distinct(gram_keys(numbers)[1])
    order = np.argsort(-np.bincount(place), kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return numbers[:, one[order]], rank[place]


def part_cuts(part: np.ndarray, parts: int) -> np.ndarray:
    """Where sorted part numbers go over from one to the next."""
    return np.searchsorted(part, np.arange(parts + 1))


def hashes_of(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def grams(rows: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """For each word but the texts' beginnings, a column of the ``order`` - 1 words before it and itself; beginnings repeat."""
    own = np.delete(np.arange(len(rows)), starts)
    begin = np.repeat(starts, np.diff(np.r_[starts, len(rows)]) - 1)
    return np.stack([rows[np.maximum(own - back, begin)] for back in range(order - 1, -1, -1)])


def gram_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the contexts and of the whole sequences, given the words' numbers in columns; a single word is both.

    Different single words never share a hash.
    """
    context = key = np.zeros(words.shape[1], np.uint64)
    for word in words.astype(np.uint64):
        context = key
        key = (context ^ context >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + word
        key = (key ^ key >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        key ^= key >> np.uint64(32)
    return context if len(words) > 1 else key, key


def summed(words: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct sequences in order of their keys, the sum of their times, and the keys."""
    keys = gram_keys(words)[1]
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return words[:, order[first]], np.add.reduceat(times[order], first), keys[first]


PACKED = pa.schema({"part": pa.string(), "n": pa.int64(), "words": pa.binary(), "times": pa.binary()})
PACKED_DDL = "part string, n long, words binary, times binary"


def squeezed(numbers: np.ndarray) -> bytes:
    """Numbers compressed with all first bytes together, then all second ones and so on, as most high bytes are zero."""
    planes = np.ascontiguousarray(numbers.reshape(-1).view(np.uint8).reshape(-1, numbers.itemsize).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def unsqueezed(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, n * 8, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.int64).reshape(n)


def packed(level: int, parts: int, words: np.ndarray, times: np.ndarray) -> pa.Table:
    """Sequences and their times as one row for each range of contexts, sorted by their first two words; of the first, only the steps are kept."""
    part = part_of(gram_keys(words)[0], parts)
    order = np.argsort((words[0] << 32) + words[min(1, len(words) - 1)])
    order = order[part_order(part[order], parts)]
    words, times = words[:, order], times[order]
    cuts, rows = part_cuts(part[order], parts), []
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            own = words[:, a:b].copy()
            own[0] = np.diff(own[0], prepend=0)
            rows.append((f"{level}.{i}", int(b - a), squeezed(own), squeezed(times[a:b])))
    return pa.Table.from_pylist([dict(zip(PACKED.names, r)) for r in rows], PACKED)


def unpacked(table: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
    words, times = [], []
    for row in table.to_pylist():
        own = unsqueezed(row["words"], row["n"] * order).reshape(order, -1)
        own[0] = np.cumsum(own[0])
        words.append(own)
        times.append(unsqueezed(row["times"], row["n"]))
    return np.concatenate(words, axis=1), np.concatenate(times)


def key_counts(times: np.ndarray) -> np.ndarray:
    """Number of keys, sum of their times, and how many have times of 1 to 4."""
    return np.array([len(times), times.sum(), *((times == i).sum() for i in (1, 2, 3, 4))], np.int64)


def count_words(docs: DataFrame, folder: str, parts: int) -> None:
    """Write the count of every word and of the texts' ends, by ranges of the words' hashes."""
    def count(batches: Iterator[pa.RecordBatch]):
        words, hashes, times = WordRows(), [], np.zeros(0, np.int64)

        def gathered():
            found = np.concatenate(hashes)
            return pa.RecordBatch.from_arrays([pa.array(part_of(found, parts)), pa.array(found.view(np.int64)), pa.array(times)], names=["part", "word", "times"])

        for batch in batches:
            for chunk in text_chunks(batch.column(0), binary=True):
                rows = words.rows([w for text in chunk for w in (*text.lower().split(), END)])
                hashes.append(hashes_of(words.take_new()))
                times = np.bincount(rows, minlength=len(words)) + np.pad(times, (0, len(words) - len(times)))
                if words.full():
                    yield gathered()
                    words, hashes, times = WordRows(), [], np.zeros(0, np.int64)
        if hashes:
            yield gathered()

    def add_up(table: pa.Table) -> pa.Table:
        keys, place = np.unique(table["word"].to_numpy().view(np.uint64), return_inverse=True)
        times = np.zeros(len(keys), np.int64)
        np.add.at(times, place, table["times"].to_numpy())
        write_arrays(folder, f"{RAW}.{table['part'][0]}", {**key_arrays(keys, {"times": times}, np.uint64), "counts": key_counts(times)})
        return table.slice(0, 0)

    ddl = "part long, word long, times long"
    docs.select("text").mapInArrow(count, ddl).groupBy("part").applyInArrow(add_up, ddl).write.format("noop").mode("overwrite").save()


def count_grams(docs: DataFrame, folder: str, order: int, parts: int) -> DataFrame:
    """Packed counts of sequences of ``order`` words."""
    def count(batches: Iterator[pa.RecordBatch]):
        words, found = TextWords(Ranges(folder, str(RAW), parts, "times")), []

        def gathered():
            seen = np.concatenate(found, axis=1)
            found.clear()
            return packed(order, parts, *summed(seen, np.ones(seen.shape[1], np.int64))[:2]).to_batches()

        for batch in batches:
            for chunk in text_chunks(batch.column(0), binary=True):
                rows, starts = words.rows(chunk)
                words.look_up_new()
                found.append(grams(words.known[0, rows], starts, order))
                if words.words.full():
                    words.forget()
                if sum(f.shape[1] for f in found) > GRAMS_AT_ONCE:
                    yield from gathered()
        if found:
            yield from gathered()

    return docs.select("text").mapInArrow(count, PACKED_DDL)


def stored(df: DataFrame, path: str) -> DataFrame:
    """The rows written to ``path`` and read back, so what they were made from can go."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(PACKED_DDL).parquet(path)


def learn_pairs(docs: DataFrame, model_folder: str | None = None, order: int = 3) -> str:
    """Learn from the whole texts of ``docs`` (null: empty) and return the model's folder.

    The model looks at ``order`` words (two or more) at a time: pairs, triples
    and so on. ``model_folder`` is a new folder that the driver and all workers
    see under this path; without it, one below the checkpoint folder is taken.
    """
    if order < 2:
        raise ValueError(f"a model needs sequences of at least two words, not {order}")
    spark = docs.sparkSession
    folder = model_folder or shared_folder(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(4, size // TEXT_PER_RANGE)

    def add_up(table: pa.Table) -> pa.Table:
        """Write one range of a level; hand on its distinct sequences without their first word."""
        part = table["part"][0].as_py()
        level = int(part.split(".")[0])
        words, times, keys = summed(*unpacked(table, level))
        write_arrays(folder, part, {**key_arrays(keys, {"times": times}, np.uint32 if level > FOLLOWING else np.uint64), "counts": key_counts(times)})
        if level == FOLLOWING:
            return PACKED.empty_table()
        context = gram_keys(words)[0]
        order = np.argsort(context, kind="stable")
        context, times = context[order], times[order]
        first = np.flatnonzero(np.r_[True, context[1:] != context[:-1]])
        # Most contexts are followed by few words, so a few kinds of them, each a byte, stand for all four numbers.
        kinds, kind = kinds_of(np.stack([np.add.reduceat(n, first, dtype=np.int64) for n in (times, times == 1, times == 2, times > 2)]))
        write_arrays(folder, f"c{part}", {**key_arrays(context[first], {"kind": kind}), **dict(zip(FOLLOWERS, kinds))})
        return packed(level - 1, parts, *summed(words[1:], np.ones(len(times), np.int64))[:2])

    with shuffles_deleted(spark):  # each level's, which is the largest thing on disk beside the model
        count_words(docs, folder, parts)
        left = count_grams(docs, folder, order, parts)
        for level in range(order, 0, -1):
            left = stored(left.groupBy("part").applyInArrow(add_up, PACKED_DDL), f"file://{folder}/left-by-{level}")
    write_arrays(folder, "model", {"shape": np.array([parts, order])})
    return folder


def discounts(n: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, from how many keys have counts of 1 to 4."""
    n1, n2, n3, n4 = n.astype(float)
    if not n1 or not n2 or not n3:
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 1, 2, 3])


class KeyFile:
    """One range of keys and their numbers, mapped from its file."""

    def __init__(self, folder: str, name: str, fields: tuple[str, ...]) -> None:
        arrays = mapped_arrays(folder, name)
        self.starts = np.frombuffer(arrays["starts"], np.uint32)
        self.bits = (len(self.starts) - 1).bit_length() - 1
        self.keys = np.frombuffer(arrays["keys"], f"u{arrays['keys'].size // int(self.starts[-1])}")
        #: The numbers of each kind of key, in files that keep only the kinds.
        self.kinds = [np.frombuffer(arrays[f], np.int64) for f in fields] if "kind" in arrays else None
        self.columns = [(np.frombuffer(arrays[f], np.uint8), np.frombuffer(arrays[f"{f} at"], np.int64), np.frombuffer(arrays[f"{f} large"], np.int64))
                        for f in (("kind",) if self.kinds else fields)]
        self.counts = np.frombuffer(arrays.get("counts", b""), np.int64)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the keys are known, their places, and a row of numbers for each field of these."""
        group = (wanted >> np.uint64(64 - self.bits)).astype(np.int64)
        low, end = self.starts[group].astype(np.int64), self.starts[group + 1].astype(np.int64)
        wanted, high, last = shortened(wanted, self.bits, self.keys.dtype), end, len(self.keys) - 1
        for _ in range(int((end - low).max()).bit_length()):  # halves all groups at once
            middle = (low + high) >> 1
            after = (low < high) & (self.keys[middle.clip(max=last)] < wanted)
            low, high = np.where(after, middle + 1, low), np.where(after, high, middle)
        hit = np.flatnonzero((low < end) & (self.keys[low.clip(max=last)] == wanted))
        at, rows = low[hit], np.zeros((len(self.columns), len(hit)), np.int64)
        for row, (small, large_at, large) in zip(rows, self.columns):
            row[:] = small[at]
            big = np.flatnonzero(row == LARGE)
            row[big] = large[np.searchsorted(large_at, at[big])]
        return hit, at, np.stack([numbers[rows[0]] for numbers in self.kinds]) if self.kinds else rows


class Ranges:
    """Sorted keys in ranges of hashes, mapped from the model's files."""

    def __init__(self, folder: str, kind: str, parts: int, *fields: str) -> None:
        names = [f"{kind}.{i}" for i in range(parts)]
        self.parts = [KeyFile(folder, n, fields) if os.path.exists(os.path.join(folder, n)) else None for n in names]
        self.fields = len(fields)
        #: Number of keys, sum of their times, and how many have times of 1 to 4.
        self.counts = sum((p.counts for p in self.parts if p and len(p.counts)), np.zeros(6, np.int64))
        self.firsts = np.cumsum([1, *(len(p.keys) if p else 0 for p in self.parts)])

    def find(self, keys: np.ndarray, contexts: np.ndarray | None = None, numbered: bool = False) -> np.ndarray:
        """A row for each field, 0 where the key is unknown. Keys are looked up in order, so files are read forwards.

        Sequences are in the range of their ``contexts``, other keys in their own.
        If ``numbered``, the first row has the keys' places in the whole level, from 1.
        """
        wanted, one, place = distinct(keys)
        return self.find_distinct(wanted, None if contexts is None else contexts[one], numbered)[:, place]

    def find_distinct(self, wanted: np.ndarray, contexts: np.ndarray | None = None, numbered: bool = False) -> np.ndarray:
        """The same for distinct keys in order."""
        out = np.zeros((self.fields + numbered, len(wanted)), np.int64)
        part = part_of(wanted if contexts is None else contexts, len(self.parts))
        order = part_order(part, len(self.parts))
        cuts = part_cuts(part[order], len(self.parts))
        for known, number, a, b in zip(self.parts, self.firsts, cuts, cuts[1:]):
            if b > a and known:
                rows = order[a:b]
                hit, at, values = known.find(wanted[rows])
                out[:, rows[hit]] = np.stack([number + at, *values]) if numbered else values
        return out


class TextWords:
    """Rows of the lower-case words of texts; ``known`` has the number and the count of each row's word.

    Numbers come from ``vocabulary``. Unknown words have number 0, texts' beginnings the one after the last word's.
    """

    def __init__(self, vocabulary: Ranges) -> None:
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.words, self.known = WordRows(), np.zeros((2, 0), np.int64)
        self.words.rows([START, END])
        self.look_up_new()
        self.known[:, 0] = self.vocabulary.counts[0] + 1, 0

    def look_up_new(self) -> np.ndarray:
        """Numbers and counts of the words since the last call."""
        new = self.vocabulary.find(hashes_of(self.words.take_new()), numbered=True)
        self.known = np.concatenate([self.known, new], axis=1)
        return new

    def rows(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Rows of all texts' words, each text between its beginning and end, and where each text begins."""
        words: list[bytes] = []
        starts = []
        for text in texts:
            starts.append(len(words))
            words += [START, *text.lower().split(), END]
        return self.words.rows(words), np.array(starts, np.int64)


class PairScorer:
    """Scores texts with the model in ``folder``."""

    def __init__(self, folder: str) -> None:
        parts, self.order = np.frombuffer(mapped_arrays(folder, "model")["shape"], np.int64).tolist()
        self.word, self.before = (Ranges(folder, str(level), parts, "times") for level in (RAW, FOLLOWING))
        self.vocabulary, self.tokens = self.word.counts[:2]
        second_words, self.pairs, *befores = self.before.counts
        self.word_discounts = discounts(np.array(befores))
        seen = np.array([*befores[:2], second_words - sum(befores[:2])])
        self.kept_for_any = float(seen @ self.word_discounts[1:]) / max(self.pairs, 1) if self.pairs else 1.0
        self.levels = []
        for level in range(2, self.order + 1):
            known = Ranges(folder, str(level), parts, "times")
            context = Ranges(folder, f"c{level}", parts, *FOLLOWERS)
            self.levels.append((known, context, discounts(known.counts[2:])))
        self.forget()

    def forget(self) -> None:
        self.words = TextWords(self.word)
        self.known = np.zeros((5, 0))
        self.look_up(self.words.known)

    def look_up(self, words: np.ndarray) -> None:
        """Add of each new word (number and count) its count, its base score, its probability after any word, and what follows it."""
        wanted, _, place = distinct(gram_keys(words[:1])[1])
        count, before = words[1], self.before.find_distinct(wanted)[0, place]
        base = np.log10((count + 0.5) / (self.tokens + 0.5 * (self.vocabulary + 1)))
        any_ = (before - self.word_discounts[before.clip(max=3)]) / max(self.pairs, 1) + self.kept_for_any / (self.vocabulary + 1)
        self.known = np.concatenate([self.known, [count, base, any_, *self.followers(2, wanted)[:, place]]], axis=1)

    def followers(self, level: int, contexts: np.ndarray) -> np.ndarray:
        """How often a word follows each context (distinct, in order; at least 1), and what is kept for words that never did."""
        _, context, taken = self.levels[level - 2]
        total, *of = context.find_distinct(contexts)
        return np.stack([total.clip(min=1), np.where(total > 0, taken[1:] @ np.array(of) / total.clip(min=1), 1)])

    def token_scores(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """log10 probability of every word and end, given the numbers of texts' words and where the texts begin."""
        self.look_up(self.words.look_up_new())
        numbers = grams(rows, starts, self.order)
        words, chance, (total, kept) = self.words.known[0, numbers], self.known[2, numbers[-1]], self.known[3:, numbers[-2]]
        first = starts - np.arange(len(starts))
        for level, (known, _, taken) in enumerate(self.levels, 2):
            contexts, keys = gram_keys(words[-level:])
            wanted, one, place = distinct(keys)
            times = known.find_distinct(wanted, contexts[one])[0]
            chance = (times - taken[times.clip(max=3)])[place] / total + kept * chance
            if level < self.order:  # A word's sequence is the next word's context; texts' first words follow beginnings alone.
                total, kept = self.followers(level + 1, wanted)[:, np.r_[0, place[:-1]]]
                total[first], kept[first] = self.followers(level + 1, gram_keys(words[-level - 1:, first[:1]])[0])
        return np.log10(chance)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Per text: tokens, known tokens, base score and the model's score."""
        if self.words.words.full():
            self.forget()
        rows, starts = self.words.rows(texts)
        scores = self.token_scores(rows, starts)
        count, base = self.known[:2, np.delete(rows, starts)]
        return np.add.reduceat(np.stack([np.ones(len(scores)), count > 0, base, scores]), starts - np.arange(len(starts)), axis=1)


def score_texts(docs: DataFrame, folder: str, text: str = "text") -> DataFrame:
    """Append n_tokens, n_known, base_score, score and perplexity of each whole text (null: empty).

    ``folder`` comes from ``learn_pairs``. Scores are log10 probabilities;
    words are lower-cased, and each text has an end token. Columns that
    ``docs`` has under these names are replaced.
    """
    def make():
        scorer = copy(scorer_of(folder))  # the words it gets to know are freed with the task
        scorer.forget()

        def compute(texts: pa.Array) -> list[pa.Array]:
            n, known, base, score = np.concatenate([scorer.score(chunk) for chunk in text_chunks(texts, binary=True)], axis=1)
            return [pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(score), pa.array(10 ** (-score / n))]
        return compute

    return add_arrow_columns(docs, text, "n_tokens long, n_known long, base_score double, score double, perplexity double", make)


@lru_cache(1)
def scorer_of(folder: str) -> PairScorer:
    """One scorer per worker process, kept from task to task."""
    return PairScorer(folder)


def scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of four fifths of them."""
    docs = documents(spark, folder).select("doc_id", "text", (fold_of(F.col("doc_id")) == 1).alias("held_out"))
    model = learn_pairs(docs.where("not coalesce(held_out, false)"))
    tokens = int(scorer_of(model).tokens)
    return score_texts(docs, model).select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                                           "base_score", "score", "perplexity")
