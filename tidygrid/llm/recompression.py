"""Removing word sequences that an earlier document already has, by recompression.

Rounds of recompression turn each text into ever fewer symbols: runs of one
symbol, and pairs of a left and a right symbol, get a name that follows from
what they hold. So every task gives equal sequences equal symbols, except near
their ends. The widest symbols that lie safely inside a window of words file it:
windows that share an anchor form a passage, and equal windows have equal
anchors. Spark then finds the anchors that several documents share, the first
document of each passage, and, where passages differ around a shared anchor,
the first document of each single window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.llm.common import REMEMBERED_WORDS, documents, ranges, row_ranges
from tidygrid.llm.graph import discard, free_shuffles, saved

#: Rounds of recompression before windows are filed; a symbol then holds three words on average.
ROUNDS = 4
#: Words of a long text that are looked at together.
PIECE = 1 << 20
PASSAGE = "doc_id long, first long, number long, anchor long, content long"
#: An anchor's place takes the low bits of the value by which windows choose it.
PLACE = (1 << 24) - 1


class WordIds(dict):
    """Hashes of words, remembered while there is room."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(word) <= 64:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def name(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Names of the pairs (a, b)."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def window_names(ids: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Names of the ``length`` symbols from each place on, put together from those of 1, 2, 4, 8 and 16 symbols."""
    out, block, size = np.full(len(at), length, np.uint64), ids, 1
    done, at = 0, at.copy()
    while True:
        times = (length - done) // size if size == 16 else (length // size) % 2
        for _ in range(times):
            out = name(out, block[at])
            at += size
            done += size
        if size == 16 or done == length:
            return out
        block, size = name(block[:-size], block[size:]) if len(block) > size else block[:0], size * 2


def recompress(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, low, high) after all rounds over texts laid end to end.

    Boundary j lies before symbol j; whether it is there depends only on the
    words from low[j] up to high[j]. A text's own ends depend on what lies
    beyond them, so nothing that reaches them counts as inside a window.
    """
    n = len(ids)
    low = high = origin = np.arange(n + 1)
    fixed = np.zeros(n + 1, bool)
    fixed[starts], fixed[n] = True, True
    symbols = ids
    for number in range(ROUNDS):
        inner = ~fixed[1:-1]
        # Runs of one symbol.
        run = np.flatnonzero(np.r_[True, (symbols[1:] != symbols[:-1]) | ~inner])
        times = np.diff(np.r_[run, len(symbols)]).astype(np.uint64)
        single = symbols[run]
        named = np.where(times > 1, name(single, times), single)
        # Pairs: a symbol of the left half of the alphabet before one of the right half.
        right = (single >> np.uint64(7 * number + 3)) & np.uint64(1) == 1
        joins = np.r_[False, ~right[:-1] & right[1:] & ~fixed[run[1:]]]
        kept = ~joins
        follows = np.r_[joins[1:], False]
        symbols = np.where(follows, name(named, np.r_[named[1:], named[:1]]), named)[kept]
        place = run[kept]
        # What a boundary's fate depends on reaches to the neighbouring boundaries; a text's own end would have met other neighbours elsewhere.
        at, ends = origin[place], fixed[place]
        low, high = np.where(ends, at - 1, low[place - 1]), np.where(ends, at + 1, high[place + 1])
        low, high, fixed, origin = np.r_[low, n - 1], np.r_[high, n + 1], np.r_[ends, True], np.r_[at, n]
    return symbols, low, high


def passages(ids: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first, number, anchor, content): all windows of ``length`` words inside the texts, as runs with one anchor each.

    Which anchor a window has follows from its own words alone.
    """
    n = len(ids)
    at = ranges(starts, np.maximum(np.diff(np.r_[starts, n]) - length + 1, 0))
    if not len(at):
        return (at, at, *[at.astype(np.uint64)] * 2)
    symbols, low, high = recompress(ids, starts)
    m = len(symbols) - 1
    # Boundary j + 1 is told by the symbols on both sides of it, so it depends on what these depend on.
    anchors = name(symbols[:-1], symbols[1:])
    begin = np.cumsum(np.bincount(low[:m] + 1, minlength=n + 2))[at]
    end = np.cumsum(np.bincount(high[2:], minlength=n + 2))[at + length]
    chosen = np.full(len(at), -1)
    inside = np.flatnonzero(end > begin)
    if len(inside):
        begin, end = begin[inside], end[inside]
        # The smallest value of each stretch, from those of stretches of 1, 2, 4, ... boundaries.
        least = [anchors & ~np.uint64(PLACE) | np.arange(m).astype(np.uint64)]
        while 2 << (len(least) - 1) <= (end - begin).max():
            reach = 1 << (len(least) - 1)
            last = least[-1]
            least.append(np.minimum(last, np.r_[last[reach:], last[-reach:]]))
        table, step = np.concatenate(least), np.frexp(end - begin)[1].astype(np.int64) - 1
        best = np.minimum(table[step * m + begin], table[step * m + end - (1 << step)])
        chosen[inside] = (best & np.uint64(PLACE)).astype(np.int64)
    key = np.where(chosen >= 0, anchors[chosen], np.uint64(0)) if m else np.zeros(len(at), np.uint64)
    # Windows without a safe symbol, as in long repetitions, choose their smallest word.
    bare = np.flatnonzero(chosen < 0)
    for lo in range(0, len(bare), 1 << 15):
        some = bare[lo:lo + (1 << 15)]
        words = at[some][:, None] + np.arange(length)
        pick = words[np.arange(len(some)), np.argmin(ids[words], axis=1)]
        chosen[some], key[some] = m + pick, ids[pick]
    new = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (np.diff(at) != 1)])
    first, number, key = at[new], np.diff(np.r_[new, len(at)]), key[new]
    ends = [window_names(ids, first, length), window_names(ids, first + number - 1, length)]
    content = np.where(number > 1, name(name(*ends), number.astype(np.uint64)), ends[0])
    first, number, new = alike(first, number, content)
    return first, number, key[new], content[new]


def alike(first: np.ndarray, number: np.ndarray, content: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, number, place) with successive single windows of equal words, as in a repeated word, joined to one run."""
    new = np.flatnonzero(np.r_[True, (content[1:] != content[:-1]) | (np.diff(first) != 1) | (number[1:] != 1) | (number[:-1] != 1)])
    return first[new], np.add.reduceat(number, new), new


def _texts(batch: pa.RecordBatch, length: int):
    """(rows, first words, word ids, starts) of texts a few MB at a time; long texts in pieces that overlap by a window less a word."""
    ids = WordIds()
    texts = batch.column("text")
    for lo, n in row_ranges(texts):
        rows, starts, parts, total = [], [], [], 0
        for row, text in enumerate(texts.slice(lo, n).cast(pa.binary()).to_pylist(), lo):
            words = (text or b"").split()
            if len(words) > PIECE:
                for first in range(0, len(words), PIECE):
                    yield [row], [first], ids.of(words[first:first + PIECE + length - 1]), np.array([0])
            elif words:
                rows.append(row)
                starts.append(total)
                parts.append(words)
                total += len(words)
        if rows:
            yield rows, [0] * len(rows), ids.of([w for words in parts for w in words]), np.array(starts)


def _file(length: int):
    def run(batches):
        for batch in batches:
            docs = np.asarray(batch.column("doc_id"))
            for rows, firsts, ids, starts in _texts(batch, length):
                first, number, anchor, content = passages(ids, starts, length)
                text = np.searchsorted(starts, first, "right") - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(docs[np.array(rows)[text]]), pa.array(first - starts[text] + np.array(firsts)[text]), pa.array(number),
                    pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))], names=["doc_id", "first", "number", "anchor", "content"])
    return run


def _single_windows(length: int):
    """Every window of the passages ``at``, under the passage's anchor and the window's name."""
    def run(batches):
        ids = WordIds()
        for batch in batches:
            for lo, n in row_ranges(batch.column("text")):
                part = batch.slice(lo, n)
                texts = [text.split() for text in part.column("text").cast(pa.binary()).to_pylist()]
                words = ids.of([w for text in texts for w in text])
                runs = part.column("at").flatten()
                text = np.repeat(np.arange(n), np.diff(np.asarray(part.column("at").offsets)))
                start = np.cumsum([0, *map(len, texts)])
                number = np.asarray(runs.field("number")).astype(np.int64)
                # A passage of the first document is looked at window by window, a few at a time.
                cuts = np.flatnonzero(np.diff(np.cumsum(number) // PIECE, prepend=-1))
                for a, b in zip(cuts, [*cuts[1:], len(number)]):
                    at = ranges(np.asarray(runs.field("first"))[a:b] + start[text[a:b]], number[a:b])
                    if not len(at):
                        continue
                    content = window_names(words, at, length)
                    row = np.repeat(np.arange(a, b), number[a:b])
                    first, count, new = alike(at, np.ones(len(at), np.int64), content)
                    row = row[new]
                    yield pa.RecordBatch.from_arrays([
                        part.column("doc_id").take(pa.array(text[row])), pa.array(first - start[text[row]]), pa.array(count),
                        runs.field("anchor").take(pa.array(row)), pa.array(content[new].view(np.int64))], names=["doc_id", "first", "number", "anchor", "content"])
    return run


def _cut(length: int):
    def run(batches):
        for batch in batches:
            for lo, n in row_ranges(batch.column("text")):
                part = batch.slice(lo, n)
                counts, removed, kept = [], [], []
                for text, runs in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("at")):
                    words = (text or b"").split()
                    counts.append(len(words))
                    if runs.is_valid:
                        ends = np.zeros(len(words) + 1, np.int64)
                        first = np.asarray(runs.values.field("first"))
                        np.add.at(ends, first, 1)
                        np.add.at(ends, first + np.asarray(runs.values.field("number")) + length - 1, -1)
                        words = [words[k] for k in np.flatnonzero(np.cumsum(ends[:-1]) == 0).tolist()]
                    removed.append(counts[-1] - len(words))
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                                 names=["doc_id", "n_words", "n_removed", "kept"])
    return run


def repeated_windows(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, first, number): runs of windows of ``length`` words whose words also occur in a document with a smaller id."""
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    filed = saved(texts.mapInArrow(_file(length), PASSAGE), "passages")
    kinds = filed.groupBy("anchor", "content").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    shared = kinds.groupBy("anchor").agg(F.min("earliest").alias("low"), F.max("latest").alias("high"), F.count("*").alias("kinds")).where("low < high")
    kinds = kinds.join(shared, "anchor").select("anchor", "content", "earliest", (F.col("kinds") > 1).alias("varied"))
    found = saved(filed.join(kinds, ["anchor", "content"]).where("doc_id > earliest or varied")
                  .select("doc_id", "first", "number", "anchor", (F.col("doc_id") > F.col("earliest")).alias("repeats")), "shared-passages")
    discard(filed)
    # A passage's first document may still share some of its windows with others that differ around the anchor.
    single = found.where("not repeats").groupBy("doc_id").agg(F.collect_list(F.struct("first", "number", "anchor")).alias("at")).join(texts, "doc_id")
    single = saved(single.mapInArrow(_single_windows(length), PASSAGE), "windows")
    firsts = single.groupBy("anchor", "content").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).where("earliest < latest")
    more = saved(single.join(firsts, ["anchor", "content"]).where("doc_id > earliest").select("doc_id", "first", "number"), "shared-windows")
    discard(single)
    free_shuffles(docs.sparkSession)
    return found.where("repeats").select("doc_id", "first", "number").unionByName(more)


def remove_repeated_words(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) per row of ``docs`` (doc_id long, text).

    Words are runs of anything but ASCII white space. Each word is removed that
    lies in a window of ``length`` words whose words occur, in this order, in a
    document with a smaller id. Windows are judged on the input, so a sequence
    stays in its first document and goes from all others. kept holds the other
    words joined by single spaces. Repeats within one document stay. A null or
    empty text has no words. Ids are to be distinct; a document without an id keeps all
    its words and removes none of others. Other columns are ignored.
    """
    found = repeated_windows(docs, length).groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("first", "number")).alias("at"))
    return docs.select("doc_id", "text").join(found, F.col("doc_id") == F.col("of"), "left").select("doc_id", "text", "at") \
        .mapInArrow(_cut(length), "doc_id long, n_words long, n_removed long, kept string")


def repeated_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed per document, and the hash of what is left."""
    return remove_repeated_words(documents(spark, folder)).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
