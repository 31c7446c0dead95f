"""Removal of passages that occur earlier in a corpus, byte by byte.

Every string of ``length`` bytes is filed under one of the shorter strings in
it, chosen by hash, so equal strings are always filed alike. Neighbouring
strings under the same choice form a passage. Equal passages are settled by
their hashes. Passages that are filed alike but differ are cut out of their
texts and compared by a suffix array over all of them: it grows from the
passages' ends by one symbol of each passage a round, and keeps the preceding
symbols (the collection's Burrows-Wheeler transform) in a file that each round
reads and writes from front to back. Where
too many different passages are filed alike for one array, each of their strings
is looked up by its hash instead.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from itertools import compress
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.llm.common import add_arrow_columns, documents, row_ranges
from tidygrid.llm.graph import discard, free_shuffles, saved

#: Bytes by which whole texts, and then the passages that need a closer look, are filed.
FIRST_CHOICE, SECOND_CHOICE = 32, 80
#: Passages that differ but are filed alike, beyond which they are cut up and filed anew: by the second choice, then string by string.
CROWDED = 1000
#: Bytes hashed at once; longer texts go in overlapping blocks.
BLOCK = 1 << 22
#: Passages in one suffix array, about.
PASSAGES_AT_ONCE = 2000
#: Symbols of a suffix array that are counted together, a multiple of eight.
COUNTED_AT_ONCE = 128
MULTIPLIER = 0x9E3779B97F4A7C15


def powers(base: int, n: int) -> np.ndarray:
    return np.r_[np.uint64(1), np.full(n, base, np.uint64)].cumprod(dtype=np.uint64)


class PassageFinder:
    """Cuts texts into passages: runs of strings of ``length`` bytes that are filed under the same ``choice`` bytes."""

    def __init__(self, length: int, choice: int) -> None:
        self.length, self.choice = length, choice
        self.up, self.down = powers(MULTIPLIER, BLOCK + length), powers(pow(MULTIPLIER, -1, 1 << 64), BLOCK + length)
        self.letters = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)

    def __call__(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """(key, content, first byte, number of strings) of each passage in texts that lie end to end."""
        parts = [self.block(data[lo:lo + BLOCK + self.length - 1], ends - lo, lo) for lo in range(0, len(data), BLOCK)]
        return tuple(np.concatenate(c) for c in zip(*parts)) if parts else tuple(np.zeros((4, 0), np.uint64))

    def hashes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Running sums, whose differences tell strings apart, and the key of the ``choice`` bytes from each byte on."""
        sums = np.r_[np.uint64(0), (self.letters[data] * self.up[:len(data)]).cumsum(dtype=np.uint64)]
        n = max(0, len(data) - self.choice + 1)
        keys = (sums[self.choice:] - sums[:n]) * self.down[:n]
        keys ^= keys >> np.uint64(32)
        keys *= np.uint64(0xD6E8FEB86659FD93)
        keys ^= keys >> np.uint64(32)
        return sums, keys

    def may_repeat(self, passages: list[bytes], keys: np.ndarray) -> np.ndarray:
        """Which passages can share a string of ``length`` bytes with another of their key.

        The string holds their common choice and at least half of its other bytes on one side of it.
        Passages that were filed by another choice always may.
        """
        data, ends = np.frombuffer(b"".join(passages), np.uint8), np.cumsum([len(p) for p in passages])
        sums, found = self.hashes(data)
        chosen = np.flatnonzero(found.view(np.int64) == np.repeat(keys, np.diff(ends, prepend=0))[:len(found)])
        row, first = np.unique(np.searchsorted(ends, chosen, "right"), return_index=True)
        chosen, half = chosen[first], (self.length - self.choice) // 2
        shared = np.zeros(len(row), bool)
        for start in (chosen - half, chosen + self.choice):
            inside = np.flatnonzero((start >= np.r_[0, ends][row]) & (start + half <= ends[row]))
            start = start[inside]
            side = (sums[start + half] - sums[start]) * self.down[start] + keys[row[inside]].view(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
            _, kind, times = np.unique(side, return_inverse=True, return_counts=True)
            shared[inside] |= times[kind] > 1
        may = np.ones(len(passages), bool)
        may[row] = shared
        return may

    def block(self, data: np.ndarray, ends: np.ndarray, offset: int) -> tuple[np.ndarray, ...]:
        strings = len(data) - self.length + 1
        if strings <= 0:
            return tuple(np.zeros((4, 0), np.uint64))
        sums, keys = self.hashes(data)
        n = len(keys)
        least = keys & np.uint64(~0xFFFFFF & (1 << 64) - 1) | np.arange(n, dtype=np.uint64)  # of equal choices the first
        width, window = 1, self.length - self.choice + 1
        while 2 * width <= window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if window > width:
            least = np.minimum(least[:width - window], least[window - width:])
        chosen = (least & np.uint64(0xFFFFFF)).astype(np.int64)

        inside = np.ones(strings, bool)  # strings that don't run over a text's end
        for end in ends[(ends > 0) & (ends < len(data))]:
            inside[max(0, end - self.length + 1):end] = False
        fresh = inside & np.r_[True, (chosen[1:] != chosen[:-1]) | ~inside[:-1]]
        first = np.flatnonzero(fresh)
        number = np.diff(np.r_[np.cumsum(inside)[first] - 1, inside.sum()])
        content = (sums[first + number + self.length - 1] - sums[first]) * self.down[first]
        return keys[chosen[first]], content, (first + offset).astype(np.uint64), number.astype(np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes end to end, and where each ends."""
    parts = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts])


def filed_passages(docs: DataFrame, length: int) -> DataFrame:
    """All passages (key, content, place, number) of the rows (doc, sum, text)."""
    def find(batches: Iterator[pa.RecordBatch]):
        finder = PassageFinder(length, FIRST_CHOICE)
        for batch in batches:
            for lo, n in row_ranges(batch.column(2)):
                data, ends = text_bytes(batch.column(2).slice(lo, n))
                key, content, first, number = (c.view(np.int64) for c in finder(data, ends))
                row = np.searchsorted(ends, first, "right")
                doc, sum_ = (np.asarray(batch.column(i).slice(lo, n))[row] for i in (0, 1))
                found = (key, content, doc, sum_, first - np.r_[0, ends][row], number)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=["key", "content", "doc", "sum", "start", "number"])

    return docs.select("doc", "sum", "text").mapInArrow(find, "key long, content long, doc long, sum long, start long, number long") \
        .select("key", "content", F.struct("doc", "sum", "start").alias("place"), "number")


def settle_equal(passages: DataFrame, crowded: int) -> DataFrame:
    """Passages (doc, sum, start, number, crowded, key) equal to an earlier one (key null), and the first of each kind if others are filed alike.

    Copies of a row are one document: what lies at the same place is no repetition.
    """
    shared = passages.groupBy("key").agg(F.count("*").alias("times")).where("times > 1")
    passages = saved(passages.join(shared, "key", "left_semi"), "shared-keys")
    kinds = passages.groupBy("key", "content").agg(F.min("place").alias("first"), F.count("*").alias("times"), F.max("number").alias("number"))
    alike = kinds.groupBy("key").agg(F.count("*").alias("kinds"))
    kinds = saved(kinds.join(alike, "key").where("kinds > 1 or times > 1"), "kinds")
    again = passages.join(kinds.where("times > 1").select("key", "content", "first"), ["key", "content"]).where("place > first") \
        .select("place.*", "number", F.lit(False).alias("crowded"), F.lit(None).cast("long").alias("key"))
    settled = saved(again.unionByName(kinds.where("kinds > 1").select("first.*", "number", (F.col("kinds") > crowded).alias("crowded"), "key")), "passages")
    discard(passages)
    discard(kinds)
    return settled


class GrowingSuffixArray:
    """Suffixes of many passages in order, built from their ends by one symbol of each passage a round.

    The file holds the symbol before each suffix, in order of the suffixes (0: none; texts in UTF-8 leave a value free).
    """

    def __init__(self, passages: list[bytes], file: BinaryIO) -> None:
        self.sizes = np.array([len(p) for p in passages], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.data = np.frombuffer(b"".join(passages), np.uint8)
        letters = np.unique(self.data)
        self.kinds = len(letters) + 1
        self.numbers = np.zeros(256, np.uint8)  # of the letters, from 1
        self.numbers[letters] = np.arange(1, self.kinds)
        self.file = file
        self.place = np.arange(len(passages))  # of each passage's longest suffix so far
        self.write(self.symbols(self.place, 0))
        for size in range(1, self.sizes.max(initial=0) + 1):
            self.insert(size)

    def symbols(self, passage: np.ndarray, size: int) -> np.ndarray:
        """The symbol before each passage's suffix of this size."""
        more = self.sizes[passage] > size
        if not more.any():
            return np.zeros(len(passage), np.uint8)
        return np.where(more, self.numbers[self.data[(self.ends[passage] - size - 1) * more]], np.uint8(0))

    def write(self, before: np.ndarray) -> None:
        self.file.seek(0)
        self.file.write(before.data)

    def read(self) -> np.ndarray:
        self.file.seek(0)
        return np.fromfile(self.file, np.uint8)

    def insert(self, size: int) -> None:
        """Insert each passage's suffix of this size.

        A suffix's place among those with its first symbol is the place of its
        rest among the suffixes that this symbol precedes.
        """
        before = self.read()
        passage = np.flatnonzero(self.sizes >= size)
        places = len(self.sizes) + places_by_symbol(before, self.place[passage], self.kinds)
        self.place[passage] = places
        merged = np.empty(len(before) + len(places), np.uint8)
        old = np.ones(len(merged), bool)
        old[places] = False
        merged[old] = before
        merged[places] = self.symbols(passage, size)
        self.write(merged)

    def suffixes(self, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Passage and size of all suffixes of ``least`` bytes and more, in order."""
        before = self.read()
        order = np.argsort(before, kind="stable")
        longer = np.empty(len(before), np.int64)  # where the suffix with one more symbol is
        longer[order] = np.arange(len(before)) + len(self.sizes) - np.count_nonzero(before == 0)
        place, found = np.arange(len(self.sizes)), []
        for size in range(self.sizes.max(initial=0) + 1):
            passage = np.flatnonzero(self.sizes >= size)
            if size:
                place[passage] = longer[place[passage]]
            if size >= least:
                found.append(np.stack([place[passage], passage, np.full(len(passage), size)]))
        place, passage, size = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
        order = np.argsort(place)
        return passage[order], size[order]


def places_by_symbol(symbols: np.ndarray, at: np.ndarray, kinds: int) -> np.ndarray:
    """Where the symbols ``at`` these places would be if all but zeros were sorted, equal ones in order.

    All symbols are below ``kinds``. They are counted by blocks, which costs less than sorting.
    """
    blocks = np.zeros((len(symbols) // COUNTED_AT_ONCE + 1, COUNTED_AT_ONCE), np.uint8)
    blocks.reshape(-1)[:len(symbols)] = symbols
    counts = np.bincount((blocks + np.arange(len(blocks))[:, None] * kinds).reshape(-1), minlength=kinds * len(blocks)).reshape(-1, kinds)
    counts[:, 0] = 0
    up_to = np.cumsum(counts, axis=0)
    smaller = np.cumsum(up_to[-1]) - up_to[-1]
    symbol, block, rest = symbols[at], at // COUNTED_AT_ONCE, at % COUNTED_AT_ONCE
    same = (blocks[block] == symbol[:, None]) & (np.arange(COUNTED_AT_ONCE) < rest[:, None])
    in_block = np.bitwise_count(same.view(np.uint64)).sum(axis=1, dtype=np.int64)
    return smaller[symbol] + up_to[block, symbol] - counts[block, symbol] + in_block


def repeated_strings(passages: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(passage, first byte) of each string of ``length`` bytes that an earlier passage has too."""
    with tempfile.TemporaryFile(buffering=0) as file:
        array = GrowingSuffixArray(passages, file)
        passage, size = array.suffixes(length)
    if not len(passage):
        return passage, size
    strings = np.lib.stride_tricks.sliding_window_view(array.data, length)[array.ends[passage] - size]
    kind = np.cumsum(np.r_[True, (strings[1:] != strings[:-1]).any(axis=1)])
    order = np.lexsort([passage, kind])
    again = order[1:][kind[order[1:]] == kind[order[:-1]]]
    return passage[again], array.sizes[passage[again]] - size[again]


def strings_of(passages: DataFrame, length: int) -> DataFrame:
    """Each string (key, string, doc, sum, start) of the rows (key, passage, doc, sum, start), ``string`` being its hash."""
    def cut(batches: Iterator[pa.RecordBatch]):
        finder = PassageFinder(length, length)
        for batch in batches:
            for lo, n in row_ranges(batch.column(1)):
                part = batch.slice(lo, n)
                data, ends = text_bytes(part.column(1))
                string, _, first, _ = finder(data, ends)
                first = first.astype(np.int64)
                row = np.searchsorted(ends, first, "right")
                key, doc, sum_, start = (np.asarray(part.column(i))[row] for i in (0, 2, 3, 4))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (key, string.view(np.int64), doc, sum_, start + first - np.r_[0, ends][row])],
                                                 names=["key", "string", "doc", "sum", "start"])

    return passages.select("key", "passage", "doc", "sum", "start").mapInArrow(cut, "key long, string long, doc long, sum long, start long")


def differing_repeats(passages: DataFrame, length: int, crowded: int = CROWDED) -> DataFrame:
    """Repeated strings (doc, sum, start, number) among different passages (key, passage, place) that are filed alike.

    A suffix array takes all passages of a key, up to ``crowded``. The strings
    of a key with more are spread over all tasks by their hashes.
    """
    def compare(batches: Iterator[pa.RecordBatch]):
        held: list[dict] = []
        finder = PassageFinder(length, FIRST_CHOICE)

        def settle(rows: list[dict]):
            may = finder.may_repeat([r["passage"] for r in rows], np.array([r["key"] for r in rows], np.int64))
            rows = sorted(compress(rows, may), key=lambda r: (r["doc"], r["sum"], r["start"]))
            which, offset = repeated_strings([r["passage"] for r in rows], length)
            doc, sum_, start = (np.array([r[c] for r in rows], np.int64)[which] for c in ("doc", "sum", "start"))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in (doc, sum_, start + offset, np.ones_like(doc))], schema=schema)

        for batch in batches:
            for row in batch.to_pylist():
                if len(held) >= PASSAGES_AT_ONCE and row["key"] != held[-1]["key"]:
                    yield settle(held)
                    held = []
                held.append(row)
        if held:
            yield settle(held)

    schema = pa.schema([(c, pa.int64()) for c in ("doc", "sum", "start", "number")])
    kinds = passages.groupBy("key").agg(F.count("*").alias("kinds"))
    filed_alike = lambda number: passages.join(kinds.where(number), "key").select("key", "passage", "place.*")
    few = filed_alike(F.col("kinds").between(2, crowded)).repartition("key").sortWithinPartitions("key") \
        .mapInArrow(compare, "doc long, sum long, start long, number long")
    strings = strings_of(filed_alike(F.col("kinds") > max(1, crowded)), length).withColumn("place", F.struct("doc", "sum", "start"))
    firsts = strings.groupBy("key", "string").agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1")
    return few.unionByName(strings.join(firsts, ["key", "string"]).where("place > first").select("place.*", F.lit(1).cast("long").alias("number")))


def repeats(docs: DataFrame, length: int, crowded: int = CROWDED) -> DataFrame:
    """Runs (doc, sum, start, number) of strings of ``length`` bytes that start earlier too, in the rows (doc, sum, text)."""
    settled = settle_equal(filed_passages(docs, length), crowded)

    def cut(batches: Iterator[pa.RecordBatch]):
        finder = PassageFinder(length, SECOND_CHOICE)
        for batch in batches:
            rows = []
            for doc, sum_, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                for span in spans:
                    start, passage = span["start"], text[span["start"]:span["start"] + span["number"] + length - 1]
                    if not span["crowded"]:
                        rows.append((span["key"], passage, {"doc": doc, "sum": sum_, "start": start}))
                        continue
                    key, _, first, number = finder(np.frombuffer(passage, np.uint8), np.array([len(passage)]))
                    rows += [(k, passage[f:f + n + length - 1], {"doc": doc, "sum": sum_, "start": start + f})
                             for k, f, n in zip(key.view(np.int64).tolist(), first.tolist(), number.tolist())]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["key", "passage", "place"])

    kinds = [pa.int64(), pa.binary(), pa.struct([(c, pa.int64()) for c in ("doc", "sum", "start")])]
    wanted = settled.where("key is not null").groupBy("doc", "sum").agg(F.collect_list(F.struct("start", "number", "key", "crowded")).alias("spans"))
    passages = saved(docs.join(wanted, ["doc", "sum"]).select("doc", "sum", F.col("text").cast("binary"), "spans")
                     .mapInArrow(cut, "key long, passage binary, place struct<doc long, sum long, start long>"), "differing")
    firsts = saved(passages.groupBy("key", "passage").agg(F.min("place").alias("place")), "different")
    equal = passages.join(firsts.withColumnRenamed("place", "first"), ["key", "passage"]).where("place > first") \
        .select("place.*", (F.length("passage") - length + 1).cast("long").alias("number"))
    free_shuffles(docs.sparkSession)
    return settled.where("key is null").drop("key", "crowded").unionByName(equal).unionByName(differing_repeats(firsts, length, crowded))


def remove_repeats(docs: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text", as_text: bool = False,
                   crowded: int = CROWDED) -> DataFrame:
    """Append n_bytes, n_removed, n_spans and kept to each row.

    kept holds the remaining bytes or, with ``as_text``, a string without the
    characters of which only a part is left. More than ``crowded`` different
    passages that are filed alike are filed anew by longer strings, in the end
    by all ``length`` bytes.

    Removed is every byte of a string of ``length`` bytes that also starts
    earlier: in a document with a smaller id (null is last), or before in the
    same one. Null counts as an empty text. Documents of the same id are
    ordered by a checksum of their text; copies of a whole row are one document
    and keep the same bytes. Columns that ``docs`` has under these names are replaced.
    """
    keyed = docs.withColumn("__doc", F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1))) \
        .withColumn("__sum", F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")))
    narrow = keyed.select(F.col("__doc").alias("doc"), F.col("__sum").alias("sum"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans = repeats(narrow, length, crowded).groupBy(F.col("doc").alias("__doc"), F.col("sum").alias("__sum")) \
        .agg(F.collect_list(F.struct("start", "number")).alias("__spans"))

    def make():
        def compute(rows: pa.Array) -> list[pa.Array]:
            texts, spans = rows.flatten()
            data, ends = text_bytes(texts)
            begins = np.r_[0, ends[:-1]]
            start, number = (np.asarray(c) for c in spans.flatten().flatten())
            start = start + np.repeat(begins, pc.list_value_length(spans).fill_null(0))
            edges = np.zeros(len(data) + 1, np.int32)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + number + (length - 1), -1)
            gone = np.cumsum(edges[:-1]) > 0
            fresh = gone & ~np.r_[False, gone[:-1]]
            first = begins[begins < ends]
            fresh[first] = gone[first]
            removed, runs = (np.r_[0, np.cumsum(marks)] for marks in (gone, fresh))
            kept = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.r_[0, ends - removed[ends]].astype(np.int32)), pa.py_buffer(data[~gone])])
            if as_text:
                kept = pa.array([k.decode("utf-8", "ignore") for k in kept.to_pylist()], pa.string())
            return [pa.array(ends - begins), *(pa.array(c[ends] - c[begins]) for c in (removed, runs)), kept]
        return compute

    joined = keyed.join(spans, ["__doc", "__sum"], "left").drop("__doc", "__sum").withColumn(
        "__row", F.struct(F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"), F.col("__spans").alias("spans"))).drop("__spans")
    return add_arrow_columns(joined, "__row", f"n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}", make).drop("__row")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the strings of 100 bytes that occur earlier."""
    return remove_repeats(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
