"""Near-duplicate documents by 64-bit similarity fingerprints.

Two fingerprints that differ in few bits agree on one of a few bit groups, and
on one of a few smaller groups of what is left. Spark brings together the
fingerprints that agree on both. In each task they are sorted by Gray rank,
which puts similar patterns side by side; blocks of neighbours form the nodes
of a tree. A node holds the bits that all below it share and its parent does
not fix yet, so a search adds up differences on its way down and leaves out
whole groups as soon as there are too many.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidygrid.llm.common import add_arrow_columns, documents, ranges, text_chunks
from tidygrid.llm.graph import components, local_roots, saved

#: Children of an index node.
FANOUT = 16
#: Fingerprints searched for at once within a task.
SEARCHED_AT_ONCE = 1 << 13


def fingerprint(text: bytes, words: int) -> int:
    """A bit is 1 if it is set in over half the hashes of the text's word shingles; 0 without words."""
    found = text.lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(42)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int = 3, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Append each whole text's fingerprint as a long. Null counts as an empty text; a column named ``out`` is replaced."""
    def make():
        def compute(texts: pa.Array) -> list[pa.Array]:
            return [pa.array([fingerprint(t, words) for chunk in text_chunks(texts, binary=True) for t in chunk], pa.int64())]
        return compute

    return add_arrow_columns(docs, text, f"`{out}` long", make)


def shared_bit_masks(max_bits: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``max_bits`` agree on all bits of one of them."""
    parts = max_bits + 1
    masks = []
    for i in range(parts):
        group = range(64 * i // parts, 64 * (i + 1) // parts)
        rest = [b for b in range(64) if b not in group]
        for j in range(parts):
            bits = [*group, *rest[len(rest) * j // parts:len(rest) * (j + 1) // parts]]
            masks.append(sum(1 << b for b in bits))
    return masks


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


class GrayIndex:
    """Trees over groups of fingerprints that come sorted by group and, within it, by Gray rank."""

    def __init__(self, prints: np.ndarray, group: np.ndarray) -> None:
        self.prints = prints
        self.root = np.cumsum(np.r_[False, group[1:] != group[:-1]])
        ones, zeros = [prints], [~prints]
        self.children: list[np.ndarray] = []
        while len(group) > self.root[-1] + 1:
            starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            place = np.arange(len(group)) - np.repeat(starts, np.diff(np.r_[starts, len(group)]))
            heads = np.flatnonzero(place % FANOUT == 0)
            self.children.append(np.r_[heads, len(group)])
            ones.append(np.bitwise_and.reduceat(ones[-1], heads))
            zeros.append(np.bitwise_and.reduceat(zeros[-1], heads))
            group = group[heads]
        self.ones = ones
        self.own_bits = [a | b for a, b in zip(ones, zeros)]
        for level, heads in enumerate(self.children):  # the parent has counted the bits that it fixes
            self.own_bits[level] &= ~np.repeat((ones[level + 1] | zeros[level + 1]), np.diff(heads))

    def links(self, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of fingerprints of one group that differ in ``max_bits`` or fewer, without every link that others imply."""
        found = [np.zeros((2, 0), np.int64)]
        for low in range(0, len(self.prints), SEARCHED_AT_ONCE):
            query = np.arange(low, min(low + SEARCHED_AT_ONCE, len(self.prints)))
            node, sum_ = self.root[query], 0
            for level in range(len(self.children), -1, -1):
                if level < len(self.children):
                    first, size = self.children[level][node], np.diff(self.children[level])[node]
                    query, sum_, node = np.repeat(query, size), np.repeat(sum_, size), ranges(first, size)
                sum_ = sum_ + np.bitwise_count((self.prints[query] ^ self.ones[level][node]) & self.own_bits[level][node])
                near = sum_ <= max_bits
                query, node, sum_ = query[near], node[near], sum_[near]
            pairs = np.stack([query, node])[:, query < node]
            nodes, local = np.unique(pairs, return_inverse=True)
            root = local_roots(len(nodes), *local.reshape(pairs.shape))
            found.append(np.stack([nodes, nodes[root]]))
        return tuple(np.concatenate(found, axis=1))


def print_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join the distinct fingerprints (column ``fingerprint``) within ``max_bits`` into their components."""
    masks = [m - (1 << 64) if m >> 63 else m for m in shared_bit_masks(max_bits)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    spread = prints.select(F.explode(keys).alias("key"), "fingerprint").repartition("key")

    def search(batches):
        columns = [(np.asarray(b.column(0)), np.asarray(b.column(1))) for b in batches if b.num_rows]
        if not columns:
            return
        group, found = (np.concatenate(c) for c in zip(*columns))
        found = found.view(np.uint64)
        order = np.lexsort((gray_rank(found), group))
        a, b = GrayIndex(found[order], group[order]).links(max_bits)
        found = found[order].view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found[a]), pa.array(found[b])], names=["a", "b"])

    return spread.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    Documents link if their fingerprints differ in ``max_bits`` or fewer; the
    component is the smallest id that links reach. Texts without words (also
    null) share fingerprint 0. Repeated rows stay repeated. Other columns are
    left out. A null id is passed over when the smallest is taken.
    """
    prints = saved(fingerprints(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), words)
                   .select("id", "fingerprint"), "fingerprints")
    return prints.join(print_components(prints, max_bits), "fingerprint").select(F.col("id").alias(doc_id), "fingerprint", "component_id")


def print_components(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, component_id) of the fingerprints in ``prints`` (id, fingerprint)."""
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    linked = components(print_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(linked, distinct.fingerprint == linked.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    return rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near copies: of each component the row with the smallest id stays, of equal ids one row."""
    rows = docs.withColumn("__row", F.monotonically_increasing_id())
    rows = saved(fingerprints(rows, words, text, "__print"), "fingerprinted")
    prints = rows.select(F.struct(F.col(doc_id).isNull().alias("last"), F.col(doc_id), F.col("__row").alias("row")).alias("id"),
                         F.col("__print").alias("fingerprint"))
    kept = print_components(prints, max_bits).select(F.col("component_id.row").alias("__row")).distinct()
    return rows.join(kept, "__row", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Similar documents by fingerprints of three-word shingles that differ in at most two bits."""
    return near_duplicates(documents(spark, folder), words=3, max_bits=2).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
