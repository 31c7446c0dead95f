"""Near-duplicate vectors by hashing to points of the E8 lattice.

Each table projects the unit vectors to eight random directions. The lattice is
two shifted copies of a simpler one; a vector is filed under its nearest point
in either, so that neighbours on both sides of a cell's border meet. Vectors
that meet are compared by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.llm.graph import components, local_roots, saved
from tidygrid.sources.tables import read_table

#: Vectors of one cell that are compared with one another in one go; larger cells are split into such blocks.
BLOCK_ROWS = 2048


def nearest_even_points(x: np.ndarray) -> np.ndarray:
    """The nearest points of whole numbers with an even sum: if rounding gives an odd sum, the worst coordinate goes the other way."""
    near = np.rint(x)
    off = x - near
    odd = np.flatnonzero(near.sum(1) % 2)
    worst = np.abs(off[odd]).argmax(1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


class LatticeTables:
    """Cells of unit vectors in every table."""

    def __init__(self, dims: int, tables: int, cell_size: float) -> None:
        rng = np.random.default_rng(8)
        self.directions = np.concatenate([np.linalg.qr(rng.normal(size=(max(dims, 8), 8)))[0][:dims] for _ in range(tables)], axis=1)
        self.directions /= cell_size * np.sqrt(8 / max(dims, 8))  # the usual length of a projected unit vector
        self.mixer = rng.integers(1, 1 << 62, 8) * 2 + 1
        self.marks = rng.integers(1, 1 << 62, (tables, 2))

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """One row per vector with two cells for each table, as numbers."""
        out = []
        for table, x in enumerate(np.split(unit @ self.directions, self.directions.shape[1] // 8, axis=1)):
            for copy, shift in enumerate((0.0, 0.5)):
                points = (2 * (nearest_even_points(x - shift) + shift)).astype(np.int64)
                mixed = (points * self.mixer).sum(1) + self.marks[table, copy]
                out.append(mixed ^ (mixed >> 29))
        return np.stack(out, axis=1)


def unit_vectors(column: pa.Array) -> np.ndarray:
    vectors = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(vector: str) -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def linked_vectors(distinct: DataFrame, dims: int, least_cosine: float, tables: int, cell_size: float) -> DataFrame:
    """Links among distinct vectors (node, copies, vector): rows (a, b, n).

    n adds up to the copies of the vectors linked to a; the links (a, b) join
    the same components as all links do.
    """
    def file(batches: Iterator[pa.RecordBatch]):
        lattice = LatticeTables(dims, tables, cell_size)
        for batch in batches:
            if batch.num_rows:
                cells = lattice.cells(unit_vectors(batch.column(1)))
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.asarray(batch.column(0)), cells.shape[1])), pa.array(cells.ravel())], names=["node", "cell"])

    filed = saved(distinct.select("node", "vector").mapInArrow(file, "node long, cell long"), "cells")
    shared = filed.groupBy("cell").agg(F.count("*").alias("rows")).where("rows > 1").withColumn("blocks", F.ceil(F.col("rows") / BLOCK_ROWS))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    placed = filed.join(shared, "cell").withColumn("block", block) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("node", "cell", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")) \
        .join(distinct, "node").repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")

    def compare(batches: Iterator[pa.RecordBatch]):
        lattice = LatticeTables(dims, tables, cell_size)
        names = ["node", "cell", "block", "low", "high", "copies"]
        rest: pa.Table | None = None

        def links(table: pa.Table) -> pa.RecordBatch:
            node, cell, block, low, high, copies = (table[c].to_numpy() for c in names)
            unit = unit_vectors(table["vector"].combine_chunks())
            cells = lattice.cells(unit)
            starts = np.flatnonzero(np.r_[True, (cell[1:] != cell[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])])
            pairs = [np.zeros((2, 0), np.int64)]
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(node)]):
                if b - a > 1:
                    i, j = np.nonzero(np.triu(unit[a:b] @ unit[a:b].T >= least_cosine - 1e-9, 1))
                    if low[a] != high[a]:  # two blocks of a large cell: what is within one is compared elsewhere
                        across = block[a + i] != block[a + j]
                        i, j = i[across], j[across]
                    pairs.append(np.stack([i, j]) + a)
            i, j = np.concatenate(pairs, axis=1)
            exact = np.einsum("nd,nd->n", unit[i], unit[j]) >= least_cosine
            # Vectors that share several cells count once: where they first meet.
            meet = cells[i] == cells[j]
            exact &= cells[i, meet.argmax(1)] == cell[i]
            i, j = i[exact], j[exact]
            n = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
            root = local_roots(len(node), i, j)
            some = n > 0
            return pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(node[root][some]), pa.array(n[some].astype(np.int64))], names=["a", "b", "n"])

        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            keys = np.stack([table[c].to_numpy() for c in ("cell", "low", "high")])
            last = np.flatnonzero((keys != keys[:, -1:]).any(0)) if len(table) else []
            whole = int(last[-1]) + 1 if len(last) else 0
            if whole:
                yield links(table.slice(0, whole))
            rest = table.slice(whole)
        if rest is not None and len(rest):
            yield links(rest)

    return placed.select("node", "cell", "block", "low", "high", "copies", "vector").mapInArrow(compare, "a long, b long, n long")


def near_vectors(vectors: DataFrame, least_cosine: float = 0.95, tables: int = 12, cell_size: float = 0.57,
                 vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector: its id, n_links, component_id and kept.

    n_links counts the other vectors found with a cosine of ``least_cosine`` or
    more, equal vectors among them; the component is the smallest id that links
    reach; kept marks that vector. Vectors that are null, zero or have null or
    non-finite components link with nothing, nor do vectors of different
    lengths. Repeated rows count as separate vectors. At cosine 0.95 a link is
    found in one table in about six of ten cases, so 12 tables miss about one in 40,000.
    """
    rows = saved(vectors.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
                 .withColumn("vector", F.when(usable("vector"), F.col("vector"))), "vectors")
    alone = rows.where("vector is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    grouped = rows.where("vector is not null").withColumn("node", F.xxhash64("vector"))
    distinct = saved(grouped.groupBy("node").agg(F.count("*").alias("copies"), F.min("id").alias("first"), F.first("vector").alias("vector")), "distinct-vectors")
    sizes = [r[0] for r in distinct.select(F.size("vector")).distinct().collect()]
    links = distinct.sparkSession.createDataFrame([], "a long, b long, n long")
    for size in sizes:
        same = distinct.where(F.size("vector") == size).select("node", "copies", "vector")
        links = links.unionByName(linked_vectors(same, size, least_cosine, tables, cell_size))
    links = saved(links, "vector-links")
    labels = distinct.select("node", "copies", "first") \
        .join(links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others")), "node", "left") \
        .join(components(links), "node", "left").withColumn("root", F.coalesce("component", "node"))
    labels = labels.join(labels.groupBy("root").agg(F.min("first").alias("component_id")), "root") \
        .select("node", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    found = grouped.select("id", "node").join(labels, "node").select("id", "n_links", "component_id")
    return found.unionByName(alone).select(F.col("id").alias(vec_id), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more, and the one of each group to keep."""
    return near_vectors(read_table(spark, folder, "embeddings"))
