"""Approximate nearest neighbours with a pruned directed graph for each shard.

Vectors join the graph in batches. A greedy search over the graph so far
proposes neighbours for each; of these an edge is kept only if no kept
neighbour is much nearer to its end, so edges lead in many directions. Queries
walk the graph of every shard with a beam of best vectors so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidygrid.llm.graph import saved
from tidygrid.llm.lattice import usable
from tidygrid.sources.tables import read_table

#: Distinct vectors in a shard, about, and queries searched for together.
SHARD_ROWS, QUERY_ROWS = 4096, 1024
#: Edges of a vector; beam while building and searching; how much nearer a kept neighbour must be to replace an edge.
EDGES, BUILD_BEAM, SEARCH_BEAM, SLACK = 32, 64, 256, 1.2
BATCH = 512


class PrunedGraph:
    """The graph over ``vectors``; edges hold positions, -1 for none."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray | None = None) -> None:
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        self.squares = (self.vectors ** 2).sum(1)
        if edges is not None:
            self.edges = edges
            return
        self.edges = np.full((len(vectors), EDGES), -1, np.int32)
        done = 0
        while done < len(vectors):
            batch = np.arange(done, min(len(vectors), done + (min(BATCH, done) or BATCH // 2)))
            near = self.search(self.vectors[batch], BUILD_BEAM)[0] if done else np.tile(batch, (len(batch), 1))
            self.edges[batch] = self.prune(batch, near)
            self.link_back(batch)
            done = batch[-1] + 1

    def distances(self, queries: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Squared distance of each query to each of its row of positions; infinite for -1."""
        d = (queries ** 2).sum(1)[:, None] + self.squares[found] - 2 * np.matmul(self.vectors[found], queries[:, :, None])[:, :, 0]
        return np.where(found < 0, np.inf, np.maximum(d, 0))

    def prune(self, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Diverse edges of each node among the proposed ones, nearest first."""
        near = np.where(near == nodes[:, None], -1, near)
        far = self.distances(self.vectors[nodes], near)
        order = np.argsort(far, axis=1)
        near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
        ends, squares = self.vectors[near], self.squares[near]
        kept, rows = np.full((len(nodes), EDGES), -1, np.int32), np.arange(len(nodes))
        for i in range(EDGES):
            pick = far.argmin(1)
            some = np.isfinite(far[rows, pick])
            if not some.any():
                break
            kept[some, i] = near[rows, pick][some]
            between = squares + squares[rows, pick][:, None] - 2 * np.matmul(ends, ends[rows, pick][:, :, None])[:, :, 0]
            far[(SLACK ** 2 * between <= far) & some[:, None]] = np.inf
            far[rows, pick] = np.inf
        return kept

    def link_back(self, nodes: np.ndarray) -> None:
        """Propose each new edge in the other direction too."""
        ends, starts = self.edges[nodes].ravel(), np.repeat(nodes, EDGES)
        starts, ends = starts[ends >= 0], ends[ends >= 0]
        order = np.argsort(ends, kind="stable")
        starts, ends = starts[order], ends[order]
        targets, first, times = np.unique(ends, return_index=True, return_counts=True)
        place = np.arange(len(ends)) - np.repeat(first, times)
        for low in range(0, len(targets), BATCH):
            part = targets[low:low + BATCH]
            mine = (ends >= part[0]) & (ends <= part[-1])
            offered = np.full((len(part), place[mine].max() + 1), -1, np.int32)
            offered[np.searchsorted(part, ends[mine]), place[mine]] = starts[mine]
            both = np.sort(np.concatenate([self.edges[part], offered], axis=1), axis=1)
            both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
            self.edges[part] = self.prune(part, both)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and squared distances of the nearest found for each query, nearest first."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last column stands for -1
        seen[:, -1] = True
        found = np.zeros((len(queries), 1), np.int32)
        seen[:, 0] = True
        far, open_ = self.distances(queries, found), np.ones((len(queries), 1), bool)
        while open_.any():
            next_ = np.where(open_, far, np.inf).argmin(1)[:, None]
            going = np.take_along_axis(open_, next_, 1)
            np.put_along_axis(open_, next_, False, 1)
            new = np.where(going, self.edges[np.take_along_axis(found, next_, 1)[:, 0]], -1)
            new = np.where(seen[rows, new], -1, new)
            seen[rows, new] = True
            found, far = np.concatenate([found, new], 1), np.concatenate([far, self.distances(queries, new)], 1)
            open_ = np.concatenate([open_, new >= 0], 1)
            if found.shape[1] > beam:
                best = np.argpartition(far, beam - 1, axis=1)[:, :beam]
                found, far, open_ = (np.take_along_axis(x, best, 1) for x in (found, far, open_))
        order = np.argsort(far, axis=1)
        found, far = np.take_along_axis(found, order, 1), np.take_along_axis(far, order, 1)
        return np.where(np.isinf(far), -1, found), far


def build_index(vectors: DataFrame, others: int) -> DataFrame:
    """One row per shard (size, shard, ids, vectors, edges) over the rows (id, vector).

    Equal vectors are one node with its ``others`` + 1 smallest ids, as no
    search for ``others`` neighbours can return more of them.
    """
    node = Window.partitionBy("node").orderBy(F.col("id").asc_nulls_last())
    distinct = vectors.withColumn("node", F.xxhash64("vector")).withColumn("rank", F.row_number().over(node)).where(F.col("rank") <= others + 1) \
        .groupBy("node").agg(F.sort_array(F.collect_list("id")).alias("ids"), F.first("vector").alias("vector"))
    distinct = saved(distinct.withColumn("size", F.size("vector")), "distinct-vectors")
    shards = saved(distinct.groupBy("size").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards")), "shards")
    tasks = shards.agg(F.sum("shards")).first()[0] or 1  # a graph takes seconds to build, so each shard gets a task

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        vectors = np.array(table["vector"].to_pylist(), np.float64)
        graph = PrunedGraph(vectors)
        return pa.table({"size": table["size"][:1], "shard": table["shard"][:1], "ids": pa.array([table["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
                         "vectors": [vectors.tobytes()], "edges": [graph.edges.tobytes()]})

    return saved(distinct.join(shards, "size").withColumn("shard", F.pmod("node", "shards")).repartition(tasks, "size", "shard").groupBy("size", "shard")
                 .applyInArrow(build, "size int, shard long, ids array<array<long>>, vectors binary, edges binary"), "graphs")


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for each of the rows (id, vector), but for the query's own id."""
    blocks = queries.withColumn("size", F.size("vector")).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(1, queries.count() // QUERY_ROWS)))) \
        .groupBy("size", "block").agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
    # Joined by shard too, so that the shards of one vector length are spread over tasks.
    shards = index.groupBy("size").agg(F.collect_list("shard").alias("shards"))
    pairs = index.join(blocks.join(shards, "size").withColumn("shard", F.explode("shards")), ["size", "shard"]).select("ids", "vectors", "edges", "queries")

    def search(batches):
        for batch in batches:
            for ids, vectors, edges, queries in zip(*(c.to_pylist() for c in batch.columns)):
                wanted = np.array([q["vector"] for q in queries], np.float64)
                vectors = np.frombuffer(vectors, np.float64).reshape(-1, wanted.shape[1])
                found, _ = PrunedGraph(vectors, np.frombuffer(edges, np.int32).reshape(-1, EDGES)).search(wanted.astype(np.float32), SEARCH_BEAM)
                # Single precision may swap neighbours anywhere in the beam.
                far = np.stack([np.sqrt(((vectors[nodes] - query) ** 2).sum(1)) for nodes, query in zip(found, wanted)])
                far[found < 0] = np.inf
                last = min(k, far.shape[1] - 1)  # one more than wanted, as the query may be among them
                near_enough = (far <= np.partition(far, last, axis=1)[:, last:last + 1]) & (found >= 0)
                rows = []
                for query, nodes, scores, near in zip(queries, found, far, near_enough):
                    near = sorted((s, i) for n, s in zip(nodes[near].tolist(), scores[near].tolist()) for i in ids[n] if i != query["id"])
                    rows += [(query["id"], i, s) for s, i in near[:k]]
                yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                                                 names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return pairs.mapInArrow(search, "query_id long, vec_id long, score double").withColumn("rank", F.row_number().over(best)) \
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each of ``queries``, by Euclidean distance, ties to the smaller id.

    Vectors that are null, zero or have null or non-finite components take no
    part, nor do rows without an id; vectors are compared with those of their
    own length. Repeated query rows are one query.
    """
    plain = lambda df: df.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(F.col("id").isNotNull() & usable("vector"))
    return search_index(build_index(plain(vectors), k), plain(queries).dropDuplicates(["id"]), k)


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
