"""A manifest of a dataset: a tree of digests over its rows, with a proof for each row.

The rows of a group (a source), in key order, are the leaves of a tree in which
every three neighbours make the node above; the groups' roots are the leaves of
one more tree, whose root stands for the dataset. A row's proof holds the
siblings on its way up, so anyone who knows the root can check one row without
the others.

Every node carries the interval of leaf ranks that it covers. Nodes are kept in
runs that share an ancestor ``HEIGHT`` levels up. A run finds that ancestor by
interval containment, bucketed by level so that the join is an equality, and a
node's siblings are what its parent's interval holds besides its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tidygrid.llm.graph import saved

#: Neighbours that make one node.
FANOUT = 3
#: Levels that a run of nodes spans, and the nodes it holds at most.
HEIGHT = 6
RUN = FANOUT ** HEIGHT
PROOF = "array<struct<left: string, right: string>>"


def digest(*values: Column) -> Column:
    """SHA-256 (lowercase hex) of the values: ``-`` for null, else the number of UTF-8 bytes, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda below, level: F.sha2(F.concat(level.left, below, level.right), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's siblings, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level.left, level.right)), ""), 256)


def ranked(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Append each row's rank ``lo`` in its group (by ``order``, nulls first) and the group's ``size``.

    Rows are dealt into sorted ranges, so a large group spreads over many
    tasks; only the ranges' row counts are added up.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    placed = saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()), "ranks") \
        .withColumn("range", F.shiftright("place", 33))
    counts = placed.groupBy("range", F.col(group).alias("of")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("of")
    counts = counts.withColumn("size", F.sum("n").over(whole)) \
        .withColumn("before", F.sum("n").over(whole.orderBy("range")) - F.col("n")).withColumnRenamed("range", "in_range")
    return placed.join(counts, (F.col("range") == F.col("in_range")) & F.col(group).eqNullSafe(F.col("of"))) \
        .withColumn("lo", F.col("place") - F.col("first") + F.col("before")) \
        .drop("place", "range", "in_range", "of", "first", "n", "before")


def _levels(digests: list[str], whole: bool) -> list[list[str]]:
    """The nodes above a run, level by level: up to the root if the run is the whole tree, else ``HEIGHT`` levels."""
    levels = [digests]
    while len(levels[-1]) > 1 if whole else len(levels) <= HEIGHT:
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return levels


def _tops(batches):
    """Per run, the digest of the node that covers it."""
    for batch in batches:
        tops = [_levels(d, w)[-1][0] for d, w in zip(batch.column("digests").to_pylist(), batch.column("whole").to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(tops, pa.string())], names=["tree", "size", "lo", "hi", "digest"])


def _proofs(batches):
    """Per run, each of its nodes' siblings up to the node that covers the run."""
    kind = pa.list_(pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))
    for batch in batches:
        for row in range(batch.num_rows):
            levels = _levels(batch.column("digests")[row].as_py(), batch.column("whole")[row].as_py())
            proofs = []
            for node in range(len(levels[0])):
                proof, lo = [], node
                for nodes in levels[:-1]:
                    first = lo // FANOUT * FANOUT
                    proof.append({"left": "".join(nodes[first:lo]), "right": "".join(nodes[lo + 1:first + FANOUT])})
                    lo //= FANOUT
                proofs.append(proof)
            yield pa.RecordBatch.from_arrays([*batch.slice(row, 1).columns[:-2], pa.array([proofs], kind)], names=[*batch.schema.names[:-2], "proofs"])


def grow(leaves: DataFrame) -> list[tuple[DataFrame, int]]:
    """The trees over rows (tree, lo, size, digest, item), as runs of nodes per level with the number of ranks that a node covers."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes, runs, width = leaves.withColumn("hi", F.col("lo") + 1), [], 1
    while True:
        members = F.array_sort(F.collect_list(F.struct("lo", "hi", "digest", *(["item"] if width == 1 else []))))
        level = saved(nodes.groupBy("tree", "size", F.expr(f"lo div {width * RUN}").alias("bucket"))
                      .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), members.alias("nodes"))
                      .withColumn("whole", F.col("size") <= width * RUN), "runs")
        runs.append((level, width))
        if largest <= width * RUN:
            return runs
        nodes = _covering(level.where("not whole"))
        width *= RUN


def _covering(runs: DataFrame) -> DataFrame:
    return runs.select("tree", "size", "lo", "hi", F.col("nodes.digest").alias("digests"), "whole") \
        .mapInArrow(_tops, "tree string, size long, lo long, hi long, digest string")


def roots(runs: list[tuple[DataFrame, int]]) -> DataFrame:
    """(tree, size, lo, hi, digest) of every tree's root."""
    return reduce(DataFrame.unionByName, [_covering(level.where("whole")) for level, _ in runs])


def prove(runs: list[tuple[DataFrame, int]], trees: DataFrame) -> DataFrame:
    """(item, digest, proof, about) of every leaf, given (tree, size, lo, hi, rest, about): what follows each tree's own proofs."""
    above = None
    for level, width in reversed(runs):
        bucket = f"div {width * RUN}"
        tops = trees.where((F.col("size") <= width * RUN) & (F.col("size") > (width if width > 1 else 0))).drop("size")
        tops = tops if above is None else tops.unionByName(above)
        tops = tops.select(*[F.col(c).alias(f"up_{c}") for c in ("tree", "lo", "hi")], "rest", "about")
        inside = F.col("tree").eqNullSafe(F.col("up_tree")) & F.expr(f"lo {bucket} = up_lo {bucket}") \
            & (F.col("up_lo") <= F.col("lo")) & (F.col("hi") <= F.col("up_hi"))
        joined = level.join(tops, inside).select("tree", "nodes", "rest", "about", F.col("nodes.digest").alias("digests"), "whole")
        schema = StructType([*joined.schema.fields[:-2], StructField("proofs", ArrayType(joined.schema["rest"].dataType))])
        above = joined.mapInArrow(_proofs, schema) \
            .select("tree", "rest", "about", F.explode(F.arrays_zip("nodes", "proofs")).alias("node")) \
            .select("tree", "node.nodes.*", F.concat("node.proofs", "rest").alias("rest"), "about")
        if width > 1:
            above = above.drop("digest")
    return above.select("item", "digest", F.col("rest").alias("proof"), "about")


def manifest(rows: DataFrame, fields: Sequence[str], group: str, key: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row: ``key``, the ``keep`` columns, leaf, subroot (its group's root), root (the dataset's) and proof.

    A leaf is the digest of ``fields``. Leaves of a group ascend by ``key`` and
    then by digest, nulls first; groups ascend by their bytes, a null group
    first. Equal rows are leaves of their own. A group of one row has that
    leaf as its root, and so has a dataset of one group. Only the named columns
    are read, so others may have any name. An empty table gives no rows.
    """
    item = F.struct(F.col(f"`{key}`").alias("key"), *[F.col(f"`{c}`").alias(f"keep{i}") for i, c in enumerate(keep)])
    leaves = rows.select(F.col(f"`{group}`").cast("string").alias("tree"), digest(*[F.col(f"`{c}`") for c in fields]).alias("digest"),
                         item.alias("item"), F.col(f"`{key}`").alias("key"))
    runs = grow(ranked(leaves, "tree", ["key", "digest"]))
    groups = saved(roots(runs), "roots")
    tops = grow(ranked(groups.select(F.lit("").alias("tree"), F.struct("tree", "size", "lo", "hi").alias("item"), "digest", F.col("tree").alias("group")),
                       "tree", ["group"]))
    top = roots(tops).select("tree", "size", "lo", "hi", F.array().cast(PROOF).alias("rest"), F.col("digest").alias("about"))
    trees = saved(prove(tops, top).select("item.*", F.col("proof").alias("rest"), F.struct(F.col("digest").alias("subroot"), F.col("about").alias("root")).alias("about")), "groups")
    return prove(runs, trees).select(
        F.col("item.key").alias(key), *[F.col(f"item.keep{i}").alias(c) for i, c in enumerate(keep)],
        F.col("digest").alias("leaf"), "about.subroot", "about.root", "proof")
