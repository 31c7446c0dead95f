"""Connected components of link tables, within a task and across the cluster."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.session import scratch_path


_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def free_shuffles(spark: SparkSession) -> None:
    """Let go of the shuffle files of finished steps.

    Spark deletes them once the driver's JVM has collected the step's objects,
    which a driver with little to do may put off until disks are full.
    """
    spark.sparkContext._jvm.System.gc()


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Queries that start within this context delete their shuffle files as soon as they end, whatever still refers to them."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written to the shared checkpoint folder and read back: cuts lineage, survives lost executors."""
    spark = df.sparkSession
    free_shuffles(spark)
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    rows = spark.read.schema(df.schema).parquet(path)
    _folders[rows] = path
    return rows


def discard(rows: DataFrame) -> None:
    """Delete the files of a table that ``saved`` wrote, once everything that reads them has been written itself."""
    path = _folders.pop(rows)
    jvm = rows.sparkSession.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(rows.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of the nodes 0..n-1 over the links (a, b)."""
    root = np.arange(n)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        if not open_.any():
            return root
        a, b = a[open_], b[open_]
        np.minimum.at(root, high[open_], low[open_])
        while not np.array_equal(up := root[root], root):
            root = up


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a long, b long); the component is its smallest node.

    Each round ties the larger neighbours of a node to its smallest one, and
    then a node's smaller neighbours to the smallest; a few rounds turn every
    component into a star. Smallest neighbours are aggregated before they are
    joined, so a hub's links are never collected. Links with nulls and loops
    are left out.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(small.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct(), "links")
