"""Order-dependent operators: label carrying, first-seen selection and
claims on a shared name.

None of them puts a whole report or key into one window partition. Labels
are carried with a segmented scan: rows are cut into fixed-size buckets of
the ordering column, each bucket is scanned in its own window partition and
only one summary row per bucket crosses bucket boundaries. First-seen and
claim resolution are aggregations (combined map-side) joined back, not
windows over a possibly hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidygrid.session import materialize

DEFAULT_BUCKET_ROWS = 4096


def carry_group_label(rows: DataFrame, *, key: str, order: str, marker_label: Column,
                      direction: str = "forward", out: str = "label",
                      bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Give each row the label of the nearest marker row strictly before it
    (``forward``) or strictly after it (``backward``) within the same ``key``.

    ``marker_label`` is the label of a marker row and null on other rows.
    Rows before the first (after the last) marker get null.
    """
    if direction not in ("forward", "backward"):
        raise ValueError("direction must be 'forward' or 'backward'")
    fwd = direction == "forward"
    r = (rows.withColumn("_lbl", marker_label)
         .withColumn("_bkt", F.floor(F.col(order) / bucket_rows)))
    o = F.col(order).asc() if fwd else F.col(order).desc()
    within = Window.partitionBy(key, "_bkt").orderBy(o).rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_in", F.last("_lbl", ignorenulls=True).over(within))

    # One summary row per bucket: the bucket's last (first, going backward)
    # marker, carried to later buckets by a window over buckets only.
    pick = F.max_by if fwd else F.min_by
    summary = (r.groupBy(key, "_bkt")
               .agg(pick(F.col("_lbl"), F.when(F.col("_lbl").isNotNull(), F.col(order))).alias("_b_lbl")))
    bo = F.col("_bkt").asc() if fwd else F.col("_bkt").desc()
    across = Window.partitionBy(key).orderBy(bo).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(key, "_bkt", F.last("_b_lbl", ignorenulls=True).over(across).alias("_prev"))
    return (r.join(carried, [key, "_bkt"], "left")
            .withColumn(out, F.coalesce(F.col("_in"), F.col("_prev")))
            .drop("_lbl", "_bkt", "_in", "_prev"))


def running_totals(rows: DataFrame, *, group: str, order: Sequence[str], value: str, total: str, position: str) -> DataFrame:
    """``rows`` with their ``position`` (from 1) in their group by ``order``, and the ``total`` of ``value`` up to and including each row.

    Rows are dealt into sorted ranges; a group as large as the table spreads
    over all of them, and only one sum per range and group is carried on.
    ``order`` has to tell the rows of a group apart.
    """
    keys = [group, *order]
    dealt = materialize(rows.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()))
    within = Window.partitionBy(group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (dealt.groupBy(group, "_range").agg(F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_rows"))
               .select(F.col(group).alias("_group"), F.col("_range").alias("_of"),
                       F.sum("_sum").over(earlier).alias("_sum"), F.sum("_rows").over(earlier).alias("_rows")))
    return (dealt.withColumn(total, F.sum(value).over(within)).withColumn(position, F.count(F.lit(1)).over(within))
            .join(carried, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of")))
            .withColumn(total, F.col(total) + F.coalesce("_sum", F.lit(0)))
            .withColumn(position, F.col(position) + F.coalesce("_rows", F.lit(0)))
            .drop("_range", "_of", "_group", "_sum", "_rows"))


def first_seen(rows: DataFrame, key: str, order: str = "file_name",
               known: DataFrame | None = None) -> DataFrame:
    """Keep each key's rows from the first ``order`` value holding it (all of
    them, repeats included), after dropping keys already ``known``."""
    if known is not None:
        rows = rows.join(known.select(F.col(key)).distinct(), key, "left_anti")
    firsts = rows.groupBy(key).agg(F.min(order).alias(order))
    return rows.join(firsts, [key, order], "left_semi")


def latest_by(rows: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of its row with the greatest ``order``."""
    return (rows.groupBy(key)
            .agg(F.max_by(F.struct(*values, *order), F.struct(*order)).alias("_w"))
            .select(key, *[F.col(f"_w.{c}").alias(c) for c in [*values, *order]]))


def contested_targets(claims: DataFrame, existing: DataFrame, *, scope: str, target: str,
                      existing_name: str) -> DataFrame:
    """Targets within a ``scope`` claimed by more than one row, or already
    held by an ``existing`` name there: (scope, target)."""
    many = (claims.groupBy(scope, target).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1).select(scope, target))
    held = (claims.select(scope, target).distinct()
            .join(existing.select(scope, F.col(existing_name).alias(target)).distinct(),
                  [scope, target], "left_semi"))
    return many.unionByName(held).distinct()


def resolve_name_collisions(claims: DataFrame, existing: DataFrame, *, scope: str = "folder",
                            target: str = "target_name", claimant: str = "file_name",
                            existing_name: str = "file_name", out: str = "collides") -> DataFrame:
    """``claims`` with a boolean ``out``: false for the smallest ``claimant`` of
    a ``target`` that no ``existing`` name in the same ``scope`` holds, true
    for all other claims on it and for claims on a held name.

    Winners are an aggregation, combined map-side, so a name that very many
    rows claim never meets in one task.
    """
    winners = claims.groupBy(scope, target).agg(F.min(claimant).alias("_winner"))
    free = winners.join(existing.select(scope, F.col(existing_name).alias(target)).distinct(), [scope, target], "left_anti")
    return (claims.join(free, [scope, target], "left")
            .withColumn(out, ~F.col(claimant).eqNullSafe(F.col("_winner"))).drop("_winner"))
