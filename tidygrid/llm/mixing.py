"""Mixing text sources to target weights with a low-discrepancy schedule.

The multiples of the golden ratio, taken modulo 1, fall evenly into any set of
intervals. Mapped through the sources' cumulative shares they give every
stretch of the schedule each source in its proportion. The n-th slot of a
source takes the n-th block of its words, where the source's documents lie end
to end in shuffled order and start over until the target is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidygrid.llm.common import documents
from tidygrid.llm.graph import saved

GOLDEN_RATIO = 0.6180339887498949
#: Cells of the unit interval by which points find their source.
CELLS = 1024
#: About so many documents or slots are put in order at once.
ROWS_IN_ORDER = 2048


def running_total(rows: DataFrame, group: str, bucket: str, order: list[str], value: Column, out: str) -> DataFrame:
    """Append the sum of ``value`` over a group's earlier rows, by bucket and then ``order``.

    Only the buckets' sums of a group meet in one task, never its rows.
    """
    rows = rows.withColumn("__value", value)
    sums = rows.groupBy(group, bucket).agg(F.sum("__value").alias("__sum"))
    before = sums.withColumn("__before", F.sum("__sum").over(Window.partitionBy(group).orderBy(bucket)) - F.col("__sum"))
    within = F.sum("__value").over(Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("__within", within - F.col("__value")).join(before.drop("__sum"), [group, bucket]) \
        .withColumn(out, F.col("__before") + F.col("__within")).drop("__value", "__within", "__before")


def source_targets(sized: DataFrame, weights: list[float], max_repeats: int) -> DataFrame:
    """One row per source: its number, size and target, from rows (source, size).

    Sources are numbered by code point, null last, and weigh ``weights`` in
    turn. The targets share the size of everything by weight; none exceeds
    ``max_repeats`` times its source, and the excess goes to the others. In
    order of size per weight, a source is full if the others, filled to its
    level, leave words over.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    up_to = Window.orderBy("level")
    return (sources.withColumn("source_no", number)
            .withColumn("weight", F.get(weight, F.col("source_no") % len(weights)))
            .withColumn("cap", max_repeats * F.col("source_size").cast("double"))
            .withColumn("level", F.col("cap") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything).cast("double"))
            .withColumn("rest", F.sum("weight").over(everything) - F.sum("weight").over(up_to))
            .withColumn("full", F.sum("cap").over(up_to) + F.col("level") * F.col("rest") <= F.col("total"))
            .withColumn("left", F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0)))
            .withColumn("open", F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything))
            .withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(F.col("left") * F.col("weight") / F.col("open")))
            .select("source_no", "source", "source_size", "n_docs", "target", "total"))


def schedule(sources: DataFrame, slots: int) -> DataFrame:
    """(slot, source_no, turn): which source each slot of the mix takes from, and for which time."""
    end = F.sum("target").over(Window.orderBy("source_no")) / F.col("total")
    parts = sources.where("target > 0").select("source_no", end.alias("end"), (F.col("target") / F.col("total")).alias("share")) \
        .withColumn("start", F.col("end") - F.col("share")) \
        .withColumn("end", F.when(F.col("end") > 1 - 1e-9, 2.0).otherwise(F.col("end"))) \
        .withColumn("cell", F.explode(F.sequence(F.floor(F.greatest(F.col("start"), F.lit(0.0)) * CELLS), F.floor(F.least(F.col("end"), F.lit(1.0)) * CELLS))))
    points = sources.sparkSession.range(slots).select(F.col("id").alias("slot"), (F.col("id") * GOLDEN_RATIO % 1).alias("point")) \
        .withColumn("cell", F.floor(F.col("point") * CELLS))
    taken = points.join(parts, "cell").where("point >= start and point < end").select("slot", "source_no")
    missed = sources.where("target > 0").join(taken, "source_no", "left_anti").select((F.col("source_no") + slots).alias("slot"), "source_no")
    every = taken.unionByName(missed).withColumn("stretch", F.floor(F.col("slot") / ROWS_IN_ORDER))
    return running_total(every, "source_no", "stretch", ["slot"], F.lit(1), "turn").drop("stretch")


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3, block_words: int = 4096,
        key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Mix the documents (``key``, source, text); returns (documents, pieces).

    documents: one row per input row with size, source_size, target, taken (the
    words the mix takes, repeats counted) and copies (how often the document as
    a whole belongs to a mix of whole documents). pieces: per slot the
    documents and word ranges it takes, in order. Sizes are numbers of words;
    null and empty texts have size 0 and are never taken. A null source is a
    source of its own. The order is drawn from ``key``, so reruns agree.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = saved(docs.select(F.col(key).alias("key"), "source", words.alias("size"))
                  .withColumn("row", F.monotonically_increasing_id()), "sizes")
    sources = saved(source_targets(sized, list(weights), max_repeats), "sources")
    total = int((sources.agg(F.max("total")).first()[0]) or 0)
    slots = saved(schedule(sources, -(-total // block_words)), "schedule")
    turns = slots.groupBy("source_no").agg(F.count("*").alias("turns"))
    plan = sources.join(turns, "source_no", "left").withColumn("goal", F.round("target").cast("long")) \
        .withColumn("block", F.greatest(F.ceil(F.col("goal") / F.col("turns")), F.lit(1)))

    unit = F.shiftrightunsigned(F.xxhash64("key", "size"), 11) / float(1 << 53)
    placed = sized.join(plan, sized.source.eqNullSafe(plan.source)).drop(plan.source) \
        .withColumn("draw", unit) \
        .withColumn("stretch", F.floor(F.col("draw") * F.ceil(F.col("n_docs") / ROWS_IN_ORDER)))
    placed = saved(running_total(placed, "source_no", "stretch", ["draw", "key", "size", "row"], F.col("size"), "start"), "streams")

    at = F.col("round") * F.col("source_size") + F.col("start")
    rounds = placed.where("size > 0 and goal > 0").withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))) \
        .withColumn("at", at).withColumn("until", F.least(F.col("at") + F.col("size"), F.col("goal"))).where("at < until")
    pieces = rounds.withColumn("turn", F.explode(F.sequence(F.floor(F.col("at") / F.col("block")), F.floor((F.col("until") - 1) / F.col("block"))))) \
        .join(slots, ["source_no", "turn"]) \
        .withColumn("from", F.greatest(F.col("at"), F.col("turn") * F.col("block")) - F.col("at")) \
        .withColumn("to", F.least(F.col("until"), (F.col("turn") + 1) * F.col("block")) - F.col("at")) \
        .select("slot", "row", F.col("key").alias(key), "round", "from", "to", "size")
    taken = pieces.groupBy("row").agg(
        F.sum(F.col("to") - F.col("from")).alias("taken"),
        F.sum(F.when((2 * F.col("from") <= F.col("size")) & (2 * F.col("to") > F.col("size")), 1).otherwise(0)).alias("copies"))
    whole = placed.join(taken, "row", "left").select(
        F.col("key").alias(key), "source", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).alias("taken"), F.coalesce("copies", F.lit(0)).alias("copies"))
    return whole, pieces.drop("row")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as whole documents: each row repeated as often as the mix takes it; options as in ``mix``.

    All columns pass through unchanged, whatever their names.
    """
    rows = saved(docs.withColumn("__row", F.monotonically_increasing_id()), "unmixed")
    copies = mix(rows.select("__row", "source", "text"), key="__row", **options)[0].where("copies > 0").select("__row", F.col("copies").alias("__copies"))
    return rows.join(copies, "__row").withColumn("__copies", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int")))) \
        .select(*[F.col(f"`{c}`") for c in docs.columns])


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of each document in a mix of all sources."""
    whole, _ = mix(documents(spark, folder))
    return whole.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
