"""The tree of shared beginnings of conversations, and what storing each beginning once would save.

A turn becomes an id of fixed width, a conversation the string of its turns'
ids. Sorted ranges of conversations go into one adaptive radix tree each, so a
beginning that many conversations share spreads over many tasks. Nodes on a
tree's outer paths may go on in the neighbouring ranges; these few are merged
in one pass over the ranges in order, which holds a single path at a time.
"""

from __future__ import annotations

from hashlib import md5, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidygrid.llm.graph import saved
from tidygrid.llm.radix_tree import Node, add

#: Bytes of a turn id: a digest of role and text, then the text's length in bytes.
WIDTH = 20
#: Bytes of conversations' keys that one range holds at about.
RANGE_BYTES = 16 << 20
#: Letters of conversation ids handed on at once.
CHUNK = 1 << 20

NODE = ("kind int, range int, seq long, id binary, parent_id binary, depth long, conv_id long, parent_conv_id long, "
        "n_convs long, n_children long, n_leaves long, saved_tokens long, turn_bytes long, ends string")
MERGED = "id binary, parent_id binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
HASHED = "id binary, ends_sha256 string"
CLOSED, OPEN, ENDS = range(3)
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, key) of every conversation: its turns' ids in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    told = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    turn_id = F.concat(told, F.lpad(F.hex(F.octet_length(text).cast("long")), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", turn_id.alias("id")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("at")).alias("turns")) \
        .select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"))


def _described(root: Node, number: int):
    """Rows of ``NODE`` for a range's tree: finished nodes, and those on its outer paths with what the range adds to them."""
    # The nodes of the radix tree, parents first: node, where it starts, the bytes before, whether it lies on an outer path, its parent's place.
    order, waiting = [], [(root, 0, b"", True, True, -1)]
    while waiting:
        node, start, before, low, high, parent = waiting.pop()
        order.append((node, start, before, low or high, parent))
        following = list(node.following())
        low = low and not node.items
        before = (before + node.path)[-WIDTH:]
        for i in range(len(following) - 1, -1, -1):
            waiting.append((following[i], start + len(node.path), before, low and i == 0, high and i == len(following) - 1, len(order) - 1))
    # Per node, from the leaves up: conversations, the smallest, and of the finished nodes below: the topmost, leaves, savings.
    totals = [[len(node.items), min(node.items, default=None), 0, 0, 0] for node, *_ in order]
    steps: list = [None] * len(order)
    for i in range(len(order) - 1, -1, -1):
        node, start, before, is_open, parent = order[i]
        n, least, children, leaves, savings = totals[i]
        known, end = before + node.path, start + len(node.path)
        depths = range(start // WIDTH + 1, end // WIDTH + 1) if i else range(1)
        steps[i] = []
        for depth in reversed(depths):
            last = depth * WIDTH - start + len(before)
            size = int.from_bytes(known[last - 4:last], "big") if depth else 0
            if not is_open:
                leaves, savings = leaves or 1, savings + (n - 1) * size
            steps[i].append((depth, known[last - WIDTH:last] if depth else b"", size, children, leaves, savings))
            children, leaves, savings = (0, 0, 0) if is_open else (1, leaves, savings)
        if parent >= 0:
            up = totals[parent]
            up[0] += n
            up[1] = least if up[1] is None else min(up[1], least)
            for k, value in enumerate((children, leaves, savings), 2):
                up[k] += value
    above: list = [None] * len(order)
    for i, (node, start, _, is_open, parent) in enumerate(order):
        parent_id, parent_conv = above[parent] if i else (None, None)
        n, least = totals[i][:2]
        end = start + len(node.path)
        for depth, turn, size, children, leaves, savings in reversed(steps[i]):
            here = depth * WIDTH == end
            ends = sorted(node.items) if here else []
            if is_open:
                own = md5((parent_id or b"") + turn).digest()
                yield OPEN, number, i, own, parent_id, depth, least, None, n, children, leaves, savings, size, None
                for k in range(0, len(ends), CHUNK // 8):
                    yield ENDS, number, k, own, *[None] * 9, ",".join(map(str, ends[k:k + CHUNK // 8]))
                parent_id, parent_conv = own, None
            else:
                yield (CLOSED, number, i, None, parent_id, depth, least, parent_conv, n, children, leaves, savings, size,
                       sha256(",".join(map(str, ends)).encode()).hexdigest())
                parent_id, parent_conv = None, least
        above[i] = parent_id, parent_conv


def _batches(rows, ddl: str):
    """Rows as record batches of bounded size."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    names, types = zip(*[(name, kinds[kind]) for name, kind in map(str.split, ddl.split(", "))])

    def batch():
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)

    held, letters = [], 0
    for row in rows:
        held.append(row)
        letters += len(row[-1]) if isinstance(row[-1], str) else 0
        if len(held) >= 20_000 or letters > 4 * CHUNK:
            yield batch()
            held, letters = [], 0
    if held:
        yield batch()


def _grow(batches):
    """The nodes of one range of conversations."""
    root, number = Node(b"", []), None
    for batch in batches:
        number = batch.column("range")[0].as_py() if batch.num_rows else number
        for key, conv in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
            add(root, key, conv)
    if number is not None:
        yield from _batches(_described(root, number), NODE)


def _merge(batches):
    """Finished nodes from the outer paths of all ranges in order; equal neighbours are one node."""
    path: list[list] = []

    def close(depth):
        while len(path) > depth:
            own, parent_id, conv, n, children, leaves, savings, size = path.pop()
            leaves, savings = leaves or 1, savings + (n - 1) * size
            if path:
                up = path[-1]
                up[4], up[5], up[6] = up[4] + 1, up[5] + leaves, up[6] + savings
            yield own, parent_id, len(path), conv, n, children, leaves, savings

    def finished():
        for batch in batches:
            for own, parent_id, depth, conv, n, children, leaves, savings, size in zip(*[batch.column(c).to_pylist() for c in (
                    "id", "parent_id", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "turn_bytes")]):
                if len(path) > depth and path[depth][0] == own:
                    node = path[depth]
                    node[2], node[3] = min(node[2], conv), node[3] + n
                    node[4], node[5], node[6] = node[4] + children, node[5] + leaves, node[6] + savings
                else:
                    yield from close(depth)
                    path.append([own, parent_id, conv, n, children, leaves, savings, size])
        yield from close(0)

    yield from _batches(finished(), MERGED)


def _hash_ends(batches):
    """SHA-256 of each node's conversation ids, which arrive in order and in pieces."""
    def hashed():
        current, state = None, None
        for batch in batches:
            for own, ends in zip(batch.column("id").to_pylist(), batch.column("ends").to_pylist()):
                if own != current:
                    if state is not None:
                        yield current, state.hexdigest()
                    current, state = own, sha256(ends.encode())
                else:
                    state.update(b"," + ends.encode())
        if state is not None:
            yield current, state.hexdigest()

    yield from _batches(hashed(), HASHED)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node of depth d stands for d turns that at least one conversation starts
    with; the root has depth 0. Conversations that start with them are its
    members. conv_id is the smallest member, parent_conv_id the parent's.
    n_leaves counts the childless nodes of the subtree; saved_tokens sums, over
    the subtree, the bytes of each node's last text for all members but one.
    ends_sha256 is the hash of the ids of members without further turns,
    ascending, joined by commas.

    Turns are ordered by ``turn``, nulls first, then by content; repeated rows
    are turns of their own. A null role or text counts as empty. A table of
    ``conversations`` (conv_id) adds those without turns, which belong to the
    root. No conversations give no nodes. The ids of one conversation's turns
    have to fit into a task's memory (20 bytes each); texts never meet there.
    """
    spark = turns.sparkSession
    keyed = saved(keys(turns, conversations), "keys")
    size = keyed.agg(F.sum(F.length("key") + 8)).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, -(-size // RANGE_BYTES))
    found = saved(keyed.repartitionByRange(parts, "key", "conv_id").withColumn("range", F.spark_partition_id()).mapInArrow(_grow, NODE), "nodes")
    hashes = found.where(F.col("kind") == ENDS).repartition("id").sortWithinPartitions("id", "range", "seq").select("id", "ends") \
        .mapInArrow(_hash_ends, HASHED)
    outer = found.where(F.col("kind") == OPEN).coalesce(1).sortWithinPartitions("range", "seq", "depth") \
        .mapInArrow(_merge, MERGED).join(hashes, "id", "left") \
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    outer = saved(outer, "outer-nodes")
    inner = found.where(F.col("kind") == CLOSED).withColumnRenamed("ends", "ends_sha256")
    parents = outer.select(F.col("id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"))
    attached = inner.where("parent_id is not null").select("parent_id", *[c for c in RESULT if c != "parent_conv_id"]) \
        .unionByName(outer.select("parent_id", *[c for c in RESULT if c != "parent_conv_id"])).join(parents, "parent_id", "left")
    return inner.where("parent_id is null").select(*RESULT).unionByName(attached.select(*RESULT))
