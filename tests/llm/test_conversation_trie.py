"""Nodes of the prefix tree against plain counting of all beginnings."""

import hashlib
import random
from collections import defaultdict

import pytest

from tidygrid.llm import conversation_trie
from tidygrid.llm.conversation_trie import prefix_nodes
from tidygrid.llm.radix_tree import Node, add

SCHEMA = "conv_id long, turn long, role string, text string"


def plain(conversations):
    """Rows per node from {conv_id: [(role, text), ...]}."""
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        turns = tuple((r or "", t or "") for r, t in turns)
        for d in range(len(turns) + 1):
            members[turns[:d]].add(conv)
            if d:
                children[turns[:d - 1]].add(turns[:d])
        ends[turns].append(conv)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += own
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), leaves[node], saved[node],
                   hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, m in members.items())


def rows_of(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


def test_radix_tree_holds_sorted_keys():
    rng = random.Random(2)
    keys = [bytes(rng.choices(range(256), k=rng.randrange(0, 4))) for _ in range(3000)] + [b"abcdefgh", b"abcdeZ", b"abc"]
    root = Node(b"", [])
    for i, key in enumerate(keys):
        add(root, key, i)

    def walk(node, before):
        yield from ((before + node.path, i) for i in node.items)
        for below in node.following():
            yield from walk(below, before + node.path)
    assert list(walk(root, b"")) == sorted((k, i) for i, k in enumerate(keys))


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_plain_counting(spark, monkeypatch, seed):
    rng = random.Random(seed)
    # Invented turns; a third of the conversations are copies of one.
    words = ["a", "bé", "", "long " * 50, None]
    conversations = {7: [], 8: []}
    for conv in range(10, 400):
        base = conversations[rng.choice(list(conversations))] if rng.random() < 0.7 else []
        turns = base[:rng.randrange(0, 12)] + [(rng.choice(["user", "assistant", None]), rng.choice(words)) for _ in range(rng.randrange(0, 5))]
        conversations[conv * 3 % 401 * 5] = [("user", "a"), ("assistant", "b"), ("user", "c")] if conv % 3 == 0 else turns
    conversations[10_000] = [("user", str(i)) for i in range(700)]
    conversations[10_001] = conversations[10_000][:650] + [("user", "x")]
    rows = [(c, i, r, t) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("key", conversation_trie.F.lit("x"))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    monkeypatch.setattr(conversation_trie, "RANGE_BYTES", 4000)
    assert rows_of(prefix_nodes(turns, ids)) == plain(conversations)


def test_odd_tables(spark):
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
    # A null turn comes first; a repeated row is one more turn.
    rows = [(1, 5, "user", "b"), (1, None, None, None), (1, 5, "user", "b"), (2, 1, "", "")]
    got = rows_of(prefix_nodes(spark.createDataFrame(rows, SCHEMA)))
    assert got == plain({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")]})
