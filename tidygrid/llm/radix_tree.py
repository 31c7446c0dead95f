"""An adaptive radix tree: byte strings by shared prefixes, with nodes that grow as they fill."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

#: Children that a node holds as a sorted list, and by a table of 256 places into a list, before it takes a full table.
LISTED, INDEXED = 16, 48


def shared(a: bytes, b: bytes, at: int) -> int:
    """Length of the common prefix of ``a`` and of ``b`` from ``at`` on."""
    lo, hi = 0, min(len(a), len(b) - at)
    while lo < hi:
        mid = (lo + hi + 1) // 2
        if a[lo:mid] == b[at + lo:at + mid]:
            lo = mid
        else:
            hi = mid - 1
    return lo


class Node:
    """A stretch of bytes (the compressed path), the items that end after it and the nodes that follow."""

    __slots__ = ("path", "items", "bytes", "nodes")

    def __init__(self, path: bytes, items: list) -> None:
        self.path, self.items = path, items
        self.bytes: bytearray | None = bytearray()
        self.nodes: list = []

    def find(self, byte: int) -> Node | None:
        if self.bytes is None:
            return self.nodes[byte]
        if len(self.bytes) == 256:
            place = self.bytes[byte]
            return self.nodes[place - 1] if place else None
        place = self.bytes.find(byte)
        return self.nodes[place] if place >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Add or replace the node that follows with ``byte``; a full layout gives way to the next larger one."""
        if self.bytes is None:
            self.nodes[byte] = node
        elif len(self.bytes) == 256:
            place = self.bytes[byte]
            if place:
                self.nodes[place - 1] = node
            elif len(self.nodes) < INDEXED:
                self.nodes.append(node)
                self.bytes[byte] = len(self.nodes)
            else:
                self.nodes = [self.nodes[p - 1] if p else None for p in self.bytes]
                self.nodes[byte], self.bytes = node, None
        else:
            place = bisect_left(self.bytes, byte)
            if place < len(self.bytes) and self.bytes[place] == byte:
                self.nodes[place] = node
            elif len(self.nodes) < LISTED:
                self.bytes.insert(place, byte)
                self.nodes.insert(place, node)
            else:
                table = bytearray(256)
                for i, b in enumerate(self.bytes):
                    table[b] = i + 1
                self.bytes = table
                self.put(byte, node)

    def following(self) -> Iterator[Node]:
        """The nodes that follow, by ascending byte."""
        if self.bytes is not None and len(self.bytes) == 256:
            return (self.nodes[p - 1] for p in self.bytes if p)
        return (n for n in self.nodes if n is not None)


def add(root: Node, key: bytes, item) -> None:
    """File ``item`` under ``key``; the root's own path stays empty."""
    node, at = root, 0
    while at < len(key):
        below = node.find(key[at])
        if below is None:
            node.put(key[at], Node(key[at:], [item]))
            return
        common = shared(below.path, key, at)
        if common < len(below.path):
            upper = Node(below.path[:common], [])
            below.path = below.path[common:]
            upper.put(below.path[0], below)
            node.put(key[at], upper)
            below = upper
        node, at = below, at + common
    node.items.append(item)
