"""An adaptive radix tree over byte keys.

Every node holds the bytes that lead to it, so chains without branches take one
node however long they are. Its children are kept in one of three layouts, which
grow with their number: a short list, an index into a list, and a full table.
"""

from __future__ import annotations

from collections.abc import Iterator

#: Most children of the first two layouts.
LISTED, INDEXED = 16, 48


class Node:
    __slots__ = ("label", "index", "kids", "ends")

    def __init__(self, label: bytes) -> None:
        self.label = label
        self.index: bytearray | None = bytearray()
        self.kids: list[Node | None] = []
        self.ends: list[int] = []

    def child(self, byte: int) -> "Node | None":
        if self.index is None:
            return self.kids[byte]
        if len(self.kids) > LISTED:
            place = self.index[byte]
            return self.kids[place - 1] if place else None
        place = self.index.find(byte)
        return self.kids[place] if place >= 0 else None

    def add(self, node: "Node") -> None:
        """Take in a child whose first byte is new here."""
        byte, size = node.label[0], len(self.kids)
        if self.index is None:
            self.kids[byte] = node
        elif size == INDEXED:
            table: list[Node | None] = [None] * 256
            for kid in (*self.kids, node):
                table[kid.label[0]] = kid
            self.index, self.kids = None, table
        else:
            self.kids.append(node)
            if size == LISTED:
                self.index = bytearray(256)
                for place, kid in enumerate(self.kids, 1):
                    self.index[kid.label[0]] = place
            elif size > LISTED:
                self.index[byte] = size + 1
            else:
                self.index.append(byte)

    def children(self) -> Iterator["Node"]:
        return (kid for kid in self.kids if kid is not None)

    def split(self, at: int) -> None:
        """Cut the node in two, so that it ends after the first ``at`` bytes of its label."""
        lower = Node(self.label[at:])
        lower.index, lower.kids, lower.ends = self.index, self.kids, self.ends
        self.label, self.index, self.kids, self.ends = self.label[:at], bytearray(), [], []
        self.add(lower)


def common_length(a: bytes, b: bytes) -> int:
    """How many bytes two keys begin with in common."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differ.bit_length() + 7) // 8


def insert(root: Node, key: bytes, value: int) -> None:
    """Note that ``value`` has this key. The root has an empty label."""
    node, at = root, 0
    while True:
        label = node.label
        if not key.startswith(label, at):
            node.split(common_length(key[at:at + len(label)], label))
        at += len(node.label)
        if at == len(key):
            node.ends.append(value)
            return
        following = node.child(key[at])
        if following is None:
            leaf = Node(key[at:])
            leaf.ends.append(value)
            node.add(leaf)
            return
        node = following
