"""Exact duplicates found by compressed radix tries over whole texts."""

from __future__ import annotations

import contextlib
import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import saved
from orderlens.llm.workers import ship_package

# Text bytes that a task's trie holds before it moves a subtree to disk.
SPILL_BYTES = 256 << 20


def shared_length(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    __slots__ = ("label", "children", "owner", "spilled")

    def __init__(self, label: bytes, owner: int | None = None):
        self.label, self.children, self.owner, self.spilled = label, {}, owner, None


class RadixTrie:
    """Finds equal byte strings among those inserted.

    Edges hold whole byte runs, so a string meets every byte of the string it is found equal to.
    When the edges hold more than ``spill_bytes``, every subtree goes to a temporary file of its
    own, as do later strings that lead there; ``finish`` then works through the files one at a
    time, each in a trie of its own."""

    def __init__(self, merge: Callable[[int, int], None], spill_bytes: int = SPILL_BYTES):
        self.merge, self.spill_bytes = merge, spill_bytes
        self.root, self.held, self.files = Node(b""), 0, []

    def insert(self, text: bytes, number: int) -> None:
        """Add ``text``; if an equal one was there first, call ``merge(its number, number)``."""
        node, at = self.root, 0
        while node.spilled is None and at < len(text):
            child = node.children.get(text[at])
            if child is None:
                node.children[text[at]] = Node(text[at:], number)
                self.held += len(text) - at
                if self.held > self.spill_bytes:
                    self._spill()
                return
            common = shared_length(child.label, text[at:at + len(child.label)])
            if common < len(child.label):
                fork = node.children[text[at]] = Node(child.label[:common])
                child.label = child.label[common:]
                fork.children[child.label[0]] = child
                child = fork
            node, at = child, at + common
        if node.spilled is not None:
            pickle.dump((text[at:], number), node.spilled)
        elif node.owner is None:
            node.owner = number
        else:
            self.merge(node.owner, number)

    def _spill(self) -> None:
        partly = [self.root]  # nodes above subtrees that are on disk already
        while partly:
            for child in partly.pop().children.values():
                if child.spilled is not None:
                    continue
                below = list(self._nodes(child))
                if any(node.spilled is not None for node, _ in below):
                    partly.append(child)
                    continue
                file = tempfile.TemporaryFile()
                for node, text in below:
                    if node.owner is not None:
                        pickle.dump((text, node.owner), file)
                child.children, child.owner, child.spilled = {}, None, file
                self.files.append(file)
        self.held = 0

    def _nodes(self, top: Node) -> Iterator[tuple[Node, bytes]]:
        """The nodes of a subtree, each with the bytes that lead from ``top`` to it."""
        stack = [(top, b"")]
        while stack:
            node, text = stack.pop()
            yield node, text
            stack.extend((child, text + child.label) for child in node.children.values())

    def finish(self) -> None:
        """Find the equal strings in the subtrees on disk."""
        self.root = Node(b"")
        while self.files:
            with self.files.pop() as file:
                file.seek(0)
                trie = RadixTrie(self.merge, self.spill_bytes)
                with contextlib.suppress(EOFError):
                    while True:
                        trie.insert(*pickle.load(file))
            trie.finish()


def owners(texts: Iterator[bytes], spill_bytes: int = SPILL_BYTES) -> list[int]:
    """For each text, the position of the first text equal to it."""
    first: list[int] = []

    def merge(owner: int, number: int) -> None:
        first[number] = owner

    trie = RadixTrie(merge, spill_bytes)
    for number, text in enumerate(texts):
        first.append(number)
        trie.insert(text, number)
    trie.finish()
    for number, owner in enumerate(first):  # an owner on disk can have met an earlier one there
        while first[owner] != owner:
            owner = first[owner]
        first[number] = owner
    return first


def mark_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each row of ``(row, id, text)`` the number of its text in this task; only the first
    row of a text keeps the text. When the trie is full a new one starts, so a text may get
    several numbers: those are brought together after the shuffle."""
    base, number = TaskContext.get().partitionId() << 33, 0
    found: list[int] = []
    trie = RadixTrie(lambda owner, _: found.append(owner), spill_bytes=1 << 62)
    for batch in batches:
        keys, texts = [], []
        for value in batch.column(2):
            text = value.as_py()
            trie.insert(text, number)
            keys.append(base + (found.pop() if found else number))
            texts.append(text if keys[-1] == base + number else None)
            number += 1
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keys, pa.int64()),
                                          pa.array(texts, pa.binary())], ["row", "id", "text_key", "text"])
        if trie.held > SPILL_BYTES:
            trie = RadixTrie(trie.merge, spill_bytes=1 << 62)


def own_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row of ``(text_key, text)``: the smallest key with an equal text, and the text's
    SHA-256. All equal texts must be in one task."""
    keys: list[int] = []
    digests: list[bytes] = []

    def texts() -> Iterator[bytes]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys.append(key)
                digests.append(hashlib.sha256(text.as_py()).digest())
                yield text.as_py()

    first = owners(texts())
    smallest: dict[int, int] = {}
    for key, owner in zip(keys, first, strict=True):
        smallest[owner] = min(key, smallest.get(owner, key))
    for at in range(0, len(keys), 10_000):
        part = slice(at, at + 10_000)
        yield pa.RecordBatch.from_arrays([pa.array(keys[part], pa.int64()), pa.array([smallest[o] for o in first[part]], pa.int64()),
                                          pa.array([d.hex() for d in digests[part]])], ["text_key", "owner_key", "text_sha256"])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of rows with equal texts, one result row for every input row.

    First each input partition is cut down to its distinct texts, so a text with very many
    copies crosses the network once per partition. These are dealt by length and content hash;
    in each partition a radix trie compares them byte for byte and stores the smallest key of
    each text at its end node. The rows then learn their group by the narrow text keys.

    Columns: the id, ``keep_id`` (the largest id of the group), ``group_size``, ``kept`` (true
    for exactly one row of a group, also where ids repeat) and ``text_sha256``. Texts are equal
    if identical; a null text counts as empty; a null id sorts below all others. An empty table
    gives no rows."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    marked = saved(rows.mapInArrow(mark_copies, f"row long, id {id_type}, text_key long, text binary"), "marked")
    owned = (marked.where("text IS NOT NULL").select("text_key", "text")
             .repartition(F.octet_length("text"), F.xxhash64("text"))
             .mapInArrow(own_texts, "text_key long, owner_key long, text_sha256 string"))
    members = marked.groupBy("text_key").agg(F.max(F.struct("id", "row")).alias("last"), F.count("*").alias("copies"))
    group = Window.partitionBy("owner_key")  # at most one row per input partition
    groups = owned.join(members, "text_key").select(
        "text_key", "text_sha256", F.max("last").over(group).alias("last"), F.sum("copies").over(group).alias("group_size"))
    return (marked.select("row", "id", "text_key").join(groups, "text_key")
            .select(F.col("id").alias(id_col), F.col("last.id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("last.row")).alias("kept"), "text_sha256"))
