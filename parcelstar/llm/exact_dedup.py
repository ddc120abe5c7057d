"""Exact deduplication by owners kept in Patricia tries.

Texts are dealt out by their length and content hash. Each task inserts the
full byte strings it gets into a compressed radix trie, whose terminal nodes
hold the owner (the id that stays) and the number of rows of that text. A trie
that outgrows its memory gives up its largest subtree as rows, which a further
pass deals out anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.llm.common import keep_marked, row_key, stored

TRIE_BYTES = 128 << 20
_NODE_BYTES = 300
_ENTRIES = "text binary, owner long, variant long, rows long, spilled boolean, sha256 string"


class _Node:
    __slots__ = ("label", "children", "owner", "rows", "away")

    def __init__(self, label: bytes):
        self.label, self.children, self.owner, self.rows, self.away = label, {}, None, 0, False


def _shared(a: bytes, b: bytes, at: int) -> int:
    """How many leading bytes ``a`` shares with ``b[at:]``."""
    low, high = 0, min(len(a), len(b) - at)
    while low < high:
        mid = (low + high + 1) // 2
        if a[low:mid] == b[at + low:at + mid]:
            low = mid
        else:
            high = mid - 1
    return low


class OwnerTrie:
    """A compressed radix trie from byte strings to (owner, rows).

    An owner is any value that compares; the largest one given for a text owns it.
    """

    def __init__(self, limit: int = TRIE_BYTES):
        self.root, self.limit, self.used = _Node(b""), limit, 0

    def add(self, key: bytes, owner: tuple, rows: int) -> bool:
        """Insert one text; False if its subtree was given up, so the caller must pass the entry on."""
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = _Node(key[at:])
                self.used += len(child.label) + _NODE_BYTES
            if child.away:
                return False
            same = len(child.label) if key.startswith(child.label, at) else _shared(child.label, key, at)
            if same < len(child.label):
                upper = node.children[key[at]] = _Node(child.label[:same])
                child.label = child.label[same:]
                upper.children[child.label[0]] = child
                self.used += _NODE_BYTES
                child = upper
            node, at = child, at + same
        if not node.rows or owner > node.owner:
            node.owner = owner
        node.rows += rows
        return True

    def entries(self, top: _Node | None = None, prefix: bytes = b"") -> Iterator[tuple[bytes, tuple, int]]:
        stack = [(top or self.root, prefix)]
        while stack:
            node, path = stack.pop()
            path += node.label
            if node.rows:
                yield path, node.owner, node.rows
            stack.extend((child, path) for child in node.children.values())

    def give_up(self) -> Iterator[tuple[bytes, tuple, int]]:
        """Remove and return the largest subtree below the first branching, if there is one."""
        node, prefix = self.root, b""
        while len(node.children) == 1 and not node.rows:
            node = next(iter(node.children.values()))
            if node.away:
                return
            prefix += node.label
        sizes = {k: sum(len(t) for t, _, _ in self.entries(c, prefix)) for k, c in node.children.items() if not c.away}
        if len(node.children) + bool(node.rows) < 2 or not sizes:
            self.limit *= 2
            return
        child = node.children[max(sizes, key=sizes.get)]
        yield from self.entries(child, prefix)
        child.children, child.rows, child.away = {}, 0, True
        self.used = sum(len(t) + _NODE_BYTES for t, _, _ in self.entries())


def _merge(limit: int, digests: bool):
    """A task that merges equal texts; ``digests``: give each text's SHA-256 in place of the text."""

    def rows_of(batch: pa.RecordBatch) -> Iterator[tuple[bytes, tuple, int]]:
        text, ids, variants, rows = (batch.column(i) for i in range(4))
        owners = ((i is not None, i or 0, v) for i, v in zip(ids.to_pylist(), variants.to_pylist()))
        return zip(text.cast(pa.binary()).to_pylist(), owners, rows.to_pylist())

    def packed(found: list, spilled: bool) -> pa.RecordBatch:
        texts = [t for t, _, _ in found]
        plain = spilled or not digests
        return pa.RecordBatch.from_arrays([
            pa.array(texts if plain else [None] * len(texts), pa.binary()),
            pa.array([i if known else None for _, (known, i, _), _ in found], pa.int64()),
            pa.array([v for _, (_, _, v), _ in found], pa.int64()), pa.array([n for _, _, n in found], pa.int64()),
            pa.array([spilled] * len(found), pa.bool_()),
            pa.array([None if plain else hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
        ], ["text", "owner", "variant", "rows", "spilled", "sha256"])

    def in_batches(entries, spilled: bool) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for entry in entries:
            held.append(entry)
            size += len(entry[0]) + 100
            if size > 8 << 20:
                yield packed(held, spilled)
                held, size = [], 0
        if held:
            yield packed(held, spilled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = OwnerTrie(limit)
        for batch in batches:
            passed = []
            for text, owner, rows in rows_of(batch):
                text = (text or b"").lower()  # of bytes: A to Z only
                if not trie.add(text, owner, rows):
                    passed.append((text, owner, rows))
                elif trie.used > trie.limit:
                    yield from in_batches(trie.give_up(), True)
            yield from in_batches(passed, True)
        yield from in_batches(trie.entries(), False)

    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.binary()).to_pylist()
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([hashlib.sha256((t or b"").lower()).hexdigest() for t in texts]), batch.column(2)],
            ["_id", "sha256", "_text"])


def text_owners(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per distinct text: its ``sha256``, the ``owner`` id with the hash of the owner's own
    spelling (``variant``), and the number of ``rows``.

    Equal texts are merged within each input partition first, so a text that
    fills a third of the table crosses the network once per partition.
    """
    _id, spelling = row_key(id_col, text_col)
    rows = docs.select(F.col(text_col).alias("text"), _id.cast("long").alias("owner"), spelling.alias("variant"), F.lit(1).cast("long").alias("rows"))
    left, done, level = rows.mapInArrow(_merge(trie_bytes // 4, False), _ENTRIES), None, 0
    while left is not None:
        dealt = left.select("text", "owner", "variant", "rows").repartition(
            F.octet_length("text"), F.xxhash64("text", F.lit(level)))
        merged = stored(dealt.mapInArrow(_merge(trie_bytes, True), _ENTRIES), "text-owners")
        whole = merged.where(~F.col("spilled")).select("sha256", "owner", "variant", "rows")
        done = whole if done is None else done.unionByName(whole)
        spilled = merged.where("spilled")
        left, level = (None if spilled.isEmpty() else spilled), level + 1
    return done


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Every row's group of equal texts: ``_id, _text, sha256, keep_id, group_size, kept``.

    Texts are equal when identical after lower-casing A to Z; a null text
    counts as empty. The row with the largest id stays. Of rows that share
    that id too exactly one is kept. A row without an id stays only if no row
    of its text has one. An empty table gives no rows, and columns other than
    id and text are not read.
    """
    _id, spelling = row_key(id_col, text_col)
    rows = (docs.select(_id.cast("long").alias("_id"), F.col(text_col).alias("text"), spelling)
            .mapInArrow(_digests, "_id long, sha256 string, _text long")
            .groupBy("sha256", "_id", "_text").agg(F.count("*").cast("int").alias("same")))
    first = F.col("_id").eqNullSafe(F.col("owner")) & (F.col("_text") == F.col("variant"))
    return (rows.join(text_owners(docs, id_col, text_col, trie_bytes), "sha256")
            .select("_id", "_text", "sha256", F.col("owner").alias("keep_id"), F.col("rows").alias("group_size"),
                    first.alias("owns"), F.explode(F.sequence(F.lit(1), F.col("same"))).alias("nth"))
            .select("_id", "_text", "sha256", "keep_id", "group_size", (F.col("owns") & (F.col("nth") == 1)).alias("kept")))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, in its own spelling and with all its columns."""
    return keep_marked(docs, exact_groups(docs, id_col, text_col).select("_id", "_text", "kept"), id_col, text_col)


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of equal texts, and whether it is the one that stays."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return exact_groups(docs).select(F.col("_id").alias("doc_id"), "keep_id", "group_size", "kept",
                                     F.col("sha256").alias("text_sha256"))
