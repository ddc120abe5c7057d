"""How the tokens of two vocabularies correspond, in each text and over all texts.

Tasks work on Arrow arrays of whole slices of the table: token lists are
flattened beside the numbers of their documents, token sizes summed up within
each document, and the two sides joined where their tokens end at the same
place. That cuts both into groups that cover the same bytes. Tokens that
overlap are linked. Each task counts the documents of its links by pair of
tokens, Spark adds up these counts, and every text is measured by them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.llm.common import BROADCAST_ROWS, slices, stored
from parcelstar.llm.packing import _encoding

#: Bytes of text whose tokens a task holds at a time; a longer text is by itself.
SLICE_BYTES = 1 << 21
#: Pairs of tokens that a task counts before it passes the counts on.
PAIRS = 1_000_000
#: Bits of a key that hold a token's id, and the place of its end in a text.
ID_BITS, END_BITS = 20, 40

_LINKS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())]))


@cache
def _pieces(model_path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes], np.ndarray]:
    """A model of pieces, with the bytes that each stands for and their number."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    names = map(model.id_to_piece, range(model.get_piece_size()))
    held = [bytes.fromhex(n[3:5]) if re.fullmatch("<0x[0-9A-F]{2}>", n) else n.replace("▁", " ").encode() for n in names]
    return model, held, np.array([len(x) for x in held])


@cache
def _sizes(ranks_path: str) -> np.ndarray:
    """Bytes of each token of a rank file."""
    encoding = _encoding(ranks_path)
    return np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])


def tokenise(texts: list[str | None], ranks_path: str, model_path: str) -> tuple[list, list]:
    """Ids of each text, after a space, in both vocabularies; none where either doesn't keep every byte."""
    encoding, (model, held, _) = _encoding(ranks_path), _pieces(model_path)
    spaced = [" " + t if t else "" for t in texts]
    a = [encoding.encode_ordinary(t) for t in spaced]
    b = model.encode([t or "" for t in texts], num_threads=1)
    for i, t in enumerate(spaced):
        if t and not b"".join(map(held.__getitem__, b[i])) == t.encode() == encoding.decode_bytes(a[i]):
            a[i] = b[i] = []
        elif not t:
            b[i] = []
    return a, b


class Side:
    """The tokens of several texts in one vocabulary, by the keys of their ends."""

    def __init__(self, lists: list[list[int]], sizes: np.ndarray):
        tokens = pa.array(lists, pa.list_(pa.int32()))
        self.ids, self.doc = tokens.flatten(), pc.list_parent_indices(tokens).to_numpy()
        self.counts = pc.list_value_length(tokens).to_numpy()
        total = np.cumsum(sizes[self.ids.to_numpy()])
        first = np.concatenate([[0], total])[np.cumsum(self.counts) - self.counts]
        self.key = (self.doc << END_BITS) + total - first[self.doc]
        self.shared = np.zeros(len(self.key), dtype=bool)  # whether a token of the other side ends there too

    def table(self, name: str) -> pa.Table:
        return pa.table({"key": self.key, name: np.arange(len(self.key))})

    def groups(self) -> pa.Array:
        """The ids of each group, joined by commas."""
        edges = np.concatenate([[0], np.flatnonzero(self.shared) + 1]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(edges, self.ids.cast(pa.string())), ",")


def align(texts_a: list[list[int]], texts_b: list[list[int]], sizes_a: np.ndarray, sizes_b: np.ndarray) -> list[pa.Array]:
    """For each text: tokens of either side, groups, links, groups as text, and the different links with how often they occur."""
    a, b = Side(texts_a, sizes_a), Side(texts_b, sizes_b)
    both = a.table("a").join(b.table("b"), "key", join_type="inner", use_threads=False)
    a.shared[both["a"].to_numpy()] = True
    b.shared[both["b"].to_numpy()] = True
    n = len(texts_a)
    groups = np.bincount(a.doc[a.shared], minlength=n)
    offsets = np.concatenate([[0], np.cumsum(groups)]).astype(np.int32)
    named = pc.binary_join(pa.ListArray.from_arrays(offsets, pc.binary_join_element_wise(a.groups(), b.groups(), "|")), ";")

    # Wherever a token of either side ends, one token of each side ends or goes on: a link.
    ids_a, ids_b, alone = a.ids.to_numpy().astype(np.int64), b.ids.to_numpy().astype(np.int64), ~b.shared
    code = lambda doc, x, y: (doc << 2 * ID_BITS) + (x << ID_BITS) + y
    links, times = np.unique(np.concatenate([
        code(a.doc, ids_a, ids_b[np.searchsorted(b.key, a.key)]),
        code(b.doc[alone], ids_a[np.searchsorted(a.key, b.key[alone])], ids_b[alone])]), return_counts=True)
    edges = np.searchsorted(links, np.arange(n + 1) << 2 * ID_BITS).astype(np.int32)
    last = (1 << ID_BITS) - 1
    parts = [pa.array(x.astype(np.int32)) for x in (links >> ID_BITS & last, links & last, times)]
    pairs = pa.ListArray.from_arrays(edges, pa.StructArray.from_arrays(parts, fields=list(_LINKS.value_type)))
    return [pa.array(a.counts, pa.int64()), pa.array(b.counts, pa.int64()), pa.array(groups, pa.int64()),
            pa.array(a.counts + b.counts - groups, pa.int64()), named, pairs]


def aligned_tokens(docs: DataFrame, ranks_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Both tokenisations of each text side by side: ``doc_id, n_a, n_b, n_groups, n_links, groups, links``.

    ``a`` are the tokens of a byte-level rank file and ``b`` those of a model of pieces, both of a space
    and the text. ``groups`` gives the ids of both sides between places where tokens of both end, as
    ``a1,a2|b1;a3|b2,b3``. ``links`` has each pair of ids whose tokens overlap, and how many ``times``.
    Null and empty texts, and those that a vocabulary changes, have no tokens. Repeated rows stay, and an
    empty table gives no rows. A long text is worked on as a whole.
    """
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = _sizes(ranks_path), _pieces(model_path)[2]
        for part in chain.from_iterable(slices(batch, 1, SLICE_BYTES) for batch in batches):
            lists = tokenise(part.column(1).to_pylist(), ranks_path, model_path)
            yield pa.RecordBatch.from_arrays([part.column(0), *align(*lists, *sizes)], names)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a:int,b:int,times:int>>")


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of the task's texts have each pair, in parts of the count."""

    def total(parts: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(parts).group_by(["a", "b"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["a", "b", "n"])

    held: list[pa.Table] = []
    for batch in batches:
        pairs = batch.column(0).flatten()
        a, b = pairs.field("a"), pairs.field("b")
        held.append(total([pa.table({"a": a, "b": b, "n": pa.array(np.ones(len(a), dtype=np.int64))})]))
        if sum(t.num_rows for t in held) > PAIRS:
            held = [total(held)]
            if held[0].num_rows > PAIRS // 2:
                yield from held[0].to_batches()
                held = []
    if held:
        yield from total(held).to_batches()


def pair_counts(links: DataFrame) -> DataFrame:
    """In how many texts each pair is linked, ``n``, and whether no other pair of the same ``a`` is in more, ``best``."""
    counts = stored(links.select("links").mapInArrow(_count_pairs, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n")), "token-pairs")
    return counts.join(counts.groupBy("a").agg(F.max("n").alias("most")), "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def measured(links: DataFrame, counts: DataFrame) -> DataFrame:
    """For each ``row`` of ``links``: links whose pair is the ``best`` of its ``a``, ``n_best``, and the sum of their counts, ``count_sum``.

    The commonest pairs make up nearly all links. They are sent to every task, as many as fit there,
    so links are shuffled only for the rare pairs beyond these, which have no hot keys.
    """
    n, single = counts.count(), links.select("row", F.inline("links"))
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")]
    if n <= BROADCAST_ROWS:
        return single.join(F.broadcast(counts), ["a", "b"]).groupBy("row").agg(*sums)
    common = stored(counts.orderBy(F.desc("n"), "a", "b").limit(BROADCAST_ROWS), "common-pairs")
    rare = counts.join(F.broadcast(common.select("a", "b")), ["a", "b"], "left_anti")
    apart = single.join(F.broadcast(common.select("a", "b")), ["a", "b"], "left_anti").join(rare.hint("merge"), ["a", "b"])
    return (single.join(F.broadcast(common), ["a", "b"]).groupBy("row").agg(*sums)
            .unionByName(apart.groupBy("row").agg(*sums)).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def alignment_report(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well each text's tokens fit the correspondence that all texts show.

    ``n_best`` counts the text's links whose pair is the commonest one of its first id, and ``count_sum``
    adds up in how many texts each of its links is found. ``groups_sha256`` is a digest of the aligned
    ids, empty without tokens. For the other columns and for odd texts see :func:`aligned_tokens`.
    ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = aligned_tokens(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"), id_col, text_col)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    rows = stored(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links"), "aligned-tokens")
    sums = measured(rows, stored(pair_counts(rows), "counted-pairs"))
    return rows.drop("links").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token correspondence of every document."""
    return alignment_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
