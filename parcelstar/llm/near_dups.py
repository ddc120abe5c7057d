"""Groups of near duplicates by an exact Jaccard join on word n-grams.

Two sets with a Jaccard similarity of t or more share a token among the first
few of each in any order that all sets follow. Rare tokens come first here and
are indexed one by one. A set with too few of them has its prefix extended into
the frequent tokens, where pairs of neighbours are indexed instead: each token
that only one of the sets has parts one such pair at most, so a long enough
prefix keeps a pair in common. Sets that share an index entry are compared in
full, unless links between others already connect them or their parities show
that they differ in too many tokens: a group of copies takes about one comparison
for each member, and texts that only share a passage take next to none.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelstar.llm.common import keep_marked, row_key, small, stored
from parcelstar.llm.graph import components

#: A token is frequent if the parts of the table that have it in two sets or more have it in so many.
#: Which tokens are frequent decides how much is compared, not what is found, so the list can end.
FREQUENT = 16
MOST_FREQUENT = 1_000_000
#: Tokens that a task counts at a time.
CHUNK = 4_000_000
#: Entries of up to so many sets have all their pairs counted.
FEW = 32
#: Bits of an entry's hash that name its block, and its place in the table of entries that occur again.
BLOCK_BITS, PLACE_BITS = 10, 28
#: Turns in which an entry's sets are compared with one of them only.
STAR_TURNS = 3
#: Sets that are compared with the same one in one task, about.
TOGETHER = 1000
#: Entries of a set that are looked through for one that gives the same pair.
BEFORE = 4
#: Words of 64 bits in the shortest parities of a set.
BRIEF = 8

_ENTRY_NAMES = ["entry", "set_id", "first", "paired", "n", "rest", "most"]
_ENTRIES = "entry long, set_id long, first boolean, paired boolean, n int, rest int, most int"

_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                               0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)]


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX[1]
    return x ^ (x >> np.uint64(29))


def _join(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of hashes, by their order."""
    total = np.zeros(len(parts[0]), dtype=np.uint64)
    for part in parts:
        total = _scramble(total * _MIX[0] + part)
    return total


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted hashes of the different ``n``-word sequences; of all words as one if there are fewer."""
    words = (text or "").encode().lower().split()  # of bytes: A to Z and ASCII white space only
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = min(n, len(words))
    return np.unique(_join([hashes[i:len(hashes) - n + 1 + i] for i in range(n)]))


def index_entries(tokens: np.ndarray, frequent: np.ndarray, t: float) -> tuple[np.ndarray, np.ndarray, int]:
    """What a set is indexed under: single rare tokens, pairs of frequent ones, and how many of the
    singles are needed to find larger or equally large sets."""
    n = len(tokens)
    often = np.zeros(n, dtype=bool)
    if len(frequent):
        often = frequent[np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)] == tokens
    rare, common = tokens[~often], tokens[often]
    length = n - math.ceil(t * n - 1e-9) + 1
    short = n - math.ceil(2 * t / (1 + t) * n - 1e-9) + 1
    if len(rare) >= length:
        return rare[:length], common[:0], short
    common = common[:math.floor((2 - 2 * t) * n + 1e-9) - 2 * len(rare) + 2]
    return rare, _join([common[:-1], common[1:]]), short


def _set_id(tokens: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63)


def parities(tokens: np.ndarray) -> np.ndarray:
    """Two bits or more for each token, of which those are set that an odd number of tokens fall on.

    Sets differ in at least as many tokens as these bits. Halves of longer
    parities, combined by XOR, are the parities of half the length.
    """
    size = max(64 * BRIEF, 1 << (2 * len(tokens) - 1).bit_length()) if len(tokens) else 64 * BRIEF
    odd = np.bincount((tokens & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*arrays, np.zeros(0, np.int64)])))


def _taken(arrays: list[np.ndarray]) -> np.ndarray:
    """All of ``arrays`` as one, sorted; the list is emptied, so that they aren't held twice."""
    whole = np.concatenate(arrays)
    arrays.clear()
    whole.sort()
    return whole


def _read(n: int):
    """A task that gives each row's set by id, size and parities, and counts of the tokens that several sets have."""
    names = ["_id", "_text", "set_id", "n", "bits", "brief", "token", "times"]
    bits = pa.list_(pa.int64())

    def counts(kind: pa.DataType, sets: list[np.ndarray]) -> pa.RecordBatch:
        tokens = _taken(sets)
        tokens, again = np.unique(tokens[1:][tokens[1:] == tokens[:-1]], return_counts=True)
        none = [pa.nulls(len(tokens), k) for k in (kind, pa.int64(), pa.int64(), pa.int64(), bits, bits)]
        return pa.RecordBatch.from_arrays([*none, pa.array(tokens.view(np.int64)), pa.array(again.astype(np.int64) + 1)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, seen, kind = [], 0, set(), None
        for batch in batches:
            kind, ids, sizes, odd = batch.schema.field(0).type, [], [], []
            for text in batch.column(2):
                tokens = shingles(text.as_py(), n)
                ids.append(_set_id(tokens) if len(tokens) else None)
                sizes.append(len(tokens))
                odd.append(parities(tokens))
                if len(tokens) and ids[-1] not in seen:
                    seen.add(ids[-1])
                    held.append(tokens)
                    size += len(tokens)
                if size > CHUNK:
                    yield counts(kind, held)
                    size = 0
            none = pa.nulls(len(ids), pa.int64())
            brief = [np.bitwise_xor.reduce(x.reshape(-1, BRIEF)) for x in odd]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                                              _lists(odd), _lists(brief), none, none], names)
        if held:
            yield counts(kind, held)

    return run


def _hashes(n: int, t: float, frequent: np.ndarray):
    """A task that gives 42 bits of the hash of each index entry of its different sets, packed in blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, found, size = set(), [], 0
        for text in chain((x.as_py() for batch in batches for x in batch.column(0)), [None]):
            tokens = shingles(text, n)
            if len(tokens) and (set_id := _set_id(tokens)) not in seen:
                seen.add(set_id)
                found.extend(entries * _MIX[0] for entries in index_entries(tokens, frequent, t)[:2])
                size += len(found[-1]) + len(found[-2])
            if found and (size > CHUNK or text is None):
                hashes = _taken(found)
                edges = [*np.searchsorted(hashes, np.arange(1 << BLOCK_BITS, dtype=np.uint64) << np.uint64(64 - BLOCK_BITS)), len(hashes)]
                blocks = [(i, (hashes[a:b] >> np.uint64(32 - BLOCK_BITS)).astype(np.uint32).tobytes())
                          for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*blocks), (pa.int32(), pa.binary()))], ["block", "hashes"])
                size = 0

    return run


def _repeated(block: pa.Table) -> pa.Table:
    """A block's part of the table of places: one bit for each, set if a hash there occurs twice or more."""
    hashes = np.sort(np.concatenate([np.frombuffer(x, np.uint32) for x in block.column("hashes").to_pylist()]))
    places = np.zeros(1 << (PLACE_BITS - BLOCK_BITS), dtype=bool)
    places[hashes[1:][hashes[1:] == hashes[:-1]] >> np.uint32(32 + BLOCK_BITS - PLACE_BITS)] = True
    return pa.table({"block": block.column("block")[:1], "places": pa.array([np.packbits(places).tobytes()], pa.binary())})


def entries_again(texts: DataFrame, n: int, t: float, frequent: np.ndarray) -> np.ndarray:
    """A table of bits, by hash, that holds every index entry of two sets or more, and few others.

    Most entries are of one set only. They lead to no pair, and needn't be sorted with the rest.
    """
    blocks = texts.mapInArrow(_hashes(n, t, frequent), "block int, hashes binary").groupBy("block")
    table = np.zeros((1 << BLOCK_BITS, 1 << (PLACE_BITS - BLOCK_BITS - 3)), dtype=np.uint8)
    for block, places in zip(*(x.to_pylist() for x in blocks.applyInArrow(_repeated, "block int, places binary").toArrow().columns)):
        table[block] = np.frombuffer(places, np.uint8)
    return table.reshape(-1)


def _is_in(table: np.ndarray, entries: np.ndarray) -> np.ndarray:
    place = (entries * _MIX[0]) >> np.uint64(64 - PLACE_BITS)
    return (table[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8)) & np.uint8(1) == 1


def _index(n: int, t: float, frequent: np.ndarray, again: np.ndarray):
    """A task that gives the index entries of its sets that ``again`` holds, once for each different set.

    ``first`` marks the entries by which a set is found from larger ones or its
    equals. ``rest`` is how many of the set's tokens are in no entry, and may be
    shared unseen. ``most`` is how many can be shared if no rare one is.
    """
    names = _ENTRY_NAMES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, found, size = set(), [], 0
        for text in chain((x.as_py() for batch in batches for x in batch.column(0)), [None]):
            tokens = shingles(text, n)
            if len(tokens) and (set_id := _set_id(tokens)) not in seen:
                seen.add(set_id)
                singles, pairs, short = index_entries(tokens, frequent, t)
                entries = np.concatenate([singles, pairs])
                place = np.arange(len(entries))
                paired = place >= len(singles)
                whole = lambda x: np.full(len(entries), x, np.int32)
                rest = len(tokens) - (0 if len(pairs) else len(singles))
                keep = _is_in(again, entries)
                found.append([column[keep] for column in (
                    entries.view(np.int64), np.full(len(entries), set_id), (place < short) | paired, paired,
                    whole(len(tokens)), whole(rest), np.where(paired, whole(len(tokens) - len(singles)), whole(len(tokens))))])
                size += keep.sum()
            if found and (size > CHUNK // 8 or text is None):
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)
                found, size = [], 0

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by entry and set, those of pairs, and those whose entry has another set too."""
    last, waiting = (None, None), None
    for batch in batches:
        entry, sets = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        new = np.ones(len(entry), dtype=bool)
        new[1:] = (entry[1:] != entry[:-1]) | (sets[1:] != sets[:-1])
        new[:1] = [(e, s) != last for e, s in zip(entry[:1], sets[:1])]
        batch = batch.filter(pa.array(new))
        if not batch.num_rows:
            continue
        entry = batch.column(0).to_numpy()
        twin = np.array(batch.column(3).to_numpy(zero_copy_only=False))
        twin[1:] |= entry[1:] == entry[:-1]
        twin[:-1] |= entry[1:] == entry[:-1]
        if entry[0] == last[0]:
            twin[0] = True
            if waiting is not None:
                yield waiting
        last = entry[-1], batch.column(1)[-1].as_py()
        waiting = None if twin[-1] else batch.slice(len(entry) - 1)
        yield batch.filter(pa.array(twin))


def _alike(n: int, t: float):
    """A task that gives the texts (``a``) similar to that of their ``key`` (``b``), which comes first in each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, None
        for batch in batches:
            found = []
            for key, part, set_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                if set_id == key:
                    if last != (key, part):
                        last, own = (key, part), shingles(text, n)
                    continue
                tokens = shingles(text, n)
                common = len(np.intersect1d(own, tokens, assume_unique=True))
                if 100 * common >= round(100 * t) * (len(own) + len(tokens) - common):
                    found.append((set_id, key))
            yield pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in found], pa.int64()) for i in range(2)], ["a", "b"])

    return run


def _known(owners: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``owners`` for the ids in ``sets`` (``set_id``), which may repeat."""
    return stored(owners.join(small(stored(sets.distinct(), "named-sets")), "set_id"), "known-sets")


def _apart(x: Column, y: Column) -> Column:
    """How many bits of two parities differ; 0 if one is more than twice as long as the other."""
    def halved(long: Column, other: Column) -> Column:
        half = F.floor(F.size(long) / 2).cast("int")
        folded = F.zip_with(F.slice(long, F.lit(1), half), F.slice(long, half + 1, half), lambda p, q: p.bitwiseXOR(q))
        return F.when(F.size(long) > F.size(other), folded).otherwise(long)

    differ = F.zip_with(halved(x, y), halved(y, x), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    return F.coalesce(F.aggregate(differ, F.lit(0), lambda total, k: total + k), F.lit(0))


def _most_apart(x_n, y_n, t: float):
    """In how many tokens similar sets of these sizes (columns or arrays) differ at most."""
    return (1 - t) / (1 + t) * (x_n + y_n) + 1e-6


def possible_pairs(pairs: DataFrame, owners: DataFrame, t: float) -> DataFrame:
    """The ``pairs`` (``a, b``) that can be similar by their sets' parities."""
    pairs = stored(pairs.select("a", "b"), "pairs")
    known = _known(owners, pairs.select(F.explode(F.array("a", "b")).alias("set_id")))
    for side in "ab":
        pairs = pairs.join(known.select(F.col("set_id").alias(side), *[F.col(k).alias(f"{side}_{k}") for k in ("n", "bits")]), side)
    return pairs.where(_apart(F.col("a_bits"), F.col("b_bits")) <= _most_apart(F.col("a_n"), F.col("b_n"), t)).select("a", "b")


def _similar(pairs: DataFrame, owners: DataFrame, keyed: DataFrame, n: int, t: float) -> DataFrame:
    """The ``pairs`` (``a, b``) whose sets have a Jaccard similarity of ``t`` or more.

    The text of ``a`` is sent to that of ``b``, since texts take less room than
    their tokens. ``owners`` names one row of ``keyed`` for each set.
    """
    place = F.row_number().over(Window.partitionBy("b").orderBy("a"))
    pairs = stored(pairs.select("a", "b", F.floor(place / TOGETHER).alias("part")), "compared-pairs")
    sent = pairs.select(F.col("a").alias("set_id"), F.col("b").alias("key"), "part")
    met = pairs.select(F.col("b").alias("set_id"), F.col("b").alias("key"), "part").distinct()
    rows = small(stored(sent.unionByName(met).join(owners.select("set_id", "_text", "_id"), "set_id"), "compared-rows"))
    texts = keyed.join(rows, (keyed["_text"] == rows["_text"]) & keyed["_id"].eqNullSafe(rows["_id"])).select("key", "part", "set_id", "text")
    return (texts.repartition("key", "part").sortWithinPartitions("key", "part", F.col("set_id") != F.col("key"))
            .mapInArrow(_alike(n, t), "a long, b long"))


def _pairs(x: DataFrame, t: float) -> DataFrame:
    """Every pair of sets (``a, b``) of different components ``c`` under each entry that sizes don't rule out."""
    names = ["set_id", "first", "n", "rest", "most", "c"]
    x, y = (x.select("entry", *[F.col(k).alias(f"{side}_{k}") for k in names]) for side in "xy")
    least = t / (1 + t) * (F.col("x_n") + F.col("y_n")) - 1e-6
    fits = (F.col("x_set_id") < F.col("y_set_id")) & (F.least("x_most", "y_most") >= least) & (F.col("x_c") != F.col("y_c"))
    first = (F.when(F.col("x_n") < F.col("y_n"), F.col("x_first")).when(F.col("x_n") > F.col("y_n"), F.col("y_first"))
             .otherwise(F.col("x_first") | F.col("y_first")))
    return x.join(y, "entry").where(fits).select(
        F.col("x_set_id").alias("a"), F.col("y_set_id").alias("b"), (least - F.greatest("x_rest", "y_rest")).alias("least"), first.alias("first"))


def _meet(t: float):
    """A task that gives the pairs (``a, b``) between two parts of an entry's sets, or within one, that can be similar."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        part, set_id, first, n, most, c = (group.column(k).to_numpy() for k in ("part", "set_id", "first", "n", "most", "c"))
        brief, before = (group.column(k).combine_chunks().flatten().to_numpy().reshape(len(n), -1) for k in ("brief", "before"))
        brief, within = brief.view(np.uint64), part[0] == part[-1]
        own = len(n) if within else np.searchsorted(part, part[-1])
        found = [np.zeros((0, 2), np.int64)]
        for i in range(own):
            y = slice(i + 1 if within else own, None)
            total = n[i] + n[y]
            fits = (np.minimum(most[i], most[y]) >= t / (1 + t) * total - 1e-6) & (c[i] != c[y])
            fits &= ((n[i] <= n[y]) & first[i]) | ((n[i] >= n[y]) & first[y])
            fits &= np.bitwise_count(brief[i] ^ brief[y]).sum(axis=1) <= _most_apart(n[i], n[y], t)
            others = np.flatnonzero(fits) + y.start
            others = others[~(before[others][:, :, None] == before[i]).any(axis=(1, 2))]
            found.append(np.stack([np.minimum(set_id[i], set_id[others]), np.maximum(set_id[i], set_id[others])], axis=1))
        return pa.table(dict(zip("ab", np.concatenate(found).T)))

    return run


def met_pairs(entries: DataFrame, t: float) -> DataFrame:
    """Pairs of sets (``a, b``) of different components under any entry that can be similar by their ``brief`` parities.

    An entry's sets are dealt into parts of about :data:`TOGETHER`, and each two
    parts meet in one group, so an entry of very many sets is work for many tasks.

    A pair is not given again under an entry if one of the :data:`BEFORE` ahead
    of it has both sets and gives the pair. Those ahead are of the same kind
    (``most``) and marked ``first`` in both sets, so none of the conditions on a
    pair can fail there alone. Where none is ahead, the set's own id stands,
    which no other set has.
    """
    ahead = Window.partitionBy("set_id", "most").orderBy("entry")
    before = [F.coalesce(F.lag(F.when(F.col("first"), F.col("entry")), i + 1).over(ahead), "set_id") for i in range(BEFORE)]
    parts = F.ceil(F.col("size") / TOGETHER)
    dealt = (entries.withColumn("before", F.array(*before)).withColumn("part", F.pmod(F.xxhash64("set_id"), parts))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))))
    return (dealt.select("entry", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                         "part", "set_id", "first", "n", "most", "c", "brief", "before")
            .groupBy("entry", "low", "high").applyInArrow(_meet(t), "a long, b long").distinct())


def counted_pairs(entries: DataFrame, t: float) -> DataFrame:
    """Pairs under entries of few sets that share enough entries to be similar.

    Two sets share at most the entries counted here, those among entries of
    many sets, and the tokens that are in no entry.
    """
    many = stored(entries.where(F.col("size") > FEW).groupBy("set_id").agg(F.count("*").alias("many")), "in-many")
    pairs = (_pairs(entries.where(F.col("size") <= FEW), t).groupBy("a", "b")
             .agg(F.count("*").alias("common"), F.first("least").alias("least"), F.max("first").alias("first")).where("first"))
    for side in ("a", "b"):
        pairs = pairs.join(many.select(F.col("set_id").alias(side), F.col("many").alias(f"{side}_many")), side, "left")
    unseen = F.least(F.coalesce("a_many", F.lit(0)), F.coalesce("b_many", F.lit(0)))
    return pairs.where(F.col("common") + unseen >= F.col("least")).select("a", "b")


def _open(entries: DataFrame, turn: int) -> DataFrame:
    """Entries with sets of different components, their ``size``, and the ``one`` of their sets that comes first this turn."""
    order = F.xxhash64("set_id", "entry", F.lit(turn)) if turn else F.xxhash64("set_id")
    group = entries.groupBy("entry").agg(F.min(F.struct(order.alias("o"), "set_id", "n", "rest", "c")).alias("one"),
                                         F.count("*").alias("size"), F.min("c").alias("low"), F.max("c").alias("high")).where("low < high")
    one = [F.col(f"one.{k}").alias(f"one_{k}") for k in ("set_id", "n", "rest", "c")]
    return entries.drop("size").join(group.select("entry", "size", *one), "entry")


def _partners(entries: DataFrame, t: float, all_named: bool) -> DataFrame:
    """For each set (``a``) the ``one`` (``b``) of another component that most of its entries name, or all that they name.

    Of the first kind, pairs that share under half the entries they need are left for later: other
    entries that they share can name a third set.
    """
    least = t / (1 + t) * (F.col("n") + F.col("one_n")) - F.greatest("rest", "one_rest")
    fits = (F.col("c") != F.col("one_c")) & (F.least("n", "one_n") >= t * F.greatest("n", "one_n") - 1e-6)
    if all_named:
        return entries.where(fits).select(F.least("set_id", "one_set_id").alias("a"), F.greatest("set_id", "one_set_id").alias("b")).distinct()
    named = (entries.where(fits).groupBy("set_id", "one_set_id").agg(F.count("*").alias("common"), F.first(least).alias("least"))
             .where("2 * common >= least"))
    return named.groupBy(F.col("set_id").alias("a")).agg(F.max_by("one_set_id", F.struct("common", "one_set_id")).alias("b"))


def _linked(names: DataFrame, links: DataFrame) -> DataFrame:
    """``names`` (``node, component``) after further ``links``, of which one between two components is enough."""
    named = small(names)
    for side in "ab":
        links = links.join(named.select(F.col("node").alias(side), F.col("component").alias(f"{side}_c")), side, "left")
    low, high = (f(F.coalesce("a_c", "a"), F.coalesce("b_c", "b")) for f in (F.least, F.greatest))
    joined = components(stored(links.select(low.alias("a"), high.alias("b")).where("a < b").distinct(), "joined-components"))
    lower = small(joined).select(F.col("node").alias("component"), F.col("component").alias("low"))
    moved = names.join(lower, "component", "left").select("node", F.coalesce("low", "component").alias("component"))
    return stored(moved.unionByName(joined.join(named.select("node"), "node", "left_anti")), "set-components")


def link_sets(entries: DataFrame, owners: DataFrame, similar: Callable[[DataFrame], DataFrame], t: float) -> DataFrame:
    """Components (``node, component``) of the sets that ``similar`` links, of all pairs under ``entries``.

    First each set is compared with one other, which connects most copies. Of
    the pairs then left between components, those under entries of few sets are
    compared next. Under entries of many sets, each entry then chooses one of its
    sets for itself, so a set still apart meets as many others as it has
    entries, before all pairs that are left are compared.
    """
    live = entries.withColumn("c", F.col("set_id"))
    names = entries.select(F.col("set_id").alias("node"), F.col("set_id").alias("component")).limit(0)
    for turn in range(STAR_TURNS + 2):
        if turn != 1:
            live = stored(_open(live, turn), "open-entries")
            if live.isEmpty():
                break
        if turn == 1:
            pairs = counted_pairs(live, t)
        elif turn <= STAR_TURNS:
            pairs = _partners(live, t, turn > 0)
        else:
            brief = _known(owners.select("set_id", "brief"), live.select("set_id"))
            pairs = met_pairs(live.join(brief, "set_id"), t)
        names = _linked(names, stored(similar(possible_pairs(pairs, owners, t)), "similar-sets"))
        named = small(names).select(F.col("node").alias("set_id"), F.col("component").alias("c"))
        left = live.where(F.col("size") > FEW) if turn else live
        live = left.select(*entries.columns, "size").join(named, "set_id", "left").withColumn("c", F.coalesce("c", "set_id"))
    return names


def near_groups(docs: DataFrame, n: int = 5, t: float = 0.75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's near duplicates: ``_id, _text, n_shingles, component_id, kept``.

    Rows whose sets of ``n``-word sequences have a Jaccard similarity of ``t``
    or more are linked; ``component_id`` is the smallest id that links reach.
    Texts are lower-cased (A to Z). A row without words is linked with nothing
    and has its own id. Rows without an id link others, and take the id of
    their group if it has one. An empty table gives no rows.

    Sequences and sets are told apart by 64-bit hashes: two unlike sets among a
    billion would be taken for one with a chance of 3 in 100.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    keyed = docs.select(*row_key(id_col, text_col), F.col(text_col).alias("text"))
    read = stored(keyed.mapInArrow(_read(n), f"_id {kind}, _text long, set_id long, n long, bits array<long>, brief array<long>, "
                                   "token long, times long"), "sets-read")
    rows = read.where("n is not null").select("_id", "_text", "set_id", "n")
    often = (read.where("token is not null").groupBy("token").agg(F.sum("times").alias("times"))
             .where(F.col("times") >= FREQUENT).orderBy(F.desc("times"), "token").limit(MOST_FREQUENT).select("token").toArrow())
    frequent = np.sort(often.column(0).to_numpy().view(np.uint64))
    # Entries of frequent pairs are needed whoever shares them, so they are dealt out evenly.
    again = entries_again(keyed.select("text"), n, t, frequent)
    entries = keyed.select("text").mapInArrow(_index(n, t, frequent, again), _ENTRIES)
    dealt = entries.repartition(F.when(F.col("paired"), F.xxhash64("entry", "set_id")).otherwise(F.col("entry")))
    shared = stored(dealt.sortWithinPartitions("entry", "set_id").mapInArrow(_shared, _ENTRIES).drop("paired"), "shared-entries")
    owners = stored(read.where("set_id is not null").groupBy("set_id").agg(F.min(F.struct("_text", "_id", "n", "bits", "brief")).alias("row"))
                    .select("set_id", "row.*"), "set-rows")
    names = small(link_sets(shared, owners, lambda pairs: _similar(pairs, owners, keyed, n, t), t)).select(F.col("node").alias("set_id"), "component")
    named = rows.join(names, "set_id", "left").withColumn("c", F.coalesce("component", "set_id"))
    first = named.where("c is not null").groupBy("c").agg(F.min(F.struct(F.col("_id").isNull().alias("none"), "_id", "_text")).alias("first"))
    grouped = named.join(first, "c", "left")
    alone = F.col("c").isNull()
    return grouped.select("_id", "_text", F.col("n").alias("n_shingles"), F.when(alone, F.col("_id")).otherwise(F.col("first._id")).alias("component_id"),
                          (alone | (F.col("_id").eqNullSafe(F.col("first._id")) & (F.col("_text") == F.col("first._text")))).alias("kept"))


def drop_near_copies(docs: DataFrame, n: int = 5, t: float = 0.75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the row of the smallest id of each group of near duplicates, with all its columns."""
    return keep_marked(docs, near_groups(docs, n, t, id_col, text_col), id_col, text_col)


def near_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near duplicates of every document: 5-word sequences, similarity of 0.75."""
    return near_groups(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(F.col("_id").alias("doc_id"), "n_shingles", "component_id")
