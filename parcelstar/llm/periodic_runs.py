"""Stretches of text that repeat the same words over and over, found while the words come in.

A block of 2H words that starts at a multiple of H has a catcher as soon as it
is complete. A catcher waits for its block to come again more than H and at
most 2H words later: the two are then the ends of a square, a stretch whose
words equal those one period before. Each word that is appended completes one
suffix of each power-of-two length, and for each there is exactly one catcher
at a distance that it looks after, so each word costs one comparison a length.
Squares grow into runs: stretches that no neighbouring word extends.

Suffixes are compared by hashes, which are made of those of half the length.
What they find is compared by its words before it counts.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelstar.llm.common import slices

#: Words that are appended at a time.
SLAB = 1 << 15
#: Text whose words are searched as one sequence, and held as Python objects, at a time; a longer text is by itself.
SLICE_BYTES = 1 << 20
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)

Run = tuple[int, int, int]


def _hash(a: np.ndarray, b: np.ndarray | np.uint64 = np.uint64(1)) -> np.ndarray:
    x = (a ^ (a >> _SHIFT)) * _A + b
    return (x ^ (x >> _SHIFT)) * _B


class RunCatcher:
    """Finds the runs in a growing sequence of numbered words.

    A run of period p counts if it has ``copies`` times p words or more (4 at least), and ``least`` or more.
    No run needs to be found that has more than ``longest`` words.
    """

    def __init__(self, copies: int = 4, least: int = 6, longest: float = math.inf):
        if copies < 4:
            raise ValueError("shorter runs can end between two catchers")
        self.copies, self.least, self.longest, self.n = copies, least, longest, 0
        self.words = np.zeros(64, dtype=np.int64)
        self.recent: list[np.ndarray] = []  # by power of two: the hashes of the latest suffixes
        self.open: list[Run] = []  # (start, end, period) of stretches that reach the latest word
        self.latest: list[Run] = []  # all stretches that the latest words belong to or end
        self.closed: set[Run] = set()

    def append(self, words: np.ndarray) -> None:
        """Take in the next words."""
        old, self.n = self.n, self.n + len(words)
        if self.n > len(self.words):
            self.words = np.concatenate([self.words[:old], np.zeros(max(self.n, len(self.words)), dtype=np.int64)])
        self.words[old:self.n] = words
        grown, self.open, self.latest = self.open, [], []
        for start, end, period in grown:
            self._add(start, self._match(end, period), period)
        hashes, length, level = _hash(words.astype(np.uint64)), 1, 0
        while len(hashes) and self.copies * (length // 2 + 1) <= self.longest:
            first = self.n - length + 1 - len(hashes)  # where the first new suffix starts
            if level == len(self.recent):
                self.recent.append(hashes[:0])
            known = np.concatenate([self.recent[level], hashes])
            self._catch(known, hashes, first, length)
            self.recent[level] = known[-2 * length:]
            begin = max(0, old - 2 * length + 1) - (first - (len(known) - len(hashes)))
            hashes = _hash(known[begin:len(known) - length], known[begin + length:]) if self.n >= 2 * length else hashes[:0]
            length, level = 2 * length, level + 1

    def _catch(self, known: np.ndarray, new: np.ndarray, first: int, length: int) -> None:
        """Compare each new suffix with the block whose catcher looks after its distance."""
        half, base = max(1, length // 2), first - (len(known) - len(new))
        at = np.arange(first, first + len(new))
        block = -((length - at) // half) * half
        hits = np.flatnonzero((block >= 0) & (known[np.maximum(block, base) - base] == new))
        starts, periods = block[hits], at[hits] - block[hits]
        for start, end, period in self.latest if len(starts) else ():
            if end - start > length:  # squares within it are of the same words, if their periods are its multiples
                beyond = (starts < start) | (starts + periods + length > end) | (periods % period != 0)
                starts, periods = starts[beyond], periods[beyond]
        while len(starts):
            start, period = int(starts[0]), int(periods[0])
            end = self._match(start + period, period)
            start = self._match_back(start, period)
            self._add(start, end, period)
            beyond = (starts < start) | (starts + periods + length > end)  # others have this period too, or a shorter one
            beyond[0] = False
            starts, periods = starts[beyond], periods[beyond]

    def _match(self, at: int, period: int) -> int:
        """The end of the words from ``at`` on that equal those a period before."""
        step = 64
        while at < self.n:
            end = min(self.n, at + step)
            unequal = self.words[at:end] != self.words[at - period:end - period]
            if unequal.any():
                return at + int(unequal.argmax())
            at, step = end, 2 * step
        return at

    def _match_back(self, at: int, period: int) -> int:
        """The start of the words before ``at`` that equal those a period after."""
        step = 64
        while at > 0:
            start = max(0, at - step)
            unequal = self.words[start:at] != self.words[start + period:at + period]
            if unequal.any():
                return at - int(unequal[::-1].argmax())
            at, step = start, 2 * step
        return at

    def _add(self, start: int, end: int, period: int) -> None:
        self.latest.append((start, end, period))
        if end == self.n:
            self.open.append((start, end, period))
        elif end - start >= max(self.least, self.copies * period):
            self.closed.add((start, end, period))

    def runs(self) -> list[Run]:
        """``start, length, period`` of the runs so far, in this order; each with its smallest period."""
        found: dict[tuple[int, int], int] = {}
        for start, end, period in [*self.closed, *self.open]:
            if end - start >= max(self.least, self.copies * period):
                found[start, end] = min(period, found.get((start, end), period))
        return sorted((start, end - start, period) for (start, end), period in found.items())


def find_runs(texts: list[list[bytes]], copies: int = 4, least: int = 6) -> list[list[Run]]:
    """The runs of each of some lists of words, which are searched as one sequence with a mark of its own after each."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    codes, ends = [], []
    for i, words in enumerate(texts):
        codes += map(numbers.__getitem__, words)
        codes.append(-1 - i)
        ends.append(len(codes))
    catcher, sequence = RunCatcher(copies, least, longest=max(map(len, texts), default=0)), np.array(codes, dtype=np.int64)
    for at in range(0, len(codes), SLAB):
        catcher.append(sequence[at:at + SLAB])
    found: list[list[Run]] = [[] for _ in texts]
    for start, length, period in catcher.runs():
        i = bisect_right(ends, start)
        found[i].append((start - (ends[i - 1] if i else 0), length, period))
    return found


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` without those that a run holds after its first period."""
    if not runs:
        return words
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def periodic_runs(docs: DataFrame, copies: int = 4, least: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's runs of repeated words, and the text without the repeats: ``doc_id, n_words, runs, collapsed``.

    A run is a stretch of words that equal those ``period`` words before, which no neighbouring word
    extends. It has ``least`` words and ``copies`` periods at least. ``runs`` holds ``start`` (a word's
    number, from 0), ``length`` and ``period``, ordered by start and period. In ``collapsed``, words are
    joined by one space, and a run keeps its first period only, unless another run drops that too.

    A null or empty text has no words, no runs and an empty ``collapsed``. Every row is worked on by
    itself, so rows repeat if they do in ``docs``. An empty table gives no rows. A text of any length is
    searched as a whole, in memory in proportion to its words.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(slices(batch, 1, SLICE_BYTES) for batch in batches):
            texts = [(text or "").encode().split() for text in part.column(1).to_pylist()]  # of bytes: at ASCII white space only
            runs = find_runs(texts, copies, least)
            columns = ([len(words) for words in texts], [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs],
                       [b" ".join(collapse(words, found)).decode() for words, found in zip(texts, runs)])
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns, (pa.int64(), run_type, pa.string()))],
                                             ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
