"""Vector search, repeated words and token alignment against brute-force versions, on small invented rows."""

import collections
import hashlib
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelstar.llm import token_alignment, vector_search
from parcelstar.llm.periodic_runs import RunCatcher, collapse, find_runs, periodic_runs

MOST = 2**63 - 1


def brute_top(vectors, k):
    known = {}
    for i, v in vectors:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            known[i] = max(known.get(i, []), v)
    whole = {i: [math.floor(256 * x) for x in v] for i, v in known.items()}
    out = []
    for q in whole:
        if q % 5 == 0:
            scores = sorted((max(-MOST, min(MOST, -sum(x * y for x, y in zip(whole[q], v)))), i) for i, v in whole.items() if i != q)[:k]
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    return sorted(out)


@pytest.mark.parametrize("block", [7, 8192])
def test_search_agrees_with_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "CANDIDATES", block)
    monkeypatch.setattr(vector_search, "QUERIES", block)
    r = random.Random(5)
    vectors = [(i, [r.choice([0.0, 0.0, r.uniform(-1, 1), 0.5]) for _ in range(6)]) for i in range(40)]
    vectors += [(i, list(vectors[3][1])) for i in range(40, 50)]  # ties
    vectors += [(None, [1.0] * 6), (51, None), (55, [1.0, None]), (60, [float("nan")] * 6), (65, [float("inf")]), (70, []), (75, [2.0]),
                vectors[0], (5, [-1.0] * 6), (80, [1e30, 1e30])]
    df = spark.createDataFrame([(i, v, 1, 2) for i, v in vectors], "vec_id long, embedding array<double>, id long, vector int")
    got = vector_search.top_k(df, F.col("vec_id") % 5 == 0, 4).collect()
    assert sorted(map(tuple, got)) == brute_top(vectors, 4)


def test_search_of_nothing_or_of_one_vector(spark):
    df = spark.createDataFrame([(0, [1.0])], "vec_id long, embedding array<float>")
    for few in (df, df.where("vec_id > 0")):
        assert vector_search.top_k(few, F.col("vec_id") == 0).collect() == []


def brute_runs(words, copies=4, least=6):
    found = {}
    for period in range(1, len(words) // copies + 1):
        i = period
        while i < len(words):
            start = i - period
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            if i - start >= max(least, copies * period):
                found.setdefault((start, i), period)
            i += i - start == period
    return sorted((start, end - start, period) for (start, end), period in found.items())


@pytest.fixture(scope="module")
def repetitive():
    r, out = random.Random(1), []
    for _ in range(1500):
        n, letters = r.randint(0, 120), r.choice([1, 2, 2, 3, 5, 26])
        words = [r.randrange(letters) for _ in range(n)]
        for _ in range(r.randint(0, 3) if n > 10 else 0):
            start = r.randrange(n)
            period = r.randint(1, max(1, (n - start) // 4))
            for i in range(start + period, min(n, start + 6 * period)):
                words[i] = words[i - period]
        out.append(words)
    return out


def test_runs_are_those_of_a_full_search_however_words_come_in(repetitive):
    r = random.Random(2)
    for words in repetitive:
        catcher, at, most = RunCatcher(), 0, r.choice([1, 3, 7, 1000])
        while at < len(words):
            step = r.randint(1, most)
            catcher.append(np.array(words[at:at + step]))
            at += step
        assert catcher.runs() == brute_runs(words)
    assert find_runs([[b"%d" % w for w in words] for words in repetitive]) == [brute_runs(words) for words in repetitive]


def test_runs_of_very_long_texts():
    assert find_runs([[b"a"] * 300_000, [b"%d" % (i % 977) for i in range(200_000)]]) == [[(0, 300_000, 1)], [(0, 200_000, 977)]]


def test_runs_of_a_table(spark):
    rows = [(1, "x " + "a b\n" * 5 + "c"), (1, "x " + "a b\n" * 5 + "c"), (2, None), (3, " \t"), (None, "Ä Ä Ä Ä Ä Ä")]
    df = spark.createDataFrame([(i, t, "r") for i, t in rows], "doc_id long, text string, runs string")
    got = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(df).collect()), key=str)
    assert got == sorted([(1, 12, [(1, 10, 2)], "x a b c")] * 2 + [(2, 0, [], ""), (3, 0, [], ""), (None, 6, [(0, 6, 1)], "Ä")], key=str)
    assert collapse([b"a", b"b"], []) == [b"a", b"b"]
    assert periodic_runs(df.limit(0)).collect() == []


def brute_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # The byte-level alphabet: printable bytes stand for themselves, the others follow from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}

    def ends(parts):
        out, at = [], 0
        for token, data in parts:
            out.append((token, at, at + len(data)))
            at += len(data)
        return out

    rows = []
    for text in texts:
        want = (" " + (text or "")).encode()
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode())
             for i, p in ((i, second.id_to_piece(i)) for i in second.encode(text or ""))]
        if not text or b"".join(x for _, x in a) != want or b"".join(x for _, x in b) != want:
            a, b = [], []
        a, b = ends(a), ends(b)
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [";".join("|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (a, b))
                           for low, high in zip([0, *cuts], cuts))]
        rows.append((len(a), len(b), len(cuts), [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e], groups[0]))
    count = collections.Counter(pair for row in rows for pair in set(row[3]))
    most = collections.Counter()
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    return [(n_a, n_b, n_groups, len(links), sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "") for n_a, n_b, n_groups, links, groups in rows]


@pytest.mark.parametrize("most", [50, 1_000_000])
def test_alignment_agrees_with_all_overlaps(spark, monkeypatch, most):
    monkeypatch.setattr(token_alignment, "BROADCAST_ROWS", most)
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", 200)
    r = random.Random(4)
    parts = ["the ", "tokenisation", " of", "straße ", "日本語", "\n\n", "  ", "<|endoftext|>", "</s>", "don't ", "2048", "🙂", "é", "antidisestablish", "\t"]
    texts = [None, "", " ", "▁x", "a\u0000b", "x" * 3000, *("".join(r.choices(parts, k=r.randint(1, 40))) for _ in range(60))]
    texts += texts[-2:]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    got = sorted(map(tuple, token_alignment.alignment_report(df).collect()))
    assert got == [(i, *row) for i, row in enumerate(brute_alignment(texts))]
    assert token_alignment.alignment_report(df.limit(0)).collect() == []
