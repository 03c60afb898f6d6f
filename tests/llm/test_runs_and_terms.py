"""Periodic runs, source divergence and stored token ids against brute force on
small made-up texts."""

from __future__ import annotations

import heapq
import os
import random
import re
from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimforge.llm import periodic_runs, source_terms, token_files
from dimforge.llm.periodic_runs import collapse_runs


def _runs(words: list) -> list[tuple[int, int, int]]:
    """All runs, by comparing the whole text with itself at every lag."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(6, 4 * q):
                    found.setdefault((start, i), q)
                start = i - q + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def _texts(seed: int) -> list[list[str]]:
    rng = random.Random(seed)
    texts = []
    for _ in range(150):
        words = [rng.choice("abcde") for _ in range(rng.choice([0, 5, 30, 80]))]
        for _ in range(rng.choice([0, 1, 3])):
            part = [rng.choice("abcXYZ") for _ in range(rng.choice([1, 2, 3, 7, 20]))]
            words += (part * 9)[:rng.randrange(9 * len(part))]
        texts.append(words)
    return texts


@pytest.mark.parametrize("pairs", [1 << 20, 50])
def test_runs_match_all_lags(monkeypatch, pairs):
    monkeypatch.setattr(periodic_runs, "GROUP_PAIRS", pairs)
    texts = _texts(1) + [["w"] * 500, ["a", "b"] * 300, ["a"] * 7 + ["b"] * 7 + ["a"] * 7]
    codes = np.array([ord(w) for t in texts for w in t])
    found = periodic_runs.find_runs(codes, np.cumsum([len(t) for t in texts]))
    assert sum(map(len, found)) > 50
    for text, runs in zip(texts, found):
        assert runs == sorted(_runs(text), key=lambda r: (r[0], r[2])), text


def test_runs_are_cut_to_one_period(spark):
    rows = [(1, "go \t on on on\non on on. End"), (2, None), (3, ""), (4, " \x0b"), (5, "a b " * 40_000),
            (None, "Xy xy Xy xy Xy xy Xy xy"), (1, "go \t on on on\non on on. End"), (6, "x y " * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash"))
    found = Counter((r.doc_id, r.collapsed, tuple(tuple(x) for x in r.runs)) for r in collapse_runs(docs).collect())
    assert found == Counter({
        (1, "go on on on on on on. End", ()): 2, (2, "", ()): 1, (3, "", ()): 1,
        (4, "", ()): 1, (5, "a b", ((0, 80_000, 2),)): 1, (None, "Xy xy", ((0, 8, 2),)): 1,
        (6, "x y", ((0, 6, 1),)): 1})
    assert collapse_runs(docs.limit(0)).count() == 0


def _divergence(rows: list[tuple], top: int) -> set[tuple]:
    """The same comparison, term by term."""
    rows = [tuple(v or "" for v in r) for r in rows]
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = Counter(re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered))
        counts[lang, source] += terms
        docs[lang] += Counter(terms.keys())
    result = set()
    for lang in {r[0] for r in rows}:
        terms = [t for t, n in docs[lang].items() if n >= 3]
        own = {s: {t: counts[x, s][t] for t in terms} for x, s in {r[:2] for r in rows} if x == lang}

        def shares(n):
            return {t: 1 + 10 ** 9 * (n[t] + 1) // (sum(n.values()) + len(terms)) for t in terms}

        all_ = shares({t: sum(o[t] for o in own.values()) for t in terms})
        p = {s: shares(o) for s, o in own.items()}
        for s in own:
            parts = {"pair": [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in terms), o) for o in own if o != s],
                     "term": [(-((p[s][t] - all_[t]) ** 2 // all_[t]), t) for t in terms
                              if own[s][t] and p[s][t] > all_[t]]}
            for part, values in parts.items():
                for rank, (value, item) in enumerate(sorted(values, key=lambda v: (v[0], v[1].encode()))[:top if part == "term" else None], 1):
                    result.add((lang, s, part, item, -value, rank))
    return result


@pytest.mark.parametrize("seed, cells", [(1, 1 << 21), (2, 40)])
def test_divergence_matches_counting_every_term(spark, monkeypatch, seed, cells):
    monkeypatch.setattr(source_terms, "SLICE_CELLS", cells)
    rng = random.Random(seed)
    words = ["the", "The", "the,", "(the)", "rock-rock", "Straße", "ÉTÉ", "été", "x1y", " the", "42", "--",
             *[f"{a}{b}" for a in "abcdef" for b in "uvwx"]]
    rows = [(rng.choice(["en", "en", "de", None]), rng.choice(["big", "big", "s1", "s2", None]),
             rng.choice(["\n", "  "]).join(rng.choices(words, k=rng.choice([0, 3, 30])))) for _ in range(60)]
    # Two documents with two spellings each are no three documents.
    rows += [("fr", "s1", "only only, only."), ("fr", "s2", "only; Only!"), ("fr", "s2", None), ("it", "s1", "123"),
             ("en", "s9", "b " * 5000), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(5).withColumns(
        {"n": F.lit("clash"), "place": F.lit(1), "doc_id": F.lit(None)})
    got = [tuple(r) for r in source_terms.source_divergence(docs, top=7).collect()]
    assert len(got) == len(set(got)) and set(got) == _divergence(rows, 7)
    assert source_terms.source_divergence(docs.limit(0)).count() == 0


def test_code_lengths_are_best():
    rng = np.random.default_rng(0)
    for size in (1, 2, 5, 60):
        counts = rng.integers(0, 50, size) ** 3
        counts[0] = 7
        heap, order = [(int(c), i, 0) for i, c in enumerate(counts) if c], count(size)
        heapq.heapify(heap)
        while len(heap) > 1:
            (a, _, x), (b, _, y) = heapq.heappop(heap), heapq.heappop(heap)
            heapq.heappush(heap, (a + b, next(order), x + y + a + b))
        lengths = token_files.code_lengths(counts)
        assert (counts * lengths).sum() == max(heap[0][2], counts[0] if size == 1 else 0)
    limited = token_files.code_lengths(2 ** np.arange(30), 6)
    assert limited.max() == 6 and (0.5 ** limited).sum() == 1


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_survive_the_files(spark, tmp_path, monkeypatch, tokenizer_path):
    rng = random.Random(4)
    pieces = ["word", "Über", "it's", "end.", "\n\n", "dogs'", "(a)", "x²", "×", "ß,\nDas", "Ω!", "we'll", "a_b", "_", " ", "  ", "\n", "\t", "<|endoftext|>", "12", "?!", " ", "\x1c", "naïve", "\0"]
    rows = [(rng.randrange(10_000), rng.choice([" ", "", "\n "]).join(rng.choices(pieces, k=rng.choice([0, 2, 50, 400]))))
            for _ in range(200)]
    rows += [(None, "no id"), (None, None), (-5, ""), (7, "long text " * 50_000), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6).withColumn("first", F.lit("clash"))
    token_files.write_tokens(docs, tokenizer_path, f"{tmp_path}/tokens", end_id=2)
    found = sorted((r.start, r.doc_id, np.frombuffer(r.ids, "<u4").tolist())
                   for r in token_files.read_tokens(spark, f"{tmp_path}/tokens").collect())
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expect = Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (2,)) for i, t in rows)
    assert Counter((i, tuple(ids)) for _, i, ids in found) == expect
    assert [start for start, _, _ in found] == np.cumsum([0, *[len(ids) for *_, ids in found]])[:-1].tolist()
    order = [-10 ** 9 if i is None else i for _, i, _ in found]
    assert order == sorted(order)


def test_empty_table_gives_empty_files(spark, tmp_path, tokenizer_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(docs, tokenizer_path, f"{tmp_path}/tokens", end_id=2)
    assert token_files.read_tokens(spark, f"{tmp_path}/tokens").count() == 0
