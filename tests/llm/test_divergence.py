"""Vocabulary divergence against a plain count of all terms and pairs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tallyhouse.llm import divergence
from tallyhouse.llm.divergence import CountTree, compare, frequencies, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def by_hand(rows, least=10, best=10):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((a or "", b or "", t) for a, b, t in rows):
        found = TERM.findall(lowered(text))
        counts[lang, source].update(found)
        docs[lang].update(set(found))
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = sorted(t for t, n in docs[lang].items() if n >= least)
        total = Counter()
        for s in sources:
            total.update(counts[lang, s])

        def shares(count):
            whole = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // whole for t in kept}

        apart = lambda p, q: (p - q) ** 2 // (p + q)
        own, of_all = {s: shares(counts[lang, s]) for s in sources}, shares(total)
        for s in sources:
            pairs = [(sum(apart(own[s][t], own[o][t]) for t in kept), o) for o in sources if o != s]
            above = [(apart(own[s][t], of_all[t]), t) for t in kept if counts[lang, s][t] and own[s][t] > of_all[t]]
            for part, found, last in (("pair", pairs, None), ("term", above, best)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:last]
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(out)


def made_rows():
    draw = random.Random(3)
    words = ["tea", "Tea", "über", "Über", "日本", "x1y", "don't", "_a_", "É", "run", "la", "né"] + [f"w{chr(97 + i)}" for i in range(26)]
    rows = []
    for i in range(600):
        source = draw.choice(["hot"] * 5 + ["a", "b", "ü", "", None, "z"])
        text = draw.choice([" ", "\n", ",", "\x7f"]).join(draw.choices(words[: 12 + i % 26], k=draw.randrange(40)))
        rows.append((draw.choice(["en", "en", "de", None]), source, text))
    return rows + [("fr", "only", "alone"), ("it", "a", None), ("it", "b", ""), ("en", "empty", None), ("en", "hot", "tea " * 50_000)]


def test_equals_a_plain_count(spark, monkeypatch):
    rows = made_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, rank int, number string")
    assert sorted(map(tuple, source_divergence(docs).collect())) == by_hand(rows)


def test_many_small_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(divergence, "COLUMNS", 16)
    rows = made_rows()
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    assert sorted(map(tuple, source_divergence(docs, least_docs=2, terms=3).collect())) == by_hand(rows, 2, 3)


def test_more_sources_than_a_row_block(spark):
    rows = [("en", f"s{i % 300}", f"tea {'run ' * (i % 7)} w{chr(97 + i % 26)}") for i in range(900)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    assert sorted(map(tuple, source_divergence(docs).collect())) == by_hand(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence(docs).collect() == []


def test_trees_price_empty_quadrants_and_large_counts_exactly():
    draw = np.random.default_rng(1)
    counts = np.where(draw.random((40, 700)) < 0.002, draw.integers(1, 10**12, (40, 700)), 0)
    whole = counts.sum(axis=1) + 1400
    tree = CountTree(counts, whole)
    exact = [[1 + 10**9 * (int(n) + 2) // int(w) for n in row] for row, w in zip(counts, whole)]
    assert frequencies(counts, whole[:, None]).tolist() == exact
    found = compare(tree, tree)
    summed = lambda a, b: sum((p - q) ** 2 // (p + q) for p, q in zip(exact[a], exact[b]))
    for a, b in ((0, 1), (3, 39), (17, 18)):
        assert found[a, b] == summed(a, b)
    assert compare(CountTree(counts[:1], whole[:1]), tree)[0, 39] == compare(tree, CountTree(counts[39:], whole[39:]))[0, 0] == summed(0, 39)
    p, q = (1 + 2 * 10**9 // int(whole[i]) for i in (30, 1))
    none = np.zeros((40, 5), np.int64)
    assert compare(CountTree(none, whole), CountTree(none[:2], whole[:2]))[30, 1] == 5 * ((p - q) ** 2 // (p + q))
