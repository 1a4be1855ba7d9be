"""Near-copy components against all pairs compared by brute force."""

from __future__ import annotations

import random
import re

from tallyhouse.llm import near_copies as module
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.near_copies import NearCopyRules, drop_near_copies, near_copies


def shingles(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            common, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if a < b and union and sets[a] and sets[b] and 100 * common >= 85 * union:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def corpus():
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefgh", k=3))
    rows = [None, "", "  ", "one two", "One  TWO", "É a", "é a"]
    for _ in range(12):
        base = [word() for _ in range(draw.choice([8, 60, 200]))]
        for _ in range(draw.choice([1, 2, 30])):
            base = [word() if draw.random() < 0.008 else w for w in base]  # a chain of drifting copies
            rows.append(" ".join(base))
    rows += [rows[20]] * 40
    passage = " ".join(word() for _ in range(60))
    rows += [passage + " " + " ".join(word() for _ in range(100)) for _ in range(60)]
    draw.shuffle(rows)
    return list(enumerate(rows))


def test_components_match_all_pairs(spark, monkeypatch):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, signature string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs).collect()}
    assert got == expected(rows)
    monkeypatch.setattr(module, "BLOCK", 16)
    only_pairs = near_copies(docs, rules=NearCopyRules(pivot_rounds=0)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in only_pairs} == expected(rows)


def test_one_document_of_each_group_stays(spark):
    same = "the quick brown fox jumps over the lazy dog"
    rows = [(3, same), (2, same.upper()), (2, same.upper()), (5, "other words here"), (5, None), (None, same)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, text_key int")
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert found == sorted([(2, same.upper()), (5, "other words here"), (5, None), (None, same)], key=str)
    assert near_copies(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 800), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(301)} | {800: 800, 900: 800}
