"""Repeated lines against a plain count over all documents, also after documents came and went."""

from __future__ import annotations

import random
from collections import defaultdict

from tallyhouse.llm.line_index import CuckooFilter, LineIndex, LineRules

SPACE = " \t\n\x0b\x0c\r"


def key_of(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def by_hand(docs):
    """{doc_id: (lines, dropped, text)} for {doc_id: text}."""
    holders = defaultdict(set)
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key_of(line)].add(i)
    out = {}
    for i, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key_of(x)) < 20 or len(holders[key_of(x)]) < 3 or max(holders[key_of(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def made_docs(n=120):
    draw = random.Random(8)
    shared = [f"Ein gemeinsamer Satz über Nummer {i}" for i in range(12)] + ["exactly 19 letters.", "exactly 20 letters..", "短い行"]
    styles = [str, str.upper, lambda x: f"\t {x} \r", lambda x: f" {x}"]
    docs = {}
    for i in range(n):
        lines = [draw.choice(styles)(draw.choice(shared)) for _ in range(draw.randrange(6))]
        docs[i] = "\n".join([*lines, f"only document number {i} has this line", *lines[:1]])
    return docs | {n: None, n + 1: "", n + 2: "\n\n", n + 3: shared[0], n + 4: ("a very long line of words " * 9000) + "\n" + shared[1]}


def table(spark, docs):
    return spark.createDataFrame([(i, text, "x") for i, text in docs.items()], "doc_id long, text string, repeated_lines string")


def cleaned(index, df):
    return {r.doc_id: tuple(r.clean) for r in index.clean(df).collect()}


def test_additions_and_removals_equal_a_plain_count(spark, scratch):
    docs = made_docs()
    parts = [{i: t for i, t in docs.items() if i % 3 == k} for k in range(3)]
    index = LineIndex(spark, f"{scratch}/index")
    assert cleaned(index, table(spark, parts[0]))[0][1] == 0
    index.add(table(spark, parts[0]))
    assert cleaned(index, table(spark, parts[0])) == by_hand(parts[0])
    index.add(table(spark, parts[1]))
    index.add(table(spark, parts[2]).unionByName(table(spark, parts[2])))
    assert cleaned(index, table(spark, docs)) == by_hand(docs)
    index.remove(table(spark, parts[2]))
    left = parts[0] | parts[1]
    assert cleaned(index, table(spark, left)) == by_hand(left)
    index.remove(table(spark, parts[1]))
    index.add(table(spark, parts[2]))
    assert cleaned(index, table(spark, parts[0] | parts[2])) == by_hand(parts[0] | parts[2])


def test_an_interrupted_change_has_no_effect(spark, scratch, monkeypatch):
    docs = made_docs(30)
    index = LineIndex(spark, f"{scratch}/index")
    index.add(table(spark, docs))
    with monkeypatch.context() as broken:
        broken.setattr(LineIndex, "_commit", lambda *_: 1 / 0)
        try:
            index.remove(table(spark, docs))
        except ZeroDivisionError:
            pass
    assert cleaned(index, table(spark, docs)) == by_hand(docs)


def test_empty_tables_and_missing_ids(spark, scratch):
    index = LineIndex(spark, f"{scratch}/index", LineRules(least_docs=2))
    empty = table(spark, {1: "x"}).limit(0)
    index.add(empty)
    assert index.clean(empty).collect() == []
    line = "this very line is everywhere"
    nameless = spark.createDataFrame([(None, line), (None, line), (1, line), (2, line)], "doc_id long, text string")
    index.add(nameless)
    assert sorted(r.clean.n_dropped for r in index.clean(nameless).collect()) == [0, 0, 0, 1]


def test_filters_hold_what_was_added_and_forget_what_was_removed():
    draw = random.Random(1)
    keys = [draw.randbytes(16) for _ in range(20_000)]
    found = CuckooFilter()
    for key in keys:
        found.add(key)
    found = CuckooFilter(found.to_bytes())
    assert len(found.tables) > 1 and all(key in found for key in keys)
    assert sum(draw.randbytes(16) in found for _ in range(20_000)) < 60
    for key in keys[:10_000]:
        found.remove(key)
    assert all(key in found for key in keys[10_000:])
    assert sum(key in found for key in keys[:10_000]) < 60
