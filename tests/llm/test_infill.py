"""Fill-in-middle texts against plain string slicing, and back to the originals."""

from __future__ import annotations

import hashlib
import re

from tallyhouse.llm.infill import InfillRules, exchange, infill_digest, with_infill, with_original

TEXTS = [
    "one\ntwo\nthree", "no line end", "\n", "\n\n\n", "", None, "ends here\n", "a\r\nb c\n\x0bd",
    "über\n中文\n\U0001f600 x\n", "has <P> inside\nit", "almost <\nP>\n<S\n>", "word " * 60_000 + "\nlast",
]


def sliced(text: str, doc_id: int) -> tuple:
    """The expected row, by slicing strings."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return doc_id, len(lines), "plain", None, None, sha(text), sha(text)
    low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    spm = h[3] % 100 < 50
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(lines), "spm" if spm else "psm", len(prefix), len(middle), sha(out), sha(text)


def table(spark, texts=TEXTS):
    rows = [(i, text, "clash", i) for i, text in enumerate(texts * 4)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, utf8_text long")


def test_exchange_swaps_neighbours_in_place():
    buffer = bytearray(b"-abcXY-")
    exchange(buffer, 1, 4, 6)
    assert buffer == b"-XYabc-"
    exchange(buffer, 1, 3, 6)
    assert buffer == b"-abcXY-"


def test_rows_equal_string_slicing_and_restore(spark):
    found = infill_digest(table(spark)).collect()
    assert sorted(map(tuple, found)) == [sliced(text, i) for i, text in enumerate(TEXTS * 4)]
    assert {"plain", "psm", "spm"} == {row.form for row in found}


def test_other_columns_stay_and_texts_come_back(spark):
    docs = table(spark)
    arranged = with_infill(docs)
    assert arranged.columns == [*docs.columns, "infill"]
    assert with_infill(arranged).columns == arranged.columns
    named = arranged.selectExpr("text as was", "infill.form as form", "infill.text as new")
    back = with_original(named, "back", "new", "form")
    assert all((row.was or "") == bytes(row.back).decode() for row in back.collect())


def test_share_of_plain_texts_null_ids_and_empty_tables(spark):
    docs = spark.range(400).selectExpr("id as doc_id", "concat('a\n', id, '\nb') as text")
    plain = with_infill(docs, rules=InfillRules(percent=25)).filter("infill.form = 'plain'").count()
    assert 250 < plain < 350
    assert infill_digest(docs.limit(0)).collect() == []
    nameless = infill_digest(docs.selectExpr("cast(null as long) as doc_id", "text"))
    assert nameless.select("restored_sha256").exceptAll(docs.selectExpr("sha2(text, 256)")).isEmpty()
