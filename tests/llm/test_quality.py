"""Line-first cleaning against a plain per-text restatement of its measures."""

from __future__ import annotations

import random
import re
from collections import Counter

from tallyhouse.llm.quality import clean_documents, line_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)), len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words),
    )


def texts():
    draw = random.Random(5)
    word = lambda: draw.choice(["la", "über", "x", "run", "tea", "né", "so", "ab|", "&&", "\x1cq", "日本"])
    made = [None, "", " \n\t ", "one", "w " * 30, "same line here.\n" * 9, "é" * 50_000, "a b c d e\r\nf"]
    made += [draw.choice([" ", "\n", "  "]).join(word() for _ in range(n)) for n in range(0, 120, 3)]
    return made + ["tail " * 7 + "tail", " ".join(f"w{i % 11}" for i in range(40))]


def test_measures_match_plain_restatement(spark):
    rows = [(i, x, "n", i) for i, x in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words long")
    got = {r.doc_id: r for r in line_quality(docs).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        r = got[i]
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert found == measures(text), (i, text and text[:80])
        assert not (r.kept and r.base_failed)


def test_failing_lines_go_and_clean_text_stays(spark):
    # Invented prose and junk lines.
    prose = "\n".join(f"The {w} river {w}{w} runs past {w}x old mills and {w}y turns north." for w in "abcdefg")
    menu, loud = "Home | News | Sport | About | Help", "BUY!! NOW!! ONLY!! TODAY!!"
    notice = "We use cookies to improve this site."
    docs = spark.createDataFrame(
        [(1, prose, 7), (2, f"{menu}\n{prose}\n{notice}", 7), (3, "\n".join([menu, loud] * 9 + [prose[:60]]), 7), (None, None, None)],
        "doc_id long, text string, line_report int",
    )
    cleaned = clean_documents(docs)
    assert cleaned.columns == docs.columns
    assert {r.doc_id: r.text for r in cleaned.collect()} == {1: prose, 2: prose}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_quality(docs).count() == 0 == clean_documents(docs).count()
