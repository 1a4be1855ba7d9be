"""Line-first cleaning: drop bad lines, then reject documents that lose too much.

Every line is judged by itself: by its punctuation (most words carry runs of
marks such as ``!!`` or ``***``), as navigation (words parted by ``|`` and the
like) and as boilerplate (short lines with set phrases of web pages). Failing
lines go; a document is rejected if that takes too large a share of its text,
or if it is very short or mostly repeats itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.llm.tables import free_name
from tallyhouse.llm.words import slices, split_words, window_codes, word_codes

SYMBOLS = "[#*$%&|<>]"
MARK_RUNS = r"[!?#*$%&<>~^=_+]{2,}"
SEPARATORS = r"[|»«›‹•·→]"
#: Phrases that web pages repeat around their text.
BOILERPLATE = (
    "accept all cookies", "we use cookies", "cookie policy", "privacy policy", "terms of use",
    "terms of service", "all rights reserved", "enable javascript", "javascript is disabled",
    "sign up for our newsletter", "subscribe to our newsletter", "click here to", "skip to content",
    "add to cart", "share on facebook", "back to top",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the verdict on a document."""

    marked_words: float = 0.3  # a line fails if more of its words carry runs of marks
    separated_words: float = 0.2  # or if it has more separators than this share of its words
    boilerplate_words: int = 30  # longer lines are kept even with a set phrase
    lost_text: float = 0.5  # a document fails if it loses more of its word characters
    least_words: int = 20
    repeated_percent: int = 30  # of words in repeated windows
    window: int = 8


REPORT = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("word_chars", T.LongType()),
        T.StructField("n_symbols", T.LongType()),
        T.StructField("n_dup_lines", T.LongType()),
        T.StructField("n_repeat_words", T.LongType()),
        T.StructField("n_bad_lines", T.LongType()),
        T.StructField("lost_chars", T.LongType()),
        T.StructField("base_failed", T.BooleanType()),
        T.StructField("kept", T.BooleanType()),
        T.StructField("clean_text", T.StringType()),
    ]
)


def _repeated_words(rows: np.ndarray, codes: np.ndarray, n: int, size: int) -> np.ndarray:
    """Per text, the words covered by windows that occur twice or more in it."""
    windows = window_codes(codes, size)
    inside = rows[: len(windows)] == rows[size - 1 :] if len(windows) else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    keys = windows[at] ^ (rows[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(n, np.int64)
    starts = at[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
    edges = np.zeros(len(codes) + 1, np.int64)
    edges[starts] += 1
    edges[starts + size] -= 1
    return np.bincount(rows[np.cumsum(edges[:-1]) > 0], minlength=n)


def _bad_lines(lines: pa.Array, rules: LineRules) -> tuple[np.ndarray, np.ndarray]:
    """For distinct lines: word characters, and whether a rule fails."""
    at, words = split_words(lines)
    n_words = np.bincount(at, minlength=len(lines))
    chars = np.bincount(at, pc.utf8_length(words).to_numpy(zero_copy_only=False), len(lines)).astype(np.int64)
    count = lambda pattern: pc.count_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
    phrase = pc.match_substring_regex(lines, "|".join(BOILERPLATE), ignore_case=True)
    bad = (
        (count(MARK_RUNS) > rules.marked_words * n_words)
        | (count(SEPARATORS) > rules.separated_words * n_words)
        | (phrase.to_numpy(zero_copy_only=False) & (n_words <= rules.boilerplate_words))
    )
    return chars, bad & (n_words > 0)


def report(texts: pa.Array, rules: LineRules) -> pa.StructArray:
    """The measures, verdicts and cleaned texts of a column of texts."""
    n = len(texts)
    rows, words = split_words(texts)
    n_words = np.bincount(rows, minlength=n)
    repeated = _repeated_words(rows, word_codes(words), n, rules.window)
    symbols = pc.fill_null(pc.count_substring_regex(texts, SYMBOLS), 0)

    split = pc.split_pattern(texts, "\n")
    lines, line_rows = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
    coded = pc.dictionary_encode(lines)
    code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    chars, bad = _bad_lines(coded.dictionary, rules)
    full = np.flatnonzero(chars[code] > 0) if len(code) else code
    first = np.unique(line_rows[full] * (len(chars) + 1) + code[full], return_index=True)[1]
    distinct = np.bincount(line_rows[full[first]], minlength=n)
    word_chars = np.bincount(line_rows, chars[code], n).astype(np.int64)
    lost = np.bincount(line_rows, chars[code] * bad[code], n).astype(np.int64)
    n_bad = np.bincount(line_rows, bad[code], n).astype(np.int64)

    good = pa.array(~bad[code])
    left = np.bincount(line_rows, ~bad[code], n)
    ends = pa.array(np.concatenate([[0], np.cumsum(left)]).astype(np.int32))
    joined = pc.binary_join(pa.ListArray.from_arrays(ends, pc.filter(lines, good)), "\n")
    clean = pc.if_else(pa.array(n_bad > 0), joined, texts)

    failed = (n_words < rules.least_words) | (100 * repeated > rules.repeated_percent * n_words)
    kept = ~failed & (lost <= rules.lost_text * word_chars)
    duplicates = np.bincount(line_rows[full], minlength=n) - distinct
    columns = [n_words, word_chars, symbols, duplicates, repeated, n_bad, lost, failed, kept, clean]
    types = [pa.int64()] * 7 + [pa.bool_()] * 2 + [pa.string()]
    arrays = [x.cast(t) if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(columns, types)]
    return pa.StructArray.from_arrays(arrays, REPORT.names)


def with_report(docs: DataFrame, out: str, text_col: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """``docs`` with a struct column ``out`` of the measures, verdict and cleaned text.

    One pass without a shuffle; batches are cut by the length of their texts.
    Null and empty texts count as having no words and are not kept.
    """

    def judge(batches):
        for batch in slices(batches, text_col):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, report(batch.column(text_col), rules)], [*batch.schema.names, out]
            )

    return docs.mapInArrow(judge, T.StructType([*docs.schema.fields, T.StructField(out, REPORT)]))


def line_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """One row per row of ``docs``: its id and every field of ``REPORT``; other columns are ignored."""
    narrow = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    judged = with_report(narrow, "report_of_lines", "text", rules)
    return judged.select(id_col, "report_of_lines.*")


def clean_documents(docs: DataFrame, text_col: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, without their failing lines; the columns of ``docs``.

    Documents without failing lines keep their text unchanged.
    """
    out = free_name(docs, "line_report")
    judged = with_report(docs, out, text_col, rules).filter(F.col(f"{out}.kept"))
    return judged.withColumn(text_col, F.col(f"{out}.clean_text")).drop(out)
