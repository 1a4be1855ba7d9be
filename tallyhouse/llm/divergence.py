"""How far apart the sources of a language are in their vocabulary.

1. Terms (runs of letters) are counted by language and source, first within each
   batch of texts; each language keeps the terms of enough documents.
2. The matrix of sources and terms is cut into blocks of at most ``ROWS`` sources by about
   ``COLUMNS`` terms. Two row blocks over one range of terms make one task.
3. A task holds its cells as a K2 tree: each node covers two by two smaller
   ones and knows whether they hold a count. Pairs of sources go down the tree together. Where
   both have nothing, the price of two zeros times the width of the node is the whole
   answer; only leaves with a count are compared term by term.

Frequencies are whole numbers per ``UNIT``, smoothed by ``SMOOTH`` for each term, and everything is
computed in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tables import stored
from tallyhouse.llm.words import slices, split_words

UNIT = 1_000_000_000
SMOOTH = 2
ROWS, COLUMNS = 256, 4096
LEAF_ROWS, LEAF_COLUMNS = 8, 64

#: Letters (ASCII ones lowered) and all bytes of other characters stay; the rest becomes spaces.
LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def letter_runs(texts: pa.StringArray) -> tuple[np.ndarray, pa.Array]:
    """(row of each term, terms) of texts without nulls."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    spaced = pa.py_buffer(data.slice(ends[0], ends[-1] - ends[0]).to_pybytes().translate(LETTERS)) if data else data
    return split_words(pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), spaced))


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) from (lang, source, text): occurrences, and documents that have the term."""

    def count(batches):
        for batch in slices(batches, "text"):
            rows, words = letter_runs(batch.column("text"))
            if not len(rows):
                continue
            coded = pc.dictionary_encode(words)
            size = len(coded.dictionary)
            in_text, n = np.unique(rows * size + coded.indices.to_numpy(zero_copy_only=False), return_counts=True)
            groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
            names = groups.to_pylist()
            number = {key: i for i, key in enumerate(dict.fromkeys((g["lang"], g["source"]) for g in names))}
            group = np.array([number[g["lang"], g["source"]] for g in names])
            cells, cell = np.unique(group[in_text // size] * size + in_text % size, return_inverse=True)
            langs, sources = (pa.array(list(x), pa.string()).take(pa.array(cells // size)) for x in zip(*number))
            sums = np.bincount(cell, n, len(cells)).astype(np.int64), np.bincount(cell, minlength=len(cells))
            terms = coded.dictionary.take(pa.array(cells % size))
            yield pa.RecordBatch.from_arrays(
                [langs, sources, terms, *map(pa.array, sums)], ["lang", "source", "term", "n", "docs"]
            )

    found = docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def frequencies(counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """1 + UNIT * (counts + SMOOTH) // whole, three decimal digits at a time so that no product overflows."""
    out, rest = np.divmod(counts + SMOOTH, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + digits
    return out + 1


def _apart(p, q):
    """The divergence of two frequencies; for numbers, arrays or columns of numbers."""
    return (p - q) * (p - q) // (p + q)


class CountTree:
    """Counts of some sources (rows) by term, with the occupied nodes of each level from the leaves up."""

    def __init__(self, counts: np.ndarray, whole: np.ndarray):
        self.shares = frequencies(counts, whole[:, None])
        self.zero = frequencies(np.zeros(len(whole), np.int64), whole)
        rows, columns = -(-len(counts) // LEAF_ROWS), -(-counts.shape[1] // LEAF_COLUMNS)
        side = 1 << max(rows - 1, columns - 1, 0).bit_length()
        full = np.zeros((side, side), bool)
        at = np.nonzero(counts)
        full[at[0] // LEAF_ROWS, at[1] // LEAF_COLUMNS] = True
        self.levels = [full]
        while len(self.levels[-1]) > 1:
            last = self.levels[-1]
            self.levels.append(last[::2, ::2] | last[1::2, ::2] | last[::2, 1::2] | last[1::2, 1::2])

    def occupied(self, level: int, row: int, column: int) -> bool:
        """Whether a node holds a count; above the root there is only the root."""
        return self.levels[min(level, len(self.levels) - 1)][row, column]


def compare(left: CountTree, right: CountTree) -> np.ndarray:
    """The divergence of each row of ``left`` from each of ``right``, summed over all columns.

    With one tree on both sides, only the places above the diagonal are filled.
    """
    sums = np.zeros((len(left.zero), len(right.zero)), np.int64)
    nothing = _apart(left.zero[:, None], right.zero[None, :])
    width = left.shares.shape[1]

    def visit(level: int, a: int, b: int, column: int) -> None:
        rows, others = (slice((x * LEAF_ROWS) << level, ((x + 1) * LEAF_ROWS) << level) for x in (a, b))
        start = (column * LEAF_COLUMNS) << level
        end = min(start + (LEAF_COLUMNS << level), width)
        if rows.start >= len(sums) or others.start >= sums.shape[1] or start >= end or (left is right and a > b):
            return
        if not (left.occupied(level, a, column) or right.occupied(level, b, column)):
            sums[rows, others] += nothing[rows, others] * (end - start)
        elif not level:
            p, q = left.shares[rows, None, start:end], right.shares[None, others, start:end]
            sums[rows, others] += _apart(p, q).sum(axis=2)
        else:
            for quadrant in range(8):
                visit(level - 1, 2 * a + (quadrant & 1), 2 * b + (quadrant >> 1 & 1), 2 * column + (quadrant >> 2))

    visit(max(len(left.levels), len(right.levels)) - 1, 0, 0, 0)
    return sums


def _compare_block(cells: pa.Table) -> pa.Table:
    """(lang, a, b, value) of each pair of sources in one task, a < b."""
    column = lambda name: cells.column(name).combine_chunks()
    numbers = lambda name: column(name).to_numpy(zero_copy_only=False)
    low, high = cells.column("low")[0].as_py(), cells.column("high")[0].as_py()
    listed = numbers("listed")
    source, whole = numbers("number")[listed], numbers("whole")[listed]
    order = np.argsort(source)
    source, whole = source[order], whole[order]
    real = pa.array(~listed)
    coded = pc.dictionary_encode(column("term").filter(real))
    place = np.searchsorted(source, column("number").filter(real).to_numpy())
    code = coded.indices.to_numpy(zero_copy_only=False)
    frequent = np.argsort(np.argsort(-np.bincount(code, minlength=len(coded.dictionary)), kind="stable"))
    counts = np.zeros((len(source), cells.column("width")[0].as_py()), np.int64)
    counts[place, frequent[code]] = column("n").filter(real).to_numpy()
    upper = source // ROWS == high
    lower = source // ROWS == low
    trees = [CountTree(counts[rows], whole[rows]) for rows in ((lower,) if low == high else (lower, upper))]
    values = compare(trees[0], trees[-1])
    a, b = np.nonzero(np.triu(np.ones_like(values), 1) if low == high else np.ones_like(values))
    langs = pa.array([cells.column("lang")[0].as_py()] * len(a), pa.string())
    return pa.table([langs, source[lower][a], source[upper][b], values[a, b]], ["lang", "a", "b", "value"])


def _ranked(rows: DataFrame) -> DataFrame:
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(best))


def source_divergence(
    docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
    least_docs: int = 10, terms: int = 10,
) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    ``pair``: each other source of the language and how far it is away. ``term``: the ``terms`` terms that the source
    has most above the language as a whole. Ranks start at 1; ties go by item. Nulls count as empty
    text. A source without any kept term has pairs, at what smoothing makes of it, but no terms;
    a language without any has only pairs at 0. Repeated rows count each time; other columns are ignored.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    cells = stored(term_counts(texts), "term-counts")
    kept = cells.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"))
    kept = stored(kept.filter(F.col("docs") >= least_docs).drop("docs"), "kept-terms")
    cells = stored(cells.drop("docs").join(kept, ["lang", "term"]), "kept-counts")

    whole = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("total").alias("lang_n"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sums = cells.groupBy("lang", "source").agg(F.sum("n").alias("source_n"))
    sources = texts.select("lang", "source").distinct().withColumn("number", number.cast("long"))
    sources = sources.join(whole, "lang", "left").join(sums, ["lang", "source"], "left").na.fill(0)
    smoothed = lambda n: F.greatest(F.col(n) + SMOOTH * F.col("kept"), F.lit(1))
    blocks = F.greatest(F.ceil(F.col("kept") / COLUMNS), F.lit(1))
    sources = sources.select("lang", "source", "number", smoothed("source_n").alias("whole"), smoothed("lang_n").alias("lang_whole"), blocks.alias("blocks"))
    sources = stored(sources, "sources")

    pairs = _pairs(cells, kept, sources)
    named = sources.select("lang", "source", "number")
    for end, name in (("a", "source"), ("b", "item")):
        pairs = pairs.join(named.toDF("lang", name, end), ["lang", end])
    share = lambda n, of: F.expr(f"1 + {UNIT}BD * ({n} + {SMOOTH}) div {of}")
    found = cells.join(sources, ["lang", "source"]).withColumns({"p": share("n", "whole"), "q": share("total", "lang_whole")})
    found = found.filter("p > q").selectExpr("lang", "source", "term as item", "(p - q) * (p - q) div (p + q) as value")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    above = _ranked(found).filter(F.col("rank") <= terms).withColumn("part", F.lit("term"))
    return _ranked(pairs).withColumn("part", F.lit("pair")).select(columns).unionByName(above.select(columns))


def _pairs(cells: DataFrame, kept: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, a, b, value) of all ordered pairs of sources of a language, by number."""
    block = F.pmod(F.xxhash64("term"), "blocks").alias("block")
    counted = cells.join(sources.drop("lang_whole"), ["lang", "source"])
    counted = counted.select("lang", block, "number", "whole", F.lit(False).alias("listed"), "term", "n")
    # Every source is listed in every block, since it has a frequency even for terms that it lacks.
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    listed = sources.select("lang", each, "number", "whole", F.lit(True).alias("listed"))
    widths = kept.join(sources.groupBy("lang").agg(F.first("blocks").alias("blocks")), "lang").groupBy("lang", block)
    widths = widths.agg(F.count(F.lit(1)).alias("width"))
    rows = sources.groupBy("lang").agg(F.floor(F.max("number") / ROWS).alias("last"))
    cut = counted.unionByName(listed, allowMissingColumns=True).join(widths, ["lang", "block"], "left").join(rows, "lang")
    own = F.floor(F.col("number") / ROWS)
    cut = cut.na.fill(0, ["width"]).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
    cut = cut.withColumns({"low": F.least(own, "other"), "high": F.greatest(own, "other")}).drop("other", "last")
    found = cut.groupBy("lang", "block", "low", "high").applyInArrow(_compare_block, "lang string, a long, b long, value long")
    found = found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    ends = F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return found.select("lang", ends, "value")
