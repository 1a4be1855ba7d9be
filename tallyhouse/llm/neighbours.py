"""Approximate nearest neighbours by collision-counting hashing.

Vectors are dealt into blocks. In a block every random projection has its own
sorted array. For a query, a window around its projected value grows in each
array at once (virtual rehashing); vectors that fall into enough of the
windows are verified by their exact cosine. The windows stop growing when
they are wide enough, against the distance of the k-th nearest verified vector,
that a nearer one would almost surely have been counted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tables import stored


TOGETHER = 64  # queries whose windows grow at once


@dataclass(frozen=True)
class SearchRules:
    """With the defaults a neighbour is counted at its own distance with a chance above 0.99."""

    projections: int = 48
    collisions: float = 0.5  # share of the windows that must hold a vector
    first_width: float = 0.1
    growth: float = 1.8
    block: int = 8192
    queries: int = 2048


def _usable(vector: Column) -> Column:
    """Finite vectors with a length; nulls, NaN and infinities take no part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _search(ids, vectors, query_ids, queries, k: int, rules: SearchRules):
    """(query, vector, cosine) of the k nearest found for each query in one block."""
    n, dims = vectors.shape
    lines = np.random.default_rng(17).normal(size=(dims, rules.projections))
    unit = _unit(vectors)
    order = np.argsort(unit @ lines, axis=0)
    arrays = [(unit @ lines[:, j])[order[:, j]] for j in range(rules.projections)]
    ranks = np.argsort(order, axis=0).T.astype(np.uint32).copy()  # place of each vector in each array
    for start in range(0, len(query_ids), TOGETHER):
        part = slice(start, start + TOGETHER)
        yield from _search_together(ids, unit, arrays, ranks, query_ids[part], _unit(queries[part]), lines, k, rules)


def _search_together(ids, unit, arrays, ranks, query_ids, asked, lines, k, rules):
    """Grows the windows of some queries at once; each query leaves when its neighbours are sure."""
    places, least = asked @ lines, rules.collisions * rules.projections
    checked = ids[None, :] == query_ids[:, None]
    found = [(np.zeros(0, np.int64), np.zeros(0)) for _ in query_ids]
    active, width = np.arange(len(query_ids)), rules.first_width
    while len(active):
        counts = np.zeros((len(active), len(ids)), np.uint16)
        for values, rank, place in zip(arrays, ranks, places[active].T):
            left = np.searchsorted(values, place - width).astype(np.uint32)
            size = np.searchsorted(values, place + width, side="right").astype(np.uint32) - left
            counts += rank - left[:, None] < size[:, None]  # places before the window wrap around to large numbers
        going = []
        for query, count in zip(active, counts):
            new = np.flatnonzero((count >= least) & ~checked[query])
            checked[query, new] = True
            near, scores = found[query]
            found[query] = near, scores = np.append(near, new), np.append(scores, unit[new] @ asked[query])
            sure = len(near) >= k and width >= np.sqrt(max(0.0, 2 - 2 * np.partition(scores, -k)[-k]))
            if not sure and not checked[query].all():
                going.append(query)
        active, width = np.array(going, np.int64), width * rules.growth
    for query, (near, scores) in zip(query_ids, found):
        if len(near):
            cut = np.partition(scores, -k)[-k] - 1e-9 if len(near) >= k else -2
            for i in np.flatnonzero(scores >= cut):  # ties are settled by id once all blocks are together
                yield query, ids[near[i]], scores[i]


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", rules: SearchRules = SearchRules()
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest vectors found for every query, by cosine.

    Both tables have ``id_col`` and ``vector_col``; a query never finds its own
    id. Ties go to the smaller id. Vectors that are null, empty, zero, not finite or
    of another length than the query take no part, nor do rows without an id;
    repeated rows count once.
    """
    clean = lambda df: df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")
    ).filter(F.col("id").isNotNull() & _usable(F.col("v"))).dropDuplicates(["id"])
    base, asked = stored(clean(vectors), "vectors"), stored(clean(queries), "queries")
    blocks = max(1, -(-base.count() // rules.block))
    rounds = max(1, -(-asked.count() // rules.queries))
    deal = lambda df, n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    dims = F.size("v").alias("dims")
    left = base.select("id", "v", dims, deal(base, blocks).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("round"))
    right = asked.select("id", "v", dims, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), deal(asked, rounds).alias("round"))

    def run(own: pa.Table, wanted: pa.Table) -> pa.Table:
        rows = []
        if own.num_rows and wanted.num_rows:
            matrix = lambda t: t["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(t.num_rows, -1)
            ids, query_ids = own["id"].to_numpy(), wanted["id"].to_numpy()
            rows = list(_search(ids, matrix(own), query_ids, matrix(wanted), k, rules))
        columns = list(zip(*rows)) or [[], [], []]
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(list(c), t) for c, t in zip(columns, types)], ["query_id", "vec_id", "score"])

    keys = ("block", "round", "dims")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
