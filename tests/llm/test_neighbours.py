"""Nearest vectors against brute force."""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.neighbours import SearchRules, nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, queries, k):
    unit = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v in rows}
    return {
        q: sorted(((-float(unit[q] @ v), i) for i, v in unit.items() if i != q and len(v) == len(unit[q])))[:k] for q in queries
    }


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 32))
    spread = np.concatenate([rng.normal(size=(1500, 32)), centres[rng.integers(0, 20, 1500)] + 0.1 * rng.normal(size=(1500, 32))])
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(spread)]
    odd = [(9001, None), (9002, [0.0] * 32), (9003, [float("nan")] * 32), (9004, []), (None, [1.0] * 32), (9005, [None] * 32), (9006, [1.0, 2.0])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows + odd + rows[:5]], SCHEMA)
    found = nearest(vectors, vectors.filter("vec_id % 20 = 0"), rules=SearchRules(block=900, queries=70)).collect()
    wanted = brute(rows, [i for i, _ in rows if i % 20 == 0], 5)
    got = {q: {r.vec_id: r.score for r in found if r.query_id == q} for q in wanted}
    assert len(found) == 5 * len(wanted)
    hits = sum(i in got[q] for q, best in wanted.items() for _, i in best)
    assert hits >= 0.95 * 5 * len(wanted)
    assert all(abs(got[q][i] + s) < 1e-9 for q, best in wanted.items() for s, i in best if i in got[q])


def test_ties_and_few_vectors(spark):
    vectors = spark.createDataFrame([(i, [1.0, 0.0], "") for i in range(9)], SCHEMA)
    got = nearest(vectors, vectors.filter("vec_id = 3")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == [(1, 0), (2, 1), (3, 2), (4, 4), (5, 5)]
    assert nearest(vectors.filter("vec_id < 3"), vectors.filter("vec_id = 1")).count() == 2
    assert nearest(vectors.limit(0), vectors.limit(0)).count() == 0
