"""Mixed order: every row once, and every source close to its share at every slot."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest

from tallyhouse.llm.mixing import MixRules, mix_sources, place_blocks


def shares(blocks, weights, slots):
    """Blocks of each source in the first ``slots`` by exact weights, where others fill in for used-up sources."""
    share, left = [Fraction(0)] * len(blocks), Fraction(slots)
    active = [s for s, n in enumerate(blocks) if n]
    while left and active:
        total = sum(Fraction(weights[s]) for s in active)
        step = min(left, *((blocks[s] - share[s]) * total / Fraction(weights[s]) for s in active))
        for s in active:
            share[s] += step * Fraction(weights[s]) / total
        left -= step
        active = [s for s in active if share[s] < blocks[s]]
    return share


def test_each_source_is_less_than_a_block_off_its_weight():
    draw = random.Random(4)
    cases = [([50_000] + [3000] * 20, [0.5] + [0.025] * 20), ([2500, 37, 1], [1.0, 5.0, 0.1])]
    for n in (1, 2, 3, 20):
        cases.append(([draw.randint(1, 2000) for _ in range(n)], [draw.random() ** 3 + 1e-4 for _ in range(n)]))
    for blocks, weights in cases:
        placed = [0] * len(blocks)
        for slot, (s, block) in enumerate(place_blocks(blocks, weights), 1):
            assert block == placed[s]
            placed[s] += 1
            if slot % 997 == 0 or slot < 300:
                assert all(abs(x - y) < 1 + 1e-6 for x, y in zip(placed, shares(blocks, weights, slot)))
        assert placed == blocks


def test_any_number_of_sources(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "concat('site', id % 1000) as source")
    got = mix_sources(docs, rules=MixRules(block_rows=2)).collect()
    assert sorted(r.doc_id for r in got) == list(range(3000))
    assert {r.mix_slot for r in got} == set(range(2000))


def test_rows_are_kept_and_mixed(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 4}", i) for i in range(3000)] + [(None, None, 1), (7, None, 2), (7, None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, bucket int")
    mixed = mix_sources(docs, {"big": 0.5, "s0": 0.2, "s1": 0.1, "s2": 0.1, "s3": 0.1}, rules=MixRules(block_rows=10))
    got = mixed.collect()
    assert Counter((r.doc_id, r.source, r.bucket) for r in got) == Counter(rows)
    slots = [r.mix_slot for r in got]
    assert slots == sorted(slots) and set(Counter(slots).values()) <= {*range(1, 11)}
    assert 0.4 < sum(r.source == "big" for r in got[:1000]) / 1000 < 0.6
    assert mix_sources(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mix_sources(docs, {"big": 0.0})
