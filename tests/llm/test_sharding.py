"""Shards: even sizes, gapless slots, and equal texts together where they fit."""

from __future__ import annotations

from collections import Counter, defaultdict
from zlib import crc32

from tallyhouse.llm.sharding import shard_documents


def test_even_shards_keep_groups_together(spark):
    rows = [(i, f"text {i}") for i in range(1500)] + [(2000 + i, f"copy {i // 3}") for i in range(300)]
    rows += [(3000 + i, "häufig") for i in range(700)] + [(None, None), (None, ""), (5, "text 5"), (5, "text 5")]
    docs = spark.createDataFrame([(i, t, 9, "x") for i, t in rows], "doc_id long, text string, shard int, slot string")
    got = shard_documents(docs, 8).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 8, crc32((t or "").encode())) for i, t in rows
    )
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    of = {r.doc_id: r.shard for r in got}
    whole = sum(len({of[2000 + 3 * g + k] for k in range(3)}) == 1 for g in range(100))
    assert whole >= 90 and len({of[3000 + i] for i in range(700)}) <= 4
    apart = {r.doc_id for r in got if r.apart}
    assert not apart & {*range(5), *range(6, 1500)}  # rows without links
    for g in range(100):
        members = {2000 + 3 * g + k for k in range(3)}
        assert (len({of[i] for i in members}) == 1) == (not members & apart)
    assert shard_documents(docs.limit(0), 8).count() == 0
