"""Sharding by balanced label propagation.

Documents that share a group value are linked. They start in even shards;
then, round by round, each moves towards the shard where most of its group
is. Moves between two shards are accepted only as far as as many documents
come back, either ones that want to or ones without links, so that the
shards keep their sizes in rows while fewer links are cut. The rounds end when
one no longer brings more documents to their groups.
"""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import number_rows, stored

FREE, STAY = "free", "stay"


def _quotas(wishes: dict[tuple[int, int], int], free: dict[int, int]) -> list[dict]:
    """Ranges of numbered documents that move, by lane; every exchange is even.

    ``wishes`` counts documents by (shard, wanted shard), ``free`` those
    without links by shard.
    """
    lack = {(a, b): n - wishes.get((b, a), 0) for (a, b), n in wishes.items() if n > wishes.get((b, a), 0)}
    asked: dict[int, int] = defaultdict(int)
    for (_, b), n in lack.items():
        asked[b] += n
    rows, given = [], defaultdict(int)
    for (a, b), n in sorted(wishes.items()):
        back = wishes.get((b, a), 0)
        fill = lack[a, b] * min(asked[b], free.get(b, 0)) // asked[b] if (a, b) in lack else 0
        rows.append({"lane": f"{a}>{b}", "low": 0, "high": min(n, back + fill), "target": b})
        if fill:
            rows.append({"lane": f"{b}>{FREE}", "low": given[b], "high": given[b] + fill, "target": a})
            given[b] += fill
    return [r for r in rows if r["high"] > r["low"]]


def _homes(state: DataFrame, shards: int, capacity: int) -> DataFrame:
    """(link, homes): the shards that hold most of each group, as many as it needs room in."""
    held = state.filter("link is not null").groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
    best = F.sort_array(F.collect_list(F.struct(-F.col("n"), F.xxhash64("link", "shard"), "shard")))
    groups = held.groupBy("link").agg(best.alias("best"), F.sum("n").alias("total")).filter("total > 1")
    needed = F.ceil(F.col("total") / capacity).cast("int")
    return groups.select("link", F.transform(F.slice("best", F.lit(1), needed), lambda x: x["shard"]).alias("homes"))


def assign_shards(items: DataFrame, id_col: str, link_col: str, shards: int) -> DataFrame:
    """``items`` with ``shard`` (0 to ``shards`` - 1), ``slot``, gapless from 0 in each shard, and ``apart``.

    Rows with an equal, non-null ``link_col`` are linked. Row counts of shards
    differ by one at most, whatever the links; a group larger than a shard
    takes several. ``apart`` marks linked rows that found no room where most of their group is. Null and repeated ids are allowed, each row is placed once.
    Only counts by pair of shards reach the driver.
    """
    columns = items.columns
    state = stored(items.select(F.struct(*columns).alias("item"), F.col(id_col).alias("id"), F.col(link_col).alias("link")), "items")
    rows = state.count()
    whole = state.withColumn("all", F.lit(0))
    state = number_rows(whole, "all", ["id", "link"], "n", rows)
    state = stored(state.select("item", "id", "link", (F.col("n") % shards).cast("int").alias("shard")), "shards")
    capacity = max(1, -(-rows // shards))
    best, least = None, rows + 1
    while True:
        homes = stored(_homes(state, shards, capacity), "homes")
        joined = state.join(homes, "link", "left")
        spread = F.pmod(F.xxhash64("id", "item"), F.size("homes")).cast("int")
        lane = (
            F.when(F.col("homes").isNull(), F.concat_ws(">", "shard", F.lit(FREE)))
            .when(F.array_contains("homes", F.col("shard")), F.lit(STAY))
            .otherwise(F.concat_ws(">", "shard", F.get("homes", spread)))
        )
        wished = stored(joined.select("item", "id", "link", "shard", lane.alias("lane")), "wishes")
        counts = {r.lane: r["count"] for r in wished.groupBy("lane").count().collect() if r.lane != STAY}
        pairs = {tuple(k.split(">")): n for k, n in counts.items()}
        free = {int(a): n for (a, b), n in pairs.items() if b == FREE}
        wishes = {(int(a), int(b)): n for (a, b), n in pairs.items() if b != FREE}
        if sum(wishes.values()) >= least:
            break
        best, least = wished, sum(wishes.values())
        quotas = _quotas(wishes, free)
        if not quotas:
            break
        schema = "array<struct<lane:string,low:long,high:long,target:int>>"
        moves = state.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(quotas)), schema)))
        numbered = number_rows(wished.filter(F.col("lane") != STAY), "lane", ["id", "link"], "n", rows)
        moved = numbered.alias("w").join(
            F.broadcast(moves.alias("m")), F.expr("w.lane = m.lane and w.n >= m.low and w.n < m.high"), "left"
        )
        moved = moved.select("item", "id", "link", F.coalesce("target", "shard").alias("shard"))
        still = wished.filter(F.col("lane") == STAY).select("item", "id", "link", "shard")
        state = stored(moved.unionByName(still), "shards")
    apart = (F.col("lane") != STAY) & ~F.endswith("lane", F.lit(FREE))
    placed = number_rows(best.withColumn("apart", apart), "shard", ["id", "link"], "slot", rows)
    keep = [c for c in columns if c.lower() not in ("shard", "slot", "apart")]
    return placed.select(*(F.col("item")[c].alias(c) for c in keep), "shard", "slot", "apart")


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, size, text_crc32, law, shard, slot, grown_shard and apart; equal texts are linked.

    ``size`` is the UTF-8 length of the text plus 8. Null texts have no link.
    """
    text = F.encode(F.col(text_col), "UTF-8")
    link = F.when(F.col(text_col).isNotNull(), F.concat_ws("-", F.xxhash64(text_col), F.hash(text_col), F.octet_length(text)))
    items = docs.select(
        F.col(id_col),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
        link.alias("link"),
    )
    placed = assign_shards(items, id_col, "link", shards)
    return placed.select(
        id_col, "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "apart"
    )
