"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

The rows of each source are cut into blocks, and one block is placed at each slot.
The ideal is a flow in which all sources with blocks left advance at once, in
proportion to their exact weights. A block is released at the slot in which the
flow begins it and is due by the slot in which the flow completes it; of the released
blocks, the one due first is placed. So at every slot of the whole run each source is
less than one block away from its share, also after others have run out.

Only the sizes of the sources are needed to place the blocks. The places form a
table that is joined to the rows, so there can be any number of sources.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.llm.tables import free_name, number_rows, stored
from tallyhouse.plans.workspace import run_folder

UNIT = 1 << 40  # parts that the largest weight is cut into, to count in whole numbers
BATCH = 1 << 20  # blocks written at a time


@dataclass(frozen=True)
class MixRules:
    """``temper``: power of a source's size that gives its weight where none is set."""

    block_rows: int = 100
    temper: float = 0.5


def place_blocks(blocks: list[int], weights: list[float]) -> Iterator[tuple[int, int]]:
    """(source, block) for each slot; sources are numbered as in the lists."""
    largest = max(weights, default=1)
    parts = [max(1, round(w / largest * UNIT)) for w in weights]
    order = sorted(range(len(blocks)), key=lambda s: blocks[s] / parts[s])
    ends = [blocks[s] / parts[s] for s in order]  # when the flow has used up each source
    done = [0, *accumulate(blocks[s] for s in order)]
    active = [*accumulate((parts[s] for s in reversed(order)), initial=0)][::-1]

    def flow(s: int, block: int) -> tuple[int, int]:
        """Slots, rounded down and up, that the flow has filled when it reaches the start of a block."""
        k = min(bisect_left(ends, block / parts[s]), len(ends) - 1)
        # All sources from k on have advanced by block / parts[s] of their parts.
        filled = active[k] * block
        return done[k] + filled // parts[s], done[k] - (-filled // parts[s])

    waiting = [(0, s, 0) for s in range(len(blocks)) if blocks[s]]
    ready: list[tuple[int, int, int]] = []
    slot = 0
    while waiting or ready:
        while waiting and (waiting[0][0] <= slot or not ready):
            _, s, block = heapq.heappop(waiting)
            heapq.heappush(ready, (flow(s, block + 1)[1], s, block))
        _, s, block = heapq.heappop(ready)
        yield s, block
        if block + 1 < blocks[s]:
            heapq.heappush(waiting, (flow(s, block + 1)[0], s, block + 1))
        slot += 1


def block_slots(sizes: DataFrame, weights: dict, rules: MixRules) -> DataFrame:
    """The stored table (source, block, slot) of all blocks, from (source, n): the rows of each source."""
    spark, found = sizes.sparkSession, sizes.orderBy("source").toArrow()
    names, rows = found["source"].combine_chunks(), found["n"].to_pylist()
    targets = [weights.get(s, n**rules.temper) for s, n in zip(names.to_pylist(), rows)]
    placed = place_blocks([-(-n // rules.block_rows) for n in rows], targets)
    made = T.StructType([sizes.schema["source"], T.StructField("block", T.LongType()), T.StructField("slot", T.LongType())])
    path, first = run_folder(spark, "block-slots"), 0
    while True:
        part = list(islice(placed, BATCH))
        columns = [names.take(pa.array([s for s, _ in part], pa.int64())), pa.array([b for _, b in part], pa.int64())]
        columns.append(pa.array(range(first, first + len(part)), pa.int64()))
        spark.createDataFrame(pa.table(columns, made.names), made).coalesce(1).write.mode("append").parquet(path)
        first += len(part)
        if len(part) < BATCH:
            return spark.read.schema(made).parquet(path)


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    source_col: str = "source",
    id_col: str = "doc_id",
    rules: MixRules = MixRules(),
    slot_col: str = "mix_slot",
) -> DataFrame:
    """All rows of ``docs`` in mixed order, with their block's slot in a last column, ``slot_col``.

    If ``docs`` has a column of that name, underscores are added to the new one's.

    ``weights`` maps sources to positive target weights by rows; sources without
    one get their size to the power ``rules.temper``, scaled alike. Null is a
    source of its own. Every row appears once; within a source the order is a
    fixed shuffle by id, so the same rows always get the same slots.
    """
    if min((weights or {}).values(), default=1) <= 0:
        raise ValueError("target weights must be positive")
    slot_col = free_name(docs, slot_col)
    sizes = stored(docs.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("n")), "source-sizes")
    slots = block_slots(sizes, weights or {}, rules)
    rows = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    number = free_name(docs, "row_in_source")
    numbered = number_rows(docs, source_col, [id_col], number, rows)
    slots = slots.select(*(F.col(c).alias(f"{number}_{c}") for c in slots.columns))
    source, block, slot = (F.col(c) for c in slots.columns)
    here = source.eqNullSafe(F.col(source_col)) & (block == F.floor(F.col(number) / rules.block_rows))
    mixed = numbered.join(slots, here).withColumn(slot_col, slot)
    ordered = mixed.select(*docs.columns, slot_col, number).repartitionByRange(slot_col, number)
    return ordered.sortWithinPartitions(slot_col, number).drop(number)
