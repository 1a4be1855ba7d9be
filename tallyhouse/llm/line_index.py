"""Removal of repeated lines over a corpus that gains and loses documents.

The index of a corpus is kept as three tables in its folder:

- ``references``: which document holds which line, one row per change; a removed document
  takes its lines back, so every step can be undone.
- ``filters``: one cuckoo filter per shard, with a fingerprint of each line that any document
  holds. Most lines of new documents are in no filter, so nothing has to be looked up for them.
- ``counts``: the exact number of documents, and the largest id, of each line in two or more.

A line is known by the 128-bit hash of its text, stripped and with A-Z lowered. Each change
writes new versions and ends with a row in ``commits`` that names them; what an interrupted change wrote
is never read.
"""

from __future__ import annotations

from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.llm.tables import free_name, stored
from tallyhouse.llm.words import slices
from tallyhouse.sources.tables import latest_version, replace_table

SHARD_LINES = 500_000  # lines per filter, about, after the first documents


@dataclass(frozen=True)
class LineRules:
    """Lines of ``least_chars`` code points or more in ``least_docs`` documents or more are repeated."""

    least_chars: int = 20
    least_docs: int = 3


class CuckooFilter:
    """A set of 16-byte keys as 16-bit fingerprints, four to a bucket; a full table is followed by a larger one."""

    SLOTS, KICKS, FIRST = 4, 200, 1 << 10

    def __init__(self, blob: bytes = b""):
        self.tables: list[array] = []
        while blob:
            size = int.from_bytes(blob[:8], "little")
            self.tables.append(array("H", blob[8 : 8 + size]))
            blob = blob[8 + size :]

    def to_bytes(self) -> bytes:
        return b"".join(len(t.tobytes()).to_bytes(8, "little") + t.tobytes() for t in self.tables)

    @staticmethod
    def _print(key: bytes) -> tuple[int, int]:
        return int.from_bytes(key[8:10], "little") or 1, int.from_bytes(key[:8], "little")

    def _buckets(self, table: array, mark: int, place: int) -> tuple[int, int]:
        """Starts of both buckets; each follows from the other one and the fingerprint."""
        mask = len(table) // self.SLOTS - 1
        first = place & mask
        return first * self.SLOTS, (first ^ (mark * 0x5BD1E995 & mask)) * self.SLOTS

    def _slot(self, table: array, key: bytes) -> int:
        """Where ``table`` has the fingerprint of ``key``, or -1."""
        mark, place = self._print(key)
        for start in self._buckets(table, mark, place):
            for slot in range(start, start + self.SLOTS):
                if table[slot] == mark:
                    return slot
        return -1

    def __contains__(self, key: bytes) -> bool:
        return any(self._slot(table, key) >= 0 for table in self.tables)

    def add(self, key: bytes) -> None:
        mark, place = self._print(key)
        for table in self.tables[-1:]:
            undo = []
            bucket, other = self._buckets(table, mark, place)
            for kick in range(self.KICKS):
                for start in (bucket, other):
                    for slot in range(start, start + self.SLOTS):
                        if not table[slot]:
                            table[slot] = mark
                            return
                slot = other + kick % self.SLOTS
                undo.append((slot, table[slot]))
                mark, table[slot] = table[slot], mark
                bucket, other = self._buckets(table, mark, other // self.SLOTS)
            for slot, before in reversed(undo):
                table[slot] = before
        self.tables.append(array("H", bytes(2 * (2 * len(self.tables[-1]) if self.tables else self.FIRST * self.SLOTS))))
        self.add(key)

    def remove(self, key: bytes) -> None:
        """Takes the fingerprint of a key that was added.

        If several tables have one like it, it may be another key's, and all stay: the
        line is then looked up in vain, but no other one is ever missed.
        """
        found = [(table, slot) for table in self.tables if (slot := self._slot(table, key)) >= 0]
        if len(found) == 1:
            found[0][0][found[0][1]] = 0


def _lines(texts: pa.Array, rules: LineRules) -> tuple[pa.Array, pa.Array, pa.Array]:
    """(row of each line, lines, keys); lines that are too short have no key."""
    split = pc.split_pattern(texts, "\n")
    lines = pc.list_flatten(split)
    coded = pc.dictionary_encode(pc.ascii_lower(pc.ascii_trim_whitespace(lines)))
    distinct = coded.dictionary
    long = pc.greater_equal(pc.utf8_length(distinct), rules.least_chars).to_pylist()
    keys = [xxhash.xxh3_128_digest(x) if ok else None for x, ok in zip(distinct.cast(pa.binary()).to_pylist(), long)]
    return pc.list_parent_indices(split), lines, pa.array(keys, pa.binary()).take(coded.indices)


def line_keys(docs: DataFrame, rules: LineRules) -> DataFrame:
    """Distinct (key, doc_id) of the lines of (doc_id, text) that are long enough."""

    def find(batches):
        for batch in slices(batches, "text"):
            rows, _, keys = _lines(batch.column("text"), rules)
            found = pa.table([keys, batch.column("doc_id").take(rows)], ["key", "doc_id"])
            yield from found.filter(pc.is_valid(keys)).group_by(["key", "doc_id"]).aggregate([]).to_batches()

    return docs.mapInArrow(find, "key binary, doc_id long").dropDuplicates(["key", "doc_id"])


CLEANED = T.StructType([T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType()), T.StructField("text", T.StringType())])


class LineIndex:
    """The lines of a corpus in ``folder``, which must be shared storage."""

    def __init__(self, spark: SparkSession, folder: str, rules: LineRules = LineRules()):
        self.spark, self.folder, self.rules = spark, folder.rstrip("/"), rules

    def _state(self) -> dict:
        version = latest_version(self.spark, f"{self.folder}/commits")
        return self.spark.read.parquet(version).first().asDict() if version else {"references": [], "filters": None, "counts": None, "shards": 0}

    def _write(self, table: str, df: DataFrame) -> str:
        return replace_table(df, f"{self.folder}/{table}", metrics={})["path"]

    def _commit(self, state: dict) -> None:
        schema = "references array<string>, filters string, counts string, shards int"
        row = self.spark.createDataFrame([tuple(state[c] for c in ("references", "filters", "counts", "shards"))], schema)
        replace_table(row.coalesce(1), f"{self.folder}/commits")

    def _keys(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        return line_keys(named.filter("doc_id is not null and text is not null"), self.rules)

    def _through_filters(self, keys: DataFrame, state: dict, action: str) -> DataFrame:
        """(shard, filter, key): keys that may be in the filters (``test``), or the filters after ``add`` or ``remove``.

        The filter of a shard comes to the task ahead of its keys, which then stream past it.
        """
        shard = F.pmod(F.xxhash64("key"), F.lit(state["shards"])).cast("int").alias("shard")
        rows = keys.select(shard, F.lit(None).cast("binary").alias("filter"), "key")
        if state["filters"]:
            rows = rows.unionByName(self.spark.read.parquet(state["filters"]), allowMissingColumns=True)
        test = action == "test"

        def stream(batches):
            at, current = None, CuckooFilter()
            row = lambda: pa.record_batch([pa.array([at], pa.int32()), pa.array([current.to_bytes()]), pa.array([None], pa.binary())], ["shard", "filter", "key"])
            for batch in batches:
                found = []
                for number, blob, key in zip(*(c.to_pylist() for c in batch.columns)):
                    if number != at:
                        if at is not None and not test:
                            yield row()
                        at, current = number, CuckooFilter(blob or b"")
                    if key is not None and test and key in current:
                        found.append((number, key))
                    elif key is not None and not test:
                        getattr(current, action)(key)
                if found:
                    shards, hits = zip(*found)
                    yield pa.record_batch([pa.array(shards, pa.int32()), pa.nulls(len(hits), pa.binary()), pa.array(hits, pa.binary())], ["shard", "filter", "key"])
            if at is not None and not test:
                yield row()

        ordered = rows.repartition("shard").sortWithinPartitions("shard", F.col("key").asc_nulls_first())
        return ordered.mapInArrow(stream, "shard int, filter binary, key binary")

    def _recount(self, keys: DataFrame, references: list[str], last: str) -> DataFrame:
        """(key, docs, top, known) of the given keys from all references; ``known``: held before the ``last`` change."""
        read = self.spark.read.parquet
        changes = read(last).withColumn("before", F.lit(0))
        if references:
            changes = read(*references).withColumn("before", F.col("change")).unionByName(changes)
        held = stored(changes.join(keys.select("key"), "key", "left_semi"), "touched-references")
        held = held.groupBy("key", "doc_id").agg(F.sum("change").alias("n"), F.sum("before").alias("before"))
        now = F.when(F.col("n") > 0, F.col("doc_id"))
        return held.groupBy("key").agg(F.count(now).alias("docs"), F.max(now).alias("top"), F.max(F.col("before") > 0).alias("known"))

    def _new_counts(self, state: dict, changed: DataFrame) -> str:
        """Writes the exact counts with the rows of ``changed`` (key, docs, top) in place of earlier ones."""
        counts = changed.filter("docs > 1").select("key", "docs", "top")
        if state["counts"]:
            earlier = self.spark.read.parquet(state["counts"]).join(changed.select("key"), "key", "left_anti")
            counts = counts.unionByName(earlier)
        return self._write("counts", counts)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Takes documents in. One that is taken in again counts once, and has to be removed as often."""
        state = self._state()
        new = self._write("references", self._keys(docs, id_col, text_col).withColumn("change", F.lit(1)))
        lines = self.spark.read.parquet(new).groupBy("key").agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("top"))
        lines = stored(lines, "new-lines")
        state["shards"] = state["shards"] or 1 + lines.count() // SHARD_LINES
        if state["filters"]:
            maybe = stored(self._through_filters(lines, state, "test"), "lines-in-filters")
            recounted = stored(self._recount(maybe, state["references"], new), "recounted-lines")
            changed = lines.join(recounted, "key", "left_anti").unionByName(recounted.drop("known"))
            unknown = lines.join(recounted.filter("known"), "key", "left_anti")
        else:
            changed = unknown = lines
        counts = self._new_counts(state, changed)
        filters = self._write("filters", self._through_filters(unknown, state, "add").select("shard", "filter"))
        self._commit({**state, "references": [*state["references"], new], "filters": filters, "counts": counts})

    def remove(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Takes documents out again, given as they were added; lines that only they held are forgotten."""
        state = self._state()
        if not state["references"]:
            raise ValueError("nothing has been added yet")
        new = self._write("references", self._keys(docs, id_col, text_col).withColumn("change", F.lit(-1)))
        recounted = stored(self._recount(self.spark.read.parquet(new), state["references"], new), "recounted-lines")
        counts = self._new_counts(state, recounted)
        gone = recounted.filter("known and docs = 0")
        filters = self._write("filters", self._through_filters(gone, state, "remove").select("shard", "filter"))
        self._commit({**state, "references": [*state["references"], new], "filters": filters, "counts": counts})

    def clean(self, docs: DataFrame, out: str = "clean", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``docs`` with a struct column ``out``: lines, dropped lines, and the text without them.

        A repeated line stays only in the document with the largest id that holds it. For documents of
        the index; others, and those without an id, keep all their lines. Null and empty texts have one empty line.
        A column called ``out`` is replaced; all rows and other columns are kept.
        """
        state, rules = self._state(), self.rules
        docs = docs.drop(out)
        drops, key = free_name(docs, "repeated_lines"), free_name(docs, "indexed_id")
        if state["counts"]:
            repeated = self.spark.read.parquet(state["counts"]).filter(F.col("docs") >= rules.least_docs)
            held = self.spark.read.parquet(*state["references"]).filter("change > 0")
            lost = held.join(repeated, "key").filter("doc_id <> top").groupBy("doc_id").agg(F.collect_set("key").alias(drops))
            lost = lost.withColumnRenamed("doc_id", key)
            docs = docs.join(lost, docs[id_col].cast("long") == lost[key], "left").drop(key)
        else:
            docs = docs.withColumn(drops, F.lit(None).cast("array<binary>"))
        text = free_name(docs, "known_text")
        docs = docs.withColumn(text, F.coalesce(text_col, F.lit("")))
        made = T.StructType([*docs.drop(drops, text).schema.fields, T.StructField(out, CLEANED)])

        def drop(batches):
            for batch in slices(batches, text):
                rows, lines, keys = _lines(batch.column(text), rules)
                rows = rows.to_numpy(zero_copy_only=False)
                gone = [set(x or ()) for x in batch.column(drops).to_pylist()]
                good = np.array([k not in gone[row] for row, k in zip(rows.tolist(), keys.to_pylist())], bool)
                whole, kept = np.bincount(rows, minlength=batch.num_rows), np.bincount(rows[good], minlength=batch.num_rows)
                ends = pa.array(np.concatenate([[0], np.cumsum(kept)]).astype(np.int32))
                texts = pc.binary_join(pa.ListArray.from_arrays(ends, lines.filter(pa.array(good))), "\n")
                cleaned = pa.StructArray.from_arrays([pa.array(whole), pa.array(whole - kept), texts], CLEANED.names)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in made.names[:-1]), cleaned], made.names)

        return docs.mapInArrow(drop, made)

