"""Web captures as WARC archives with a globally ordered capture index.

Pages are written as WARC 1.1 records, compressed; of captures with equal
payloads one is stored and the others refer to it. Reading the archives back
gives one index entry per record. Each task sorts its own entries to a run.
The runs are cut into key ranges of a limited number of entries, and in each
range a loser tree merges them by URL key and time, so that the ranges together
list all captures in order and no merge needs more memory as the archives grow.
"""

from __future__ import annotations

import base64
import hashlib
import math
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tables import stored

RANGE_ENTRIES = 100_000  # about as many entries are merged at once
BREAK = b"\r\n\r\n"
INDEX = (
    "url_key string, captured_at string, page_id long, url string, payload_bytes long,"
    " payload_digest string, record_type string, refers_to long"
)
NAMES = [x.split()[0] for x in INDEX.split(", ")]
TYPES = [pa.int64() if "long" in x else pa.string() for x in INDEX.split(", ")]


def url_key(url: str | None) -> str:
    """The URL for sorting: host names reversed, without scheme, ``www.``, port 80 or 443, and fragment."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return (url or "").lower()
    port = "" if port in (None, 80, 443) else f":{port}"
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}".lower()


def write_archives(pages: DataFrame, path: str, captured_at: Column) -> None:
    """Writes each row of (page_id, url, html) as a record to gzip files at ``path``.

    Equal payloads are stored once, with the largest page_id; records of the
    others are revisits that name it, without the payload. Null html is empty.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("same"), captured_at.cast("string").alias("at"))
    heads = stored(rows.groupBy("same").agg(F.max("page_id").alias("head")), "payloads")

    def run(batches):
        for batch in batches:
            records = []
            for row in (r for i in range(0, batch.num_rows, 256) for r in batch.slice(i, 256).to_pylist()):
                body = row["html"].encode()
                digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
                again = row["head"] is not None and row["page_id"] != row["head"]
                url = "".join(f"%{ord(c):02X}" if c <= " " else c for c in row["url"] or "")
                head = {
                    "WARC-Type": "revisit" if again else "response",
                    "WARC-Record-ID": f"<urn:page:{'' if row['page_id'] is None else row['page_id']}>",
                    "WARC-Date": row["at"] or "",
                    "WARC-Target-URI": url,
                    "WARC-Payload-Digest": f"sha1:{digest}",
                    "Payload-Length": len(body),
                }
                if again:
                    head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                    head["WARC-Refers-To"] = f"<urn:page:{row['head']}>"
                    body = b""
                head |= {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(body)}
                lines = "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in head.items())])
                records.append(lines.encode() + BREAK + body)
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary()).cast(pa.string())], ["value"])

    records = rows.join(heads, "same").select("page_id", "url", "html", "at", "head").mapInArrow(run, "value string")
    records.write.option("lineSep", BREAK.decode()).option("compression", "gzip").text(path)


def _records(pieces):
    """(header fields, payload) of each record in a stream that was cut at every ``BREAK``."""
    held, need = bytearray(), None
    for piece in pieces:
        held += piece.encode() + BREAK
        while True:
            if need is None:
                start = len(held) - len(held.lstrip(b"\r\n"))
                end = held.find(BREAK, start)
                if end < 0:
                    break
                lines = held[start:end].decode().split("\r\n")[1:]
                head = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines)
                del held[: end + len(BREAK)]
                need = int(head["Content-Length"])
            if len(held) < need + len(BREAK):
                break
            yield head, bytes(held[:need])
            del held[: need + len(BREAK)]
            need = None


def _entry(head: dict, payload: bytes) -> tuple:
    """The index entry of a record; a stored payload is measured again."""
    number = lambda field: int(x) if (x := head.get(field, "").removeprefix("<urn:page:").rstrip(">")) else None
    size, digest = int(head["Payload-Length"]), head["WARC-Payload-Digest"].removeprefix("sha1:")
    if head["WARC-Type"] == "response":
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    url = head["WARC-Target-URI"]
    return (url_key(url), head["WARC-Date"], number("WARC-Record-ID"), url, size, digest, head["WARC-Type"], number("WARC-Refers-To"))


def _batches(rows, names, types, size: int = 4096):
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def merge_runs(runs: list[list[tuple]], key) -> "list[tuple]":
    """Merges sorted lists with a loser tree: each step replays one path from leaf to root."""
    k = len(runs)
    heads = [(0, key(run[0]), i) if run else (1, (), i) for i, run in enumerate(runs)]
    places = [0] * k
    losers = [-1] * k

    def replay(winner: int) -> int:
        node = (winner + k) // 2
        while node:
            other = losers[node]
            if other < 0:  # still being built: wait here for the other side
                losers[node] = winner
                return -1
            if heads[other] < heads[winner]:
                losers[node], winner = winner, other
            node //= 2
        return winner

    best = -1
    for i in range(k):
        best = max(best, replay(i))
    while k and not heads[best][0]:
        run = runs[best]
        yield run[places[best]]
        places[best] += 1
        heads[best] = (0, key(run[places[best]]), best) if places[best] < len(run) else (1, (), best)
        best = replay(best)


def _order(row: tuple) -> tuple:
    """By URL key, time and page; missing pages first."""
    return row[0], row[1], -1 if row[2] is None else row[2]


def capture_index(spark: SparkSession, path: str, range_entries: int = RANGE_ENTRIES) -> DataFrame:
    """One row per record of the archives at ``path``, ordered by url_key, captured_at and page_id.

    A merge takes about ``range_entries`` entries; only rows that repeat all three columns can't be parted.
    """

    def read(batches):
        pieces = (piece for batch in batches for piece in batch.column("value").to_pylist())
        yield from _batches((_entry(*record) for record in _records(pieces)), NAMES, TYPES)

    order = ["url_key", "captured_at", "page_id"]
    archives = spark.read.option("lineSep", BREAK.decode()).text(path)
    entries = archives.mapInArrow(read, INDEX).sortWithinPartitions(*order)
    run = entries.withColumn("run", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id())
    runs = stored(run, "capture-runs")

    def merge(batches):
        by_run: dict[int, list[tuple]] = {}
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            for row in zip(*columns):
                by_run.setdefault(row[-1], []).append(row[:-1])
        yield from _batches(merge_runs(list(by_run.values()), _order), NAMES, TYPES)

    ranges = max(spark.sparkContext.defaultParallelism, math.ceil(runs.count() / range_entries))
    ranged = runs.repartitionByRange(ranges, *order).sortWithinPartitions("run", "place")
    return ranged.select(*NAMES, "run").mapInArrow(merge, INDEX)
