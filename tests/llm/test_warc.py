"""Archives: exact round trip of payloads, one stored copy, and an ordered index."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from tallyhouse.llm.warc import capture_index, merge_runs, url_key, write_archives


def test_loser_tree_merges_any_runs():
    draw = random.Random(9)
    for k in (0, 1, 2, 3, 7, 16):
        runs = [sorted(draw.choices(range(50), k=draw.randint(0, 30))) for _ in range(k)]
        assert list(merge_runs(runs, lambda x: x)) == sorted(x for run in runs for x in run)


def test_url_keys():
    assert url_key("HTTP://www.Example.com:80/A?b=1#top") == "com,example)/a?b=1"
    assert url_key(None) == ")/" and url_key("http://[bad") == "http://[bad"


def test_archives_round_trip(spark, scratch):
    pages = [None, "", "\r\n\r\n", "a\r\n\r\nb\r\n", "WARC/1.1\r\nContent-Length: 5\r\n\r\n", "é" * 70_000, "same", "\n"]
    rows = [(i, f"http://h{i % 5}.org/{i % 3}", pages[i % len(pages)]) for i in range(60)]
    rows += [(99, None, "same"), (99, None, "same"), (None, "x y", "lonely"), (None, "http://h1.org/\n", "same")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, head int").repartition(4)
    write_archives(table, f"{scratch}/w", F.lit("2024-01-01T00:00:00Z"))
    got = capture_index(spark, f"{scratch}/w").collect()
    order = [(r.url_key, r.captured_at, -1 if r.page_id is None else r.page_id) for r in got]
    assert len(got) == len(rows) and order == sorted(order)
    largest = {}
    for i, _, html in rows:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if i is None else i)
    texts = {i: html or "" for i, _, html in rows if i is not None}
    for r in got:
        if r.page_id is not None:
            body, head = texts[r.page_id].encode(), largest[texts[r.page_id]]
            assert (r.payload_bytes, r.payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
            assert (r.record_type, r.refers_to) == (("response", None) if r.page_id == head else ("revisit", head))
    write_archives(table.limit(0), f"{scratch}/e", F.lit(""))
    assert capture_index(spark, f"{scratch}/e").count() == 0


def test_a_merge_takes_a_limited_number_of_entries(spark, scratch):
    pages = spark.range(4000).selectExpr("id AS page_id", "IF(id % 3 = 0, 'http://hot.org/', 'http://h.org/' || id) AS url", "'x' || id AS html")
    write_archives(pages.repartition(5), f"{scratch}/w", F.lit("2024-01-01T00:00:00Z"))
    index = capture_index(spark, f"{scratch}/w", range_entries=100).withColumn("range", F.spark_partition_id())
    got = index.collect()
    sizes = Counter(r.range for r in got)
    assert len(got) == 4000 and len(sizes) > 30 and max(sizes.values()) < 400
    order = [(r.url_key, r.captured_at, r.page_id) for r in got]
    assert order == sorted(order)
