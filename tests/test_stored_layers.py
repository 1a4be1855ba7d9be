"""Analyses over stored tables, and the commit log of streaming sinks."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from tallyhouse import jobs
from tallyhouse.operators import analysis
from tallyhouse.plans import pipeline, stored
from tallyhouse.plans.cities import conform_cities
from tallyhouse.plans.layout import Layout
from tallyhouse.plans.stored import analyse_stored, report_path, save_reports
from tallyhouse.sources import tables
from tallyhouse.streaming.sinks import BatchLog
from tests.compare import diff
from tests.fixtures import products_df, sales_df


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def layout(spark, data_dir):
    layout = Layout(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    pipeline.refresh_all(spark, jobs.raw_sales(spark, data_dir), jobs.raw_products(spark, data_dir), layout)
    return layout


@pytest.mark.parametrize(
    "name",
    [
        "channel_distribution", "monthly_trend", "returns_by_family_tier", "net_negative_segments",
        "event_impact", "city_ranking", "event_return_crosstab", "payment_by_city",
        "annual_channel_summary", "monthly_channel_summary", "top_skus", "bottom_skus",
        "city_leaderboard", "event_uplift", "family_return_uplift",
    ],
)
def test_stored_tables_give_the_same_analyses(spark, data_dir, layout, name):
    found = analyse_stored(spark, layout, getattr(analysis, name))
    assert not diff(found.collect(), getattr(jobs, name)(spark, data_dir).collect())


def test_a_mart_summary_reads_only_the_mart(spark, layout):
    files = analyse_stored(spark, layout, analysis.annual_channel_summary).inputFiles()
    assert files and all("/gold/daily_sales/" in f for f in files)


def test_saved_reports_replace_earlier_ones_together(spark, data_dir, layout, monkeypatch):
    saved = {r.report: r.rows for r in save_reports(spark, layout).collect()}
    assert len(saved) == 15 and saved["event_uplift"] == 3
    read = lambda name: tables.read_table(spark, report_path(layout, name))
    assert not diff(read("city_ranking").collect(), jobs.city_ranking(spark, data_dir).collect())
    before = {name: read(name).inputFiles() for name in saved}
    with monkeypatch.context() as broken:
        broken.setitem(stored.MART_OF, analysis.event_uplift, "no_such_mart")
        with pytest.raises(FileNotFoundError):
            save_reports(spark, layout)
    assert {name: read(name).inputFiles() for name in saved} == before
    save_reports(spark, layout)
    assert all(set(read(name).inputFiles()).isdisjoint(files) for name, files in before.items())


def test_cities_get_their_most_frequent_spelling(spark, scratch):
    # Made-up places; the accented ones are one name in two Unicode forms.
    spellings = ["Vell\u00e9", "Velle\u0301", "Velle\u0301", "VELL\u00c9", "Ost", "OST", None, "unknown"]
    rows = [("2024-01-05", "SKU0001", "online", city, "card", "0", "1", "500") for city in spellings]
    layout = Layout(scratch)
    pipeline.refresh_all(spark, sales_df(spark, rows), products_df(spark), layout)
    found = {r.city: tuple(r)[1:4] for r in conform_cities(spark, layout).collect()}
    assert found == {"Velle\u0301": (3, 4, 2), "OST": (2, 2, 1), "Unknown": (1, 1, 0), "unknown": (1, 1, 0)}
    sales = tables.read_table(spark, layout.path("conformed", "sales_enriched"))
    own, before = (df.groupBy("city").count() for df in (sales, pipeline.read_enriched(spark, layout)))
    assert {r.city: r["count"] for r in own.collect()} == {c: n for c, (_, n, _) in found.items()} and before.count() == 7
    mart = tables.read_table(spark, layout.path("conformed", "city_performance"))
    assert {r.city: r.transactions for r in mart.collect()} == {c: n for c, (_, n, _) in found.items()}


def test_the_next_batch_reads_one_commit_of_a_long_log(spark, scratch, monkeypatch):
    log = BatchLog(spark, scratch, "batch long, rows long")
    log.commit(batch=0, rows=5)
    first = tables.latest_version(spark, f"{scratch}/commits").removeprefix("file:")
    for i in range(200):
        shutil.copytree(first, f"{scratch}/commits/version=v0-{i:03}")
    log.commit(batch=1, rows=7)
    looked_up, exists = [], tables.path_exists
    monkeypatch.setattr(tables, "path_exists", lambda s, path: looked_up.append(path) or exists(s, path))
    assert log.newest() == {"batch": 1, "rows": 7}
    assert len(looked_up) == 1
