"""Refreshes from new deliveries end with the tables of a full rebuild."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tallyhouse import jobs
from tallyhouse.plans import pipeline, refresh
from tallyhouse.plans.layout import Layout
from tallyhouse.plans.refresh import RefreshStore, refresh_from_deliveries, refresh_incrementally
from tallyhouse.schemas import SALES_RAW
from tallyhouse.sources.tables import read_table
from tests.fixtures import PRODUCTS, products_df, sales_df

LOAD = {"_row_id", "_loaded_at", "_silver_loaded_at", "_bronze_loaded_at"}
TABLES = [
    ("bronze", pipeline.BRONZE_SALES), ("bronze", pipeline.BRONZE_PRODUCTS), ("silver", pipeline.SILVER_PRODUCTS),
    ("silver", pipeline.SILVER_SALES), ("silver", pipeline.SILVER_ENRICHED), *(("gold", m) for m in pipeline.GOLD_MARTS),
]


def assert_same_tables(spark, store, raw, products, root):
    layout = Layout(root)
    pipeline.refresh_all(spark, raw, products, layout)
    for layer, name in TABLES:
        full, own = read_table(spark, layout.path(layer, name)), store.table(name)
        columns = [c for c in full.columns if c not in LOAD]
        assert set(own.columns) == set(full.columns), name
        full, own = full.select(columns), own.select(columns)
        assert [f.dataType for f in own.schema] == [f.dataType for f in full.schema], name
        assert own.exceptAll(full).isEmpty() and full.exceptAll(own).isEmpty(), name


@pytest.mark.parametrize("data_set, runs", [("sf0.001", 4), ("odd", 2)])
def test_any_grouping_equals_a_rebuild(spark, data_root, scratch, data_set, runs, monkeypatch):
    monkeypatch.setattr(refresh, "MOST_VERSIONS", 2)
    folder = os.path.join(data_root, data_set)
    raw, products, log = (read(spark, folder) for read in (jobs.raw_sales, jobs.raw_products, jobs.landed_log))
    store = refresh_incrementally(spark, raw, products, log, f"{scratch}/store", runs)
    assert_same_tables(spark, store, raw, products, f"{scratch}/full")
    ids = store.table(pipeline.BRONZE_SALES).select("_row_id")
    assert ids.distinct().count() == ids.count() == store.ledger().groupBy().sum("new_lines").first()[0]
    before = store.versions()
    refresh_incrementally(spark, raw, products, log, f"{scratch}/store", runs)
    assert store.versions() == before


def test_ledger_interruption_late_lines_and_changed_products(spark, scratch, monkeypatch):
    at = lambda day: dt.datetime(2024, 3, day)
    deliver = lambda *rows: spark.createDataFrame(rows, "source_file string, landed_at timestamp")
    first, late = sales_df(spark), sales_df(spark, [("2023-01-01", "SKU0001", "online", "Halvoy", "card", "0", "1", "500")] * 2, "web1/sales_20240301.csv")
    store, products = RefreshStore(spark, f"{scratch}/store"), products_df(spark)
    refresh_from_deliveries(store, first, products, deliver(("pos01/sales_20230101.csv", at(1)), ("pos01/sales_20230101.csv", at(2)), ("gone.csv", at(1))))
    rows = {(r.source_file, r.landed_at.day): tuple(r)[2:] for r in store.ledger().collect()}
    assert rows == {("pos01/sales_20230101.csv", 1): (12, 2, 7), ("pos01/sales_20230101.csv", 2): (0, 0, 0), ("gone.csv", 1): (0, 0, 0)}

    both, new = first.unionByName(late), deliver(("web1/sales_20240301.csv", at(3)), ("pos01/sales_20230101.csv", at(4)))
    with monkeypatch.context() as broken:
        broken.setattr(RefreshStore, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh_from_deliveries(store, both, products, new)
    assert store.table("daily_sales").groupBy().sum("total_transactions").first()[0] == 10
    refresh_from_deliveries(store, both, products, new)
    assert_same_tables(spark, store, both, products, f"{scratch}/full")
    event = store.table("event_return_analysis").filter("is_event_day and city = 'Halvoy'").first()
    assert (event.transactions, str(event.avg_daily_txns)) == (3, "3.00")  # one day, in two deliveries

    changed = products_df(spark, [*PRODUCTS[1:], ("SKU0001", "Charger A2", "2,999")])
    refresh_from_deliveries(store, both, changed, deliver(("gone.csv", at(5))))
    assert_same_tables(spark, store, both, changed, f"{scratch}/full-again")


def test_no_deliveries_at_all(spark, scratch):
    none = spark.createDataFrame([], SALES_RAW)
    log = spark.createDataFrame([], "source_file string, landed_at timestamp")
    store = refresh_incrementally(spark, none, products_df(spark), log, f"{scratch}/store")
    assert store.ledger().isEmpty() and store.table("sku_performance").isEmpty()
