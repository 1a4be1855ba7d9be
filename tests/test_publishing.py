"""Files that fail reconciliation are held back until they pass."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyhouse.plans import pipeline
from tallyhouse.plans.publishing import current_release, holding_path, publish_checked_files
from tallyhouse.schemas import LANDED_FILES
from tallyhouse.sources.tables import read_table
from tests.fixtures import SALES, products_df, sales_df


def test_held_files_are_published_once_they_pass(spark, scratch, monkeypatch):
    good, cut = sales_df(spark), sales_df(spark, SALES[:3], "web1/sales_20230101.csv")
    log = spark.createDataFrame([("pos01/sales_20230101.csv", "pos01", dt.datetime(2024, 1, 1), 12), ("web1/sales_20230101.csv", "web1", dt.datetime(2024, 1, 2), 5)], LANDED_FILES)
    publish = lambda web: {r.source_file[:4]: tuple(r)[1:5] for r in publish_checked_files(spark, good.unionByName(web), products_df(spark), log, scratch).collect()}
    sold = lambda: read_table(spark, current_release(spark, scratch).gold("daily_sales")).groupBy().sum("total_transactions").first()[0]
    assert publish(cut.unionByName(cut)) == {"pos0": ("ok", True, 12, 10), "web1": ("short", False, 3, 3)}
    assert sold() == 10 and read_table(spark, holding_path(current_release(spark, scratch))).count() == 3

    whole = sales_df(spark, SALES[:5], "web1/sales_20230101.csv")
    with monkeypatch.context() as broken:
        broken.setattr(pipeline, "load_gold", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish(whole)
    assert sold() == 10
    assert publish(whole)["web1"] == ("ok", True, 5, 5)
    assert sold() == 15 and read_table(spark, holding_path(current_release(spark, scratch))).isEmpty()
