"""Layer loads: counts, conservation, repeatability, ids and sinks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.operators.enrich import ENRICHED_COLUMNS
from tallyhouse.plans import checks, incremental, pipeline
from tallyhouse.plans.incremental import merge_daily_sales_in_runs
from tallyhouse.plans.layout import Layout
from tallyhouse.sources.tables import latest_version, read_table
from tests.compare import diff


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "odd")


def _refresh(spark, data_dir, root):
    return pipeline.refresh_all(
        spark, jobs.raw_sales(spark, data_dir), jobs.raw_products(spark, data_dir), Layout(root)
    )


def test_refresh_is_repeatable_and_ids_are_never_reused(spark, data_dir, scratch):
    first = _refresh(spark, data_dir, scratch)
    layout = Layout(scratch)
    ids_first = read_table(spark, layout.bronze("sales_raw")).agg(F.max("_row_id")).first()[0]
    marts_first = {n: read_table(spark, layout.gold(n)).collect() for n in pipeline.GOLD_MARTS}
    second = _refresh(spark, data_dir, scratch)
    assert [e[:3] for e in first.entries] == [e[:3] for e in second.entries]
    bronze = read_table(spark, layout.bronze("sales_raw"))
    assert bronze.agg(F.min("_row_id")).first()[0] > ids_first
    assert bronze.select("_row_id").distinct().count() == bronze.count()
    for n in pipeline.GOLD_MARTS:
        assert not diff(read_table(spark, layout.gold(n)).collect(), marts_first[n])
    assert len(first.entries) == 9


def test_layers_reconcile(spark, data_dir):
    table = jobs.layer_reconciliation(spark, data_dir)
    assert table.count() == 7
    assert all(r.passed for r in table.collect())


def test_reconciliation_fails_on_a_broken_mart(spark, data_dir):
    enriched = jobs.enrich_sales(spark, data_dir)
    marts = pipeline.build_marts(enriched)
    marts["daily_sales"] = marts["daily_sales"].limit(3)
    lines = jobs.raw_sales(spark, data_dir).dropDuplicates(["source_file", "line_no"])
    with pytest.raises(checks.ReconciliationError):
        checks.layer_reconciliation(
            spark, lines, jobs.clean_sales(spark, data_dir), jobs.rejected_sales(spark, data_dir),
            jobs.raw_products(spark, data_dir), enriched, marts,
        )


def test_input_partitioning_changes_nothing(spark, data_dir):
    from tallyhouse.operators.cleaning import clean_products, clean_sales
    from tallyhouse.operators.enrich import enrich_sales
    from tallyhouse.operators.marts import daily_sales

    products = clean_products(jobs.raw_products(spark, data_dir))
    raw = jobs.raw_sales(spark, data_dir)
    a = daily_sales(enrich_sales(clean_sales(raw), products)).collect()
    b = daily_sales(enrich_sales(clean_sales(raw.repartition(13).orderBy(F.rand(7))), products)).collect()
    assert not diff(a, b)


def test_export_reads_back_unchanged(spark, data_dir, scratch):
    marts = pipeline.build_marts(jobs.enrich_sales(spark, data_dir))
    out = {r.mart: (r.rows, r.columns) for r in checks.export_marts(spark, marts, scratch).collect()}
    assert out["city_performance"] == (marts["city_performance"].count(), 13)
    version = latest_version(spark, os.path.join(scratch, "daily_sales"))
    folder = version.removeprefix("file:")
    with open(next(
        os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".csv")
    ), encoding="utf-8") as fh:
        assert fh.readline().strip().split(",")[:3] == ["sale_date", "sale_year", "sale_month"]


def test_incremental_merge_equals_rebuild_and_reruns_are_no_ops(spark, data_dir, scratch):
    raw, products = jobs.raw_sales(spark, data_dir), jobs.raw_products(spark, data_dir)
    landed = jobs.landed_log(spark, data_dir)
    merged = merge_daily_sales_in_runs(spark, raw, products, landed, scratch, runs=3)
    rebuilt = jobs.daily_sales(spark, data_dir).select(*merged.columns)
    assert not diff(merged.collect(), rebuilt.collect())
    again = merge_daily_sales_in_runs(spark, raw, products, landed, scratch, runs=2)
    assert not diff(again.collect(), rebuilt.collect())


def test_partitioned_write_keeps_every_row(spark, data_dir, scratch):
    enriched = jobs.enrich_sales(spark, data_dir)
    path = os.path.join(scratch, "enriched")
    checks.partitioned_enriched_write(spark, enriched, path)
    back = read_table(spark, path).select(*ENRICHED_COLUMNS)
    assert not diff(back.collect(), enriched.collect())


def test_a_failed_layer_raises_and_leaves_later_layers_unwritten(spark, scratch):
    from tests.fixtures import products_df, sales_df

    # Made-up product list with a price that is not a number.
    bad_products = products_df(spark, [("SKU0001", "Charger A", "2,4x9")])
    layout = Layout(scratch)
    with pytest.raises(Exception):
        pipeline.refresh_all(spark, sales_df(spark), bad_products, layout)
    assert read_table(spark, layout.bronze("sku_details_raw")).count() == 1
    for name in pipeline.GOLD_MARTS:
        with pytest.raises(FileNotFoundError):
            read_table(spark, layout.gold(name))


def test_a_failed_mart_leaves_every_mart_as_it_was(spark, data_dir, scratch, monkeypatch):
    _refresh(spark, data_dir, scratch)
    layout, build = Layout(scratch), pipeline.build_marts
    before = {n: latest_version(spark, layout.gold(n)) for n in pipeline.GOLD_MARTS}

    def with_a_failing_mart(enriched):
        marts = build(enriched)
        failing = marts["city_performance"].withColumn("city", F.raise_error(F.lit("made to fail")).cast("string"))
        return marts | {"city_performance": failing}

    monkeypatch.setattr(pipeline, "build_marts", with_a_failing_mart)
    with pytest.raises(Exception, match="made to fail"):
        pipeline.load_gold(spark, layout)
    assert {n: latest_version(spark, layout.gold(n)) for n in pipeline.GOLD_MARTS} == before


def test_a_later_merge_reads_only_new_deliveries(spark, data_dir, scratch, monkeypatch):
    raw, products = jobs.raw_sales(spark, data_dir), jobs.raw_products(spark, data_dir)
    landed = jobs.landed_log(spark, data_dir)
    oldest = landed.agg(F.min_by("source_file", "landed_at")).first()[0]
    others = ~F.col("source_file").eqNullSafe(oldest)
    merge_daily_sales_in_runs(spark, raw.filter(others), products, landed.filter(others), scratch, runs=1)

    read, merge = set(), incremental.merge_lines

    def noting_files(spark, lines, products, store, deliveries=None):
        if deliveries is not None:
            read.update(r[0] for r in lines.select("source_file").distinct().collect())
        return merge(spark, lines, products, store, deliveries)

    monkeypatch.setattr(incremental, "merge_lines", noting_files)
    merged = merge_daily_sales_in_runs(spark, raw, products, landed, scratch, runs=1)
    assert read == {oldest}
    assert not diff(merged.collect(), jobs.daily_sales(spark, data_dir).select(*merged.columns).collect())
