"""The physical plans have the intended shape."""

from __future__ import annotations

import os

import pytest

from tallyhouse import jobs
from tallyhouse.plans.checks import partitioned_enriched_write
from tallyhouse.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_enrichment_broadcasts_the_product_list(spark, data_dir):
    plan = _plan(jobs.enrich_sales(spark, data_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_landed_lines_shuffle_once_before_the_mart(spark, data_dir):
    plan = _plan(jobs.daily_sales(spark, data_dir))
    assert plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize(
    "name",
    ["daily_sales", "sku_performance", "city_performance", "event_return_analysis", "city_ranking",
     "revenue_cube", "annual_kpis", "payment_mix_by_city"],
)
def test_no_python_in_core_queries(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_windows_run_on_aggregated_rows(spark, data_dir):
    plan = _plan(jobs.sku_performance(spark, data_dir))
    window_at = plan.index("Window")
    assert "HashAggregate" in plan[window_at:]


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.payment_by_city(spark, data_dir))
    scan = [line for line in plan.splitlines() if "sales_raw" in line and "FileScan" in line][0]
    assert "city" in scan and "payment_method" in scan
    assert "event_flag" not in scan


def test_year_filter_reads_one_partition(spark, data_dir, scratch):
    path = os.path.join(scratch, "enriched")
    per_year = {r.sale_year: r.rows for r in partitioned_enriched_write(spark, jobs.enrich_sales(spark, data_dir), path).collect()}
    filtered = read_table(spark, path).filter("sale_year = 2024")
    plan = _plan(filtered)
    assert "PartitionFilters: [isnotnull(sale_year" in plan
    assert filtered.count() == per_year[2024]
    assert sum(per_year.values()) == jobs.enrich_sales(spark, data_dir).count()


@pytest.mark.parametrize(
    "name", ["daily_sales", "sku_performance", "event_return_analysis", "city_ranking", "revenue_cube"]
)
def test_marts_aggregate_before_shuffling(spark, data_dir, name):
    """Each mart's shuffle carries partial aggregates, so a hot key (one city
    or product with a large share of sales) is combined in every task first."""
    plan = _plan(getattr(jobs, name)(spark, data_dir))
    blocks = plan.split("Exchange hashpartitioning")
    for block in blocks[1:]:
        head = block.split("\n", 3)
        assert any("partial_" in part or "HashAggregate" in part or "SortAggregate" in part
                   or "ObjectHashAggregate" in part or "Repartition" in part or "REPARTITION_BY_COL" in part
                   for part in head)
