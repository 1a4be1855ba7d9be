"""Results stay exact when one city and one file hold most of the sales."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.operators.sql import reference_sql
from tests.compare import diff, duck_connection

QUERIES = [
    "daily_sales",
    "city_ranking",
    "city_performance",
    "event_return_analysis",
    "payment_mix_by_city",
    "profile_raw",
    "file_reconciliation",
]


@pytest.fixture(scope="module")
def skewed_dir(spark, data_root, tmp_path_factory):
    """A copy of the small tables where two extra copies of every line are
    re-keyed into one file and moved to one city (made-up skew for the test)."""
    source = os.path.join(data_root, "sf0.001")
    out = str(tmp_path_factory.mktemp("skewed"))
    raw = spark.read.parquet(f"{source}/sales_raw.parquet")
    hot_file = raw.select(F.min("source_file")).first()[0]
    copies = [raw] + [
        raw.withColumns(
            {
                "source_file": F.lit(hot_file),
                "line_no": F.col("line_no") + F.lit(10_000_000 * k) + F.hash("source_file") % 1000 * 10_000,
                "city": F.lit("Kelmira"),
            }
        )
        for k in (1, 2)
    ]
    skewed = copies[0].unionByName(copies[1]).unionByName(copies[2])
    skewed.repartition(4).write.parquet(f"{out}/sales_raw.parquet")
    for t in ("sku_raw", "landed_files"):
        spark.read.parquet(f"{source}/{t}.parquet").write.parquet(f"{out}/{t}.parquet")
    return out


@pytest.mark.parametrize("name", QUERIES)
def test_hot_city_and_file(spark, skewed_dir, name):
    con = duck_connection(skewed_dir)
    share = con.execute(
        "SELECT avg(CASE WHEN city = 'Kelmira' THEN 1.0 ELSE 0 END) FROM sales_raw"
    ).fetchall()[0][0]
    assert share > 1 / 3
    got = getattr(jobs, name)(spark, skewed_dir).collect()
    problem = diff(got, con.execute(reference_sql(name)).fetchall())
    assert not problem, problem
