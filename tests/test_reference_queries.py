"""Every job with reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import os

import pytest

from tallyhouse import jobs
from tallyhouse.operators.sql import available, reference_sql
from tests.compare import diff, duck_connection

SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {s: duck_connection(os.path.join(data_root, s)) for s in SETS}


@pytest.mark.parametrize("data_set", SETS)
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_root, connections, name, data_set):
    data_dir = os.path.join(data_root, data_set)
    result = getattr(jobs, name)(spark, data_dir)
    expected = connections[data_set].execute(reference_sql(name))
    assert result.columns == [c[0] for c in expected.description]
    problem = diff(result.collect(), expected.fetchall())
    assert not problem, problem
