"""Every query with a SQL statement equals that statement run by DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from shopfloor.compare import diff, duckdb_views
from shopfloor.oracles import ORACLES
from shopfloor.plans import queries as Q

BATCH = sorted(name for name in ORACLES if hasattr(Q, name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", BATCH)
def test_query_equals_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    con = duckdb_views(path)
    result = getattr(Q, name)(spark, path)
    res = con.execute(ORACLES[name])
    assert [d[0] for d in res.description] == result.columns
    problems = diff([tuple(r) for r in result.collect()], res.fetchall())
    assert not problems, problems
