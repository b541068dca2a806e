"""Every query that ships a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from cartwheel import jobs
from cartwheel.operators import reference_sql, reference_sql_names

from support import duck, duck_rows, scale_dir, spark_rows

NAMES = reference_sql_names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    path = scale_dir(folder)
    df = getattr(jobs, name)(spark, path)
    expected = duck_rows(duck(path), reference_sql(name))
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert got == expected


@pytest.mark.parametrize("name", NAMES)
def test_columns_follow_the_statement(spark, name):
    path = scale_dir("sf0.001")
    df = getattr(jobs, name)(spark, path)
    con = duck(path)
    cols = [d[0] for d in con.execute(reference_sql(name)).description]
    assert df.columns == cols
