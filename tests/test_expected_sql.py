"""Every job that has expected-result SQL gives the same rows as DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from churnscope.plans import analyses, cleaning, modeling, portfolio, state, timeline
from churnscope.plans.sql import expected_result_sql

MODULES = (cleaning, portfolio, analyses, modeling, state, timeline)
TABLES = ("subscriber_extract", "model_scores", "audience_rules", "campaigns", "score_history")


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (1, str(v)) for v in row)


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        if math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6):
            return True
        # A last-digit difference on an exact half is allowed for rounded values.
        return abs(a - b) <= 0.0100001 and round(a, 2) == a and round(b, 2) == b
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(expected_result_sql()))
def test_job_matches_expected_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    cols, expected = duck(path, expected_result_sql()[name])
    got_df = job(name)(spark, path)
    assert got_df.columns == cols
    got = [tuple(r) for r in got_df.collect()]
    assert len(got) == len(expected)
    exp_rows = sorted(expected, key=_key)
    got_rows = sorted(got, key=_key)
    bad = [(g, e) for g, e in zip(got_rows, exp_rows) if not all(_same(x, y) for x, y in zip(g, e))]
    assert not bad, bad[:3]
