"""Estimates stay within their stated error against brute-force exact answers."""

from __future__ import annotations

import duckdb
import pytest

from stay_analytics.operators import approximate
from stay_analytics.operators.sql_snippets import PRICE_NUM_SQL
from stay_analytics.sources.tables import read_listings, read_reviews


@pytest.fixture(params=["sf001_dir", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def q(sql):
    return duckdb.sql(sql).fetchall()


def test_host_count(spark, base):
    est = approximate.approx_host_count(read_listings(spark, base)).first()[0]
    exact = q(f"select count(distinct host_id) from '{base}/listings.parquet'")[0][0]
    assert abs(est - exact) <= 0.05 * exact


def _rank_ok(values, p, v):
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)


def test_price_quantiles(spark, base):
    values = sorted(
        r[0] for r in q(f"select {PRICE_NUM_SQL} from '{base}/listings.parquet'") if r[0] is not None
    )
    for p, v in approximate.approx_price_quantiles(read_listings(spark, base)).collect():
        assert _rank_ok(values, p, v), (p, v)


def test_neighbourhood_median(spark, base):
    rows = q(f"select neighbourhood_cleansed, {PRICE_NUM_SQL} from '{base}/listings.parquet'")
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    got = approximate.approx_neighbourhood_median_price(read_listings(spark, base)).collect()
    assert len(got) == len(groups)
    for k, n, med in got:
        vals = sorted(groups[k])
        assert n == len(vals) and _rank_ok(vals, 0.5, med)


def test_reviewers_per_listing(spark, base):
    exact = dict(
        (lid, (rows, revs))
        for lid, rows, revs in q(
            f"select listing_id, count(*), count(distinct reviewer_id) from '{base}/reviews.parquet' "
            "where listing_id is not null group by 1"
        )
    )
    got = approximate.approx_reviewers_per_listing(read_reviews(spark, base)).collect()
    assert len(got) == len(exact)
    for lid, rows, est in got:
        e_rows, e_revs = exact[lid]
        assert rows == e_rows and est <= rows and abs(est - e_revs) <= 0.05 * e_revs


def test_heavy_hitters(spark, base):
    counts = q(f"select listing_id, count(*) from '{base}/reviews.parquet' group by 1")
    total = sum(c for _, c in counts)
    got = {lid: est for lid, est in approximate.approx_review_heavy_hitters(read_reviews(spark, base)).collect()}
    exact = dict(counts)
    for lid, c in counts:
        if c >= 0.01 * total:
            assert lid in got
        if c < 0.009 * total:
            assert lid not in got
    for lid, est in got.items():
        assert abs(est - exact[lid]) <= 0.001 * total
