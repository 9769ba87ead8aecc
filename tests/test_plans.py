"""Plan shape: no Python workers, pushed filters, pruned columns, top-k and fused aggregates."""

from __future__ import annotations

import pytest

from stay_analytics.plans import jobs


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NATIVE_JOBS = [
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
    and name not in ("listing_price_model",)
    and not name.endswith("_udf")
]


@pytest.mark.parametrize("name", NATIVE_JOBS)
def test_no_python_worker_in_plan(spark, sf001_dir, name):
    plan = physical(getattr(jobs, name)(spark, sf001_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "AggregateInPandas"):
        assert node not in plan, f"{name} runs Python: {node}"


@pytest.mark.parametrize(
    "name",
    ["top_neighbourhoods", "most_reviewed_listings", "longest_reviews", "top_reviewers",
     "top_sentiment", "longest_reviews_sql"],
)
def test_rankings_use_top_k(spark, sf001_dir, name):
    assert "TakeOrderedAndProject" in physical(getattr(jobs, name)(spark, sf001_dir))


def test_year_filter_reaches_the_scan(spark, sf001_dir):
    plan = physical(jobs.first_reviewed_in_year(spark, sf001_dir))
    assert "PushedFilters: [IsNotNull(first_review), GreaterThanOrEqual(first_review" in plan


def test_projection_is_pruned(spark, sf001_dir):
    plan = physical(jobs.picture_urls(spark, sf001_dir))
    assert "ReadSchema: struct<picture_url:string>" in plan


def test_host_tenure_is_one_aggregate(spark, sf001_dir):
    plan = physical(jobs.host_tenure(spark, sf001_dir))
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_rankings_filter_listings_by_broadcast_top_ids(spark, sf001_dir):
    plan = physical(jobs.most_reviewed_listings(spark, sf001_dir))
    assert "LeftSemi" in plan
    required = [ln for ln in plan.splitlines() if "Exchange hashpartitioning(" in ln and "ENSURE_REQUIREMENTS" in ln]
    assert required and all("hashpartitioning(listing_id" in ln for ln in required)


def test_review_summaries_aggregate_before_the_join(spark, sf001_dir):
    plan = physical(jobs.sentiment_by_name(spark, sf001_dir))
    join_at = plan.index("Join")
    assert "partial_sum" in plan[join_at:], "reviews should be aggregated below the join"
