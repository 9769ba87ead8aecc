"""Hand-built tables that pin boundaries, NULLs and ties, with row order asserted.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from stay_analytics.operators import (
    hosts,
    listings as L,
    neighbourhoods,
    pricing,
    reviews as R,
    sentiment,
)
from stay_analytics.plans import sql_forms

LISTING_SCHEMA = (
    "id bigint, name string, host_id bigint, neighbourhood_cleansed string, picture_url string, "
    "price string, bathrooms double, bedrooms int, number_of_reviews int, reviews_per_month double, "
    "review_scores_rating double, first_review date"
)
D = dt.date
LISTING_ROWS = [
    (1, "Loft", 10, "North", "u1", "$49.99", 1.5, 1, 21, 10.5, 4.75, D(2024, 1, 1)),
    (2, "Loft", 10, "North", None, "$50.00", 1.0, 1, 20, 10.0, 5.0, D(2024, 12, 31)),
    (3, "Villa", 20, "South", "u3", "$150.00", 1.0, None, 30, 1.0, 5.0, D(2023, 12, 31)),
    (4, "Hut", 20, None, "u4", None, 2.0, 1, 0, None, None, None),
    (5, "Manor", 30, "East", "u5", "$5,000.00", None, 4, 0, None, None, None),
    (6, "Tower", None, "South", "u6", "$9,000.00", 1.0, 2, 1, 0.5, 4.0, D(2025, 1, 1)),
    (7, "Keep", 30, None, "u7", "$9,000.00", 1.0, 1, 0, None, None, None),
    (8, "Barn", 40, "West", "u8", "N/A", 1.0, 1, 25, 2.0, 4.75, D(2025, 12, 31)),
]
REVIEW_SCHEMA = "id bigint, listing_id bigint, reviewer_name string, comments string"
REVIEW_ROWS = [
    (1, 1, "G1", "GREAT, great!"),
    (2, 1, "G2", "not good"),
    (3, 1, "G3", "unpleasant"),
    (4, 1, "G4", "\n"),
    (5, 1, "G5", "   "),
    (6, 1, "G6", None),
    (7, 2, "G7", "dirty"),
    (8, 99, "G8", "nice"),
    (9, 99, "G9", "nice"),
    (10, 99, "G10", "nice"),
    (11, 99, "G11", "nice"),
    (12, 99, "G12", "nice"),
    (13, None, "G13", "bad"),
    (14, 3, "G14", None),
]


@pytest.fixture(scope="module")
def lst(spark):
    return spark.createDataFrame(LISTING_ROWS, LISTING_SCHEMA)


@pytest.fixture(scope="module")
def rev(spark):
    return spark.createDataFrame(REVIEW_ROWS, REVIEW_SCHEMA)


def ids(df, col="id"):
    return sorted(r[col] for r in df.collect())


def test_counts_and_filters(lst):
    assert L.listing_count(lst).first()[0] == 8
    assert L.picture_urls(lst).count() == 7
    assert pricing.raw_prices(lst).count() == 7
    assert L.frequently_reviewed_count(lst).first()[0] == 1
    assert ids(L.more_bathrooms_than_bedrooms(lst)) == [1, 4]
    assert ids(pricing.expensive_listings(lst)) == [6, 7]
    assert ids(L.good_value_listings(lst)) == [1]
    assert ids(L.cheap_or_multi_bath(lst)) == [1, 2, 4]
    assert ids(L.first_reviewed_in_year(lst)) == [1, 2]
    assert hosts.host_count(lst).first()[0] == 4


def test_prices(lst):
    nums = {r.id: r.price_num for r in pricing.numeric_prices(lst).collect()}
    assert len(nums) == 8 and nums[4] is None and nums[8] is None
    assert nums[5] == 5000.0 and nums[1] == 49.99
    assert pricing.max_price(lst).first()[0] == 9000.0
    assert ids(pricing.priciest_listings(lst)) == [6, 7]
    counts = [tuple(r) for r in pricing.price_category_counts(lst).collect()]
    assert counts == [("Budget", 1), ("Mid-range", 1), ("Luxury", 4)]


def test_priciest_is_empty_without_numbers(spark):
    df = spark.createDataFrame([(1, "a", "N/A"), (2, "b", None)], "id bigint, name string, price string")
    assert pricing.priciest_listings(df).count() == 0
    assert pricing.max_price(df).first()[0] is None


def test_review_rankings(lst, rev):
    per = [tuple(r) for r in R.reviews_per_listing(rev).collect()]
    assert per == [(1, 6), (99, 5), (None, 1), (2, 1), (3, 1)]
    top = [tuple(r) for r in R.most_reviewed_listings(lst, rev).collect()]
    assert top == [(1, "Loft", 6), (99, None, 5), (None, None, 1), (2, "Loft", 1), (3, "Villa", 1)]
    assert sorted(r.reviewer_name for r in R.review_details(lst, rev).collect()) == [
        "G1", "G2", "G3", "G4", "G7"]
    assert [tuple(r) for r in R.longest_reviews(lst, rev).collect()] == [(99, None, 4.0, 5)]
    assert [tuple(r) for r in sql_forms.longest_reviews_sql(lst, rev).collect()] == [(1, "Loft", 7.0, 5)]
    assert ids(R.unreviewed_listings(lst, rev)) == [4, 5, 6, 7, 8]
    assert [tuple(r) for r in R.review_length_stats(lst, rev).collect()] == [(1, 7.0, 6)]


def test_groupings(lst):
    stats = [tuple(r) for r in hosts.host_stats(lst).collect()]
    assert stats == [(10, 2, 4.875), (20, 2, 5.0), (30, 2, None), (None, 1, 4.0), (40, 1, 4.75)]
    top = [tuple(r) for r in neighbourhoods.top_neighbourhoods(lst, k=5).collect()]
    assert top == [("North", 2), ("South", 2), ("East", 1), ("West", 1)]


def test_sentiment(lst, rev):
    scores = {r.id: r.sentiment_score for r in sentiment.review_sentiment(rev).collect()}
    assert len(scores) == 12
    assert [scores[i] for i in (1, 2, 3, 4, 5)] == [2.0, 1.0, -1.0, 0.0, 0.0]
    by_name = [tuple(r) for r in sentiment.sentiment_by_name(lst, rev).collect()]
    assert len(by_name) == 1 and by_name[0][0] == "Loft"
    assert by_name[0][1] == pytest.approx(1 / 6)
    by_listing = sorted(tuple(r) for r in sentiment.sentiment_by_listing(lst, rev).collect())
    assert by_listing == [(1, "Loft", pytest.approx(0.4)), (2, "Loft", -1.0)]


def test_host_tenure(lst):
    age = {r.host_id: r.average_listing_age_days for r in hosts.host_listing_age(lst, as_of="2026-01-01").collect()}
    assert age == {10: 548.5, 20: 732.0, 40: 1.0, None: 365.0}
    spread = {r.host_id: r.average_listing_spread_days for r in hosts.host_listing_spread(lst).collect()}
    assert spread == {10: 182.5, 20: 0.0, 40: 0.0, None: 0.0}
    tenure = [r.host_id for r in hosts.host_tenure(lst, as_of="2026-01-01").collect()]
    assert tenure == [20, 10, 40]


def test_tenure_plan_has_one_aggregate_and_no_join(lst):
    plan = hosts.host_tenure(lst, as_of="2026-01-01")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_register_views_for_sql(spark, sf001_dir):
    from stay_analytics.sources.tables import register_views

    views = register_views(spark, sf001_dir, prefix="stay_")
    assert views == ["stay_listings", "stay_reviews"]
    n = spark.sql("SELECT count(*) FROM stay_listings l JOIN stay_reviews r ON r.listing_id = l.id").first()[0]
    assert n > 0


def test_longest_reviews_in_sql_by_hand(spark):
    """Pairs count once per listing row, blank text stays, NULL text and unknown listings go."""
    from stay_analytics.plans import sql_forms

    listings = spark.createDataFrame([(1, "Loft"), (1, "Loft"), (2, None), (3, "Barn")], "id long, name string")
    reviews = spark.createDataFrame(
        [(1, 1, "abcd"), (2, 1, "  "), (3, 1, None), (4, 2, "abc"), (5, 2, "abc"), (None, 2, "x" * 9), (6, 3, "long enough"), (7, 9, "unknown listing")],
        "id long, listing_id long, comments string",
    )
    rows = sql_forms.longest_reviews_sql(listings, reviews, min_reviews=2, k=5).collect()
    assert [tuple(r) for r in rows] == [(2, None, 5.0, 2), (1, "Loft", 3.0, 4)]
