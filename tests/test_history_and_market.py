"""Listing history, reviews joined to their day's listing, and neighbourhood markets on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math

from stay_analytics.operators.history import listing_versions, merge_versions, review_listing_as_of
from stay_analytics.operators.market import neighbourhood_market_report, neighbourhood_review_terms

LISTING = (
    "id bigint, last_scraped timestamp, name string, host_id bigint, neighbourhood_cleansed string, "
    "room_type string, accommodates int, bathrooms double, bedrooms int, price string, minimum_nights int, "
    "reviews_per_month double, review_scores_rating double"
)
REVIEW = "id bigint, listing_id bigint, date date, comments string, scraped_at timestamp"


def day(n, hour=0):
    return dt.datetime(2025, 1, n, hour)


def listing(id, n, price="$10", host=1, place="A", room="Private room", nights=1, per_month=None, hour=0):
    return (id, day(n, hour), "x", host, place, room, 2, 1.0, None, price, nights, per_month, 4.5)


def periods(history):
    rows = history.select("id", "valid_from", "valid_to", "snapshot_count", "price").collect()
    return sorted((r[0], r[1].day, r[2] and r[2].day, r[3], r[4]) for r in rows)


def test_versions_and_a_late_snapshot_that_splits_one(spark):
    rows = [listing(1, 1), listing(1, 3), listing(1, 3), listing(1, 5, "$20"), listing(1, 7), listing(2, 1, None),
            listing(2, 2, None)]
    history = listing_versions(spark.createDataFrame(rows, LISTING))
    assert periods(history) == [(1, 1, 5, 2, "$10"), (1, 5, 7, 1, "$20"), (1, 7, None, 1, "$10"), (2, 1, None, 2, None)]
    late = [listing(1, 2, "$15"), listing(1, 6, "$20"), listing(1, 7), listing(3, 1)]
    merged = merge_versions(history, spark.createDataFrame(late, LISTING))
    assert periods(merged) == [
        (1, 1, 2, 1, "$10"), (1, 2, 3, 1, "$15"), (1, 3, 5, 1, "$10"), (1, 5, 7, 2, "$20"), (1, 7, None, 1, "$10"),
        (2, 1, None, 2, None), (3, 1, None, 1, "$10"),
    ]


def test_a_review_takes_the_last_snapshot_up_to_its_own_day(spark):
    listings = [listing(1, 2, "$10", hour=3), listing(1, 2, "$12", hour=22), listing(1, 5, None)]
    reviews = [(i, where, dt.date(2025, 1, n), "", day(9)) for i, where, n in
               [(1, 1, 1), (2, 1, 2), (3, 1, 4), (4, 1, 6), (5, None, 6), (6, 8, 6)]]
    reviews.append((3, 7, dt.date(2025, 1, 4), "", day(8)))  # an earlier capture
    got = review_listing_as_of(spark.createDataFrame(reviews, REVIEW), spark.createDataFrame(listings, LISTING))
    assert {r.id: (r.listing_id, r.snapshot_at, r.price_num) for r in got.collect()} == {
        1: (1, None, None), 2: (1, day(2, 22), 12.0), 3: (1, day(2, 22), 12.0), 4: (1, day(5), None),
        5: (None, None, None), 6: (8, None, None),
    }
    assert got.count() == 6


def test_market_report(spark):
    rows = [
        listing(1, 1, "$999", room="Entire home/apt"),  # replaced by the next
        listing(1, 2, "$100", room="Entire home/apt", per_month=1.0),
        listing(2, 1, "$50", host=2, nights=10, per_month=2.0),
        listing(3, 1, "n/a", host=None, per_month=1.0),
        listing(4, 1, "$70", host=None),
        listing(5, 1, None, host=1, place=None),
    ]
    got = {r[0]: tuple(r)[1:] for r in neighbourhood_market_report(spark.createDataFrame(rows, LISTING)).collect()}
    # Nights: 24 * 3 = 72, min(48 * 10, 255) = 255, 72 and 0.
    assert got == {"A": (4, 0.25, 0.25, 70.0, 399.0, 72 * 100.0 + 255 * 50), None: (1, 0.0, 1.0, None, 0.0, 0.0)}


def test_review_terms(spark):
    listings = spark.createDataFrame([listing(1, 1), listing(2, 1, place="B"), listing(3, 1, place=None)], LISTING)
    texts = [(1, "Beach beach, nice"), (1, "the BEACH"), (2, "nice"), (2, "nice hill"), (3, "beach"), (1, None)]
    reviews = [(i, where, dt.date(2025, 1, 1), text, day(1)) for i, (where, text) in enumerate(texts)]
    got = neighbourhood_review_terms(spark.createDataFrame(reviews, REVIEW), listings, min_reviews=2).collect()
    assert sorted(tuple(r) for r in got) == [
        ("A", 1, "beach", 2, 1.0), ("B", 1, "nice", 2, round(0.5 / math.sqrt(1.5), 6)),
    ]
