"""Host-level measures: portfolio size, ratings, tenure and review totals.

Property managers own many listings, so a few hosts are hot keys. Every
aggregate here is a built-in with a partial step, and the tenure measures
use exact integer sums instead of per-group Python, so no host's rows are
ever gathered in one place.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.functions.dates import as_of_date, day_number
from stay_analytics.functions.prices import price_number
from stay_analytics.functions.python_forms import days_between_udf
from stay_analytics.operators.sql_snippets import PRICE_NUM_SQL


def host_count(listings: DataFrame) -> DataFrame:
    """One row: exact number of distinct non-NULL hosts."""
    return listings.agg(F.count_distinct("host_id").alias("host_count"))


HOST_COUNT_SQL = "SELECT count(DISTINCT host_id) AS host_count FROM listings"


def host_stats(listings: DataFrame) -> DataFrame:
    """Distinct listings and mean rating per host, most listings first.

    The NULL host is a group. The mean counts every snapshot row. Rows are
    first reduced to one per (host, listing) carrying partial rating sums,
    then to one per host, which keeps both shuffles small.
    """
    per_listing = listings.groupBy("host_id", "id").agg(
        F.sum("review_scores_rating").alias("rating_sum"),
        F.count("review_scores_rating").alias("rating_n"),
    )
    per_host = per_listing.groupBy("host_id").agg(
        F.count("id").alias("total_listings"),
        F.try_divide(F.sum("rating_sum"), F.sum("rating_n")).alias("avg_review_score"),
    )
    return per_host.orderBy(
        F.col("total_listings").desc(), F.col("host_id").asc_nulls_first()
    )


HOST_STATS_SQL = """
SELECT host_id, count(DISTINCT id) AS total_listings, avg(review_scores_rating) AS avg_review_score
FROM listings GROUP BY host_id ORDER BY total_listings DESC, host_id ASC NULLS FIRST
"""


def _tenure_sums(listings: DataFrame, keep_null_host: bool, method: str = "native") -> DataFrame:
    """Per host: count, sum and minimum of first-review day numbers.

    ``method="pandas"`` computes the day numbers in a pandas UDF; the sums
    stay Spark aggregates either way, so no host's rows are gathered.
    """
    dated = listings.where(F.col("first_review").isNotNull())
    if not keep_null_host:
        dated = dated.where(F.col("host_id").isNotNull())
    if method == "pandas":
        day = days_between_udf(F.lit(_dt.date(1970, 1, 1)), F.col("first_review"))
    elif method == "native":
        day = day_number("first_review")
    else:
        raise ValueError(f"unknown method {method!r}")
    return dated.select("host_id", day.alias("_day")).groupBy("host_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_day").alias("_sum_day"),
        F.min("_day").alias("_min_day"),
    )


def _age_expr(as_of: _dt.date | str | None):
    # mean(as_of - d) == (n * as_of - sum(d)) / n, exact in integers.
    ref = day_number(as_of_date(as_of))
    return (F.col("_n") * ref - F.col("_sum_day")) / F.col("_n")


def _spread_expr():
    # mean(d - min(d)) == (sum(d) - n * min(d)) / n, exact in integers.
    return (F.col("_sum_day") - F.col("_n") * F.col("_min_day")) / F.col("_n")


def host_listing_age(
    listings: DataFrame, as_of: _dt.date | str | None = None, method: str = "native"
) -> DataFrame:
    """Mean whole calendar days from each row's first review to ``as_of``, per host.

    ``as_of`` defaults to the current date; a first review after it gives a
    negative age. The NULL host is a group.
    """
    return _tenure_sums(listings, keep_null_host=True, method=method).select(
        "host_id", _age_expr(as_of).alias("average_listing_age_days")
    )


HOST_LISTING_AGE_SQL = """
SELECT host_id, avg(date_diff('day', first_review, DATE '2026-01-01')) AS average_listing_age_days
FROM listings WHERE first_review IS NOT NULL GROUP BY host_id
"""


def host_listing_spread(listings: DataFrame, method: str = "native") -> DataFrame:
    """Mean days from the host's earliest first review to each row's, per host.

    The earliest row contributes 0, so a host with one dated row gets 0.0.
    This is a mean offset, not a range or a standard deviation.
    """
    return _tenure_sums(listings, keep_null_host=True, method=method).select(
        "host_id", _spread_expr().alias("average_listing_spread_days")
    )


HOST_LISTING_SPREAD_SQL = """
SELECT host_id, avg(date_diff('day', mn, first_review)) AS average_listing_spread_days
FROM (SELECT host_id, first_review, min(first_review) OVER (PARTITION BY host_id) AS mn
      FROM listings WHERE first_review IS NOT NULL)
GROUP BY host_id
"""


def host_tenure(listings: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Listing age and spread of every known host, oldest portfolios first.

    Both measures come from one aggregate (count, sum and minimum of day
    numbers), so the plan has a single shuffle before the sort and no join.
    """
    return (
        _tenure_sums(listings, keep_null_host=False)
        .select(
            "host_id",
            _age_expr(as_of).alias("average_listing_age_days"),
            _spread_expr().alias("average_listing_spread_days"),
        )
        .orderBy(F.col("average_listing_age_days").desc(), F.col("host_id").asc())
    )


HOST_TENURE_SQL = """
SELECT host_id,
       avg(date_diff('day', first_review, DATE '2026-01-01')) AS average_listing_age_days,
       avg(date_diff('day', mn, first_review)) AS average_listing_spread_days
FROM (SELECT host_id, first_review, min(first_review) OVER (PARTITION BY host_id) AS mn
      FROM listings WHERE first_review IS NOT NULL AND host_id IS NOT NULL)
GROUP BY host_id ORDER BY average_listing_age_days DESC, host_id ASC
"""


def host_portfolio(listings: DataFrame) -> DataFrame:
    """Distinct listings and neighbourhoods, and mean numeric price, per known host."""
    known = listings.where(F.col("host_id").isNotNull()).select(
        "host_id", "id", "neighbourhood_cleansed", price_number("price").alias("price_num")
    )
    return known.groupBy("host_id").agg(
        F.count_distinct("id").alias("listing_count"),
        F.count_distinct("neighbourhood_cleansed").alias("neighbourhood_count"),
        F.avg("price_num").alias("avg_price"),
    )


HOST_PORTFOLIO_SQL = f"""
SELECT host_id, count(DISTINCT id) AS listing_count,
       count(DISTINCT neighbourhood_cleansed) AS neighbourhood_count, avg(price_num) AS avg_price
FROM (SELECT host_id, id, neighbourhood_cleansed, {PRICE_NUM_SQL} AS price_num FROM listings)
WHERE host_id IS NOT NULL GROUP BY host_id
"""


def host_review_totals(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Distinct review ids and reviewed listing ids per known host.

    A listing id belongs to every non-NULL host found on any of its rows.
    Reviews are reduced to distinct (listing, review) keys before the join,
    and hosts without reviews come back with zeros. The review keys meet the
    owners in an inner join, where adaptive execution can split a listing
    holding a large share of all reviews; in a left outer join that side
    could not be split, so hosts without reviews are added afterwards from
    the (small) per-host result instead.
    """
    owners = (
        listings.where(F.col("host_id").isNotNull())
        .select(F.col("id").alias("listing_id"), "host_id")
        .distinct()
    )
    review_keys = (
        reviews.where(F.col("listing_id").isNotNull())
        .select("listing_id", F.col("id").alias("review_id"))
        .distinct()
    )
    per_host = (
        owners.join(review_keys, "listing_id").groupBy("host_id").agg(F.count_distinct("review_id").alias("review_count"))
    )
    # Counted apart: a second distinct count in one aggregate would double the joined rows.
    reviewed = reviews.select("listing_id").distinct()
    listings_per_host = (
        owners.join(reviewed.withColumn("_reviewed", F.lit(1)), "listing_id", "left")
        .groupBy("host_id")
        .agg(F.count("_reviewed").alias("reviewed_listings"))
    )
    return listings_per_host.join(per_host, "host_id", "left").select(
        "host_id",
        F.coalesce("review_count", F.lit(0)).alias("review_count"),
        "reviewed_listings",
    )


HOST_REVIEW_TOTALS_SQL = """
WITH owners AS (SELECT DISTINCT id AS listing_id, host_id FROM listings WHERE host_id IS NOT NULL)
SELECT o.host_id, count(DISTINCT r.id) AS review_count, count(DISTINCT r.listing_id) AS reviewed_listings
FROM owners o LEFT JOIN reviews r ON r.listing_id = o.listing_id
GROUP BY o.host_id
"""
