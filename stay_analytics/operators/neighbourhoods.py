"""Per-neighbourhood rankings and summaries.

Neighbourhood names are grouped as exact text: case, spaces and accents
matter, and NULL forms its own group unless a job drops it. A few
neighbourhoods hold most rows; every aggregate here is a built-in with a
map-side partial step, so a hot neighbourhood reaches the shuffle as one
partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.functions.prices import price_band, price_number
from stay_analytics.operators.snapshots import latest_by_key
from stay_analytics.operators.sql_snippets import PRICE_BAND_SQL, PRICE_NUM_SQL


def top_neighbourhoods(listings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` non-NULL neighbourhoods with the most rows; ties by name.

    ``orderBy`` followed by ``limit`` plans as a top-k that keeps ``k`` rows
    per partition instead of sorting every group.
    """
    return (
        listings.where(F.col("neighbourhood_cleansed").isNotNull())
        .groupBy("neighbourhood_cleansed")
        .agg(F.count(F.lit(1)).alias("listings_count"))
        .orderBy(F.col("listings_count").desc(), F.col("neighbourhood_cleansed").asc())
        .limit(k)
    )


TOP_NEIGHBOURHOODS_SQL = """
SELECT neighbourhood_cleansed, count(*) AS listings_count
FROM listings WHERE neighbourhood_cleansed IS NOT NULL
GROUP BY 1 ORDER BY listings_count DESC, neighbourhood_cleansed ASC LIMIT 5
"""


def neighbourhood_price_summary(listings: DataFrame) -> DataFrame:
    """Rows, priced rows, mean and maximum numeric price per neighbourhood."""
    priced = listings.select(
        "neighbourhood_cleansed", price_number("price").alias("price_num")
    )
    return priced.groupBy("neighbourhood_cleansed").agg(
        F.count(F.lit(1)).alias("listings_count"),
        F.count("price_num").alias("priced_count"),
        F.avg("price_num").alias("avg_price"),
        F.max("price_num").alias("max_price"),
    )


NEIGHBOURHOOD_PRICE_SUMMARY_SQL = f"""
SELECT neighbourhood_cleansed, count(*) AS listings_count, count(price_num) AS priced_count,
       avg(price_num) AS avg_price, max(price_num) AS max_price
FROM (SELECT neighbourhood_cleansed, {PRICE_NUM_SQL} AS price_num FROM listings)
GROUP BY 1
"""


def neighbourhood_price_bands(listings: DataFrame) -> DataFrame:
    """Rows per (neighbourhood, price band) pair that occurs; unpriced rows dropped."""
    priced = listings.select(
        "neighbourhood_cleansed", price_number("price").alias("price_num")
    ).where(F.col("price_num").isNotNull())
    return (
        priced.select("neighbourhood_cleansed", price_band("price_num").alias("price_category"))
        .groupBy("neighbourhood_cleansed", "price_category")
        .agg(F.count(F.lit(1)).alias("listings_count"))
    )


NEIGHBOURHOOD_PRICE_BANDS_SQL = f"""
SELECT neighbourhood_cleansed, {PRICE_BAND_SQL} AS price_category, count(*) AS listings_count
FROM (SELECT neighbourhood_cleansed, {PRICE_NUM_SQL} AS price_num FROM listings)
WHERE price_num IS NOT NULL GROUP BY 1, 2
"""


def rating_by_neighbourhood(listings: DataFrame) -> DataFrame:
    """Rated rows and mean guest rating per neighbourhood."""
    return listings.groupBy("neighbourhood_cleansed").agg(
        F.count("review_scores_rating").alias("rated_rows"),
        F.avg("review_scores_rating").alias("avg_rating"),
    )


RATING_BY_NEIGHBOURHOOD_SQL = """
SELECT neighbourhood_cleansed, count(review_scores_rating) AS rated_rows,
       avg(review_scores_rating) AS avg_rating
FROM listings GROUP BY 1
"""


def reviewed_listing_ids(reviews: DataFrame) -> DataFrame:
    """Distinct non-NULL listing ids that have at least one review row.

    Deduplicating before a semi or anti join lets the partial aggregate
    collapse a listing holding a large share of all reviews to one row per
    partition, so the join shuffle carries no hot key.
    """
    return (
        reviews.where(F.col("listing_id").isNotNull())
        .select(F.col("listing_id").alias("reviewed_id"))
        .distinct()
    )


def unreviewed_by_neighbourhood(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Distinct ids without any review row, per neighbourhood."""
    unreviewed = listings.select("id", "neighbourhood_cleansed").join(
        reviewed_listing_ids(reviews),
        F.col("id") == F.col("reviewed_id"),
        "left_anti",
    )
    return unreviewed.groupBy("neighbourhood_cleansed").agg(
        F.count_distinct("id").alias("unreviewed_listings")
    )


UNREVIEWED_BY_NEIGHBOURHOOD_SQL = """
SELECT neighbourhood_cleansed, count(DISTINCT id) AS unreviewed_listings
FROM listings l
WHERE NOT EXISTS (SELECT 1 FROM reviews r WHERE r.listing_id = l.id)
GROUP BY 1
"""


def neighbourhood_review_activity(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review rows and reviewed listings per neighbourhood and review year.

    A listing's neighbourhood is the one on its latest snapshot. Reviews are
    counted per (listing, year) before the join, so the join carries one row
    per listing-year; reviews of unknown or NULL listings are left out.
    """
    current = latest_by_key(
        listings.select("id", "last_scraped", "neighbourhood_cleansed"), "id", "last_scraped"
    ).select(F.col("id").alias("_lid"), "neighbourhood_cleansed")
    per_listing_year = (
        reviews.where(F.col("listing_id").isNotNull())
        .groupBy("listing_id", F.year("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    joined = per_listing_year.join(current, F.col("listing_id") == F.col("_lid"), "inner")
    return joined.groupBy("neighbourhood_cleansed", "year").agg(
        F.sum("_rows").cast("bigint").alias("review_rows"),
        F.count(F.lit(1)).alias("reviewed_listings"),
    )


NEIGHBOURHOOD_REVIEW_ACTIVITY_SQL = """
WITH current AS (SELECT DISTINCT ON (id) id, neighbourhood_cleansed FROM listings ORDER BY id, last_scraped DESC)
SELECT c.neighbourhood_cleansed, CAST(year(r.date) AS INTEGER) AS year, count(*) AS review_rows,
       count(DISTINCT r.listing_id) AS reviewed_listings
FROM reviews r JOIN current c ON c.id = r.listing_id
GROUP BY 1, 2
"""
