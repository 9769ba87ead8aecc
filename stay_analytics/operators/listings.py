"""Row filters and counts over listing snapshots.

Every job reads the snapshot table as given: a listing scraped several
times contributes one row per scrape, and exact repeated rows count again.
The filters are plain comparisons, so Catalyst pushes them into the Parquet
scan and reads only the projected columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.functions.prices import price_number
from stay_analytics.operators.sql_snippets import PRICE_NUM_SQL


def listing_count(listings: DataFrame) -> DataFrame:
    """One row: the number of listings rows, repeats included."""
    return listings.agg(F.count(F.lit(1)).alias("listing_count"))


LISTING_COUNT_SQL = "SELECT count(*) AS listing_count FROM listings"


def picture_urls(listings: DataFrame) -> DataFrame:
    """Every non-NULL picture URL, one row per listings row."""
    return listings.where(F.col("picture_url").isNotNull()).select("picture_url")


PICTURE_URLS_SQL = "SELECT picture_url FROM listings WHERE picture_url IS NOT NULL"


def frequently_reviewed_count(listings: DataFrame, above: float = 10) -> DataFrame:
    """One row: rows whose stored reviews_per_month is strictly above ``above``."""
    return listings.where(F.col("reviews_per_month") > F.lit(above)).agg(
        F.count(F.lit(1)).alias("listing_count")
    )


FREQUENTLY_REVIEWED_COUNT_SQL = (
    "SELECT count(*) AS listing_count FROM listings WHERE reviews_per_month > 10"
)


def more_bathrooms_than_bedrooms(listings: DataFrame) -> DataFrame:
    """Rows with more bathrooms than bedrooms; a NULL on either side drops the row."""
    return listings.where(F.col("bathrooms") > F.col("bedrooms")).select(
        "id", "name", "bathrooms", "bedrooms"
    )


MORE_BATHROOMS_THAN_BEDROOMS_SQL = (
    "SELECT id, name, bathrooms, bedrooms FROM listings WHERE bathrooms > bedrooms"
)


def good_value_listings(
    listings: DataFrame,
    price_below: float = 150,
    reviews_above: int = 20,
    rating_above: float = 4.5,
) -> DataFrame:
    """Cheap, often reviewed and highly rated rows; all three tests strict.

    ``number_of_reviews`` is the count stored on the listing, not a count of
    review rows. A NULL in any tested column drops the row.
    """
    priced = listings.select(
        "id", "name", price_number("price").alias("price_num"),
        "number_of_reviews", "review_scores_rating",
    )
    return priced.where(
        (F.col("price_num") < F.lit(price_below))
        & (F.col("number_of_reviews") > F.lit(reviews_above))
        & (F.col("review_scores_rating") > F.lit(rating_above))
    )


GOOD_VALUE_LISTINGS_SQL = f"""
SELECT id, name, price_num, number_of_reviews, review_scores_rating
FROM (SELECT *, {PRICE_NUM_SQL} AS price_num FROM listings)
WHERE price_num < 150 AND number_of_reviews > 20 AND review_scores_rating > 4.5
"""


def cheap_or_multi_bath(
    listings: DataFrame, price_below: float = 150, bathrooms_above: float = 1
) -> DataFrame:
    """Rows that are cheap or have more than ``bathrooms_above`` bathrooms.

    Three-valued OR: a row with a NULL price is kept when it has enough
    bathrooms, and the other way round.
    """
    priced = listings.select(
        "id", "name", price_number("price").alias("price_num"), "bathrooms"
    )
    keep = (F.col("price_num") < F.lit(price_below)) | (
        F.col("bathrooms") > F.lit(bathrooms_above)
    )
    return priced.where(keep)


CHEAP_OR_MULTI_BATH_SQL = f"""
SELECT id, name, price_num, bathrooms
FROM (SELECT *, {PRICE_NUM_SQL} AS price_num FROM listings)
WHERE price_num < 150 OR bathrooms > 1
"""


def first_reviewed_in_year(listings: DataFrame, year: int = 2024) -> DataFrame:
    """Rows whose first review falls in ``year``, both year ends included.

    Written as a date range rather than ``year(first_review) = year`` so the
    bounds reach the Parquet scan as pushed filters.
    """
    start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    end = F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    d = F.col("first_review")
    return listings.where((d >= start) & (d < end)).select("id", "name", "first_review")


FIRST_REVIEWED_IN_YEAR_SQL = (
    "SELECT id, name, first_review FROM listings WHERE year(first_review) = 2024"
)


def first_review_cohorts(listings: DataFrame) -> DataFrame:
    """Distinct listing ids per calendar year of their first review.

    Rows without a first review form the NULL year. An id whose snapshots
    disagree on the date counts in each of their years.
    """
    return (
        listings.select(F.year("first_review").alias("year"), "id")
        .groupBy("year")
        .agg(F.count_distinct("id").alias("listing_count"))
    )


FIRST_REVIEW_COHORTS_SQL = """
SELECT CAST(year(first_review) AS INTEGER) AS year, count(DISTINCT id) AS listing_count
FROM listings GROUP BY 1
"""


def shared_listing_names(listings: DataFrame, min_listings: int = 2) -> DataFrame:
    """Exact non-NULL names carried by at least ``min_listings`` distinct ids."""
    return (
        listings.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count_distinct("id").alias("listing_count"))
        .where(F.col("listing_count") >= F.lit(min_listings))
    )


SHARED_LISTING_NAMES_SQL = """
SELECT name, count(DISTINCT id) AS listing_count
FROM listings WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT id) >= 2
"""
