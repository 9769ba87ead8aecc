"""Listings through time: versions with their validity periods, and reviews joined to the listing of their day.

Scrapes see a listing many times. Its history joins neighbouring snapshots
without a change into one version. The history keeps the scrape times of each
version, so new scrapes merge into it exactly, late ones included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stay_analytics.functions.prices import price_number
from stay_analytics.operators.snapshots import latest_by_key
from stay_analytics.operators.sql_snippets import PRICE_NUM_SQL

# A change in any of these starts a new version of a listing.
TRACKED_COLUMNS = (
    "name", "host_id", "neighbourhood_cleansed", "room_type", "accommodates",
    "bathrooms", "bedrooms", "price", "minimum_nights",
)


def listing_versions(listings: DataFrame, tracked: Sequence[str] = TRACKED_COLUMNS) -> DataFrame:
    """One row per version of a listing, with the period ``[valid_from, valid_to)`` in which it held.

    Neighbouring snapshots that agree in all ``tracked`` columns (two NULLs
    agree) are one version; ``valid_to`` is NULL for the current one.
    ``scrape_times`` lists the version's snapshots. All steps group by id, so
    the rows are shuffled once; a group grows with the number of scrapes only.
    """
    by_time = Window.partitionBy("id").orderBy("last_scraped")
    same = F.lit(True)
    for name in tracked:
        same = same & F.col(name).eqNullSafe(F.lag(name).over(by_time))
    numbered = (
        listings.select("id", "last_scraped", *tracked)
        .repartition("id")
        .dropDuplicates(["id", "last_scraped"])
        .withColumn("_starts", (F.row_number().over(by_time) == 1) | ~same)
        .withColumn("_version", F.count_if("_starts").over(by_time))
    )
    versions = numbered.groupBy("id", "_version").agg(
        F.min("last_scraped").alias("valid_from"),
        F.count(F.lit(1)).alias("snapshot_count"),
        *[F.first(name).alias(name) for name in tracked],
        F.sort_array(F.collect_list("last_scraped")).alias("scrape_times"),
    )
    next_start = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return versions.select(
        "id", "valid_from", next_start.alias("valid_to"), "snapshot_count", *tracked, "scrape_times"
    )


LISTING_VERSIONS_SQL = """
WITH s AS (SELECT DISTINCT ON (id, last_scraped) * FROM listings ORDER BY id, last_scraped),
packed AS (SELECT *, row(name, host_id, neighbourhood_cleansed, room_type, accommodates, bathrooms,
                         bedrooms, price, minimum_nights) AS state FROM s),
marked AS (SELECT *, CASE WHEN row_number() OVER w > 1 AND state IS NOT DISTINCT FROM lag(state) OVER w
                          THEN 0 ELSE 1 END AS starts
           FROM packed WINDOW w AS (PARTITION BY id ORDER BY last_scraped)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY last_scraped) AS version FROM marked),
versions AS (SELECT id, version, min(last_scraped) AS valid_from, count(*) AS snapshot_count,
                    any_value(state) AS state FROM numbered GROUP BY id, version),
firsts AS (SELECT v.id, v.valid_from, v.snapshot_count, s.* EXCLUDE (id)
           FROM versions v JOIN s ON s.id = v.id AND s.last_scraped = v.valid_from)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to, snapshot_count,
       name, host_id, neighbourhood_cleansed, room_type, accommodates, bathrooms, bedrooms, price, minimum_nights
FROM firsts
"""


def merge_versions(
    history: DataFrame, listings: DataFrame, tracked: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """History after new snapshots arrive, equal to the history of all snapshots together.

    A late old snapshot may split a version or extend one; a snapshot that
    the history already holds changes nothing.
    """
    seen = history.select("id", F.explode("scrape_times").alias("last_scraped"), *tracked)
    return listing_versions(seen.unionByName(listings.select("id", "last_scraped", *tracked)), tracked)


def review_listing_as_of(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Each review (its latest capture) with its listing's price and rating on the day it was written.

    The listing's last snapshot of each day holds until the day of its next
    one, so a review meets at most one. Reviews without a listing id, or
    written before the first snapshot, stay with NULLs. Those without an id
    skip the join, where they would all meet in one task.
    """
    latest = latest_by_key(reviews.select("id", "listing_id", "date", "scraped_at"), "id", "scraped_at")
    daily = (
        listings.select("id", "last_scraped", "price", "review_scores_rating")
        .repartition("id")
        .groupBy("id", F.to_date("last_scraped").alias("_from"))
        .agg(F.max_by(F.struct("last_scraped", "price", "review_scores_rating"), "last_scraped").alias("_s"))
    )
    held = daily.select(
        F.col("id").alias("_listing"),
        "_from",
        F.lead("_from").over(Window.partitionBy("id").orderBy("_from")).alias("_until"),
        F.col("_s.last_scraped").alias("snapshot_at"),
        price_number("_s.price").alias("price_num"),
        F.col("_s.review_scores_rating").alias("review_scores_rating"),
    )
    matched = latest.where(F.col("listing_id").isNotNull()).join(
        held,
        (F.col("listing_id") == F.col("_listing"))
        & (F.col("date") >= F.col("_from"))
        & (F.col("_until").isNull() | (F.col("date") < F.col("_until"))),
        "left",
    )
    found = ["snapshot_at", "price_num", "review_scores_rating"]
    without_listing = latest.where(F.col("listing_id").isNull())
    return matched.select("id", "listing_id", "date", *found).unionByName(
        without_listing.select("id", "listing_id", "date"), allowMissingColumns=True
    )


REVIEW_LISTING_AS_OF_SQL = f"""
WITH r AS (SELECT DISTINCT ON (id) id, listing_id, date FROM reviews ORDER BY id, scraped_at DESC),
s AS (SELECT DISTINCT id, last_scraped, {PRICE_NUM_SQL} AS price_num, review_scores_rating FROM listings)
SELECT DISTINCT ON (r.id) r.id, r.listing_id, r.date, s.last_scraped AS snapshot_at, s.price_num,
       s.review_scores_rating
FROM r LEFT JOIN s ON s.id = r.listing_id AND CAST(s.last_scraped AS DATE) <= r.date
ORDER BY r.id, s.last_scraped DESC NULLS LAST
"""
