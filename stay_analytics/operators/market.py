"""Neighbourhood markets: supply, prices and estimated income, and the words guests use there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stay_analytics.functions.prices import price_number
from stay_analytics.operators.snapshots import latest_by_key
from stay_analytics.operators.sql_snippets import PRICE_NUM_SQL

ENTIRE_HOME = "Entire home/apt"


def neighbourhood_market_report(
    listings: DataFrame, review_share: float = 0.5, stay_nights: int = 3, max_nights: int = 255
) -> DataFrame:
    """Per neighbourhood (NULL is one): current supply, its hosts, its prices, and estimated nights and income.

    Bookings are estimated from reviews: ``review_share`` of the stays leave
    one, and a stay lasts ``stay_nights`` or the listing's minimum, whichever
    is longer, up to ``max_nights`` a year. Hosts with several current
    listings, wherever they are, count as commercial. Listings are counted per
    neighbourhood and host before the hosts are joined, so a host with very
    many listings is a few rows there.
    """
    current = latest_by_key(
        listings.select(
            "id", "last_scraped", "neighbourhood_cleansed", "host_id", "room_type", "price",
            "reviews_per_month", "minimum_nights",
        ),
        "id", "last_scraped",
    )
    stays = 12 * F.col("reviews_per_month") / F.lit(review_share)
    nights = F.least(stays * F.greatest(F.lit(stay_nights), F.col("minimum_nights")), F.lit(float(max_nights)))
    valued = current.select(
        "neighbourhood_cleansed",
        "room_type",
        price_number("price").alias("price_num"),
        F.when(F.col("reviews_per_month").isNull(), 0.0).otherwise(nights).alias("nights"),
    )
    summary = valued.groupBy("neighbourhood_cleansed").agg(
        F.count(F.lit(1)).alias("listing_count"),
        (F.count_if(F.col("room_type") == ENTIRE_HOME) / F.count(F.lit(1))).alias("entire_home_share"),
        F.median("price_num").alias("median_price"),
        F.sum("nights").alias("estimated_nights"),
        F.sum(F.col("nights") * F.coalesce("price_num", F.lit(0.0))).alias("estimated_income"),
    )
    held = (
        current.where(F.col("host_id").isNotNull())
        .groupBy("neighbourhood_cleansed", "host_id")
        .agg(F.count(F.lit(1)).alias("held"))
    )
    commercial_hosts = held.groupBy("host_id").agg(F.sum("held").alias("total")).where("total >= 2")
    commercial = (
        held.join(commercial_hosts.select("host_id"), "host_id", "left_semi")
        .groupBy(F.col("neighbourhood_cleansed").alias("_place"))
        .agg(F.sum("held").alias("commercial"))
    )
    return summary.join(
        commercial, F.col("neighbourhood_cleansed").eqNullSafe(F.col("_place")), "left"
    ).select(
        "neighbourhood_cleansed",
        "listing_count",
        "entire_home_share",
        (F.coalesce("commercial", F.lit(0)) / F.col("listing_count")).alias("multi_listing_share"),
        "median_price",
        "estimated_nights",
        "estimated_income",
    )


NEIGHBOURHOOD_MARKET_REPORT_SQL = f"""
WITH cur AS (SELECT DISTINCT ON (id) * FROM listings ORDER BY id, last_scraped DESC),
v AS (SELECT neighbourhood_cleansed, room_type, {PRICE_NUM_SQL} AS p,
             host_id IS NOT NULL AND count(*) OVER (PARTITION BY host_id) >= 2 AS multi,
             CASE WHEN reviews_per_month IS NULL THEN 0
                  ELSE least(24 * reviews_per_month * greatest(3, minimum_nights), 255) END AS nights
      FROM cur)
SELECT neighbourhood_cleansed, count(*) AS listing_count,
       avg(CASE WHEN room_type = 'Entire home/apt' THEN 1.0 ELSE 0.0 END) AS entire_home_share,
       avg(CASE WHEN multi THEN 1.0 ELSE 0.0 END) AS multi_listing_share,
       median(p) AS median_price, sum(nights) AS estimated_nights,
       sum(nights * coalesce(p, 0)) AS estimated_income
FROM v GROUP BY neighbourhood_cleansed
"""


def neighbourhood_review_terms(
    reviews: DataFrame, listings: DataFrame, min_reviews: int = 5, k: int = 10
) -> DataFrame:
    """Per neighbourhood, the ``k`` words whose number of reviews stands out most from the overall rate.

    A word's score is (reviews - expected) / sqrt(expected), where the
    expected number assumes that the word is as frequent as everywhere. Only
    words in at least ``min_reviews`` of the neighbourhood's reviews count.
    Words are counted per neighbourhood next to the scan's rows before any
    shuffle by word, so frequent words stay small.
    """
    places = latest_by_key(
        listings.select("id", "last_scraped", "neighbourhood_cleansed"), "id", "last_scraped"
    ).where(F.col("neighbourhood_cleansed").isNotNull())
    latest = latest_by_key(reviews.select("id", "listing_id", "comments", "scraped_at"), "id", "scraped_at")
    written = latest.where(F.col("comments").isNotNull() & F.col("listing_id").isNotNull()).select(
        "listing_id",
        F.array_distinct(F.regexp_extract_all(F.lower("comments"), F.lit("[a-z]+"), 0)).alias("words"),
    )
    located = written.join(
        places.select(F.col("id").alias("listing_id"), "neighbourhood_cleansed"), "listing_id"
    )
    sizes = located.groupBy("neighbourhood_cleansed").agg(F.count(F.lit(1)).alias("_here"))
    everywhere = sizes.agg(F.sum("_here").alias("_all"))
    counts = (
        located.select("neighbourhood_cleansed", F.explode("words").alias("word"))
        .groupBy("neighbourhood_cleansed", "word")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )
    totals = counts.groupBy("word").agg(F.sum("review_count").alias("_with_word"))
    expected = F.col("_with_word") * F.col("_here") / everywhere.scalar()
    scored = (
        counts.where(F.col("review_count") >= min_reviews)
        .join(totals, "word")
        .join(sizes, "neighbourhood_cleansed")
        .withColumn("score", F.round((F.col("review_count") - expected) / F.sqrt(expected), 6))
        .where(F.col("score") > 0)
    )
    best = Window.partitionBy("neighbourhood_cleansed").orderBy(F.col("score").desc(), F.col("word"))
    return (
        scored.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("neighbourhood_cleansed", "rank", "word", "review_count", "score")
    )


NEIGHBOURHOOD_REVIEW_TERMS_SQL = """
WITH r AS (SELECT DISTINCT ON (id) id, listing_id, comments FROM reviews ORDER BY id, scraped_at DESC),
l AS (SELECT DISTINCT ON (id) id, neighbourhood_cleansed AS n FROM listings ORDER BY id, last_scraped DESC),
j AS (SELECT r.id, l.n, list_distinct(regexp_extract_all(lower(comments), '[a-z]+')) AS words
      FROM r JOIN l ON l.id = r.listing_id WHERE comments IS NOT NULL AND l.n IS NOT NULL),
sizes AS (SELECT n, count(*) AS here, sum(count(*)) OVER () AS total FROM j GROUP BY n),
counts AS (SELECT n, word, count(*) AS c FROM (SELECT n, unnest(words) AS word FROM j) GROUP BY n, word),
e AS (SELECT n, word, c, sum(c) OVER (PARTITION BY word) * here / total AS expected
      FROM counts JOIN sizes USING (n)),
s AS (SELECT n, word, c, round((c - expected) / sqrt(expected), 6) AS score FROM e WHERE c >= 5)
SELECT n AS neighbourhood_cleansed,
       CAST(row_number() OVER (PARTITION BY n ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, c AS review_count, score
FROM s WHERE score > 0 QUALIFY rank <= 10
"""
