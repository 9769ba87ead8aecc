"""Review volume, length rankings and review/listing matching.

Reviews are the largest table and one listing can hold a large share of
its rows. The jobs therefore aggregate reviews per listing *before* they
meet the listings table: the built-in partial aggregate collapses a hot
listing to one row per input partition, and the join that follows sees one
row per listing instead of one per review. Rankings pick their top ``k``
listing ids first and join only those ``k`` rows to the listing names, a
side whose size is bounded by ``k`` and safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.functions.dates import month_start
from stay_analytics.functions.sentiment import sentiment_score
from stay_analytics.functions.text import is_not_blank, text_length
from stay_analytics.operators.neighbourhoods import reviewed_listing_ids
from stay_analytics.operators.sql_snippets import NOT_BLANK_SQL, SENTIMENT_SQL


def _listing_names(listings: DataFrame) -> DataFrame:
    """(id, name) of every listings row; several snapshots give several rows."""
    return listings.select(F.col("id").alias("_lid"), "name")


def _top_then_name(
    ranked: DataFrame, order_cols: list, k: int, listings: DataFrame
) -> DataFrame:
    """Top ``k`` rows of a per-listing table, with names, in a fixed order.

    Each listing yields at least one output row (its name, or NULL when no
    listings row matches), and the order puts all rows of one listing
    together, so the final top ``k`` rows come from the top ``k`` listing
    ids. Taking those first keeps the join side at ``k`` rows.
    """
    top = ranked.orderBy(*order_cols).limit(k)
    # Filter the listings scan with a broadcast of at most k ids, so the
    # listings table is never shuffled; what survives is a few rows per id.
    names = _listing_names(listings).join(
        F.broadcast(top.select(F.col("listing_id").alias("_top_id"))),
        F.col("_lid") == F.col("_top_id"),
        "left_semi",
    )
    named = top.join(names, F.col("listing_id") == F.col("_lid"), "left").drop("_lid")
    return named.orderBy(*order_cols, F.col("name").asc_nulls_first()).limit(k)


def reviews_per_listing(reviews: DataFrame) -> DataFrame:
    """Review rows per listing id (NULL a group), most reviewed first."""
    return (
        reviews.groupBy("listing_id")
        .agg(F.count(F.lit(1)).alias("number_of_reviews"))
        .orderBy(F.col("number_of_reviews").desc(), F.col("listing_id").asc_nulls_first())
    )


REVIEWS_PER_LISTING_SQL = """
SELECT listing_id, count(*) AS number_of_reviews FROM reviews GROUP BY listing_id
ORDER BY number_of_reviews DESC, listing_id ASC NULLS FIRST
"""


def most_reviewed_listings(listings: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` listings by review rows, with every matching name.

    Unknown and NULL listing ids stay, with a NULL name. Ties go by listing
    id, then name, NULLs first.
    """
    counts = reviews.groupBy("listing_id").agg(F.count(F.lit(1)).alias("number_of_reviews"))
    order = [F.col("number_of_reviews").desc(), F.col("listing_id").asc_nulls_first()]
    return _top_then_name(counts, order, k, listings).select(
        "listing_id", "name", "number_of_reviews"
    )


MOST_REVIEWED_LISTINGS_SQL = """
SELECT c.listing_id, l.name, c.number_of_reviews
FROM (SELECT listing_id, count(*) AS number_of_reviews FROM reviews GROUP BY listing_id) c
LEFT JOIN listings l ON l.id = c.listing_id
ORDER BY number_of_reviews DESC, listing_id ASC NULLS FIRST, name ASC NULLS FIRST LIMIT 10
"""


def review_details(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Non-blank reviews paired with every listings row of their listing.

    The output has one row per (review, listing row) pair, so the join
    cannot be pre-aggregated; adaptive execution splits the hot listing's
    partition across tasks.
    """
    kept = reviews.where(is_not_blank("comments")).select(
        "listing_id", "reviewer_name", "comments"
    )
    return kept.join(
        _listing_names(listings), F.col("listing_id") == F.col("_lid"), "inner"
    ).select("listing_id", "name", "reviewer_name", "comments")


REVIEW_DETAILS_SQL = f"""
SELECT r.listing_id, l.name, r.reviewer_name, r.comments
FROM reviews r JOIN listings l ON l.id = r.listing_id WHERE {NOT_BLANK_SQL.replace('comments', 'r.comments')}
"""


def longest_reviews(
    listings: DataFrame, reviews: DataFrame, min_reviews: int = 5, k: int = 5
) -> DataFrame:
    """Listings with the longest non-blank comments on average, top ``k``.

    Blank comments (NULL, or empty after trimming spaces) are dropped. A
    listing needs ``min_reviews`` remaining rows. Unknown and NULL ids stay,
    with a NULL name; every listings row of a listing gives an output row.
    """
    stats = (
        reviews.where(is_not_blank("comments"))
        .groupBy("listing_id")
        .agg(
            F.avg(text_length("comments")).alias("avg_comment_length"),
            F.count(F.lit(1)).alias("review_count"),
        )
        .where(F.col("review_count") >= F.lit(min_reviews))
    )
    order = [F.col("avg_comment_length").desc(), F.col("listing_id").asc_nulls_first()]
    return _top_then_name(stats, order, k, listings).select(
        "listing_id", "name", "avg_comment_length", "review_count"
    )


LONGEST_REVIEWS_SQL = f"""
SELECT s.listing_id, l.name, s.avg_comment_length, s.review_count
FROM (SELECT listing_id, avg(length(comments)) AS avg_comment_length, count(*) AS review_count
      FROM reviews WHERE {NOT_BLANK_SQL} GROUP BY listing_id HAVING count(*) >= 5) s
LEFT JOIN listings l ON l.id = s.listing_id
ORDER BY avg_comment_length DESC, listing_id ASC NULLS FIRST, name ASC NULLS FIRST LIMIT 5
"""


def review_length_stats(
    listings: DataFrame, reviews: DataFrame, min_reviews: int = 5
) -> DataFrame:
    """Every listing with enough matched reviews, by mean comment length.

    Each review pairs with every listings row of its listing; unmatched
    reviews drop out. A listing with ``m`` listings rows multiplies the
    counts by ``m`` and leaves the mean unchanged, so reviews are summed per
    listing and scaled by ``m`` after the join. NULL comments count but are
    not averaged; blank text is averaged.
    """
    per_listing = reviews.groupBy("listing_id").agg(
        F.avg(text_length("comments")).alias("average_comment_length"),
        F.count("id").alias("_ids"),
    )
    copies = listings.groupBy(F.col("id").alias("_lid")).agg(F.count(F.lit(1)).alias("_m"))
    joined = per_listing.join(copies, F.col("listing_id") == F.col("_lid"), "inner")
    return (
        joined.select(
            "listing_id",
            "average_comment_length",
            (F.col("_ids") * F.col("_m")).alias("reviews_count"),
        )
        .where(F.col("reviews_count") >= F.lit(min_reviews))
        .orderBy(F.col("average_comment_length").desc_nulls_last(), F.col("listing_id").asc())
    )


REVIEW_LENGTH_STATS_SQL = """
SELECT r.listing_id, avg(length(r.comments)) AS average_comment_length, count(r.id) AS reviews_count
FROM reviews r JOIN listings l ON r.listing_id = l.id
GROUP BY r.listing_id HAVING count(r.id) >= 5
ORDER BY average_comment_length DESC NULLS LAST, listing_id ASC
"""


def unreviewed_listings(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Listings rows whose id has no review row at all (any comment counts)."""
    return listings.select("id", "name").join(
        reviewed_listing_ids(reviews), F.col("id") == F.col("reviewed_id"), "left_anti"
    )


UNREVIEWED_LISTINGS_SQL = """
SELECT id, name FROM listings l
WHERE NOT EXISTS (SELECT 1 FROM reviews r WHERE r.listing_id = l.id)
"""


def orphan_reviews(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review rows whose listing id is NULL or matches no listings row.

    The anti join keeps NULL keys by construction. Listing ids are
    deduplicated first so the build side holds one row per listing.
    """
    known = listings.select(F.col("id").alias("_known_id")).distinct()
    return reviews.join(known, F.col("listing_id") == F.col("_known_id"), "left_anti")


ORPHAN_REVIEWS_SQL = """
SELECT * FROM reviews r
WHERE r.listing_id IS NULL OR NOT EXISTS (SELECT 1 FROM listings l WHERE l.id = r.listing_id)
"""


def top_reviewers(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Guests with the most distinct reviews, and how many listings they reviewed."""
    return (
        reviews.groupBy("reviewer_id")
        .agg(
            F.count_distinct("id").alias("review_count"),
            F.count_distinct("listing_id").alias("listing_count"),
        )
        .orderBy(F.col("review_count").desc(), F.col("reviewer_id").asc())
        .limit(k)
    )


TOP_REVIEWERS_SQL = """
SELECT reviewer_id, count(DISTINCT id) AS review_count, count(DISTINCT listing_id) AS listing_count
FROM reviews GROUP BY reviewer_id ORDER BY review_count DESC, reviewer_id ASC LIMIT 10
"""


def reviews_per_year(reviews: DataFrame) -> DataFrame:
    """Distinct reviews and reviewed listings per calendar year of the review date."""
    return (
        reviews.select(F.year("date").alias("year"), "id", "listing_id")
        .groupBy("year")
        .agg(
            F.count_distinct("id").alias("review_count"),
            F.count_distinct("listing_id").alias("listing_count"),
        )
    )


REVIEWS_PER_YEAR_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, count(DISTINCT id) AS review_count,
       count(DISTINCT listing_id) AS listing_count
FROM reviews GROUP BY 1
"""


def monthly_review_counts(reviews: DataFrame) -> DataFrame:
    """Rows and distinct review ids per (listing, calendar month of the review)."""
    return (
        reviews.select("listing_id", month_start("date").alias("month"), "id")
        .groupBy("listing_id", "month")
        .agg(
            F.count(F.lit(1)).alias("review_rows"),
            F.count_distinct("id").alias("distinct_reviews"),
        )
    )


MONTHLY_REVIEW_COUNTS_SQL = """
SELECT listing_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS review_rows,
       count(DISTINCT id) AS distinct_reviews
FROM reviews GROUP BY 1, 2
"""


def listing_review_profile(reviews: DataFrame) -> DataFrame:
    """One summary row per reviewed (non-NULL) listing id, in a single aggregate.

    Volume, non-blank rows, mean length of non-blank comments, mean
    sentiment of non-NULL comments and the first and last review dates.
    """
    nonblank = is_not_blank("comments")
    return (
        reviews.where(F.col("listing_id").isNotNull())
        .groupBy("listing_id")
        .agg(
            F.count(F.lit(1)).alias("review_rows"),
            F.count_if(nonblank).alias("nonblank_rows"),
            F.avg(F.when(nonblank, text_length("comments"))).alias("avg_length"),
            F.avg(sentiment_score("comments")).alias("avg_sentiment"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


LISTING_REVIEW_PROFILE_SQL = f"""
SELECT listing_id, count(*) AS review_rows, count(*) FILTER (WHERE {NOT_BLANK_SQL}) AS nonblank_rows,
       avg(length(comments)) FILTER (WHERE {NOT_BLANK_SQL}) AS avg_length,
       avg({SENTIMENT_SQL}) AS avg_sentiment, min(date) AS first_date, max(date) AS last_date
FROM reviews WHERE listing_id IS NOT NULL GROUP BY listing_id
"""


def repeat_guests(reviews: DataFrame, min_stays: int = 2) -> DataFrame:
    """Guests who reviewed the same listing at least ``min_stays`` times.

    A stay is a distinct review id, so repeated captures of one review
    count once. One row per (reviewer, listing) pair with the number of
    distinct reviews and the first and last review dates. Reviews with a
    NULL listing id are left out.
    """
    per_review = (
        reviews.where(F.col("listing_id").isNotNull())
        .groupBy("reviewer_id", "listing_id", "id")
        .agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    )
    return (
        per_review.groupBy("reviewer_id", "listing_id")
        .agg(
            F.count(F.lit(1)).alias("stays"),
            F.min("_first").alias("first_date"),
            F.max("_last").alias("last_date"),
        )
        .where(F.col("stays") >= F.lit(min_stays))
    )


REPEAT_GUESTS_SQL = """
SELECT reviewer_id, listing_id, count(DISTINCT id) AS stays, min(date) AS first_date, max(date) AS last_date
FROM reviews WHERE listing_id IS NOT NULL
GROUP BY reviewer_id, listing_id HAVING count(DISTINCT id) >= 2
"""
