"""Review sentiment and its summaries by listing, name, area and price band.

Scores come from :mod:`stay_analytics.functions.sentiment`, a JVM-side
expression. For the summaries over listing attributes, reviews are first
reduced to (listing_id, score sum, scored rows); a listing with ``m``
matching listings rows then weighs ``m`` times, which equals pairing every
review with every listings row. The join therefore carries one row per
listing, whatever the skew of reviews across listings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.functions.prices import price_band, price_number
from stay_analytics.functions.python_forms import sentiment_score_udf
from stay_analytics.functions.sentiment import (
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
    sentiment_score,
    vocabulary_matches,
)
from stay_analytics.operators.sql_snippets import PRICE_BAND_SQL, PRICE_NUM_SQL, SENTIMENT_SQL


def review_sentiment(
    reviews: DataFrame,
    positive: Iterable[str] = POSITIVE_WORDS,
    negative: Iterable[str] = NEGATIVE_WORDS,
    method: str = "native",
) -> DataFrame:
    """Every review row with a non-NULL comment, plus ``sentiment_score``.

    ``method="udf"`` scores in a pandas UDF (Python regex per comment of each
    Arrow batch) instead of native regex counts; the result is the same.
    """
    if method == "udf":
        score = sentiment_score_udf("comments", positive, negative)
    elif method == "native":
        score = sentiment_score("comments", positive, negative)
    else:
        raise ValueError(f"unknown method {method!r}")
    return reviews.where(F.col("comments").isNotNull()).withColumn("sentiment_score", score)


REVIEW_SENTIMENT_SQL = f"SELECT *, {SENTIMENT_SQL} AS sentiment_score FROM reviews WHERE comments IS NOT NULL"


def _scores_per_listing(reviews: DataFrame, positive, negative) -> DataFrame:
    """(listing_id, score sum, scored rows) over non-NULL comments of known ids."""
    return (
        reviews.where(F.col("comments").isNotNull() & F.col("listing_id").isNotNull())
        .groupBy("listing_id")
        .agg(
            F.sum(sentiment_score("comments", positive, negative)).alias("_score_sum"),
            F.count(F.lit(1)).alias("_scored"),
        )
    )


def _weighted_by_listing_rows(
    reviews: DataFrame,
    listings: DataFrame,
    attrs: list[str],
    positive,
    negative,
) -> DataFrame:
    """Per-listing score sums, weighted by the listings rows carrying each attribute set.

    Returns (listing_id, attrs..., _score_sum, _scored) where every listings
    row adds its listing's sums once, as if each review were paired with it.
    """
    copies = (
        listings.select(F.col("id").alias("_lid"), *attrs)
        .groupBy("_lid", *attrs)
        .agg(F.count(F.lit(1)).alias("_m"))
    )
    sums = _scores_per_listing(reviews, positive, negative)
    joined = sums.join(copies, F.col("listing_id") == F.col("_lid"), "inner")
    return joined.select(
        "listing_id",
        *attrs,
        (F.col("_score_sum") * F.col("_m")).alias("_score_sum"),
        (F.col("_scored") * F.col("_m")).alias("_scored"),
    )


def _mean(sum_col: str = "_score_sum", n_col: str = "_scored"):
    return F.sum(sum_col) / F.sum(n_col)


def sentiment_by_name(
    listings: DataFrame,
    reviews: DataFrame,
    positive: Iterable[str] = POSITIVE_WORDS,
    negative: Iterable[str] = NEGATIVE_WORDS,
) -> DataFrame:
    """Mean score per exact listing name; listings sharing a name merge."""
    pairs = _weighted_by_listing_rows(reviews, listings, ["name"], positive, negative)
    return pairs.groupBy("name").agg(_mean().alias("average_sentiment"))


SENTIMENT_BY_NAME_SQL = f"""
SELECT l.name, avg(s.score) AS average_sentiment
FROM (SELECT listing_id, {SENTIMENT_SQL} AS score FROM reviews WHERE comments IS NOT NULL) s
JOIN listings l ON l.id = s.listing_id GROUP BY l.name
"""


def top_sentiment(
    listings: DataFrame,
    reviews: DataFrame,
    k: int = 10,
    positive: Iterable[str] = POSITIVE_WORDS,
    negative: Iterable[str] = NEGATIVE_WORDS,
) -> DataFrame:
    """The ``k`` names with the highest mean sentiment; ties by name, NULL first."""
    return (
        sentiment_by_name(listings, reviews, positive, negative)
        .orderBy(F.col("average_sentiment").desc(), F.col("name").asc_nulls_first())
        .limit(k)
    )


TOP_SENTIMENT_SQL = SENTIMENT_BY_NAME_SQL + " ORDER BY average_sentiment DESC, name ASC NULLS FIRST LIMIT 10"


def sentiment_by_listing(
    listings: DataFrame,
    reviews: DataFrame,
    positive: Iterable[str] = POSITIVE_WORDS,
    negative: Iterable[str] = NEGATIVE_WORDS,
) -> DataFrame:
    """Mean score per (listing id, name) pair that occurs among matched reviews."""
    pairs = _weighted_by_listing_rows(reviews, listings, ["name"], positive, negative)
    return pairs.groupBy("listing_id", "name").agg(_mean().alias("average_sentiment"))


SENTIMENT_BY_LISTING_SQL = f"""
SELECT s.listing_id, l.name, avg(s.score) AS average_sentiment
FROM (SELECT listing_id, {SENTIMENT_SQL} AS score FROM reviews WHERE comments IS NOT NULL) s
JOIN listings l ON l.id = s.listing_id GROUP BY s.listing_id, l.name
"""


def sentiment_by_neighbourhood(
    listings: DataFrame,
    reviews: DataFrame,
    positive: Iterable[str] = POSITIVE_WORDS,
    negative: Iterable[str] = NEGATIVE_WORDS,
) -> DataFrame:
    """Scored (review, listing row) pairs and their mean score per neighbourhood."""
    pairs = _weighted_by_listing_rows(
        reviews, listings, ["neighbourhood_cleansed"], positive, negative
    )
    return pairs.groupBy("neighbourhood_cleansed").agg(
        F.sum("_scored").alias("scored_rows"), _mean().alias("average_sentiment")
    )


SENTIMENT_BY_NEIGHBOURHOOD_SQL = f"""
SELECT l.neighbourhood_cleansed, count(*) AS scored_rows, avg(s.score) AS average_sentiment
FROM (SELECT listing_id, {SENTIMENT_SQL} AS score FROM reviews WHERE comments IS NOT NULL) s
JOIN listings l ON l.id = s.listing_id GROUP BY 1
"""


def sentiment_by_price_band(
    listings: DataFrame,
    reviews: DataFrame,
    positive: Iterable[str] = POSITIVE_WORDS,
    negative: Iterable[str] = NEGATIVE_WORDS,
) -> DataFrame:
    """Scored pairs and mean score per price band of the paired listings row.

    Pairs whose listings row has no numeric price are dropped.
    """
    banded = listings.select(
        "id", price_band(price_number("price")).alias("price_category")
    ).where(F.col("price_category").isNotNull())
    pairs = _weighted_by_listing_rows(reviews, banded, ["price_category"], positive, negative)
    return pairs.groupBy("price_category").agg(
        F.sum("_scored").alias("scored_rows"), _mean().alias("average_sentiment")
    )


SENTIMENT_BY_PRICE_BAND_SQL = f"""
SELECT {PRICE_BAND_SQL} AS price_category, count(*) AS scored_rows, avg(s.score) AS average_sentiment
FROM (SELECT listing_id, {SENTIMENT_SQL} AS score FROM reviews WHERE comments IS NOT NULL) s
JOIN (SELECT id, {PRICE_NUM_SQL} AS price_num FROM listings) l ON l.id = s.listing_id
WHERE l.price_num IS NOT NULL GROUP BY 1
"""


def sentiment_word_counts(
    reviews: DataFrame,
    positive: Iterable[str] = POSITIVE_WORDS,
    negative: Iterable[str] = NEGATIVE_WORDS,
) -> DataFrame:
    """Occurrences of every sentiment word over all comments, one row per word.

    Only runs equal to a vocabulary word are extracted, so only word hits
    become rows, and the count per word is partially
    aggregated in every partition. The vocabulary table (one row per word,
    a size fixed by the word lists) supplies zeros for words never seen.
    """
    pos = sorted(set(positive))
    neg = sorted(set(negative) - set(pos))
    vocabulary = [(w, "positive") for w in pos] + [(w, "negative") for w in neg]
    hits = reviews.where(F.col("comments").isNotNull()).select(
        F.explode(vocabulary_matches("comments", [w for w, _ in vocabulary])).alias("word")
    )
    counts = hits.groupBy("word").agg(F.count(F.lit(1)).alias("_n"))
    vocab_df = reviews.sparkSession.createDataFrame(vocabulary, "word string, polarity string")
    return vocab_df.join(F.broadcast(counts), "word", "left").select(
        "word", "polarity", F.coalesce("_n", F.lit(0)).cast("bigint").alias("occurrences")
    )


SENTIMENT_WORD_COUNTS_SQL = """
WITH runs AS (SELECT unnest(regexp_extract_all(lower(comments), '[a-z]+')) AS word
              FROM reviews WHERE comments IS NOT NULL),
words(word, polarity) AS (VALUES
  ('amazing', 'positive'), ('enjoyed', 'positive'), ('excellent', 'positive'),
  ('fantastic', 'positive'), ('good', 'positive'), ('great', 'positive'),
  ('lovely', 'positive'), ('nice', 'positive'), ('pleasant', 'positive'),
  ('wonderful', 'positive'), ('awful', 'negative'), ('bad', 'negative'),
  ('dirty', 'negative'), ('disappointing', 'negative'), ('hate', 'negative'),
  ('horrible', 'negative'), ('noisy', 'negative'), ('poor', 'negative'),
  ('terrible', 'negative'), ('unpleasant', 'negative'))
SELECT w.word, w.polarity, count(r.word) AS occurrences
FROM words w LEFT JOIN runs r ON r.word = w.word GROUP BY w.word, w.polarity
"""


def sentiment_distribution(
    reviews: DataFrame,
    positive: Iterable[str] = POSITIVE_WORDS,
    negative: Iterable[str] = NEGATIVE_WORDS,
) -> DataFrame:
    """Review rows (non-NULL comments) at each sentiment score."""
    return (
        review_sentiment(reviews, positive, negative)
        .groupBy("sentiment_score")
        .agg(F.count(F.lit(1)).alias("review_rows"))
    )


SENTIMENT_DISTRIBUTION_SQL = f"""
SELECT {SENTIMENT_SQL} AS sentiment_score, count(*) AS review_rows
FROM reviews WHERE comments IS NOT NULL GROUP BY 1
"""
