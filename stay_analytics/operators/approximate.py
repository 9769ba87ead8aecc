"""Sketch-based estimates for very large inputs.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Greenwald-Khanna summaries (``percentile_approx``). Both are mergeable
aggregate buffers of bounded size, computed partially in every partition,
so memory per task stays fixed however many rows or however hot a key is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.functions.prices import price_number

# Base-2 logarithm of the HyperLogLog sketch's buckets; the standard error is about 1.2%.
SKETCH_BITS = 13

# Rank accuracy of percentile_approx: the rank error is at most n / accuracy.
DEFAULT_QUANTILE_ACCURACY = 10_000

DEFAULT_PROBABILITIES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_host_count(listings: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """One row: estimated number of distinct non-NULL hosts."""
    return listings.agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("host_id", sketch_bits)), F.lit(0)).cast("bigint").alias("host_count_estimate")
    )


def approx_price_quantiles(
    listings: DataFrame,
    probabilities: Sequence[float] = DEFAULT_PROBABILITIES,
    accuracy: int = DEFAULT_QUANTILE_ACCURACY,
) -> DataFrame:
    """One row per probability with an approximate quantile of the numeric price."""
    probs = [float(p) for p in probabilities]
    summary = listings.agg(
        F.percentile_approx(
            price_number("price"), F.array(*[F.lit(p) for p in probs]), accuracy
        ).alias("_q")
    )
    return summary.select(
        F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("_i", "probability"), "_q"
    ).select("probability", F.col("_q")[F.col("_i")].alias("price"))


def approx_neighbourhood_median_price(
    listings: DataFrame, accuracy: int = DEFAULT_QUANTILE_ACCURACY
) -> DataFrame:
    """Exact priced-row count and approximate median price per neighbourhood."""
    priced = listings.select(
        "neighbourhood_cleansed", price_number("price").alias("price_num")
    ).where(F.col("price_num").isNotNull())
    return priced.groupBy("neighbourhood_cleansed").agg(
        F.count(F.lit(1)).alias("priced_count"),
        F.percentile_approx("price_num", 0.5, accuracy).alias("median_price"),
    )


def approx_reviewers_per_listing(reviews: DataFrame) -> DataFrame:
    """Review rows and distinct reviewers per non-NULL listing.

    A sketch per group is the wrong tool here: Spark's HyperLogLog++ keeps
    a dense register array (about 12 KB at 1% error) for every group in
    every partition, while most listings have few reviewers. Distinct
    (listing, reviewer) pairs cost a few bytes each and make the count
    exact, which is within any stated error. Rows are counted per pair on
    the way, so the input is shuffled once, already reduced by the
    map-side partial aggregate; a hot listing only adds pairs, never a
    larger per-key buffer.
    """
    pairs = (
        reviews.where(F.col("listing_id").isNotNull())
        .groupBy("listing_id", "reviewer_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return pairs.groupBy("listing_id").agg(
        F.sum("_rows").cast("bigint").alias("review_rows"),
        F.count("reviewer_id").cast("bigint").alias("reviewer_estimate"),
    )


def approx_review_heavy_hitters(reviews: DataFrame, share: float = 0.01) -> DataFrame:
    """Listing ids (NULL included) holding at least ``share`` of all review rows.

    Counting per listing is a partial aggregate whose output has one row
    per listing, so the counts are exact; the total is the sum of these
    counts, as a scalar subquery.
    """
    counts = reviews.groupBy("listing_id").agg(F.count(F.lit(1)).alias("rows_estimate"))
    total = counts.agg(F.sum("rows_estimate")).scalar()
    return counts.where(F.col("rows_estimate") >= F.lit(share) * total)
