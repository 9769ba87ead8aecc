"""Report refresh: load all CSV exports and write every analysis.

The refresh parses the listing and review exports once into two typed tables,
runs each analysis on them and writes each result as its own Parquet table.
The manifest has one row per result with its number of rows.

Analyses run as concurrent Spark jobs from a small thread pool, so short
jobs fill the cluster while long ones run; each result is written whole
before it is counted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from stay_analytics.operators import (
    approximate,
    hosts,
    listings as listing_ops,
    neighbourhoods,
    price_model,
    pricing,
    reviews as review_ops,
    sentiment,
    snapshots,
)
from stay_analytics.plans import sql_forms
from stay_analytics.sources import csv_exports
from stay_analytics.sources.tables import read_listing_exports, read_review_exports

ListingJob = Callable[[DataFrame], DataFrame]
ReviewJob = Callable[[DataFrame], DataFrame]
PairJob = Callable[[DataFrame, DataFrame], DataFrame]

LISTING_ANALYSES: dict[str, ListingJob] = {
    "listing_count": listing_ops.listing_count,
    "picture_urls": listing_ops.picture_urls,
    "frequently_reviewed_count": listing_ops.frequently_reviewed_count,
    "more_bathrooms_than_bedrooms": listing_ops.more_bathrooms_than_bedrooms,
    "good_value_listings": listing_ops.good_value_listings,
    "cheap_or_multi_bath": listing_ops.cheap_or_multi_bath,
    "first_reviewed_in_year": listing_ops.first_reviewed_in_year,
    "first_review_cohorts": listing_ops.first_review_cohorts,
    "shared_listing_names": listing_ops.shared_listing_names,
    "raw_prices": pricing.raw_prices,
    "numeric_prices": pricing.numeric_prices,
    "expensive_listings": pricing.expensive_listings,
    "max_price": pricing.max_price,
    "priciest_listings": pricing.priciest_listings,
    "price_categories": pricing.price_categories,
    "price_category_counts": pricing.price_category_counts,
    "price_by_bedrooms": pricing.price_by_bedrooms,
    "top_neighbourhoods": neighbourhoods.top_neighbourhoods,
    "neighbourhood_price_summary": neighbourhoods.neighbourhood_price_summary,
    "neighbourhood_price_bands": neighbourhoods.neighbourhood_price_bands,
    "rating_by_neighbourhood": neighbourhoods.rating_by_neighbourhood,
    "host_count": hosts.host_count,
    "host_stats": hosts.host_stats,
    "host_listing_age": hosts.host_listing_age,
    "host_listing_spread": hosts.host_listing_spread,
    "host_tenure": hosts.host_tenure,
    "host_portfolio": hosts.host_portfolio,
    "listing_price_history": snapshots.listing_price_history,
}

REVIEW_ANALYSES: dict[str, ReviewJob] = {
    "reviews_per_listing": review_ops.reviews_per_listing,
    "top_reviewers": review_ops.top_reviewers,
    "reviews_per_year": review_ops.reviews_per_year,
    "monthly_review_counts": review_ops.monthly_review_counts,
    "listing_review_profile": review_ops.listing_review_profile,
    "review_sentiment": sentiment.review_sentiment,
    "sentiment_word_counts": sentiment.sentiment_word_counts,
    "sentiment_distribution": sentiment.sentiment_distribution,
}

PAIR_ANALYSES: dict[str, PairJob] = {
    "unreviewed_by_neighbourhood": neighbourhoods.unreviewed_by_neighbourhood,
    "host_review_totals": hosts.host_review_totals,
    "most_reviewed_listings": review_ops.most_reviewed_listings,
    "review_details": review_ops.review_details,
    "longest_reviews": review_ops.longest_reviews,
    "review_length_stats": review_ops.review_length_stats,
    "unreviewed_listings": review_ops.unreviewed_listings,
    "orphan_reviews": review_ops.orphan_reviews,
    "sentiment_by_name": sentiment.sentiment_by_name,
    "top_sentiment": sentiment.top_sentiment,
    "sentiment_by_listing": sentiment.sentiment_by_listing,
    "sentiment_by_neighbourhood": sentiment.sentiment_by_neighbourhood,
    "sentiment_by_price_band": sentiment.sentiment_by_price_band,
    "review_count_mismatch": snapshots.review_count_mismatch,
    "longest_reviews_sql": sql_forms.longest_reviews_sql,
}


# Estimates are written with the report but not listed: their rows may vary.
LISTING_ESTIMATES: dict[str, ListingJob] = {
    "approx_host_count": approximate.approx_host_count,
    "approx_price_quantiles": approximate.approx_price_quantiles,
    "approx_neighbourhood_median_price": approximate.approx_neighbourhood_median_price,
    "listing_price_model": price_model.listing_price_model,
}

REVIEW_ESTIMATES: dict[str, ReviewJob] = {
    "approx_reviewers_per_listing": approximate.approx_reviewers_per_listing,
    "approx_review_heavy_hitters": approximate.approx_review_heavy_hitters,
}


def refresh_report(
    spark: SparkSession,
    listing_exports: DataFrame,
    review_exports: DataFrame,
    output_dir: str,
    parallelism: int = 4,
) -> DataFrame:
    """Load all exports, every scrape, and write every analysis under ``output_dir``.

    Returns the manifest: each result's name and its number of rows. Ages are
    measured to the current date.
    """
    out = output_dir.rstrip("/")
    csv_exports.load_listings(listing_exports).write.parquet(f"{out}/results/load_listings")
    csv_exports.load_reviews(review_exports).write.parquet(f"{out}/results/load_reviews")
    listings = spark.read.parquet(f"{out}/results/load_listings")
    reviews = spark.read.parquet(f"{out}/results/load_reviews")

    tasks: list[tuple[str, Callable[[], DataFrame]]] = []
    tasks += [(n, (lambda f=f: f(listings))) for n, f in (LISTING_ANALYSES | LISTING_ESTIMATES).items()]
    tasks += [(n, (lambda f=f: f(reviews))) for n, f in (REVIEW_ANALYSES | REVIEW_ESTIMATES).items()]
    tasks += [(n, (lambda f=f: f(listings, reviews))) for n, f in PAIR_ANALYSES.items()]

    def write_one(task: tuple[str, Callable[[], DataFrame]]) -> tuple[str, int]:
        name, build = task
        path = f"{out}/results/{name}"
        build().write.parquet(path)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        written = [("load_listings", listings.count()), ("load_reviews", reviews.count()), *pool.map(write_one, tasks)]

    listed = [row for row in written if row[0] not in LISTING_ESTIMATES | REVIEW_ESTIMATES]
    spark.createDataFrame(listed, "result string, row_count bigint").write.parquet(f"{out}/manifest")
    return spark.read.parquet(f"{out}/manifest")


def report_output_root(spark: SparkSession) -> str:
    """Where report runs go by default: the session's table warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def report_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh every analysis from the exports under ``base_dir`` into a new run folder."""
    out = f"{report_output_root(spark)}/stay_report/run-{uuid.uuid4().hex[:12]}"
    return refresh_report(
        spark, read_listing_exports(spark, base_dir), read_review_exports(spark, base_dir), out
    )
