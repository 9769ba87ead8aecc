"""Runnable jobs: read the tables under a base folder and apply one operator.

Every function takes ``(spark, base_dir)`` and returns a lazy DataFrame.
``base_dir`` holds ``listings.parquet``, ``reviews.parquet``,
``listing_exports.parquet`` and ``review_exports.parquet``. Parameters keep
the operators' defaults; call the operators directly to change them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from stay_analytics.operators import (
    approximate,
    comparables,
    demand,
    guests,
    history,
    hosts,
    listings as listing_ops,
    market,
    neighbourhoods,
    price_model,
    pricing,
    reviews as review_ops,
    sentiment,
    snapshots,
    supply,
)
from stay_analytics.plans import sql_forms, stored
from stay_analytics.sources import csv_exports
from stay_analytics.sources.tables import (
    read_listing_exports,
    read_listings,
    read_review_exports,
    read_reviews,
)

# Reporting date of the tenure jobs: fixed, so that reports are
# reproducible; pass ``as_of=None`` to measure up to today.
REPORT_AS_OF = _dt.date(2026, 1, 1)


def listing_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of listings rows, repeats included."""
    return listing_ops.listing_count(read_listings(spark, base_dir))


def picture_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-NULL picture URL, one per listings row."""
    return listing_ops.picture_urls(read_listings(spark, base_dir))


def frequently_reviewed_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings rows with more than 10 reviews per month."""
    return listing_ops.frequently_reviewed_count(read_listings(spark, base_dir))


def more_bathrooms_than_bedrooms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings rows with more bathrooms than bedrooms."""
    return listing_ops.more_bathrooms_than_bedrooms(read_listings(spark, base_dir))


def good_value_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cheap (< 150), often reviewed (> 20) and highly rated (> 4.5) listings rows."""
    return listing_ops.good_value_listings(read_listings(spark, base_dir))


def cheap_or_multi_bath(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings rows priced under 150 or with more than one bathroom."""
    return listing_ops.cheap_or_multi_bath(read_listings(spark, base_dir))


def first_reviewed_in_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings rows first reviewed in 2024."""
    return listing_ops.first_reviewed_in_year(read_listings(spark, base_dir))


def first_review_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct listings per calendar year of their first review."""
    return listing_ops.first_review_cohorts(read_listings(spark, base_dir))


def shared_listing_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing names carried by two or more listing ids."""
    return listing_ops.shared_listing_names(read_listings(spark, base_dir))


def raw_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored price text of every listings row that has one."""
    return pricing.raw_prices(read_listings(spark, base_dir))


def numeric_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listings row with its numeric price added."""
    return pricing.numeric_prices(read_listings(spark, base_dir))


def expensive_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings rows priced above 5000."""
    return pricing.expensive_listings(read_listings(spark, base_dir))


def max_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest numeric listing price."""
    return pricing.max_price(read_listings(spark, base_dir))


def priciest_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listings row tied at the highest numeric price."""
    return pricing.priciest_listings(read_listings(spark, base_dir))


def price_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price band of every listings row with a numeric price."""
    return pricing.price_categories(read_listings(spark, base_dir))


def price_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings rows per price band, cheapest band first."""
    return pricing.price_category_counts(read_listings(spark, base_dir))


def price_by_bedrooms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric price statistics per bedroom count."""
    return pricing.price_by_bedrooms(read_listings(spark, base_dir))


def top_neighbourhoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five neighbourhoods with the most listings rows."""
    return neighbourhoods.top_neighbourhoods(read_listings(spark, base_dir))


def neighbourhood_price_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts and numeric price statistics per neighbourhood."""
    return neighbourhoods.neighbourhood_price_summary(read_listings(spark, base_dir))


def neighbourhood_price_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings rows per neighbourhood and price band."""
    return neighbourhoods.neighbourhood_price_bands(read_listings(spark, base_dir))


def rating_by_neighbourhood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean guest rating per neighbourhood."""
    return neighbourhoods.rating_by_neighbourhood(read_listings(spark, base_dir))


def unreviewed_by_neighbourhood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings without any review row, per neighbourhood."""
    return neighbourhoods.unreviewed_by_neighbourhood(read_listings(spark, base_dir), read_reviews(spark, base_dir))


def host_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct hosts."""
    return hosts.host_count(read_listings(spark, base_dir))


def host_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct listings and mean rating per host, largest hosts first."""
    return hosts.host_stats(read_listings(spark, base_dir))


def host_listing_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean days between each host's earliest first review and every listing's."""
    return hosts.host_listing_spread(read_listings(spark, base_dir))


def host_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings, neighbourhoods and mean price per known host."""
    return hosts.host_portfolio(read_listings(spark, base_dir))


def host_listing_age(spark: SparkSession, base_dir: str, as_of: _dt.date | str | None = REPORT_AS_OF) -> DataFrame:
    """Mean days since each listing's first review, per host."""
    return hosts.host_listing_age(read_listings(spark, base_dir), as_of=as_of)


def host_tenure(spark: SparkSession, base_dir: str, as_of: _dt.date | str | None = REPORT_AS_OF) -> DataFrame:
    """Listing age and spread per known host, oldest portfolios first."""
    return hosts.host_tenure(read_listings(spark, base_dir), as_of=as_of)


def host_review_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct reviews and reviewed listings per known host."""
    return hosts.host_review_totals(read_listings(spark, base_dir), read_reviews(spark, base_dir))


def reviews_per_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review rows per listing, most reviewed first."""
    return review_ops.reviews_per_listing(read_reviews(spark, base_dir))


def top_reviewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten guests with the most distinct reviews."""
    return review_ops.top_reviewers(read_reviews(spark, base_dir))


def reviews_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct reviews and reviewed listings per review year."""
    return review_ops.reviews_per_year(read_reviews(spark, base_dir))


def monthly_review_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review rows and distinct reviews per listing and month."""
    return review_ops.monthly_review_counts(read_reviews(spark, base_dir))


def listing_review_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, blank share, length, sentiment and dates per reviewed listing."""
    return review_ops.listing_review_profile(read_reviews(spark, base_dir))


def most_reviewed_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most reviewed listings with their names."""
    return review_ops.most_reviewed_listings(read_listings(spark, base_dir), read_reviews(spark, base_dir))


def review_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-blank reviews paired with their listing's name."""
    return review_ops.review_details(read_listings(spark, base_dir), read_reviews(spark, base_dir))


def longest_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five listings with the longest non-blank comments on average."""
    return review_ops.longest_reviews(read_listings(spark, base_dir), read_reviews(spark, base_dir))


def review_length_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All listings with five or more matched reviews, by mean comment length."""
    return review_ops.review_length_stats(read_listings(spark, base_dir), read_reviews(spark, base_dir))


def unreviewed_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings rows without any review row."""
    return review_ops.unreviewed_listings(read_listings(spark, base_dir), read_reviews(spark, base_dir))


def orphan_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the quarantine table of reviews whose listing is NULL or missing; return it."""
    orphans = review_ops.orphan_reviews(read_listings(spark, base_dir), read_reviews(spark, base_dir))
    return stored.replace_table(spark, orphans, f"{stored.source_tables_dir(spark, base_dir)}/orphan_reviews")


def review_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every review with a comment, scored for sentiment."""
    return sentiment.review_sentiment(read_reviews(spark, base_dir))


def sentiment_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each sentiment word over all comments."""
    return sentiment.sentiment_word_counts(read_reviews(spark, base_dir))


def sentiment_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review rows at each sentiment score."""
    return sentiment.sentiment_distribution(read_reviews(spark, base_dir))


def sentiment_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean review sentiment per listing name."""
    return sentiment.sentiment_by_name(read_listings(spark, base_dir), read_reviews(spark, base_dir))


def top_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten listing names with the most positive reviews."""
    return sentiment.top_sentiment(read_listings(spark, base_dir), read_reviews(spark, base_dir))


def sentiment_by_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean review sentiment per listing id and name."""
    return sentiment.sentiment_by_listing(read_listings(spark, base_dir), read_reviews(spark, base_dir))


def sentiment_by_neighbourhood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean review sentiment per neighbourhood."""
    return sentiment.sentiment_by_neighbourhood(read_listings(spark, base_dir), read_reviews(spark, base_dir))


def sentiment_by_price_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean review sentiment per listing price band."""
    return sentiment.sentiment_by_price_band(read_listings(spark, base_dir), read_reviews(spark, base_dir))


def latest_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert all listing snapshots into the current-listings table (by id); return it.

    A stored listing changes only for a snapshot with a later last_scraped.
    """
    table = f"{stored.source_tables_dir(spark, base_dir)}/current_listings"
    return stored.upsert_latest(spark, read_listings(spark, base_dir), table, "id", "last_scraped")


def listing_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price at every scrape beside the previous scrape's price."""
    return snapshots.listing_price_history(read_listings(spark, base_dir))


def latest_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert all review captures into the deduplicated reviews table (by id); return it.

    A stored review changes only for a capture with a later scraped_at.
    """
    table = f"{stored.source_tables_dir(spark, base_dir)}/current_reviews"
    return stored.upsert_latest(spark, read_reviews(spark, base_dir), table, "id", "scraped_at")


def review_count_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings whose stored review count differs from captured reviews."""
    return snapshots.review_count_mismatch(read_listings(spark, base_dir), read_reviews(spark, base_dir))


def approx_host_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct hosts."""
    return approximate.approx_host_count(read_listings(spark, base_dir))


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of the numeric price."""
    return approximate.approx_price_quantiles(read_listings(spark, base_dir))


def approx_neighbourhood_median_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median numeric price per neighbourhood."""
    return approximate.approx_neighbourhood_median_price(read_listings(spark, base_dir))


def approx_reviewers_per_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct reviewers per listing."""
    return approximate.approx_reviewers_per_listing(read_reviews(spark, base_dir))


def approx_review_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings holding at least 1% of all review rows."""
    return approximate.approx_review_heavy_hitters(read_reviews(spark, base_dir))


def longest_reviews_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL form of the comment-length ranking (top five)."""
    return sql_forms.longest_reviews_sql(read_listings(spark, base_dir), read_reviews(spark, base_dir))


def listing_price_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fair price of every current listing from a fitted price model."""
    return price_model.listing_price_model(read_listings(spark, base_dir))


def load_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest new listing export files into the typed listings table of this source; return it.

    Files already in the table (by file name) are skipped, so a rerun adds nothing twice.
    """
    table = f"{stored.source_tables_dir(spark, base_dir)}/listings_typed"
    loaded = csv_exports.ingest_listing_exports(spark, read_listing_exports(spark, base_dir), table)
    return loaded.select(*[n for n, _ in csv_exports.LISTING_EXPORT_SCHEMA])


def load_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest new review export files into the typed reviews table of this source; return it.

    Files already in the table (by file name) are skipped, so a rerun adds nothing twice.
    """
    table = f"{stored.source_tables_dir(spark, base_dir)}/reviews_typed"
    loaded = csv_exports.ingest_review_exports(spark, read_review_exports(spark, base_dir), table)
    return loaded.select(*[n for n, _ in csv_exports.REVIEW_EXPORT_SCHEMA])


def listing_load_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the quarantine table of problems in the listing exports; return it."""
    rejects = csv_exports.listing_load_rejects(read_listing_exports(spark, base_dir))
    return stored.replace_table(spark, rejects, f"{stored.source_tables_dir(spark, base_dir)}/listing_rejects")


def review_load_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the quarantine table of problems in the review exports; return it."""
    rejects = csv_exports.review_load_rejects(read_review_exports(spark, base_dir))
    return stored.replace_table(spark, rejects, f"{stored.source_tables_dir(spark, base_dir)}/review_rejects")


def price_categories_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price bands labelled by the pandas UDF form (same result as price_categories)."""
    return pricing.price_categories(read_listings(spark, base_dir), method="udf")


def review_sentiment_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment scored by the pandas UDF form (same result as review_sentiment)."""
    return sentiment.review_sentiment(read_reviews(spark, base_dir), method="udf")


def host_listing_age_udf(
    spark: SparkSession, base_dir: str, as_of: _dt.date | str | None = REPORT_AS_OF
) -> DataFrame:
    """Host listing age with day numbers from the pandas UDF form."""
    return hosts.host_listing_age(read_listings(spark, base_dir), as_of=as_of, method="pandas")


def host_listing_spread_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host listing spread with day numbers from the pandas UDF form."""
    return hosts.host_listing_spread(read_listings(spark, base_dir), method="pandas")


def repeat_guests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Guests who reviewed the same listing more than once."""
    return review_ops.repeat_guests(read_reviews(spark, base_dir))


def neighbourhood_review_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review rows and reviewed listings per neighbourhood and review year."""
    return neighbourhoods.neighbourhood_review_activity(
        read_listings(spark, base_dir), read_reviews(spark, base_dir)
    )


def price_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of a snapshot, listings compared with and changed since their previous snapshot."""
    return snapshots.price_change_summary(read_listings(spark, base_dir))


def listing_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scrape run, listings seen, new since the previous run, gone since it and kept."""
    return snapshots.listing_churn(read_listings(spark, base_dir))


def listing_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the snapshots into the stored listing history of this source; return one row per version."""
    table = f"{stored.source_tables_dir(spark, base_dir)}/listing_history"
    return stored.merge_history(spark, read_listings(spark, base_dir), table).drop("scrape_times")


def review_listing_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each review with its listing's price and rating on the day it was written."""
    return history.review_listing_as_of(read_reviews(spark, base_dir), read_listings(spark, base_dir))


def neighbourhood_market_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current supply, commercial hosts, prices and estimated income per neighbourhood."""
    return market.neighbourhood_market_report(read_listings(spark, base_dir))


def neighbourhood_review_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words per neighbourhood that its guests use far more often than others."""
    return market.neighbourhood_review_terms(read_reviews(spark, base_dir), read_listings(spark, base_dir))


def comparable_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest priced listings of the same room type and size for every listing."""
    return comparables.comparable_listings(read_listings(spark, base_dir))


def best_value_frontier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings that no other of their neighbourhood beats in price, rating and room for guests."""
    return comparables.best_value_frontier(read_listings(spark, base_dir))


def supply_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings on offer per neighbourhood and day."""
    return supply.supply_timeline(read_listings(spark, base_dir))


def market_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current listings, hosts and median prices with every subtotal."""
    return supply.market_cube(read_listings(spark, base_dir))


def also_chosen_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every listing, the ten others that most of its guests reviewed too."""
    return guests.also_chosen_listings(read_reviews(spark, base_dir), read_listings(spark, base_dir))


def guest_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Guests by the year of their first review, and how many review in each later year."""
    return guests.guest_retention(read_reviews(spark, base_dir))


def review_surges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days by which a listing got far more reviews within four weeks than usual."""
    return demand.review_surges(read_reviews(spark, base_dir))


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected reviews per neighbourhood and month for a year."""
    return demand.demand_forecast(read_reviews(spark, base_dir), read_listings(spark, base_dir))
