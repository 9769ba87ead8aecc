"""Demand as guests' reviews show it: sudden surges for a listing, and a forecast per neighbourhood."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stay_analytics.functions.dates import month_start
from stay_analytics.operators.snapshots import latest_by_key

RECENT_DAYS, USUAL_DAYS = 28, 364
# The yearly growth that a forecast carries on lies between these.
LEAST_GROWTH, MOST_GROWTH = 0.5, 2.0


def review_surges(reviews: DataFrame, min_reviews: int = 5, factor: float = 3) -> DataFrame:
    """Days by which a listing got far more reviews within 28 days than it usually does.

    ``usual_reviews`` is its mean for 28 days in the 364 days before. Reviews
    are first counted by listing and day, so that a listing's window has at most
    one row for each calendar day.
    """
    latest = latest_by_key(reviews.select("id", "listing_id", "date", "scraped_at"), "id", "scraped_at")
    daily = latest.where("listing_id IS NOT NULL AND date IS NOT NULL").groupBy("listing_id", "date").agg(F.count(F.lit(1)).alias("n"))
    by_day = Window.partitionBy("listing_id").orderBy(F.unix_date("date"))
    earlier = F.sum("n").over(by_day.rangeBetween(1 - RECENT_DAYS - USUAL_DAYS, -RECENT_DAYS))
    return daily.select(
        "listing_id",
        "date",
        F.sum("n").over(by_day.rangeBetween(1 - RECENT_DAYS, 0)).alias("recent_reviews"),
        (F.coalesce(earlier, F.lit(0)) / (USUAL_DAYS // RECENT_DAYS)).alias("usual_reviews"),
    ).where((F.col("recent_reviews") >= min_reviews) & (F.col("recent_reviews") >= factor * F.col("usual_reviews")))


REVIEW_SURGES_SQL = """
WITH r AS (SELECT DISTINCT ON (id) * FROM reviews ORDER BY id, scraped_at DESC),
d AS (SELECT listing_id, date, count(*) AS n FROM r WHERE listing_id IS NOT NULL GROUP BY listing_id, date),
s AS (SELECT a.listing_id, a.date,
             CAST(sum(b.n) FILTER (WHERE a.date - b.date < 28) AS BIGINT) AS recent_reviews,
             coalesce(sum(b.n) FILTER (WHERE a.date - b.date >= 28), 0) / 13 AS usual_reviews
      FROM d a JOIN d b ON a.listing_id = b.listing_id AND b.date <= a.date AND a.date - b.date < 392 GROUP BY 1, 2)
SELECT * FROM s WHERE recent_reviews >= 5 AND recent_reviews >= 3 * usual_reviews
"""


def demand_forecast(reviews: DataFrame, listings: DataFrame, as_of: dt.date | str | None = None, months: int = 12) -> DataFrame:
    """Expected reviews per neighbourhood and month, from ``as_of`` on.

    A neighbourhood's level is the mean of its last two years, the older one
    brought forward by the growth of all neighbourhoods. It grows on at that
    rate and is spread over the months as the last three years of all were.
    Single neighbourhoods have too few reviews for a growth and season of their
    own. Only reviews before ``as_of`` count; by default that is the first of
    the month a year before the month of the latest review.
    """
    start = F.to_date(F.lit(as_of)) if as_of is not None else reviews.agg(F.add_months(F.trunc(F.max("date"), "month"), -12)).scalar()
    latest = latest_by_key(reviews.select("id", "listing_id", "date", "scraped_at"), "id", "scraped_at")
    homes = latest_by_key(listings.select("id", "last_scraped", "neighbourhood_cleansed"), "id", "last_scraped")
    counted = latest.where(F.col("date") < start).groupBy("listing_id", month_start("date").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    # Months before as_of: 1 to 12 are the last year.
    before = F.months_between(month_start(start), F.col("month")).cast("int")
    monthly = (
        counted.join(homes.where("neighbourhood_cleansed IS NOT NULL").withColumnRenamed("id", "listing_id"), "listing_id")
        .groupBy("neighbourhood_cleansed", before.alias("before")).agg(F.sum("n").alias("n"))
    )
    year = lambda nth: F.coalesce(F.sum(F.when(F.ceil(F.col("before") / 12) == nth, F.col("n"))), F.lit(0))
    by_season = monthly.groupBy(F.pmod(-F.col("before"), F.lit(12)).alias("slot")).agg(
        F.coalesce(F.sum(F.when(F.col("before") <= 36, F.col("n"))), F.lit(0)).alias("n"), year(1).alias("last"), year(2).alias("previous")
    )
    growth = F.least(F.greatest(F.coalesce(F.try_divide(F.sum("last"), F.sum("previous")), F.lit(1.0)), F.lit(LEAST_GROWTH)), F.lit(MOST_GROWTH))
    season = F.map_from_entries(F.collect_list(F.struct("slot", "n")))
    everywhere = by_season.agg(F.struct(growth.alias("growth"), season.alias("season"), F.sum("n").alias("total")).alias("all")).scalar()
    levels = monthly.groupBy("neighbourhood_cleansed").agg(year(1).alias("last"), year(2).alias("previous")).withColumn("all", everywhere)
    rows = levels.select(
        "neighbourhood_cleansed", ((F.col("last") + F.col("previous") * F.col("all.growth")) / 2).alias("level"), "all",
        F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead"),
    )
    share = F.coalesce(F.try_divide(F.try_element_at("all.season", F.pmod("ahead", F.lit(12))), F.col("all.total")), F.lit(0.0))
    grown = F.pow(F.col("all.growth"), F.floor(F.col("ahead") / 12) + 1)
    return rows.select("neighbourhood_cleansed", F.add_months(month_start(start), F.col("ahead")).alias("month"), (F.col("level") * grown * share).alias("forecast"))
