"""Current-state tables from repeated scrapes, and price history across them.

Listings are scraped periodically and reviews are captured once per scrape
that sees them, so both tables hold several versions of one entity. The
latest version per key is a ``max_by`` aggregate: it has a map-side partial
step, needs no sort, and its result does not depend on the order or the
grouping in which versions arrive, which is what makes incremental merges
(upserts) safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from stay_analytics.functions.prices import price_number
from stay_analytics.operators.sql_snippets import PRICE_NUM_SQL


def latest_by_key(df: DataFrame, key: str | Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``, all columns unchanged.

    Rows equal in key and ``order_col`` must be equal in every column, so
    ties cannot change the result. A NULL ``order_col`` never wins over a
    non-NULL one.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols])
    latest = df.groupBy(*keys).agg(F.max_by(packed, F.col(order_col)).alias("_latest"))
    return latest.select(*[F.col(f"_latest.{c}").alias(c) for c in cols])


def merge_latest(
    current: DataFrame, updates: DataFrame, key: str | Sequence[str], order_col: str
) -> DataFrame:
    """Upsert ``updates`` into ``current``: a key's row changes only for a later version.

    Older or equal versions change nothing, and keys never disappear.
    """
    return latest_by_key(current.unionByName(updates), key, order_col)


def latest_listings(listings: DataFrame) -> DataFrame:
    """Latest snapshot of every listing id."""
    return latest_by_key(listings, "id", "last_scraped")


LATEST_LISTINGS_SQL = "SELECT DISTINCT ON (id) * FROM listings ORDER BY id, last_scraped DESC"


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Latest capture of every review id; an edited comment replaces its earlier text."""
    return latest_by_key(reviews, "id", "scraped_at")


LATEST_REVIEWS_SQL = "SELECT DISTINCT ON (id) * FROM reviews ORDER BY id, scraped_at DESC"


def listing_price_history(listings: DataFrame) -> DataFrame:
    """Price at each distinct (id, scrape), beside the price of the previous scrape.

    One hash partitioning by id serves both the removal of repeated
    snapshots and the window over each listing's scrapes, so the plan
    shuffles once. A listing has one row per scrape, so no window
    partition grows with the data.
    """
    snaps = (
        listings.select("id", "last_scraped", "price")
        .repartition("id")
        .dropDuplicates(["id", "last_scraped"])
        .withColumn("price_num", price_number("price"))
    )
    w = Window.partitionBy("id").orderBy("last_scraped")
    prev_price = F.lag("price").over(w)
    is_first = F.row_number().over(w) == 1
    return snaps.select(
        "id",
        "last_scraped",
        "price",
        "price_num",
        F.lag("price_num").over(w).alias("previous_price_num"),
        F.when(is_first, F.lit(False))
        .otherwise(~F.col("price").eqNullSafe(prev_price))
        .alias("price_changed"),
    )


LISTING_PRICE_HISTORY_SQL = f"""
WITH s AS (SELECT DISTINCT id, last_scraped, price FROM listings)
SELECT id, last_scraped, price, {PRICE_NUM_SQL} AS price_num,
       lag({PRICE_NUM_SQL}) OVER (PARTITION BY id ORDER BY last_scraped) AS previous_price_num,
       CASE WHEN row_number() OVER (PARTITION BY id ORDER BY last_scraped) = 1 THEN false
            ELSE price IS DISTINCT FROM lag(price) OVER (PARTITION BY id ORDER BY last_scraped) END
         AS price_changed
FROM s
"""


def review_count_mismatch(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Listings whose stored review count differs from their captured distinct reviews.

    The stored count comes from the latest snapshot. Reviews are reduced to
    one count per listing (distinct review ids) before the join, and
    listings without reviews count 0.
    """
    stored = (
        latest_by_key(listings.select("id", "last_scraped", "number_of_reviews"), "id", "last_scraped")
        .select("id", F.col("number_of_reviews").alias("stored_reviews"))
    )
    counted = (
        reviews.where(F.col("listing_id").isNotNull())
        .groupBy("listing_id")
        .agg(F.count_distinct("id").alias("_counted"))
    )
    joined = stored.join(counted, F.col("id") == F.col("listing_id"), "left")
    counted_reviews = F.coalesce(F.col("_counted"), F.lit(0)).cast("bigint")
    return joined.select(
        "id",
        "stored_reviews",
        counted_reviews.alias("counted_reviews"),
        (counted_reviews - F.col("stored_reviews")).alias("difference"),
    ).where(F.col("difference") != 0)


REVIEW_COUNT_MISMATCH_SQL = """
WITH latest AS (SELECT DISTINCT ON (id) id, number_of_reviews FROM listings ORDER BY id, last_scraped DESC),
counted AS (SELECT listing_id, count(DISTINCT id) AS n FROM reviews GROUP BY listing_id)
SELECT l.id, l.number_of_reviews AS stored_reviews, coalesce(c.n, 0) AS counted_reviews,
       coalesce(c.n, 0) - l.number_of_reviews AS difference
FROM latest l LEFT JOIN counted c ON c.listing_id = l.id
WHERE coalesce(c.n, 0) - l.number_of_reviews <> 0
"""


def price_change_summary(listings: DataFrame) -> DataFrame:
    """Per calendar month of a snapshot: how many listings changed price since their previous one.

    Built on :func:`listing_price_history`. ``compared`` counts snapshots
    that have a previous snapshot; ``changed`` those whose price text
    differs from it; ``mean_relative_change`` is the mean of
    (price - previous) / previous over snapshots where both prices are
    numeric and the previous one is positive (NULL when there is none).
    """
    history = listing_price_history(listings).withColumn(
        "_has_prev", F.lag("last_scraped").over(Window.partitionBy("id").orderBy("last_scraped")).isNotNull()
    )
    relative = F.when(
        F.col("previous_price_num") > 0,
        (F.col("price_num") - F.col("previous_price_num")) / F.col("previous_price_num"),
    )
    return (
        history.where(F.col("_has_prev"))
        .groupBy(F.trunc(F.to_date("last_scraped"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("compared"),
            F.count_if(F.col("price_changed")).alias("changed"),
            F.avg(relative).alias("mean_relative_change"),
        )
    )


PRICE_CHANGE_SUMMARY_SQL = f"""
WITH s AS (SELECT DISTINCT id, last_scraped, price FROM listings),
h AS (SELECT id, last_scraped, price, {PRICE_NUM_SQL} AS price_num,
             lag({PRICE_NUM_SQL}) OVER (PARTITION BY id ORDER BY last_scraped) AS prev_num,
             lag(price) OVER (PARTITION BY id ORDER BY last_scraped) AS prev_price,
             row_number() OVER (PARTITION BY id ORDER BY last_scraped) AS rn
      FROM s)
SELECT CAST(date_trunc('month', last_scraped) AS DATE) AS month, count(*) AS compared,
       count(*) FILTER (WHERE price IS DISTINCT FROM prev_price) AS changed,
       avg(CASE WHEN prev_num > 0 THEN (price_num - prev_num) / prev_num END) AS mean_relative_change
FROM h WHERE rn > 1 GROUP BY 1
"""


def scrape_runs(listings: DataFrame, gap_days: int = 1) -> DataFrame:
    """Scrape runs: maximal stretches of scrape dates with no gap over ``gap_days``.

    A scrape takes more than a day, so its snapshots carry neighbouring
    dates. The run number is computed over the distinct scrape dates only,
    a table bounded by the calendar (one row per day with snapshots), so
    ordering it in one task is cheap whatever the number of listings.
    Returns (scrape_date, run, run_start, run_end).
    """
    days = listings.select(F.to_date("last_scraped").alias("scrape_date")).where(
        F.col("scrape_date").isNotNull()
    ).distinct()
    ordered = Window.orderBy("scrape_date")
    starts = days.withColumn(
        "_new",
        F.coalesce(
            (F.datediff("scrape_date", F.lag("scrape_date").over(ordered)) > gap_days).cast("int"),
            F.lit(1),
        ),
    )
    numbered = starts.withColumn(
        "run", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    )
    bounds = Window.partitionBy("run")
    return numbered.select(
        "scrape_date",
        F.col("run").cast("int").alias("run"),
        F.min("scrape_date").over(bounds).alias("run_start"),
        F.max("scrape_date").over(bounds).alias("run_end"),
    )


def listing_churn(listings: DataFrame, gap_days: int = 1) -> DataFrame:
    """Per scrape run: listings seen, new since the previous run, gone since it, kept.

    ``new_listings`` are ids seen in the run but not in the previous one,
    ``gone_listings`` ids seen in the previous run but not in this one and
    ``kept_listings`` ids seen in both. The first run has no previous run,
    so all its listings are new and none are gone.
    """
    runs = scrape_runs(listings, gap_days)
    pairs = (
        listings.select("id", F.to_date("last_scraped").alias("scrape_date"))
        .join(F.broadcast(runs.select("scrape_date", "run")), "scrape_date")
        .select("id", "run")
        .repartition("id")
        .distinct()
    )
    by_run = Window.partitionBy("id").orderBy("run")
    kept = F.coalesce(F.lag("run").over(by_run) == F.col("run") - 1, F.lit(False))
    leaves = F.coalesce(F.lead("run").over(by_run) != F.col("run") + 1, F.lit(True))
    per_run = (
        pairs.select("run", kept.alias("_kept"), leaves.alias("_leaves"))
        .groupBy("run")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_if(~F.col("_kept")).alias("new_listings"),
            F.count_if("_leaves").alias("_leaving"),
            F.count_if("_kept").alias("kept_listings"),
        )
    )
    run_dates = runs.select("run", "run_start", "run_end").distinct()
    # One row per run from here on; those that leave a run are gone in the next.
    gone = F.coalesce(F.lag("_leaving").over(Window.orderBy("run")), F.lit(0))
    return per_run.join(run_dates, "run").select(
        "run", "run_start", "run_end", "listings", "new_listings", gone.alias("gone_listings"), "kept_listings"
    )


LISTING_CHURN_SQL = """
WITH days AS (SELECT DISTINCT CAST(last_scraped AS DATE) AS d FROM listings WHERE last_scraped IS NOT NULL),
starts AS (SELECT d, CASE WHEN date_diff('day', lag(d) OVER (ORDER BY d), d) > 1 THEN 1
                          WHEN lag(d) OVER (ORDER BY d) IS NULL THEN 1 ELSE 0 END AS is_new FROM days),
runs AS (SELECT d, CAST(sum(is_new) OVER (ORDER BY d ROWS UNBOUNDED PRECEDING) AS INTEGER) AS run FROM starts),
bounds AS (SELECT run, min(d) AS run_start, max(d) AS run_end FROM runs GROUP BY run),
pairs AS (SELECT DISTINCT l.id, r.run FROM listings l JOIN runs r ON r.d = CAST(l.last_scraped AS DATE)),
per_run AS (
  SELECT p.run, count(*) AS listings,
         count(*) FILTER (WHERE q.id IS NULL) AS new_listings,
         count(*) FILTER (WHERE q.id IS NOT NULL) AS kept_listings
  FROM pairs p LEFT JOIN pairs q ON q.id = p.id AND q.run = p.run - 1 GROUP BY p.run),
gone AS (
  SELECT q.run + 1 AS run, count(*) AS gone_listings FROM pairs q
  WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.id = q.id AND p.run = q.run + 1) GROUP BY 1)
SELECT b.run, b.run_start, b.run_end, p.listings, p.new_listings,
       coalesce(g.gone_listings, 0) AS gone_listings, p.kept_listings
FROM per_run p JOIN bounds b ON b.run = p.run LEFT JOIN gone g ON g.run = p.run
"""
