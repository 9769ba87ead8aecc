"""Supply: listings on offer on each day, and the current market in all its subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stay_analytics.functions.prices import price_band, price_number
from stay_analytics.operators.snapshots import latest_by_key
from stay_analytics.operators.sql_snippets import PRICE_BAND_SQL, PRICE_NUM_SQL


def supply_timeline(listings: DataFrame) -> DataFrame:
    """Listings on offer per neighbourhood and day, from its first listing's first day to the last one's last.

    A listing is on offer from its earliest review or snapshot to its latest
    snapshot, in the neighbourhood of the latter. Each adds one on its first day
    and takes one away after its last. Summed up by day, a neighbourhood has at
    most one row for each calendar day, however many listings it has.
    """
    spans = (
        listings.select("id", "last_scraped", "first_review", "neighbourhood_cleansed")
        .groupBy("id")
        .agg(
            F.least(F.min("first_review"), F.to_date(F.min("last_scraped"))).alias("first_day"),
            F.to_date(F.max("last_scraped")).alias("last_day"),
            F.max_by(F.struct("neighbourhood_cleansed"), "last_scraped").alias("place"),
        )
    )
    steps = F.explode(
        F.array(
            F.struct(F.col("first_day").alias("day"), F.lit(1).alias("step")),
            F.struct(F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("step")),
        )
    ).alias("change")
    changes = spans.select("place", steps).groupBy("place", F.col("change.day").alias("day")).agg(F.sum("change.step").alias("step"))
    by_day = Window.partitionBy("place").orderBy("day")
    held = changes.select(
        "place", "day", F.sum("step").over(by_day).alias("listing_count"), F.date_sub(F.lead("day").over(by_day), 1).alias("until")
    ).where("until IS NOT NULL")
    return held.select("place.neighbourhood_cleansed", F.explode(F.sequence("day", "until")).alias("day"), "listing_count")


SUPPLY_TIMELINE_SQL = """
WITH s AS (SELECT id, least(min(first_review), CAST(min(last_scraped) AS DATE)) AS a, CAST(max(last_scraped) AS DATE) AS b,
                  arg_max(row(neighbourhood_cleansed), last_scraped) AS place FROM listings GROUP BY id),
n AS (SELECT place, min(a) AS a, max(b) AS b FROM s GROUP BY place),
d AS (SELECT place, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM n)
SELECT struct_extract(d.place, 1) AS neighbourhood_cleansed, d.day, count(s.id) AS listing_count
FROM d LEFT JOIN s ON s.place IS NOT DISTINCT FROM d.place AND d.day BETWEEN s.a AND s.b GROUP BY d.place, d.day
"""


def market_cube(listings: DataFrame) -> DataFrame:
    """Current listings, hosts and median price by neighbourhood, room type and price band, with every subtotal.

    The ``by_`` columns tell which of the three a row is grouped by, so a NULL
    that stands for all values can't be taken for a missing one.
    """
    columns = ("neighbourhood_cleansed", "room_type", "host_id", "price")
    current = latest_by_key(listings.select("id", "last_scraped", *columns), "id", "last_scraped")
    priced = current.withColumn("price_num", price_number("price")).withColumn("price_category", price_band("price_num"))
    dimensions = {"neighbourhood_cleansed": "by_neighbourhood", "room_type": "by_room_type", "price_category": "by_price_category"}
    return (
        priced.cube(*dimensions)
        .agg(
            *[(F.grouping(c) == 0).alias(flag) for c, flag in dimensions.items()],
            F.count(F.lit(1)).alias("listing_count"),
            F.count_distinct("host_id").alias("host_count"),
            F.median("price_num").alias("median_price"),
        )
        .select(*dimensions.values(), *dimensions, "listing_count", "host_count", "median_price")
    )


MARKET_CUBE_SQL = f"""
WITH l AS (SELECT DISTINCT ON (id) *, {PRICE_NUM_SQL} AS price_num FROM listings ORDER BY id, last_scraped DESC),
c AS (SELECT *, {PRICE_BAND_SQL} AS price_category FROM l)
SELECT grouping(neighbourhood_cleansed) = 0 AS by_neighbourhood, grouping(room_type) = 0 AS by_room_type,
       grouping(price_category) = 0 AS by_price_category, neighbourhood_cleansed, room_type, price_category,
       count(*) AS listing_count, count(DISTINCT host_id) AS host_count, median(price_num) AS median_price
FROM c GROUP BY CUBE (neighbourhood_cleansed, room_type, price_category)
"""
