"""Listings compared with each other: the nearest similar ones, and the ones that no other beats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stay_analytics.functions.prices import price_number
from stay_analytics.operators.snapshots import latest_by_key
from stay_analytics.operators.sql_snippets import PRICE_NUM_SQL

EARTH_RADIUS_M = 6_371_000
# Edge of the smallest cube in metres. Edges double from level to level; the
# largest cube holds the whole globe.
SMALLEST_CUBE_M, CUBE_LEVELS = 4, 22


def _current(listings: DataFrame, *columns: str) -> DataFrame:
    """The latest snapshot of each listing, with its numeric price."""
    latest = latest_by_key(listings.select("id", "last_scraped", "price", *columns), "id", "last_scraped")
    return latest.select("id", *columns, price_number("price").alias("price_num"))


def great_circle_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance on the globe in whole metres."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), F.lit(2))
    part = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(part, F.lit(1.0))))).cast("bigint")


def comparable_listings(listings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest listings of the same room type and size that have a price, nearest first.

    Only nearby listings meet. The globe lies in a grid of cubes, on levels of
    doubling size. Each listing first meets those in the smallest cube around it
    that holds ``k`` others. The ``k``-th nearest of these tells how far away a
    comparable can be at most; then the listing meets all within that reach. So
    the join grows with the number of listings, not with the size of a city. Of
    listings at one spot only the first ``k + 1`` ids can be anyone's comparables.
    """
    kind = ["room_type", "accommodates"]
    current = _current(listings, "latitude", "longitude", *kind)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    placed = current.withColumns({c: (1 + a) * EARTH_RADIUS_M for c, a in axes.items()})
    cubes = {f"c{c}": F.floor(F.col(c) / SMALLEST_CUBE_M) for c in axes}
    placed = placed.withColumns(cubes)

    spot = Window.partitionBy(*kind, "latitude", "longitude").orderBy("id")
    priced = placed.where("price_num IS NOT NULL").withColumn("nth", F.row_number().over(spot)).where(F.col("nth") <= k + 1)
    at_level = [F.expr(f"shiftright({c}, level)").alias(c) for c in cubes]
    levels = F.explode(F.sequence(F.lit(0), F.lit(CUBE_LEVELS))).alias("level")
    full = (
        priced.groupBy(*kind, *cubes).agg(F.count(F.lit(1)).alias("n"))
        .select(*kind, *cubes, "n", levels)
        .groupBy(*kind, "level", *at_level).agg(F.sum("n").alias("n"))
        .where(F.col("n") > k).drop("n")
    )
    cells = placed.select(*kind, *cubes).distinct()
    enough = (
        cells.select(*kind, *[F.col(c).alias(f"own_{c}") for c in cubes], *cubes, levels)
        .select(*kind, *[f"own_{c}" for c in cubes], "level", *at_level)
        .join(full, [*kind, "level", *cubes])
        .groupBy(*kind, *[F.col(f"own_{c}").alias(c) for c in cubes]).agg(F.min("level").alias("level"))
    )
    offered = priced.select(
        levels, *kind, *cubes, F.col("id").alias("comparable_id"), F.col("price_num").alias("comparable_price"),
        F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b"),
    ).select("level", *kind, *at_level, "comparable_id", "comparable_price", "lat_b", "lon_b")
    distance = great_circle_m(F.col("latitude"), F.col("longitude"), F.col("lat_b"), F.col("lon_b"))
    cube = [*kind, "level", *cubes]
    # Each row meets dozens, so as many tasks as usual join them, not as few as would hold the rows.
    tasks = int(listings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    meet = lambda rows: rows.repartition(tasks, *cube).join(offered, cube).where(F.col("id") != F.col("comparable_id"))

    own = placed.join(enough, [*kind, *cubes], "left").withColumn("level", F.coalesce("level", F.lit(CUBE_LEVELS)))
    own = own.select("id", *kind, "level", *at_level, "latitude", "longitude")
    # A listing's rows share its cube, so ranking them needs no further shuffle.
    in_cube = Window.partitionBy(*cube, "id").orderBy("distance_m")
    search = (
        meet(own).withColumn("distance_m", distance)
        .withColumn("nth", F.row_number().over(in_cube)).where(F.col("nth") <= k)
        .groupBy(*cube, "id", "latitude", "longitude").agg(F.max("distance_m").alias("reach"))
    )
    # Cubes at least twice as wide as the reach, so that few of them cover it. The metre is for rounded distances.
    reach = F.col("reach") + 1
    level = F.ceil(F.log2(reach / SMALLEST_CUBE_M)).cast("int") + 1
    search = search.withColumn("level", F.greatest(F.lit(0), F.least(level, F.lit(CUBE_LEVELS))))
    edge = F.expr(f"shiftleft({SMALLEST_CUBE_M}, level)")
    for c, a in axes.items():
        centre = (1 + a) * EARTH_RADIUS_M
        search = search.withColumn(f"c{c}", F.explode(F.sequence(F.floor((centre - reach) / edge), F.floor((centre + reach) / edge))))
    near = meet(search).where(distance <= F.col("reach")).select("id", "comparable_id", distance.alias("distance_m"), "comparable_price")
    order = Window.partitionBy("id").orderBy("distance_m", "comparable_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "id", "rank", "comparable_id", "distance_m", "comparable_price"
    )


COMPARABLE_LISTINGS_SQL = f"""
WITH l AS (SELECT DISTINCT ON (id) *, {PRICE_NUM_SQL} AS price_num FROM listings ORDER BY id, last_scraped DESC),
p AS (SELECT a.id, b.id AS comparable_id, b.price_num AS comparable_price,
             CAST(round(2 * {EARTH_RADIUS_M} * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * sin(radians(b.longitude - a.longitude) / 2) ** 2)))) AS BIGINT) AS distance_m
      FROM l a JOIN l b ON a.room_type = b.room_type AND a.accommodates = b.accommodates AND a.id <> b.id
      WHERE b.price_num IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY distance_m, comparable_id) AS INTEGER) AS rank FROM p)
SELECT id, rank, comparable_id, distance_m, comparable_price FROM r WHERE rank <= 10
"""


def best_value_frontier(listings: DataFrame) -> DataFrame:
    """Per neighbourhood, the listings that no other beats in price, rating and room for guests.

    One listing beats another if it is no worse in all three and better in one.
    Listings first shrink to the lowest price for each rating and size. Such an
    offer also stands for all smaller sizes of the neighbourhood; for each of
    these one pass from the best rating down finds the lowest price so far, which
    beats whatever costs as much or more. No two listings are compared.
    """
    taking_part = _current(listings, "neighbourhood_cleansed", "review_scores_rating", "accommodates").where(
        "price_num > 0 AND review_scores_rating IS NOT NULL"
    )
    place = F.struct("neighbourhood_cleansed").alias("place")  # two NULLs are one place
    offers = taking_part.groupBy(place, "accommodates", F.col("review_scores_rating").alias("rating")).agg(F.min("price_num").alias("price"))
    sizes = offers.groupBy("place").agg(F.collect_set("accommodates").alias("sizes"))
    standing_for = (
        offers.join(sizes, "place")
        .select("place", "rating", "price", "accommodates", F.explode("sizes").alias("size"))
        .where("size <= accommodates")
        .groupBy("place", "size", "rating")
        .agg(
            F.min("price").alias("lowest"),
            F.min(F.when(F.col("accommodates") > F.col("size"), F.col("price"))).alias("larger"),
            F.min(F.when(F.col("accommodates") == F.col("size"), F.col("price"))).alias("price"),
        )
    )
    better = Window.partitionBy("place", "size").orderBy(F.desc("rating")).rowsBetween(Window.unboundedPreceding, -1)
    beaten = F.least(F.min("lowest").over(better), F.col("larger")) <= F.col("price")
    best = standing_for.withColumn("beaten", F.coalesce(beaten, F.lit(False))).where("price IS NOT NULL AND NOT beaten")
    best = best.select("place", F.col("size").alias("accommodates"), F.col("rating").alias("review_scores_rating"), F.col("price").alias("price_num"))
    keys = ["place", "accommodates", "review_scores_rating", "price_num"]
    return taking_part.withColumn("place", place).join(best, keys, "left_semi").select(
        "id", "neighbourhood_cleansed", "price_num", "review_scores_rating", "accommodates"
    )


BEST_VALUE_FRONTIER_SQL = f"""
WITH l AS (SELECT DISTINCT ON (id) *, {PRICE_NUM_SQL} AS price_num FROM listings ORDER BY id, last_scraped DESC),
t AS (SELECT * FROM l WHERE price_num > 0 AND review_scores_rating IS NOT NULL)
SELECT id, neighbourhood_cleansed, price_num, review_scores_rating, accommodates FROM t a
WHERE NOT EXISTS (
  SELECT 1 FROM t b WHERE b.neighbourhood_cleansed IS NOT DISTINCT FROM a.neighbourhood_cleansed
    AND b.price_num <= a.price_num AND b.review_scores_rating >= a.review_scores_rating AND b.accommodates >= a.accommodates
    AND (b.price_num < a.price_num OR b.review_scores_rating > a.review_scores_rating OR b.accommodates > a.accommodates))
"""
