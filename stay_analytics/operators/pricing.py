"""Price parsing, price thresholds and price bands over listing snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.functions.prices import (
    DEFAULT_BAND_BOUNDS,
    band_rank,
    price_band,
    price_number,
)
from stay_analytics.functions.python_forms import price_band_udf
from stay_analytics.operators.sql_snippets import PRICE_BAND_SQL, PRICE_NUM_SQL


def raw_prices(listings: DataFrame) -> DataFrame:
    """Stored price text of every row that has one, junk included."""
    return listings.where(F.col("price").isNotNull()).select("price")


RAW_PRICES_SQL = "SELECT price FROM listings WHERE price IS NOT NULL"


def numeric_prices(listings: DataFrame, out: str = "price_num") -> DataFrame:
    """All rows and columns unchanged, plus the numeric price in ``out``."""
    return listings.withColumn(out, price_number("price"))


NUMERIC_PRICES_SQL = f"SELECT *, {PRICE_NUM_SQL} AS price_num FROM listings"


def expensive_listings(listings: DataFrame, above: float = 5000) -> DataFrame:
    """Rows priced strictly above ``above``."""
    priced = listings.select("id", "name", price_number("price").alias("price_num"))
    return priced.where(F.col("price_num") > F.lit(above))


EXPENSIVE_LISTINGS_SQL = f"""
SELECT id, name, price_num FROM (SELECT id, name, {PRICE_NUM_SQL} AS price_num FROM listings)
WHERE price_num > 5000
"""


def max_price(listings: DataFrame) -> DataFrame:
    """One row: the highest numeric price, NULL when none is numeric."""
    return listings.agg(F.max(price_number("price")).alias("max_price"))


MAX_PRICE_SQL = f"SELECT max({PRICE_NUM_SQL}) AS max_price FROM listings"


def priciest_listings(listings: DataFrame) -> DataFrame:
    """Every row tied at the highest numeric price.

    The maximum is a scalar subquery: Spark runs the one-row aggregate
    first and filters the scan with its value, so no row travels to one
    task and nothing returns to the Python process.
    """
    priced = listings.select("id", "name", price_number("price").alias("price_num"))
    top = priced.agg(F.max("price_num")).scalar()
    return priced.where(F.col("price_num") == top)


PRICIEST_LISTINGS_SQL = f"""
WITH p AS (SELECT id, name, {PRICE_NUM_SQL} AS price_num FROM listings)
SELECT id, name, price_num FROM p WHERE price_num = (SELECT max(price_num) FROM p)
"""


def price_categories(
    listings: DataFrame,
    bounds: tuple[float, float] = DEFAULT_BAND_BOUNDS,
    method: str = "native",
) -> DataFrame:
    """Band label of every row that has a numeric price.

    ``method="udf"`` labels in a pandas UDF instead of a native ``when``
    chain; the result is the same and the plan gains a Python stage.
    """
    priced = listings.select("id", "price", price_number("price").alias("price_numeric"))
    if method == "udf":
        band = price_band_udf("price_numeric", bounds)
    elif method == "native":
        band = price_band("price_numeric", bounds)
    else:
        raise ValueError(f"unknown method {method!r}")
    return priced.where(F.col("price_numeric").isNotNull()).withColumn("price_category", band)


PRICE_CATEGORIES_SQL = f"""
SELECT id, price, price_num AS price_numeric, {PRICE_BAND_SQL} AS price_category
FROM (SELECT id, price, {PRICE_NUM_SQL} AS price_num FROM listings) WHERE price_num IS NOT NULL
"""


def price_category_counts(
    listings: DataFrame, bounds: tuple[float, float] = DEFAULT_BAND_BOUNDS
) -> DataFrame:
    """Rows per band, cheapest band first; empty bands are absent."""
    counts = (
        price_categories(listings, bounds)
        .groupBy("price_category")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.orderBy(band_rank("price_category")).select("price_category", "count")


PRICE_CATEGORY_COUNTS_SQL = f"""
SELECT {PRICE_BAND_SQL} AS price_category, count(*) AS count
FROM (SELECT {PRICE_NUM_SQL} AS price_num FROM listings) WHERE price_num IS NOT NULL
GROUP BY 1
"""


def price_by_bedrooms(listings: DataFrame) -> DataFrame:
    """Count, mean, minimum and maximum numeric price per bedroom count."""
    priced = listings.select("bedrooms", price_number("price").alias("price_num")).where(
        F.col("price_num").isNotNull()
    )
    return priced.groupBy("bedrooms").agg(
        F.count(F.lit(1)).alias("listings_count"),
        F.avg("price_num").alias("avg_price"),
        F.min("price_num").alias("min_price"),
        F.max("price_num").alias("max_price"),
    )


PRICE_BY_BEDROOMS_SQL = f"""
SELECT bedrooms, count(*) AS listings_count, avg(price_num) AS avg_price,
       min(price_num) AS min_price, max(price_num) AS max_price
FROM (SELECT bedrooms, {PRICE_NUM_SQL} AS price_num FROM listings)
WHERE price_num IS NOT NULL GROUP BY bedrooms
"""
