"""Jobs written in Spark SQL text rather than the DataFrame API.

The SQL runs over DataFrames passed as arguments (``{reviews}``,
``{listings}``), so it never registers or overwrites a session view that a
caller may own. Parameters are bound as named markers.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame


def _sql_text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def longest_reviews_sql(
    listings: DataFrame, reviews: DataFrame, min_reviews: int = 5, k: int = 5
) -> DataFrame:
    """SQL form of the comment-length ranking over (review, listing row) pairs.

    Its rules differ from the DataFrame ranking on purpose: only NULL
    comments are dropped (blank text stays), reviews of unknown listings
    drop out in the join, groups are (listing id, name), and the count is
    of non-NULL review ids over the pairs.
    """
    spark = listings.sparkSession
    return spark.sql(
        _sql_text("longest_reviews.sql"),
        args={"min_reviews": int(min_reviews), "k": int(k)},
        listings=listings,
        reviews=reviews,
    )
