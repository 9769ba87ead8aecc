"""Readers for the analytics tables stored as Parquet under one base folder.

Each table lives at ``<base_dir>/<name>.parquet``. Reading goes through the
Parquet source so that Catalyst pushes filters into the scan and reads only
the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTINGS = "listings"
REVIEWS = "reviews"
LISTING_EXPORTS = "listing_exports"
REVIEW_EXPORTS = "review_exports"

# Columns of the listing snapshot table, in stored order.
LISTING_COLUMNS = (
    "id", "listing_url", "last_scraped", "name", "description", "host_id",
    "host_name", "host_since", "neighbourhood_cleansed", "latitude",
    "longitude", "room_type", "accommodates", "bathrooms", "bedrooms",
    "price", "minimum_nights", "number_of_reviews", "first_review",
    "last_review", "review_scores_rating", "reviews_per_month", "picture_url",
)

# Columns of the review capture table, in stored order.
REVIEW_COLUMNS = (
    "id", "listing_id", "date", "reviewer_id", "reviewer_name", "comments",
    "scraped_at",
)


def table_path(base_dir: str, name: str) -> str:
    """Location of a table under a base folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from a base folder."""
    return spark.read.parquet(table_path(base_dir, name))


def session_timestamps(df: DataFrame) -> DataFrame:
    """Expose wall-clock timestamp columns as Spark TIMESTAMP values.

    Parquet timestamps written without a UTC adjustment are read as
    TIMESTAMP_NTZ; the tables' consumers work with TIMESTAMP, so such
    columns are cast, reading the stored wall-clock time in the session
    time zone (UTC in the recommended settings). Other columns are untouched.
    """
    ntz = {f.name for f in df.schema.fields if f.dataType.typeName() == "timestamp_ntz"}
    if not ntz:
        return df
    return df.select(*[F.col(c).cast("timestamp").alias(c) if c in ntz else F.col(c) for c in df.columns])


def read_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing snapshots: one row per listing per scrape."""
    return session_timestamps(read_table(spark, base_dir, LISTINGS))


def read_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review captures: one row per review per scrape that captured it."""
    return session_timestamps(read_table(spark, base_dir, REVIEWS))


def read_listing_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw listing CSV files, one row per file."""
    return read_table(spark, base_dir, LISTING_EXPORTS)


def read_review_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw review CSV files, one row per file."""
    return read_table(spark, base_dir, REVIEW_EXPORTS)


def register_views(
    spark: SparkSession,
    base_dir: str,
    names: tuple[str, ...] = (LISTINGS, REVIEWS),
    prefix: str = "",
) -> list[str]:
    """Expose tables as session temp views for SQL, named ``prefix + name``.

    Jobs in this library never register views themselves (they pass
    DataFrames to ``spark.sql`` as arguments), so this explicit call is the
    only place a session's view names change. Returns the view names.
    """
    registered = []
    for name in names:
        view = f"{prefix}{name}"
        read_table(spark, base_dir, name).createOrReplaceTempView(view)
        registered.append(view)
    return registered


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))
