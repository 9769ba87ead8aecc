"""Structured Streaming jobs over review captures and listing snapshots.

Captures land as Parquet files in a landing folder, in the order scrapes
produce them. Each job reads that folder as a stream, keeps its running
result in Spark's state store, and updates a result table after every
micro-batch. Progress and state live in the job's checkpoint folder, so a
job stopped at any point resumes from its last committed batch without
losing or counting a row twice.

Late reviews (an old review date captured by a later scrape) are ordinary
rows here: no watermark is set on review dates, so a late row updates its
own listing and month however old they are. State is then kept for every
key, which is bounded by the number of listings (and listing-months), not
by the number of reviews. The jobs that keep latest versions need no state:
each batch merges into their table. Only the job that drops exact repeats
keeps one entry per review, so a cluster should use the RocksDB state store
provider for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stay_analytics.functions.dates import month_start
from stay_analytics.session import checkpoint_root
from stay_analytics.functions.sentiment import sentiment_score
from stay_analytics.streaming.sinks import BATCH_COLUMN, change_writer, merge_changes

REVIEW_SCHEMA = (
    "id bigint, listing_id bigint, date date, reviewer_id bigint, "
    "reviewer_name string, comments string, scraped_at timestamp"
)

LISTING_SCHEMA = (
    "id bigint, listing_url string, last_scraped timestamp, name string, "
    "description string, host_id bigint, host_name string, host_since date, "
    "neighbourhood_cleansed string, latitude double, longitude double, "
    "room_type string, accommodates int, bathrooms double, bedrooms int, "
    "price string, minimum_nights int, number_of_reviews int, first_review date, "
    "last_review date, review_scores_rating double, reviews_per_month double, "
    "picture_url string"
)

REVIEW_COLUMNS = ("id", "listing_id", "date", "reviewer_id", "reviewer_name", "comments", "scraped_at")


def read_capture_stream(
    spark: SparkSession, landing_dir: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of rows from Parquet files arriving in ``landing_dir``, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


# ---------------------------------------------------------------------------
# Streaming transformations (DataFrame -> streaming DataFrame)


def running_review_counts(captures: DataFrame) -> DataFrame:
    """Review rows per listing id (NULL a group), repeats and blank comments included."""
    return captures.groupBy("listing_id").agg(F.count(F.lit(1)).alias("number_of_reviews"))


def distinct_captures(captures: DataFrame, watermark_delay: str | None = None) -> DataFrame:
    """Review rows without exact repeats: first arrival per (id, scraped_at).

    Without a watermark every (id, scraped_at) key stays in state, so a
    repeat is dropped however late it arrives. With ``watermark_delay``
    (for example ``"2 days"``) state for keys older than the watermark on
    ``scraped_at`` is evicted; that is exact only when captures arrive in
    ``scraped_at`` order within the delay, as scrape landings do.
    """
    if watermark_delay:
        captures = captures.withWatermark("scraped_at", watermark_delay)
    return captures.dropDuplicates(["id", "scraped_at"])


def running_sentiment(captures: DataFrame) -> DataFrame:
    """Scored rows and mean sentiment per known listing, NULL comments skipped."""
    scored = captures.where(F.col("listing_id").isNotNull() & F.col("comments").isNotNull())
    return scored.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.avg(sentiment_score("comments")).alias("average_sentiment"),
    )


def running_monthly_counts(captures: DataFrame) -> DataFrame:
    """Review rows per (listing id, month of the review date), late rows included."""
    return captures.groupBy("listing_id", month_start("date").alias("month")).agg(
        F.count(F.lit(1)).alias("review_rows")
    )


# ---------------------------------------------------------------------------
# Runners: start, process what has landed, stop.


def stream_folders(
    spark: SparkSession, job: str, table_dir: str | None, checkpoint_dir: str | None
) -> tuple[str, str]:
    """Result and checkpoint folders; missing ones go under the session's checkpoint folder.

    The defaults are stable per job name, so a restarted job finds its
    state again.
    """
    if table_dir is None or checkpoint_dir is None:
        root = f"{checkpoint_root(spark)}/streams/{job}"
        table_dir = table_dir or f"{root}/table"
        checkpoint_dir = checkpoint_dir or f"{root}/checkpoint"
    return table_dir, checkpoint_dir


def run_keyed(
    result: DataFrame, table_dir: str, checkpoint_dir: str, keys: Sequence[str], order_col: str = BATCH_COLUMN
) -> DataFrame:
    """Run a stream over everything that has landed, update its keyed table and return that.

    Uses the ``availableNow`` trigger: all landed files are processed in
    micro-batches bounded by the source's rate limit, then the query stops.
    Starting it again later picks up only files that landed since.
    """
    spark, table_dir = result.sparkSession, table_dir.rstrip("/")
    query = (
        result.writeStream.outputMode("update")
        .foreachBatch(change_writer(table_dir, keys, order_col))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    table = merge_changes(spark, table_dir, keys, order_col)
    return spark.createDataFrame([], result.schema) if table is None else table


def run_append(result: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Run an append-only stream into a Parquet table with exactly-once commits."""
    query = (
        result.writeStream.outputMode("append")
        .format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def stream_review_counts(
    spark: SparkSession, landing_dir: str, table_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep review-row counts per listing; returns the current result table."""
    table_dir, checkpoint_dir = stream_folders(spark, "stream_review_counts", table_dir, checkpoint_dir)
    captures = read_capture_stream(spark, landing_dir, REVIEW_SCHEMA, max_files_per_trigger)
    return run_keyed(running_review_counts(captures), table_dir, checkpoint_dir, ["listing_id"])


def stream_latest_reviews(
    spark: SparkSession, landing_dir: str, table_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert the latest capture of each review id; returns the current table."""
    table_dir, checkpoint_dir = stream_folders(spark, "stream_latest_reviews", table_dir, checkpoint_dir)
    captures = read_capture_stream(spark, landing_dir, REVIEW_SCHEMA, max_files_per_trigger)
    return run_keyed(captures, table_dir, checkpoint_dir, ["id"], "scraped_at")


def stream_distinct_reviews(
    spark: SparkSession, landing_dir: str, table_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None, watermark_delay: str | None = None,
) -> DataFrame:
    """Append each distinct review row once; returns the output table."""
    table_dir, checkpoint_dir = stream_folders(spark, "stream_distinct_reviews", table_dir, checkpoint_dir)
    captures = read_capture_stream(spark, landing_dir, REVIEW_SCHEMA, max_files_per_trigger)
    run_append(distinct_captures(captures, watermark_delay), table_dir, checkpoint_dir)
    return spark.read.parquet(table_dir).select(*REVIEW_COLUMNS)


def stream_review_sentiment(
    spark: SparkSession, landing_dir: str, table_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep mean sentiment per listing; returns the current result table."""
    table_dir, checkpoint_dir = stream_folders(spark, "stream_review_sentiment", table_dir, checkpoint_dir)
    captures = read_capture_stream(spark, landing_dir, REVIEW_SCHEMA, max_files_per_trigger)
    return run_keyed(running_sentiment(captures), table_dir, checkpoint_dir, ["listing_id"])


def stream_monthly_review_counts(
    spark: SparkSession, landing_dir: str, table_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep review rows per listing and month; returns the current result table."""
    table_dir, checkpoint_dir = stream_folders(spark, "stream_monthly_review_counts", table_dir, checkpoint_dir)
    captures = read_capture_stream(spark, landing_dir, REVIEW_SCHEMA, max_files_per_trigger)
    return run_keyed(running_monthly_counts(captures), table_dir, checkpoint_dir, ["listing_id", "month"])


def stream_latest_listings(
    spark: SparkSession, landing_dir: str, table_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert the latest snapshot of each listing id; returns the current table."""
    table_dir, checkpoint_dir = stream_folders(spark, "stream_latest_listings", table_dir, checkpoint_dir)
    captures = read_capture_stream(spark, landing_dir, LISTING_SCHEMA, max_files_per_trigger)
    return run_keyed(captures, table_dir, checkpoint_dir, ["id"], "last_scraped")
