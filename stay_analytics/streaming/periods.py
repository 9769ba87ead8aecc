"""Active periods of listings, kept up to date as review captures stream in.

A period is a run of review dates without a gap of more than some days. New
reviews are periods of one day. Periods that lie close enough join, whether old
or new, so a late review can extend one or close the gap between two, and the
result doesn't depend on the order of arrival. Only the periods are stored and
merged, not the reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stay_analytics.plans.stored import newest_number, read_newest, write_next
from stay_analytics.sources.tables import path_exists
from stay_analytics.streaming.jobs import REVIEW_SCHEMA, read_capture_stream, stream_folders
from stay_analytics.streaming.sinks import BATCH_COLUMN

PERIODS = "listing_id bigint, period_start date, period_end date, review_count bigint"


def join_periods(periods: DataFrame, gap_days: int) -> DataFrame:
    """Join periods of a listing that overlap or lie at most ``gap_days`` apart; counts add up."""
    in_order = Window.partitionBy("listing_id").orderBy("period_start", "period_end")
    reached = F.max("period_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.datediff("period_start", reached) > gap_days, F.lit(True))
    numbered = periods.withColumn("begins", begins).withColumn("nth", F.count_if("begins").over(in_order))
    return numbered.groupBy("listing_id", "nth").agg(
        F.min("period_start").alias("period_start"), F.max("period_end").alias("period_end"), F.sum("review_count").alias("review_count")
    ).drop("nth")


def _merge(spark: SparkSession, table_dir: str, gap_days: int) -> DataFrame:
    """Merge the days of batches since the last version into the table of periods."""
    rows_dir, changes_dir = f"{table_dir}/rows", f"{table_dir}/changes"
    merged = newest_number(spark, rows_dir)
    changes = spark.read.parquet(changes_dir) if path_exists(spark, changes_dir) else None
    newest = changes.agg(F.max(BATCH_COLUMN)).first()[0] if changes is not None else None
    if newest is None or newest == merged:
        return spark.createDataFrame([], PERIODS) if merged is None else read_newest(spark, rows_dir)
    if merged is not None:
        changes = changes.where(F.col(BATCH_COLUMN) > merged)
    # A batch that ran twice has each of its days twice.
    days = changes.groupBy(BATCH_COLUMN, "listing_id", "date").agg(F.max("review_count").alias("review_count"))
    periods = days.groupBy("listing_id", F.col("date").alias("period_start")).agg(F.sum("review_count").alias("review_count"))
    periods = periods.select("listing_id", "period_start", F.col("period_start").alias("period_end"), "review_count")
    if merged is not None:
        periods = periods.unionByName(read_newest(spark, rows_dir))
    return write_next(spark, join_periods(periods, gap_days), rows_dir, newest)


def stream_review_periods(
    spark: SparkSession, landing_dir: str, table_dir: str | None = None, checkpoint_dir: str | None = None,
    max_files_per_trigger: int | None = None, gap_days: int = 30,
) -> DataFrame:
    """Keep each listing's active periods with their numbers of reviews; returns the current table.

    Copies and later captures of a review count once: the stream's state has an
    entry for each review, so a cluster should use the RocksDB state store.
    """
    table_dir, checkpoint_dir = stream_folders(spark, f"stream_review_periods_{gap_days}", table_dir, checkpoint_dir)
    captures = read_capture_stream(spark, landing_dir, REVIEW_SCHEMA, max_files_per_trigger)
    reviews = captures.where("listing_id IS NOT NULL AND date IS NOT NULL").dropDuplicates(["id", "listing_id", "date"])

    def add_days(batch: DataFrame, batch_id: int) -> None:
        days = batch.groupBy("listing_id", "date").agg(F.count(F.lit(1)).alias("review_count"))
        days.write.mode("append").parquet(f"{table_dir}/changes/{BATCH_COLUMN}={batch_id}")

    query = (
        reviews.writeStream.outputMode("append").foreachBatch(add_days)
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return _merge(spark, table_dir.rstrip("/"), gap_days)
