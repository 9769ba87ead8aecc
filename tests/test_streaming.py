"""Streaming jobs: final tables equal the batch answers, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import glob
import os
import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stay_analytics.operators import reviews as review_ops
from stay_analytics.operators import snapshots
from stay_analytics.operators.sentiment import review_sentiment
from stay_analytics.sources.tables import read_listings, read_reviews
from stay_analytics.streaming import jobs as sj
from stay_analytics.streaming.sinks import change_writer


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def land(df, time_col, landing, days=None):
    """Append the rows of the given scrape days (all when None) to a landing folder."""
    day = F.to_date(time_col)
    all_days = [r[0] for r in df.select(day.alias("d")).distinct().orderBy("d").collect()]
    for d in all_days if days is None else days:
        df.where(day == F.lit(d)).coalesce(1).write.mode("append").parquet(landing)
    return all_days


@pytest.fixture()
def run_dir(scratch_dir):
    path = os.path.join(scratch_dir, f"stream-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def test_counts_survive_a_restart(spark, sf001_dir, run_dir):
    reviews = read_reviews(spark, sf001_dir)
    landing, table, ckpt = (os.path.join(run_dir, n) for n in ("landing", "table", "ckpt"))
    days = [r[0] for r in reviews.select(F.to_date("scraped_at").alias("d")).distinct().orderBy("d").collect()]
    half = len(days) // 2
    land(reviews, "scraped_at", landing, days[:half])
    first = sj.stream_review_counts(spark, landing, table, ckpt, max_files_per_trigger=2)
    early = reviews.where(F.to_date("scraped_at").isin(days[:half]))
    assert rows(first) == rows(review_ops.reviews_per_listing(early))
    # The job stops; more scrapes land; the same job resumes from its checkpoint.
    land(reviews, "scraped_at", landing, days[half:])
    final = sj.stream_review_counts(spark, landing, table, ckpt, max_files_per_trigger=2)
    assert rows(final) == rows(review_ops.reviews_per_listing(reviews))


@pytest.mark.parametrize(
    "job, key, expected",
    [
        (sj.stream_review_counts, ["listing_id"], review_ops.reviews_per_listing),
        (sj.stream_latest_reviews, ["id"], snapshots.latest_reviews),
        (sj.stream_monthly_review_counts, ["listing_id", "month"],
         lambda r: review_ops.monthly_review_counts(r).drop("distinct_reviews")),
    ],
)
def test_a_stop_after_a_batch_was_written_repeats_nothing(spark, odd_dir, run_dir, monkeypatch, job, key, expected):
    reviews = read_reviews(spark, odd_dir)
    landing, table, ckpt = (os.path.join(run_dir, n) for n in ("landing", "table", "ckpt"))
    days = land(reviews, "scraped_at", landing)
    assert len(days) > 2

    def writer_that_stops(*args):
        write = change_writer(*args)

        def write_batch(batch, batch_id):
            write(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped before the batch was committed")

        return write_batch

    with monkeypatch.context() as patch:
        patch.setattr(sj, "change_writer", writer_that_stops)
        with pytest.raises(StreamingQueryException):
            job(spark, landing, table, ckpt, max_files_per_trigger=1)
    final = job(spark, landing, table, ckpt, max_files_per_trigger=1)
    assert rows(final) == rows(expected(reviews))
    # The stored table itself has one row for each key, also after nothing new landed.
    assert final.select(*key).distinct().count() == final.count()
    assert rows(job(spark, landing, table, ckpt)) == rows(final)


def test_latest_and_distinct_reviews(spark, odd_dir, run_dir):
    reviews = read_reviews(spark, odd_dir)
    landing = os.path.join(run_dir, "landing")
    land(reviews, "scraped_at", landing)
    latest = sj.stream_latest_reviews(spark, landing, f"{run_dir}/t1", f"{run_dir}/c1")
    assert rows(latest) == rows(snapshots.latest_reviews(reviews))
    distinct = sj.stream_distinct_reviews(spark, landing, f"{run_dir}/t2", f"{run_dir}/c2")
    assert rows(distinct) == rows(reviews.distinct())


def test_sentiment_and_monthly(spark, odd_dir, run_dir):
    reviews = read_reviews(spark, odd_dir)
    landing = os.path.join(run_dir, "landing")
    land(reviews, "scraped_at", landing)
    got = sj.stream_review_sentiment(spark, landing, f"{run_dir}/t1", f"{run_dir}/c1")
    expected = (
        review_sentiment(reviews.where(F.col("listing_id").isNotNull()))
        .groupBy("listing_id")
        .agg(F.count(F.lit(1)).alias("scored_rows"), F.avg("sentiment_score").alias("average_sentiment"))
    )
    assert rows(got) == rows(expected)
    monthly = sj.stream_monthly_review_counts(spark, landing, f"{run_dir}/t2", f"{run_dir}/c2")
    assert rows(monthly) == rows(review_ops.monthly_review_counts(reviews).drop("distinct_reviews"))


def test_a_later_run_reads_only_changes_since_the_last(spark, odd_dir, run_dir):
    reviews = read_reviews(spark, odd_dir)
    landing, table, ckpt = (os.path.join(run_dir, n) for n in ("landing", "table", "ckpt"))
    days = [r[0] for r in reviews.select(F.to_date("scraped_at").alias("d")).distinct().orderBy("d").collect()]
    land(reviews, "scraped_at", landing, days[:2])
    sj.stream_review_sentiment(spark, landing, table, ckpt, max_files_per_trigger=1).collect()
    changes = glob.glob(f"{table}/changes/*/*.parquet")
    assert changes
    for name in changes:  # damaged on purpose: reading one of them fails
        with open(name, "wb") as file:
            file.write(b"not a parquet file")
    land(reviews, "scraped_at", landing, days[2:])
    got = sj.stream_review_sentiment(spark, landing, table, ckpt, max_files_per_trigger=1)
    assert rows(got) == rows(sj.running_sentiment(reviews))
    assert rows(sj.stream_review_sentiment(spark, landing, table, ckpt)) == rows(got)


def test_sentiment_without_any_comment_is_an_empty_table(spark, odd_dir, run_dir):
    silent = read_reviews(spark, odd_dir).withColumn("comments", F.lit(None).cast("string"))
    land(silent, "scraped_at", f"{run_dir}/landing")
    got = sj.stream_review_sentiment(spark, f"{run_dir}/landing", f"{run_dir}/t", f"{run_dir}/c")
    assert got.collect() == []
    assert got.dtypes == [("listing_id", "bigint"), ("scored_rows", "bigint"), ("average_sentiment", "double")]


def test_latest_listings(spark, odd_dir, run_dir):
    listings = read_listings(spark, odd_dir)
    landing = os.path.join(run_dir, "landing")
    land(listings, "last_scraped", landing)
    got = sj.stream_latest_listings(spark, landing, f"{run_dir}/t", f"{run_dir}/c")
    assert rows(got) == rows(snapshots.latest_listings(listings))


def test_distinct_with_watermark_on_arrival_ordered_landing(spark, odd_dir, run_dir):
    reviews = read_reviews(spark, odd_dir)
    landing = os.path.join(run_dir, "landing")
    land(reviews, "scraped_at", landing)
    got = sj.stream_distinct_reviews(
        spark, landing, f"{run_dir}/t", f"{run_dir}/c", watermark_delay="3 days"
    )
    assert rows(got) == rows(reviews.distinct())


def test_default_folders_live_under_the_checkpoint_dir(spark, tiny_dir, run_dir):
    from stay_analytics.session import checkpoint_root

    reviews = read_reviews(spark, tiny_dir)
    landing = os.path.join(run_dir, "landing")
    land(reviews, "scraped_at", landing)
    table, ckpt = sj.stream_folders(spark, "stream_review_counts", None, None)
    assert table.startswith(checkpoint_root(spark)) and ckpt.startswith(checkpoint_root(spark))
    got = sj.stream_review_counts(spark, landing)
    assert rows(got) == rows(review_ops.reviews_per_listing(reviews))
