"""A listing holding most review rows: the row-level join splits it, aggregates collapse it.

The tables are made up for the test: one hot listing with most of the
reviews and many listings with a few each.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stay_analytics.operators import reviews as review_ops
from stay_analytics.operators import sentiment


@pytest.fixture()
def hot_tables(spark):
    listings = spark.range(0, 200).select(
        F.col("id"), F.concat(F.lit("Stay "), F.col("id").cast("string")).alias("name"),
        F.lit("$80.00").alias("price"), F.lit("Centre").alias("neighbourhood_cleansed"),
    )
    hot = spark.range(0, 40000).select(
        F.col("id"), F.lit(7).cast("bigint").alias("listing_id"),
        F.lit("guest").alias("reviewer_name"), F.lit("great stay, nice host").alias("comments"),
    )
    cold = spark.range(40000, 42000).select(
        F.col("id"), (F.col("id") % 200).alias("listing_id"),
        F.lit("guest").alias("reviewer_name"), F.lit("noisy street").alias("comments"),
    )
    return listings, hot.unionByName(cold).repartition(16)


@pytest.fixture()
def skew_settings(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_row_level_join_splits_the_hot_listing(spark, hot_tables, skew_settings):
    listings, reviews = hot_tables
    df = review_ops.review_details(listings, reviews)
    assert df.count() == 42000
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan


def test_review_summaries_collapse_the_hot_listing_before_the_join(spark, hot_tables):
    listings, reviews = hot_tables
    got = {r.name: r.average_sentiment for r in sentiment.sentiment_by_name(listings, reviews).collect()}
    assert got["Stay 7"] == pytest.approx((40000 * 2 - 10) / 40010)
    assert got["Stay 8"] == -1.0
