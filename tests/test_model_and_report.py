"""Price model held-out accuracy, snapshot merges and the report refresh."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from stay_analytics.operators import price_model, snapshots
from stay_analytics.plans import report
from stay_analytics.sources.tables import read_listing_exports, read_listings, read_review_exports


def test_price_model_no_worse_than_constant_on_held_out_rows(spark, sf001_dir):
    row = price_model.evaluate_price_model(read_listings(spark, sf001_dir)).first()
    assert row.test_rows > 20
    assert row.rmse_model <= 1.05 * row.rmse_baseline


def test_price_model_learns_a_planted_price_rule(spark, sf001_dir):
    """Listings whose price is made up for the test from room type and capacity."""
    listings = read_listings(spark, sf001_dir)
    room_factor = (
        F.when(F.col("room_type") == "Entire home/apt", 2.0)
        .when(F.col("room_type") == "Private room", 1.0)
        .otherwise(0.6)
    )
    noise = 1 + 0.05 * ((F.abs(F.hash("id")) % 5) - 2)
    planted = 40.0 * room_factor * (1 + F.col("accommodates")) * noise
    made_up = listings.withColumn("price", F.format_string("$%.2f", planted))
    row = price_model.evaluate_price_model(made_up).first()
    assert row.rmse_model < 0.5 * row.rmse_baseline


def test_price_model_scores_every_current_listing(spark, tiny_dir):
    listings = read_listings(spark, tiny_dir)
    scored = price_model.listing_price_model(listings)
    assert scored.count() == listings.select("id").distinct().count()
    assert scored.where(F.col("fair_price").isNull() | (F.col("fair_price") <= 0)).count() == 0


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_merge_latest_is_order_independent(spark, odd_dir):
    listings = read_listings(spark, odd_dir)
    early = listings.where(F.col("last_scraped") < "2025-09-01")
    late = listings.where(F.col("last_scraped") >= "2025-09-01")
    a = snapshots.merge_latest(snapshots.latest_listings(early), late, "id", "last_scraped")
    b = snapshots.merge_latest(snapshots.latest_listings(late), early, "id", "last_scraped")
    full = snapshots.latest_listings(listings)
    assert _rows(a) == _rows(full) == _rows(b)


def test_report_refresh_writes_every_result(spark, sf001_dir, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    manifest = report.refresh_report(
        spark, read_listing_exports(spark, sf001_dir), read_review_exports(spark, sf001_dir), out
    ).collect()
    names = {r.result for r in manifest}
    expected = set(report.LISTING_ANALYSES) | set(report.REVIEW_ANALYSES) | set(report.PAIR_ANALYSES)
    assert expected | {"load_listings", "load_reviews"} == names
    counts = {r.result: r.row_count for r in manifest}
    assert counts["listing_count"] == 1
    assert spark.read.parquet(f"{out}/results/listing_count").first()[0] == counts["load_listings"]
    assert spark.read.parquet(f"{out}/results/approx_host_count").count() == 1
    fair = spark.read.parquet(f"{out}/results/listing_price_model")
    assert fair.count() == fair.where("fair_price > 0").count() > 0


def test_report_takes_exports_of_different_days(spark, scratch_dir):
    """Listing and review files are loaded whatever day each was exported on."""
    schema = "export_id bigint, file_name string, exported_at timestamp, body string"
    listing_file = "id,name,host_id,price\n1,Loft,7,$10.00\n2,Barn,7,$20.00\n"  # made up for the test
    review_file = "listing_id,id,date,reviewer_id,reviewer_name,comments\n1,5,2024-01-02,9,Ann,lovely\n"
    day = dt.datetime(2026, 1, 1)
    listings = spark.createDataFrame([(1, "l.csv", day, listing_file)], schema)
    reviews = spark.createDataFrame([(1, "r.csv", day + dt.timedelta(days=1), review_file)], schema)
    rows = {r.result: r.row_count for r in report.refresh_report(spark, listings, reviews, os.path.join(scratch_dir, "report-days")).collect()}
    assert (rows["load_listings"], rows["load_reviews"], rows["unreviewed_listings"]) == (2, 1, 1)


def test_earlier_result_stays_readable_when_a_table_is_replaced(spark, scratch_dir):
    from stay_analytics.plans import stored

    table = os.path.join(scratch_dir, "replaced")
    first = stored.replace_table(spark, spark.range(3), table)
    second = stored.replace_table(spark, spark.range(5), table)
    assert (first.count(), second.count()) == (3, 5)


def test_versions_merged_at_the_same_time_both_count(spark, scratch_dir):
    from stay_analytics.plans import stored

    table = os.path.join(scratch_dir, "at-once")
    for name, rows in (("a", [(1, 1), (2, 5)]), ("b", [(2, 3), (3, 1)])):
        spark.createDataFrame(rows, "id long, at long").write.parquet(f"{table}/version=0-{name}")
    assert _rows(stored.read_current(spark, table, "id", "at")) == [(1, 1), (2, 5), (3, 1)]


def test_upsert_keeps_later_snapshots_and_every_key(spark, odd_dir, scratch_dir):
    from stay_analytics.plans import stored

    listings = read_listings(spark, odd_dir)
    late = listings.where(F.col("last_scraped") >= "2025-09-01")
    early = listings.where(F.col("last_scraped") < "2025-09-01")
    table = os.path.join(scratch_dir, "current-listings")
    stored.upsert_latest(spark, late, table, "id", "last_scraped")
    after = stored.upsert_latest(spark, early, table, "id", "last_scraped")
    assert [v.partition("-")[0] for v in stored.committed_versions(spark, table)] == ["0", "1"]
    assert _rows(after) == _rows(snapshots.latest_listings(listings))


def test_load_job_rerun_adds_nothing(spark, sf001_dir):
    from stay_analytics.plans import jobs

    first = jobs.load_reviews(spark, sf001_dir).count()
    again = jobs.load_reviews(spark, sf001_dir).count()
    assert first == again > 0
