"""Table readers: rows and timestamp exposure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stay_analytics.sources.tables import (
    path_exists,
    read_reviews,
    session_timestamps,
    table_path,
)


def test_reader_keeps_every_row(spark, sf001_dir):
    raw = spark.read.parquet(table_path(sf001_dir, "reviews"))
    read = read_reviews(spark, sf001_dir)
    assert read.count() == raw.count()
    assert read.exceptAll(session_timestamps(raw)).count() == 0


def test_wall_clock_timestamps_become_session_timestamps(spark):
    df = spark.createDataFrame([(1, dt.datetime(2025, 3, 14, 0, 1, 5))], "id bigint, t timestamp_ntz")
    out = session_timestamps(df)
    assert out.schema["t"].dataType.simpleString() == "timestamp"
    assert out.select(F.date_format("t", "yyyy-MM-dd HH:mm:ss")).first()[0] == "2025-03-14 00:01:05"
    same = spark.createDataFrame([(1, "x")], "id bigint, s string")
    assert session_timestamps(same) is same


def test_path_exists(spark, sf001_dir, scratch_dir):
    assert path_exists(spark, table_path(sf001_dir, "listings"))
    assert not path_exists(spark, f"{scratch_dir}/no-such-table")
