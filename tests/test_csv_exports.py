"""CSV export ingestion: dialect, malformed records, rejects, round trip and reruns.

Every file body here is made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import duckdb
import pytest

from stay_analytics.sources import csv_exports as ce
from stay_analytics.sources.tables import read_table

EXPORT_SCHEMA = "export_id bigint, file_name string, exported_at timestamp, body string"
T0 = dt.datetime(2026, 1, 1)

REVIEW_BODY = (
    "listing_id,id,date,reviewer_id,reviewer_name,comments\n"
    '900000000000000001,1,2024-01-02,7,G1,"Nice, ""quiet"" room\nsecond line"\n'
    '5,2,2024-01-03,8,G2,""\n'
    "5,3\n"
    "5,4,2024-01-05,9,G4,café,EXTRA\n"
    '5,5,not-a-date,x1,G5,"crlf\r\ninside"\n'
    "\n"
    "-8,6,2024-02-30,10,,plain text\n"
)


@pytest.fixture(scope="module")
def review_exports(spark):
    return spark.createDataFrame([(1, "reviews_a.csv", T0, REVIEW_BODY)], EXPORT_SCHEMA)


def test_dialect(review_exports):
    rows = ce.load_reviews(review_exports).collect()
    assert len(rows) == 6
    r1, r2, r3, r4, r5, r6 = rows
    assert r1.listing_id == 900000000000000001 and r1.comments == 'Nice, "quiet" room\nsecond line'
    assert r2.comments is None
    assert (r3.listing_id, r3.id, r3.date, r3.comments) == (5, 3, None, None)
    assert r4.comments == "café"
    assert r5.date is None and r5.reviewer_id is None and r5.comments == "crlf\r\ninside"
    assert r6.listing_id == -8 and r6.date is None and r6.reviewer_name is None
    assert r1.date == dt.date(2024, 1, 2)


def test_rejects(review_exports):
    got = sorted(tuple(r) for r in ce.review_load_rejects(review_exports).collect())
    assert got == [
        ("reviews_a.csv", 3, "missing_fields", None),
        ("reviews_a.csv", 4, "extra_fields", None),
        ("reviews_a.csv", 5, "bad_value", "date"),
        ("reviews_a.csv", 5, "bad_value", "reviewer_id"),
        ("reviews_a.csv", 6, "bad_value", "date"),
    ]


def test_columns_bind_by_header_name(spark):
    body = "comments,listing_id,id\nhello,3,4\n"
    ex = spark.createDataFrame([(1, "reordered.csv", T0, body)], EXPORT_SCHEMA)
    row = ce.load_reviews(ex).first()
    assert (row.listing_id, row.id, row.comments, row.date) == (3, 4, "hello", None)


def _python_records(base_dir: str, table: str):
    bodies = duckdb.sql(f"select file_name, body from read_parquet('{base_dir}/{table}.parquet')").fetchall()
    out = {}
    for name, body in bodies:
        rows = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
        for i, r in enumerate(rows[1:], 1):
            out[(name, i)] = [v if v != "" else None for v in r]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", ["listing_exports", "review_exports"])
def test_fields_match_python_csv(spark, folder, table):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    recs = ce.export_records(read_table(spark, base, table)).collect()
    got = {(r.file_name, r.record_no): list(r.fields) for r in recs}
    assert got == _python_records(base, table)


def test_round_trip_of_a_table(spark, sf001_dir):
    """Write listings rows as a CSV body with Python's writer and parse them back."""
    cols = [n for n, _ in ce.LISTING_EXPORT_SCHEMA]
    src = read_table(spark, sf001_dir, "listings").selectExpr(
        *[c if c != "last_scraped" else "CAST(last_scraped AS DATE) AS last_scraped" for c in cols]
    )
    rows = src.collect()
    buf = io.StringIO(newline="")
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(cols)
    for r in rows:
        w.writerow(["" if v is None else (repr(v) if isinstance(v, float) else str(v)) for v in r])
    ex = spark.createDataFrame([(1, "trip.csv", T0, buf.getvalue())], EXPORT_SCHEMA)
    back = ce.load_listings(ex).collect()
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert [tuple(r) for r in back] == expected


def test_ingest_skips_files_already_loaded(spark, scratch_dir, review_exports):
    table = os.path.join(scratch_dir, "ingest-reviews")
    first = ce.ingest_review_exports(spark, review_exports, table)
    assert first.count() == 6
    again = ce.ingest_review_exports(spark, review_exports, table)
    assert again.count() == 6
    more = spark.createDataFrame(
        [(1, "reviews_a.csv", T0, REVIEW_BODY), (2, "reviews_b.csv", T0, "listing_id,id\n1,2\n")],
        EXPORT_SCHEMA,
    )
    assert ce.ingest_review_exports(spark, more, table).count() == 7


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_files_read_like_export_bodies(spark, scratch_dir, folder):
    """Write each export body to a file and read the files with Spark's CSV reader."""
    from stay_analytics.sources import csv_files

    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    for table, loader, reader in (
        ("review_exports", ce.load_reviews, csv_files.read_reviews_csv),
        ("listing_exports", ce.load_listings, csv_files.read_listings_csv),
    ):
        out = os.path.join(scratch_dir, f"csv-{folder}-{table}")
        os.makedirs(out, exist_ok=True)
        for name, body in duckdb.sql(f"select file_name, body from read_parquet('{base}/{table}.parquet')").fetchall():
            with open(os.path.join(out, name), "w", encoding="utf-8", newline="") as fh:
                fh.write(body)
        expected = sorted((tuple(r) for r in loader(read_table(spark, base, table)).collect()), key=str)
        for infer in (False, True):
            got = reader(spark, out, infer_schema=infer)
            assert [f.name for f in got.schema.fields] == [n for n, _ in (
                ce.REVIEW_EXPORT_SCHEMA if table == "review_exports" else ce.LISTING_EXPORT_SCHEMA)]
            assert sorted((tuple(r) for r in got.collect()), key=str) == expected


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_quotes_blank_lines_and_leading_empty_fields(spark, end):
    """Odd records made up for the test, compared with Python's csv module."""
    lines = [
        "listing_id,id,date,reviewer_id,reviewer_name,comments",
        ",2,2024-01-02,7,Ann,hello",
        '1,3,2024-01-02,7,Ann,a 12" tv',
        "",
        '1,4,2024-01-02,7,Bo,"two ""words"", and a comma"',
        '1,5,2024-01-02,7,Cy,another 9" one',
        '"",6,2024-01-02,7,"",""',
    ]
    body = end.join(lines) + end
    exports = spark.createDataFrame([(1, "odd.csv", T0, body)], EXPORT_SCHEMA)
    expected = [tuple(v or None for v in row) for row in list(csv.reader(io.StringIO(body, newline="")))[1:] if row]
    rows = ce.load_reviews(exports).collect()
    assert [tuple(None if v is None else str(v) for v in r) for r in rows] == expected
    assert ce.review_load_rejects(exports).count() == 0


def test_csv_files_with_other_column_orders(spark, tmp_path):
    """Each file binds by its own header, and text stays text. The files are made up for the test."""
    from stay_analytics.sources import csv_files

    (tmp_path / "a 1.csv").write_text('id,listing_id,reviewer_name,stars\n1,10,007,5\n2,20,"two\nlines",4\n')
    (tmp_path / "b+c%.csv").write_text("listing_id,id,reviewer_name\r\n30,3,Ann\r\n")
    (tmp_path / "empty.csv").write_text("")
    for infer, star in ((False, str), (True, int)):
        rows = csv_files.read_reviews_csv(spark, str(tmp_path), infer_schema=infer).collect()
        assert sorted((r.id, r.listing_id, r.reviewer_name, r.stars) for r in rows) == [
            (1, 10, "007", star(5)), (2, 20, "two\nlines", star(4)), (3, 30, "Ann", None),
        ]
