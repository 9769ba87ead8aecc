"""Loading a folder of CSV files: counts per file, reruns, added files and runs that broke off."""

from __future__ import annotations

import uuid

import pytest

from stay_analytics.sources import csv_folders

# Made-up files; some records are deliberately faulty.
FILES = {
    "reviews a+b%.csv": 'id,listing_id,date,reviewer_id,reviewer_name,comments\r\n'
    '1,7,2025-01-02,5,Ann,"two\r\nlines"\r\n\r\n2,7,2025-13-02,x,Ben,fine\r\n3,7\r\n',
    "stays.csv": "id,listing_url,name,price\n7,u,Loft,$10\n8,u,Flat,$20,extra\n",
    "only_header.csv": "listing_id,id,date,reviewer_id,reviewer_name,comments\n",
    "nothing.csv": "",
}
COUNTS = {
    ("reviews", "reviews a+b%.csv", 3, 3),
    ("listings", "stays.csv", 2, 1),
    ("reviews", "only_header.csv", 0, 0),
    ("listings", "nothing.csv", 0, 0),
}


@pytest.fixture()
def folders(tmp_path):
    source = tmp_path / "files"
    source.mkdir()
    for name, body in FILES.items():
        (source / name).write_bytes(body.encode("utf-8"))
    return source, str(tmp_path / "tables")


def counts(df):
    return {tuple(r) for r in df.collect()}


def test_each_file_is_loaded_once(spark, folders):
    source, tables = folders
    assert counts(csv_folders.load_csv_folder(spark, str(source), tables)) == COUNTS
    assert counts(csv_folders.load_csv_folder(spark, str(source), tables)) == COUNTS
    (source / "more.csv").write_bytes(b"name,id\nHut,9\n")
    again = csv_folders.load_csv_folder(spark, str(source), tables)
    assert counts(again) == COUNTS | {("listings", "more.csv", 1, 0)}
    listings = csv_folders.read_loaded(spark, tables, "listings").select("id", "name", "price", "file_name")
    assert counts(listings) == {
        (7, "Loft", "$10", "stays.csv"), (8, "Flat", "$20", "stays.csv"), (9, "Hut", None, "more.csv"),
    }
    reviews = csv_folders.read_loaded(spark, tables, "reviews").select("id", "date", "comments")
    assert sorted(r.comments or "" for r in reviews.collect()) == ["", "fine", "two\r\nlines"]
    rejects = csv_folders.read_loaded(spark, tables, "rejects")
    assert counts(rejects.select("file_kind", "record_no", "problem", "column_name")) == {
        ("reviews", 2, "bad_value", "date"), ("reviews", 2, "bad_value", "reviewer_id"),
        ("reviews", 3, "missing_fields", None), ("listings", 2, "extra_fields", None),
    }


def test_a_run_that_broke_off_counts_for_nothing(spark, folders, monkeypatch):
    source, tables = folders

    def fail(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(csv_folders.csv_exports, "record_problems", fail)
        with pytest.raises(RuntimeError):
            csv_folders.load_csv_folder(spark, str(source), tables)
    assert counts(csv_folders.load_csv_folder(spark, str(source), tables)) == COUNTS
    assert csv_folders.read_loaded(spark, tables, "listings").count() == 2


def test_an_empty_folder(spark, tmp_path):
    (tmp_path / "files").mkdir()
    assert csv_folders.load_csv_folder(spark, str(tmp_path / "files"), str(tmp_path / "tables")).count() == 0
