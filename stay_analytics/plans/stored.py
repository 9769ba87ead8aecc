"""Tables the maintenance jobs keep: typed loads, current-state tables, quarantines.

Each source folder gets its own set of tables under the session's table
warehouse (``spark.sql.warehouse.dir``), named after the folder and a short
hash of its full path, so two sources never share a table.

Current-state tables are versioned: an upsert reads the latest version,
merges the new rows by key (a row changes only for a later version) and
writes the result as the next version folder. Nothing is overwritten while
it is being read, and a failed write leaves the previous version current.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from stay_analytics.operators.history import listing_versions, merge_versions
from stay_analytics.operators.snapshots import latest_by_key, merge_latest

VERSION_PREFIX = "version="


def source_tables_dir(spark: SparkSession, base_dir: str) -> str:
    """Folder holding the maintained tables of one source folder."""
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    full = os.path.abspath(base_dir) if "://" not in base_dir else base_dir
    name = re.sub(r"[^A-Za-z0-9_.-]+", "_", os.path.basename(full.rstrip("/"))) or "source"
    digest = hashlib.sha1(full.encode("utf-8")).hexdigest()[:10]
    return f"{root}/stay_tables/{name}-{digest}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Versions (``number-run``) of a table whose write completed (has _SUCCESS), by number."""
    fs, hpath = _fs_and_path(spark, table_dir)
    if not fs.exists(hpath):
        return []
    versions = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            done = status.getPath().suffix("/_SUCCESS")
            if fs.exists(done):
                versions.append(name[len(VERSION_PREFIX):])
    return sorted(versions, key=_number)


def _number(version: str) -> int:
    return int(version.partition("-")[0])


def read_newest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Rows of the newest version of a table, or None when there is none.

    Runs that merged at the same time wrote versions with one number; all of
    their rows are returned, for the caller to merge.
    """
    versions = committed_versions(spark, table_dir)
    if not versions:
        return None
    newest = [f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{v}" for v in versions if _number(v) == _number(versions[-1])]
    return spark.read.parquet(*newest)


def newest_number(spark: SparkSession, table_dir: str) -> int | None:
    """Number of a table's newest version, or None when there is none."""
    versions = committed_versions(spark, table_dir)
    return _number(versions[-1]) if versions else None


def partition_numbers(spark: SparkSession, table_dir: str, column: str) -> list[int]:
    """Values of a table's whole-number partition column, read from the names of its folders."""
    fs, hpath = _fs_and_path(spark, table_dir)
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted(int(name.partition("=")[2]) for name in names if name.startswith(f"{column}="))


def write_next(spark: SparkSession, rows: DataFrame, table_dir: str, number: int | None = None) -> DataFrame:
    """Write ``rows`` as the next version of a table, or as version ``number``, and return it as read back."""
    if number is None:
        newest = newest_number(spark, table_dir)
        number = 0 if newest is None else newest + 1
    target = f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{number}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(target)
    return spark.read.parquet(target)


def read_current(spark: SparkSession, table_dir: str, key: str | Sequence[str], order_col: str) -> DataFrame | None:
    """Current rows of a versioned table, the latest by key, or None when there is none."""
    rows = read_newest(spark, table_dir)
    return None if rows is None else latest_by_key(rows, key, order_col)


def upsert_latest(
    spark: SparkSession,
    updates: DataFrame,
    table_dir: str,
    key: str | Sequence[str],
    order_col: str,
) -> DataFrame:
    """Merge ``updates`` into the current-state table at ``table_dir`` and return the new version.

    A key's row is replaced only by a row with a later ``order_col``; older
    or equal rows change nothing and keys never disappear.
    """
    current = read_newest(spark, table_dir)
    merged = (
        latest_by_key(updates, key, order_col)
        if current is None
        else merge_latest(current.select(*updates.columns), updates, key, order_col)
    )
    return write_next(spark, merged, table_dir)


def merge_history(spark: SparkSession, listings: DataFrame, table_dir: str) -> DataFrame:
    """Merge listing snapshots into the version history at ``table_dir`` and return the new history."""
    history = read_newest(spark, table_dir)
    merged = listing_versions(listings) if history is None else merge_versions(history, listings)
    return write_next(spark, merged, table_dir)


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the whole table at ``path`` and return it as read back.

    Each call writes a folder of its own, so results of earlier calls stay
    readable. The newest folder is the table; older ones can go by age.
    """
    target = f"{path.rstrip('/')}/run={datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(target)
    return spark.read.parquet(target)
