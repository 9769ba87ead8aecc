"""Result tables fed by streaming queries.

A keyed result table has one row per key. Every micro-batch appends the rows it
updated to a folder of changes, ``changes/batch_id=<n>``. When the stream has
taken in all that landed, the changes since the last time merge into the next
version of the table, under ``rows``. A batch that runs again after a failure
adds the same rows a second time, which the merge collapses.
Append-only results use Spark's file sink, whose commit log gives
exactly-once output on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.operators.snapshots import latest_by_key
from stay_analytics.plans.stored import newest_number, partition_numbers, read_newest, write_next

BATCH_COLUMN = "batch_id"


def change_writer(table_dir: str, keys: Sequence[str], order_col: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function adding a batch's newest row of each key to the table's changes."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Rows of a running aggregate are one for each key already.
        rows = batch if order_col == BATCH_COLUMN else latest_by_key(batch, keys, order_col)
        rows.write.mode("append").parquet(f"{table_dir}/changes/{BATCH_COLUMN}={batch_id}")

    return write_batch


def merge_changes(spark: SparkSession, table_dir: str, keys: Sequence[str], order_col: str) -> DataFrame | None:
    """Merge the changes since the last version into the keyed table and return it.

    Of a key's rows that with the greatest ``order_col`` stays: the batch
    number for running aggregates, a time for snapshots. Changes that are in the
    last version aren't read again. None before the first batch.
    """
    rows_dir, changes_dir = f"{table_dir}/rows", f"{table_dir}/changes"
    merged = newest_number(spark, rows_dir)
    batches = [n for n in partition_numbers(spark, changes_dir, BATCH_COLUMN) if merged is None or n > merged]
    if not batches:
        return read_newest(spark, rows_dir)
    changes = spark.read.option("basePath", changes_dir).parquet(*[f"{changes_dir}/{BATCH_COLUMN}={n}" for n in batches])
    if merged is not None:
        changes = changes.unionByName(read_newest(spark, rows_dir).withColumn(BATCH_COLUMN, F.lit(merged)))
    return write_next(spark, latest_by_key(changes, keys, order_col).drop(BATCH_COLUMN), rows_dir, batches[-1])
