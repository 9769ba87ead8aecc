"""Loading a folder of listing and review CSV files into typed tables, each file exactly once.

Below the table folder, every run writes the records of its new files to
folders of its own (``listings``, ``reviews`` and ``rejects``). Last of all it
adds its files to the small table ``files``, and only runs named there count.
So a run that broke off leaves nothing behind that a reader sees, and the next
run loads its files again. Run one load of a folder at a time.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.sources import csv_exports
from stay_analytics.sources.tables import path_exists

KINDS = {
    "listings": csv_exports.LISTING_EXPORT_SCHEMA,
    "reviews": csv_exports.REVIEW_EXPORT_SCHEMA,
}
REJECTS = "rejects"


def _file_kind(body: Column) -> Column:
    """``listings`` or ``reviews``, whichever has more of its columns in the file's header."""
    header = csv_exports.header_fields(body)
    known = {
        kind: F.size(F.array_intersect(header, F.array(*[F.lit(name) for name, _ in schema])))
        for kind, schema in KINDS.items()
    }
    return F.when(known["reviews"] > known["listings"], "reviews").otherwise("listings")


def _file_name() -> Column:
    """Plain name of a row's file; the scan gives it percent-encoded, with ``+`` as itself."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def new_files(spark: SparkSession, folder: str, table_dir: str) -> list[str]:
    """Files of the folder that no finished run has loaded, as the scan names them. Reads no file contents."""
    found = [path.rpartition("/")[2] for path in spark.read.format("binaryFile").load(folder).inputFiles()]
    names = spark.createDataFrame([(name, unquote(name)) for name in found], "scan_name string, file_name string")
    if path_exists(spark, f"{table_dir}/files"):
        names = names.join(spark.read.parquet(f"{table_dir}/files"), "file_name", "left_anti")
    return [row.scan_name for row in names.collect()]


def load_csv_folder(spark: SparkSession, folder: str, table_dir: str) -> DataFrame:
    """Load the folder's new files; return file_kind, file_name, record_count and reject_count of all.

    ``record_count`` counts the data records, faulty ones included;
    ``reject_count`` the problems found in them. Files without a byte count as
    listings. The typed rows are in :func:`read_loaded`. Parsed records are kept in
    the session's checkpoint folder, so that no file is parsed twice.
    """
    table_dir = table_dir.rstrip("/")
    fresh = new_files(spark, folder, table_dir)
    if fresh:
        _load_files(spark, folder, fresh, table_dir)
    if not path_exists(spark, f"{table_dir}/files"):
        return spark.createDataFrame([], "file_kind string, file_name string, record_count bigint, reject_count bigint")
    return spark.read.parquet(f"{table_dir}/files").select("file_kind", "file_name", "record_count", "reject_count")


def _load_files(spark: SparkSession, folder: str, names: list[str], table_dir: str) -> None:
    run = uuid.uuid4().hex
    # The filter on the file name keeps other files from being opened.
    files = (
        spark.read.text(folder, wholetext=True)
        .where(F.col("_metadata.file_name").isin(names))
        .select(_file_name().alias("file_name"), F.col("value").alias("body"))
        .withColumn("file_kind", _file_kind(F.col("body")))
    )
    counts = []
    for kind, schema in KINDS.items():
        parsed = csv_exports.export_records(files.where(F.col("file_kind") == kind)).checkpoint()
        records, rejects = f"{table_dir}/{kind}/run={run}", f"{table_dir}/{REJECTS}/run={run}/file_kind={kind}"
        csv_exports.typed_records(parsed, schema, keep=("file_name",)).write.parquet(records)
        csv_exports.record_problems(parsed, schema).write.parquet(rejects)
        for path, name in ((records, "record_count"), (rejects, "reject_count")):
            counts.append(spark.read.parquet(path).groupBy("file_name").agg(F.count(F.lit(1)).alias(name)))
    loaded = counts[0].unionByName(counts[2])
    rejected = counts[1].unionByName(counts[3])
    (
        spark.createDataFrame([(unquote(name),) for name in names], "file_name string")
        .join(files.select("file_kind", "file_name"), "file_name", "left")
        .fillna("listings", ["file_kind"])
        .join(loaded, "file_name", "left")
        .join(rejected, "file_name", "left")
        .fillna(0, ["record_count", "reject_count"])
        .withColumn("run", F.lit(run))
        .repartition(1)
        .write.mode("append")
        .parquet(f"{table_dir}/files")
    )


def read_loaded(spark: SparkSession, table_dir: str, table: str) -> DataFrame:
    """Rows of finished runs: typed ``listings`` or ``reviews`` with their file_name, or ``rejects``."""
    table_dir = table_dir.rstrip("/")
    runs = spark.read.parquet(f"{table_dir}/files").select("run").distinct().collect()
    paths = [f"{table_dir}/{table}/run={r.run}" for r in runs]
    return spark.read.option("basePath", f"{table_dir}/{table}").parquet(*paths).drop("run")
