"""Listings and reviews read from CSV files on storage.

The files use the site's export dialect: a header line, commas, ``"``
quotes with doubled quotes inside, and fields that span lines. Spark's CSV
reader handles the dialect with ``multiLine`` and keeps malformed records
(``PERMISSIVE``): short records are padded with NULLs and extra fields are
dropped.

Every column is read as text, and the known columns are then converted by
name with strict checks. Files may have their columns in different orders, so
their first lines are looked at first, and files with equal headers are read
together. ``infer_schema=True`` asks Spark for the types of the other columns
(one more pass), as ad-hoc exploration often does.

A multi-line CSV file cannot be split between tasks, so each file is read
by one task; many files read in parallel. For repeated analysis, convert
once to Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.sources.csv_exports import (
    LISTING_EXPORT_SCHEMA,
    REVIEW_EXPORT_SCHEMA,
    convert_text,
)

# Reader options of the export dialect.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def files_by_header(spark: SparkSession, paths: str | Sequence[str]) -> list[list[str]]:
    """Paths of the files in groups with equal first lines; files without a line are in none."""
    lines = spark.read.text(paths if isinstance(paths, str) else list(paths)).select(
        "value", F.monotonically_increasing_id().alias("place"), F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
    )
    headers = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "place").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()
    return sorted(group.files for group in groups)


def read_csv_table(
    spark: SparkSession,
    paths: str | Sequence[str],
    types: Sequence[tuple[str, str]],
    infer_schema: bool = False,
) -> DataFrame:
    """Read CSV files and convert the known columns by name.

    Columns in ``types`` that a header has are converted (non-convertible
    values become NULL). Other columns are text, or with ``infer_schema`` of
    the inferred type if all files agree on it. The order is that of the first
    file's header; columns that a file lacks are NULL in its rows.
    """
    parts, inferred = [], {}
    for files in files_by_header(spark, paths) or [paths]:
        parts.append(spark.read.options(**CSV_OPTIONS).csv(files))
        if infer_schema:
            for field in spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(files).schema:
                inferred.setdefault(field.name, set()).add(field.dataType.simpleString())
    raw = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)
    known = dict(types)
    cols = []
    for name in raw.columns:
        if name in known:
            cols.append(convert_text(F.col(name), known[name]).alias(name))
        elif len(inferred.get(name, ())) == 1:
            cols.append(F.col(name).try_cast(*inferred[name]).alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def read_listings_csv(
    spark: SparkSession, paths: str | Sequence[str], infer_schema: bool = False
) -> DataFrame:
    """Listings from CSV files, with the known listing columns typed by name."""
    return read_csv_table(spark, paths, LISTING_EXPORT_SCHEMA, infer_schema)


def read_reviews_csv(
    spark: SparkSession, paths: str | Sequence[str], infer_schema: bool = False
) -> DataFrame:
    """Reviews from CSV files, with the known review columns typed by name."""
    return read_csv_table(spark, paths, REVIEW_EXPORT_SCHEMA, infer_schema)
