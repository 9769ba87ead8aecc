"""Ingestion of raw CSV exports stored one file per row.

Each export row holds a whole CSV file in ``body``: a header line, comma
separators, ``"`` quotes with doubled quotes inside, and fields that may
span lines. Parsing is expressed with Spark SQL functions, so it runs in the
JVM next to the scan:

1. ``regexp_extract_all`` cuts the body into records. A field is quoted only
   if its first character is a quote; then it may hold anything, so a newline
   inside quotes never ends a record. Other quotes are ordinary text. Blank
   lines are no records.
2. ``posexplode`` turns records into rows numbered from 1 within the file;
   the first record is the header.
3. A second regex cuts each record into fields; quoted fields lose their
   outer quotes and have doubled quotes restored to one.
4. Every target column takes the field at its header position, by name,
   and converts with a strict pattern check and ``try_cast``, so bad
   values become NULL (and a reject row) without failing the job.

A file cannot be split while parsing (a quoted newline can sit anywhere),
which is the same limit Spark's multi-line CSV reader has: one file is one
task, and many files parse in parallel.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.sources.tables import path_exists

# A quoted field and what follows its closing quote. Possessive quantifiers
# keep the regex engine from backtracking or recursing on long fields.
QUOTED = r'"(?:[^"]++|"")*+"'

# Record: fields after a line break, so that every match takes a character.
RECORD_PATTERN = rf"\n(?:{QUOTED}[^,\n]*+|[^,\n]*+)(?:,(?:{QUOTED}[^,\n]*+|[^,\n]*+))*+"

# Field: what follows a comma, up to the next one outside quotes.
FIELD_PATTERN = rf",({QUOTED}[^,]*+|[^,]*+)"

# Strict value patterns per target type.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Target columns of a listing export, in the order the site writes them.
LISTING_EXPORT_SCHEMA: tuple[tuple[str, str], ...] = (
    ("id", "bigint"),
    ("listing_url", "string"),
    ("name", "string"),
    ("description", "string"),
    ("host_id", "bigint"),
    ("host_name", "string"),
    ("neighbourhood_cleansed", "string"),
    ("room_type", "string"),
    ("picture_url", "string"),
    ("price", "string"),
    ("bathrooms", "double"),
    ("bedrooms", "int"),
    ("number_of_reviews", "int"),
    ("reviews_per_month", "double"),
    ("review_scores_rating", "double"),
    ("first_review", "date"),
    ("last_scraped", "date"),
)

# Target columns of a review export, in the order the site writes them.
REVIEW_EXPORT_SCHEMA: tuple[tuple[str, str], ...] = (
    ("listing_id", "bigint"),
    ("id", "bigint"),
    ("date", "date"),
    ("reviewer_id", "bigint"),
    ("reviewer_name", "string"),
    ("comments", "string"),
)


def _unquote(field: Column) -> Column:
    """Field text without its quotes and with doubled quotes restored; empty is NULL."""
    inner = F.regexp_extract(field, f"^({QUOTED})", 1)
    rest = F.substring(field, F.length(inner) + 1, F.length(field))
    plain = F.replace(F.substring(inner, F.lit(2), F.length(inner) - 2), F.lit('""'), F.lit('"'))
    text = F.when(field.startswith('"') & (inner != ""), F.concat(plain, rest)).otherwise(field)
    return F.when(text != F.lit(""), text)


def _split_fields(record: Column) -> Column:
    """Array of raw (still quoted) fields of one record."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def _records(body: Column) -> Column:
    """Array of a file's records without line ends and blank lines."""
    found = F.regexp_extract_all(F.concat(F.lit("\n"), body), F.lit(RECORD_PATTERN), 0)
    # A CR before the next line break belongs to a CRLF line end.
    lines = F.transform(found, lambda r: F.regexp_replace(F.substring(r, F.lit(2), F.length(r)), r"\r\z", ""))
    return F.filter(lines, lambda r: r != "")


def header_fields(body: Column) -> Column:
    """Column names in the first line of a file that is not blank."""
    first_line = F.regexp_extract(body, r"\A[\r\n]*([^\r\n]*)", 1)
    return F.transform(_split_fields(first_line), _unquote)


def export_records(exports: DataFrame) -> DataFrame:
    """One row per data record: file_name, record_no (from 1), header and fields.

    ``fields`` holds the record's values unquoted (empty as NULL);
    ``field_count`` is how many fields the record had.
    """
    records = exports.select(
        "file_name",
        _records(F.col("body")).alias("_records"),
    )
    with_header = records.select(
        "file_name",
        F.transform(
            _split_fields(F.get("_records", F.lit(0))), _unquote
        ).alias("header"),
        F.posexplode(F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(0)))).alias(
            "_pos", "_record"
        ),
    )
    fields = _split_fields(F.col("_record"))
    return with_header.select(
        "file_name",
        (F.col("_pos") + 1).cast("int").alias("record_no"),
        "header",
        F.transform(fields, _unquote).alias("fields"),
        F.size(fields).alias("field_count"),
    )


def _raw_value(name: str) -> Column:
    """Text of the field under header ``name``; NULL when the header lacks it or the record is short."""
    pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
    return F.when(
        (pos > 0) & (pos <= F.size("fields")), F.element_at(F.col("fields"), pos)
    )


def _pattern_for(type_name: str) -> str | None:
    if type_name in ("bigint", "int"):
        return WHOLE_NUMBER
    if type_name == "double":
        return DECIMAL_NUMBER
    if type_name == "date":
        return ISO_DATE
    return None


def convert_text(raw: Column, type_name: str) -> Column:
    """Typed value of a raw field, NULL when it does not convert."""
    pattern = _pattern_for(type_name)
    if pattern is None:
        return raw
    return F.when(raw.rlike(pattern), raw.try_cast(type_name))


def _is_bad(raw: Column, type_name: str) -> Column:
    """True for a non-empty field that does not convert to ``type_name``."""
    if _pattern_for(type_name) is None:
        return F.lit(False)
    return raw.isNotNull() & convert_text(raw, type_name).isNull()


def typed_records(
    records: DataFrame, schema: Sequence[tuple[str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Typed table from :func:`export_records`, one row per record, columns by name, then those to ``keep``."""
    return records.select(
        *[convert_text(_raw_value(name), t).alias(name) for name, t in schema], *keep
    )


def load_listings(exports: DataFrame) -> DataFrame:
    """Typed listings table from listing CSV exports; malformed records are kept."""
    return typed_records(export_records(exports), LISTING_EXPORT_SCHEMA)


def load_reviews(exports: DataFrame) -> DataFrame:
    """Typed reviews table from review CSV exports; malformed records are kept."""
    return typed_records(export_records(exports), REVIEW_EXPORT_SCHEMA)


def load_rejects(exports: DataFrame, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per problem found while ingesting: short or long records and bad values.

    ``problem`` is ``missing_fields`` or ``extra_fields`` (with a NULL
    column_name), or ``bad_value`` for a non-empty field that does not
    convert to its column's type. Missing fields are not bad values.
    """
    return record_problems(export_records(exports), schema)


def record_problems(records: DataFrame, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """Problems of records from :func:`export_records`, as :func:`load_rejects` gives them."""
    expected = F.size("header")
    shape = F.when(F.col("field_count") < expected, F.lit("missing_fields")).when(
        F.col("field_count") > expected, F.lit("extra_fields")
    )
    checked = [(name, t) for name, t in schema if _pattern_for(t) is not None]
    bad_columns = F.filter(
        F.array(*[F.when(_is_bad(_raw_value(name), t), F.lit(name)) for name, t in checked]),
        lambda c: c.isNotNull(),
    )
    problems = F.concat(
        F.when(
            shape.isNotNull(),
            F.array(F.struct(shape.alias("problem"), F.lit(None).cast("string").alias("column_name"))),
        ).otherwise(
            F.array().cast("array<struct<problem:string,column_name:string>>")
        ),
        F.transform(
            bad_columns,
            lambda c: F.struct(F.lit("bad_value").alias("problem"), c.alias("column_name")),
        ),
    )
    return records.select(
        "file_name", "record_no", F.explode(problems).alias("_p")
    ).select("file_name", "record_no", "_p.problem", "_p.column_name")


def listing_load_rejects(exports: DataFrame) -> DataFrame:
    """Problems found while ingesting listing exports."""
    return load_rejects(exports, LISTING_EXPORT_SCHEMA)


def review_load_rejects(exports: DataFrame) -> DataFrame:
    """Problems found while ingesting review exports."""
    return load_rejects(exports, REVIEW_EXPORT_SCHEMA)


def ingest_exports(
    spark: SparkSession,
    exports: DataFrame,
    schema: Sequence[tuple[str, str]],
    table_dir: str,
) -> DataFrame:
    """Append newly exported files to a typed table, skipping files already ingested.

    Each run writes its records to a folder of its own below ``table_dir`` and
    then lists its files in a small table of names, which makes the run part of
    the typed table. So a rerun finds loaded files without reading records, and
    a run that stops half-way leaves nothing that counts. Returns the whole
    typed table after the append, with the source ``file_name``.
    """
    ddl = ", ".join(f"{name} {t}" for name, t in schema) + ", file_name string"
    files, run = f"{table_dir}/files", uuid.uuid4().hex
    fresh = exports
    if path_exists(spark, files):
        fresh = exports.join(spark.read.parquet(files).select("file_name"), "file_name", "left_anti")
    typed = typed_records(export_records(fresh), schema, keep=("file_name",))
    names = fresh.select("file_name", F.lit(run).alias("run"))
    typed.write.parquet(f"{table_dir}/records/run={run}")
    names.coalesce(1).write.mode("append").parquet(files)
    runs = [r.run for r in spark.read.parquet(files).select("run").distinct().collect()] or [run]
    return spark.read.schema(ddl).parquet(*[f"{table_dir}/records/run={r}" for r in runs])


def ingest_listing_exports(spark: SparkSession, exports: DataFrame, table_dir: str) -> DataFrame:
    """Append new listing export files to the typed listings table at ``table_dir``."""
    return ingest_exports(spark, exports, LISTING_EXPORT_SCHEMA, table_dir)


def ingest_review_exports(spark: SparkSession, exports: DataFrame, table_dir: str) -> DataFrame:
    """Append new review export files to the typed reviews table at ``table_dir``."""
    return ingest_exports(spark, exports, REVIEW_EXPORT_SCHEMA, table_dir)
