"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept. All but the last return documents
in their own columns. Ids must be distinct; documents without an id are told
apart by keys that hold within a stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.llm.decontamination import without_benchmark_passages
from stay_analytics.llm.near_duplicates import group_near_duplicates
from stay_analytics.llm.packing import RANKS_FILE, pack_documents
from stay_analytics.llm.quality import keep_sound
from stay_analytics.llm.repeated_passages import without_repeated_passages
from stay_analytics.llm.words import keep_batches_small
from stay_analytics.session import checkpoint_root


def _has_id(columns: list[str]) -> str:
    """Name of the column that tells documents with an id; longer than all others, so it can't clash."""
    return "has_id" + "_" * max(map(len, columns))


def _with_keys(docs: DataFrame) -> DataFrame:
    """Give documents without an id a key of their own as ``doc_id``; one more column tells them apart.

    These rows are stored, so that each keeps its key when it is read again.
    """
    unnamed = docs.where("doc_id IS NULL").withColumn("doc_id", F.xxhash64(F.monotonically_increasing_id(), "text")).checkpoint()
    flag = _has_id(docs.columns)
    return docs.where("doc_id IS NOT NULL").withColumn(flag, F.lit(True)).unionByName(unnamed.withColumn(flag, F.lit(False)))


def _without_keys(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.withColumn("doc_id", F.when(F.col(_has_id(columns)), F.col("doc_id"))).select(*[f"`{c}`" for c in columns])


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    keep_batches_small(spark)
    return keep_sound(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, one with an id if there is any."""
    keep_batches_small(spark)
    keyed = _with_keys(docs)
    groups = group_near_duplicates(keyed).join(keyed.where(~F.col(_has_id(docs.columns))).select("doc_id", F.lit(1).alias("unnamed")), "doc_id", "left")
    firsts = groups.groupBy("group_id").agg(F.min(F.struct(F.coalesce("unnamed", F.lit(0)).alias("unnamed"), "doc_id")).alias("first")).select("first.doc_id")
    return _without_keys(keyed.join(firsts, "doc_id", "left_semi"), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has too."""
    keep_batches_small(spark)
    return _without_keys(without_repeated_passages(_with_keys(docs)), docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents of which benchmark passages are a considerable part, and cut passages out of others."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without_keys(without_benchmark_passages(_with_keys(docs), benchmark), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of what is left into sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


STAGES = [
    ("quality", reject_poor),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables.

    Each stage's result is a table below the session's checkpoint folder, so
    a lost executor repeats no earlier stage.
    """
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
