"""Reject poor documents by their words and by where they come from.

A classifier over word features gives each document's evidence. Sites and
their sections get a rate of poor documents by hierarchical empirical Bayes:
each level shrinks towards the one above it, the more the fewer documents it
has. A document is judged by its own evidence with its section's rate as the
prior.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from stay_analytics.llm.words import Words, blocks, in_sample, mix, set_aside, span_hashes, split_words

# Labelled documents that the classifier is fitted on, chosen by hash.
TRAINING_DOCUMENTS = 5_000
SLOT_BITS = 20
# A feature is used if it separates the labels by so many standard errors.
STANDARD_ERRORS = 4.0
# Evidence a prior may add or take away, so that no site condemns a sound text.
PRIOR_LIMIT = 1.0


class Classifier(NamedTuple):
    slots: np.ndarray  # feature number of each hashed slot, or -1
    weights: np.ndarray
    bias: float


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, slot) pairs: words, their beginnings and ends, and shares of the text in bins."""
    texts = len(words.first) - 1
    text = np.repeat(np.arange(texts), np.diff(words.first))
    lower = words.data | np.uint8(32)
    begin = span_hashes(lower, words.starts, np.minimum(words.starts + 5, words.ends))
    end = span_hashes(words.data, np.maximum(words.ends - 2, words.starts), words.ends)
    kinds = [words.hashes, mix(begin + np.uint64(1)), mix(end + np.uint64(2))]
    shift = np.uint64(64 - SLOT_BITS)
    pairs = [np.unique(text << SLOT_BITS | (kind >> shift).astype(np.int64)) for kind in kinds]
    count = np.maximum(np.diff(words.first), 1)
    distinct = np.bincount(pairs[0] >> SLOT_BITS, minlength=texts) / count
    capitals = np.bincount(text, (words.data[words.ends - 1] >= 65) & (words.data[words.ends - 1] <= 90), texts) / count
    marks = np.bincount(text, words.data[words.ends - 1] < 48, texts) / count
    for number, share in enumerate((distinct, capitals, marks), 10):
        bins = mix(np.minimum(share * 10, 9).astype(np.uint64) + np.uint64(number * 100))
        pairs.append(np.arange(texts) << SLOT_BITS | (bins >> shift).astype(np.int64))
    both = np.unique(np.concatenate(pairs))
    return both >> SLOT_BITS, both & (2**SLOT_BITS - 1)


def fit_classifier(texts: list[str | None], poor: np.ndarray, rounds: int = 300) -> Classifier:
    """Logistic regression on the features that differ between the labels."""
    rows, slots, at = [], [], 0
    for batch in blocks([pa.record_batch([pa.array(texts, pa.string())], ["text"])]):
        row, slot = _features(split_words(batch.column("text")))
        rows.append((row + at).astype(np.int32))
        slots.append(slot.astype(np.int32))
        at += batch.num_rows
    row, slot = np.concatenate(rows), np.concatenate(slots)
    n, bad = len(poor), int(poor.sum())
    all_of, bad_of = np.bincount(slot, minlength=2**SLOT_BITS), np.bincount(slot, poor[row], 2**SLOT_BITS)
    share = bad_of / max(bad, 1) - (all_of - bad_of) / max(n - bad, 1)
    mean = (all_of + 1) / (n + 2)
    used = np.abs(share) >= STANDARD_ERRORS * np.sqrt(mean * (1 - mean) * (1 / max(bad, 1) + 1 / max(n - bad, 1)))
    numbers = np.where(used, np.cumsum(used) - 1, -1).astype(np.int32)
    known = numbers[slot] >= 0
    row, feature = row[known], numbers[slot[known]]
    weights, bias = np.zeros(int(used.sum())), np.log((bad + 1) / (n - bad + 1))
    squares = np.full(len(weights), 1e-6)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-(np.bincount(row, weights[feature], n) + bias))) - poor
        slope = np.bincount(feature, error[row], len(weights)) + 0.1 * weights
        squares += slope**2
        weights -= 0.3 * slope / np.sqrt(squares)
        bias -= error.mean()
    return Classifier(numbers, weights, float(bias))


def _scorer(shared, text_column: str):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Classifier = shared.value
        for batch in blocks(batches, text_column):
            row, slot = _features(split_words(batch.column(text_column)))
            feature = model.slots[slot]
            known = feature >= 0
            evidence = np.bincount(row[known], model.weights[feature[known]], batch.num_rows) + model.bias
            yield pa.record_batch([*batch.columns, pa.array(evidence)], [*batch.schema.names, "_evidence"])

    return score


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Classifier | None:
    """Fit to about ``documents`` labelled rows; None if the labels don't differ.

    A document is poor if its quality is 0 or it is toxic; null labels say
    nothing. Rows that repeat an id count once, as poor if any label says so.
    """
    poor = (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    marked = labels.where(F.coalesce("quality", "toxic").isNotNull()).groupBy(F.col("doc_id").alias("_id")).agg(F.max(poor).alias("_poor"))
    chosen = marked.where(in_sample(min(1.0, documents / max(marked.count(), 1)), "_id"))
    # The sample is bounded by ``documents``, so the texts need no shuffle.
    rows = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).groupBy("_id").agg(F.min("text").alias("text"), F.max("_poor").alias("_poor")).collect()
    verdicts = np.array([r._poor for r in rows], float)
    if not 0 < verdicts.sum() < len(verdicts):
        return None
    return fit_classifier([r.text for r in rows], verdicts)


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_priors(scored: DataFrame, site: str, section: str) -> DataFrame:
    """Per section, how much more often its documents are poor than all, as evidence.

    The level above counts as so many documents as the spread of the sites'
    rates suggests: the method of moments for a beta distribution.
    """
    poor = 1 / (1 + F.exp(-F.col("_evidence")))
    sections = scored.groupBy(F.col(site).alias("_site"), F.col(section).alias("_section")).agg(
        F.sum(poor).alias("poor"), F.count("*").alias("n")
    ).checkpoint()  # a row per section, read twice below
    sites = sections.groupBy("_site").agg(F.sum("poor").alias("poor"), F.sum("n").alias("n"))
    total = sites.agg(F.sum("poor").alias("poor"), F.sum("n").alias("n"), F.sum(F.col("poor") * F.col("poor") / F.col("n")).alias("squares")).first()
    documents = (total["n"] or 0) + 1.0
    mean = ((total["poor"] or 0.0) + 0.5) / documents
    spread = max((total["squares"] or 0.0) / documents - mean**2, 1e-9)
    weight = min(mean * (1 - mean) / spread, 1e4)
    of_site = Window.partitionBy("_site")
    at_site = (F.sum("poor").over(of_site) + weight * mean) / (F.sum("n").over(of_site) + weight)
    at_section = (F.col("poor") + weight * at_site) / (F.col("n") + weight)
    prior = _logit(at_section) - _logit(F.lit(mean))
    return sections.select("_site", "_section", F.greatest(F.lit(-PRIOR_LIMIT), F.least(F.lit(PRIOR_LIMIT), prior)).alias("_prior"))


def judge(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang", documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """The documents with ``_evidence``, ``_prior`` and ``_poor``, their probability of being poor.

    Evidence and prior are log odds. Null and empty texts have no words and
    are judged by the rest. Null sites and sections count as a value of their
    own. Without labels of both kinds, or without documents, nothing is poor.
    Repeated rows and further columns are kept.
    """
    model = train(docs, labels, documents)
    if model is None:
        return docs.withColumns({"_evidence": F.lit(0.0), "_prior": F.lit(0.0), "_poor": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(_scorer(shared, "text"), StructType([*rows.schema.fields]).add("_evidence", DoubleType()))

    # Scoring twice is cheaper than storing every text with its score.
    priors = site_priors(scored(docs.select("text", site, section)), site, section)
    rows = scored(docs)
    rows = rows.join(priors, rows[site].eqNullSafe(priors["_site"]) & rows[section].eqNullSafe(priors["_section"]), "left").drop("_site", "_section")
    return rows.withColumn("_poor", 1 / (1 + F.exp(-(F.col("_evidence") + F.coalesce("_prior", F.lit(0.0))))))


def keep_sound(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """Only the documents whose probability of being poor is below ``limit``, in their own columns."""
    rows, unpack = set_aside(docs, "doc_id", "text", "source", "lang")
    return unpack(judge(rows, labels).where(F.col("_poor") < limit))


def judge_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document in a folder of tables."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    judged = judge(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return judged.select(
        "doc_id", "source", "lang", F.col("_evidence").alias("evidence"), F.col("_prior").alias("site_prior"),
        F.col("_poor").alias("poor_probability"), (F.col("_poor") >= 0.5).alias("rejected"),
    )
