"""Score texts by how probable they are under a model of the corpus.

A word's probability mixes two models: a causal self-attention over subword
ids, which knows the words before it, and the word's share of all training
words. Words, subwords and their neighbours are counted over the whole corpus.
The attention's weights start from some texts and are then fitted in every task
to all of its texts, and averaged. Counts of the most
frequent words go to all tasks. The others are joined by word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.llm import attention
from stay_analytics.llm.packing import RANKS_FILE, load_encoder
from stay_analytics.llm.words import Places, Words, blocks, in_sample, mix, split_words

# The weights start from about so many documents, chosen by hash.
START_DOCUMENTS, START_STEPS = 2_500, 2_000
# Words whose counts every task holds; 16 bytes each.
FREQUENT_WORDS = 300_000
# A Python worker forgets the subwords of words when it has more than so many; about 50 bytes each.
KEPT_WORDS = 500_000
# Share of the word counts in the mixture.
COUNT_SHARE = 0.5

PART = "row long, doc_id long, held_out boolean, word long, subwords double, n_tokens long, n_known long, base double, score double"


class Subwords:
    """Subword ids of words, each with a space before it. Each distinct word is encoded once and then looked up."""

    def __init__(self, ranks_path: str) -> None:
        self.encoder = load_encoder(ranks_path)
        self.begins = np.array([self.encoder.decode_single_token_bytes(i)[:1] == b" " for i in range(self.encoder.max_token_value + 1)])
        self.end = len(self.begins)  # stands for the end of a text
        self._forget()

    def _forget(self) -> None:
        self.places, self.ids = Places(np.zeros(0, np.uint64)), np.zeros(0, np.int64)
        self.first, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: Words, hashes: np.ndarray, one: np.ndarray) -> None:
        """Encode distinct words that aren't known yet; ``one`` has a place of each."""
        texts = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts[one].tolist(), words.ends[one].tolist())]
        ids = self.encoder.encode_to_numpy(" " + " ".join(texts), disallowed_special=()).astype(np.int64)
        first = np.flatnonzero(self.begins[ids])
        if len(first) != len(texts):  # a rare kind of space within a word
            lists = [self.encoder.encode_ordinary(" " + text) for text in texts]
            ids, first = np.concatenate([np.array(x) for x in lists]), np.cumsum([0, *map(len, lists[:-1])])
        at = np.searchsorted(self.places.hashes, hashes)
        self.places = Places(np.insert(self.places.hashes, at, hashes))
        self.size = np.insert(self.size, at, np.diff(np.r_[first, len(ids)]))
        self.first = np.insert(self.first, at, first + len(self.ids))
        self.ids = np.r_[self.ids, ids]

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Subword ids of all words in order, and how many each word has."""
        if len(self.places.hashes) > KEPT_WORDS:
            self._forget()
        at, found = self.places.find(words.hashes)
        if not found.all():
            new = np.flatnonzero(~found)
            distinct, one = np.unique(words.hashes[new], return_index=True)
            self._learn(words, distinct, new[one])
            at, _ = self.places.find(words.hashes)
        count = self.size.take(at)
        return self.ids.take(np.repeat(self.first.take(at) - np.cumsum(count) + count, count) + np.arange(count.sum())), count

    def sequence(self, parts: list[Words]) -> np.ndarray:
        """Subword ids of all texts in one sequence, with an end id before the first and after each."""
        sequence = [np.array([self.end])]
        for words in parts:
            ids, count = self.encode(words)
            sequence.append(np.insert(ids, np.r_[0, np.cumsum(count)][words.first[1:]], self.end))
        return np.concatenate(sequence)


@lru_cache(1)
def _subwords(ranks_path: str) -> Subwords:
    """Subwords that a Python worker keeps from one task to the next."""
    return Subwords(ranks_path)


def _parts(batch: pa.RecordBatch) -> list[Words]:
    """The words of a batch, split in parts that are quick to work on."""
    return [split_words(part.column("text"), lower=True) for part in blocks(iter([batch]))]


def _counter(ranks_path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = _subwords(ranks_path)
        table = np.zeros((subwords.end + 1, 2 * attention.NEIGHBOURS), np.int32)
        for batch in blocks(batches, size=4_000_000):
            parts = _parts(batch)
            found, number = np.unique(np.concatenate([words.hashes for words in parts]), return_counts=True)
            yield pa.record_batch([pa.array(np.ones(len(found), bool)), pa.array(found.view(np.int64)), pa.array(number)], ["is_word", "word", "count"])
            attention.count_neighbours(table, subwords.sequence(parts))
        cells = np.flatnonzero(table)
        for at in range(0, len(cells), 100_000):
            some = cells[at : at + 100_000]
            yield pa.record_batch([pa.array(np.zeros(len(some), bool)), pa.array(some), pa.array(table.reshape(-1)[some].astype(np.int64))], ["is_word", "word", "count"])

    return count


def _trainer(shared, ranks_path: str):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, total = shared.value, 0
        subwords = _subwords(ranks_path)
        for batch in blocks(batches, size=2_000_000):
            ids = subwords.sequence(_parts(batch))
            model = attention.train(model, ids, attention.steps_once(len(ids)), 0.0005)
            total += len(ids)
        if total:
            row = attention.to_row(model.weights).astype(float) * total
            yield pa.record_batch([pa.array(np.arange(len(row))), pa.array(row), pa.array(np.full(len(row), total))], ["place", "weight", "ids"])

    return train


def fit_attention(texts: DataFrame, table: np.ndarray, ranks_path: str, documents: int = START_DOCUMENTS) -> attention.Model:
    """Fit the weights to texts with a distinct ``row``, given the neighbours of all ids.

    About ``documents`` texts give the first weights. Each task then fits them to
    every text of its part, and the results are averaged by length.
    """
    share = min(1.0, documents / max(texts.count(), 1))
    sample = texts.where(in_sample(share, "row")).select("text").toArrow().combine_chunks().to_batches()
    subwords = _subwords(ranks_path)
    parts = [subwords.sequence(_parts(batch)) for batch in blocks(sample)]
    model = attention.train(attention.start(table), np.concatenate(parts or [np.zeros(0, np.int64)]), START_STEPS, 0.01)
    shared = texts.sparkSession.sparkContext.broadcast(model)
    fitted = texts.select("text").mapInArrow(_trainer(shared, ranks_path), "place long, weight double, ids long")
    mean = fitted.groupBy("place").agg((F.sum("weight") / F.sum("ids")).alias("weight")).toPandas().sort_values("place")
    return model._replace(weights=attention.from_row(mean["weight"].to_numpy())) if len(mean) else model


def word_scores(model: attention.Model, ids: np.ndarray, count: np.ndarray, first: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each word, and of the end of each text."""
    texts = len(first) - 1
    begin = np.r_[0, np.cumsum(count)]
    bounds = begin[first] + 2 * np.arange(texts + 1)  # an end id before and after each text
    sequence = np.full(len(ids) + 2 * texts, end)
    text = np.repeat(np.arange(texts), np.diff(begin[first]))
    place = np.arange(len(ids)) + 2 * text + 1
    sequence[place] = ids
    logs = attention.score(model, sequence, bounds).astype(float)
    sums = np.r_[0, np.cumsum(logs[place])]
    return sums[begin[1:]] - sums[begin[:-1]], logs[bounds[1:] - 1]


def _scorer(shared, ranks_path: str):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, counts, end_count, total, distinct = shared.value
        subwords, places = _subwords(ranks_path), Places(known)
        norm = total + 0.1 * (distinct + 1)
        for batch in blocks(batches):
            words = split_words(batch.column("text"), lower=True)
            rows = batch.num_rows
            logs, last = word_scores(model, *subwords.encode(words), words.first, subwords.end)
            at, frequent = places.find(words.hashes)
            text = np.repeat(np.arange(rows), np.diff(words.first))
            own, count = text[frequent], counts[at[frequent]] if len(known) else np.zeros(0)
            mixed = lambda c, log: np.log10(COUNT_SHARE * (c + 0.1) / norm + (1 - COUNT_SHARE) * np.exp(log))
            base = np.bincount(own, np.log10((count + 0.1) / norm), rows) + np.log10((end_count + 0.1) / norm)
            score = np.bincount(own, mixed(count, logs[frequent]), rows) + mixed(end_count, last)
            found = np.bincount(own, minlength=rows) + (end_count > 0)
            rare = ~frequent
            take = pa.array(np.r_[np.arange(rows), text[rare]])
            none = np.zeros(int(rare.sum()))
            # A row for each text, under a key of its own, and one for each rare word.
            keys = np.r_[mix(batch.column("row").to_numpy().view(np.uint64) + np.uint64(1)), words.hashes[rare]].view(np.int64)
            tokens = pa.array(np.r_[np.diff(words.first) + 1, none].astype(np.int64), mask=np.r_[np.zeros(rows, bool), none == 0])
            yield pa.record_batch(
                [*(batch.column(c).take(take) for c in ("row", "doc_id", "held_out")), pa.array(keys), pa.array(np.r_[np.zeros(rows), logs[rare]]), tokens,
                 pa.array(np.r_[found, none].astype(np.int64)), pa.array(np.r_[base, none]), pa.array(np.r_[score, none])],
                [column.split()[0] for column in PART.split(", ")],
            )

    return score


def _threshold(counts: DataFrame, most: int) -> int:
    """The smallest count that at most ``most`` words reach."""
    bins = counts.groupBy(F.ceil(F.log2("count") * 8).alias("bin")).agg(F.count("*").alias("words"), F.min("count").alias("least")).orderBy(F.col("bin").desc())
    reached, least = 0, 2**62
    for row in bins.collect():
        reached += row.words
        if reached > most:
            break
        least = row.least
    return least


def score_texts(docs: DataFrame, ranks_path: str, documents: int = START_DOCUMENTS) -> DataFrame:
    """Per document, the log10 probability of its text under the model and under word counts alone.

    Tokens are runs without white space, A-Z lower-cased, and one end. Documents
    whose ``crc32(doc_id)`` is divisible by 10 are held out: nothing is learned
    from them. ``base_score`` takes each token's count plus 0.1 among the
    training tokens; ``score`` mixes this share with the attention's
    probability, so an unseen word has the whole share of unseen words in both.
    Null text counts as empty and has only the end. Texts of any length are
    scored whole, in overlapping windows. Repeated rows each count and get a
    row. Without training documents both scores treat every word as unseen. An
    empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False)).alias("held_out"),
    )
    training = rows.where(~F.col("held_out")).select("row", "text")
    counted = training.select("text").mapInArrow(_counter(ranks_path), "is_word boolean, word long, count long").groupBy("is_word", "word").agg(F.sum("count").alias("count")).checkpoint()
    counts, cells = counted.where("is_word").drop("is_word"), counted.where("NOT is_word").select("word", "count").toArrow()
    size = counts.agg(F.sum("count").alias("words"), F.count("*").alias("distinct")).first()
    texts = training.count()
    total, distinct = (size["words"] or 0) + texts, size["distinct"] + (texts > 0)
    frequent = counts.where(F.col("count") >= _threshold(counts, FREQUENT_WORDS)).toArrow()
    known = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(known)

    table = np.zeros((load_encoder(ranks_path).max_token_value + 2, 2 * attention.NEIGHBOURS), np.float32)
    table.reshape(-1)[cells["word"].to_numpy()] = cells["count"].to_numpy()
    model = fit_attention(training, table, ranks_path, documents)
    shared = spark.sparkContext.broadcast((model, known[order], frequent["count"].to_numpy()[order].astype(float), texts, total, distinct))

    scored = rows.mapInArrow(_scorer(shared, ranks_path), PART).join(counts, "word", "left")
    seen, text_row = F.coalesce("count", F.lit(0)), F.col("n_tokens").isNotNull()
    share = (seen + 0.1) / F.lit(total + 0.1 * (distinct + 1))
    base = F.when(text_row, F.col("base")).otherwise(F.log10(share))
    mixed = F.when(text_row, F.col("score")).otherwise(F.log10(COUNT_SHARE * share + (1 - COUNT_SHARE) * F.exp("subwords")))
    known_words = F.when(text_row, F.col("n_known")).otherwise((seen > 0).cast("long"))
    return scored.groupBy("row", "doc_id", "held_out").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum(known_words).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        F.sum(base).alias("base_score"), F.sum(mixed).alias("score"),
    ).drop("row")


def score_texts_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Score every document in a folder of tables."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return score_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), os.path.join(folder, RANKS_FILE))
