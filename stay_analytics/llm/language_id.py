"""Identify the language of a text from pieces of its words.

Each language has its own probabilities for the pieces of a fixed public
vocabulary. A word's probability sums over all ways to cut it into pieces, by
a forward pass over its bytes. Texts are scored by the product over their
words, so each distinct word in a block is scored once.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.llm.words import Words, blocks, in_sample, mix, split_words

PIECES_FILE = "piece_bpe_32k.model"
# Longer pieces aren't used; longer words are scored in parts of so many bytes.
PIECE_BYTES, WORD_BYTES = 12, 48
# About so many labelled documents of each language fit the probabilities, chosen by hash.
TRAINING_DOCUMENTS = 500
ROUNDS = 3
UNDETERMINED = "und"

_STEP = np.uint64(0x9E3779B97F4A7C15)
# Probabilities are scaled by this for each byte, so that long words don't underflow.
_SCALE = 30.0
_SLOT_BITS = 20


class Pieces(NamedTuple):
    """Sorted hashes of the vocabulary's pieces, and which leading bits occur among them."""

    hashes: np.ndarray
    lengths: np.ndarray
    slots: np.ndarray


class Model(NamedTuple):
    languages: list[str]
    pieces: Pieces
    probabilities: np.ndarray
    prior: np.ndarray


def _extend(code: np.ndarray, byte: np.ndarray, size: int) -> np.ndarray:
    """Code of a byte string from that of its last ``size`` bytes and the byte before them."""
    return code + (byte.astype(np.uint64) + np.uint64(1)) * np.uint64(pow(int(_STEP), size + 1, 2**64))


def load_pieces(path: str) -> Pieces:
    """Pieces of a sentencepiece vocabulary in lower case, and all single bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    texts = {model.id_to_piece(i).replace("▁", "").lower().encode() for i in range(model.get_piece_size())}
    lengths = {}
    for text in {x for x in texts if 1 < len(x) <= PIECE_BYTES} | {bytes([i]) for i in range(256)}:
        code = np.zeros(1, np.uint64)
        for size, byte in enumerate(reversed(text)):
            code = _extend(code, np.array([byte]), size)
        lengths[int(mix(code)[0])] = len(text)
    hashes = np.array(sorted(lengths), np.uint64)
    slots = np.zeros(2**_SLOT_BITS, bool)
    slots[hashes >> np.uint64(64 - _SLOT_BITS)] = True
    return Pieces(hashes, np.array([lengths[int(h)] for h in hashes]), slots)


class Lattice(NamedTuple):
    """All pieces within distinct words: (end, size, words, pieces) for each end and size."""

    steps: list[tuple[int, int, np.ndarray, np.ndarray]]
    lengths: np.ndarray
    offsets: np.ndarray  # where each word's positions begin in one flat array


def cut_words(words: Words, pieces: Pieces) -> tuple[Lattice, np.ndarray, np.ndarray]:
    """The lattice of the distinct words; for each word of the texts, its row there and its text."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    parts = -(-(words.ends - words.starts) // WORD_BYTES)
    which = np.repeat(np.arange(len(parts)), parts)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = words.starts[which] + nth * WORD_BYTES
    ends = np.minimum(starts + WORD_BYTES, words.ends[which])
    keys = np.where(nth > 0, mix(words.hashes[which] + nth.astype(np.uint64)), words.hashes[which])
    _, one, row = np.unique(keys, return_index=True, return_inverse=True)
    starts, lengths = starts[one], (ends - starts)[one]
    order = np.argsort(-lengths, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    starts, lengths = starts[order], lengths[order]
    steps = []
    for end in range(1, int(lengths.max(initial=0)) + 1):
        alive = int(np.searchsorted(-lengths, -end, side="right"))
        code = np.zeros(alive, np.uint64)
        for size in range(1, min(end, PIECE_BYTES) + 1):
            code = _extend(code, words.data[starts[:alive] + end - size], size - 1)
            found = mix(code)
            maybe = np.flatnonzero(pieces.slots[found >> np.uint64(64 - _SLOT_BITS)])
            found = found[maybe]
            piece = np.minimum(np.searchsorted(pieces.hashes, found), len(pieces.hashes) - 1)
            fits = pieces.hashes[piece] == found
            if fits.any():
                steps.append((end, size, maybe[fits].astype(np.int32), piece[fits].astype(np.int32)))
    return Lattice(steps, lengths, np.cumsum(lengths + 1) - lengths - 1), place[row], text[which]


def forward(lattice: Lattice, probabilities: np.ndarray) -> np.ndarray:
    """Scaled probability of each word's first bytes, summed over all segmentations."""
    sums = np.zeros((int((lattice.lengths + 1).sum()), probabilities.shape[1]))
    sums[lattice.offsets] = 1
    for end, size, rows, piece in lattice.steps:
        at = lattice.offsets[rows] + end
        sums[at] += sums[at - size] * probabilities[piece]
    return sums


def expected_pieces(lattice: Lattice, probabilities: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How often each language uses each piece, over all segmentations of its words."""
    sums = forward(lattice, probabilities)
    rest = np.zeros_like(sums)
    last = lattice.offsets + lattice.lengths
    rest[last] = weights / sums[last]
    counts = np.zeros_like(probabilities)
    for end, size, rows, piece in reversed(lattice.steps):
        at = lattice.offsets[rows] + end
        through = rest[at] * probabilities[piece]
        rest[at - size] += through
        through *= sums[at - size]
        for k in range(counts.shape[1]):
            counts[:, k] += np.bincount(piece, through[:, k], len(counts))
    return counts


def _letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit(docs: DataFrame, pieces_path: str, documents: int = TRAINING_DOCUMENTS) -> Model | None:
    """Fit piece probabilities to about ``documents`` texts of each language.

    Takes ``text`` and ``lang``; rows without language or letters are left out,
    and equal texts of a language count once. None if nothing is left. Expectation maximisation starts from equal
    probabilities.
    """
    labelled = docs.where(F.col("lang").isNotNull() & _letters(F.col("text"))).select("text", F.col("lang").cast("string"))
    found = labelled.groupBy("lang").agg(F.count("*").alias("count"), F.approx_count_distinct(F.xxhash64("text")).alias("different")).collect()
    counts = {r["lang"]: r["count"] for r in found}
    if not counts:
        return None
    languages, pieces = sorted(counts), load_pieces(pieces_path)
    chosen = [(F.col("lang") == r["lang"]) & in_sample(min(1.0, documents / max(r["different"], 1)), "text") for r in found]
    rows = labelled.where(reduce(lambda one, other: one | other, chosen)).distinct().collect()
    words = split_words(pa.array([r.text for r in rows], pa.string()), lower=True)
    lattice, row, text = cut_words(words, pieces)
    known = np.array([languages.index(r.lang) for r in rows])
    weights = np.stack([np.bincount(row[known[text] == k], minlength=len(lattice.lengths)) for k in range(len(languages))], 1).astype(float)
    scale = _SCALE ** pieces.lengths[:, None]
    probabilities = np.full((len(pieces.hashes), len(languages)), 1 / len(pieces.hashes))
    for _ in range(ROUNDS):
        used = expected_pieces(lattice, probabilities * scale, weights) + 0.1
        probabilities = used / used.sum(0)
    total = sum(counts.values())
    return Model(languages, pieces, probabilities * scale, np.array([math.log(counts[k] / total) for k in languages]))


def _scorer(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = shared.value
        for batch in blocks(batches):
            words = split_words(batch.column("text"), lower=True)
            lattice, row, text = cut_words(words, model.pieces)
            logs = np.log(forward(lattice, model.probabilities)[lattice.offsets + lattice.lengths])
            logs -= lattice.lengths[:, None] * math.log(_SCALE)
            total = np.stack([np.bincount(text, logs[row, k], batch.num_rows) for k in range(len(model.languages))], 1) + model.prior
            best = total.argmax(1)
            share = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
            names = pa.array(model.languages).take(pa.array(best))
            yield pa.record_batch([batch.column("doc_id"), batch.column("held_out"), batch.column("letters"), names, pa.array(share)], ["doc_id", "held_out", "letters", "lang_pred", "score"])

    return score


def identify_languages(docs: DataFrame, pieces_path: str, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Per document, its most probable language and that language's share of the probability.

    Documents whose ``crc32(doc_id)`` leaves 2 when divided by 4 are held out:
    nothing is learned from them. Predictions use the text alone. Null texts
    and texts without letters are ``und`` with score 0, and so is every text
    if no labelled text is left to learn from. Of equally probable languages the
    first by name is taken. Repeated rows each get a row;
    an empty table gives none.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), "lang",
        (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"),
    )
    model = fit(rows.where(~F.coalesce("held_out", F.lit(False))), pieces_path, documents)
    texts = rows.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "held_out", _letters(F.col("text")).alias("letters"))
    if model is None:
        return texts.select("doc_id", "held_out", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    scored = texts.mapInArrow(_scorer(docs.sparkSession.sparkContext.broadcast(model)), "doc_id long, held_out boolean, letters boolean, lang_pred string, score double")
    return scored.select(
        "doc_id", "held_out",
        F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
    )


def identify_languages_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Languages of every document in a folder of tables."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return identify_languages(spark.read.parquet(f"{base_dir}/documents.parquet"), os.path.join(folder, PIECES_FILE))
