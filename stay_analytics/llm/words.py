"""Words of many texts at once, as arrays of 64-bit hashes.

The text operators look at every word of every document. They take the words
of a whole Arrow batch with a few numpy passes over its bytes instead of a
Python loop, and compare hashes instead of strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of text taken at a time, so that the 64-bit arrays stay small.
BLOCK_BYTES = 1_000_000
# Bytes that go to a Python worker at a time; a larger row goes alone.
BATCH_BYTES = 8_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Word breaks: space and the control characters from tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True
# Word breaks: all ASCII characters but digits and lower-case letters.
NOT_ALPHANUMERIC = np.ones(256, bool)
NOT_ALPHANUMERIC[48:58] = NOT_ALPHANUMERIC[97:123] = NOT_ALPHANUMERIC[128:] = False

_tables = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """The words of consecutive texts; ``first`` has one entry more than there are texts."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray


class Places:
    """Finds hashes in a sorted array, most of them by one look at a table instead of a search."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes
        self.table = np.zeros(1 << 20, np.int32)
        self.table[hashes >> np.uint64(44)] = np.arange(len(hashes))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each hash, and whether it is there at all."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int32), np.zeros(len(hashes), bool)
        at = self.table.take((hashes >> np.uint64(44)).view(np.int64))
        found = self.hashes.take(at) == hashes
        rest = np.flatnonzero(~found)
        at[rest] = np.minimum(np.searchsorted(self.hashes, hashes[rest]), len(self.hashes) - 1)
        found[rest] = self.hashes[at[rest]] == hashes[rest]
        return at, found


def text_frame(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Only the id and the text, null text as empty; other columns can't clash later."""
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    )


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Pack all columns but those ``used`` into one, ``rest``, so that no name clashes; also what unpacks them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    packed = docs.select(*[c for c in docs.columns if c in used], F.struct(*(others or [F.lit(True).alias("none")])).alias("rest"))
    return packed, lambda rows: rows.select(*[F.col(c) if c in used else F.col("rest").getField(c).alias(c) for c in docs.columns])


def in_sample(share: float, *key: str) -> Column:
    """Whether a row is in a sample of about this share, by a 64-bit hash of its key."""
    return F.xxhash64(*key) <= F.lit(min(int((2 * share - 1) * 2**63), 2**63 - 1))


def keep_batches_small(spark: SparkSession) -> None:
    """Send texts to Python workers in batches of a thousand rows and a few MB, for the rest of the session.

    Both sides of the transfer hold whole batches, and texts are long.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1_000)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def powers(kind: str, size: int) -> np.ndarray:
    """Powers of the odd multiplier or of its inverse, modulo 2**64."""
    if len(_tables[kind]) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1), _ODD if kind == "up" else _ODD_INVERSE)
        steps[0] = 1
        _tables[kind] = np.multiply.accumulate(steps)
    return _tables[kind][:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of consecutive texts and where each begins and ends."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - int(offsets[0])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal bytes have equal hashes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers("up", len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers("down", len(data) + 1)[starts])


def split_words(texts: pa.Array, breaks: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Words of each text: the longest runs of bytes that are no breaks."""
    data, bounds = bytes_of(texts)
    if lower:
        data = _LOWER[data]
    inside = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (edge[:-1] | ~before))
    ends = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    return Words(span_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, bounds), data)


def word_grams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they end within its text."""
    n = len(words.hashes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * powers("up", n), out=sums[1:])
    last = np.minimum(np.arange(n) + size, n)
    grams = mix((sums[last] - sums[:-1]) * powers("down", n + 1)[:-1])
    room = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(n)
    return grams, room >= size


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``size`` bytes of text each."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
