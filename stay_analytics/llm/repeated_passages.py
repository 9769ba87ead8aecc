"""Remove passages that an earlier document already has, word for word.

Every window of words is dealt to a place by the smallest hash among its
shorter word groups, its anchor: equal windows have equal anchors wherever
they stand. Runs of windows with one anchor form a stretch. Equal stretches
are settled by a grouped minimum. The others that share an anchor meet in one
shard, whose FM-index gives the longest match back from any word (matching
statistics), and matches of at least a window are reported.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stay_analytics.llm.fm_index import FMIndex
from stay_analytics.llm.words import WHITE_SPACE, Words, blocks, keep_batches_small, mix, powers, split_words, text_frame, word_grams

WINDOW, ANCHOR = 50, 8
# Words in one FM-index.
SHARD_WORDS = 200_000
# Different stretches with one anchor that an index takes; more are compared by their windows' hashes.
ANCHOR_STRETCHES = 2_000

STRETCH = "anchor long, stretch long, doc_id long, place long, again array<long>"
SPAN = "doc_id long, start long, stop long"
# ``place`` holds the first word, the anchor's distance from it and the number of windows.
# ``again`` lists the first words of the same stretch further on in the document, if any.
_START, _OFFSET = 1 << 16, 1 << 8


def _stretches(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """First word, text, anchor word, number of windows, anchor hash and hash of each stretch."""
    grams, _ = word_grams(words, ANCHOR)
    n, width = len(grams), window - ANCHOR + 1
    if n < window:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    # Smallest hash and then first position within ``width`` groups, by doubling.
    low = np.uint64((1 << 24) - 1)
    least = (grams & ~low) | (np.arange(n, dtype=np.uint64) & low)
    size = 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[: n - window + 1], least[width - size : n - window + 1 + width - size])
    at = np.arange(len(least))
    anchor = at + ((least & low).astype(np.int64) - at) % (1 << 24)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[: len(least)]
    inside = at + window <= words.first[text + 1]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])] & inside
    start = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    count = np.bincount(group[inside], minlength=len(start))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * powers("up", n), out=sums[1:])
    hashes = mix((sums[start + count + window - 1] - sums[start]) * powers("down", n + 1)[start])
    return start, text[start], anchor[start], count, grams[anchor[start]], hashes


def _find_stretches(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = split_words(batch.column("text"))
            start, text, anchor, count, key, hashes = _stretches(words, window)
            word = start - words.first[text]
            place = word * _START + (anchor - start) * _OFFSET + count
            order = np.lexsort((start, hashes, text))
            same = np.r_[False, (text[order][1:] == text[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])][: len(order)]
            one, again = order[~same], np.cumsum(~same)[same] - 1
            lists: list[list[int] | None] = [None] * len(one)
            for at, first in zip(again.tolist(), word[order[same]].tolist()):
                if lists[at] is None:
                    lists[at] = []
                lists[at].append(first)
            yield pa.record_batch(
                [pa.array(key[one].view(np.int64)), pa.array(hashes[one].view(np.int64)), batch.column("doc_id").take(pa.array(text[one])), pa.array(place[one]), pa.array(lists, pa.list_(pa.int64()))],
                ["anchor", "stretch", "doc_id", "place", "again"],
            )

    return find


def _cut_out(window: int):
    """The word hashes of the stretches listed beside each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = split_words(batch.column("text"))
            lists = batch.column("stretches")
            row = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            flat = lists.flatten()
            place = flat.field("place").to_numpy()
            start = words.first[row] + place // _START
            stop = start + place % _OFFSET + window - 1
            content = [words.hashes[a:b].tobytes() for a, b in zip(start.tolist(), stop.tolist())]
            yield pa.record_batch([flat.field("anchor"), batch.column("doc_id").take(pa.array(row)), pa.array(place), flat.field("again"), flat.field("many"), pa.array(content, pa.binary())], ["anchor", "doc_id", "place", "again", "many", "words"])

    return cut


def repeated_spans(content: list[bytes], owner: np.ndarray, anchor: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Which word ranges of each sequence occur in one of a smaller owner.

    ``anchor`` is the position of each sequence's anchor; all windows hold it.
    Returns the sequence, start and stop of each range.
    """
    words = np.frombuffer(b"".join(content), np.uint64)
    lengths = np.array([len(x) // 8 for x in content])
    _, codes = np.unique(words, return_inverse=True)
    n = len(content)
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    text = np.empty(len(words) + n, np.int64)
    last = np.zeros(len(text), bool)
    last[ends] = True
    text[~last], text[last] = codes + n, np.arange(n)
    index = FMIndex(text, np.repeat(owner, lengths + 1), int(lengths.max()) + 1)
    # No window begins before the text that matches back from the anchor's end.
    left = index.match_back(starts + anchor + ANCHOR, starts)
    found, stop = [], ends.copy()
    alive = np.flatnonzero(stop - left >= window)
    while len(alive):
        first = index.match_back(stop[alive], left[alive])
        match = stop[alive] - first >= window
        found.append((alive[match], first[match] - starts[alive[match]], stop[alive[match]] - starts[alive[match]]))
        alive = alive[first > left[alive]]
        stop[alive] -= 1
        alive = alive[stop[alive] - left[alive] >= window]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _spans(docs: np.ndarray, place: np.ndarray, again: pa.ListArray, which: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    """Word ranges of documents from those within stretches, wherever the document has the stretch."""
    first = place // _START
    rows = [(docs[which], first[which] + start, first[which] + stop)]
    for at in np.intersect1d(which, np.flatnonzero(again.is_valid().to_numpy(zero_copy_only=False))).tolist():
        own = which == at
        for other in again[at].as_py():
            rows.append((docs[which[own]], other + start[own], other + stop[own]))
    return pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*rows)], ["doc_id", "start", "stop"])


def _search(window: int):
    """Index the stretches of whole anchors together, a shard at a time."""

    def shard(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        place = table["place"].to_numpy()
        docs = table["doc_id"].to_numpy()
        which, start, stop = repeated_spans(table["words"].to_pylist(), np.unique(docs, return_inverse=True)[1], place // _OFFSET % (_START // _OFFSET), window)
        return _spans(docs, place, table["again"].combine_chunks(), which, start, stop)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = batch.column("anchor").to_numpy()
            total = np.r_[0, np.cumsum(pc.binary_length(batch.column("words")).to_numpy() // 8, dtype=np.int64)]
            begin = 0
            for cut in np.flatnonzero(np.r_[anchors[0] != last, anchors[1:] != anchors[:-1]]).tolist():
                if size + total[cut] - total[begin] >= SHARD_WORDS:
                    yield shard([*held, batch.slice(begin, cut - begin)])
                    held, size, begin = [], 0, cut
            held.append(batch.slice(begin))
            size, last = size + total[-1] - total[begin], anchors[-1]
        if held:
            yield shard(held)

    return search


def _windows(window: int):
    """A hash of each window of the stretches."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "words"):
            hashes = np.frombuffer(b"".join(batch.column("words").to_pylist()), np.uint64)
            lengths = pc.binary_length(batch.column("words")).to_numpy() // 8
            first = np.r_[0, np.cumsum(lengths, dtype=np.int64)]
            grams, whole = word_grams(Words(hashes, hashes, hashes, first, hashes), window)
            row = np.repeat(np.arange(batch.num_rows), lengths)[whole]
            start = np.flatnonzero(whole) - first[row]
            columns = [batch.column(c).take(pa.array(row)) for c in ("doc_id", "place", "again")]
            yield pa.record_batch([pa.array(grams[whole].view(np.int64)), *columns, pa.array(start)], ["hash", "doc_id", "place", "again", "start"])

    return split


def _cut_windows(window: int):
    """Cut out the stretches of anchors that no index takes, and hash their windows, in one Python worker."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content = _cut_out(window)(batches)
        yield from _windows(window)(batch.filter(pc.greater(batch.column("many"), ANCHOR_STRETCHES)) for batch in content)

    return run


def repeated_word_spans(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word ranges (``doc_id``, ``start``, ``stop``) that a smaller doc_id has too.

    Ranges may overlap. Together they cover every window of ``window`` words
    that also stands in a document with a smaller id, and nothing else.
    """
    stretches = texts.select("doc_id", "text").mapInArrow(_find_stretches(window), STRETCH)
    every = F.explode(F.concat(F.array(F.floor(F.col("place") / _START)), F.coalesce("again", F.array().cast("array<long>")))).alias("start")
    distinct = stretches.groupBy("anchor", "stretch").agg(F.min(F.struct("doc_id", "place", "again")).alias("first"), F.count("*").alias("copies"))
    # Later copies of a whole stretch; these groups can be large, but only their minimum is needed.
    copied = (
        stretches.join(distinct.where("copies > 1").select("anchor", "stretch", F.col("first.doc_id").alias("earliest")), ["anchor", "stretch"])
        .where("doc_id > earliest")
        .select("doc_id", "place", every)
        .select("doc_id", "start", (F.col("start") + F.col("place") % _OFFSET + window - 1).alias("stop"))
    )
    many = distinct.groupBy("anchor").agg(F.count("*").alias("many")).where("many > 1")
    shared = distinct.join(many, "anchor").groupBy(F.col("first.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("anchor", "first.place", "first.again", "many")).alias("stretches")
    )
    # All columns go on, so that this join and the caller's use one shuffle of the texts.
    listed = texts.join(shared.hint("shuffle_hash"), "doc_id")
    content = listed.mapInArrow(_cut_out(window), "anchor long, doc_id long, place long, again array<long>, many long, words binary")
    few = content.where(F.col("many") <= ANCHOR_STRETCHES).repartition("anchor").sortWithinPartitions("anchor")
    matched = few.select("anchor", "doc_id", "place", "again", "words").mapInArrow(_search(window), SPAN)
    # An anchor with more stretches than an index takes: group the windows themselves.
    windows = listed.mapInArrow(_cut_windows(window), "hash long, doc_id long, place long, again array<long>, start long")
    earliest = windows.groupBy("hash").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).where("earliest < latest")
    later = windows.join(earliest, "hash").where("doc_id > earliest").select("doc_id", F.col("start").alias("shift"), "place", "again")
    grouped = later.select("doc_id", "shift", every).select("doc_id", (F.col("start") + F.col("shift")).alias("start"), (F.col("start") + F.col("shift") + window).alias("stop"))
    return copied.unionByName(matched).unionByName(grouped)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out the words in the spans; kept words are joined by one space."""
    for batch in blocks(batches):
        words = split_words(batch.column("text"))
        n = len(words.hashes)
        spans = batch.column("spans")
        row = np.repeat(np.arange(batch.num_rows), np.diff(spans.offsets.to_numpy()))
        flat = spans.flatten()
        change = np.bincount(words.first[row] + flat.field("start").to_numpy(), minlength=n + 1) - np.bincount(words.first[row] + flat.field("stop").to_numpy(), minlength=n + 1)
        kept = np.cumsum(change)[:n] == 0
        count = np.r_[0, np.cumsum(kept)]
        total, left = np.diff(words.first), np.diff(count[words.first])
        # Each kept word keeps its bytes and the one after it, but for the last of a text.
        text = np.repeat(np.arange(batch.num_rows), total)[kept]
        starts, ends = words.starts[kept], words.ends[kept]
        last = np.ones(len(text), bool)
        last[:-1] = text[1:] != text[:-1]
        size = len(words.data) + 2
        mask = np.cumsum(np.bincount(starts, minlength=size) - np.bincount(ends + ~last, minlength=size))[: len(words.data)] > 0
        data = words.data.copy()
        data[WHITE_SPACE[data]] = 32
        lengths = np.bincount(text, ends - starts + ~last, batch.num_rows).astype(np.int64)
        content, at = data[mask].tobytes(), np.r_[0, np.cumsum(lengths)].tolist()
        texts = [content[a:b] for a, b in zip(at, at[1:])]
        digests = [hashlib.sha256(x).hexdigest() for x in texts]
        whole = pa.array(total == left)
        yield pa.record_batch(
            [batch.column("doc_id"), batch.column("rest"), pa.array(total), pa.array(total - left), pa.array(digests), pc.if_else(whole, batch.column("text"), pa.array(texts, pa.binary()).cast(pa.string()))],
            ["doc_id", "rest", "n_words", "n_removed", "kept_sha256", "kept_text"],
        )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document, its text without the passages that a smaller doc_id has too.

    Words are runs without white space, compared unchanged. A word goes if a
    window of ``window`` words that covers it also stands in a document with a
    smaller id in the input. ``kept_sha256`` is that of the other words, joined by
    one space, and so is ``kept_text`` if any word goes; ``rest`` has the document's other columns. Null and empty texts have
    no words. Rows that share a doc_id must be copies: they never count as
    earlier than each other, and each gets a row. A null doc_id counts as -1.
    An empty table gives no rows.
    """
    # A name longer than all others can't clash.
    filler = "_" * (1 + max(map(len, docs.columns)))
    # A key that can't be null lets both joins use one shuffle of the texts.
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        F.struct(F.lit(True).alias(filler), *[f"`{c}`" for c in docs.columns if c not in ("doc_id", "text")]).alias("rest"),
    )
    spans = repeated_word_spans(texts, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    rows = texts.join(spans.hint("shuffle_hash"), "doc_id", "left")
    rows = rows.withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<start:long,stop:long>>")))
    schema = StructType([rows.schema["doc_id"], rows.schema["rest"], *StructType.fromDDL("n_words long, n_removed long, kept_sha256 string, kept_text string")])
    return rows.mapInArrow(_remove, schema)


def without_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents in their own columns, without repeated passages.

    A text that loses nothing stays as it is, and one that loses all its words
    goes. ``n_chars`` follows the text if there is such a column.
    """
    cut = remove_repeated_passages(docs, window).where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    columns = {c: F.col("rest").getField(c).alias(c) for c in docs.columns}
    columns |= {"doc_id": F.col("doc_id"), "text": F.col("kept_text").alias("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("kept_text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return cut.select(*columns.values())


def repeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated passages of every document in a folder of tables."""
    keep_batches_small(spark)
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).drop("rest", "kept_text")
