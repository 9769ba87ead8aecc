"""Find benchmark passages in training documents with a suffix automaton.

The items of a benchmark become one generalised suffix automaton over their
words. Each document streams through it: the automaton tracks the longest run
of words, ending here, that occurs in some item. Where that run reaches the
window length, the document repeats the benchmark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.llm.words import NOT_ALPHANUMERIC, blocks, bytes_of, set_aside, split_words, text_frame

WINDOW = 13
# A document is contaminated if at least one word in so many is part of a passage.
COVERAGE = 20
# Text of the items in one automaton; a larger benchmark gets several, one after another.
SHARD_BYTES = 8_000_000



class SuffixAutomaton:
    """Generalised suffix automaton over sequences of small integers."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.steps: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.items: dict[int, set[str]] = {}
        self.whole: dict[int, set[str]] = {}

    def _state(self, length: int, steps: dict[int, int], link: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, symbol: int, target: int) -> int:
        """Give the shorter strings of ``target`` a state of their own."""
        copy = self._state(self.length[state] + 1, dict(self.steps[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(symbol) == target:
            self.steps[state][symbol] = copy
            state = self.link[state]
        return copy

    def add(self, sequence: list[int]) -> None:
        last = 0
        for symbol in sequence:
            target = self.steps[last].get(symbol)
            if target is not None:
                last = target if self.length[target] == self.length[last] + 1 else self._split(last, symbol, target)
                continue
            new, state = self._state(self.length[last] + 1, {}, 0), last
            while state >= 0 and symbol not in self.steps[state]:
                self.steps[state][symbol] = new
                state = self.link[state]
            if state >= 0:
                target = self.steps[state][symbol]
                self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, symbol, target)
            last = new

    def matches(self, sequence: list[int]) -> Iterator[tuple[int, int, int]]:
        """For each position: its end, the longest match that ends there, and its state."""
        state = matched = 0
        for end, symbol in enumerate(sequence, 1):
            while state and symbol not in self.steps[state]:
                state = self.link[state]
                matched = self.length[state]
            if symbol in self.steps[state]:
                state = self.steps[state][symbol]
                matched += 1
            yield end, matched, state

    def _window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a match."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def mark(self, item: str, sequence: list[int]) -> None:
        """Note on the states of an item's windows that they belong to it."""
        end = state = 0
        for end, matched, state in self.matches(sequence):
            if matched >= self.window:
                self.items.setdefault(self._window_state(state), set()).add(item)
        if 0 < end < self.window:
            self.whole.setdefault(state, set()).add(item)

    def hits(self, sequence: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Start, end and items of every window that occurs in the sequence."""
        for end, matched, state in self.matches(sequence):
            if matched >= self.window:
                yield end - self.window, end, self.items[self._window_state(state)]
            if self.whole:  # items shorter than a window
                while state > 0:
                    if state in self.whole and self.length[state] <= matched:
                        yield end - self.length[state], end, self.whole[state]
                    state = self.link[state]


def build_automaton(items: list[tuple[str | None, str | None]], window: int) -> tuple[np.ndarray, SuffixAutomaton, int]:
    """Sorted hashes of the items' words, the automaton over them and the shortest window."""
    words = split_words(pa.array([text for _, text in items], pa.string()), NOT_ALPHANUMERIC, lower=True)
    vocabulary, codes = np.unique(words.hashes, return_inverse=True)
    automaton, shortest = SuffixAutomaton(window), window
    sequences = [codes[a:b].tolist() for a, b in zip(words.first, words.first[1:])]
    for sequence in sequences:
        automaton.add(sequence)
        shortest = min(shortest, len(sequence) or window)
    for (item, _), sequence in zip(items, sequences):
        automaton.mark(str(item), sequence)
    return vocabulary, automaton, shortest


def _matcher(shared):
    """Stream documents through the broadcast automaton."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, automaton, shortest = shared.value
        for batch in blocks(batches):
            words = split_words(batch.column("text"), NOT_ALPHANUMERIC, lower=True)
            n = len(words.hashes)
            if len(vocabulary):
                codes = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                known = vocabulary[codes] == words.hashes
            else:
                codes, known = np.zeros(n, np.int64), np.zeros(n, bool)
            # A window lies within a run of words that all occur in the benchmark.
            edge = np.zeros(n + 1, bool)
            edge[words.first] = True
            before, after = np.r_[False, known[:-1]][:n], np.r_[known[1:], False][:n]
            starts = np.flatnonzero(known & (edge[:-1] | ~before))
            ends = np.flatnonzero(known & (edge[1:] | ~after)) + 1
            long = ends - starts >= shortest
            covered, found = np.zeros(n + 1, np.int64), {}
            for a, b in zip(starts[long].tolist(), ends[long].tolist()):
                for start, end, items in automaton.hits(codes[a:b].tolist()):
                    covered[a + start] += 1
                    covered[a + end] -= 1
                    found.setdefault(int(np.searchsorted(words.first, a, side="right")) - 1, set()).update(items)
            hit = np.cumsum(covered)[:n] > 0
            yield _results(batch.column("place"), batch.column("doc_id").to_pylist(), words.first, hit, found)

    return match


def _results(place: pa.Array, ids: list, first: np.ndarray, hit: np.ndarray, found: dict[int, set[str]]) -> pa.RecordBatch:
    rows = []
    for row, doc_id in enumerate(ids):
        own, spans = hit[first[row] : first[row + 1]], []
        items = sorted(found.get(row, ()))
        if items:
            change = np.flatnonzero(np.diff(np.r_[False, own, False])).tolist()
            spans = [{"start": a, "stop": b} for a, b in zip(change[::2], change[1::2])]
        rows.append((doc_id, len(own), spans, items))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    columns = list(zip(*rows))
    return pa.record_batch(
        [place, pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], kind), pa.array(columns[3], pa.list_(pa.string()))],
        ["place", "doc_id", "n_words", "spans", "items"],
    )


def _verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the spans of all automata and judge each document."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            spans: list[dict] = []
            for span in sorted(row["spans"], key=lambda x: x["start"]):
                if spans and span["start"] <= spans[-1]["stop"]:
                    spans[-1]["stop"] = max(spans[-1]["stop"], span["stop"])
                else:
                    spans.append(dict(span))
            items, hit = sorted(set(row["items"])), sum(x["stop"] - x["start"] for x in spans)
            digest = hashlib.sha256(",".join(items).encode()).hexdigest()
            rows.append({**row, "n_hit": hit, "n_items": len(items), "items_sha256": digest, "spans": spans, "items": items})
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        names = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_hit": pa.int64(), "n_items": pa.int64(), "items_sha256": pa.string(), "spans": kind, "items": pa.list_(pa.string())}
        yield pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in names.items()], list(names))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, coverage: int = COVERAGE) -> DataFrame:
    """Per document, how much of it repeats benchmark items word for word.

    Words are runs of letters and digits with A-Z lower-cased. A window is
    ``window`` consecutive words of an item; a shorter item is one window, an
    item without words has none. ``spans`` are word ranges covered by
    windows. A document is contaminated if at least one of its words in
    ``coverage`` is covered.

    Null text has no words. Repeated rows and rows without an id each get a
    result. If the benchmark exceeds one automaton, the texts are stored once with
    a number for each row, which joins the results of all automata. Items
    that repeat under several ids are all reported, null ids as ``None``.
    Empty tables give no rows, or no hits.
    """
    spark = docs.sparkSession
    texts = text_frame(docs).withColumn("place", F.monotonically_increasing_id())
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    found = []
    if shards > 1:
        texts = texts.checkpoint()
    for shard in range(shards):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(shards)) == shard)
        shared = spark.sparkContext.broadcast(build_automaton([tuple(r) for r in part.collect()], window))
        kind = "place long, doc_id long, n_words long, spans array<struct<start:long,stop:long>>, items array<string>"
        found.append(texts.mapInArrow(_matcher(shared), kind))
    hits = found[0]
    if shards > 1:
        hits = reduce(DataFrame.unionAll, found).groupBy("place", "doc_id", "n_words").agg(
            F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items")
        )
    judged = hits.mapInArrow(
        _verdicts,
        "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, "
        "spans array<struct<start:long,stop:long>>, items array<string>",
    )
    return judged.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * coverage >= F.col("n_words")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the words in the spans, and what stands between them, out of each text."""
    for batch in blocks(batches):
        words, data = split_words(batch.column("text"), NOT_ALPHANUMERIC, lower=True), bytes_of(batch.column("text"))
        content, bounds = data[0].tobytes(), data[1].tolist()
        texts = []
        for row, spans in enumerate(batch.column("spans").to_pylist()):
            parts, at, first = [], bounds[row], words.first[row]
            for span in spans:
                parts.append(content[at : words.starts[first + span["start"]]])
                at = words.ends[first + span["stop"] - 1]
            texts.append(b"".join([*parts, content[at : bounds[row + 1]]]))
        place = batch.schema.get_field_index("text")
        yield batch.set_column(place, "text", pa.array(texts, pa.binary()).cast(pa.string())).drop_columns(["spans"])


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in their own columns, without contaminated ones and without benchmark passages.

    Texts without passages stay as they are, and so do all other columns. ``n_chars`` follows the text if
    there is such a column. Ids must not be null, and rows that share one must
    be copies.
    """
    found = benchmark_overlap(docs, benchmark).where("n_hit > 0").select("doc_id", "contaminated", "spans").dropDuplicates(["doc_id"]).checkpoint()
    rows, unpack = set_aside(docs, "doc_id", "text", "n_chars")
    clean = rows.join(found, "doc_id", "left_anti").select(*rows.columns)
    touched = rows.join(found.where("NOT contaminated").select("doc_id", "spans"), "doc_id").select(*rows.columns, "spans")
    cut = touched.mapInArrow(_cut, rows.schema)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return unpack(clean.unionByName(cut))


def benchmark_overlap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark overlap of every document in a folder of tables."""
    return benchmark_overlap(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
