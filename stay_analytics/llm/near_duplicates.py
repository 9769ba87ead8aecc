"""Group documents whose texts are nearly the same, with Order MinHash.

A text is its groups of five consecutive words, each labelled with how often
it has occurred before. A sketch holds the few labelled groups with the
smallest hashes, in text order, so two sketches agree only if the texts share
these groups in the same order. Documents with an equal sketch are candidates;
an alignment of their texts within a band decides. Large groups of candidates
are first compared with a few of their members, and what these don't connect
is then compared through the rarest groups of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.llm.words import Words, blocks, mix, powers, split_words, text_frame, word_grams

GROUP_WORDS = 5
SIMILARITY = 0.8
# At the similarity limit two texts share a sketch with probability 0.8 ** 3,
# and miss all sixteen in one case of 100,000.
SKETCHES, SKETCH_GROUPS = 16, 3
# Counters that tell how common a group of words is; several groups share one.
COUNTERS = 1 << 20


def text_groups(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words, the hash of each group and where each text's groups begin; short texts are one group."""
    words = split_words(texts, lower=True)
    grams, whole = word_grams(words, GROUP_WORDS)
    count = np.diff(words.first)
    # A text of less than five words is hashed as a whole, at its first word.
    short = words.first[:-1][(count > 0) & (count < GROUP_WORDS)]
    if len(short):
        sums = np.r_[np.uint64(0), np.cumsum(words.hashes * powers("up", len(words.hashes)))]
        ends = short + count[(count > 0) & (count < GROUP_WORDS)]
        grams[short] = mix((sums[ends] - sums[short]) * powers("down", len(sums))[short])
        whole[short] = True
    return words, grams[whole], np.r_[0, np.cumsum(whole)][words.first]


def _label(groups: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hash each group together with the number of its earlier occurrences in the text."""
    order = np.lexsort((groups, text))
    new = np.r_[True, (groups[order][1:] != groups[order][:-1]) | (text[order][1:] != text[order][:-1])][: len(order)]
    at = np.arange(len(order))
    nth = np.empty(len(order), np.uint64)
    nth[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return np.where(nth > 0, mix(groups + nth), groups)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        words, groups, first = text_groups(batch.column("text"))
        n = batch.num_rows
        text = np.repeat(np.arange(n), np.diff(first))
        labelled = _label(groups, text)
        some = np.flatnonzero(np.diff(first))
        begin = first[some]
        # Positions in the low bits make the smallest value tell where it stands.
        low = np.uint64((1 << 24) - 1)
        position = np.arange(len(groups), dtype=np.uint64) & low
        sketches = np.zeros((n, SKETCHES), np.uint64)
        for k in range(SKETCHES if len(some) else 0):
            values = (mix(labelled ^ np.uint64(0x9E3779B97F4A7C15 * (k + 1) % 2**64)) & ~low) | position
            chosen = []
            for _ in range(SKETCH_GROUPS):
                least = np.minimum.reduceat(values, begin)
                at = begin + ((least & low).astype(np.int64) - begin) % (1 << 24)
                chosen.append(np.minimum(at, len(groups) - 1))
                values[chosen[-1]] = np.uint64(2**64 - 1)
            code = np.full(len(some), k, np.uint64)
            for at in np.sort(np.stack(chosen), axis=0):
                code = mix(code * np.uint64(31) + labelled[at])
            sketches[some, k] = code
        sums = np.r_[np.uint64(0), np.cumsum(words.hashes * powers("up", len(words.hashes)))]
        other = np.r_[np.uint64(0), np.cumsum(mix(words.hashes) * powers("up", len(words.hashes)))]
        copy = [mix((x[words.first[1:]] - x[words.first[:-1]]) * powers("down", len(x))[words.first[:-1]]).view(np.int64) for x in (sums, other)]
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, n * SKETCHES + 1, SKETCHES, dtype=np.int32)), pa.array(sketches.ravel().view(np.int64)))
        yield pa.record_batch([batch.column("doc_id"), *map(pa.array, copy), pa.array(np.diff(first)), lists], ["doc_id", "copy", "check", "size", "sketches"])


def aligned_groups(a: np.ndarray, b: np.ndarray, least: int) -> int:
    """Groups of two texts that an alignment pairs in order, or 0 if fewer than ``least``.

    Where ``least`` groups can be paired, no pair is further off the diagonal
    than the groups that a text may leave unpaired, so others are outside the
    band. Each row of the alignment is one long integer.
    """
    if len(np.intersect1d(a, b)) == 0:
        return 0
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    differ = np.flatnonzero(a[len(a) - short + head :][::-1] != b[len(b) - short + head :][::-1])
    tail = int(differ[0]) if len(differ) else short - head
    a, b = a[head : len(a) - tail], b[head : len(b) - tail]
    same = head + tail
    left, right = len(a) + same - least, len(b) + same - least
    if min(left, right) < 0:
        return 0
    places: dict[int, int] = {}
    for i, group in enumerate(b.tolist()):
        places[group] = places.get(group, 0) | 1 << i
    everything = (1 << len(b)) - 1
    row, band = everything, (1 << (left + right + 1)) - 1
    for i, group in enumerate(a.tolist()):
        shift = i - left
        match = places.get(group, 0) & (band << shift if shift >= 0 else band >> -shift)
        if match:
            taken = row & match
            row = (row + taken | row - taken) & everything
    same += len(b) - row.bit_count()
    return same if same >= least else 0


def _verify(similarity: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text_a"):
            _, a, first_a = text_groups(batch.column("text_a"))
            _, b, first_b = text_groups(batch.column("text_b"))
            good = []
            for i in range(batch.num_rows):
                one, two = a[first_a[i] : first_a[i + 1]], b[first_b[i] : first_b[i + 1]]
                # So many pairs make the share of paired groups among all of both texts large enough.
                least = int(np.ceil(similarity / (1 + similarity) * (len(one) + len(two)) - 1e-9))
                good.append(least > 0 and len(np.intersect1d(one, two)) > 0 and aligned_groups(one, two, least) > 0)
            yield batch.select(["a", "b"]).filter(pa.array(good))

    return verify


def candidate_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (``a``, ``b``) of documents that share a sketch and may be long enough for each other.

    In each group with an equal sketch, all are paired with the first document,
    mostly the one that others were copied from, and with two more, others for
    each sketch. So large groups give few pairs and mostly hold together;
    ``remaining_pairs`` has the others.
    """
    rows = texts.select("doc_id", "size", F.posexplode("sketches").alias("nth", "sketch"))
    turn = F.struct(F.xxhash64("doc_id", "nth").alias("turn"), "doc_id", "size")
    groups = rows.groupBy("nth", "sketch").agg(F.min(F.struct(F.lit(0).cast("long").alias("turn"), "doc_id", "size")).alias("first"), F.min(turn).alias("low"), F.max(turn).alias("high"))
    heads = groups.where("low.doc_id != high.doc_id").select("nth", "sketch", F.array("first", "low", "high").alias("heads"))
    pairs = rows.join(heads, ["nth", "sketch"]).select("doc_id", "size", F.explode("heads").alias("head")).where(
        (F.col("doc_id") != F.col("head.doc_id")) & (F.least("size", "head.size") >= similarity * F.greatest("size", "head.size"))
    )
    return pairs.select(F.least("doc_id", "head.doc_id").alias("a"), F.greatest("doc_id", "head.doc_id").alias("b")).distinct()


def _count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        _, groups, first = text_groups(batch.column("text"))
        labelled = _label(groups, np.repeat(np.arange(batch.num_rows), np.diff(first)))
        counter, count = np.unique(labelled % np.uint64(COUNTERS), return_counts=True)
        yield pa.record_batch([pa.array(counter.astype(np.int64)), pa.array(count)], ["counter", "count"])


def _rarest(shared, similarity: float):
    """The rarest groups of each text, as many as it may lack in a similar text and one more."""

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            _, groups, first = text_groups(batch.column("text"))
            size = np.diff(first)
            text = np.repeat(np.arange(batch.num_rows), size)
            labelled = _label(groups, text)
            order = np.lexsort((labelled, shared.value[labelled % np.uint64(COUNTERS)], text))
            place = np.arange(len(order)) - first[text]
            kept = place <= (size - np.ceil(similarity * size - 1e-9))[text]
            rows = batch.select(["doc_id", "size", "family", "members"]).take(pa.array(text[kept]))
            yield pa.record_batch([*rows.columns, pa.array(labelled[order][kept].view(np.int64)), pa.array(place[kept])], [*rows.schema.names, "words", "place"])

    return rarest


def undecided(texts: DataFrame, families: DataFrame) -> DataFrame:
    """Documents that share a sketch with others outside their family.

    ``families`` has the smallest id that a ``doc_id`` is connected with; others
    are their own ``family``. ``members`` counts a family's documents here. Groups of up to three documents
    are decided, as each was paired with each.
    """
    rows = texts.join(families, "doc_id", "left").withColumn("family", F.coalesce("family", "doc_id"))
    shared = rows.select("doc_id", "size", "family", F.posexplode("sketches").alias("nth", "sketch"))
    several = shared.groupBy("nth", "sketch").agg(F.count("*").alias("n"), F.min("family").alias("low"), F.max("family").alias("high")).where("n > 3 and low < high")
    found = shared.join(several, ["nth", "sketch"], "left_semi").select("doc_id", "size", "family").distinct()
    return found.join(found.groupBy("family").agg(F.count("*").alias("members")), "family")


def remaining_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (``a``, ``b``) of different families that may be similar; no similar pair is left out.

    Put in one order, the groups of two similar texts must meet among the first
    of both: each text lacks few of the other's. With rare groups first, texts
    that have only a common template don't meet. ``texts`` has the columns
    of ``undecided`` and the text.
    """
    counts = texts.mapInArrow(_count_groups, "counter long, count long").groupBy("counter").agg(F.sum("count").alias("count")).toArrow()
    common = np.zeros(COUNTERS, np.int64)
    common[counts["counter"].to_numpy()] = counts["count"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(common)
    rows = texts.mapInArrow(_rarest(shared, similarity), "doc_id long, size long, family long, members long, words long, place long").checkpoint()
    # Of two families at least one isn't the largest, so its documents look for all others.
    largest = rows.groupBy("words").agg(F.min("family").alias("low"), F.max("family").alias("high"), F.max(F.struct("members", "family")).alias("largest"))
    smaller = rows.join(largest.where("low < high"), "words").where("family != largest.family").select("words", *[F.col(c).alias(f"{c}_a") for c in ("doc_id", "size", "family", "place")])
    least = F.ceil(similarity / (1 + similarity) * (F.col("size") + F.col("size_a")) - 1e-9)
    near = (F.col("family") != F.col("family_a")) & (F.col("place") + least <= F.col("size")) & (F.col("place_a") + least <= F.col("size_a"))
    return smaller.join(rows, "words").where(near).select(F.least("doc_id", "doc_id_a").alias("a"), F.greatest("doc_id", "doc_id_a").alias("b")).distinct()


def similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose texts an alignment finds similar."""
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_verify(similarity), "a long, b long").checkpoint()


def connected(pairs: DataFrame) -> DataFrame:
    """The smallest id that each id (``node``) is connected with (``group``).

    Ids take the smallest group among their neighbours, then that group's own
    group, until nothing changes.
    """
    edges = pairs.select("a", "b").unionAll(pairs.select("b", "a")).toDF("node", "other").checkpoint()
    groups = edges.groupBy("node").agg(F.min("other").alias("group")).select("node", F.least("node", "group").alias("group")).checkpoint()
    while True:
        near = edges.join(groups.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near"))
        taken = groups.join(near, "node").select("node", F.col("group").alias("old"), F.least("group", "near").alias("group"))
        further = groups.toDF("group", "further")
        following = taken.join(further, "group", "left").select("node", "old", F.least("group", "further").alias("group")).checkpoint()
        groups = following.select("node", "group")
        if following.where("old != group").isEmpty():
            return groups


def group_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per document, the smallest doc_id of its group of near-duplicates (``group_id``).

    Two texts are linked if an alignment pairs enough of their groups of five
    words: at least ``similarity`` of all groups of both. Words are runs without
    white space, A-Z lower-cased. A group holds all documents that links
    connect. Texts with the same words are in one group, so null and texts
    without words are. Repeated rows each get a row; a null doc_id has no
    number to go by and counts as -1. An empty table gives no rows.
    """
    texts = text_frame(docs).select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), "text")
    sketched = texts.mapInArrow(_sketch, "doc_id long, copy long, check long, size long, sketches array<long>").checkpoint()
    copies = ["copy", "check"]
    distinct = sketched.groupBy(copies).agg(F.min(F.struct("doc_id", "size", "sketches")).alias("first")).select(*copies, "first.*")
    candidates = distinct.where("size > 0")
    links = similar_pairs(candidate_pairs(candidates, similarity).checkpoint(), texts, similarity)
    families = connected(links).toDF("doc_id", "family")
    left = undecided(candidates, families).join(texts, "doc_id").checkpoint()
    more = similar_pairs(remaining_pairs(left, similarity), left.select("doc_id", "text"), similarity)
    family = left.select("doc_id", "family")
    joined = more.join(family.toDF("a", "family_a"), "a").join(family.toDF("b", "family_b"), "b").select(F.col("family_a").alias("a"), F.col("family_b").alias("b")).distinct()
    groups = connected(joined).toDF("family", "group")
    own = distinct.select(*copies, "doc_id").join(families, "doc_id", "left").select(*copies, F.coalesce("family", "doc_id").alias("family"))
    firsts = own.join(groups, "family", "left").select(*copies, F.coalesce("group", "family").alias("group_id"))
    return sketched.select("doc_id", *copies).join(firsts, copies).select("doc_id", "group_id", (F.col("doc_id") == F.col("group_id")).alias("is_first"))


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents in a folder of tables."""
    return group_near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
