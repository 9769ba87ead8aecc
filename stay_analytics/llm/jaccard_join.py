"""Join documents whose sets of word groups overlap, by a grouped prefix join.

A document is its set of four consecutive words. All sets are put in one order,
rare groups first. Two sets with a Jaccard similarity of 85% must then share a
group among the first of both, their prefixes. Documents with one prefix and
size stand in the join together, as one entry. Pairs of entries that sizes and
places leave possible are expanded to their documents, whose whole sets decide.

Only which documents are connected matters, so large families don't need all of
their pairs. Each entry is first compared with the most central one that it
meets; then only documents that this leaves in different families are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.llm.near_duplicates import connected
from stay_analytics.llm.words import blocks, mix, powers, split_words, word_grams

SHINGLE_WORDS = 4
PERCENT = 85
# Counters that tell how common a shingle is; several shingles share one. They
# only set the order: more of them keep the prefixes of a larger corpus rare.
COUNTERS = 1 << 20
COUNTERS_A_ROW = 1 << 12
# Bits that tell which values are worth looking up, 8 MB at most. Several values
# share a bit, so a join decides; with too many values more rows reach the join.
MARKS = 1 << 26
# No document has this id, so it stands for a missing one.
NO_ID = 2**63 - 1


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, as hashes, and where each text's begin. Texts of fewer words are one shingle."""
    words = split_words(texts, lower=True)
    grams, whole = word_grams(words, SHINGLE_WORDS)
    count = np.diff(words.first)
    few = (count > 0) & (count < SHINGLE_WORDS)
    begin = words.first[:-1][few]
    if len(begin):
        sums = np.r_[np.uint64(0), np.cumsum(words.hashes * powers("up", len(words.hashes)))]
        grams[begin] = mix((sums[begin + count[few]] - sums[begin]) * powers("down", len(sums))[begin])
        whole[begin] = True
    text, grams = np.repeat(np.arange(len(count)), count)[whole], grams[whole]
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in blocks(batches):
        shingles, _ = shingle_sets(batch.column("text"))
        counts += np.bincount((shingles % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    yield _counter_rows(dict(enumerate(counts.reshape(-1, COUNTERS_A_ROW))))


def _add_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(*(c.to_pylist() for c in batch.columns)):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
    yield _counter_rows(sums)


def _counter_rows(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(sums, pa.int64()), pa.array([c.tobytes() for c in sums.values()], pa.binary())], ["part", "counts"])


def shingle_counters(texts: DataFrame) -> np.ndarray:
    """How many texts have the shingles of each counter. Each task adds up its own texts first."""
    schema = "part long, counts binary"
    found = texts.mapInArrow(_count_shingles, schema).repartition("part").mapInArrow(_add_counters, schema).toArrow()
    common = np.zeros((COUNTERS // COUNTERS_A_ROW, COUNTERS_A_ROW), np.int64)
    for part, counts in zip(*(c.to_pylist() for c in found.columns)):
        common[part] = np.frombuffer(counts, np.int64)
    return common.ravel()


def _marks(values: DataFrame) -> np.ndarray:
    """A set bit for each value of the only column, modulo their number."""
    slot = F.pmod(F.col(values.columns[0]), F.lit(MARKS)) + 1
    found = values.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).toArrow()
    marks = np.zeros(MARKS // 8, np.uint8)
    for part, bits in zip(*(c.to_pylist() for c in found.columns)):
        marks[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return marks


def _marked(marks: np.ndarray, values: np.ndarray) -> np.ndarray:
    slot = values % MARKS
    return (marks[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _prefixes(common, percent: int):
    """Size of each text's set and its prefix: as many shingles as a similar set may lack, and one more."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            shingles, first = shingle_sets(batch.column("text"))
            size = np.diff(first)
            text = np.repeat(np.arange(batch.num_rows), size)
            order = np.lexsort((shingles, common.value[shingles % np.uint64(COUNTERS)], text))
            length = np.where(size > 0, size + (-percent * size) // 100 + 1, 0)
            kept = np.arange(len(order)) - first[text] < length[text]
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(length)].astype(np.int32)), pa.array(shingles[order][kept].view(np.int64)))
            yield pa.record_batch([batch.column("doc_id"), batch.column("node"), pa.array(size), lists], ["doc_id", "node", "size", "prefix"])

    return prefixes


def _verify(percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text_a"):
            a, first_a = shingle_sets(batch.column("text_a"))
            b, first_b = shingle_sets(batch.column("text_b"))
            good = []
            for i in range(batch.num_rows):
                one, two = a[first_a[i] : first_a[i + 1]], b[first_b[i] : first_b[i + 1]]
                shared = len(np.intersect1d(one, two, assume_unique=True))
                good.append(100 * shared >= percent * (len(one) + len(two) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return verify


def _possible(percent: int, one: tuple[str, str], two: tuple[str, str]) -> Column:
    """Whether two sets that first meet at these places may share enough; ``one`` and ``two`` name size and place."""
    (size_a, place_a), (size_b, place_b) = one, two
    least = F.ceil(percent * (F.col(size_a) + F.col(size_b)) / (100 + percent) - 1e-6)
    return (F.col(size_a) - F.col(place_a) >= least) & (F.col(size_b) - F.col(place_b) >= least)


def _meeting(marks):
    def meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = batch.column("prefix").flatten().to_numpy()
            length = pc.list_value_length(batch.column("prefix")).to_numpy()
            place = np.arange(len(shingles)) - np.repeat(np.cumsum(length) - length, length)
            kept = np.flatnonzero(_marked(marks.value, shingles))
            rows = batch.select(["entry", "size"]).take(pa.array(np.repeat(np.arange(len(length)), length)[kept]))
            yield pa.record_batch([*rows.columns, pa.array(place[kept]), pa.array(shingles[kept])], ["entry", "size", "place", "shingle"])

    return meeting


def shared_prefixes(entries: DataFrame) -> DataFrame:
    """A row for each entry and shingle of its prefix that another entry has in its own, with the most central of them as ``head``.

    A shingle stands early in a set that has few rare ones of its own, so the
    set where it stands first is closest to what the others have in common.
    """
    several = entries.select(F.explode("prefix").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    marks = entries.sparkSession.sparkContext.broadcast(_marks(several))
    rows = entries.select("entry", "size", "prefix").mapInArrow(_meeting(marks), "entry long, size long, place long, shingle long")
    heads = rows.groupBy("shingle").agg(F.count("*").alias("n"), F.min(F.struct("place", "entry", "size")).alias("head")).where("n > 1")
    return rows.join(heads.select("shingle", "head"), "shingle")


def similar_pairs(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those pairs of nodes (``a``, ``b``) whose whole sets are similar enough."""
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_verify(percent), "a long, b long")


def remaining_entries(rows: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Pairs of entries with documents of different families that may be similar; none is left out.

    ``families`` has the lowest and highest family of an entry's documents and
    how many entries the lowest has. Of two families that meet, one isn't the largest there, so
    the entries of the largest needn't look for others. For each
    size that occurs with a shingle it is first checked whether any entry can match.
    """
    rows = rows.drop("head").join(families, "entry")
    sizes = rows.groupBy("shingle", "size").agg(
        F.min("place").alias("place"), F.min("low").alias("low"), F.max("high").alias("high"), F.max(F.struct("members", "low")).alias("largest")
    )
    met = sizes.groupBy("shingle").agg(
        F.min("low").alias("lowest"), F.max("high").alias("highest"), F.max("largest").alias("largest"),
        F.collect_list(F.struct("size", "place", "low", "high")).alias("partners"),
    ).where("lowest < highest")
    looking = rows.join(met, "shingle").where("low != largest.low OR high != largest.low")
    looking = looking.select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("entry", "size", "place", "low", "high")], F.explode("partners").alias("partner"))
    differ = lambda low, high: (F.col("low_a") != F.col(high)) | (F.col("high_a") != F.col(low))
    looking = looking.where(_possible(percent, ("size_a", "place_a"), ("partner.size", "partner.place")) & differ("partner.low", "partner.high"))
    looking = looking.withColumn("size", F.col("partner.size")).drop("partner")
    found = looking.join(rows, ["shingle", "size"]).where(_possible(percent, ("size_a", "place_a"), ("size", "place")) & differ("low", "high") & (F.col("entry") != F.col("entry_a")))
    within = families.where("low < high").select(F.col("entry").alias("one"), F.col("entry").alias("two"))
    return found.select(F.least("entry", "entry_a").alias("one"), F.greatest("entry", "entry_a").alias("two")).unionAll(within).distinct()


def join_similar(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per document, the size of its set (``n_shingles``) and the smallest doc_id that links connect it with (``component_id``).

    Two documents are linked if at least ``percent`` of all shingles of both are
    in both. Words are runs without white space, A-Z lower-cased; a text of one
    to three words is one shingle, and one without words or null has none and
    no links. Very long texts count as a whole. Repeated rows each get a row. Rows without an id are compared like others;
    a component of only such rows has a null id. Sets hold 64-bit hashes.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), text.alias("text")).withColumn("node", F.xxhash64("text"))
    ranks = docs.sparkSession.sparkContext.broadcast(shingle_counters(texts))
    sets = texts.mapInArrow(_prefixes(ranks, percent), "doc_id long, node long, size long, prefix array<long>")
    sets = sets.withColumn("alike", F.xxhash64("prefix", "size")).checkpoint()

    entries = sets.where("size > 0").groupBy("alike").agg(F.min(F.struct("node", "size", "prefix")).alias("first")).select("alike", F.col("first.node").alias("entry"), "first.size", "first.prefix").checkpoint()
    nodes = sets.where("size > 0").groupBy("node", "alike").agg(F.min("doc_id").alias("doc_id"))
    members = nodes.join(entries.select("alike", "entry"), "alike").select("node", "entry", "doc_id").checkpoint()
    rows = shared_prefixes(entries).checkpoint()

    own = members.where("node != entry").select(F.col("node").alias("a"), F.col("entry").alias("b"))
    central = rows.where((F.col("entry") != F.col("head.entry")) & _possible(percent, ("size", "place"), ("head.size", "head.place")))
    pairs = central.select(F.least("entry", "head.entry").alias("a"), F.greatest("entry", "head.entry").alias("b")).unionAll(own.select(F.least("a", "b"), F.greatest("a", "b"))).distinct().checkpoint()
    links = similar_pairs(pairs, _texts_of(texts, members, pairs), percent).checkpoint()

    families = members.join(connected(links).toDF("node", "family"), "node", "left").select("node", "entry", "doc_id", F.coalesce("family", "node").alias("family")).checkpoint()
    sizes = families.groupBy("family").agg(F.count("*").alias("members"))
    spread = families.join(sizes, "family").groupBy("entry").agg(F.min("family").alias("low"), F.max("family").alias("high"), F.max("members").alias("members"))
    open_pairs = remaining_entries(rows, spread, percent)
    one, two = (families.select(F.col("entry").alias(e), F.col("node").alias(n), F.col("family").alias(f"family_{n}")) for e, n in (("one", "a"), ("two", "b")))
    more = open_pairs.join(one, "one").join(two, "two").where("family_a != family_b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = more.join(pairs, ["a", "b"], "left_anti").checkpoint()
    found = similar_pairs(more, _texts_of(texts, members, more), percent)

    nodes = connected(links.unionAll(found)).toDF("node", "group")
    grouped = sets.select("doc_id", "node", "size").join(nodes, "node", "left").withColumn("group", F.coalesce("group", "node"))
    firsts = grouped.where("size > 0").groupBy("group").agg(F.min("doc_id").alias("first"))
    named = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    return grouped.join(firsts, "group", "left").select(
        named("doc_id").alias("doc_id"), F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, named("first")).otherwise(named("doc_id")).alias("component_id")
    )


def _with_marked_copies(marks):
    def with_marked_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["node", "text"]).filter(pa.array(_marked(marks.value, batch.column("copy").to_numpy())))

    return with_marked_copies


def _texts_of(texts: DataFrame, members: DataFrame, pairs: DataFrame) -> DataFrame:
    """One text for each node of the pairs; most others, copies too, are left out before the shuffle."""
    wanted = pairs.select("a").unionAll(pairs.select("b")).toDF("node").distinct()
    copy = F.xxhash64("node", "doc_id").alias("copy")
    marks = texts.sparkSession.sparkContext.broadcast(_marks(members.join(wanted, "node", "left_semi").select(copy)))
    near = texts.select("node", "text", copy).mapInArrow(_with_marked_copies(marks), "node long, text string")
    return near.dropDuplicates(["node"]).checkpoint()


def similar_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share at least 85% of their groups of four words."""
    return join_similar(spark.read.parquet(f"{base_dir}/documents.parquet"))
