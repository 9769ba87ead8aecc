"""Text operators against plain Python versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stay_analytics.llm.words import keep_batches_small
from stay_analytics.llm import decontamination, language_id, language_model, near_duplicates, packing, quality, repeated_passages

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile("[^\x20\x09-\x0d]+")
PLAIN = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts(seed: int = 1) -> list[str | None]:
    """Random words with copies, shared passages, near-copies and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(400)]
    make = lambda n: [rng.choice(words) for _ in range(n)]
    shared, texts = make(70), []
    for i in range(60):
        own = make(rng.randint(60, 200))
        texts.append(" ".join(own[:30] + (shared[i % 7 :] if i % 3 == 0 else []) + own[30:]))
    texts += [texts[4], texts[4], texts[9].replace(" ", "\n", 3), " ".join(["echo"] * 150), " ".join(["echo"] * 170)]
    near = texts[11].split(" ")
    near[50] = "changed"
    texts.append(" ".join(near))
    return [*texts, None, "", "  \t\n", "One", "!!", "x" * 5000, "日本語 テキスト", *texts[:2]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "site" if i % 3 else None, None) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def _by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_repeated_passages(docs, monkeypatch):
    seen: dict[tuple, int] = {}
    expected = {}
    for i, text in enumerate(_texts()):
        words = WORD.findall(text or "")
        hit = [False] * len(words)
        for at in range(len(words) - 49):
            if seen.setdefault(tuple(words[at : at + 50]), i) < i:
                hit[at : at + 50] = [True] * 50
        kept = " ".join(w for w, h in zip(words, hit) if not h)
        expected[i] = (len(words), sum(hit), hashlib.sha256(kept.encode()).hexdigest())
    for most in (repeated_passages.ANCHOR_STRETCHES, 1):  # with indexes, and by windows alone
        monkeypatch.setattr(repeated_passages, "ANCHOR_STRETCHES", most)
        found = _by_id(repeated_passages.remove_repeated_passages(docs))
        assert {k: (r.n_words, r.n_removed, r.kept_sha256) for k, r in found.items()} == expected
    assert sum(x[1] for x in expected.values()) > 500


def test_near_duplicates(docs):
    found = {k: r.group_id for k, r in _by_id(near_duplicates.group_near_duplicates(docs)).items()}
    texts = _texts()
    first: dict[tuple, int] = {}
    for i, text in enumerate(texts):
        first.setdefault(tuple(WORD.findall((text or "").translate(LOWER))), i)
    expected = {i: first[tuple(WORD.findall((t or "").translate(LOWER)))] for i, t in enumerate(texts)}
    expected[65] = 11  # one word of 11 changed
    expected[64] = 63  # the same word a few times more
    assert found == expected


def test_near_duplicates_with_a_common_template(spark):
    """Pairs of similar texts among many that share a template, against all pairs."""
    rng = random.Random(8)
    make = lambda n: ["".join(rng.choices("abcdefgh", k=8)) for _ in range(n)]
    template, texts = make(300), []
    for _ in range(150):
        shared = make(24)
        texts += [" ".join(template + shared + make(34)) for _ in range(2)]
    grams = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    expected = {i: next(j for j in range(i + 1) if len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j])) for i in range(len(texts))}
    assert len(set(expected.values())) == 150
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.group_id for r in near_duplicates.group_near_duplicates(rows).collect()} == expected


def test_benchmark_overlap(spark, docs):
    texts = _texts()
    items = [(1, " ".join((texts[5] or "").split()[10:40])), (2, "ONE"), (3, None), (4, ""), (2, "one"), (10, " ".join((texts[8] or "").split()[:13]))]
    windows = defaultdict(set)
    for item, text in items:
        words = PLAIN.findall((text or "").translate(LOWER))
        for at in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[at : at + 13])].add(str(item))
    expected = {}
    for i, text in enumerate(texts):
        words = PLAIN.findall((text or "").translate(LOWER))
        hit, found = [False] * len(words), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if (names := windows.get(tuple(words[at : at + size]))) is not None:
                    found |= names
                    hit[at : at + size] = [True] * size
        expected[i] = (len(words), sum(hit), sorted(found), sum(hit) > 0 and 20 * sum(hit) >= len(words))
    result = decontamination.benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {k: (r.n_words, r.n_hit, r["items"], r.contaminated) for k, r in _by_id(result).items()} == expected


def test_benchmark_of_several_automata(spark, docs, monkeypatch):
    """Repeated rows and rows without an id keep a result each, the same as with one automaton."""
    texts = _texts()
    items = spark.createDataFrame([(i, " ".join((texts[i] or "").split()[5:30])) for i in range(12)], "item_id long, text string")
    some = docs.where("doc_id < 12").unionAll(docs.where("doc_id < 3")).unionAll(docs.where("doc_id IN (4, 5)").withColumn("doc_id", F.lit(None).cast("long")))
    results = lambda: sorted(map(str, decontamination.benchmark_overlap(some, items).collect()))
    one = results()
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 500)
    assert results() == one and len(one) == 17


def test_packing_round_trip(spark, docs):
    from tokenizers import Tokenizer

    # Made-up texts with the vocabulary's added token.
    texts = [*_texts(), "One text.<|endoftext|>Another <|endoftext|> one", "<|endoftext|>"]
    added = [(i, texts[i], None, None, None) for i in range(len(texts) - 2, len(texts))]
    docs = docs.unionAll(spark.createDataFrame(added, DOCS))

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, os.path.join(folder, packing.RANKS_FILE), size=128).collect()
    import zlib

    import numpy as np

    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 128 and at.bit_count() == 1  # full, or a power of two


def test_large_rows_go_to_workers_a_few_at_a_time(spark):
    """Index segments with their queries are such rows."""
    keep_batches_small(spark)
    sizes = lambda batches: (pa.record_batch([pa.array([b.nbytes])], ["size"]) for b in batches)
    found = spark.range(0, 20, 1, 1).selectExpr("repeat('a', 3000000) AS text").mapInArrow(sizes, "size long").collect()
    assert max(r["size"] for r in found) < 13_000_000


def test_languages_of_held_out_texts(spark):
    """Two made-up languages with their own syllables."""
    rng = random.Random(3)
    say = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(30))
    rows = [(i, say(["ka", "to", "mi"]) if i % 2 else say(["sch", "er", "ung"]), "aa" if i % 2 else "bb") for i in range(200)]
    rows += [(200, None, "aa"), (201, "12 34 !", "bb"), (202, "", None)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], language_id.PIECES_FILE)
    found = _by_id(language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), path))
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:200])
    assert [found[i].lang_pred for i in (200, 201, 202)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values()) and any(r.held_out for r in found.values())


def test_language_model_scores(docs):
    found = _by_id(language_model.score_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE)))
    import zlib

    words = {i: [*WORD.findall((t or "").translate(LOWER)), None] for i, t in enumerate(_texts())}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in words}
    counts = Counter(w for i, own in words.items() if not held[i] for w in own)
    total, norm = counts.total(), counts.total() + 0.1 * (len(counts) + 1)
    for i, own in words.items():
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.1) / norm) for w in own), rel_tol=1e-9)
        assert r.base_score + len(own) * math.log10(language_model.COUNT_SHARE) - 1e-6 <= r.score < 0


def test_language_model_learns_from_every_text(spark, monkeypatch):
    """Another text in any one row gives other weights."""
    import numpy as np

    from stay_analytics.llm import attention

    monkeypatch.setattr(language_model, "START_STEPS", 2)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE)
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["one", "two", "three", "four", "of", "the"], k=100)) for _ in range(12)]
    table = np.ones((packing.load_encoder(ranks).max_token_value + 2, 2 * attention.NEIGHBOURS), np.float32)
    table += np.random.default_rng(1).random(table.shape, np.float32)

    def weights(changed):
        rows = [(i, text if i != changed else text[::-1]) for i, text in enumerate(texts)]
        model = language_model.fit_attention(spark.createDataFrame(rows, "row long, text string").coalesce(1), table, ranks, documents=0)
        return attention.to_row(model.weights)

    same = weights(None)
    assert np.array_equal(same, weights(None))
    assert not any(np.array_equal(same, weights(row)) for row in (0, 5, 11))


def test_language_model_encodes_words_once(monkeypatch):
    """A worker that has met all words of a text encodes none of them again in its next task."""
    import pyarrow as pa

    learned, learn = [], language_model.Subwords._learn
    monkeypatch.setattr(language_model.Subwords, "_learn", lambda self, words, hashes, one: learned.append(len(hashes)) or learn(self, words, hashes, one))
    count = lambda: list(language_model._counter(os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE))(iter([pa.record_batch([pa.array(["zqone zqtwo zqone", None, "zqthree"])], ["text"])])))
    first = count()
    assert learned == [3]
    assert count() == first and learned == [3]


def test_places_of_hashes():
    """Hashes that share a cell of the table, or are missing, are told apart."""
    import numpy as np

    from stay_analytics.llm.words import Places

    hashes = np.array([0, 1, 7, 2**63, 2**63 + 5, 2**64 - 2], np.uint64)
    asked = np.array([7, 2, 2**63 + 5, 2**64 - 1, 0, 2**62, 2**64 - 2, 1], np.uint64)
    at, found = Places(hashes).find(asked)
    assert found.tolist() == [True, False, True, False, True, False, True, True]
    assert at[found].tolist() == [2, 4, 0, 5, 1]
    assert not Places(hashes[:0]).find(asked)[1].any()


def test_quality_rejects_marked_words_only(spark):
    """Poor texts hold a made-up word that sound texts lack."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefg", k=4)) for _ in range(300)]
    texts = [rng.choices(words, k=60) + (["zzspamzz"] if i % 4 == 0 else []) for i in range(800)]
    docs = spark.createDataFrame([(i, " ".join(t), "en", f"s{i % 5}", 1) for i, t in enumerate(texts)] + [(900, None, None, None, None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 8 != 0), int(i % 8 == 4)) for i in range(400)] + [(500, None, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.keep_sound(docs, labels).collect()}
    assert {i for i in range(800) if i % 4} <= kept and not {i for i in range(0, 800, 4)} & kept
