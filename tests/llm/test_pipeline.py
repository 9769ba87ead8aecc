"""Stages of the corpus pipeline. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _make(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]


def _run(stage, spark, rows: list[tuple], folder: str) -> list[tuple]:
    docs = spark.createDataFrame([(i, text, "en", None, len(text)) for i, text in rows], DOCS).repartition(3)
    return sorted(((r.doc_id, r.text, r.n_chars) for r in stage(spark, docs, folder).collect()), key=str)


def test_documents_without_an_id_go_by_their_text(spark, tmp_path):
    rng = random.Random(4)
    one, two, three, passage, item = (_make(rng, n) for n in (90, 90, 90, 60, 20))
    text = " ".join
    spark.createDataFrame([(1, text(item))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    size = lambda rows: sorted(((i, t, len(t)) for i, t in rows), key=str)
    rows = [(None, text(one)), (7, text(one)), (8, text(one)), (None, text(two)), (None, text(two)), (None, text(three))]
    kept = [(7, text(one)), (None, text(two)), (None, text(three))]
    assert _run(corpus_pipeline.keep_one_of_each_group, spark, rows, str(tmp_path)) == size(kept)
    rows = [(None, text(one + passage)), (None, text(two + passage)), (None, text(three))]
    found = [t for _, t, _ in _run(corpus_pipeline.cut_repeated_passages, spark, rows, str(tmp_path))]
    assert sorted(found) in (sorted(map(text, (one + passage, two, three))), sorted(map(text, (one, two + passage, three))))
    rows = [(None, text(one + item)), (None, text(two))]
    assert _run(corpus_pipeline.remove_contaminated, spark, rows, str(tmp_path)) == size(rows[1:])


def test_benchmark_passages_are_cut_out(spark, tmp_path):
    rng = random.Random(6)
    long, other, item, second = (" ".join(_make(rng, n)) for n in (900, 300, 20, 15))
    spark.createDataFrame([(1, item), (2, second)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, f"É! {long}\n({item.upper()}), {long} {second}"), (2, f"{item} {other[:700]}"), (3, f"  {other}\n\n"), (None, f"{second}. {long}"), (4, "")]
    kept = [(1, f"É! {long}\n(), {long} "), (3, rows[2][1]), (None, f". {long}"), (4, "")]
    found = _run(corpus_pipeline.remove_contaminated, spark, rows, str(tmp_path))
    assert found == sorted(((i, t, len(t)) for i, t in kept), key=str)


def test_columns_with_clashing_names_and_empty_tables(spark, tmp_path):
    """Every stage hands on columns named like its own, and takes a table without rows."""
    rng = random.Random(8)
    odd = ["_", "_evidence", "_id", "spans", "has_id", "rest", "place", "node", "a.b"]
    texts = [" ".join(_make(rng, 80)) for _ in range(6)]
    docs = spark.createDataFrame([(i, t, "en", None, len(t), *[f"{c}{i}" for c in odd]) for i, t in enumerate(texts)], ", ".join([DOCS, *[f"`{c}` string" for c in odd]]))
    spark.createDataFrame([(1, " ".join(_make(rng, 20)))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(i, i % 2, 0) for i in range(6)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns, name
        kept = sorted(map(tuple, found.collect()))
        assert set(kept) <= set(map(tuple, docs.collect())) and (name == "quality" or len(kept) == 6), name
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
    assert corpus_pipeline.pack(spark, docs.limit(0), str(tmp_path)).count() == 0
