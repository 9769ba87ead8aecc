"""The grouped prefix join against comparing all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from stay_analytics.llm.jaccard_join import join_similar

WORD = re.compile("[^\x20\x09-\x0d]+")


def _expected(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest: dict[int, int] = {}
    for g, (doc, _) in zip(group, rows):
        if doc is not None:
            smallest[g] = min(doc, smallest.get(g, doc))
    return sorted([(doc, len(s), smallest.get(g)) for g, s, (doc, _) in zip(group, sets, rows)], key=str)


def _found(spark, rows) -> list[tuple]:
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, node string, size long").repartition(3)
    return sorted([(r.doc_id, r.n_shingles, r.component_id) for r in join_similar(docs).collect()], key=str)


def test_components_equal_all_pairs(spark):
    """Families whose members differ more and more, chains of edits, a common opening and odd texts."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    opening, texts = [word() for _ in range(12)], []
    for _ in range(6):
        base = [word() for _ in range(120)]
        for edits in (0, 0, 1, 1, 2, 2, 3, 3, 4, 5, 6, 8):
            own = list(base)
            for at in rng.sample(range(120), edits):
                own[at] = word()
            texts.append(" ".join(own))
        for _ in range(8):  # each a little further from the first
            base[rng.randrange(120)] = word()
            base.insert(rng.randrange(120), word())
            texts.append(" ".join(base))
    texts += [" ".join(opening + [word() for _ in range(rng.randint(1, 60))]) for _ in range(60)]
    texts += [None, None, "", " \n\t", "One", "one", "one two", "ONE\ntwo", "one two three four", "one two three four five", "x" * 5000]
    texts += [" ".join(["echo"] * n) for n in (4, 9, 400)] + ["long " * 60_000 + "end", "long " * 60_001 + "end"]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    rows += [rows[0], (rows[1][0], "one"), (None, texts[0]), (None, "nothing like it here at all"), (None, None)]
    assert _found(spark, rows) == _expected(rows)


def test_no_documents(spark):
    assert _found(spark, []) == []
