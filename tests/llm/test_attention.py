"""The attention model against a plain loop, on made-up ids."""

from __future__ import annotations

import numpy as np

from stay_analytics.llm import attention


def _fitted(ids: np.ndarray, size: int) -> attention.Model:
    table = np.zeros((size, 2 * attention.NEIGHBOURS), np.int32)
    attention.count_neighbours(table, ids)
    return attention.train(attention.start(table), ids, 300, 0.01)


def _plain_score(model: attention.Model, ids: list[int]) -> list[float]:
    w, e = model.weights, model.embeddings.astype(float)
    found = [0.0] * len(ids)
    for begin in range(0, len(ids), attention.CONTEXT - attention.OVERLAP):
        for i in range(begin, min(begin + attention.CONTEXT, len(ids) - 1)):
            if found[i + 1]:
                continue
            past = range(begin, i + 1)
            fit = np.array([np.exp(e[ids[i]] @ w["query"] @ (e[ids[j]] @ w["key"]) - 0.02 * (i - j)) for j in past])
            seen = sum(f * (e[ids[j]] @ w["value"]) for f, j in zip(fit / fit.sum(), past))
            logits = np.r_[seen, e[ids[i]]] @ w["out"] + w["after"][model.classes[ids[i]]]
            found[i + 1] = logits[model.classes[ids[i + 1]]] - np.log(np.exp(logits).sum()) + model.within[ids[i + 1]]
    return found


def test_score_equals_plain_loop():
    rng = np.random.default_rng(3)
    ids = rng.integers(0, 40, 3000)
    model = _fitted(ids, 50)
    texts = [ids[:1], ids[:2], ids[:64], ids[10:75], ids[100:350]]
    found = attention.score(model, np.concatenate(texts), np.r_[0, np.cumsum([len(t) for t in texts])])
    assert np.allclose(found, np.concatenate([_plain_score(model, t.tolist()) for t in texts]), atol=1e-3)


def test_learns_what_follows():
    """In a sequence that counts up, the next id is nearly sure; at random it is not."""
    ids = np.tile(np.arange(30), 200)
    model = _fitted(ids, 30)
    bounds = np.array([0, 60])
    assert attention.score(model, ids[:60], bounds).mean() > -0.2
    assert attention.score(model, np.random.default_rng(1).permutation(ids[:60]), bounds).mean() < -2


def test_weights_survive_a_row():
    weights = attention.start(np.zeros((5, 2 * attention.NEIGHBOURS), np.int32)).weights
    again = attention.from_row(attention.to_row(weights))
    assert all(np.array_equal(weights[k], again[k]) for k in weights)
