"""A small causal self-attention model over subword ids, trained and run in numpy.

The next id's class is predicted from an attention over the ids before it, and
the id from its class. Classes and embeddings come from which ids stand beside
each other.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

WIDTH, CLASSES = 16, 128
# Ids in a context window, and how many of them only serve as context for the rest.
CONTEXT, OVERLAP = 64, 16
WINDOWS_TOGETHER = 16
# Ids whose classes are fitted together; their odds should fit a core's cache.
ROWS = 512
# Windows in a training step.
BATCH = 32
# numpy takes powers of two twice as fast as those of e, so exponents are multiplied by this.
BITS = np.float32(np.log2(np.e))
# Largest exponent of two.
LIMIT = 86
# Columns that the ids on one side share when neighbours are counted.
NEIGHBOURS = 256
SHAPES = {"query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "out": (2 * WIDTH, CLASSES), "after": (CLASSES, CLASSES)}


class Model(NamedTuple):
    embeddings: np.ndarray  # a row for each id
    classes: np.ndarray  # class of each id
    within: np.ndarray  # log probability of each id in its class
    weights: dict[str, np.ndarray]


def windows(length: int) -> np.ndarray:
    """Starts of the overlapping windows over a sequence of ids."""
    return np.arange(0, max(length - OVERLAP, 1), CONTEXT - OVERLAP)


def _decay() -> np.ndarray:
    """Nearer ids count more, later ones not at all."""
    distance = np.arange(CONTEXT)[:, None] - np.arange(CONTEXT)[None, :]
    return np.where(distance < 0, 0, np.exp(-0.02 * distance)).astype(np.float32)


def _power(exponents: np.ndarray) -> np.ndarray:
    """Two to these exponents, in their place. Within these limits no sum can vanish or overflow."""
    if exponents.max(initial=0) > LIMIT or exponents.min(initial=0) < -LIMIT:
        np.clip(exponents, -LIMIT, LIMIT, out=exponents)
    return np.exp2(exponents, out=exponents)


def _odds(state: np.ndarray, classes: np.ndarray, out: np.ndarray, after: np.ndarray) -> np.ndarray:
    """How likely each class is to come next, not yet divided by the sum; the weights are in powers of two."""
    exponents = state @ out
    exponents += after.take(classes, 0)
    return _power(exponents)


def _attend(query: np.ndarray, key: np.ndarray, decay: np.ndarray) -> np.ndarray:
    """How much each id of a window attends to those up to it, not yet divided by the sum; queries are in powers of two."""
    attention = _power(query @ np.ascontiguousarray(key.transpose(0, 2, 1)))
    attention *= decay
    return attention


def count_neighbours(table: np.ndarray, ids: np.ndarray) -> None:
    """Add to each id's row which ids stand before and after it; ids share ``NEIGHBOURS`` columns for each side."""
    cells, width = table.reshape(-1), table.shape[1]
    np.add.at(cells, ids[1:] * width + ids[:-1] % NEIGHBOURS, table.dtype.type(1))
    np.add.at(cells, ids[:-1] * width + NEIGHBOURS + ids[1:] % NEIGHBOURS, table.dtype.type(1))


def start(table: np.ndarray) -> Model:
    """A model with random weights; embeddings and classes of ids come from their counted neighbours."""
    rng = np.random.default_rng(1)
    size, count = len(table), table[:, :NEIGHBOURS].sum(1, dtype=np.float64)
    beside = np.sqrt(table, dtype=np.float32)
    beside /= np.linalg.norm(beside, axis=1, keepdims=True) + 1e-6
    used = np.flatnonzero(count > 3)
    covariance = beside[used].T @ (beside[used] * np.sqrt(count[used, None]).astype(np.float32))
    _, axes = np.linalg.eigh(covariance)
    points = beside @ axes[:, -WIDTH:]
    points[count <= 3] = 0
    centres = points[np.argsort(-count, kind="stable")[: CLASSES - 1]]
    centres = centres + rng.normal(0, 1e-3, centres.shape).astype(np.float32)
    mass = np.sqrt(count[used]).astype(np.float32)
    near = np.zeros(len(used), np.int64)
    for _ in range(20):
        near = np.argmin((centres**2).sum(1) - 2 * points[used] @ centres.T, 1)
        total = np.bincount(near, mass, len(centres))
        sums = np.stack([np.bincount(near, mass * points[used, k], len(centres)) for k in range(WIDTH)], 1)
        centres = np.where(total[:, None] > 0, sums / np.maximum(total, 1e-9)[:, None], centres).astype(np.float32)
    classes = np.full(size, CLASSES - 1)  # rare ids have a class of their own
    classes[used] = near
    if len(used):
        points *= 2 / (points[used].std() + 1e-6)
    count += 0.05
    within = np.log(count / np.bincount(classes, count, CLASSES)[classes]).astype(np.float32)
    return Model(points.astype(np.float32), classes, within, {k: rng.normal(0, 0.1, shape).astype(np.float32) for k, shape in SHAPES.items()})


def to_row(weights: dict[str, np.ndarray]) -> np.ndarray:
    """All weights in one row."""
    return np.concatenate([weights[k].ravel() for k in SHAPES])


def _views(row: np.ndarray) -> dict[str, np.ndarray]:
    """The weights within a row; a change to either changes both."""
    cuts = np.cumsum([a * b for a, b in SHAPES.values()])[:-1]
    return {k: part.reshape(SHAPES[k]) for k, part in zip(SHAPES, np.split(row, cuts))}


def from_row(row: np.ndarray) -> dict[str, np.ndarray]:
    """The weights that ``to_row`` put in a row."""
    return _views(row.astype(np.float32))


def steps_once(length: int) -> int:
    """Training steps that see every window of a sequence."""
    return -(-(length // CONTEXT + 1) // BATCH)


def train(model: Model, ids: np.ndarray, steps: int, rate: float) -> Model:
    """Fit the weights further to one long sequence of ids, with Adam.

    Windows come in a random order, and none a second time before all others; ``steps_once`` is enough for each.
    """
    if len(ids) <= CONTEXT + 1:
        return model
    rng = np.random.default_rng(len(ids))
    starts = np.r_[np.arange(0, len(ids) - CONTEXT - 1, CONTEXT), len(ids) - CONTEXT - 1]
    order = np.concatenate([rng.permutation(starts) for _ in range(-(-steps * BATCH // len(starts)))])
    id_classes, decay, ones = model.classes[ids].astype(np.uint8), _decay(), np.ones(CLASSES, np.float32)
    values = np.ones((BATCH, WIDTH + 1, CONTEXT), np.float32)  # the last row stays 1
    # All weights lie in one row, and so do their slopes.
    row = to_row(model.weights)
    w, slope = _views(row), np.zeros_like(row)
    slopes, first, second = _views(slope), np.zeros_like(row), np.zeros_like(row)
    for step in range(1, steps + 1):
        at = order[(step - 1) * BATCH : step * BATCH, None] + np.arange(CONTEXT)
        x, own = model.embeddings.take(ids.take(at), 0), id_classes.take(at).ravel()
        flat = x.reshape(-1, WIDTH)
        query, key, value = ((flat @ w[k]).reshape(x.shape) for k in ("query", "key", "value"))
        attention = _attend(query * BITS, key, decay)
        part = 1 / (attention @ ones[:CONTEXT])[..., None]
        attended = attention @ value
        attended *= part
        # Sort ids by class, so that a class's slopes are sums of neighbouring rows.
        by_class = np.argsort(own, kind="stable")
        own, target = own[by_class], id_classes[at + 1].ravel()[by_class]
        state = np.concatenate([attended, x], -1).reshape(-1, 2 * WIDTH).take(by_class, 0)
        back = np.empty((len(own), WIDTH), np.float32)
        to_class, after, from_class = w["out"] * BITS, w["after"] * BITS, np.ascontiguousarray(w["out"][:WIDTH].T)
        slopes["out"][:] = 0
        ends = np.cumsum(np.bincount(own, minlength=CLASSES))
        cuts = [0, *(np.flatnonzero(np.diff(ends // ROWS)) + 1).tolist(), CLASSES]
        ends = [0, *ends.tolist()]
        for k, until in zip(cuts, cuts[1:]):
            some = slice(ends[k], ends[until])
            error = _odds(state[some], own[some], to_class, after)
            total = error @ ones
            error[np.arange(len(total)), target[some]] -= total
            # Rows still have to be divided by their sums; what they are multiplied with is smaller.
            share = 1 / (len(own) * total)
            slopes["out"] += (state[some] * share[:, None]).T @ error
            np.multiply(error @ from_class, share[:, None], out=back[some])
            for c in range(k, until):
                rows = slice(ends[c] - ends[k], ends[c + 1] - ends[k])
                np.dot(share[rows], error[rows], out=slopes["after"][c])
        mixed = np.empty_like(x)
        mixed.reshape(-1, WIDTH)[by_class] = back
        # The attention's own slope: what each id adds, less the mean over those attended to.
        mean = np.einsum("bik,bik->bi", mixed, attended)[..., None]
        values[:, :WIDTH] = value.transpose(0, 2, 1)
        through = np.concatenate([mixed, -mean], -1) * part @ values
        through *= attention
        mixed *= part
        for name, own_slope in (("query", through @ key), ("key", through.transpose(0, 2, 1) @ query), ("value", attention.transpose(0, 2, 1) @ mixed)):
            np.matmul(flat.T, own_slope.reshape(-1, WIDTH), out=slopes[name])
        first += 0.1 * (slope - first)
        second += 0.01 * (slope * slope - second)
        row -= rate * (1 - step / (steps + 1)) / (1 - 0.9**step) * first / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return model._replace(weights=w)


def score(model: Model, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Log probability of each id after the first in each sequence; 0 for the first.

    ``bounds`` has where each sequence begins, and the end. Windows overlap, and
    an id is scored in the first window that holds both it and the one before.
    """
    out = np.zeros(len(ids), np.float32)
    counts = [windows(b - a - 1) + a for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    per = [len(x) for x in counts]
    starts, ends, begins = np.concatenate(counts), np.repeat(bounds[1:], per), np.repeat(bounds[:-1], per)
    w, decay, ones = model.weights, _decay(), np.ones(CLASSES, np.float32)
    # What each id contributes, computed once.
    scaled = np.concatenate([model.embeddings @ w[k] for k in ("query", "key", "value")] + [model.embeddings], 1)
    scaled[:, :WIDTH] *= BITS
    to_class, after = w["out"] * BITS, w["after"] * BITS
    id_classes = model.classes[ids]
    first = starts == begins
    # In a text's later windows, the first ids only serve as context.
    for context, chosen in ((0, np.flatnonzero(first)), (OVERLAP, np.flatnonzero(~first))):
        for i in range(0, len(chosen), WINDOWS_TOGETHER):
            some = chosen[i : i + WINDOWS_TOGETHER]
            at = starts[some, None] + np.arange(CONTEXT)
            parts = scaled.take(ids.take(at, mode="clip"), 0)
            query, key, value = (parts[..., k * WIDTH : (k + 1) * WIDTH] for k in range(3))
            attention = _attend(query[:, context:], key, decay[context:])
            # The value's place takes what is attended to, beside the id's own embedding.
            parts[:, context:, 2 * WIDTH : 3 * WIDTH] = attention @ value / (attention @ ones[:CONTEXT])[..., None]
            place = at[:, context:] + 1
            fresh = place < ends[some, None]
            place, state = place[fresh], parts[:, context:, 2 * WIDTH :][fresh]
            odds, target = _odds(state, id_classes[place - 1], to_class, after), id_classes[place]
            out[place] = np.log(odds[np.arange(len(target)), target] / (odds @ ones)) + model.within[ids[place]]
    return out
