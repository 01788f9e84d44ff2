"""A small causal self-attention model over subword ids, trained and run in numpy.

One attention layer reads the subwords before each place. From its result the model
predicts the class of the next subword, then the subword among its class. The most
frequent subwords each have an input row and an output row of their own; the others
share one class, within which a subword has its share of the corpus. The product is
a probability over all subwords.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

WINDOW, STRIDE = 32, 24     # positions of a window, and how many of them each later window scores
WIDTH = 16
CLASSES = MEMBERS = 64      # classes of frequent subwords, and the subwords in each
LIMIT = 60                  # of scores, so that their exponentials stay finite
HIGHEST = np.where(np.tri(WINDOW, dtype=bool), LIMIT, -1e9).astype(np.float32)     # score of each place for the others, none for later ones
DISTANCE = np.maximum(np.arange(WINDOW)[:, None] - np.arange(WINDOW), 0)    # from each place back to the others


@dataclass(frozen=True)
class Attention:
    """Weights, and per subword id its input row and, beyond the frequent ones, its log-probability within its class."""

    weights: dict[str, np.ndarray]
    rows: np.ndarray
    rare: np.ndarray


def windows(lengths: np.ndarray, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray]:
    """Windows over texts laid end to end, ``stride`` apart: positions, and which of them the window scores.

    Each text's first window scores all of its positions, each later one only
    those that the window before did not hold. Positions past a text's end repeat
    its last one and are not scored.
    """
    lengths = np.asarray(lengths, np.int64)
    begins = np.cumsum(lengths) - lengths
    counts = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // stride)), 0)
    text = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (number * stride)[:, None] + np.arange(WINDOW)
    scored = (at < lengths[text][:, None]) & ((number == 0)[:, None] | (np.arange(WINDOW) >= WINDOW - stride))
    return begins[text][:, None] + np.minimum(at, lengths[text][:, None] - 1), scored


def preceding(ids: np.ndarray, lengths: np.ndarray, end: int) -> np.ndarray:
    """The subword before each place of texts laid end to end; the end mark leads every text."""
    before = np.empty_like(ids)
    before[1:] = ids[:-1]
    before[(np.cumsum(lengths) - lengths)[lengths > 0]] = end
    return before


def untrained(counts: np.ndarray, seed: int = 7) -> Attention:
    """A model that knows how often each subword occurs in the corpus, and nothing of what precedes it."""
    smooth = counts + 1.0
    frequent = CLASSES * MEMBERS
    rows = np.empty(len(counts), np.int64)
    rows[np.argsort(-smooth, kind="stable")] = np.minimum(np.arange(len(counts)), frequent)
    shares = np.maximum(np.bincount(rows, smooth, frequent + 1), 1e-9)
    by_class = np.append(shares[:frequent].reshape(CLASSES, MEMBERS).sum(axis=1), shares[frequent])
    random = np.random.default_rng(seed)
    shapes = {"embed": (frequent + 1, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
              "value": (WIDTH, WIDTH), "out": (WIDTH, CLASSES + 1), "members": (CLASSES, WIDTH, MEMBERS)}
    weights = {name: (random.standard_normal(shape) * 0.1).astype(np.float32) for name, shape in shapes.items()}
    weights["near"] = -0.5 * np.arange(WINDOW, dtype=np.float32)
    weights["bias"] = np.log(by_class / by_class.sum()).astype(np.float32)
    weights["member_bias"] = np.log(shares[:frequent].reshape(CLASSES, MEMBERS) / by_class[:-1, None]).astype(np.float32)
    return Attention(weights, rows, np.where(rows == frequent, np.log(smooth / shares[frequent]), 0.0))


def _forward(w: dict[str, np.ndarray], rows: np.ndarray):
    x = w["embed"][rows] + w["place"]
    q, k, v = np.split(x @ np.concatenate([w["query"], w["key"], w["value"]], axis=1), 3, axis=2)
    scores = q @ k.transpose(0, 2, 1)
    scores += w["near"][DISTANCE]
    np.clip(scores, -LIMIT, HIGHEST, out=scores)    # where the bounds cross, the upper one counts
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=2, keepdims=True)
    return x, q, k, v, scores, x + scores @ v


def _logits(hidden: np.ndarray, out: np.ndarray, bias: np.ndarray) -> np.ndarray:
    logits = hidden @ out
    logits += bias
    return logits


def _softmax(logits: np.ndarray) -> np.ndarray:
    np.exp(np.clip(logits, -LIMIT, LIMIT, out=logits), out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def _log_shares(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log-probability of the chosen column of each row."""
    np.clip(logits, -LIMIT, LIMIT, out=logits)
    own = logits[np.arange(len(logits)), chosen]
    np.exp(logits, out=logits)
    return own - np.log(logits @ np.ones(logits.shape[1], np.float32))


def _by_class(rows: np.ndarray):
    """For each class of frequent subwords: the class, the places of its subwords in ``rows``, and which of its members they are."""
    order = np.argsort((rows // MEMBERS).astype(np.uint16), kind="stable")
    cuts = np.searchsorted(rows[order] // MEMBERS, np.arange(CLASSES + 1))
    for c in np.flatnonzero(np.diff(cuts)).tolist():
        places = order[cuts[c]:cuts[c + 1]]
        yield c, places, rows[places] % MEMBERS


def train(model: Attention, ids: np.ndarray, lengths: np.ndarray, end: int, steps: int | None = None, rate: float = 0.01,
          batch: int = 64, seed: int = 7) -> Attention:
    """Fit on to texts, whose ids lie end to end and close with the end mark.

    Each step takes ``batch`` windows: random ones for a number of ``steps``, or
    else as many steps as take every window once, none of which overlap.
    """
    w = {name: x.copy() for name, x in model.weights.items()}
    moments = {name: (np.zeros_like(x), np.zeros_like(x)) for name, x in w.items()}
    at, scored = windows(lengths, STRIDE if steps else WINDOW)
    before, following = model.rows[preceding(ids, lengths, end)], model.rows[ids]
    random = np.random.default_rng(seed)
    order = random.permutation(len(at)) if steps is None else random.integers(0, max(1, len(at)), steps * batch)
    steps = -(-len(order) // batch)
    for step in range(1, steps + 1 if len(at) else 1):
        pick = order[(step - 1) * batch:step * batch]
        here, mask = at[pick], scored[pick]
        rows, truth = before[here], following[here[mask]]
        x, q, k, v, attended, hidden = _forward(w, rows)
        given = hidden[mask]
        back = _softmax(_logits(given, w["out"], w["bias"]))
        back[np.arange(len(truth)), truth // MEMBERS] -= 1
        back /= len(truth)
        to_given = back @ w["out"].T
        slopes = {"out": given.T @ back, "bias": back.sum(axis=0),
                  "members": np.zeros_like(w["members"]), "member_bias": np.zeros_like(w["member_bias"])}
        for c, places, member in _by_class(truth):
            inner = _softmax(_logits(given[places], w["members"][c], w["member_bias"][c]))
            inner[np.arange(len(places)), member] -= 1
            inner /= len(truth)
            to_given[places] += inner @ w["members"][c].T
            slopes["members"][c], slopes["member_bias"][c] = given[places].T @ inner, inner.sum(axis=0)
        to_hidden = np.zeros_like(hidden)
        to_hidden[mask] = to_given
        to_attended = to_hidden @ v.transpose(0, 2, 1)
        to_attended -= np.einsum("bij,bij->bi", to_attended, attended)[..., None]
        to_scores = np.multiply(to_attended, attended, out=to_attended)
        to_q, to_k, to_v = to_scores @ k, to_scores.transpose(0, 2, 1) @ q, attended.transpose(0, 2, 1) @ to_hidden
        to_x = to_hidden + to_q @ w["query"].T + to_k @ w["key"].T + to_v @ w["value"].T
        flat, wide = rows.ravel(), x.reshape(-1, WIDTH)
        slopes["embed"] = np.stack([np.bincount(flat, to_x[..., i].ravel(), len(w["embed"])) for i in range(WIDTH)], axis=1).astype(np.float32)
        slopes["place"] = to_x.sum(axis=0)
        slopes["near"] = np.bincount(DISTANCE.ravel(), to_scores.sum(axis=0).ravel(), WINDOW)
        slopes |= {name: wide.T @ to.reshape(-1, WIDTH) for name, to in (("query", to_q), ("key", to_k), ("value", to_v))}
        slow = rate * min(1.0, 2 * (1 - (step - 1) / steps))
        for name, slope in slopes.items():
            mean, square = moments[name]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            w[name] -= (slow * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return replace(model, weights=w)


def log_probabilities(model: Attention, ids: np.ndarray, lengths: np.ndarray, end: int, batch: int = 64) -> np.ndarray:
    """Natural log of the probability of each text, whose ids lie end to end and close with the end mark."""
    w = model.weights
    at, scored = windows(lengths)
    rows, truth = model.rows[preceding(ids, lengths, end)], model.rows[ids]
    each, given = model.rare[ids], np.empty((len(ids), WIDTH), np.float32)
    for first in range(0, len(at), batch):
        here, mask = at[first:first + batch], scored[first:first + batch]
        hidden = _forward(w, rows[here])[-1][mask]
        places = here[mask]
        given[places] = hidden
        each[places] += _log_shares(_logits(hidden, w["out"], w["bias"]), truth[places] // MEMBERS)
    for c, places, member in _by_class(truth):
        each[places] += _log_shares(_logits(given[places], w["members"][c], w["member_bias"][c]), member)
    return np.bincount(np.repeat(np.arange(len(lengths)), lengths), each, len(lengths))
