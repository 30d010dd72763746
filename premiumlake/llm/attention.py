"""A small causal self-attention model over subword ids, written in numpy.

One attention layer reads the last tokens of the same text and predicts the next token in two
steps: its class, then the member of that class.  The most frequent tokens are a class of their
own.  Only the rarest tokens share a member, within which corpus counts decide, and an embedding.
Long streams are cut into overlapping windows: each window scores its last tokens once and sees
the ones before as context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WIDTH = 16
CONTEXT = 32
STRIDE = 16
CLASSES = 64
# Classes of one token; each of the others has so many members.
SINGLE = 16
MEMBERS = 64
EMBEDDINGS = 1024
SHAPES = {"embed": (EMBEDDINGS, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
          "distance": (CONTEXT,), "out": (2 * WIDTH, CLASSES), "bias": (CLASSES,),
          "member": (CLASSES - SINGLE, 2 * WIDTH, MEMBERS), "member_bias": (CLASSES - SINGLE, MEMBERS)}
LAGS = np.subtract.outer(np.arange(CONTEXT), np.arange(CONTEXT))
HIDDEN = np.float32(-1e9)
# Matrix products of so few rows run in one thread; larger ones would take cores from other tasks.
ROWS = 64


@dataclass
class Vocabulary:
    """How each token id maps to an embedding row and a place, and its share of that place.

    A place is a member of a class, as the number member * CLASSES + class.
    """

    embedding: np.ndarray
    group: np.ndarray
    log_share: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Vocabulary:
        size = len(counts)
        rank = np.empty(size, dtype=np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(size)
        shared = CLASSES - SINGLE
        member, group = np.divmod(np.maximum(rank - SINGLE, 0), shared)
        group = np.where(rank < SINGLE, rank, np.minimum(member, MEMBERS - 1) * CLASSES + SINGLE + group)
        embedding = np.where(rank < EMBEDDINGS - 64, rank, EMBEDDINGS - 64 + rank % 64)
        weight = counts + 0.1
        share = weight / np.bincount(group, weights=weight)[group]
        return cls(embedding.astype(np.int32), group.astype(np.int32), np.log10(share))


def first_weights(vocabulary: Vocabulary, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Random embeddings; the output starts as the corpus frequencies of classes and their members."""
    rng = np.random.default_rng(7)
    weights = {name: (rng.normal(0, 0.25, shape)).astype(np.float32) for name, shape in SHAPES.items()}
    places = np.bincount(vocabulary.group, weights=counts + 0.1, minlength=CLASSES * MEMBERS).reshape(MEMBERS, CLASSES)
    for name in ("out", "distance", "member"):
        weights[name] *= 0
    classes = places.sum(axis=0)
    weights["bias"] = np.log(classes / classes.sum()).astype(np.float32)
    weights["member_bias"] = np.log((places / classes)[:, SINGLE:].T + 1e-9).astype(np.float32)
    return weights


def flat(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([weights[name].ravel() for name in SHAPES])


def unflat(values: np.ndarray) -> dict[str, np.ndarray]:
    weights, at = {}, 0
    for name, shape in SHAPES.items():
        size = int(np.prod(shape))
        weights[name], at = values[at: at + size].astype(np.float32).reshape(shape), at + size
    return weights


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b``, a few rows at a time."""
    out = np.empty((len(a), b.shape[1]), np.result_type(a, b))
    for at in range(0, len(a), ROWS):
        np.matmul(a[at: at + ROWS], b, out=out[at: at + ROWS])
    return out


def _inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a.T @ b``, a few rows at a time."""
    total = a[:ROWS].T @ b[:ROWS]
    for at in range(ROWS, len(a), ROWS):
        total += a[at: at + ROWS].T @ b[at: at + ROWS]
    return total


def _exponents(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of each row and their sum; rows out of range are first shifted by their maximum, in place."""
    with np.errstate(over="ignore"):
        raised = np.exp(scores)
        sums = raised.sum(axis=-1, keepdims=True)
    if not (sums.min() > 1e-20 and sums.max() < 1e20):
        scores -= scores.max(axis=-1, keepdims=True)
        np.exp(scores, out=raised)
        sums = raised.sum(axis=-1, keepdims=True)
    return raised, sums


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised, sums = _exponents(scores)
    raised *= 1 / sums
    return raised


def _by_class(places: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each class of several members: its number among those, the rows with it, and their members."""
    member, group = np.divmod(places, CLASSES)
    order = np.argsort(group.astype(np.uint8), kind="stable")
    ends = np.cumsum(np.bincount(group, minlength=CLASSES))
    for at in range(CLASSES - SINGLE):
        rows = order[ends[SINGLE + at - 1]: ends[SINGLE + at]]
        if len(rows):
            yield at, rows, member[rows]


def _log_chance(logits: np.ndarray, picked: np.ndarray) -> np.ndarray:
    """Natural logarithm of the softmax at one picked column of each row."""
    sums = _exponents(logits)[1]
    return logits[np.arange(len(logits)), picked] - np.log(sums[:, 0])


def gradients(w: dict[str, np.ndarray], tokens: np.ndarray, text: np.ndarray, target: np.ndarray) -> tuple[dict[str, np.ndarray], float]:
    """Mean loss (nats) and its gradients for windows of embedding rows and target places."""
    scale = np.float32(WIDTH ** -0.5)
    e = w["embed"][tokens]
    q, k, v = e @ w["query"], e @ w["key"], e @ w["value"]
    p = (q * scale) @ k.transpose(0, 2, 1)
    p += np.where(LAGS >= 0, w["distance"][np.abs(LAGS)], HIDDEN)
    mixed = np.flatnonzero(text[:, 0] != text[:, -1])
    p[mixed] = np.where(text[mixed, :, None] == text[mixed, None, :], p[mixed], HIDDEN)
    p = _softmax(p)
    mix = p @ v
    seen = np.concatenate([mix, e], axis=2)
    chance = _softmax(seen @ w["out"] + w["bias"])
    places = target.reshape(-1)
    every, group = np.arange(len(places)), places % CLASSES
    seen, d_out = seen.reshape(-1, 2 * WIDTH), chance.reshape(-1, CLASSES)
    loss = -np.log(d_out[every, group] + 1e-30).sum()
    d_out[every, group] -= 1
    grad = {"out": _inner(seen, d_out), "bias": d_out.sum(axis=0), "member": np.zeros_like(w["member"]), "member_bias": np.zeros_like(w["member_bias"])}
    d_seen = _times(d_out, w["out"].T)
    for at, rows, member in _by_class(places):
        own = seen[rows]
        d_own = _softmax(_times(own, w["member"][at]) + w["member_bias"][at])
        loss -= np.log(d_own[every[:len(rows)], member] + 1e-30).sum()
        d_own[every[:len(rows)], member] -= 1
        grad["member"][at], grad["member_bias"][at] = _inner(own, d_own), d_own.sum(axis=0)
        d_seen[rows] += _times(d_own, w["member"][at].T)
    for name in grad:
        grad[name] /= len(places)
    d_seen = (d_seen / np.float32(len(places))).reshape(*target.shape, 2 * WIDTH)
    d_mix, d_e = d_seen[:, :, :WIDTH], d_seen[:, :, WIDTH:].copy()
    d_scores = d_mix @ v.transpose(0, 2, 1)
    d_scores -= (d_mix * mix).sum(axis=2, keepdims=True)
    d_scores *= p
    grad["distance"] = np.bincount(np.abs(LAGS).ravel(), weights=d_scores.sum(axis=0).ravel(), minlength=CONTEXT)
    parts = {"query": (d_scores @ k) * scale, "key": (d_scores.transpose(0, 2, 1) @ q) * scale, "value": p.transpose(0, 2, 1) @ d_mix}
    for name, part in parts.items():
        grad[name] = _inner(e.reshape(-1, WIDTH), part.reshape(-1, WIDTH))
        d_e += part @ w[name].T
    read = tokens.reshape(-1)
    order = np.argsort(read.astype(np.uint16), kind="stable")
    firsts = np.flatnonzero(np.diff(read[order], prepend=-1))
    grad["embed"] = np.zeros_like(w["embed"])
    grad["embed"][read[order][firsts]] = np.add.reduceat(d_e.reshape(-1, WIDTH)[order], firsts, axis=0)
    return grad, float(loss) / len(places)


class Trainer:
    """Adam steps on batches of windows, starting from given weights."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float = 0.01):
        self.weights, self.rate, self.steps = {k: v.copy() for k, v in weights.items()}, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, tokens: np.ndarray, text: np.ndarray, target: np.ndarray) -> float:
        grad, loss = gradients(self.weights, tokens, text, target)
        self.steps += 1
        rate = self.rate * (1 - 0.999 ** self.steps) ** 0.5 / (1 - 0.9 ** self.steps)
        for name, g in grad.items():
            self.mean[name] += 0.1 * (g - self.mean[name])
            self.square[name] += 0.001 * (g * g - self.square[name])
            self.weights[name] -= (rate * self.mean[name] / (np.sqrt(self.square[name]) + 1e-8)).astype(np.float32)
        return loss


def inputs_of(stream: np.ndarray, end: int) -> np.ndarray:
    """What is read when each token of the stream is predicted; texts start after an end."""
    return np.concatenate([[end], stream[:-1]]).astype(stream.dtype)


class Scorer:
    def __init__(self, weights: dict[str, np.ndarray], vocabulary: Vocabulary, end: int):
        self.vocabulary, self.end = vocabulary, end
        self.query = weights["embed"] @ weights["query"] * np.float32(WIDTH ** -0.5)
        self.key, self.value = weights["embed"] @ weights["key"], weights["embed"] @ weights["value"]
        self.direct = weights["embed"] @ weights["out"][WIDTH:] + weights["bias"]
        self.out = np.ascontiguousarray(weights["out"][:WIDTH])
        self.embed, self.member = weights["embed"], weights["member"]
        taken = np.bincount(vocabulary.group, minlength=CLASSES * MEMBERS).reshape(MEMBERS, CLASSES)[:, SINGLE:].T > 0
        self.member_bias = np.where(taken, weights["member_bias"], HIDDEN)
        lags = LAGS[-STRIDE:]
        self.distance = np.where(lags >= 0, weights["distance"][np.abs(lags)], HIDDEN).astype(np.float32)

    def score(self, stream: np.ndarray, text: np.ndarray, windows: int = 512) -> np.ndarray:
        """log10 probability of each token of concatenated texts; ``text`` numbers the texts."""
        size = len(stream)
        lead, blocks = CONTEXT - STRIDE, -(-size // STRIDE)
        read = np.zeros(lead + blocks * STRIDE, dtype=np.int32)
        read[lead: lead + size] = self.vocabulary.embedding[inputs_of(stream, self.end)]
        owner = np.full(len(read), -1, dtype=np.int32)
        owner[lead: lead + size] = text
        group = np.zeros(blocks * STRIDE, dtype=np.int32)
        group[:size] = self.vocabulary.group[stream]
        result = np.empty(blocks * STRIDE, dtype=np.float32)
        for at in range(0, blocks, windows):
            count = min(windows, blocks - at)
            part = slice(at * STRIDE, (at + count) * STRIDE + lead)
            own, whose = (np.lib.stride_tricks.sliding_window_view(a[part], CONTEXT)[::STRIDE] for a in (read, owner))
            scores = self.query[own[:, lead:]] @ self.key[own].transpose(0, 2, 1)
            scores += self.distance
            mixed = whose[:, 0] != whose[:, -1]
            if mixed.any():
                apart = whose[mixed][:, lead:, None] != whose[mixed][:, None, :]
                scores[mixed] = np.where(apart, HIDDEN, scores[mixed])
            seen = _softmax(scores) @ self.value[own]
            seen, last = seen.reshape(-1, WIDTH), own[:, lead:].reshape(-1)
            places = group[at * STRIDE: (at + count) * STRIDE]
            chance = _log_chance(_times(seen, self.out) + self.direct[last], places % CLASSES)
            both = np.concatenate([seen, self.embed[last]], axis=1)
            for k, rows, member in _by_class(places):
                chance[rows] += _log_chance(_times(both[rows], self.member[k]) + self.member_bias[k], member)
            result[at * STRIDE: (at + count) * STRIDE] = chance
        return result[:size] / np.log(10) + self.vocabulary.log_share[stream]
