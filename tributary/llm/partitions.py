"""A learned partition of vectors: neighbours share a part, and a small classifier knows where to look.

Fitted on a bounded sample: its neighbour graph is cut into equal parts with few edges between them, and
a network with one hidden layer learns in which parts the neighbours of a vector lie.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NEIGHBOURS = 20


def graph_parts(neighbours: np.ndarray, vectors: np.ndarray, parts: int, turns: int = 30) -> np.ndarray:
    """Cut a neighbour graph into parts of nearly equal size.

    It starts from halves along the widest direction, halved again. Then vectors move to the part that holds
    most of their neighbours, those that gain most first, as long as that part has room.
    """
    n, part = len(vectors), np.zeros(len(vectors), np.int64)
    for level in range(parts.bit_length() - 1):
        for p in range(1 << level):
            rows = np.flatnonzero(part == p)
            if len(rows) > 1:
                centred = vectors[rows] - vectors[rows].mean(axis=0)
                along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
                part[rows[np.argsort(along, kind="stable")[len(rows) // 2:]]] += 1 << level
    sources = np.repeat(np.arange(n), neighbours.shape[1])
    sources, targets = np.concatenate([sources, neighbours.ravel()]), np.concatenate([neighbours.ravel(), sources])
    room = int(np.ceil(1.05 * n / parts))
    for _ in range(turns):
        held = np.bincount(sources * parts + part[targets], minlength=n * parts).reshape(n, parts)
        wanted = held.argmax(axis=1)
        gain = held[np.arange(n), wanted] - held[np.arange(n), part]
        moving = np.flatnonzero(gain > 0)
        moving = moving[np.lexsort((-gain[moving], wanted[moving]))]
        first = np.searchsorted(wanted[moving], wanted[moving])
        moving = moving[np.arange(len(moving)) - first < (room - np.bincount(part, minlength=parts))[wanted[moving]]]
        if not len(moving):
            break
        part[moving] = wanted[moving]
    return part


@dataclass(frozen=True)
class Router:
    """A classifier of vectors; ``probes`` parts hold nearly all neighbours of a vector."""

    weights: tuple[np.ndarray, ...]
    probes: int

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        """The score of each part for each vector: the higher, the more neighbours are there."""
        inner, bias, outer, last = self.weights
        return np.maximum(vectors @ inner + bias, 0) @ outer + last


def trained(vectors: np.ndarray, shares: np.ndarray, hidden: int = 128, epochs: int = 40) -> tuple[np.ndarray, ...]:
    """Weights that tell from a vector how its neighbours are shared out over the parts."""
    rng = np.random.default_rng(0)
    width, parts = vectors.shape[1], shares.shape[1]
    weights = [rng.normal(0, (2 / width) ** 0.5, (width, hidden)).astype(np.float32), np.zeros(hidden, np.float32),
               rng.normal(0, hidden ** -0.5, (hidden, parts)).astype(np.float32), np.zeros(parts, np.float32)]
    mean, spread, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        for rows in np.array_split(rng.permutation(len(vectors)), max(1, len(vectors) // 256)):
            x, step = vectors[rows], step + 1
            inside = np.maximum(x @ weights[0] + weights[1], 0)
            out = inside @ weights[2] + weights[3]
            out = np.exp(out - out.max(axis=1, keepdims=True))
            wrong = (out / out.sum(axis=1, keepdims=True) - shares[rows]) / len(rows)
            back = (wrong @ weights[2].T) * (inside > 0)
            rate = 0.01 * (1 - epoch / epochs) * (1 - 0.999 ** step) ** 0.5 / (1 - 0.9 ** step)
            for w, m, v, g in zip(weights, mean, spread, (x.T @ back, back.sum(axis=0), inside.T @ wrong, wrong.sum(axis=0))):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * m / (np.sqrt(v) + 1e-8)
    return tuple(weights)


def nearest_in(sample: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` other vectors of largest inner product for each vector."""
    found = []
    for row in range(0, len(sample), 500):
        near = sample[row: row + 500] @ sample.T
        near[np.arange(len(near)), np.arange(row, row + len(near))] = -np.inf
        found.append(np.argpartition(-near, k - 1, axis=1)[:, :k].copy())       # a view would keep the whole row
    return np.concatenate(found)


def fit_router(sample: np.ndarray, parts: int, recall: float) -> Router:
    """Learn ``parts`` parts (a power of two) from a sample of vectors.

    Every fifth vector is held out. ``probes`` is the least number of parts in which a held-out vector finds
    ``recall`` of its nearest held-out ones. Those are rarer, and so further off, than its neighbours among all vectors.
    """
    held_out = np.arange(len(sample)) % 5 == 4
    known, unknown = sample[~held_out], sample[held_out]
    k = min(NEIGHBOURS, len(known) - 1)
    neighbours = nearest_in(known, k)
    part = graph_parts(neighbours, known, parts)
    shares = np.stack([np.bincount(part[near], minlength=parts) for near in neighbours]).astype(np.float32) / k
    router = Router(trained(known, shares), parts)
    if len(unknown) < 2:
        return router
    chances = router.chances(unknown)
    place = np.argsort(np.argsort(-chances, axis=1), axis=1)               # how many parts are tried before each
    needed = np.take_along_axis(place, chances.argmax(axis=1)[nearest_in(unknown, min(5, len(unknown) - 1))], axis=1)
    found = np.cumsum(np.bincount(needed.ravel(), minlength=parts)) / needed.size
    return Router(router.weights, int(np.searchsorted(found, recall)) + 1)
