"""A small causal self-attention language model over subword ids, in numpy.

One attention head over a context window gives a vector for each place. The next
id is reached from it by a hierarchical softmax: ids are the leaves of a binary tree
(a Huffman tree, so frequent ids are near the root), and at each node on the way the
vector decides between two sides. So the context decides on every single id, at a cost
of about ten decisions, and all probabilities of a place add up to one. Before any
training the probabilities are those of the ids' counts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

#: Width of the vectors, ids in a window, and ids that a window shares with the one before.
WIDTH, WINDOW, OVERLAP = 8, 32, 8
#: How far training steps go.
RATE = 0.1
#: Nodes at the top of the tree. Most decisions fall there, so they are computed for all ids at once, on the way or not.
TOP = 16
#: Larger exponents count as this one.
LARGEST = np.float32(60)
DISTANCE = np.arange(OVERLAP, WINDOW)[:, None] - np.arange(WINDOW)


class Tree(NamedTuple):
    """The way to id ``i``: ``lengths[i]`` entries of ``nodes`` and ``sides`` (1 or -1) from ``first[i]`` on, and
    above those the last nodes of all, where ``top[i]`` holds the side at each (0 if it isn't on the way)."""

    first: np.ndarray
    lengths: np.ndarray
    nodes: np.ndarray
    sides: np.ndarray
    top: np.ndarray


class Model(NamedTuple):
    """``vectors`` holds for each id its query, key, value and own vector side by side; ``near`` a weight for each
    distance; ``output`` for each node of the tree a vector and, last, a bias."""

    vectors: np.ndarray
    near: np.ndarray
    output: np.ndarray
    tree: Tree


def windows(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Windows over texts of so many ids, one after the other: places, which of them hold an id of the text
    with one to predict after it, and which of those predictions count.

    A window starts ``OVERLAP`` ids before the first that it predicts for the result,
    so every id but the first of a text is predicted once, with some context.
    """
    steps = WINDOW - OVERLAP
    starts = np.cumsum(lengths) - lengths
    count = -(-np.maximum(lengths - 1, 0) // steps)
    text = np.repeat(np.arange(len(lengths)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    for at in range(0, len(text), 256):
        own, k = text[at : at + 256], nth[at : at + 256]
        place = (starts[own] + k * steps - OVERLAP)[:, None] + np.arange(WINDOW)
        inside = (place >= starts[own][:, None]) & (place < (starts[own] + lengths[own] - 1)[:, None])
        yield place, inside, inside & (np.arange(WINDOW) >= OVERLAP)


def forward(model: Model, ids: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, ...]:
    """For a batch of windows: their vectors, the values seen (with a column that is 1 inside the text), and from place
    ``OVERLAP`` on the attention weights before they are divided by their sums, the sums, and the mixed values, with a 1 for the bias."""
    vectors = model.vectors.take(ids, 0)
    seen = np.empty((*ids.shape, WIDTH + 1), np.float32)
    np.multiply(vectors[:, :, 2 * WIDTH : 3 * WIDTH], inside[:, :, None], out=seen[:, :, :WIDTH])
    seen[:, :, WIDTH] = inside
    weights = vectors[:, OVERLAP:, :WIDTH] @ vectors[:, :, WIDTH : 2 * WIDTH].transpose(0, 2, 1)
    np.clip(weights, -LARGEST, LARGEST, out=weights)
    np.exp(weights, out=weights)
    weights *= np.where(DISTANCE >= 0, np.exp(np.clip(model.near, -LARGEST / 2, LARGEST / 2))[np.maximum(DISTANCE, 0)], np.float32(0))
    mixed = weights @ seen
    sums = np.where(mixed[:, :, WIDTH:] > 0, mixed[:, :, WIDTH:], np.float32(1))
    mixed /= sums
    return vectors, seen, weights, sums, mixed


def with_own(mixed: np.ndarray, vectors: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """The vectors that decisions are made on: mixed values and each id's own vector, for the places that count."""
    both = mixed.reshape(-1, WIDTH + 1).take(counted, 0)
    both[:, :WIDTH] += vectors[:, OVERLAP:, 3 * WIDTH :].reshape(-1, WIDTH).take(counted, 0)
    return both


def lower_decisions(model: Model, mixed: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """The decisions below the top of the tree: first the lowest of all ids that have any, then the next ones, and so on.

    Returns those ids' places, longest way first, how many have a first decision, a second and so on, and for
    each decision the vector it is made on, its node with its vector, its side, and how clearly it is right.
    """
    lengths = model.tree.lengths[ids]
    having = np.argsort(np.uint8(255) - lengths, kind="stable")[: np.count_nonzero(lengths)]
    sizes = len(ids) - np.cumsum(np.bincount(lengths))[:-1]
    nth = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = model.tree.first[ids[having]][nth] + np.repeat(np.arange(len(sizes)), sizes)
    nodes, sides = model.tree.nodes[at], model.tree.sides[at]
    own, output = mixed.take(having[nth], 0), model.output.take(nodes, 0)
    return having, sizes, own, nodes, output, sides, sides * np.einsum("ij,ij->i", own, output)


def add_up(parts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum over the decisions of each id, for ``parts`` in the order of ``lower_decisions``."""
    total, at = parts[: sizes[0]].copy(), sizes[0]
    for size in sizes[1:]:
        total[:size] += parts[at : at + size]
        at += size
    return total


def score(model: Model, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The log10 probability of each text, from its second id on; ``ids`` holds all texts one after the other."""
    places = np.zeros(len(ids))
    last = len(ids) - 1
    cost = lambda clear: np.log(1 + np.exp(-np.clip(clear, -LARGEST, LARGEST)))
    for place, inside, counts in windows(lengths):
        place = np.clip(place, 0, last)
        vectors, *_, mixed = forward(model, ids[place], inside)
        mixed = with_own(mixed, vectors, np.flatnonzero(counts[:, OVERLAP:]))
        following = ids[np.minimum(place[counts] + 1, last)]
        sides = model.tree.top.take(following, 0).astype(np.float32)
        top = cost(sides * (mixed @ model.output[len(model.output) - sides.shape[1] :].T))
        costs = np.einsum("ij,ij->i", top, np.abs(sides)).astype(np.float64)
        having, sizes, *_, clear = lower_decisions(model, mixed, following)
        if len(having):
            costs[having] += add_up(cost(clear), sizes)
        places[place[counts]] = -costs
    starts = np.cumsum(lengths) - lengths
    return np.add.reduceat(places, starts) / np.log(10) if len(lengths) else places


def untrained(counts: np.ndarray) -> Model:
    """A model of two ids or more that gives each its share of the counts, each one higher, in any context."""
    n = len(counts)
    heap = [(c + 1, i) for i, c in enumerate(counts.tolist())]
    heapq.heapify(heap)
    above, side, bias = np.zeros(2 * n - 1, np.int64), np.zeros(2 * n - 1, np.float32), np.zeros(n - 1)
    for node in range(n - 1):
        (less, a), (more, b) = heapq.heappop(heap), heapq.heappop(heap)
        above[[a, b]], side[[a, b]], bias[node] = node, (-1, 1), np.log(more / less)
        heapq.heappush(heap, (less + more, n + node))
    ids, at, ways = np.arange(n), np.arange(n), []
    while len(ids):
        ways.append((ids, above[at], side[at]))
        going = above[at] < n - 2  # the last node is the root
        ids, at = ids[going], above[at][going] + n
    owner, nodes, sides = (np.concatenate(x) for x in zip(*ways))
    top = np.zeros((n, min(TOP, n - 1)), np.int8)
    lower = nodes < n - 1 - top.shape[1]
    top[owner[~lower], nodes[~lower] - (n - 1 - top.shape[1])] = sides[~lower]
    owner, nodes, sides = owner[lower], nodes[lower], sides[lower]
    order = np.argsort(owner, kind="stable")
    lengths = np.bincount(owner, minlength=n).astype(np.uint8)  # counts would have to add up to far more than 2 ** 64 for longer ways
    vectors = 0.3 * np.random.default_rng(17).standard_normal((n, 4 * WIDTH))
    output = np.column_stack([np.zeros((n - 1, WIDTH)), bias])
    return Model(vectors.astype(np.float32), np.zeros(WINDOW, np.float32), output.astype(np.float32), Tree(np.cumsum(lengths, dtype=np.int64) - lengths, lengths, nodes[order], sides[order], top))


class Learner:
    """Trains a copy of a model by gradient descent (Adagrad); ``squares`` tells how much each number has been moved."""

    def __init__(self, model: Model) -> None:
        self.model = Model(*[x.copy() for x in model[:3]], model.tree)
        self.squares = [np.zeros_like(x) for x in model[:3]]

    def move(self, part: int, rows: np.ndarray | slice, slope: np.ndarray) -> None:
        """Follow the slopes of different rows."""
        squares = self.squares[part][rows] + slope * slope
        self.squares[part][rows] = squares
        slope = slope * np.float32(RATE)
        slope /= np.sqrt(1 + squares)
        self.model[part][rows] -= slope

    def move_sums(self, part: int, rows: np.ndarray, slopes: np.ndarray) -> None:
        """Follow the sum of the slopes of each row."""
        order = np.argsort(rows.astype(np.uint16) if len(self.squares[part]) <= 1 << 16 else rows, kind="stable")
        rows = rows[order]
        cuts = np.flatnonzero(np.diff(rows, prepend=-1))
        slopes = slopes.take(order, 0)
        if slopes.shape[1] % 2 == 0:
            slopes = slopes.view(np.complex64)  # adds two numbers at once
        self.move(part, rows[cuts], np.add.reduceat(slopes, cuts).view(np.float32))

    @np.errstate(over="ignore")  # a decision that is this clear has no slope
    def learn(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Go once over texts given like those of ``score``."""
        last = len(ids) - 1
        tree, output = self.model.tree, self.model.output
        top = slice(len(output) - tree.top.shape[1], len(output))
        for place, inside, counts in windows(lengths):
            place = np.clip(place, 0, last)
            own, counted = ids[place], np.flatnonzero(counts[:, OVERLAP:])
            vectors, seen, weights, sums, attended = forward(self.model, own, inside)
            mixed = with_own(attended, vectors, counted)
            following = ids[np.minimum(place[counts] + 1, last)]

            sides = tree.top.take(following, 0).astype(np.float32)
            slope = sides * (mixed @ output[top].T)
            np.exp(slope, out=slope)
            slope += 1
            np.divide(sides, slope, out=slope)
            to_counted = slope @ -output[top]
            to_top = -(slope.T @ mixed)
            having, sizes, made_on, nodes, vector, sides, clear = lower_decisions(self.model, mixed, following)
            if len(having):
                slope = (-sides / (1 + np.exp(clear)))[:, None]
                vector *= slope
                to_counted[having] += add_up(vector, sizes)
                made_on *= slope
                self.move_sums(2, nodes, made_on)
            self.move(2, top, to_top)

            to_mixed = np.zeros_like(attended)
            to_mixed.reshape(-1, WIDTH + 1)[counted] = to_counted
            to_vectors = np.zeros_like(vectors)
            to_vectors[:, OVERLAP:, 3 * WIDTH :] = to_mixed[:, :, :WIDTH]
            to_mixed[:, :, WIDTH] = -np.einsum("ijk,ijk->ij", to_mixed[:, :, :WIDTH], attended[:, :, :WIDTH])
            to_mixed /= sums
            to_vectors[:, :, 2 * WIDTH : 3 * WIDTH] = (weights.transpose(0, 2, 1) @ to_mixed[:, :, :WIDTH]) * inside[:, :, None]
            weights *= to_mixed @ seen.transpose(0, 2, 1)  # from here on the slopes of the scores
            to_vectors[:, OVERLAP:, :WIDTH] = weights @ vectors[:, :, WIDTH : 2 * WIDTH]
            to_vectors[:, :, WIDTH : 2 * WIDTH] = weights.transpose(0, 2, 1) @ vectors[:, OVERLAP:, :WIDTH]
            self.move_sums(0, own.ravel(), to_vectors.reshape(-1, 4 * WIDTH))
            self.move(1, slice(None), np.bincount(DISTANCE[DISTANCE >= 0], weights.sum(0)[DISTANCE >= 0], WINDOW).astype(np.float32))


def train(counts: np.ndarray, ids: np.ndarray, lengths: np.ndarray, passes: int = 3) -> Model:
    """A model of texts that fit in memory."""
    learner = Learner(untrained(counts))
    for _ in range(passes):
        learner.learn(ids, lengths)
    return learner.model
