"""Score documents by masked pseudo-likelihood: how well each word fits the words on both sides.

A small network sees the two words before and the two after a place, and predicts the word that
stands there. A document's score is the sum of the log-probabilities of all its words.

The network predicts a word in steps, and each depends on the neighbours. First comes its class:
words in order of frequency are cut into classes that occur equally often. Then the class is halved
until one word is left. At each fork the network shifts the odds that the exact word counts give, so
the probabilities of all words add up to one however large the vocabulary is, and the number of
steps grows with its logarithm only.

Frequent words and forks have vectors of their own, and the others share some by hash. Counts and
weights come from all documents. In each round every task goes through its share of the documents
with the same starting weights, and Spark averages what the tasks have learned. The word counts
stay in Spark; only the network and how many words have each count reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeline.llm.columns import mix
from surgeline.llm.word_ranks import Frequencies, cut_chunks, look_up, rank_words, unpacked

CLASSES = 64
HIDDEN = 24
SIDES = (-2, -1, 1, 2)
SEEN = 1 << 13  # vectors of neighbours, for each side; number 0 stands for the edge of a document
FORKS = 1 << 14
ROUNDS = 2
BATCH_WORDS = 4096
GROUP_WORDS = 512  # whose forks' vectors fit into the CPU cache
RATE = 0.5
VECTOR_RATE = 0.1
#: Parts in which the weights are averaged.
PARTS = 256
#: Where the pairs of numbers of each vector lie.
_SLOTS = np.arange(max(SEEN, FORKS) * HIDDEN // 2).reshape(-1, HIDDEN // 2)


def _vector(numbers: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` vectors belongs to each number: low ones have their own, others share the upper half."""
    half = size // 2
    shared = half + (mix(numbers.astype(np.uint64)) % np.uint64(half)).astype(np.int64)
    return np.where(numbers < half, numbers, shared).astype(np.int16)


def _scale(rows: np.ndarray) -> np.ndarray:
    """For each of ``rows``, which may repeat, one divided by the square root of how often it occurs."""
    return (1 / np.sqrt(np.maximum(np.bincount(rows), 1), dtype=np.float32)).take(rows)


def _add_rows(table: np.ndarray, rows: np.ndarray, steps: np.ndarray) -> None:
    """Add ``steps`` to rows of a table, which may repeat.

    NumPy is much faster at this in one dimension. Two neighbouring numbers go as one complex number, which halves the places to find.
    """
    np.add.at(table.reshape(-1).view(np.complex64), _SLOTS.take(rows, 0).ravel(), steps.reshape(-1).view(np.complex64))


@dataclass
class Places:
    """Words to predict, those with fewer forks first: neighbours' vectors by side, own class, and the forks on the way to each word."""

    order: np.ndarray  # where each word stands among those of the text
    near: np.ndarray
    target: np.ndarray
    counts: np.ndarray  # forks of each word
    fork: np.ndarray
    upper: np.ndarray  # whether the word lies in the upper half
    odds: np.ndarray  # log-odds of the upper half by the word counts

    def groups(self) -> Iterator[tuple[slice, slice, int]]:
        """Up to ``GROUP_WORDS`` words with equally many forks, their forks, and how many each has; words without forks are left out."""
        edges, at = np.searchsorted(self.counts, np.arange(1, self.counts[-1] + 2)).tolist(), 0
        for n, (first, end) in enumerate(zip(edges[:-1], edges[1:], strict=True), 1):
            for here in range(first, end, GROUP_WORDS):
                size = min(GROUP_WORDS, end - here)
                yield slice(here, here + size), slice(at, at := at + n * size), n


class Classes:
    """Ranks cut into classes of about equal occurrence, and the forks inside them."""

    def __init__(self, frequencies: Frequencies):
        self.frequencies = frequencies
        cuts = np.interp(np.linspace(0, frequencies.before[-1], CLASSES + 1), frequencies.before, frequencies.ranks)
        self.edges = np.unique(np.rint(cuts).astype(np.int64))

    def sizes(self) -> np.ndarray:
        """Occurrences of each class."""
        sizes = np.zeros(CLASSES)
        sizes[: len(self.edges) - 1] = self.frequencies.occurrences(self.edges[:-1], self.edges[1:])
        return sizes

    def forks(self, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
        """The class of each of the ascending ``ranks``; where its forks start and how many it has; and the forks, halves and odds."""
        own = np.searchsorted(self.edges, ranks, "right") - 1
        low, high, live, found = self.edges[own], self.edges[own + 1], np.arange(len(ranks)), []
        counts = np.zeros(len(ranks), np.int64)
        below, above = self.frequencies.preceding(low), self.frequencies.preceding(high)
        while True:
            open_ = high - low > 1
            live, low, high, below, above = (x[open_] for x in (live, low, high, below, above))
            if not len(live):
                break
            middle = (low + high) // 2
            upper, between = ranks[live] >= middle, self.frequencies.preceding(middle)
            found.append((live, _vector(middle, FORKS), upper, np.log((above - between) / (between - below)).astype(np.float32)))
            counts[live] += 1
            low, high = np.where(upper, middle, low), np.where(upper, high, middle)
            below, above = np.where(upper, between, below), np.where(upper, above, between)
        starts, total = np.cumsum(counts) - counts, int(counts.sum())
        forks = np.zeros(total, np.int16), np.zeros(total, bool), np.zeros(total, np.float32)
        for depth, (live, *values) in enumerate(found):
            at = starts[live] + depth
            for held, value in zip(forks, values, strict=True):
                held[at] = value
        return own, starts, counts, *forks


class Network:
    """One hidden layer over the vectors of the neighbours; all weights lie in one vector."""

    shapes = ((len(SIDES), SEEN, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,), (FORKS, HIDDEN))
    size = sum(int(np.prod(s)) for s in shapes)

    def __init__(self, weights: np.ndarray):
        self.weights, self.parts, at = weights.astype(np.float32), [], 0
        for shape in self.shapes:
            n = int(np.prod(shape))
            self.parts.append(self.weights[at : at + n].reshape(shape))
            at += n

    @classmethod
    def fresh(cls, class_sizes: np.ndarray) -> Network:
        """Random weights whose first guess is the frequency of each word."""
        net = cls(np.random.default_rng(5).normal(0, 0.1, cls.size))
        net.parts[1][:] = 0
        net.parts[3][:] = np.log(np.maximum(class_sizes, 1e-9) / max(class_sizes.sum(), 1))
        net.parts[4][:] = 0
        return net

    def forward(self, at: Places) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values of each place, and log-odds of its classes, by class, against the likeliest."""
        first, shift, second, bias, _ = self.parts
        hidden = first[0].take(at.near[0], 0)
        for k in range(1, len(SIDES)):
            hidden += first[k].take(at.near[k], 0)
        hidden += shift
        np.tanh(hidden, out=hidden)
        out = second.T @ hidden.T
        out += bias[:, None]
        out -= out.max(0)
        return hidden, out

    def turns(self, at: Places, hidden: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray, np.ndarray]]:
        """For each group of words, and their forks: the forks' vectors, and their log-odds of the upper half."""
        for words, turns, n in at.groups():
            vectors = self.parts[4].take(at.fork[turns], 0).reshape(-1, n, HIDDEN)
            yield words, turns, vectors, at.odds[turns].reshape(-1, n) + np.einsum("wfh,wh->wf", vectors, hidden[words])

    def scores(self, at: Places) -> np.ndarray:
        """The log-probability of each word, in the order of the text."""
        hidden, out = self.forward(at)
        own = out[at.target, np.arange(len(at.target))].astype(float)
        own -= np.log(np.exp(out, out=out).sum(0))
        for words, turns, _, odds in self.turns(at, hidden):
            own[words] -= np.logaddexp(0, np.where(at.upper[turns].reshape(odds.shape), -odds, odds)).sum(1, dtype=float)
        scores = np.empty(len(own))
        scores[at.order] = own
        return scores

    def learn(self, at: Places) -> None:
        """One step of gradient descent on the log-probability of the words."""
        hidden, error = self.forward(at)
        first, shift, second, bias, forks = self.parts
        np.exp(error, out=error)
        error /= error.sum(0)
        error[at.target, np.arange(len(at.target))] -= 1
        back, steps = error.T @ second.T, -VECTOR_RATE * _scale(at.fork)
        for words, turns, vectors, odds in self.turns(at, hidden):
            missed = 1 / (1 + np.exp(-odds)) - at.upper[turns].reshape(odds.shape)
            back[words] += np.einsum("wf,wfh->wh", missed, vectors)
            steps[turns] *= missed.ravel()
        for words, turns, n in at.groups():
            _add_rows(forks, at.fork[turns], np.einsum("wf,wh->wfh", steps[turns].reshape(-1, n), hidden[words]))
        back *= 1 - hidden * hidden
        rate = RATE / max(len(at.target), BATCH_WORDS)
        second -= rate * (error @ hidden).T
        bias -= rate * error.sum(1)
        shift -= rate * back.sum(0)
        back *= -VECTOR_RATE
        for table, near in zip(first, at.near, strict=True):
            _add_rows(table, near, back * _scale(near)[:, None])


def _places(sizes: np.ndarray, places: np.ndarray, ranks: np.ndarray, classes: Classes) -> Iterator[Places]:
    """All words of a chunk, ``BATCH_WORDS`` at a time."""
    order = np.argsort(ranks)
    ranks, number = ranks[order], np.empty(len(ranks), np.int64)
    number[order] = np.arange(len(ranks))
    places = number[places]
    own, starts, counts, fork, upper, odds = classes.forks(ranks)
    depths = counts.astype(np.int16)
    gap = max(SIDES)
    # Documents are set apart by edges, so that no word sees another document's words.
    spot = np.arange(len(places)) + gap * (1 + np.repeat(np.arange(len(sizes)), sizes))
    line = np.zeros(len(places) + gap * (len(sizes) + 1), np.int16)
    line[spot] = _vector(ranks + 1, SEEN)[places]
    for at in range(0, len(places), BATCH_WORDS):
        word = places[at : at + BATCH_WORDS]
        order = np.argsort(depths[word], kind="stable")
        here, word = spot[at : at + BATCH_WORDS][order], word[order]
        n = counts[word]
        turns = np.repeat(starts[word] - np.cumsum(n) + n, n) + np.arange(n.sum())
        yield Places(order, np.stack([line[here + k] for k in SIDES]), own[word], n, fork[turns], upper[turns], odds[turns])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, numbers of words, words' places and ranks of each chunk."""
    for batch in batches:
        for i in range(batch.num_rows):
            ids, sizes, ranks = (batch.column(c)[i].values for c in ("ids", "sizes", "ranks"))
            sizes = sizes.to_numpy()
            yield ids, sizes, unpacked(batch.column("places")[i].as_py(), int(sizes.sum())), ranks.to_numpy()


def _learn_batches(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, weights = model.value
        net, seen = Network(weights.copy()), 0
        for _, *chunk in _rows(batches):
            for at in _places(*chunk, classes):
                net.learn(at)
                seen += len(at.target)
        if seen:
            parts = np.array_split(net.weights, PARTS)
            columns = [pa.array(range(PARTS), pa.int32()), pa.array([float(seen)] * PARTS), pa.array(parts, pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "words", "weights"])

    return run


def _mean(learned: pa.Table) -> pa.Table:
    """The mean of one part of the weights, by the words that each task has seen."""
    words = learned["words"].to_numpy()
    weights = learned["weights"].combine_chunks().flatten().to_numpy().reshape(len(words), -1)
    mean = (words / words.sum()) @ weights
    return pa.table({"part": learned["part"][:1], "weights": pa.array([mean.astype(np.float32)], pa.list_(pa.float32()))})


@dataclass
class Model:
    """The words' ranks as a table, their classes, and the network's weights."""

    table: DataFrame
    classes: Classes
    weights: np.ndarray


def _train(chunks: DataFrame, rounds: int) -> tuple[Model, DataFrame]:
    """The model, and the chunks with ranks."""
    table, frequencies = rank_words(chunks)
    ranked, classes = look_up(chunks, table, frequencies.unseen), Classes(frequencies)
    weights = Network.fresh(classes.sizes()).weights
    for _ in range(rounds):
        shared = chunks.sparkSession.sparkContext.broadcast((classes, weights))
        learned = ranked.mapInArrow(_learn_batches(shared), "part int, words double, weights array<float>")
        mean = learned.groupBy("part").applyInArrow(_mean, "part int, weights array<float>").toArrow().sort_by("part")
        if mean.num_rows:
            weights = mean["weights"].combine_chunks().flatten().to_numpy()
    return Model(table, classes, weights), ranked


def train(docs: DataFrame, rounds: int = ROUNDS) -> Model:
    """A model of all documents."""
    return _train(cut_chunks(docs), rounds)[0]


def _score_batches(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, weights = model.value
        net = Network(weights)
        for ids, sizes, *words in _rows(batches):
            scores = np.concatenate([[0.0], *(net.scores(at) for at in _places(sizes, *words, classes))])
            sums = np.diff(np.cumsum(scores)[np.concatenate(([0], np.cumsum(sizes)))])
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes.astype(np.int64)), pa.array(sums)], ["doc_id", "n_words", "log_likelihood"])

    return run


def score_documents(docs: DataFrame, model: Model | None = None) -> DataFrame:
    """doc_id, n_words, log_likelihood (sum over all words) and mean_log_likelihood (null without words).

    Trains on ``docs`` unless a model from ``train`` is given. A null text has no words.
    """
    chunks = cut_chunks(docs)
    if model is None:
        model, ranked = _train(chunks, ROUNDS)
    else:
        ranked = look_up(chunks, model.table, model.classes.frequencies.unseen)
    shared = docs.sparkSession.sparkContext.broadcast((model.classes, model.weights))
    scored = ranked.mapInArrow(_score_batches(shared), "doc_id long, n_words long, log_likelihood double")
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
