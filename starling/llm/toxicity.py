"""Toxic documents by a bidirectional gated recurrent network with attention pooling.

A text is read in overlapping windows of words. Each word enters as learned vectors of the whole word and
of all its character sequences, so unseen forms and compounds of a known stem still count. Long words, and clauses
in scripts without spaces, take several places in a row. Two gated recurrent layers read the
window from either end, attention weighs its words, and the document takes its worst window's score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.common import labelled_sample, remainder_of_id, utf8

WINDOW, STEP = 40, 20
WIDTH, HIDDEN = 8, 8
PLACE_BYTES = 8  # of a word that one place in a window stands for
INPUTS = PLACE_BYTES + 2
TOXIC_FROM = 0.7
# The labelled documents that are learned from: at most so many of each label, and of longer ones a part of so many bytes.
SAMPLE_PER_CLASS, SAMPLE_BYTES = 1500, 8000
HELD_OUT_OF, HELD_OUT = 3, 1
LEAST_PASSES, LEAST_UPDATES, BATCH, RATE = 8, 240, 128, 0.02
LEAST_DOCUMENTS = 3  # in which an input must occur to be learned
BLOCK = 2048  # windows scored at once
BUCKET_BITS = 20

_LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_inputs(text: bytes) -> np.ndarray:
    """(``INPUTS``, places) codes, 0 for none: the whole word and its first four bytes, both at its first place only, and
    the four bytes from each of the place's ``PLACE_BYTES`` bytes on."""
    data = np.frombuffer(b" " + text.translate(_LETTERS) + b" " * 17, np.uint8)
    inside = data[:-16] != 0x20
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    places = -(-lengths // PLACE_BYTES)
    firsts = np.cumsum(places) - places
    number = np.arange(places.sum()) - np.repeat(firsts, places)
    at, left = np.repeat(starts, places) + PLACE_BYTES * number, np.repeat(lengths, places) - PLACE_BYTES * number
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    own = eights[at] & masks[np.minimum(left, 8)]
    mixed = (own + number.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)) * _MIX
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = np.zeros((INPUTS, len(at)), np.uint64)
    codes[0, firsts] = (np.add.reduceat(mixed, firsts) + lengths.astype(np.uint64)) | np.uint64(1 << 63)
    codes[1, firsts] = (own[firsts] & masks[4]) | np.uint64(1 << 32)
    for place in range(PLACE_BYTES):
        codes[place + 2] = np.where(left >= place + 4, (eights[at + place] & masks[4]) | np.uint64(1 << 33), np.uint64(0))
    return codes[:, (number == 0) | (left >= 4)]  # sequences that reach into a shorter rest began at the place before


def window_starts(words: int) -> np.ndarray:
    """First words of the windows that together hold all ``words``; one window for an empty text."""
    return np.arange(0, max(1, words - WINDOW + STEP), STEP)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class Network:
    """Weights; ``known`` lists the input codes in order of their vectors, the first of which stands for all others."""
    known: np.ndarray
    vectors: np.ndarray
    enter: np.ndarray    # (2, 3 * HIDDEN, WIDTH): input to update, reset and new state, for each direction
    repeat: np.ndarray   # (2, 3 * HIDDEN, HIDDEN)
    shift: np.ndarray    # (2, 3 * HIDDEN, 1)
    notice: np.ndarray   # (2 * HIDDEN,): attention
    judge: np.ndarray    # (2 * HIDDEN,)
    base: np.ndarray     # (1,)

    @classmethod
    def fresh(cls, known: np.ndarray, share: float) -> Network:
        draw = np.random.default_rng(7)
        new = lambda *shape: (draw.standard_normal(shape) * 0.4).astype(np.float32)
        return cls(known, np.zeros((len(known), WIDTH), np.float32), new(2, 3 * HIDDEN, WIDTH), new(2, 3 * HIDDEN, HIDDEN),
                   np.zeros((2, 3 * HIDDEN, 1), np.float32), new(2 * HIDDEN), new(2 * HIDDEN),
                   np.array([np.log(share / (1 - share))], np.float32))

    def places(self, codes: np.ndarray) -> np.ndarray:
        """Rows of ``vectors`` for input codes; 0 for inputs that were not learned."""
        bucket = lambda c: (c * _MIX >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        if not hasattr(self, "_table"):
            own = bucket(self.known)
            order = np.argsort(own, kind="stable").astype(np.int32)
            shared = own[order[1:]] == own[order[:-1]]
            self._table, self._next = np.zeros(1 << BUCKET_BITS, np.int32), np.zeros(len(order), np.int32)
            firsts = order[np.r_[True, ~shared]]
            self._table[own[firsts]] = firsts
            self._next[order[:-1][shared]] = order[1:][shared]  # the next code of the same bucket
        found = self._table[bucket(codes)]
        wrong = self.known[found] != codes
        more = np.nonzero(wrong & (self._next[found] > 0))
        while len(more[0]):
            found[more] = self._next[found[more]]
            wrong[more] = self.known[found[more]] != codes[more]
            go_on = wrong[more] & (self._next[found[more]] > 0)
            more = tuple(m[go_on] for m in more)
        found[wrong] = 0
        return found

    def forward(self, words: np.ndarray, real: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The windows' log-odds from ``words`` (WINDOW, WIDTH, windows); ``real`` (WINDOW, windows) marks where words are."""
        state = np.zeros((2, HIDDEN, real.shape[1]), np.float32)
        joined = np.empty((WINDOW, 2 * HIDDEN, real.shape[1]), np.float32)
        for t in range(WINDOW):
            for way, place in ((0, t), (1, WINDOW - 1 - t)):
                entered, repeated = self.enter[way] @ words[place], self.repeat[way] @ state[way]
                entered += self.shift[way]
                gates = entered[:2 * HIDDEN] + repeated[:2 * HIDDEN]
                gates *= 0.5  # the logistic function, by way of the faster tanh
                np.tanh(gates, gates)
                gates *= 0.5
                gates += 0.5
                update, reset = gates[:HIDDEN], gates[HIDDEN:]
                new = reset * repeated[2 * HIDDEN:]
                new += entered[2 * HIDDEN:]
                np.tanh(new, new)
                if keep is not None:
                    keep.append((state[way].copy(), update, reset, new, repeated[2 * HIDDEN:]))
                state[way] -= new
                state[way] *= update
                state[way] += new
                joined[place, way * HIDDEN:(way + 1) * HIDDEN] = state[way]
        weight = np.exp(np.clip(self.notice @ joined, -30, 30)) * real
        weight /= np.maximum(weight.sum(0), 1e-30)
        pooled = np.zeros(joined.shape[1:], np.float32)
        for t in range(WINDOW):
            pooled += weight[t] * joined[t]
        if keep is not None:
            keep.append((joined, weight, pooled))
        return self.judge @ pooled + self.base[0]

    def gradients(self, error: np.ndarray, words: np.ndarray, keep: list) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients by weight and for ``words``, from the log-odds' errors and what ``forward`` kept."""
        joined, weight, pooled = keep.pop()
        grads = {"judge": pooled @ error, "base": error.sum(keepdims=True)}
        d_pooled = self.judge[:, None] * error
        d_score = weight * ((d_pooled * joined).sum(1) - (d_pooled * pooled).sum(0))
        grads["notice"] = (d_score[:, None] * joined).sum((0, 2))
        d_joined = weight[:, None] * d_pooled + d_score[:, None] * self.notice[:, None]
        grads |= {k: np.zeros_like(getattr(self, k)) for k in ("enter", "repeat", "shift")}
        d_words, carried = np.zeros_like(words), np.zeros((2, HIDDEN, len(error)), np.float32)
        for t in reversed(range(WINDOW)):
            for way, place in ((1, WINDOW - 1 - t), (0, t)):
                state, update, reset, new, repeated = keep.pop()
                d_state = d_joined[place, way * HIDDEN:(way + 1) * HIDDEN] + carried[way]
                d_new = d_state * (1 - update) * (1 - new * new)
                d_gates = np.concatenate([d_state * (state - new) * update * (1 - update), d_new * repeated * reset * (1 - reset)])
                d_entered, d_repeated = np.concatenate([d_gates, d_new]), np.concatenate([d_gates, d_new * reset])
                grads["enter"][way] += d_entered @ words[place].T
                grads["repeat"][way] += d_repeated @ state.T
                grads["shift"][way] += d_entered.sum(1, keepdims=True)
                d_words[place] += self.enter[way].T @ d_entered
                carried[way] = d_state * update + self.repeat[way].T @ d_repeated
        return grads, d_words

    def window_odds(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of all windows of texts given as their words' ``places``, and each text's first window."""
        # an unlearned word is the same as no word, so texts lie apart by one window of them
        gap, pad = np.zeros((INPUTS, WINDOW), np.int32), np.zeros(WINDOW, bool)
        starts = [window_starts(t.shape[1]) for t in texts]
        begins = np.cumsum([0, *(t.shape[1] + WINDOW for t in texts[:-1])])
        at = np.concatenate(starts) + np.repeat(begins, [len(s) for s in starts])
        real = np.concatenate([part for t in texts for part in (np.ones(t.shape[1], bool), pad)])
        words = np.concatenate([part for t in texts for part in (t, gap)], axis=1)
        odds = np.empty(len(at), np.float32)
        for i in range(0, len(at), BLOCK):
            first, last = at[i], at[min(i + BLOCK, len(at)) - 1] + WINDOW
            seen = at[i:i + BLOCK] - first + np.arange(WINDOW)[:, None]
            vectors = self.vectors[words[:, first:last]].sum(0)
            odds[i:i + BLOCK] = self.forward(np.ascontiguousarray(vectors[seen].transpose(0, 2, 1)), real[first:last][seen])
        return odds, np.cumsum([0, *(len(s) for s in starts[:-1])])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Each text's highest window score, 0 to 1."""
        out = [np.zeros(0, np.float32)]
        for group in grouped((self.places(word_inputs(t)) for t in texts), BLOCK * STEP):
            odds, firsts = self.window_odds(group)
            out.append(np.maximum.reduceat(odds, firsts))
        return _sigmoid(np.clip(np.concatenate(out), -30, 30))


def grouped(texts: Iterable[np.ndarray], words: int) -> Iterator[list[np.ndarray]]:
    """Texts in groups of at least ``words`` words each, the last one aside: long arrays in bounded memory."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += text.shape[1]
        if size >= words:
            yield group
            group, size = [], 0
    if group:
        yield group


def train(texts: list[bytes], labels: np.ndarray) -> Network:
    """A network from texts and their labels, 0 or 1.

    The labels tell of documents, not of windows. At first each window has its document's label; in later passes
    a document is represented by its highest window, beside one window drawn at random from a clean one.
    """
    each = [np.unique(word_inputs(t)) for t in texts]
    values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *each]), return_counts=True)
    known = np.concatenate([[np.uint64(0)], values[(counts >= LEAST_DOCUMENTS) & (values > 0)]])
    share = (labels.sum() + 1) / (len(labels) + 2)
    net = Network.fresh(known, float(share))
    if not 0 < labels.sum() < len(labels):
        return net
    places, draw = [net.places(word_inputs(t)) for t in texts], np.random.default_rng(11)
    starts = [window_starts(p.shape[1]) for p in places]
    trained = ("vectors", "enter", "repeat", "shift", "notice", "judge", "base")
    memory = {k: np.zeros_like(getattr(net, k)) for k in trained}
    passes = max(LEAST_PASSES, LEAST_UPDATES * BATCH // len(texts))
    for turn in range(passes):
        chosen = [{int(draw.integers(len(start)))} if 4 * turn < passes or not label else set() for start, label in zip(starts, labels)]
        if 4 * turn >= passes:
            highest = (int(part.argmax()) for group in grouped(places, BLOCK * STEP)
                       for odds, firsts in [net.window_odds(group)] for part in np.split(odds, firsts[1:]))
            for picked, window in zip(chosen, highest):
                picked.add(window)
        rows = [(i, starts[i][window]) for i, picked in enumerate(chosen) for window in picked]
        draw.shuffle(rows)
        for first in range(0, len(rows), BATCH):
            part = rows[first:first + BATCH]
            inputs, real = np.zeros((INPUTS, WINDOW, len(part)), np.int64), np.zeros((WINDOW, len(part)), bool)
            for j, (i, start) in enumerate(part):
                here = places[i][:, start:start + WINDOW]
                inputs[:, :here.shape[1], j], real[:here.shape[1], j] = here, True
            truth, keep = np.array([labels[i] for i, _ in part], np.float32), []
            words = np.ascontiguousarray(net.vectors[inputs].sum(0).transpose(0, 2, 1))
            odds = net.forward(words, real, keep)
            grads, d_words = net.gradients((_sigmoid(odds) - truth) / len(part), words, keep)
            grads["vectors"] = np.stack([np.bincount(inputs.ravel(), np.tile(d_words[:, k].ravel(), INPUTS), len(known))
                                         for k in range(WIDTH)], 1).astype(np.float32)
            grads["vectors"][0] = 0
            for k in trained:
                memory[k] = 0.95 * memory[k] + 0.05 * grads[k] ** 2
                getattr(net, k)[...] -= RATE * np.clip(grads[k] / (np.sqrt(memory[k]) + 1e-4), -3, 3)
    return net


def toxicity_model(documents: DataFrame, labels: DataFrame) -> Network:
    """A network trained on a bounded sample of the labelled documents that are not held out.

    Of a text over ``SAMPLE_BYTES`` it sees a part of that size, at a place that follows from a hash of the id.
    """
    rows = labelled_sample(documents, labels, "toxic", HELD_OUT_OF, HELD_OUT, SAMPLE_PER_CLASS)
    beyond = F.greatest(F.octet_length("text") - SAMPLE_BYTES, F.lit(0))
    start = (F.pmod(F.xxhash64("doc_id", F.lit("part")), beyond + 1) + 1).cast("int")
    rows = rows.withColumn("text", F.substring(utf8("text"), start, F.lit(SAMPLE_BYTES))).orderBy(F.xxhash64("doc_id"), "doc_id").toPandas()
    return train([bytes(t) for t in rows["text"]], rows["label"].to_numpy())


def toxicity_score(spark: SparkSession, model: Network, text: str = "text") -> Column:
    """Score from 0 to 1 of a text column; NULL counts as empty."""
    shared = spark.sparkContext.broadcast(model)  # at most the inputs of the bounded sample

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(list(texts)).astype(float))
    return score(utf8(text))


def without_toxic(documents: DataFrame, model: Network, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``documents`` without those that score ``toxic_from`` or more."""
    return documents.where(toxicity_score(documents.sparkSession, model) < toxic_from)


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every row of ``documents``, and whether its label was held out of training.

    NULL and empty texts get the score of an empty window. Without labels of both kinds all texts get the share
    of toxic labels. Repeated rows stay and get equal scores.
    """
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    model = toxicity_model(documents, spark.read.parquet(f"{source_dir}/labels.parquet"))
    scored = documents.select("doc_id", (remainder_of_id(HELD_OUT_OF) == HELD_OUT).alias("held_out"),
                              toxicity_score(spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
