"""Likelihood of documents under a hidden Markov model of their words.

The model's states emit kinds of words: each frequent word is a kind, all other words share kinds by their endings. Given its
kind, a word's chance follows its count in the corpus, so the tables that tasks need stay small while every word
counts. States are learned by Baum-Welch: tasks count expected starts, moves and kinds in their texts, and the sums give
the next model. Each text's likelihood then follows from the forward recursion, scaled at every word.
"""

from __future__ import annotations

import uuid
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.common import remainder_of_id, utf8
from starling.session import checkpointed, shared_dir

STATES = 12
ENDINGS = 1 << 11  # kinds of words that are not frequent; frequent words follow as kinds of their own
FREQUENT = (1 << 14) - ENDINGS
COMMON = 1 << 18  # most frequent words, whose counts all tasks know
END = b""  # the token after a text's last word
PRIOR = 0.1  # added to every count, and once more for all unseen words together

PIECE = 256  # tokens that training takes as one sequence
LONG = 1 << 15  # tokens from which on a text's parts are scored side by side
SHARES, SWEEPS = 4, 3  # training updates the model after each share of the texts
GROUP_TOKENS = 1 << 19  # tokens that a task follows at once

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


@dataclass
class Chain:
    """Chances of starting in a state, of moving between states, and of each kind of word (rows) in each state."""

    start: np.ndarray
    moves: np.ndarray
    kinds: np.ndarray

    @classmethod
    def untrained(cls, usual: np.ndarray, states: int, seed: int = 5) -> Chain:
        """States that rarely change and differ at random from the ``usual`` chances of kinds."""
        kinds = usual[:, None] * np.random.default_rng(seed).gamma(4, 0.25, (len(usual), states))
        moves = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), moves, kinds / kinds.sum(0))


@dataclass
class Expected:
    """What a model expects to have happened in some texts."""

    start: np.ndarray
    moves: np.ndarray
    kinds: np.ndarray

    def model(self, usual: np.ndarray, strength: float = 50.0) -> Chain:
        """The most likely model, drawn to the ``usual`` chances of kinds where a state has few words."""
        start, moves, kinds = self.start + 1, self.moves + 1, self.kinds + strength * usual[:, None]
        return Chain(start / start.sum(), moves / moves.sum(1, keepdims=True), kinds / kinds.sum(0))


def _lanes(pieces: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces side by side, longest first: their order, their codes by place, and how many reach each place."""
    lengths = np.array([len(p) for p in pieces])
    order = np.argsort(-lengths, kind="stable")
    codes = np.zeros((lengths.max(), len(pieces)), np.uint16)
    for lane, i in enumerate(order):
        codes[:lengths[i], lane] = pieces[i]
    return order, codes, np.searchsorted(-lengths[order], -np.arange(lengths.max()), "left")


def expect(chain: Chain, pieces: Sequence[np.ndarray], first: np.ndarray) -> Expected:
    """Expected counts in ``pieces`` by the forward and backward recursions.

    Pieces that are not ``first`` in their text start in any state, as often as moves lead there.
    """
    order, codes, alive = _lanes(pieces)
    states, moves = len(chain.start), chain.moves.astype(np.float32)
    later = np.linalg.matrix_power(chain.moves, 1 << 10)[0]
    seen = chain.kinds.astype(np.float32)[codes]
    before, scale = np.zeros_like(seen), np.ones(codes.shape, np.float32)
    state = np.where(first[order][:, None], chain.start, later).astype(np.float32)
    for t, n in enumerate(alive):
        state = state[:n] * seen[t, :n] if t == 0 else (state[:n] @ moves) * seen[t, :n]
        scale[t, :n] = state.sum(1)
        state = before[t, :n] = state / scale[t, :n, None]
    after, moved = np.ones((codes.shape[1], states), np.float32), np.zeros((states, states))
    belief = before  # times what follows
    for t in range(len(alive) - 1, 0, -1):
        n = alive[t]
        coming = seen[t, :n] * after[:n] / scale[t, :n, None]
        belief[t, :n] *= after[:n]
        moved += before[t - 1, :n].T @ coming
        after[:n] = coming @ moves.T
    belief[0] *= after
    inside = np.arange(codes.shape[1]) < alive[:, None]
    found, weights = codes[inside], belief[inside]
    kinds = np.stack([np.bincount(found, weights[:, k], len(chain.kinds)) for k in range(states)], 1)
    return Expected(belief[0][first[order]].sum(0).astype(float), moved * chain.moves, kinds)


def _forward(chain: Chain, pieces: Sequence[np.ndarray], starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each piece and row of ``starts``: chances of the last state, and the natural logarithm of the piece's chance."""
    order, codes, alive = _lanes(pieces)
    state = np.broadcast_to(starts, (len(pieces), *starts.shape)).copy()
    logs = np.zeros(state.shape[:2])
    for t, n in enumerate(alive):
        came = (state[:n].reshape(-1, len(chain.start)) @ chain.moves).reshape(state[:n].shape) if t else state[:n]
        now = came * chain.kinds[codes[t, :n]][:, None]
        scale = now.sum(2)
        state[:n], logs[:n] = now / scale[:, :, None], logs[:n] + np.log(scale)
    back = np.argsort(order)
    return state[back], logs[back]


def log_likelihoods(chain: Chain, texts: Sequence[np.ndarray]) -> np.ndarray:
    """Natural logarithm of each text's chance. Texts have a token at least.

    A long text is cut, and each part is followed from every state before it; joined in order, the parts give the same value.
    """
    out = np.zeros(len(texts))
    lengths = np.array([len(text) for text in texts])
    order = np.argsort(-lengths, kind="stable")
    at = long = int((lengths > LONG).sum())
    while at < len(order):  # texts of like lengths together, so few wait for the longest
        group = order[at:at + max(1, 8 * GROUP_TOKENS // int(lengths[order[at]]))]
        out[group] = _forward(chain, [texts[i] for i in group], chain.start[None])[1][:, 0]
        at += len(group)
    for i in order[:long]:
        parts = np.split(texts[i], range(LONG, len(texts[i]), LONG // 8))
        state, log = _forward(chain, parts[:1], chain.start[None])
        state, total = state[0, 0], log[0, 0]
        for at in range(1, len(parts), 1024):
            for ends, logs in zip(*_forward(chain, parts[at:at + 1024], chain.moves)):
                weights = state * np.exp(logs - logs.max())
                total += logs.max() + np.log(weights.sum())
                state = weights @ ends / weights.sum()
        out[i] = total
    return out


def ending_kind(word: bytes) -> int:
    """The kind of a word that is not frequent; ``_KIND`` is the same as an expression."""
    return zlib.crc32(word[-3:]) % ENDINGS


_KIND = f"CAST(crc32(substring(word, greatest(length(word) - 2, 1), 3)) % {ENDINGS} AS INT)"


# --- counts of words --------------------------------------------------------------------------------

def word_counts(texts: DataFrame) -> DataFrame:
    """(word, count) of all tokens in the column ``text``, the end of texts included."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(text.translate(_LOWER).split())
                if len(seen) > 1 << 20:
                    yield pd.DataFrame(seen.items(), columns=["word", "count"])
                    seen = Counter()
            seen[END] += len(batch)
        if seen:
            yield pd.DataFrame(seen.items(), columns=["word", "count"])

    return texts.select("text").mapInPandas(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


@dataclass
class Lexicon:
    """Counts of the common words, most frequent first, and sums over all words."""

    words: list[bytes]
    counts: np.ndarray
    frequent: int  # the first words are kinds of their own
    tokens: int
    distinct: int
    endings: np.ndarray  # for each kind of the other words: their tokens and how many words they are

    @classmethod
    def of(cls, counts: DataFrame, frequent: int = FREQUENT, common: int = COMMON) -> tuple[Lexicon, DataFrame]:
        """The lexicon of a table of word counts, and the table's rows of words that are not common."""
        tokens, distinct = counts.agg(F.sum("count"), F.count("*")).first()
        first = counts.orderBy(F.col("count").desc(), "word").limit(common).toArrow()
        words, numbers = [bytes(w) for w in first["word"].to_pylist()], np.asarray(first["count"], float)

        def after(n: int) -> Column:
            """All words but the first ``n``."""
            if not n:
                return F.lit(True)
            count, word = int(numbers[n - 1]), F.lit(bytearray(words[n - 1]))
            return (F.col("count") < count) | ((F.col("count") == count) & (F.col("word") > word))

        endings, own = np.zeros((2, ENDINGS)), min(frequent, len(words))
        for kind, total, n in counts.where(after(own)).groupBy(F.expr(_KIND)).agg(F.sum("count"), F.count("*")).collect():  # a row for each kind
            endings[:, kind] = total, n
        return cls(words, numbers, own, tokens or 0, distinct, endings), counts.where(after(len(words)))

    @property
    def usual(self) -> np.ndarray:
        """The chance of each kind in the whole corpus."""
        counts = np.concatenate([self.endings[0], self.counts[:self.frequent]]) + PRIOR
        return counts / counts.sum()

    @property
    def log_mass(self) -> float:
        """Logarithm of all counts with their priors."""
        return float(np.log10(self.tokens + PRIOR * (self.distinct + 1)))

    @property
    def log_masses(self) -> np.ndarray:
        """The same for each kind of words that are not frequent."""
        return np.log10(self.endings[0] + PRIOR * (self.endings[1] + 1))


def coded_texts(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Texts as kinds of words (``codes``), with sums over their common words, and their other words with counts.

    ``texts`` are (doc_id, text, trains); the result keeps ``doc_id`` and ``trains`` and numbers the rows. ``base`` is the logarithm of the common
    words' chances, ``within`` that of their chances given their kinds.
    """
    kinds = np.array([ending_kind(word) for word in lexicon.words], np.int64)
    log_counts = np.log10(lexicon.counts + PRIOR)
    within = log_counts - lexicon.log_masses[kinds]
    kinds[:lexicon.frequent], within[:lexicon.frequent] = ENDINGS + np.arange(lexicon.frequent), 0
    shared = texts.sparkSession.sparkContext.broadcast((lexicon.words, kinds.astype(np.uint16), log_counts - lexicon.log_mass, within))
    numbers: dict[bytes, int] = {}

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, kinds, base, within = shared.value
        numbers.update(zip(words, range(len(words))))
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = [*text.translate(_LOWER).split(), END]
                found = np.fromiter(map(numbers.get, words, repeat(-1)), np.int32, len(words))
                missing, common = np.flatnonzero(found < 0), found[found >= 0]
                codes, others = np.zeros(len(words), np.uint16), Counter(words[i] for i in missing)
                codes[found >= 0], codes[missing] = kinds[common], [ending_kind(words[i]) for i in missing]
                rows.append((len(words), codes.tobytes(), len(common), float(base[common].sum()), float(within[common].sum()), list(others), list(others.values())))
            found = pd.DataFrame(rows, columns=["n_tokens", "codes", "common", "base", "within", "words", "times"], index=batch.index)
            yield pd.concat([batch[["row", "doc_id", "trains"]], found], axis=1)

    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    return numbered.mapInPandas(code, f"row long, doc_id {texts.schema['doc_id'].dataType.simpleString()}, trains boolean, n_tokens long, codes binary, "
                                      "common long, base double, within double, words array<binary>, times array<long>")


def other_words(coded: DataFrame, others: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(row, known, other_base, other_within): sums over each text's words that are not common, of which the corpus has ``known``."""
    used = coded.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select("row", F.col("w.words").alias("word"), "w.times")
    kinds = coded.sparkSession.createDataFrame(list(enumerate(lexicon.log_masses.tolist())), "kind int, log_mass double")
    counted = used.join(others.select("word", "count"), "word", "left").withColumn("kind", F.expr(_KIND)).join(F.broadcast(kinds), "kind")
    chance = F.log10(F.coalesce("count", F.lit(0)) + F.lit(PRIOR))
    return counted.groupBy("row").agg(F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("known"),
                                      F.sum(F.col("times") * (chance - lexicon.log_mass)).alias("other_base"),
                                      F.sum(F.col("times") * (chance - F.col("log_mass"))).alias("other_within"))


# --- training and scoring -----------------------------------------------------------------------------

def expected_counts(coded: DataFrame, chain: Chain) -> Expected:
    """``expect`` over all texts: tasks count their own, and slices of the counts are added up by several tasks."""
    shared, slices = coded.sparkSession.sparkContext.broadcast(chain), 16
    sizes = np.cumsum([len(chain.start), chain.moves.size])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, pieces, first = 0, [], []
        for batch in batches:
            for codes in batch["codes"]:
                codes = np.frombuffer(codes, np.uint16)
                for at in range(0, len(codes), PIECE):
                    pieces.append(codes[at:at + PIECE])
                    first.append(at == 0)
                    if len(pieces) * PIECE >= GROUP_TOKENS:
                        total, pieces, first = total + added(pieces, first), [], []
        if pieces:
            total = total + added(pieces, first)
        if isinstance(total, np.ndarray):
            yield pd.DataFrame({"slice": range(slices), "counts": [part.astype(np.float32).tobytes() for part in np.array_split(total, slices)]})

    def added(pieces: list[np.ndarray], first: list[bool]) -> np.ndarray:
        found = expect(shared.value, pieces, np.array(first))
        return np.concatenate([found.start, found.moves.ravel(), found.kinds.ravel()])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.float32).astype(float) for c in rows["counts"])
        return pd.DataFrame({"slice": rows["slice"][:1], "counts": [total.tobytes()]})

    schema = "slice int, counts binary"
    found = coded.select("codes").mapInPandas(count, schema).groupBy("slice").applyInPandas(add, schema).orderBy("slice").collect()  # fixed size
    shared.unpersist()
    flat = np.concatenate([np.frombuffer(bytes(r["counts"]), float) for r in found]) if found else np.zeros(sizes[1] + chain.kinds.size)
    start, moves, kinds = np.split(flat, sizes)
    return Expected(start, moves.reshape(chain.moves.shape), kinds.reshape(chain.kinds.shape))


def trained_chain(coded: DataFrame, usual: np.ndarray, states: int = STATES) -> Chain:
    """A model learned from all ``coded`` texts that train.

    Their counts are renewed share by share, and each time the sum of all shares' latest counts gives the next model, which takes
    fewer passes than one model for each pass.
    """
    chain, latest = Chain.untrained(usual, states), {}
    for step in range(SHARES * SWEEPS):
        latest[step % SHARES] = expected_counts(coded.where(F.col("share") == step % SHARES), chain)
        chain = Expected(*(sum(getattr(e, part) for e in latest.values()) for part in ("start", "moves", "kinds"))).model(usual)
    return chain


def likelihoods(coded: DataFrame, chain: Chain) -> DataFrame:
    """``coded`` with ``chain_score``, the logarithm to base 10 of the chance of each text's kinds of words, in place of words and codes."""
    shared, kept = coded.sparkSession.sparkContext.broadcast(chain), ["row", "doc_id", "trains", "n_tokens", "common", "base", "within"]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [np.frombuffer(c, np.uint16) for c in batch["codes"]]
            yield batch[kept].assign(chain_score=log_likelihoods(shared.value, texts) / np.log(10))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in coded.select(kept).schema)
    return coded.select(*kept, "codes").mapInPandas(score, f"{schema}, chain_score double")


def score_texts(documents: DataFrame, trains: Column, frequent: int = FREQUENT, common: int = COMMON) -> DataFrame:
    """(doc_id, trains, n_tokens, n_known, train_tokens, base_score, score) of every row of ``documents``.

    The model learns from the rows for which ``trains`` holds. Scores are logarithms to base 10 of a text's chance: ``score`` under the model,
    ``base_score`` from the counts of its words alone. Tokens are the text's words with A-Z in lower case and one end; NULL texts are empty.
    Without rows to learn from, all words are equally unknown. Repeated rows count and are scored each time.
    """
    texts = documents.select("doc_id", utf8("text").alias("text"), F.coalesce(trains, F.lit(False)).alias("trains"))
    lexicon, others = Lexicon.of(checkpointed(word_counts(texts.where("trains"))), frequent, common)
    share = F.when(F.col("trains"), F.pmod(F.xxhash64("row"), F.lit(SHARES))).otherwise(-1)
    folder = f"{shared_dir(documents.sparkSession)}/coded-texts-{uuid.uuid4().hex}"
    coded = coded_texts(texts, lexicon).withColumn("share", share.cast("int"))
    coded.write.partitionBy("share").parquet(folder)
    coded = documents.sparkSession.read.schema(coded.schema).parquet(folder)
    scored = likelihoods(coded, trained_chain(coded, lexicon.usual) if lexicon.tokens else Chain.untrained(lexicon.usual, STATES))
    sums = other_words(coded, others, lexicon)
    return scored.join(sums, "row", "left").select(
        "doc_id", "trains", "n_tokens", (F.col("common") + F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("other_base", F.lit(0.0))).alias("base_score"),
        (F.col("chain_score") + F.col("within") + F.coalesce("other_within", F.lit(0.0))).alias("score"))


def document_likelihoods(spark: SparkSession, source_dir: str, frequent: int = FREQUENT, common: int = COMMON) -> DataFrame:
    """Likelihood of every row of ``documents`` under a model learned from nine tenths of them; the rest is held out."""
    scored = score_texts(spark.read.parquet(f"{source_dir}/documents.parquet"), remainder_of_id(10) != 0, frequent, common)
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
