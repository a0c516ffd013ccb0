"""Text classification by averaged subword embeddings.

Every word, every two neighbouring words and every run of three to five
characters of a word has a learned vector, found by a hash. A text is the mean
of its vectors, and a linear softmax turns that into class probabilities.
Training is plain stochastic gradient descent on a bounded sample; scoring
covers whole texts of any length in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.texts import LONG_WORD_BYTES, WORDS_REMEMBERED

BUCKETS = 1 << 18
DIMENSIONS = 8
#: Labelled texts that a model learns from.
SAMPLE_ROWS = 3_000
#: Features of one text that a model learns from: of very long texts, those that come up most. This bounds what the driver holds.
SAMPLE_FEATURES = 1 << 14

#: Characters of a word whose runs are hashed together.
PIECE = 1 << 14
#: New words whose features are hashed together. This bounds the memory that their character runs take.
WORDS_TOGETHER = 1 << 8


def has_letter(text: bytes | None) -> bool:
    """Whether any character is a letter; numerals such as ½ or Ⅷ are none."""
    return bool(text) and any(map(str.isalpha, text.decode("utf-8", "ignore")))


def _run_hashes(word: bytes) -> Iterator[np.ndarray]:
    """Hashes of all character runs of a word, a piece of it at a time."""
    framed = f"<{word.decode('utf-8', 'replace')}>"
    for at in range(0, len(framed), PIECE):
        parts = [framed[i : i + n] for n in (3, 4, 5) for i in range(at, min(at + PIECE, len(framed) - n + 1))]
        yield np.fromiter(map(xxhash.xxh32_intdigest, parts), np.uint64, len(parts))


def _word_hash(word: bytes) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(word, 1)], np.uint64)


class Features:
    """Hashed features of words, remembered by word."""

    def __init__(self):
        self._known: dict[bytes, np.ndarray] = {}

    def of_word(self, word: bytes) -> np.ndarray:
        """Its own bucket, then those of its character runs."""
        found = self._known.get(word)
        if found is None:
            found = np.concatenate([_word_hash(word), *_run_hashes(word)])
            if len(word) <= LONG_WORD_BYTES and len(self._known) < WORDS_REMEMBERED // 10:
                self._known[word] = found
        return found


def pair_buckets(words: np.ndarray) -> np.ndarray:
    """Buckets of two neighbouring words, from the difference of their hashes.

    A word that follows itself thus has the same bucket whatever the word is.
    """
    step = words[1:] - words[:-1]
    step ^= step >> np.uint64(31)
    return (step * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(BUCKETS)


@dataclass
class Model:
    """Class scores of each bucket, ready for scoring: the product of embeddings and output weights."""

    classes: list
    scores: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS, 1), np.float32))
    bias: np.ndarray = field(default_factory=lambda: np.zeros(1))
    temperature: float = 1.0
    accept_from: float = 0.0


def _features_together(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """What `Features.of_word` gives for each word, as one array, and where each word begins in it."""
    framed = [f"<{word.decode('utf-8', 'replace')}>" for word in words]
    parts = [text[i : i + n] for text in framed for n in (3, 4, 5) for i in range(len(text) - n + 1)]
    lengths = np.fromiter(map(len, framed), np.int64, len(framed))
    counts = 1 + sum(np.maximum(lengths - n + 1, 0) for n in (3, 4, 5))
    starts = np.cumsum(counts) - counts
    found, is_run = np.empty(len(words) + len(parts), np.uint64), np.ones(len(words) + len(parts), bool)
    is_run[starts] = False
    found[is_run] = np.fromiter(map(xxhash.xxh32_intdigest, parts), np.uint64, len(parts))
    found[starts] = [xxhash.xxh64_intdigest(word, 1) for word in words]
    return found, starts


class Scorer:
    """Class probabilities of texts, with the share of each known word remembered."""

    def __init__(self, model: Model, words: Callable[[bytes | None], list[bytes]]):
        self.model, self._words = model, words
        self._place: dict[bytes, int] = {}
        width = model.scores.shape[1]
        # For each known word: the sum of its scores, the number of its features and its hash.
        self._sums, self._hashes = np.zeros((1 << 12, width + 1)), np.zeros(1 << 12, np.uint64)

    def _add(self, names: list[bytes]) -> slice:
        """Room for words that aren't known yet."""
        at = len(self._place)
        while at + len(names) > len(self._hashes):
            self._sums = np.concatenate([self._sums, np.zeros_like(self._sums)])
            self._hashes = np.concatenate([self._hashes, np.zeros_like(self._hashes)])
        self._place.update(zip(names, range(at, at + len(names))))
        return slice(at, at + len(names))

    def _learn(self, words: list[bytes]) -> None:
        found, starts = _features_together(words)
        new = self._add(words)
        counts, buckets = np.diff(starts, append=len(found)), found % np.uint64(BUCKETS)
        owners = np.repeat(np.arange(len(words)), counts)
        for column, scores in enumerate(self.model.scores.T):
            sums = np.zeros(len(words), scores.dtype)
            np.add.at(sums, owners, scores[buckets])
            self._sums[new, column] = sums
        self._sums[new, -1], self._hashes[new] = counts, found[starts]

    def _place_of_long(self, word: bytes) -> int:
        # Of a long word only a digest stays.
        name = xxhash.xxh3_128_digest(word)
        if name not in self._place:
            at = self._add([name]).start
            self._sums[at], self._hashes[at] = 0, _word_hash(word)[0]
            for found in chain([_word_hash(word)], _run_hashes(word)):
                self._sums[at, :-1] += self.model.scores[found % np.uint64(BUCKETS)].sum(0)
                self._sums[at, -1] += len(found)
        return self._place[name]

    def _places(self, words: list[bytes]) -> np.ndarray:
        """Where the share of each word is kept. Those of new words are worked out together, which takes a fraction of the time."""
        known = self._place
        places = list(map(known.get, words))
        if None in places:
            missing = dict.fromkeys(w for w, place in zip(words, places) if place is None)
            short = [w for w in missing if len(w) <= LONG_WORD_BYTES]
            for at in range(0, len(short), WORDS_TOGETHER):
                self._learn(short[at : at + WORDS_TOGETHER])
            long = {w: self._place_of_long(w) for w in missing if len(w) > LONG_WORD_BYTES}
            places = [long[w] if len(w) > LONG_WORD_BYTES else known[w] for w in words]
        return np.array(places, np.int64)

    def of(self, text: bytes | None) -> np.ndarray:
        """A probability for each class; a text without words gets what the bias alone says."""
        if len(self._place) > WORDS_REMEMBERED:
            self._place.clear()
        words = self._words(text)
        total, count = np.zeros(len(self.model.bias)), 0.0
        for at in range(0, len(words), 1 << 16):
            # One word more, so that pairs across the cut count too.
            part = words[at : at + (1 << 16) + 1]
            places = self._places(part)
            pairs = pair_buckets(self._hashes[places])
            own = self._sums[places[: 1 << 16]].sum(0)
            total += own[:-1] + self.model.scores[pairs].sum(0)
            count += own[-1] + len(pairs)
        logits = (total / max(count, 1.0) + self.model.bias) / self.model.temperature
        chances = np.exp(logits - logits.max())
        return chances / chances.sum()


Vector = tuple[np.ndarray, np.ndarray]


def _vector(features: Features, found: list[np.ndarray]) -> Vector:
    """Buckets of a text with their shares, from the features of its words."""
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.float32)
    buckets = np.concatenate([np.concatenate(found) % np.uint64(BUCKETS), pair_buckets(np.array([f[0] for f in found], np.uint64))])
    counts = np.bincount(buckets.astype(np.int64), minlength=1)
    ids = np.flatnonzero(counts)
    if len(ids) > SAMPLE_FEATURES:
        ids = np.sort(ids[np.argsort(-counts[ids], kind="stable")[:SAMPLE_FEATURES]])
    return ids, (counts[ids] / counts[ids].sum()).astype(np.float32)


def _vectors(texts: list[bytes], words: Callable[[bytes | None], list[bytes]]) -> list[Vector]:
    features = Features()
    return [_vector(features, [features.of_word(w) for w in words(text)]) for text in texts]


def learn(rows: DataFrame, words: Callable[[bytes | None], list[bytes]]) -> Model:
    """Learn the `label` of texts (`body`) that `sample` picked.

    Tasks turn texts into vectors, so the driver never holds a text.
    """
    fields = rows.select("pick", "label").schema.fields

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                (ids, shares), = _vectors(row.column(2).to_pylist(), words)
                yield pa.RecordBatch.from_arrays([*row.columns[:2], pa.array([ids], pa.list_(pa.int32())), pa.array([shares], pa.list_(pa.float32()))], names=["pick", "label", "ids", "shares"])

    schema = T.StructType([*fields, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("shares", T.ArrayType(T.FloatType()))])
    # Repeated rows have one hash.
    found = rows.dropDuplicates(["pick"]).select("pick", "label", "body").mapInArrow(run, schema).toArrow().sort_by("pick")
    vectors = [(i.values.to_numpy().astype(np.int64), s.values.to_numpy()) for i, s in zip(found["ids"], found["shares"])]
    return fit(vectors, found["label"].to_pylist())


def train(texts: list[bytes], labels: list, words: Callable[[bytes | None], list[bytes]]) -> Model:
    """As `fit`, from the texts themselves."""
    return fit(_vectors(texts, words), labels)


def fit(vectors: list[Vector], labels: list, passes: int = 5, rate: float = 20.0, seed: int = 1) -> Model:
    """Learn to tell labels apart; a fifth of the texts sets the temperature.

    Without texts the model has no classes. `accept_from` of the model is the
    lowest confidence from which at most one answer in a hundred was wrong on
    that fifth.
    """
    classes = sorted(set(labels))
    if not classes:
        return Model([])
    random = np.random.default_rng(seed)
    wanted = np.array([classes.index(x) for x in labels])
    order = random.permutation(len(vectors))
    held, learned = order[: len(order) // 5], order[len(order) // 5 :]
    inputs = random.uniform(-0.1, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    outputs, bias = np.zeros((DIMENSIONS, len(classes)), np.float32), np.zeros(len(classes))
    steps = passes * len(learned)
    for step, row in enumerate(np.concatenate([random.permutation(learned) for _ in range(passes)])):
        ids, shares = vectors[row]
        mean = shares @ inputs[ids]
        logits = mean @ outputs + bias
        wrong = np.exp(logits - logits.max())
        wrong /= wrong.sum()
        wrong[wanted[row]] -= 1
        now = 1 - step / steps
        inputs[ids] -= (rate * now * shares)[:, None] * (outputs @ wrong).astype(np.float32)
        outputs -= (0.5 * now * np.outer(mean, wrong)).astype(np.float32)
        bias -= 0.05 * now * wrong
    model = Model(classes, inputs @ outputs, bias)
    logits = np.array([vectors[r][1] @ model.scores[vectors[r][0]] + bias for r in held]).reshape(-1, len(classes))
    if len(held):
        _calibrate(model, logits, wanted[held])
    return model


def _calibrate(model: Model, logits: np.ndarray, wanted: np.ndarray) -> None:
    def chances(temperature: float) -> np.ndarray:
        e = np.exp((logits - logits.max(1, keepdims=True)) / temperature)
        return e / e.sum(1, keepdims=True)

    loss = lambda t: -np.log(np.maximum(chances(t)[np.arange(len(wanted)), wanted], 1e-12)).mean()
    model.temperature = float(min(np.geomspace(0.25, 4, 33), key=loss))
    found = chances(model.temperature)
    sure = np.argsort(-found.max(1))
    wrong = np.cumsum(found.argmax(1)[sure] != wanted[sure])
    fine = np.flatnonzero(wrong <= 0.01 * np.arange(1, len(sure) + 1))
    model.accept_from = float(found.max(1)[sure[fine[-1]]]) if len(fine) else 1.0


def sample(rows: DataFrame, most: int, *key: str) -> DataFrame:
    """The `most` rows with the lowest hashes of `key`, which `pick` holds; all rows where there are fewer.

    Repeated rows have the same hash, so there may be more of the last one.
    """
    hashed = rows.withColumn("pick", F.xxhash64(*key))
    last = hashed.select("pick").orderBy("pick").limit(most).agg(F.max("pick")).first()[0]
    return hashed.where(F.col("pick") <= F.lit(last))
