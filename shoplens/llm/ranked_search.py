"""Ranked search for the documents that fit a text best.

Each document has a Bloom signature of its words, with one more entry for each
number of occurrences that a word reaches. Signatures are stored in slices: one
bitmap over a block of documents for each bit of the signature. The bitmaps of a
word's bits, combined, show all documents that have it, and a few others, so
adding up what each word can be worth gives a score that no document exceeds.
Only documents that could still be among the best are then read and scored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.stores import saved
from shoplens.llm.texts import WordHashes, id_and_text, plain_words

#: A word has an entry for each of these that its number of occurrences reaches.
LEVELS = (1, 2, 3, 4, 6, 8, 16, 32, 64)
#: Bits that an entry sets, and how many bits a signature has for each entry of its block's largest document.
PROBES, BITS_PER_ENTRY = 3, 12
MOST_BITS = 1 << 25
#: Documents read together, and those of similar size that share a block.
READ, BLOCK = 1024, 128
#: How many likely documents are read for each that is asked for, to learn what scores are needed.
FIRST_READ = 5
#: Text of the items that are searched for at once.
ITEM_BYTES = 1 << 20

_hashes = WordHashes()
_LEVEL_KEYS = np.array([0x9E3779B97F4A7C15 * (2 * i + 1) % (1 << 64) for i in range(len(LEVELS))], np.uint64)
_PROBE_KEYS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], np.uint64)


def _bits(words: np.ndarray, level: np.ndarray | int, size: int) -> np.ndarray:
    """Places of the bits of entries, a row for each probe."""
    mixed = (words ^ _LEVEL_KEYS[level]) * _PROBE_KEYS[:, None]
    mixed ^= mixed >> np.uint64(29)
    return ((mixed * _PROBE_KEYS[0] >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)


def _slices(entries: list[tuple[np.ndarray, np.ndarray]]) -> tuple[int, bytes]:
    """The signatures of a block: number of bits, and their bitmaps one after the other."""
    size = min(MOST_BITS, max(64, BITS_PER_ENTRY * max(len(w) for w, _ in entries)))
    # Few documents are held at once as a byte for each bit.
    step = max(8, (MOST_BITS // size) // 8 * 8)
    parts = []
    for at in range(0, len(entries), step):
        some = entries[at : at + step]
        grid = np.zeros((size, len(some)), bool)
        for i, (words, levels) in enumerate(some):
            grid[_bits(words, levels, size), i] = True
        parts.append(np.packbits(grid, axis=1))
    return size, np.concatenate(parts, axis=1).tobytes()


def signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Blocks of documents: `doc_ids`, `n_words` of each, `size` (bits of a signature) and `slices`.

    Words are lower-cased runs of ASCII letters, digits and non-ASCII
    characters. Documents without words are in no block.
    """

    def entries(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        counts = Counter(words)
        reached = np.searchsorted(LEVELS, np.fromiter(counts.values(), np.int64, len(counts)), "right")
        level = np.arange(reached.sum()) - np.repeat(np.cumsum(reached) - reached, reached)
        return np.repeat(_hashes.of(list(counts)), reached), level

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, READ):
                read = []
                for doc, text in zip(*(batch.column(c).slice(at, READ) for c in (0, 1))):
                    if words := plain_words(text.as_py()):
                        read.append((doc.as_py(), len(words), entries(words)))
                # Documents of one size share a block, so that small ones don't take the space of large ones.
                read.sort(key=lambda r: len(r[2][0]))
                for start in range(0, len(read), BLOCK):
                    block = read[start : start + BLOCK]
                    size, slices = _slices([e for _, _, e in block])
                    yield pa.RecordBatch.from_pylist([{"doc_ids": [r[0] for r in block], "n_words": [r[1] for r in block], "size": size, "slices": slices}], _BLOCK_TYPE)

    return saved(id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_ids array<long>, n_words array<long>, size int, slices binary"), "signatures")


_BLOCK_TYPE = pa.schema([("doc_ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int64())), ("size", pa.int32()), ("slices", pa.binary())])


def worth(tf: int | np.ndarray, n: int | np.ndarray, n_docs: int, n_all: int) -> int | np.ndarray:
    """What `tf` occurrences of a word count in a document of `n` words, before the word's own weight."""
    m = 25 + 75 * n * n_docs // n_all
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


@dataclass
class Query:
    """A bounded number of items, and what is known of their words in all documents."""

    items: list[dict[bytes, int]]
    weights: dict[bytes, int]
    n_docs: int
    n_all: int

    def __post_init__(self):
        self.words = sorted(self.weights)
        place = {w: i for i, w in enumerate(self.words)}
        self.hashes = _hashes.of(self.words)
        self.used = [i for i, item in enumerate(self.items) if item]
        self.places = np.array([place[w] for i in self.used for w in self.items[i]], np.int64)
        self.factors = np.array([n * self.weights[w] for i in self.used for w, n in self.items[i].items()], np.int64)
        self.starts = np.cumsum([0, *(len(self.items[i]) for i in self.used)])[:-1]

    def bounds(self, n_words: np.ndarray, size: int, slices: bytes) -> np.ndarray:
        """For each used item and each document of a block, a score that the document doesn't exceed."""
        bitmaps = np.frombuffer(slices, np.uint8).reshape(size, -1)
        total = np.zeros((len(self.used), len(n_words)), np.int64)
        before, has = np.zeros(len(n_words), np.int64), np.full((len(self.words), bitmaps.shape[1]), 255, np.uint8)
        for level in range(len(LEVELS)):
            # Only documents that reach a level can reach the next.
            left = np.flatnonzero(has.any(1))
            has[left] &= np.bitwise_and.reduce(bitmaps[_bits(self.hashes[left], level, size)], axis=0)
            most = np.minimum(n_words, LEVELS[level + 1] - 1) if level + 1 < len(LEVELS) else n_words
            now = worth(np.maximum(most, 1), n_words, self.n_docs, self.n_all)
            found = np.flatnonzero(has.any(1)[self.places])
            if len(found):
                # Of each item only the words that some document has are added up.
                item = np.searchsorted(self.starts, found, "right") - 1
                starts = np.flatnonzero(np.diff(item, prepend=-1))
                present = np.unpackbits(has[self.places[found]], axis=1, count=len(n_words))
                total[item[starts]] += np.add.reduceat(present * self.factors[found, None], starts, axis=0) * np.maximum(now - before, 0)
            before = np.maximum(now, before)
        return total

    def score(self, item: int, counts: Counter, n: int) -> int:
        return sum(times * self.weights[w] * worth(counts[w], n, self.n_docs, self.n_all) for w, times in self.items[item].items() if w in counts)


def _document_counts(texts: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """In how many documents each word stands; the answer has a row for each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(words.intersection(plain_words(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    return {bytes(r.word): r.n for r in texts.select("body").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}


def _likely(blocks: DataFrame, query, most: int, floors: dict[int, int] | None) -> DataFrame:
    """Documents by the highest scores that they can have: `item`, `doc_id`, `bound`.

    Without `floors`, these are the `most` highest of each item in each task;
    with them, all that reach the floor of their item.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q, kept = query.value, defaultdict(lambda: (np.zeros(0, np.int64),) * 2)
        least = np.array([(floors or {}).get(i, 1) for i in q.used], np.int64)
        for batch in batches:
            for ids, n_words, size, slices in zip(*batch.columns):
                bounds = q.bounds(n_words.values.to_numpy(), size.as_py(), slices.as_py())
                item, at = np.nonzero(bounds >= least[:, None])
                found = ids.values.take(pa.array(at)).fill_null(-1 << 63).to_numpy(), bounds[item, at]
                if floors is not None:
                    yield _rows(np.array(q.used, np.int64)[item], *found)
                    continue
                for i, start, end in zip(np.unique(item), *(lambda e: (np.r_[0, e], np.r_[e, len(item)]))(np.flatnonzero(np.diff(item)) + 1)):
                    both = [np.concatenate([old, new[start:end]]) for old, new in zip(kept[i], found)]
                    best = np.argsort(-both[1], kind="stable")[:most]
                    kept[i] = both[0][best], both[1][best]
        for i, (ids, bounds) in kept.items():
            yield _rows(np.full(len(ids), q.used[i]), ids, bounds)

    return blocks.mapInArrow(run, "item int, doc_id long, bound long").where(F.col("doc_id") != F.lit(-1 << 63))


def _rows(items: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(items, pa.int32()), pa.array(ids, pa.int64()), pa.array(bounds, pa.int64())], names=["item", "doc_id", "bound"])


def _scored(texts: DataFrame, likely: DataFrame, query) -> DataFrame:
    """The true scores of likely documents: `item`, `doc_id`, `score`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = query.value
        for batch in batches:
            out = []
            for doc, text, items in zip(*batch.columns):
                words = plain_words(text.as_py())
                counts = Counter(w for w in words if w in q.weights)
                out += [(i, doc.as_py(), q.score(i, counts, len(words))) for i in items.as_py()]
            yield _rows(*(np.array([r[k] for r in out], np.int64) for k in range(3)))

    by_doc = likely.groupBy("doc_id").agg(F.collect_set("item").alias("items"))
    return texts.join(by_doc, "doc_id").select("doc_id", "body", "items").mapInArrow(run, "item int, doc_id long, bound long").withColumnRenamed("bound", "score")


def _best(scored: DataFrame, most: int, score: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc(score), "doc_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= most)


def _item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list]:
    """Items in blocks of bounded size."""
    rows = items.select(F.col(f"`{id_col}`").alias("item_id"), F.col(f"`{text_col}`").cast("binary").alias("body")).distinct()
    blocks = 1 + (rows.agg(F.sum(F.length("body"))).first()[0] or 0) // ITEM_BYTES
    for block in range(blocks):
        yield rows.where(F.pmod(F.xxhash64("item_id", "body"), F.lit(blocks)) == block).collect()


def best_documents(docs: DataFrame, items: DataFrame, most: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The `most` documents with the highest scores above 0 for each item: `item_id`, `rank`, `doc_id`, `score`.

    A word counts for more the fewer documents have it, and in a document for
    more the larger its share of the text is. Equal scores are ranked by id.
    Null and empty texts have no words and are never found. Repeated rows of a
    document are ranked side by side; those with a null id count as documents,
    but aren't listed. Repeated rows of an item count once, and different
    texts of one item are searched for one by one.

    First some documents with the highest possible scores are read. The lowest
    score among an item's best `most` of them is its floor: whatever can't
    reach it is left out for certain, and all others are read.
    """
    texts, blocks = id_and_text(docs, id_col, text_col), signatures(docs, id_col, text_col)
    n_docs, n_all = blocks.select(F.explode("n_words").alias("n")).agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    context, spark = docs.sparkSession.sparkContext, docs.sparkSession
    name = items.schema[item_id_col].dataType.simpleString()
    out = spark.createDataFrame([], f"item_id {name}, rank int, doc_id long, score long")
    for block in _item_blocks(items, item_id_col, item_text_col):
        counts = [Counter(plain_words(bytes(r.body) if r.body else None)) for r in block]
        words = set().union(*counts)
        if not words or not n_all:
            continue
        known = _document_counts(texts, words)
        weights = {w: floor(1000 * log((2 * n_docs + 2) / (2 * known[w] + 1))) for w in words if w in known}
        query = context.broadcast(Query([{w: n for w, n in c.items() if w in weights} for c in counts], weights, n_docs, n_all))
        first = saved(_best(_likely(blocks, query, FIRST_READ * most, None), FIRST_READ * most, "bound").select("item", "doc_id"), "likely-documents")
        floors = {r.item: r.score for r in _best(_scored(texts, first, query), most, "score").where(F.col("rank") == most).select("item", "score").collect()}
        likely = saved(_likely(blocks, query, most, {i: max(s, 1) for i, s in floors.items()}).select("item", "doc_id"), "likely-documents")
        best = saved(_best(_scored(texts, likely, query).where("score > 0"), most, "score"), "best-documents")
        # A row for each item of a block.
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(block)], f"item int, item_id {name}")
        out = out.unionAll(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return out
