"""Anchors: places in a text that depend on its words alone.

In each window of neighbouring word runs, the one with the smallest hash is an
anchor. Where two texts share a passage longer than a window, both have the
same anchors in it, so only anchors need comparing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.stores import saved
from shoplens.llm.texts import LONG_WORD_BYTES, WORDS_REMEMBERED, WordHashes, id_and_text, map_rows, plain_words, remembered, rolling_hashes


def anchor_places(runs: np.ndarray, window: int) -> np.ndarray:
    """Places of the leftmost smallest hash of each window."""
    if len(runs) < window:
        return np.zeros(0, np.int64)
    lowest = np.lib.stride_tricks.sliding_window_view(runs, window).argmin(1)
    return np.unique(lowest + np.arange(len(lowest)))


class ShortHashes(dict):
    """The upper 16 bits of each word's hash, as bytes."""

    def __missing__(self, word: bytes) -> bytes:
        value = (xxhash.xxh64_intdigest(word) >> 48).to_bytes(2, "little")
        if len(self) < WORDS_REMEMBERED and len(word) <= LONG_WORD_BYTES:
            self[word] = value
        return value


def short_hashes() -> ShortHashes:
    """The hashes that a worker process remembers."""
    return remembered("short hashes", ShortHashes)


def anchored_texts(docs: DataFrame, run: int, window: int, block: int, id_col: str, text_col: str) -> DataFrame:
    """For each document with an id: its words as 16-bit hashes, and its anchors with a 64-bit hash each.

    Anchors are chosen among all runs of `run` words, and each is hashed with
    the `block` words from there on; anchors nearer to the end are left out.
    Where a hash comes back within a text, that anchor has a second hash that
    counts repeats, so that two texts which both say one thing over and over
    are matched step by step.
    The table is written once, as several steps read it.
    """

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, places, keys = _anchored(batch.column(1).to_pylist(), run, window, block)
        return pa.RecordBatch.from_arrays([batch.column(0), words, places, keys], names=["doc_id", "words", "places", "keys"])

    found = map_rows(id_and_text(docs, id_col, text_col).where("doc_id IS NOT NULL"), step, "doc_id long, words binary, places array<int>, keys array<long>")
    return saved(found, "anchored-texts")


def _repeats(keys: np.ndarray) -> np.ndarray:
    """How often each key stands before its place."""
    order = np.argsort(keys, kind="stable")
    starts = np.concatenate([[True], keys[order][1:] != keys[order][:-1]]) if len(keys) else np.zeros(0, bool)
    steps = np.arange(len(keys))
    out = np.zeros(len(keys), np.uint64)
    out[order] = steps - np.maximum.accumulate(np.where(starts, steps, 0))
    return out


def with_repeats(places: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and their hashes, followed by those that come back, with hashes that count repeats."""
    again = _repeats(keys)
    back = again > 0
    counted = keys[back] ^ (again[back] * np.uint64(0x94D049BB133111EB))
    return np.concatenate([places, places[back]]).astype(np.int32), np.concatenate([keys, counted]).view(np.int64)


def _short(hashed: np.ndarray) -> bytes:
    """16 bits of each word's hash."""
    return (hashed >> np.uint64(48)).astype("<u2").tobytes()


def hashed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """For each document with an id: its words as 16-bit hashes. The table is written once, as several steps read it."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes = short_hashes()
        words = [b"".join(map(hashes.__getitem__, plain_words(text))) for text in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.binary())], names=["doc_id", "words"])

    return saved(map_rows(id_and_text(docs, id_col, text_col).where("doc_id IS NOT NULL"), step, "doc_id long, words binary"), "hashed-texts")


def _anchored(texts: list[bytes | None], run: int, window: int, block: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    words, places, keys = [], [], []
    hashes = remembered("word hashes", WordHashes)
    for text in texts:
        hashed = hashes.of(plain_words(text))
        runs = rolling_hashes(hashed, run)
        blocks = runs if block == run else rolling_hashes(hashed, block)
        at = anchor_places(runs, window)
        at = at[at < len(blocks)]
        at, key = with_repeats(at, blocks[at])
        words.append(_short(hashed))
        places.append(at)
        keys.append(key)
    offsets = pa.array(np.cumsum([0, *map(len, places)]).astype(np.int32))
    return (pa.array(words, pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(places), pa.int32())),
            pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(keys), pa.int64())))


def single_anchors(texts: DataFrame) -> DataFrame:
    """One row for each anchor: `key`, `doc_id`, `place`."""
    return texts.select("doc_id", F.inline(F.arrays_zip("places", "keys"))).select(F.col("keys").alias("key"), "doc_id", F.col("places").alias("place"))


def with_words(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """`pairs` (with `doc_id` and `other_id`) and the words of both texts, as `words` and `other_words`."""
    words = texts.select("doc_id", "words")
    others = words.toDF("other_id", "other_words")
    return pairs.join(words, "doc_id").join(others, "other_id")
