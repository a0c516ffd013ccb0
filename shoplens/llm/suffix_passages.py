"""Exact passages that come back, by a sparse suffix array.

Of all suffixes of all texts, only those that start at an anchor are kept.
They are sorted across the cluster by the hash of their first words, so
suffixes that start alike become neighbours. Each is compared with the one
before it from another document, and matches are extended to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.anchors import anchored_texts, single_anchors, with_words
from shoplens.llm.sorted_links import linked
from shoplens.llm.stores import saved
from shoplens.llm.texts import wide_hashes

#: Words whose hash decides whether a place is an anchor, and how many such runs compete.
RUN = 5
WINDOW = 14

PASSAGE = "doc_id long, first int, last int, other_id long, other_first int, other_last int"


def matches(words: np.ndarray, other: np.ndarray, places: list[int], others: list[int], block: int) -> list[tuple[int, int, int, int]]:
    """For each two places, in order: how far the texts match around them, as first and last word in both.

    `block` is how many words are known to match from each place on.
    """
    out: list[tuple[int, int, int, int]] = []
    latest: dict[int, tuple[int, int, int, int]] = {}
    for x, y in zip(places, others):
        match = latest.get(x - y)
        if not match or x + block - 1 > match[1]:
            n = min(x, y)
            differ = np.flatnonzero(words[x - n : x][::-1] != other[y - n : y][::-1])
            left = int(differ[0]) if len(differ) else n
            n = min(len(words) - x, len(other) - y)
            differ = np.flatnonzero(words[x : x + n] != other[y : y + n])
            right = int(differ[0]) if len(differ) else n
            match = latest[x - y] = (x - left, x + right - 1, y - left, y + right - 1)
        out.append(match)
    return out


def longest(found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Matches that don't lie within another one of the first text."""
    kept: list[tuple[int, int, int, int]] = []
    for match in sorted(set(found), key=lambda m: (m[0], -m[1], m[2])):
        if not kept or match[1] > kept[-1][1]:
            kept.append(match)
    return kept


def _beyond(words: np.ndarray, anchors: list[tuple[int, int, int]], width: int) -> np.ndarray:
    """Starts of runs of `width` words around anchors that go beyond the match of each.

    Anchors come with the first and last word of their match.
    """
    starts = np.array(anchors, np.int64).reshape(-1, 3)
    at = starts[:, :1] - np.arange(WINDOW)
    fine = (at >= 0) & (at + width <= len(words)) & ((at < starts[:, 1:2]) | (at + width - 1 > starts[:, 2:3]))
    return np.unique(at[fine])


def _passages(links: DataFrame, texts: DataFrame, least_words: int, block: int) -> DataFrame:
    """Passages around linked places, and the runs of words that a link may hide, with their hash as `key`."""
    pairs = links.groupBy("doc_id", "other_id").agg(F.sort_array(F.collect_list(F.struct("place", "other_place"))).alias("places"))
    pairs = pairs.select("doc_id", "other_id", F.col("places.place").alias("places"), F.col("places.other_place").alias("others"))
    found = with_words(pairs, texts).select("doc_id", "other_id", "places", "others", "words", "other_words")
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
    names = [*(c.split()[0] for c in PASSAGE.split(", ")), "key"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, other_doc, places, others, words, other in zip(*(c.to_pylist() for c in batch.columns)):
                words, other = np.frombuffer(words, "<u2"), np.frombuffer(other, "<u2")
                found = matches(words, other, places, others, block)
                rows += [(doc, a, b, other_doc, c, d, None) for a, b, c, d in longest(found) if b - a + 1 >= least_words]
                if block == least_words:
                    continue
                short = [(x, y, m) for x, y, m in zip(places, others, found) if x - m[0] < WINDOW - 1 or m[1] - x < least_words - 1]
                for whose, text, anchors in ((doc, words, [(x, m[0], m[1]) for x, _, m in short]), (other_doc, other, [(y, m[2], m[3]) for _, y, m in short])):
                    if len(starts := _beyond(text, anchors, least_words)):
                        keys = wide_hashes(text, least_words)[starts].view(np.int64)
                        rows += [(whose, start, None, None, None, None, key) for start, key in zip(starts.tolist(), keys.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

    return found.mapInArrow(run, f"{PASSAGE}, key long")


def repeated_passages(docs: DataFrame, least_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of `least_words` words or more that stand in an earlier document too: the columns of PASSAGE.

    Positions count words (runs of ASCII letters, digits and non-ASCII
    characters, in any case). A line of text without spaces counts as one
    word, so in Chinese, Japanese or Thai passages are found by whole lines.
    `other_id` is the next smaller document that has the passage or, where
    several passages overlap, a part of it of `least_words` words or more. A
    passage in n documents thus gives a row or a few for all but the first.
    Null and empty texts, rows with a null id and passages within one document
    give no rows; repeated rows count as one document.

    A suffix is compared with its neighbour only, which may lack the words
    before or after. Runs of `least_words` words that go beyond such a match
    are sorted once more by all their words, so that nothing hides them.
    """
    # Any passage has an anchor early enough for the rest of it to hold a block.
    block = least_words - WINDOW + 1
    texts = anchored_texts(docs, RUN, WINDOW, block, id_col, text_col)
    first = saved(_passages(linked(single_anchors(texts), False, "suffix-neighbours"), texts, least_words, block), "suffix-passages")
    hidden = first.where("key IS NOT NULL").select("key", "doc_id", F.col("first").alias("place")).distinct()
    second = _passages(linked(hidden, False, "hidden-runs"), texts, least_words, least_words)
    return first.where("key IS NULL").drop("key").unionAll(second.drop("key")).distinct()
