"""Reading text tables and cutting texts into words.

Texts travel to Python workers as UTF-8 bytes. Words are byte strings, so
splitting, lower-casing A-Z and hashing run in C without decoding.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows that one step of a batch function handles together.
ROWS_PER_STEP = 256
#: Distinct words that one Python worker remembers at most.
WORDS_REMEMBERED = 1_500_000
#: Longer words, such as whole lines of text without spaces, are not remembered.
LONG_WORD_BYTES = 256


def load_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A text table of a corpus folder, as stored."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Two columns: `doc_id` (long) and `body` (UTF-8 bytes, null texts stay null).

    Only these two columns are read, so other columns may have any name.
    """
    return docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("binary").alias("body"))


_remembered: dict = {}


def remembered(key: Hashable, make: Callable[[], Any]) -> Any:
    """What a worker process keeps from task to task: what `make` gave for this key.

    Only the latest key stays, so a worker doesn't hold the words of steps that are over.
    """
    if key not in _remembered:
        _remembered.clear()
        _remembered[key] = make()
    return _remembered[key]


def map_rows(df: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply `step` to a few hundred rows at a time, so output batches stay small."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_STEP):
                yield step(batch.slice(at, ROWS_PER_STEP))

    return df.mapInArrow(run, schema)


#: Maps A-Z to a-z and every other ASCII character but letters and digits to a space.
_ALNUM = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and any non-ASCII characters."""
    return text.translate(_ALNUM).split() if text else []


def space_words(text: bytes | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, A-Z lower-cased."""
    return text.lower().split() if text else []


class WordHashes(dict):
    """The 64-bit hash of each word, remembered for as many words as fit."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < WORDS_REMEMBERED and len(word) <= LONG_WORD_BYTES:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def rolling_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of `width` consecutive word hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    value = np.zeros(n, np.uint64)
    for k in range(width):
        value = value * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
        value ^= value >> np.uint64(29)
    value *= np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(32))


def wide_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """As `rolling_hashes`, in a time that doesn't depend on the width, and weaker: callers compare the words too."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    step = np.uint64(0x9E3779B97F4A7C15)
    back = np.uint64(pow(int(step), -1, 1 << 64))
    powers = np.cumprod(np.full(len(words), step))
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    sums = np.append(np.uint64(0), np.cumsum(mixed * powers))
    value = (sums[width:] - sums[:-width]) * np.cumprod(np.full(len(words), back))[: len(words) - width + 1]
    return value ^ (value >> np.uint64(32))


_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def without_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without some runs of its plain words, each given as first and last position.

    What stands between the words of a run goes with them.
    """
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at : places[first][0]])
        at = places[last][1]
    return b"".join([*kept, text[at:]])


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans (first and last position) in order, with those that touch or overlap made one."""
    out: list[list[int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return [(a, b) for a, b in out]


def unpacked(rows: DataFrame, columns: list[str], **replaced: Column) -> DataFrame:
    """Columns that were put into `row` under neutral names, and others given anew."""
    return rows.select(*[replaced.get(c, F.col(f"row.c{i}")).alias(c) for i, c in enumerate(columns)])


def packed_row(docs: DataFrame, *left_out: str) -> Column:
    """Columns of `docs` as one column `row`; others can then be added under any name."""
    return F.struct(F.lit(True).alias("_"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in left_out]).alias("row")


def packed_texts(docs: DataFrame, text_col: str, id_col: str | None = None) -> DataFrame:
    """`row` (all columns but the text), `body` (UTF-8 bytes) and, with an id column, `doc_id`."""
    ids = [F.col(f"`{id_col}`").cast("long").alias("doc_id")] if id_col else []
    return docs.select(packed_row(docs, text_col), F.col(f"`{text_col}`").cast("binary").alias("body"), *ids)


def edit_texts(rows: DataFrame, columns: list[str], text_col: str, other: list[str], step: Callable[..., bytes | None]) -> DataFrame:
    """Documents with each text replaced by `step(text, *others)`; rows for which that is None go.

    `rows` comes from `packed_texts` and may have gained the columns `other`,
    which `step` needs; `columns` are those of the documents. All columns but
    the text keep their names, order and values.
    """
    given = rows.select("row", "body", *other)
    schema = T.StructType(given.schema.fields[:2])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_STEP):
                part = batch.slice(at, ROWS_PER_STEP)
                texts = part.column(1).to_pylist()
                new = [None if t is None else step(t, *o) for t, *o in zip(texts, *[c.to_pylist() for c in part.columns[2:]])]
                stay = pa.array([t is None or n is not None for t, n in zip(texts, new)], pa.bool_())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(new, pa.binary())], names=["row", "body"]).filter(stay)

    return unpacked(given.mapInArrow(run, schema), columns, **{text_col: F.col("body").cast("string")})
