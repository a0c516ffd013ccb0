"""Token ids as length-delimited binary records with an offset index.

Layout of a record file, the framing that TFRecord readers understand:

    length   unsigned 64 bit, little-endian
    check    masked CRC-32C of the length
    payload  `length` bytes
    check    masked CRC-32C of the payload

A payload is a document id (signed 64 bit), a flag byte and the token ids. The
flag's first bit says that the id is null, its second that token ids take 32
bits each; otherwise they take 16. The index file beside it holds the
offset of every record and the end of the file as unsigned 64-bit integers,
so a reader can fetch records in any order.
"""

from __future__ import annotations

import json
import os
import string
import struct
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.stores import AttemptFile, opened, saved
from shoplens.llm.texts import LONG_WORD_BYTES, ROWS_PER_STEP, WORDS_REMEMBERED, id_and_text, remembered

HEAD = "<qB"
HEAD_SIZE = struct.calcsize(HEAD)
#: Bytes that the checksum handles side by side.
_LANE = 64
_MARKS = string.punctuation.encode()
#: Words of letters that are encoded as one text.
_TOGETHER = 1_000
MANIFEST = "part int, records_path string, index_path string, documents long, tokens long"


def _pair_table() -> np.ndarray:
    """CRC-32C of every pair of bytes, starting from 0."""
    table = np.arange(1 << 16, dtype=np.uint32)
    for _ in range(16):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0x82F63B78), table >> 1)
    return table


_PAIR = _pair_table()


def _after_lane() -> np.ndarray:
    """Two tables: what each half of a checksum becomes once a lane of zeros follows."""
    state = np.stack([np.arange(1 << 16, dtype=np.uint32), np.arange(1 << 16, dtype=np.uint32) << 16])
    for _ in range(_LANE // 2):
        state = _PAIR[state & 0xFFFF] ^ (state >> 16)
    return state


_LOW, _HIGH = _after_lane()


def crc32c(messages: list[bytes]) -> np.ndarray:
    """CRC-32C of each message; messages have four bytes at least.

    The checksum is linear: all 64-byte lanes of all messages are reduced side
    by side, then each message's lanes are folded together. Leading zeros
    don't change a checksum that starts at 0, so messages are padded in front.
    """
    if not messages:
        return np.zeros(0, np.uint32)
    lanes = np.array([-(-len(m) // _LANE) for m in messages])
    first = np.cumsum(lanes) - lanes
    data = np.zeros(int(lanes.sum()) * _LANE, np.uint8)
    for m, n, at in zip(messages, lanes, first):
        start = (at + n) * _LANE - len(m)
        data[start : start + len(m)] = np.frombuffer(m, np.uint8)
        # The usual initial value of all ones equals flipping the first four bytes.
        data[start : start + 4] ^= 0xFF
    pairs = np.ascontiguousarray(data.view("<u2").reshape(-1, _LANE // 2).T)
    state = np.zeros(pairs.shape[1], np.uint32)
    for column in pairs:
        state = _PAIR[(state ^ column) & 0xFFFF] ^ (state >> 16)
    out = np.zeros(len(messages), np.uint32)
    for k in range(int(lanes.max())):
        live = np.flatnonzero(lanes > k)
        before = out[live]
        out[live] = _LOW[before & 0xFFFF] ^ _HIGH[before >> 16] ^ state[first[live] + k]
    return out ^ np.uint32(0xFFFFFFFF)


def masked(checks: np.ndarray) -> np.ndarray:
    """Rotated and shifted checksums, so that data holding checksums still checks well."""
    checks = checks.astype(np.uint32)
    return ((checks >> 15) | (checks << 17)) + np.uint32(0xA282EAD8)


def frame(payloads: list[bytes]) -> list[bytes]:
    """The records of a record file, one for each payload."""
    sizes = [struct.pack("<Q", len(p)) for p in payloads]
    heads, tails = masked(crc32c(sizes)), masked(crc32c(payloads))
    return [b"".join((n, h.tobytes(), p, t.tobytes())) for n, h, p, t in zip(sizes, heads, payloads, tails)]


def unframe(data: bytes, ends: np.ndarray) -> list[bytes]:
    """Payloads of consecutive records; `ends` has where each ends in `data`.

    Raises ValueError where a length or checksum doesn't hold.
    """
    starts = [0, *ends[:-1].tolist()]
    records = [data[a:b] for a, b in zip(starts, ends.tolist())]
    payloads = [r[12:-4] for r in records]
    sizes = [r[:8] for r in records]
    stored = np.frombuffer(b"".join(r[8:12] + r[-4:] for r in records), "<u4").reshape(-1, 2)
    if (sizes != [struct.pack("<Q", len(p)) for p in payloads]
            or (masked(crc32c(sizes)) != stored[:, 0]).any() or (masked(crc32c(payloads)) != stored[:, 1]).any()):
        raise ValueError("a token record is damaged")
    return payloads


class TokenIds:
    """Token ids of whole texts, through a tokenizer that drops white space.

    Such a tokenizer never joins what white space separates, so each distinct
    word is encoded once and remembered. Where it also cuts between letters and
    the marks after them, a word with such marks is put together from both.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        # Normalising takes a third of the time; lower-case ASCII mostly stays as it is.
        self._plain = Tokenizer.from_str(tokenizer_json)
        rules = self._plain.normalizer
        lower = [chr(c) for c in range(0x21, 0x7F) if not chr(c).isupper()]
        if rules is not None and all(rules.normalize_str(c) == c for c in lower):
            self._plain.normalizer = None
        # Which ids end a word, for models that mark this.
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._ends[[i for piece, i in vocabulary.items() if suffix and piece.endswith(suffix)]] = True
        self._cuts: dict[tuple[str, int], bool] = {}
        self._known: dict[bytes, bytes] = {}

    def _cut_between(self, letter: str, mark: int) -> bool:
        """Whether the tokenizer cuts between a letter and the ASCII mark after it."""
        if (letter, mark) not in self._cuts:
            text, rules, cutter = letter + chr(mark), self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
            parts = cutter.pre_tokenize_str(rules.normalize_str(text) if rules else text) if cutter else []
            self._cuts[letter, mark] = len(parts) == 2 and parts[1][0] == chr(mark)
        return self._cuts[letter, mark]

    def _one_by_one(self, tokenizer: Tokenizer, words: list[bytes]) -> dict[bytes, bytes]:
        found = tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)
        return {w: np.array(e.ids, "<u4").tobytes() for w, e in zip(words, found)}

    def _together(self, tokenizer: Tokenizer, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of words that have letters only, from a few long texts.

        Each such word gives one end or more, so as many ends as words mean one for each.
        """
        groups = [words[at : at + _TOGETHER] for at in range(0, len(words), _TOGETHER)]
        out = {}
        for group, found in zip(groups, tokenizer.encode_batch_fast([b" ".join(g).decode() for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = (np.flatnonzero(self._ends[ids]) + 1) * ids.itemsize
            if len(ends) == len(group):
                data, ends = ids.tobytes(), ends.tolist()
                out.update(zip(group, [data[a:b] for a, b in zip([0, *ends], ends)]))
            else:
                out.update(self._one_by_one(tokenizer, group))
        return out

    def _encode(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of new words, and of the parts that some were put together from."""
        letters, other, marked = set(), set(), []
        for word in words:
            stem = word.rstrip(_MARKS)
            text = stem.decode("utf-8", "replace")
            if not text.isalpha():
                other.add(word)
            elif len(stem) == len(word):
                letters.add(word)
            elif self._cut_between(text[-1], word[len(stem)]):
                marks = word[len(stem) :]
                marked.append((word, stem, marks))
                letters.add(stem)
                other.add(marks)
            else:
                other.add(word)
        known, out = self._known, {}
        for some, encode in ((letters, self._together), (other, self._one_by_one)):
            some = some.difference(known)
            plain = [w for w in some if w.isascii() and w.islower()]
            out |= encode(self._plain, plain) | encode(self._tokenizer, list(some.difference(plain)))
        for word, *parts in marked:
            out[word] = b"".join([out[p] if p in out else known[p] for p in parts])
        return out

    def of(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        # Letters can't be lowered before marks from U+0300 to U+037F are composed with them.
        split = [(t if b"<" in t or b"\xcc" in t or b"\xcd" in t else t.lower()).split() for t in texts]
        known = self._known
        new = self._encode(set().union(*split).difference(known))
        if len(known) + len(new) <= WORDS_REMEMBERED:
            long = {w: new.pop(w) for w in [w for w in new if len(w) > LONG_WORD_BYTES]}
            known.update(new)
            if not long:
                return [b"".join(map(known.__getitem__, words)) for words in split]
            new = long
        return [b"".join([new[w] if w in new else known[w] for w in words]) for words in split]


def write_records(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and write the ids to record files in ascending id order.

    Returns the manifest, also stored under `folder`: one row for each file,
    with its place in the order, its index and its counts. `end_id` follows
    each document. Null and empty texts give a record with the end id alone;
    rows with a null id come first; repeated rows are all kept, rows with
    equal ids in a fixed order of their texts. An empty table gives an empty
    manifest.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    wide = Tokenizer.from_str(tokenizer_json).get_vocab_size() > 1 << 16 or end_id >= 1 << 16
    end = struct.pack("<I", end_id)
    files = f"{folder.rstrip('/')}/files"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = remembered(("token ids", shared.value), lambda: TokenIds(shared.value))
        part = TaskContext.get().partitionId()
        records, offsets, documents, tokens = None, [0], 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_STEP):
                ids, texts = (c.to_pylist() for c in batch.slice(at, ROWS_PER_STEP).columns[:2])
                payloads = []
                for doc, found in zip(ids, encoder.of([t or b"" for t in texts])):
                    found = np.frombuffer(found + end, "<u4")
                    payloads.append(struct.pack(HEAD, doc or 0, (doc is None) + 2 * wide) + (found if wide else found.astype("<u2")).tobytes())
                    tokens += len(found)
                framed = frame(payloads)
                records = records or AttemptFile(files, f"part-{part:06d}", ".tokens")
                records.write(b"".join(framed))
                offsets += accumulate(map(len, framed), initial=offsets.pop())
                documents += len(framed)
        if records:
            records.close()
            index = AttemptFile(files, f"part-{part:06d}", ".index")
            index.write(np.array(offsets, "<u8").tobytes())
            index.close()
            row = (part, records.path, index.path, documents, tokens)
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], names=["part", "records_path", "index_path", "documents", "tokens"]).cast(
                pa.schema([("part", pa.int32()), ("records_path", pa.string()), ("index_path", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]))

    rows = id_and_text(docs, id_col, text_col).withColumn("tie", F.xxhash64("body"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    return saved(ordered.mapInArrow(write, MANIFEST), "token-manifest", f"{folder.rstrip('/')}/manifest")


def read_records(spark: SparkSession, folder: str, shuffle_seed: int | None = None) -> DataFrame:
    """The documents of a folder of record files, checked against their checksums.

    Columns: `doc_id`, `start` (token ids of all documents before it in stored
    order), `n_tokens` and `ids` (little-endian unsigned 32-bit token ids).
    With a seed, each file's records are fetched in a random order through the
    offset index, as a training run would.
    """
    # One manifest row for each file, so this list is short.
    files = sorted(spark.read.schema(MANIFEST).parquet(f"{folder.rstrip('/')}/manifest").collect())
    starts = accumulate((f.tokens for f in files), initial=0)
    listed = spark.createDataFrame([(f.part, f.records_path, f.index_path, s) for f, s in zip(files, starts)], "part int, records_path string, index_path string, start long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _read_file(row, shuffle_seed)

    return listed.repartition(max(1, len(files))).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _read_file(file: dict, shuffle_seed: int | None) -> Iterator[pa.RecordBatch]:
    system, inside = opened(file["index_path"])
    with system.open_input_stream(inside, compression=None) as f:
        offsets = np.frombuffer(f.read(), "<u8").astype(np.int64)
    system, inside = opened(file["records_path"])
    # Sizes follow from the offsets: framing takes 16 bytes, the head 9.
    with system.open_input_file(inside) as f:
        f.seek(12)
        width = 4 if f.read(HEAD_SIZE)[-1] & 2 else 2
        counts = (np.diff(offsets) - 16 - HEAD_SIZE) // width
        starts = file["start"] + np.cumsum(counts) - counts
        groups = [np.arange(a, min(a + ROWS_PER_STEP, len(counts))) for a in range(0, len(counts), ROWS_PER_STEP)]
        if shuffle_seed is not None:
            order = np.random.default_rng([shuffle_seed, file["part"]]).permutation(len(counts))
            groups = [order[g] for g in groups]
        for rows in groups:
            if shuffle_seed is None:
                f.seek(int(offsets[rows[0]]))
                payloads = unframe(f.read(int(offsets[rows[-1] + 1] - offsets[rows[0]])), offsets[rows + 1] - offsets[rows[0]])
            else:
                payloads = []
                for r in rows:
                    f.seek(int(offsets[r]))
                    payloads += unframe(f.read(int(offsets[r + 1] - offsets[r])), offsets[r + 1 : r + 2] - offsets[r])
            heads = [struct.unpack_from(HEAD, p) for p in payloads]
            ids = [np.frombuffer(p, f"<u{width}", offset=HEAD_SIZE).astype("<u4").tobytes() for p in payloads]
            yield pa.RecordBatch.from_arrays(
                [pa.array([None if flag & 1 else doc for doc, flag in heads], pa.int64()), pa.array(starts[rows]), pa.array(counts[rows]), pa.array(ids, pa.binary())],
                names=["doc_id", "start", "n_tokens", "ids"])
