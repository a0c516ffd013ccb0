"""SentencePiece encoding that keeps track of where each piece came from.

Texts are normalised here, through the model's own compiled character map, and
each normalised byte remembers the source byte it stands for. The sentencepiece
library then cuts the normalised text into pieces, and every piece is projected
back to a span of the original text.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from shoplens.llm.texts import LONG_WORD_BYTES, ROWS_PER_STEP, WORDS_REMEMBERED, id_and_text, remembered

SPACE = "▁"
_SPACE = SPACE.encode()
#: A word with the spaces before it.
_SPACED_WORD = re.compile(rb"(?:%s)*(?:(?!%s).)+|(?:%s)+" % (_SPACE, _SPACE, _SPACE), re.DOTALL)
#: Kinds of pieces in a model file.
UNKNOWN, CONTROL, BYTE = 2, 3, 6


class CharacterMap:
    """The replacements of a compiled character map, found by their longest prefix.

    The map starts with the size of a double-array trie, followed by the trie
    itself (32-bit units) and the replacements, each ended by a zero byte.
    """

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self._units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self._texts = compiled[4 + size :]

    def __bool__(self) -> bool:
        return bool(self._units)

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest entry that starts at a place, and its replacement."""
        jump = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
        found, units = None, self._units
        place = jump(units[0])
        for end in range(at, len(text)):
            place ^= text[end]
            if place >= len(units) or units[place] & 0x800000FF != text[end]:
                break
            leaf = units[place] >> 8 & 1
            place ^= jump(units[place])
            if leaf:
                found = end + 1 - at, units[place] & 0x7FFFFFFF
        return found and (found[0], self._texts[found[1] : self._texts.index(b"\0", found[1])])


def _words(text: bytes) -> list[bytes]:
    """Words of a normalised text, each with the spaces before it but for the first of them."""
    if _SPACE + _SPACE in text:
        return [w[len(_SPACE) :] for w in _SPACED_WORD.findall(text)]
    return text[len(_SPACE) :].split(_SPACE) if text else []


class PieceEncoder:
    """Encodes and decodes with one model."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        rules = spec.normalizer_spec
        self._map = CharacterMap(rules.precompiled_charsmap)
        self._prefix, self._trim = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        # The same pieces for text that is normalised already.
        rules.precompiled_charsmap, rules.add_dummy_prefix, rules.remove_extra_whitespaces = b"", False, False
        self._cutter = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        self._lengths = np.array([1 if p.type == BYTE else 0 if p.type == CONTROL else len(p.piece.encode()) for p in spec.pieces], np.int64)
        self._unknown = next((i for i, p in enumerate(spec.pieces) if p.type == UNKNOWN), -1)
        # Where no piece goes on after a word's end, words can be encoded one by one.
        self._by_word = self._prefix and not any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in spec.pieces)
        self._known: dict[bytes, bytes] = {}

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the source byte it stands for."""
        if not text:
            return b"", np.zeros(1, np.int64)
        if not self._map and not self._trim:
            data = np.frombuffer(text, np.uint8)
            places = np.repeat(np.arange(len(data) + 1), np.append(np.where(data == 0x20, len(_SPACE), 1), 1))
            before = _SPACE * self._prefix
            return before + text.replace(b" ", _SPACE), np.concatenate([np.zeros(len(before), np.int64), places])
        parts: list[tuple[int, bytes]] = [(0, b" ")] if self._prefix else []
        at = 0
        while at < len(text):
            found = self._map.longest(text, at) if self._map else None
            length = found[0] if found else next((n for n in (1, 2, 3) if at + n >= len(text) or text[at + n] & 0xC0 != 0x80), 4)
            parts.append((at, found[1] if found else text[at : at + length]))
            at += length
        out, places = bytearray(), []
        for source, part in parts:
            for k in range(len(part)):
                if part[k] != 0x20:
                    out.append(part[k])
                    places.append(source)
                elif not self._trim or (out[-3:] != _SPACE and (out or self._prefix)) :
                    out += _SPACE
                    places += [source] * 3
        while self._trim and out.endswith(_SPACE):
            del out[-3:], places[-3:]
        return bytes(out), np.array([*places, len(text)], np.int64)

    def _cut(self, texts: list[bytes]) -> list[list[int]]:
        return self._cutter.encode([t.decode("utf-8", "replace") for t in texts], num_threads=1)

    def _ids(self, normalised: list[bytes]) -> list[np.ndarray]:
        if not self._by_word:
            return [np.array(x, np.int32) for x in self._cut(normalised)]
        split = [_words(t) for t in normalised]
        known = self._known
        new = list(set().union(*split).difference(known))
        added = {w: np.array(x, np.int32).tobytes() for w, x in zip(new, self._cut([_SPACE + w for w in new]))}
        if len(known) + len(added) <= WORDS_REMEMBERED // 4:
            long = {w: added.pop(w) for w in [w for w in added if len(w) > LONG_WORD_BYTES]}
            known.update(added)
            if not long:
                return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in split]
            added = long
        return [np.frombuffer(b"".join([added[w] if w in added else known[w] for w in words]), np.int32) for words in split]

    def encode(self, texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Piece ids of each text with the first byte and the end of the source span of each."""
        normalised = [self.normalise(t) for t in texts]
        out = []
        for (text, places), ids in zip(normalised, self._ids([t for t, _ in normalised])):
            lengths = self._lengths[ids]
            if self._unknown in ids:
                shown = self._cutter.encode(text.decode("utf-8", "replace"), out_type=str)
                lengths = np.where(ids == self._unknown, [len(p.encode()) for p in shown], lengths)
            ends = np.cumsum(lengths)
            out.append((ids, places[ends - lengths].astype(np.int32), places[ends].astype(np.int32)))
        return out


def loaded(model: bytes) -> PieceEncoder:
    """One encoder for each worker process, kept between tasks."""
    return remembered(("pieces", model), lambda: PieceEncoder(model))


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values), pa.int32()))


def encode_pieces(docs: DataFrame, model_path: str, end_id: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, piece `ids`, and `starts` and `ends` of each piece as bytes of the UTF-8 text.

    The ids are those of the sentencepiece library without sampling. With an
    `end_id`, each text ends with it, at an empty span. Null and empty texts
    have no other pieces. Repeated rows and null ids are kept as they are.
    """
    with open(model_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    last = np.array([] if end_id is None else [end_id], np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_STEP):
                part = batch.slice(at, ROWS_PER_STEP)
                texts = [t or b"" for t in part.column(1).to_pylist()]
                found = encoder.encode(texts)
                tails = [np.full(len(last), len(t), np.int32) for t in texts]
                columns = [[np.concatenate([f[k], last if k == 0 else tail]) for f, tail in zip(found, tails)] for k in range(3)]
                yield pa.RecordBatch.from_arrays([part.column(0), *map(_lists, columns)], names=["doc_id", "ids", "starts", "ends"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """`doc_id`, `ids` and the text that the ids stand for, as `decoded`; null ids give a null text."""
    with open(model_path, "rb") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = loaded(shared.value).decoder
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_STEP):
                part = batch.slice(at, ROWS_PER_STEP)
                ids = part.column(1).to_pylist()
                texts = iter(decoder.decode([x for x in ids if x is not None], num_threads=1) if any(x is not None for x in ids) else [])
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array([None if x is None else next(texts) for x in ids], pa.string())], names=["doc_id", "ids", "decoded"])

    return encoded.select(F.col("doc_id"), F.col("ids")).mapInArrow(run, "doc_id long, ids array<int>, decoded string")
