"""Benchmark passages in training documents.

All benchmark items go into one generalised suffix automaton: a graph in which
each path from the start spells some run of words of some item. Reading a
document along it gives, at each word, the longest run ending there that some
item has too.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.stores import saved
from shoplens.llm.texts import ROWS_PER_STEP, edit_texts, id_and_text, merged, packed_texts, plain_words, without_words

#: Words of benchmark items that one automaton holds, some 150 MB in each Python worker.
WORDS_AT_ONCE = 200_000


class SuffixAutomaton:
    """All runs of words of a set of items."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._add(last, word)
        # Items by the state of each of their windows, and items shorter than a window by their own state.
        self.owners: dict[int, set[str]] = {}
        self.short: dict[int, tuple[int, set[str]]] = {}
        for name, words in items:
            state, length = 0, 0
            for word in words:
                state, length = self.follow(state, length, word)
                if length >= window:
                    self._name(self.owners.setdefault(self.holding(state, window), set()), name)
            if 0 < len(words) < window:
                state = self.holding(state, len(words))
                self._name(self.short.setdefault(state, (len(words), set()))[1], name)
        # The longest suffix of each state that is a short item, 0 if there is none.
        self.short_end = [0] * len(self.length)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            self.short_end[state] = state if state in self.short else self.short_end[self.link[state]]

    @staticmethod
    def _name(names: set[str], name: str | None) -> None:
        if name is not None:
            names.add(name)

    def _new(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for `word` after `state`, set apart from longer runs if need be."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._new(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def follow(self, state: int, length: int, word: bytes) -> tuple[int, int]:
        """The longest run of some item that ends with `word`, from the one before it."""
        while (target := self.next[state].get(word)) is None:
            state = self.link[state]
            if state < 0:
                return 0, 0
            length = self.length[state]
        return target, length + 1

    def holding(self, state: int, length: int) -> int:
        """The state for the last `length` words of what `state` stands for."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def read(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str], int]:
        """Spans of `words` that windows of items cover, those items, and the longest match."""
        spans, names, longest = [], set(), 0
        state = length = 0
        following, window, short, short_end = self.next, self.window, self.short, self.short_end
        for i, word in enumerate(words):
            target = following[state].get(word)
            if target is None:
                state, length = self.follow(state, length, word)
            else:
                state, length = target, length + 1
            if length > longest:
                longest = length
            if length >= window:
                spans.append((i - length + 1, i))
                names |= self.owners[self.holding(state, window)]
            at = short_end[state]
            while at:
                if short[at][0] <= length:
                    spans.append((i - short[at][0] + 1, i))
                    names |= short[at][1]
                at = short_end[self.link[at]]
        return merged(spans), names, longest


def _automata(items: DataFrame, window: int, id_col: str, text_col: str) -> Iterator[SuffixAutomaton]:
    """Automata of bounded size that together hold all items."""
    rows = items.select(F.col(f"`{id_col}`").cast("string").alias("item"), F.col(f"`{text_col}`").cast("binary").alias("body"))
    size = rows.agg(F.sum(F.length("body"))).first()[0] or 0
    blocks = 1 + size // (6 * WORDS_AT_ONCE)
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == block)
        yield SuffixAutomaton([(r.item, plain_words(bytes(r.body) if r.body else None)) for r in part.toLocalIterator()], window)


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Words of each document that lie in an occurrence of `window` consecutive words of an item.

    An item of fewer words counts as one window. Columns: `doc_id`, `n_words`,
    `n_hit`, `spans` (first and last word of each), `items` (ids as strings,
    sorted) and `longest` (words of the longest run shared with an item). Null
    and empty texts have no words. Items with a null id mark words without
    being named; items without words mark none. Repeated rows are all
    returned. More items than one automaton holds are read in turn.
    """
    rows = _marked(id_and_text(docs, id_col, text_col), items, window, item_id_col, item_text_col)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return rows.select("doc_id", "n_words", n_hit.alias("n_hit"), "spans", F.array_sort("items").alias("items"), "longest")


def _marked(texts: DataFrame, items: DataFrame, window: int, item_id_col: str, item_text_col: str) -> DataFrame:
    """`texts` (with the text as `body`) and what all automata together find in each."""
    empty = F.array()
    rows = texts.select(
        "*", F.lit(0).cast("long").alias("n_words"), empty.cast("array<struct<first:int,last:int>>").alias("spans"), empty.cast("array<string>").alias("items"), F.lit(0).alias("longest"))
    schema = rows.schema
    context = texts.sparkSession.sparkContext
    read_before = False
    for automaton in _automata(items, window, item_id_col, item_text_col):
        shared = context.broadcast(automaton)
        rows = (saved(rows, "benchmark-leaks") if read_before else rows).mapInArrow(_reader(shared), schema)
        read_before = True
    return rows


def _reader(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_STEP):
                part = batch.slice(at, ROWS_PER_STEP)
                n_words, spans, names, longest = [], [], [], []
                for text, old_spans, old_names, old_longest in zip(*(part.column(c).to_pylist() for c in ("body", "spans", "items", "longest"))):
                    words = plain_words(text)
                    found, named, most = automaton.read(words)
                    n_words.append(len(words))
                    spans.append([{"first": a, "last": b} for a, b in merged([*found, *((s["first"], s["last"]) for s in old_spans)])])
                    names.append(list(named.union(old_names)))
                    longest.append(max(most, old_longest))
                new = {"n_words": n_words, "spans": spans, "items": names, "longest": longest}
                yield pa.RecordBatch.from_arrays([pa.array(new[f.name], f.type) if f.name in new else part.column(f.name) for f in part.schema], schema=part.schema)

    return run


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = 10, most_covered: float = 0.5, text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """`docs` without the words that `find_leaks` marks.

    A document of which items cover more than the share `most_covered` goes
    altogether. Other documents and columns stay as they are.
    """
    marked = _marked(packed_texts(docs, text_col), items, window, item_id_col, item_text_col)
    return edit_texts(marked, docs.columns, text_col, ["spans", "n_words"], _cutter(most_covered))


def _cutter(most_covered: float):
    def cut(text: bytes, marked: list[dict], n_words: int) -> bytes | None:
        spans = [(s["first"], s["last"]) for s in marked]
        if not spans:
            return text
        if sum(b - a + 1 for a, b in spans) > most_covered * n_words:
            return None
        return without_words(text, spans)

    return cut
