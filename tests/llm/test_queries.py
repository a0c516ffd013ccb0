"""Every column of the corpus queries against plain versions, over whole tables."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from shoplens.llm import queries
from shoplens.llm.queries import tokenizer_file
from tests.conftest import data_root

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(f"{data_root()}/{f}")]
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def table(folder, name, columns):
    return duckdb.sql(f"SELECT {columns} FROM '{data_root()}/{folder}/{name}.parquet'").fetchall()


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def found(spark, query, folder, columns):
    rows = query(spark, f"{data_root()}/{folder}").select(*columns.split()).collect()
    return sorted(map(tuple, rows))


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.param


@pytest.fixture()
def texts(folder):
    return sorted(table(folder, "documents", "doc_id, text"))


def test_token_records(spark, folder, texts):
    tokenizer, start, wanted = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), 0, []
    for doc, text in texts:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        wanted.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert found(spark, queries.encoded_token_records, folder, "doc_id start n_tokens ids_crc32") == wanted


def test_piece_round_trip(spark, folder, texts):
    library, wanted = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model")), []
    for doc, text in texts:
        ids = library.encode(text or "", add_eos=True)
        wanted.append((doc, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids))))
    assert found(spark, queries.piece_round_trip, folder, "doc_id n_tokens ids_sha256 decoded_sha256") == wanted


def test_benchmark_leaks(spark, folder, texts):
    windows = defaultdict(set)
    for item, text in table(folder, "benchmark", "item_id, text"):
        words = PLAIN.findall(lowered(text))
        for i in range(max(len(words) - 9, 1) if words else 0):
            windows[tuple(words[i : i + 10])].add(str(item))
    sizes, wanted = {len(w) for w in windows}, []
    for doc, text in texts:
        words, hit, items = PLAIN.findall(lowered(text)), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if names := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= names
        wanted.append((doc, len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    assert found(spark, queries.benchmark_leaks, folder, "doc_id n_words n_hit n_items items_sha256 contaminated") == wanted


def test_quality_ledger(spark, folder, texts):
    wanted = []
    for doc, text in texts:
        words = SPACED.findall(text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)})
        lines = [line for line in (text or "").split("\n") if SPACED.search(line)]
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        wanted.append((doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated, failed))
    got = found(spark, queries.quality_ledger, folder, "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept")
    assert [r[:-1] for r in got] == wanted and not any(r[-1] and r[-2] for r in got) and any(r[-1] for r in got)


def test_fingerprints(spark, folder, texts):
    prints = {}
    for doc, text in texts:
        words = SPACED.findall(lowered(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {doc: doc for doc in prints}

    def top(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 3:
                low, high = sorted((top(a), top(b)))
                root[high] = low
    assert found(spark, queries.near_duplicate_fingerprints, folder, "doc_id fingerprint component_id") == [(d, f"{p:016x}", top(d)) for d, p in prints.items()]


def test_archived_pages(spark, folder):
    pages = {page: (html or "").encode() for page, html in table(folder, "pages", "page_id, html")}
    newest = {payload: page for page, payload in sorted(pages.items())}
    wanted = []
    for page, payload in sorted(pages.items()):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        wanted.append((page, len(payload), digest, *(("response", None) if newest[payload] == page else ("revisit", newest[payload]))))
    assert found(spark, queries.archived_pages, folder, "page_id payload_bytes payload_digest record_type refers_to") == wanted


def test_held_out_documents_are_judged_right(spark):
    folder = "sf0.01"
    quality = dict(table(folder, "labels", "doc_id, quality"))
    scores = found(spark, queries.quality_scores, folder, "doc_id held_out score predicted")
    assert all(held == (zlib.crc32(str(doc).encode()) % 5 == 0) and 0 <= score <= 1 and predicted == (score >= 0.3) for doc, held, score, predicted in scores)
    good, bad = ([s for doc, held, s, _ in scores if held and quality.get(doc) == q] for q in (1, 0))
    assert sum((g > b) + (g == b) / 2 for g in good for b in bad) > 0.95 * len(good) * len(bad)
    known = {doc: lang for doc, lang, text in table(folder, "documents", "doc_id, lang, text") if lang and text and any(map(str.isalpha, text))}
    langs = found(spark, queries.document_languages, folder, "doc_id held_out lang_pred score")
    assert all(held == (zlib.crc32(str(doc).encode()) % 4 == 2) for doc, held, _, _ in langs)
    right = [known[doc] == lang for doc, held, lang, _ in langs if held and doc in known]
    assert sum(right) > 0.95 * len(right)
