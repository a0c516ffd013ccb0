"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np

from shoplens.llm import ranked_search
from tests.llm.conftest import document

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, most):
    texts = {i: words(t) for i, t in docs if words(t)}
    n_docs, n_all = len(texts), sum(map(len, texts.values()))
    known = Counter(w for t in texts.values() for w in set(t))
    out = set()
    for item, text in items:
        scores = []
        for doc, found in texts.items():
            counts, m = Counter(found), 100 - 75 + 75 * len(found) * n_docs // n_all
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * known[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 8 * m)) for w in words(text) if counts[w])
            scores.append((-score, doc))
        out |= {(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:most]) if score}
    return out


def test_best_documents_equal_scoring_all(spark, odd_documents, no_documents, monkeypatch):
    random = np.random.default_rng(9)
    vocabulary = [f"word{i}" for i in range(400)] + ["É", "漢字", "A1"]
    draw = lambda n: " ".join(vocabulary[min(int(i), 402)] for i in random.zipf(1.3, n) - 1)
    texts = [(i, draw(int(random.choice([1, 5, 60, 400, 3000], p=[0.1, 0.2, 0.4, 0.25, 0.05])))) for i in range(900)]
    texts += [(900, None), (901, ""), (902, texts[5][1]), (903, texts[5][1]), (904, "word7 " * 500), (905, " ... ")]
    items = [("a", draw(30)), ("b", draw(8)), ("c", texts[5][1]), ("d", None), ("e", "never seen"), ("f", "WORD7 word7, word7"), ("g", vocabulary[399]), ("h", "word0")]
    docs = spark.createDataFrame([document(i, t) for i, t in texts], odd_documents.schema)
    asked = spark.createDataFrame([*items, items[0]], "item_id string, text string")
    for size in (ranked_search.ITEM_BYTES, 100):
        monkeypatch.setattr(ranked_search, "ITEM_BYTES", size)
        got = ranked_search.best_documents(docs, asked, 10)
        assert {tuple(r) for r in got.collect()} == ranked(texts, items, 10) and got.count() == len(ranked(texts, items, 10))
    assert ranked_search.best_documents(no_documents, asked).count() == ranked_search.best_documents(docs, asked.limit(0)).count() == 0
    assert ranked_search.best_documents(odd_documents, asked.limit(2)).columns == ["item_id", "rank", "doc_id", "score"]


def test_no_document_exceeds_its_bound(spark, odd_documents):
    texts = {r.doc_id: plain for r in odd_documents.collect() if (plain := ranked_search.plain_words((r.text or "").encode()))}
    weights = {w: 1000 + i for i, w in enumerate(sorted(set().union(*texts.values()))[:500])}
    query = ranked_search.Query([{w: 1 for w in list(weights)[k::7]} for k in range(7)], weights, len(texts), sum(map(len, texts.values())))
    for ids, n_words, size, slices in ranked_search.signatures(odd_documents).collect():
        bounds = query.bounds(np.array(n_words), size, bytes(slices))
        for at, doc in enumerate(ids):
            true = [query.score(i, Counter(texts[doc]), n_words[at]) for i in query.used]
            assert (bounds[:, at] >= true).all()
