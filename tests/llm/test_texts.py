"""Quality rules, learned models, benchmark passages and archives."""

import cProfile
import gc
from collections import Counter

import numpy as np
import pyarrow as pa

from shoplens.llm import anchors, decontamination, language_id, pieces, quality_model, quality_rules, subwords, warc
from shoplens.llm.queries import tokenizer_file
from shoplens.llm.texts import id_and_text, space_words
from tests.llm.conftest import document, sentence


def test_ledger_measures_as_a_plain_loop_does(odd_documents, no_documents):
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    for row in quality_rules.ledger(odd_documents).collect():
        words = texts[row.doc_id].split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    assert quality_rules.ledger(no_documents).count() == 0
    kept = quality_rules.keep_good(odd_documents)
    assert kept.columns == odd_documents.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 5, 5, 9]


def test_ablation_counts_what_each_rule_does(spark):
    rows = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failures long")
    got = {r.rule: tuple(r)[1:] for r in quality_rules.ablation(rows, quality_rules.BASE).collect()}
    assert got == {"few_words": (3, 2, 4), "repeated_windows": (1, 0, 2)}


def test_models_tell_made_up_classes_apart(spark, odd_documents, no_documents):
    good, bad = ["the river runs by the old mill", "a quiet morning in the town"], ["BUY!! NOW!! CHEAP!!", "$$$ *** ### win"]
    docs = spark.createDataFrame([document(i, " ".join([(bad if i % 2 else good)[i // 2 % 2], str(i)]), "xx" if i % 2 else "en") for i in range(200)], odd_documents.schema)
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 = 0 AS INT) AS quality")
    model = quality_model.learn_quality(docs.where("doc_id < 150"), labels)
    for row in quality_model.score_quality(docs, model).where("doc_id >= 150").collect():
        assert (row.score > 0.5) == (row.doc_id % 2 == 0)
    assert all(0 <= r.score <= 1 for r in quality_model.score_quality(odd_documents, model).collect())
    languages = language_id.learn_languages(docs)
    found = {r.doc_id: r for r in language_id.identify_languages(odd_documents, languages).collect()}
    assert {i for i, r in found.items() if r.lang == "und"} == {3, 4, 6}
    nothing = language_id.learn_languages(no_documents)
    assert {r.lang for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}
    assert subwords.has_letter("é".encode()) and not subwords.has_letter(b"12 _!")


def test_text_without_spaces_counts_as_a_whole():
    # Made-up lines that start alike; what tells them apart comes after the first hundred characters.
    random, letters = np.random.default_rng(3), ("天地玄黃宇宙洪荒", "あいうえおかきく")
    texts = [("同" * 100 + "".join(random.choice(list(letters[i % 2]), 300))).encode() for i in range(650)]
    scorer = subwords.Scorer(subwords.train(texts[:600], [i % 2 for i in range(600)], space_words), space_words)
    assert all((scorer.of(t)[1] > 0.5) == i % 2 for i, t in enumerate(texts[600:]))
    assert max(map(len, scorer._place)) <= subwords.LONG_WORD_BYTES


def test_new_words_are_worked_out_together():
    random = np.random.default_rng(4)
    model = subwords.Model([0, 1], random.normal(size=(subwords.BUCKETS, 2)).astype(np.float32), np.zeros(2))
    words = [f"{'né'[i % 2]}{i}x{i * i}".encode() for i in range(2_000)] + [b"a", b"\xff\xfe", b"y" * 300, b"a"]
    scorer, calls = subwords.Scorer(model, space_words), cProfile.Profile()
    found = calls.runcall(scorer.of, b" ".join(words))
    # Several calls for each of a word's features would make scoring take many times as long.
    assert sum(entry.callcount for entry in calls.getstats()) < 12 * len(words)
    features = subwords.Features()
    every = np.concatenate([*(features.of_word(w) for w in words), subwords.pair_buckets(np.array([features.of_word(w)[0] for w in words]))])
    logits = model.scores[every % np.uint64(subwords.BUCKETS)].astype(float).mean(0)
    np.testing.assert_allclose(np.log(found[1] / found[0]), logits[1] - logits[0], rtol=1e-4)


def test_benchmark_passages_are_found_and_removed(spark, odd_documents):
    item, short = sentence(1, 25), "two spaces"
    items = spark.createDataFrame([("a", item), ("b", short), ("c", None), (None, "a row without")], "item_id string, text string")
    found = {r.doc_id: r for r in decontamination.find_leaks(odd_documents, items).collect()}
    assert [(found[i].n_hit, found[i].items) for i in (1, 7, 5, 3, None)] == [(25, ["a"]), (2, ["b"]), (0, []), (0, []), (3, [])]
    clean = decontamination.remove_leaks(odd_documents, items)
    assert clean.columns == odd_documents.columns
    assert all(r.n_hit == 0 for r in decontamination.find_leaks(clean, items).collect())
    # A row of which an item covers more than half goes.
    assert clean.count() == odd_documents.count() - 1
    assert decontamination.find_leaks(odd_documents, items.limit(0)).where("n_hit > 0").count() == 0


def test_many_items_are_removed_as_few_are(spark, odd_documents, monkeypatch):
    words, own = sentence(50, 60).split(), sentence(51, 80)
    items = spark.createDataFrame([("a", " ".join(words[:20])), ("b", " ".join(words[12:27])), ("c", " ".join(words[27:42])), ("d", sentence(52, 30)), ("e", sentence(53, 30))], "item_id string, text string")
    docs = spark.createDataFrame([document(1, f"{own} {' '.join(words[:27])} end"), document(2, f"{sentence(52, 30)} {sentence(54, 40)} {sentence(53, 30)}")], odd_documents.schema)
    for at_once in (decontamination.WORDS_AT_ONCE, 8):
        monkeypatch.setattr(decontamination, "WORDS_AT_ONCE", at_once)
        # Items cover 60 of the second document's 100 words.
        assert [(r.doc_id, r.text.split()) for r in decontamination.remove_leaks(docs, items).collect()] == [(1, [*own.split(), "end"])]


def test_archives_give_back_every_page(spark, scratch_dir):
    # Made-up pages, three of them with the same content.
    rows = [(1, "http://www.a.example/x?q=1#top", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "https://a.example/x?q=1", "<p>same</p>"), (4, "http://b.example", None), (None, "http://[bad", "<p>é</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, scratch_dir + "/w", "2024-01-01T00:00:00Z")
    got = {r.page_id: (r.kind, r.refers_to, r.payload_bytes) for r in warc.read_archives(spark, scratch_dir + "/w").collect()}
    assert got == {1: ("revisit", 3, 11), 2: ("revisit", 3, 11), 3: ("response", None, 11), 4: ("response", None, 0), None: ("response", None, 9)}
    index = warc.CaptureIndex(spark, scratch_dir + "/w")
    captures = index.captures("http://a.example/x?q=1")
    assert {c["page_id"] for c in captures} == {1, 3}
    assert {index.read(c)[6] for c in captures} == {None, b"<p>same</p>"}
    warc.write_archives(pages.limit(0), scratch_dir + "/none", "2024-01-01T00:00:00Z")
    assert warc.read_archives(spark, scratch_dir + "/none").count() == 0


def test_samples_have_their_size_in_any_table(spark):
    rows = spark.range(5_000_000)
    assert subwords.sample(rows, 4, "id").count() == 4
    assert subwords.sample(rows.limit(3), 4, "id").count() == 3 and subwords.sample(rows.limit(0), 4, "id").count() == 0


def test_long_texts_teach_too(spark, odd_documents):
    # Made-up texts of 100,000 words or more each; only they are labelled.
    texts = {i: " ".join([("alpha beta", "gamma delta")[i % 2]] * 50_000 + [sentence(60 + i, 3000)]) for i in range(12)}
    docs = spark.createDataFrame([document(i, t, "ab"[i % 2]) for i, t in texts.items()], odd_documents.schema)
    model = language_id.learn_languages(docs)
    short = spark.createDataFrame([document(1, "beta alpha beta"), document(2, "delta gamma"), document(3, "½ ² Ⅷ ①")], odd_documents.schema)
    assert {r.doc_id: r.lang for r in language_id.identify_languages(short, model).collect()} == {1: "a", 2: "b", 3: "und"}


def test_workers_forget_the_words_of_earlier_steps(spark, odd_documents):
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()

    def held(batches):
        """How many tables of remembered words a worker has after two steps."""
        for batch in batches:
            anchors.short_hashes()[b"word"]
            encoder = pieces.loaded(model)
            encoder.encode([b"some words"])
            assert pieces.loaded(model) is encoder
            gc.collect()
            n = sum(isinstance(o, (anchors.ShortHashes, pieces.PieceEncoder)) for o in gc.get_objects())
            yield pa.RecordBatch.from_arrays([pa.array([n])], names=["n"])

    assert {r.n for r in id_and_text(odd_documents).mapInArrow(held, "n long").collect()} == {1}


def test_pages_are_found_through_the_index(spark, scratch_dir, monkeypatch):
    # Made-up pages; one address has half of them, so its lines fill many blocks.
    monkeypatch.setattr(warc, "LINES_PER_BLOCK", 7)
    rows = [(i, "http://a.example/hot" if i % 2 else f"http://{'bcd'[i % 3]}.example/{i}", f"<p>{i % 50}</p>" * (i % 9)) for i in range(300)] + [(300, None, "x"), (None, "http://[bad", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages.repartition(4), scratch_dir + "/w", "2024-01-01T00:00:00Z")
    assert spark.read.parquet(scratch_dir + "/w/directory").count() > 30
    plain = {tuple(r) for r in warc.read_archives(spark, scratch_dir + "/w").collect()}
    assert len(plain) == 302 and {tuple(r) for r in warc.read_pages(pages, scratch_dir + "/w").collect()} == plain
    asked = spark.createDataFrame([("http://a.example/hot", 1), ("http://b.example/0", 1), ("http://z.example/", 1)] * 2, "address string, page_id int")
    assert sorted(r.page_id for r in warc.read_pages(asked, scratch_dir + "/w", "address").collect()) == [0, *range(1, 300, 2)]
    warc.write_archives(pages.limit(0), scratch_dir + "/none", "2024-01-01T00:00:00Z")
    assert warc.read_pages(pages.limit(0), scratch_dir + "/none").count() == 0
