"""Corpus queries over a folder of text tables, as `(spark, folder) -> DataFrame`.

Each applies one operator of this package with the settings used in
production and derives compact columns from its output. Tokenizer files are
taken from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, language_id, pieces, quality_model, quality_rules, ranked_search, secrets, simhash, suffix_passages, token_records, warc, whitening
from shoplens.llm.texts import load_table
from shoplens.sources.storage import run_folder


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A number from 0 up to `folds` that depends on the document's id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def encoded_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts, positions and checksums of all documents, read back from record files."""
    out = run_folder(spark, "token-records")
    token_records.write_records(load_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), out, end_id=2)
    return token_records.read_records(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(load_table(spark, folder, "documents"), width=3, distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and rule failures of each document, with the verdict of the standard policy."""
    rows = quality_rules.ledger(load_table(spark, folder, "documents"))
    good = quality_rules.passes(quality_rules.BASE)
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~good).alias("base_failed"), (good & quality_rules.passes(quality_rules.STANDARD)).alias("kept"), "failures")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and in which items."""
    found = decontamination.find_leaks(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "longest")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of each document; a fifth of the labels is held out."""
    docs, labels = load_table(spark, folder, "documents"), load_table(spark, folder, "labels")
    model = quality_model.learn_quality(docs, labels.where(_fold(5) != 0))
    scored = quality_model.score_quality(docs, model)
    return scored.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out."""
    docs = load_table(spark, folder, "documents")
    model = language_id.learn_languages(docs.where(_fold(4) != 2))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "accepted")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document and the text that they decode to, as digests."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = pieces.decode_pieces(pieces.encode_pieces(load_table(spark, folder, "documents"), model, end_id=2), model)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the WARC archives hold of each page: payload size and digest, and which page it repeats."""
    out, pages = run_folder(spark, "archives"), load_table(spark, folder, "pages")
    warc.write_archives(pages, out, captured_at="2024-01-01T00:00:00Z")
    return warc.read_pages(pages, out).select("page_id", "payload_bytes", "payload_digest", F.col("kind").alias("record_type"), "refers_to")


def exact_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that stand word for word in several documents."""
    return suffix_passages.repeated_passages(load_table(spark, folder, "documents"), least_words=50)


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    found = secrets.find_secrets(load_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(secrets.as_text("known"), 256).alias("base_sha256"), secrets.as_text("spans").alias("spans"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return ranked_search.best_documents(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"), most=10)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of each embedding, a row for each component."""
    return whitening.whitened(load_table(spark, folder, "embeddings"), components=8)
