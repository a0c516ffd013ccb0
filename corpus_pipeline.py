"""From raw documents to token pieces for training, in five stages.

    python corpus_pipeline.py FOLDER

reads `documents` and `benchmark` from FOLDER, prints a sample of the encoded
documents and says where they are stored. Every stage writes its result to the
shared folder of the cluster, and the next one starts from those files.
TOKENIZER_DIR names the folder of the piece model.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, fuzzy_passages, pieces, quality_rules, simhash
from shoplens.llm.queries import tokenizer_file
from shoplens.llm.stores import saved
from shoplens.llm.texts import load_table


def _recounted(docs: DataFrame) -> DataFrame:
    """The documents with `n_chars` brought in line with their text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the standard quality rules."""
    return quality_rules.keep_good(docs, quality_rules.STANDARD)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, width=3, distance=3)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier one has."""
    return _recounted(fuzzy_passages.remove_repeats(docs, least_words=50, least_identity=0.8))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that benchmark items have too."""
    return _recounted(decontamination.remove_leaks(docs, load_table(spark, sf_dir, "benchmark"), window=10, most_covered=0.5))


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document, with the bytes of the text that each piece stands for."""
    return pieces.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), end_id=2)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicate documents", distinct_documents),
    ("repeated passages", without_repeated_passages),
    ("benchmark passages", without_benchmark_passages),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents of a folder."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    encoded = run(SparkSession.builder.getOrCreate(), sys.argv[1])
    encoded.show(5)
    print(encoded.inputFiles()[0].rpartition("/")[0])
