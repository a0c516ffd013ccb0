"""A learned quality score for documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm import subwords
from shoplens.llm.texts import id_and_text, map_rows


def cased_words(text: bytes | None) -> list[bytes]:
    """Words with their punctuation and capitals, which say much about quality."""
    return text.split() if text else []


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = subwords.SAMPLE_ROWS) -> subwords.Model:
    """A model of `labels.quality` (0 or 1) from `rows` labelled documents.

    `docs` has `doc_id` and `text`, `labels` has `doc_id` and `quality`. Null
    labels are ignored; of several labels for one document the lowest counts.
    """
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    # The sample has a bounded number of rows of three numbers.
    picked = F.broadcast(subwords.sample(known, rows, "doc_id"))
    return subwords.learn(id_and_text(docs).join(picked, "doc_id"), cased_words)


def score_quality(docs: DataFrame, model: subwords.Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id` and `score` of each row: how likely its quality is 1.

    Null and empty texts score as what the model expects before reading. A
    model that has seen one class only always answers that class; one without
    classes answers 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scorers: list[subwords.Scorer] = []

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not scorers:
            scorers.append(subwords.Scorer(shared.value, cased_words))
        classes = shared.value.classes
        texts = batch.column(1).to_pylist()
        scores = [float(scorers[0].of(t)[classes.index(1)]) if 1 in classes else 0.0 for t in texts] if classes else [0.5] * len(texts)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return map_rows(id_and_text(docs, id_col, text_col), step, "doc_id long, score double")
