"""The language of documents, learned from labelled ones."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm import subwords
from shoplens.llm.texts import id_and_text, map_rows, plain_words

UNKNOWN = "und"


def learn_languages(docs: DataFrame, rows: int = subwords.SAMPLE_ROWS) -> subwords.Model:
    """A model of `lang` from `rows` of the documents that have one.

    `docs` has `doc_id`, `text` and `lang`; texts without a letter teach nothing.
    """
    known = docs.where("lang IS NOT NULL").where(F.col("text").rlike("\\p{L}")).select("doc_id", F.col("text").cast("binary").alias("body"), F.col("lang").alias("label"))
    return subwords.learn(subwords.sample(known, rows, "doc_id", "body"), plain_words)


def identify_languages(docs: DataFrame, model: subwords.Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, `lang`, `score` (its probability) and `accepted` of each row.

    Texts that are null or have no letter are `und` with score 0. `accepted`
    is false where the score is below the confidence that the model needs to
    be right in 99 of 100 cases; callers may treat such rows as unknown.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scorers: list[subwords.Scorer] = []

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not scorers:
            scorers.append(subwords.Scorer(shared.value, plain_words))
        classes, least = shared.value.classes, shared.value.accept_from
        langs, scores = [], []
        for text in batch.column(1).to_pylist():
            if classes and subwords.has_letter(text):
                chances = scorers[0].of(text)
                langs.append(classes[int(chances.argmax())])
                scores.append(float(chances.max()))
            else:
                langs.append(UNKNOWN)
                scores.append(0.0)
        accepted = [lang != UNKNOWN and s >= least for lang, s in zip(langs, scores)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())], names=["doc_id", "lang", "score", "accepted"])

    return map_rows(id_and_text(docs, id_col, text_col), step, "doc_id long, lang string, score double, accepted boolean")
