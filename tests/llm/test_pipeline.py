"""The corpus pipeline from end to end on small made-up tables."""

import corpus_pipeline
from shoplens.llm import pieces
from shoplens.llm.queries import tokenizer_file
from tests.llm.conftest import document, sentence

ITEMS = "item_id string, text string"


def stored(spark, folder, docs, items):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, ITEMS).write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_out_what_it_should(spark, odd_documents, scratch_dir):
    item, passage = sentence(80, 30), sentence(81, 80)
    rows = [
        document(1, sentence(82, 150)), document(2, sentence(82, 150)), document(3, f"{sentence(83, 100)} {passage}"), document(4, f"{passage} {sentence(84, 100)}"),
        document(5, f"{sentence(85, 100)} {item} {sentence(86, 60)}"), document(6, "too short"), document(7, None), document(8, ""), document(None, sentence(87, 100))]
    # Columns named as steps of the pipeline name their own.
    docs = spark.createDataFrame(rows, odd_documents.schema).selectExpr("*", "1 AS _spans", "2 AS _of", "3 AS _dropped", "4 AS spans", "5 AS body", "6 AS n_words")
    folder = stored(spark, scratch_dir, docs, [("a", item), (None, None)])
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.saved(stage(spark, kept, folder), "stage")
        assert kept.columns == docs.columns
    wanted = {1: sentence(82, 150), 3: f"{sentence(83, 100)} {passage}", 4: sentence(84, 100), 5: f"{sentence(85, 100)} {sentence(86, 60)}", None: sentence(87, 100)}
    assert {r.doc_id: " ".join(r.text.split()) for r in kept.collect()} == wanted
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = pieces.decode_pieces(corpus_pipeline.run(spark, folder), model).collect()
    assert {r.doc_id: " ".join(r.decoded.split()) for r in decoded} == wanted


def test_empty_tables_pass_through(spark, no_documents, scratch_dir):
    assert corpus_pipeline.run(spark, stored(spark, scratch_dir, no_documents, [])).count() == 0
