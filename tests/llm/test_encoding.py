"""Token records and pieces against the libraries that define them."""

import os

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from shoplens.llm import pieces, token_records

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "  a", "a   b ", "\n\tx▁y", "ﬁ ½ Ａ é漢😀", "<s> a</s>", "\x00b"]


def test_checksum_of_the_standard_test_message():
    assert token_records.crc32c([b"123456789", b"\0" * 32]).tolist() == [0xE3069283, 0x8A9136AA]


def test_damaged_records_are_noticed():
    record = token_records.frame([b"made-up payload"])[0]
    ends = np.array([len(record)])
    assert token_records.unframe(record, ends) == [b"made-up payload"]
    with pytest.raises(ValueError):
        token_records.unframe(record[:14] + b"X" + record[15:], ends)


@pytest.mark.parametrize("seed", [None, 3])
def test_records_hold_the_tokenizers_ids_in_order(spark, odd_documents, scratch_dir, seed):
    token_records.write_records(odd_documents, TOKENIZER, scratch_dir + "/out", end_id=2)
    got = sorted(token_records.read_records(spark, scratch_dir + "/out", seed).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    texts = sorted((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in odd_documents.collect())
    assert len(got) == len(texts)
    for row, (known, doc, text) in zip(got, texts):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc if known else None, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_marks_after_a_word_do_not_make_it_a_new_one():
    encoded = []

    class Watched(token_records.TokenIds):
        def _one_by_one(self, tokenizer, words):
            encoded.extend(words)
            return super()._one_by_one(tokenizer, words)

        def _together(self, tokenizer, words):
            encoded.extend(words)
            return super()._together(tokenizer, words)

    with open(TOKENIZER, encoding="utf-8") as f:
        encoder, library = Watched(f.read()), Tokenizer.from_file(TOKENIZER)
    # Made-up words; the last ones end in letters that the tokenizer takes apart, so their marks can't be cut off.
    texts = ["Straße straße, straße. STRAßE!", "house, (house) House; it's, 2024, ...", "T̈ H̱, É É. 漢字, <|endoftext|>, a<|endoftext|>.", "İ, İ क़, क़ ½, Ⅷ. \xa0, a\x00,"]
    for text in texts:
        ids, = encoder.of([text.encode()])
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert [encoded.count(w.encode()) for w in ("straße", "straße,", "house", "house,", "house;", ",")] == [1, 0, 1, 0, 0, 1]


def test_no_documents_give_no_records(spark, no_documents, scratch_dir):
    token_records.write_records(no_documents, TOKENIZER, scratch_dir + "/out", end_id=2)
    assert token_records.read_records(spark, scratch_dir + "/out").count() == 0


def test_pieces_equal_the_library_and_point_to_their_source(odd_documents, no_documents):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for row in pieces.encode_pieces(odd_documents, PIECES, end_id=2).join(odd_documents.dropDuplicates(["doc_id"]), "doc_id").collect():
        assert row.ids == library.encode(row.text or "", add_eos=True)
        source = (row.text or "").encode()
        spans = [source[a:b] for a, b in zip(row.starts, row.ends)]
        assert b"".join(spans) == source and spans[-1] == b""
    assert pieces.decode_pieces(pieces.encode_pieces(no_documents, PIECES), PIECES).count() == 0


def test_a_model_with_a_character_map_normalises_as_the_library_does():
    spec, rules = sentencepiece_model_pb2.ModelProto(), sentencepiece_model_pb2.ModelProto()
    with open(PIECES, "rb") as f:
        spec.ParseFromString(f.read())
    rules.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    spec.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    spec.normalizer_spec.remove_extra_whitespaces = True
    model = spec.SerializeToString()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceEncoder(model)
    assert [ids.tolist() for ids, _, _ in own.encode([t.encode() for t in ODD])] == [library.encode(t) for t in ODD]
