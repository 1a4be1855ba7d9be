"""Piece ids against the sentencepiece library, and the way back."""

from __future__ import annotations

import os
import random

import sentencepiece

from tallyhouse.llm.pieces import decode_pieces, encode_pieces, encoded_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts():
    draw = random.Random(8)
    made = [None, "", " ", "   ", "a", "  two  spaces ", "tab\tline\nend\r\n", "日本語 テスト 🙂", "é" * 3000, "ab" * 20_000, "\x00\x01<s></s><0x41>"]
    parts = ["the", "ing", "er", "tion", " ", " ", "  ", "é", "ß", ".", ",", "\n", "Q", "123", "🙂", "un", "able", "str", "ngth", "=="]
    return made + ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(400)]


def test_ids_match_the_library_and_decode(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    both = decode_pieces(encode_pieces(docs, MODEL), MODEL, "pieces_").collect()
    for r in both:
        assert r["pieces_"] == (None if r.text is None else model.encode(r.text)), r.text
        assert r.decoded == r.text
    assert all(r.restored for r in encoded_documents(docs, MODEL).collect())
    assert encoded_documents(docs.limit(0), MODEL).count() == 0


def test_any_ids_decode(spark):
    docs = spark.createDataFrame([([0, 1, 2, 200, 31999],), ([],), (None,)], "pieces array<int>")
    assert [r.decoded is None for r in decode_pieces(docs, MODEL).collect()] == [False, False, True]
