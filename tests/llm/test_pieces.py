"""Sentencepiece encoding against the library, whole texts at a time."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from sparkmart.llm import pieces

# Made-up texts: blanks, reserved strings, unknown characters, long words.
PARTS = ["a", "b", " ", "   ", "\n", "é", "中", "▁", "the", "\x00", "ing", "x" * 9, "<s>", "😀", "</s>", "0", "①"]


def odd_texts() -> list[str]:
    draw = random.Random(8)
    made = ["".join(draw.choices(PARTS, k=draw.choice([1, 2, 5, 60, 3000]))) for _ in range(300)]
    return ["", " ", "  ", "▁", "x" * 30000, " " * 9000, "ab" * 40, "y" * 64, "y" * 65, *made]


def test_tokens_equal_the_library(spark, vocabulary):
    model = os.path.join(vocabulary, pieces.MODEL_FILE)
    library, texts = SentencePieceProcessor(model_file=model), odd_texts()
    right = library.encode(texts, add_eos=True)
    rows = [(k, t, 0.5) for k, t in enumerate(texts)] + [(-1, None, None), (-1, None, None)]
    encoded = pieces.encode_pieces(spark.createDataFrame(rows, "`doc.id` long, text string, decoded double"), model, decoded="decoded")
    assert encoded.columns == ["doc.id", "tokens", "decoded"]
    found = encoded.collect()
    assert len(found) == len(rows)
    for number, ids, decoded in found:
        assert (ids, decoded) == ((right[number], library.decode(right[number])) if number >= 0 else ([2], ""))
    back = {r[0]: r.text for r in pieces.decode_pieces(encoded.drop("decoded"), model).collect()}
    assert back == {k: library.decode(ids) for k, ids in enumerate(right)} | {-1: ""}
    assert pieces.encode_pieces(spark.createDataFrame([], "text string"), model).count() == 0


def test_differences_from_the_library_stop_the_job(vocabulary):
    encoder = pieces.PieceEncoder(os.path.join(vocabulary, pieces.MODEL_FILE))
    encoder._order[:] = encoder._order[::-1].copy()
    with pytest.raises(ValueError, match="differ"):
        encoder.encode(["the other words of a sentence"])


def test_words_are_forgotten_and_learnt_again(vocabulary, monkeypatch):
    monkeypatch.setattr(pieces, "KNOWN_WORDS", 3)
    encoder = pieces.PieceEncoder(os.path.join(vocabulary, pieces.MODEL_FILE))
    first = encoder.encode(["one two three four", "five"])
    second = encoder.encode(["one two three four", "five"])
    assert all((a == b).all() for a, b in zip(first, second, strict=True)) and len(encoder._known) == 6


def test_digests_of_documents(spark, vocabulary, tmp_path):
    text = "Two  words.\n"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    ids = SentencePieceProcessor(model_file=os.path.join(vocabulary, pieces.MODEL_FILE)).encode(text, add_eos=True)
    rows = {r[0]: tuple(r)[1:] for r in pieces.run_piece_digests(spark, str(tmp_path), vocabulary).collect()}
    sha = {t: hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), text, "2", "")}
    assert rows == {1: (len(ids), *list(sha.values())[:2]), 2: (1, sha["2"], sha[""])}
