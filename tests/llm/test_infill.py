"""Infilling: cuts against a tokenizing pattern, and the round trip."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from sparkmart.llm import infill

# Made-up texts, some with the marks that the forms use.
PARTS = ["a", "Bc", " ", "\n", "é", "中", "😀", "<", "<S", ">", "0", "_", "word"]


def odd_texts() -> list[str]:
    draw = random.Random(13)
    made = ["".join(draw.choices(PARTS, k=draw.choice([1, 2, 9, 70, 5000]))) for _ in range(400)]
    return ["", "x", "x" * 9000, "é" * 129, "a<P>b", "<M>", *made]


def expected(key, text: str) -> tuple:
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    first, second = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(p) for p in (tokens[:first], tokens[first:second], tokens[second:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_forms_and_round_trip(spark):
    texts = odd_texts()
    rows = [(k, t, "old") for k, t in enumerate(texts)] + [(900, None, None), (0, "", None)]
    df = spark.createDataFrame(rows, "`doc.id` long, text string, form string")
    moved = infill.fill_in_middle(df, "doc.id")
    back = moved.withColumn("back", infill.restore(moved.text, moved.form)).collect()
    assert len(back) == len(rows) and {r.form for r in back} == {"plain", "psm", "spm"}
    for r in back:
        text = texts[r[0]] if r[0] < 900 else ""
        assert (r.n_tokens, r.form, r.prefix_chars, r.middle_chars, r.text) == expected(r[0], text)
        assert r.back == text
    assert infill.fill_in_middle(df.limit(0), "doc.id").count() == 0


def test_shares_of_the_forms(spark):
    df = spark.range(3000).selectExpr("id", "'some plain words' AS text")
    shares = dict(infill.fill_in_middle(df, "id", moved=50, suffix_first=50).groupBy("form").count().collect())
    assert all(abs(shares[form] / 3000 - share) < 0.05 for form, share in {"plain": 0.5, "psm": 0.25, "spm": 0.25}.items())


def test_wavelet_matrix_counts_symbols():
    symbols = np.random.default_rng(3).integers(0, 8, 1000).astype(np.uint8)
    matrix = infill.WaveletMatrix(symbols, levels=3)
    ends = np.array([0, 1, 63, 64, 65, 500, 1000])
    for symbol in range(8):
        assert matrix.rank(symbol, ends).tolist() == [int((symbols[:end] == symbol).sum()) for end in ends]
