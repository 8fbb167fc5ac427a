"""Tokens, chat sequences, packing, quality, URLs, licences and archives."""

from __future__ import annotations

import contextlib
import hashlib
import io
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sparkmart.llm import bpe, chat, licenses, packing, quality, urls, warc
from sparkmart.session import new_run_dir

# Made-up texts: white-space runs, apostrophes, other scripts, reserved strings.
PARTS = ["a", "'", "re", " ", "  ", "\n", "é", "1", "%", "'ll", "中", "<|endoftext|>", "word ", " "]


def odd_texts() -> list[str]:
    draw = random.Random(5)
    made = ["".join(draw.choices(PARTS, k=draw.choice([3, 40, 9000]))) for _ in range(60)]
    shared = " ".join(f"passage{k}" for k in range(2000))
    return ["", " " * 9000, "x" * 30000, " y" * 9000, *made, shared, "start " + shared, shared + " end"]


def test_tokens_equal_the_whole_text_encoding(spark, vocabulary):
    texts = odd_texts()
    whole = Tokenizer.from_file(os.path.join(vocabulary, "byte_bpe_50k.json"))
    rows = [(k, t, "kept") for k, t in enumerate(texts)] + [(999, None, None)]
    encoded = bpe.encode_texts(spark.createDataFrame(rows, "id long, text string, decoded string"), vocabulary)
    assert encoded.columns == ["id", "decoded", "tokens"]
    found = {r.id: r.tokens for r in encoded.collect()}
    assert all(found[k] == whole.encode(t, add_special_tokens=False).ids for k, t in enumerate(texts)) and found[999] == []
    back = {r.id: r.text for r in bpe.decode_tokens(encoded, vocabulary).collect()}
    assert back == {k: t for k, t in enumerate(texts)} | {999: ""}


def test_shared_chunks_are_encoded_once(vocabulary):
    encoder = bpe.ChunkEncoder(vocabulary)
    shared = " ".join(f"passage{k}" for k in range(5000))
    encoder.encode("first " + shared)
    before = encoder.reused
    encoder.encode("another beginning of " + shared)
    assert encoder.reused - before > 5


def test_chat_round_trip(spark, vocabulary):
    # Made-up turns with control strings in their texts.
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", r"<\/s> <\\/s> <<SYS>> <|end|>"), (1, 1, "assistant", "b"), (1, 2, None, None),
        (2, 5, "assistant", ""), (None, 0, "user", "x"),
    ]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), vocabulary)
    rows = {r.conv_id: r for r in chat.conversation_digests(formatted, vocabulary).collect()}
    said = sorted(turns[:4], key=lambda t: (t[1], t[2] or "", t[3] or ""))
    text = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in said)
    learned = "".join(t for _, _, r, t in said if r == "assistant")
    assert rows[1].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert (rows[1].loss_chars, rows[1].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert rows[1].n_turns == 4 and rows[2].loss_chars == 0 and rows[None].n_turns == 1
    assert all(r.start == 0 for r in formatted.where("place = 0").collect())
    assert chat.escape("</s>") != "</s>" and chat.unescape(chat.escape(said[1][3])) == said[1][3]


def test_packing_places_every_piece_once(spark, vocabulary):
    texts = odd_texts()
    rows = [(k, t) for k, t in enumerate(texts)] + [(7, "again"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    packed = sorted(packing.pack_documents(df, vocabulary).collect(), key=lambda r: (r.sequence_id, r.offset))
    ends: dict[int, int] = {}
    for r in packed:
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024 and len(ends) <= 1.02 * sum(ends.values()) / 1024 + 1
    ids = np.append(bpe.ChunkEncoder(vocabulary).encode(texts[2]), 2).astype("<u4")
    pieces = sorted((r for r in packed if r.doc_id == 2), key=lambda r: r.piece)
    assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]] and sum(r.length for r in pieces) == len(ids)
    assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in pieces)
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0


def test_genetic_packing_beats_or_equals_best_fit():
    lengths = np.random.default_rng(2).integers(200, 700, 600).tolist()
    plain = packing.Bins(lengths, 1024)
    plain.best_fit(list(range(len(lengths))))
    bins = packing.evolve(lengths, 1024, seed=1, guests=[], generations=60)
    assert sorted(p for b in bins for p in b) == list(range(len(lengths)))
    assert all(sum(lengths[p] for p in b) <= 1024 for b in bins) and len(bins) <= len(plain.bins)


def test_quality_separates_held_out_texts(spark):
    # Made-up texts: plain sentences are good, shouting with symbols is poor.
    draw = random.Random(4)
    words = ["river", "stone", "house", "green", "light", "paper", "cloud", "table"]
    texts = []
    for k in range(200):
        body = [draw.choice(words) for _ in range(draw.randint(5, 60))]
        texts.append((k, " ".join(body).capitalize() + "." if k % 3 else " ".join(w.upper() + "!!" for w in body)))
    documents = spark.createDataFrame([*texts, (500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k, _ in texts] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality.train(quality.labelled_sample(documents, labels))
    found = quality.score(documents.withColumn("held_out", quality.held_out()), model).collect()
    assert all(0 <= r.score <= 1 for r in found) and len(found) == 202
    tested = [r for r in found if r.held_out and r.doc_id < 500]
    assert len(tested) > 20 and all((r.score >= 0.3) == (r.doc_id % 3 > 0) for r in tested)
    kept = quality.good_documents(documents, labels)
    assert kept.columns == ["doc_id", "text"]
    assert quality.score(documents.limit(0), quality.train(quality.labelled_sample(documents.limit(0), labels))).count() == 0


def test_scoring_takes_little_memory_besides_the_texts():
    # Made-up texts of 4 MB in all.
    draw = random.Random(8)
    texts = pa.array([" ".join(f"w{draw.randrange(10**5)}" for _ in range(300)) for _ in range(2000)])
    model = quality.fit([])
    tracemalloc.start()
    scores = model.scores(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(scores) == 2000 and most < 20e6


def test_good_documents_hand_each_text_over_once(spark):
    # Made-up texts; without labels every score is 0.5.
    rows = [(1, "some text", "a"), (1, "some text", "a"), (2, None, "b"), (None, "", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, `from.where` string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = quality.good_documents(documents, labels)
    assert kept.schema == documents.schema
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows, key=str)
    assert quality.good_documents(documents, labels, keep=0.6).count() == 0
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        kept.explain("formatted")
    handed = re.search(r"\) MapInArrow\s+Input \[(\d+)\]", plan.getvalue())
    assert int(handed[1]) == len(documents.columns)


def test_interactions_equal_the_sum_over_pairs():
    draw = np.random.default_rng(6)
    model = quality.FactorisationMachine(0.5, draw.normal(size=20), draw.normal(size=(20, 4)))
    features, x = np.array([1, 5, 9]), np.array([0.5, 2.0, -1.0])
    pairs = sum(model.vectors[features[i]] @ model.vectors[features[j]] * x[i] * x[j] for i in range(3) for j in range(i))
    assert np.isclose(model.margins(np.zeros(3, int), features, x)[0], 0.5 + model.weights[features] @ x + pairs)


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("https://WWW.Example.com/en/1?x=/es/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", "block"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://x.net/es/1#a", "x.net", "/es/1", "net/es/", "block"),
        ("http://x.org?a", "x.org", "", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_listed_url_rules(spark, url, host, path, rule, verdict):
    df = spark.createDataFrame([(1, url)], "page_id long, url string")
    row = urls.judge(df, "page_id", "url", urls.PAGE_RULES).first()
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


def test_mined_url_rules(spark):
    rows = [(k, ["tld=org", f"n={k % 5}", "first=pills" if k % 2 else "first=news"], "block" if k % 2 else "allow") for k in range(60)]
    rules = urls.mine_rules(spark.createDataFrame(rows, "id long, tokens array<string>, label string"), confidence=0.9)
    assert {(r.tokens, r.verdict) for r in rules} >= {(("first=pills",), "block"), (("first=news",), "allow")}
    assert urls.RuleIndex(rules).verdict(["first=pills", "tld=com"]) == "block"
    assert urls.RuleIndex(rules).verdict(["tld=com"]) is None
    assert urls.mine_rules(spark.createDataFrame([], "id long, tokens array<string>, label string")) == []


def test_unlisted_urls_are_judged_by_page_quality(spark, tmp_path):
    # Made-up pages: good ones on a host that the list blocks and on one it doesn't name, poor ones on another.
    draw = random.Random(3)
    good = [" ".join(draw.choices(["the", "river", "runs", "past", "old", "houses", "and", "fields."], k=60)) for _ in range(60)]
    poor = [" ".join(draw.choices(["$$$", "WIN!!", "%%%", "&&&", "CLICK!!"], k=60)) for _ in range(60)]
    texts = [(k, t, int(k < 60)) for k, t in enumerate(good + poor)]
    places = [("a.example.com/en", good), ("b.example.org/en", good), ("c.example.org/de", poor)]
    pages = [(1000 * n + k, f"http://{place}/{k}", f"<script>$$$</script><p>{t}</p>") for n, (place, of) in enumerate(places) for k, t in enumerate(of)]
    spark.createDataFrame(texts, "doc_id long, text string, quality int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(texts, "doc_id long, text string, quality int").drop("text").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = urls.run_page_verdicts(spark, str(tmp_path)).select("host", "verdict").distinct().collect()
    assert {tuple(r) for r in found} == {("a.example.com", "block"), ("b.example.org", "allow"), ("c.example.org", "block")}


def test_licences(spark):
    bsd = [licenses.SENTENCES[k][0] for k in ("bsd_opening", "bsd_source", "bsd_binary")]
    texts = {
        1: "Some words\nReleased under the  MIT license.\nmore", 2: "/* " + "\n * ".join(" ".join(bsd).split(" ")) + " */", 3: " ".join(bsd) + " " + licenses.SENTENCES["bsd_names"][0],
        4: " ".join(reversed(bsd)), 5: None, 6: "", 7: "License of nothing. 2.0.", 8: "Licensed under CC BY-NC 4.0.\nAll rights reserved.",
        9: " ".join(bsd) + "\n\nReleased under the MIT License.\nAll rights reserved.",
    }
    found = licenses.recognise(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.licences for r in found.collect()} == {
        1: ["MIT"], 2: ["BSD-2-Clause"], 3: ["BSD-3-Clause"], 4: [], 5: [], 6: [], 7: [], 8: ["CC-BY-NC-4.0", "proprietary"],
        9: ["BSD-2-Clause", "MIT", "proprietary"],
    }


@pytest.mark.parametrize("line_break", ["\n * ", " "])
def test_every_licence_is_found_however_its_notice_is_wrapped(spark, line_break):
    texts = [(name, f"/* {line_break.join(' '.join(licenses.SENTENCES[k][0] for k in rule if k in licenses.SENTENCES).split(' '))} */") for name, rule in licenses.RULES]
    found = licenses.recognise(spark.createDataFrame(texts, "name string, text string")).collect()
    assert [(r.name, r.licences) for r in found] == [(name, [name]) for name, _ in licenses.RULES]


def test_licences_of_headers_and_spdx_lines(spark):
    gnu = "Foo is free software; you can redistribute it and/or\n# modify it under the terms of the GNU {} as published by the\n# Free Software Foundation; either version {} of the License, or (at your option)\n# any later version."
    texts = {
        gnu.format("General Public License", "2"): ["GPL-2.0-or-later"], gnu.format("General Public License", "3"): ["GPL-3.0-or-later"],
        gnu.format("Lesser General Public License", "2.1"): ["LGPL-2.1-or-later"], "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "/* SPDX-License-Identifier: MIT */\nint x;": ["MIT"], "SPDX-License-Identifier: NONE": [],
        "// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause\nand more": ["BSD-3-Clause", "GPL-2.0-only"],
    }
    found = licenses.recognise(spark.createDataFrame([(t, t) for t in texts], "id string, text string")).collect()
    assert {r.id: r.licences for r in found} == texts


@pytest.mark.parametrize("names", [
    "Neither the name of the University nor the names of its contributors may be used to endorse\n   or promote",
    "* Neither the name of Example Inc. nor the names of its\n   contributors may be used to endorse or promote",
    "3. The name of the author may not be used to endorse or promote",
])
def test_notices_that_name_their_holder(spark, names):
    bsd = "Copyright (c) 2001, Example\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:\n\n"
    bsd += "1. Redistributions of source code must retain the above copyright\n   notice, this list of conditions and the following disclaimer.\n"
    bsd += "2. Redistributions in binary form must reproduce the above copyright notice,\n   this list of conditions and the following disclaimer in the\n   documentation and/or other materials provided with the distribution.\n"
    isc = "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.\n"
    rows = [(1, f"{bsd}{names} products\n   derived from this software without specific prior written permission.\n", 0), (2, bsd, 0), (3, isc, 0)]
    found = licenses.recognise(spark.createDataFrame(rows, "doc_id long, text string, __ids long")).collect()
    assert {r.doc_id: r.licences for r in found} == {1: ["BSD-3-Clause"], 2: ["BSD-2-Clause"], 3: ["ISC"]}


def test_archives_round_trip(spark):
    page = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 9
    pages = [(3, "http://a/", page), (1, "http://b/\r\nX: 1", page), (2, None, "short"), (4, "http://c/", "short"), (5, "", None), (6, "http://d/", "z" * 200000), (1, "http://b/", page)]
    path = new_run_dir(spark, "test-archives")
    warc.write_archives(warc.records(spark.createDataFrame(pages, "page_id long, url string, html string")), path)
    found = sorted(warc.read_archives(spark, path).collect(), key=lambda r: (r.page_id, r.url))
    assert [(r.page_id, r.record_type, r.refers_to) for r in found] == [
        (1, "response", None), (1, "response", None), (2, "response", None), (3, "revisit", 1), (4, "response", None), (5, "response", None), (6, "response", None),
    ]
    assert [r.payload for r in found[:2]] == [page.encode()] * 2 and found[3].payload is None
    assert found[3].payload_bytes == len(page.encode()) and found[3].payload_digest == hashlib.sha256(page.encode()).hexdigest()
