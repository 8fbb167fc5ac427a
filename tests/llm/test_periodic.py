"""Runs of repeated words against a search over all periods and places."""

from __future__ import annotations

import hashlib
import random

from sparkmart.llm.periodic import LEAST, find_runs, run_digests, runs_of


def runs_by_brute_force(words: list[bytes]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for k in range(period, len(words) + 1):
            if k == len(words) or words[k] != words[k - period]:
                if k - start >= max(2 * period, LEAST):
                    found.setdefault((start, k - start), period)
                start = k - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(draw: random.Random) -> list[bytes]:
    letters = [b"%d" % k for k in range(draw.choice([1, 2, 3, 6]))]
    words = draw.choices(letters, k=draw.choice([0, 5, 14, 40]))
    for _ in range(draw.choice([0, 1, 3])):
        words += words[-draw.randint(1, 9) :] * draw.randint(1, 6) + draw.choices(letters, k=draw.choice([0, 3, 20]))
    return words


def test_runs_equal_brute_force():
    draw = random.Random(12)
    for _ in range(1500):
        words = made_up_words(draw)
        assert sorted(map(tuple, runs_of(words).tolist())) == runs_by_brute_force(words)


def test_very_long_repetitions():
    assert runs_of([b"a"] * 30000).tolist() == [[0, 30000, 1]]
    assert runs_of([b"%d" % k for k in range(9000)] * 2).tolist() == [[0, 18000, 9000]]
    assert len(runs_of([b"%d" % k for k in range(30000)])) == 0


def test_runs_of_a_table(spark):
    texts = {
        1: "start " + "a b\tc\n" * 5 + "end", 2: "a b c " * 3 + "a b", 3: None, 4: " \n", 5: "é " * 12, 6: "A a " * 5, 7: "x y " * 6 + "z " * 12,
    }
    rows = [(k, t, "old") for k, t in texts.items()] + [(3, None, None)]
    found = find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    assert found.columns == ["doc_id", "runs", "collapsed"]
    kept = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found.collect()}
    assert kept == {
        1: ([(1, 15, 3)], "start a b c end"), 2: ([], "a b c a b c a b c a b"), 3: ([], ""), 4: ([], ""), 5: ([(0, 12, 1)], "é"),
        6: ([], "A a A a A a A a A a"), 7: ([(0, 12, 2), (12, 12, 1)], "x y z"),
    }
    digests = {r.doc_id: r for r in run_digests(found).collect()}
    assert tuple(digests[7])[1:6] == (2, 0, 12, 2, 6000) and tuple(digests[3])[1:6] == (0, None, None, None, None)
    assert digests[1].exponent_milli == 5000
    assert digests[7].runs_sha256 == hashlib.sha256(b"0,12,2\n12,12,1\n").hexdigest()
    assert digests[3].runs_sha256 == digests[4].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert find_runs(spark.createDataFrame([], "text string")).count() == 0
