"""Exact copies, near copies and near vectors against brute-force versions."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from sparkmart.llm.components import connected_components
from sparkmart.llm.exact import DigestIndex, deduplicate, deduplicate_table, drop_copies
from sparkmart.llm.jaccard import SimilarTexts, drop_similar, frequency_levels, index_keys, least_difference, parity, similar_texts
from sparkmart.llm.vectors import near_vectors
from sparkmart.session import new_run_dir

ROW = "doc_id long, text string, score double, digest string"


def components(n: int, links: list[tuple[int, int]]) -> list[int]:
    group = list(range(n))
    for a, b in links:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = [new if g == old else g for g in group]
    return group


def similar_by_brute_force(rows, n, part, whole):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} - {()})
    links = []
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and both * whole >= part * (len(sets[a]) + len(sets[b]) - both):
                links.append((a, b))
    group = components(len(rows), links)
    least = {}
    for (i, _), g in zip(rows, group, strict=True):
        least[g] = min(i, least.get(g, i))
    return sorted((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group, strict=True))


@pytest.mark.parametrize(("n", "part", "whole"), [(3, 90, 100), (5, 8, 10)])
def test_similar_texts_equal_brute_force(spark, n, part, whole):
    # Made-up texts: a large group of edited copies, smaller groups, odd rows.
    draw = random.Random(n)
    words = [f"w{k}" for k in range(300)]
    bases = [[draw.choice(words) for _ in range(draw.choice([1, 2, 4, 9, 40, 200]))] for _ in range(30)]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "A b"), (904, "a\tB"), (905, "a b c"), (906, "É é"), (907, "é é")]
    for k in range(300):
        text = list(bases[0 if k % 2 else draw.randrange(len(bases))])
        for _ in range(draw.randint(0, 1 + len(text) // 25)):
            text[draw.randrange(len(text))] = draw.choice(words)
        rows.append((k, " ".join(text)))
    found = similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=n, part=part, whole=whole)
    assert sorted(map(tuple, found.collect())) == similar_by_brute_force(rows, n, part, whole)


def test_few_pairs_of_a_large_group_are_compared(spark, monkeypatch):
    # Made-up texts: each changes two of 12 places of one text and ends in one of
    # eight words. Those that change the same places are most similar; those that
    # change one of them are similar as well.
    base = [f"w{k}" for k in range(150)]
    places = [(a, b) for a in range(0, 120, 10) for b in range(0, a, 10)]
    texts = [" ".join([*(f"x{k}" if k in both else w for k, w in enumerate(base)), f"y{end}"]) for both in places for end in range(8)]
    rows = list(enumerate(texts))
    compared = []
    possible = SimilarTexts._possible

    def counted(self, pairs):
        compared.append(pairs.count())
        return possible(self, pairs)

    monkeypatch.setattr(SimilarTexts, "_possible", counted)
    found = similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=3, part=90, whole=100)
    assert {r.component_id for r in found.collect()} == {0}
    assert sum(compared) < 8 * len(rows), compared


@pytest.mark.parametrize(("part", "whole"), [(90, 100), (8, 10)])
@pytest.mark.parametrize("rare", [0.0, 0.1, 0.5, 1.0])
def test_similar_sets_share_an_index_key(part, whole, rare):
    # Sets of any mixture of rare and frequent shingles, as different as allowed.
    draw = np.random.default_rng(part)
    universe = np.unique(draw.integers(0, 2**63, 20000).astype(np.uint64))
    counts = np.where(draw.random(len(universe)) < rare, draw.integers(1, 8, len(universe)), draw.integers(200, 90000, len(universe)))
    levels, frequent = frequency_levels(np.concatenate([counts, np.zeros(4_000_000, np.int64)]))
    levels = np.frombuffer(levels, np.uint8)[: len(universe)]
    assert ((levels >= frequent) == (counts >= 8 * max(1, counts.sum() / (len(counts) + 4_000_000)))).all()
    for _ in range(150):
        size = int(np.exp(draw.uniform(0, 8)))
        chosen = draw.permutation(len(universe))[:size]
        differ = size * (whole - part) // whole  # removed from one set or the other
        cut = draw.integers(0, differ + 1)
        sets = [np.sort(chosen[cut:]), np.sort(chosen[: size - (differ - cut)])]
        keys = [index_keys(universe[s], levels[s], frequent, part, whole) for s in sets]
        assert len(np.intersect1d(*keys))


@pytest.mark.parametrize(("part", "whole"), [(90, 100), (8, 10)])
def test_sets_of_unlike_sizes_share_no_index_key(part, whole):
    shingles = np.unique(np.random.default_rng(part).integers(0, 2**63, 400).astype(np.uint64))
    levels = np.zeros(len(shingles), np.uint8)
    small, large = (index_keys(shingles[:n], levels[:n], 1, part, whole) for n in (200, 400))
    assert len(small) and len(large) and not len(np.intersect1d(small, large))


def test_drop_similar_keeps_one_row_of_a_group(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(1, text, 0.5, "x"), (2, text + " more", None, None), (3, None, 1.0, "y"), (3, None, 1.0, "y"), (None, "other words here", 0.0, "z")]
    kept = drop_similar(spark.createDataFrame(rows, ROW))
    assert kept.columns == ["doc_id", "text", "score", "digest"]
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(map(str, ids)) in (["1", "3", "None"], ["2", "3", "None"])
    assert drop_similar(spark.createDataFrame([], ROW)).count() == 0


def test_bitmaps_bound_the_difference_of_sets():
    draw = np.random.default_rng(1)
    a = np.unique(draw.integers(0, 2**63, 3000).astype(np.uint64))
    b = np.unique(np.concatenate([a[:900], draw.integers(0, 2**63, 100).astype(np.uint64)]))
    assert least_difference(parity(a), parity(a)) == 0
    assert 0 < least_difference(parity(a), parity(b)) <= len(np.setxor1d(a, b))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 140)}


def test_exact_copies_over_two_batches(spark):
    index = DigestIndex(spark, new_run_dir(spark, "test-index"), buckets=4)
    first = [(1, "a", 0.0, "x"), (5, "a", 0.0, "x"), (2, None, 0.0, "x"), (3, "", 0.0, "x"), (4, "A", 0.0, "x"), (4, "A", 0.0, "x"), (None, "a", 0.0, "x")]
    rows = deduplicate(spark.createDataFrame(first, ROW), index).collect()
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in rows) == [
        (0, 5, 3, False), (1, 5, 3, False), (2, 3, 2, False), (3, 3, 2, True), (4, 4, 2, False), (4, 4, 2, True), (5, 5, 3, True),
    ]
    second = deduplicate(spark.createDataFrame([(9, "a", 0.0, "x"), (8, "new", 0.0, "x")], ROW), index).collect()
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in second) == [(8, 8, True), (9, 5, False)]
    third = drop_copies(spark.createDataFrame([(10, "new", 0.0, "x"), (11, "b", 0.0, "x"), (12, "b", 1.0, None)], ROW), index)
    assert [tuple(r) for r in third.collect()] == [(12, "b", 1.0, None)]
    assert index.entries().count() == 5
    assert deduplicate(spark.createDataFrame([], ROW), index).count() == 0


def test_results_of_several_batches_are_whole(spark):
    # Made-up texts; without broadcasts, as between large tables.
    draw = random.Random(9)
    rows = [(draw.choice([None, *range(400)]), f"text {draw.randrange(90)}" if k % 3 else "the same", 0.0, "x") for k in range(900)]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        index = DigestIndex(spark, new_run_dir(spark, "test-index"), buckets=4)
        found = deduplicate_table(spark.createDataFrame(rows, ROW), index).collect()
        plan = index.known(spark.createDataFrame([("a",)], "digest string"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange") == 1  # the batch is shuffled, the index is not
    groups: dict[str, list] = {}
    for number, text, _, _ in rows:
        groups.setdefault(hashlib.sha256(text.encode()).hexdigest(), []).append(-1 if number is None else number)
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in found) == sorted(i for ids in groups.values() for i in ids)
    assert all((r.keep_id, r.group_size) == (max(groups[r.text_sha256]), len(groups[r.text_sha256])) for r in found)
    assert sorted((r.text_sha256, r.doc_id) for r in found if r.kept) == sorted((d, max(ids)) for d, ids in groups.items())
    assert index.entries().count() == len(groups)


def test_near_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 16))
    vectors = np.concatenate([base, base[:20] + draw.normal(0, 0.05, (20, 16)), base[:1] + draw.normal(0, 0.12, (200, 16)), base[:3] * 7])
    rows = [(k, [float(x) for x in v], "x") for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0], [3.0]]
    rows += [(1000 + k, v, None) for k, v in enumerate(odd)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, row string")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = (units @ units.T) >= 0.95
    group = components(len(vectors), [(a, b) for a, b in zip(*np.nonzero(close), strict=True) if a < b])
    links = close.sum(1) - 1
    right = sum(found[k].n_links == links[k] for k in range(len(vectors)))
    assert right >= 0.98 * len(vectors)
    assert all(found[k].n_links <= links[k] for k in range(len(vectors)))
    assert [found[k].component_id for k in range(len(vectors))] == group
    assert [found[1000 + k].n_links for k in range(8)] == [0, 0, 0, 0, 0, 0, 1, 1]
    assert found[1000].kept and found[1007].component_id == 1006
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
