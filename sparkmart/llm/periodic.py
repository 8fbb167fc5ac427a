"""Runs: stretches of text that repeat a passage at least twice in a row.

A run is a stretch of consecutive words with smallest period q (words q apart
are the same) that no neighbouring word extends. All runs of a text are found
in three steps:

* Suffix trees of the words and of the reversed words, built from left to
  right (Ukkonen), give the longest common extension of any two places. It is
  the depth of the lowest common ancestor of two leaves: a range minimum over
  the branchings that a tour of the tree passes between them.
* In every run some Lyndon word repeats, in the order of the words or in the
  reversed order. The longest Lyndon word at a place ends where the next
  smaller suffix begins, so each place has one candidate for each order.
* Every candidate is extended in both directions, and is a run if it is at
  least two periods long.

Each word of a run of LEAST words or more lies in a passage of half that
length that occurs elsewhere in the text: the run's beginning is its own
continuation. Texts are therefore cut to the stretches covered by such
repeated passages, and trees are built of these only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sparkmart.llm.tables import map_batches, named
from sparkmart.llm.words import text_batches

LEAST = 12  # words of the shortest run that is reported
RUN = "struct<start:bigint,length:bigint,period:bigint>"


def repeated_stretches(words: list[bytes]) -> list[tuple[int, int]]:
    """The stretches that passages of LEAST / 2 words cover which occur more
    than once, if they are long enough for a run."""
    width = LEAST // 2
    if len(words) < LEAST:
        return []
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    passages = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        passages = passages * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(passages)]
    order = np.argsort(passages)
    same = np.flatnonzero(passages[order[1:]] == passages[order[:-1]])
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    repeated = np.unique(np.concatenate([order[same], order[same + 1]]))
    edges[repeated] = 1
    edges[repeated + width] -= 1
    covered = np.append(np.cumsum(edges)[:-1] > 0, False)
    turns = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2)
    return [(a, b) for a, b in turns.tolist() if b - a >= LEAST]


def suffix_tree(symbols: list[int]) -> tuple[dict[int, int], list[int], list[int]]:
    """The suffix tree of symbols whose last one, 0, is found nowhere else.

    Nodes are numbered from the root, 0. Returns the node behind each edge, by
    parent * size + first symbol, where size is one more than the greatest
    symbol; and per node the length of the edge to it, -1 for a leaf's, which
    runs to the end, and its suffix, -1 for an inner node."""
    size = max(symbols) + 1
    begin, length, suffix, link = [0], [0], [-1], [0]
    child: dict[int, int] = {}
    node = at = depth = 0  # the place reached: `depth` symbols below `node`, along the edge that opens with symbols[at]
    first = 0  # the next suffix to put in
    for i, symbol in enumerate(symbols):
        split = 0  # the inner node made last, which still needs its link
        while first <= i:
            if not depth:
                at = i
            edge = node * size + symbols[at]
            below = child.get(edge)
            if below is None:
                child[edge] = len(begin)
                begin.append(i)
                length.append(-1)
                suffix.append(first)
                link.append(0)
                if split:
                    link[split] = node
                    split = 0
            else:
                reach = length[below]
                if 0 <= reach <= depth:
                    node, at, depth = below, at + reach, depth - reach
                    continue
                start = begin[below]
                if symbols[start + depth] == symbol:
                    if split:
                        link[split] = node
                    depth += 1
                    break
                middle = len(begin)
                child[edge] = middle
                begin += [start, i]
                length += [depth, -1]
                suffix += [-1, first]
                link += [0, 0]
                child[middle * size + symbol] = middle + 1
                child[middle * size + symbols[start + depth]] = below
                begin[below] = start + depth
                if reach > 0:
                    length[below] = reach - depth
                if split:
                    link[split] = middle
                split = middle
            first += 1
            if node:
                node = link[node]
            elif depth:
                depth -= 1
                at = first
    return child, length, suffix


class Extensions:
    """Longest common extensions between any two suffixes of `symbols`."""

    def __init__(self, symbols: list[int]):
        symbols = [*symbols, 0]
        child, length, suffix = suffix_tree(symbols)
        size = max(symbols) + 1
        edges = np.fromiter(child, np.int64, len(child))
        order = np.argsort(edges)
        below = np.fromiter(child.values(), np.int64, len(child))[order]
        bounds = np.searchsorted(edges[order] // size, np.arange(len(length) + 1)).tolist()
        children = below.tolist()
        # The tour passes a branching between any two neighbouring leaves.
        leaves, branchings = [], []
        path = [(0, 0, -1)]
        while path:
            node, depth, between = path.pop()
            if between >= 0:
                branchings.append(between)
            if suffix[node] >= 0:
                leaves.append(suffix[node])
                continue
            depth += length[node]
            a, b = bounds[node], bounds[node + 1]
            path.extend(zip(reversed(children[a + 1 : b]), repeat(depth), repeat(depth)))
            path.append((children[a], depth, -1))
        self.rank = np.empty(len(leaves), dtype=np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        levels = [np.array(branchings, dtype=np.int32)]
        while (half := 1 << (len(levels) - 1)) < len(branchings):
            last = levels[-1]
            levels.append(np.minimum(last, np.append(last[half:], last[-half:])))
        self._least = np.stack(levels)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes from a and from b (never equal) share."""
        low, high = np.minimum(self.rank[a], self.rank[b]), np.maximum(self.rank[a], self.rank[b])
        level = np.frexp(high - low)[1] - 1
        return np.minimum(self._least[level, low], self._least[level, high - (1 << level)])


def next_smaller(values: list[int]) -> np.ndarray:
    """Per place, the next place with a smaller value, or the place itself."""
    after = list(range(len(values)))
    open_places: list[int] = []
    for i, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            after[open_places.pop()] = i
        open_places.append(i)
    return np.array(after)


def runs_of(words: list[bytes]) -> np.ndarray:
    """(start, length, period) of every run of at least LEAST words, in order."""
    found = [np.empty((0, 3), dtype=np.int64)]
    for offset, end in repeated_stretches(words):
        number: dict[bytes, int] = {}
        symbols = [number.setdefault(w, len(number) + 1) for w in words[offset:end]]
        n = len(symbols)
        forward, backward = Extensions(symbols), Extensions(symbols[::-1])
        rank = forward.rank[:n]
        for order in (rank, -rank):
            after = next_smaller(order.tolist())
            start = np.flatnonzero(after > np.arange(n))
            after = after[start]
            period = after - start
            left = start - backward.common(n - start, n - after)
            right = after + forward.common(start, after)
            run = right - left >= np.maximum(2 * period, LEAST)
            found.append(np.stack([left + offset, right - left, period], axis=1)[run])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words, joined by spaces, without those that repeat a run's first period."""
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()])


def find_runs(df: DataFrame, text: str = "text", runs: str = "runs", short: str = "collapsed") -> DataFrame:
    """`df` with the runs of column `text` instead of the text, and the text
    with each run cut to its first period.

    Words are separated by ASCII white space and compared as they are. Null,
    empty and short texts have no runs. Repeated rows give repeated rows; a
    column that has one of the new names is replaced. A task holds the trees
    of one stretch at a time, about 1 KB per word of it."""
    new = StructType.fromDDL(f"`{runs}` array<{RUN}>").fields + [StructField(short, StringType())]
    kept = [c for c in df.columns if c not in (text, runs, short)]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, text):
            words = [(t or "").encode().split() for t in batch.column(text).to_pylist()]
            found = [runs_of(w) for w in words]
            bounds = np.append(0, np.cumsum([len(r) for r in found], dtype=np.int64))
            columns = [pa.array(c) for c in np.concatenate([np.empty((0, 3), np.int64), *found]).T]
            structs = pa.StructArray.from_arrays(columns, names=["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs)
            texts = pa.array([collapsed(w, r).decode() for w, r in zip(words, found, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [lists, texts], names=[*kept, runs, short])

    schema = StructType([df.schema[c] for c in kept] + new)
    return map_batches(df.select(*map(named, kept), named(text)), searched, schema)


def longest(runs: Column) -> Column:
    """The run with the greatest length, then the smallest start and period."""
    best = F.array_max(F.transform(runs, lambda r: F.struct(r.length.alias("length"), (-r.start).alias("s"), (-r.period).alias("p"))))
    return F.when(F.size(runs) > 0, F.struct((-best.s).alias("start"), best.length.alias("length"), (-best.p).alias("period")))


def run_digests(found: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest one, and digests of all
    runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    top = longest(F.col("runs"))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), top.alias("top"), "runs", "collapsed").select(
        "doc_id", "n_runs", "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
