"""Packing of tokenized documents into sequences of a fixed length.

A document longer than a sequence is cut into full pieces and one shorter
first piece. Full pieces are sequences of their own. The others are dealt
into blocks of about BLOCK pieces, and each block is packed by a grouping
genetic algorithm whose genes are whole sequences: a crossover injects
well-filled sequences of one parent into the other, removes the sequences
there that hold the same pieces, and puts displaced pieces back by best fit.
Several islands evolve each block in separate tasks, and between eras every
island takes in the best solution of its neighbour.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.tables import stored, table
from sparkmart.llm.vocabulary import encode_whole
from sparkmart.llm.words import text_batches

LENGTH = 1024
SEPARATOR = 2
BLOCK = 4096
ISLANDS = 2
ERAS = 2
GENERATIONS = 12
POPULATION = 4


def document_pieces(df: DataFrame, folder: str, id_col: str = "doc_id", text: str = "text", length: int = LENGTH, tokens: bool = False) -> DataFrame:
    """The pieces of every document, its separator included: id, row (unique
    per piece), piece, start, length, ids_crc32 and, on demand, the tokens.

    Null and empty texts give one piece that holds the separator only."""
    id_type = df.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in text_batches(batches, text):
            of, piece, start, size, crc, ids = [], [], [], [], [], []
            for k, t in enumerate(batch.column(1).to_pylist()):
                data = np.append(encode_whole(t, folder), SEPARATOR).astype("<u4")
                ends = range((len(data) - 1) % length + 1, len(data) + 1, length)
                for n, end in enumerate(ends):
                    begin = max(0, end - length) if n else 0
                    part = data[begin:end].tobytes()
                    of.append(k)
                    piece.append(n)
                    start.append(begin)
                    size.append(end - begin)
                    crc.append(zlib.crc32(part))
                    ids.append(part)
            columns = {"id": batch.column(0).take(pa.array(of)), "row": pa.array(np.arange(row, row + len(of))), "piece": pa.array(piece, pa.int32())}
            columns |= {"start": pa.array(start, pa.int64()), "length": pa.array(size, pa.int64()), "ids_crc32": pa.array(crc, pa.int64())}
            if tokens:
                columns["tokens"] = pa.array([np.frombuffer(i, "<i4") for i in ids], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)
            row += len(of)

    schema = f"id {id_type}, row bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", tokens array<int>" * tokens
    return df.select(id_col, text).mapInArrow(cut, schema)


class Bins:
    """Sequences under construction: pieces per bin, and bins by free space."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.bins: list[list[int]] = []
        self.free: list[int] = []
        self._by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._some = 0  # bit f: a bin may have f free tokens

    def open(self, pieces: list[int]) -> None:
        self.bins.append(pieces)
        self.free.append(self.capacity - sum(self.lengths[p] for p in pieces))
        self._list(len(self.bins) - 1)

    def _list(self, b: int) -> None:
        self._by_free[self.free[b]].append(b)
        self._some |= 1 << self.free[b]

    def best_fit(self, pieces: list[int]) -> None:
        """Put each piece, longest first, where the least space remains."""
        lengths, free, by_free = self.lengths, self.free, self._by_free
        for p in sorted(pieces, key=lengths.__getitem__, reverse=True):
            size = lengths[p]
            fitting = self._some >> size
            if fitting:
                space = size + (fitting & -fitting).bit_length() - 1
                b = by_free[space].pop()
                if not by_free[space]:
                    self._some ^= 1 << space
                self.bins[b].append(p)
                free[b] = space - size
                self._list(b)
            else:
                self.open([p])


def fitness(bins: Bins) -> tuple[int, float]:
    """Fewer sequences first, then uneven filling, which leaves room."""
    return -len(bins.bins), sum((1 - f / bins.capacity) ** 2 for f in bins.free)


def cross(a: Bins, b: Bins, random: np.random.Generator) -> Bins:
    """A child of `a` that has some of the fullest sequences of `b`."""
    fullest = sorted(range(len(b.bins)), key=b.free.__getitem__)[: max(1, len(b.bins) // 2)]
    chosen = random.choice(fullest, size=max(1, len(fullest) // 4), replace=False)
    moved = {p for k in chosen for p in b.bins[k]}
    child, displaced = Bins(a.lengths, a.capacity), []
    emptiest = set(sorted(range(len(a.bins)), key=a.free.__getitem__)[-max(1, len(a.bins) // 50) :])
    for k in chosen:
        child.open(list(b.bins[k]))
    for k, pieces in enumerate(a.bins):
        if k in emptiest or not moved.isdisjoint(pieces):
            displaced += [p for p in pieces if p not in moved]
        else:
            child.open(list(pieces))
    child.best_fit(displaced)
    return child


def evolve(lengths: list[int], capacity: int, seed: int, guests: list[list[list[int]]], generations: int = GENERATIONS) -> list[list[int]]:
    """The best packing after some generations; `guests` join the population.
    It ends early when no packing can have fewer sequences."""
    random = np.random.default_rng(seed)
    least = -(-sum(lengths) // capacity)
    population = []
    for k in range(POPULATION - len(guests)):
        bins = Bins(lengths, capacity)
        early = [] if not k else random.permutation(len(lengths))[: len(lengths) // 8].tolist()
        for p in early:
            bins.best_fit([p])
        known = set(early)
        bins.best_fit([p for p in range(len(lengths)) if p not in known])
        population.append(bins)
        if len(bins.bins) <= least:
            return bins.bins
    for guest in guests:
        population.append(Bins(lengths, capacity))
        for pieces in guest:
            population[-1].open(list(pieces))
    for _ in range(generations):
        population.sort(key=fitness, reverse=True)
        if len(population[0].bins) <= least:
            break
        mate = population[1 + int(random.integers(len(population) - 1))]
        pair = (population[0], mate) if random.random() < 0.5 else (mate, population[0])
        child = cross(*pair, random)
        if fitness(child) > fitness(population[-1]):
            population[-1] = child
    return max(population, key=fitness).bins


def _evolved(capacity: int, era: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            solutions = []
            for block, island, lengths, guests in zip(frame["block"], frame["island"], frame["lengths"], frame["guests"], strict=True):
                guests = [_bins(np.asarray(g)) for g in (guests if guests is not None else [])]
                bins = evolve(np.asarray(lengths).tolist(), capacity, seed=hash((int(block), int(island), era)) % 2**32, guests=guests)
                where = np.empty(len(lengths), dtype=np.int32)
                for b, pieces in enumerate(bins):
                    where[pieces] = b
                solutions.append(where)
            yield pd.DataFrame({"block": frame["block"], "island": frame["island"], "rows": frame["rows"], "lengths": frame["lengths"], "bins": solutions})

    return run


def _bins(where: np.ndarray) -> list[list[int]]:
    """Pieces per bin from each piece's bin."""
    order = np.argsort(where, kind="stable")
    return [part.tolist() for part in np.split(order, np.flatnonzero(np.diff(where[order])) + 1)]


def pack(pieces: DataFrame, capacity: int = LENGTH, block: int = BLOCK) -> DataFrame:
    """(row, sequence_id, offset) for every piece (row, length), each at most
    `capacity` long. The pieces of a sequence lie gaplessly from offset 0."""
    short = pieces.where(F.col("length") < capacity).select("row", "length")
    blocks = max(1, -(-short.count() // block))
    gathered = short.groupBy(F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block")).agg(F.sort_array(F.collect_list(F.struct("length", "row"))).alias("all"))
    no_guests = F.lit(None).cast("array<array<int>>")
    islands = gathered.select("block", F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"), F.col("all.row").alias("rows"), F.col("all.length").alias("lengths"))
    islands = islands.repartition("block", "island").withColumn("guests", no_guests)
    schema = "block bigint, island int, rows array<bigint>, lengths array<bigint>, bins array<int>"
    for era in range(ERAS):
        solved = stored(islands.mapInPandas(_evolved(capacity, era), schema), "packing-era")
        elite = solved.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("bins").alias("guest"))
        islands = solved.join(elite, ["block", "island"]).withColumn("guests", F.array("bins", "guest"))
    used = F.array_max("bins")
    best = solved.groupBy("block").agg(F.min(F.struct(used.alias("used"), "island")).alias("best"))
    best = solved.join(best, "block").where(F.col("island") == F.col("best.island"))

    def offsets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = {"row": [], "sequence_id": [], "offset": []}
            for b, rows, lengths, bins in zip(frame["block"], frame["rows"], frame["lengths"], frame["bins"], strict=True):
                order = np.argsort(bins, kind="stable")
                ends = np.cumsum(np.asarray(lengths)[order])
                begins = ends - np.asarray(lengths)[order]
                first = np.flatnonzero(np.diff(np.asarray(bins)[order], prepend=-1))
                base = np.repeat(begins[first], np.diff(np.append(first, len(order))))
                out["row"].append(np.asarray(rows)[order])
                out["sequence_id"].append((int(b) << 20) + np.asarray(bins)[order].astype(np.int64))
                out["offset"].append(begins - base)
            yield pd.DataFrame({k: np.concatenate(v) for k, v in out.items()})

    placed = best.select("block", "rows", "lengths", "bins").mapInPandas(offsets, "row bigint, sequence_id bigint, offset bigint")
    whole = pieces.where(F.col("length") == capacity).select("row", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.union(whole)


def pack_documents(df: DataFrame, folder: str | None = None, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of every document with its place: id, piece, start, length,
    ids_crc32, sequence_id, offset."""
    pieces = stored(document_pieces(df, folder or os.environ["TOKENIZER_DIR"], id_col, text), "packing-pieces")
    return pieces.join(pack(pieces), "row").drop("row").withColumnRenamed("id", id_col)


def run_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(table(spark, data_dir, "documents"))
