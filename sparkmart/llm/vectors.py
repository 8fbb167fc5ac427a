"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Candidates share a cell: the projections on which both are most extreme,
taken from several random rotations. Within a cell the vectors are sorted by
one projection, each is compared with those in a window centred on it, and
the further projections whose windows also hold the pair are counted. Pairs
whose count reaches a calibrated bound are verified by their exact cosine.
The number of cell tables, the window and the bound follow from simulated
pairs at the threshold, so that such a pair is missed less than once in a
thousand times. Sorting all vectors by single projections would compare a
fixed share of all pairs, since a window on one projection holds a fixed
share of all vectors; the cells keep that share falling as data grow.

Equal vectors are compared once. A cell with very many vectors is split into
blocks that meet pairwise in different tasks, and tasks return counts and one
edge per vector, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.components import connected_components
from sparkmart.llm.tables import stored, table

RECALL = 0.9995
PROJECTIONS = 16
BLOCK = 2048
SIMULATED = 4000


@dataclass
class Plan:
    """Random projections and the calibrated numbers for one dimension."""

    threshold: float
    rotations: np.ndarray  # tables x depth x dimension x dimension
    lines: np.ndarray  # dimension x PROJECTIONS
    window: float
    collisions: int

    def cells(self, units: np.ndarray) -> np.ndarray:
        """The cell of every vector in every table."""
        out = np.zeros((len(units), len(self.rotations)), dtype=np.int64)
        for t, rotations in enumerate(self.rotations):
            for rotation in rotations:
                p = units @ rotation
                top = np.abs(p).argmax(1)
                out[:, t] = out[:, t] * 2 * p.shape[1] + 2 * top + (p[np.arange(len(p)), top] > 0)
        return out


def calibrate(dimension: int, threshold: float, vectors: int, seed: int = 11) -> Plan:
    """The plan for `vectors` vectors: cells deep enough to hold few unrelated
    ones, and as many tables as pairs at the threshold need."""
    random = np.random.default_rng(seed)
    depth = max(1, ceil(log(max(vectors, 2) / 8) / log(2 * dimension + 1))) if vectors > 8 else 1
    a = random.normal(size=(SIMULATED, dimension))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = random.normal(size=a.shape)
    if dimension > 1:
        b -= (a * b).sum(1, keepdims=True) * a
        b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    b = threshold * a + np.sqrt(1 - threshold**2) * b * (dimension > 1)
    lines = random.normal(size=(dimension, PROJECTIONS))
    window = 4.0 * float(np.sqrt(2 - 2 * threshold))
    near = np.abs(a @ lines - b @ lines) <= window / 2
    collisions = int(np.quantile(near.sum(1), 0.0002, method="lower"))
    trial = Plan(threshold, random.normal(size=(8, depth, dimension, dimension)), lines, window, collisions)
    share = max(0.01, float((trial.cells(a) == trial.cells(b)).mean()))
    tables = max(1, ceil(log(1 - RECALL) / log(1 - min(share, 0.999))))
    trial.rotations = random.normal(size=(tables, depth, dimension, dimension))
    return trial


def linked_pairs(plan: Plan, units: np.ndarray, cells: np.ndarray, number: int, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of one cell of table `number` that are linked and share no
    cell of an earlier table. `side` is 0 or 1 where two blocks meet, and only
    pairs from both sides count; it is all 2 where a block meets itself."""
    projected = units @ plan.lines
    order = np.argsort(projected[:, 0], kind="stable")
    units, projected, side = units[order], projected[order], side[order]
    first = projected[:, 0]
    left, right = [], []
    for at in range(0, len(units), 256):
        end = min(at + 256, len(units))
        stop = int(np.searchsorted(first, first[end - 1] + plan.window, side="right"))
        near = np.zeros((end - at, stop - at), dtype=np.int8)
        for k in range(PROJECTIONS):
            near += np.abs(projected[at:end, k, None] - projected[None, at:stop, k]) <= plan.window / 2
        i, j = np.nonzero(near >= plan.collisions)
        later = (j > i) & ((side[at + i] == 2) | (side[at + i] != side[at + j]))
        i, j = at + i[later], at + j[later]
        close = np.einsum("ij,ij->i", units[i], units[j]) >= plan.threshold
        left.append(order[i[close]])
        right.append(order[j[close]])
    i, j = np.concatenate(left), np.concatenate(right)
    new = ~(cells[i, :number] == cells[j, :number]).any(1)
    return i[new], j[new]


def smallest_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Per node 0..n-1 the smallest node it is connected to."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = label[label]
        if (label == before).all():
            return label


def unit_vectors(packed: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(packed), dtype=np.float64).reshape(len(packed), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _valid_rows(id_type: str, vector: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            packed, sizes = [], []
            for v in batch.column(1).to_pylist():
                x = np.array([np.nan if e is None else e for e in v or []], dtype=np.float64)
                largest = np.abs(x).max(initial=0.0)
                good = len(x) and np.isfinite(x).all() and largest > 0
                packed.append((x / 2.0 ** np.frexp(largest)[1]).tobytes() if good else None)
                sizes.append(len(x))
            rows = pa.array(np.arange(row, row + len(packed)))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows, pa.array(sizes, pa.int32()), pa.array(packed, pa.binary())], names=["id", "row", "size", "vector"])
            row += len(packed)

    return run


def _links(nodes: DataFrame, dimension: int, threshold: float, count: int) -> DataFrame:
    """(row, links, other) from all cells: linked weight, and an edge."""
    plan = calibrate(dimension, threshold, count)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = plan.cells(unit_vectors(batch.column("vector").to_pylist()))
            columns = [batch.column(c) for c in ("row", "weight", "vector")]
            for t in range(cells.shape[1]):
                packed = pa.array([c.tobytes() for c in cells], pa.binary())
                numbers = pa.array(np.full(len(cells), t, dtype=np.int32))
                yield pa.RecordBatch.from_arrays([*columns, numbers, pa.array(cells[:, t].copy()), packed], names=["row", "weight", "vector", "number", "cell", "cells"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups() -> Iterator[pa.Table]:
            """Runs of rows with the same cell and blocks, across batches."""
            rest = None
            for batch in batches:
                rows = pa.Table.from_batches([batch])
                rows = rows if rest is None else pa.concat_tables([rest, rows])
                keys = np.stack([rows.column(c).to_numpy() for c in ("number", "cell", "low", "high")])
                cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
                bounds = np.concatenate([[0], cuts])
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    if b - a > 1:
                        yield rows.slice(a, b - a)
                rest = rows.slice(int(bounds[-1]))
            if rest is not None and len(rest) > 1:
                yield rest

        for group in groups():
            units = unit_vectors(group.column("vector").to_pylist())
            cells = np.frombuffer(b"".join(group.column("cells").to_pylist()), dtype=np.int64).reshape(len(units), -1)
            low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
            own = group.column("own").to_numpy()
            side = np.full(len(units), 2) if low == high else (own == high).astype(int)
            i, j = linked_pairs(plan, units, cells, group.column("number")[0].as_py(), side)
            if len(i):
                weight, rows = group.column("weight").to_numpy(), group.column("row").to_numpy()
                links = np.bincount(i, weight[j], len(units)) + np.bincount(j, weight[i], len(units))
                linked = np.flatnonzero(links)
                other = smallest_reachable(len(units), i, j)
                yield pa.RecordBatch.from_arrays([pa.array(rows[linked]), pa.array(links[linked].astype(np.int64)), pa.array(rows[other[linked]])], names=["row", "links", "other"])

    placed = nodes.select("row", "weight", "vector").mapInArrow(assign, "row bigint, weight bigint, vector binary, number int, cell bigint, cells binary")
    crowded = placed.groupBy("number", "cell").count().where(F.col("count") > BLOCK)
    placed = placed.join(crowded, ["number", "cell"], "left")
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / BLOCK).cast("int")
    placed = placed.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumn("low", F.least("own", "met")).withColumn("high", F.greatest("own", "met"))
    placed = placed.select("number", "cell", "low", "high", "own", "row", "weight", "vector", "cells")
    together = placed.repartition("number", "cell", "low", "high").sortWithinPartitions("number", "cell", "low", "high")
    return together.mapInArrow(compare, "row bigint, links bigint, other bigint")


def near_vectors(df: DataFrame, id_col: str = "vec_id", vector: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """One row per row of `df`: id, n_links, component_id, kept.

    Vectors link when their cosine is at least `threshold`. component_id is
    the smallest id reachable over links and kept marks the row that bears it.
    Vectors that are null, empty or zero or hold a null or non-finite number
    link with nothing, nor do vectors of different dimensions."""
    id_type = df.schema[id_col].dataType.simpleString()
    rows = df.select(id_col, vector).mapInArrow(_valid_rows(id_type, vector), f"id {id_type}, row bigint, size int, vector binary")
    rows = stored(rows, "vector-rows")
    nodes = rows.where("vector is not null").groupBy("size", "vector").agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("weight"))
    nodes = stored(nodes, "vector-nodes")
    found = None
    for size, count in sorted(nodes.groupBy("size").count().collect()):
        links = _links(nodes.where(F.col("size") == size), size, threshold, count)
        found = links if found is None else found.union(links)
    members = rows.join(nodes.select("size", "vector", F.col("row").alias("node"), "weight"), ["size", "vector"], "left")
    if found is None:
        members = members.withColumns({"links": F.lit(0), "component": F.col("row")})
    else:
        found = stored(found, "vector-links")
        totals = found.groupBy(F.col("row").alias("node")).agg(F.sum("links").alias("links"))
        parts = connected_components(found.select("row", "other"), "row", "other")
        members = members.join(totals.join(parts, "node"), "node", "left")
    members = members.select("id", "row", (F.coalesce("links", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).alias("n_links"), F.coalesce("component", "node", "row").alias("component"))
    least = members.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id")).getField("id").alias("component_id"))
    return members.join(least, "component").select(
        F.col("id").alias(id_col), F.col("n_links").cast("long").alias("n_links"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def run_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings with their links at a cosine of 0.95 or more."""
    return near_vectors(table(spark, data_dir, "embeddings"))
