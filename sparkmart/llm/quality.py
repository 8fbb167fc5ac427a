"""Text quality scored by a factorisation machine.

Features are the hashed words of the whole text, statistics of its structure
(shares of letter cases, digits, symbols, separators and line breaks, word
repetition) and its length. The machine adds a weight per feature and an
interaction of every two features, whose strength is the product of two short
vectors. With the identity 2 * sum(i<j) <v_i, v_j> x_i x_j =
|sum v_i x_i|^2 - sum |v_i x_i|^2 a text is scored in one pass over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sparkmart.llm.tables import map_batches, table
from sparkmart.llm.words import text_batches, text_slices, word_hashes

WORD_FEATURES = 1 << 16
RANK = 8
SAMPLE_ROWS = 6000  # labelled texts that the machine is fitted on, at most
STEPS = 500  # batches that the machine learns from, at least
BATCH = 64
KEEP_SCORE = 0.3

# Byte classes whose shares are features, in this order; then come lead bytes
# of other scripts, the share of distinct words, mean word length and length.
BYTE_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"-", "!?", "#$%&*@^~", "|<>{}[]()=+/\\_`", " \t", "\n\r")
_CLASS_OF = np.full(256, len(BYTE_CLASSES), dtype=np.int64)
for _k, _chars in enumerate(BYTE_CLASSES):
    _CLASS_OF[list(_chars.encode())] = _k
CLASSES = len(BYTE_CLASSES) + 1
STRUCTURE = CLASSES + 3
FEATURES = WORD_FEATURES + STRUCTURE


def text_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text number within the slice, feature, value), sorted by text, for
    slices of the column; every text has its structure features."""
    for _, data, offsets in text_slices(column):
        n = len(offsets) - 1
        lengths = np.diff(offsets)
        words, bounds = word_hashes(data, offsets)
        counts = np.diff(bounds)
        key = (np.repeat(np.arange(n), counts) * WORD_FEATURES) + (words % np.uint64(WORD_FEATURES)).astype(np.int64)
        key, times = np.unique(key, return_counts=True)
        of = key // WORD_FEATURES
        value = 1 + np.log(times)
        norm = np.sqrt(np.bincount(of, value**2, minlength=n))
        shares = np.bincount(np.repeat(np.arange(n), lengths) * CLASSES + _CLASS_OF[data], minlength=n * CLASSES).reshape(n, CLASSES)
        structure = np.empty((n, STRUCTURE))
        structure[:, :CLASSES] = np.sqrt(shares / np.maximum(lengths, 1)[:, None])
        structure[:, CLASSES] = np.bincount(of, minlength=n) / np.maximum(counts, 1)
        structure[:, CLASSES + 1] = np.minimum(lengths / np.maximum(counts, 1), 40) / 10
        structure[:, CLASSES + 2] = np.log1p(lengths) / 10
        texts = np.concatenate([of, np.repeat(np.arange(n), STRUCTURE)])
        order = np.argsort(texts, kind="stable")
        features = np.concatenate([key % WORD_FEATURES, np.tile(np.arange(WORD_FEATURES, FEATURES), n)])
        yield texts[order], features[order], np.concatenate([value / norm[of], structure.ravel()])[order]


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, texts: np.ndarray, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Log odds per text; texts are numbered from 0 and sorted."""
        starts = np.flatnonzero(np.diff(texts, prepend=-1))
        v = self.vectors[features] * values[:, None]
        total = np.add.reduceat(v, starts)
        return self.bias + np.add.reduceat(self.weights[features] * values, starts) + 0.5 * (total**2 - np.add.reduceat(v**2, starts)).sum(1)

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability of label 1 of every text of a column."""
        margins = [self.margins(*f) for f in text_features(column)]
        return 1 / (1 + np.exp(-np.concatenate(margins or [np.empty(0)]).astype(float).clip(-500, 500)))


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], steps: int = STEPS, seed: int = 7) -> FactorisationMachine:
    """A machine fitted to (features, values, label) by AdaGrad on log loss.

    Without examples of both labels every score is the share of label 1
    (0.5 without any)."""
    labels = np.array([e[2] for e in examples], dtype=float)
    random = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(FEATURES, np.float32), np.zeros((FEATURES, RANK), np.float32))
    if len(set(labels)) < 2:
        return model
    model.vectors = random.normal(0, 0.02, (FEATURES, RANK)).astype(np.float32)
    seen_w, seen_v, seen_b = np.full(FEATURES, 1e-3), np.full((FEATURES, RANK), 1e-3), 1e-3
    for _ in range(-(-steps * BATCH // len(examples))):
        order = random.permutation(len(examples))
        for at in range(0, len(order), BATCH):
            batch = [examples[i] for i in order[at : at + BATCH]]
            sizes = [len(e[0]) for e in batch]
            texts = np.repeat(np.arange(len(batch)), sizes)
            features, values = np.concatenate([e[0] for e in batch]), np.concatenate([e[1] for e in batch])
            error = 1 / (1 + np.exp(-model.margins(texts, features, values))) - labels[order[at : at + BATCH]]
            v = model.vectors[features] * values[:, None]
            total = np.add.reduceat(v, np.concatenate([[0], np.cumsum(sizes)[:-1]]))
            step = (error[texts] * values / len(batch))[:, None]
            used, place = np.unique(features, return_inverse=True)
            each = np.hstack([step, step * (total[texts] - v)])
            slope = np.stack([np.bincount(place, column, len(used)) for column in each.T], axis=1)
            slope[:, 0] += 1e-6 * model.weights[used]
            slope[:, 1:] += 1e-5 * model.vectors[used]
            seen_w[used] += slope[:, 0] ** 2
            seen_v[used] += slope[:, 1:] ** 2
            seen_b += error.mean() ** 2
            model.weights[used] -= 0.1 * slope[:, 0] / np.sqrt(seen_w[used])
            model.vectors[used] -= 0.03 * slope[:, 1:] / np.sqrt(seen_v[used])
            model.bias -= 0.1 * error.mean() / np.sqrt(seen_b)
    return model


def train(df: DataFrame, text: str = "text", label: str = "label") -> FactorisationMachine:
    """A machine fitted to the labelled texts of `df`, which its caller bounds
    (see `labelled_sample`): their features are brought to one place."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, labels = [], batch.column(1).to_pylist()
            for texts, features, values in text_features(batch.column(0)):
                cuts = np.flatnonzero(np.diff(texts)) + 1
                for f, v in zip(np.split(features, cuts), np.split(values, cuts), strict=True):
                    rows.append((f.astype(np.int32).tobytes(), v.astype(np.float32).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows]), pa.array(labels, pa.int32())], names=["f", "v", "label"])

    rows = df.select(text, F.col(label).cast("int")).mapInArrow(extract, "f binary, v binary, label int").collect()
    rows.sort(key=lambda r: (bytes(r.f), bytes(r.v), r.label))
    return fit([(np.frombuffer(r.f, np.int32), np.frombuffer(r.v, np.float32), r.label) for r in rows])


def score(df: DataFrame, model: FactorisationMachine, text: str = "text", name: str = "score") -> DataFrame:
    """`df` with the probability of label 1 instead of the text. Null texts
    count as empty; a column named like the score is replaced."""
    kept = [c for c in df.columns if c not in (text, name)]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(model.scores(batch.column(text)), pa.float64())], names=[*kept, name])

    schema = StructType([df.schema[c] for c in kept] + [StructField(name, DoubleType())])
    return df.select(*kept, text).mapInArrow(scored, schema)


def held_out(id_col: str = "doc_id"):
    """Whether a row belongs to the fifth that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Texts with their quality label: at most `rows` documents outside the
    held-out part, chosen by a hash of their id. A document with several
    labels takes the lowest; null ids and labels are left out."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out())
    known = known.groupBy("doc_id").agg(F.min("quality").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).select("text", "label")


def run_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: whether it is held out from training, its quality score
    and the decision to keep it."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(labelled_sample(documents, table(spark, data_dir, "labels")))
    scored = score(documents, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def good_documents(documents: DataFrame, labels: DataFrame, keep: float = KEEP_SCORE) -> DataFrame:
    """The rows of `documents` whose text scores at least `keep`, unchanged."""
    model = train(labelled_sample(documents, labels))

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            yield batch.filter(pa.array(model.scores(batch.column("text")) >= keep))

    return map_batches(documents, good, documents.schema)
