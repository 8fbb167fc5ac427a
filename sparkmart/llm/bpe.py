"""Byte-level BPE encoding and decoding with reuse of repeated chunks.

A rolling hash cuts every text where its content says so, so a passage that
several documents share is cut at the same places in each of them. A task
encodes a chunk the first time it meets it and reuses its tokens after that.

Cutting changes tokens only near the cuts. Between a visible character and a
blank the vocabulary's word pattern always ends a word, whatever stands
around them; the tokens between two such places are the same in the chunk
and in the whole text. A chunk therefore keeps the tokens between its first
and last such place, and the text around a join is encoded anew, widened
over further chunks until both its ends agree with its neighbours. The
result equals the encoding of the whole text.
"""

from __future__ import annotations

import os
import re
from collections import OrderedDict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from sparkmart.llm.tables import map_batches, named, table
from sparkmart.llm.vocabulary import END_OF_TEXT, END_OF_TEXT_ID, decode, encode
from sparkmart.llm.words import text_batches

WINDOW = 16
MEAN_CHUNK = 2048
LEAST_CHUNK = 512
MOST_CHUNK = 16384
CACHE_CHARS = 8_000_000

_AGREED = re.compile(r"(?<=[!-~\w]) ")


def chunk_bounds(text: str) -> list[int]:
    """Cut positions, both ends included, that depend on nearby content only."""
    n = len(text)
    if n <= 2 * LEAST_CHUNK:
        return [0, n]
    h = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32) * np.uint32(2654435761)
    width = 1
    while width < WINDOW:  # h[i] covers `width` characters from i on
        h = h[:-width] * np.uint32(0x01000193 ** width % 2**32) + h[width:]
        width *= 2
    places = np.flatnonzero((h >> np.uint32(15)) % np.uint32(MEAN_CHUNK) == 0) + WINDOW
    bounds = [0]
    while n - bounds[-1] > LEAST_CHUNK:
        k = int(np.searchsorted(places, bounds[-1] + LEAST_CHUNK))
        cut = int(places[k]) if k < len(places) else n
        bounds.append(min(cut, bounds[-1] + MOST_CHUNK, n))
    if bounds[-1] < n:
        bounds.append(n)
    return bounds


class ChunkEncoder:
    """Encodes whole texts; keeps the tokens of up to CACHE_CHARS of chunks."""

    def __init__(self, folder: str):
        self._encode = partial(encode, folder=folder)
        self._known: OrderedDict[str, tuple[str, np.ndarray | None, str]] = OrderedDict()
        self._chars = 0
        self.reused = 0

    def _chunk(self, chunk: str) -> tuple[str, np.ndarray | None, str]:
        """(text before the first agreed place, tokens from there to the last
        one, text after it); without an agreed place all is text."""
        if (known := self._known.get(chunk)) is not None:
            self._known.move_to_end(chunk)
            self.reused += 1
            return known
        first = _AGREED.search(chunk)
        if first is None:
            found = (chunk, None, "")
        else:
            a = b = first.start()
            end = len(chunk)
            while (space := chunk.rfind(" ", a + 1, end)) > a:
                if _AGREED.match(chunk, space):
                    b = space
                    break
                end = space
            found = (chunk[:a], self._encode(chunk[a:b]), chunk[b:])
        self._known[chunk] = found
        self._chars += len(chunk)
        while self._chars > CACHE_CHARS:
            self._chars -= len(self._known.popitem(last=False)[0])
        return found

    def _segment(self, text: str) -> Iterator[np.ndarray]:
        bounds = chunk_bounds(text)
        if len(text) <= LEAST_CHUNK:
            yield self._encode(text)
            return
        join: list[str] = []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            head, tokens, tail = self._chunk(text[a:b])
            join.append(head)
            if tokens is not None:
                yield self._encode("".join(join))
                yield tokens
                join = [tail]
        yield self._encode("".join(join))

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of the whole text (null: none); the end-of-text string
        becomes its reserved id."""
        parts: list[np.ndarray] = []
        for k, segment in enumerate((text or "").split(END_OF_TEXT)):
            if k:
                parts.append(np.array([END_OF_TEXT_ID], dtype=np.int32))
            if segment:
                parts.extend(self._segment(segment))
        return np.concatenate(parts) if parts else np.empty(0, dtype=np.int32)


def token_lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows) if rows else np.empty(0, np.int32))


def encode_texts(df: DataFrame, folder: str, text: str = "text", tokens: str = "tokens", decoded: str | None = None) -> DataFrame:
    """`df` with the token ids of column `text` instead of the text.

    Null and empty texts give an empty list. With `decoded`, a column of that
    name holds the text that the ids decode to. Other columns pass through; a
    column that has one of the new names is replaced."""
    new = [StructField(tokens, ArrayType(IntegerType(), False))]
    if decoded:
        new.append(StructField(decoded, StringType()))
    kept = [c for c in df.columns if c not in (text, tokens, decoded)]

    def encoded(batches):
        encoder = ChunkEncoder(folder)
        for batch in text_batches(batches, text):
            ids = [encoder.encode(t) for t in batch.column(text).to_pylist()]
            columns = [batch.column(c) for c in kept] + [token_lists(ids)]
            if decoded:
                columns.append(pa.array([decode(i.tolist(), folder) for i in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=kept + [f.name for f in new])

    schema = StructType([df.schema[c] for c in kept] + new)
    return map_batches(df.select(*map(named, kept), named(text)), encoded, schema)


def decode_tokens(df: DataFrame, folder: str, tokens: str = "tokens", text: str = "text") -> DataFrame:
    """`df` with the text of column `tokens` instead of the ids (null: empty)."""
    kept = [c for c in df.columns if c not in (text, tokens)]

    def decoded(batches):
        for batch in batches:
            texts = [decode(ids or [], folder) for ids in batch.column(tokens).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(texts, pa.string())], names=[*kept, text])

    schema = StructType([df.schema[c] for c in kept] + [StructField(text, StringType())])
    return map_batches(df.select(*map(named, kept), named(tokens)), decoded, schema)


def run_token_digests(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per document: its token count, a digest of its token ids and a digest
    of the text they decode to. Null texts count as empty; repeated documents
    give repeated rows."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(documents, folder or os.environ["TOKENIZER_DIR"], decoded="decoded")
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
