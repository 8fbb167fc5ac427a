"""Fill-in-the-middle: move a text's middle behind its ending, so that a model
learns to write what stands between two given parts.

Both cuts fall between tokens, where a token is a run of ASCII letters or any
other single character. Every character has a class that says whether it opens
a token. A wavelet matrix over the classes of all texts of an Arrow batch counts
any class up to any place; the sum of the counts of the opening classes is the
number of tokens opened there. Bisection on these counts finds the places of
both cuts, for all texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sparkmart.llm.tables import map_batches, named, table
from sparkmart.llm.words import text_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Classes of characters. All but the first open a token.
INSIDE, WORD, BLANK, MARK = range(4)
OPENING = (WORD, BLANK, MARK)


class Bits:
    """Bits that can be counted up to any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 + -len(packed) % 8, np.uint8)).view(np.uint64)
        self._before = np.append(0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64))

    def ones(self, end: np.ndarray) -> np.ndarray:
        """How many of the first `end` bits are set."""
        word, rest = end >> 6, (end & 63).astype(np.uint64)
        return self._before[word] + np.bitwise_count(self._words[word] & ((np.uint64(1) << rest) - np.uint64(1)))


class WaveletMatrix:
    """Counts any of the symbols 0 to 2 ** levels - 1 up to any place. Each
    level holds one bit of every symbol, and deals the symbols out by it for
    the next: zeros first, in order."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self._levels = []
        for level in reversed(range(levels)):
            bits = (symbols >> level & 1).astype(bool)
            self._levels.append((level, Bits(bits), len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbol: int, end: np.ndarray) -> np.ndarray:
        """How often `symbol` occurs among the first `end` symbols."""
        start = np.zeros(1, dtype=np.int64)
        for level, bits, zeros in self._levels:
            if symbol >> level & 1:
                start, end = zeros + bits.ones(start), zeros + bits.ones(end)
            else:
                start, end = start - bits.ones(start), end - bits.ones(end)
        return end - start


def classes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of every character of texts that begin at `starts`."""
    letter = ((codes | 32) >= ord("a")) & ((codes | 32) <= ord("z"))
    after_letter = np.append(False, letter[:-1])
    after_letter[starts[starts < len(codes)]] = False
    blank = (codes == ord(" ")) | ((codes >= 9) & (codes <= 13))
    return np.select([letter & after_letter, letter, blank], [INSIDE, WORD, BLANK], MARK).astype(np.uint8)


def cuts(texts: list[str], draws: np.ndarray) -> np.ndarray:
    """Per text, its number of tokens n and, per column of `draws`, the number
    of characters in its first draw % (n + 1) tokens."""
    bounds = np.append(0, np.cumsum([len(t) for t in texts], dtype=np.int64))
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
    matrix = WaveletMatrix(classes(codes, bounds[:-1]), levels=2)

    def opened(end: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(symbol, end) for symbol in OPENING)

    before = opened(bounds)
    count = np.diff(before)
    wanted = (before[:-1] + draws.T % (count + 1)).ravel()
    low, high = np.tile(bounds[:-1], draws.shape[1]), np.tile(bounds[1:], draws.shape[1])
    while (low < high).any():  # the last place up to which no more than `wanted` tokens are open
        middle = (low + high + 1) >> 1
        fits = opened(middle) <= wanted
        low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
    return np.vstack([count, low.reshape(draws.shape[1], -1) - bounds[:-1]])


def draw(key: str | Column, seed: int, number: int) -> Column:
    """The `number`-th of eight repeatable draws, 0 to 2 ** 32 - 1, for a key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(named(key).cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(df: DataFrame, key: str, text: str = "text", seed: int = 1, moved: int = 90, suffix_first: int = 20) -> DataFrame:
    """`df` with column `text` rearranged for infilling, and how.

    `moved` percent of the texts get the form `psm` (prefix, suffix, middle)
    or, `suffix_first` percent of these, `spm` (suffix, prefix, middle), with
    a mark before each part. The rest stay `plain`, as do empty texts (null
    counts as empty) and texts that hold one of the marks. Draws depend on
    `key` and `seed` alone, so repeated rows get the same form. Adds n_tokens,
    form, prefix_chars and middle_chars (null if plain), which replace columns
    of the same names."""
    new = ["n_tokens", "first_cut", "second_cut"]
    added = ["form", "n_tokens", "prefix_chars", "middle_chars"]
    kept = [c for c in df.columns if c != text and c not in (*new, *added, "__form", "__draws")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, text):
            draws = np.stack([batch.column(c).to_numpy() for c in ("__first", "__second")], axis=1)
            found = cuts(batch.column(text).to_pylist(), draws)
            columns = [batch.column(c) for c in [*kept, text, "form"]] + [pa.array(c, pa.int64()) for c in found]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, text, "form", *new])

    body = F.coalesce(named(text), F.lit(""))
    marked = F.greatest(*[F.instr(body, mark) for mark in (PREFIX, SUFFIX, MIDDLE)]) > 0
    form = (
        F.when((body == "") | marked | (draw(key, seed, 2) % 100 >= moved), "plain")
        .when(draw(key, seed, 3) % 100 < suffix_first, "spm")
        .otherwise("psm")
    )
    drawn = df.select(*map(named, kept), body.alias(text), form.alias("form"), draw(key, seed, 0).alias("__first"), draw(key, seed, 1).alias("__second"))
    schema = StructType([drawn.schema[c] for c in [*kept, text, "form"]] + [StructField(c, LongType()) for c in new])
    placed = map_batches(drawn, cut, schema)
    first, second = F.least("first_cut", "second_cut"), F.greatest("first_cut", "second_cut")
    parts = {
        PREFIX: F.substring(named(text), F.lit(1), first.cast("int")),
        MIDDLE: F.substring(named(text), (first + 1).cast("int"), (second - first).cast("int")),
        SUFFIX: F.substring(named(text), (second + 1).cast("int"), F.length(named(text))),
    }
    orders = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
    output = named(text)
    for name, order in orders.items():
        output = F.when(F.col("form") == name, F.concat(*[part for mark in order for part in (F.lit(mark), parts[mark])])).otherwise(output)
    moved_only = F.col("form") != "plain"
    return placed.select(
        *map(named, kept), output.alias(text), "n_tokens", "form",
        F.when(moved_only, first).alias("prefix_chars"), F.when(moved_only, second - first).alias("middle_chars"),
    )


def restore(text: Column, form: Column) -> Column:
    """The text that `fill_in_middle` was given, from its output and form.
    No part holds a mark, so each mark is found where it was set."""
    middle = F.split_part(text, F.lit(MIDDLE), F.lit(2))
    ahead = F.split_part(text, F.lit(MIDDLE), F.lit(1))
    prefix_last, suffix_last = F.split_part(ahead, F.lit(PREFIX), F.lit(2)), F.split_part(ahead, F.lit(SUFFIX), F.lit(2))
    prefix = F.split_part(prefix_last, F.lit(SUFFIX), F.lit(1))
    suffix = F.split_part(suffix_last, F.lit(PREFIX), F.lit(1))
    return F.when(form == "plain", text).otherwise(F.concat(prefix, middle, suffix))


def run_infill_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its tokens, form and parts, with digests of the output and
    of the text rebuilt from it."""
    moved = fill_in_middle(table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id")
    return moved.select(
        "doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restore(F.col("text"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
