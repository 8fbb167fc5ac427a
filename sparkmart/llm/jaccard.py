"""Near-duplicate texts: an exact Jaccard join of word-shingle sets.

Two sets that are similar enough share one of their first elements under any
common order, so only a prefix of each set is indexed. The order goes by
frequency, so that passages which many texts repeat come last and rarely make
candidates. For rare shingles a single shared one makes a candidate; for
frequent ones the prefix is extended so that similar sets must share several,
and pairs of shingles are indexed instead. To keep the number of pairs in
proportion to the prefix, shingles are dealt into groups and paired within a
group; the extension is as long as the number of groups, so two shared
shingles always fall into one group. Keys also hold a class of sizes, so that
texts of unlike lengths that share a phrase, whose number grows faster than the
corpus, never meet.

Candidates are found in two steps, without forming all pairs of a large
group of copies. First every set is compared with one centre per index key;
that joins most of a group of copies into one component. Further turns with
other centres compare only sets of different components, until a turn joins
none or the turns are over. Then all pairs that are still in different
components are compared, so no link depends on the choice of centres. Bitmaps
of the sets give a lower bound of their difference, which most pairs that
merely share a passage exceed; the sets themselves are fetched only for the
others.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.llm.components import connected_components
from sparkmart.llm.tables import stored, table
from sparkmart.llm.words import mix, shingle_sets, text_batches

COUNTERS = 1 << 22
SLICES = 64
FREQUENT = 8  # times the mean counter, which is taken as 1 at least
CENTRES = 3
TURNS = 3
PER_KEY = 64
FIRST_KEYS = 8
PARITY_BITS = 1024
SKETCH = tuple(f"s{k}" for k in range(16))  # 64 bits each
SHORT = 4
FILTER_BITS = 1 << 25


def frequency_levels(counts: np.ndarray) -> tuple[bytes, int]:
    """One byte per counter, which rises with the count, and the least value
    of frequent shingles.

    Levels part the counters into equal shares and, above the mean, by quarter
    octaves too. A passage that several texts repeat so stands out from the
    shingles that only one text has, whatever the size of the corpus."""
    mean = max(1.0, counts.mean())
    octaves = mean * 2.0 ** (np.arange(120) / 4)
    bounds = np.unique(np.concatenate([np.quantile(counts, np.arange(1, 128) / 128), octaves]))
    levels = np.searchsorted(bounds, counts, side="right").astype(np.uint8)
    return levels.tobytes(), int(np.searchsorted(bounds, FREQUENT * mean, side="right"))


def shingle_frequencies(df: DataFrame, text: str, n: int) -> tuple[bytes, int]:
    """The frequency levels of the shingles of all texts.

    They are counted in a fixed number of hashed counters, so the result has
    the same size for every corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), n):
                np.add.at(total, (shingles % np.uint64(COUNTERS)).astype(np.int64), 1)
        if total.any():
            parts = [zlib.compress(p.tobytes(), 1) for p in np.split(total, SLICES)]
            yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], names=["slice", "counts"])

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for frame in frames:
            for k, part in zip(frame["slice"], frame["counts"], strict=True):
                counts = np.frombuffer(zlib.decompress(part), dtype=np.int64)
                totals[k] = totals[k] + counts if k in totals else counts
        yield pd.DataFrame({"slice": list(totals), "counts": [zlib.compress(t.tobytes(), 1) for t in totals.values()]})

    schema = "slice int, counts binary"
    parts = df.select(text).mapInArrow(count, schema).repartition(SLICES, "slice").mapInPandas(add, schema).collect()
    if not parts:
        return bytes(COUNTERS), 1
    return frequency_levels(np.concatenate([np.frombuffer(zlib.decompress(r["counts"]), dtype=np.int64) for r in sorted(parts)]))


@cache
def size_bounds(part: int, whole: int) -> np.ndarray:
    """Least sizes of size classes such that similar sets lie in the same or
    in neighbouring classes. A class spans one percent at least, so that there
    are few even if only equal sets are similar."""
    bounds = [1]
    while bounds[-1] < 2**40:
        bounds.append(max(bounds[-1] * whole // part, bounds[-1] * 101 // 100) + 1)
    return np.array(bounds)


def index_keys(shingles: np.ndarray, levels: np.ndarray, frequent: int, part: int, whole: int) -> np.ndarray:
    """The index keys of one set, given the frequency level of each shingle
    and the least level of frequent ones: two sets whose Jaccard similarity is
    at least part/whole have a key in common."""
    n = len(shingles)
    order = np.lexsort((shingles, levels))
    prefix = n - -(-n * part // whole) + 1
    bounds = size_bounds(part, whole)
    label = int(np.searchsorted(bounds, n, side="right")) - 1
    first = order[:prefix]
    rare = shingles[first[levels[first] < frequent]]
    # Sets of the next class are larger, so they must share more with this one.
    least = -(-part * (n + int(bounds[label + 1])) // (whole + part))
    keys = [rare + np.uint64(label), rare[: max(0, n - least + 1)] + np.uint64(label + 1)]
    if levels[order[-1]] >= frequent:
        for k in (label, label + 1):
            least = int(bounds[max(0, k - 1)])
            groups = max(1, least * (whole - part) // (3 * whole))
            if -(-least * part // whole) <= groups:  # too small to share that many
                chosen = order[:prefix]
                keys.append(mix(shingles[chosen[levels[chosen] >= frequent]] + np.uint64(k + 1)))
                continue
            chosen = order[: prefix + groups]
            chosen = np.sort(shingles[chosen[levels[chosen] >= frequent]])
            dealt = (chosen >> np.uint64(20)) % np.uint64(groups)
            by_group = np.argsort(dealt, kind="stable")
            chosen, dealt = chosen[by_group], dealt[by_group]
            for step in range(1, len(chosen)):
                same = dealt[step:] == dealt[:-step]
                if not same.any():
                    break
                keys.append(mix(mix(chosen[:-step][same] + np.uint64(k + 1)) + chosen[step:][same]))
    return np.unique(np.concatenate(keys))


def signatures(df: DataFrame, id_col: str, text: str, n: int, part: int, whole: int) -> DataFrame:
    """Per text: id, row (a unique number), size, digest and parity bitmap of
    its shingle set, the bitmap folded to a sketch of 1024 bits, and the set's
    index keys."""
    levels, frequent = shingle_frequencies(df, text, n)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = np.frombuffer(levels, dtype=np.uint8)
        row = TaskContext.get().partitionId() << 36
        for batch in text_batches(batches, 1):
            sizes, digests, parities, sketches, keys = [], [], [], [], []
            for s in shingle_sets(batch.column(1), n):
                sizes.append(len(s))
                digests.append(set_digest(s))
                parities.append(parity(s))
                sketches.append(np.bitwise_xor.reduce(np.frombuffer(parities[-1], dtype=np.int64).reshape(-1, len(SKETCH)), axis=0))
                keys.append(index_keys(s, level[s % np.uint64(COUNTERS)], frequent, part, whole).astype(np.int64) if len(s) else np.empty(0, np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            values = np.concatenate(keys) if keys else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.arange(row, row + len(sizes))),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(parities, pa.binary()),
                    *(pa.array(column.copy()) for column in np.stack(sketches).T),
                    pa.ListArray.from_arrays(offsets, values),
                ],
                names=["id", "row", "size", "digest", "parity", *SKETCH, "keys"],
            )
            row += len(sizes)

    id_type = df.schema[id_col].dataType.simpleString()
    sketch = ", ".join(f"{c} bigint" for c in SKETCH)
    schema = f"id {id_type}, row bigint, size bigint, digest binary, parity binary, {sketch}, keys array<bigint>"
    return df.select(F.col(id_col).alias("id"), text).mapInArrow(sign, schema)


def set_digest(shingles: np.ndarray) -> bytes:
    """128 bits that identify a set of hashes."""
    return mix(shingles).sum(dtype=np.uint64).tobytes() + mix(~shingles).sum(dtype=np.uint64).tobytes()


def parity(shingles: np.ndarray) -> bytes:
    """A bitmap that tells whether an odd number of shingles falls on a bit;
    it has PARITY_BITS bits or, for a larger set, the next power of two."""
    bits = max(PARITY_BITS, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else PARITY_BITS
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """The number of bits in which two bitmaps differ, the wider one folded:
    their sets differ in at least as many shingles."""
    x, y = sorted((np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)), key=len)
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum())


def _filter_bit(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)) + 1


def id_filter(rows: DataFrame, column: str) -> bytes:
    """A bitmap of fixed size that has the bit of every value of a column."""
    bits = rows.select(_filter_bit(column).alias("bit"))
    parts = bits.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    whole = np.zeros((FILTER_BITS // 32768, 4096), dtype=np.uint8)
    for part, bits in parts.collect():
        whole[part - 1] = np.frombuffer(bits, dtype=np.uint8)
    return whole.tobytes()


def shingle_rows(df: DataFrame, id_col: str, text: str, n: int, wanted: bytes) -> DataFrame:
    """(digest, shingles) of the texts whose id is in the filter `wanted`, and
    of a few others that share its bits."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        has = np.frombuffer(wanted, dtype=np.uint8)
        for batch in text_batches(batches, 1):
            bit = batch.column(0).to_numpy() - 1
            sets = list(shingle_sets(batch.column(1).filter(pa.array((has[bit >> 3] >> (bit & 7) & 1).astype(bool))), n))
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            values = np.concatenate(sets).astype(np.int64) if sets else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(map(set_digest, sets), pa.binary()), pa.ListArray.from_arrays(offsets, values)], names=["digest", "shingles"])

    return df.select(_filter_bit(id_col).alias("bit"), text).mapInArrow(build, "digest binary, shingles array<bigint>")


class SimilarTexts:
    """The join over one table of texts."""

    def __init__(self, df: DataFrame, id_col: str, text: str, n: int, part: int, whole: int):
        self.df, self.id_col, self.text, self.n, self.part, self.whole = df, id_col, text, n, part, whole
        self.signed = stored(signatures(df, id_col, text, n, part, whole), "jaccard-signatures")
        self.sets = self.signed.where("size > 0").groupBy("digest").agg(F.min("row").alias("node"))

    def _comparable(self, a: str, b: str):
        return (F.col(a) * self.whole >= F.col(b) * self.part) & (F.col(b) * self.whole >= F.col(a) * self.part)

    def _differ(self, a: str, b: str, sketch: Sequence[str]) -> tuple[Column, Column]:
        """The difference of two sketches, relative to both sizes, and whether
        it leaves the sets similar enough. Columns start with `a` and `b`."""
        bits = sum((F.bit_count(F.col(f"{a}{c}").bitwiseXOR(F.col(f"{b}{c}"))) for c in sketch), F.lit(0))
        total = F.col(f"{a}size") + F.col(f"{b}size")
        return bits / total, self._comparable(f"{a}size", f"{b}size") & (bits * (self.whole + self.part) <= total * (self.whole - self.part))

    def _shared(self) -> DataFrame:
        """Index entries (key, row, size, short sketch) whose key several sets
        have. The short sketch is the sketch folded to SHORT columns."""
        copies = self.signed.join(self.sets, "digest").where("row <> node").select("row")
        # Stored, so that Spark knows its size before it decides to shuffle the keys.
        copies = stored(copies, "jaccard-copies")
        index = self.signed.where("size > 0").join(copies, "row", "left_anti").select("row", F.explode("keys").alias("key"))
        keys = index.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
        shared = index.select("row", "key").join(keys.select("key"), "key")
        short = [reduce(Column.bitwiseXOR, map(F.col, SKETCH[k::SHORT])).alias(SKETCH[k]) for k in range(SHORT)]
        return stored(shared.join(self.signed.select("row", "size", *short), "row"), "jaccard-index")

    def _possible(self, pairs: DataFrame) -> DataFrame:
        """Those of `pairs` (a, b) that their bitmaps don't rule out."""
        bitmaps = self.signed.select("row", "size", "parity")
        for side in ("a", "b"):
            pairs = pairs.join(bitmaps.toDF(side, f"{side}_size", f"{side}_parity"), side)
        part, whole = self.part, self.whole

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                total = batch.column("total").to_pylist()
                both = zip(total, batch.column("a_parity").to_pylist(), batch.column("b_parity").to_pylist(), strict=True)
                near = pa.array([least_difference(x, y) * (whole + part) <= n * (whole - part) for n, x, y in both], pa.bool_())
                yield batch.select(["a", "b"]).filter(near)

        pairs = pairs.select("a", "b", (F.col("a_size") + F.col("b_size")).alias("total"), "a_parity", "b_parity")
        return stored(pairs.mapInArrow(compare, "a bigint, b bigint"), "jaccard-possible")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Those of `pairs` (a, b) whose sets are similar enough."""
        rows = pairs.select(F.col("a").alias("row")).union(pairs.select(F.col("b").alias("row"))).distinct()
        wanted = stored(self.signed.select("id", "row", "digest").join(rows, "row"), "jaccard-wanted")
        sets = shingle_rows(self.df, self.id_col, self.text, self.n, id_filter(wanted, "id"))
        sets = stored(sets.join(wanted.drop("id"), "digest").drop("digest"), "jaccard-sets")
        both = pairs.join(sets.select(F.col("row").alias("a"), F.col("shingles").alias("x")), "a")
        both = both.join(sets.select(F.col("row").alias("b"), F.col("shingles").alias("y")), "b")
        shared = F.size(F.array_intersect("x", "y")).cast("long")
        both = both.select("a", "b", (F.size("x") + F.size("y")).cast("long").alias("total"), shared.alias("shared"))
        return both.where(F.col("shared") * self.whole >= (F.col("total") - F.col("shared")) * self.part).select("a", "b")

    def _near_centres(self, members: DataFrame, sketch: Sequence[str], turn: int) -> DataFrame:
        """Pairs (a, b) of sets in different parts: each set with the most
        similar centres of its keys. In the first turn every key has one centre.
        Later turns take a few keys of each set, mostly the same ones for similar
        sets, and up to PER_KEY centres each."""
        if turn:
            drawn = Window.partitionBy("row").orderBy(F.xxhash64("key", F.lit(turn)), "key")
            members = members.withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= FIRST_KEYS).drop("place")
        order = F.xxhash64("row", "key", F.lit(turn))
        centre = F.min_by(F.struct("row", "part", "size", *sketch), order).alias("centre")
        centres = members.groupBy("key", F.pmod(order, F.lit(PER_KEY if turn else 1)).alias("place")).agg(centre).drop("place")
        near = members.join(centres, "key").where(F.col("part") != F.col("centre.part"))
        gap, possible = self._differ("", "centre.", sketch)
        near = near.where(possible).select("row", F.col("centre.row").alias("centre"), gap.alias("gap")).distinct()
        best = Window.partitionBy("row").orderBy("gap", "centre")
        near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= CENTRES)
        return stored(near.select(F.least("row", "centre").alias("a"), F.greatest("row", "centre").alias("b")).distinct(), "jaccard-tried")

    def _apart(self, entries: DataFrame, joined: DataFrame) -> DataFrame:
        """Index entries (key, row, part, main) of the keys whose sets lie in
        several components; `main` is the one that most of them lie in."""
        members = entries.select("key", "row").join(joined.withColumnRenamed("node", "row"), "row", "left")
        members = stored(members.select("key", "row", F.coalesce("component", "row").alias("part")), "jaccard-members")
        mixed = members.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.mode("part").alias("main")).where("low <> high")
        apart = members.join(mixed.select("key", "main"), "key").join(self.signed.select("row", "size", *SKETCH), "row")
        return stored(apart, "jaccard-apart")

    def components(self) -> DataFrame:
        """(node, component) of the sets that are similar to another one."""
        shared = self._shared()
        tried = self._near_centres(shared.withColumn("part", F.col("row")), SKETCH[:SHORT], 0)
        joined = connected_components(self._verified(self._possible(tried)))
        apart = self._apart(shared, joined)
        for turn in range(1, TURNS):
            pairs = self._near_centres(apart, SKETCH, turn).join(tried, ["a", "b"], "left_anti")
            found = stored(self._verified(self._possible(pairs)), "jaccard-links")
            tried = tried.union(pairs)
            if found.isEmpty():
                break
            joined = connected_components(joined.toDF("a", "b").union(found))
            apart = self._apart(apart, joined)

        rest = self._possible(self._different_parts(apart).join(tried, ["a", "b"], "left_anti"))
        return connected_components(joined.toDF("a", "b").union(self._verified(rest)))

    def _different_parts(self, apart: DataFrame) -> DataFrame:
        """All pairs (a, b) of sets that have a key in common, lie in different
        parts and may be similar by their sketches.

        Similar sets share most of their keys. A pair is therefore passed over
        at a key if the first keys of both sets have a smaller one in common,
        where it is met too; at its smallest common key it never is."""
        first = apart.groupBy("row").agg(F.slice(F.sort_array(F.collect_list("key")), 1, FIRST_KEYS).alias("first"))
        apart = apart.join(first, "row")
        few = apart.where("part <> main").select("key", *(F.col(c).alias(f"a_{c}") for c in ("row", "part", "size", "first", *SKETCH)))
        once = F.coalesce(F.array_min(F.array_intersect("a_first", "first")), "key") >= F.col("key")
        other = (F.col("part") != F.col("a_part")) & ((F.col("part") == F.col("main")) | (F.col("a_row") < F.col("row")))
        pairs = few.join(apart, "key").where(other & self._differ("a_", "", SKETCH)[1] & once)
        return stored(pairs.select(F.least("a_row", "row").alias("a"), F.greatest("a_row", "row").alias("b")).distinct(), "jaccard-rest")

    def classes(self) -> DataFrame:
        """(id, row, size, component_id, first_row) for every text; first_row
        is one row of each component."""
        nodes = self.sets.join(self.components(), "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
        rows = self.signed.select("id", "row", "size", "digest").join(nodes, "digest", "left")
        rows = rows.withColumn("component", F.coalesce("component", "row"))
        least = rows.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
        return rows.join(least, "component").select("id", "row", "size", F.col("first.id").alias("component_id"), F.col("first.row").alias("first_row"))


def similar_texts(
    df: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = 5, part: int = 8, whole: int = 10
) -> DataFrame:
    """One row per row of `df`: id, n_shingles, component_id.

    Texts whose shingle sets have a Jaccard similarity of at least part/whole
    are linked; component_id is the smallest id reachable over links. Texts
    without words (null and empty ones) are linked with nothing. A text with
    fewer than `shingle_words` words is one shingle."""
    classes = SimilarTexts(df, id_col, text, shingle_words, part, whole).classes()
    return classes.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id")


def drop_similar(
    df: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = 5, part: int = 8, whole: int = 10
) -> DataFrame:
    """The rows of `df` that stay, unchanged, when each group of linked texts
    keeps one row: the one whose digest of id and text is smallest. Texts
    without words all stay, but of rows equal in id and text only one."""
    key = f"__key_{uuid.uuid4().hex[:8]}"
    named = F.sha2(F.concat_ws("\n", F.coalesce(F.col(id_col).cast("string"), F.lit("")), text).cast("binary"), 256)
    keyed = df.withColumn(key, named)
    classes = SimilarTexts(keyed, key, text, shingle_words, part, whole).classes()
    kept = classes.where("row = first_row").select(F.col("id").alias(key)).distinct()
    once = keyed.withColumn(f"{key}n", F.row_number().over(Window.partitionBy(key).orderBy(key))).where(F.col(f"{key}n") == 1)
    return once.join(kept, key, "left_semi").select(*df.columns)


def run_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share at least 90 % of their three-word shingles, by
    group: the size of each document's set and the smallest id of its group."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return similar_texts(documents, shingle_words=3, part=90, whole=100)
