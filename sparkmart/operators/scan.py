"""Distributed ordered scans: sequence numbers, running sums, lags and ranks
over a global order or over very large (skewed) segments.

A window such as `sum(x) OVER (PARTITION BY month ORDER BY ts)` sends each
segment to a single task, and one with no PARTITION BY sends everything to
one task. Here the rows are instead range-partitioned on the full sort key,
so a hot segment is cut into many bounded pieces:

1. `repartitionByRange(n, segment + order)`; each row is tagged with its
   range partition id (`pid`).
2. A window over `(pid, segment)` computes the local sequence, running sum,
   lags and ranks. Every window group is bounded by one range partition.
3. One aggregate gives, per range partition, its first segment and the last
   row of its last segment: n rows in total.
4. A window over those n rows derives what each partition's first segment
   carries in from earlier partitions (row count, sum, distinct keys, the
   last two values); the carry table has exactly one row per partition, so
   broadcasting it is bounded by the partition count, not by the data.
5. Local values plus carry give the global answer.

The tagged, locally windowed rows are checkpointed (reliably, under the
shared checkpoint folder) because steps 3 and 5 both read them; this also
cuts the lineage so that a lost executor does not re-run the range shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.session import ensure_checkpoint_dir

_PID = "__pid"


def _seg_struct(segment: Sequence[str], prefix: str = "") -> Column:
    if not segment:
        return F.lit(0)
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in segment])


def _tag_ranges(df: DataFrame, range_keys: Sequence[Column], partitions: int | None) -> DataFrame:
    """Range-partition and tag each row with its partition id. Without an
    explicit count the exchange uses spark.sql.shuffle.partitions and AQE
    may coalesce adjacent ranges to the data size; ranges stay in order."""
    ranged = df.repartitionByRange(partitions, *range_keys) if partitions else df.repartitionByRange(*range_keys)
    return ranged.withColumn(_PID, F.spark_partition_id())


def _carry_table(summary: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Per partition: what its first segment inherits from earlier partitions.

    `summary` has one row per non-empty partition with columns __pid,
    first_seg, last_seg and, for the last segment in the partition, the
    additive `fields` (count-like) plus tail values t1 (last) and t2
    (second last, NULL if the segment has one row in this partition).
    """
    by_pid = Window.orderBy(_PID)
    same_seg = Window.partitionBy("last_seg").orderBy(_PID).rowsBetween(Window.unboundedPreceding, 0)
    s = summary
    for f in fields:
        s = s.withColumn(f"cum_{f}", F.sum(f).over(same_seg))
    # Last two values of the last segment, looking back one partition when
    # this partition holds a single row of it.
    prev_last_seg = F.lag("last_seg").over(by_pid)
    prev_t1 = F.lag("t1").over(by_pid)
    s = s.withColumn(
        "g2",
        F.when(F.col("cnt") >= 2, F.col("t2")).when(
            F.col("first_seg").eqNullSafe(F.col("last_seg")),
            F.when(prev_last_seg.eqNullSafe(F.col("last_seg")), prev_t1),
        ),
    )
    prev = {name: F.lag(name).over(by_pid) for name in ["last_seg", "t1", "g2"] + [f"cum_{f}" for f in fields]}
    continues = prev["last_seg"].eqNullSafe(F.col("first_seg"))
    out = [F.col(_PID), F.col("first_seg")]
    for f in fields:
        out.append(F.when(continues, prev[f"cum_{f}"]).alias(f"carry_{f}"))
    out.append(F.when(continues, prev["t1"]).alias("carry_t1"))
    out.append(F.when(continues, prev["g2"]).alias("carry_t2"))
    return s.select(*out)


def _sort(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sequence_scan(
    df: DataFrame,
    segment: Sequence[str],
    order: Sequence[str | Column],
    running: str | None = None,
    lag_of: str | None = None,
    lags: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add `seq` (1-based within segment), `running` (running sum of the
    `running` column through the row) and `lag1`..`lag{lags}` (previous
    values of `lag_of` within the segment; NULL before the first row).

    `order` (column names or sort expressions) must make rows unique within
    a segment. `lags` is 1 or 2.
    """
    if lags not in (1, 2):
        raise ValueError("lags must be 1 or 2")
    ensure_checkpoint_dir(df.sparkSession)
    sort = [_sort(c) for c in order]
    keys = [*[F.col(c) for c in segment], *sort]
    tagged = _tag_ranges(df, keys, partitions)
    w = Window.partitionBy(_PID, *segment).orderBy(*sort)
    local = tagged.withColumn("__lseq", F.row_number().over(w))
    if running:
        local = local.withColumn("__lrun", F.sum(running).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    value = lag_of or running
    if value:
        local = local.withColumn("__l1", F.lag(value, 1).over(w)).withColumn("__l2", F.lag(value, 2).over(w))
    local = local.checkpoint(eager=True)

    seg = _seg_struct(segment)
    last_fields = [seg.alias("seg"), F.col("__lseq").alias("cnt")]
    if running:
        last_fields.append(F.col("__lrun").alias("run"))
    if value:
        last_fields += [F.col(value).alias("t1"), F.col("__l1").alias("t2")]
    summary = local.groupBy(_PID).agg(F.min(seg).alias("first_seg"), F.max(F.struct(*last_fields)).alias("last"))
    summary = summary.select(
        _PID, "first_seg", F.col("last.seg").alias("last_seg"), F.col("last.cnt").alias("cnt"),
        (F.col("last.run") if running else F.lit(None).cast("decimal(28,2)")).alias("run"),
        (F.col("last.t1") if value else F.lit(None)).alias("t1"),
        (F.col("last.t2") if value else F.lit(None)).alias("t2"),
    )
    carry = _carry_table(summary, ["cnt", "run"])
    joined = local.join(F.broadcast(carry), _PID, "inner")
    first = seg.eqNullSafe(F.col("first_seg"))
    cols = [F.col(c) for c in df.columns]
    cols.append((F.col("__lseq") + F.when(first, F.coalesce("carry_cnt", F.lit(0))).otherwise(0)).alias("seq"))
    if running:
        carried = F.when(first, F.col("carry_run"))
        cols.append(F.when(carried.isNull(), F.col("__lrun")).otherwise(F.col("__lrun") + carried).alias("running"))
    if value:
        c1 = F.when(first, F.col("carry_t1"))
        c2 = F.when(first, F.col("carry_t2"))
        cols.append(F.when(F.col("__lseq") > 1, F.col("__l1")).otherwise(c1).alias("lag1"))
        if lags == 2:
            lag2 = (
                F.when(F.col("__lseq") > 2, F.col("__l2"))
                .when(F.col("__lseq") == 2, c1)
                .otherwise(c2)
            )
            cols.append(lag2.alias("lag2"))
    return joined.select(*cols)


def ranked_scan(
    df: DataFrame,
    segment: Sequence[str],
    key: str,
    descending: bool = False,
    tiebreak: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add `row_number`, `rank` and `dense_rank` by `key` within `segment`.

    Range partitioning uses (segment, key) only, so rows with equal keys
    always share a partition and ties never straddle a boundary;
    `tiebreak` orders tied rows for `row_number`.
    """
    ensure_checkpoint_dir(df.sparkSession)
    key_order = F.col(key).desc_nulls_last() if descending else F.col(key).asc_nulls_first()
    tagged = _tag_ranges(df, [*[F.col(c) for c in segment], key_order], partitions)
    w_key = Window.partitionBy(_PID, *segment).orderBy(key_order)
    w_row = Window.partitionBy(_PID, *segment).orderBy(key_order, *[F.col(c) for c in tiebreak])
    local = (
        tagged.withColumn("__lrn", F.row_number().over(w_row))
        .withColumn("__lrank", F.rank().over(w_key))
        .withColumn("__ldense", F.dense_rank().over(w_key))
        .checkpoint(eager=True)
    )
    seg = _seg_struct(segment)
    summary = local.groupBy(_PID).agg(
        F.min(seg).alias("first_seg"),
        F.max(F.struct(seg.alias("seg"), F.col("__lrn").alias("cnt"), F.col("__ldense").alias("dist"))).alias("last"),
    )
    summary = summary.select(
        _PID, "first_seg", F.col("last.seg").alias("last_seg"), F.col("last.cnt").alias("cnt"),
        F.col("last.dist").alias("dist"), F.lit(None).alias("t1"), F.lit(None).alias("t2"),
    )
    carry = _carry_table(summary, ["cnt", "dist"])
    joined = local.join(F.broadcast(carry), _PID, "inner")
    first = seg.eqNullSafe(F.col("first_seg"))
    add_cnt = F.when(first, F.coalesce("carry_cnt", F.lit(0))).otherwise(0)
    add_dist = F.when(first, F.coalesce("carry_dist", F.lit(0))).otherwise(0)
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("__lrn") + add_cnt).alias("row_number"),
        (F.col("__lrank") + add_cnt).alias("rank"),
        (F.col("__ldense") + add_dist).alias("dense_rank"),
    )


def ntile_from_row_number(row_number: Column, total: Column, buckets: int) -> Column:
    """Spark's NTILE from a 1-based row number and the row count: sizes
    differ by at most one and the larger buckets come first."""
    q = F.floor(total / buckets)
    r = total % buckets
    big = r * (q + 1)
    return F.when(
        row_number <= big, F.floor((row_number - 1) / (q + 1)) + 1
    ).otherwise(r + F.floor((row_number - 1 - big) / q) + 1).cast("int")
