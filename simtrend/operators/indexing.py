"""Dense row numbering and pair enumeration without a single-partition window or a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simtrend.runtime import reliable_checkpoint

_ROW_BITS = 33  # monotonically_increasing_id keeps the row within its partition in the low 33 bits


def with_dense_index(df: DataFrame, *order_cols: str, index_col: str = "idx") -> DataFrame:
    """Number rows 0..n-1 in the order of ``order_cols`` (which must be unique).

    The rows are range-sorted across partitions; each partition counts its
    rows, and the per-partition offsets (one row per partition, a proven
    bound) are broadcast back. The sorted frame is checkpointed first so the
    numbering is stable even if a task is retried.
    """
    ordered = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id())
    ordered = reliable_checkpoint(ordered)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna({"_off": 0})
    return (
        ordered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(index_col, F.col("_off") + local)
        .drop("_mid", "_part", "_off")
    )


def all_index_pairs(indexed: DataFrame, count: int, index_col: str = "idx") -> DataFrame:
    """Every unordered pair of indices 0..count-1 once: ``(i, j)`` with i < j.

    Row i emits partners i+1..i+h (mod count) with h = (count-1)//2, plus
    i + count/2 for the first half when count is even. Every row emits about
    the same number of pairs, so the work spreads evenly over partitions.
    """
    half = (count - 1) // 2
    i = F.col(index_col)
    steps = F.sequence(F.lit(1), F.lit(half)) if half > 0 else F.array().cast("array<int>")
    if count % 2 == 0 and count > 0:
        steps = F.when(i < count // 2, F.array_append(steps, F.lit(count // 2))).otherwise(steps)
    partners = indexed.select(i.alias("_i"), F.explode(steps).alias("_k")).select(
        "_i", F.pmod(F.col("_i") + F.col("_k"), F.lit(count)).alias("_j")
    )
    return partners.select(F.least("_i", "_j").alias("i"), F.greatest("_i", "_j").alias("j"))
