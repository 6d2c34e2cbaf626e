"""Passages that two books share: runs of successive lines with the same wording.

A seed is a run of ``min_lines`` lines. Equal seeds of two books lie on a diagonal, and
only those where a passage begins or ends are kept, so a long passage takes two rows
however many lines it has. Seeds that one book repeats very often are dealt into
blocks, so that no task gets all their pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simtrend.functions.tokens import standard_tokens
from simtrend.operators.indexing import with_dense_index
from simtrend.operators.pairs import unordered_pairs
from simtrend.runtime import materialize

LINE_BLOCK = 10_000
SEED_BLOCK = 2_000


def line_seeds(lines: DataFrame, min_lines: int) -> DataFrame:
    """Each run of ``min_lines`` lines of ``lines`` (book_id, line_no, value): its place and a hash of its wording.

    Lines without standard tokens are left out first. ``place`` numbers the others,
    ``before`` and ``after`` are the wordings next to the run, NULL at the ends of a
    book, and ``end_no`` is the number of its last line. Lines are read in blocks that
    overlap by a run, so a very long book spreads over many tasks.
    """
    worded = lines.select("book_id", "line_no", standard_tokens(F.col("value")).alias("tokens")).where(F.size("tokens") > 0)
    numbered = with_dense_index(worded.select("book_id", "line_no", F.xxhash64("tokens").alias("wording")), "book_id", "line_no", index_col="place")
    own = F.floor(F.col("place") / LINE_BLOCK)
    near = [F.floor((F.col("place") + shift) / LINE_BLOCK) for shift in (0, 1, -min_lines)]
    copied = numbered.withColumn("own", own).withColumn("block", F.explode(F.array_distinct(F.array(*near))))
    w = Window.partitionBy("book_id", "block").orderBy("place")
    run = F.array(F.col("wording"), *[F.lead("wording", i).over(w) for i in range(1, min_lines)])
    return copied.select(
        "book_id", "place", "line_no", "own", "block", F.xxhash64(run).alias("seed"),
        F.lag("wording").over(w).alias("before"), F.lead("wording", min_lines).over(w).alias("after"),
        F.lead("line_no", min_lines - 1).over(w).alias("end_no"),
    ).where((F.col("own") == F.col("block")) & F.col("end_no").isNotNull()).drop("own", "block")


def _same(x: Column, y: Column) -> Column:
    return F.coalesce(x == y, F.lit(False))


def shared_passages(requests: DataFrame, lines: DataFrame, min_lines: int = 3) -> DataFrame:
    """Every longest run of at least ``min_lines`` lines that both books of a request share.

    Returns request_id, start_a, end_a, start_b, end_b (line numbers) and lines. Text
    that a book repeats gives a passage for each pair of places.
    """
    pairs = unordered_pairs(requests)
    wanted = pairs.select(F.explode(F.array("lo", "hi")).alias("book_id")).distinct()
    seeds = materialize(line_seeds(lines.join(wanted, "book_id", "left_semi"), min_lines), "line-seeds")
    often = (
        seeds.groupBy("book_id", "seed").count().where(F.col("count") > SEED_BLOCK)
        .select("book_id", "seed", F.ceil(F.col("count") / SEED_BLOCK).cast("int").alias("blocks"))
    )
    dealt = seeds.join(often, ["book_id", "seed"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    sizes = seeds.groupBy("book_id").agg(F.count(F.lit(1)).alias("size"))
    for side in ("lo", "hi"):
        pairs = pairs.join(sizes.select(F.col("book_id").alias(side), F.col("size").alias(f"size_{side}")), side)
    # The shorter book's seeds are copied for each partner and for each block of the longer one's.
    swap = F.col("size_hi") < F.col("size_lo")
    pairs = pairs.select(F.when(swap, F.col("hi")).otherwise(F.col("lo")).alias("short"), F.when(swap, F.col("lo")).otherwise(F.col("hi")).alias("long"))
    place = F.struct("place", "line_no", "end_no", "before", "after")
    short = pairs.join(seeds.select(F.col("book_id").alias("short"), "seed", place.alias("x")), "short")
    short = short.join(often.select(F.col("book_id").alias("long"), "seed", "blocks"), ["long", "seed"], "left").select(
        "short", "long", "seed", "x", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)).alias("block"))
    long = dealt.select(F.col("book_id").alias("long"), "seed", place.alias("y"), F.pmod(F.xxhash64("place"), "blocks").cast("int").alias("block"))
    starts, ends = ~_same(F.col("x.before"), F.col("y.before")), ~_same(F.col("x.after"), F.col("y.after"))
    edges = short.join(long, ["long", "seed", "block"]).where(starts | ends).select(
        "short", "long", "x", "y", starts.alias("starts"), ends.alias("ends"), (F.col("x.place") - F.col("y.place")).alias("diagonal"))
    # On a diagonal, the edge after the start of a passage is its end.
    w = Window.partitionBy("short", "long", "diagonal").orderBy("x.place")
    last = {c: F.when(F.col("ends"), F.col(c)).otherwise(F.lead(c).over(w)) for c in "xy"}
    found = edges.select("short", "long", "x", "y", "starts", *(v.alias(f"last_{c}") for c, v in last.items())).where("starts").select(
        "short", "long", F.col("x.line_no").alias("start_x"), F.col("last_x.end_no").alias("end_x"),
        F.col("y.line_no").alias("start_y"), F.col("last_y.end_no").alias("end_y"),
        (F.col("last_x.place") - F.col("x.place") + min_lines).alias("lines"),
    )
    named = requests.select("request_id", "book_a", "book_b", F.least("book_a", "book_b").alias("lo"), F.greatest("book_a", "book_b").alias("hi"))
    found = found.withColumn("lo", F.least("short", "long")).withColumn("hi", F.greatest("short", "long"))
    first = F.col("short") == F.col("book_a")

    def of(a: str, b: str) -> Column:
        return F.when(first, F.col(a)).otherwise(F.col(b))

    return named.join(found, ["lo", "hi"]).select(
        "request_id", of("start_x", "start_y").alias("start_a"), of("end_x", "end_y").alias("end_a"),
        of("start_y", "start_x").alias("start_b"), of("end_y", "end_x").alias("end_b"), "lines",
    )
