"""Benchmark items inside training documents, by MinHash containment search.

An item is contained in a document if three quarters of its five-word shingles are
there, however long the document is. Similarity of whole sets cannot show that, so
only the items are sketched: the shingles of an item with the smallest hashes are a
uniform sample of it, and about as large a share of them lies in a document as of
the whole item. Items are partitioned by size, and larger ones get larger sketches.
Documents that hold a quarter of a sketch are candidates, which are then checked on
all shingles. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simtrend.runtime import broadcast_if_small, materialize
from simtrend.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINED_PERCENT = 75
SKETCH_SHINGLES = 16


def shingles(text: str) -> Column:
    """Hashes of all runs of five words, lower-cased; of all words if there are fewer; none without words."""
    words = F.transform(F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda x: x != ""), lambda x: F.xxhash64(x))

    def runs(hashes: Column) -> Column:
        run = F.transform(hashes, lambda x, i: F.xxhash64(x, *(F.get(hashes, i + j) for j in range(1, SHINGLE_WORDS))))
        return F.slice(run, 1, F.greatest(F.size(hashes) - SHINGLE_WORDS + 1, F.lit(1)))

    # The one-element array binds the word hashes, so that they are computed once.
    return F.flatten(F.transform(F.array(words), runs))


def contaminated(documents: DataFrame, benchmark: DataFrame, percent: int = CONTAINED_PERCENT) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text. Returns
    doc_id, item_id, shared (the item's shingles found in the document) and
    item_shingles. Rows with a null id or without words match nothing; rows that
    share an id count as one text.
    """
    item = (
        benchmark.select("item_id", F.explode(shingles("text")).alias("shingle"))
        .dropna()
        .distinct()
        .groupBy("item_id")
        .agg(F.sort_array(F.collect_list(F.struct(F.xxhash64(F.col("shingle"), F.lit("order")), "shingle"))).alias("ordered"))
        .select("item_id", F.size("ordered").alias("item_shingles"), F.col("ordered.shingle").alias("shingles"))
    )
    item = materialize(item, "benchmark-shingles")
    size_class = F.pow(2, F.floor(F.log2("item_shingles"))).cast("int")
    sketch = item.select(
        "item_id", F.slice("shingles", 1, F.greatest(F.lit(SKETCH_SHINGLES), F.floor(size_class / 4).cast("int"))).alias("sketch")
    ).select("item_id", F.size("sketch").alias("sketched"), F.explode("sketch").alias("shingle"))
    candidates = (
        documents.select("doc_id", F.explode(shingles("text")).alias("shingle"))
        .join(broadcast_if_small(sketch), "shingle")
        .dropDuplicates(["doc_id", "item_id", "shingle"])
        .groupBy("doc_id", "item_id", "sketched")
        .agg(F.count("*").alias("hits"))
        .filter("hits * 4 >= sketched and doc_id is not null")
        .select("doc_id", "item_id")
    )
    candidates = materialize(candidates, "contamination-candidates")
    suspects = broadcast_if_small(candidates.select("doc_id").distinct())
    held = (
        documents.select("doc_id", "text")
        .join(suspects, "doc_id", "left_semi")
        .select("doc_id", F.explode(shingles("text")).alias("shingle"))
        .distinct()
    )
    wanted = candidates.join(broadcast_if_small(item), "item_id").select(
        "doc_id", "item_id", "item_shingles", F.explode("shingles").alias("shingle")
    )
    return (
        wanted.join(held, ["doc_id", "shingle"])
        .groupBy("doc_id", "item_id", "item_shingles")
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") * 100 >= F.col("item_shingles") * percent)
        .select("doc_id", "item_id", "shared", "item_shingles")
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that contain no benchmark item, all columns kept.

    Rows without a doc_id are told apart by their texts.
    """
    key = F.coalesce(documents["doc_id"].cast("string"), F.concat(F.lit("text "), F.sha2(documents["text"], 256)))
    pairs = contaminated(documents.select(key.alias("doc_id"), "text"), benchmark)
    found = materialize(pairs.select(F.col("doc_id").alias("found_key")).distinct(), "contaminated")
    return documents.join(broadcast_if_small(found), key == found["found_key"], "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains an item of the benchmark table, with the item."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
