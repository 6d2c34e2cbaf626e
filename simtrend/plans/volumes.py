"""Language checks of catalogued volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtrend.functions.tokens import standard_tokens
from simtrend.operators.terms import term_frequency
from simtrend.runtime import broadcast_if_small
from simtrend.sources.tables import distinct_rows, read_table


def book_language_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Volumes with the language that most of their words speak for, beside the catalogued one.

    A language's share is the part of a volume's words that are among its common
    words, ignoring case. Ties go to the catalogued language, else to the smallest code.
    """
    languages = read_table(spark, folder, "languages")
    common = languages.select(F.col("language").alias("spoken"), F.explode("common_words").alias("word"))
    common = common.select("spoken", F.lower("word").alias("term")).where("term is not null").distinct()
    lines = distinct_rows(read_table(spark, folder, "volume_lines"), "volume_id", "line_no", "value")
    words = term_frequency(lines, "volume_id", "value", lambda text: F.transform(standard_tokens(text), F.lower))
    spoken = words.join(broadcast_if_small(common), "term", "left").groupBy("volume_id", "spoken").agg(F.sum("tf").alias("hits"))
    # One entry for each known language, so the list stays short.
    found = spoken.where("spoken is not null").groupBy("volume_id").agg(F.collect_list(F.struct("spoken", "hits")).alias("found"))
    totals = words.groupBy("volume_id").agg(F.sum("tf").alias("tokens"))
    known = languages.select("language").distinct().withColumn("known", F.lit(True))
    rows = (
        read_table(spark, folder, "volumes").select("volume_id", "language")
        .join(broadcast_if_small(known), "language", "left").join(totals, "volume_id", "left").join(found, "volume_id", "left")
    )
    order = F.transform("found", lambda x: F.struct(
        (-x.hits).alias("hits"), (~x.spoken.eqNullSafe(F.col("language"))).alias("other"), x.spoken.alias("spoken")))
    own = F.filter("found", lambda x: x.spoken == F.col("language"))
    rows = rows.withColumn("best", F.array_min(order)).withColumn("own", F.coalesce(F.get(own, F.lit(0))["hits"], F.lit(0)))
    label_share = F.when(F.col("known") & (F.col("tokens") > 0), F.col("own") / F.col("tokens"))
    return rows.select(
        "volume_id", "language", F.coalesce("tokens", F.lit(0)).alias("tokens"), label_share.alias("label_share"),
        F.col("best.spoken").alias("best_language"), (-F.col("best.hits") / F.col("tokens")).alias("best_share"),
        F.when(label_share.isNotNull(), F.col("best.spoken") != F.col("language")).alias("mismatch"),
    )
