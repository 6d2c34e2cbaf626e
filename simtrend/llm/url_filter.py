"""URL filtering by rules and, where no rule fits, by two character models.

URLs that the rules allow or block teach two variable-order Markov models. A
character's probability after up to four others is smoothed with its probability
after one fewer, down to single characters. The mean log-ratio of the two models
over a URL's characters, against a threshold set on labelled URLs that were kept
out of the counts, decides the rest. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simtrend.runtime import broadcast_if_small, materialize
from simtrend.sources.tables import read_table

#: Host and path prefix of each rule, with its verdict.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
ORDER = 4
WEIGHT = 4.0  # of the lower order, in characters
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url).

    A rule fits its host and all subdomains if the path starts with the rule's;
    the longest fitting rule wins. Returns page_id, host (lower-cased in A-Z), path,
    rule (null if none fits), score and verdict, ``allow`` or ``block``. A null url,
    or one without ``://``, has an empty host and path. A null or empty url scores 0.
    """
    after = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), UPPER, LOWER)
    page = pages.select(F.monotonically_increasing_id().alias("row_id"), "page_id", F.coalesce("url", F.lit("")).alias("url")).select(
        "row_id",
        "page_id",
        "url",
        host.alias("host"),
        F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    page = materialize(page.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)), "judged-urls")
    allowed = F.col("rule").isin([rule for rule, verdict in rules.items() if verdict == "allow"])
    kept_out = F.crc32("url") % 5 == 0
    gram = page.select("row_id", "rule", kept_out.alias("kept_out"), F.explode(grams(F.col("url"))).alias("gram"))
    counts = gram.groupBy("gram").agg(
        F.count_if(allowed & ~F.col("kept_out")).alias("allow"),
        F.count_if(~allowed & ~F.col("kept_out")).alias("block"),
    )
    ratios = materialize(log_ratios(materialize(counts, "url-character-counts")), "url-character-ratios")
    scores = gram.join(broadcast_if_small(ratios), "gram").groupBy("row_id").agg(F.avg("ratio").alias("score"))
    scored = materialize(page.join(scores, "row_id", "left").fillna(0.0, ["score"]), "scored-urls")
    threshold = _threshold(scored.filter(kept_out & F.col("rule").isNotNull()).groupBy(allowed.alias("allowed")))
    verdict = F.when(F.col("rule").isNotNull(), F.when(allowed, "allow").otherwise("block")).otherwise(
        F.when(F.col("score") >= threshold, "allow").otherwise("block")
    )
    return scored.select("page_id", "host", "path", "rule", "score", verdict.alias("verdict"))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fitting = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, _, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + prefix)
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def grams(url: Column) -> Column:
    """Each character of a url with the four before it; spaces stand before the first."""
    padded = F.concat(F.lit(" " * ORDER), url)
    return F.transform(F.filter(F.sequence(F.lit(0), F.char_length(url)), lambda i: i > 0), lambda i: F.substring(padded, i, ORDER + 1))


def log_ratios(counts: DataFrame) -> DataFrame:
    """(gram, ratio): the log of how much likelier the last character is in allowed than in blocked urls.

    ``counts`` has every gram to be scored, with how often each class uses it.
    """
    kinds = ("allow", "block")
    total = counts.agg(*(F.sum(x).alias(f"total_{x}") for x in kinds))
    out = counts.select("gram").crossJoin(F.broadcast(total))  # one row
    chance = {x: F.lit(1 / 256) for x in kinds}
    for order in range(ORDER + 1):
        tail, context = F.right("gram", F.lit(order + 1)), F.substring("gram", ORDER + 1 - order, order)
        used = counts.groupBy(tail.alias("tail")).agg(*(F.sum(x).alias(f"used_{x}") for x in kinds))
        out = out.withColumn("tail", tail).join(used, "tail")
        if order:
            seen = counts.groupBy(context.alias("context")).agg(*(F.sum(x).alias(f"seen_{x}") for x in kinds))
            out = out.withColumn("context", context).join(seen, "context")
        before = {x: F.col(f"seen_{x}") if order else F.coalesce(f"total_{x}", F.lit(0)) for x in kinds}
        smoothed = [((F.col(f"used_{x}") + WEIGHT * chance[x]) / (before[x] + WEIGHT)).alias(f"p_{x}") for x in kinds]
        out = out.select("gram", "total_allow", "total_block", *smoothed)
        chance = {x: F.col(f"p_{x}") for x in kinds}
    return out.select("gram", F.log(F.col("p_allow") / F.col("p_block")).alias("ratio"))


def _threshold(by_class) -> float:
    """Where the two classes' scores are equally many standard deviations away; 0 if a class is missing."""
    spread = F.coalesce(F.stddev_pop("score"), F.lit(0.0)) + 1e-6
    found = {x.allowed: x for x in by_class.agg(F.avg("score").alias("mean"), spread.alias("spread")).collect()}
    if len(found) < 2:
        return 0.0
    good, bad = found[True], found[False]
    return (good["mean"] * bad["spread"] + bad["mean"] * good["spread"]) / (good["spread"] + bad["spread"])


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the urls of the pages table."""
    return judge_urls(read_table(spark, folder, "pages"))
