"""Personal data in text: direct identifiers, and the terms that give them away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern. Some other terms reveal them: if a surname stands beside one phone number
again and again and hardly anywhere else, the surname tells the number. How much a
term t tells about an entity c is the pointwise mutual information

    PMI(t, c) = log2( n(t, c) * N / (n(t) * n(c)) )

over the words of the whole corpus. At its highest it equals the entity's own
information, -log2(n(c) / N). A term that reaches a set share of that is treated
as the entity itself. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simtrend.runtime import broadcast_if_small, materialize
from simtrend.sources.tables import read_table

#: Kinds of identifiers, each found leftmost first and without overlaps. Possessive
#: repeats and look-behinds keep the search linear in very long runs of characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A character that every match of the kind has, for a quick first test.
MARKS = {"email": "@", "ip": ".", "phone": "+"}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
NOT_A_LETTER = r"[^\p{L}]+"
SPAN = "array<struct<kind: string, start: int, end: int, value: string>>"
NEAR_CHARACTERS = 60


def _spans(text: Column, kind: str, pattern: Column) -> Column:
    """All matches of ``pattern`` with their places in code points."""
    steps = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, value: F.struct(F.char_length(gap).alias("gap"), value.alias("value")),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        end = begin + F.char_length(step["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), step["value"].alias("value"))
        more = F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).cast(SPAN).alias("spans"))
        return F.when(step["value"].isNull(), state).otherwise(more)

    return F.aggregate(steps, start, add, lambda state: state["spans"])


def _valid(spans: Column, kind: str) -> Column:
    """The spans whose digits fit their kind."""

    def digits(span: Column) -> Column:
        return F.regexp_replace(span["value"], "[^0-9]", "")

    def luhn(span: Column) -> Column:
        doubled = F.transform(
            F.split(F.reverse(digits(span)), ""),
            lambda x, i: F.when(i % 2 == 0, x.cast("int")).otherwise(x.cast("int") * 2 - F.when(x > "4", 9).otherwise(0)),
        )
        return F.aggregate(doubled, F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0))) % 10 == 0

    if kind == "ip":
        return F.filter(spans, lambda span: span["value"].rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
    if kind == "phone":
        return F.filter(spans, lambda span: F.char_length(digits(span)).between(8, 15))
    if kind == "card":
        return F.filter(spans, lambda span: F.char_length(digits(span)).between(16, 19) & luhn(span))
    return spans


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def identifiers(text: Column) -> Column:
    """The identifiers of a text as (kind, start, end, value), by kind and then start. ``end`` is exclusive."""
    found = []
    for kind, pattern in PATTERNS.items():
        likely = text.contains(MARKS[kind]) & text.rlike(pattern) if kind in MARKS else text.rlike(pattern)
        spans = _valid(_spans(text, kind, F.lit(pattern)), kind)
        found.append(F.when(likely, spans).otherwise(F.array().cast(SPAN)))
    return F.concat(*found)


def revealing_terms(documents: DataFrame, found: DataFrame, share: float = 0.9, contexts: int = 3) -> DataFrame:
    """Terms that disclose a protected entity: (term, entity, disclosure).

    ``found`` has the spans and the text around them (``near``). A term is a
    lower-cased run of letters. A pair counts only if it is seen in ``contexts``
    different surroundings. All uses, of terms, entities and pairs, are counted over
    the different texts of ``documents``, so that copies of a text change nothing.
    Both tables name a row's text by its ``text_key``.
    """
    seen = (
        found.filter(F.size("spans") > 0)
        .dropDuplicates(["text_key"])
        .select(F.explode(F.arrays_zip("spans", "near")).alias("x"))
        .groupBy(F.lower("x.spans.value").alias("entity"), F.lower("x.near").alias("near"))
        .agg(F.count("*").alias("uses"))
    )
    entity = (
        seen.groupBy("entity")
        .agg(F.sum("uses").alias("entity_uses"), F.count("*").alias("surroundings"))
        .filter(F.col("surroundings") >= contexts)
        .drop("surroundings")
    )
    pair = (
        seen.join(entity, "entity")
        .select("entity", "entity_uses", "uses", F.explode(F.array_distinct(F.split("near", NOT_A_LETTER))).alias("term"))
        .filter("term <> ''")
        .groupBy("entity", "entity_uses", "term")
        .agg(F.sum("uses").alias("together"), F.count("*").alias("surroundings"))
        .filter(F.col("surroundings") >= contexts)
        .drop("surroundings")
    )
    pair = materialize(pair, "entity-terms")
    term = broadcast_if_small(materialize(pair.select("term").distinct(), "near-terms"))
    copied = found.groupBy("text_key").agg(F.count("*").alias("copies")).filter("copies > 1")
    copied = broadcast_if_small(materialize(copied, "copied-texts"))
    weighted = documents.join(copied, "text_key", "left").select("text", (1 / F.coalesce("copies", F.lit(1))).alias("weight"))
    used = (
        weighted.select("weight", F.explode(F.split(F.lower("text"), NOT_A_LETTER)).alias("term"))
        .join(term, "term")
        .groupBy("term")
        .agg(F.round(F.sum("weight")).alias("term_uses"))
    )
    total = F.lit(weighted.agg(F.sum(F.char_length("text") * F.col("weight"))).first()[0] or 0) / 6 + 1  # words, near enough for a logarithm
    information = F.log2(total / F.col("entity_uses"))
    mutual = F.log2(F.col("together") * total / (F.greatest("term_uses", "together") * F.col("entity_uses")))
    return (
        pair.join(used, "term")
        .select("term", "entity", (mutual / information).alias("disclosure"))
        .filter(F.col("disclosure") >= share)
    )


def personal_data(documents: DataFrame, share: float = 0.9, contexts: int = 3) -> DataFrame:
    """All spans of personal data in ``documents`` (doc_id, text).

    Returns row_key, doc_id and spans: (kind, start, end, value), identifiers first
    and then revealing terms (kind ``term``), each kind by start, in code points with
    ``end`` exclusive. A null text counts as empty. Every row gets a result; rows
    equal in doc_id and text share a row_key.
    """
    rows = documents.select(
        F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("text_key", F.xxhash64("text"))
    around = F.transform(
        "spans",
        lambda span: F.concat_ws(
            " ",
            F.substring("text", F.greatest(span["start"] - NEAR_CHARACTERS + 1, F.lit(1)), F.least(span["start"], F.lit(NEAR_CHARACTERS))),
            F.substring("text", span["end"] + 1, F.lit(NEAR_CHARACTERS)),
        ),
    )
    found = materialize(
        rows.withColumn("spans", identifiers(F.col("text"))).select("row_key", "text_key", "doc_id", "spans", around.alias("near")),
        "identifiers",
    )
    terms = materialize(revealing_terms(rows, found, share, contexts).select("term").distinct(), "revealing-terms")
    held = (
        rows.select("row_key", F.explode(F.array_distinct(F.split(F.lower("text"), NOT_A_LETTER))).alias("term"))
        .join(broadcast_if_small(terms), "term")
        .groupBy("row_key")
        .agg(F.array_join(F.sort_array(F.collect_set("term")), "|").alias("terms"))
    )
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col("terms"), F.lit(r")(?!\p{L})"))
    places = (
        rows.join(broadcast_if_small(materialize(held, "texts-with-terms")), "row_key")
        .select("row_key", _spans(F.col("text"), "term", pattern).alias("term_spans"))
        .dropDuplicates(["row_key"])
    )
    spans = F.concat("spans", F.coalesce("term_spans", F.array().cast(SPAN)))
    return found.join(places, "row_key", "left").select("row_key", "doc_id", spans.alias("spans"))


def sanitise(documents: DataFrame, share: float = 0.9, contexts: int = 3) -> DataFrame:
    """``documents`` with every span generalised to its kind, such as ``[email]``.

    Overlapping spans give one placeholder, the first one's. All columns stay;
    n_chars, if there is one, follows the new text.
    """
    spans = personal_data(documents, share, contexts).filter(F.size("spans") > 0).dropDuplicates(["row_key"])
    marked = documents.withColumn("_row_key", F.xxhash64("doc_id", "text")).join(
        spans.select(F.col("row_key").alias("_row_key"), F.col("spans").alias("_spans")), "_row_key", "left"
    )
    ordered = F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def replace(state: Column, span: Column) -> Column:
        kept = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        out = F.concat(state["out"], kept, F.lit("["), span["kind"], F.lit("]"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], out).otherwise(state["out"]).alias("out"),
        )

    clean = F.aggregate(
        ordered, begin, replace, lambda state: F.concat(state["out"], F.substring("text", state["at"] + 1, F.char_length("text")))
    )
    result = marked.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(clean))
    if "n_chars" in documents.columns:
        changed = F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.char_length("text"))
        result = result.withColumn("n_chars", changed.cast(documents.schema["n_chars"].dataType))
    return result.select(*documents.columns)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts and a checksum of the identifiers, and all spans as kind:start:end."""
    found = personal_data(read_table(spark, folder, "documents"))
    written = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    base = F.filter(written, lambda x: ~x.startswith("term:"))
    counts = [_count("spans", kind).alias(f"n_{kind}") for kind in PATTERNS]
    return found.select(
        "doc_id", *counts, F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), F.array_join(written, ",").alias("spans")
    )
