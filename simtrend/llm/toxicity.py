"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

The model is fitted with FTRL-proximal: every coordinate has its own learning
rate, and an L1 penalty keeps all but a few thousand weights at zero, so the model
that goes to the executors is a small pair of arrays. Features are present or
absent: single words, pairs of neighbours, pairs with one word between them, and
the stems of single words, so that inflected forms share a weight. Words are
lower-cased and stripped of ASCII punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from simtrend.llm.words import IS_PUNCTUATION, LOWER, Words, mix, span_hashes, text_slices
from simtrend.sources.tables import read_table

FEATURE_BITS = 20
#: Lengths in bytes at which words are cut to stems.
STEMS = (4, 5, 6)
TOXIC_SCORE = 0.7


class Model(NamedTuple):
    """Weights other than zero, by feature number, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    epochs: int = 3,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 3.0,
    l2: float = 0.0,
) -> Model:
    """Fit on at most ``sample_rows`` labelled documents, the first in the order of a hash of doc_id.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null in either are left
    out. The bounded sample is fitted in one task; only the weights return to the
    driver. Without any labelled text the model is empty and scores everything 0.5.
    """
    order = F.xxhash64("doc_id")
    sample = (
        labels.select(F.col("doc_id"), F.col("toxic").cast("int"))
        .dropna()
        .orderBy(order, "doc_id", "toxic")
        .limit(sample_rows)
    )
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
    examples = texts.select("doc_id", "toxic", _features("text").alias("features"))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            (key, toxic, features)
            for batch in batches
            for key, toxic, features in zip(*(batch.column(i).to_pylist() for i in range(2)), _arrays(batch.column(2)))
        ]
        rows.sort(key=lambda row: (hash((row[0], 7)), row[1], len(row[2])))
        model = ftrl([row[2] for row in rows], [row[1] for row in rows], epochs, alpha, beta, l1, l2)
        features = np.append(model.features, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(features), pa.array(np.append(model.weights, model.bias))], ["feature", "weight"]
        )

    fitted = examples.repartition(1).mapInArrow(train, "feature long, weight double").toPandas().sort_values("feature")
    if fitted.empty:
        return Model(np.zeros(0, np.int64), np.zeros(0), 0.0)
    return Model(fitted.feature.to_numpy()[1:], fitted.weight.to_numpy()[1:], float(fitted.weight.iloc[0]))


def ftrl(
    examples: list[np.ndarray], labels: list[int], epochs: int, alpha: float, beta: float, l1: float, l2: float
) -> Model:
    """FTRL-proximal over examples given as arrays of the features present in them."""
    size = (1 << FEATURE_BITS) + 1
    pull, squares = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray, penalty: np.ndarray | float) -> np.ndarray:
        shrunk = np.sign(pull[at]) * np.maximum(np.abs(pull[at]) - penalty, 0)
        return -shrunk / ((beta + np.sqrt(squares[at])) / alpha + l2)

    for _ in range(epochs):
        for features, label in zip(examples, labels, strict=True):
            at = np.append(features, size - 1)
            penalty = np.full(len(at), l1)
            penalty[-1] = 0
            now = weights(at, penalty)
            error = 1 / (1 + np.exp(-np.clip(now.sum(), -35, 35))) - label
            root = np.sqrt(squares[at])
            squares[at] += error * error
            pull[at] += error - (np.sqrt(squares[at]) - root) / alpha * now
    final = weights(np.arange(size - 1), l1)
    used = np.flatnonzero(final)
    return Model(used, final[used], float(weights(np.array([size - 1]), 0.0)[0]))


def score(text: str | Column, model: Model) -> Column:
    """The probability, from 0 to 1, that a text is toxic. A null text counts as an empty one."""

    @F.arrow_udf("double")
    def scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[model.features] = model.weights
        for texts in columns:
            parts = [_score(part, table, model.bias) for part in text_slices(texts)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return scores(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def _score(texts: pa.Array, table: np.ndarray, bias: float) -> np.ndarray:
    words, features = _text_features(texts)
    total = np.full(len(texts), bias)
    used = [(text[hit], feature[hit]) for text, feature in features for hit in [np.flatnonzero(table[feature])]]
    key = np.unique((np.concatenate([t for t, _ in used]) << FEATURE_BITS) | np.concatenate([f for _, f in used]))
    total += np.bincount(key >> FEATURE_BITS, table[key & ((1 << FEATURE_BITS) - 1)], minlength=len(texts))
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def _text_features(texts: pa.Array) -> tuple[Words, list[tuple[np.ndarray, np.ndarray]]]:
    """For words, neighbours, skip pairs and stems: the text each occurs in, and its feature number."""
    words = Words(texts, IS_PUNCTUATION)
    hashes, text = words.hashes(LOWER), words.text_of()
    found = [(text, _number(hashes))]
    for gap in (1, 2):
        same = np.flatnonzero(text[gap:] == text[:-gap]) if len(text) > gap else np.zeros(0, np.int64)
        found.append((text[same], _number(hashes[same] * np.uint64(2 * gap + 1) + mix(hashes[same + gap]))))
    for size in STEMS:
        long = np.flatnonzero(words.end - words.start > size)
        stems = span_hashes(words.data, words.start[long], words.start[long] + size, LOWER)
        found.append((text[long], _number(stems * np.uint64(2 * size + 1))))
    return words, found


def _number(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


@F.arrow_udf(ArrayType(IntegerType()))
def _features(texts: pa.Array) -> pa.Array:
    """The different features of each text."""
    numbers, ends = [], [np.zeros(1, np.int64)]
    for part in text_slices(texts):
        found = _text_features(part)[1]
        key = np.unique((np.concatenate([t for t, _ in found]) << FEATURE_BITS) | np.concatenate([f for _, f in found]))
        numbers.append(key & ((1 << FEATURE_BITS) - 1))
        ends.append(ends[-1][-1] + np.searchsorted(key, np.arange(1, len(part) + 1) << FEATURE_BITS))
    values = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(values, pa.int32()))


def _arrays(column: pa.Array) -> list[np.ndarray]:
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy()
    return [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]


def drop_toxic(documents: DataFrame, model: Model, limit: float = TOXIC_SCORE) -> DataFrame:
    """The rows of ``documents`` that score below ``limit``, all columns kept."""
    return documents.filter(score("text", model) < limit)


def held_out() -> Column:
    """A third of all doc_ids, by checksum, whose labels are kept for measuring accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def table_model(documents: DataFrame, labels: DataFrame) -> Model:
    """The model fitted on labels outside the held-out third."""
    return fit(documents, labels.filter(~held_out()))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document: held_out, score, and predicted (1 from a score of 0.7)."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = table_model(documents, read_table(spark, folder, "labels"))
    scored = documents.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
