"""Quality classifier on learned subword embeddings.

A text is the average of hashed vectors: one per word, one per run of four
and of six bytes (so word endings, spaces and symbols count too), and one
shared vector for every word that repeats the word before it. A softmax layer
on the average gives the probability of good quality. Vectors and layer are
trained together by stochastic gradient descent on a bounded sample of
labelled texts. Because the average and the layer are linear up to the
softmax, scoring needs one number per hash bucket, so the model sent to the
executors has a fixed size.

An empty or NULL text has no features and gets the layer's bias alone, the
rate of good texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.arrays import mix, running_hash, text_buffer, words
from epiframe.llm.frames import in_fold, map_texts, read_table

BUCKET_BITS = 18
GRAM_SIZES = (4, 6)
TRAINING_TEXTS = 4000
KEEP_FROM = 0.7


class QualityModel(NamedTuple):
    """Log odds of good quality: bias plus the mean of the features' weights."""

    weights: np.ndarray
    bias: float


def features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket numbers by kind of feature; text i has numbers[low[i]:high[i]] of each."""
    found = words(data, offsets, lower=False)
    shift = np.uint64(64 - BUCKET_BITS)
    word_ids = (found.hashes >> shift).astype(np.int32)
    repeats = np.append(False, found.hashes[1:] == found.hashes[:-1])[: len(word_ids)]
    repeats[found.offsets[:-1][found.offsets[:-1] < len(repeats)]] = False  # a text's first word repeats none
    word_ids[repeats] = 0
    out = [(word_ids, found.offsets[:-1], found.offsets[1:])]
    sums, back = running_hash(data)
    for size in GRAM_SIZES:
        count = max(0, len(data) - size + 1)
        grams = (sums[size : size + count] - sums[:count]) * back[:count]
        low = np.minimum(offsets[:-1], count)
        high = np.maximum(low, np.minimum(offsets[1:] - size + 1, count))
        out.append(((mix(grams + np.uint64(size)) >> shift).astype(np.int32), low, high))
    return out


def train(texts: pa.Array, labels: np.ndarray, size: int = 8, epochs: int = 4,
          rate: float = 0.5, seed: int = 1) -> QualityModel:
    """Fit vectors and softmax layer to texts with labels 0 and 1.

    Without both labels present the model answers the smoothed rate of label 1.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = np.array([0.0, np.log(share / (1 - share))], np.float32)
    if len(np.unique(labels)) < 2:
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(bias[1]))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (1 << BUCKET_BITS, size)).astype(np.float32)
    layer = np.zeros((2, size), np.float32)
    data, offsets = text_buffer(texts)
    examples = []
    for i in range(len(texts)):
        kinds = features(data[offsets[i] : offsets[i + 1]], np.array([0, offsets[i + 1] - offsets[i]]))
        ids, counts = np.unique(np.concatenate([k[0] for k in kinds]), return_counts=True)
        examples.append((ids, (counts / max(1, counts.sum())).astype(np.float32)))
    steps, step = epochs * len(examples), 0
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            ids, shares = examples[i]
            mean = shares @ vectors[ids]
            logits = layer @ mean + bias
            chance = np.exp(logits - logits.max())
            error = chance / chance.sum()
            error[labels[i]] -= 1
            now = rate * (1 - step / steps)
            pull = error @ layer
            layer -= now * np.outer(error, mean)
            bias -= 0.1 * now * error
            vectors[ids] -= now * np.outer(shares * min(len(ids), 100), pull)
            step += 1
    return QualityModel(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]))


def quality_of(model: QualityModel, texts: pa.Array) -> np.ndarray:
    """Probability of good quality of each text."""
    data, offsets = text_buffer(texts)
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for ids, low, high in features(data, offsets):
        running = np.concatenate([[0.0], np.cumsum(model.weights[ids], dtype=np.float64)])
        total += running[high] - running[low]
        count += high - low
    return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + model.bias)))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """At most `limit` labelled texts (text, label), picked by a hash of doc_id.

    Rows whose label or doc_id is NULL are no examples.
    """
    picked = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).alias("label")).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit))
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")


def fit(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> QualityModel:
    """Train on at most `limit` of the rows of `labels` (doc_id, quality)."""
    sample = labelled_sample(documents, labels, "quality", limit).toArrow().sort_by([("text", "ascending")])
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy().astype(int))


def score(df: DataFrame, model: QualityModel, keep: list[str], text: str = "text",
          threshold: float = KEEP_FROM) -> DataFrame:
    """Columns `keep` plus score (double) and predicted (1 from `threshold` on)."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        chance = quality_of(model, texts)
        return [pa.array(chance), pa.array((chance >= threshold).astype(np.int32))]

    return map_texts(df, text, keep, "score double, predicted int", compute)


def good_texts(df: DataFrame, model: QualityModel, text: str = "text", threshold: float = KEEP_FROM) -> DataFrame:
    """Rows of `df` whose text scores `threshold` or more."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(quality_of(model, texts) >= threshold)]

    return map_texts(df, text, df.columns, "__good boolean", compute).where("__good").drop("__good")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out quarter."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    model = fit(documents, labels.where(~in_fold("doc_id", 4, 2)))
    flagged = documents.withColumn("held_out", in_fold("doc_id", 4, 2))
    return score(flagged, model, ["doc_id", "held_out"])
