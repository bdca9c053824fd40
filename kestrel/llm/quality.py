"""Quality scores from averaged subword embeddings.

A text is the average of learned vectors: one for each word, each byte n-gram of
its words, and each word triple, the triples only by whether the text had them
before (which shows repetition). A softmax over two classes reads the average.
All vectors are trained together by stochastic gradient descent.

With two classes, the softmax of an average equals the logistic function of the
average of each vector's own difference between the classes, so scoring needs
one number per hashed feature.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.training import hash_fold, text_sums, training_sample, word_grams
from kestrel.llm.words import SPACED_WORDS_CASED, shingle_hashes, split_words, text_slices, word_hashes
from kestrel.sources.tables import read_table

GRAMS = (0, 1, 2, 3)
BITS = 16
NEW_TRIPLE, SEEN_TRIPLE = 2 ** BITS, 2 ** BITS + 1
TRIPLE_WEIGHT = 25.0  # a word has about 25 n-grams and starts one triple: both count alike


class QualityModel(NamedTuple):
    margin: np.ndarray  # per feature: its vector's difference between class 1 and class 0
    bias: float


def _triples(texts: pa.Array) -> np.ndarray:
    """Per text: how many of its word triples are new in it, and how many it had before."""
    hashes, bounds = word_hashes(texts, SPACED_WORDS_CASED)
    counts = np.zeros((len(texts), 2))
    for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        triples = shingle_hashes(hashes[a:b], 3)
        new = len(np.unique(triples))
        counts[k] = new, len(triples) - new
    return counts


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of one text and their shares."""
    words = split_words(pa.array([text]), SPACED_WORDS_CASED)
    owner, gram = word_grams(words.vocabulary, GRAMS, BITS)
    times = np.bincount(words.codes, minlength=len(words.vocabulary))[owner]
    counts = np.append(np.bincount(gram, times, 2 ** BITS), _triples(pa.array([text]))[0] * TRIPLE_WEIGHT)
    used = np.flatnonzero(counts)
    return used, (counts[used] / max(1.0, counts.sum())).astype(np.float32)


def train(sample: pd.DataFrame, size: int = 8, epochs: int = 6, rate: float = 0.5, seed: int = 5) -> QualityModel:
    """Learns the vectors and the softmax over ``text, label`` by stochastic gradient descent (AdaGrad steps)."""
    rng = np.random.default_rng(seed)
    rows = [_features(t) for t in sample["text"]]
    labels, weights = sample["label"].to_numpy(int), sample["weight"].to_numpy()
    vectors = rng.uniform(-1 / size, 1 / size, (2 ** BITS + 2, size)).astype(np.float32)
    out = rng.normal(0, 1, (size, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    spent_v, spent_o = np.full(len(vectors), 1e-4, np.float32), np.float32(1e-4)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            used, share = rows[i]
            if not len(used):
                continue
            hidden = share @ vectors[used]
            logits = hidden @ out + bias
            miss = np.exp(logits - logits.max())
            miss /= miss.sum()
            miss[labels[i]] -= 1
            miss *= weights[i]
            back = out @ miss
            spent_o += np.square(np.outer(hidden, miss)).mean()
            spent_v[used] += np.square(share) * np.square(back).mean()
            out -= 0.1 * np.outer(hidden, miss) / np.sqrt(spent_o)
            vectors[used] -= rate * 0.2 * np.outer(share / np.sqrt(spent_v[used]), back)
            bias -= 0.01 * miss
    return QualityModel((vectors @ (out[:, 1] - out[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def quality(text: Column, model: QualityModel | None) -> Column:
    """How likely ``text`` has label 1, from 0 to 1.

    A null or empty text has no features and gets the score of the bias alone;
    without a model (no labels to learn from) every score is 0.5.
    """
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for first, part in text_slices(texts):
            words = split_words(part, SPACED_WORDS_CASED)
            owner, gram = word_grams(words.vocabulary, GRAMS, BITS)
            n = len(words.vocabulary)
            sums = np.stack([np.bincount(owner, model.margin[gram], n), np.bincount(owner, minlength=n)], axis=1)
            total, count = text_sums(words, sums).T
            triples = _triples(part) * TRIPLE_WEIGHT
            total = total + triples @ model.margin[[NEW_TRIPLE, SEEN_TRIPLE]]
            mean = total / np.maximum(count + triples.sum(axis=1), 1)
            scores[first: first + len(part)] = 1 / (1 + np.exp(-np.clip(mean + model.bias, -30, 30)))
        return pa.array(scores)

    return score(text)


def learn_quality(docs: DataFrame, labels: DataFrame, held_out_fold: int = 0, folds: int = 5,
                  per_class: int = 1000) -> QualityModel | None:
    """Learns from ``labels(doc_id, quality)`` outside the held-out fold; None when there are none."""
    known = labels.where(hash_fold(F.col("doc_id"), folds) != held_out_fold)
    sample = training_sample(docs, known.select("doc_id", F.col("quality").alias("label")), per_class)
    return train(sample) if len(sample) else None


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels; 0.3 and more counts as good."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_quality(docs, read_table(spark, tables_dir, "labels"))
    scores = docs.select("doc_id", quality(F.col("text"), model).alias("score"))
    return scores.select("doc_id", (hash_fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
