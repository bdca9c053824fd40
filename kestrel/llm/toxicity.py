"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and byte n-grams of words. Besides a weight, every term has a
short vector, and each pair of terms present in a text adds the product of its
vectors. So an insult together with a mention of a group can count for more than
both alone, which no sum of single weights expresses.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.training import hash_fold, training_sample, word_grams
from kestrel.llm.words import LETTERS_AND_DIGITS, Words, split_words, text_slices
from kestrel.sources.tables import read_table

GRAMS = (0, 3, 4, 5, 6)
BITS = 20
MAX_TERMS = 4000
TRAINING_SLICE = 1_000_000  # bytes of text whose terms are held at once while learning


class ToxicityModel(NamedTuple):
    """``slot[bucket]`` is a term's row in ``weight`` and ``vectors``, or -1 for terms that tell nothing."""

    slot: np.ndarray
    weight: np.ndarray
    vectors: np.ndarray
    bias: float


def _terms(words: Words, slot: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, term) pairs; with ``slot``, only terms that have one, by their slots."""
    owner, gram = word_grams(words.vocabulary, GRAMS, BITS)
    term = gram if slot is None else slot[gram]
    owner, term = owner[term >= 0], term[term >= 0]
    order = np.argsort(owner, kind="stable")
    owner, term = owner[order], term[order]
    starts = np.searchsorted(owner, np.arange(len(words.vocabulary) + 1))
    n = np.diff(starts)
    at = np.flatnonzero(n[words.codes])
    text, code = np.searchsorted(words.bounds, at, side="right") - 1, words.codes[at]
    pairs = np.unique(text.astype(np.int64) * len(words.vocabulary) + code)
    text, code = np.divmod(pairs, max(1, len(words.vocabulary)))
    size = n[code]
    rows = np.repeat(starts[code] - np.cumsum(size) + size, size) + np.arange(size.sum())
    return np.divmod(np.unique(np.repeat(text, size) * 2 ** BITS + term[rows]), 2 ** BITS)


def _raw(weight: np.ndarray, vectors: np.ndarray, bias: float, text: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
    """The machine's output for ``n`` texts given their (text, term) pairs."""
    out = bias + np.bincount(text, weight[term], n)
    for v in vectors.T:
        out += 0.5 * (np.bincount(text, v[term], n) ** 2 - np.bincount(text, v[term] ** 2, n))
    return out


def _telling_terms(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Buckets whose presence depends on the label, by a chi-squared test; the strongest MAX_TERMS."""
    seen, bad = np.zeros(2 ** BITS), np.zeros(2 ** BITS)
    for first, part in text_slices(texts, TRAINING_SLICE):
        text, term = _terms(split_words(part, LETTERS_AND_DIGITS))
        seen += np.bincount(term, minlength=2 ** BITS)
        bad += np.bincount(term, toxic[first + text], 2 ** BITS)
    share = toxic.mean()
    chi = (bad - seen * share) ** 2 / np.maximum(seen * share * (1 - share) * (1 - seen / len(toxic)), 1e-9)
    chi[(seen < 3) | (chi < 15)] = 0
    best = np.argsort(-chi, kind="stable")[:MAX_TERMS]
    return best[chi[best] > 0]


def train(sample: pd.DataFrame, size: int = 4, rounds: int = 300, seed: int = 3) -> ToxicityModel:
    """Fits the machine to ``text, label, weight`` by gradient descent (Adam)."""
    texts, toxic, n = pa.array(sample["text"], pa.string()), sample["label"].to_numpy(float), len(sample)
    kept = _telling_terms(texts, toxic)
    slot = np.full(2 ** BITS, -1, np.int32)
    slot[kept] = np.arange(len(kept))
    k = len(kept)
    present = np.zeros((n, k), np.float32)  # per_class * 2 * MAX_TERMS values at most
    for first, part in text_slices(texts, TRAINING_SLICE):
        text, term = _terms(split_words(part, LETTERS_AND_DIGITS), slot)
        present[first + text, term] = 1
    share = sample["weight"].to_numpy() / n
    values = np.concatenate([np.zeros(k), np.random.default_rng(seed).normal(0, 0.01, k * size), [0.0]])
    m, v = np.zeros_like(values), np.zeros_like(values)
    for t in range(1, rounds + 1):
        weight, vectors, bias = values[:k], values[k:-1].reshape(k, size), values[-1]
        sums = present @ np.column_stack([weight, np.square(vectors).sum(axis=1), vectors]).astype(np.float32)
        raw = bias + sums[:, 0] + 0.5 * (np.square(sums[:, 2:]).sum(axis=1) - sums[:, 1])
        miss = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic) * share
        pull = present.T @ np.column_stack([miss, miss[:, None] * sums[:, 2:]]).astype(np.float32)
        both = pull[:, 1:] - vectors * pull[:, :1] + 1e-4 * vectors
        slope = np.concatenate([pull[:, 0] + 1e-5 * weight, both.ravel(), [miss.sum()]])
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        values = values - 0.03 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    return ToxicityModel(slot, values[:k], values[k:-1].reshape(k, size), float(values[-1]))


def toxicity(text: Column, model: ToxicityModel | None) -> Column:
    """How likely ``text`` is toxic, from 0 to 1.

    A null or empty text has no terms and gets the score of the bias alone;
    without a model (no labels to learn from) every score is 0.
    """
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for first, part in text_slices(texts):
            of_text, term = _terms(split_words(part, LETTERS_AND_DIGITS), model.slot)
            raw = _raw(model.weight, model.vectors, model.bias, of_text, term, len(part))
            scores[first: first + len(part)] = 1 / (1 + np.exp(-np.clip(raw, -30, 30)))
        return pa.array(scores)

    return score(text)


def learn_toxicity(docs: DataFrame, labels: DataFrame, held_out_fold: int = 0, folds: int = 5,
                   per_class: int = 2000) -> ToxicityModel | None:
    """Learns from ``labels(doc_id, toxic)`` outside the held-out fold; None when there are none."""
    known = labels.where(hash_fold(F.col("doc_id"), folds) != held_out_fold)
    sample = training_sample(docs, known.select("doc_id", F.col("toxic").alias("label")), per_class)
    return train(sample) if len(sample) else None


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; 0.5 and more counts as toxic."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_toxicity(docs, read_table(spark, tables_dir, "labels"))
    scores = docs.select("doc_id", toxicity(F.col("text"), model).alias("score"))
    return scores.select("doc_id", (hash_fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
