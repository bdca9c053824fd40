"""Language identification with error-correcting output codes.

Each language has a codeword of bits. One binary classifier per bit, over hashed
byte n-grams of a text's words, says which side a text is on; the language whose
codeword loses least against all bits is chosen. Wrong bits are outvoted, and a
text with two codewords about equally near is flagged as ambiguous.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.training import hash_fold, text_sums, training_sample, word_grams
from kestrel.llm.words import SPACED_WORDS, split_words, text_slices
from kestrel.sources.tables import read_table

UNDETERMINED = "und"
GRAMS = (1, 2, 3)
BITS = 13


class LanguageModel(NamedTuple):
    """``codes[language, bit]`` is 1 or -1; ``gain[bit]`` weighs a bit by how well it was learned."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray  # n-gram bucket x bit
    bias: np.ndarray
    gain: np.ndarray


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """Codewords of 1 and -1 for ``n`` classes: all distinct splits for up to five classes, else far-apart random ones."""
    if n <= 5:
        splits = [[1 if (s >> c) & 1 else -1 for c in range(n)] for s in range(1, 2 ** max(n - 1, 1))]
        return np.array(splits, np.float64).T
    rng, n_bits = np.random.default_rng(seed), 8 * int(np.ceil(np.log2(n)))
    tries = [rng.choice([-1.0, 1.0], size=(n, n_bits)) for _ in range(200)]
    return max(tries, key=lambda c: -np.max(c @ c.T - 2 * n_bits * np.eye(n)))


def _features(texts: pa.Array) -> np.ndarray:
    """Share of every n-gram bucket in each text, scaled to unit length, for a training sample."""
    rows = []
    for _, part in text_slices(texts):
        words = split_words(part, SPACED_WORDS)
        owner, gram = word_grams(words.vocabulary, GRAMS, BITS)
        order = np.argsort(owner, kind="stable")
        gram, starts = gram[order], np.searchsorted(owner[order], np.arange(len(words.vocabulary) + 1))
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            code, n = np.unique(words.codes[a:b], return_counts=True)
            size = np.diff(starts)[code]
            at = np.repeat(starts[code] - np.cumsum(size) + size, size) + np.arange(size.sum())
            rows.append(np.bincount(gram[at], np.repeat(n, size), 2 ** BITS) / max(1, (n * size).sum()))
    return np.array(rows, np.float32).reshape(-1, 2 ** BITS)


def train(sample: pd.DataFrame, rounds: int = 150, rate: float = 0.05) -> LanguageModel:
    """Fits one logistic classifier per bit by gradient descent with per-weight step sizes (Adam)."""
    languages = sorted(sample["label"].unique())
    codes = codewords(len(languages))
    x = _features(pa.array(sample["text"], pa.string())) * 100
    y = codes[np.searchsorted(languages, sample["label"])]
    share = sample["weight"].to_numpy()[:, None] / len(x)
    w, b = np.zeros((x.shape[1], y.shape[1]), np.float32), np.zeros(y.shape[1])
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, rounds + 1):
        pull = -y / (1 + np.exp(np.clip(y * (x @ w + b), -30, 30))) * share
        slope = x.T @ pull.astype(np.float32) + 1e-5 * w
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
        b -= pull.sum(axis=0)
    right = ((x @ w + b) * y > 0).mean(axis=0)
    return LanguageModel(languages, codes, w * 100, b, np.maximum(2 * right - 1, 0.01))


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest language's index for each row of bit margins, its share of belief, and whether another is as near."""
    agree = np.clip(margins, -10, 10)[:, None, :] * model.codes[None]
    loss = (np.log1p(np.exp(-agree)) * model.gain).sum(axis=2)
    belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
    belief /= belief.sum(axis=1, keepdims=True)
    best = belief.argmax(axis=1)
    ranked = np.sort(belief, axis=1)
    rival = ranked[:, -2] if ranked.shape[1] > 1 else np.zeros(len(ranked))
    return best, ranked[:, -1], rival > 0.8 * ranked[:, -1]


def language(text: Column, model: LanguageModel | None) -> Column:
    """The language of ``text`` as a struct ``lang, score, ambiguous``.

    A null text or one without a letter is ``und`` with score 0, and so is every
    text when there is no model (nothing to learn from).
    """
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"))
    if model is None:
        return unknown

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def identify(texts: pa.Array) -> pa.Array:
        results = []
        for _, part in text_slices(texts):
            words = split_words(part, SPACED_WORDS)
            owner, gram = word_grams(words.vocabulary, GRAMS, BITS)
            n_words = len(words.vocabulary)
            sums = [np.bincount(owner, w[gram], n_words) for w in model.weights.T]
            totals = text_sums(words, np.stack([*sums, np.bincount(owner, minlength=n_words)], axis=1))
            results.append(decode(model, totals[:, :-1] / np.maximum(totals[:, -1:], 1) + model.bias))
        best, score, close = (np.concatenate(x) for x in zip(*results)) if results else ([], [], [])
        names = pa.array(model.languages, pa.string()).take(pa.array(best, pa.int64()))
        return pa.StructArray.from_arrays([names, pa.array(score, pa.float64()), pa.array(close, pa.bool_())],
                                          ["lang", "score", "ambiguous"])

    return F.when(text.rlike(r"\p{L}"), identify(text)).otherwise(unknown)


def learn_languages(docs: DataFrame, held_out_fold: int = 2, folds: int = 4, per_language: int = 400) -> LanguageModel | None:
    """Learns from ``docs(doc_id, text, lang)`` outside the held-out fold; None when no row there has a language."""
    labels = (docs.where(hash_fold(F.col("doc_id"), folds) != held_out_fold)
              .select("doc_id", F.col("lang").alias("label")))
    sample = training_sample(docs, labels, per_language)
    return train(sample) if len(sample) else None


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", language(F.col("text"), learn_languages(docs)).alias("found"))
    return found.select("doc_id", (hash_fold(F.col("doc_id"), 4) == 2).alias("held_out"),
                        F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")
