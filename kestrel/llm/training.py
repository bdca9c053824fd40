"""Bounded training samples and hashed word features shared by the text classifiers."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import Words

_HASH_RANGE = 2 ** 20


def hash_fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def training_sample(docs: DataFrame, labels: DataFrame, per_class: int, max_chars: int = 100_000) -> pd.DataFrame:
    """About ``per_class`` texts of every label, the same in every run, as a frame of ``text, label, weight``.

    ``labels`` has ``doc_id, label``; null labels and texts are left out, and so
    are texts of more than ``max_chars`` characters, which keeps the sample small
    enough for one process. ``weight`` restores the labels' shares.
    """
    texts = docs.select("doc_id", "text").where(F.length("text") <= max_chars)
    labels = labels.select("doc_id", "label").where("label is not null")
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if not counts:
        return pd.DataFrame({"text": [], "label": [], "weight": []})
    share = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, min(1.0, per_class / n))])
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_RANGE)) < share[F.col("label")] * _HASH_RANGE)
    rows = (texts.join(F.broadcast(drawn), "doc_id")  # about per_class ids for each label
            .select("doc_id", "text", "label").toPandas().sort_values(["doc_id", "text"], ignore_index=True))
    rows["weight"] = rows["label"].map({k: max(1.0, n / per_class) for k, n in counts.items()}).astype(float)
    rows["weight"] /= rows["weight"].mean()
    return rows.drop(columns="doc_id")


def word_grams(vocabulary: pa.LargeBinaryArray, lengths: tuple[int, ...], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte n-grams of every word, word ends marked: ``owner`` (index of the word) and ``gram`` (a bucket).

    Length 0 stands for the whole word. Buckets are below 2**bits.
    """
    _, offsets, data = vocabulary.buffers()
    ends = np.frombuffer(offsets, np.int64)[vocabulary.offset: vocabulary.offset + len(vocabulary) + 1]
    letters = np.frombuffer(data, np.uint8)[ends[0]: ends[-1]] if len(vocabulary) else np.zeros(0, np.uint8)
    sizes = np.diff(ends)
    word = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes + 2)
    marked = np.zeros(len(word), np.uint32)
    first = np.cumsum(sizes + 2) - sizes - 2
    inner = np.ones(len(word), bool)
    inner[first] = inner[first + sizes + 1] = False
    marked[inner] = letters
    marked[first], marked[first + sizes + 1] = 2, 3
    owners, grams = [], []
    for n in lengths:
        if n == 0:
            whole = pd.util.hash_array(np.array(vocabulary.to_pylist(), dtype=object), categorize=False)
            owners.append(np.arange(len(sizes), dtype=np.int32))
            grams.append((whole >> np.uint64(64 - bits)).astype(np.int32))
            continue
        last = len(word) - n + 1
        if last <= 0:
            continue
        h = np.full(last, n, np.uint32)
        for k in range(n):
            h = h * np.uint32(0x01000193) + marked[k: k + last]
        own = word[:last] == word[n - 1:]
        h = h[own] * np.uint32(0x9E3779B1)
        owners.append(word[:last][own])
        grams.append((h >> np.uint32(32 - bits)).astype(np.int32))
    return np.concatenate(owners), np.concatenate(grams)


def text_sums(words: Words, per_word: np.ndarray) -> np.ndarray:
    """Sums a value (or row of values) of each distinct word over the words of every text."""
    values = per_word[words.codes]
    running = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return running[words.bounds[1:]] - running[words.bounds[:-1]]
