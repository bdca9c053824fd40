"""Words of Arrow text columns as dictionary codes.

Splitting works on the raw UTF-8 bytes of a column: a 256-entry table says which
bytes belong to words and how they are folded, so a batch of texts becomes an
array of word codes plus a vocabulary without making a Python object per word.
Per-word work (hashing, tokenising, scoring) is then done once per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000


class WordRule(NamedTuple):
    """``inside[b]``: byte b belongs to a word; ``fold[b]``: the byte it is read as."""

    inside: np.ndarray
    fold: np.ndarray


def word_rule(separators: bytes, lower_ascii: bool = True) -> WordRule:
    """Words are runs of bytes outside ``separators``; A-Z are read as a-z when ``lower_ascii``."""
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    fold = np.arange(256, dtype=np.uint8)
    if lower_ascii:
        fold[65:91] += 32
    return WordRule(inside, fold)


WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
SPACED_WORDS = word_rule(WHITE_SPACE)
SPACED_WORDS_CASED = word_rule(WHITE_SPACE, lower_ascii=False)
# Letters, digits and everything beyond ASCII make words; other ASCII characters separate them.
LETTERS_AND_DIGITS = word_rule(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


class Words(NamedTuple):
    """Text i holds the words ``codes[bounds[i]:bounds[i + 1]]``, each an index into ``vocabulary``."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.BinaryArray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every distinct word, the same in every process."""
        return pd.util.hash_array(np.array(self.vocabulary.to_pylist(), dtype=object), categorize=False)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts of about ``max_bytes`` (one text at least), each with its first row's index."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield first, texts.slice(first, last - first)
        first = last
    pa.default_memory_pool().release_unused()  # Python workers live on and share the executor's memory


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end and each text's bounds in them; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return content[bounds[0]: bounds[-1]], bounds - bounds[0]


def _cut(texts: pa.Array, rule: WordRule) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The folded letters of all words end to end, every word's offset in them (and the end), each text's first word."""
    content, bounds = raw_bytes(texts)
    inside = rule.inside[content]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < len(content)]
    begins[heads] = inside[heads]  # a word never runs on into the next text
    letters = rule.fold[content[inside]]
    offsets = np.append(np.flatnonzero(begins[inside]), len(letters)).astype(np.int64)
    return letters, offsets, np.searchsorted(np.flatnonzero(begins), bounds)


def split_words(texts: pa.Array, rule: WordRule) -> Words:
    """Cuts every text into words under ``rule``."""
    letters, offsets, bounds = _cut(texts, rule)
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    return Words(coded.indices.to_numpy(), bounds, coded.dictionary)


def word_hashes(texts: pa.Array, rule: WordRule) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, the same in every process, and each text's bounds in them."""
    letters, offsets, bounds = _cut(texts, rule)
    eights = np.ndarray((len(letters) + 1,), "<u8", np.append(letters, np.zeros(8, np.uint8)), strides=(1,))
    keep = np.array([2 ** (8 * k) - 1 for k in range(9)], np.uint64)
    at, left = offsets[:-1], np.diff(offsets)
    hashes = left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    open_words = np.arange(len(left))
    while len(open_words):  # eight letters of every word that has them, then the next eight
        hashes[open_words] = mix(hashes[open_words] ^ (eights[at] & keep[np.minimum(left, 8)]))
        more = left > 8
        open_words, at, left = open_words[more], at[more] + 8, left[more] - 8
    return hashes, bounds


def mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that any of their bits can pick a bucket."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words (empty when there are fewer)."""
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + word_hashes[k: k + n]
    return mix(out)
