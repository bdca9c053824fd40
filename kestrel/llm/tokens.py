"""Exact token counts under a word-level BPE tokenizer, with a shortcut for whole-token words.

Most words of running text are one token. Which vocabulary strings encode to
themselves alone is settled once, before any text is read; a pre-token found in
that table is counted directly and only the others go through the merge rules.
Words repeat, so this happens once per distinct word of a batch.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm.words import Words, split_words, text_slices, word_rule
from kestrel.sources.tables import read_table

# White space that every supported tokenizer drops; words between it are encoded independently.
BLANKS = word_rule(b" \t\r\n", lower_ascii=False)
REMEMBERED_WORDS = 200_000
_ASCII_PRE_TOKENS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-z]+|[0-9]|\n|[^a-z0-9\n]+")


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Token ids of single words, equal to the library's for a lower-casing BPE with word ends.

    The definition must normalise (lower case, white space to blanks), split off
    contractions, letter runs, digits and other runs, and mark word ends, as the
    public 49,408-entry vocabulary does.
    """

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.model = self.library.model
        added = [re.escape(t.content) for t in self.library.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(added)) if added else None
        self.whole = self._whole_tokens()
        self.known: dict[bytes, tuple[int, ...]] = {}

    def _whole_tokens(self) -> dict[str, tuple[int, ...]]:
        """Vocabulary strings that the merge rules turn into exactly one token when they stand alone."""
        ends = "</w>"
        words = (v[: -len(ends)] for v in self.library.get_vocab(with_added_tokens=False) if v.endswith(ends))
        merged = ((w, self.model.tokenize(w)) for w in words if w)
        return {w: (t[0].id,) for w, t in merged if len(t) == 1}

    def _merge(self, pre_token: str) -> tuple[int, ...]:
        return self.whole.get(pre_token) or tuple([t.id for t in self.model.tokenize(pre_token)])

    def _ids_of_ascii(self, words: list[str]) -> Iterator[tuple[int, ...]]:
        """Ids of printable ASCII words, cut into pre-tokens all at once."""
        ids: list[int] = []
        for pre_token in _ASCII_PRE_TOKENS.findall("".join([w + "\n" for w in words]).lower()):
            if pre_token == "\n":
                yield tuple(ids)
                ids = []
            else:
                ids += self._merge(pre_token)

    def _ids_of(self, word: str) -> tuple[int, ...]:
        if self.special and self.special.search(word):
            return tuple(self.library.encode(word, add_special_tokens=False).ids)
        plain = self.library.normalizer.normalize_str(word)
        return tuple(chain.from_iterable([self._merge(p) for p, _ in self.library.pre_tokenizer.pre_tokenize_str(plain)]))

    def ids(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """Ids of each word; words have no white space around them."""
        found = list(map(self.known.get, words))
        unknown = [k for k, ids in enumerate(found) if ids is None]
        ascii_words: dict[int, str] = {}
        for k in unknown:
            word = words[k].decode()
            if word.isascii() and word.isprintable() and not (self.special and self.special.search(word)):
                ascii_words[k] = word
            else:
                found[k] = self._ids_of(word)
        for k, ids in zip(ascii_words, self._ids_of_ascii(list(ascii_words.values()))):
            found[k] = ids
        self.known.update((words[k], found[k]) for k in unknown[: REMEMBERED_WORDS - len(self.known)])
        return found


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker and definition."""
    return WordTokenizer(definition)


def tokenized_words(texts: pa.Array, tokenizer: WordTokenizer) -> tuple[Words, list[tuple[int, ...]]]:
    """The words of ``texts`` and the token ids of every distinct one."""
    words = split_words(texts, BLANKS)
    return words, tokenizer.ids(words.vocabulary.to_pylist())


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs(doc_id, text, ...)``.

    ``n_tokens`` is what the tokenizers library gives for the whole text without
    added special tokens; special strings inside a text count as the library
    counts them. A null or empty text has 0 bytes and 0 tokens. Rows are counted
    one by one, so repeated rows and ids stay, and other columns are not read.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")  # a vocabulary, a few MB

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        for batch in batches:
            totals = np.zeros(batch.num_rows, np.int64)
            for first, texts in text_slices(batch["text"]):
                words, ids = tokenized_words(texts, tokenizer)
                lengths = np.fromiter(map(len, ids), np.int64, len(ids))[words.codes]
                running = np.concatenate([[0], np.cumsum(lengths)])[words.bounds]
                totals[first: first + len(texts)] = np.diff(running)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(totals)],
                                             ["doc_id", "n_bytes", "n_tokens"])

    wanted = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    id_type = wanted.schema["doc_id"].dataType.simpleString()
    return (wanted.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 2,048-token window."""
    return count_tokens(read_table(spark, tables_dir, "documents"), default_tokenizer())
