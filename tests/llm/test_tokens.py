from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kestrel.llm import tokens
from kestrel.llm.tokens import WordTokenizer
from tests.llm.tables import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokens.default_tokenizer())


@pytest.fixture(scope="module")
def own(library) -> WordTokenizer:
    return WordTokenizer(library.to_str())


def test_table_counts_equal_the_library(spark, sf, library):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text").collect()}
    rows = tokens.token_counts(spark, sf).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n = len(library.encode(texts[r["doc_id"]], add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(texts[r["doc_id"]].encode()), n, n > 2048)


def test_odd_texts_and_empty_table(spark, library):
    rows = tokens.count_tokens(documents(spark, ODD_TEXTS), tokens.default_tokenizer()).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == {
        i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD_TEXTS)}
    assert tokens.count_tokens(documents(spark, []), tokens.default_tokenizer()).count() == 0


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(
    st.text(max_size=8), st.sampled_from(["<|endoftext|>", "<|ENDOFTEXT|>", "don't", "we'LL", " ", " ", "İ", "Σ", "é", " ", "\n", "\x85", "\x1c"]),
), max_size=8).map("".join))
def test_any_text_gives_the_library_ids(library, own, text):
    words = text.translate(str.maketrans("\t\r\n", "   ")).split(" ")
    assert [i for ids in own.ids([w.encode() for w in words if w]) for i in ids] == library.encode(text, add_special_tokens=False).ids
