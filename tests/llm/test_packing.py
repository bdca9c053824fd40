from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from kestrel.llm import packing
from kestrel.llm.tokens import default_tokenizer
from tests.llm.tables import ODD_TEXTS, documents


def _check(rows: list, ids: dict[int, np.ndarray], crc: bool, size: int) -> None:
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        own = ids[r["doc_id"]][r["start"]: r["start"] + r["length"]].astype("<u4").tobytes()
        assert (zlib.crc32(own) == r["ids_crc32"]) if crc else (own == bytes(r["ids"]))
        assert r["doc_tokens"] == len(ids[r["doc_id"]]) and r["length"] > 0
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans, full in [*((pieces[i], len(ids[i])) for i in ids), *((s, None) for s in sequences.values())]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert at == full if full is not None else at <= size
    lengths = [sum(n for _, n in s) for s in sequences.values()]
    assert all(n & (n - 1) == 0 for n in lengths)  # full, or a power of two: no padding


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer())


def _ids(library: Tokenizer, text: str | None) -> np.ndarray:
    return np.array([*library.encode(text or "", add_special_tokens=False).ids, packing.END_OF_TEXT])


def test_table_packs_every_id_once(spark, sf, library):
    texts = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text").collect()
    _check(packing.packed_documents(spark, sf).collect(), {r["doc_id"]: _ids(library, r["text"]) for r in texts}, True, 2048)


def test_odd_texts_merged_over_several_levels(spark, library, monkeypatch):
    monkeypatch.setattr(packing, "MERGED_AT_ONCE", 2)
    texts = ODD_TEXTS * 5
    rows = packing.pack_documents(documents(spark, texts).repartition(9), default_tokenizer(), size=64, n_open=3).collect()
    _check(rows, {i: _ids(library, t) for i, t in enumerate(texts)}, False, 64)
    assert packing.pack_documents(documents(spark, []), default_tokenizer()).count() == 0
