from __future__ import annotations

import hashlib
import random
import re

from kestrel.llm import decontaminate
from tests.llm.tables import documents


def _words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _expected(docs: dict, items: list[tuple], size: int = 10) -> dict[int, tuple]:
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = _words(text)
        for k in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[k: k + size]), set()).add(item)
    sizes, out = {len(w) for w in windows}, {}
    for doc, text in docs.items():
        words, hit, found = _words(text), set(), set()
        for n in sizes:
            for k in range(len(words) - n + 1):
                if (own := windows.get(tuple(words[k: k + n]))) is not None:
                    hit.update(range(k, k + n))
                    found |= own
        ids = sorted(str(i) for i in found if i is not None)
        out[doc] = (len(words), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit))
    return out


def _found(df) -> dict[int, tuple]:
    return {r["doc_id"]: tuple(r)[1:] for r in df.collect()}


def test_table_equals_searching_every_window(spark, sf):
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{sf}/{name}.parquet").select(key, "text").collect()]
    assert _found(decontaminate.document_contamination(spark, sf)) == _expected(
        dict(read("documents", "doc_id")), read("benchmark", "item_id"))


def test_short_repeated_and_empty_items(spark):
    draw = random.Random(5)
    word = lambda: draw.choice("abcdefgh")  # few words: tokens repeat and windows overlap
    texts = [None, "", "...", *(" ".join(word() for _ in range(draw.randint(1, 400))) for _ in range(60))]
    items = [(1, None), (2, ""), (3, "A b, c"), (4, "a"), (None, "h h"), (5, "a b c"), (6, "zz yy xx")]
    items += [(10 + k, " ".join(texts[3 + k].split()[:14])) for k in range(20)]
    table = spark.createDataFrame([(*i, "x", 0) for i in items], "item_id long, text string, token string, words int")
    docs = documents(spark, texts)
    assert _found(decontaminate.contamination_report(docs, table)) == _expected(dict(enumerate(texts)), items)
    assert not any(r[-1] for r in decontaminate.contamination_report(docs, table.limit(0)).collect())
    assert decontaminate.contamination_report(documents(spark, []), table).count() == 0
