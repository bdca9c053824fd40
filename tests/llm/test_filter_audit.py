from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

import pytest

from kestrel.llm import filter_audit

NAMES = "ABCDE"


def _plain(docs: list[tuple], labels: dict[int, tuple[int, int]]) -> dict[tuple, tuple]:
    """Applies the filters one after the other to every document, order by order."""
    seen: dict[str, int] = {}
    for doc_id, text, _ in docs:
        seen[text or ""] = min(doc_id, seen.get(text or "", doc_id))
    parts = defaultdict(list)
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": seen[text] < doc_id}
        parts[source or ""].append(({f for f in NAMES if fails[f]}, *labels.get(doc_id, (0, 0))))
    out = {}
    for part, rows in parts.items():
        shapley = defaultdict(int)
        for order in permutations(NAMES):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                shapley[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r[0] for r in rows) - len(gone), sum(r[0] == {f} for r in rows),
                    sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_filtering_step_by_step(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    docs = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source").collect()]
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    if len({d[0] for d in docs}) < len(docs) or any(d[0] is None for d in docs):
        pytest.skip("ids repeat here")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.document_filter_audit(spark, tables).collect()}
    assert found == _plain(docs, labels)


def test_null_and_repeated_ids_and_empty_tables(spark):
    schema = "doc_id long, text string, source string, failed string, digest string"
    rows = [(1, "a b", None, "x", "x"), (1, "a b", "s", "x", "x"), (None, "a b", "s", "x", "x"), (None, None, "s", "x", "x"),
            (0, "", "", "x", "x"), (5, "A" * 500, "s", "x", "x")]
    labels = spark.createDataFrame([(1, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    masks = filter_audit.failure_masks(spark.createDataFrame(rows, schema), labels)
    found = {(r["part"], r["failed"]): r["n"] for r in masks.collect() if r["n"]}
    # "a b" and the empty text each pass the copy filter once
    assert found == {("", 1): 2, ("s", 1 | 16): 3, ("s", 1 | 4): 1}
    empty = filter_audit.failure_masks(spark.createDataFrame([], schema), labels)
    assert filter_audit.filter_interactions(empty, NAMES).count() == 0


def test_swaps_visit_every_order_once():
    order, seen = list(NAMES), {NAMES}
    for k in filter_audit.adjacent_swaps(len(NAMES)):
        order[k], order[k + 1] = order[k + 1], order[k]
        seen.add("".join(order))
    assert len(seen) == 120 == 1 + len(list(filter_audit.adjacent_swaps(len(NAMES))))
