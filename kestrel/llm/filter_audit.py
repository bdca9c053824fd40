"""Shows how the filters of a corpus interact: what each removes under every order of applying them.

A document's failures form a mask with one bit per filter, so each part of the
corpus is a small table of masks and counts. From it a decision diagram is
built: a level per filter, a pass and a fail edge per node, counts as weights,
equal subdiagrams shared. Exchanging two adjacent levels gives the diagram of
another order; a chain of such swaps visits all orders. In each, the path along
the pass edges meets what every step keeps, and its fail edges what is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.words import SPACED_WORDS_CASED, raw_bytes, split_words, text_slices
from kestrel.sources.tables import read_table, save_table

FILTERS = "ABCDE"  # too few words, too few distinct words, too many capitals, odd symbols, repeated text
SYMBOLS = b"#$%&*|"
Weight = tuple[int, ...]


class FailureDiagram:
    """A count-weighted decision diagram over masks of failed filters."""

    def __init__(self, weights: dict[int, Weight], n_filters: int, n_weights: int):
        """``weights`` maps masks (bit k: filter k fails) to counts; absent masks count nothing."""
        self.order = list(range(n_filters))
        self.weight: list[Weight] = []
        self.edges: list[tuple[int, int]] = []  # the nodes reached by passing and by failing
        leaves: dict[Weight, int] = {}
        nodes = []
        for mask in range(2 ** n_filters):
            own = weights.get(mask, (0,) * n_weights)
            if own not in leaves:
                leaves[own] = self._new(own, (-1, -1))
            nodes.append(leaves[own])
        self.levels: list[set[int]] = []
        for _ in range(n_filters):  # the highest bit is the lowest level
            shared: dict[tuple[int, int], int] = {}
            half = len(nodes) // 2
            nodes = [self._shared(shared, edges) for edges in zip(nodes[:half], nodes[half:])]
            self.levels.insert(0, set(nodes))
        self.root = nodes[0]

    def _new(self, weight: Weight, edges: tuple[int, int]) -> int:
        self.weight.append(weight)
        self.edges.append(edges)
        return len(self.weight) - 1

    def _shared(self, known: dict[tuple[int, int], int], edges: tuple[int, int]) -> int:
        if edges not in known:
            known[edges] = self._new(tuple(a + b for a, b in zip(*(self.weight[e] for e in edges))), edges)
        return known[edges]

    def swap(self, level: int) -> None:
        """Exchanges the filters of ``level`` and the one below; nodes above and below these two stay as they are."""
        shared: dict[tuple[int, int], int] = {}
        for node in self.levels[level]:
            (pp, pf), (fp, ff) = (self.edges[e] for e in self.edges[node])
            self.edges[node] = self._shared(shared, (pp, fp)), self._shared(shared, (pf, ff))
        self.levels[level + 1] = set(shared.values())
        self.order[level: level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, Weight, Weight]]:
        """Filter, kept and removed weight of every step along the all-pass path."""
        node = self.root
        for k in self.order:
            node, failed = self.edges[node]
            yield k, self.weight[node], self.weight[failed]


def adjacent_swaps(n: int) -> Iterator[int]:
    """Positions whose swaps with the next one lead through all orders of ``n`` things, each visited once."""
    if n < 2:
        return
    to_front = range(n - 2, -1, -1)
    yield from to_front
    at_front = True
    for inner in adjacent_swaps(n - 1):  # the last thing wanders through each order of the others
        yield inner + at_front
        yield from reversed(to_front) if at_front else to_front
        at_front = not at_front


def audit_part(weights: dict[int, Weight], names: str) -> Iterator[tuple]:
    """Per order and step: order, step, kept, removed, redundant, unique fails, good and toxic lost, Shapley sum."""
    diagram = FailureDiagram(weights, len(names), 3)
    failing = [sum(w[0] for mask, w in weights.items() if mask >> k & 1) for k in range(len(names))]
    alone = [weights.get(1 << k, (0,))[0] for k in range(len(names))]
    shapley, rows = [0] * len(names), []
    for swap in [None, *adjacent_swaps(len(names))]:
        if swap is not None:
            diagram.swap(swap)
        order = "".join(names[k] for k in diagram.order)
        for step, (k, kept, removed) in enumerate(diagram.steps(), 1):
            shapley[k] += removed[0]
            rows.append((k, order, step, kept[0], removed[0], failing[k] - removed[0], alone[k], removed[1], removed[2]))
    for k, *row in rows:
        yield *row, shapley[k]


def filter_interactions(masks: DataFrame, names: str) -> DataFrame:
    """The audit of ``masks(part, failed, n, good, toxic)``, the counts of every mask of failed filters in a part.

    Returns ``part, filter_order, step, kept, removed, redundant, unique_fails,
    good_lost, toxic_lost, shapley``, with every order of ``names`` and every step
    of it. ``redundant`` counts documents that fail the step's filter but are gone
    already, ``unique_fails`` those that fail no other filter; ``shapley`` sums
    what the filter removes over all orders. A part has 2**len(names) masks at most.
    """
    schema = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
              "unique_fails long, good_lost long, toxic_lost long, shapley long")
    types = [pa.string(), pa.int32(), *[pa.int64()] * 7]
    fields = [c.split()[0] for c in schema.split(", ")]

    def audit(key: tuple, table: pa.Table) -> pa.Table:
        weights = {r["failed"]: (r["n"], r["good"], r["toxic"]) for r in table.to_pylist()}
        columns = zip(*audit_part(weights, names))
        part = pa.array([key[0].as_py()] * factorial(len(names)) * len(names), pa.string())
        return pa.table([part, *(pa.array(c, t) for c, t in zip(columns, types))], fields)

    return masks.groupBy("part").applyInArrow(audit, schema)


def _text_failures(text: Column) -> Column:
    """Bits 0 to 3 of a text's mask: the filters that look at the text alone."""
    @F.arrow_udf("int")
    def failures(texts: pa.Array) -> pa.Array:
        masks = [np.zeros(0, np.int32)]
        symbol = np.zeros(256, bool)
        symbol[list(SYMBOLS)] = True
        for _, part in text_slices(texts):
            words = split_words(part, SPACED_WORDS_CASED)
            content, bounds = raw_bytes(part)
            inside = lambda found: np.diff(np.append(0, np.cumsum(found))[bounds])
            n = np.diff(words.bounds)
            owner = np.repeat(np.arange(len(part)), n)
            pairs = np.unique(owner * len(words.vocabulary) + words.codes)
            distinct = np.bincount(pairs // max(1, len(words.vocabulary)), minlength=len(part))
            capitals, points = inside((content >= 65) & (content <= 90)), inside(content & 0xC0 != 0x80)
            fails = [n < 200, 100 * distinct < 50 * n, 100 * capitals > 2 * points, inside(symbol[content]) > 0]
            masks.append(sum(f.astype(np.int32) << k for k, f in enumerate(fails)))
        return pa.array(np.concatenate(masks), pa.int32())

    return failures(text)


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, n, good, toxic`` for ``docs(doc_id, text, source, ...)`` under the five filters.

    A document fails A with fewer than 200 words, B when fewer than half of its
    words are distinct, C when over 2% of its characters are A-Z, D with any of
    ``SYMBOLS``, and E when another document with a smaller doc_id has the same
    text anywhere in the table. Null texts count as empty, a null source as the
    empty part. Of equal texts exactly one passes E, also when ids are null (these
    come last) or repeated. ``labels(doc_id, quality, toxic)`` may lack documents.

    All counts are grouped sums: one row per distinct text says who passes E, so
    no group of copies ever meets in one task.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("long")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("long")), F.lit(0)).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), _text_failures(text).alias("failed"),
                         F.unhex(F.sha2(text, 256)).alias("digest"))
    judged = save_table(judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "judged")
    sums = [F.sum(c).alias(c) for c in ("n", "good", "toxic")]
    every = judged.withColumn("n", F.lit(1)).groupBy("part", "failed").agg(*sums)
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "part", "failed", "good", "toxic")).alias("first")
    firsts = (judged.groupBy("digest").agg(first).select("first.*").withColumn("n", F.lit(1))
              .groupBy("part", "failed").agg(*sums))
    repeated = F.col("failed").bitwiseOR(F.lit(1 << 4)).alias("failed")
    minus = [(-F.col(c)).alias(c) for c in ("n", "good", "toxic")]
    return (firsts.union(every.select("part", repeated, "n", "good", "toxic"))
            .union(firsts.select("part", repeated, *minus)).groupBy("part", "failed").agg(*sums))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes from every source of ``documents``, under all 120 orders."""
    return filter_interactions(failure_masks(read_table(spark, tables_dir, "documents"),
                                             read_table(spark, tables_dir, "labels")), FILTERS)
