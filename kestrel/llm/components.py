"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.sources.tables import save_table

NODES_AT_ONCE = 1_000_000

def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces a partition's links by as many or fewer that join each node to the smallest one it reaches there.

    It starts anew whenever it holds NODES_AT_ONCE nodes.
    """
    parent: dict[int, int] = {}

    def top(v: int) -> int:
        while parent[v] != v:
            parent[v] = v = parent[parent[v]]
        return v

    def joined() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(map(top, parent), pa.int64()), pa.array(parent, pa.int64())], ["a", "b"])

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = top(parent.setdefault(a, a)), top(parent.setdefault(b, b))
            parent[max(a, b)] = min(a, b)
        if len(parent) >= NODES_AT_ONCE:
            yield joined()
            parent.clear()
    yield joined()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links(a long, b long)``; a component is named by its smallest node.

    Every round first joins the links within each partition, then moves each node
    to the smallest neighbour and goes on with the links between different ones.
    Minima are combined before they are shuffled and links are joined to one row
    per node, so a node with very many neighbours is no obstacle. Each round is a
    written table; nothing is collected. A link from a node to itself keeps that
    node in the result; links with a null end are dropped.
    """
    links = links.select("a", "b").where("a is not null and b is not null")
    maps: list[DataFrame] = []
    while True:
        links = save_table(links.mapInArrow(_stars, "a long, b long"), "links")
        ends = F.inline(F.array(*[F.struct(F.col(x).alias("node"), F.col(y).alias("up")) for x in "ab" for y in "ab"]))
        step = save_table(links.select(ends).groupBy("node").agg(F.min("up").alias("up")), "labels")
        maps.append(step)
        links = (links.join(step.toDF("a", "x"), "a").join(step.toDF("b", "y"), "b").where("x != y")
                 .select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
        links = save_table(links, "links")
        if links.isEmpty():
            break
    found = maps.pop()
    while maps:
        later = found.select(F.col("node").alias("up"), F.col("up").alias("top"))
        found = maps.pop().join(later, "up", "left").select("node", F.coalesce("top", "up").alias("up"))
    return found.select("node", F.col("up").alias("component"))
