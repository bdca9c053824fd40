"""Near-duplicate embeddings: all pairs of equal label with a high cosine, found tile by tile.

Unit vectors are turned so that their leading dimensions carry most variance.
Near vectors lie in the same or adjoining cells of a grid over the first two.
A cell's vectors are compared in tiles of bounded size: the leading dimensions
are multiplied first, the rest of each product is bounded by the norms of what
is left, and pairs that cannot reach the threshold any more are dropped.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.sources.tables import read_table, save_table

TILE = 1000
SAMPLE = 2000
STEPS = (8, 24)  # dimensions after which pairs are dropped


def principal_axes(vectors: DataFrame, sample: int = SAMPLE) -> dict[int, np.ndarray]:
    """For each length of vector, orthogonal axes ordered by variance, from at most ``sample`` vectors.

    The axes decide how early pairs can be dropped, never which pairs are found.
    """
    drawn = vectors.select("vec").orderBy(F.xxhash64("id"), "id").limit(sample).collect()
    by_size: dict[int, list] = {}
    for row in drawn:
        by_size.setdefault(len(row["vec"]), []).append(row["vec"])
    units = {n: np.array(v, float) / np.linalg.norm(v, axis=1, keepdims=True) for n, v in by_size.items()}
    return {n: np.linalg.svd(u - u.mean(axis=0), full_matrices=True)[2].T for n, u in units.items()}


def _unit(vectors: list, axes: dict[int, np.ndarray]) -> np.ndarray:
    """Unit vectors on the principal axes (as they are, for a length that the sample lacked)."""
    x = np.array(vectors, float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return x @ axes[x.shape[1]] if x.shape[1] in axes else x


def _leading(axes: dict[int, np.ndarray]) -> Column:
    """The first two coordinates of each unit vector."""
    @F.pandas_udf("array<double>")
    def leading(vec: pd.Series) -> pd.Series:
        return pd.Series([np.append(_unit([v], axes)[0], 0.0)[:2] for v in vec])

    return leading("vec")


def near_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the rows of ``x`` and ``y`` (unit vectors) whose product may reach ``threshold``."""
    cuts = [0, *(s for s in STEPS if s < x.shape[1]), x.shape[1]]
    i = j = None
    for a, b in pairwise(cuts):
        rest = np.linalg.norm(x[:, b:], axis=1), np.linalg.norm(y[:, b:], axis=1)
        if i is None:
            product = x[:, a:b] @ y[:, a:b].T
            i, j = np.nonzero(product + np.outer(*rest) >= threshold - 1e-9)
            product = product[i, j]
        else:
            product = product + np.einsum("ij,ij->i", x[i, a:b], y[j, a:b])
            kept = product + rest[0][i] * rest[1][j] >= threshold - 1e-9
            i, j, product = i[kept], j[kept], product[kept]
    return i, j


def _tile_links(table: pa.Table, axes: dict[int, np.ndarray], threshold: float) -> pa.Table:
    """Links of one tile: each vector's number of links, and links enough to connect what the tile connects."""
    ids, copies, block = (np.array(table[c].to_pylist()) for c in ("id", "copies", "block"))
    vectors = np.array(table["vec"].to_pylist(), float)
    rows, columns = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    units = _unit(vectors, axes)
    links, pairs = np.zeros(len(ids), np.int64), []
    for part in np.array_split(rows, len(rows) * len(columns) // 2_000_000 + 1):  # bounds the dense product
        i, j = near_pairs(units[part], units[columns], threshold)
        i, j = part[i], columns[j]
        if table["within"][0].as_py():
            i, j = i[ids[i] < ids[j]], j[ids[i] < ids[j]]
        lengths = np.linalg.norm(vectors, axis=1)
        near = np.einsum("ij,ij->i", vectors[i], vectors[j]) / (lengths[i] * lengths[j]) >= threshold
        i, j = i[near], j[near]
        links += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
        pairs.append(np.stack([i, j]))
    i, j = np.concatenate(pairs, axis=1)
    label, before = np.arange(len(ids)), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, i, before[j])
        np.minimum.at(label, j, label[i])
        label = label[label]
    linked = np.flatnonzero(links)
    return pa.table({"a": ids[label[linked]], "b": ids[linked], "links": links[linked]})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding, label)``.

    Two vectors are linked when their labels are equal and their cosine is at
    least ``threshold``. ``component_id`` is the smallest vec_id reachable by
    links, ``kept`` marks that row. Vectors with a null label, null, zero, or with
    null or non-finite components are linked with nothing, and so are vectors of
    different lengths. Rows without a vec_id are linked with nothing and kept. Equal vectors are compared once and counted as often as
    they occur. ``threshold`` must be above 0.
    """
    vec = F.col("embedding").cast("array<double>")
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists(vec, lambda x: x != 0)
    keys = [F.when(sound, F.xxhash64("label", "embedding", F.lit(seed))).alias(f"key{seed}") for seed in (1, 2)]
    keyed = vectors.select("vec_id", "label", vec.alias("vec"), *keys)
    same = keyed.where("key1 is not null").groupBy("key1", "key2").agg(
        F.min("vec_id").alias("id"), F.count("vec_id").alias("copies"), F.first("label").alias("label"),
        F.first("vec").alias("vec"))
    same = save_table(same, "distinct-vectors")
    axes = principal_axes(same)

    # Two unit vectors with this cosine differ by at most `reach` in every coordinate.
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + 1e-9
    width = 2 * reach
    placed = same.withColumn("at", _leading(axes)).select(
        "id", "copies", "label", "vec", F.size("vec").alias("size"), "at",
        *[F.floor(F.col("at")[k] / width).alias(f"cell{k}") for k in (0, 1)])
    near_low = [F.col("at")[k] - F.col(f"cell{k}") * width <= reach for k in (0, 1)]
    near_high = [F.col("at")[k] - F.col(f"cell{k}") * width >= width - reach for k in (0, 1)]
    always = F.lit(True)
    visits = [(0, 0, always), (0, 1, near_high[1]), (1, 0, near_high[0]), (1, 1, near_high[0] & near_high[1]),
              (1, -1, near_high[0] & near_low[1])]  # each pair of adjoining cells meets in one of them
    cells = F.filter(F.array(*[F.struct((F.col("cell0") + a).alias("c0"), (F.col("cell1") + b).alias("c1"),
                                        F.lit(a == b == 0).alias("home"), near.alias("near")) for a, b, near in visits]),
                     lambda v: v["near"])
    seen = save_table(placed.select("id", "copies", "label", "vec", "size", F.explode(cells).alias("v"))
                      .select("id", "copies", "label", "vec", "size", "v.c0", "v.c1", "v.home"), "grid")
    cell = ["label", "size", "c0", "c1"]
    counts = seen.groupBy(cell).agg(F.ceil(F.count_if("home") / TILE).alias("homes"),
                                    F.ceil(F.count_if(~F.col("home")) / TILE).alias("guests")).where("homes > 0")
    own = F.pmod(F.xxhash64("id"), F.when(F.col("home"), F.col("homes")).otherwise(F.col("guests")))
    blocks = seen.join(counts, cell).withColumn("block", own + F.when(F.col("home"), 0).otherwise(F.col("homes")))
    others = F.sequence(F.lit(0), F.col("homes") - 1 + F.when(F.col("home"), F.col("guests")).otherwise(0))
    tiles = (blocks.withColumn("other", F.explode(others))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .withColumn("within", F.col("low") == F.col("high")))
    found = save_table(tiles.groupBy(*cell, "low", "high").applyInArrow(
        lambda table: _tile_links(table, axes, threshold), "a long, b long, links long"), "vector-links")
    links = found.groupBy(F.col("b").alias("id")).agg(F.sum("links").alias("links"))
    components = connected_components(found).toDF("id", "component_id")
    classes = (same.select("key1", "key2", "id", "copies").join(links, "id", "left").join(components, "id", "left")
               .select("key1", "key2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return keyed.select("vec_id", "key1", "key2").join(classes, ["key1", "key2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.98 or more."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
