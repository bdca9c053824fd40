"""Nearest-neighbour search over embedding tables: coarse cells, exact and probed search, product quantisation.

Vectors are ``array<double>`` columns. The corpus is cut into k-means cells
(the centre table has ``nlist`` rows, so it is broadcast with a proven bound).
Every search is an equi-join of queries with corpus rows on the cell id:

* exact search probes each query's nearest cells first, takes the current
  k-th distance, and then visits only the cells whose triangle-inequality
  lower bound ``max(0, |q - centre| - radius)^2`` does not exceed it — the
  result is exact without pairing every query with every vector;
* probed (IVF) search visits a fixed number of nearest cells;
* product quantisation encodes each residual ``vector - centre`` as m sub-codes;
  the asymmetric distance equals the squared distance to the decoded vector,
  so IVF-PQ search is a probed search over decoded vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from kestrel.functions.columns import squared_distance
from kestrel.operators.centers import settle_centers, start_centers
from kestrel.operators.windows import top_k_per_group


def _start(corpus: DataFrame, vec: str, k: int, seed: int) -> np.ndarray:
    """Starting centres of the corpus vectors; one distinct vector is its own centre."""
    distinct = corpus.select(vec).distinct()
    n_distinct = distinct.limit(max(k, 2)).count()
    if n_distinct < 2:
        return np.array([r[vec] for r in distinct.collect()], float)
    return start_centers(corpus, vec, max(1, min(k, n_distinct)), seed)


def train_centers(corpus: DataFrame, vec: str, k: int, seed: int = 42, max_iter: int = 300) -> list[list[float]]:
    """k-means centres of the corpus vectors (fewer when there are fewer distinct vectors)."""
    start = _start(corpus, vec, k, seed)
    return settle_centers(corpus, vec, [(0, start)], max_iter)[0].tolist() if len(start) else []


def centers_table(spark, centers: list[list[float]], id_name: str = "cell", vec_name: str = "center") -> DataFrame:
    return spark.createDataFrame([(i, c) for i, c in enumerate(centers)], f"{id_name} int, {vec_name} array<double>")


def _nearest(x: np.ndarray, centers: np.ndarray, chunk_cells: int = 8_000_000) -> np.ndarray:
    """For each row of ``x`` the nearest centre by exact squared differences, ties to the lower index."""
    rows = max(1, chunk_cells // centers.size)
    parts = [np.argmin(((x[lo:lo + rows, None, :] - centers[None, :, :]) ** 2).sum(axis=2), axis=1)
             for lo in range(0, len(x), rows)]
    return np.concatenate(parts).astype(np.int32) if parts else np.zeros(0, np.int32)


def nearest_center_index(vec: Column, centers: list[list[float]]) -> Column:
    """Index of the nearest centre by squared distance, ties to the lower index.

    An Arrow-batched pandas UDF: each batch of vectors is compared with all
    centres (a model-sized array shipped with the function) in bounded chunks.
    """
    c = np.asarray(centers, dtype=np.float64)

    @pandas_udf("int")
    def nearest(v: pd.Series) -> pd.Series:
        return pd.Series(_nearest(np.stack(v.to_numpy()).astype(np.float64), c))

    return nearest(vec)


def assign_cells(corpus: DataFrame, vec: str, centers: list[list[float]]) -> DataFrame:
    """Adds ``cell`` and ``center_dist`` (distance, not squared, to the cell centre)."""
    out = corpus.withColumn("cell", nearest_center_index(F.col(vec), centers))
    table = F.broadcast(centers_table(corpus.sparkSession, centers, vec_name="__c"))  # nlist rows
    out = out.join(table, "cell")
    return out.withColumn("center_dist", F.sqrt(squared_distance(F.col(vec), F.col("__c")))).drop("__c")


def cell_radii(assigned: DataFrame) -> DataFrame:
    """``cell, radius``: the largest member distance to the cell centre."""
    return assigned.groupBy("cell").agg(F.max("center_dist").alias("radius"))


def _query_cells(queries: DataFrame, qvec: str, centers: DataFrame, radii: DataFrame) -> DataFrame:
    """Every (query, cell) with the query's distance to the centre, cell rank by that distance, and the cell radius."""
    qc = queries.crossJoin(F.broadcast(centers.join(radii, "cell", "left")))  # nlist centre rows, broadcast
    qc = qc.withColumn("qd", F.sqrt(squared_distance(F.col(qvec), F.col("center"))))
    w = Window.partitionBy("query_id").orderBy("qd", "cell")
    return qc.withColumn("cell_rank", F.row_number().over(w)).drop("center")


def _nearest_in_cells(qcells: DataFrame, qvec: str, corpus: DataFrame, vec: str, k: int, slice_rows: int = 20_000) -> DataFrame:
    """``query_id, vec_id, distance``: for each query the k nearest vectors of every slice of the cells it is paired with.

    A matrix product finds the vectors that can be among them, and only those are
    measured exactly. Large cells are cut into slices of about ``slice_rows`` vectors.
    """
    sizes = corpus.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / slice_rows).cast("int").alias("slices"))
    sizes = F.broadcast(sizes)  # one row per cell
    left = qcells.select("query_id", F.col(qvec).alias("q"), "cell").join(sizes, "cell").select(
        "query_id", "q", "cell", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    right = corpus.select("vec_id", F.col(vec).alias("v"), "cell").join(sizes, "cell").select(
        "vec_id", "v", F.col("cell").alias("cell"), F.pmod(F.xxhash64("vec_id"), F.col("slices")).cast("int").alias("slice"))

    def nearest(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(vectors):
            x, ids, take = np.stack(vectors["v"].to_numpy()), vectors["vec_id"].to_numpy(), min(k, len(vectors))
            norms = (x * x).sum(axis=1)
            rows = max(1, 4_000_000 // len(x))
            for lo in range(0, len(queries), rows):
                part = queries.iloc[lo:lo + rows]
                q = np.stack(part["q"].to_numpy())
                own = (q * q).sum(axis=1)[:, None]
                near = own + norms - 2 * (q @ x.T)
                slack = 1e-12 * (own + norms.max()) * x.shape[1]  # more than the product can be off
                i, j = np.nonzero(near <= np.partition(near, take - 1, axis=1)[:, take - 1:take] + slack)
                distance = np.zeros(len(i))
                for d in range(x.shape[1]):
                    distance += (q[i, d] - x[j, d]) ** 2
                order = np.lexsort((ids[j], distance, i))
                best = pd.DataFrame({"row": i, "query_id": part["query_id"].to_numpy()[i], "vec_id": ids[j], "distance": distance}).iloc[order]
                found.append(best[best.groupby("row").cumcount() < k].drop(columns="row"))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "distance": []})

    return left.groupBy("cell", "slice").cogroup(right.groupBy("cell", "slice")).applyInPandas(
        nearest, "query_id long, vec_id long, distance double")


def probed_search(queries: DataFrame, qvec: str, assigned: DataFrame, vec: str, centers: DataFrame,
                  radii: DataFrame, k: int, nprobe: int) -> DataFrame:
    """Approximate search over each query's ``nprobe`` nearest cells; ranks by distance then vec_id."""
    qc = _query_cells(queries, qvec, centers, radii).where(F.col("cell_rank") <= nprobe)
    scored = _nearest_in_cells(qc, qvec, assigned, vec, k)
    return top_k_per_group(scored, ["query_id"], [F.col("distance"), F.col("vec_id")], k)


def exact_search(queries: DataFrame, qvec: str, assigned: DataFrame, vec: str, centers: DataFrame,
                 radii: DataFrame, k: int, first_probe: int = 3) -> DataFrame:
    """Exact k nearest neighbours (squared L2), visiting only cells that can still hold a top-k vector."""
    qc = _query_cells(queries, qvec, centers, radii).cache()
    corpus = assigned.select("vec_id", vec, "cell")
    first = _nearest_in_cells(qc.where(F.col("cell_rank") <= first_probe), qvec, corpus, vec, k)
    top1 = top_k_per_group(first, ["query_id"], [F.col("distance"), F.col("vec_id")], k)
    kth = top1.groupBy("query_id").agg(F.max("distance").alias("dk"), F.count(F.lit(1)).alias("nk"))
    bound = F.greatest(F.col("qd") - F.coalesce(F.col("radius"), F.lit(0.0)), F.lit(0.0))
    rest = (qc.where(F.col("cell_rank") > first_probe).join(kth, "query_id", "left")
            .where(F.col("dk").isNull() | (F.col("nk") < k) | (bound * bound <= F.col("dk") * (1 + 1e-9) + 1e-12)))
    second = _nearest_in_cells(rest, qvec, corpus, vec, k)
    both = first.unionByName(second)
    return top_k_per_group(both, ["query_id"], [F.col("distance"), F.col("vec_id")], k)


def pq_train(residuals: DataFrame, res: str, dim: int, m: int = 8, bits: int = 8, seed: int = 42,
             max_iter: int = 300) -> list[list[list[float]]]:
    """Per sub-space k-means codebooks (2^bits sub-centres, fewer if fewer distinct sub-vectors).

    All codebooks are fitted side by side, and go on until their centres stay
    where they are: the distances that codes give are only as good as the codebooks.
    """
    step = dim // m

    def start(s: int) -> np.ndarray:
        return _start(residuals.select(F.slice(F.col(res), s * step + 1, step).alias("v")), "v", 2 ** bits, seed)

    starts = [start(s) for s in range(m)]
    if not len(starts[0]):  # no vectors
        return [[] for _ in starts]
    return [book.tolist() for book in settle_centers(residuals, res, [(s * step, c) for s, c in enumerate(starts)], max_iter)]


def pq_encode(residuals: DataFrame, res: str, books: list[list[list[float]]]) -> Column:
    """Array of m codes: nearest sub-centre index per sub-vector (ties to the lower index)."""
    mats = [np.asarray(b, dtype=np.float64) for b in books]
    step = mats[0].shape[1]

    @pandas_udf("array<int>")
    def encode(v: pd.Series) -> pd.Series:
        x = np.stack(v.to_numpy()).astype(np.float64)
        codes = np.empty((x.shape[0], len(mats)), dtype=np.int32)
        for s, m in enumerate(mats):
            codes[:, s] = _nearest(x[:, s * step:(s + 1) * step], m)
        return pd.Series(list(codes))

    return encode(F.col(res))


def pq_decode(codes: Column, cell_center: Column, books: list[list[list[float]]]) -> Column:
    """Decoded vector: cell centre plus the concatenated sub-centres named by the codes."""
    mats = [np.asarray(b, dtype=np.float64) for b in books]

    @pandas_udf("array<double>")
    def decode(c: pd.Series, centre: pd.Series) -> pd.Series:
        k = np.stack(c.to_numpy()).astype(np.int64)
        base = np.stack(centre.to_numpy()).astype(np.float64)
        offset = np.concatenate([mats[s][k[:, s]] for s in range(len(mats))], axis=1)
        return pd.Series(list(base + offset))

    return decode(codes, cell_center)


def near_pairs(assigned: DataFrame, vec: str, centers: DataFrame, radii: DataFrame, max_sq: float,
               tile_rows: int = 4_000) -> DataFrame:
    """All unordered pairs (vec_id1 < vec_id2) with squared distance below ``max_sq``, exactly.

    A vector can only be that close to members of cells whose centre lies
    within ``radius + sqrt(max_sq)`` of it. Each cell's visitors and members are
    compared in tiles of about ``tile_rows`` by ``tile_rows``: a matrix product
    finds the pairs that can be near, and only those are measured exactly.
    """
    eps = math.sqrt(max_sq)
    assigned = assigned.where(F.col("vec_id").isNotNull())
    members = assigned.select("vec_id", F.col(vec).alias("v"), "cell")
    probes = (assigned.select("vec_id", F.col(vec).alias("v"))
              .crossJoin(F.broadcast(centers.join(radii, "cell"))))  # nlist centre rows, broadcast
    probes = probes.where(F.sqrt(squared_distance(F.col("v"), F.col("center"))) < F.col("radius") + eps).select("vec_id", "v", "cell")

    def tiles(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own slice of the cell, once for every slice of the other side."""
        mine = F.pmod(F.xxhash64("vec_id", "v"), F.col(own)).cast("int")
        return side.join(F.broadcast(slices), "cell").select(
            *[F.col(c).alias(c) for c in ("vec_id", "v", "cell")], mine.alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    n = [side.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / tile_rows).cast("int").alias(name))
         for side, name in ((probes, "row"), (members, "column"))]
    slices = n[0].join(n[1], "cell")  # one row per cell

    def near(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            x, y = np.stack(left["v"].to_numpy()), np.stack(right["v"].to_numpy())
            x_ids, y_ids, norms = left["vec_id"].to_numpy(), right["vec_id"].to_numpy(), (y * y).sum(axis=1)
            rows = max(1, 4_000_000 // len(y))
            for lo in range(0, len(x), rows):
                q = x[lo:lo + rows]
                own = (q * q).sum(axis=1)[:, None]
                slack = 1e-12 * (own + norms.max()) * x.shape[1]  # more than the product can be off
                i, j = np.nonzero(own + norms - 2 * (q @ y.T) < max_sq + slack)
                i += lo
                i, j = i[x_ids[i] < y_ids[j]], j[x_ids[i] < y_ids[j]]
                distance = np.zeros(len(i))
                for d in range(x.shape[1]):
                    distance += (x[i, d] - y[j, d]) ** 2
                kept = distance < max_sq
                found.append(pd.DataFrame({"vec_id1": x_ids[i[kept]], "vec_id2": y_ids[j[kept]], "distance": distance[kept]}))
        return pd.concat(found) if found else pd.DataFrame({"vec_id1": [], "vec_id2": [], "distance": []})

    # Each pair is found once: where the smaller id visits the other's cell.
    tile = ["cell", "row", "column"]
    return tiles(probes, "row", "column").groupBy(tile).cogroup(tiles(members, "column", "row").groupBy(tile)).applyInPandas(
        near, "vec_id1 long, vec_id2 long, distance double")
