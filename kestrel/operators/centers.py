"""k-means run until the centres stay where they are, several fits at once.

MLlib chooses the starting centres. Each step after that is one Spark job for
all fits together: tasks add up the vectors nearest to each centre, and only
these sums, as large as the centres themselves, come back to the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def start_centers(vectors: DataFrame, vec: str, k: int, seed: int) -> np.ndarray:
    """Starting centres by k-means|| (fewer than ``k`` when there are fewer distinct vectors)."""
    feats = vectors.select(array_to_vector(F.col(vec)).alias("features"))
    return np.array(KMeans(k=k, seed=seed, maxIter=0).fit(feats).clusterCenters(), float)


def _blocks(rows: Iterable, size: int = 10_000) -> Iterator[np.ndarray]:
    rows = iter(rows)
    while block := list(islice(rows, size)):
        yield np.array([row[0] for row in block], float)


def _nearest_sums(blocks: Iterable[np.ndarray], fits: list[tuple[int, np.ndarray]]) -> list[np.ndarray]:
    """For each fit and centre the sum of the vectors nearest to it and, in the last column, their number."""
    sums = [np.zeros((len(centers), centers.shape[1] + 1)) for _, centers in fits]
    for block in blocks:
        for (first, centers), total in zip(fits, sums):
            x = block[:, first:first + centers.shape[1]]
            middle = centers.mean(axis=0)  # keeps the products small, and with them their rounding
            c = centers - middle
            nearest = np.argmin((c * c).sum(axis=1) - 2 * ((x - middle) @ c.T), axis=1)
            for d in range(x.shape[1]):
                total[:, d] += np.bincount(nearest, x[:, d], len(c))
            total[:, -1] += np.bincount(nearest, minlength=len(c))
    return sums


def settle_centers(vectors: DataFrame, vec: str, fits: list[tuple[int, np.ndarray]], max_iter: int = 300) -> list[np.ndarray]:
    """The final centres of every fit ``(first dimension, starting centres)``.

    A fit looks at as many dimensions of ``vec`` as its centres have, from its
    first one on. A centre without vectors stays where it is.
    """
    context = vectors.sparkSession.sparkContext
    blocks = vectors.select(vec).rdd.coalesce(context.defaultParallelism).mapPartitions(_blocks).persist(StorageLevel.MEMORY_AND_DISK)
    centers, moving = [start for _, start in fits], list(range(len(fits)))
    for _ in range(max_iter):
        if not moving:
            break
        now = [(fits[f][0], centers[f]) for f in moving]
        parts = blocks.mapPartitions(lambda part: [_nearest_sums(part, now)]).collect()  # sums of each task, added in a fixed order
        moved = []
        for f, total in zip(moving, (sum(p) for p in zip(*parts))):
            n = total[:, -1:]
            new = np.where(n > 0, total[:, :-1] / np.maximum(n, 1), centers[f])
            if (new != centers[f]).any():
                moved.append(f)
            centers[f] = new
        moving = moved
    blocks.unpersist()
    return centers
