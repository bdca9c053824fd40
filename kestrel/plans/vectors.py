"""Article-embedding jobs: validation, coarse cells, exact / IVF / IVF-PQ search and near-duplicate pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import quality, vectors
from kestrel.sources.stages import stage_cache
from kestrel.sources.tables import bounded_broadcast, read_table, save_table

DIM = 64
NLIST = 50
K = 10
PQ_M = 8
PQ_BITS = 8
NEAR_SQ = 1.0


def _rules():
    v = F.col("vector")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x))
    return [("missing_vector", v.isNull()), ("wrong_length", F.size(v) != DIM), ("bad_value", bad)]


def valid_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Valid embeddings (64 non-null, non-NaN values), exact repeats collapsed."""
    raw = read_table(spark, tables, "article_vectors")
    valid, _ = quality.split_by_rules(raw, _rules())
    return valid.dropDuplicates()


def vectors_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantines malformed embeddings and writes one copy of each valid vector."""
    raw = read_table(spark, tables, "article_vectors")
    valid, bad = quality.split_by_rules(raw, _rules())
    save_table(bad, "vectors_quarantine")
    return save_table(valid.dropDuplicates(), "vectors_valid").select("vec_id", "article_id", "role", "vector")


VECTORS_INGEST_SQL = f"""
SELECT DISTINCT vec_id, article_id, role, vector FROM article_vectors
WHERE vector IS NOT NULL AND len(vector) = {DIM}
  AND len(list_filter(vector, lambda x: x IS NULL OR isnan(x))) = 0
"""


def _split(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    v = valid_vectors(spark, tables).select("vec_id", "article_id", "role",
                                            F.col("vector").cast("array<double>").alias("vec"))
    corpus = v.where(F.col("role") == "item").select("vec_id", "article_id", "vec")
    queries = v.where(F.col("role") == "query").select(F.col("vec_id").alias("query_id"), F.col("vec").alias("qvec"))
    return corpus, queries


class Cells:
    """Trained coarse cells: centres, per-cell radii and the corpus with its cell.

    The centres are a saved stage keyed by the corpus content and the
    parameters, so every search job over the same corpus reuses one training.
    """

    def __init__(self, spark: SparkSession, corpus: DataFrame, nlist: int = NLIST, seed: int = 42):
        corpus = corpus.cache()
        stored = stage_cache(
            "vector_centres", [corpus.select("vec_id", "vec")], {"nlist": nlist, "seed": seed},
            lambda: vectors.centers_table(spark, vectors.train_centers(corpus, "vec", nlist, seed=seed)))
        self.centers = [list(r["center"]) for r in stored.orderBy("cell").collect()]  # nlist rows
        self.center_df = vectors.centers_table(spark, self.centers)
        self.assigned = vectors.assign_cells(corpus, "vec", self.centers).cache()
        self.radii = vectors.cell_radii(self.assigned).cache()


def vector_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Trains 50 coarse centres (saved as a stage) and stores the corpus partitioned by its nearest cell."""
    corpus, _ = _split(spark, tables)
    cells = Cells(spark, corpus)
    stored = save_table(cells.assigned.select("vec_id", "article_id", "vec", "cell"), "vectors_by_cell",
                        partition_by=["cell"])
    return stored.select("vec_id", "cell")


def vector_knn_exact(spark: SparkSession, tables: str) -> DataFrame:
    """Exact ten nearest corpus vectors of every query (squared L2, ties by vec_id)."""
    corpus, queries = _split(spark, tables)
    cells = Cells(spark, corpus)
    top = vectors.exact_search(queries, "qvec", cells.assigned, "vec", cells.center_df, cells.radii, K)
    ids = corpus.select("vec_id", "article_id")
    return top.join(ids, "vec_id").select("query_id", "rank", "vec_id", "article_id", "distance")


VECTOR_KNN_EXACT_SQL = f"""
WITH v AS (SELECT DISTINCT vec_id, article_id, role, vector FROM article_vectors
           WHERE vector IS NOT NULL AND len(vector) = {DIM} AND len(list_filter(vector, lambda x: x IS NULL OR isnan(x))) = 0),
d AS (SELECT q.vec_id AS query_id, c.vec_id, c.article_id,
             list_sum(list_transform(list_zip(q.vector, c.vector), lambda p: (p[1]::DOUBLE - p[2]::DOUBLE) * (p[1]::DOUBLE - p[2]::DOUBLE))) AS distance
      FROM v q JOIN v c ON q.role = 'query' AND c.role = 'item'),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id) AS rank FROM d)
SELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, article_id, distance FROM r WHERE rank <= {K}
"""


def _ivf(spark: SparkSession, tables: str, nprobe: int) -> DataFrame:
    corpus, queries = _split(spark, tables)
    cells = Cells(spark, corpus)
    top = vectors.probed_search(queries, "qvec", cells.assigned, "vec", cells.center_df, cells.radii, K, nprobe)
    return top.select("query_id", "rank", "vec_id", "distance")


def vector_ivf_search(spark: SparkSession, tables: str) -> DataFrame:
    """Inverted-file search probing all 50 cells (so it equals exact search)."""
    return _ivf(spark, tables, NLIST)


VECTOR_IVF_SEARCH_SQL = VECTOR_KNN_EXACT_SQL.replace(
    "SELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, article_id, distance",
    "SELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, distance")


def vector_ivf_search_partial(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate inverted-file search probing the 5 nearest of 50 cells."""
    return _ivf(spark, tables, 5)


def _pq(spark: SparkSession, tables: str):
    corpus, queries = _split(spark, tables)
    cells = Cells(spark, corpus)
    centre_of = vectors.centers_table(spark, cells.centers, vec_name="cvec")
    with_centre = cells.assigned.join(bounded_broadcast(centre_of, 100_000), "cell")
    residuals = with_centre.withColumn("res", F.zip_with("vec", "cvec", lambda a, b: a - b)).cache()

    def train() -> DataFrame:
        trained = vectors.pq_train(residuals, "res", DIM, PQ_M, PQ_BITS)
        rows = [(s, i, c) for s, book in enumerate(trained) for i, c in enumerate(book)]
        return spark.createDataFrame(rows, "subspace int, code int, center array<double>")

    stored = stage_cache("pq_codebooks", [residuals.select("vec_id", "res")], {"m": PQ_M, "bits": PQ_BITS}, train)
    books: list[list[list[float]]] = [[] for _ in range(PQ_M)]
    for r in stored.orderBy("subspace", "code").collect():  # m * 2^bits rows
        books[r["subspace"]].append(list(r["center"]))
    coded = residuals.withColumn("codes", vectors.pq_encode(residuals, "res", books))
    return cells, coded, books, queries


def vector_pq_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Each corpus vector's cell and 8 codes of its residual; the codebooks are saved as a stage."""
    _, coded, _, _ = _pq(spark, tables)
    return coded.select("vec_id", "cell", "codes")


def vector_ivfpq_search(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate ten nearest neighbours per query from the PQ codes, probing all 50 cells."""
    cells, coded, books, queries = _pq(spark, tables)
    decoded = coded.select("vec_id", "cell", vectors.pq_decode(F.col("codes"), F.col("cvec"), books).alias("approx"))
    top = vectors.probed_search(queries, "qvec", decoded, "approx", cells.center_df, cells.radii, K, NLIST)
    return top.select("query_id", "rank", "vec_id", F.col("distance").alias("approx_distance"))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """All pairs of corpus vectors closer than squared distance 1, with both articles' publishers."""
    corpus, _ = _split(spark, tables)
    cells = Cells(spark, corpus)
    pairs = vectors.near_pairs(cells.assigned, "vec", cells.center_df, cells.radii, NEAR_SQ)
    arts = read_table(spark, tables, "articles").select("article_id", "source")
    ids = corpus.select("vec_id", "article_id")
    a1 = ids.select(F.col("vec_id").alias("vec_id1"), F.col("article_id").alias("article_id1"))
    a2 = ids.select(F.col("vec_id").alias("vec_id2"), F.col("article_id").alias("article_id2"))
    s1 = arts.select(F.col("article_id").alias("article_id1"), F.col("source").alias("source1"))
    s2 = arts.select(F.col("article_id").alias("article_id2"), F.col("source").alias("source2"))
    out = pairs.join(a1, "vec_id1").join(a2, "vec_id2").join(s1, "article_id1", "left").join(s2, "article_id2", "left")
    same = F.coalesce(F.col("source1") == F.col("source2"), F.lit(False))
    return out.select("vec_id1", "vec_id2", "article_id1", "article_id2", "source1", "source2", "distance",
                      same.alias("same_source"))


NEAR_DUPLICATE_VECTORS_SQL = f"""
WITH v AS (SELECT DISTINCT vec_id, article_id, role, vector FROM article_vectors
           WHERE vector IS NOT NULL AND len(vector) = {DIM} AND len(list_filter(vector, lambda x: x IS NULL OR isnan(x))) = 0
             AND role = 'item'),
d AS (SELECT a.vec_id AS vec_id1, b.vec_id AS vec_id2, a.article_id AS article_id1, b.article_id AS article_id2,
             list_sum(list_transform(list_zip(a.vector, b.vector), lambda p: (p[1]::DOUBLE - p[2]::DOUBLE) * (p[1]::DOUBLE - p[2]::DOUBLE))) AS distance
      FROM v a JOIN v b ON a.vec_id < b.vec_id)
SELECT d.vec_id1, d.vec_id2, d.article_id1, d.article_id2, s1.source AS source1, s2.source AS source2, d.distance,
       coalesce(s1.source = s2.source, false) AS same_source
FROM d LEFT JOIN articles s1 ON s1.article_id = d.article_id1 LEFT JOIN articles s2 ON s2.article_id = d.article_id2
WHERE d.distance < {NEAR_SQ}
"""
