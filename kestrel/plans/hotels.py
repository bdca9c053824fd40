"""Hotel description jobs: ingest with copy flags, cleaning, word and trigram counts, hashed terms, similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import reports, text, windows
from kestrel.sources.tables import bounded_broadcast, read_table, save_table


def _trimmed(c: str = "description"):
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def smallest_other_id(df: DataFrame, id_col: str, key: str, name: str) -> DataFrame:
    """Adds the smallest *other* id sharing ``key`` (null when none) with two hash aggregates.

    No group is ever collected: the smallest id per key, then the smallest id
    that differs from it, are both plain ``min`` aggregates.
    """
    first = df.groupBy(key).agg(F.min(id_col).alias("__m1"))
    tagged = df.join(first, key)
    second = (tagged.where(F.col(id_col) != F.col("__m1")).groupBy(key).agg(F.min(id_col).alias("__m2")))
    out = tagged.join(second, key, "left")
    other = F.when(F.col(id_col) == F.col("__m1"), F.col("__m2")).otherwise(F.col("__m1"))
    return out.withColumn(name, other).drop("__m1", "__m2")


def hotels_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Hotels with a non-blank description (trimmed), each flagged with the smallest other hotel of equal text."""
    h = read_table(spark, tables, "hotels")
    kept = h.select("hotel_id", "name", "address", _trimmed().alias("description")).where(
        F.col("description").isNotNull() & (F.col("description") != ""))
    out = smallest_other_id(kept, "hotel_id", "description", "dup_of")
    return save_table(out.select("hotel_id", "name", "address", "description", "dup_of"), "hotels_clean")


_SQL_TRIM = "regexp_replace(description, '^\\s+|\\s+$', '', 'g')"

HOTELS_INGEST_SQL = f"""
WITH k AS (SELECT hotel_id, name, address, {_SQL_TRIM} AS description FROM hotels
           WHERE description IS NOT NULL AND {_SQL_TRIM} <> '')
SELECT a.hotel_id, a.name, a.address, a.description,
       (SELECT min(b.hotel_id) FROM k b WHERE b.description = a.description AND b.hotel_id <> a.hotel_id) AS dup_of
FROM k a
"""


def description_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each token of the descriptions split on single spaces (case and empty tokens kept)."""
    return reports.word_count(read_table(spark, tables, "hotels").select("description"), "description", " ")


DESCRIPTION_WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(description, ' ')) AS word FROM hotels
WHERE description IS NOT NULL) GROUP BY word
"""


def cleaned_descriptions(spark: SparkSession, tables: str, described_only: bool = False) -> DataFrame:
    """``hotel_id, clean_text`` for every hotel (only those with a description when ``described_only``).

    Filtering on the raw description, not on the cleaned text, keeps Spark from
    running the cleaning expressions once for the filter and again for the output.
    """
    h = read_table(spark, tables, "hotels")
    if described_only:
        h = h.where(F.col("description").isNotNull())
    return h.select("hotel_id", text.clean_text("description", text.HOTEL_STOP_WORDS).alias("clean_text"))


def hotel_description_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Each description lower-cased, stripped of symbols and stop words, single-spaced."""
    return cleaned_descriptions(spark, tables)


_STOPS_SQL = "[" + ", ".join(f"'{w}'" for w in text.HOTEL_STOP_WORDS) + "]"

HOTEL_DESCRIPTION_CLEAN_SQL = f"""
SELECT hotel_id,
  CASE WHEN description IS NULL THEN NULL ELSE
    array_to_string(list_filter(string_split(trim(regexp_replace(regexp_replace(lower(description),
        '[/(){{}}\\[\\]|@,;]', ' ', 'g'), '[^0-9a-z #+_]', '', 'g')), ' '),
      lambda w: w <> '' AND NOT list_contains({_STOPS_SQL}, w)), ' ') END AS clean_text
FROM hotels
"""


def hotel_top_trigrams(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 most frequent three-word sequences of the cleaned descriptions (ties by trigram)."""
    clean = cleaned_descriptions(spark, tables, described_only=True)
    # Tokens get their own column first: the n-gram lambda reads it once per position.
    tokens = clean.select(F.split("clean_text", " ", -1).alias("tokens"))
    grams = tokens.select(F.explode(text.ngrams("tokens", 3)).alias("trigram"))
    counts = grams.groupBy("trigram").agg(F.count(F.lit(1)).alias("count"))
    top = windows.top_k(counts, [F.col("count").desc(), F.col("trigram").asc()], 20)
    return top.select("rank", "trigram", "count")


def hashed_term_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of each description in 262,144 MurmurHash3 buckets."""
    h = read_table(spark, tables, "hotels").where(F.col("description").isNotNull())
    docs = h.select("hotel_id", text.whitespace_tokens("description").alias("tokens"))
    return text.hashed_term_counts(docs, "hotel_id", "tokens", 262144)


def hotel_similarity_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """All hotel pairs with description cosine of at least 0.5 (plain TF-IDF over whitespace tokens)."""
    h = read_table(spark, tables, "hotels").where(F.col("description").isNotNull())
    tokens = text.remove_stop_words(text.whitespace_tokens("description"), text.HOTEL_STOP_WORDS)
    counts = text.term_counts(h, "hotel_id", tokens)
    n = h.agg(F.count(F.lit(1)).alias("n"))
    # The weights feed three joins; storing them once cuts the lineage and avoids recomputing them.
    weights = save_table(text.tfidf(counts, "hotel_id", n, idf="plain"), "hotel_plain_weights")
    pairs = text.cosine_pairs_at_least(weights, "hotel_id", 0.5)
    names = bounded_broadcast(h.select("hotel_id", "name"), 5_000_000)
    n1 = names.select(F.col("hotel_id").alias("id1"), F.col("name").alias("name1"))
    n2 = names.select(F.col("hotel_id").alias("id2"), F.col("name").alias("name2"))
    return pairs.join(n1, "id1").join(n2, "id2").select("id1", "id2", "name1", "name2", "score")


def description_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Unit TF-IDF (+1 IDF) weights of 1- to 3-grams of cleaned descriptions, terms in at least 1% of hotels."""
    clean = cleaned_descriptions(spark, tables, described_only=True)
    # Tokens get their own column first: the n-gram lambdas read it once per position.
    tokens = clean.select("hotel_id", F.filter(F.split("clean_text", " ", -1), lambda w: w != "").alias("tokens"))
    counts = text.term_counts(tokens, "hotel_id", text.ngram_range("tokens", 1, 3))
    n = clean.agg(F.count(F.lit(1)).alias("n"))
    return text.tfidf(counts, "hotel_id", n, idf="plus_one", min_df_share=0.01)


def hotel_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """For every hotel, the ten most similar other hotels by description, with names; the table is written."""
    weights = description_weights(spark, tables)
    top = text.cosine_top_k_blocked(weights, "hotel_id", 10)
    names = bounded_broadcast(read_table(spark, tables, "hotels").select(
        F.col("hotel_id").alias("other_id"), F.col("name").alias("other_name")), 5_000_000)
    out = top.join(names, "other_id", "left").select("hotel_id", "rank", "other_id", "other_name", "score")
    return save_table(out.repartition("hotel_id"), "hotel_recommendations")


_CLEAN_CTE = "clean AS (" + HOTEL_DESCRIPTION_CLEAN_SQL.strip() + ")"

HOTEL_TOP_TRIGRAMS_SQL = "WITH " + _CLEAN_CTE + """,
t AS (SELECT string_split(clean_text, ' ') AS w FROM clean WHERE clean_text IS NOT NULL),
g AS (SELECT unnest(list_transform(range(0, greatest(len(w) - 2, 0)), lambda i: array_to_string(w[i + 1:i + 3], ' '))) AS trigram FROM t),
c AS (SELECT trigram, count(*) AS count FROM g GROUP BY trigram)
SELECT CAST(row_number() OVER (ORDER BY count DESC, trigram) AS INTEGER) AS rank, trigram, count FROM c
QUALIFY rank <= 20
"""

HOTEL_SIMILARITY_PAIRS_SQL = """
WITH h AS (SELECT hotel_id, name, description FROM hotels WHERE description IS NOT NULL),
n AS (SELECT count(*) AS n FROM h),
tok AS (SELECT hotel_id, unnest(regexp_split_to_array(lower(description), '\\s')) AS term FROM h),
c AS (SELECT hotel_id, term, count(*) AS cnt FROM tok WHERE NOT list_contains(""" + _STOPS_SQL + """, term) GROUP BY hotel_id, term),
d AS (SELECT term, count(*) AS df FROM c GROUP BY term),
w AS (SELECT c.hotel_id, c.term, c.cnt * ln((n.n + 1.0) / (d.df + 1.0)) AS raw FROM c JOIN d USING (term), n),
u AS (SELECT hotel_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY hotel_id)) AS weight FROM w),
uu AS (SELECT * FROM u WHERE weight <> 0 AND NOT isnan(weight)),
p AS (SELECT a.hotel_id AS id1, b.hotel_id AS id2, sum(a.weight * b.weight) AS score
      FROM uu a JOIN uu b ON a.term = b.term AND a.hotel_id < b.hotel_id GROUP BY 1, 2)
SELECT p.id1, p.id2, h1.name AS name1, h2.name AS name2, p.score FROM p
JOIN h h1 ON h1.hotel_id = p.id1 JOIN h h2 ON h2.hotel_id = p.id2 WHERE p.score >= 0.5 - 1e-12
"""

HOTEL_RECOMMENDATIONS_SQL = "WITH " + _CLEAN_CTE + """,
t AS (SELECT hotel_id, list_filter(string_split(clean_text, ' '), lambda x: x <> '') AS w FROM clean WHERE clean_text IS NOT NULL),
n AS (SELECT count(*) AS n FROM t),
g AS (SELECT hotel_id, unnest(list_concat(
        list_transform(range(0, greatest(len(w), 0)), lambda i: array_to_string(w[i + 1:i + 1], ' ')),
        list_transform(range(0, greatest(len(w) - 1, 0)), lambda i: array_to_string(w[i + 1:i + 2], ' ')),
        list_transform(range(0, greatest(len(w) - 2, 0)), lambda i: array_to_string(w[i + 1:i + 3], ' ')))) AS term FROM t),
c AS (SELECT hotel_id, term, count(*) AS cnt FROM g GROUP BY hotel_id, term),
d AS (SELECT term, count(*) AS df FROM c GROUP BY term),
w AS (SELECT c.hotel_id, c.term, c.cnt * (ln((n.n + 1.0) / (d.df + 1.0)) + 1) AS raw FROM c JOIN d USING (term), n
      WHERE d.df >= 0.01 * n.n),
u AS (SELECT hotel_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY hotel_id)) AS weight FROM w),
p AS (SELECT a.hotel_id, b.hotel_id AS other_id, sum(a.weight * b.weight) AS score
      FROM u a JOIN u b ON a.term = b.term AND a.hotel_id <> b.hotel_id GROUP BY 1, 2 HAVING sum(a.weight * b.weight) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY round(score, 9) DESC, other_id) AS rank FROM p)
SELECT r.hotel_id, CAST(r.rank AS INTEGER) AS rank, r.other_id, h.name AS other_name, r.score
FROM r LEFT JOIN hotels h ON h.hotel_id = r.other_id WHERE r.rank <= 10
"""
