"""Small made-up tables for the tests of the corpus operators."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

# Columns that clash with names which operators use inside.
EXTRA = "node string, key double, score string, component_id string, n_words string"
ODD_TEXTS = [None, "", " \n\t ", "one", "ONE", "a b c", "naïve café — ünï", "x" * 3000, "it's 2,048 <|endoftext|> tokens!"]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """``doc_id, text`` and clashing extra columns; ids count from 0."""
    rows = [(i, t, "x", 1.5, None, "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {EXTRA}").repartition(3)


def smallest_reachable(ids: list[int], links: set[tuple[int, int]]) -> dict[int, int]:
    """For every id, the smallest one that links lead to."""
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def similar_pairs(sets: dict[int, set], percent: int) -> set[tuple[int, int]]:
    """All pairs of sets with a Jaccard similarity of at least ``percent`` / 100, by comparing every two."""
    return {(a, b) for a, b in combinations(sorted(k for k, s in sets.items() if s), 2)
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])}
