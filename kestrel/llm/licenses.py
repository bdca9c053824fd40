"""Finds each file's licence from notices in its text, or else from the nearest directory above it.

Stretches of a text, across its line breaks, are compared with notices and headers of
the same length by the cosine of their TF-IDF vectors, and whole texts with full licences.
The terms that tell licences apart, such as names and versions, must agree. Files without
a notice take the licence of the closest ancestor directory that has a licence file.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.license_notices import NOTICES, full_texts
from kestrel.sources.tables import save_table

LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.\-_].*)?$"
# Every notice has one of these.
HINT = r"(?i)licen[cs]|permission|redistribut|unencumbered"
SPDX = r"SPDX-License-Identifier:[ \t]*(\(?[A-Za-z0-9][A-Za-z0-9.+-]*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(?[A-Za-z0-9][A-Za-z0-9.+-]*\)?)*)"

# Other spellings of the same term: "GPLv2", "GPL 2.0" and "GPL, version 2" become "gpl 2".
SPELLINGS = [(r"\bversion\b|v\.? ?(?=[0-9])", " "), (r"(?<=[0-9])\.0(?![0-9]|\.[0-9])", ""), (r"\blicen[cs](?:e[ds]?|ing)\b", "license"),
             (r"share[ -]alike", "sharealike"), (r"non[ -]commercial", "noncommercial"), (r"\bno[ -]?deriv[a-z]*", "noderivatives"),
             (r"(?<=[a-z])(?=[0-9])", " ")]
BETWEEN = r"[^a-z0-9.]+|\.(?![0-9])|(?<![0-9])\."
# Terms of a notice that a text must have, as all its numbers, and those that it must not have unless the notice does.
VARIANTS = set("sa nc nd sharealike noncommercial noderivatives lesser affero endorse".split())
NAMES = VARIANTS | set("""license permission redistribution unencumbered apache mit bsd gnu gpl lgpl agpl gfdl mozilla mpl eclipse epl
    boost isc zlib artistic creative creativecommons cc by attribution simplified""".split())
TITLE_TERMS, HEAD_TERMS = 6, 40  # a full licence names itself in its first terms; a file may say more before them
CHUNK = 512


def _terms(text: str) -> list[str]:
    text = text.lower()
    for spelling, usual in SPELLINGS:
        text = re.sub(spelling, usual, text)
    return [t for t in re.split(BETWEEN, text) if t]


def _column_terms(text: Column) -> Column:
    text = F.lower(text)
    for spelling, usual in SPELLINGS:
        text = F.regexp_replace(text, spelling, usual)
    return F.filter(F.split(text, BETWEEN), lambda t: t != "")


def _templates(spark: SparkSession, threshold: float, notices: dict[str, list[str]], texts: dict[str, str]) -> tuple[DataFrame, int]:
    """One row per place of a notice's rarest telling term, by which it is laid on a text, and the longest notice's length.

    Full texts have an empty ``anchor``. ``fewest`` is how many terms a text must share to reach the threshold.
    """
    known = [(name, _terms(t), False) for name, group in notices.items() for t in group]
    known += [(name, _terms(t), True) for name, t in texts.items()]
    frequency = Counter(t for _, terms, _ in known for t in set(terms))
    rows = {}
    for name, terms, full in known:
        weights = {t: (1 + math.log((1 + len(known)) / (1 + frequency[t]))) ** 2 for t in terms}
        total, left, fewest = sum(weights.values()), threshold ** 2 - 1e-9, 0
        for w in sorted(weights.values(), reverse=True):
            if left <= 0:
                break
            left, fewest = left - w / total, fewest + 1
        said = set(terms[:TITLE_TERMS] if full else terms)
        needed = sorted(t for t in said if t in NAMES or t[0].isdigit())
        anchor = "" if full else min(needed, key=lambda t: (t[0].isdigit(), frequency[t], t))
        for at in [0] if full else [i for i, t in enumerate(terms) if t == anchor]:
            rows.setdefault((anchor, at, *terms), (name, anchor, at, 1_000_000 if full else len(terms), HEAD_TERMS if full else len(terms),
                                                   list(weights), weights, total, fewest, needed, sorted(VARIANTS - said)))
    columns = ("license string, anchor string, at int, length int, head int, terms array<string>, weights map<string,double>, "
               "total double, fewest int, needed array<string>, barred array<string>")
    return spark.createDataFrame(list(rows.values()), columns), max(len(t) for _, t, full in known if not full)


def declared_licenses(files: DataFrame, threshold: float = 0.75, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """``repo, path, text_key, license, score`` for each file whose text declares a licence; ``text_key`` is the text's hash.

    An SPDX line counts first, without "only" or "or later"; then the notice that
    shares most terms with the text, less those that only one of them has.
    """
    templates, longest = _templates(files.sparkSession, threshold, notices, full_texts())
    anchors = [r[0] for r in templates.select("anchor").distinct().collect() if r[0]]
    keys = ["repo", "path", "text_key"]
    texts = files.where(F.col("text").rlike(HINT)).select("repo", "path", F.xxhash64("text").alias("text_key"), "text")

    # The whole text, and overlapping chunks of it, so that rows stay small however long a text is.
    def pieces(terms: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(0), F.size(terms), F.lit(CHUNK)), lambda n: F.struct(
            F.lit(False).alias("whole"), F.slice(terms, n + 1, F.lit(CHUNK + longest)).alias("terms")))
        return F.concat(F.array(F.struct(F.lit(True).alias("whole"), F.array_distinct(terms).alias("terms"))), chunks)

    split = texts.select(*keys, F.explode(F.array(_column_terms(F.col("text")))).alias("terms"))
    parts = split.select(*keys, F.explode(pieces(F.col("terms"))).alias("p")).select(*keys, "p.whole", "p.terms")
    places = F.when(F.col("whole"), F.array(F.struct(F.lit(0).alias("i"), F.lit("").alias("anchor")))).otherwise(F.filter(
        F.transform("terms", lambda t, i: F.struct(i.alias("i"), t.alias("anchor"))), lambda x: x["anchor"].isin(anchors)))
    laid = (parts.select(*keys, F.col("terms").alias("all"), F.explode(places).alias("x"))
            .join(F.broadcast(templates.withColumnRenamed("anchor", "x_anchor")), F.col("x.anchor") == F.col("x_anchor")))
    window = F.slice("all", F.greatest(F.col("x.i") - F.col("at"), F.lit(0)) + 1, F.col("length"))
    head = F.slice(window, F.lit(1), F.col("head"))
    laid = (laid.where((F.size(F.array_except("needed", head)) == 0) & ~F.arrays_overlap("barred", head))
            .select(*keys, "license", "weights", "total", "fewest", F.size("terms").alias("n"),
                    F.size(F.array_distinct(window)).alias("n_text"), F.array_intersect(window, "terms").alias("shared")))
    # A term that the notice lacks weighs as much as the notice's terms do on average.
    alike = F.aggregate("shared", F.lit(0.0), lambda a, t: a + F.col("weights")[t])
    found = laid.where(F.size("shared") >= F.col("fewest")).withColumn("alike", alike)
    found = found.select(*keys, "license", (3 * F.size("shared") - F.col("n") - F.col("n_text")).alias("rank"), (F.col("alike") / F.sqrt(
        F.col("total") * (F.col("alike") + (F.col("n_text") - F.size("shared")) * F.col("total") / F.col("n")))).alias("score"))
    spdx = F.regexp_replace(F.regexp_extract("text", SPDX, 1), r"-only\b|-or-later\b|\+", "")
    tagged = texts.where(F.col("text").contains("SPDX-License-Identifier:")).select(
        *keys, spdx.alias("license"), F.lit(1_000_000).alias("rank"), F.lit(1.0).alias("score")).where("license != ''")
    best = F.max(F.struct("rank", "score", "license")).alias("m")
    return (found.where(F.col("score") >= threshold).unionByName(tagged).groupBy(*keys).agg(best)
            .select(*keys, "m.license", F.least("m.score", F.lit(1.0)).alias("score")))


def file_licenses(files: DataFrame, threshold: float = 0.75, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """``repo, path, license, score, found_in`` for every row of ``files(repo, path, text)``.

    ``found_in`` is the path of the file that declares the licence: the file itself
    or a licence file in its nearest ancestor directory that has one with a known
    licence (the best match there, then the first path). A file without either has
    nulls; so do null texts outside such directories. A file with a null repo or path
    has only the licence that its own text declares. Paths use ``/``.
    """
    declared = save_table(declared_licenses(files, threshold, notices), "declared-licenses")
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    best = F.min(F.struct((-F.col("score")).alias("order"), "path", "license", "score"))
    folders = (declared.where(F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE))
               .groupBy("repo", folder.alias("folder")).agg(best.alias("b")).select("repo", "folder", "b.path", "b.license", "b.score"))

    # Null-safe, as a text declares its licence whether or not its repo and path are known.
    found = declared.select(*[F.col(c).alias(f"found_{c}") for c in ("repo", "path", "text_key")], "license", "score")
    own = files.select("repo", "path", F.xxhash64("text").alias("text_key"))
    own = own.join(found, F.col("repo").eqNullSafe(F.col("found_repo")) & F.col("path").eqNullSafe(F.col("found_path"))
                   & (F.col("text_key") == F.col("found_text_key")), "left").select("repo", "path", "license", "score")
    steps = F.split("from", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    bare = own.where("license is null").select("repo", folder.alias("from")).distinct()
    nearest = (bare.select("repo", "from", F.explode(F.array_distinct(above)).alias("folder"))
               .join(folders, ["repo", "folder"]).groupBy("repo", "from")
               .agg(F.max_by(F.struct("path", "license", "score"), F.length("folder")).alias("up")))
    return own.withColumn("from", folder).join(nearest, ["repo", "from"], "left").select(
        "repo", "path", F.coalesce("license", "up.license").alias("license"), F.coalesce("score", "up.score").alias("score"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("up.path")).alias("found_in"))
