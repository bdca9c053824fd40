"""Joins documents whose sets of word n-grams have a high Jaccard similarity.

Sets are ordered by one global order of n-gram hashes. The join is a walk over a
prefix tree of such ordered sets: overlaps counted along a shared prefix hold for
every set below it, and a subtree is left as soon as the n-grams missed so far
exceed what the remaining lengths allow.

To spread that over a cluster without losing a link:

1. Equal sets become one node.
2. The order of hashes is cut into segments, more of them than the n-grams in
   which two sets of the threshold can differ. Such sets are then equal in at
   least one whole segment, so each set is entered under the hashes of its
   segments. Sets that share an entry are candidates; chance hardly makes any,
   as a segment holds several n-grams.
3. Connected candidates form a group. Its members are stored in prefix trees of
   bounded blocks and looked up in them.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.bitmaps import in_bitmap, key_bitmap
from kestrel.llm.components import connected_components
from kestrel.llm.words import SPACED_WORDS, mix, shingle_hashes, text_slices, word_hashes
from kestrel.sources.tables import read_table, save_table

BLOCK = 2000  # sets in one prefix tree
ENTRY_BUCKETS_PER_ROW = 1 / 2000
FREQUENT = 2 ** -18  # share of all n-grams from which on one counts as frequent
COUNTED_AT_ONCE = 2_000_000
_RUN = 16  # n-grams compared before the bound is checked again
_ENTRIES = np.dtype([("key", "<u8"), ("node", "<i8")])


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The ordered distinct ``size``-word shingles of each text; a shorter text is one shingle, no words give none."""
    hashes, bounds = word_hashes(texts, SPACED_WORDS)
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield np.unique(shingle_hashes(hashes[a:b], min(size, max(1, b - a))))


def set_digest(shingles: np.ndarray) -> int:
    """A signed 64-bit digest of an ordered set."""
    total = mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def frequent_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """The ordered hashes of n-grams that make up about ``FREQUENT`` of all or more, so 1 / FREQUENT at most.

    Each task counts a few million n-grams at a time and passes on those that reach
    the share there. An n-gram close to the limit may be missed. That is harmless:
    the table only says which segments tell texts apart well.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64)]
        for batch in batches:
            for _, texts in text_slices(batch["text"]):
                held.append(shingle_hashes(word_hashes(texts, SPACED_WORDS)[0], size))  # runs across texts do no harm
                if sum(map(len, held)) >= COUNTED_AT_ONCE:
                    yield counted(np.concatenate(held))
                    held = held[:1]
        yield counted(np.concatenate(held))

    def counted(shingles: np.ndarray) -> pa.RecordBatch:
        found, n = np.unique(shingles, return_counts=True)
        often = n >= max(2, len(shingles) * FREQUENT)
        keys = pa.array([None, *found[often].view(np.int64).tolist()], pa.int64())
        return pa.RecordBatch.from_arrays([keys, pa.array(np.append(len(shingles), n[often]))], ["shingle", "n"])

    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counts = save_table(counts, "shingle-counts")
    total = counts.where("shingle is null").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = counts.where(F.col("shingle").isNotNull() & (F.col("n") >= total * FREQUENT)).select("shingle").toArrow()
    return np.sort(frequent["shingle"].to_numpy().view(np.uint64))


@lru_cache
def _bands() -> list[int]:
    """The smallest set size of every size band; each band is half as wide again as the one before."""
    starts = [1]
    while starts[-1] < 2 ** 40:
        starts.append(max(starts[-1] + 1, starts[-1] * 3 // 2))
    return starts


@lru_cache(maxsize=256)
def _segments(band: int, percent: int) -> tuple[int, np.ndarray]:
    """The largest size in a band, and where its segments of the hash order begin (but for the first)."""
    largest = _bands()[band + 1] - 1
    n = (2 * largest * (100 - percent) // (100 + percent) + 1) * 3 // 2 + 1
    return largest, np.arange(1, n, dtype=np.uint64) * np.uint64(2 ** 64 // n)


def set_entries(shingles: np.ndarray, percent: int, frequent: np.ndarray) -> np.ndarray:
    """Keys under which an ordered set is entered, for partners with a similarity of at least ``percent`` / 100.

    A pair meets in the size band of its larger set. Sets of n and k n-grams differ
    in d = (n + k) (100 - p) / (100 + p) n-grams at most, so of s segments they have
    s - d in common. Each set may therefore leave out s - d - 1 segments if both go
    by the same order: those with the fewest n-grams that are not frequent go first.
    """
    n = len(shingles)
    if n * (100 - percent) < percent:
        return np.zeros(0, np.uint64)  # any difference is too much: only equal sets can be partners
    rare = np.ones(n, bool)
    if len(frequent):
        rare = frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] != shingles
    n_rare = np.append(0, np.cumsum(rare))
    sums = np.append(np.uint64(0), np.cumsum(mix(shingles), dtype=np.uint64))
    keys, band, most = [], bisect_right(_bands(), n) - 1, n * 100 // percent
    while _bands()[band] <= max(n, most):
        largest, starts = _segments(band, percent)
        ends = np.concatenate([[0], np.searchsorted(shingles, starts), [n]])
        number = np.arange(len(ends) - 1, dtype=np.uint64) + np.uint64(band << 40)
        key = mix(sums[ends[1:]] - sums[ends[:-1]] + mix(number))
        strength = np.minimum(n_rare[ends[1:]] - n_rare[ends[:-1]], 15) * 16 + np.minimum(np.diff(ends), 15)
        order = (strength.astype(np.uint64) << np.uint64(56)) | (key >> np.uint64(8))
        needed = (n + min(most, largest)) * (100 - percent) // (100 + percent) + 1
        keys.append(key[np.argpartition(order, len(key) - needed)[len(key) - needed:]])
        band += 1
    return np.concatenate(keys)


def _link_runs(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links the nodes under each key to the first of them; returns these links and one entry for each key."""
    entries = entries[np.lexsort((entries["node"], entries["key"]))]
    first = np.ones(len(entries), bool)
    first[1:] = entries["key"][1:] != entries["key"][:-1]
    heads = entries[first]
    links = np.stack([heads["node"][np.cumsum(first) - 1][~first], entries["node"][~first]], axis=1)
    links = links[links[:, 0] != links[:, 1]]
    links = links[np.lexsort(links.T)]
    new = np.ones(len(links), bool)
    new[1:] = (links[1:] != links[:-1]).any(axis=1)
    return links[new], heads


def _scan(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One pass over the texts: a row per document, candidate links, and entries to be compared across tasks."""
    n_buckets = max(16, int(docs.count() * ENTRY_BUCKETS_PER_ROW))
    frequent = frequent_shingles(docs, size)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = []
            for first, texts in text_slices(batch["text"]):
                counts, nodes = [], []
                for shingles in shingle_sets(texts, size):
                    counts.append(len(shingles))
                    nodes.append(set_digest(shingles) if len(shingles) else None)
                    keys = set_entries(shingles, percent, frequent)
                    own = np.empty(len(keys), _ENTRIES)
                    own["key"], own["node"] = keys, nodes[-1] or 0
                    entries.append(own)
                yield rows(batch["doc_id"].slice(first, len(texts)), n_shingles=counts, node=nodes)
            links, heads = _link_runs(np.concatenate(entries))
            yield rows(pa.nulls(len(links), batch["doc_id"].type), a=links[:, 0], b=links[:, 1])
            bucket = (heads["key"] >> np.uint64(32)).astype(np.int64) * n_buckets >> 32  # rises with the key
            used, starts = np.unique(bucket, return_index=True)
            packed = [part.tobytes() for part in np.split(heads, starts[1:])] if len(used) else []
            yield rows(pa.nulls(len(used), batch["doc_id"].type), bucket=used, entries=packed)

    kinds = {"n_shingles": pa.int64(), "node": pa.int64(), "a": pa.int64(), "b": pa.int64(), "bucket": pa.int64(),
             "entries": pa.binary()}

    def rows(ids: pa.Array, **given) -> pa.RecordBatch:
        columns = [pa.array(given[k], t) if k in given else pa.nulls(len(ids), t) for k, t in kinds.items()]
        return pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", *kinds])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"doc_id {id_type}, n_shingles long, node long, a long, b long, bucket long, entries binary")


def _candidates(scanned: DataFrame) -> DataFrame:
    """``a, b``: distinct candidate links within and across tasks."""
    def across(table: pa.Table) -> pa.Table:
        links, _ = _link_runs(np.frombuffer(b"".join(table["entries"].to_pylist()), _ENTRIES))
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    shared = (scanned.where("bucket is not null").select("bucket", "entries")
              .groupBy("bucket").applyInArrow(across, "a long, b long"))
    return scanned.where("a is not null").select("a", "b").union(shared).distinct()


def _sets_of(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``wanted(node, doc_id, ...)`` with the ordered shingles of each node as ``shingles``, read from that document."""
    bitmap = key_bitmap(wanted.select(F.xxhash64("doc_id").alias("key")), "key")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            batch = batch.filter(pa.array(in_bitmap(bitmap, keys)))
            for _, texts in text_slices(batch["text"]):
                sets = {set_digest(s): s.view(np.int64) for s in shingle_sets(texts, size)}
                yield pa.RecordBatch.from_arrays([pa.array(sets, pa.int64()), pa.array(sets.values(), pa.list_(pa.int64()))],
                                                 ["node", "shingles"])

    sets = docs.select("text", F.xxhash64("doc_id").alias("key")).mapInArrow(collect, "node long, shingles array<long>")
    return wanted.join(sets, "node")


class PrefixTree:
    """Ordered sets stored by their shared prefixes, for searches by Jaccard similarity.

    Level t has a node for every distinct run of a set's first (t + 1) * _RUN n-grams.
    A search goes down level by level with all nodes that are still possible.
    """

    def __init__(self, sets: list[np.ndarray], n_grams: int, percent: int):
        """``sets`` hold n-gram numbers below ``n_grams``, ordered and without repeats."""
        self.percent, self.absent = percent, n_grams
        self.order = np.array(sorted(range(len(sets)), key=lambda i: sets[i].tolist()), np.int64)
        lengths = np.array([len(sets[i]) for i in self.order], np.int64)
        flat = np.concatenate([*(sets[i] for i in self.order), np.full(_RUN, n_grams)])
        starts = np.cumsum(lengths) - lengths
        self.levels: list[tuple[np.ndarray, ...]] = []
        rows, node_of, depth = np.arange(len(sets)), np.zeros(len(sets), np.int64), 0
        while len(rows):
            left = lengths[rows] - depth
            run = np.where(np.arange(_RUN) < left[:, None], flat[starts[rows, None] + depth + np.arange(_RUN)
                                                                 * (np.arange(_RUN) < left[:, None])], self.absent)
            new = np.ones(len(rows), bool)
            new[1:] = (run[1:] != run[:-1]).any(axis=1) | (node_of[1:] != node_of[:-1])
            parent, node_of = node_of[new], np.cumsum(new) - 1
            first = np.flatnonzero(new)
            depth += _RUN
            ends = lengths[rows] <= depth
            self.levels.append((run[new], parent, np.minimum(depth, np.maximum.reduceat(lengths[rows], first)),
                                np.maximum.reduceat(lengths[rows], first), node_of[ends], rows[ends], lengths[rows[ends]]))
            rows, node_of = rows[~ends], node_of[~ends]

    def search(self, probe: np.ndarray) -> np.ndarray:
        """Numbers of the sets whose similarity to ``probe`` is at least the tree's."""
        own, p = len(probe), self.percent
        present = np.zeros(self.absent + 1, bool)
        present[probe] = True
        found, overlap, alive = [], np.zeros(1, np.int64), np.ones(1, bool)
        for runs, parent, depth, longest, end_node, end_row, end_length in self.levels:
            below = np.flatnonzero(alive[parent])
            if not len(below):
                break
            shared = np.full(len(runs), -1, np.int64)
            shared[below] = overlap[parent[below]] + present[runs[below]].sum(axis=1)
            at_end = shared[end_node]
            found.append(end_row[(at_end >= 0) & (100 * at_end >= p * (end_length + own - at_end))])
            # A set of b n-grams may lack (b - p/100 * own) / (1 + p/100) of the probe's at most.
            alive = (shared >= 0) & ((depth - shared) * (100 + p) <= 100 * longest - p * own)
            alive &= 100 * (shared + np.minimum(longest - depth, own - shared)) >= p * own
            overlap = shared
        return self.order[np.concatenate(found)] if found else np.zeros(0, np.int64)


def _block_links(table: pa.Table, percent: int) -> pa.Table:
    """Links found by looking the probes of a block up in the prefix tree of its stored sets, as few as connect them."""
    nodes, label, stored, probing = (table[c].to_numpy() for c in ("node", "label", "stored", "probing"))
    lists = table["shingles"].combine_chunks()
    grams, inverse, n = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    rank = np.empty(len(grams), np.int64)
    rank[np.lexsort((grams, -n))] = np.arange(len(grams))  # common n-grams first: long shared prefixes
    sets = [np.sort(s) for s in np.split(rank[inverse], np.cumsum(lists.value_lengths().to_numpy())[:-1])]
    stored = np.flatnonzero(stored)
    tree = PrefixTree([sets[i] for i in stored], len(grams), percent)
    label = label.copy()  # equal labels: known to be connected
    links = []
    for i in np.flatnonzero(probing):
        similar = stored[tree.search(sets[i])]
        for other, k in zip(*np.unique(label[similar], return_index=True)):
            if other != label[i]:
                links.append((nodes[i], nodes[similar[k]]))
                label[label == other] = label[i]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Links that connect ``members(group, node, shingles)`` of a group exactly as all links of the threshold would.

    A group of up to BLOCK sets is one prefix tree. In a larger one, every block has
    its own tree, in which its members and the group's first set are looked up. What
    this does not connect with the first set is then looked up in all blocks.
    """
    def search(placed: DataFrame) -> DataFrame:
        wanted = placed.select("group", "block", "part", "node", "label", "stored", "probing", "shingles")
        return wanted.groupBy("group", "block", "part").applyInArrow(lambda t: _block_links(t, percent), "a long, b long")

    up_to = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    sizes = save_table(members.groupBy("group").agg(F.ceil(F.count("node") / BLOCK).alias("n_blocks"), F.min("node").alias("first")),
                       "group-sizes")
    blocks = F.when(F.col("node") == F.col("first"), up_to("n_blocks")).otherwise(F.array(own("n_blocks")))
    placed = members.join(sizes, "group").select("*", F.explode(blocks).alias("block"), F.lit(0).alias("part"), F.lit(True).alias("probing"))
    near = save_table(search(placed.select("*", F.col("node").alias("label"), F.lit(True).alias("stored"))), "block-links")
    large = sizes.where("n_blocks > 1")
    if large.isEmpty():
        return near

    labels = connected_components(near).withColumnRenamed("component", "label")
    split = members.join(large, "group").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    firsts = split.where("node = first").select("group", F.col("label").alias("first_label"))
    split = save_table(split.join(firsts, "group").withColumn("far", F.col("label") != F.col("first_label")), "split-groups")
    far = split.where("far").groupBy("group").agg(F.ceil(F.count("node") / BLOCK).alias("n_parts"))
    split = split.join(far, "group")
    stored = split.select("*", own("n_blocks").alias("block"), F.explode(up_to("n_parts")).alias("part"),
                          F.lit(True).alias("stored"), F.lit(False).alias("probing"))
    probes = split.where("far").select("*", F.explode(up_to("n_blocks")).alias("block"), own("n_parts").alias("part"),
                                       F.lit(False).alias("stored"), F.lit(True).alias("probing"))
    return near.union(search(stored.unionByName(probes)))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text, ...)``.

    Documents are linked when their sets of ``size``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more; ``component_id`` is the smallest
    doc_id reachable by links. Words lie between white space, with A-Z in lower
    case. A text with fewer words is one shingle; null, empty and blank texts have
    none and are linked with nothing. Shingles are compared by 64-bit hashes.
    Repeated rows are linked as equal documents are. Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    scanned = save_table(_scan(docs, size, percent), "shingle-scan")
    rows = scanned.where("n_shingles is not null").select("doc_id", "n_shingles", "node")
    first = save_table(rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "sets")
    groups = connected_components(_candidates(scanned)).withColumnRenamed("component", "group")
    members = save_table(_sets_of(docs, save_table(groups.join(first, "node"), "members"), size), "member-sets")
    found = connected_components(_links(members.select("group", "node", "shingles"), percent))
    named = first.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(lowest, "component").select("node", "component_id")
    return rows.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by three-word shingle sets that are at least 90% alike."""
    return similar_documents(read_table(spark, tables_dir, "documents"), size=3, percent=90)
