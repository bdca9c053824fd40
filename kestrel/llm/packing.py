"""Packs tokenized documents into fixed-length training sequences.

Each task packs its documents as they come, with a fixed number of open windows:
a piece goes where it leaves the smallest gap, and when it fits nowhere the
fullest window is topped up with its first tokens and closed. What remains open
at the end of a task is joined into one partial window, and the partial windows
of many tasks are merged in groups, again and again, until one is left. That one
is cut into lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tokens import default_tokenizer, tokenized_words, word_tokenizer
from kestrel.llm.words import text_slices
from kestrel.sources.tables import read_table, run_path

END_OF_TEXT = 1
MERGED_AT_ONCE = 256
ROWS_PER_BATCH = 2000
_LEVEL, _PART = 2 ** 56, 2 ** 28  # sequence_id = level * _LEVEL + task or group * _PART + number within it

Piece = tuple[object, int, np.ndarray, int]  # document id, start within it, token ids, tokens of the document


class Windows:
    """A fixed number of open windows; calls ``emit(pieces)`` for every window that is full."""

    def __init__(self, size: int, n_open: int, emit: Callable[[list[Piece]], None]):
        self.size, self.n_open, self.emit = size, n_open, emit
        self.open: list[tuple[int, list[Piece]]] = []  # tokens still free, pieces

    def add(self, piece: Piece) -> None:
        doc_id, start, ids, total = piece
        while len(ids) >= self.size:
            self.emit([(doc_id, start, ids[: self.size], total)])
            start, ids = start + self.size, ids[self.size:]
        while len(ids):
            fitting = [w for w in self.open if w[0] >= len(ids)]
            if not fitting and len(self.open) < self.n_open:
                self.open.append((self.size - len(ids), [(doc_id, start, ids, total)]))
                return
            window = min(fitting or self.open, key=lambda w: w[0])
            self.open.remove(window)
            gap, pieces = window
            pieces.append((doc_id, start, ids[:gap], total))
            if gap > len(ids):
                self.open.append((gap - len(ids), pieces))
            else:
                self.emit(pieces)
            start, ids = start + gap, ids[gap:]

    def rest(self) -> list[Piece]:
        """Closes all windows: joins what they hold, emits the full ones and returns the pieces of the last."""
        joined = Windows(self.size, 1, self.emit)
        for _, pieces in sorted(self.open, key=lambda w: w[0]):
            for piece in pieces:
                joined.add(piece)
        self.open = []
        return joined.open[0][1] if joined.open else []


class _Rows:
    """Collects placed pieces and hands them out as record batches."""

    def __init__(self, base: int, schema: pa.Schema):
        self.next, self.schema, self.rows = base, schema, []

    def add(self, pieces: list[Piece], partial: bool = False) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, self.next, offset, partial))
            offset += len(ids)
        self.next += 1

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * len(self.schema)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, self.schema)], schema=self.schema)


def _powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Cuts a partial window into windows whose lengths are falling powers of two."""
    left = sum(len(p[2]) for p in pieces)
    queue = list(pieces)
    while left:
        want = size = 1 << (left.bit_length() - 1)
        taken: list[Piece] = []
        while want:
            doc_id, start, ids, total = queue.pop(0)
            taken.append((doc_id, start, ids[:want], total))
            if len(ids) > want:
                queue.insert(0, (doc_id, start + want, ids[want:], total))
            want -= len(taken[-1][2])
        left -= size
        yield taken


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048, n_open: int = 32) -> DataFrame:
    """Pieces of ``docs(doc_id, text, ...)`` placed in sequences of at most ``size`` tokens.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``:
    ``ids`` are little-endian unsigned 32-bit token ids, ``start`` counts the
    document's ids before the piece, ``offset`` the sequence's. A document is its
    text's ids and one END_OF_TEXT; a null or empty text is that id alone. Every
    id is in exactly one piece. Sequences are full, but for the last few, whose
    lengths are powers of two. An empty table gives no rows; a repeated row is
    packed as often as it occurs. ``size`` must be a power of two.

    The placement is written before it is merged, so a task that is run again
    cannot place a document differently from what later steps have read.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")  # a vocabulary, a few MB
    spark, source = docs.sparkSession, docs.select("doc_id", "text")
    id_type = source.schema["doc_id"].dataType.simpleString()
    out = (f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, "
           "sequence_id long, offset long, partial boolean")

    def schema(id_field: pa.DataType) -> pa.Schema:
        return pa.schema([("doc_id", id_field), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                          ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                          ("partial", pa.bool_())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, rows, windows = word_tokenizer(definition), None, None
        for batch in batches:
            if rows is None:
                rows = _Rows(TaskContext.get().partitionId() * _PART, schema(batch["doc_id"].type))
                windows = Windows(size, n_open, rows.add)
            doc_ids = batch["doc_id"].to_pylist()
            for first, texts in text_slices(batch["text"]):
                for k, ids in enumerate(_document_ids(texts, tokenizer), first):
                    windows.add((doc_ids[k], 0, ids, len(ids)))
                    if len(rows.rows) >= ROWS_PER_BATCH:
                        yield rows.batch()
        if rows is not None:
            if rest := windows.rest():
                rows.add(rest, partial=True)
            yield rows.batch()

    def merge(last: bool) -> Callable[[tuple, pa.Table], pa.Table]:
        def merged(key: tuple, table: pa.Table) -> pa.Table:
            level, group = key[0].as_py(), key[1].as_py()
            rows = _Rows(level * _LEVEL + group * _PART, schema(table.schema.field("doc_id").type))
            windows = Windows(size, 1, rows.add)
            for row in table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist():
                windows.add((row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4"), row["doc_tokens"]))
            if rest := windows.rest():
                for pieces in _powers_of_two(rest) if last else [rest]:
                    rows.add(pieces, partial=not last)
            return pa.Table.from_batches([rows.batch()])
        return merged

    def saved(df: DataFrame) -> DataFrame:
        path = run_path(spark, "packed")
        df.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    placed = saved(source.mapInArrow(place, out))
    full, level = [placed.where("not partial")], 0
    while True:
        partial, level = placed.where("partial"), level + 1
        n = partial.select("sequence_id").distinct().count()
        if not n:
            break
        group = F.floor(F.col("sequence_id") % _LEVEL / _PART / MERGED_AT_ONCE).cast("long")
        placed = saved(partial.groupBy(F.lit(level).alias("level"), group.alias("group"))
                       .applyInArrow(merge(last=partial.select(group).distinct().count() == 1), out))
        full.append(placed.where("not partial"))
    result = full[0]
    for more in full[1:]:
        result = result.union(more)
    return result.drop("partial")


def _document_ids(texts: pa.Array, tokenizer) -> Iterator[np.ndarray]:
    """Token ids of every text, END_OF_TEXT included."""
    words, ids = tokenized_words(texts, tokenizer)
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum()))
    starts = np.cumsum(lengths) - lengths
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        codes = words.codes[a:b]
        n = lengths[codes]
        ends = np.cumsum(n)
        total = int(ends[-1]) if len(ends) else 0
        out = np.empty(total + 1, np.uint32)
        out[:total] = flat[np.repeat(starts[codes] - ends + n, n) + np.arange(total)]
        out[total] = END_OF_TEXT
        yield out


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into 2,048-token sequences; each piece's ids are given by their CRC-32."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
