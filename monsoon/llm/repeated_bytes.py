"""Removal of repeated byte strings by prefix doubling over the positions of all texts.

A position's rank tells which positions start with the same bytes. Ranks of ``length / 2`` bytes come first, and positions
whose rank is unique drop out; then pairs of ranks, half a length apart, rank the rest by ``length`` bytes. One row
per byte would be many times the corpus. So neighbouring positions go together as long as the least half-length name
within their bytes stands at the same place: this name and that of the whole stretch rank them at once. Only where
stretches with one least name differ are their positions ranked singly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm.joins import join_counted
from monsoon.llm.stored import stored
from monsoon.llm.words import _BYTES, _power_tables, mix, parts, string_buffers

# Positions that are named together; the arrays for them fit a processor's cache.
_CHUNK = 1 << 16
_PLACE = np.uint64(2 * _CHUNK - 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbours, from running minima of blocks towards both sides."""
    n = len(values) - width + 1
    blocks = np.full((-(-len(values) // width), width), np.uint64(0xFFFFFFFFFFFFFFFF))
    blocks.ravel()[: len(values)] = values
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1: width - 1 + n])


class Names:
    """Names (hashes) of the byte strings that start at the positions ``at`` to ``until`` of ``data``."""

    def __init__(self, data: np.ndarray, at: int, until: int, length: int):
        self.length, self.half, self.count = length, length // 2, until - at
        values = _BYTES[data[at: until + length - 1]]
        up, self.down = _power_tables(len(values) + 1)
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self.total[1:])

    def halves(self) -> np.ndarray:
        """Names of half a length, for every position up to the last one that a whole length reaches."""
        n = self.count + self.length - self.half
        names = (self.total[self.half: self.half + n] - self.total[:n]) * self.down[:n]
        names ^= names >> np.uint64(32)
        names *= np.uint64(0xD6E8FEB86659FD93)
        return names ^ names >> np.uint64(32)

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.down[starts] + (ends - starts).astype(np.uint64), 5)


def stretches(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Least name, name of the whole stretch, text number, first position in the text and size of each stretch."""
    data, offsets = string_buffers(texts)
    for at in range(0, len(data) - length + 1, _CHUNK):
        until = min(at + _CHUNK, len(data) - length + 1)
        names = Names(data, at, until, length)
        halves = names.halves()
        # The low bits hold the place instead, so the leftmost of equal names is the least.
        places = _sliding_minimum(halves & ~_PLACE | np.arange(len(halves), dtype=np.uint64), length - names.half + 1) & _PLACE
        text = np.searchsorted(offsets, np.arange(at, until), "right") - 1 if len(offsets) > 2 else np.zeros(until - at, np.int64)
        begins = np.flatnonzero(np.arange(at, until) + length <= offsets[text + 1])
        if not len(begins):
            continue
        new = np.ones(len(begins), bool)
        new[1:] = (places[begins[1:]] != places[begins[:-1]]) | (text[begins[1:]] != text[begins[:-1]])
        heads = np.flatnonzero(new)
        size = np.diff(np.append(heads, len(begins)))
        first = begins[heads]
        yield halves[places[first]], names.strings(first, first + size + length - 1), text[first], first + at - offsets[text[first]], size


def _stretch_rows(docs: DataFrame, length: int, places: bool) -> DataFrame:
    """One row per stretch: ``least`` alone, or also ``whole, id, mark, start, size``."""
    id_type = docs.schema["id"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in parts(batch.column("text")):
                ids, marks, at = batch.column("id").slice(at, len(part)), batch.column("mark").slice(at, len(part)), at + len(part)
                for least, whole, text, start, size in stretches(part, length):
                    columns = {"least": pa.array(least.view(np.int64))}
                    if places:
                        columns |= {"whole": pa.array(whole.view(np.int64)), "id": ids.take(pa.array(text)), "mark": marks.take(pa.array(text)),
                                    "start": pa.array(start.astype(np.int32)), "size": pa.array(size.astype(np.int32))}
                    yield pa.RecordBatch.from_pydict(columns)

    more = f", whole long, id {id_type}, mark int, start int, size int" if places else ""
    return docs.mapInArrow(rows, f"least long{more}")


def _position_rows(texts: DataFrame, length: int) -> DataFrame:
    """``least, pair, id, mark, start`` of each position in the stretches ``runs`` (start, size, least) of each text.

    ``pair`` names the two half lengths from the position on.
    """
    id_type = texts.schema["id"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                data, _ = string_buffers(batch.column("text").slice(k, 1))
                runs = batch.column("runs")[k].values
                begins, sizes = (runs.field(f).to_numpy().astype(np.int64) for f in (0, 1))
                least = np.repeat(runs.field(2).to_numpy(), sizes)
                start = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - begins, sizes)
                order = np.argsort(start, kind="stable")
                least, start = least[order], start[order]
                for at in range(0, len(data) - length + 1, _CHUNK):
                    until = min(at + _CHUNK, len(data) - length + 1)
                    here = slice(*np.searchsorted(start, [at, until]))
                    if here.start == here.stop:
                        continue
                    place = start[here] - at
                    names = Names(data, at, until, length)
                    halves = names.halves()
                    pair = mix(halves[place] * np.uint64(3) + mix(halves[place + length - names.half], 6), 7)
                    n = len(place)
                    owner = pa.array(np.full(n, k))
                    yield pa.RecordBatch.from_pydict({"least": pa.array(least[here]), "pair": pa.array(pair.view(np.int64)),
                                                      "id": batch.column("id").take(owner), "mark": batch.column("mark").take(owner),
                                                      "start": pa.array(start[here].astype(np.int32))})

    return texts.select("id", "mark", "text", "runs").mapInArrow(rows, f"least long, pair long, id {id_type}, mark int, start int")


def _same_text(left: DataFrame, right: DataFrame) -> Column:
    return left["id"].eqNullSafe(right["id"]) & (left["mark"] == right["mark"])


def repeated_positions(docs: DataFrame, length: int = 100) -> DataFrame:
    """``id, mark, spans``: for each text the runs (start, size) of positions whose next ``length`` bytes also start earlier.

    ``docs`` has ``id``, ``text`` and ``mark``, a hash of the text that tells texts under one id apart. Earlier means a
    smaller id (nulls first), or an earlier start in one text.
    """
    halves = _stretch_rows(docs, length, places=False).groupBy("least").agg(F.count("*").alias("n")).filter("n > 1")
    shared = join_counted(_stretch_rows(docs, length, places=True), stored(halves, "halves"), ["least"], "n", ["id", "start"])
    positions = stored(shared.drop("n"), "positions")

    # A stretch that occurred before repeats all its positions.
    place, whole = F.struct("id", "start"), F.struct("id", "start", "mark", "size")
    ranks = stored(positions.groupBy("least", "whole").agg(F.min(whole).alias("first"), F.count("*").alias("n")), "ranks")
    later = F.struct("id", "start") > F.struct("first.id", "first.start")
    copies = join_counted(positions, ranks.filter("n > 1"), ["least", "whole"], "n", ["id", "start"]).filter(later).select("id", "mark", "start", "size")

    # Different stretches with one least name may still share positions: their first occurrences are ranked singly.
    several = stored(ranks.groupBy("least").agg(F.count("*").alias("n")).filter("n > 1"), "several")
    unclear = (join_counted(ranks.drop("n"), several, ["least"], "n", ["whole"]).select("least", "first.*")
               .groupBy("id", "mark").agg(F.collect_list(F.struct("start", "size", "least")).alias("runs")))
    texts = docs.join(unclear, _same_text(docs, unclear)).select(docs["id"], docs["mark"], "text", "runs")
    single = stored(_position_rows(texts, length), "single")
    pairs = stored(single.groupBy("least", "pair").agg(F.count("*").alias("n")).filter("n > 1"), "pairs")
    known = stored(join_counted(single, pairs, ["least", "pair"], "n", ["id", "start"]).drop("n"), "known")
    firsts = stored(known.groupBy("least", "pair").agg(F.min(place).alias("first"), F.count("*").alias("n")), "firsts")
    again = join_counted(known, firsts, ["least", "pair"], "n", ["id", "start"]).filter(later).select("id", "mark", "start", F.lit(1).alias("size"))
    return stored(copies.unionByName(again).groupBy("id", "mark").agg(F.collect_list(F.struct("start", "size")).alias("spans")), "repeats")


def remove_repeated_bytes(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row: the bytes left after all repeats are taken out.

    A byte of the UTF-8 text goes if any ``length`` bytes over it also start earlier in the corpus; ``n_spans`` counts the
    holes. Rows that share an id count as one document, and equal strings at equal places of them as one occurrence,
    so a row delivered twice keeps its bytes in both copies. Null ids share the place before all others. A null
    or empty text, and one shorter than ``length``, loses nothing. Other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.hash(text_column).alias("mark"))
    id_type = source.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for k, spans in enumerate(batch.column("spans")):
                data, _ = string_buffers(batch.column("text").slice(k, 1))
                removed = holes = 0
                kept = data
                if spans.is_valid:
                    start, size = (spans.values.field(f).to_numpy().astype(np.int64) for f in (0, 1))
                    change = np.bincount(start, minlength=len(data) + 1) - np.bincount(start + size + length - 1, minlength=len(data) + 1)
                    gone = np.cumsum(change[:-1]) > 0
                    kept, removed = data[~gone], int(gone.sum())
                    holes = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                out.append((len(data), removed, holes, kept.tobytes()))
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    repeats = repeated_positions(source, length)
    return (source.join(repeats, _same_text(source, repeats), "left").select(source["id"], "text", "spans")
            .mapInArrow(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"))


def documents_without_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes that each document keeps, as counts and a digest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
