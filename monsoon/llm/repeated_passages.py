"""Removal of repeated passages: every window of words that also occurs earlier in the corpus goes.

The corpus is seen as a De Bruijn graph whose edges are windows of ``WINDOW`` words. Consecutive windows that
share their smallest inner word run (their anchor) form a path, and one row stands for all windows of a path. Only
where the graph branches, so that one anchor lies on several paths, are these compared window by window. The first
source coordinate of each path or window decides which occurrences are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm.stored import stored
from monsoon.llm.words import Words, mix, parts, segment_hashes

ANCHOR = 6


def _paths(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, hash of all its words, first window, number of windows and text number of each path."""
    runs, _ = words.windows(ANCHOR)
    _, inside = words.windows(window)
    begins = np.flatnonzero(inside)
    if not len(begins):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    # Place of the smallest anchor in each window, the leftmost of equals, by doubling the compared span.
    width, place = window - ANCHOR + 1, np.arange(len(runs))
    least, span = runs, 1
    while span < width:
        step = min(span, width - span)
        other, other_place = least[step:], place[step:]
        least, place = least[:-step], place[:-step]
        right = other < least
        least, place = np.where(right, other, least), np.where(right, other_place, place)
        span += step
    anchor, text = place[begins], words.text_numbers()[begins]
    new = np.ones(len(begins), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    heads = np.flatnonzero(new)
    sizes = np.diff(np.append(heads, len(begins)))
    first = begins[heads]
    # The windows overlap, so the first and every later one's last word spell the whole path.
    whole = segment_hashes(mix(words.hashes, 7), first, first + sizes + window - 1)
    return runs[anchor[heads]], mix(whole + sizes.astype(np.uint64)), first - words.first[text[heads]], sizes, text[heads]


def path_rows(docs: DataFrame, window: int, coordinates: bool) -> DataFrame:
    """One row per path: ``anchor`` alone, or also ``path, id, mark, start, size``."""
    id_type = docs.schema["id"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in parts(batch.column("text")):
                ids, marks, at = batch.column("id").slice(at, len(part)), batch.column("mark").slice(at, len(part)), at + len(part)
                anchor, path, start, size, text = _paths(Words(part), window)
                columns = {"anchor": pa.array(anchor.view(np.int64))}
                if coordinates:
                    columns |= {"path": pa.array(path.view(np.int64)), "id": ids.take(pa.array(text)), "mark": marks.take(pa.array(text)),
                                "start": pa.array(start.astype(np.int32)), "size": pa.array(size.astype(np.int32))}
                yield pa.RecordBatch.from_pydict(columns)

    more = f", path long, id {id_type}, mark int, start int, size int" if coordinates else ""
    return docs.mapInArrow(rows, f"anchor long{more}")


def _window_rows(texts: DataFrame, window: int) -> DataFrame:
    """``anchor, words, id, mark, start`` of each window on the paths ``runs`` (start, size, anchor) of each text.

    ``words`` is a hash of the window's words. With the anchor's own hash it tells windows apart by 128 bits.
    """
    id_type = texts.schema["id"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in parts(batch.column("text")):
                runs = batch.column("runs").slice(at, len(part))
                ids, marks = batch.column("id").slice(at, len(part)), batch.column("mark").slice(at, len(part))
                at += len(part)
                words = Words(part)
                hashes, _ = words.windows(window)
                flat = runs.flatten()
                start, size = (flat.field(k).to_numpy().astype(np.int64) for k in (0, 1))
                text = np.repeat(np.repeat(np.arange(len(part)), np.diff(runs.offsets.to_numpy())), size)
                inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(start, size)
                owner = pa.array(text)
                yield pa.RecordBatch.from_pydict({
                    "anchor": pa.array(np.repeat(flat.field(2).to_numpy(), size)),
                    "words": pa.array(hashes[words.first[text] + inner].view(np.int64)),
                    "id": ids.take(owner), "mark": marks.take(owner), "start": pa.array(inner.astype(np.int32))})

    return texts.select("id", "mark", "text", "runs").mapInArrow(rows, f"anchor long, words long, id {id_type}, mark int, start int")


def _same_text(left: DataFrame, right: DataFrame):
    return left["id"].eqNullSafe(right["id"]) & (left["mark"] == right["mark"])


def repeated_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """``id, mark, spans``: for each text the runs of windows (start, size) whose words also start earlier.

    ``docs`` has ``id``, ``text`` and ``mark``, a hash of the text that tells texts under one id apart. Earlier means a
    smaller id (nulls first), or an earlier start in one text.
    """
    anchors = path_rows(docs, window, coordinates=False).groupBy("anchor").count().filter("count > 1").select("anchor")
    paths = stored(path_rows(docs, window, coordinates=True).join(anchors, "anchor"), "paths")

    # Every occurrence of a path but the first repeats all its windows.
    place, whole = F.struct("id", "start"), F.struct("id", "start", "mark", "size")
    variants = stored(paths.groupBy("anchor", "path").agg(F.min(whole).alias("first")), "variants")
    copies = (paths.join(variants, ["anchor", "path"]).filter(place > F.struct("first.id", "first.start"))
              .select("id", "mark", "start", "size"))

    # Where an anchor has several paths, their first occurrences are compared window by window.
    branching = variants.groupBy("anchor").count().filter("count > 1").select("anchor")
    unclear = (variants.join(branching, "anchor").select("anchor", "first.*")
               .groupBy("id", "mark").agg(F.collect_list(F.struct("start", "size", "anchor")).alias("runs")))
    texts = docs.join(unclear, _same_text(docs, unclear)).select(docs["id"], docs["mark"], "text", "runs")
    edges = stored(_window_rows(texts, window), "windows")
    firsts = edges.groupBy("anchor", "words").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    single = edges.join(firsts, ["anchor", "words"]).filter(place > F.col("first")).select("id", "mark", "start", F.lit(1).alias("size"))
    spans = copies.unionByName(single).groupBy("id", "mark").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    return stored(spans, "repeats")


def remove_repeated_passages(docs: DataFrame, window: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row: the words left after all repeats are taken out.

    A word goes if any window over it also starts earlier in the corpus. Rows that share an id count as one
    document, and equal windows at equal places of them as one occurrence, so a row delivered twice keeps its words
    in both copies. Null ids share the place before all others. A null or empty text, and one of fewer than
    ``window`` words, loses nothing. Other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.hash(text_column).alias("mark"))
    id_type = source.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                n = len(words)
                if spans.is_valid:
                    start, size = (spans.values.field(k).to_numpy() for k in (0, 1))
                    change = np.zeros(n + 1, np.int64)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + size + window - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                out.append((n, n - len(words), b" ".join(words).decode()))
            n, removed, kept = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept"])

    repeats = repeated_windows(source, window)
    return (source.join(repeats, _same_text(source, repeats), "left").select(source["id"], "text", "spans")
            .mapInArrow(cut, f"doc_id {id_type}, n_words long, n_removed long, kept string"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that each document keeps, as counts and a digest of the kept text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
