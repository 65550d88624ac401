"""Packing of tokenised documents into training sequences by best-fit decreasing.

Each task tokenises its own documents and packs them in blocks of bounded size, so nothing is shuffled.
Overlong documents are first cut into full windows; the remaining pieces go, longest first, to the open
window they fill best, which a segment tree over free space finds.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm.words import Words, parts

SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
# Marks that always form a token of their own when they end a word after a letter. The apostrophe starts
# contractions, and | and > end the special tokens, so these are not split off.
_MARK = np.zeros(256, bool)
_MARK[list(b"!\"#$%&()*+,-./:;<=?@[\\]^_`{}~")] = True

_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
# The tokenizer returns a large object for each word, so it gets only so many new words at once.
WORDS_AT_ONCE = 4096
# Rows in a batch of pieces, which are up to 8 KB each.
PIECES_AT_ONCE = 1024
# Byte-level vocabularies write each byte as one printable letter: itself, or the next free one from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that never joins characters across white space.

    Each distinct word is tokenised once per worker and looked up by its hash afterwards. Words that differ
    only in ASCII case share an entry, so the tokenizer must fold case. ``tokenizer`` is its JSON text.
    """

    def __init__(self, tokenizer: str, most_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.most_words = most_words
        self.model = self.tokenizer.model
        probes = ["the", "Zoë", "ÀÉÎõü", "straßenbahnhaltestelle", "QUICKLY", "øre", "a"]
        self.direct = all(self._model_ids(w) == self.tokenizer.encode(w, add_special_tokens=False).ids for w in probes)
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begins = np.zeros(0, np.int32)
        self.sizes = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _ids_of(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word; words of plain letters go straight to the tokenizer's model where that gives the same."""
        direct = [self.direct and _LATIN.fullmatch(word) is not None for word in words]
        slow = iter(self.tokenizer.encode_batch([w for w, d in zip(words, direct) if not d], add_special_tokens=False))
        return [np.array(self._model_ids(w) if d else next(slow).ids, np.uint32) for w, d in zip(words, direct)]

    def _model_ids(self, word: str) -> list[int]:
        return [t.id for t in self.model.tokenize(word.lower().encode().decode("latin-1").translate(_BYTE_LETTERS))]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        sizes, ids = [], [self.ids]
        for at in range(0, len(words), WORDS_AT_ONCE):
            found = self._ids_of(words[at: at + WORDS_AT_ONCE])
            sizes += map(len, found)
            ids.append(np.concatenate(found))
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate(ids)
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.begins = np.insert(self.begins, at, begins)
        self.sizes = np.insert(self.sizes, at, sizes)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; none for a null text."""
        for part in parts(texts):
            words = Words(part)
            data, starts, ends = words.data, words.starts, words.ends
            # Split "word," into "word" and ",": far fewer distinct words remain.
            last = ends.copy()
            for _ in range(3):
                last -= (last > starts) & _MARK[data[np.maximum(last, 1) - 1]]
            tailed = (last < ends) & (last > starts)
            tailed[tailed] = _LETTER[data[last[tailed] - 1]]
            begins = np.sort(np.concatenate([starts, last[tailed]]))
            stops = np.sort(np.concatenate([ends, last[tailed]]))
            first = np.searchsorted(begins, words.offsets)
            words.starts, words.ends = begins, stops
            hashes = words.folded_hashes()
            distinct, example, place = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self.known) + len(distinct) > self.most_words:
                self._clear()
            at = np.searchsorted(self.known, distinct)
            new = np.ones(len(distinct), bool)
            near = at < len(self.known)
            new[near] = self.known[at[near]] != distinct[near]
            if new.any():
                raw = data.tobytes()
                spans = example[new]
                self._learn(distinct[new], [raw[a:b].decode() for a, b in zip(begins[spans], stops[spans])])
                at = np.searchsorted(self.known, distinct)
            entry = at[place]
            sizes, sources = self.sizes[entry], self.begins[entry]
            total = np.concatenate([[0], np.cumsum(sizes)])
            ids = self.ids[np.repeat(sources - total[:-1], sizes) + np.arange(total[-1])]
            edges = total[first]
            for k in range(len(part)):
                yield ids[edges[k]: edges[k + 1]]


@functools.lru_cache(1)
def _worker_tokenizer(tokenizer: str) -> WordTokenizer:
    """One word table for all tasks that a worker process runs."""
    return WordTokenizer(tokenizer)


class FreeSpace:
    """Segment tree over the free space of open windows; finds the tightest window that still fits a piece."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, window: int, free: int) -> None:
        if free:
            self.windows[free].append(window)
            self._count(free, 1)

    def _count(self, free: int, by: int) -> None:
        node = free + self.leaves
        while node:
            self.open[node] += by
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes and returns (window, free space) with the least free space of at least ``length``."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: nothing further right under this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.open[node]
        free = node - self.leaves
        self._count(free, -1)
        return self.windows[free].pop(), free


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and offset of each piece, and the number of windows; no piece may exceed ``capacity``."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    space, opened = FreeSpace(capacity), 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        found = space.take(length)
        if found is None:
            found, opened = (opened, capacity), opened + 1
        window[i], offset[i] = found[0], capacity - found[1]
        space.add(found[0], found[1] - length)
    return window, offset, opened


def packed_batches(batches: Iterable[pa.RecordBatch], words: WordTokenizer, next_sequence: int, capacity: int, end_id: int,
                   block_tokens: int) -> Iterator[pa.RecordBatch]:
    """The pieces of all documents in ``batches``, with sequences numbered from ``next_sequence``.

    Only the ids of the present block are kept from batch to batch.
    """
    # One buffer for the ids of all documents in a block: thousands of small arrays would leave gaps in memory.
    names, sizes, held = [], [], bytearray()

    def block() -> Iterator[pa.RecordBatch]:
        nonlocal next_sequence
        totals = np.array(sizes)
        pieces = -(-totals // capacity)
        doc = np.repeat(np.arange(len(sizes)), pieces)
        start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
        length = np.minimum(totals[doc] - start, capacity)
        window, offset, opened = best_fit_decreasing(length, capacity)
        window += next_sequence
        next_sequence += opened
        known, begin = pa.concat_arrays(names), 4 * ((np.cumsum(totals) - totals)[doc] + start)
        for first in range(0, len(doc), PIECES_AT_ONCE):
            at = slice(first, first + PIECES_AT_ONCE)
            ids = [bytes(held[a: a + 4 * n]) for a, n in zip(begin[at], length[at])]
            columns = [known.take(pa.array(doc[at])), start[at], length[at], pa.array(ids, pa.binary()), totals[doc[at]], window[at], offset[at]]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    for batch in batches:
        # A copy: slices of the column itself would keep the whole batch with its texts in memory.
        doc_ids = batch.column("doc_id").take(pa.array(np.arange(len(batch))))
        for at, ids in enumerate(words.encode(batch.column("text"))):
            held += np.append(ids, np.uint32(end_id)).astype("<u4").tobytes()
            names.append(doc_ids.slice(at, 1))
            sizes.append(len(ids) + 1)
            if len(held) >= 4 * block_tokens:
                yield from block()
                names, sizes, held = [], [], bytearray()
        del batch
    if sizes:
        yield from block()


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, block_tokens: int = 1 << 22) -> DataFrame:
    """Packs every row of ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` ids.

    Returns one row per piece: the document, the piece's first id in it, its length, its ids as little-endian
    unsigned 32-bit integers, the document's number of ids, the sequence and the place there. Every document ends
    with ``end_id``; a null or empty text is that id alone. Repeated rows are packed as often as they occur, and
    null ids pass through. A block of ``block_tokens`` ids is packed at a time, which bounds a task's memory and
    leaves one badly filled sequence in thousands.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from packed_batches(batches, _worker_tokenizer(tokenizer), TaskContext.get().partitionId() << 32, capacity, end_id, block_tokens)

    return docs.select("doc_id", "text").mapInArrow(packed, f"doc_id {id_type}, {SCHEMA}")


def read_tokenizer(path: str | None = None) -> str:
    """JSON text of a tokenizer file; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of the corpus in sequences of at most 2048 ids, with a checksum of each piece."""
    pieces = pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
