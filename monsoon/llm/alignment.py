"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both token sequences of a text are byte offsets at which tokens end. Where both step alike, the offsets agree along a
diagonal, and probes of doubling length jump whole one-to-one stretches. Between them the sequences are stepped singly
until they meet again, which gives the next diagonal.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm.joins import FREQUENT
from monsoon.llm.stored import stored
from monsoon.llm.words import parts, sums

# Links of a group beyond this are counted by distinct ids instead of one by one.
LARGE_GROUP = 1 << 16

# A single space between two characters that aren't white space starts a new piece for both tokenizers.
_SINGLE_SPACE = re.compile(r"(?<=[^\s᠎]) (?=[^\s᠎])")
# Byte-level vocabularies write each byte as one printable letter: itself, or the next free one from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_OF = {chr(b): b for b in _PRINTABLE} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of ``a`` and of ``b`` (ascending end offsets with the same last one) whether the other has its end too."""
    a_bytes, b_bytes, a_list, b_list = a.astype("<i8").tobytes(), b.astype("<i8").tobytes(), a.tolist(), b.tolist()
    a_cut, b_cut = bytearray(b"\1") * len(a_list), bytearray(b"\1") * len(b_list)
    i = j = 0
    while i < len(a_list):
        size, growing = 1, True
        while size:
            if i < len(a_list) and a_bytes[8 * i: 8 * (i + size)] == b_bytes[8 * j: 8 * (j + size)]:
                i, j = i + size, j + size
                size = size * 2 if growing else size // 2
            else:
                size, growing = size // 2, False
        if i >= len(a_list):
            break
        i_from, j_from = i, j
        while a_list[i] != b_list[j]:
            if a_list[i] < b_list[j]:
                i += 1
            else:
                j += 1
        a_cut[i_from:i], b_cut[j_from:j] = bytes(i - i_from), bytes(j - j_from)
        i, j = i + 1, j + 1
    return np.frombuffer(a_cut, bool), np.frombuffer(b_cut, bool)


def token_links(a_ids: np.ndarray, b_ids: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group, A id, B id and number of the links in each group; ``a_sizes`` and ``b_sizes`` count its tokens."""
    a_first, b_first = np.cumsum(a_sizes) - a_sizes, np.cumsum(b_sizes) - b_sizes
    sizes = a_sizes * b_sizes
    plain = np.flatnonzero(sizes <= LARGE_GROUP)
    group = np.repeat(plain, sizes[plain])
    link = np.arange(len(group)) - np.repeat(np.cumsum(sizes[plain]) - sizes[plain], sizes[plain])
    found = [(group, a_ids[a_first[group] + link // b_sizes[group]], b_ids[b_first[group] + link % b_sizes[group]], np.ones(len(group), np.int64))]
    for g in np.flatnonzero(sizes > LARGE_GROUP):
        x, nx = np.unique(a_ids[a_first[g]: a_first[g] + a_sizes[g]], return_counts=True)
        y, ny = np.unique(b_ids[b_first[g]: b_first[g] + b_sizes[g]], return_counts=True)
        found.append((np.full(len(x) * len(y), g), np.repeat(x, len(y)), np.tile(y, len(x)), np.outer(nx, ny).ravel()))
    return tuple(np.concatenate(columns) for columns in zip(*found))


class TokenizerPair:
    """Ids and byte lengths of whole texts under a byte-level tokenizer (A) and a piece tokenizer (B).

    Neither joins characters across a single space between words, so each distinct word is tokenised
    and aligned once per worker.
    """

    def __init__(self, a_file: str, b_file: str, most_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(a_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        self.a_bytes = [bytes(map(_BYTE_OF.get, self.a.id_to_token(i))) for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("the piece tokenizer joins words")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, tokens))) for tokens in (self.a_bytes, self.b_bytes))
        # How each token is written where it ends a group and where it doesn't.
        self.a_names, self.b_names = (np.array([[b"%d%c" % (i, mark) for i in range(len(tokens))] for mark in marks], object)
                                      for tokens, marks in ((self.a_bytes, b",|"), (self.b_bytes, b",;")))
        self.most_words = most_words
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.spelled = np.zeros(0, bool)
        # For each side the first token and the number of tokens of each word; ids of all tokens; whether both have an end there.
        self.tables = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, bool))] * 2

    def _learn(self, words: list[str]) -> None:
        found = ([e.ids for e in self.a.encode_batch_fast([" " + word for word in words], add_special_tokens=False)], self.b.encode(words, num_threads=1))
        texts = [b" " + word.encode() for word in words]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        sides, spelled = [], np.ones(len(words), bool)
        for lists, tokens, token_sizes in zip(found, (self.a_bytes, self.b_bytes), (self.a_sizes, self.b_sizes)):
            counts = np.fromiter(map(len, lists), np.int64, len(lists))
            ids = np.fromiter(chain.from_iterable(lists), np.int32, counts.sum())
            sizes = sums(token_sizes[ids], np.append(0, np.cumsum(counts)))
            if (sizes != lengths).any() or b"".join(map(tokens.__getitem__, ids.tolist())) != b"".join(texts):
                spelled &= [b"".join(map(tokens.__getitem__, one)) == text for one, text in zip(lists, texts)]
            sides.append((counts, ids))
        # Every word ends a token of both, so the words can be aligned in one go; those not spelled out are never used.
        kept = [ids[np.repeat(spelled, counts)] for counts, ids in sides]
        cuts = shared_ends(np.cumsum(self.a_sizes[kept[0]]), np.cumsum(self.b_sizes[kept[1]]))
        for side, ((counts, _), ids, cut) in enumerate(zip(sides, kept, cuts)):
            first, size, all_ids, all_cuts = self.tables[side]
            counts = counts * spelled
            self.tables[side] = (np.append(first, len(all_ids) + np.cumsum(counts) - counts), np.append(size, counts),
                                 np.append(all_ids, ids), np.append(all_cuts, cut))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.spelled = np.append(self.spelled, spelled)

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For A and then B: ids of all texts one after another, whether both have an end there, and the number of ids of each text.

        A null or empty text has none, nor has one whose bytes either tokenizer doesn't spell out.
        """
        split = [_SINGLE_SPACE.split(text) if text else [] for text in texts]
        distinct = set(chain.from_iterable(split))
        new = distinct.difference(self.known)
        if new and len(self.known) + len(new) > self.most_words:
            self._clear()
            new = distinct
        if new:
            self._learn(list(new))
        sizes = np.array(list(map(len, split)), np.int64)
        entries = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
        edges = np.append(0, np.cumsum(sizes))
        whole = sums(~self.spelled[entries], edges) == 0
        entries, edges = entries[np.repeat(whole, sizes)], np.append(0, np.cumsum(sizes * whole))
        out = []
        for first, size, ids, cuts in self.tables:
            n = size[entries]
            at = np.arange(n.sum()) + np.repeat(first[entries] - np.cumsum(n) + n, n)
            out.append((ids[at], cuts[at], sums(n, edges)))
        return out


@functools.lru_cache(1)
def _worker_pair(a_file: str, b_file: str) -> TokenizerPair:
    """One word table for all tasks that a worker process runs."""
    return TokenizerPair(a_file, b_file)


def _aligned(pair: TokenizerPair, texts: list[str | None]) -> dict[str, pa.Array]:
    """Counts, digest and distinct id pairs (``pair``: A id times B's vocabulary plus B id) of each text."""
    (a_ids, a_cut, a_texts), (b_ids, b_cut, b_texts) = pair.encode(texts)
    a_edges, b_edges = np.append(0, np.cumsum(a_texts)), np.append(0, np.cumsum(b_texts))
    a_groups, b_groups = (np.diff(np.flatnonzero(cut), prepend=-1) for cut in (a_cut, b_cut))
    text_of = np.searchsorted(a_edges, np.flatnonzero(a_cut), "right") - 1

    # Each group is written with A's ids first, then B's.
    names = np.empty(len(a_ids) + len(b_ids), object)
    names[np.arange(len(a_ids)) + np.repeat(np.cumsum(b_groups) - b_groups, a_groups)] = pair.a_names[a_cut.astype(int), a_ids]
    names[np.arange(len(b_ids)) + np.repeat(np.cumsum(a_groups), b_groups)] = pair.b_names[b_cut.astype(int), b_ids]
    edges = a_edges + b_edges
    digests = [sha256(b"".join(names[x:y])[:-1]).hexdigest() if y > x else "" for x, y in zip(edges, edges[1:])]

    group, a, b, times = token_links(a_ids, b_ids, a_groups, b_groups)
    vocabularies = len(pair.a_sizes) * len(pair.b_sizes)
    keys, place = np.unique(text_of[group] * vocabularies + a.astype(np.int64) * len(pair.b_sizes) + b, return_inverse=True)
    counts = np.bincount(place, times, len(keys)).astype(np.int64)
    offsets = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * vocabularies), pa.int32())
    pairs = pa.StructArray.from_arrays([pa.array(keys % vocabularies), pa.array(counts)], ["pair", "times"])
    n_links = np.bincount(text_of, a_groups * b_groups, len(texts)).astype(np.int64)
    return {"n_a": pa.array(a_texts), "n_b": pa.array(b_texts), "n_groups": pa.array(np.bincount(text_of, minlength=len(texts))),
            "n_links": pa.array(n_links), "groups_sha256": pa.array(digests, pa.string()), "pairs": pa.ListArray.from_arrays(offsets, pairs)}


def token_alignment(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for each row of ``docs`` (``doc_id``, ``text``).

    A space and the text are tokenised by the byte-level tokenizer ``a_file`` and the piece tokenizer ``b_file``. Offsets at
    which tokens of both end cut them into groups; every A and B token of one group are linked. The count of an id
    pair is the number of rows that hold such a link; a link is among the best if no other pair of its A id has a higher
    count. A text that is null, empty or not spelled out by both tokenizers has zeros and an empty digest. Repeated rows
    count as often as they occur, and null ids pass through; other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _worker_pair(a_file, b_file)
        for batch in batches:
            at = 0
            for part in parts(batch.column("text")):
                ids, at = batch.column("doc_id").slice(at, len(part)), at + len(part)
                yield pa.RecordBatch.from_pydict({"doc_id": ids} | _aligned(pair, part.to_pylist()))

    found = docs.select("doc_id", "text").mapInArrow(rows, f"""doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long,
        groups_sha256 string, pairs array<struct<pair: long, times: long>>""")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "alignment")
    links = found.select("row", F.inline("pairs"))
    counts = links.groupBy("pair").agg(F.count("*").alias("rows"))
    counts = stored(counts.withColumn("a", F.expr(f"pair div {_worker_pair(a_file, b_file).b.get_piece_size()}")), "counts")
    best = counts.groupBy("a").agg(F.max("rows").alias("most"))
    counts = stored(counts.join(best, "a").select("pair", "rows", (F.col("rows") == F.col("most")).alias("best")), "counts")

    # Frequent pairs are few, so they are sent to the links; only links of the others are shuffled by pair.
    total = counts.agg(F.sum("rows")).first()[0] or 0
    frequent = F.broadcast(counts.filter(F.col("rows") * FREQUENT > total))
    rare = counts.filter(F.col("rows") * FREQUENT <= total)
    scored = links.join(frequent, "pair").unionByName(links.join(frequent, "pair", "left_anti").join(rare, "pair"))
    sums_of = scored.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("rows")).alias("count_sum"))
    return found.drop("pairs").join(sums_of, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alignment of each document's byte-level and piece tokens, by the tokenizer files in the folder TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment(spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
