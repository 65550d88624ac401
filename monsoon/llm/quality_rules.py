"""Quality rules: document statistics judged by fixed limits and by boosted trees.

Every document gets whole-text statistics. Fixed limits reject very short and very repetitive texts;
what remains is judged by gradient-boosted trees over the statistics, fitted to quality labels.
More symbols, more repeated lines or more repeated words can never make a verdict better.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm import trees
from monsoon.llm.labels import labelled_sample
from monsoon.llm.words import _BYTES, Words, segment_hashes, mix, parts, sums

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_upper", "n_digits", "n_marks", "n_lines"]
SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)

# Features of the trees and the direction each may push the verdict in.
FEATURES = {"words": 0, "word_length": 0, "symbol_share": -1, "dup_line_share": -1, "repeat_share": -1,
            "upper_share": -1, "digit_share": 0, "mark_share": -1, "words_per_line": 0}


def _flags(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _flags("#*$%&|<>")
_UPPER = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _flags("0123456789")
_MARKS = _flags("!\"'()+-/:;=?@[\\]^_`{}~")


def _repeated_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each text: lines with a word, and those equal to an earlier line."""
    texts = len(words.counts)
    breaks = np.flatnonzero(words.data == 10)
    starts = np.union1d(words.offsets[:-1], breaks + 1)
    starts = starts[starts < len(words.data)]
    ends = np.append(starts[1:], len(words.data))
    ends -= (ends > starts) & (words.data[ends - 1] == 10)
    held = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[held], ends[held]
    text = np.searchsorted(words.offsets, starts, "right") - 1
    hashes = segment_hashes(_BYTES[words.data], starts, ends) + (ends - starts).astype(np.uint64)
    _, first = np.unique(mix(hashes) + mix(text.astype(np.uint64), 1), return_index=True)
    lines = np.bincount(text, minlength=texts)
    return lines, lines - np.bincount(text[first], minlength=texts)


def _repeated_words(words: Words) -> np.ndarray:
    """For each text: words in windows of three words that the text holds twice or more."""
    hashes, inside = words.windows(3)
    covered = np.zeros(len(words), bool)
    if inside.any():
        at = np.flatnonzero(inside)
        keys = hashes[at] + mix(words.text_numbers()[at].astype(np.uint64), 1)
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        for step in range(3):
            covered[at[twice] + step] = True
    return sums(covered, words.first)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; a null text counts as empty."""
    found = [np.zeros((0, len(STATISTICS)), np.int64)]
    for part in parts(texts):
        words = Words(part)
        data, offsets = words.data, words.offsets
        inside = np.zeros(len(data) + 1, np.int8)
        inside[words.starts] += 1
        np.subtract.at(inside, words.ends, 1)
        in_word = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        # A word may end where the next text begins; its mark then cancels that of the next start.
        characters = in_word & ((data & 0xC0) != 0x80)
        lines, repeated = _repeated_lines(words)
        found.append(np.stack([
            words.counts, sums(characters, offsets), sums(_SYMBOLS[data], offsets), repeated,
            _repeated_words(words), sums(_UPPER[data], offsets), sums(_DIGITS[data], offsets),
            sums(_MARKS[data], offsets), lines], 1))
    return np.concatenate(found)


def features(statistics: np.ndarray) -> np.ndarray:
    """Features of the trees, in the order of ``FEATURES``."""
    words, chars, symbols, dups, repeats, upper, digits, marks, lines = statistics.T.astype(float)
    some_words, some_chars, some_lines = (np.maximum(x, 1) for x in (words, chars, lines))
    return np.stack([np.log1p(words), chars / some_words, symbols / some_chars, dups / some_lines,
                     repeats / some_words, upper / some_chars, digits / some_chars, marks / some_chars,
                     words / some_lines], 1)


def statistics_of(text: Column) -> Column:
    """Struct of ``STATISTICS`` for a text column."""
    @F.arrow_udf(SCHEMA)
    def measure(texts: pa.Array) -> pa.Array:
        table = text_statistics(texts)
        return pa.StructArray.from_arrays([pa.array(column) for column in table.T], STATISTICS)

    return measure(text)


def fit_rules(docs: DataFrame, labels: DataFrame, rows: int = 8000) -> trees.Trees:
    """Fits the trees to at most ``rows`` labelled documents; only their statistics reach the driver."""
    sample = labelled_sample(docs, labels, rows)
    known = sample.select("label", statistics_of(F.col("text")).alias("s")).select("label", "s.*").toPandas()
    table = known[STATISTICS].to_numpy(np.int64).reshape(-1, len(STATISTICS))
    return trees.fit(features(table), known["label"].to_numpy(float), np.array(list(FEATURES.values())))


def judge(docs: DataFrame, rules: trees.Trees, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, the statistics, ``base_failed``, ``score`` and ``kept`` for every row of ``docs``.

    ``base_failed`` holds for texts of under 50 words, null and empty ones too, and for those with
    more than half of their words in repeated three-word windows. Repeated rows and repeated or null
    ids are judged row by row; other columns of ``docs`` are ignored.
    """
    names = [*STATISTICS, "score"]

    @F.arrow_udf(f"{SCHEMA}, score double")
    def verdict(texts: pa.Array) -> pa.Array:
        table = text_statistics(texts)
        score = rules.probabilities(features(table))
        return pa.StructArray.from_arrays([*(pa.array(column) for column in table.T), pa.array(score)], names)

    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (docs.select("doc_id", verdict("text").alias("s")).select("doc_id", "s.*")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)))


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict of every document of the corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return judge(docs, fit_rules(docs, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
