"""Quality classifier by compression: which of two dictionaries shortens a text more.

One Zstandard dictionary is built from good and one from bad labelled text. Texts are cut into blocks,
each block is compressed with both, and the difference of the two sizes per byte of text, calibrated by
a logistic curve, is the score. The curve also sees the compressed share itself, since a text that repeats
itself shrinks to little with either dictionary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm.labels import fold_of, labelled_sample

BLOCK = 2048


def blocks(data: bytes) -> Iterator[bytes]:
    for at in range(0, len(data), BLOCK):
        yield data[at: at + BLOCK]


@dataclass
class CompressionModel:
    """Two dictionaries and the weights of the calibration's terms."""

    good: bytes
    bad: bytes
    weights: np.ndarray | None = None

    def sizes(self, texts: Iterable[bytes]) -> np.ndarray:
        """Size of each text, and its compressed size with the good and with the bad dictionary."""
        packers = [zstandard.ZstdCompressor(level=3, dict_data=_prepared(d), write_content_size=False, write_dict_id=False)
                   for d in (self.good, self.bad)]
        out = []
        for text in texts:
            good = bad = 0
            for block in blocks(text):
                good += len(packers[0].compress(block))
                bad += len(packers[1].compress(block))
            out.append((len(text), good, bad))
        return np.array(out, float).reshape(-1, 3)

    def scores(self, texts: Iterable[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_terms(self.sizes(texts)) @ self.weights, -50, 50)))


def _terms(sizes: np.ndarray) -> np.ndarray:
    """Terms of the calibration: 1, the size difference per byte (also where texts are long), and the compressed share."""
    length, good, bad = sizes.T
    difference = (bad - good) / np.maximum(length, 1)
    share = np.where(length > 0, (good + bad) / np.maximum(2 * length, 1), 0.4)
    trust = np.minimum(length, BLOCK) / BLOCK
    return np.stack([np.ones(len(length)), 10 * difference, 10 * difference * trust, np.log(share), np.log(share) ** 2,
                     np.log(share) * trust], 1)


def _prepared(data: bytes) -> zstandard.ZstdCompressionDict:
    dictionary = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=3)
    return dictionary


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """Content of a trained dictionary, or the joined samples where there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=64, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[:size] or b"\n" * 8


def _calibrate(terms: np.ndarray, labels: np.ndarray, good_share: float) -> np.ndarray:
    """Logistic fit by Newton steps with a weak pull towards 0, moved to the share of good labels at large."""
    pull = np.full(terms.shape[1], 0.1)
    pull[0] = 1e-3
    weights = np.zeros(terms.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(terms @ weights, -30, 30)))
        gradient = terms.T @ (p - labels) + pull * weights
        weights -= np.linalg.solve((terms * (p * (1 - p))[:, None]).T @ terms + np.diag(pull), gradient)
    drawn = (labels.sum() + 1) / (len(labels) + 2)
    weights[0] += np.log(good_share / (1 - good_share)) - np.log(drawn / (1 - drawn))
    return weights


def fit_classifier(docs: DataFrame, labels: DataFrame, rows: int = 6000, sample_blocks: int = 6000,
                   dictionary_bytes: int = 112_640) -> CompressionModel:
    """Builds the dictionaries and the calibration from at most ``rows`` labelled documents.

    Two thirds of them give the dictionaries, through at most ``sample_blocks`` blocks of 2 KB for each
    label, drawn over the whole texts; the last third gives the calibration. Without labels of both
    kinds every score is close to the share of good labels.
    """
    @F.arrow_udf("array<binary>")
    def cut(texts: pa.Array) -> pa.Array:
        return pa.array([list(blocks(t)) for t in texts.fill_null("").cast(pa.binary()).to_pylist()], pa.list_(pa.binary()))

    sample = labelled_sample(docs, labels, rows).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(3)))
    pieces = sample.filter("part < 2").select("label", F.explode(cut("text")).alias("block"))
    drawn = []
    for label in (1, 0):
        chosen = pieces.filter(F.col("label") == label).orderBy(F.xxhash64("block"), "block").limit(sample_blocks)
        drawn.append([bytes(r.block) for r in chosen.select("block").collect()])
    model = CompressionModel(*(_dictionary(d, dictionary_bytes) for d in drawn))

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array(list(model.sizes(_bytes_of(texts))), pa.list_(pa.float64()))

    held = sample.filter("part = 2").select("label", measured("text").alias("sizes")).toPandas()
    counts = {r.quality: r["count"] for r in labels.filter("quality IN (0, 1)").groupBy("quality").count().collect()}
    good_share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    sizes = np.array([list(s) for s in held["sizes"]], float).reshape(-1, 3)
    model.weights = _calibrate(_terms(sizes), held["label"].to_numpy(float), good_share)
    return model


def _bytes_of(texts: pa.Array) -> Iterator[bytes]:
    for text in texts:
        value = text.as_buffer() if text.is_valid else None
        yield value.to_pybytes() if value is not None else b""


def with_quality_score(docs: DataFrame, model: CompressionModel, column: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality of each whole text.

    A null text scores like an empty one: the calibration's value for no difference. Rows are scored one by
    one, so repeated rows and ids need no care; other columns pass through.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(_bytes_of(texts)))

    return docs.withColumn(column, score.asNondeterministic()("text"))


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score of every document; a third of the ids, by hash, is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_classifier(docs, labels.filter(fold_of(F.col("doc_id"), 3) != 1))
    scored = with_quality_score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(fold_of(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
