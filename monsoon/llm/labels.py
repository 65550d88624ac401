"""Bounded samples of labelled documents, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``; null for a null id."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, label: str = "quality") -> DataFrame:
    """``doc_id, text, label`` of at most ``rows`` labels, drawn by a hash of the id.

    The draw does not depend on partitions or row order. Half of the rows at most is kept for
    each label value, so a rare label is not crowded out. Ids with a null label are skipped.
    The sample is bounded by ``rows``, which is why it is broadcast to the documents.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("doc_id IS NOT NULL AND label IN (0, 1)")
    draw = F.xxhash64("doc_id", F.lit(11))
    picked = [known.filter(F.col("label") == value).orderBy(draw, "doc_id").limit(rows // 2) for value in (0, 1)]
    chosen = picked[0].unionByName(picked[1])
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
