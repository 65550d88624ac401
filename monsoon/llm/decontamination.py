"""Benchmark items inside documents, found by MinHash containment search in Spark SQL functions alone.

Items are partitioned by size. An item's sketch holds its smallest word-run hashes, and more of them the larger its
size class, so that a document with the asked share of the item's runs must hold one of them. Documents with a hit
are then compared with the item run by run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.workspace import shared_dir

RUN = 5
# Up to this many rows of two numbers are sent to every executor; beyond it Spark joins by shuffling.
BROADCAST_ROWS = 500_000


def words_of(text: Column) -> Column:
    """Lower-case words between ASCII white space; none for null."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[\\x09-\\x0D ]+"), lambda w: w != "")


def _runs(words: str, length: int, build: Callable[[Column], Column]) -> Column:
    """An array with ``build(place)`` for each run of ``length`` words in column ``words``; empty for fewer words."""
    last = F.size(words) - length
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), build)).otherwise(F.array())


def run_hashes(words: str, length: int = RUN) -> Column:
    return _runs(words, length, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(length))))


def run_texts(words: str, length: int = RUN) -> Column:
    return _runs(words, length, lambda i: F.array_join(F.slice(words, i + 1, F.lit(length)), " "))


def item_runs(words: str, runs: Callable[[str, int], Column]) -> Column:
    """An item's runs of five words; an item of one to four words is one run of its own length."""
    found = runs(words, RUN)
    for length in range(1, RUN):
        found = F.when(F.size(words) == length, runs(words, length)).otherwise(found)
    return found


def run_lengths(items: DataFrame) -> list[int]:
    """Lengths of the runs that items have: five, and any of one to four that is a whole item."""
    sizes = items.select(F.size(words_of(F.col("text"))).alias("n")).filter(F.col("n").between(1, RUN - 1)).distinct()
    return [RUN, *sorted(row.n for row in sizes.collect())]


def _sized(frame: DataFrame) -> DataFrame:
    """``frame`` marked for broadcast if a count shows that it is small."""
    return F.broadcast(frame) if frame.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else frame


def item_sketches(items: DataFrame, share: float) -> DataFrame:
    """``hash, item_id``: the sketch of each item.

    Of ``n`` distinct runs a document with the asked share lacks at most ``(1 - share) * n``; one more than that,
    counted for the largest ``n`` of the size class (a power of two), cannot all be lacking. From 40 hashes on, the
    chance that all of them are lacking is below 10^-25 at a share of 0.8, so larger classes keep 40.
    """
    runs = items.select("item_id", words_of(F.col("text")).alias("w")).select("item_id", F.array_sort(F.array_distinct(item_runs("w", run_hashes))).alias("runs"))
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.size("runs"), F.lit(1)))))
    size = F.least(F.floor(largest * (1 - share)) + 1, F.lit(40)).cast("int")
    return runs.select("item_id", F.explode(F.slice("runs", F.lit(1), size)).alias("hash")).distinct()


def contained_items(docs: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """``doc_id, item_id, containment`` for each item of which a document holds at least ``share`` of the word runs.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Case is ignored. An item
    of one to four words is contained where these words follow each other, however common they are; an item without
    words is never reported. Rows under one id, null too, are judged one by one and the id gets
    the highest containment; repeated rows change nothing.
    """
    shared_dir(docs.sparkSession)
    docs, items = docs.select("doc_id", "text"), items.select("item_id", "text")
    lengths = run_lengths(items)
    sketches = _sized(item_sketches(items, share).checkpoint())
    hashed = docs.select("doc_id", words_of(F.col("text")).alias("w")).select("doc_id", F.explode(F.concat(*(run_hashes("w", n) for n in lengths))).alias("hash"))
    found = hashed.join(sketches, "hash").select("doc_id", "item_id").distinct().checkpoint()
    marked = _sized(found.select(F.col("doc_id").alias("found_id")).distinct())
    suspects = (docs.join(marked, F.col("doc_id").eqNullSafe(F.col("found_id")), "left_semi")
                .select("doc_id", words_of(F.col("text")).alias("w")).select("doc_id", F.array_distinct(F.concat(*(run_texts("w", n) for n in lengths))).alias("doc_runs")))
    asked = items.select("item_id", words_of(F.col("text")).alias("w")).select(
        F.col("item_id").alias("asked_id"), F.array_distinct(item_runs("w", run_texts)).alias("item_runs"))
    pairs = (found.withColumnRenamed("doc_id", "found_id")
             .join(asked, F.col("item_id").eqNullSafe(F.col("asked_id"))).select("found_id", "item_id", "item_runs"))
    held = F.size(F.array_intersect("item_runs", "doc_runs")) / F.size("item_runs")
    return (pairs.join(suspects, F.col("found_id").eqNullSafe(F.col("doc_id"))).select("doc_id", "item_id", held.alias("containment"))
            .filter(F.col("containment") >= share).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def drop_contaminated(docs: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """``docs`` without the ids that hold a benchmark item; all columns pass through."""
    hit = f"hit_{uuid.uuid4().hex}"
    hits = contained_items(docs, items, share).select(F.col("doc_id").alias(hit)).distinct()
    return docs.join(hits, F.col("doc_id").eqNullSafe(F.col(hit)), "left_anti")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return contained_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
