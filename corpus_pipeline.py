"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and the folder of the input tables. Its
result is written as Parquet in the cluster's shared folder and read again for the next stage, so a lost executor
never costs more than one stage. All stages but the last return the columns they got, whatever their names; an empty
table stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from monsoon.llm import compression, decontamination, near_duplicates, packing, personal_data
from monsoon.workspace import run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the compression classifier takes for bad; it learns from the labelled ones.

    A null text is judged like an empty one. Rows are judged one by one, so repeated rows share their fate.
    """
    score = f"quality_{uuid.uuid4().hex}"
    model = compression.fit_classifier(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return compression.with_quality_score(docs, model, score).filter(f"{score} >= 0.5").drop(score)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near duplicates, and one row of repeated ones.

    Rows with a null text have no copies and stay, one for each id.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops every row whose id has a text that holds a benchmark item; null and empty texts hold none."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces e-mail and IP addresses, card and phone numbers by their kind; null texts and repeated rows stay."""
    return personal_data.mask_personal_data(docs, personal_data.fit_field(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenises the documents and packs them into sequences of at most 2048 ids.

    A null or empty text is its end mark alone, and repeated rows are packed as often as they occur.
    """
    return packing.pack(docs, packing.read_tokenizer())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over ``documents`` and returns the pieces of the packed sequences."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
