"""Stages of the corpus pipeline on odd rows: nulls, repeated rows, empty tables and columns with unlucky names."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, _hit string, _name int, _key long, _quality double"


def prose(seed: int, n: int, letters: str = "aeioulmnrst") -> str:
    """``n`` words drawn from 60 that the letters give."""
    rnd = random.Random(letters)
    words = ["".join(rnd.choice(letters) for _ in range(rnd.randint(5, 9))) for _ in range(60)]
    return " ".join(random.Random(seed).choices(words, k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels by which texts of words are good and texts of digits are bad, and one benchmark item."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, i % 2) for i in range(100, 400)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(7, 12))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    labelled = [(i, prose(i, 40 + i % 83, "aeioulmnrst" if i % 2 else "0123456789")) for i in range(100, 400)]
    copied = prose(1, 100)
    # The address is made up for the test.
    odd = [(1, copied), (1, copied), (2, copied + " end"), (3, f"{prose(3, 40)} {prose(7, 12)} {prose(4, 40)}"),
           (4, f"{prose(5, 40)} write to someone@example.org {prose(6, 40)}"), (5, None), (5, None), (6, ""), (None, prose(8, 60))]
    return spark.createDataFrame([(*row, "h", 1, 2, 0.1) for row in labelled + odd], SCHEMA)


def ids(frame) -> list:
    return sorted((r.doc_id for r in frame.select("doc_id").collect()), key=str)


def test_each_stage_takes_effect_and_keeps_columns(spark, docs, folder):
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality classifier"](spark, docs, folder)
    kept = set(ids(good))
    assert good.schema == docs.schema and {1, 2, 3, 4, None} <= kept
    assert {i for i in range(100, 400) if i % 2} <= kept and not {i for i in range(100, 400) if not i % 2} & kept

    single = stages["near duplicates"](spark, docs, folder)
    assert single.schema == docs.schema
    assert ids(single) == sorted([*range(100, 400), 1, 3, 4, 5, 6, None], key=str)

    clean = stages["benchmark decontamination"](spark, docs, folder)
    assert clean.schema == docs.schema and ids(clean) == [i for i in ids(docs) if i != 3]

    masked = stages["personal data"](spark, docs, folder)
    assert masked.schema == docs.schema and ids(masked) == ids(docs)
    text = masked.filter("doc_id = 4").first().text
    assert "[email]" in text and "someone@example.org" not in text
    assert masked.filter("doc_id = 5 AND text IS NULL").count() == 2

    packed = stages["packing"](spark, docs, folder)
    lengths = packed.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("n")).filter("doc_id IN (5, 6)").collect()
    assert sorted((r.doc_id, r.doc_tokens, r.n) for r in lengths) == [(5, 1, 2), (6, 1, 1)]
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(ids(docs))


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_an_empty_table_stays_empty(spark, docs, folder, stage):
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs.limit(0), folder).isEmpty()
