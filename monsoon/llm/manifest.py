"""Merkle manifest of a dataset: one root that proves every row, by time-forward processing.

Nodes are labelled so that children come before parents. A priority queue ordered by label delivers child digests to
their parents; a sweep in reverse then delivers to each child the siblings that its proof needs. The queue is external:
a task holds it for one block of neighbouring leaves, and Spark's shuffle carries digests between blocks.
"""

from __future__ import annotations

import string
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monsoon.llm.stored import stored

FAN_OUT = 8
# Levels that one task climbs: a block has FAN_OUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 4
BLOCK = FAN_OUT ** BLOCK_LEVELS

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(values: list[Column]) -> Column:
    """SHA-256 over all values, each as its byte count, a colon and its text; ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def block_nodes(leaves: list[str], levels: int) -> dict[int, str]:
    """Digest of every node of a block by its label, ``level * BLOCK + place in the level``."""
    nodes = dict(enumerate(leaves))
    queue = [(BLOCK + i // FAN_OUT, i, leaf) for i, leaf in enumerate(leaves)] if levels else []
    while queue:
        label, received = queue[0][0], []
        while queue and queue[0][0] == label:
            received.append(heappop(queue)[2])
        nodes[label] = digest("".join(received))
        level, place = divmod(label, BLOCK)
        if level < levels:
            heappush(queue, ((level + 1) * BLOCK + place // FAN_OUT, place, nodes[label]))
    return nodes


def block_proofs(nodes: dict[int, str], top: tuple | None) -> dict[int, tuple | None]:
    """For each node of a block the chain ``(digests before, digests after, parent's chain)`` that its proof needs."""
    last = max(nodes)
    chains = {last: top}
    for label in sorted(nodes, reverse=True):
        level, place = divmod(label, BLOCK)
        if level:
            first = (level - 1) * BLOCK + place * FAN_OUT
            # A level's labels end where its nodes do, so a last run may be short.
            run = [child for child in range(first, min(first + FAN_OUT, level * BLOCK)) if child in nodes]
            for child in run:
                before, after = ("".join(nodes[c] for c in part) for part in (range(first, child), range(child + 1, run[-1] + 1)))
                chains[child] = (before, after, chains[label])
    return chains


def _levels(total: int) -> int:
    """Levels between ``total`` nodes and their common root, at most those of one block."""
    levels = 0
    while total > 1 and levels < BLOCK_LEVELS:
        total, levels = -(-total // FAN_OUT), levels + 1
    return levels


def _in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` within each ``tree`` in the given order, and the tree's ``total``.

    Rows are sorted by ranges. Only counts of each range are summed up, so no tree is gathered in one task.
    """
    spread = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = stored(spread.withColumns({"range": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "leaves")
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = stored(dealt.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "tree", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("total")), "ranges")
    return dealt.join(ranges, ["tree", "range"]).withColumn("place", F.col("at") + F.col("shift")).drop("range", "at", "shift")


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """Nodes ``tree, place, total, node`` after each round of ``BLOCK_LEVELS`` levels; the last has one node a tree."""
    def up(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        total = block["total"][0].as_py()
        levels = _levels(total)
        nodes = block_nodes(block["node"].to_pylist(), levels)
        return pa.table({"tree": block["tree"][:1], "place": pa.array([block["place"][0].as_py() // BLOCK], pa.int64()),
                         "total": pa.array([-(-total // FAN_OUT ** levels)], pa.int64()), "node": [nodes[max(nodes)]]})

    rounds = [leaves]
    while (rounds[-1].agg(F.max("total")).first()[0] or 0) > 1:
        blocks = rounds[-1].select("tree", "place", "total", "node").groupBy("tree", F.expr(f"place div {BLOCK}"))
        rounds.append(stored(blocks.applyInArrow(up, "tree string, place long, total long, node string"), "nodes"))
    return rounds


CHAIN = "chain array<struct<before: string, after: string>>"


def _chain_of(steps: list[dict]) -> tuple | None:
    chain = None
    for step in reversed(steps):
        chain = (step["before"], step["after"], chain)
    return chain


def _steps_of(chain: tuple | None) -> list[dict]:
    steps = []
    while chain:
        steps.append({"before": chain[0], "after": chain[1]})
        chain = chain[2]
    return steps


def _deliver(nodes: DataFrame, tops: DataFrame, results, schema: str) -> DataFrame:
    """Hands the chains of ``tops`` (``tree, place, chain``) down to ``nodes``, one round of levels below."""
    def down(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        found = block_nodes(block["node"].to_pylist(), _levels(block["total"][0].as_py()))
        chains = block_proofs(found, _chain_of(top["chain"][0].as_py()))
        return results(block, [chains[i] for i in range(len(block))], top)

    blocks = nodes.groupBy("tree", F.expr(f"place div {BLOCK}"))
    return blocks.cogroup(tops.groupBy("tree", "place")).applyInArrow(down, schema)


def _chains(block: pa.Table, chains: list, top: pa.Table) -> pa.Table:
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return pa.table({"tree": block["tree"], "place": block["place"], "node": block["node"], "chain": pa.array(map(_steps_of, chains), kind),
                     "subroot": pa.chunked_array([top["subroot"].combine_chunks().take(pa.array([0] * len(block)))])})


CHAINS = f"tree string, place long, node string, {CHAIN}, subroot string"


def _proofs(block: pa.Table, chains: list, top: pa.Table) -> pa.Table:
    """Each leaf's proof, and the root folded from the delivered digest and the siblings."""
    proofs, folded = [], []
    for node, chain in zip(block["delivered"].to_pylist(), chains):
        siblings = []
        while chain:
            before, after, chain = chain
            siblings += before, after
            node = digest(before + node + after)
        proofs.append(digest("".join(siblings)))
        folded.append(node)
    same = pa.array(np.zeros(len(block), np.int64))
    return pa.table({"doc_id": block["doc_id"], "leaf": block["node"], "subroot": top["subroot"].take(same),
                     "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})


def merkle_proofs(rows: DataFrame) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for each row of ``rows``.

    ``rows`` has ``doc_id``, ``tree`` (its subtree's name, or null), ``leaf`` (a digest in hex) and ``delivered``, the digest
    to check. Leaves ascend by id within a tree, null ids first, and rows of one id by digest. Every eight
    neighbours have one parent; the subtrees' roots ascend by name, null first, and are joined in the same way.
    ``proof_sha256`` covers the siblings on a leaf's way to the root, ``folded_root`` is what they make of ``delivered``. Repeated
    rows are leaves of their own; no rows give no proofs.
    """
    id_type = rows.schema["doc_id"].dataType.simpleString()
    # A mark before the name keeps a null name apart from an empty one, and before all others.
    named = rows.select("doc_id", F.when(F.col("tree").isNull(), "").otherwise(F.concat(F.lit("="), F.col("tree").cast("string"))).alias("tree"),
                        F.col("leaf").alias("node"), "delivered")
    rounds = _climb(stored(_in_order(named, ["doc_id", "node"]), "leaves"))
    subroots = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    above = _climb(stored(_in_order(subroots, ["name"]), "subroots"))

    root = above[-1].select("node").first()
    tops = above[-1].select("tree", "place", F.expr("array()").cast(CHAIN.split(" ", 1)[1]).alias("chain"), F.lit("").alias("subroot"))
    for nodes in reversed(above[:-1]):
        tops = stored(_deliver(nodes.select("tree", "place", "total", "node"), tops, _chains, CHAINS), "chains")
    names = above[0].select("place", "name")
    tops = names.join(tops.select("place", "chain"), "place").select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "chain")
    tops = tops.join(rounds[-1].select("tree", F.col("node").alias("subroot")), "tree")
    for nodes in reversed(rounds[1:-1]):
        tops = stored(_deliver(nodes, tops, _chains, CHAINS), "chains")
    schema = f"doc_id {id_type}, leaf string, subroot string, proof_sha256 string, folded_root string"
    proofs = _deliver(rounds[0], tops, _proofs, schema)
    proofs = proofs.withColumn("root", F.lit(root[0] if root else None).cast("string"))
    return proofs.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def verified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest's proof of every document, checked against copies of which a third has its capitals lower-cased."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    values = {name: F.col(name) for name in COLUMNS}
    changed = values | {"text": F.translate("text", string.ascii_uppercase, string.ascii_lowercase)}
    leaf = row_digest(list(values.values()))
    picked = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select("doc_id", F.col("lang").alias("tree"), leaf.alias("leaf"),
                         F.when(picked, row_digest(list(changed.values()))).alias("changed"))
    return merkle_proofs(leaves.select("doc_id", "tree", "leaf", F.coalesce("changed", "leaf").alias("delivered")))
