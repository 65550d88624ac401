"""The Merkle manifest against plain trees built from lists."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from monsoon.llm import manifest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and each leaf's siblings (before, after) level by level."""
    nodes, place, paths = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for path, at in zip(paths, place):
            first = at // 8 * 8
            path.append(("".join(nodes[first:at]), "".join(nodes[at + 1: first + 8])))
        place = [at // 8 for at in place]
        nodes = [digest("".join(nodes[i: i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def plain_proofs(rows: list[tuple]) -> list[tuple]:
    names = sorted({name for _, name, _, _ in rows}, key=lambda n: (n is not None, (n or "").encode()))
    members = [sorted((r for r in rows if r[1] == name), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for name in names]
    trees = [tree([r[2] for r in group]) for group in members]
    root, above = tree([subroot for subroot, _ in trees])
    out = []
    for group, (subroot, paths), rest in zip(members, trees, above):
        for (doc_id, _, leaf, delivered), path in zip(group, paths):
            for before, after in path + rest:
                delivered = digest(before + delivered + after)
            out.append((doc_id, leaf, subroot, root, digest("".join(b + a for b, a in path + rest)), delivered, delivered == root))
    return sorted(out, key=str)


def test_proofs_match_plain_trees(spark, monkeypatch):
    rows = [(i, "big", digest(f"b{i}"), digest(f"b{i}" if i % 3 else "changed")) for i in range(5000)]
    rows += [(i, f"t{i % 11}", digest(f"t{i}"), digest(f"t{i}")) for i in range(150)]
    rows += [(None, None, digest("x"), digest("x")), (7, None, digest("y"), digest("y")), (7, "", digest("z"), digest("z"))] + [rows[1]] * 2
    table = spark.createDataFrame([(*r, "k", 1) for r in rows], "doc_id long, tree string, leaf string, delivered string, node string, place int")
    assert sorted(map(tuple, manifest.merkle_proofs(table).collect()), key=str) == plain_proofs(rows)


def test_one_row_and_no_rows(spark):
    schema = "doc_id long, tree string, leaf string, delivered string"
    single = manifest.merkle_proofs(spark.createDataFrame([(1, "a", "l", "l")], schema)).first()
    assert (single.subroot, single.root, single.proof_sha256, single.verified) == ("l", "l", digest(""), True)
    assert manifest.merkle_proofs(spark.createDataFrame([], schema)).count() == 0


def test_row_digest_tells_null_from_empty(spark):
    rows = spark.createDataFrame([(1, None, "é"), (1, "", "é"), (None, "-", None)], "a int, b string, c string")
    got = [r[0] for r in rows.select(manifest.row_digest([F.col("a"), F.col("b"), F.col("c")])).collect()]
    assert got == [digest("1:1-2:é"), digest("1:10:2:é"), digest("-1:--")]
