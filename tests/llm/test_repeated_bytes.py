"""Removal of repeated byte strings against a plain search for each string."""

from __future__ import annotations

import random

import pytest

from monsoon.llm import joins, repeated_bytes


def plain_removal(rows: list[tuple], length: int) -> list[tuple]:
    """Rows with one id and text count as one document."""
    seen, out = {}, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - length + 1):
            if seen.setdefault(data[at: at + length], (doc_id, at)) != (doc_id, at):
                gone[at: at + length] = [True] * length
        holes = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(data), sum(gone), holes, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=str)


def made_up_rows() -> list[tuple]:
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choices("abcdeé ", k=rnd.randint(2, 9)))
    shared = ["".join(word() for _ in range(40)) for _ in range(6)]
    rows = []
    for i in range(120):
        text = "".join(word() for _ in range(rnd.randint(0, 30)))
        for _ in range(rnd.randint(0, 3)):
            part = rnd.choice(shared)
            at = rnd.randrange(len(part))
            text += part[at: at + rnd.randint(1, 200)] + word()
        rows.append((i, text))
    return rows + [(200, None), (201, ""), (202, "=" * 500), (203, "ab" * 90), (204, "é" * 120), (None, shared[0] + shared[1]), (3, rows[3][1])]


@pytest.mark.parametrize("length", [20, 21, 100])
def test_removal_matches_plain_search(spark, monkeypatch, length):
    # Small settings, so that texts span several chunks and frequent keys are dealt apart.
    monkeypatch.setattr(repeated_bytes, "_CHUNK", 256)
    monkeypatch.setattr(joins, "FREQUENT", 300)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, least int, mark string")
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_bytes.remove_repeated_bytes(docs, length).collect()]
    assert sorted(got, key=str) == plain_removal(rows, length)


def test_empty_table(spark):
    assert repeated_bytes.remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
