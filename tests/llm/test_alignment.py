"""Alignment of two tokenizers against a plain search for common token ends."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from monsoon.llm import alignment


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plain_alignment(texts: list[str | None], files: tuple[str, str]) -> list[tuple]:
    pair = alignment.TokenizerPair(*files)
    links, rows = [], Counter()
    for text in texts:
        a = pair.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pair.b.encode(text) if text else []
        spelled = [[tokens[i] for i in ids] for tokens, ids in ((pair.a_bytes, a), (pair.b_bytes, b))]
        if not text or any(b"".join(tokens) != (" " + text).encode() for tokens in spelled):
            links.append((0, 0, 0, Counter()))
            continue
        a_ends, b_ends = (np.cumsum([len(t) for t in tokens]) for tokens in spelled)
        common = np.intersect1d(a_ends, b_ends)
        a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        found = Counter((a[i], b[j]) for i in range(len(a)) for j in range(len(b)) if a_group[i] == b_group[j])
        rows.update(found.keys())
        links.append((len(a), len(b), len(common), found))
    most = {}
    for (x, _), n in rows.items():
        most[x] = max(most.get(x, 0), n)
    return [(a, b, groups, sum(found.values()), sum(n for pair, n in found.items() if rows[pair] == most[pair[0]]),
             sum(n * rows[pair] for pair, n in found.items())) for a, b, groups, found in links]


TEXTS = ["The quick brown fox, naïve façade.", "The quick brown fox again", "the the the", None, "", " ", "  lead  and trail  ", "a\t\n b \n c",
         "<|endoftext|> and <s> are plain text", "▁ stands for a space elsewhere", "नमस्ते 😀😀 你好", "x" * 300, "=" * 700 + " " * 90 + "end",
         "a᠎ b \x85 c\x1c d e　f \x00 g", "The quick brown fox again"]


def test_alignment_matches_common_ends(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "FREQUENT", 40)
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(TEXTS)], "doc_id long, text string, row int, pair int")
    got = {r.doc_id: tuple(r)[1:7] for r in alignment.token_alignment(docs, *files).collect()}
    assert [got[i] for i in range(len(TEXTS))] == plain_alignment(TEXTS, files)


def test_empty_table_and_digest(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.token_alignment(docs, *files).count() == 0
    pair = alignment.TokenizerPair(*files)
    pair.encode(["one"] * 3)
    assert alignment._aligned(pair, [None, ""])["groups_sha256"].to_pylist() == ["", ""]


def test_shared_ends_and_large_groups(monkeypatch):
    rnd = random.Random(3)
    for _ in range(500):
        last = rnd.randint(1, 60)
        a, b = (np.array(sorted({last, *rnd.sample(range(1, last + 1), rnd.randint(0, last))})) for _ in "ab")
        a_cut, b_cut = alignment.shared_ends(a, b)
        assert (a_cut == np.isin(a, b)).all() and (b_cut == np.isin(b, a)).all()
    sides = np.array([1, 2, 2, 3]), np.array([5, 5, 6]), np.array([1, 3]), np.array([1, 2])

    def links():
        counts = Counter()
        for group, a, b, n in zip(*alignment.token_links(*sides)):
            counts[int(group), int(a), int(b)] += int(n)
        return counts

    small = links()
    monkeypatch.setattr(alignment, "LARGE_GROUP", 1)
    assert links() == small and small[1, 2, 5] == 2
