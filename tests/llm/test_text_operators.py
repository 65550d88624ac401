"""Operators on training text against plain versions of what they compute, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from monsoon.llm import (compression, decontamination, html_text, language_model, near_duplicates, packing, personal_data,
                         quality_rules, repeated_passages, trees, web_archive)
from monsoon.workspace import run_dir

WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: nulls, empty and white-space texts, copies, near copies, shared passages, repeated rows."""
    base, shared = prose(1, 120), prose(2, 30)
    edited = base.copy()
    edited[60] = "changed"
    rows = [(5, " ".join(base)), (2, " ".join(edited)), (9, " ".join(base)), (1, " ".join(prose(3, 40) + shared + prose(4, 40))),
            (7, "\n".join(prose(5, 25)) + "\t " + "  ".join(shared)), (4, None), (6, ""), (8, " \n\t"), (10, "few words"), (11, "few words"),
            (12, " ".join(prose(6, 30) * 3)), (None, " ".join(prose(7, 60))), (13, " ".join(prose(8, 3000)))]
    return rows + [rows[3]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The documents with extra columns that carry names operators use inside."""
    rows = [(i, t, "k", 1, "x") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, mark int, found_id string")


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_repeated_passages_match_a_window_by_window_search(docs, texts, no_docs):
    first, expected = set(), {}
    for doc_id, text in sorted(set(texts), key=lambda r: (r[0] is not None, r[0])):
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for at in range(len(words) - 19):
            window = tuple(words[at: at + 20])
            gone |= set(range(at, at + 20)) if window in first else set()
            first.add(window)
        expected[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    rows = repeated_passages.remove_repeated_passages(docs).collect()
    assert len(rows) == len(texts)
    assert all((r.n_words, r.n_removed, r.kept) == expected[r.doc_id] for r in rows)
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0


def test_near_duplicates_join_copies_and_edits_only(docs, no_docs):
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert (classes[2], classes[5], classes[9]) == (2, 2, 2) and classes[11] == classes[10] == 10
    assert all(classes[i] == i for i in (1, 4, 6, 7, 8, 12, 13, None))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 4, 6, 7, 8, 10, 12, 13]
    assert near_duplicates.near_duplicate_classes(no_docs).count() == 0


def test_most_rows_without_a_wanted_key_are_dropped_before_the_join(spark):
    rows = spark.range(40_000).select("id", F.unhex(F.md5(F.col("id").cast("string"))).alias("key"))
    for wanted in (0, 1, 10_000):
        left = {r.id for r in near_duplicates.with_likely_keys(rows, rows.filter(f"id < {wanted}").select("key")).select("id").collect()}
        assert left >= set(range(wanted)) and len(left) - wanted < 0.15 * (40_000 - wanted)


def test_differently_extended_copies_join_their_original(spark):
    original, rows = prose(901, 1000), []
    for i in range(100):
        at = random.Random(i).randrange(1000)
        rows.append((i + 1, " ".join(original[:at] + prose(1000 + i, 180) + original[at:])))
    docs = spark.createDataFrame([(0, " ".join(original)), *rows], "doc_id long, text string")
    assert {r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == {0}


@pytest.mark.parametrize("length", [10, 40, 300])
def test_sketches_propose_texts_that_share_four_fifths_of_their_runs(length):
    originals = [prose(i, length) for i in range(500)]
    longer = [words + prose(5000 + i, (length - 4) // 4) for i, words in enumerate(originals)]
    a, b = (near_duplicates.order_sketches(pa.array([" ".join(w) for w in side])) for side in (originals, longer))
    assert (a == b).any(1).mean() >= 0.99


def test_classes_match_a_comparison_of_all_pairs(spark):
    rnd, lists = random.Random(17), []
    for i in range(40):
        words = prose(7000 + i, rnd.randint(8, 150))
        for _ in range(rnd.randint(1, 8)):
            lists.append([rnd.choice(WORDS) if rnd.random() < rnd.choice([0, 0.01, 0.04]) else w for w in words] + prose(rnd.randrange(10**6), rnd.choice([0, 0, 3])))
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(lists)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    runs = [{tuple(words[i: i + 5]) for i in range(len(words) - 4)} for words in lists]
    joined, close = list(range(len(lists))), []
    for i, a in enumerate(lists):
        for j, b in enumerate(lists[:i]):
            limit = int(0.2 * max(len(a), len(b)) + 1e-9)
            if near_duplicates.edit_distance(a, b, limit) <= limit:
                joined = [joined[i] if c == joined[j] else c for c in joined]
                if len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j]):
                    close.append(found[i] == found[j])
    assert len(close) > 50 and all(close)
    assert all(joined[i] == joined[c] for i, c in found.items())


def test_edit_distance_matches_the_full_table():
    def full(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    rnd = random.Random(1)
    for _ in range(3000):
        a, b = (rnd.choices("abc", k=rnd.randint(0, 12)) for _ in range(2))
        limit = rnd.randint(0, 9)
        assert near_duplicates.edit_distance(a, b, limit) == min(full(a, b), limit + 1)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r.node: r.component for r in near_duplicates.components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_contained_items_match_set_containment(spark, docs, texts, no_docs):
    items = [(1, " ".join(texts[0][1].split()[20:50])), (2, " ".join(prose(2, 30))), (3, "few words"), (4, None), (5, " ".join(prose(99, 40)))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    runs = lambda t, n: {tuple(w[i:i + n]) for w in [(t or "").lower().split()] for i in range(len(w) - n + 1)}
    expected = set()
    for item, asked in items:
        n = min(5, len((asked or "").split()))
        expected |= {(d, item) for d, t in texts if n and len(runs(asked, n) & runs(t, n)) >= 0.8 * len(runs(asked, n))}
    assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, bench).collect()} == expected
    kept = decontamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {d for d, _ in texts} - {d for d, _ in expected}
    assert decontamination.contained_items(no_docs, bench).count() == 0


# The personal data below is made up for the tests.
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text: str) -> list[tuple]:
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and personal_data.luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


def test_patterns_match_plain_searches():
    rnd = random.Random(2)
    pieces = ["1", "25", "0", ".", "@", "a", "b-", "+", " ", "(", ")", "-", "%", "4012888888881881", "é", "\n", "1.2.3.4"]
    for _ in range(5000):
        text = "".join(rnd.choices(pieces, k=rnd.randint(1, 24)))
        assert personal_data.pattern_spans(text) == plain_spans(text)


def test_masking_finds_what_patterns_miss(spark):
    plain = [re.sub("[0-9]", lambda m: "abcdefghij"[int(m[0])], " ".join(prose(i, 6))) for i in range(60)]  # no digits beside the numbers
    rows = [(i, f"{plain[i]} 4012888888881881 and +1 (555) 010-{i:04d} or a{i}@example.com end") for i in range(60)]
    odd = [(100, "see 4012888888881881 27 now"), (101, None), (102, ""), (103, "clean words only")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs, personal_data.fit_field(docs)).collect()}
    assert masked[3].endswith("[card] and [phone] or [email] end") and masked[100] == "see [card] 27 now"
    assert (masked[101], masked[102], masked[103]) == (None, "", "clean words only")


def test_packing_keeps_every_id_once(spark, docs, texts):
    from tokenizers import Tokenizer
    tokenizer = packing.read_tokenizer()
    plain = Tokenizer.from_str(tokenizer)
    odd = ["It's o'clock, don't. x's, «Été», É, K ſ ΑΣ. a<|endoftext|>. ***a*** 'll, dogs'. 你好,", "a\x0bb\x1cc\x85d", "QUICK, quick. Quick"]
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(50 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    pieces = packing.pack(table, tokenizer, capacity=256).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, {})[p.start] = np.frombuffer(p.ids, "<u4").tolist()
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for doc_id, text in [*texts, *((50 + i, t) for i, t in enumerate(odd))]:
        ids = [i for _, piece in sorted(by_doc[doc_id].items()) for i in piece]
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [1]
    for places in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_packing_lets_go_of_texts_it_has_tokenised():
    text, held = " ".join(prose(1, 250)), []

    def batches():
        for _ in range(20):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, pa.schema({"doc_id": pa.int64(), "text": pa.string()})) as out:
                out.write_batch(pa.record_batch({"doc_id": pa.array(range(1000)), "text": pa.array([text] * 1000)}))
            size = sink.tell()
            yield from pa.ipc.open_stream(sink.getvalue())
            del sink
            held.append(pa.total_allocated_bytes() / size)

    words = packing.WordTokenizer(packing.read_tokenizer())
    found = list(map(len, packing.packed_batches(batches(), words, 0, 2048, 1, 1 << 30)))
    assert sum(found) == 20_000 and max(found) <= packing.PIECES_AT_ONCE
    assert held[-1] - held[0] < 3


def test_best_fit_takes_the_tightest_window():
    window, offset, opened = packing.best_fit_decreasing(np.array([6, 5, 4, 3, 2]), 10)
    assert opened == 2 and window.tolist() == [0, 1, 0, 1, 1] and offset.tolist() == [0, 0, 6, 5, 8]


def test_text_statistics_match_plain_counts(texts):
    samples = [t for _, t in texts] + ["a b c a b c # |\na b\n\na b\n é é", "x\r\nx\r\n", "A  b\x0b*"]
    for text, row in zip(samples, quality_rules.text_statistics(pa.array(samples))):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 500 else set()
        assert row[:5].tolist() == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)]


def test_monotone_trees_never_fall():
    rnd = np.random.default_rng(1)
    rows = rnd.random((3000, 2))
    labels = (rows[:, 0] + 0.3 * np.sin(20 * rows[:, 0]) + 0.2 * rnd.standard_normal(3000) > 0.5).astype(float)
    model = trees.fit(rows, labels, np.array([1, 0]))
    line = np.stack([np.linspace(0, 1, 500), np.full(500, 0.5)], 1)
    assert (np.diff(model.probabilities(line)) >= -1e-12).all()
    assert ((model.probabilities(rows) > 0.5) == labels).mean() > 0.8


def test_compression_tells_held_out_texts_apart(spark):
    good = [" ".join(prose(i, 80)) for i in range(200)]
    bad = [" ".join(f"{w}$$$" for w in prose(i, 80)) for i in range(1000, 1200)]
    docs = spark.createDataFrame(list(enumerate(good + bad)) + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(400) if i % 4], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in compression.with_quality_score(docs, compression.fit_classifier(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i < 200) for i in range(0, 400, 4)]) > 0.95
    assert scores[1000] == scores[1001] and 0 <= scores[1000] <= 1


def test_base_scores_and_proper_class_probabilities(spark, docs, texts):
    model = language_model.fit_language_model(docs, frequent=50)
    lists = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for _, t in texts]
    counts = {}
    for word in (w for words in lists for w in words):
        counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    expected = sorted(sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words) for words in lists)
    scored = language_model.score_texts(docs, model).collect()
    assert np.allclose(sorted(r.base_score for r in scored), expected) and all(r.n_known == r.n_tokens for r in scored)
    assert model.train_tokens == total and all(r.score < 0 for r in scored)


def test_words_are_scored_by_the_word_before(spark, docs, texts):
    """Within its class, a word's probability is that of all its sightings after the last word, with its share as prior."""
    model = language_model.fit_language_model(docs, frequent=50, frequent_features=20)
    assert 0 < len(model.features.hashes) <= 20
    lists = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for _, t in texts]
    tokens = language_model.Tokens(pa.array([t for _, t in texts], pa.string()), model.vocabulary)
    groups = np.split(tokens.classes(), tokens.first[1:-1])
    words, pairs, followed, sizes = Counter(), Counter(), Counter(), Counter({c: 0.5 for c in range(language_model.CLASSES)})
    for text, classes in zip(lists, groups):
        for before, word, group in zip([None, *text], text, classes):
            words[word] += 1
            pairs[before, word] += 1
            followed[before, group] += 1
    for word, group in {(w, c) for text, classes in zip(lists, groups) for w, c in zip(text, classes)}:
        sizes[group] += words[word] + 0.5
    plain = np.split(model.table[tokens.contexts(), tokens.classes()].astype(float), tokens.first[1:-1])
    expected = []
    for text, classes, own in zip(lists, groups, plain):
        total = own.sum() + sum(np.log10(words[w] + 0.5) for w in text)
        for before, word, group in zip([None, *text], text, classes):
            if group > language_model.SINGLE:
                share, prior = (words[word] + 0.5) / sizes[group], language_model.PRIOR
                total += np.log10((pairs[before, word] + prior * share) / (followed[before, group] + prior) / share)
        expected.append(total)
    found = [r.score for r in language_model.score_texts(docs, model).collect()]
    assert np.allclose(sorted(found), sorted(expected), atol=1e-3)


def test_scores_do_not_depend_on_how_features_are_grouped(spark, docs, monkeypatch):
    found = []
    for tokens in (1 << 40, 20):
        monkeypatch.setattr(language_model, "GROUP", tokens)
        model = language_model.fit_language_model(docs, frequent=50, frequent_features=20)
        assert (model.gains.count() == 1) == (tokens > 20)
        found.append(sorted(r.score for r in language_model.score_texts(docs, model).collect()))
    assert np.allclose(*found, atol=1e-4)


def test_known_phrases_score_better_than_their_words_in_another_order(spark):
    rnd = random.Random(5)
    names = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in "bdfgklmnprst"]
    phrases = [rnd.sample(names, 8) for _ in range(300)]
    learned = [" ".join(w for p in rnd.choices(phrases, k=40) for w in p) for _ in range(1000)]
    known = [w for p in rnd.choices(phrases, k=100) for w in p]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(learned)], "doc_id long, text string")
    asked = spark.createDataFrame([(1, " ".join(known)), (2, " ".join(rnd.sample(known, len(known))))], "doc_id long, text string")
    scores = {r.doc_id: r.score / r.n_tokens for r in language_model.score_texts(asked, language_model.fit_language_model(docs)).collect()}
    assert scores[1] > -1.3 and scores[2] < scores[1] - 2


def test_main_text_and_minimum_cut():
    page = """<html><head><title>T</title></head><body><div id="cookie-notice">We use cookies for many things here, ok?</div><header><a href=x>Home</a>
        </header><div class="post-content"><h1>Title</h1><p>First   para of the &lt;text&gt; with many words.<p>Short.<div class="ad">Buy this fine thing now,
        friends.</div><p>Last &amp; final<script>var a = "</p>";</script> line.</div><section id=comments><p>Great, says a reader.</p></section></body>"""
    assert html_text.main_text(page) == "Title\nFirst para of the <text> with many words.\nShort.\nLast & final line."
    assert html_text.main_text(None) == html_text.main_text("<p></p>") == ""
    rnd = random.Random(4)
    for _ in range(300):
        n = rnd.randint(1, 7)
        scores = [rnd.uniform(-3, 3) for _ in range(n)]
        edges = [(rnd.randrange(n), rnd.randrange(n), rnd.uniform(0, 3)) for _ in range(rnd.randint(0, 12))]
        cost = lambda y: sum(abs(s) for s, x in zip(scores, y) if x != (s > 0)) + sum(w for a, b, w in edges if y[a] != y[b])
        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))
        assert cost(html_text.minimum_cut(scores, edges)) == pytest.approx(best)


@pytest.mark.parametrize("wrapper", ['<div class="has-sidebar">{}</div>', '<article class="post no-comments">{}</article>',
                                     '<div class="story share-enabled">{}</div>', '<div class="widget-text">{}</div>', '<form id="aspnetForm">{}</form>'])
def test_article_behind_a_wrapper_named_like_boilerplate(wrapper):
    article = "<h1>Snow in May</h1>" + "".join(f"<p>Paragraph {i} tells what happened on the mountain, hour by hour.</p>" for i in range(4))
    around = """<div class="sidebar"><p>Read this other long text about things that we sell, today.</p></div>
        <div class="comment-list"><h3>Comments</h3><p>I liked this article a lot, and I will read more of them.</p></div>
        <form class="signup"><p>Leave your address here, and we will write to you every week.</p></form>"""
    want = "\n".join(["Snow in May", *(f"Paragraph {i} tells what happened on the mountain, hour by hour." for i in range(4))])
    assert html_text.main_text(f"<body>{wrapper.format(article + around)}</body>") == want
    assert html_text.main_text(f"<body>{wrapper.format(article)}{around}</body>") == want


def test_short_items_are_found_as_runs_of_their_own_length(spark, no_docs):
    docs = spark.createDataFrame([(1, "we saw Blue  Whales today"), (2, "blue big whales"), (3, None), (4, "one two three four five six"),
                                  (4, ""), (None, "whales"), (5, "whales")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "blue whales"), (2, "Whales"), (3, "one two three four five"), (4, ""), (5, None), (6, "three four five six")],
                                  "item_id long, text string")
    found = {tuple(r) for r in decontamination.contained_items(docs, items).collect()}
    assert found == {(1, 1, 1.0), (1, 2, 1.0), (2, 2, 1.0), (None, 2, 1.0), (5, 2, 1.0), (4, 3, 1.0), (4, 6, 1.0)}
    assert decontamination.contained_items(no_docs, items).isEmpty() and decontamination.contained_items(docs, items.limit(0)).isEmpty()


def test_archive_round_trip(spark):
    body = "<p>" + "long body é " * 20
    rows = [(3, "u3", body), (1, "u1", body), (2, "u2", "tiny"), (4, None, "tiny"), (5, "u5", None), (None, "u6", body), (3, "u3", body)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = run_dir(spark, "archive-test")
    index = web_archive.write_archive(pages, folder, frame_bytes=300)
    got = sorted(((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes) for r in web_archive.read_archive(spark, folder, index).collect()), key=str)
    size = len(body.encode())
    assert got == sorted([(3, "revisit", 1, size)] * 2 + [(1, "response", None, size), (2, "response", None, 4), (4, "response", None, 4),
                                                         (5, "response", None, 0), (0, "response", None, size)], key=str)
    place = index.filter("page_id = 1").first().asDict()
    assert web_archive.read_page(folder, place) == body
