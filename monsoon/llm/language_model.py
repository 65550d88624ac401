"""Text probabilities by word counts and a hashed maximum-entropy model.

The model factors a word's probability into that of its class, given the two words before it, and that of the word
within the class. The class probability is a softmax over hashed features of the context: the last word, the one
before it (a skip feature) and both together. Within its class, a word's probability comes from how often it follows the
last word, of all words of the class that do; the word's share of the class over all training text is the prior. These
features, every pair of words and every word with the class after it, are counted in a table that grows with the corpus.
Each row of that table holds one of many groups of features as arrays, so that a task sorts and searches whole groups.

Words are folded to lower case (ASCII) and told apart by 64-bit hashes. Each text ends with an end token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm.labels import fold_of
from monsoon.llm.stored import stored
from monsoon.llm.words import Words, mix, parts
from monsoon.workspace import shared_dir

END = np.uint64(0x5EED)
SINGLE = 31            # most frequent words with a class of their own
CLASSES = SINGLE + 33  # the end token's class and 32 classes by a word's last letter
CONTEXTS = 128         # frequent words keep their own context, others share the upper half by hash
CROSSED = 2048         # hashed features of the last two words together
FEATURES = 2 * CONTEXTS + CROSSED
PRIOR = 100.0          # a word's share of its class weighs as much as this many sightings after the last word
GROUP = 250_000        # a group of features stands for about so many tokens, whatever the corpus holds
SLICES = 2             # rare features are looked up in so many steps, each with its share of the disk space


@dataclass
class Vocabulary:
    """Frequent words by hash, in order of the hash: their log10(count + 0.5) and their frequency rank."""

    hashes: np.ndarray
    logs: np.ndarray
    ranks: np.ndarray


@dataclass
class KnownFeatures:
    """Features by hash, in order of the hash, and their gains."""

    hashes: np.ndarray
    gains: np.ndarray

    def find(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``features`` are among these, and their gains (0 for others)."""
        if not len(self.hashes):
            return np.zeros(len(features), bool), np.zeros(len(features))
        at = np.minimum(np.searchsorted(self.hashes, features), len(self.hashes) - 1)
        known = self.hashes[at] == features
        return known, np.where(known, self.gains[at], 0.0)


class Tokens:
    """Hashes, last letters and frequency ranks of all tokens of a run of texts; ``first`` as in ``Words``."""

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary | None = None):
        words = Words(texts, fold_case=True)
        count = len(words) + len(texts)
        self.first = words.first + np.arange(len(texts) + 1)
        self.hashes, self.letters = np.full(count, END), np.zeros(count, np.int64)
        place = np.arange(len(words)) + words.text_numbers()
        self.hashes[place] = words.hashes
        self.letters[place] = words.data[words.ends - 1] & 31
        if vocabulary is not None:
            at = np.minimum(np.searchsorted(vocabulary.hashes, self.hashes), max(len(vocabulary.hashes) - 1, 0))
            self.frequent = vocabulary.hashes[at] == self.hashes if len(vocabulary.hashes) else np.zeros(count, bool)
            self.ranks = np.where(self.frequent, vocabulary.ranks[at], 1 << 40) if len(vocabulary.hashes) else np.full(count, 1 << 40)
            self.logs = np.where(self.frequent, vocabulary.logs[at], 0.0) if len(vocabulary.hashes) else np.zeros(count)

    def classes(self) -> np.ndarray:
        own = np.where(self.ranks < SINGLE, self.ranks, SINGLE + 1 + self.letters)
        return np.where(self.hashes == END, SINGLE, own)

    def contexts(self) -> np.ndarray:
        """Number of the pair of words before each token. A text begins as if after two end tokens."""
        half = CONTEXTS // 2
        own = np.where(self.ranks < half - 1, self.ranks + 1, half + (self.hashes >> np.uint64(20)).astype(np.int64) % half)
        own[self.hashes == END] = 0
        last = np.concatenate([[0], own[:-1]]) if len(own) else own
        before = np.concatenate([[0], last[:-1]]) if len(own) else own
        before[self.first[:-1]] = 0
        return last * CONTEXTS + before

    def followers(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens whose class holds several words, and two features of each: the word before with the class, and with the word.

        An end token stands before each text.
        """
        at = np.flatnonzero(classes > SINGLE)
        before = mix(np.concatenate([[END], self.hashes[:-1]])[at], 3)
        return at, mix(before + classes[at].astype(np.uint64), 4), mix(before + self.hashes[at], 5)

    def groups(self, at: np.ndarray, contexts: np.ndarray, pairs: np.ndarray, groups: int) -> np.ndarray:
        """Group of each feature of ``followers``, all contexts first. All pairs that end in the same rare word share one."""
        keys = np.concatenate([contexts, np.where(self.frequent[at], pairs, self.hashes[at])])
        return (keys % np.uint64(groups)).astype(np.int64)


def _features(context: np.ndarray) -> np.ndarray:
    """The three features that each context switches on."""
    last, before = np.divmod(context, CONTEXTS)
    crossed = mix(context.astype(np.uint64), 9) % np.uint64(CROSSED)
    return np.stack([last, CONTEXTS + before, 2 * CONTEXTS + crossed.astype(np.int64)], 1)


def _log_softmax(weights: np.ndarray, context: np.ndarray) -> np.ndarray:
    scores = weights[_features(context)].sum(1)
    scores -= scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def _added_up(found: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Adds up the last column by the first, before anything is shuffled. The columns between depend on the first."""
    held: list[tuple[np.ndarray, ...]] = []
    size = 0

    def merged() -> tuple[np.ndarray, ...]:
        keys, *others, n = zip(*held)
        distinct, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        return distinct, *(np.concatenate(c)[first] for c in others), np.bincount(place, np.concatenate(n)).astype(np.int64)

    for columns in found:
        held.append(columns)
        size += len(columns[0])
        if size > 700_000:
            held = [merged()]
            size = len(held[0][0])
            if size > 450_000:
                yield held.pop()
                size = 0
    if held:
        yield merged()


def count_words(texts: DataFrame) -> DataFrame:
    """``word, letter, n``: occurrences of every token."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for part in parts(batch.column("text")):
                tokens = Tokens(part)
                distinct, first, n = np.unique(tokens.hashes, return_index=True, return_counts=True)
                yield distinct, tokens.letters[first], n

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, letters, n in _added_up(found(batches)):
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(letters.astype(np.int8)), pa.array(n)], ["word", "letter", "n"])

    return texts.select("text").mapInArrow(count, "word long, letter byte, n long").groupBy("word", "letter").agg(F.sum("n").alias("n"))


def _grouped(groups: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each of ``groups`` that occurs: its number, and its part of every column as bytes."""
    order = np.argsort(groups.astype(np.min_scalar_type(int(groups.max(initial=0)))), kind="stable")
    groups = groups[order]
    cuts = np.flatnonzero(np.diff(groups, prepend=-1))
    ends = np.append(cuts, len(groups))
    arrays = [pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer((ends * c.itemsize).astype(np.int32)), pa.py_buffer(c[order])])
              for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(groups[cuts], pa.int64()), *arrays], ["group", *columns])


def _column(rows: pa.Table | pa.RecordBatch, name: str, kind: type) -> np.ndarray:
    """A column of ``_grouped`` rows, put together again."""
    return np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)


def count_features(texts: DataFrame, vocabulary: Vocabulary, sizes: np.ndarray, groups: int) -> DataFrame:
    """``group, features, counts, gains``: every feature of ``Tokens.followers``, how often it occurs and its gain.

    The gain is what the feature adds to the log10 of a word's share of its class (``sizes``). With n(v, c) words of
    class c seen after v, and n(v, w) times w, the word's probability within its class is
    (n(v, w) + PRIOR * share) / (n(v, c) + PRIOR). Features never seen add nothing.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for part in parts(batch.column("text")):
                tokens = Tokens(part, vocabulary)
                classes = tokens.classes()
                at, contexts, pairs = tokens.followers(classes)
                frequent, none = tokens.frequent[at], np.zeros(len(at))
                # A rare word's share is known once all pairs that end in it are counted; until then its class stands here.
                shares = np.where(frequent, 10 ** tokens.logs[at] / sizes[classes[at]], -classes[at])
                words = np.where(frequent, np.uint64(0), tokens.hashes[at])
                features, first, n = np.unique(np.concatenate([contexts, pairs]), return_index=True, return_counts=True)
                yield (features, tokens.groups(at, contexts, pairs, groups)[first].astype(np.int32), np.concatenate([none, shares])[first].astype(np.float32),
                       np.concatenate([none.astype(np.uint64), words])[first], n)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for features, numbers, shares, words, n in _added_up(found(batches)):
            yield _grouped(numbers, {"features": features, "shares": shares, "words": words, "counts": n})

    def add_up(rows: pa.Table) -> pa.Table:
        features, first, place = np.unique(_column(rows, "features", np.uint64), return_index=True, return_inverse=True)
        n = np.bincount(place, _column(rows, "counts", np.int64))
        shares, words = _column(rows, "shares", np.float32)[first].astype(float), _column(rows, "words", np.uint64)[first]
        rare = np.flatnonzero(words)
        place = np.unique(words[rare], return_inverse=True)[1]
        shares[rare] = (np.bincount(place, n[rare])[place] + 0.5) / sizes[-shares[rare].astype(np.int64)]
        pair = shares > 0
        gains = np.log10(1 + n / (PRIOR * np.where(pair, shares, 1))) * np.where(pair, 1, -1)
        columns = {"features": features, "counts": n.astype(np.int64), "gains": gains.astype(np.float32)}
        return pa.Table.from_batches([_grouped(np.full(len(features), rows.column("group")[0].as_py()), columns)])

    counted = texts.select("text").mapInArrow(count, "group long, features binary, shares binary, words binary, counts binary")
    return counted.groupBy("group").applyInArrow(add_up, "group long, features binary, counts binary, gains binary")


def _frequent_features(features: DataFrame, most: int) -> KnownFeatures:
    """At most ``most`` of the most frequent features of ``count_features``."""
    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            level, n = np.unique(_levels(_column(batch, "counts", np.int64)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(level), pa.array(n)], ["level", "n"])

    least = _least_level(features.select("counts").mapInArrow(levels, "level long, n long"), most)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high = _levels(_column(batch, "counts", np.int64)) >= least
            found = _column(batch, "features", np.int64)[high], _column(batch, "gains", np.float32)[high]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["feature", "gain"])

    if least is None:
        return KnownFeatures(np.zeros(0, np.uint64), np.zeros(0, np.float32))
    known = features.mapInArrow(chosen, "feature long, gain float").toArrow()
    hashes = known["feature"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return KnownFeatures(hashes[order], known["gain"].to_numpy()[order])


def _context_counts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``context, counts``: how often each class follows each pair of context words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CONTEXTS * CONTEXTS * CLASSES, np.int64)
        for batch in batches:
            for part in parts(batch.column("text")):
                tokens = Tokens(part, vocabulary)
                total += np.bincount(tokens.contexts() * CLASSES + tokens.classes(), minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    cells = texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    pair = F.struct((F.col("cell") % CLASSES).alias("class"), "n")
    return cells.groupBy(F.floor(F.col("cell") / CLASSES).alias("context")).agg(F.collect_list(pair).alias("counts"))


def fit_classes(counts: DataFrame, steps: int = 12) -> np.ndarray:
    """Weights of the class model, by gradient steps over all contexts.

    Each task sums the expected class counts of its contexts under the present weights; their gap to the seen counts,
    scaled by their size, is the step. What a task returns has the size of the weights, whatever the corpus holds.
    """
    weights = np.zeros((FEATURES, CLASSES), np.float32)

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, real = np.zeros((FEATURES, CLASSES)), np.zeros((FEATURES, CLASSES))
        for batch in batches:
            context = batch.column("context").to_numpy()
            lists = batch.column("counts")
            row = np.repeat(np.arange(len(context)), np.diff(lists.offsets.to_numpy()))
            table = np.zeros((len(context), CLASSES))
            table[row, lists.flatten().field(0).to_numpy()] = lists.flatten().field(1).to_numpy()
            guess = np.exp(_log_softmax(weights, context)) * table.sum(1, keepdims=True)
            for feature in _features(context).T:
                np.add.at(model, feature, guess)
                np.add.at(real, feature, table)
        yield pa.RecordBatch.from_arrays([pa.array([model.astype(np.float32).tobytes()]), pa.array([real.astype(np.float32).tobytes()])], ["model", "real"])

    for _ in range(steps):
        model, seen = np.zeros((FEATURES, CLASSES)), np.zeros((FEATURES, CLASSES))
        for row in counts.coalesce(4).mapInArrow(expected, "model binary, real binary").collect():
            model += np.frombuffer(row.model, np.float32).reshape(model.shape)
            seen += np.frombuffer(row.real, np.float32).reshape(model.shape)
        weights = (weights + np.log((seen + 5) / (model + 5)) / 3).astype(np.float32)
    return weights


@dataclass
class LanguageModel:
    """Counts of words (``word, n``) and gains of features, in ``groups`` groups, as tables, and what every task needs.

    That is the frequent words and features, and the class probabilities.
    """

    counts: DataFrame
    gains: DataFrame
    groups: int
    vocabulary: Vocabulary
    features: KnownFeatures
    table: np.ndarray  # log10 of class probability over class size, by context and class
    train_tokens: int
    distinct: int


def _levels(counts: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(counts) * 8).astype(np.int64)


def _least_level(levels: DataFrame, most: int) -> int | None:
    """The lowest ``level`` that at most ``most`` things reach, of which ``n`` are at each level; none if too many share the highest."""
    reached, least = 0, None
    for row in levels.groupBy("level").agg(F.sum("n").alias("n")).orderBy(F.desc("level")).collect():
        reached += row.n
        if reached > most:
            break
        least = row.level
    return least


def _frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """Rows of at most ``most`` of the most frequent words; counts are told apart in steps of an eighth of a doubling."""
    level = F.floor(F.log2("n") * 8)
    least = _least_level(counts.select(level.alias("level"), F.lit(1).alias("n")), most)
    return counts.filter(level >= least if least is not None else F.lit(False))


def fit_language_model(texts: DataFrame, frequent: int = 100_000, steps: int = 12, frequent_features: int = 500_000) -> LanguageModel:
    """Counts all words and features of ``texts`` (``text``) and fits the class model to all of them.

    Every task keeps at most ``frequent`` of the most frequent words and ``frequent_features`` of the features in memory;
    all others stay in their tables.
    """
    shared_dir(texts.sparkSession)
    counts = stored(count_words(texts), "words")
    top = _frequent_words(counts, frequent).toArrow().to_pandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    hashes = top["word"].to_numpy(np.int64).view(np.uint64)
    ranks = np.cumsum(hashes != END) - 1  # the end token takes no rank
    order = np.argsort(hashes)
    vocabulary = Vocabulary(hashes[order], np.log10(top["n"].to_numpy(float) + 0.5)[order], ranks[order].astype(np.int64))

    size = np.full(CLASSES, 0.5)
    total = distinct = 0
    for row in counts.groupBy("letter", (F.col("word") == int(END)).alias("end")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        total, distinct = total + row.n, distinct + row.v
        size[SINGLE if row.end else SINGLE + 1 + row.letter] += row.n + 0.5 * row.v
    for rank, letter, n, word in zip(ranks, top["letter"], top["n"], hashes):
        if rank >= SINGLE:
            break
        if word != END:
            size[SINGLE + 1 + letter] -= n + 0.5
            size[rank] = n + 0.5
    size[SINGLE] = max(size[SINGLE] - 0.5, 0.5)

    weights = fit_classes(stored(_context_counts(texts, vocabulary), "contexts"), steps)
    table = _log_softmax(weights, np.arange(CONTEXTS * CONTEXTS)) / np.log(10) - np.log10(size)
    groups = int(total) // GROUP + 1
    gains = stored(count_features(texts, vocabulary, size, groups), "features")
    return LanguageModel(counts, gains, groups, vocabulary, _frequent_features(gains, frequent_features), table.astype(np.float32), int(total), int(distinct))


def _rare_gains(docs: DataFrame, model: LanguageModel, shared: Broadcast) -> DataFrame:
    """``text_id, gain``: sums over the rare features of all rows of ``docs`` (``text_id, text``) with that id."""
    groups = model.groups

    def wanted(step: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary, frequent = shared.value
            for batch in batches:
                ids, done = batch.column("text_id").to_numpy(), 0
                for part in parts(batch.column("text")):
                    tokens = Tokens(part, vocabulary)
                    at, *features = tokens.followers(tokens.classes())
                    numbers, found = tokens.groups(at, *features, groups), np.concatenate(features)
                    texts = np.tile(np.repeat(ids[done: done + len(part)], np.diff(tokens.first))[at], 2)
                    done += len(part)
                    here = np.flatnonzero(numbers % SLICES == step)
                    here = here[~frequent.find(found[here])[0]]
                    yield _grouped(numbers[here], {"features": found[here], "texts": texts[here]})
        return find

    def added(texts: np.ndarray, gains: np.ndarray) -> list[np.ndarray]:
        distinct, place = np.unique(texts, return_inverse=True)
        return [distinct, np.bincount(place, gains, len(distinct)).astype(float)]

    def look_up(known: pa.Table, asked: pa.Table) -> pa.Table:
        features, texts = _column(asked, "features", np.uint64), _column(asked, "texts", np.int64)
        found = KnownFeatures(_column(known, "features", np.uint64), _column(known, "gains", np.float32)).find(features)[1]
        distinct, gains = added(texts, found)
        return pa.Table.from_batches([_grouped((distinct.view(np.uint64) % np.uint64(groups)).astype(np.int64), {"texts": distinct, "gains": gains})])

    def total(rows: pa.Table) -> pa.Table:
        return pa.Table.from_arrays([pa.array(c) for c in added(_column(rows, "texts", np.int64), _column(rows, "gains", np.float64))], ["text_id", "gain"])

    sums = [stored(model.gains.filter(F.col("group") % SLICES == step).select("group", "features", "gains").groupBy("group")
                   .cogroup(docs.mapInArrow(wanted(step), "group long, features binary, texts binary").groupBy("group"))
                   .applyInArrow(look_up, "group long, texts binary, gains binary")
                   .groupBy("group").applyInArrow(total, "text_id long, gain double"), "gains") for step in range(SLICES)]
    return reduce(DataFrame.unionByName, sums).groupBy("text_id").agg(F.sum("gain").alias("gain"))


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, base_score, score`` for every row of ``docs``.

    Counts of frequent words and gains of frequent features are looked up in memory. Rare words are joined to the counts
    table, once for each different text, and rare features to the gains table; their sums come back by the text's hash.
    A null text is empty: its end token alone. Repeated rows and ids are scored row by row; null ids pass through.
    """
    context = docs.sparkSession.sparkContext
    vocabulary, table, features = model.vocabulary, context.broadcast(model.table), context.broadcast((model.vocabulary, model.features))
    fields = {"tokens": pa.int64(), "known": pa.int64(), "logs": pa.float64(), "gains": pa.float64(), "rare": pa.list_(pa.int64())}

    @F.arrow_udf("tokens long, known long, logs double, gains double, rare array<long>")
    def measure(texts: pa.Array) -> pa.Array:
        found = []
        for part in parts(texts):
            tokens = Tokens(part, vocabulary)
            begins, n = tokens.first[:-1], np.diff(tokens.first)
            classes = tokens.classes()
            gains = table.value[tokens.contexts(), classes].astype(np.float64)
            at, *followers = tokens.followers(classes)
            for found_features in followers:
                gains[at] += features.value[1].find(found_features)[1]
            rare = np.concatenate([[0], np.cumsum(~tokens.frequent)])[tokens.first]
            columns = [n, n - np.diff(rare), np.add.reduceat(tokens.logs, begins), np.add.reduceat(gains, begins)]
            lists = pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(tokens.hashes[~tokens.frequent].view(np.int64)))
            found.append(pa.StructArray.from_arrays([*(pa.array(c) for c in columns), lists], list(fields)))
        return pa.concat_arrays(found) if found else pa.array([], pa.struct(list(fields.items())))

    local = (docs.select("doc_id", F.xxhash64("text").alias("text_id"), measure("text").alias("m"))
             .select("doc_id", "text_id", "m.*").checkpoint())
    rare = local.filter(F.size("rare") > 0).groupBy("text_id").agg(F.first("rare").alias("rare")).select("text_id", F.explode("rare").alias("word"))
    joined = rare.join(model.counts.select("word", "n"), "word", "left")
    sums = joined.groupBy("text_id").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"), F.count("n").alias("rare_known"))
    copies = local.groupBy("text_id").agg(F.count("*").alias("copies"))
    followers = _rare_gains(docs.select(F.xxhash64("text").alias("text_id"), "text"), model, features).join(copies, "text_id")
    sums = sums.join(followers.select("text_id", (F.col("gain") / F.col("copies")).alias("rare_gains")), "text_id", "full")
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    unit = float(np.log10(model.train_tokens + 0.5 * (model.distinct + 1)))
    return local.join(sums, "text_id", "left").select(
        "doc_id", F.col("tokens").alias("n_tokens"), (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (logs - F.col("tokens") * unit).alias("base_score"), (logs + F.col("gains") + F.coalesce("rare_gains", F.lit(0.0))).alias("score"))


def document_text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document; a fifth of the ids, by hash, is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(fold_of(F.col("doc_id"), 5) == 1, F.lit(False))
    scored = score_texts(docs, fit_language_model(docs.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
