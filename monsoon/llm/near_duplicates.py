"""Near-duplicate documents by Order MinHash and banded alignment.

A sketch takes the smallest few of a text's five-word runs, told apart by occurrence, and keeps their text order, so
equal sketches need the same runs in the same order. Texts that share a sketch are candidates; an alignment of their words
within a band decides. Verified links form classes.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm.joins import join_counted
from monsoon.llm.stored import stored
from monsoon.llm.words import Words, mix, parts
from monsoon.workspace import shared_dir

RUN = 5
TAKEN = 6
SKETCHES = 48
BAG = 256
# Words that occur more often than this in a text have their places in one integer during an alignment.
OFTEN = 32


def order_sketches(texts: pa.Array, sketches: int = SKETCHES) -> np.ndarray:
    """``sketches`` hashes for each text: the ``TAKEN`` smallest five-word runs under one order of all runs, in text order.

    A text of fewer than five words gets zeros.
    """
    found = [np.zeros((0, sketches), np.uint64)]
    for part in parts(texts):
        words = Words(part)
        runs, inside = words.windows(RUN)
        counts = np.maximum(words.counts - RUN + 1, 0)
        out = np.zeros((len(part), sketches), np.uint64)
        full = np.flatnonzero(counts)
        if len(full):
            sizes = counts[full]
            text = np.repeat(np.arange(len(full)), sizes)
            labelled = _labelled(runs[inside], text.astype(np.uint64))
            # The smallest few of a long text lie far below this value, so only runs up to it are compared.
            small = (np.minimum(8 * TAKEN / sizes, 1) * float((1 << 64) - (1 << 12))).astype(np.uint64)
            small = np.where(sizes <= 8 * TAKEN, np.uint64(0xFFFFFFFFFFFFFFFF), small)[text]
            for k in range(sketches):
                order = labelled * np.uint64(2 * (0x9E3779B97F4A7C15 * (k + 1) % (1 << 62)) + 1)
                low = order <= small
                at = np.flatnonzero(low)
                few = np.bincount(text[at], minlength=len(full)) < np.minimum(TAKEN, sizes)
                if few.any():
                    at = np.flatnonzero(low | few[text])
                order, left = order[at], np.bincount(text[at], minlength=len(full))
                begins = np.cumsum(left) - left
                places = np.empty((TAKEN, len(full)), np.int64)
                for taken in places:
                    least = _places_of_least(order, begins, left)
                    order[least] = np.uint64(0xFFFFFFFFFFFFFFFF)
                    taken[:] = at[least]
                places.sort(0)
                sketch = np.full(len(full), k, np.uint64)
                for place in places:
                    sketch = mix(sketch * np.uint64(3) + labelled[place])
                out[full, k] = sketch
        found.append(out)
    return np.concatenate(found)


def _labelled(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Words or runs made distinct within each text by the number of equal ones before them."""
    keys = words + mix(text, 1)
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(words), bool)
    same[1:] = keys[order][1:] == keys[order][:-1]
    if not same.any():
        return words
    at = np.arange(len(words))
    occurrence = np.empty(len(words), np.uint64)
    occurrence[order] = at - np.maximum.accumulate(np.where(same, 0, at))
    return np.where(occurrence > 0, mix(words + occurrence, 2), words)


def _places_of_least(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    least = np.minimum.reduceat(values, begins)
    hits = np.flatnonzero(values == np.repeat(least, sizes))
    return hits[np.searchsorted(hits, begins)]


def edit_distance(a: list, b: list, limit: int) -> int:
    """Insertions, deletions and substitutions between two sequences; ``limit + 1`` if there are more than ``limit``.

    Only cells within ``limit`` of the diagonal are filled. One integer holds a column's steps between neighbouring
    rows, so a column takes a few operations on whole integers.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > limit:
        return limit + 1
    head = 0
    while head < len(b) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < len(b) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    a, b = a[head: len(a) - tail], b[head: len(b) - tail]
    if not b:
        return len(a)
    places: dict = {}
    for i, item in enumerate(a):
        places.setdefault(item, []).append(i)
    # One bit for each place; only of frequent items, since these integers are as long as the text.
    bits = {item: sum(1 << i for i in at) for item, at in places.items() if len(at) > OFTEN}
    width = 2 * limit + 1
    full, middle = (1 << width) - 1, 1 << limit
    # Bit t of column j is row j - limit + t; a set bit in up (down) says that the row is one more (less) than the one above.
    up, down, distance = full & ~((middle << 1) - 1), 0, 0
    for j, item in enumerate(b):
        up, down = up >> 1 | 1 << width - 1, down >> 1
        if item in bits:
            equal = (bits[item] >> j - limit if j >= limit else bits[item] << limit - j) & full
        else:
            equal = 0
            for i in places.get(item, ()):
                if -limit <= i - j <= limit:
                    equal |= 1 << i - j + limit
        level = ((equal & up) + up ^ up | equal | down) & full
        right, left = down | full & ~(level | up), level & up
        right, left = (right << 1 | 1) & full, left << 1 & full
        up, down = left | full & ~(level | right), level & right
        distance += not level & middle
        if distance > limit + len(a) - len(b):
            return limit + 1
    below = ((1 << len(a) - len(b)) - 1) << limit + 1
    distance += (up & below).bit_count() - (down & below).bit_count()
    return min(distance, limit + 1)


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that links ``a, b`` lead to, for every linked node.

    Each round hangs every node below its smallest neighbour, follows these steps to their ends by doubling, and
    merges what hangs together. That at least halves the groups still apart, and the doubling takes few steps even for
    a long chain; no node's neighbours are ever gathered in one place.
    """
    found, edges = None, stored(links.select("a", "b").filter("a != b").distinct(), "edges")
    while not edges.isEmpty():
        ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = stored(ways.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("to")), "steps")
        while True:
            further = stored(_followed(up, up), "steps")
            if further.join(up.withColumnRenamed("to", "was"), "node").filter("to != was").isEmpty():
                break
            up = further
        found = up if found is None else stored(_followed(found, up), "components")
        from_a = up.select(F.col("node").alias("a"), F.col("to").alias("x"))
        from_b = up.select(F.col("node").alias("b"), F.col("to").alias("y"))
        edges = stored(edges.join(from_a, "a").join(from_b, "b").filter("x != y")
                       .select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "edges")
    if found is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.select("node", F.col("to").alias("component"))


def _followed(steps: DataFrame, more: DataFrame) -> DataFrame:
    """``steps`` (``node, to``) with ``more`` taken from where they end."""
    after = more.select(F.col("node").alias("to"), F.col("to").alias("next"))
    return steps.join(after, "to", "left").select("node", F.coalesce("next", "to").alias("to"))


def text_key(text: Column) -> Column:
    """Identity of a text: equal texts are exact copies."""
    return F.unhex(F.md5(text))


def _allowed_edits(words: int | np.ndarray, similarity: float) -> int | np.ndarray:
    """Edits that two texts may differ by if the longer one has ``words`` words."""
    return np.floor((1 - similarity) * words + 1e-9).astype(np.int64)


def similar_texts(a: Column, b: Column, similarity: float) -> Column:
    """Whether at least a share ``similarity`` of the longer text's words needs no edit to get from one to the other.

    An edit changes three three-word runs at most, so texts that share too few of them need no alignment.
    """
    @F.arrow_udf("boolean")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right):
            both = Words(pa.array([x.as_py(), y.as_py()], pa.string()))
            longer = int(both.counts.max())
            limit = int(_allowed_edits(longer, similarity))
            runs, inside = both.windows(3)
            text = both.text_numbers()[: len(runs)][inside]
            runs = np.sort(_labelled(runs[inside], text.astype(np.uint64)))
            if np.count_nonzero(runs[1:] == runs[:-1]) < longer - 2 - 3 * limit:
                out.append(False)
                continue
            a, b = np.split(both.hashes, both.first[1:2])
            out.append(edit_distance(a.tolist(), b.tolist(), limit) <= limit)
        return pa.array(out, pa.bool_())

    return compare(a, b)


def word_bags(texts: pa.Array) -> list[bytes]:
    """How many words of each text fall into each of ``BAG`` buckets by hash, up to 255, one byte each."""
    found: list[bytes] = []
    for part in parts(texts):
        words = Words(part)
        bucket = (words.hashes >> np.uint64(40)).astype(np.int64) % BAG
        counts = np.bincount(words.text_numbers() * BAG + bucket, minlength=len(part) * BAG)
        found += [row.tobytes() for row in np.minimum(counts, 255).astype(np.uint8).reshape(-1, BAG)]
    return found


def bag_distances(a: Column, b: Column) -> Column:
    """Edits that two texts differ by at least: an edit takes at most one word out of a bag and puts one in."""
    @F.arrow_udf("int")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(side.to_pylist()), np.uint8).reshape(-1, BAG).astype(np.int16) for side in (left, right))
        return pa.array(np.maximum(np.maximum(x - y, 0).sum(1), np.maximum(y - x, 0).sum(1)), pa.int32())

    return compare(a, b)


def _within(edits: Column, a: Column, b: Column, similarity: float) -> Column:
    """Whether texts of ``a`` and ``b`` words may be similar if they differ by at least ``edits``."""
    return edits <= (1 - similarity) * F.greatest(a, b) + 1e-9


def with_likely_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """All ``rows`` whose ``key`` is among the distinct ``keys``, and at most about an eighth of the others.

    It drops most rows before a join would shuffle them with their texts. Each key sets one of eight bits per key, so
    the bitmaps that go to every task take one byte for each key.
    """
    bits = max(8 * keys.count(), 1)
    place = F.pmod(F.xxhash64("key"), F.lit(bits))
    bitmaps = keys.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bitmaps), "_bucket")
    return found.filter(F.getbit(byte, (at % 8).cast("int")) == 1).drop("_bucket", "_bits")


def _verified(pairs: DataFrame, profiles: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` of text keys whose texts are similar. Texts are fetched only for pairs that their bags allow."""
    pairs = stored(pairs, "candidates")
    for side in "ab":
        pairs = pairs.join(profiles.select(F.col("key").alias(side), F.col("bag").alias(f"bag_{side}"), F.col("words").alias(f"words_{side}")), side)
    allowed = _within(bag_distances(F.col("bag_a"), F.col("bag_b")), F.col("words_a"), F.col("words_b"), similarity)
    pairs = stored(pairs.filter(allowed).select("a", "b"), "pairs")
    involved = stored(pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct(), "involved")
    known = stored(with_likely_keys(texts, involved).join(involved, "key", "left_semi").dropDuplicates(["key"]), "texts")
    with_a = pairs.join(known.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(known.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
    return stored(with_both.filter(similar_texts(F.col("text_a"), F.col("text_b"), similarity)).select("a", "b"), "links")


def _apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of the sketch groups that hold several classes of the texts linked so far."""
    classes = components(links).select(F.col("node").alias("key"), F.col("component").alias("joined"))
    labelled = stored(members.join(classes, "key", "left").withColumn("component", F.coalesce("joined", "component")).drop("joined"), "members")
    mixed = labelled.groupBy("sketch").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y").select("sketch")
    return stored(labelled.join(mixed, "sketch", "left_semi"), "apart")


def _ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def near_duplicate_links(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Verified links ``a, b`` between the keys of different texts of ``docs`` (``text``).

    Texts that share a sketch form a group, and the links join whatever comparing every pair of each group would join.
    First each text is compared with one other, the shortest at the head of any of its groups. Then the texts of groups
    that still hold several classes are compared with their group's head. Last, all pairs of different classes in a
    group are compared whose distances from the head allow it.
    """
    @F.arrow_udf("words int, bag binary, sketches array<long>")
    def measure(texts: pa.Array) -> pa.Array:
        rows = pa.array([row if row.any() else [] for row in order_sketches(texts).view(np.int64)], pa.list_(pa.int64()))
        counts = [Words(part).counts for part in parts(texts)]
        words = pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int32())
        return pa.StructArray.from_arrays([words, pa.array(word_bags(texts), pa.binary()), rows], ["words", "bag", "sketches"])

    texts = docs.select(text_key(F.col("text")).alias("key"), "text").filter("text IS NOT NULL")
    profiles = stored(texts.select("key", measure("text").alias("m")).select("key", "m.*").dropDuplicates(["key"]), "profiles")
    sketched = profiles.select("key", "words", F.explode("sketches").alias("sketch"))
    heads = sketched.groupBy("sketch").agg(F.min(F.struct("words", "key")).alias("head"), F.count("*").alias("n")).filter("n > 1")
    members = stored(sketched.join(heads, "sketch").withColumn("component", F.col("key")), "members")
    first = members.groupBy("key").agg(F.min("head").alias("head")).filter("key != head.key").select(*_ordered("key", "head.key"))
    links = _verified(first.distinct(), profiles, texts, similarity)
    apart = _apart(members, links)
    tops = apart.filter("key = head.key").select("sketch", F.col("key").alias("top"), F.col("component").alias("top_component"))
    heads = apart.join(tops, "sketch").filter("component != top_component").select(*_ordered("key", "top"))
    links = links.unionByName(_verified(heads.distinct(), profiles, texts, similarity))
    apart = _apart(apart, links)

    bags = profiles.select("key", "bag")
    far = apart.join(bags, "key").join(bags.select(F.col("key").alias("top"), F.col("bag").alias("top_bag")), F.col("head.key") == F.col("top"))
    far = stored(far.select("sketch", "key", "words", "component", bag_distances(F.col("bag"), F.col("top_bag")).alias("off")), "distances")
    left, right = (far.select("sketch", *(F.col(c).alias(f"{c}_{side}") for c in ("key", "words", "component", "off"))) for side in "ab")
    # Two texts differ in length and in their distance from a third by no more than their own distance.
    edits = F.greatest(F.abs(F.col("words_a") - F.col("words_b")), F.abs(F.col("off_a") - F.col("off_b")))
    rest = (left.join(right, "sketch").filter("key_a < key_b AND component_a != component_b")
            .filter(_within(edits, F.col("words_a"), F.col("words_b"), similarity)).select(F.col("key_a").alias("a"), F.col("key_b").alias("b")).distinct())
    return links.unionByName(_verified(rest, profiles, texts, similarity))


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, key, class_id`` for every row of ``docs`` (``doc_id``, ``text``).

    ``class_id`` is the smallest id among the texts that exact copies and verified links join. Texts of fewer than five
    words are copies of equal ones only. A null text has no key and is its own class. Null ids count as largest; a class
    of null ids alone has a null class. Repeated rows are returned as often as they occur; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    groups = components(near_duplicate_links(docs, similarity)).select(F.col("node").alias("key"), "component")
    rows = docs.select("doc_id", text_key(F.col("text")).alias("key"))
    labelled = rows.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key")).checkpoint()
    with_text = labelled.filter("component IS NOT NULL")
    firsts = stored(with_text.groupBy("component").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "classes")
    named = join_counted(with_text, firsts, ["component"], "n", ["doc_id"]).select("doc_id", "key", F.col("first").alias("class_id"))
    return named.unionByName(labelled.filter("component IS NULL").select("doc_id", "key", F.col("doc_id").alias("class_id")))


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row left of each class, that with the smallest id; rows with a null text stay, one for each id."""
    name, key = (f"{column}_{uuid.uuid4().hex}" for column in ("name", "key"))
    losers = near_duplicate_classes(docs, similarity).filter("key IS NOT NULL AND NOT doc_id <=> class_id").select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias(name), F.col("key").alias(key)).distinct()
    named = docs.withColumns({name: F.coalesce(F.col("doc_id").cast("string"), F.lit("")), key: F.coalesce(text_key(F.col("text")), F.lit(b""))})
    kept = named.join(losers, [name, key], "left_anti")
    return kept.dropDuplicates([name, key]).drop(name, key)


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicate_classes(docs).select("doc_id", "class_id")
