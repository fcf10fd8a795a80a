"""What each text filter removes, alone and after others, in every order.

Five filters judge a text: too few words (A), too few different words (B), too many
capitals (C), markup characters (D), and a copy of a text with a smaller id (E).
Which of them a document fails is one number, its mask; all figures follow from how
often each mask occurs.

Copies are found by tries over whole texts.  Texts are dealt to tasks by their
beginnings: a beginning shared by more than ``RANGE_BYTES`` of text is made longer
until it no longer is.  A task puts the texts of one beginning after the other into
a compressed trie, whose terminals hold the smallest id.  Of equal texts in a batch
only the one with the smallest id is sent, so a text with very many copies stays
small.  Texts travel once; all else is joined by id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, groupby, permutations
from operator import itemgetter

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
MARKUP = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

BEGINNINGS = (16, 64, 256, 1024, 4096)
"""Lengths of beginnings by which texts are dealt, in characters; beyond the last, whole texts count."""

RANGE_BYTES = 16 << 20
"""Text that a beginning may stand for before it is made longer."""

MOST_SPLIT = 100_000
"""Beginnings made longer, the largest first; further ones stay as they are and only make larger tries."""


def text_mask(text: str) -> int:
    """Which of the filters A to D a text fails, as bits from 1 for A."""
    data = text.encode()
    words = data.split()  # at ASCII white space
    capitals = len(data) - len(data.translate(None, CAPITALS))
    fails = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
        100 * capitals > MOST_CAPITALS_PERCENT * len(text),
        len(data.translate(None, MARKUP)) < len(data),
    )
    return sum(1 << i for i, failed in enumerate(fails) if failed)


class Node:
    """The end of an edge of the trie; ``first`` is the smallest id of the text that ends here, if one does."""

    __slots__ = ("label", "children", "first")

    def __init__(self, label: str):
        self.label, self.children, self.first = label, {}, None


def _shared(a: str, b: str) -> int:
    """Length of the common beginning of two strings."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """A compressed trie of whole texts with the smallest id of each."""

    def __init__(self):
        self.root = Node("")

    def _terminal(self, text: str) -> Node:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
            elif not text.startswith(child.label, at):
                cut = _shared(child.label, text[at : at + len(child.label)])
                upper = node.children[text[at]] = Node(child.label[:cut])
                child.label = child.label[cut:]
                upper.children[child.label[0]] = child
                child = upper
            node, at = child, at + len(child.label)
        return node

    def add(self, text: str, i: tuple[int, int]) -> None:
        """Add a text with its id (and key)."""
        node = self._terminal(text)
        node.first = i if node.first is None else min(i, node.first)

    def firsts(self) -> Iterator[tuple[int, int]]:
        """The smallest id (and its key) of every text."""
        waiting = [self.root]
        while waiting:
            node = waiting.pop()
            waiting += node.children.values()
            if node.first is not None:
                yield node.first


def heavy_beginnings(texts: DataFrame) -> set[tuple[int, int]]:
    """Length and hash of the beginnings that more than ``RANGE_BYTES`` of text share."""
    lengths = F.array(*[F.struct(F.lit(n).alias("length"), F.xxhash64(F.substring("text", 1, n)).alias("hash")) for n in BEGINNINGS])
    sizes = texts.select(F.octet_length("text").alias("size"), F.inline(lengths)).groupBy("length", "hash").agg(F.sum("size").alias("size"))
    heavy = sizes.where(F.col("size") > RANGE_BYTES).orderBy(F.desc("size")).limit(MOST_SPLIT)
    return {(row["length"], row["hash"]) for row in heavy.collect()}


def _route(text: str, heavy: set[tuple[int, int]]) -> int:
    """The hash of the shortest beginning that is not heavy, or of the whole text."""
    for length in BEGINNINGS:
        found = _hash(text[:length])
        if (length, found) not in heavy:
            return found
    return _hash(text)


def _hash(text: str) -> int:
    """What Spark's xxhash64 gives for the text."""
    value = xxhash.xxh64_intdigest(text.encode(), 42)
    return value - (1 << 64) if value >> 63 else value


def first_copies(texts: DataFrame) -> DataFrame:
    """``(id, key)`` of the row with the smallest id among each group of equal texts.

    ``texts`` has an id, a text and a ``key`` that equal texts share; the key only
    tells rows with the same id apart.
    """
    heavy = texts.sparkSession.sparkContext.broadcast(heavy_beginnings(texts.select("text")))

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = frame.groupby("text", as_index=False, sort=False).agg({"id": "min", "key": "first"})
            yield rows.assign(route=[_route(text, heavy.value) for text in rows["text"]])

    def rows_of(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for frame in frames:
            yield from zip(*(frame[c].tolist() for c in ("route", "text", "id", "key")), strict=True)

    def firsts_of(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int, int]]:
        for _, rows in groupby(rows_of(frames), key=itemgetter(0)):
            trie = TextTrie()
            for _, text, i, key in rows:
                trie.add(text, (i, key))
            yield from trie.firsts()

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in batched(firsts_of(frames), 10_000):
            yield pd.DataFrame(some, columns=["id", "key"])

    dealt = texts.mapInPandas(send, "text string, id long, key long, route long").repartition("route").sortWithinPartitions("route")
    return dealt.mapInPandas(find, "id long, key long")


def document_masks(documents: DataFrame) -> DataFrame:
    """``(id, part, mask)`` of every document: its lang and which filters it fails, as bits from 1 for A.

    NULL counts as the empty text.  A document without an id counts as a later copy
    than all others.
    """

    @F.pandas_udf("int")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(text_mask)

    text, last = F.coalesce("text", F.lit("")), F.lit((1 << 63) - 1)
    rows = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), last).alias("id"), text.alias("text"), F.xxhash64(text).alias("key"), F.coalesce("lang", F.lit("")).alias("part")
    )
    firsts = first_copies(rows.select("id", "text", "key")).withColumn("copy", F.lit(0))
    own = rows.select("id", "key", "part", mask("text").alias("mask"))
    copy = F.coalesce("copy", F.lit(1 << FILTERS.index("E")))
    return own.join(firsts, ["id", "key"], "left").select("id", "part", (F.col("mask") + copy).alias("mask"))


def _steps() -> list[tuple[str, int, int, int]]:
    """Every order's steps: order, step, the filter's bit and the bits of those before it."""
    bits = {name: 1 << i for i, name in enumerate(FILTERS)}
    return [
        ("".join(order), i + 1, bits[name], sum(bits[b] for b in order[:i]))
        for order in permutations(FILTERS)
        for i, name in enumerate(order)
    ]


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each lang, order of the filters and step in it; see the module notes.

    ``removed`` counts documents that the step's filter removes, ``redundant`` those
    it would have removed had no earlier filter done so, ``unique_fails`` those that
    fail it only, and ``shapley`` its removals summed over all orders.
    """
    good, toxic = (F.bool_or(F.col(name) == 1) for name in ("quality", "toxic"))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(good.alias("good"), toxic.alias("toxic"))
    marked = document_masks(documents).join(marks, "id", "left").fillna(False, ["good", "toxic"])
    counts = marked.groupBy("part", "good", "toxic", "mask").agg(F.count(F.lit(1)).alias("n"))

    steps = F.array(*[F.struct(F.lit(o).alias("filter_order"), F.lit(s).alias("step"), F.lit(b).alias("bit"), F.lit(e).alias("earlier")) for o, s, b, e in _steps()])
    each = counts.select("*", F.inline(steps))
    fails = F.col("mask").bitwiseAND(F.col("bit")) != 0
    present = F.col("mask").bitwiseAND(F.col("earlier")) == 0
    orders = len(_steps()) // len(FILTERS)

    def total(condition, name: str, times=F.lit(1)):
        return F.coalesce(F.sum(F.when(condition, F.col("n") * times)), F.lit(0)).cast("long").alias(name)

    return each.groupBy("part", "filter_order", "step").agg(
        total(present & ~fails, "kept"),
        total(present & fails, "removed"),
        total(~present & fails, "redundant"),
        total(F.col("mask") == F.col("bit"), "unique_fails"),
        total(present & fails & F.col("good"), "good_lost"),
        total(present & fails & F.col("toxic"), "toxic_lost"),
        # Of the filters a document fails, each comes first in an equal share of the orders.
        total(fails, "shapley", F.expr(f"{orders} div bit_count(mask)")),
    )
