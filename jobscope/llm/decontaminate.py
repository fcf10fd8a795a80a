"""Benchmark items inside documents, by MinHash containment search.

An item's signature is the least hashes of its word shingles.  A document that
contains the item lacks only so many of its shingles, so all the others of the
signature must be there, however long the document is.  Items are searched for by
size: a document with fewer shingles than an item needs is not compared with it.
What remains is verified with the shingles themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.common import packed
from jobscope.llm.convnet import batches
from jobscope.llm.shingles import PLAIN, shingle_sets

WORDS = 5
CONTAINED = 0.8
SIGNATURE = 64
"""Hashes of a signature that must be found in a document before it is verified, or all that an item needs."""

ITEMS_AT_ONCE = 20_000
"""Items that are sent to the tasks together, on average; more are searched for in further blocks."""

_WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def exact_shingles(text: str, n: int) -> set[tuple[str, ...]]:
    """Runs of ``n`` words, in lower case and without ASCII punctuation."""
    words = _WORD.findall(text.lower())
    return set(zip(*(words[i:] for i in range(n)), strict=False))


class ItemIndex:
    """Signatures of items, partitioned by the words in a shingle and by size."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.sets, self.needs = [], [], []
        hashes: dict[tuple[int, int], list[tuple[np.ndarray, int]]] = {}
        for item, text in items:
            n = min(WORDS, len(_WORD.findall(text.lower())))
            if not n:
                continue
            exact = exact_shingles(text, n)
            lacking = int((1 - CONTAINED) * len(exact) + 1e-9)
            sketch = next(shingle_sets([text.lower().encode()], n, PLAIN))[: SIGNATURE + lacking]
            hashes.setdefault((n, len(exact).bit_length()), []).append((sketch, len(self.ids)))
            self.ids.append(item)
            self.sets.append(exact)
            self.needs.append(len(sketch) - lacking)
        self.parts: dict[int, list[tuple[int, np.ndarray, np.ndarray]]] = {}
        for (n, _), some in sorted(hashes.items(), key=itemgetter(0)):
            values, owners = np.concatenate([s for s, _ in some]), np.repeat([i for _, i in some], [len(s) for s, _ in some])
            order = np.argsort(values, kind="stable")
            least = min(CONTAINED * len(self.sets[i]) for _, i in some)
            self.parts.setdefault(n, []).append((least, values[order], owners[order]))

    def search(self, texts: list[str]) -> list[list[dict]]:
        """For each text the items it contains, with the share contained."""
        found: list[list[dict]] = [[] for _ in texts]
        lowered = [t.lower().encode() for t in texts]
        for n, sizes in self.parts.items():
            for i, shingles in enumerate(shingle_sets(lowered, n, PLAIN, short=False)):
                near = []
                for least, values, owners in sizes:
                    if len(shingles) < least - 1e-9:
                        break
                    hit = owners[np.append(shingles, np.uint64(0))[np.searchsorted(shingles, values)] == values]
                    near += [k for k, count in Counter(hit.tolist()).items() if count >= self.needs[k]]
                inside = exact_shingles(texts[i], n) if near else set()
                for k in near:
                    share = len(self.sets[k] & inside) / len(self.sets[k])
                    if share >= CONTAINED:
                        found[i].append({"item_id": self.ids[k], "containment": share})
        return found


def _searcher(index: Broadcast[ItemIndex]):
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([hits for part in batches(texts.tolist()) for hits in index.value.search(part)])

    return search


def mark_leaks(documents: DataFrame, benchmark: DataFrame, name: str, text: str = "text") -> DataFrame:
    """Add column ``name``: the benchmark items that each text contains (item_id, containment).

    Items without words and NULL texts match nothing; an item of fewer than five
    words must occur as a whole.  Repeated items are reported once.
    """
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    kind = f"array<struct<item_id: {benchmark.schema['item_id'].dataType.simpleString()}, containment: double>>"
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        rows = rows.astype({"item_id": object}).where(rows["item_id"].notna(), None)
        index = documents.sparkSession.sparkContext.broadcast(ItemIndex(list(rows.itertuples(index=False, name=None))))
        found.append(F.pandas_udf(_searcher(index), kind)(F.coalesce(text, F.lit(""))))
    return documents.withColumn(name, reduce(F.concat, found) if found else F.array().cast(kind))


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row (doc_id, item_id, containment) for each benchmark item in each document."""
    marked = mark_leaks(documents.select("doc_id", "text"), benchmark, "leaks")
    return marked.select("doc_id", F.inline("leaks")).distinct()


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with the columns they came with; NULL and empty texts stay."""
    return mark_leaks(packed(documents), benchmark, "leaks", "doc.text").where(F.size("leaks") == 0).select("doc.*")
