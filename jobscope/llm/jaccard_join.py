"""Near duplicates: an exact self-join on the Jaccard similarity of word n-grams.

1. Blocks of texts send the hashes of their n-grams to the owners of hash
   ranges, which count for each text those found in another text.  A text with
   too few of them cannot be similar to any other and is done.
2. The n-gram sets that are left are ordered from rare to frequent.  Similar sets
   share one of their first n-grams, so these link the sets that must be compared.
3. Linked sets are compared in prefix trees.  Sets with a common beginning share
   its comparison, and a subtree is left as soon as the n-grams that remain
   cannot make up for what is missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm.common import mark_members, packed, stored
from jobscope.llm.components import connected_components
from jobscope.llm.convnet import batches
from jobscope.llm.shingles import SPACED, mix, shingle_sets

WORDS = 4
"""Words of an n-gram, unless the caller says otherwise."""

PERCENT = 85
"""Least similarity in percent, unless the caller says otherwise: 100 * shared >= PERCENT * union."""

OWNER_BYTES = 16_000_000
"""Text for each owner of a hash range, on average (about 2.5 million n-grams)."""

BLOCK_BYTES = 1 << 22
CELL = 1000
"""Sets in a block of a large linked group; each pair of blocks is one task's work."""


def _shared_needed(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """N-grams that a set must share with any similar one."""
    return -(-percent * size // 100)


def _sets(texts: list[str], words: int) -> list[np.ndarray]:
    return list(shingle_sets([t.encode().lower() for t in texts], words, SPACED))


def _key(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(np.array([np.add.reduce(mix(shingles + np.uint64(1)), dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _describe(frames: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        sets = _sets(frame["text"].tolist(), words)
        yield pd.DataFrame({"doc_id": frame["doc_id"].array, "text_hash": frame["text_hash"], "n_shingles": [len(s) for s in sets], "set_key": [_key(s) for s in sets]})


def _send(owners: int, words: int):
    """Messages to the owners: 4-byte hashes by text, those of several texts of the block only once."""

    def messages(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for texts in batches(frame["text"].tolist(), BLOCK_BYTES):
                sets = [s for s in {_key(s): s for s in _sets(texts, words)}.values() if len(s)]
                if not sets:
                    continue
                keys, sizes = np.array([_key(s) for s in sets]), np.array([len(s) for s in sets], np.int64)
                hashes, text = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
                order = np.argsort(hashes, kind="stable")
                hashes, text = hashes[order], text[order]
                first = np.append(True, hashes[1:] != hashes[:-1])
                several = np.append(~first[1:], False) | ~first
                known = np.bincount(text[several], minlength=len(sets))
                text = np.where(several, len(sets), text)[first]
                owner = ((hashes[first] >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)
                short = (hashes[first] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                cuts = np.flatnonzero(np.diff(owner, prepend=-1))
                block = int.from_bytes(blake2b(keys.tobytes(), digest_size=8).digest(), signed=True)
                parts = zip(cuts, [*cuts[1:], len(owner)], strict=True)
                rows = [(int(owner[a]), block, short[a:b].tobytes(), text[a:b].astype(np.uint16 if len(sets) < 65535 else np.uint32).tobytes(), b"") for a, b in parts]
                rows[0] = (*rows[0][:4], np.stack([keys, sizes, known]).tobytes())
                yield pd.DataFrame(rows, columns=["owner", "block", "hashes", "texts", "about"]).assign(n=len(sets))

    return messages


def _count_shared(messages: pd.DataFrame) -> pd.DataFrame:
    """For each message, how many hashes of each text occur in another message or in several texts of the block."""
    hashes = np.frombuffer(b"".join(messages["hashes"]), np.uint32)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    repeated = np.zeros(len(hashes), bool)
    repeated[order[np.append(same, False) | np.append(False, same)]] = True
    counts, start = [], 0
    for texts, n in zip(messages["texts"], messages["n"], strict=True):
        owners = np.frombuffer(texts, np.uint16 if n < 65535 else np.uint32)
        counts.append(np.bincount(owners[repeated[start : start + len(owners)]], minlength=n + 1)[:n].astype(np.int32).tobytes())
        start += len(owners)
    return pd.DataFrame({"block": messages["block"], "shared": counts, "about": messages["about"]})


def _linkable(replies: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The sets of a block that share enough n-grams with other texts."""
    keys, sizes, known = np.frombuffer(next(a for a in replies["about"] if a), np.int64).reshape(3, -1)
    shared = known + sum(np.frombuffer(c, np.int32).astype(np.int64) for c in replies["shared"].tolist())
    return pd.DataFrame({"set_key": keys[shared >= _shared_needed(sizes, percent)]})


def _encode_sets(frames: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        sets = _sets(frame["text"].tolist(), words)
        yield pd.DataFrame({"set_key": [_key(s) for s in sets], "tokens": [s.view(np.int64) for s in sets]})


@dataclass
class Node:
    """A stretch of a path in the tree, and the least and largest set below it."""

    label: np.ndarray
    least: int
    most: int
    children: dict[int, Node] = field(default_factory=dict)
    ends: list[int] = field(default_factory=list)


def insert(root: Node, path: np.ndarray, number: int) -> None:
    """Add set ``number``, given as ascending ranks from rare to frequent."""
    node, size = root, len(path)
    while True:
        node.least, node.most = min(node.least, size), max(node.most, size)
        if not len(path):
            node.ends.append(number)
            return
        child = node.children.get(int(path[0]))
        if child is None:
            node.children[int(path[0])] = Node(path, size, size, ends=[number])
            return
        common = min(len(child.label), len(path))
        differ = np.flatnonzero(child.label[:common] != path[:common])
        common = int(differ[0]) if len(differ) else common
        if common < len(child.label):
            upper = Node(child.label[:common], child.least, child.most, {int(child.label[common]): child})
            child.label = child.label[common:]
            node.children[int(path[0])] = child = upper
        node, path = child, path[common:]


def similar(root: Node, path: np.ndarray, member: np.ndarray, percent: int) -> Iterator[int]:
    """Sets in the tree that are similar to ``path``, whose ranks are true in ``member``."""
    size, stack = len(path), [(child, 0, 0) for child in root.children.values()]
    while stack:
        node, shared, depth = stack.pop()
        shared, depth = shared + int(np.count_nonzero(member[node.label])), depth + len(node.label)
        left = min(size - int(np.searchsorted(path, node.label[-1], "right")), node.most - depth)
        if (100 + percent) * (shared + left) < percent * (size + node.least):
            continue
        if (100 + percent) * shared >= percent * (size + depth):
            yield from node.ends
        stack += [(child, shared, depth) for child in node.children.values()]


def link_sets(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all that similarity connects.

    With two sides only pairs between them are compared, otherwise all pairs.
    """
    values, ranks, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.empty(len(values), np.int64)
    order[np.argsort(times, kind="stable")] = np.arange(len(values))
    paths = [np.sort(p) for p in np.split(order[ranks], np.cumsum([len(s) for s in sets])[:-1])]
    root, member, parent, links = Node(paths[0][:0], 1 << 60, 0), np.zeros(len(values), bool), list(range(len(sets))), []

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    crossed = side.min() < side.max()
    for i in np.argsort(side, kind="stable").tolist():
        if not crossed or side[i] == side.max():
            member[paths[i]] = True
            for j in similar(root, paths[i], member, percent):
                if top(i) != top(j):
                    parent[top(i)] = top(j)
                    links.append((i, j))
            member[paths[i]] = False
        if not crossed or side[i] == side.min():
            insert(root, paths[i], i)
    return links


def _link_cell(cell: pd.DataFrame, percent: int) -> pd.DataFrame:
    keys = cell["set_key"].to_numpy()
    if len(keys) < 2:
        return pd.DataFrame({"a": keys[:0], "b": keys[:0]})
    links = link_sets([np.asarray(t) for t in cell["tokens"]], cell["side"].to_numpy(), percent)
    return pd.DataFrame({"a": keys[[a for a, _ in links]], "b": keys[[b for _, b in links]]}, dtype=np.int64)


def linkable_sets(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Keys of the sets that share enough n-grams with other texts, and few more."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    messages = texts.mapInPandas(_send(size // OWNER_BYTES + 1, words), "owner long, block long, hashes binary, texts binary, about binary, n long")
    replies = messages.groupBy("owner").applyInPandas(_count_shared, "block long, shared binary, about binary")
    return replies.groupBy("block").applyInPandas(lambda some: _linkable(some, percent), "set_key long").distinct()


def comparison_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(node, root) for the sets (set_key, tokens) that share one of their first n-grams, from rare to frequent, directly or by others."""
    tokens = sets.select("set_key", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    common = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    of_set = Window.partitionBy("set_key")
    ranked = tokens.join(common, "token").select(
        "set_key", "token", "size", F.count(F.lit(1)).over(of_set).alias("repeated"), F.row_number().over(of_set.orderBy("times", "token")).alias("place")
    )
    needed = F.ceil(F.col("size") * percent / 100)
    first = ranked.where(F.col("size") - F.col("repeated") + F.col("place") <= F.col("size") - needed + 1)
    first = stored(first.select("token", "set_key"), "first-tokens")
    low = first.groupBy("token").agg(F.min("set_key").alias("low"))
    return connected_components(first.join(low, "token").select(F.col("set_key").alias("a"), F.col("low").alias("b")))


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of (set_key, tokens)."""
    groups = stored(comparison_groups(sets, percent), "groups")
    blocks = groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / CELL).alias("blocks"))
    placed = groups.join(blocks, "root").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    cells = placed.select("root", F.col("node").alias("set_key"), F.col("own").alias("side"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    cells = cells.withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}).drop("other")
    return cells.join(sets, "set_key").groupBy("root", "low", "high").applyInPandas(lambda cell: _link_cell(cell, percent), "a long, b long")


def similarity_groups(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, text_hash, n_shingles and group (NULL without n-grams), one row per input row."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    known = stored(texts.mapInPandas(lambda frames: _describe(frames, words), f"doc_id {kind}, text_hash long, n_shingles long, set_key long"), "sets")
    linkable = stored(linkable_sets(texts, words, percent), "linkable")
    wanted = known.join(linkable, "set_key", "left_semi").select("text_hash").distinct()
    left = mark_members(texts.select("text", "text_hash"), F.col("text_hash"), wanted, "wanted").where("wanted").select("text")
    sets = left.mapInPandas(lambda frames: _encode_sets(frames, words), "set_key long, tokens array<long>").join(linkable, "set_key", "left_semi")
    sets = stored(sets.groupBy("set_key").agg(F.first("tokens").alias("tokens")), "linkable-sets")
    roots = connected_components(similar_sets(sets, percent))
    group = F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_key")).alias("group")
    return known.join(roots, known["set_key"] == roots["node"], "left").select("doc_id", "text_hash", "n_shingles", group)


def near_duplicates(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The group of each document: doc_id, n_shingles, component_id; one row per input row.

    ``component_id`` is the least doc_id that links reach.  NULL and empty texts
    and those of white space alone have no n-grams and are linked with nothing.
    NULL ids are passed over as long as a group has another.
    """
    grouped = similarity_groups(documents, words, percent)
    least = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return grouped.join(least, "group", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def keep_representatives(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, that of the least id (NULL ids last).

    Columns are unchanged.  Texts without n-grams all stay.
    """
    grouped = similarity_groups(documents, words, percent).where("group IS NOT NULL")
    large = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    members = stored(grouped.join(large, "group", "left_semi").select("text_hash", "group").distinct(), "members")
    key = F.xxhash64(F.coalesce(F.col("doc.text"), F.lit("")))
    marked = mark_members(packed(documents), key, members.select("text_hash"), "suspect")
    suspects = stored(marked.where("suspect").select("doc", key.alias("text_hash"), F.monotonically_increasing_id().alias("row")), "suspects")
    suspects = suspects.join(members, "text_hash", "left")
    order = F.struct(F.col("doc.doc_id").isNull().alias("missing"), F.col("doc.doc_id").alias("id"), "row")
    first = suspects.where("group IS NOT NULL").groupBy("group").agg(F.min(order).alias("first"))
    kept = suspects.join(first, "group", "left").where("group IS NULL OR row = first.row")
    return marked.where("NOT suspect").select("doc.*").unionByName(kept.select("doc.*"))
