"""Removal of byte strings that occur more than once anywhere in a corpus.

Suffixes are sorted only as far as the threshold, by radix passes over hash
digits; groups of one are dropped after each pass, and what is still equal after
the last pass is repeated.  Equal texts take part as one, with the number of copies.

The first digit of a suffix is its anchor: of all ``DIGIT``-byte strings inside its
first ``WINDOW`` bytes, the one with the least hash.  Neighbouring suffixes mostly
have the same anchor, so one entry stands for a run of about twenty.  The last
digit is the hash of all ``WINDOW`` bytes.  A block of texts sends equal entries to
the owner of their digit once, with their places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.common import mark_members, stored
from jobscope.llm.shingles import mix, prefix_hashes

WINDOW = 200
DIGIT = 160
BLOCK_BYTES = 1 << 19
PLACE_BITS = 24
"""Low bits of a hash that give way to its place, so that of equal hashes the first is the least."""

FIRST_BYTES = 20_000_000
"""Text for each owner in the first pass, on average (about a million entries)."""

LAST_BYTES = 4_000_000
"""Suspected text for each owner in the last pass, on average."""


def _owner(hashes: np.ndarray, owners: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)


def blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The binary column ``text`` in parts of about ``BLOCK_BYTES``: first row, bytes and sizes, without copying."""
    column = batch.column("text").cast(pa.large_binary())
    edges = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    parts = np.flatnonzero(np.diff((edges[:-1] - edges[:1]) // BLOCK_BYTES, prepend=-1))
    for a, b in zip(parts, [*parts[1:], len(column)], strict=True):
        yield int(a), data[edges[a] : edges[b]], np.diff(edges[a : b + 1])


def anchored_runs(data: np.ndarray, sizes: np.ndarray, full: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of suffixes with one anchor: text number, first suffix, suffixes, anchor's hash; if ``full`` also the hash of each suffix in turn."""
    first = np.cumsum(sizes) - sizes
    if len(data) < WINDOW:
        return *(np.empty(0, np.int64),) * 3, *(np.empty(0, np.uint64),) * 2
    sums, factors = prefix_hashes(data)
    digits = mix((sums[DIGIT:] - sums[:-DIGIT]) * factors[: len(sums) - DIGIT])
    low = np.uint64((1 << max(PLACE_BITS, len(data).bit_length())) - 1)
    least, width = digits & ~low | np.arange(len(digits), dtype=np.uint64), 1
    span = WINDOW - DIGIT + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[: len(digits) - span + 1], least[span - width :])
    counts = np.maximum(sizes - WINDOW + 1, 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    starts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + first[text]
    # Anchors have small hashes, which another mixing spreads evenly over the owners again.
    anchors = (least[starts] & low).astype(np.int64)
    cuts = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    windows = mix((sums[starts + WINDOW] - sums[starts]) * factors[starts]) if full else digits[:0]
    return text[cuts], starts[cuts] - first[text[cuts]], np.diff(np.append(cuts, len(starts))), mix(digits[anchors[cuts]]), windows


def _ask_first(owners: int):
    """Messages of the first pass: 4 bytes of each run's anchor hash, and its place; a start of a text with copies is inverted (below 0)."""

    def messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, copies = batch.column("text_key").to_numpy(), batch.column("copies").to_numpy()
            for done, data, sizes in blocks(batch):
                text, start, _, digit, _ = anchored_runs(data, sizes, full=False)
                start = np.where(copies[done + text] > 1, ~start, start)
                order = np.argsort(digit, kind="stable")
                key, start, digit = keys[done + text[order]], start[order].astype(np.int32), digit[order]
                owner = _owner(digit, owners)
                cuts = np.flatnonzero(np.diff(owner, prepend=-1))
                parts = list(zip(cuts, [*cuts[1:], len(owner)], strict=True))
                yield pa.RecordBatch.from_pydict({
                    "owner": pa.array(owner[cuts], pa.int64()),
                    "digits": pa.array([(digit[a:b] & np.uint64(0xFFFFFFFF)).astype(np.uint32).tobytes() for a, b in parts], pa.binary()),
                    "keys": pa.array([key[a:b].tobytes() for a, b in parts], pa.binary()),
                    "starts": pa.array([start[a:b].tobytes() for a, b in parts], pa.binary()),
                })

    return messages


def _answer_first(messages: pd.DataFrame) -> pd.DataFrame:
    digits, keys, starts = (np.frombuffer(b"".join(messages[c]), kind) for c, kind in (("digits", np.uint32), ("keys", np.int64), ("starts", np.int32)))
    order = np.argsort(digits, kind="stable")
    same = digits[order][1:] == digits[order][:-1]
    repeated = starts < 0
    repeated[order[np.append(same, False) | np.append(False, same)]] = True
    return pd.DataFrame({"text_key": keys[repeated], "start": np.where(starts < 0, ~starts, starts)[repeated]})


def _expand(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers first[i] .. first[i] + counts[i] - 1 for each i in turn."""
    return np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)


def _ask_last(owners: int):
    """Messages of the last pass: the suffix hashes of suspected runs, equal runs once, with their places."""

    def messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, copies, places = batch.column("text_key").to_numpy(), batch.column("copies").to_numpy(), batch.column("places")
            for done, data, sizes in blocks(batch):
                text, start, count, digit, windows = anchored_runs(data, sizes, full=True)
                some = places.slice(done, len(sizes))
                owner_of = np.repeat(np.arange(len(sizes)), some.value_lengths().to_numpy())
                picked = np.isin((text << 40) + start, (owner_of << 40) + some.flatten().to_numpy())
                offset = (np.cumsum(count) - count)[picked]
                text, start, count, digit = text[picked], start[picked], count[picked], digit[picked]
                key, times = keys[done + text], copies[done + text]
                if not len(count):
                    continue
                total = np.add.reduceat(mix(windows[_expand(offset, count)]), np.cumsum(count) - count) + count.astype(np.uint64)
                _, chosen, run = np.unique(total, return_index=True, return_inverse=True)
                times = np.bincount(run, times).astype(np.int64)
                run_owner, place_owner = _owner(digit[chosen], owners), _owner(digit, owners)
                for owner in np.unique(run_owner).tolist():
                    some, at = np.flatnonzero(run_owner == owner), np.flatnonzero(place_owner == owner)
                    yield pa.RecordBatch.from_pydict({
                        "owner": [owner],
                        "hashes": [windows[_expand(offset[chosen[some]], count[chosen[some]])].tobytes()],
                        "counts": [count[chosen[some]].astype(np.int32).tobytes()],
                        "several": [(times[some] > 1).tobytes()],
                        "runs": [np.searchsorted(some, run[at]).astype(np.int32).tobytes()],
                        "keys": [key[at].tobytes()],
                        "starts": [start[at].astype(np.int32).tobytes()],
                    })

    return messages


def _answer_last(messages: pd.DataFrame) -> pd.DataFrame:
    """Repeated suffixes of each text, a row for each stretch: its first suffix and, in the low 32 bits, its end."""
    take = {c: [np.frombuffer(x, kind) for x in messages[c]] for c, kind in
            (("hashes", np.uint64), ("counts", np.int32), ("several", bool), ("runs", np.int32), ("keys", np.int64), ("starts", np.int32))}
    before = np.cumsum([0, *(len(c) for c in take["counts"])])
    runs = np.concatenate([r + b for r, b in zip(take["runs"], before, strict=False)])
    hashes, counts, several, keys, starts = (np.concatenate(take[c]) for c in ("hashes", "counts", "several", "keys", "starts"))
    counts = counts.astype(np.int64)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    repeated = np.repeat(several, counts)
    repeated[order[np.append(same, False) | np.append(False, same)]] = True
    # A hash sent once for several equal runs also marks itself elsewhere, as it is among the hashes compared.
    edges = np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8))
    inner = np.cumsum(counts)[:-1]
    joined = inner[(edges[inner] == 0) & repeated[np.minimum(inner, len(repeated) - 1)]]
    opens, ends = np.sort(np.append(np.flatnonzero(edges == 1), joined)), np.sort(np.append(np.flatnonzero(edges == -1), joined))
    offsets = np.cumsum(counts) - counts
    low, high = np.searchsorted(opens, offsets), np.searchsorted(opens, offsets + counts)
    found = (high - low)[runs]
    stretch, place = _expand(low[runs], found), np.repeat(np.arange(len(runs)), found)
    shift = starts[place] - offsets[runs[place]]
    return pd.DataFrame({"text_key": keys[place], "stretch": (opens[stretch] + shift << 32) + ends[stretch] + shift})


def cut_stretches(text: bytes, stretches: np.ndarray) -> tuple[int, int, bytes]:
    """Bytes and runs removed, and what is left, when suffixes first..end-1 of each stretch are repeated."""
    stretches = np.sort(stretches)
    first, end = stretches >> 32, np.maximum.accumulate((stretches & 0xFFFFFFFF) + WINDOW - 1)
    opens = np.append(True, first[1:] > end[:-1])
    first, end = first[opens], end[np.append(np.flatnonzero(opens)[1:] - 1, len(end) - 1)]
    kept = b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*first.tolist(), len(text)], strict=True))
    return int((end - first).sum()), len(first), kept


def _cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        cut = [cut_stretches(t, s) for t, s in zip(frame["text"], frame["stretches"], strict=True)]
        yield pd.DataFrame({"text_key": frame["text_key"], "n_removed": [c[0] for c in cut], "n_spans": [c[1] for c in cut], "kept": [c[2] for c in cut]})


def distinct_texts(texts: DataFrame) -> DataFrame:
    """Each text of (text_key, text) once, with its number of ``copies``; only those that have any are shuffled."""
    copied = stored(texts.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select("text_key"), "copied-texts")
    marked = mark_members(texts, F.col("text_key"), copied, "copied")
    single = marked.where("NOT copied").select("text_key", "text", F.lit(1).cast("long").alias("copies"))
    return single.unionByName(marked.where("copied").groupBy("text_key").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies")))


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """What is left of each distinct text with repeated strings: text_key, n_removed, n_spans, kept (bytes).

    ``texts`` has text_key (long, equal for equal texts) and text (bytes); a text
    that occurs twice repeats all its strings.
    """
    once = distinct_texts(texts)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    asked = once.mapInArrow(_ask_first(size // FIRST_BYTES + 1), "owner long, digits binary, keys binary, starts binary")
    suspected = asked.groupBy("owner").applyInPandas(_answer_first, "text_key long, start int")
    suspected = stored(suspected, "suspected-runs")
    places = suspected.groupBy("text_key").agg(F.collect_list("start").alias("places"))
    marked = mark_members(once, F.col("text_key"), suspected.select("text_key"), "suspect").where("suspect").select("text_key", "text", "copies")
    joined = stored(marked.join(places, "text_key"), "suspected-texts")
    size = joined.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    columns = "owner long, hashes binary, counts binary, several binary, runs binary, keys binary, starts binary"
    found = joined.mapInArrow(_ask_last(size // LAST_BYTES + 1), columns).groupBy("owner").applyInPandas(_answer_last, "text_key long, stretch long")
    found = found.groupBy("text_key").agg(F.collect_list("stretch").alias("stretches"))
    cut = joined.select("text_key", "text").join(found, "text_key")
    return cut.mapInPandas(_cut, "text_key long, n_removed long, n_spans long, kept binary")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Bytes removed from and left of each document, one row per input row.

    Columns: doc_id, n_bytes, n_removed, n_spans, kept_sha256.  Every byte covered
    by a ``WINDOW``-byte string that also starts elsewhere is removed, all copies
    alike.  NULL counts as the empty text; shorter texts are left whole.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    cut = repeated_stretches(texts.select("text_key", F.col("text").cast("binary").alias("text"))).select("text_key", "n_removed", "n_spans", F.sha2("kept", 256).alias("sha"))
    light = texts.select("doc_id", "text_key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole"))
    return light.join(cut, "text_key", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("sha", "whole").alias("kept_sha256"),
    )
