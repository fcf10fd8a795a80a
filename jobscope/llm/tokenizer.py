"""Byte-level BPE encoding and decoding with published merge ranks.

A text is cut by the vocabulary's split pattern, and each distinct piece of a
batch is encoded once.  Pieces of similar length are merged together: each has
a segment tree over its bytes whose root is the leftmost pair of least rank, and
a merge changes two leaves and the nodes above them.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How texts are cut before merging; belongs to the vocabulary."""

CELLS = 1 << 16
"""Bytes merged together at most, unless one piece is longer."""

LONG = 64
"""Bytes from which a piece is merged by itself, in plain Python."""

CHUNK = 2_000_000
"""Characters of text whose new words are encoded together."""


_PIECES = regex.compile(SPLIT)
_LOOSE_BLANK = re.compile(r" \s|\s ")


class BytePairEncoder:
    """Encodes byte strings by ranks (token -> id; smaller ids merge first)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 1
        self.tokens = [b""] * self.size
        for token, i in ranks.items():
            self.tokens[i] = token
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ranks[t[:i]] * self.size + ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        ]
        table = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        self.pairs = np.append(table[:, 0], np.iinfo(np.int64).max)
        self.merged = np.append(table[:, 1], self.size)
        self.joined = dict(pairs)
        self.words: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id of the token that joins two, or ``size`` where there is none."""
        key = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.merged[at], self.size)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as little-endian 4-byte numbers."""
        out = [b""] * len(pieces)
        lengths = np.array([len(p) for p in pieces], np.int64)
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] > 0]
        ordered, start = lengths[order], 0
        while start < len(order):
            if ordered[start] >= LONG:
                out[order[start]] = self._merge_long(pieces[order[start]])
                start += 1
                continue
            width = 1 << int(ordered[start] - 1).bit_length()
            stop = min(start + max(1, CELLS // width), np.searchsorted(ordered, width, "right"))
            some = order[start:stop]
            for i, ids in zip(some, self._merge([pieces[i] for i in some], width), strict=True):
                out[i] = ids
            start = stop
        return out

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        n, cells, none = len(pieces), np.arange(width, dtype=np.int32), self.size
        raw = np.frombuffer(b"".join([p.ljust(width, b"\0") for p in pieces]), np.uint8).reshape(n, width)
        length = np.array([len(p) for p in pieces], np.int32)
        ids = np.where(cells < length[:, None], self.single[raw], -1)
        after = np.broadcast_to(cells + 1, (n, width)).copy()
        before = after - 2
        # A node holds rank * width + position, so the least one is the leftmost pair of least rank.
        tree = np.full((n, 2 * width), none * width, np.int64)
        if width > 1:
            rank = np.where(cells[1:] < length[:, None], self._rank(ids[:, :-1], np.maximum(ids[:, 1:], 0)), none)
            tree[:, width:-1] = rank * width + cells[:-1]
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        live = np.flatnonzero(tree[:, 1] < none * width)
        while len(live):
            rank, at = np.divmod(tree[live, 1], width)
            gone = after[live, at]
            ids[live, at], ids[live, gone] = rank, -1
            following, previous = after[live, gone], before[live, at]
            after[live, at] = following
            inside, led = following < length[live], previous >= 0
            before[live[inside], following[inside]] = at[inside]
            right = np.where(inside, self._rank(rank, ids[live, np.minimum(following, width - 1)]), none)
            left = self._rank(ids[live[led], previous[led]], rank[led])
            self._set(tree, live, gone, np.full(len(live), none), width)
            self._set(tree, live, at, right, width)
            self._set(tree, live[led], previous[led], left, width)
            live = live[tree[live, 1] < none * width]
        kept = ids >= 0
        flat, ends = ids[kept].astype("<i4").tobytes(), (4 * np.cumsum(kept.sum(1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    @staticmethod
    def _set(tree: np.ndarray, rows: np.ndarray, at: np.ndarray, rank: np.ndarray, width: int) -> None:
        """Put one pair of each row and renew the nodes above it."""
        flat, base = tree.reshape(-1), rows * (2 * width)
        node = at + width
        flat[base + node] = rank * width + at
        while width > 1:
            best = np.minimum(flat[base + node], flat[base + (node ^ 1)])
            node, width = node >> 1, width >> 1
            flat[base + node] = best

    def _merge_long(self, piece: bytes) -> bytes:
        """One piece by the same tree, without the cost of arrays for each merge."""
        n, none, joined, size = len(piece), self.size, self.joined, self.size
        width = 1 << (n - 1).bit_length()
        ids, after, before = self.single[list(piece)].tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = [joined.get(a * size + b, none) for a, b in pairwise(ids)]
        tree = [none * width] * width + [r * width + i for i, r in enumerate(ranks)] + [none * width] * (width - n + 1)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(at: int, rank: int) -> None:
            node = at + width
            best = tree[node] = rank * width + at
            while node > 1:
                best = min(best, tree[node ^ 1])
                node >>= 1
                if tree[node] == best:
                    break
                tree[node] = best

        while tree[1] < none * width:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            ids[at], ids[gone] = rank, -1
            following, previous = after[gone], before[at]
            after[at] = following
            put(gone, none)
            if following < n:
                before[following] = at
            put(at, joined.get(rank * size + ids[following], none) if following < n else none)
            if previous >= 0:
                put(previous, joined.get(ids[previous] * size + rank, none))
        return np.array([i for i in ids if i >= 0], "<i4").tobytes()

    def _encode_strings(self, strings: list[str]) -> list[bytes]:
        cut = [_PIECES.findall(s) for s in strings]
        pieces = list(set(chain.from_iterable(cut)))
        known = dict(zip(pieces, self.encode_pieces([p.encode() for p in pieces]), strict=True))
        return [b"".join([known[p] for p in some]) for some in cut]

    def encode(self, texts: list[str], keep: int = 500_000) -> Iterator[list[int]]:
        """Token ids of each text.

        Every match of the split pattern ends before a single blank between two
        other characters, so texts are first cut there, and only words not seen
        before are split and merged, those of ``CHUNK`` characters together.
        Texts with wider gaps are split as a whole.  About ``keep`` words are
        remembered from one chunk to the next.
        """
        words, sizes = self.words, np.cumsum([len(t) for t in texts]) // CHUNK
        for _, group in groupby(zip(sizes, texts, strict=True), key=itemgetter(0)):
            cut = [[t] if _LOOSE_BLANK.search(t) else t.split(" ") for _, t in group]
            if len(words) > keep:
                words.clear()
            new = list({w for some in cut for w in some[1:]} - words.keys())
            words.update(zip(new, self._encode_strings([" " + w for w in new]), strict=True))
            for first, some in zip(self._encode_strings([some[0] for some in cut]), cut, strict=True):
                yield np.frombuffer(first + b"".join(map(words.__getitem__, islice(some, 1, None))), "<i4").tolist()

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(content: str) -> dict[bytes, int]:
    """Ranks from the lines of a rank file: base64 token, blank, rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


@lru_cache(maxsize=2)
def encoder(rank_file: str) -> BytePairEncoder:
    """The encoder for the content of a rank file, built once in each process."""
    return BytePairEncoder(read_ranks(rank_file))


def token_digests(documents: DataFrame, rank_path: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Encode every text, decode the ids again and sum up both.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas)
    and decoded_sha256 (of the decoded bytes), one row per input row.  NULL
    counts as the empty text, which has no tokens.
    """
    with open(rank_path, encoding="ascii") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = encoder(ranks.value)
        decimal = [str(i) for i in range(codec.size)]
        for frame in frames:
            rows = [
                (len(ids), hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest())
                for ids in codec.encode(frame["text"].tolist())
            ]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"]).assign(doc_id=frame["doc_id"].array)

    kind = documents.schema[doc_id].dataType.simpleString()
    light = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    done = light.mapInPandas(digest, f"n_tokens long, ids_sha256 string, decoded_sha256 string, doc_id {kind}")
    return done.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
