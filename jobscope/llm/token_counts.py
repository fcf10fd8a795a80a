"""Exact token counts of texts and of all their prefixes, for sentencepiece BPE vocabularies.

A text is encoded from left to right by dynamic programming over its prefixes.
The encoding of a prefix is that of a shorter one and one more token, and only one
token fits: the one that stays apart from the token before it when just these two
are encoded together.  So every prefix's token count is known when the end is
reached.  Tokens never reach across the blank before a word, so each distinct word
is worked out once.

The counts of all prefixes are kept as one signed byte a character, the change of
the count.  Where a text must be cut for a token budget, and how many tokens a
piece of it takes, is read from these bytes without encoding anything again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
"""What the vocabulary writes for a blank."""

LIMIT = 4096
"""Tokens above which a text is reported as too long."""

KEEP = 10_000_000
"""Characters of words remembered at a time."""


class PrefixCounter:
    """Counts tokens by ``scores`` (piece -> score; the highest merges first)."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        # Control characters that no token holds stand alone and end a word.
        alone = "".join(map(re.escape, sorted(set(map(chr, range(32))) - set("".join(scores)))))
        self.words = re.compile(f"[{alone}]|{MARK}*[^{MARK}{alone}]+|{MARK}+" if alone else f"{MARK}*[^{MARK}]+|{MARK}+")
        self.follows: dict[str, dict[str, int]] = {"": {}}
        self.known: dict[str, bytes] = {}
        self.size = 0

    def merge(self, text: str) -> list[str]:
        """The tokens of a short text, by repeated merges of the best pair (the leftmost of equals)."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: self.scores.get(parts[i] + parts[i + 1], -np.inf))
            if parts[best] + parts[best + 1] not in self.scores:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _cost(self, before: str, token: str) -> int:
        """What ``token`` adds after ``before`` ("" at the start), or 0 if the two would merge."""
        if self.merge(before + token) != [part for part in (before, token) if part]:
            return 0
        # A character without a token of its own is spelt out in bytes.
        return 1 if token in self.scores else len(token.encode())

    def _learn(self, words: set[str]) -> None:
        """Work out new words in order, each from where it departs from the one before."""
        scores, longest, follows = self.scores, self.longest, self.follows
        last, after, counts, changes, previous = [""], [follows[""]], [0], [], ""
        for word in sorted(words):
            same = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                same += 1
            del last[same + 1 :], after[same + 1 :], counts[same + 1 :], changes[same:]
            for end in range(same + 1, len(word) + 1):
                for start in range(end - longest if end > longest else 0, end):
                    token = word[start:end]
                    if token not in scores and start < end - 1:
                        continue
                    cost = after[start].get(token)
                    if cost is None:
                        cost = after[start][token] = self._cost(last[start], token)
                    if cost:
                        changes.append((counts[start] + cost - counts[-1]) & 255)
                        counts.append(counts[start] + cost)
                        last.append(token)
                        after.append(follows.setdefault(token, {}))
                        break
            self.known[word] = bytes(changes)
            self.size += len(word)
            previous = word

    def steps(self, texts: list[str]) -> Iterator[np.ndarray]:
        """For each text, what every character adds to the token count of the text up to it."""
        if self.size > KEEP:
            self.known, self.follows, self.size = {}, {"": {}}, 0
        cut = [self.words.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        self._learn(set(filterfalse(self.known.__contains__, chain.from_iterable(cut))))
        for words in cut:
            changes = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int8)
            # The blank put before the text counts with its first character.
            yield np.append(changes[:2].sum(dtype=np.int8), changes[2:]) if words else changes


def fitting_characters(steps: np.ndarray, budget: int, start: int = 0) -> int:
    """How many characters from ``start`` on the text can keep for ``budget`` more tokens."""
    counts = np.append(0, np.cumsum(steps, dtype=np.int64))
    return int(np.flatnonzero(counts[start:] <= counts[start] + budget)[-1])


@lru_cache(maxsize=2)
def counter(scores: str) -> PrefixCounter:
    """The counter for piece scores in JSON; each process keeps it, with the words it knows."""
    return PrefixCounter(json.loads(scores))


def read_scores(model_path: str) -> dict[str, float]:
    """Piece scores of a sentencepiece BPE model that leaves texts as they are but for blanks."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    if model.normalize(" ﬁ  A ") != MARK + " ﬁ  A ".replace(" ", MARK):
        raise ValueError(f"{model_path} changes texts before it encodes them")
    plain = [i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    return {model.id_to_piece(i): model.get_score(i) for i in plain}


def count_tokens(documents: DataFrame, model_path: str, limit: int = LIMIT, with_steps: bool = False) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every text, one row per input row.

    NULL counts as the empty text, which has no tokens.  With ``with_steps`` a
    column ``steps`` holds the changes of the count as signed bytes (see ``fitting_characters``).
    """
    scores = documents.sparkSession.sparkContext.broadcast(json.dumps(read_scores(model_path)))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            steps = list(counter(scores.value).steps(frame.pop("text").tolist()))
            if with_steps:
                frame["steps"] = [changes.tobytes() for changes in steps]
            yield frame.assign(n_tokens=[int(changes.sum(dtype=np.int64)) for changes in steps])

    text = F.coalesce("text", F.lit(""))
    light = documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, {'steps binary, ' if with_steps else ''}n_tokens long"
    counted = light.mapInPandas(count, schema)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), *(["steps"] if with_steps else []))


def cut_to_budget(documents: DataFrame, model_path: str, budget: int = LIMIT) -> DataFrame:
    """doc_id and the longest beginning of each text that takes ``budget`` tokens at most; NULL becomes empty."""
    scores = documents.sparkSession.sparkContext.broadcast(json.dumps(read_scores(model_path)))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            steps = counter(scores.value).steps(texts)
            yield frame.assign(text=[text[: fitting_characters(changes, budget)] for text, changes in zip(texts, steps, strict=True)])

    light = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return light.mapInPandas(cut, light.schema)
