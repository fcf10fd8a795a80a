"""Credentials in texts: fixed patterns, and a network that judges what they miss.

One pass over the texts finds the pattern matches and all candidates: runs of
credential characters that are no plain word, each with its surroundings.  A
convolutional network learns from labelled findings: made-up ones, everything that the
patterns match, and all runs that are clearly something else.  Its scores are
calibrated, and the highest threshold that lets almost all known secrets through
decides on every candidate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.common import stored
from jobscope.llm.convnet import ByteConvNet
from jobscope.llm.convnet_fit import fit_to_table
from jobscope.llm.secret_examples import examples

PATTERNS = {
    "assign": re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
}
"""An assigned value, an access key id and a long hexadecimal number.  A run shorter than required is no match."""

LEAST = {"assign": 8, "access": 16, "hex": 32}
"""Least characters: of the assigned value, or of the whole match."""

CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")
NO_WORD = re.compile("[0-9]|[a-z][A-Z]")
"""What a candidate holds and a plain word does not."""

NUMBERS = re.compile("[0-9+/_.=-]+")
PLAIN_PART = re.compile("[A-Za-z]?[a-z]*[0-9]{0,4}|[A-Z]+|[0-9]+")

CONTEXT = 32
"""Characters on either side that the network sees; other candidates there are blotted out."""

MADE_UP = 1500
"""Made-up findings of each kind (secret or not) that the network learns from."""

RECALL = 0.98
"""Share of the known secrets kept from training that the threshold must let through, of the made-up ones and of the table's."""

GRID = 100
"""Steps for each unit of log-odds in which scores are counted."""

KINDS = [*PATTERNS, "learned"]


def harmless(run: str) -> bool:
    """Whether a run is clearly no secret: numbers and separators, or several plain words or numbers joined."""
    parts = [part for part in re.split("[+/_.=-]+", run) if part]
    return bool(NUMBERS.fullmatch(run)) or (len(parts) > 1 and all(map(PLAIN_PART.fullmatch, parts)))


def surrounded(text: str, start: int, end: int) -> str:
    """The run from ``start`` to ``end`` between marks, with the words around it."""
    before, after = (re.sub(r"[^\s]*[0-9][^\s]*", "#", part) for part in (text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]))
    return f"{before}\x01{text[start:end]}\x02{after}"


def find(text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str, int | None]]]:
    """Pattern matches (start, end, kind) and candidates (start, end, context, label).

    A candidate's label is 1 if a pattern matches there, 0 if it is clearly
    something else, and None if nothing is known about it.
    """
    known = [
        (m.start(), m.end(), kind)
        for kind, pattern in PATTERNS.items()
        for m in pattern.finditer(text)
        if len(m[m.lastindex or 0]) >= LEAST[kind]
    ]
    candidates = []
    for run in CANDIDATE.finditer(text):
        if NO_WORD.search(run[0]):
            a, b = run.span()
            matched = any(start < b and a < end for start, end, _ in known)
            candidates.append((a, b, surrounded(text, a, b), 1 if matched else 0 if harmless(run[0]) else None))
    return known, candidates


def _scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = [find(t) for t in frame["text"]]
        yield pd.DataFrame({"doc_id": frame["doc_id"].array, "known": [k for k, _ in found], "candidates": [c for _, c in found]})


def calibration(odds: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn the network's log-odds into those of the labels (least logistic loss)."""
    odds, counts = np.column_stack([odds, np.ones(len(odds))]), counts / counts.sum()
    line = np.array([1.0, 0.0])
    for _ in range(30):
        expected = 1 / (1 + np.exp(-np.clip(odds @ line, -30, 30)))
        curve = odds.T @ (odds * (counts * expected * (1 - expected))[:, None]) + 1e-6 * np.eye(2)
        line -= np.linalg.solve(curve, odds.T @ (counts * (expected - labels)) + 1e-6 * (line - [1.0, 0.0]))
    return float(max(line[0], 1e-3)), float(line[1])


def steps(scores: np.ndarray) -> np.ndarray:
    """Log-odds of scores in whole steps of the grid, rounded down."""
    scores = np.clip(scores, 1e-9, 1 - 1e-9)
    return np.floor(np.log(scores / (1 - scores)) * GRID).astype(np.int64)


def highest_threshold(found: pd.DataFrame, recall: float = RECALL) -> int:
    """The highest step that lets the share ``recall`` of the secrets of every source through.

    ``found`` counts (``n``) findings by ``source``, ``step`` and ``secret``.
    """
    least = []
    for _, some in found[found["secret"] == 1].sort_values("step", ascending=False).groupby("source"):
        passed = some["n"].cumsum().to_numpy()
        least.append(some["step"].iloc[np.searchsorted(passed, recall * passed[-1])])
    return int(min(least))


class Judge:
    """A trained network, its calibration and the threshold that keeps the wanted recall."""

    def __init__(self, network: ByteConvNet, found: pd.DataFrame):
        """``found`` counts the findings kept from training, see ``highest_threshold``."""
        self.network = network
        self.slope, self.offset = calibration(found["step"].to_numpy() / GRID, found["secret"].to_numpy(np.float64), found["n"].to_numpy(np.float64))
        self.threshold = self._calibrated(np.array([highest_threshold(found)]))[0]

    def _calibrated(self, steps: np.ndarray) -> np.ndarray:
        return self.slope * (steps / GRID) + self.offset

    def log_odds(self, contexts: list[str]) -> np.ndarray:
        """How likely each candidate is a secret, as calibrated log-odds."""
        return self._calibrated(steps(self.network.score([c.encode() for c in contexts])))


def train(candidates: DataFrame) -> Judge:
    """Learn from made-up findings and from every distinct labelled one of a table.

    A fifth of both is kept from training, for the calibration and the threshold.
    """
    made = [(surrounded(text, start, end).encode(), secret) for text, start, end, secret in examples(MADE_UP)]
    texts, labels = [text for text, _ in made], np.array([secret for _, secret in made], np.float64)
    held = np.arange(len(made)) % 5 == 0
    findings = candidates.where(F.col("secret").isNotNull()).select(F.col("context").alias("text"), F.col("secret").alias("label")).distinct()
    findings = stored(findings.withColumn("held", F.crc32("text") % 5 == 0), "labelled")
    network = fit_to_table(
        ByteConvNet(filters=24), findings.where(~F.col("held")), [t for t, h in zip(texts, held, strict=True) if not h], labels[~held]
    )
    shared = candidates.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("long")
    def step(part: pd.Series) -> pd.Series:
        return pd.Series(steps(shared.value.score([t.encode() for t in part])))

    own = findings.where("held").select(step("text").alias("step"), F.col("label").alias("secret")).groupBy("step", "secret").agg(F.count("*").alias("n"))
    known = pd.DataFrame({"step": steps(network.score([t for t, h in zip(texts, held, strict=True) if h])), "secret": labels[held], "n": 1})
    return Judge(network, pd.concat([known.assign(source="made up"), own.toPandas().assign(source="table")]))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Counts and spans of secrets, one row per input row; NULL counts as the empty text.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (of the pattern
    matches), spans (those and the learned ones).  A span is kind:start:end in
    characters, end exclusive, ordered by start and kind.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    light = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    span = "array<struct<start: int, end: int, kind: string>>"
    found = light.mapInPandas(_scan, f"doc_id {kind}, known {span}, candidates array<struct<start: int, end: int, context: string, secret: int>>")
    found = stored(found, "findings")
    shared = documents.sparkSession.sparkContext.broadcast(train(found.select(F.inline("candidates"))))

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            model = shared.value
            unmatched = [[c for c in some if c["secret"] != 1] for some in frame["candidates"]]
            likely = iter(model.log_odds([c["context"] for some in unmatched for c in some]) >= model.threshold)
            added = [[{"start": c["start"], "end": c["end"], "kind": "learned"} for c in some if next(likely)] for some in unmatched]
            yield pd.DataFrame({"doc_id": frame["doc_id"].array, "known": frame["known"], "added": added})

    judged = found.mapInPandas(judge, f"doc_id {kind}, known {span}, added {span}")

    def joined(spans: str) -> str:
        rank = f"array_position(array({', '.join(map(repr, KINDS))}), s.kind)"
        keyed = f"array_sort(transform({spans}, s -> struct(s.start, {rank} AS rank, s.end, s.kind)))"
        return f"array_join(transform({keyed}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    counts = [F.expr(f"cast(size(filter(known, s -> s.kind = '{k}')) as long) AS n_{k}") for k in PATTERNS]
    return judged.select("doc_id", *counts, F.sha2(F.expr(joined("known")), 256).alias("base_sha256"), F.expr(joined("concat(known, added)")).alias("spans"))
