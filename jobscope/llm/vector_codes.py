"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are integers, so every sum and distance is exact and the codes do not
depend on how the rows are spread over tasks.  The codebook is refined in rounds:
tasks assign their parts and add them up, and only these sums (``PARTS`` times
``ENTRIES`` rows) reach the driver.

A part is not compared with all entries.  Parts lie in the cells of a coarse grid,
and for each cell those entries are remembered that can be nearest somewhere in it:
an entry is left out if another one is closer even where that is farthest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.common import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2

SCALE = 256
"""A component x counts as the integer floor(SCALE * x)."""

LARGEST = 1 << 26
"""Integer components beyond this are set to it, so that squared distances stay exact."""

CELL = 16
"""Side of a grid cell."""

KEEP = 100_000
"""Cells remembered for each part at a time."""


def as_integers(batch: pa.RecordBatch, parts: int = PARTS) -> np.ndarray:
    """The integer components of a batch of vectors, by row, part and position."""
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.floor(values * SCALE).clip(-LARGEST, LARGEST).astype(np.int64).reshape(batch.num_rows, -1)
    width = -(-rows.shape[1] // parts)
    return np.pad(rows, ((0, 0), (0, parts * width - rows.shape[1]))).reshape(len(rows), parts, width)


class GridSearch:
    """Nearest entries of one part's codebook."""

    def __init__(self, entries: np.ndarray, cell: int = CELL):
        self.entries, self.cell = entries, cell
        self.cells: dict[bytes, np.ndarray] = {}

    def _candidates(self, corners: np.ndarray) -> list[np.ndarray]:
        """Per cell, the entries no other one beats everywhere in it."""
        low = corners[:, None, :] * self.cell
        high = low + self.cell - 1
        nearest = (np.maximum(np.maximum(low - self.entries, self.entries - high), 0) ** 2).sum(-1)
        farthest = (np.maximum(np.abs(self.entries - low), np.abs(self.entries - high)) ** 2).sum(-1)
        return [np.flatnonzero(kept) for kept in nearest <= farthest.min(1)[:, None]]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point (the first of equals) and its squared distance."""
        corners = np.ascontiguousarray(points // self.cell)
        keys, first, cell = np.unique(corners.view(f"V{corners.itemsize * corners.shape[1]}")[:, 0], return_index=True, return_inverse=True)
        names = [key.tobytes() for key in keys]
        if len(self.cells) > KEEP:
            self.cells.clear()
        new = [i for i, name in enumerate(names) if name not in self.cells]
        for i, found in zip(new, self._candidates(corners[first[new]]), strict=True):
            self.cells[names[i]] = found
        lists = [self.cells[name] for name in names]
        counts = np.array([len(found) for found in lists])
        # One row for each point and candidate, candidates of a point in ascending order.
        here = counts[cell]
        start = np.cumsum(here) - here
        point = np.repeat(np.arange(len(points)), here)
        at = np.arange(len(point)) - start[point] + (np.cumsum(counts) - counts)[cell][point]
        candidate = np.concatenate(lists)[at]
        distance = ((points[point] - self.entries[candidate]) ** 2).sum(1)
        least = np.minimum.reduceat(distance, start)
        best = np.minimum.reduceat(np.where(distance == least[point], candidate, len(self.entries)), start)
        return best, least


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def _assign(vectors: DataFrame, codebooks: np.ndarray, fold, schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [GridSearch(entries) for entries in codebooks]

        def assigned() -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
            for batch in batches:
                if batch.num_rows:
                    rows = as_integers(batch, len(codebooks))
                    best, error = zip(*(s.nearest(rows[:, i]) for i, s in enumerate(search)), strict=True)
                    yield batch, rows, np.stack(best, 1), np.stack(error, 1)

        yield from fold(assigned())

    return vectors.mapInArrow(run, schema)


def _refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry replaced by the mean of its parts, rounded down."""
    parts, entries, width = codebooks.shape

    def add_up(assigned: Iterator) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for _, rows, best, _ in assigned:
            counted = np.concatenate([rows, np.ones((len(rows), parts, 1), np.int64)], 2)
            np.add.at(totals, (np.arange(parts), best), counted)
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals.ravel()[at])], ["at", "total"])

    sums = _assign(vectors, codebooks, add_up, "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).toPandas()
    totals = np.zeros((parts, entries, width + 1), np.int64)
    totals.ravel()[sums["at"].to_numpy(np.int64)] = sums["total"].to_numpy(np.int64)
    counts = totals[:, :, -1:]
    return np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), codebooks)


def learn_codebooks(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks (part, entry, position) that start from the vectors with the smallest ids; None without vectors."""
    first = vectors.where(F.col("id").isNotNull()).orderBy("id", "vector").limit(entries).select("vector").toArrow()
    if not first.num_rows:
        return None
    codebooks = as_integers(first.combine_chunks().to_batches()[0]).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = _refined(vectors, codebooks)
    return codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, comma-joined, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 of every usable vector.

    ``code`` has two hex digits for each part.  ``error`` is the squared distance
    between a vector and what its code stands for, ``label_error`` their sum over
    all vectors of the same label; vectors without a label count as one group.
    Vectors that are NULL or hold NULL, NaN or infinity are left out, and so are
    those of another length than the first vector's.
    """
    vectors = embeddings.select(F.col("vec_id").alias("id"), F.col("label").alias("label"), F.col("embedding").alias("vector")).where(usable(F.col("vector")))
    shape = vectors.where(F.col("id").isNotNull()).orderBy("id", "vector").select(F.size("vector")).first()
    vectors = vectors.where(F.size("vector") == (shape[0] if shape else -1))
    codebooks = learn_codebooks(vectors)
    kinds = {field.name: field.dataType.simpleString() for field in vectors.schema}
    if codebooks is None:
        schema = f"vec_id {kinds['id']}, code string, error long, label_error long, codebooks_sha256 string"
        return embeddings.sparkSession.createDataFrame([], schema)

    def write(assigned: Iterator) -> Iterator[pa.RecordBatch]:
        for batch, _, best, error in assigned:
            digits = best.astype(np.uint8).tobytes().hex()
            length = 2 * best.shape[1]
            codes = [digits[i : i + length] for i in range(0, len(digits), length)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(codes), pa.array(error.sum(1))], ["id", "label", "code", "error"])

    coded = stored(_assign(vectors, codebooks, write, f"id {kinds['id']}, label {kinds['label']}, code string, error long"), "vector-codes")
    sums = coded.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("group"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
