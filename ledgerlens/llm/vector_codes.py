"""Compress embeddings to a few bytes: each part of a vector becomes the number of the
nearest entry in that part's codebook.

Codebooks are fitted to all vectors. A round gives every part its nearest entry and then moves each
entry to the mean of its parts; tasks add up their own parts by entry before anything is
shuffled, so that Spark's driver gets one row for each entry, whatever the number of vectors.

The nearest entry is found by Orchard's search. Every entry has a list of all others by
their distance from it. A search starts at some entry and goes along its list; when it meets a
nearer one it goes on in that one's list, passing over entries it has seen. It ends once the
list is at more than twice the current distance, as nothing behind that can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read_corpus, stored
from ledgerlens.llm.vectors import as_matrix, whole_vectors

SCALE, PARTS, ENTRIES, ROUNDS = 1024, 4, 256, 4
_AT_ONCE = 16  # neighbours that a search looks at in one step
_POINTS = 2048  # searches that run side by side


class Codebook:
    """The entries for one part of the vectors, one in each row."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self._neighbours = np.argsort(apart, axis=1, kind="stable")
        self._distances = np.take_along_axis(apart, self._neighbours, axis=1)
        self._by_sum = np.argsort(entries.sum(axis=1), kind="stable")

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry to each point, the first of several, and the squared distance to it."""
        found = [self._nearest(points[k : k + _POINTS]) for k in range(0, len(points), _POINTS)]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2

    def _nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, size = len(points), len(self.entries)
        sums = self.entries.sum(axis=1)[self._by_sum]
        best = self._by_sum[np.minimum(np.searchsorted(sums, points.sum(axis=1)), size - 1)]
        distance = ((points - self.entries[best]) ** 2).sum(axis=1)
        seen = np.zeros((n, size), dtype=bool)
        seen[np.arange(n), best] = True
        place = np.zeros(n, dtype=np.int64)
        searching = np.arange(n)
        while len(searching):
            at, own = place[searching], best[searching]
            going_on = (at < size) & (self._distances[own, np.minimum(at, size - 1)] <= 4 * distance[searching])
            searching, at, own = searching[going_on], at[going_on], own[going_on]
            steps = np.minimum(at[:, None] + np.arange(_AT_ONCE), size - 1)
            met = self._neighbours[own[:, None], steps]
            place[searching] += _AT_ONCE
            row, column = np.nonzero(~seen[searching[:, None], met])
            who, entry = searching[row], met[row, column]
            seen[who, entry] = True
            away = ((points[who] - self.entries[entry]) ** 2).sum(axis=1)
            nearer = (away < distance[who]) | ((away == distance[who]) & (entry < best[who]))
            who, entry, away = who[nearer], entry[nearer], away[nearer]
            order = np.lexsort((entry, away, who))
            who, first = np.unique(who[order], return_index=True)
            best[who], distance[who], place[who] = entry[order][first], away[order][first], 0
        return best, distance


def _bounds(width: int, parts: int) -> list[tuple[int, int]]:
    """Where each of the parts, as equal as can be, begins and ends."""
    return [(width * k // parts, width * (k + 1) // parts) for k in range(parts)]


def _totals(codebooks: list[Codebook], bounds: list[tuple[int, int]]):
    """For each part and entry, the number and the sum of the parts nearest to it in this task."""
    width, room = bounds[-1][1], max(b - a for a, b in bounds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(bounds), len(codebooks[0].entries), room + 1), dtype=np.int64)
        for batch in batches:
            points = as_matrix(batch.column("vector"), width)
            for part, (a, b) in enumerate(bounds):
                entry, _ = codebooks[part].nearest(points[:, a:b])
                np.add.at(sums[part, :, : b - a], entry, points[:, a:b])
                sums[part, :, room] += np.bincount(entry, minlength=sums.shape[1])
        part, entry = np.nonzero(sums[..., room])
        columns = [pa.array(part), pa.array(entry), *(pa.array(sums[part, entry, k]) for k in range(room + 1))]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "entry", *(f"sum{k}" for k in range(room)), "n"])

    return run


def _moved(vectors: DataFrame, codebooks: list[Codebook], bounds: list[tuple[int, int]]) -> list[Codebook]:
    """The codebooks with each entry at the mean, rounded down, of the parts nearest to it."""
    sums = [f"sum{k}" for k in range(max(b - a for a, b in bounds))]
    schema = ", ".join(f"{c} bigint" for c in ("part", "entry", *sums, "n"))
    totals = vectors.select("vector").mapInArrow(_totals(codebooks, bounds), schema)
    entries = [c.entries.copy() for c in codebooks]
    for row in totals.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in (*sums, "n")]).collect():
        a, b = bounds[row.part]
        entries[row.part][row.entry] = [row[c] // row.n for c in sums[: b - a]]
    return [Codebook(e) for e in entries]


def _encode(codebooks: list[Codebook], bounds: list[tuple[int, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_matrix(batch.column("vector"), bounds[-1][1])
            found = [c.nearest(points[:, a:b]) for c, (a, b) in zip(codebooks, bounds)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            error = np.sum([distance for _, distance in found], axis=0)
            codes = pa.array([row.tobytes() for row in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), codes, pa.array(error)], names=["vec_id", "label", "code", "error"])

    return run


def compress_vectors(vectors: DataFrame, scale: int = SCALE, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes for `vectors` (vec_id, embedding, label), and the codebook of each part.

    Components are taken as whole numbers (see `whole_vectors`, also for what is left out). The
    codebooks start as the parts of the vectors with the smallest vec_ids, `entries` (up to 256) of them, or all if
    there are fewer; an entry that no part is nearest to stays. Vectors that are not as long as the one
    with the smallest vec_id are left out. The codes have vec_id, label, code (a byte for each
    part) and error (the squared distance to what the code stands for).
    """
    whole = stored(whole_vectors(vectors, scale, "vec_id", "label"), "vectors")
    first = [r.vector for r in whole.orderBy("vec_id").limit(1).collect()]
    schema = f"vec_id {whole.schema['vec_id'].dataType.simpleString()}, label {whole.schema['label'].dataType.simpleString()}, code binary, error bigint"
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), []
    whole = whole.where(F.size("vector") == len(first[0]))
    bounds = _bounds(len(first[0]), parts)
    start = np.array([r.vector for r in whole.orderBy("vec_id").limit(entries).collect()], dtype=np.int64)
    codebooks = [Codebook(start[:, a:b]) for a, b in bounds]
    for _ in range(rounds):
        codebooks = _moved(whole, codebooks, bounds)
    return whole.mapInArrow(_encode(codebooks, bounds), schema), [c.entries for c in codebooks]


def corpus_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's code of four bytes with its error, beside the error of all with its label."""
    codes, codebooks = compress_vectors(read_corpus(spark, folder, "embeddings"))
    codes = stored(codes, "codes")
    numbers = ",".join(str(x) for entries in codebooks for x in entries.ravel().tolist())
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")
    )
