"""Pack documents into as few fixed-length training sequences as possible.

Documents become runs of token ids; those longer than a sequence are cut. How pieces
go together depends on their lengths alone, and there are no more lengths than a
sequence has places. So only the number of pieces of each length is gathered, the
packing is planned on these counts, and every piece then finds its place by its
length and its rank among pieces of that length.

The plan first reduces the instance by Martello and Toth's dominance: where no set of
pieces can serve a long piece better than one partner does, the two share a sequence for
good. What remains is packed best fit, longest first.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import text_blocks
from ledgerlens.llm.tables import read_corpus, stored
from ledgerlens.llm.tokens import word_tokens

SEQUENCE = 2048
END_OF_DOCUMENT = 0
_PIECES = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary, part int, place bigint"


def _cut(vocabulary: str, capacity: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(vocabulary)
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for rows, data, offsets in text_blocks(batches):
            ids, before = encoder.encode(data, offsets)
            sizes = np.diff(before) + 1
            ids = np.insert(ids, before[1:], end).astype("<u4")
            pieces = -(-sizes // capacity)
            text = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(sizes[text] - start, capacity)
            # the rank of each piece among those of its length in this task
            order = np.argsort(length, kind="stable")
            heads = np.searchsorted(length[order], length[order])
            place = np.empty(len(order), dtype=np.int64)
            place[order] = np.arange(len(order)) - heads + seen[length[order]]
            seen += np.bincount(length, minlength=capacity + 1)
            edges = np.concatenate([[0], np.cumsum(length)]) * 4
            tokens = pa.Array.from_buffers(pa.large_binary(), len(text), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(text)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), tokens.cast(pa.binary()), pa.array(np.full(len(text), part, np.int32)), pa.array(place)],
                names=["doc_id", "piece", "start", "length", "token_ids", "part", "place"],
            )

    return run


def token_pieces(documents: DataFrame, vocabulary_file: str, capacity: int = SEQUENCE, end: int = END_OF_DOCUMENT) -> DataFrame:
    """The documents as pieces of at most `capacity` token ids.

    Returns doc_id, piece, start (ids of the document before it), length, token_ids
    (unsigned little-endian 32-bit numbers), and part and place, which tell pieces of
    the same length apart. The id `end` closes each document; a null text has only
    that. `vocabulary_file` is for the tokenizers library, with words that end at white space.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = f.read()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(_cut(vocabulary, capacity, end), _PIECES)


class _Plan:
    """Where the pieces of each length go, as runs of consecutive ranks.

    A run puts `each` pieces of one length side by side from `offset` on into every
    one of a range of sequences.
    """

    def __init__(self, counts: np.ndarray) -> None:
        self.capacity = len(counts) - 1
        self.left = counts.astype(np.int64).tolist()
        self._used = [0] * len(counts)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []  # length, first rank, first sequence, each, offset

    def put(self, length: int, pieces: int, sequence: int, each: int, offset: int) -> None:
        self.runs.append((length, self._used[length], sequence, each, offset))
        self._used[length] += pieces
        self.left[length] -= pieces

    def open(self, number: int) -> int:
        self.sequences += number
        return self.sequences - number

    def reduce(self) -> None:
        """Fix every piece whose best company is certain, until none is left."""
        changed = True
        while changed:
            changed = False
            lengths = [n for n in range(1, self.capacity + 1) if self.left[n]]
            smallest = lengths[0] if lengths else 0
            below = len(lengths) - 1
            for long in reversed(lengths):
                while self.left[long]:
                    room = self.capacity - long
                    while smallest < long and not self.left[smallest]:
                        smallest += 1
                    partner = room if room <= self.capacity else 0
                    while partner and (not self.left[partner] or (partner == long and self.left[long] < 2)):
                        partner -= 1
                    if not partner:
                        number = self.left[long]
                        self.put(long, number, self.open(number), 1, 0)
                    elif partner == room or 2 * smallest > room:
                        # no set of other pieces holds more than this partner, or two never fit
                        if partner == long:
                            number = self.left[long] // 2
                            self.put(long, 2 * number, self.open(number), 2, 0)
                        else:
                            number = min(self.left[long], self.left[partner])
                            first = self.open(number)
                            self.put(long, number, first, 1, 0)
                            self.put(partner, number, first, 1, long)
                    else:
                        break
                    changed = True

    def best_fit(self) -> None:
        """Longest first, each piece into the fullest sequence that has room for it."""
        by_room: list[list[tuple[int, int]]] = [[] for _ in range(self.capacity + 1)]  # (first sequence, number)
        for length in range(self.capacity, 0, -1):
            room = length
            while self.left[length]:
                while room < self.capacity and not by_room[room]:
                    room += 1
                each, pieces = room // length, self.left[length]
                if room == self.capacity and not by_room[room]:
                    number = -(-pieces // each)
                    first = self.open(number)
                else:
                    first, number = by_room[room].pop()
                full = min(pieces // each, number)
                if full:
                    self.put(length, full * each, first, each, self.capacity - room)
                    by_room[room - each * length].append((first, full))
                if full < number:
                    rest = self.left[length]
                    if rest:
                        self.put(length, rest, first + full, rest, self.capacity - room)
                        by_room[room - rest * length].append((first + full, 1))
                        full += 1
                    if full < number:
                        by_room[room].append((first + full, number - full))


def plan_packing(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack counts[n] pieces of each length n into sequences of len(counts) - 1.

    Returns the runs (length, first rank, first sequence, each, offset) in order of
    length and rank, and the number of sequences.
    """
    plan = _Plan(counts)
    plan.reduce()
    plan.best_fit()
    return np.array(sorted(plan.runs), dtype=np.int64).reshape(-1, 5), plan.sequences


def _look_up(runs: np.ndarray):
    keys = runs[:, 0] * (1 << 48) + runs[:, 1]

    def find(length: pa.Array, rank: pa.Array) -> pa.Array:
        size, own = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        run = np.searchsorted(keys, size * (1 << 48) + own, side="right") - 1
        _, first, sequence, each, offset = runs[run].T
        return pa.StructArray.from_arrays([pa.array(sequence + (own - first) // each), pa.array(offset + (own - first) % each * size)], names=["sequence_id", "offset"])

    return find


def pack(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """`pieces` with the sequence each goes to and its offset there, gapless from 0.

    Needs length, part and place as `token_pieces` gives them, from a stored table;
    the last two are dropped.
    """
    ends = pieces.groupBy("length", "part").agg((F.max("place") + 1).alias("pieces"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for r in ends.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():  # at most `capacity` rows
        counts[r.length] = r.pieces
    runs, _ = plan_packing(counts)
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("part")) - F.col("pieces")
    ranked = pieces.join(ends.select("length", "part", before.alias("before")), ["length", "part"])
    found = F.arrow_udf(_look_up(runs), "sequence_id bigint, offset bigint")
    placed = ranked.withColumn("found", found("length", F.col("before") + F.col("place")))
    return placed.select(*(c for c in pieces.columns if c not in ("part", "place")), "found.sequence_id", "found.offset")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(documents: DataFrame, vocabulary_file: str | None = None, capacity: int = SEQUENCE) -> DataFrame:
    """The documents' pieces with their token ids and places in the sequences.

    Reading the token_ids of a sequence in order of offset gives its content. Each row
    of `documents` is packed, repeated and null ones too.
    """
    return pack(stored(token_pieces(documents, vocabulary_file or default_vocabulary(), capacity), "pieces"), capacity)


def corpus_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document piece of the corpus in sequences of 2048 tokens,
    with a checksum of its ids."""
    pieces = token_pieces(read_corpus(spark, folder), default_vocabulary())
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"), "pieces")
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
