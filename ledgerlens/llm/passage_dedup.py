"""Remove passages that an earlier document has already.

Every word covered by a window of `window` words whose sequence also starts in a
document with a smaller id goes. Which windows could be equal is found by
recompression (`recompressed`): rounds that name runs and pairs of words, then
pairs of those names, and so on. A name is a hash of its parts, so all tasks give
equal passages the same names without exchanging them. For each name it is known
which words it depends on; a window is represented by the highest-level name that
depends on nothing outside it. Equal windows therefore share that name.

1. Neighbouring windows share their name, so a text splits into ranges of window
   starts with one name and one surrounding passage each. Ranges whose name no
   smaller document has can't be repeats; a passage that a smaller document has as a
   whole repeats throughout.
2. In the ranges left over, around the edges of repeats, the windows are compared
   one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import Spans, covered, in_words, mixed, signed, text_blocks, word_bounds, word_hashes
from ledgerlens.llm.tables import content_key, read_corpus, stored

ROUNDS = 8
_PLACE_BITS, _HASH_BITS = 30, 29
_LAST = (1 << 63) - 1


class _Names:
    """A level of the parse: names in text order, the words each depends on
    (from `low` up to, but not including, `high`) and the text it is in."""

    def __init__(self, name: np.ndarray, low: np.ndarray, high: np.ndarray, text: np.ndarray) -> None:
        self.name, self.low, self.high, self.text = name, low, high, text

    def with_neighbours(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Dependencies when the choice also rests on the neighbour at that side.
        A missing neighbour counts as a word outside the text."""
        same = self.text[1:] == self.text[:-1]
        low, high = self.low.copy(), self.high.copy()
        before, after = self.low - 1, self.high + 1
        before[1:] = np.where(same, self.low[:-1], before[1:])
        after[:-1] = np.where(same, self.high[1:], after[:-1])
        low[left] = np.minimum(low, before)[left]
        high[right] = np.maximum(high, after)[right]
        return low, high


def _name_runs(level: _Names) -> _Names:
    """One name for each run of equal names; it rests on both neighbours of the run."""
    if not len(level.name):
        return level
    begins = np.ones(len(level.name), dtype=bool)
    begins[1:] = (level.name[1:] != level.name[:-1]) | (level.text[1:] != level.text[:-1])
    everywhere = np.ones(len(begins), dtype=bool)
    low, high = level.with_neighbours(everywhere, everywhere)
    first = np.flatnonzero(begins)
    count = np.diff(np.append(first, len(begins)))
    name = level.name[first]
    name = np.where(count > 1, mixed(name + count.astype(np.uint64)), name)
    return _Names(name, low[first], high[first + count - 1], level.text[first])


def _name_pairs(level: _Names, turn: int) -> tuple[_Names, np.ndarray]:
    """A bit of each name's hash makes it a left or a right one; a left one followed
    by a right one becomes a pair. Returns the new level and which names are pairs."""
    left = (mixed(level.name + np.uint64(turn)) & np.uint64(1)).astype(bool)
    pairs = np.zeros(len(left), dtype=bool)
    pairs[:-1] = left[:-1] & ~left[1:] & (level.text[1:] == level.text[:-1])
    second = np.zeros(len(left), dtype=bool)
    second[1:] = pairs[:-1]
    alone = ~pairs & ~second
    low, high = level.with_neighbours(alone & ~left, alone & left)
    first = np.flatnonzero(pairs)
    name = level.name.copy()
    name[first] = mixed(level.name[first] * np.uint64(3) + mixed(level.name[first + 1]))
    low[first] = np.minimum(low[first], low[first + 1])
    high[first] = np.maximum(high[first], high[first + 1])
    kept = ~second
    return _Names(name[kept], low[kept], high[kept], level.text[kept]), pairs[kept]


class _Cover:
    """For each window start, the highest-ranked name whose dependencies fit in the window."""

    def __init__(self, words: int, window: int) -> None:
        self._window = window
        self._best = [np.zeros(words, dtype=np.uint64) for _ in range(window.bit_length())]
        self._names: list[np.ndarray] = []
        self._seen = 0

    def add(self, names: np.ndarray, low: np.ndarray, high: np.ndarray, rank: int) -> None:
        fits = high - low <= self._window
        names, low, high = names[fits], low[fits], high[fits]
        # ties go to the later name, alike in equal windows
        value = (np.uint64(rank) << np.uint64(_PLACE_BITS + _HASH_BITS)) | (names >> np.uint64(64 - _HASH_BITS) << np.uint64(_PLACE_BITS))
        value |= np.arange(self._seen, self._seen + len(names), dtype=np.uint64)
        self._seen += len(names)
        self._names.append(names)
        first, last = np.maximum(high - self._window, 0), low
        size = last - first + 1
        for k, best in enumerate(self._best):
            own = (size >> k) == 1
            np.maximum.at(best, first[own], value[own])
            np.maximum.at(best, last[own] - (1 << k) + 1, value[own])

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        """The chosen entry of each window start (0: none) and all names by entry."""
        for k in range(len(self._best) - 1, 0, -1):
            half = 1 << (k - 1)
            np.maximum(self._best[k - 1], self._best[k], out=self._best[k - 1])
            np.maximum(self._best[k - 1][half:], self._best[k][:-half], out=self._best[k - 1][half:])
        return self._best[0], np.concatenate(self._names)


def recompressed(words: np.ndarray, before: np.ndarray, window: int, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """A name for every window start that equal windows share, and which windows
    share one because it stands at the same place in both.

    `words` are the word hashes of all texts, `before` the number of words before
    each text. Returns (entry, name): windows with the same entry have the same name
    at the same place in the text. Single words serve where no pair fits.
    """
    place = np.arange(len(words), dtype=np.int64)
    text = np.repeat(np.arange(len(before) - 1), np.diff(before))
    cover = _Cover(len(words), window)
    cover.add(words, place, place + 1, 1)
    level = _name_runs(_Names(words, place, place + 1, text))
    for turn in range(1, rounds + 1):
        level, new = _name_pairs(level, turn)
        inside = new & (level.low >= before[level.text]) & (level.high <= before[level.text + 1])
        cover.add(level.name[inside], level.low[inside], level.high[inside], 1 + turn)
    best, names = cover.result()
    entry = best & np.uint64((1 << _PLACE_BITS) - 1)
    return entry, names[entry.astype(np.int64)]


def _ranges(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            words, before = word_hashes(data, offsets)
            if len(words) < window:
                continue
            entry, names = recompressed(words, before, window)
            starts = np.arange(len(words))
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
            inside = starts + window <= before[1:][text]
            begins, ends = inside.copy(), inside.copy()
            changes = (entry[1:] != entry[:-1]) | (text[1:] != text[:-1])
            begins[1:] &= changes
            ends[:-1] &= changes | ~inside[1:]
            first, last = np.flatnonzero(begins), np.flatnonzero(ends)
            text = text[first]
            yield pa.RecordBatch.from_arrays(
                [
                    *(rows.column(c).take(pa.array(text)) for c in ("key", "place")),
                    pa.array(signed(names[first])),
                    pa.array(signed(Spans(words).hashes(first, last + window))),
                    pa.array((first - before[text]).astype(np.int32)),
                    pa.array((last - before[text]).astype(np.int32)),
                ],
                names=["key", "place", "name", "passage", "first", "last"],
            )

    return run


def _windows(window: int):
    """The hash of every window in the wanted ranges of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            words, before = word_hashes(data, offsets)
            wanted = rows.column("wanted")
            text = np.repeat(np.arange(rows.num_rows), wanted.value_lengths().to_numpy(zero_copy_only=False))
            ranges = wanted.flatten()
            first, last = (ranges.field(n).to_numpy() for n in ("first", "last"))
            size = last - first + 1
            of = np.repeat(np.arange(len(size)), size)
            start = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size) + first[of]
            at = before[text[of]] + start
            yield pa.RecordBatch.from_arrays(
                [
                    *(rows.column(c).take(pa.array(text[of])) for c in ("key", "place")),
                    ranges.field("name").take(pa.array(of)),
                    pa.array(signed(Spans(words).hashes(at, at + window))),
                    pa.array(start.astype(np.int32)),
                ],
                names=["key", "place", "name", "string", "first"],
            )

    return run


def _remove(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            starts, ends, before = word_bounds(data, offsets)
            found = rows.column("found")
            text = np.repeat(np.arange(rows.num_rows), found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            spans = found.flatten()
            gone = covered(len(starts), before[text] + spans.field("first").to_numpy(), before[text] + spans.field("last").to_numpy() + window)
            kept = np.flatnonzero(~gone)
            out = np.zeros(len(data), dtype=bool)
            out[in_words(data)] = np.repeat(~gone, ends - starts)
            removed = np.concatenate([[0], np.cumsum(gone)])[before]
            # a blank after each kept word but a text's last, in place of the white space there
            owner = np.searchsorted(before, kept, side="right")
            blanks = ends[kept[:-1][owner[1:] == owner[:-1]]]
            joined = data.copy()
            joined[blanks] = 0x20
            out[blanks] = True
            places = np.concatenate([[0], np.cumsum(out)])[offsets]
            texts = pa.Array.from_buffers(pa.large_string(), rows.num_rows, [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(joined[out])])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(before)), pa.array(np.diff(removed)), texts.cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    return run


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Every document without the passages of `window` words or more that a document
    with a smaller doc_id has too.

    Windows are judged on the input, so the smallest document keeps its passage.
    Words are taken as they are. Returns one row per row of `documents`: doc_id,
    n_words, n_removed and kept (the remaining words joined by single blanks). A
    null text has no words; a null doc_id counts as larger than all others; rows with
    the same doc_id don't count as earlier than each other. Other columns are ignored.
    """
    texts = documents.select(
        "doc_id",
        F.col("text").cast("string").alias("text"),
        content_key("doc_id", "text").alias("key"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST)).alias("place"),
    )
    key = "key struct<hash: bigint, bytes: int>, place bigint"
    ranges = texts.where(F.octet_length("text") >= 2 * window - 1).select("key", "place", "text")
    ranges = stored(ranges.mapInArrow(_ranges(window), f"{key}, name bigint, passage bigint, first int, last int"), "ranges")

    names = ranges.groupBy("name").agg(F.min("place").alias("earliest"), F.max("place").alias("latest"), F.min("passage").alias("low"), F.max("passage").alias("high"))
    names = names.where("earliest < latest").select("name", "earliest", (F.col("low") != F.col("high")).alias("differ"))
    shared = stored(ranges.join(names, "name"), "shared-names")
    differing = shared.where("differ")
    passages = differing.groupBy("name", "passage").agg(F.min("place").alias("first_place"))
    differing = stored(differing.join(passages, ["name", "passage"]), "passages")
    whole = shared.where("not differ and place > earliest").unionByName(differing.where("place > first_place").select(shared.columns))

    wanted = differing.where("place = first_place").groupBy("key").agg(F.collect_set(F.struct("name", "first", "last")).alias("wanted"))
    windows = stored(
        texts.join(wanted, "key").select("key", "place", "text", "wanted").mapInArrow(_windows(window), f"{key}, name bigint, string bigint, first int"), "windows"
    )
    firsts = windows.groupBy("name", "string").agg(F.min("place").alias("earliest"), F.max("place").alias("latest")).where("earliest < latest")
    edges = windows.join(firsts, ["name", "string"]).where("place > earliest").select("key", "first", F.col("first").alias("last"))
    found = whole.select("key", "first", "last").unionByName(edges).groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("found"))
    return texts.join(found, "key", "left").select("doc_id", "text", "found").mapInArrow(
        _remove(window), "doc_id bigint, n_words bigint, n_removed bigint, kept string"
    )


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document of the corpus without passages of 50 words that an earlier one has."""
    cleaned = remove_repeated_passages(read_corpus(spark, folder))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
