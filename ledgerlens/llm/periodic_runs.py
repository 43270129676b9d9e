"""Find stretches that repeat the same words over and over, and keep them once.

Language models that are stuck, broken templates and scraped tables leave such runs. A
run is a stretch of words with a smallest period (words that far apart are equal) that
no neighbouring word extends, and that holds its period often enough.

A run with period q that repeats e times has equal words q apart over (e - 1) * q places, so
it shows at one of the places that are multiples of (e - 1) * q. Over all periods, such places
are only about as many as the words times the logarithm of the longest text. Where words
agree there, the run's exact ends follow from how far the text agrees with itself
q words on and back, which a grammar of the text tells (see `grammar`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.arrays import covered, in_words, mixed, text_blocks, word_bounds, word_hashes
from ledgerlens.llm.grammar import Grammar

_CANDIDATES_AT_ONCE = 1 << 19
RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _separated(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The words of all texts with a value of its own before, between and after them."""
    ends = mixed(np.arange(1, len(before) + 1, dtype=np.uint64) ^ np.uint64(0xD6E8FEB86659FD93))
    return np.insert(words, before, ends)


def _grid(length: int, periods: np.ndarray, exponent: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) for the places where a run of each period must show."""
    steps = np.maximum(exponent * periods, least) - periods
    counts = np.maximum(length - periods - 1, 0) // steps + 1
    total = np.cumsum(counts)
    first = 0
    while first < len(periods):
        end = max(first + 1, int(np.searchsorted(total, (total[first - 1] if first else 0) + _CANDIDATES_AT_ONCE, side="right")))
        n = counts[first:end]
        number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield number * np.repeat(steps[first:end], n), np.repeat(periods[first:end], n)
        first = end


def find_runs(words: np.ndarray, before: np.ndarray, exponent: int = 4, least: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of at least `exponent` periods and `least` words: text, start in it, length
    and period, in this order.

    `words` are the word hashes of all texts, `before` the number of words before each text and in all.
    """
    none = np.zeros(0, dtype=np.int64)
    found = [(none, none, none)]
    line = _separated(words, before)
    longest = int(np.diff(before).max(initial=0)) // exponent
    grammar = Grammar(line) if longest else None
    for at, period in _grid(len(line), np.arange(1, longest + 1), exponent, least):
        inside = at + period < len(line)
        at, period = at[inside], period[inside]
        equal = line[at] == line[at + period]
        at, period = at[equal], period[equal]
        if max(exponent, least) > 2:  # then a neighbour agrees as well; the ends of the line never do
            equal = (line[at + 1] == line[at + period + 1]) | (line[at - 1] == line[at + period - 1])
            at, period = at[equal], period[equal]
        start = grammar.agree_since(at, at + period)
        end = grammar.agree_until(at, at + period) + period
        long = end - start >= np.maximum(exponent * period, least)
        found.append((start[long], end[long], period[long]))
    start, end, period = (np.concatenate(x) for x in zip(*found))
    # multiples of the smallest period show with the same ends
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    fresh = np.ones(len(start), dtype=bool)
    fresh[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[fresh], end[fresh], period[fresh]
    order = np.lexsort((period, start))
    start, end, period = start[order], end[order], period[order]
    text = np.searchsorted(before + np.arange(len(before)), start, side="right") - 1
    return text, start - before[text] - text - 1, end - start, period


def _collapse(exponent: int, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            words, before = word_hashes(data, offsets)
            text, start, length, period = find_runs(words, before, exponent, least)
            gone = covered(len(words), before[text] + start + period, before[text] + start + length)
            runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], names=["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(rows.num_rows + 1)), pa.int32()), runs)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(before)), lists, _joined(data, offsets, ~gone)], names=["doc_id", "n_words", "runs", "collapsed"]
            )

    return run


def _joined(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The words to keep of each text, joined by single blanks."""
    starts, ends, before = word_bounds(data, offsets)
    out = np.zeros(len(data), dtype=bool)
    out[in_words(data)] = np.repeat(keep, ends - starts)
    kept = np.flatnonzero(keep)
    text = np.searchsorted(before, kept, side="right")
    blanks = ends[kept[:-1][text[1:] == text[:-1]]]  # white space after a kept word that another follows
    data = data.copy()
    data[blanks] = 0x20
    out[blanks] = True
    places = np.concatenate([[0], np.cumsum(out)])[offsets]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data[out])]).cast(pa.string())


def collapse_runs(documents: DataFrame, exponent: int = 4, least: int = 6) -> DataFrame:
    """Every document with its runs, and its words without what the runs repeat.

    A run has at least `exponent` periods and `least` words (numbered from 0, split at ASCII
    white space, otherwise taken as they are). In `collapsed`, a word is left out if a run contains it
    after that run's first period; the others are joined by single blanks. Returns one row per
    row of `documents`: doc_id, n_words, runs (by start, then period) and collapsed. A null text has
    no words. Other columns are ignored.
    """
    texts = documents.selectExpr("doc_id", "cast(text as string) as text")
    return texts.mapInArrow(_collapse(exponent, least), f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words bigint, runs array<{RUN}>, collapsed string")
