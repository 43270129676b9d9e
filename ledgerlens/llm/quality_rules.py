"""Reject documents that are too short, repeat themselves or consist of boilerplate.

Boilerplate shows across documents: menus, notices and licence lines stand in many
pages of a host. Lines are compared by a hash of their words, without regard to case
of A-Z, digits or white space. For each host the distinct documents that have a line
are counted; lines above the limit go, and a document that loses most of its words
is rejected. The host of a document is its source.

Documents with exactly the same text are one document here, told by a hash of the text, so
a host that serves one page under many addresses gives no evidence against its lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import Spans, byte_spans, covered, in_words, lower_ascii, mixed, signed, text_blocks, word_bounds
from ledgerlens.llm.tables import numbered, read_corpus, stored, unused_name

_SYMBOLS = np.isin(np.arange(256), [*b"#*$%&|<>"])
_NEWLINE = 10
_WINDOW = 5


@dataclass(frozen=True)
class Limits:
    """When a document fails, and when a line is boilerplate."""

    least_words: int = 10
    most_repeated: float = 0.2  # share of words in repeated five-word windows
    line_documents: int = 20  # a line may stand in so many documents of a host
    line_share: float = 0.002  # or in this share of them, if that is more
    least_left: float = 0.3  # share of words that must be left without boilerplate


class _Lines:
    """The lines of a block of texts: text number, words, and hashes of their
    content as it is and normalised."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        breaks = np.flatnonzero(data == _NEWLINE)
        begins = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
        begins = begins[begins < len(data)]
        self.begins, self.stops = begins, np.append(begins[1:], len(data))
        # a line's own break isn't part of it
        self.stops = self.stops - (data[self.stops - 1] == _NEWLINE)
        self.text = np.searchsorted(offsets, begins, side="right") - 1
        first = np.searchsorted(starts, begins)
        self.words = np.append(first[1:], len(starts)) - first
        filled = self.words > 0
        self.begins, self.stops, self.text, self.words, first = (x[filled] for x in (self.begins, self.stops, self.text, self.words, first))
        self.exact = byte_spans(data).hashes(self.begins, self.stops)
        folded = lower_ascii(data)
        folded[(folded >= 48) & (folded <= 57)] = 48
        self.folded = Spans(byte_spans(folded).hashes(starts, ends)).hashes(first, first + self.words)


def _repeats(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once, and which of those aren't the first."""
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    again, later = np.zeros(len(values), dtype=bool), np.zeros(len(values), dtype=bool)
    later[order[1:][same]] = True
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again, later


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        starts, ends, before = word_bounds(data, offsets)
        n = len(offsets) - 1
        text = np.repeat(np.arange(n), np.diff(before))
        sums = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
        characters = in_words(data) & ((data & 0xC0) != 0x80)

        words = byte_spans(data).hashes(starts, ends)
        windows = Spans(words).windows(_WINDOW)
        at = np.arange(len(windows))
        at = at[at + _WINDOW <= before[1:][text[: len(windows)]]]
        own = mixed(windows[at] + mixed(text[at].astype(np.uint64) + np.uint64(1)))
        again = at[_repeats(own)[0]]
        repeated = np.concatenate([[0], np.cumsum(covered(len(words), again, again + _WINDOW))])[before]

        lines = _Lines(data, offsets, starts, ends)
        later = _repeats(mixed(lines.exact + mixed(lines.text.astype(np.uint64) + np.uint64(1))))[1]
        per_text = np.searchsorted(lines.text, np.arange(n + 1)).astype(np.int32)
        columns = [pa.array(signed(lines.folded)), pa.array(lines.words.astype(np.int32))]
        listed = pa.ListArray.from_arrays(pa.array(per_text), pa.StructArray.from_arrays(columns, names=["line", "words"]))
        counts = [np.diff(before), sums(characters), sums(_SYMBOLS[data]), np.bincount(lines.text[later], minlength=n), np.diff(repeated)]
        yield pa.RecordBatch.from_arrays(
            [*(rows.column(c) for c in ("doc_id", "host", "row", "document")), *(pa.array(c.astype(np.int64)) for c in counts), listed],
            names=["doc_id", "host", "row", "document", *_COUNTS, "lines"],
        )


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MEASURES = f"doc_id bigint, host string, row bigint, document bigint, {', '.join(f'{c} bigint' for c in _COUNTS)}, lines array<struct<line: bigint, words: int>>"


def _common_lines(measured: DataFrame, limits: Limits) -> DataFrame:
    """The lines (host, line) that stand in too many of the host's distinct documents."""
    sizes = measured.select("host", "document").distinct().groupBy("host").agg(F.count("*").alias("size"))
    documents = measured.groupBy("host", "document").agg(F.any_value("lines.line").alias("lines"))
    seen = documents.select("host", F.explode(F.array_distinct("lines")).alias("line")).groupBy("host", "line").agg(F.count("*").alias("documents"))
    common = seen.where(F.col("documents") > limits.line_documents).join(sizes, "host")
    return common.where(F.col("documents") > limits.line_share * F.col("size")).select("host", "line")


def _judged(documents: DataFrame, row: str | None, limits: Limits) -> tuple[DataFrame, DataFrame]:
    """The verdict on each row, and the boilerplate lines of each row that has any."""
    number = F.col(row) if row else F.monotonically_increasing_id()
    host = F.concat(F.lit("="), F.col("source").cast("string"))
    text = F.col("text").cast("string")
    texts = documents.select("doc_id", F.coalesce(host, F.lit("")).alias("host"), number.alias("row"), text.alias("text"), F.xxhash64(text).alias("document"))
    measured = stored(texts.mapInArrow(_measure, _MEASURES), "measures")

    lines = measured.select("host", "row", F.inline("lines")).join(_common_lines(measured, limits), ["host", "line"])
    lost = stored(lines.groupBy("row").agg(F.sum("words").alias("lost"), F.collect_set("line").alias("boilerplate")), "boilerplate")

    failed = (F.col("n_words") < limits.least_words) | (F.col("n_repeat_words") > limits.most_repeated * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    judged = measured.drop("lines", "document").join(lost.select("row", "lost"), "row", "left").select(
        "doc_id", "row", *_COUNTS, failed.alias("base_failed"), left.alias("n_words_left"), (~failed & (left >= limits.least_left * F.col("n_words"))).alias("kept")
    )
    return judged, lost.select("row", "boilerplate")


def judge_quality(documents: DataFrame, row: str | None = None, limits: Limits = Limits()) -> DataFrame:
    """Measures and verdict for each row of `documents`.

    Returns doc_id, row, n_words, word_chars (characters in words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier one), n_repeat_words (words in five-word
    windows that occur more than once in the text), base_failed, n_words_left (without
    boilerplate lines) and kept. A null text has no words and fails; documents without
    a source form a host of their own. `row` names a column with a distinct number for each
    row; without it rows are numbered here.
    """
    return _judged(documents, row, limits)[0]


def _without_lines(texts: pa.Array, boilerplate: pa.Array) -> pa.Array:
    """Each text without its lines whose hash is in its list."""
    parts = []
    for rows, data, offsets in text_blocks(iter([pa.RecordBatch.from_arrays([texts, boilerplate], names=["text", "boilerplate"])])):
        listed = rows.column("boilerplate")
        text = np.repeat(np.arange(rows.num_rows), listed.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        of = lambda number, line: mixed(line + mixed(number.astype(np.uint64) + np.uint64(1)))
        starts, ends, _ = word_bounds(data, offsets)
        lines = _Lines(data, offsets, starts, ends)
        gone = np.isin(of(lines.text, lines.folded), of(text, listed.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)))
        # a line goes with its break
        stops = np.minimum(lines.stops[gone] + 1, offsets[1:][lines.text[gone]])
        left = ~covered(len(data), lines.begins[gone], stops)
        places = np.concatenate([[0], np.cumsum(left)])[offsets].astype(np.int64)
        parts.append(pa.Array.from_buffers(pa.large_string(), rows.num_rows, [None, pa.py_buffer(places), pa.py_buffer(data[left])]).cast(pa.string()))
    return pa.concat_arrays(parts) if parts else texts


def keep_good_documents(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows of `documents` that pass, with all their columns; boilerplate lines
    are taken out of `text`."""
    rows, row = numbered(documents)
    judged, boilerplate = _judged(rows, row, limits)
    kept = judged.where("kept").select("row").join(boilerplate, "row", "left").select(F.col("row").alias(row), F.struct("boilerplate").alias(found := unused_name(rows, "found")))
    without = F.arrow_udf(_without_lines, "string")
    return rows.join(kept, row).withColumn("text", without(F.col("text").cast("string"), F.col(f"{found}.boilerplate"))).select(*documents.columns)


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the quality rules on every document of the corpus."""
    return judge_quality(read_corpus(spark, folder)).drop("row")
