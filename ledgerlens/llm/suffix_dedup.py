"""Remove byte strings that occur more than once in a corpus.

Every byte covered by a string of `length` bytes that also starts elsewhere, in
the same text or another, goes. Comparing all strings of that length would mean
sorting a suffix for every byte of the corpus, so the work is narrowed first:

1. Of the anchors (long substrings) inside a string the one with the least hash
   stands for it. Neighbouring strings share their anchor, so a text splits into
   ranges of string starts, each with one anchor and one surrounding passage.
   Equal strings have equal anchors. Ranges with an anchor of their own can't repeat;
   ranges whose whole passage repeats do so throughout.
2. The passages left over, around the edges of repeats, are put in suffix order
   anchor by anchor (`suffix_sort`), where equal strings are neighbours.

An anchor with very many passages is dealt out over several tasks, which then
compare one hash for each of their distinct strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import byte_spans, covered, signed, sliding_minimum, text_blocks, text_bytes
from ledgerlens.llm.suffix_sort import suffix_order
from ledgerlens.llm.tables import content_key, read_corpus, stored

PASSAGES_A_TASK = 4096
_SORT_AT_ONCE = 60_000
_PLACE = np.uint64((1 << 30) - 1)
_RANGES = "key struct<hash: bigint, bytes: int>, anchor bigint, passage bigint, first int, last int, lead int"


def _ranges(length: int, anchor: int):
    """For each text: its ranges of string starts, with the anchor's hash, the
    passage's hash, and the number of bytes before the anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            if len(data) < length:
                continue
            spans = byte_spans(data)
            hashes = spans.windows(anchor)
            places = np.arange(len(hashes), dtype=np.uint64)
            least = sliding_minimum((hashes & ~_PLACE) | places, length - anchor + 1)
            at = (least & _PLACE).astype(np.int64)
            starts = np.arange(len(at))
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(at)]
            inside = starts + length <= offsets[1:][text]
            begins, ends = inside.copy(), inside.copy()
            changes = (at[1:] != at[:-1]) | (text[1:] != text[:-1])
            begins[1:] &= changes
            ends[:-1] &= changes | ~inside[1:]
            first, last = np.flatnonzero(begins), np.flatnonzero(ends)
            own, text = at[first], text[first]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("key").take(pa.array(text)),
                    pa.array(signed(hashes[own])),
                    pa.array(signed(spans.hashes(first, last + length))),
                    pa.array((first - offsets[text]).astype(np.int32)),
                    pa.array((last - offsets[text]).astype(np.int32)),
                    pa.array((own - first).astype(np.int32)),
                ],
                names=["key", "anchor", "passage", "first", "last", "lead"],
            )

    return run


def _cut_passages(length: int, anchor: int):
    """The bytes before and after the anchor of each wanted range of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            wanted = batch.column("wanted")
            text = np.repeat(np.arange(batch.num_rows), wanted.value_lengths().to_numpy(zero_copy_only=False))
            ranges = wanted.flatten()
            first, last, lead = (ranges.field(n).to_numpy() + 0 for n in ("first", "last", "lead"))
            from_ = offsets[text] + first
            before = [data[a:b].tobytes() for a, b in zip(from_, from_ + lead)]
            after = [data[a:b].tobytes() for a, b in zip(from_ + lead + anchor, offsets[text] + last + length)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(text)), *(ranges.field(n) for n in ("anchor", "first", "alone", "share", "shares")), pa.array(before, pa.binary()), pa.array(after, pa.binary())],
                names=["key", "anchor", "first", "alone", "share", "shares", "before", "after"],
            )

    return run


def repeated_starts(passages: list[tuple[int, bytes, bytes]], length: int) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Equal strings of `length` symbols around anchors, by suffix order.

    A passage is (anchor number, bytes before the anchor, bytes after it); the
    anchor counts as one symbol. Yields each distinct string that holds its anchor,
    with the (passage, start) pairs where it stands.
    """
    parts, owner, shift, valid = [], [], [], []
    for k, (anchor, before, after) in enumerate(passages):
        part = before.decode("latin-1") + chr(0x10000 + anchor) + after.decode("latin-1") + "Ā"
        parts.append(part)
        strings = len(part) - length
        owner += [k] * len(part)
        shift += range(len(part))
        valid += [True] * strings + [False] * (len(part) - strings)
    joined = "".join(parts)
    previous, places = None, []
    for s in suffix_order([*map(ord, joined)]):
        if valid[s]:
            string = joined[s : s + length]
            if string != previous:
                if places:
                    yield previous, places
                previous, places = string, []
            places.append((owner[s], shift[s]))
    if places:
        yield previous, places


def _runs(starts: Iterable[int]) -> Iterator[tuple[int, int]]:
    """Consecutive numbers as (first, last)."""
    first = last = None
    for s in sorted(starts):
        if last is None or s != last + 1:
            if last is not None:
                yield first, last
            first = s
        last = s
    if last is not None:
        yield first, last


_FOUND = "key struct<hash: bigint, bytes: int>, first int, last int, string binary"


def _compare(length: int, anchor: int):
    """Repeated string starts of the passages of whole anchors (rows sorted by anchor
    and share). Where an anchor is shared out, every distinct string is reported too,
    with its hash, once; `first` is null when that string is already known to repeat."""

    def results(rows: list[dict]) -> Iterator[dict]:
        numbers: dict[int, int] = {}
        passages = [(numbers.setdefault(r["anchor"], len(numbers)), r["before"], r["after"]) for r in rows]
        starts: dict[int, list[int]] = {}
        for string, places in repeated_starts(passages, length - anchor + 1):
            row = rows[places[0][0]]
            if len(places) > 1:
                for k, s in places:
                    if rows[k]["alone"]:
                        starts.setdefault(k, []).append(s)
            if row["shares"] > 1:
                open_ = len(places) == 1 and row["alone"]
                at = row["first"] + places[0][1] if open_ else None
                text = string.replace(chr(0x10000 + passages[places[0][0]][0]), "\U00010000")
                digest = hashlib.blake2b(text.encode("utf-8", "surrogatepass") + str(row["anchor"]).encode(), digest_size=16).digest()
                yield {"key": row["key"], "first": at, "last": at, "string": digest}
        for k, own in starts.items():
            for a, b in _runs(own):
                yield {"key": rows[k]["key"], "first": rows[k]["first"] + a, "last": rows[k]["first"] + b, "string": None}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("key", pa.struct([("hash", pa.int64()), ("bytes", pa.int32())])), ("first", pa.int32()), ("last", pa.int32()), ("string", pa.binary())])
        waiting: list[dict] = []
        size = 0
        group = None
        for batch in batches:
            for row in batch.to_pylist():
                if (row["anchor"], row["share"]) != group:
                    group = (row["anchor"], row["share"])
                    if size > _SORT_AT_ONCE:
                        yield pa.RecordBatch.from_pylist([*results(waiting)], schema=schema)
                        waiting, size = [], 0
                waiting.append(row)
                size += len(row["before"]) + len(row["after"])
        if waiting:
            yield pa.RecordBatch.from_pylist([*results(waiting)], schema=schema)

    return run


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            found = rows.column("found")
            text = np.repeat(np.arange(rows.num_rows), found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            spans = found.flatten()
            gone = covered(len(data), offsets[text] + spans.field("first").to_numpy(), offsets[text] + spans.field("last").to_numpy() + length)
            heads = gone.copy()
            heads[1:] &= ~gone[:-1]
            edges = offsets[:-1][offsets[:-1] < offsets[1:]]
            heads[edges] = gone[edges]
            removed, runs = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, heads))
            kept = pa.Array.from_buffers(pa.large_binary(), rows.num_rows, [None, pa.py_buffer((offsets - removed).astype(np.int64)), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(np.diff(removed)), pa.array(np.diff(runs)), kept.cast(pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return run


def remove_repeated_strings(documents: DataFrame, length: int = 400, passages_a_task: int = PASSAGES_A_TASK) -> DataFrame:
    """Every document without the bytes covered by repeated strings of `length` bytes.

    Strings are judged on the input, so all copies of a repeat go. Returns one row
    per row of `documents`: doc_id, n_bytes, n_removed, n_spans (runs of removed
    bytes) and kept (the remaining bytes, which may no longer be UTF-8 where a
    repeat begins or ends inside a character). A null text is empty; texts shorter
    than `length` stay whole; repeated rows are repeats of each other. Other columns
    are ignored.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    anchor = length // 2
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"), content_key("doc_id", "text").alias("key"))
    ranges = stored(texts.where(F.octet_length("text") >= length).select("key", "text").mapInArrow(_ranges(length, anchor), _RANGES), "ranges")

    anchors = ranges.groupBy("anchor").agg(F.count("*").alias("n"), F.min("passage").alias("low"), F.max("passage").alias("high")).where("n > 1")
    shared = stored(ranges.join(anchors.select("anchor", (F.col("low") != F.col("high")).alias("differ")), "anchor"), "shared-anchors")
    differing = shared.where("differ")
    passages = differing.groupBy("anchor", "passage").agg(F.count("*").alias("copies"), F.min_by(F.struct("key", "first", "last", "lead"), F.struct("key", "first")).alias("at"))
    passages = stored(passages, "passages")
    whole = shared.where("not differ").select("key", "first", "last").unionByName(
        differing.join(passages.where("copies > 1").select("anchor", "passage"), ["anchor", "passage"], "left_semi").select("key", "first", "last")
    )

    shares = passages.groupBy("anchor").agg(F.ceil(F.count("*") / passages_a_task).cast("int").alias("shares"))
    wanted = (
        passages.join(shares, "anchor")
        .select("at.*", "anchor", (F.col("copies") == 1).alias("alone"), F.expr("cast(pmod(xxhash64(passage), shares) as int)").alias("share"), "shares")
        .groupBy("key")
        .agg(F.collect_list(F.struct("anchor", "first", "last", "lead", "alone", "share", "shares")).alias("wanted"))
    )
    around = texts.join(wanted, "key").select("key", "text", "wanted").mapInArrow(
        _cut_passages(length, anchor),
        "key struct<hash: bigint, bytes: int>, anchor bigint, first int, alone boolean, share int, shares int, before binary, after binary",
    )
    found = stored(around.repartition("anchor", "share").sortWithinPartitions("anchor", "share").mapInArrow(_compare(length, anchor), _FOUND), "repeats")
    strings = found.where("string is not null")
    across = strings.where("first is not null").join(strings.groupBy("string").count().where("count > 1"), "string", "left_semi")
    repeats = whole.unionByName(found.where("string is null").select("key", "first", "last")).unionByName(across.select("key", "first", "last"))
    found_by_text = repeats.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("found"))
    return texts.join(found_by_text, "key", "left").select("doc_id", "text", "found").mapInArrow(
        _remove(length), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document of the corpus without its repeated 400-byte strings."""
    cleaned = remove_repeated_strings(read_corpus(spark, folder))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
