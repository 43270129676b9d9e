"""Group documents whose sets of word shingles are nearly the same.

Two documents link when the Jaccard similarity of their sets reaches a threshold, so
they must share a number of shingles that follows from their sizes. The search takes
the inverted lists of a document's shingles in two kinds, as DivideSkip does:

* Short lists. If so many shingles must be shared, at least one is among the few
  rarest of either document. Only those lists are built, and one shared member makes a
  candidate (prefix filtering). This takes the place of merging the lists and counting
  in how many of them a candidate occurs.
* Long lists. Whether a candidate is in them is found by probing its sorted set for
  the document's other shingles, and only candidates that reach the overlap stay. Before
  that, a few bits for each element show that most chance candidates differ too much.

How rare a shingle is comes from a table of fixed size with counts over the whole
corpus. It only sets the order; any order gives the same links.

Large groups of near copies would make for a pair of any two members. Each list first
links its members to the one with the fewest rare shingles of its own, which tends to be the
common original. Then only members that are still in different components are compared.
Of lists with the same members one is enough for that, and the few bits for each element
are compared within the list, so that only likely pairs leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import Spans, lower_ascii, mixed, signed, text_blocks, word_hashes
from ledgerlens.llm.components import components
from ledgerlens.llm.tables import content_key, likely_in, numbered, read_corpus, stored

SLOTS = 1 << 18
LEAST_PARITIES = 1024
FOLDED = 4096
_LAST = (1 << 63) - 1


def _shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of `words` words of each text, repeats included, and the text
    of each. Of fewer words all are one run."""
    hashes, before = word_hashes(lower_ascii(data), offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    runs = Spans(hashes)
    at = np.arange(max(0, len(hashes) - words + 1))
    at = at[at + words <= before[1:][text[: len(at)]]]
    size = np.diff(before)
    short = np.flatnonzero((size > 0) & (size < words))
    found = np.concatenate([runs.hashes(at, at + words), runs.hashes(before[short], before[short + 1])])
    return found, np.concatenate([text[at], short])


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(SLOTS - 1)).astype(np.int64)


def _count(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, dtype=np.int64)
        for _, data, offsets in text_blocks(batches):
            counts += np.bincount(_slot(_shingles(data, offsets, words)[0]), minlength=SLOTS)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(counts[slots])], names=["slot", "shingles"])

    return run


def _levels(texts: DataFrame, words: int) -> np.ndarray:
    """For each slot how far its count lies above the usual one, in steps of a fifth."""
    counts = np.zeros(SLOTS)
    found = texts.select("text").mapInArrow(_count(words), "slot int, shingles bigint").groupBy("slot").agg(F.sum("shingles").alias("shingles")).toPandas()
    counts[found["slot"].to_numpy(dtype=np.int64)] = found["shingles"]
    usual = max(1.0, float(np.median(counts)))
    return np.clip(np.floor(np.log(np.maximum(counts, 1) / usual) / np.log(1.2)), 0, 31).astype(np.uint64)


def _ordered(shingles: np.ndarray, text: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, rarest first, and the text of each."""
    key = (text.astype(np.uint64) << np.uint64(43)) | (levels[_slot(shingles)] << np.uint64(38)) | (shingles >> np.uint64(26))
    order = np.argsort(key)
    key, shingles = key[order], shingles[order]
    same = key[1:] == key[:-1]
    if np.any(same & (shingles[1:] != shingles[:-1])):  # the key has but part of the hash
        again = np.lexsort((shingles, key))
        shingles, order = shingles[again], order[again]
    new = np.ones(len(key), dtype=bool)
    new[1:] = ~same | (shingles[1:] != shingles[:-1])
    return shingles[new], text[order][new]


def _parities(shingles: np.ndarray, text: np.ndarray, texts: int) -> pa.Array:
    """For each text, whether an odd number of its shingles falls into each of so many
    places, a power of two and at least twice their number. Two sets differ in at least
    as many shingles as their parities do in places."""
    before = np.searchsorted(text, np.arange(texts + 1))
    size = np.diff(before)
    places = np.maximum(LEAST_PARITIES, 1 << np.ceil(np.log2(np.maximum(2 * size, 1))).astype(np.int64))
    parts = [np.zeros(0, np.int64)]
    for k in range(0, texts, 1000):
        own = slice(before[k], before[min(k + 1000, texts)])
        edges = np.concatenate([[0], np.cumsum(places[k : k + 1000])])
        of = text[own]
        at = (shingles[own] >> np.uint64(20)).astype(np.int64) & (places[of] - 1)
        counts = np.bincount(edges[of - k] + at, minlength=edges[-1])
        parts.append(np.packbits((counts & 1).astype(bool)).view(np.int64))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(places // 64)]).astype(np.int32)), pa.array(np.concatenate(parts)))


def _differences(a: str, b: str) -> Column:
    """In how many places two parities differ, on as many places as the shorter has."""

    def as_short_as(long: str, short: str) -> Column:
        half = F.size(long).cast("int") / 2
        folded = F.zip_with(F.slice(long, 1, half.cast("int")), F.slice(long, half.cast("int") + 1, half.cast("int")), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(long) > F.size(short), folded).otherwise(F.col(long))

    each = F.zip_with(as_short_as(a, b), as_short_as(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(each, F.lit(0), lambda total, n: total + n)


def _sets(words: int, percent: int, levels: np.ndarray):
    """Each text's set: its size, a hash over it, its rarest shingles, and the parities of all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            n = rows.num_rows
            shingles, text = _ordered(*_shingles(data, offsets, words), levels)
            before = np.searchsorted(text, np.arange(n + 1))
            size = np.diff(before)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles))])[before]
            identity = mixed(sums[1:] - sums[:-1] + size.astype(np.uint64))
            few = np.where(size > 0, size + size * percent // -100 + 1, 0)
            rare = np.arange(len(shingles)) - before[text] < few[text]
            edges = np.concatenate([[0], np.cumsum(few)]).astype(np.int32)
            listed = pa.ListArray.from_arrays(pa.array(edges), pa.array(signed(shingles[rare])))
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in ("doc_id", "row", "key")), pa.array(size.astype(np.int32)), pa.array(signed(identity)), listed, _parities(shingles, text, n)],
                names=["doc_id", "row", "key", "size", "set", "rare", "parities"],
            )

    return run


def _whole_sets(words: int):
    """The distinct shingles of the text of each pair's end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            shingles, text = _ordered(*_shingles(data, offsets, words), np.zeros(SLOTS, np.uint64))
            before = np.searchsorted(text, np.arange(rows.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([rows.column("a"), rows.column("b"), pa.ListArray.from_arrays(pa.array(before), pa.array(signed(shingles)))], names=["a", "b", "shingles"])

    return run


def _enough(shared: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of these sizes are similar with so many shingles in common."""
    return (100 + percent) * shared >= percent * (a + b)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether the parities of two sets leave room for enough common shingles. `a` and
    `b` are the prefixes of the columns size and parities."""
    sizes = F.col(f"{a}size"), F.col(f"{b}size")
    places = F.size(f"{a}parities"), F.size(f"{b}parities")
    # similar sets differ in size by so little that their parities do by a factor of two at most
    near = F.greatest(*places) <= 2 * F.least(*places)
    differ = F.when(near, _differences(f"{a}parities", f"{b}parities")).otherwise(0)
    return _enough((sizes[0] + sizes[1] - differ) / 2, *sizes, percent)


def _folded(parities: str) -> Column:
    """Parities on at most FOLDED places, so that rows of very long texts stay small."""
    words = FOLDED // 64
    each = lambda k: F.aggregate(F.sequence(k, F.size(parities), F.lit(words)), F.lit(0).cast("bigint"), lambda x, at: x.bitwiseXOR(F.element_at(parities, at)))
    return F.when(F.size(parities) <= words, F.col(parities)).otherwise(F.transform(F.sequence(F.lit(1), F.lit(words)), each))


def _telling_lists(member: DataFrame) -> DataFrame:
    """The lists with members of different components. Of lists with the same members only
    the rarest shingle's is needed: it comes first in all of their sets."""
    who = F.struct(F.count("*"), F.bit_xor(F.xxhash64("set")), F.bit_xor("set"))
    lists = member.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), who.alias("who"), F.sum("at").alias("at"))
    return lists.where("low != high").groupBy("who").agg(F.min_by("shingle", "at").alias("shingle")).select("shingle")


def _shared(left: pa.Array, right: pa.Array) -> pa.Array:
    """The number of common elements of each two lists without repeats: those of the
    left one are looked up in the right one by binary search."""

    def with_pair(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pair = np.repeat(np.arange(len(lists), dtype=np.uint64), lists.value_lengths().to_numpy())
        return pair.astype(np.int64), mixed(lists.flatten().to_numpy().view(np.uint64) + mixed(pair + np.uint64(1)))

    pair, wanted = with_pair(left)
    probed = np.append(np.sort(with_pair(right)[1]), np.uint64(0))
    found = probed[np.searchsorted(probed[:-1], wanted)] == wanted
    return pa.array(np.bincount(pair[found], minlength=len(left)).astype(np.int32))


def _links(pairs: DataFrame, texts: DataFrame, distinct: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar. `distinct` has each set's size, parities and text key."""
    for side in ("a", "b"):
        pairs = pairs.join(distinct.select(F.col("set").alias(side), F.col("size").alias(f"{side}_size"), F.col("parities").alias(f"{side}_parities")), side)
    pairs = stored(pairs.where(_may_link("a_", "b_", percent)).select("a", "b"), "likely-pairs")
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("set")).join(distinct.select("set", "key"), "set")
    one_each = likely_in(texts, F.col("key.hash"), ends.select("key.hash")).groupBy("key").agg(F.any_value("text").alias("text"))
    sets = one_each.join(ends, "key").select("a", "b", "text").mapInArrow(_whole_sets(words), "a bigint, b bigint, shingles array<bigint>")
    both = sets.groupBy("a", "b").agg(F.collect_list("shingles").alias("sets"))  # two for each pair
    both = both.select("a", "b", F.col("sets")[0].alias("in_a"), F.col("sets")[1].alias("in_b"))
    shared = F.arrow_udf(_shared, "int")("in_a", "in_b")
    both = both.select("a", "b", F.size("in_a").alias("size_a"), F.size("in_b").alias("size_b"), shared.alias("shared"))
    return both.where(_enough(F.col("shared"), F.col("size_a"), F.col("size_b"), percent)).select("a", "b")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, row: str | None = None) -> DataFrame:
    """The component of each row of `documents` under the links between similar sets.

    A set holds the distinct runs of `words` words after lower-casing A-Z; a shorter text is
    one run. Sets link when the Jaccard similarity is at least `percent` percent.
    Returns doc_id, row, n_shingles, component_id (the least doc_id that links reach)
    and first (true for one row of each component, with that id). Texts without words, null
    ones included, link with nothing; a null doc_id is larger than all others. `row` names a
    column with a distinct number for each row; without it rows are numbered here.
    """
    number = F.col(row) if row else F.monotonically_increasing_id()
    texts = documents.select("doc_id", number.alias("row"), F.col("text").cast("string").alias("text"), content_key("text").alias("key"))
    levels = _levels(texts, words)
    found = stored(
        texts.mapInArrow(_sets(words, percent, levels), "doc_id bigint, row bigint, key struct<hash: bigint, bytes: int>, size int, set bigint, rare array<bigint>, parities array<bigint>"), "sets"
    )
    place = F.struct(F.coalesce("doc_id", F.lit(_LAST)).alias("id"), "row")
    distinct = found.where("size > 0").groupBy("set", "size").agg(F.min(place).alias("place"), F.min_by(F.struct("key", "rare", "parities"), "row").alias("of"))
    distinct = stored(distinct.select("set", "size", "place", "of.*"), "distinct-sets")

    # members of the short lists that have company; the first of a list has the fewest shingles of its own
    lists = distinct.select("set", "size", F.size("rare").alias("rare"), F.posexplode("rare").alias("at", "shingle"))
    lists = lists.withColumn("members", F.count("*").over(Window.partitionBy("shingle"))).where("members > 1")
    lists = lists.withColumn("alone", F.col("rare") - F.count("*").over(Window.partitionBy("set")))
    lists = stored(lists.select("shingle", "set", "size", "at", "alone"), "lists")
    of_list = lists.groupBy("shingle").agg(F.min(F.struct("alone", "size", "set", "at")).alias("first"), F.min("size").alias("smallest"))
    left = lambda size, at: F.col(size) - F.col(at)
    able = _enough(F.least(left("size", "at"), left("first.size", "first.at")), F.col("size"), F.col("first.size"), percent)
    pairs = lists.join(of_list, "shingle").where(able & F.expr("first.set != set"))
    pairs = stored(pairs.select(F.col("first.set").alias("a"), F.col("set").alias("b")).distinct(), "pairs")

    # a member whose remaining shingles can't suffice for the smallest set of its list has no partner there
    least = F.greatest(F.col("smallest"), F.ceil(F.col("size") * percent / 100))
    hopeful = stored(lists.join(of_list, "shingle").where(_enough(left("size", "at"), F.col("size"), least, percent)).select("shingle", "set", "size", "at"), "members")
    links = stored(_links(pairs, texts.select("key", "text"), distinct, words, percent), "links")
    stars = components(links)
    member = hopeful.join(stars.select(F.col("a").alias("set"), F.col("b").alias("root")), "set", "left").withColumn("root", F.coalesce("root", "set"))
    member = stored(member.join(_telling_lists(member), "shingle", "left_semi").join(distinct.select("set", _folded("parities").alias("parities")), "set"), "members")
    member = member.select("shingle", "set", "size", "at", "root", "parities").repartition("shingle")  # one shuffle for both sides
    other = member.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("set", "size", "at", "root", "parities")))
    able = _enough(F.least(left("size", "at"), left("other_size", "other_at")), F.col("size"), F.col("other_size"), percent)
    across = member.join(other, "shingle").where("set < other_set and root != other_root").where(able & _may_link("", "other_", percent))
    across = stored(across.select(F.col("set").alias("a"), F.col("other_set").alias("b")).distinct(), "pairs")

    places = distinct.select("set", "place")
    by_place = stars.unionByName(_links(across, texts.select("key", "text"), distinct, words, percent))
    for side in ("a", "b"):
        by_place = by_place.join(places.withColumnsRenamed({"set": side, "place": f"place_{side}"}), side)
    roots = components(by_place.select(F.col("place_a").alias("a"), F.col("place_b").alias("b"))).withColumnsRenamed({"a": "place", "b": "root"})
    roots = distinct.join(roots, "place", "left").select("set", F.coalesce("root", "place").alias("root"))
    own = F.when(F.col("size") > 0, F.col("root")).otherwise(place)
    component = found.drop("rare", "key", "parities").join(roots, "set", "left").withColumn("root", own)
    return component.select("doc_id", "row", F.col("size").cast("bigint").alias("n_shingles"), F.nullif(F.col("root.id"), F.lit(_LAST)).alias("component_id"), (F.col("row") == F.col("root.row")).alias("first"))


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of `documents` for each component, that with the least doc_id, with all columns."""
    rows, row = numbered(documents)
    kept = near_duplicates(rows, words, percent, row).where("first").select(F.col("row").alias(row))
    return rows.join(kept, row, "left_semi").select(*documents.columns)


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every document of the corpus: four-word shingles, at least 85% alike."""
    return near_duplicates(read_corpus(spark, folder), words=4, percent=85).select("doc_id", "n_shingles", "component_id")
