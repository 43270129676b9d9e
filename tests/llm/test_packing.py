import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm.packing import corpus_packing, default_vocabulary, pack_documents, plan_packing
from ledgerlens.llm.tables import read_corpus


def expand(runs, counts):
    """The pieces of each sequence as (offset, length), checking that every piece is put once."""
    sequences, ends = defaultdict(list), np.append(runs[1:], runs[:1], axis=0) if len(runs) else runs
    put = defaultdict(int)
    for (length, first, sequence, each, offset), following in zip(runs.tolist(), ends.tolist()):
        assert first == put[length]
        stop = following[1] if following[0] == length and following[1] > first else int(counts[length])
        for k in range(stop - first):
            sequences[sequence + k // each].append((offset + k % each * length, length))
        put[length] = stop
    assert all(put[n] == c for n, c in enumerate(counts) if c)
    return sequences


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_plan_fills_sequences_without_gaps(lengths):
    counts = np.bincount(lengths, minlength=21)
    runs, number = plan_packing(counts)
    sequences = expand(runs, counts)
    assert len(sequences) == number
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 20
    rooms = []  # first fit, longest first, is known to need at most 11/9 of the best and 6/9 more
    for n in sorted(lengths, reverse=True):
        k = next((k for k, r in enumerate(rooms) if r >= n), None)
        if k is None:
            rooms.append(20 - n)
        else:
            rooms[k] -= n
    assert number <= len(rooms) + 1


def round_trip(documents, found, capacity):
    """Read every document back from the sequences."""
    tokenizer = Tokenizer.from_file(default_vocabulary())
    ids = sorted([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in documents)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert len(sequences) <= 1 + 1.02 * sum(map(len, ids)) / capacity
    return ids


def test_odd_rows(spark):
    texts = [None, "", " \n", "It's a test, don't. A.B 12.5 <|endoftext|>x", "word " * 700, "word " * 700, "Été…. ß", "x" * 3000, "a b c"]
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)] + [(8, "a b c", 5, "x")], "doc_id bigint, text string, length int, part string").repartition(3)
    found = pack_documents(docs, capacity=64).collect()
    ids = round_trip([*texts, "a b c"], found, 64)
    own = defaultdict(list)
    for r in sorted(found, key=lambda r: (r.doc_id, r.piece)):
        if r.doc_id != 8:
            assert r.start == 64 * r.piece == len(own[r.doc_id])
        own[r.doc_id] += np.frombuffer(r.token_ids, "<u4").tolist()
    doubled = own.pop(8)
    assert sorted([*own.values(), doubled[: len(doubled) // 2], doubled[len(doubled) // 2 :]]) == ids
    assert pack_documents(docs.limit(0)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_corpus(spark, sf001):
    docs = read_corpus(spark, sf001).select("doc_id", "text").collect()
    found = corpus_packing(spark, sf001).collect()
    round_trip([r.text for r in docs], found, 2048)
    tokenizer = Tokenizer.from_file(default_vocabulary())
    pieces = {(r.doc_id, r.piece): r for r in found}
    assert len(pieces) == len(found)
    for r in docs[:200]:
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        for k in range(0, len(ids), 2048):
            piece = pieces.pop((r.doc_id, k // 2048))
            assert (piece.start, piece.length, piece.ids_crc32) == (k, len(ids[k : k + 2048]), zlib.crc32(ids[k : k + 2048].tobytes()))
