"""Token ids of whole batches of texts.

For vocabularies that split at white space and punctuation and lower-case everything, a
text's tokens are those of its words one after the other. A corpus has far fewer
different words than words, so each is encoded once and then looked up.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pandas as pd

from ledgerlens.llm.arrays import byte_spans, lower_ascii, word_bounds

_WORDS_KEPT = 690_000
_STOPS = np.isin(np.arange(256), [*b".,"])
_PLAIN = np.isin(np.arange(256), [*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"])


def _without_stops(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words with a full stop or comma after a plain letter as two words."""
    split = np.flatnonzero((ends - starts > 1) & _STOPS[data[ends - 1]] & _PLAIN[data[ends - 2]])
    ends = np.insert(ends, split, ends[split] - 1)
    return np.insert(starts, split + 1, ends[split + np.arange(len(split))]), ends


class WordTokens:
    """Encodes texts word by word, remembering the words of earlier ones."""

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._clear()

    def _clear(self) -> None:
        self._known: dict[int, int] = {}
        self._ids = np.zeros(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        ids = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        self._known.update(zip(hashes, range(len(self._known), len(self._known) + len(words))))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for own in ids for i in own), np.uint32, int(sizes.sum()))
        self._ids = np.concatenate([self._ids, flat])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes)])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the number before each text (and in all)."""
        if b"<|" not in (text := data.tobytes()):  # markers keep their case
            data = lower_ascii(data)
            text = data.tobytes()
        starts, ends, _ = word_bounds(data, offsets)
        starts, ends = _without_stops(data, starts, ends)
        which, hashes = pd.factorize(byte_spans(data).hashes(starts, ends))
        if len(self._known) > _WORDS_KEPT:
            self._clear()
        keys = hashes.tolist()
        missing = [k for k, h in enumerate(keys) if h not in self._known]
        if missing:
            at = np.empty(len(keys), dtype=np.int64)
            at[which] = np.arange(len(which))
            at = at[missing]
            self._learn([keys[k] for k in missing], [text[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        entry = np.fromiter(map(self._known.__getitem__, keys), np.int64, len(keys))[which]
        sizes = (self._ends[1:] - self._ends[:-1])[entry]
        total = np.concatenate([[0], np.cumsum(sizes)])
        place = np.arange(total[-1]) + np.repeat(self._ends[entry] - total[:-1], sizes)
        return self._ids[place], total[np.searchsorted(starts, offsets)]


@functools.lru_cache(maxsize=2)
def word_tokens(vocabulary: str) -> WordTokens:
    """The encoder of a vocabulary, kept for the next tasks of this process."""
    return WordTokens(vocabulary)
