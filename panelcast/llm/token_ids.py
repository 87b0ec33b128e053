"""Token ids of whole texts, with every distinct piece of text encoded once per worker.

Both public vocabularies split a text at white space before they merge anything, so
the ids of a text are the ids of its pieces put together.  A piece is a word with the
white space before it; a full stop or comma after a letter begins a new piece, as it
does in the split patterns of both.  Pieces repeat a great deal; a worker keeps the ids of those
it has met, in arrays sorted by the piece's 64-bit hash, and asks the tokenizer only
for new ones.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from panelcast.llm.words import utf8, word_spans

KEPT_PIECES = 2_000_000
_encoders: dict[tuple[str, bool], "Encoder"] = {}


def encoder(path: str, fold: bool = False) -> "Encoder":
    """This worker's encoder for a tokenizer file; ``fold`` if the tokenizer lower-cases."""
    if (path, fold) not in _encoders:
        _encoders[path, fold] = Encoder(path, fold)
    return _encoders[path, fold]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start+1, ... of every run, one run after the other."""
    total = int(lengths.sum())
    step = np.ones(total, np.int64)
    kept = lengths > 0
    starts, lengths = starts[kept], lengths[kept]
    if not total:
        return step
    step[0] = starts[0]
    step[np.cumsum(lengths)[:-1]] = starts[1:] - (starts[:-1] + lengths[:-1] - 1)
    return np.cumsum(step)


class Encoder:
    def __init__(self, path: str, fold: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # such strings inside a text are text
        self.fold = fold
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.pool = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def _spans(self, data: np.ndarray, offsets: np.ndarray):
        return word_spans(data, offsets, fold=self.fold, lead=not self.fold, stops=True)

    def _tokenize(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        found = self._tokenize(pieces)
        size = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for x in found for i in x), np.uint32, int(size.sum()))
        if self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool[:self.used], np.zeros(self.used + 2 * len(ids), np.uint32)])
        self.pool[self.used:self.used + len(ids)] = ids
        where = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, where, keys)
        self.at = np.insert(self.at, where, self.used + np.cumsum(size) - size)
        self.size = np.insert(self.size, where, size)
        self.used += len(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row and, per text, where its ids begin (n+1 offsets)."""
        data, offsets = utf8(texts)
        hashes, starts, ends = self._spans(data, offsets)
        keys, first, piece = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > KEPT_PIECES:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            raw = data.tobytes() if len(data) < 1 << 26 else memoryview(data)
            self._learn(keys[new], [str(raw[a:b], "utf-8", "replace") for a, b in spans])
            at = np.searchsorted(self.keys, keys)
        size = self.size[at][piece]
        ids = self.pool[ragged(self.at[at][piece], size)]
        total = np.concatenate([[0], np.cumsum(size)])
        return ids, total[np.searchsorted(starts, offsets)]
