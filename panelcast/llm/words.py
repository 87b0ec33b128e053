"""Words and word shingles of whole texts as 64-bit hashes, computed with NumPy.

A word is a run of bytes outside ``\\x20\\x09-\\x0D``; A-Z count as a-z.  Texts are
hashed straight from Arrow buffers in blocks of bounded size, so a text of any
length costs memory only for its words.  Hashes depend on the bytes alone: every
task, run and machine gets the same values.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK = 1 << 18
_U = np.uint64
_R = _U(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambler of 64-bit values (SplitMix64 finalizer)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=_U)
    out[0] = 1
    return np.cumprod(out, dtype=_U)


_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_STOP = np.zeros(256, bool)
_STOP[[44, 46]] = True
_EXACT = mix(np.arange(1, 257, dtype=_U) * _R)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_POW = _powers(_R, BLOCK + 1)
_INV = _powers(_U(pow(int(_R), -1, 1 << 64)), BLOCK + 1)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its n+1 offsets into them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if large else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data, offsets


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character that ends just before each position is white space beyond ASCII."""
    p1, p2, p3 = (data[np.maximum(at - i, 0)] for i in (1, 2, 3))
    return ((p2 == 0xC2) & ((p1 == 0x85) | (p1 == 0xA0))
            | (p3 == 0xE1) & (p2 == 0x9A) & (p1 == 0x80)
            | (p3 == 0xE2) & (p2 == 0x80) & ((p1 <= 0x8A) | (p1 == 0xA8) | (p1 == 0xA9) | (p1 == 0xAF))
            | (p3 == 0xE2) & (p2 == 0x81) & (p1 == 0x9F)
            | (p3 == 0xE3) & (p2 == 0x80) & (p1 == 0x80))


def _breaks(data: np.ndarray, at: int, stop: int) -> np.ndarray:
    """Positions after ``at`` where a run of white space begins."""
    space = _SPACE[data[at:stop]]
    found = np.flatnonzero(space[1:] & ~space[:-1]) + at + 1
    return found[~_after_wide_space(data, found)] if len(found) else found


def _blocks(data: np.ndarray, offsets: np.ndarray):
    """Byte ranges of about BLOCK bytes that end at a text's end or before white space."""
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = min(at + BLOCK, end)
        if stop < end:
            text_end = int(offsets[np.searchsorted(offsets, stop, side="right") - 1])
            if text_end > at:
                stop = text_end
            else:
                text_stop = int(offsets[np.searchsorted(offsets, at, side="right")])
                found = _breaks(data, at, stop)
                while not len(found) and stop < text_stop:  # one word longer than a block: take it whole
                    stop = min(stop + BLOCK, text_stop)
                    found = _breaks(data, at, stop)
                stop = int(found[-1]) if len(found) else text_stop
        yield at, stop
        at = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, fold: bool = True, lead: bool = False,
               stops: bool = False):
    """Hash, start and end of every word of every text, in order.

    ``fold`` treats A-Z as a-z.  ``lead`` joins the white space before a word to it
    (white space at a text's end forms a piece of its own), so the pieces put together
    are the text.  ``stops`` begins a new piece at a full stop or comma after a letter.
    """
    codes = _FOLDED if fold else _EXACT
    hashes, starts, ends = [], [], []
    for at, stop in _blocks(data, offsets):
        b = data[at:stop]
        n = len(b)
        own = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at
        stop_at = np.flatnonzero(_STOP[b[1:]] & _LETTER[b[:-1]]) + 1 if stops else own
        if lead:
            start = np.zeros(n, bool)
            start[stop_at] = True
            start[_breaks(data, at, stop) - at] = True
            start[own] = True
            start[0] = True
            s = np.flatnonzero(start)
            e = np.append(s[1:], n)
        else:
            space = _SPACE[b]
            edge = np.ones(n + 1, bool)
            edge[1:-1] = space[1:] != space[:-1]
            edge[own] = True
            edge[stop_at] = True
            cut = np.flatnonzero(edge)
            keep = ~space[cut[:-1]]
            s, e = cut[:-1][keep], cut[1:][keep]
        if not len(s):
            continue
        power, inverse = (_POW, _INV) if n <= BLOCK else (_powers(_R, n + 1), _powers(_INV[1], n + 1))
        total = np.zeros(n + 1, _U)
        np.cumsum(codes[b] * power[:n], out=total[1:])
        hashes.append(mix((total[e] - total[s]) * inverse[s] + (e - s).astype(_U)))
        starts.append(s + at)
        ends.append(e + at)
    if not hashes:
        return np.zeros(0, _U), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)


def slices(batch: pa.RecordBatch, column: str, size: int = 4 << 20):
    """Consecutive parts of a batch with about ``size`` bytes of text each, one row at least."""
    if not batch.num_rows:
        return
    _, offsets = utf8(batch.column(column))
    row = 0
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield batch.slice(row, stop - row)
        row = stop


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts of a column and, per text, where its words begin (n+1 offsets)."""
    data, offsets = utf8(column)
    hashes, starts, _ = word_spans(data, offsets)
    return hashes, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text in order; a shorter text is one run."""
    n = len(hashes)
    if not n:
        return hashes
    k = min(size, n)
    out = np.full(n - k + 1, k, dtype=_U)
    for i in range(k):
        out = out * _R + hashes[i:n - k + 1 + i]
    return mix(out)


class Remembered:
    """Rows of numbers by 64-bit hash, in sorted arrays, computed once per worker.

    Beyond ``limit`` entries it starts anew; that costs time and changes no result.
    """

    def __init__(self, width: int, limit: int = 1_500_000) -> None:
        self.width, self.limit = width, limit
        self.keys, self.rows = np.zeros(0, np.uint64), np.zeros((0, width))

    def get(self, keys: np.ndarray, compute) -> np.ndarray:
        """Rows for sorted distinct ``keys``; ``compute(new)`` gives those of the flagged ones."""
        if len(self.keys) + len(keys) > self.limit:
            self.__init__(self.width, self.limit)
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            rows = compute(new)
            where = at[new]
            self.keys = np.insert(self.keys, where, keys[new])
            self.rows = np.insert(self.rows, where, rows, axis=0)
            at = np.searchsorted(self.keys, keys)
        return self.rows[at]


def word_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    """The words at the given byte spans."""
    raw = memoryview(data)
    return [str(raw[a:b], "utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
