"""Find documents that contain benchmark items, exactly or with small edits.

Windows about as long as an item slide over every document.  The SimHash of a window's
words is compared with those of the items: fingerprints are cut into four blocks, and
since one block of two fingerprints within the radius must differ in few bits, looking up
each block finds every such pair.  Each pair found is then verified by the similarity of
its five-word shingles, weighted by how rare they are among the items.

An item of 15 words or more is represented by four neighbouring windows from its middle,
so that it is enough to look at every fourth window of a document.

Defined results: null and empty texts contain nothing, null or empty items are contained
nowhere; items of fewer than five words count as one shingle; repeated rows are searched
alike; empty tables give no rows; other columns are kept by :func:`without_leaks`.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.token_ids import ragged
from panelcast.llm.words import shingles, slices, words

WORDS, SIMILARITY, RADIUS, STRIDE = 5, 0.8, 11, 4
ITEMS_AT_ONCE = 5000
#: Words of a window that the counters of :func:`bit_sums` can hold.
LONGEST_COUNTED = 255
_U = np.uint64
#: Of each byte value, its bits spread over the eight bytes of a word.
_LANES = np.array([sum((v >> i & 1) << 8 * i for i in range(8)) for v in range(256)], _U)


def window_size(n: int) -> tuple[int, int]:
    """Size and stride of the windows that look for an item of ``n`` words."""
    if n < 15:
        return n, 1
    steps = int(math.log((n - STRIDE + 1) / 12 + 1e-9, 1.25))
    return int(12 * 1.25 ** steps), STRIDE


def bit_sums(hashes: np.ndarray) -> np.ndarray:
    """Running counts of set bits, eight bit positions to a number; differences are exact
    for windows of up to 255 words."""
    out = np.zeros((len(hashes) + 1, 8), _U)
    np.cumsum(_LANES[hashes.view(np.uint8).reshape(-1, 8)], axis=0, out=out[1:])
    return out


def long_fingerprints(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The same fingerprints for windows of any length, counted one bit position at a time."""
    out = np.zeros(len(at), _U)
    sums = np.zeros(len(hashes) + 1, np.int64)
    for bit in range(64):
        np.cumsum(hashes >> _U(bit) & _U(1), out=sums[1:])
        out |= (sums[at + size] - sums[at] > size // 2).astype(_U) << _U(bit)
    return out


def fingerprints(sums: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """64-bit SimHash of the windows of ``size`` words that begin at ``at``."""
    counts = sums[at + size] - sums[at] + _U(0x0101010101010101 * (127 - size // 2))
    bits = ((counts >> _U(7)) & _U(0x0101010101010101)) * _U(0x0102040810204080) >> _U(56)
    return np.ascontiguousarray(bits.astype(np.uint8)).view(_U).ravel()


class BlockIndex:
    """Fingerprints by their four 16-bit blocks, each with every variant near enough."""

    def __init__(self, prints: np.ndarray, radius: int) -> None:
        self.prints, self.radius = prints, radius
        flips = [sum(1 << b for b in c) for k in range(radius // 4 + 1) for c in combinations(range(16), k)]
        self.heads, self.members = [], []
        for block in range(4):
            own = (prints >> _U(16 * block)).astype(np.uint16)
            near = (own[:, None] ^ np.array(flips, np.uint16)).ravel()
            order = np.argsort(near, kind="stable")
            self.members.append(np.repeat(np.arange(len(prints)), len(flips))[order])
            self.heads.append(np.searchsorted(near[order], np.arange(65537)))

    def near(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (position in ``found``, indexed print) within the radius."""
        pairs = []
        for block, (heads, members) in enumerate(zip(self.heads, self.members)):
            value = (found >> _U(16 * block)).astype(np.uint16).astype(np.int64)
            start, size = heads[value], heads[value + 1] - heads[value]
            left = np.repeat(np.arange(len(found)), size)
            right = members[ragged(start, size)] if len(left) else left
            close = np.bitwise_count(found[left] ^ self.prints[right]) <= self.radius
            pairs.append(left[close] * len(self.prints) + right[close])
        pairs = np.unique(np.concatenate(pairs))
        return pairs // len(self.prints), pairs % len(self.prints)


class ItemSearch:
    """Finds a bounded set of items in batches of texts."""

    def __init__(self, ids: list[int], texts: list[str], radius: int = RADIUS, similarity: float = SIMILARITY) -> None:
        hashes, offsets = words(pa.array(texts, pa.string()))
        self.similarity = similarity
        self.items = [(i, hashes[a:b]) for i, a, b in zip(ids, offsets[:-1], offsets[1:]) if b > a]
        sets = [set(shingles(h, WORDS).tolist()) for _, h in self.items]
        seen = Counter(s for x in sets for s in x)
        self.new = math.log1p(len(sets))
        self.sets = [{s: math.log1p(len(sets) / seen[s]) for s in x} for x in sets]
        self.totals = np.array([sum(x.values()) for x in self.sets])
        weights = {s: w for x in self.sets for s, w in x.items()}
        self.known = np.array(sorted(weights), _U)
        self.weights = np.array([weights[s] for s in self.known.tolist()])
        groups: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for k, (_, h) in enumerate(self.items):
            size, stride = window_size(len(h))
            first = (len(h) - size - stride + 1) // 2
            groups.setdefault((size, stride), []).extend((k, first + o) for o in range(stride))
        self.groups = []
        for (size, stride), own in sorted(groups.items()):
            prints = np.concatenate([
                long_fingerprints(self.items[k][1], np.array([o]), size) if size > LONGEST_COUNTED
                else fingerprints(bit_sums(self.items[k][1]), np.array([o]), size) for k, o in own])
            self.groups.append((size, stride, np.array(own), BlockIndex(prints, radius)))

    def alike(self, k: int, hashes: np.ndarray, start: int) -> float:
        """Weighted shingle similarity of item k and the words from about ``start`` on."""
        own, total, best = self.sets[k], self.totals[k], 0.0
        for shift in (0, -1, 1, -2, 2):
            part = hashes[max(0, start + shift):max(0, start + shift + len(self.items[k][1]))]
            found = set(shingles(part, WORDS).tolist())
            both = sum(own[s] for s in found if s in own)
            best = max(best, both / (total + self.new * sum(s not in own for s in found)))
        return best

    def may_be_alike(self, runs: np.ndarray, k: np.ndarray, start: np.ndarray) -> np.ndarray:
        """False where even all item shingles around ``start`` weigh too little for item k.

        ``runs`` holds the shingles of all texts in a row.
        """
        size = np.array([len(h) for _, h in self.items])[k]
        a = np.clip(start - 2, 0, len(runs))
        n = np.clip(start + size + 2, 0, len(runs)) - a
        found = runs[ragged(a, n)] if n.sum() else runs[:0]
        at = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
        weight = np.where(self.known[at] == found, self.weights[at], 0)
        return np.bincount(np.repeat(np.arange(len(k)), n), weight, len(k)) >= self.similarity * self.totals[k] - 1e-9

    def search(self, texts: pa.Array) -> list[tuple[int, int, float]]:
        """(row, item id, similarity) for every item that a text contains."""
        hashes, offsets = words(texts)
        sums, best = bit_sums(hashes), {}
        runs = shingles(hashes, WORDS)
        row_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        for size, stride, own, index in self.groups:
            at = np.arange(0, len(hashes) - size + 1, stride)
            at = at[row_of[at] == row_of[at + size - 1]] if len(at) else at
            if not len(at):
                continue
            left, right = index.near(long_fingerprints(hashes, at, size) if size > LONGEST_COUNTED
                                     else fingerprints(sums, at, size))
            k, start = own[right, 0], at[left] - own[right, 1]
            if size >= WORDS:
                may = self.may_be_alike(runs, k, start)
                left, k, start = left[may], k[may], start[may]
            spots = set(zip(row_of[at[left]].tolist(), k.tolist(), start.tolist()))
            for row, k, start in sorted(spots):
                if best.get((row, k), 0) < 1:
                    value = self.alike(k, hashes[offsets[row]:offsets[row + 1]], start - int(offsets[row]))
                    if value >= self.similarity:
                        best[row, k] = max(value, best.get((row, k), 0))
        return [(row, self.items[k][0], value) for (row, k), value in sorted(best.items())]


def item_searches(items: DataFrame, at_once: int = ITEMS_AT_ONCE) -> list[list]:
    """The items (item_id, text) in parts of about ``at_once`` rows, each small enough to send to every task."""
    items = items.where("text is not null").selectExpr("cast(item_id as long) item_id", "text").distinct()
    parts = -(-items.count() // at_once)
    # One part is held at a time by the driver and by each task.
    return [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k) for k in range(parts)]


def _search_of(part: DataFrame) -> ItemSearch:
    rows = part.orderBy("item_id", "text").collect()
    return ItemSearch([r["item_id"] for r in rows], [r["text"] for r in rows])


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity`` for every benchmark item that a document contains."""
    schema = "doc_id long, item_id long, similarity double"
    source = docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(text, '') text")
    found = None
    for part in item_searches(items):
        search = _search_of(part)

        def leaks(batches: Iterator[pa.RecordBatch], search=search) -> Iterator[pa.RecordBatch]:
            for batch in (b for whole in batches for b in slices(whole, "text", 1 << 20)):
                hits, ids = search.search(batch.column("text")), batch.column("doc_id")
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array([h[0] for h in hits], pa.int64())), pa.array([h[1] for h in hits], pa.int64()),
                     pa.array([h[2] for h in hits], pa.float64())], names=["doc_id", "item_id", "similarity"])

        one = source.mapInArrow(leaks, schema)
        found = one if found is None else found.unionAll(one)
    return docs.sparkSession.createDataFrame([], schema) if found is None else found


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs``, all columns, without the documents that contain a benchmark item."""
    for part in item_searches(items):
        search = _search_of(part)

        def clean(batches: Iterator[pa.RecordBatch], search=search) -> Iterator[pa.RecordBatch]:
            for batch in (b for whole in batches for b in slices(whole, "text", 1 << 20)):
                keep = np.ones(batch.num_rows, bool)
                keep[[h[0] for h in search.search(batch.column("text"))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
