"""Document likelihoods from a subword lattice and the words of the corpus.

Every way to cut a word into pieces of a public vocabulary counts: a forward recursion in
log space sums over all of them.  The pieces' weights begin with the vocabulary's order and
are fitted by expectation-maximisation on the distinct words of all training texts.  What the
corpus is known to contain comes first: a word seen c times in training has the discounted share (c - d) / N, and
the mass this leaves is spread over all possible words by the lattice.

Texts of different kinds, such as languages, have weights and counts of their own.  A
document's probability is the sum over the kinds, each weighted by its share of training.

Frequent words are known to every task; the others meet their counts in a join, so the
counts may grow with the corpus.

Defined results: a null or empty text is the end token alone; repeated rows are scored
alike; without training texts the lattice gives all the probability; an empty table gives
no rows.  Words are known by 64-bit hashes.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.language import is_held_out
from panelcast.llm.words import Remembered, mix, slices, utf8, word_spans, word_strings
from panelcast.operators.spread import task_slots
from panelcast.sources.storage import cut_lineage

FREQUENT, AT_ONCE = 200_000, 20_000
#: How many kinds of text have a class of their own.
CLASSES = 7
#: Rounds of fitting the pieces' weights, and how much the vocabulary's own order counts in them.
ROUNDS, PRIOR = 6, 0.05
#: Documents whose distinct words one task holds.
DOCS_PER_TASK = 10_000
_U, _R = np.uint64, np.uint64(0xD6E8FEB86659FD93)


class Lattice:
    """Log probabilities of words as sums over all their segmentations, for one or more classes.

    In each class a word's first piece and its later pieces have a distribution each; after
    every piece the word ends with probability ``stop``.  Characters the vocabulary lacks
    share ``rare``.  ``counts`` has a row for each piece and a column for each class.
    """

    def __init__(self, pieces: list[str], counts: np.ndarray, stop: np.ndarray | float, rare: float = 1e-4) -> None:
        counts = np.asarray(counts, float).reshape(len(pieces), -1)
        self.pieces, self.classes, self.tables, self.first, self.begun = len(pieces), counts.shape[1], [], [], []
        self.stop = np.broadcast_to(np.log(stop), self.classes)
        self.go = np.log1p(-np.exp(self.stop))
        self.floor, self.bare, self.bare_id = math.log(rare / 0x110000), np.full(self.classes, math.log(rare)), -1
        self.longest = 1
        for first in (True, False):
            own = {p[first:]: i for i, p in enumerate(pieces) if p.startswith("▁") == first and "▁" not in p[1:]}
            self.longest = max(self.longest, *map(len, own))
            weights = np.log(counts) - np.log(counts[list(own.values())].sum(axis=0))
            if first and "" in own:
                self.bare_id = own.pop("")
                self.bare = weights[self.bare_id]
            # Runs that begin no longer piece needn't grow; the first bits of their hashes tell.
            self.begun.append(np.zeros(1 << 20, bool))
            codes = np.frombuffer("".join(own).encode("utf-32-le"), np.uint32).astype(_U)
            size = np.fromiter(map(len, own), np.int64, len(own))
            keys, begin = np.zeros(len(own), _U), np.cumsum(size) - size
            for k in range(int(size.max(initial=0))):
                longer = np.flatnonzero(size > k)
                self.begun[-1][mix(keys[longer]) >> _U(44)] = True
                keys[longer] = keys[longer] * _R + codes[begin[longer] + k] + _U(1)
            keys, ids = mix(keys), np.array(list(own.values()), np.int64)
            order = np.argsort(keys)
            # Where the pieces whose hashes begin with the same bits start; most runs share theirs with none.
            keys = keys[order]
            self.first.append(np.full(1 << 20, -1, np.int32))
            self.first[-1][(keys >> _U(44))[::-1]] = np.arange(len(keys), dtype=np.int32)[::-1]
            # The last two rows stand for runs that are no piece, of several characters and of one.
            none = np.tile([[-np.inf], [self.floor]], self.classes)
            self.tables.append((keys, np.concatenate([weights[ids[order]] + math.log(1 - rare), none]), np.append(ids[order], [-1, -1])))

    def _find(self, table: int, codes: np.ndarray, begin: np.ndarray, left: np.ndarray) -> list[np.ndarray]:
        """For each length, the table's rows for the runs of so many characters from ``begin`` on.

        A run has at most ``left`` characters, those up to its word's end."""
        keys, found = self.tables[table][0], []
        at, h = np.arange(len(begin)), np.zeros(len(begin), _U)
        run = mix(h)
        for k in range(self.longest):
            rows = np.full(len(begin), len(keys) + (k == 0), np.int32)
            on = np.flatnonzero((left[at] > k) & self.begun[table][run >> _U(44)])
            at = at[on]
            h = h[on] * _R + codes[begin[at] + k] + _U(1)
            run = mix(h)
            row = self.first[table][run >> _U(44)]
            likely = np.flatnonzero(row >= 0)
            row = row[likely]
            while len(likely):
                key = keys[row]
                same = key == run[likely]
                rows[at[likely[same]]] = row[same]
                later = np.flatnonzero((key < run[likely]) & (row < len(keys) - 1))
                likely, row = likely[later], row[later] + 1
            found.append(rows)
        return found

    def _forward(self, words: list[str], which: slice):
        """The words from the longest on, what their pieces weigh, and the log weight of every
        prefix: item t holds those of t characters, for the words that have as many."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-size, kind="stable")
        codes = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32).astype(_U)
        ends = np.cumsum(size)
        later = self._find(1, codes, np.arange(len(codes)), np.repeat(ends, size) - np.arange(len(codes)))
        begin, size = (ends - size)[order], size[order]
        opening = [rows[:np.searchsorted(-size, -k, side="right")] for k, rows in enumerate(self._find(0, codes, begin, size), 1)]
        first, other = (table[1][:, which] for table in self.tables)
        prefix = [np.tile(self.bare[which], (len(words), 1))]
        for t in range(1, int(size.max(initial=0)) + 1):
            n = int(np.searchsorted(-size, -t, side="right"))
            # A single character always has a weight; the sum over all last pieces is taken relative to it.
            one = prefix[t - 1][:n] + other[later[0][begin[:n] + t - 1]] + self.go[which]
            total = np.ones_like(one)
            for k in range(2, min(t, self.longest) + 1):
                at = later[k - 1][begin[:n] + t - k]
                hit = np.flatnonzero(at < len(other) - 2)
                total[hit] += np.exp(prefix[t - k][hit] + other[at[hit]] + self.go[which] - one[hit])
            if t <= self.longest:
                hit = np.flatnonzero(opening[t - 1] != len(first) - 2)
                total[hit] += np.exp(first[opening[t - 1][hit]] - one[hit])
            prefix.append(one + np.log(total))
        whole = np.empty_like(prefix[0])
        for own in prefix:
            whole[:len(own)] = own
        return order, size, begin, later, opening, prefix, whole + self.stop[which]

    def score(self, words: list[str]) -> np.ndarray:
        """log10 of each word's probability in each class."""
        result = np.empty((len(words), self.classes))
        for a in range(0, len(words), AT_ONCE):
            order, *_, whole = self._forward(words[a:a + AT_ONCE], slice(None))
            result[a + order] = whole / math.log(10)
        return result

    def expected_uses(self, words: list[str], k: int = 0) -> tuple[np.ndarray, float]:
        """How often class k is expected to use each piece in the words, over all segmentations,
        and the number of all pieces."""
        _, size, begin, later, opening, prefix, whole = self._forward(words, slice(k, k + 1))
        found, every, stop, go = [], float(len(words)), self.stop[k], self.go[k]
        (_, first, first_ids), (_, other, other_ids) = self.tables
        prefix, whole = [p[:, 0] for p in prefix], whole[:, 0]
        rest = [np.full(len(p), stop) for p in prefix]
        for t in range(len(prefix) - 1, -1, -1):
            steps, n = [], len(prefix[t + 1]) if t + 1 < len(prefix) else 0
            if n:
                # As in the forward sum, everything is taken relative to a single character.
                at = later[0][begin[:n] + t]
                one = other[at, k] + go + rest[t + 1]
                use, total = np.exp(prefix[t][:n] + one - whole[:n]), np.ones(n)
                steps.append((other_ids[at], use))
                for length in range(2, min(self.longest, len(prefix) - 1 - t) + 1):
                    at = later[length - 1][begin[:len(prefix[t + length])] + t]
                    hit = np.flatnonzero(at < len(other) - 2)
                    at = at[hit]
                    share = np.exp(other[at, k] + go + rest[t + length][hit] - one[hit])
                    total[hit] += share
                    steps.append((other_ids[at], use[hit] * share))
                rest[t][:n] = one + np.log(total)
            every += sum(w.sum() for _, w in steps)
            if 0 < t <= self.longest:
                at = opening[t - 1]
                steps.append((first_ids[at], np.exp(first[at, k] + rest[t] - whole[:len(at)])))
            found += steps
        ids, weights = (np.concatenate(x) for x in zip((np.zeros(0, np.int64), np.zeros(0)), *found))
        uses = np.bincount(ids[ids >= 0], weights[ids >= 0], self.pieces)
        if self.bare_id >= 0:
            uses[self.bare_id] += np.exp(prefix[0] + rest[0] - whole).sum()
        return uses, every


def fit_lattice(docs: DataFrame, classes: int, vocabulary: str, rounds: int = ROUNDS, n_docs: int = 0) -> Lattice:
    """Fit the vocabulary's pieces to the distinct words of the ``n_docs`` rows of ``docs`` (text, class).

    The vocabulary's own order gives the first weights; each round of expectation-maximisation
    replaces them by how often the pieces are expected over all segmentations.
    """
    from sentencepiece import SentencePieceProcessor

    known = SentencePieceProcessor(model_file=vocabulary)
    ids = [i for i in range(known.get_piece_size()) if not (known.is_control(i) or known.is_unknown(i) or known.is_byte(i))]
    pieces, prior = [known.id_to_piece(i) for i in ids], np.array([[100 / (100 + i)] * classes for i in ids])

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, column in _by_class(batches):
            data, offsets = utf8(column)
            hashes, starts, ends = word_spans(data, offsets)
            _, first = np.unique(hashes, return_index=True)
            own = [w.encode().lower().decode() for w in word_strings(data, starts[first], ends[first])]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array([k] * len(own), pa.int32())], names=["text", "class"])

    spread = max(task_slots(docs), n_docs // DOCS_PER_TASK)
    words = cut_lineage(docs.select("text", "class").mapInArrow(distinct_words, "text string, class int")
                        .repartition(spread, "text", "class").distinct()
                        .sortWithinPartitions("class"))  # many words of one class are counted at once
    lattice = Lattice(pieces, prior, 0.3)
    for _ in range(rounds):
        def count(batches: Iterator[pa.RecordBatch], lattice=lattice) -> Iterator[pa.RecordBatch]:
            for k, column in _by_class(batches, 1 << 18):
                uses, every = lattice.expected_uses(column.to_pylist(), k)
                used = np.flatnonzero(uses)
                yield pa.RecordBatch.from_arrays([pa.array([k] * (len(used) + 2), pa.int32()), pa.array(np.append(used, [-1, -2])),
                                                  pa.array(np.append(uses[used], [every, len(column)]))], names=["class", "piece", "n"])

        uses, ends = prior * PRIOR, np.tile([[3.0], [1.0]], classes)
        # At most one row for each class and piece of the vocabulary.
        for k, piece, n in words.mapInArrow(count, "class int, piece long, n double").groupBy("class", "piece").agg(F.sum("n")).collect():
            (uses if piece >= 0 else ends)[piece if piece >= 0 else -1 - piece, k] += n
        lattice = Lattice(pieces, uses, ends[1] / ends[0])
    return lattice


def _by_class(batches: Iterator[pa.RecordBatch], size: int = 16 << 20) -> Iterator[tuple[int, pa.Array]]:
    """The texts of each class, a bounded part at a time."""
    for batch in (b for whole in batches for b in slices(whole, "text", size)):
        for k in batch.column("class").unique().to_pylist():
            yield k, batch.filter(pc.equal(batch.column("class"), k)).column("text")


def word_counts(docs: DataFrame, classes: int) -> DataFrame:
    """``word, c0, c1, ...``: how often each word, by its hash, occurs in each class of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, column in _by_class(batches):
            keys, n = np.unique(word_spans(*utf8(column))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array([k] * len(n), pa.int32()), pa.array(n.astype(np.int64))],
                                             names=["word", "class", "c"])

    return (docs.select("text", "class").mapInArrow(count, "word long, class int, c long").groupBy("word")
            .agg(*(F.sum(F.when(F.col("class") == k, F.col("c")).otherwise(0)).alias(f"c{k}") for k in range(classes))))


_lattices: dict[str, tuple[Lattice, Remembered]] = {}


def score_documents(docs: DataFrame, training: Column, vocabulary: str, kind: Column | None = None) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text), learning from those where ``training`` holds.

    ``kind`` names what sort of text a training document is, such as its language.  The most
    frequent kinds get a class of their own and all others share one; a document's probability
    is its sum over the classes, so that nothing but its text decides.

    ``base_score`` is the add-one word model's log10 probability, ``score`` this model's.
    """
    docs = (docs.withColumns({"learn": training, "kind": (F.lit(None) if kind is None else kind).cast("string")})
            .selectExpr("cast(doc_id as long) doc_id", "coalesce(text, '') text", "learn", "kind"))
    learn = docs.where("learn")
    names = [r["kind"] for r in learn.where("kind is not null").groupBy("kind").count().orderBy(F.desc("count"), "kind").limit(CLASSES).collect()]
    number = F.coalesce(*(F.when(F.col("kind") == x, k) for k, x in enumerate(names)), F.lit(len(names)))
    learn, m = learn.withColumn("class", number), len(names) + 1
    texts = dict(learn.groupBy("class").count().collect())
    ends = np.array([texts.get(k, 0) for k in range(m)], float)
    lattice, key = fit_lattice(learn, m, vocabulary, n_docs=int(ends.sum())), uuid.uuid4().hex
    per_class = [f"c{k}" for k in range(m)]
    counts = cut_lineage(word_counts(learn, m).withColumn("c", sum(map(F.col, per_class), F.lit(0))))
    total = counts.agg(F.count("*"), *(x for c in per_class for x in (F.coalesce(F.sum(c), F.lit(0)), F.count_if(F.col(c) > 0),
                                                                     F.count_if(F.col(c) == 1), F.count_if(F.col(c) == 2)))).first()
    seen, types, once, twice = np.array(total[1:], float).reshape(m, 4).T
    size = seen + ends
    n, v = int(size.sum()), total[0] + int(ends.sum() > 0)
    discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.95)
    unseen = np.where(size > 0, discount * types / np.maximum(size, 1), 1.0)
    often = counts.orderBy(F.desc("c"), "word").limit(FREQUENT).toArrow()
    keys = often["word"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, held = keys[order], np.stack([often[c].to_numpy() for c in ["c", *per_class]], axis=1)[order]
    end_base = math.log10((ends.sum() + 1) / (n + v + 1))
    end_own = np.log10(np.maximum(ends, 0.5) / np.maximum(size, 1))
    size = np.maximum(size, 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _lattices:
            _lattices.clear()
            _lattices[key] = (lattice, Remembered(m))
        own, known = _lattices[key]
        row = TaskContext.get().partitionId() << 36
        for batch in (b for whole in batches for b in slices(whole, "text")):
            data, offsets = utf8(batch.column("text"))
            hashes, starts, ends_ = word_spans(data, offsets)
            words, first, where = np.unique(hashes, return_index=True, return_inverse=True)
            spread = known.get(words, lambda new: own.score(
                [w.encode().lower().decode() for w in word_strings(data, starts[first[new]], ends_[first[new]])]))
            at = np.minimum(np.searchsorted(keys, words), max(len(keys) - 1, 0))
            hit = keys[at] == words if len(keys) else np.zeros(len(words), bool)
            c = np.where(hit[:, None], held[at], 0) if len(keys) else np.zeros((len(words), m + 1))
            base = np.log10((c[:, 0] + 1) / (n + v + 1))
            best = np.log10(np.maximum(c[:, 1:] - discount, 0) / size + unseen * 10.0 ** spread + 1e-300)
            doc = np.repeat(np.arange(batch.num_rows), np.diff(np.searchsorted(starts, offsets)))
            common = hit[where]
            rows = batch.num_rows
            add = lambda x: np.bincount(doc[common], x[where][common], rows)
            rare, times = np.unique(doc[~common] * len(words) + where[~common], return_counts=True)
            rare_doc, rare_word = rare // max(len(words), 1), rare % max(len(words), 1)
            k = len(rare)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([np.arange(rows), rare_doc]) + row), pa.concat_arrays([batch.column("doc_id"), pa.nulls(k, pa.int64())]),
                pa.concat_arrays([pa.nulls(rows, pa.int64()), pa.array(words[rare_word].view(np.int64))]),
                pa.array(np.concatenate([np.bincount(doc[common], minlength=rows) + 1, times]).astype(np.int64)),
                pa.array(np.concatenate([add(base) + end_base, np.zeros(k)])),
                *(pa.array(np.concatenate([add(best[:, j]) + end_own[j], spread[rare_word, j].astype(np.float32)])) for j in range(m))],
                names=["row", "doc_id", "word", "n", "base", *own_scores])
            row += rows

    own_scores = [f"s{k}" for k in range(m)]
    parts = docs.select("doc_id", "text").mapInArrow(score, "row long, doc_id long, word long, n long, base double, " + ", ".join(f"{s} double" for s in own_scores))
    parts = cut_lineage(parts)
    c = F.coalesce("c", F.lit(0))

    def with_count(k: int) -> Column:
        """A rare word's score in class k; until here the row has the lattice's share."""
        kept = F.greatest(F.coalesce(f"c{k}", F.lit(0)) - float(discount[k]), F.lit(0.0)) / float(size[k])
        return (F.col("n") * F.log10(kept + float(unseen[k]) * F.pow(F.lit(10.0), f"s{k}") + 1e-300)).alias(f"s{k}")

    rare = (parts.where("word is not null").join(counts.withColumnRenamed("word", "of"), F.col("word") == F.col("of"), "left")
            .select("row", F.lit(None).cast("long").alias("doc_id"), "n", F.when(c > 0, F.col("n")).otherwise(0).alias("known"),
                    (F.col("n") * F.log10((c + 1) / F.lit(float(n + v + 1)))).alias("base"), *map(with_count, range(m))))
    rest = parts.where("word is null").select("row", "doc_id", "n", (F.col("n") - F.lit(0 if ends.sum() else 1)).alias("known"), "base", *own_scores)
    share = np.log10(np.maximum(ends, 1e-9) / max(ends.sum(), 1e-9))
    every = F.array(*(F.col(s) + float(x) for s, x in zip(own_scores, share)))
    top = F.array_max("every")
    return (rest.unionAll(rare).groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.sum("n").alias("n_tokens"), F.sum("known").alias("n_known"),
                 F.sum("base").alias("base_score"), *(F.sum(s).alias(s) for s in own_scores)).withColumn("every", every)
            .select("doc_id", "n_tokens", "n_known", "base_score",
                    (top + F.log10(F.aggregate("every", F.lit(0.0), lambda x, y: x + F.pow(F.lit(10.0), y - top)))).alias("score"),
                    F.lit(n).cast("long").alias("train_tokens")))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, learning from six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held = is_held_out(2, 7)
    return score_documents(docs, ~held, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), F.col("lang")).withColumn("held_out", held)
