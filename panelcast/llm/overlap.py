"""Exact Jaccard join of the word-shingle sets of whole texts, and its connected groups.

Sets that link share an element among their first few in a common order, rarest first;
each set lists only those.  The join rests on two relations:

* Within an element's list, entries are sorted by set size and cut into blocks.  A pair
  of blocks is skipped when the sizes, or the positions of the element in the sets, leave
  no room for enough common elements.
* In a long list every set is first compared with one leader of about its size.  What
  the other members have in common with a set then follows from what both have in common
  with the leader: pairs that are connected already, or whose distances to the leader
  differ too much, need no comparison.

Equal sets are one node throughout.  Sets are known by 64-bit hashes, and candidates are
compared exactly on shingles made again from the texts, so the sets are never shuffled.
Before that, the counts of each set's elements in 64 bins rule most candidates out: two
sets differ at least by as much as their counts do.

Defined results: null and empty texts have an empty set and link with nothing; fewer words
than a shingle are one shingle; repeated rows have equal sets; rows without a doc_id take
part but never name a group; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.components import components
from panelcast.llm.words import mix, shingles, slices, words
from panelcast.sources.storage import cut_lineage

#: How many frequent shingles are moved back in the order; this changes speed, never results.
FREQUENT = 200_000
SMALL, BLOCK, BINS = 6, 256, 64
_I, _U = np.int64, np.uint64
ENTRY = pa.schema([("element", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("size", pa.int32()), ("place", pa.int32())])
ENTRY_DDL = "element long, a long, b long, size int, place int"


def text_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of every text."""
    hashes, offsets = words(texts)
    return [np.unique(shingles(hashes[a:b], size)) for a, b in zip(offsets[:-1], offsets[1:])]


def set_name(s: np.ndarray) -> int:
    """One number for a whole set."""
    whole = mix(s).sum(keepdims=True, dtype=_U) ^ np.bitwise_xor.reduce(s, keepdims=True)
    return int(mix(whole + _U(len(s)))[0].view(_I)) if len(s) else 0


def bins(s: np.ndarray) -> np.ndarray:
    """How many elements of a set fall in each of 64 bins, as far as 16 bits count."""
    return np.minimum(np.bincount((s >> _U(20) & _U(BINS - 1)).astype(_I), minlength=BINS), 32767).astype(np.int16)


class Ratio:
    """A similarity threshold as a fraction, so that comparisons are exact."""

    def __init__(self, over: int, under: int) -> None:
        self.over, self.under = over, under

    def least(self, n):
        """How many elements a set of n shares at least with any set it links with."""
        return -(-self.over * n // self.under)

    def common(self, n, m):
        """How many elements sets of n and m must share to link."""
        return -(-self.over * (n + m) // (self.over + self.under))


def summaries(docs: DataFrame, size: int) -> DataFrame:
    """Per document its set's name and size; besides, shingles frequent in a part of the input."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in slices(whole, "text", 8 << 20)):
            sets = text_sets(batch.column("text"), size)
            n = len(sets)
            keys, seen = np.unique(np.concatenate(sets), return_counts=True)
            often = seen >= 3
            k = int(often.sum())
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([batch.column("doc_id").cast(pa.int64()), pa.nulls(k, pa.int64())]),
                pa.concat_arrays([pa.array([set_name(s) for s in sets], pa.int64()), pa.array(keys[often].view(_I))]),
                pa.array(np.concatenate([[len(s) for s in sets], seen[often]]).astype(_I)),
                pa.array(np.arange(n + k) >= n),
                pa.array([bins(s) for s in sets] + [None] * k, pa.list_(pa.int16()))],
                names=["doc_id", "name", "n", "is_shingle", "bins"])

    return docs.mapInArrow(summarise, "doc_id long, name long, n long, is_shingle boolean, bins array<short>")


def first_elements(docs: DataFrame, size: int, ratio: Ratio, late: np.ndarray, rank: np.ndarray) -> DataFrame:
    """Each set's entries in the element lists: those that any linked set must meet one of.

    Elements in ``late`` (sorted) come after all others, by ``rank``.
    """

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in slices(whole, "text", 8 << 20)):
            out, done = [], set()
            for s in text_sets(batch.column("text"), size):
                name = set_name(s)
                if not len(s) or name in done:
                    continue
                done.add(name)
                n = len(s) - ratio.least(len(s)) + 1
                if len(late):
                    at = np.minimum(np.searchsorted(late, s), len(late) - 1)
                    back = late[at] == s
                    first = s[~back][:n]
                    if len(first) < n:
                        moved = s[back]
                        first = np.concatenate([first, moved[np.argsort(rank[at[back]])][:n - len(first)]])
                else:
                    first = s[:n]
                out.append((first, np.full(n, name), np.full(n, len(s)), np.arange(n)))
            if out:
                e, a, m, p = (np.concatenate(x) for x in zip(*out))
                yield pa.RecordBatch.from_arrays([pa.array(e.view(_I)), pa.array(a), pa.nulls(len(a), pa.int64()),
                                                  pa.array(m.astype(np.int32)), pa.array(p.astype(np.int32))], schema=ENTRY)

    return docs.mapInArrow(entries, ENTRY_DDL)


def _columns(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray] | None:
    held = [b for b in batches if b.num_rows]
    return {f: pa.Table.from_batches(held)[f].to_numpy() for f in held[0].schema.names} if held else None


def _room(ratio: Ratio, n, m, p, q):
    """Whether sets of n and m whose first common element is at p and q can still link."""
    return np.minimum(n - p, m - q) >= ratio.common(n, m)


def compare_lists(ratio: Ratio):
    """Candidates from the element lists of one partition.

    Short lists give their pairs.  Long lists give each member with its leader, as rows
    that keep the element for the second look.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = _columns(batches)
        if c is None:
            return
        order = np.lexsort((c["a"], c["size"], c["element"]))
        e, a, n, p = (c[k][order] for k in ("element", "a", "size", "place"))
        new = np.ones(len(e), bool)
        new[1:] = (e[1:] != e[:-1]) | (a[1:] != a[:-1])
        head = np.flatnonzero(new)
        copies = np.diff(np.append(head, len(e)))  # parts of the input that hold the set
        e, a, n, p = e[head], a[head], n[head].astype(_I), p[head].astype(_I)
        starts = np.flatnonzero(np.append(True, e[1:] != e[:-1]))
        sizes = np.diff(np.append(starts, len(e)))
        pairs_a, pairs_b = [], []
        for gap in range(1, SMALL):  # short lists: every pair with room, all lists at once
            within = np.repeat(sizes, sizes)
            i = np.flatnonzero((np.arange(len(e)) - np.repeat(starts, sizes) >= gap) & (within <= SMALL))
            j = i - gap
            fits = _room(ratio, n[i], n[j], p[i], p[j])
            pairs_a.append(a[i[fits]])
            pairs_b.append(a[j[fits]])
        x, y = np.concatenate(pairs_a), np.concatenate(pairs_b)
        xy = np.unique(np.stack([np.minimum(x, y), np.maximum(x, y)], axis=1), axis=0)
        nothing = pa.nulls(len(xy), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.nulls(len(xy), pa.int64()), pa.array(np.ascontiguousarray(xy[:, 0])),
                                          pa.array(np.ascontiguousarray(xy[:, 1])), nothing, nothing], schema=ENTRY)
        for s, m in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
            lead, at = np.empty(m, _I), 0
            own = n[s:s + m]
            while at < m:
                end = int(np.searchsorted(own, own[at] * ratio.under // ratio.over, side="right"))
                best = at + int(np.argmax(copies[s + at:s + end]))
                lead[at:end] = a[s + best]
                at = end
            yield pa.RecordBatch.from_arrays([pa.array(e[s:s + m]), pa.array(a[s:s + m]), pa.array(lead),
                                              pa.array(own.astype(np.int32)), pa.array(p[s:s + m].astype(np.int32))], schema=ENTRY)

    return compare


def compare_rest(ratio: Ratio):
    """Pairs of long lists that the leaders left open, from one partition."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = _columns(batches)
        if c is None:
            return
        order = np.lexsort((c["a"], c["size"], c["element"]))
        e, a, b, n, p, g, lo, hi = (c[k][order] for k in ("element", "a", "b", "size", "place", "group", "lo", "hi"))
        n, p = n.astype(_I), p.astype(_I)
        starts = np.flatnonzero(np.append(True, e[1:] != e[:-1]))
        for s, t in zip(starts, np.append(starts[1:], len(e))):
            if (g[s:t] == g[s]).all():
                continue
            for i in range(s, t, BLOCK):
                I = slice(i, min(i + BLOCK, t))
                for j in range(i, t, BLOCK):
                    J = slice(j, min(j + BLOCK, t))
                    if ratio.over * n[j] > ratio.under * n[I][-1]:
                        break  # all later sets are larger still
                    if not _room(ratio, n[I][-1], n[J][-1], p[I].min(), p[J].min()) and n[I][-1] == n[i] and n[J][-1] == n[j]:
                        continue  # the element stands too far back in one of the blocks
                    x, y = n[I][:, None], n[J][None, :]
                    need = ratio.common(x, y)
                    open_ = (np.minimum(x - p[I][:, None], y - p[J][None, :]) >= need) & (g[I][:, None] != g[J][None, :])
                    # Sets differ at least by as much as their distances to one leader do.
                    differ = np.maximum(lo[I][:, None] - hi[J][None, :], lo[J][None, :] - hi[I][:, None])
                    open_ &= (b[I][:, None] != b[J][None, :]) | (differ <= x + y - 2 * need)
                    u, v = np.nonzero(open_)
                    if len(u):
                        u, v = a[I][u], a[J][v]
                        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(u, v)), pa.array(np.maximum(u, v))], names=["a", "b"])

    return compare


def common_sizes(pairs: DataFrame, texts: DataFrame, size: int, ratio: Ratio) -> DataFrame:
    """``a, b, apart, linked`` for pairs of documents, from their texts: in how many shingles they differ."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = (None, None)
        for batch in (b for whole in batches for b in slices(whole, "text", 4 << 20)):
            rows = []
            left = text_sets(batch.column("text"), size)
            for a, b, x, other in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), left, batch.column("other")):
                if last[0] != b:
                    last = (b, text_sets(pa.array([other.as_py()], pa.string()), size)[0])
                y = last[1]
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                rows.append((a, b, len(x) + len(y) - 2 * shared, ratio.under * shared >= ratio.over * (len(x) + len(y) - shared)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.bool_()))],
                                             names=["a", "b", "apart", "linked"])

    first = pairs.join(texts.select(F.col("doc_id").alias("x"), "text"), F.col("a") == F.col("x")).drop("x")
    both = first.join(texts.select(F.col("doc_id").alias("x"), F.col("text").alias("other")), F.col("b") == F.col("x")).drop("x")
    return both.mapInArrow(count, "a long, b long, apart long, linked boolean")


def overlap_groups(docs: DataFrame, size: int = 5, over: int = 80, under: int = 100) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (doc_id, text).

    Two documents link when their sets of ``size``-word shingles have a Jaccard
    similarity of ``over / under`` or more.
    """
    spark, ratio = docs.sparkSession, Ratio(over, under)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(text, '') text")
    summary = cut_lineage(summaries(docs, size))
    often = (summary.where("is_shingle").groupBy("name").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "name").limit(FREQUENT).toArrow())
    late = often["name"].to_numpy().view(_U)
    order = np.argsort(late)
    late, rank = late[order], np.argsort(np.argsort(-order))  # rarer ones first

    members = summary.where("not is_shingle")
    sets = cut_lineage(members.where("n > 0").groupBy("name").agg(F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("bins").alias("bins"))
                       .where("id is not null"))
    lists = cut_lineage(first_elements(docs, size, ratio, late, rank).repartition(parts, "element")
                        .mapInArrow(compare_lists(ratio), ENTRY_DDL))

    def as_documents(pairs: DataFrame) -> DataFrame:
        """One document for each set of a pair, the least number of elements in which the
        sets differ, and whether they may still link."""
        named = pairs.distinct()
        for c in ("a", "b"):
            named = named.join(sets.select(F.col("name").alias("of"), *(F.col(x).alias(f"{c}_{x}") for x in ("id", "n", "bins"))),
                               F.col(c) == F.col("of")).drop("of")
        differ = F.aggregate(F.zip_with("a_bins", "b_bins", lambda x, y: F.abs(x.cast("int") - y.cast("int"))), F.lit(0), lambda s, x: s + x)
        named = named.select(F.col("a_id").alias("a"), F.col("b_id").alias("b"), (F.col("a_n") + F.col("b_n")).alias("n"), differ.alias("least"))
        return named.select("a", "b", "least", F.expr(f"least * {over + under} <= n * {under - over}").alias("may"))

    texts = docs.where("doc_id is not null")
    candidates = cut_lineage(as_documents(lists.where("a != b").select("a", "b")))
    led = cut_lineage(common_sizes(candidates.where("may").select("a", "b"), texts, size, ratio))
    groups = components(led.where("linked"))

    long = lists.where("element is not null")
    if not long.isEmpty():
        named = cut_lineage(sets.join(groups, F.col("id") == F.col("node"), "left")
                            .select("name", "id", F.coalesce("component", "id").alias("group")))
        far = (candidates.select("a", "b", "least").unionAll(led.select("a", "b", "apart"))
               .groupBy(F.col("a").alias("x"), F.col("b").alias("y")).agg(F.max("least").alias("lo"))
               .join(led.select("a", "b", F.col("apart").alias("hi")).distinct(), (F.col("a") == F.col("x")) & (F.col("b") == F.col("y")), "left").drop("a", "b"))
        lead = named.select(F.col("name").alias("lead"), F.col("id").alias("lead_id"))
        own = F.col("a") == F.col("b")
        apart = (long.select("a", "b").distinct().join(named, F.col("a") == F.col("name")).join(lead, F.col("b") == F.col("lead"))
                 .join(far, (F.col("id") == F.col("x")) & (F.col("lead_id") == F.col("y")), "left")
                 .select(F.col("a").alias("m"), F.col("b").alias("l"), "group", F.coalesce("lo", F.lit(0)).alias("lo"),
                         F.when(own, 0).otherwise(F.coalesce("hi", F.lit(1 << 40))).alias("hi")))
        rest = (long.join(cut_lineage(apart), (F.col("a") == F.col("m")) & (F.col("b") == F.col("l"))).drop("m", "l")
                .repartition(parts, "element").mapInArrow(compare_rest(ratio), "a long, b long"))
        more = common_sizes(cut_lineage(as_documents(rest).where("may").select("a", "b")), texts, size, ratio)
        groups = components(cut_lineage(led.unionAll(more).where("linked")))

    named = cut_lineage(sets.join(groups, F.col("id") == F.col("node"), "left")
                        .select(F.col("name").alias("of"), F.coalesce("component", "id").alias("component")))
    return (members.join(named, F.col("name") == F.col("of"), "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame, size: int = 5, over: int = 80, under: int = 100) -> DataFrame:
    """``docs``, all columns, with only the smallest doc_id of each linked group.

    Rows without a doc_id stay; rows that share a doc_id count as one document.
    """
    others = overlap_groups(docs, size, over, under).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents grouped by three-word shingles at a similarity of 90 in 100."""
    return overlap_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), 3, 90, 100)
