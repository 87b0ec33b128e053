"""K-means for many groups at once, each with its own k.

Cohorts, coarse clusters and career prefixes each need their own clustering.
Fitting them one by one would start one MLlib model per group (and MLlib
rejects k = 1).  Instead members with equal trajectories are first counted as
one weighted point: season values have one decimal, so a large group has far
fewer points than members, and only points are shuffled.

Groups of at most ``local_max`` points (checked) are fitted whole inside one
task each, all such groups in one Spark job, each bounded in memory by the
limit: a task gets a group's points as one array and follows those that a step
can move, by bounds on their distances.  For larger groups every Lloyd step
runs as one Spark job for all of them together:

* **assign** (``mapInArrow``): every task reads the centres of all groups from
  a broadcast variable (groups x k vectors, a model-sized object), takes the
  nearest centre for each of its points by unscaled Euclidean distance (ties
  to the lower label), and emits only partial sums per (group, label);
* **update**: one ``groupBy(group, label)`` aggregate adds the partial sums,
  so a large group never sits in one task and the shuffle carries a few rows
  per partition.

With its sums a step also brings the points closest to a border between two clusters, a
bounded number.  As long as no centre moves farther than it takes for another point to
change sides, further steps need only those and the sums, so most steps read no points.

Only centres, sums and these points reach the driver.  At the end every member gets the label of its
nearest centre where it lies, without a shuffle.

Start centres are the k
distinct trajectories with the smallest seeded hash, so the same input and
seed always give the same labels; k is lowered to the number of distinct
trajectories when there are fewer.  Steps go on until a group's centres stay
or its total squared distance no longer falls, which rounding alone can cause;
groups that have settled drop out of later steps.  A cluster that empties is
re-seeded with the point farthest from its centre in the widest cluster, so
every label stays in use.  Labels are finally numbered by cluster size,
1 = largest (or by centre, for one-dimensional segments).

:func:`best_of_starts` clusters every group from several starts and keeps the tightest
result.  A step reads the points once for all starts of all groups.  A start whose centres
an earlier start has already had would take the same way, so it stops there and shares the
earlier one's result; late steps are left to the few starts that still differ.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.spread import spread_groups
from panelcast.sources.storage import cut_lineage

_DECIMALS = 12
LOCAL_MAX = 3_000_000  # different trajectories; of four seasons each they take 100 MB
NEAR_BORDER = 1 << 17  # points that a step brings for further steps, of all groups together
BLOCK = 1 << 16  # points in a packed block
STRIP = 1 << 12  # points compared with all centres at once: their distances fit a core's cache

_PARTIAL = ("_gid int, label int, _n long, _s array<double>, _far array<double>, _far_d double, _cost double, _near binary, _reach double")
_FITTED = "_gid int, label int, centre array<double>, within_ss double, first_ss double, worst_ss double"
_ARROW = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary(), "array<double>": pa.list_(pa.float64())}


def _table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [f.split(" ") for f in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.table([pa.array(c, _ARROW[kind]) for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


def squared_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equal-length ``array<double>`` columns."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                       lambda acc, v: acc + v)


def distances(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``x`` to every row of ``c``."""
    width = x.shape[1]
    if width >= 16:
        return ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)

    def part(i: int) -> np.ndarray:
        return (x[:, i, None] - c[None, :, i]) ** 2

    # From eight coordinates on, NumPy's own sum adds the first eight in this order.
    d = (((part(0) + part(1)) + (part(2) + part(3))) + ((part(4) + part(5)) + (part(6) + part(7))) if width >= 8
         else np.zeros((len(x), len(c))))
    for i in range(8 if width >= 8 else 0, width):
        d += part(i)
    return d


def nearest(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre (first on ties) and squared distance, per row of ``x``."""
    d = distances(x, c)
    lab = d.argmin(axis=1)
    return lab, d[np.arange(len(x)), lab]


def farthest(x: np.ndarray, dist: np.ndarray) -> np.ndarray:
    """The row of ``x`` with the largest distance; of several the greatest vector, whatever their order."""
    top = x[dist == dist.max()]
    return top[np.lexsort(top.T[::-1])[-1]]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of an array."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _by_group(gids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every group number with the positions of its rows."""
    order = np.argsort(gids, kind="stable")
    ends = np.flatnonzero(np.append(np.diff(gids[order]), 1)) + 1 if len(gids) else []
    at = 0
    for end in ends:
        yield int(gids[order[at]]), order[at:end]
        at = end


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Points as blocks of numbers, each of one group; the last number of a point is its weight."""
    held: dict[int, list[np.ndarray]] = {}
    rows = 0

    def blocks() -> Iterator[pa.RecordBatch]:
        for gid, parts in held.items():
            x = np.concatenate(parts)
            for at in range(0, len(x), BLOCK):
                yield from _table([(gid, x.shape[1], x[at:at + BLOCK].tobytes())], "_gid int, width int, x binary").to_batches()
        held.clear()

    for batch in batches:
        for gid, at in _by_group(batch.column("_gid").to_numpy()):
            x, weight = _matrix(batch.column("traj").take(pa.array(at))), batch.column("_w").to_numpy()[at]
            held.setdefault(gid, []).append(np.column_stack([x, weight]))
        rows += batch.num_rows
        if rows >= BLOCK:
            yield from blocks()
            rows = 0
    yield from blocks()


class _Border:
    """The ``most`` points that have the least to go until another centre is nearer, of all that are added."""

    def __init__(self, most: int):
        self.most, self.reach, self.parts, self.size = most, np.inf, [], 0

    def add(self, room: np.ndarray, lab: np.ndarray, x: np.ndarray) -> None:
        close = room < self.reach
        self.parts.append((room[close], lab[close], x[close]))
        self.size += int(close.sum())
        if self.size > 2 * self.most:
            self.cut()

    def cut(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The points kept; every other one has at least ``reach`` to go."""
        room, lab, x = (np.concatenate(c) for c in zip(*self.parts))
        if len(room) > self.most:
            self.reach = float(np.partition(room, self.most)[self.most])
            close = room < self.reach
            room, lab, x = room[close], lab[close], x[close]
        self.parts, self.size = [(room, lab, x)], len(room)
        return room, lab, x


def _partials(bc, starts: int, most: int) -> callable:
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cents = bc.value
        acc: dict = {}
        borders: dict = {}
        for batch in batches:
            for gid, width, packed in zip(*[batch.column(c).to_pylist() for c in ("_gid", "width", "x")]):
                points = np.frombuffer(packed).reshape(-1, width)
                x, weight = points[:, :-1], points[:, -1]
                for run in range(gid * starts, (gid + 1) * starts):
                    if run not in cents:
                        continue
                    lab, near, other = _two_nearest(x, cents[run])
                    dist = near ** 2
                    borders.setdefault(run, _Border(most)).add(other - near, lab, points)
                    for j in np.unique(lab):
                        m = lab == j
                        key = (run, int(j) + 1)
                        own, far, times = x[m], dist[m], weight[m]
                        part = (int(times.sum()), times @ own, farthest(own, far), float(far.max()), float(times @ far))
                        old = acc.get(key)
                        if old is None:
                            acc[key] = part
                        else:
                            better = max(part, old, key=lambda p: (p[3], p[2].tolist()))
                            acc[key] = (old[0] + part[0], old[1] + part[1], better[2], better[3], old[4] + part[4])
        kept = {run: border.cut() for run, border in borders.items()}
        yield from _table([(run, label, *part, kept[run][2][kept[run][1] == label - 1].tobytes(), borders[run].reach)
                           for (run, label), part in acc.items()], _PARTIAL).to_batches()
    return sums


def _hashes(seed: int, starts: int) -> Column:
    """The numbers by which every start draws its first centres: the smallest are taken."""
    return F.array(*[F.xxhash64(F.lit(seed + s), "traj") for s in range(starts)])


def _drawn(hashes: np.ndarray, x: np.ndarray, k: int) -> dict[int, np.ndarray]:
    """Up to k distinct rows of ``x`` with the smallest hashes, by hash.  Equal rows have equal hashes."""
    taken = min(len(x), 4 * k)
    while True:
        few = np.flatnonzero(hashes <= np.partition(hashes, taken - 1)[taken - 1])
        found, first = np.unique(hashes[few], return_index=True)
        if len(found) >= k or taken >= len(x):
            return {int(h): x[few[i]] for h, i in zip(found[:k], first)}
        taken = min(len(x), 8 * taken)


def _initial_centres(points: DataFrame, ks: DataFrame, seed: int, max_k: int, starts: int) -> dict:
    """Up to k distinct trajectories per group and start, those with the smallest seeded hash.

    Start s of group g has the number ``g * starts + s`` and the seed ``seed + s``."""
    schema = "_gid int, _start int, _h long, traj array<double>"

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict = {}
        for batch in batches:
            for gid, at in _by_group(batch.column("_gid").to_numpy()):
                rows = pa.array(at)
                x, h = _matrix(batch.column("traj").take(rows)), _matrix(batch.column("_h").take(rows))
                for s in range(starts):
                    both = best.get((gid, s), {}) | _drawn(h[:, s], x, max_k)
                    best[gid, s] = {k: both[k] for k in sorted(both)[:max_k]}
        yield from _table([(*key, h, row) for key, rows in best.items() for h, row in rows.items()], schema).to_batches()

    w = Window.partitionBy("_gid", "_start").orderBy("_h", "traj")
    first = (points.select("_gid", "traj", _hashes(seed, starts).alias("_h")).mapInArrow(smallest, schema).distinct()
             .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= max_k))
    chosen = first.join(F.broadcast(ks), "_gid").filter(F.col("_rn") <= F.col("k"))
    centres: dict = {}
    for r in chosen.select("_gid", "_start", "_rn", "traj").collect():
        centres.setdefault(int(r["_gid"]) * starts + int(r["_start"]), {})[int(r["_rn"])] = [float(v) for v in r["traj"]]
    return centres


def _step(blocks: DataFrame, centres: dict, active: set, width: int, starts: int, tasks: int) -> dict:
    """One Lloyd step over the active starts: per (start, label) size, mean, farthest member with its
    squared distance, the sum of squared distances, the sum of members, those near a border and how
    far all others are from one."""
    spark = blocks.sparkSession
    model = {gid: np.array([centres[gid][lab] for lab in sorted(centres[gid])])
             for gid in active}
    bc = spark.sparkContext.broadcast(model)
    most = NEAR_BORDER // (len(active) * tasks)
    try:
        parts = blocks.filter(F.col("_gid").isin(sorted({run // starts for run in active}))).mapInArrow(_partials(bc, starts, most), _PARTIAL)
        sums = [F.sum(F.try_element_at("_s", F.lit(i))).alias(f"_s{i}") for i in range(1, width + 1)]
        rows = parts.groupBy("_gid", "label").agg(
            F.sum("_n").alias("_n"), F.max(F.size("_s")).alias("_len"), *sums,
            F.max_by("_far", F.struct("_far_d", "_far")).alias("_far"), F.max("_far_d").alias("_far_d"),
            F.sum("_cost").alias("_cost"), F.collect_list("_near").alias("_near"), F.min("_reach").alias("_reach"),
        ).collect()
    finally:
        bc.unpersist()
    out: dict = {}
    for r in rows:
        n = int(r["_n"])
        total = [float(r[f"_s{i}"]) for i in range(1, int(r["_len"]) + 1)]
        centre = [round(v / n, _DECIMALS) for v in total]
        out.setdefault(int(r["_gid"]), {})[int(r["label"])] = (
            n, centre, [float(v) for v in r["_far"]], float(r["_far_d"]), float(r["_cost"]),
            total, b"".join(sorted(r["_near"])), float(r["_reach"]))
    return out


def _onward(centres: dict, step: dict) -> dict:
    """The centres after as many further Lloyd steps as the points near a border and the sums of a step
    from ``centres`` can tell: until the centres settle, a cluster empties, or another point could change sides."""
    labels = sorted(centres)
    start, c = (np.array([of[lab] for lab in labels]) for of in (centres, {lab: v[1] for lab, v in step.items()}))
    total = np.array([[step[lab][0], *step[lab][5]] for lab in labels])
    points = [np.frombuffer(step[lab][6]).reshape(-1, start.shape[1] + 1) for lab in labels]
    points = np.concatenate(points)
    lab, near, other = _two_nearest(points[:, :-1], start)
    order = np.argsort(other - near, kind="stable")
    room, lab, points = (other - near)[order], lab[order], points[order]
    x, weight = points[:, :-1], points[:, -1]
    columns = [weight, *(x.T * weight)]
    reach, seen, before = min(v[7] for v in step.values()), {start.tobytes()}, 0
    while c.tobytes() not in seen:
        seen.add(c.tobytes())
        # Wider than any rounding of the distances.
        used_up = 2 * np.sqrt(((c - start) ** 2).sum(axis=1)).max() + 1e-9 * (1 + np.abs(c).max())
        if used_up >= reach:
            break
        open_to = max(int(np.searchsorted(room, used_up, "right")), before)
        after = lab.copy()
        after[:open_to] = nearest(x[:open_to], c)[0]
        before = open_to
        rows = np.flatnonzero(after != lab)
        total = total + np.stack([np.bincount(after[rows], v[rows], len(c)) - np.bincount(lab[rows], v[rows], len(c))
                                  for v in columns], axis=1)
        lab = after
        if total[:, 0].min() < 0.5:
            break
        c = np.round(total[:, 1:] / total[:, :1], _DECIMALS)
    return dict(zip(labels, c.tolist()))


def _next_centres(centres: dict, summary: dict, active: set) -> tuple[dict, set]:
    """New centres of the active groups from a step summary, re-seeding empty clusters.

    Returns the centres and the groups that changed (still active)."""
    new = dict(centres)
    changed = set()
    for gid in active:
        cs = centres[gid]
        got = summary.get(gid, {})
        nxt = {lab: (got[lab][1] if lab in got else cs[lab]) for lab in cs}
        empty = [lab for lab in cs if lab not in got]
        if empty:
            donors = sorted((-v[3], lab) for lab, v in got.items() if v[0] > 1)
            if donors:
                nxt[min(empty)] = got[donors[0][1]][2]
        if nxt != cs:
            changed.add(gid)
        new[gid] = nxt
    return new, changed


def _two_nearest(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the nearest centre (first on ties), its distance and that of the next one."""
    lab, near, other = np.empty(len(x), np.intp), np.empty(len(x)), np.full(len(x), np.inf)
    for at in range(0, len(x), STRIP):
        part = slice(at, at + STRIP)
        d = distances(x[part], c)
        rows = np.arange(len(d))
        lab[part] = d.argmin(axis=1)
        near[part] = np.sqrt(d[rows, lab[part]])
        if len(c) > 1:
            d[rows, lab[part]] = np.inf
            other[part] = np.sqrt(d.min(axis=1))
    return lab, near, other


def _own_distance(x: np.ndarray, c: np.ndarray, lab: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``x`` to the centre of its label."""
    d = np.zeros(len(x))
    for i in range(x.shape[1]):
        d += (x[:, i] - c[lab, i]) ** 2
    return d


def lloyd(x: np.ndarray, init: np.ndarray, weight: np.ndarray | None = None) -> np.ndarray:
    """Lloyd's algorithm on one group held in memory, with the same rules as the
    distributed steps: nearest centre (first on ties), rounded means, empty
    clusters re-seeded from the widest cluster's farthest member.  Returns labels 0..k-1.
    A row of ``x`` counts ``weight`` times.

    A point keeps how far its own centre and the others may yet move, together, before another one
    can be nearer (after Hamerly, 2010); only points that have used this up are compared again."""
    c, seen = init.astype(float), set()
    lab, near, beyond = _two_nearest(x, c)
    gone = 0.0  # the sum of the largest moves
    used_up = np.zeros(len(c))  # per centre: its own moves and the largest ones
    room = beyond - near

    def sums(rows: np.ndarray | slice, labels: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(labels, column[rows], len(c)) for column in columns], axis=1)

    weight = np.ones(len(x)) if weight is None else weight
    columns = [weight, *(x.T * weight)]
    total = sums(slice(None), lab)
    while True:
        seen.add(c.tobytes())
        counts = total[:, 0]
        used = counts > 0
        new = c.copy()
        new[used] = np.round(total[used, 1:] / counts[used, None], _DECIMALS)
        if not used.all():
            dist = _own_distance(x, c, lab)
            far_d = np.array([dist[lab == j].max() if counts[j] > 1 else -1.0 for j in range(len(c))])
            donor = int(np.argmax(far_d))
            if far_d[donor] >= 0:
                new[np.flatnonzero(~used)[0]] = farthest(x[lab == donor], dist[lab == donor])
        if new.tobytes() in seen:  # settled, or moved by rounding alone
            return lab
        moved = np.sqrt(((new - c) ** 2).sum(axis=1))
        c = new
        gone += moved.max()
        used_up += moved + moved.max()
        slack = 1e-9 * (1 + np.abs(c).max() + used_up.max())  # wider than any rounding of the bounds
        again = np.flatnonzero(room <= used_up[lab] + slack)
        near = np.sqrt(_own_distance(x[again], c, lab[again]))
        room[again] = beyond[again] - gone - near + used_up[lab[again]]
        again = again[beyond[again] - gone - near <= slack]
        before = lab[again]
        after, near, other = _two_nearest(x[again], c)
        lab[again], beyond[again], room[again] = after, other + gone, other - near + used_up[after]
        other_way = before != after
        rows = again[other_way]
        if len(rows) > len(x) // 8:
            total = sums(slice(None), lab)
        else:
            total = total + sums(rows, after[other_way]) - sums(rows, before[other_way])


def _numbered(counts: Sequence[int], first: Sequence[float], label_order: str) -> list[int]:
    """The label of every cluster: 1..k by falling size, or 0..k-1 by the centre's first coordinate."""
    by_centre = label_order == "centre"
    order = sorted(range(len(counts)), key=lambda j: (first[j] if by_centre else -counts[j], j))
    new = {j: i if by_centre else i + 1 for i, j in enumerate(order)}
    return [new[j] for j in range(len(counts))]


def _best(costs: Sequence[float]) -> tuple[int, float, float, float]:
    """The earliest of the tightest starts, and the smallest, first and largest sum of squares."""
    every = [round(c, 9) for c in costs]
    return every.index(min(every)), min(every), every[0], max(every)


def _fit_group(starts: int, label_order: str) -> callable:
    def fit(table: pa.Table) -> pa.Table:
        x, hashes, weight = _matrix(table.column("traj")), _matrix(table.column("_h")), table.column("_w").to_numpy().astype(float)
        k, order = table.column("k")[0].as_py(), np.argsort(hashes[:, 0], kind="stable")
        x, hashes, weight = x[order], hashes[order], weight[order]  # sums don't depend on how rows arrive
        costs, kept = [], None
        for s in range(starts):
            lab = lloyd(x, np.array(list(_drawn(hashes[:, s], x, k).values())), weight)
            counts = np.bincount(lab, weight)
            c = np.stack([np.bincount(lab, column * weight) / np.maximum(counts, 1) for column in x.T], axis=1)
            costs.append(float(weight @ _own_distance(x, c, lab)))
            if _best(costs)[0] == s:
                kept = counts, np.round(c, _DECIMALS)
        counts, c = kept
        # Points that rounding alone tells apart can have a cluster each, but they share one centre.
        _, first, same = np.unique(c, axis=0, return_index=True, return_inverse=True)
        counts = np.bincount(first[same.ravel()], counts, len(c))
        used = np.flatnonzero(counts)
        gid, figures = table.column("_gid")[0].as_py(), _best(costs)[1:]
        return _table([(gid, number, c[j], *figures) for j, number in zip(used, _numbered(counts[used], c[used, 0], label_order))], _FITTED)
    return fit


def _nearest_own(x: np.ndarray, group: np.ndarray, centres: list[np.ndarray]) -> np.ndarray:
    """Index of the nearest centre (first on ties) of every row's own group, for all groups at once."""
    every = np.full((len(centres), max(map(len, centres)), x.shape[1]), np.inf)
    for i, c in enumerate(centres):
        every[i, :len(c)] = c
    d = np.zeros((len(x), every.shape[1]))
    for i in range(x.shape[1]):
        d += (x[:, i, None] - every[group, :, i]) ** 2
    return d.argmin(axis=1)


def _labels(bc) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, gids = np.zeros(batch.num_rows, np.int32), batch.column("_gid").to_numpy()
            traj = batch.column("traj")
            widths = traj.value_lengths().to_numpy(zero_copy_only=False)
            for width in np.unique(widths):
                at = np.flatnonzero(widths == width)
                x = _matrix(traj.take(pa.array(at)))
                if width < 8:
                    own, group = np.unique(gids[at], return_inverse=True)
                    near = _nearest_own(x, group, [bc.value[gid][0] for gid in own])
                    numbers = np.zeros((len(own), near.max() + 1), np.int32)
                    for i, gid in enumerate(own):
                        few = bc.value[gid][1][:numbers.shape[1]]
                        numbers[i, :len(few)] = few
                    found[at] = numbers[group, near]
                    continue
                for gid, rows in _by_group(gids[at]):
                    centres, numbers = bc.value[gid]
                    found[at[rows]] = numbers[nearest(x[rows], centres)[0]]
            yield batch.append_column("label", pa.array(found))
    return run


def _clustered(points: DataFrame, ks: DataFrame | Callable[[Column], Column], group: Sequence[str], seed: int,
               label_order: str, starts: int, local_max: int) -> DataFrame:
    """``points`` with ``label``, ``k`` and the sums of squares of :func:`best_of_starts`."""
    g = list(group)
    spark = points.sparkSession
    members = cut_lineage(points)
    points = cut_lineage(members.groupBy(*g, "traj").agg(F.count(F.lit(1)).alias("_w")))
    sizes = points.groupBy(*g).agg(F.sum("_w").alias("_members"), F.count(F.lit(1)).alias("_size"))
    sizes = sizes.withColumn("k", ks(F.col("_members"))) if callable(ks) else sizes.join(ks, g)
    # Dense group ids over the group table, which is model-sized (one row per group).
    sizes = sizes.filter(F.col("k") >= 1).select(*g, F.col("k").cast("int").alias("k"), "_size")
    table = [(*r, i) for i, r in enumerate(sizes.orderBy(*g).collect())]
    groups = spark.createDataFrame(table, T.StructType([
        *[sizes.schema[c] for c in g], T.StructField("k", T.IntegerType()), T.StructField("_size", T.LongType()),
        T.StructField("_gid", T.IntegerType())]))
    fitted = []
    if any(r[-2] <= local_max for r in table):
        small = points.join(F.broadcast(groups.filter(F.col("_size") <= local_max)), g).select("_gid", "k", "traj", "_w", _hashes(seed, starts).alias("_h"))
        fitted += spread_groups(small, ["_gid"]).groupBy("_gid").applyInArrow(_fit_group(starts, label_order), _FITTED).collect()
    if any(r[-2] > local_max for r in table):
        large = groups.filter(F.col("_size") > local_max).select(*g, "_gid", "k")
        fitted += _distributed(points.join(F.broadcast(large.drop("k")), g), large.select("_gid", "k"), seed, label_order,
                               max(r[-3] for r in table), starts)
    model: dict = {}
    for gid, label, centre, *figures in fitted:
        model.setdefault(gid, ([], [], figures))
        model[gid][0].append(centre)
        model[gid][1].append(label)
    figures = spark.createDataFrame([(gid, len(labels), *own) for gid, (_, labels, own) in model.items()],
                                    "_gid int, k int, within_ss double, first_ss double, worst_ss double")
    centres = spark.sparkContext.broadcast({gid: (np.array(c), np.array(labels, np.int32)) for gid, (c, labels, _) in model.items()})
    members = members.select(*g, *[c for c in members.columns if c not in g]).join(F.broadcast(groups.select(*g, "_gid")), g)
    schema = T.StructType([*members.schema.fields, T.StructField("label", T.IntegerType())])
    return members.mapInArrow(_labels(centres), schema).join(F.broadcast(figures), "_gid").drop("_gid")


def grouped_kmeans(points: DataFrame, ks: DataFrame | Callable[[Column], Column], group: Sequence[str], seed: int = 42,
                   label_order: str = "size", local_max: int = LOCAL_MAX) -> DataFrame:
    """Cluster ``traj`` within each group with that group's ``k``.

    ``points``: ``(group..., <ids>, traj array<double>)``, equal lengths within a
    group.  ``ks``: ``(group..., k)``, or the rule that gives k for a group's size;
    groups with k < 1 get no rows.  Returns the points with ``label`` and the effective ``k``.  ``label_order='size'``
    numbers labels 1..k by non-increasing size; ``'centre'`` numbers them 0..k-1
    by increasing first coordinate of the centre (for one-dimensional data).
    Groups with at most ``local_max`` different trajectories are fitted in one task each.
    """
    return _clustered(points, ks, group, seed, label_order, 1, local_max).drop("within_ss", "first_ss", "worst_ss")


def _settle(pts: DataFrame, kt: DataFrame, seed: int, max_k: int, starts: int = 1) -> tuple[dict, dict, dict]:
    """Lloyd steps for all starts of all groups until each has settled.

    Returns the centres and the last step's summary of the starts that went to the end, and
    every start's sum of squared distances with the start that reached it."""
    centres = _initial_centres(pts, kt, seed, max_k, starts)
    width = max((len(v) for c in centres.values() for v in c.values()), default=0)
    blocks = cut_lineage(pts.mapInArrow(_pack, "_gid int, width int, x binary"))
    tasks = max(1, blocks.rdd.getNumPartitions())
    active = set(centres)
    summary: dict = {}
    last = dict.fromkeys(active, np.inf)
    reached: dict = {}
    same_as: dict = {}
    while active:
        for run in sorted(active):
            state = (run // starts, *sorted(map(tuple, centres[run].values())))
            if reached.get(state, run) < run:
                same_as[run] = reached[state]
            else:
                reached[state] = run
        active -= set(same_as)
        summary.update(_step(blocks, centres, active, width, starts, tasks))
        cost = {run: sum(v[4] for v in summary[run].values()) for run in active}
        moved, changed = _next_centres(centres, summary, active)
        active = {run for run in changed if cost[run] < last[run]}
        centres.update({run: _onward(centres[run], summary[run]) if len(summary[run]) == len(centres[run]) else moved[run]
                        for run in active})
        last.update(cost)
    result = {}
    for run in sorted(centres):  # a start is only ever the same as an earlier one
        result[run] = result[same_as[run]] if run in same_as else (last[run], run)
    return centres, summary, result


def _distributed(pts: DataFrame, kt: DataFrame, seed: int, label_order: str, max_k: int, starts: int) -> list[tuple]:
    """The step-by-step loop for groups too large for one task; rows as :func:`_fit_group` gives them."""
    centres, summary, result = _settle(pts, kt, seed, max_k, starts)
    fitted = []
    for gid in sorted({run // starts for run in result}):
        every = [result[run] for run in range(gid * starts, (gid + 1) * starts)]
        best, *costs = _best([cost for cost, _ in every])
        run = every[best][1]
        used = sorted(summary[run])
        numbers = _numbered([summary[run][lab][0] for lab in used], [summary[run][lab][1][0] for lab in used], label_order)
        fitted += [(gid, number, centres[run][lab], *costs) for lab, number in zip(used, numbers)]
    return fitted


def best_of_starts(points: DataFrame, ks: DataFrame | Callable[[Column], Column], group: Sequence[str], starts: int = 20,
                   seed: int = 42, local_max: int = LOCAL_MAX) -> DataFrame:
    """Cluster ``traj`` within each group from ``starts`` different starts; keep the tightest result.

    Takes ``points`` and ``ks`` as :func:`grouped_kmeans` does and adds ``label`` and ``k`` like it,
    then ``within_ss``, ``first_ss`` and ``worst_ss``: the sum of squared distances to the members'
    own cluster means in the kept result, from the first start, and the largest of all starts.
    Of equal results the earliest start's is kept.  The first start is that of ``grouped_kmeans``.
    """
    return _clustered(points, ks, group, seed, "size", starts, local_max)


def cluster_means(labelled: DataFrame, group: Sequence[str], label: str = "label") -> DataFrame:
    """Mean trajectory and size of every cluster: ``(group..., label, members, centre)``."""
    g = list(group)
    width = labelled.select(F.max(F.size("traj"))).first()[0] or 0
    means = [F.avg(F.try_element_at("traj", F.lit(i))) for i in range(1, width + 1)]
    return (labelled.groupBy(*g, label).agg(
        F.count(F.lit(1)).alias("members"), F.max(F.size("traj")).alias("_len"),
        F.array(*means).alias("_m"))
        .select(*g, label, "members", F.slice("_m", 1, F.col("_len")).alias("centre")))
