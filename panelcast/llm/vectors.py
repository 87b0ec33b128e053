"""Near-duplicate embeddings by quantised tile products.

Vectors with one label are dealt into tiles of bounded size; each pair of tiles is one
small task.  A task multiplies 8-bit codes first.  The size of each vector's rounding
error is known exactly, so every pair of codes gives an interval that holds the true
cosine: pairs below the threshold are dropped, pairs above it are links, and only those
in between are computed again in double precision.

A task returns link counts and a spanning forest of its links, so its output grows with
its vectors and not with their pairs.  Copies of one vector are compared once.

Defined results: vectors that are null, zero or have null or non-finite components, and
vectors without a label, link with nothing; vectors of different length don't link;
repeated rows are vectors of their own; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.components import components
from panelcast.sources.storage import cut_lineage

BLOCK = 2048


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, their scales, and the norms of the rounding errors."""
    scale = np.abs(x).max(axis=1) / 127
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(x - codes * scale[:, None], axis=1)


def links(x: np.ndarray, y: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of x and y (unit vectors, double precision) have a cosine of ``threshold`` or more."""
    (qx, sx, ex), (qy, sy, ey) = quantise(x), quantise(y)
    # Whole numbers below 2^24 are exact in single precision up to 1,040 dimensions.
    kind = np.float32 if x.shape[1] <= 1040 else np.float64
    product = (qx.astype(kind) @ qy.astype(kind).T).astype(np.float64) * sx[:, None] * sy
    # x.y = product + x'.ey + ex.y' + ex.ey, with |x'| <= 1 + |ex|; rounding adds a little.
    error = ex[:, None] * (1 + ey) + ey * (1 + ex)[:, None] + ex[:, None] * ey + 1e-9
    linked = product - error >= threshold
    i, j = np.nonzero(~linked & (product + error >= threshold))
    for k in range(0, len(i), 1 << 16):
        a, b = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
        linked[a, b] = np.einsum("ij,ij->i", x[a], y[b]) >= threshold
    return linked


def forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect what ``linked`` connects, at most one per node."""
    edges, todo_left, todo_right = [], linked.any(axis=1), linked.any(axis=0)
    while todo_left.any():
        queue = [int(np.argmax(todo_left))]
        todo_left[queue[0]] = False
        while queue:
            i = queue.pop()
            for j in np.flatnonzero(linked[i] & todo_right):
                todo_right[j] = False
                edges.append((int(left[i]), int(right[j])))
                for k in np.flatnonzero(linked[:, j] & todo_left):
                    todo_left[k] = False
                    edges.append((int(left[k]), int(right[j])))
                    queue.append(int(k))
    return edges


def near_vectors(vectors: DataFrame, threshold: float = 0.93, tile: int = BLOCK) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (vec_id, embedding, label)."""
    v = F.col("embedding")
    sound = (F.col("label").isNotNull() & v.isNotNull() & (F.size(v) > 0)
             & F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
             & F.exists(v, lambda c: c != 0))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                           F.col("label"))
            .withColumn("same", F.when(sound, F.sha2(F.concat_ws(",", F.col("label").cast("string"), F.array_join(F.col("embedding").cast("array<string>"), ",")), 256))))
    one = cut_lineage(rows.where("same is not null").groupBy("same")
                      .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"),
                           F.first("embedding").alias("embedding"))
                      .withColumn("kind", F.xxhash64("label", F.size("embedding"))))
    tiles = one.groupBy(F.col("kind").alias("of")).agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    dealt = (one.join(tiles, F.col("kind") == F.expr("of ^ 0")).withColumn("i", F.expr("cast(pmod(xxhash64(id), tiles) as int)"))
             .withColumn("j", F.explode(F.expr("sequence(0, tiles - 1)")))
             .select("kind", F.least("i", "j").alias("p"), F.greatest("i", "j").alias("q"), "i", "id", "copies", "embedding"))

    def compare(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id")
        x = np.stack(part["embedding"].to_numpy()).astype(np.float64)
        x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        ids, copies = part["id"].to_numpy(), part["copies"].to_numpy()
        first = (part["i"] == key[1]).to_numpy()
        a, b = (np.flatnonzero(first), np.flatnonzero(~first)) if key[1] != key[2] else (np.arange(len(ids)),) * 2
        count, edges = np.zeros(len(ids), np.int64), []
        for s in range(0, len(a), BLOCK):
            for t in range(0, len(b), BLOCK):
                ra, rb = a[s:s + BLOCK], b[t:t + BLOCK]
                linked = links(x[ra], x[rb], threshold)
                if key[1] == key[2]:
                    linked &= ra[:, None] != rb
                count[ra] += linked @ copies[rb]
                if key[1] != key[2]:
                    count[rb] += copies[ra] @ linked
                edges += forest(linked, ids[ra], ids[rb])
        found = np.flatnonzero(count)
        e = np.array(edges, np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": np.concatenate([ids[found], e[:, 0]]), "b": np.concatenate([ids[found], e[:, 1]]),
                             "n": np.concatenate([count[found], np.zeros(len(e), np.int64)])})

    found = cut_lineage(dealt.groupBy("kind", "p", "q").applyInPandas(compare, "a long, b long, n long"))
    counts = found.where("n > 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = components(found.where("n = 0"))
    named = (one.select("same", "id", "copies").join(counts, "id", "left")
             .join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select(F.col("same").alias("as"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"),
                     F.coalesce("component", "id").alias("component")))
    named = cut_lineage(named)
    return (rows.select("vec_id", "same").join(named, F.col("same") == F.col("as"), "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings compared within their labels at a cosine of 0.93."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
