"""Best-fit packing of tokenized documents into training sequences.

A sequence has three capacities: tokens, pieces of documents, and attention cost (the
sum of squared piece lengths).  Pieces are placed longest first; each goes to the open
sequence whose residual capacities suit it best, by the smallest weighted norm of what
would remain or by the largest weighted dot product of residual and demand.  Each task
packs its own pieces, so nothing but piece lengths is ever shuffled.

Defined results: a null or empty text is one piece that holds only the end id; repeated
rows are packed once each; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.token_ids import encoder
from panelcast.llm.words import slices

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, limit: int) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``limit`` ids into pieces of that
    size, the first of which may be shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in (part for whole in batches for part in slices(whole, "text")):
            ids, offsets = encode(batch.column("text"))
            rows = []
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), offsets[:-1], offsets[1:]):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                stops = range((len(own) - 1) % limit + 1, len(own) + 1, limit)
                for k, stop in enumerate(stops):
                    start = max(0, stop - limit)
                    start = 0 if k == 0 else start
                    rows.append((doc, k, start, stop - start, zlib.crc32(own[start:stop].tobytes())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(text, '') text").mapInArrow(cut, PIECE_SCHEMA)


def best_fit(lengths: np.ndarray, tokens: int, pieces: int, cost: int,
             weights: tuple[float, float, float] = (1.0, 1.0, 1.0), score: str = "norm"):
    """Sequence number and offset of each piece; ``lengths`` must be in falling order.

    Sequences with equal residuals are interchangeable, so only distinct residuals are
    scored.  A residual that can no longer bind (more pieces than tokens left, more cost
    than the tokens left squared) counts as the most that could be used.
    """
    full = np.array([tokens, pieces, cost], float)
    scale = np.asarray(weights, float) / full ** 2
    number = np.zeros(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    states = np.zeros((1024, 3))
    open_in: list[list[int]] = [[] for _ in range(1024)]
    slot: dict[tuple, int] = {}
    free = list(range(1023, -1, -1))
    used = 0
    for i, n in enumerate(lengths.tolist()):
        demand = np.array([n, 1, n * n], float)
        fits = np.flatnonzero((states >= demand).all(axis=1))
        if len(fits):
            rest = states[fits]
            value = -(rest * demand) @ scale if score == "dot" else (rest - demand) ** 2 @ scale
            k = int(fits[np.argmin(value)])
            state, where = states[k].copy(), open_in[k].pop()
            if not open_in[k]:
                del slot[tuple(state)]
                states[k] = 0
                free.append(k)
        else:
            state, where, used = np.minimum(full, [tokens, tokens, tokens ** 2]), used, used + 1
        number[i], offset[i] = where, tokens - int(state[0])
        state -= demand
        state = np.minimum(state, [state[0], state[0], state[0] ** 2])
        if (state >= 1).all():
            key = tuple(state)
            if key not in slot:
                if not free:
                    free.extend(range(2 * len(states) - 1, len(states) - 1, -1))
                    open_in.extend([] for _ in range(len(states)))
                    states = np.concatenate([states, np.zeros_like(states)])
                slot[key] = free.pop()
                states[slot[key]] = state
            open_in[slot[key]].append(where)
    return number, offset


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, max_tokens: int = 1024,
                   max_pieces: int | None = None, max_cost: int | None = None,
                   weights: tuple[float, float, float] = (1.0, 1.0, 1.0), score: str = "norm") -> DataFrame:
    """Tokenize, cut and pack ``docs`` (doc_id, text); one row per piece.

    Unset capacities don't bind.  Pieces are cut so that each fits an empty sequence.
    """
    max_pieces = max_pieces or max_tokens
    max_cost = max_cost or max_tokens ** 2
    limit = min(max_tokens, math.isqrt(max_cost))
    cut = cut_documents(docs, tokenizer, end_id, limit)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]  # some 40 bytes a piece
        if not held:
            return
        rows = pa.Table.from_batches(held).sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        number, offset = best_fit(rows["length"].to_numpy(), max_tokens, max_pieces, max_cost, weights, score)
        number += TaskContext.get().partitionId() << 36
        yield from (rows.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))
                    .combine_chunks().to_batches(max_chunksize=50_000))

    return cut.hint("rebalance").mapInArrow(pack, PIECE_SCHEMA + ", sequence_id long, offset long")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 byte-level tokens, end id 2."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
