"""Which tokens of one tokenizer stand for which tokens of another.

Texts are deduplicated exactly first: a shuffle by full text brings copies together, and
each distinct text is tokenized and aligned once, with its number of copies as weight.
Both token sequences spell the same bytes (a space and the text).  Where tokens of both end
at one byte, the sequences are cut into groups; within a group every token of one side is
linked to every token of the other.  A pair's count is the number of documents that hold it.

Pairs with more than one in ``FREQUENT_PAIRS`` of all counted links number fewer than
``FREQUENT_PAIRS``; their counts are broadcast.  The rest are joined by a shuffle.

Defined results: a null or empty text, and a text that a tokenizer doesn't spell out byte
by byte, has no tokens: zeros and an empty digest.  Repeated rows count once each; an empty
table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.frequent import attach
from panelcast.llm.token_ids import Encoder, ragged
from panelcast.llm.words import slices, word_spans
from panelcast.operators.spread import task_slots
from panelcast.sources.storage import run_dir

FREQUENT_PAIRS = 500_000
UNSPELT = 0xFFFFFFFF  # stands for a piece whose tokens don't spell its bytes
WIDTH = 1 << 32  # a pair is first id * WIDTH + second id
MEASURES = ("n_a", "n_b", "n_groups", "n_links")
ALIGNED = ("text_no long, digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, "
           "groups_sha256 string, pairs array<long>, links array<long>")
_sides: dict[tuple[str, str], tuple["Encoder", "Encoder"]] = {}


def _byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {**{chr(b): b for b in plain}, **{chr(256 + i): b for i, b in enumerate(other)}}


class _Spelt:
    """Marks pieces whose tokens don't spell them; ``self.bytes`` holds the bytes of each id."""

    def _tokenize(self, pieces: list[str]) -> list[list[int]]:
        spell = self.bytes.__getitem__
        return [ids if b"".join(map(spell, ids)) == piece.encode() else [UNSPELT]
                for piece, ids in zip(pieces, self._ids(pieces))]

    def sizes(self) -> np.ndarray:
        return np.fromiter(map(len, self.bytes), np.int64, len(self.bytes))


class ByteLevel(_Spelt, Encoder):
    """A byte-level vocabulary of the tokenizers library."""

    def __init__(self, path: str) -> None:
        Encoder.__init__(self, path, fold=False)
        letters = _byte_letters()
        self.bytes = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()

    def _ids(self, pieces: list[str]) -> list[list[int]]:
        return Encoder._tokenize(self, pieces)


class SpacedPieces(_Spelt, Encoder):
    """A sentencepiece vocabulary with byte fallback whose pieces hold spaces at their start only.

    The library puts a space before what it encodes, so a piece of text gives its own first
    space for it.  Pieces may hold a carriage return, so texts aren't cut there.
    """

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace("\u2581", " ").encode()
                      for i, p in enumerate(map(self.model.id_to_piece, range(self.model.vocab_size())))]
        self.space = self.model.piece_to_id("\u2581")
        self._forget()

    def _spans(self, data: np.ndarray, offsets: np.ndarray):
        return word_spans(np.where(data == 13, np.uint8(255), data), offsets, fold=False, lead=True)

    def _ids(self, pieces: list[str]) -> list[list[int]]:
        found = self.model.encode([p[p.startswith(" "):] for p in pieces], num_threads=1)
        return [ids or [self.space] if p.startswith(" ") else ids[1:] if ids[:1] == [self.space] else []
                for p, ids in zip(pieces, found)]


def _encoders(first: str, second: str) -> tuple[Encoder, Encoder]:
    if (first, second) not in _sides:
        _sides[first, second] = ByteLevel(first), SpacedPieces(second)
    return _sides[first, second]


def _common_ends(size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per group, the number of tokens up to its end on either side."""
    ends_a, ends_b = np.cumsum(size_a), np.cumsum(size_b)
    _, at_a, at_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
    return at_a + 1, at_b + 1


def _pairs(a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked pairs of one text and the number of links of each."""
    from_a, from_b = np.append(0, to_a[:-1]), np.append(0, to_b[:-1])
    n_a, n_b = to_a - from_a, to_b - from_b
    found, times = [], []
    wide = n_a * n_b > 4096  # such groups are counted by distinct id, so memory stays small
    for i in np.flatnonzero(wide):
        u, cu = np.unique(a[from_a[i]:to_a[i]], return_counts=True)
        v, cv = np.unique(b[from_b[i]:to_b[i]], return_counts=True)
        found.append((u[:, None] * WIDTH + v).ravel())
        times.append((cu[:, None] * cv).ravel())
    if wide.any():
        from_a, from_b, n_a, n_b = from_a[~wide], from_b[~wide], n_a[~wide], n_b[~wide]
    left = ragged(from_a, n_a)
    per_left = np.repeat(n_b, n_a)
    right = ragged(np.repeat(from_b, n_a), per_left)
    found.append(np.repeat(a[left], per_left) * WIDTH + b[right])
    times.append(np.ones(len(found[-1]), np.int64))
    pairs, where = np.unique(np.concatenate(found), return_inverse=True)
    return pairs, np.bincount(where, np.concatenate(times), len(pairs)).astype(np.int64)


def _written(a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray, texts: list[bytes]) -> str:
    """SHA-256 of the groups written as ``a1,a2|b1;a3|b2,b3``.

    ``texts`` holds each id followed by a comma, then each followed by | and each by ; .
    """
    third = len(texts) // 3
    a, b = a.copy(), b.copy()
    a[to_a - 1] += third
    b[to_b - 1] += 2 * third
    n_a, n_b = np.diff(to_a, prepend=0), np.diff(to_b, prepend=0)
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.repeat(to_b - n_b, n_a)] = a
    order[np.arange(len(b)) + np.repeat(to_a, n_b)] = b
    return hashlib.sha256(b"".join(map(texts.__getitem__, order.tolist()))[:-1]).hexdigest()


def aligned_texts(docs: DataFrame, first: str, second: str) -> DataFrame:
    """One row per distinct text: its copies, measures, and distinct pairs with their links."""
    texts = (docs.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
             .repartition(4 * task_slots(docs)))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = _encoders(first, second)
        size_one, size_two = one.sizes(), two.sizes()
        most = max(len(size_one), len(size_two))
        written = [f"{i}{mark}".encode() for mark in ",|;" for i in range(most)]
        number = TaskContext.get().partitionId() << 40
        for batch in (part for whole in batches for part in slices(whole, "text", 2 << 20)):
            plain = batch.column("text").to_pylist()
            spaced = pa.array([" " + t for t in plain], pa.large_string())
            (ids_a, at_a), (ids_b, at_b) = one.encode(spaced), two.encode(spaced)
            ids_a, ids_b = ids_a.astype(np.int64), ids_b.astype(np.int64)
            rows = []
            for i, (text, copies) in enumerate(zip(plain, batch.column("copies").to_pylist())):
                a, b = ids_a[at_a[i]:at_a[i + 1]], ids_b[at_b[i]:at_b[i + 1]]
                digest = hashlib.sha256(text.encode()).digest()
                if (a == UNSPELT).any() or (b == UNSPELT).any():
                    rows.append((number, digest, copies, 0, 0, 0, 0, "", [], []))
                else:
                    to_a, to_b = _common_ends(size_one[a], size_two[b])
                    pairs, links = _pairs(a, b, to_a, to_b)
                    rows.append((number, digest, copies, len(a), len(b), len(to_a), int(links.sum()),
                                 _written(a, b, to_a, to_b, written), pairs, links))
                number += 1
            kinds = [pa.int64(), pa.binary(), *[pa.int64()] * 5, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             names=[c.split()[0] for c in ALIGNED.split(", ")])

    return texts.mapInArrow(align, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """Every linked pair, the number of documents that hold it, and whether no other pair with
    its first id is in more."""
    counts = (aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair")
              .agg(F.sum("copies").alias("held")))
    first = F.expr(f"pair div {WIDTH}")
    top = counts.groupBy(first.alias("first")).agg(F.max("held").alias("top"))
    return (counts.join(top, first == F.col("first"))
            .select("pair", "held", (F.col("held") == F.col("top")).alias("best")))


def aligned_documents(docs: DataFrame, first: str, second: str, folder: str) -> DataFrame:
    """Measures of every document's alignment; ``folder`` keeps the aligned texts and counts."""
    spark = docs.sparkSession
    aligned_texts(docs, first, second).write.parquet(f"{folder}/texts")
    aligned = spark.read.schema(ALIGNED).parquet(f"{folder}/texts")
    link_counts(aligned).write.parquet(f"{folder}/pairs")
    counts = spark.read.schema("pair long, held long, best boolean").parquet(f"{folder}/pairs")

    often = F.col("held") > (counts.agg(F.sum("held")).first()[0] or 0) / FREQUENT_PAIRS
    links = aligned.select("text_no", F.explode(F.arrays_zip("pairs", "links")).alias("l")).select(
        "text_no", F.col("l.pairs").alias("pair"), F.col("l.links").alias("links"))
    frequent = F.broadcast(counts.where(often))
    sums = [F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
            F.sum(F.col("held") * F.col("links")).alias("count_sum")]
    common = links.join(frequent, "pair").groupBy("text_no").agg(*sums)
    rare = links.join(frequent, "pair", "left_anti").join(counts.where(~often), "pair").groupBy("text_no").agg(*sums)
    both = common.unionAll(rare).groupBy("text_no").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))

    facts = aligned.select("text_no", "digest", "copies", *MEASURES, "groups_sha256").join(both, "text_no", "left")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    return attach(rows, facts, "digest").select(
        "doc_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (*MEASURES, "n_best", "count_sum")],
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level tokens of all documents align with the pieces of the other vocabulary."""
    folder = os.environ["TOKENIZER_DIR"]
    return aligned_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"),
                             os.path.join(folder, "piece_bpe_32k.model"), run_dir(spark, "token_links"))
