"""Token ids in binary files that can be read document by document.

A file holds one independent zstandard frame per document (its ids as little-endian
unsigned 32-bit integers), one skippable frame with the document ids, and the trailing
seek table of the seekable zstandard format: compressed size, raw size and checksum of
every frame.  A reader fetches the table from the file's end and then only the frames
it wants.  Any zstandard tool can decompress a whole file.

Files are written by the tasks through ``pyarrow.fs`` into the shared folder.  Each
attempt writes a file of its own name; only those in the manifest count, so a repeated
task leaves nothing wrong behind.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.token_ids import encoder
from panelcast.llm.words import slices
from panelcast.sources.storage import run_dir

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
IDS_FRAME = 0x184D2A50
ENTRY = np.dtype([("packed", "<u4"), ("raw", "<u4"), ("checksum", "<u4")])
MANIFEST = "file string, first_id long, documents long, tokens long"


class TokenFileWriter:
    """Appends documents to an open binary stream; ``close`` writes the tables."""

    def __init__(self, out, level: int = 1) -> None:
        self.out = out
        self.packer = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self.entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        raw = ids.astype("<u4").tobytes()
        frame = self.packer.compress(raw)
        self.out.write(frame)
        self.entries.append((len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self.doc_ids.append(doc_id)

    def close(self) -> None:
        known = np.array([d is not None for d in self.doc_ids], np.uint8)
        ids = np.array([d or 0 for d in self.doc_ids], "<i8")
        body = ids.tobytes() + known.tobytes()
        self.out.write(struct.pack("<II", IDS_FRAME, len(body)) + body)
        self.entries.append((len(body) + 8, 0, 0))
        table = np.array(self.entries, ENTRY).tobytes() + struct.pack("<IBI", len(self.entries), 0x80, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class TokenFileReader:
    """Random access to an open seekable stream of a token file."""

    def __init__(self, source) -> None:
        self.source = source
        end = source.seek(0, 2)
        source.seek(end - 9)
        frames, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE or not flags & 0x80:
            raise ValueError("no seek table at the end of the file")
        source.seek(end - 9 - frames * ENTRY.itemsize)
        self.entries = np.frombuffer(source.read(frames * ENTRY.itemsize), ENTRY)
        self.at = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        source.seek(int(self.at[-2]) + 8)
        n = frames - 1
        body = source.read(9 * n)
        ids, known = np.frombuffer(body, "<i8", n), np.frombuffer(body, np.uint8, n, 8 * n)
        self.doc_ids = [int(i) if k else None for i, k in zip(ids, known)]

    def __len__(self) -> int:
        return len(self.doc_ids)

    def read(self, k: int) -> np.ndarray:
        """The ids of the file's k-th document; only its frame is fetched and checked."""
        self.source.seek(int(self.at[k]))
        entry = self.entries[k]
        raw = zstandard.ZstdDecompressor().decompress(self.source.read(int(entry["packed"])))
        if len(raw) != entry["raw"] or xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"frame {k} doesn't match its checksum")
        return np.frombuffer(raw, "<u4")


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a folder URI; a bare path is local."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, fold: bool) -> DataFrame:
    """Write ``docs`` (doc_id, text) as token files in rising order of doc_id.

    Returns the stored manifest (file, first_id, documents, tokens).  Null texts are
    empty; null ids come first; repeated rows are written once each.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, fold).encode
        writer = out = first = None
        tokens = 0
        for batch in (part for whole in batches for part in slices(whole, "text")):
            if writer is None:
                store, root = open_store(folder)
                store.create_dir(root, recursive=True)
                name = f"{uuid.uuid4().hex}.tokens.zst"
                out = store.open_output_stream(f"{root}/{name}", compression=None)
                writer, first = TokenFileWriter(out), batch.column("doc_id")[0].as_py()
            ids, offsets = encode(batch.column("text"))
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), offsets[:-1], offsets[1:]):
                writer.add(doc, np.append(ids[a:b], np.uint32(end_id)))
            tokens += len(ids) + batch.num_rows
        if writer is not None:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "first_id": first, "documents": len(writer.doc_ids), "tokens": tokens}],
                                             schema=pa.schema([("file", pa.string()), ("first_id", pa.int64()), ("documents", pa.int64()), ("tokens", pa.int64())]))

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(text, '') text")
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest"))
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per stored document: its place in the whole id stream, size and checksum."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            store, root = open_store(folder)
            with store.open_input_file(f"{root}/{row['file']}") as source:
                reader, start, rows = TokenFileReader(source), row["start"], []
                for k in range(len(reader)):
                    ids = reader.read(k)
                    rows.append((reader.doc_ids[k], start, len(ids), zlib.crc32(ids.tobytes())))
                    start += len(ids)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = (manifest  # one small row per file
             .withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))).select("file", "start"))
    parts = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(parts, "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as word-level token files (end id 1) and read them back."""
    folder = run_dir(spark, "tokens")
    manifest = write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder,
                                 os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1, fold=True)
    return read_token_files(manifest, folder)
