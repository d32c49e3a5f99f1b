"""Token files with direct access to any token.

Each id is split into bytes, lowest first. Level 0 holds the lowest byte of every id,
and level k the next byte of those ids that need one. A bitmap per level says which
ids continue, and a directory counts the set bits before every 512th position, so the
place of an id's next byte is found without reading any other id.

A file holds whole documents: a header, the documents' ids and first tokens, then
per level its bytes, bitmap and directory.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courselake.functions.shipping import ship_by_value
from courselake.llm.files import open_store, spread, write_new
from courselake.llm.tokens import ID_TYPE, tokenizer_spec, word_ids
from courselake.session import fresh_dir, materialize

MAGIC = b"CLTOKEN1"
RANK_STEP = 512
#: Tokens after which a task starts its next file.
FILE_TOKENS = 1 << 22
_HEADER = "<8sQQQ"
_POPCOUNT = np.array([bin(b).count("1") for b in range(256)], np.uint8)


def encode_file(doc_ids: list[int | None], packed: list[bytes]) -> bytes:
    """The bytes of one file for documents given as packed 32-bit ids."""
    ids = np.frombuffer(b"".join(packed), ID_TYPE)
    starts = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype("<i8")
    known = np.array([d is not None for d in doc_ids], np.uint8)
    levels, rest = [], ids
    while True:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        set_bits = np.concatenate([[0], np.cumsum(_POPCOUNT[bits], dtype="<i8")])
        levels.append((rest & 0xFF).astype(np.uint8).tobytes() + bits.tobytes()
                      + np.ascontiguousarray(set_bits[:-1][::RANK_STEP // 8]).astype("<i8").tobytes())
        rest = rest[more] >> 8
        if not len(rest):
            break
    return b"".join([struct.pack(_HEADER, MAGIC, len(doc_ids), len(ids), len(levels)), known.tobytes(),
                     np.array([d or 0 for d in doc_ids], "<i8").tobytes(), starts.tobytes(), *levels])


class TokenFile:
    """Reads single tokens, documents or everything from the bytes of one file."""

    def __init__(self, data: bytes | memoryview):
        magic, docs, self.tokens, levels = struct.unpack_from(_HEADER, data, 0)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = struct.calcsize(_HEADER)

        def take(kind, count):
            nonlocal at
            part = np.frombuffer(data, kind, count, at)
            at += part.nbytes
            return part

        known, ids = take(np.uint8, docs), take("<i8", docs)
        self.doc_ids = [int(i) if k else None for i, k in zip(ids, known, strict=True)]
        self.starts = take("<i8", docs + 1)
        self.levels, count = [], self.tokens
        for _ in range(levels):
            low, bits = take(np.uint8, count), take(np.uint8, -(-count // 8))
            ranks = take("<i8", -(-len(bits) // (RANK_STEP // 8)))
            self.levels.append((low, bits, ranks))
            count = int(np.unpackbits(bits, count=count, bitorder="little").sum()) if count else 0

    def token(self, i: int) -> int:
        """The id at position ``i``, read from one byte per level."""
        value = 0
        for level, (low, bits, ranks) in enumerate(self.levels):
            value |= int(low[i]) << (8 * level)
            byte, bit = divmod(i, 8)
            if not bits[byte] >> bit & 1:
                break
            block = i // RANK_STEP
            before = int(_POPCOUNT[bits[block * (RANK_STEP // 8):byte]].sum())
            i = int(ranks[block]) + before + int(_POPCOUNT[bits[byte] & ((1 << bit) - 1)])
        return value

    def all_ids(self) -> np.ndarray:
        higher = np.zeros(0, ID_TYPE)
        for low, bits, _ in reversed(self.levels):
            ids = low.astype(ID_TYPE)
            ids[np.unpackbits(bits, count=len(low), bitorder="little").astype(bool)] |= higher << 8
            higher = ids
        return higher


def write_token_files(docs: DataFrame, folder: str | None = None, end_id: int = 2, tokenizer: str | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write every document's ids, then ``end_id``, in ascending document order.

    Returns the list of files: ``part``, ``file_no``, ``uri``, ``documents``, ``tokens`` and
    ``start`` (tokens in the files before it). Null texts are empty; null ids come first;
    repeated ids keep all their rows. ``folder`` defaults to a new shared one.
    """
    spark = docs.sparkSession
    spec = tokenizer_spec(spark, tokenizer)
    folder = folder or fresh_dir(spark, "tokens")
    end = np.array([end_id], ID_TYPE).tobytes()
    names = ["part", "file_no", "uri", "documents", "tokens"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = word_ids(spec), TaskContext.get().partitionId()
        ids, packed, tokens, file_no = [], [], 0, 0

        def flush() -> pa.RecordBatch:
            uri = write_new(folder, f"tokens-{part:06}-{file_no:04}", ".bin", encode_file(ids, packed))
            return pa.RecordBatch.from_pydict(dict(zip(names, [[part], [file_no], [uri], [len(ids)], [tokens]], strict=True)))

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc_id)
                packed.append(words.text_ids(text.as_py()) + end)
                tokens += len(packed[-1]) // 4
                if tokens >= FILE_TOKENS:
                    yield flush()
                    ids, packed, tokens, file_no = [], [], 0, file_no + 1
        if ids:
            yield flush()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # The text's hash lets a document id that many rows share span several tasks.
    ordered = rows.repartitionByRange(F.col("id"), F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    files = materialize(ordered.mapInArrow(write, "part long, file_no long, uri string, documents long, tokens long"), "token-files")
    # One row per file of millions of tokens, so a single task can add them up.
    before = Window.orderBy("part", "file_no").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document in the listed files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_store(row["uri"])
                with store.open_input_stream(path, compression=None) as stream:
                    file = TokenFile(stream.read())
                ids, starts = file.all_ids().tobytes(), file.starts
                yield pa.RecordBatch.from_arrays([
                    pa.array(file.doc_ids, pa.int64()), pa.array(starts[:-1] + row["start"]), pa.array(np.diff(starts)),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return spread(files.select("uri", "start")).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def open_token_file(spark: SparkSession, uri: str) -> TokenFile:
    """One file for single-token access."""
    store, path = open_store(uri)
    with store.open_input_stream(path, compression=None) as stream:
        return TokenFile(stream.read())


ship_by_value(__name__)
