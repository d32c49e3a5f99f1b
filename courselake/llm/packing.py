"""Pack documents into training sequences of equal length and similar attention cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions.shipping import ship_by_value
from courselake.llm.tokens import ID_TYPE, REMEMBERED_WORDS, tokenizer_spec, word_ids

#: Tokens packed together; bounds a task's memory whatever the size of its partition.
BLOCK_TOKENS = 1 << 20


def place_pieces(lengths: np.ndarray, capacity: int, quadratic: float = 1.0) -> list[tuple[int, int, int, int, int]]:
    """Deal documents of the given token counts out to sequences of ``capacity`` tokens.

    Returns ``(document, start, length, sequence, offset)`` for every piece. Whole
    sequences are cut from long documents first. What remains is assigned in
    descending length to the cheapest sequence with room for it, where a piece of n
    tokens costs ``n + quadratic * n * n / capacity``. A piece that fits nowhere is cut
    to fill the sequence with most room, so at most one sequence's worth is padding.
    """
    placed, rest, sequence = [], [], 0
    for doc, n in enumerate(lengths.tolist()):
        start = 0
        while n - start >= capacity:
            placed.append((doc, start, capacity, sequence, 0))
            start, sequence = start + capacity, sequence + 1
        if n > start:
            rest.append((n - start, doc, start))
    rest.sort(key=lambda piece: (-piece[0], piece[1]))
    bins = -(-sum(piece[0] for piece in rest) // capacity)
    cost, used = np.zeros(bins), np.zeros(bins, np.int64)
    for size, doc, start in rest:
        while size:
            best = int(np.argmin(np.where(used <= capacity - size, cost, np.inf)))
            if used[best] > capacity - size:
                best = int(np.argmin(used))
            length = min(size, capacity - int(used[best]))
            placed.append((doc, start, length, sequence + best, int(used[best])))
            used[best] += length
            cost[best] += length + quadratic * length * length / capacity
            size, start = size - length, start + length
    return placed


def pack_documents(docs: DataFrame, max_tokens: int = 1024, end_id: int = 0, tokenizer: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text", remembered_words: int = REMEMBERED_WORDS) -> DataFrame:
    """One row per piece of a document: where it lies and its token ids.

    Every document's ids are followed by ``end_id``, so a null or empty text is that
    one id. Columns: the document's id, ``start`` (ids of the document before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. Each partition is packed where it
    is read, in blocks, so nothing is shuffled; repeated rows are packed as often as
    they occur, and rows with a null id keep it. Other columns are ignored. Fewer
    ``remembered_words`` save memory (see ``tokens``) and cost time, but change no ids.
    """
    spec = tokenizer_spec(docs.sparkSession, tokenizer)
    id_type = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], ID_TYPE).tobytes()
    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(spec, remembered_words)
        first = TaskContext.get().partitionId() << 33
        ids, packed, tokens = [], [], 0

        def block() -> pa.RecordBatch:
            nonlocal first
            lengths = np.array([len(p) // 4 for p in packed], np.int64)
            placed = place_pieces(lengths, max_tokens)
            doc, start, length, sequence, offset = np.array(placed, np.int64).reshape(-1, 5).T
            cut = [packed[d][4 * s:4 * (s + n)] for d, s, n, _, _ in placed]
            out = pa.RecordBatch.from_arrays([
                pa.array([ids[d] for d in doc], id_kind), pa.array(start), pa.array(length), pa.array(cut, pa.binary()),
                pa.array(lengths[doc]), pa.array(sequence + first), pa.array(offset)], names)
            first += int(sequence.max()) + 1
            return out

        for batch in batches:
            id_kind = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc_id)
                packed.append(words.text_ids(text.as_py()) + end)
                tokens += len(packed[-1]) // 4
                if tokens >= BLOCK_TOKENS:
                    yield block()
                    ids, packed, tokens = [], [], 0
        if packed:
            yield block()

    schema = f"`{id_col}` {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pack, schema)


ship_by_value(__name__)
