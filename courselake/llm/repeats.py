"""Remove passages that already occurred earlier in the corpus, byte by byte.

Every run of 100 bytes holds an anchor, the 28 bytes in it with the smallest hash, so
equal runs meet at equal anchors. An anchor whose surroundings are the same at an
earlier place lies wholly inside a repeat. Where surroundings differ, as at the ends of
a repeated passage, their bytes are compared: an enhanced suffix array over them gives
the intervals of common prefixes, and those that differ in the byte before them are the
maximal repeats, each with all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courselake.functions.shipping import ship_by_value
from courselake.llm.shingles import _BASE, _RANDOM, mixed
from courselake.session import materialize

#: Bytes of an anchor.
GRAM = 28
#: Places a task compares together at most; where more share a string, they are told apart by longer strings first.
GROUP_PLACES = 4_000
#: Bytes of surroundings a task compares at once.
BLOCK_BYTES = 1 << 19


class Powers:
    """Powers of the hash base and of its inverse, as far as texts so far needed them."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        if len(data) >= len(self.up):
            size = 2 * len(data) + 1
            self.up, self.down = (np.cumprod(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)))
                                  for base in (_BASE, pow(_BASE, -1, 2 ** 64)))
        return np.append(np.uint64(0), np.cumsum(_RANDOM[data] * self.up[:len(data)]))

    def hashes(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the strings from ``start`` to ``end``, the same wherever they stand."""
        return mixed((sums[end] - sums[start]) * self.down[start])


def sliding(pick, x: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        x, size = pick(x[:-size], x[size:]), size * 2
    return pick(x[:len(x) - (width - size)], x[width - size:])


def anchors(data: np.ndarray, powers: Powers, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of all anchors of a text, their hashes, and those of the bytes that any run with them can reach."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none.astype(np.uint64), none.astype(np.uint64)
    sums, width = powers.sums(data), length - GRAM + 1
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * powers.down[:len(sums) - GRAM])
    least = sliding(np.minimum, grams, width)
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(sliding(np.maximum, np.concatenate([edge, least, edge]), width) == grams)
    start, end = np.maximum(at - width + 1, 0), np.minimum(at + length, len(data))
    around = powers.hashes(sums, start, end) + mixed(((at - start) * 4096 + end - at).astype(np.uint64))
    return at, grams[at], mixed(around)


def anchor_table(rows: DataFrame, length: int) -> DataFrame:
    """Anchors of all texts: ``doc``, ``copy``, ``at``, ``gram``, ``around`` and ``known``.

    An anchor whose surroundings came earlier in the same batch is known to be repeated. It
    needs no company, so it gets a hash of its own and spreads evenly.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            batch = pa.Table.from_batches([batch]).sort_by([("doc", "ascending"), ("copy", "ascending")])
            found = [anchors(np.frombuffer(text.as_buffer() or b"", np.uint8), powers, length) for text in batch["text"]]
            if not found:
                continue
            of = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            at, gram, around = (np.concatenate(part) for part in zip(*found, strict=True))
            known = np.ones(len(at), bool)
            known[np.unique(mixed(gram + mixed(around)), return_index=True)[1]] = False
            gram = np.where(known, mixed(gram + mixed((of * 1_000_003 + at).astype(np.uint64))), gram)
            yield pa.RecordBatch.from_arrays([
                pa.array(batch["doc"].to_numpy()[of]), pa.array(batch["copy"].to_numpy()[of]), pa.array(at),
                pa.array(gram.astype(np.int64)), pa.array(around.astype(np.int64)), pa.array(known)],
                ["doc", "copy", "at", "gram", "around", "known"])

    return rows.select("doc", "copy", "text").mapInArrow(find, "doc long, copy int, at long, gram long, around long, known boolean")


def repeat_groups(strings: list[bytes], length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """All maximal repeats of at least ``length`` bytes within and between ``strings``.

    Yields the repeat's length, and the string and place of every occurrence.
    """
    sizes = np.array([len(s) for s in strings])
    base = np.concatenate([[0], np.cumsum(sizes)])
    data = np.frombuffer(b"".join(strings), np.uint8)
    counts = np.maximum(sizes - length + 1, 0)
    of = np.repeat(np.arange(len(strings)), counts)
    if not len(of):
        return
    place = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = base[of] + place
    # Suffixes that share their first bytes with no other can be in no interval.
    powers = Powers()
    sums = powers.sums(data)
    _, group, members = np.unique(powers.hashes(sums, start, start + length), return_inverse=True, return_counts=True)
    # An interval is maximal to the left unless the byte before extends all its members alike.
    before = np.where(place > 0, np.roll(group, 1), -1)
    low, high = np.full(len(members), len(members)), np.full(len(members), -2)
    np.minimum.at(low, group, before)
    np.maximum.at(high, group, before)
    alike = (low == high) & (low >= 0)
    alike[alike] = members[low[alike]] == members[alike]
    kept = np.flatnonzero((members[group] > 1) & ~alike[group])
    if not len(kept):
        return
    reach = int(sizes.max())
    padded = np.concatenate([data, np.zeros(reach, np.uint8)])
    text = np.lib.stride_tricks.sliding_window_view(padded, reach)[start[kept]]
    left = base[of[kept] + 1] - start[kept]
    text[np.arange(reach) >= left[:, None]] = 0
    order = np.argsort(text.view(f"S{reach}").ravel(), kind="stable")
    text, left, kept = text[order], left[order], kept[order]
    differ = text[1:] != text[:-1]
    common = np.where(differ.any(1), differ.argmax(1), reach)
    common = np.minimum(common, np.minimum(left[1:], left[:-1]))
    for depth, first, last in common_prefix_intervals(common.tolist(), length):
        chosen = kept[first:last + 1]
        yield depth, of[chosen], place[chosen]


def common_prefix_intervals(common: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Intervals of a suffix array whose suffixes share ``least`` bytes or more.

    ``common`` has the length that neighbouring suffixes share. One scan with a stack of
    open intervals finds them all; yields that length, the first and the last suffix.
    """
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*common, 0]):
        first = i
        while stack and stack[-1][0] > depth:
            top, first = stack.pop()
            yield top, first, i
        if depth >= least and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def surroundings(texts: DataFrame, open_anchors: DataFrame, length: int) -> DataFrame:
    """The bytes around anchors, with a ``key`` that places with a common run share.

    A run of ``length`` bytes reaches half of what it has besides the anchor beyond one of
    its ends, at least. So each anchor gives two rows, keyed by the anchor with that many
    bytes after it and before it, and holding the runs that include these. The shared
    string starts after ``left`` bytes, and runs have ``free`` bytes besides it.
    """
    half = (length - GRAM) // 2
    wanted = open_anchors.groupBy("doc", "copy").agg(F.collect_list("at").alias("anchors"))
    names = ["doc", "copy", "start", "left", "common", "bytes"]

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, copy, text, anchors in zip(*(batch[name] for name in ("doc", "copy", "text", "anchors")), strict=True):
                doc, copy, text = doc.as_py(), copy.as_py(), text.as_py()
                for at in anchors.as_py():
                    for first, last, start, end in ((at, at + GRAM + half, at - half, at + length),
                                                    (at - half, at + GRAM, at + GRAM - length, at + GRAM + half)):
                        start, end = max(0, start), min(len(text), end)
                        if first >= 0 and last <= len(text) and end - start >= length:
                            rows.append((doc, copy, start, first - start, text[first:last], text[start:end]))
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names)

    taken = texts.join(wanted, ["doc", "copy"]).select("doc", "copy", "text", "anchors").mapInArrow(
        take, "doc long, copy int, start long, left int, common binary, bytes binary")
    return taken.select("doc", "copy", "start", "left", F.lit(length - GRAM - half).alias("free"), "bytes", F.xxhash64("common").alias("key"))


def split_runs(around: DataFrame, length: int) -> DataFrame:
    """Each row of ``surroundings`` as up to two, whose runs share longer strings.

    Half of the runs have ``more`` bytes or more before the shared string, the others enough
    after it. Those bytes join the string, so halving ends at single runs.
    """
    rows = around.withColumns({"more": F.expr("(free + 1) div 2"), "shared": F.lit(length) - F.col("free")})
    rows = rows.withColumns({"need": F.expr("free - more + 1"), "right": F.expr("length(bytes) - left - shared"),
                             "keep": F.expr("least(left, more - 1)")})
    before = F.expr("""IF(left >= more, struct(start, left - more AS left, free - more AS free,
                       substring(bytes, 1, left + shared + least(right, free - more)) AS bytes), NULL)""")
    after = F.expr("""IF(right >= need, struct(start + left - keep AS start, keep AS left, more - 1 AS free,
                      substring(bytes, left - keep + 1) AS bytes), NULL)""")
    halves = rows.select("doc", "copy", "key", F.posexplode(F.array(before, after)).alias("side", "half")).where(F.length("half.bytes") >= length)
    common = F.expr(f"substring(half.bytes, half.left + 1, {length} - half.free)")
    return halves.select("doc", "copy", "half.*", F.xxhash64("key", "side", common).alias("key"))


def edge_repeats(texts: DataFrame, open_anchors: DataFrame, length: int) -> DataFrame:
    """Repeated spans around anchors whose surroundings differ from place to place.

    Of places with equal bytes, all but the first are repeats as a whole. Those first ones
    are compared within a task. Where too many share a string, as at the ends of a passage
    that very many texts have, they meet again by longer strings.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if held >= BLOCK_BYTES and row[0] != rows[-1][0]:
                    yield later_spans(rows, length)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[4])
        if rows:
            yield later_spans(rows, length)

    equal = Window.partitionBy("key", "whole")
    around, spans = surroundings(texts, open_anchors, length), []
    while True:
        place = F.struct("doc", "copy", "start")
        around = around.withColumn("whole", F.xxhash64("bytes")).withColumns({
            "first": F.row_number().over(equal.orderBy("doc", "copy", "start")) == 1, "moved": place != F.min(place).over(equal)})
        # Text that repeats itself gives the same place again and again.
        around = around.where("first or moved").drop("moved")
        around = around.withColumn("places", F.count_if("first").over(Window.partitionBy("key"))).where("places > 1 or not first")
        around = materialize(around.withColumns({"end": F.col("start") + F.length("bytes"), "bytes": F.when(F.col("first"), F.col("bytes"))}), "surroundings")
        spans.append(around.where("not first").select("doc", "copy", "start", "end"))
        few = around.where(F.col("first") & (F.col("places") <= GROUP_PLACES)).select("key", "doc", "copy", "start", "bytes")
        spans.append(few.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "doc long, copy int, start long, end long"))
        crowded = around.where(F.col("first") & (F.col("places") > GROUP_PLACES))
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, spans)
        around = split_runs(crowded, length)


def later_spans(rows: list[tuple], length: int) -> pa.RecordBatch:
    """Every occurrence of a repeat but the earliest, as a span of its document.

    Of several repeats that start at one place, the longest counts.
    """
    rows.sort(key=lambda r: r[1:4])
    doc, copy, start = (np.array(part, np.int64) for part in list(zip(*rows, strict=True))[1:4])
    strings = [r[4] for r in rows]
    text = np.cumsum(np.append(0, (np.diff(doc) != 0) | (np.diff(copy) != 0)))
    longest = np.zeros((len(rows), max(map(len, strings))), np.int16)
    for depth, of, place in repeat_groups(strings, length):
        order = (text[of] << 40) + start[of] + place
        later = order != order.min()
        of, place = of[later], place[later]
        longest[of, place] = np.maximum(longest[of, place], depth)
    of, place = np.nonzero(longest)
    # A span inside the one that starts a byte earlier adds nothing.
    end = place + longest[of, place]
    new = np.append(True, (np.diff(of) != 0) | (np.diff(place) != 1) | (np.diff(end) > 0)) if len(of) else np.zeros(0, bool)
    of, place, end = of[new], place[new], end[new]
    return pa.RecordBatch.from_arrays([pa.array(doc[of]), pa.array(copy[of].astype(np.int32)), pa.array(start[of] + place),
                                       pa.array(start[of] + end)], ["doc", "copy", "start", "end"])


def numbered(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with ``_doc``, ``_copy`` and ``_text`` bytes, where ``_copy`` tells different texts of one id apart.

    It is 0 for ids that occur once, and counts from 1 for others.
    """
    least = F.lit(-(2 ** 63)).cast("long")
    rows = docs.withColumns({"_doc": F.coalesce(F.col(id_col).cast("long"), least),
                             "_text": F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))})
    several = materialize(rows.groupBy("_doc").count().where("count > 1").select("_doc"), "repeated-ids")
    texts = rows.join(several, "_doc", "left_semi").select("_doc", F.xxhash64("_text").alias("_hash")).distinct()
    number = F.row_number().over(Window.partitionBy("_doc").orderBy("_hash"))
    copies = materialize(texts.withColumn("_copy", number), "copies")
    return rows.withColumn("_hash", F.xxhash64("_text")).join(copies, ["_doc", "_hash"], "left").withColumn(
        "_copy", F.coalesce("_copy", F.lit(0))).drop("_hash")


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text",
                   whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``spans`` (start and end of every removed run of bytes) and ``kept`` (the bytes left).

    A byte goes if a string of ``length`` bytes over it also starts earlier: in a document
    with a smaller id, or before it in the same one. Repeats are judged on the texts as
    given. With ``whole_characters`` a UTF-8 character cut in two is not kept in part. Null
    texts are empty; null ids come first. Rows that share id and text count as one document
    and get equal results; different texts of one id are ordered by a hash. Columns named
    ``spans`` and ``kept`` are replaced, all others stay; names that start with ``_`` are for
    this function's own use.
    """
    rows = numbered(docs.drop("spans", "kept"), id_col, text_col)
    texts = rows.select(F.col("_doc").alias("doc"), F.col("_copy").alias("copy"), F.col("_text").alias("text"))
    # A row that repeats id and text is no earlier place; only ids that occur again need a shuffle to tell.
    texts = texts.where("copy = 0").unionByName(texts.where("copy > 0").dropDuplicates(["doc", "copy"]))
    in_order = Window.partitionBy("gram", "around").orderBy("doc", "copy", "at")
    together = Window.partitionBy("gram")
    found = anchor_table(texts, length).withColumns({
        "later": F.col("known") | (F.row_number().over(in_order) > 1),
        "mixed": F.min("around").over(together) != F.max("around").over(together)})
    found = materialize(found.where("later or mixed").select("doc", "copy", "at", "later"), "anchors")
    inside = found.where("later").select("doc", "copy", F.greatest(F.col("at") - (length - GRAM), F.lit(0)).alias("start"),
                                         (F.col("at") + length).alias("end"))
    edges = edge_repeats(texts, found.where("not later"), length)
    spans = inside.unionByName(edges).groupBy("doc", "copy").agg(F.collect_set(F.struct("start", "end")).alias("_found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, found in zip(batch.column("_text"), batch.column("_found"), strict=True):
                text, merged = text.as_py(), []
                for start, end in sorted((s["start"], min(s["end"], len(text))) for s in found.as_py() or ()):
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": start, "end": end})
                bounds = [0, *(edge for s in merged for edge in (s["start"], s["end"])), len(text)]
                parts = [text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)]
                if whole_characters and merged:
                    parts = [part.decode(errors="ignore").encode() for part in parts]
                kept.append(b"".join(parts))
                spans.append(merged)
            rest = [i for i, name in enumerate(batch.schema.names) if name not in ("_text", "_found")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in rest), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], [*(batch.schema.names[i] for i in rest), "spans", "kept"])

    joined = rows.join(spans.withColumnsRenamed({"doc": "_doc", "copy": "_copy"}), ["_doc", "_copy"], "left").drop("_doc", "_copy")
    added = StructType.fromDDL("spans array<struct<start:long,end:long>>, kept binary")
    return joined.mapInArrow(cut, StructType([*joined.drop("_text", "_found").schema, *added]))


ship_by_value(__name__)
