"""Rank documents for search texts from postings read in order of their impact.

A document's score for an item is a sum over their common terms. Every task holds the
postings of its documents by term, strongest first, and reads them from the top. What it
has read gives each document a lower bound, and how far it has read gives an upper one.
It stops once no document outside the best can still reach them and their own scores are
settled. The best of all tasks are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselake.functions.shipping import ship_by_value
from courselake.llm.contamination import _WORD_BYTES
from courselake.llm.shingles import CHUNK_BYTES, word_hashes
from courselake.session import materialize

#: Terms of search texts sent to the tasks at once; more texts are ranked in several blocks.
BLOCK_TERMS = 2_000_000
#: Postings a task holds at once, about 60 bytes each while they are sorted.
HELD_POSTINGS = 2_000_000
SCALE, LEAST_LENGTH = 1_000_000_000, 50


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Terms of many texts at once: the first text's place, the bounds of each text's terms, their hashes."""
    first, chunk, held = 0, [], 0
    for i, text in enumerate(texts):
        chunk.append((text.as_py() or b"").translate(_WORD_BYTES))
        held += len(chunk[-1]) + 1
        if held >= CHUNK_BYTES or i + 1 == len(texts):
            hashes, at = word_hashes(b" ".join(chunk))
            yield first, np.searchsorted(at, np.cumsum([0] + [len(t) + 1 for t in chunk])), hashes.view(np.int64)
            first, chunk, held = i + 1, [], 0


def item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The distinct terms of every search text, as ``item`` and ``term``; rows of one id are one text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, bounds, hashes in text_chunks(batch.column(1)):
                of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(first + of)), pa.array(hashes)], ["item", "term"])

    rows = items.select(F.col(id_col).alias("item"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["item"].dataType.simpleString()
    return rows.mapInArrow(find, f"item {kind}, term long").distinct()


def document_postings(docs: DataFrame, terms: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Every document with terms: ``doc``, its number of terms ``n``, and which of ``terms`` it has how often."""
    wanted = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = wanted.value
        for batch in batches:
            for first, bounds, hashes in text_chunks(batch.column(1)):
                sizes = np.diff(bounds)
                place = np.searchsorted(terms, hashes)
                known = np.flatnonzero(terms[np.minimum(place, len(terms) - 1)] == hashes)
                of = np.repeat(np.arange(len(sizes)), sizes)[known]
                pairs, times = np.unique(of * len(terms) + place[known], return_counts=True)
                of, place = np.divmod(pairs, len(terms))
                some = np.flatnonzero(sizes)
                edges = pa.array(np.append(np.searchsorted(of, some), len(of)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first).take(pa.array(some)), pa.array(sizes[some]),
                     pa.ListArray.from_arrays(edges, pa.array(place, pa.int32())),
                     pa.ListArray.from_arrays(edges, pa.array(times, pa.int32()))], ["doc", "n", "terms", "times"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(count, "doc long, n long, terms array<int>, times array<int>")


class Postings:
    """Postings of some documents by term, strongest first."""

    def __init__(self, docs: np.ndarray, lengths: np.ndarray, of: np.ndarray, terms: np.ndarray, times: np.ndarray):
        """``lengths`` are relative to the mean; posting i says that document ``of[i]`` has a term that often."""
        self.docs = docs
        impact = (SCALE * times) // (1000 * times + 20 * lengths[of])
        order = np.lexsort((-impact, terms))
        self.of, self.falling, self.terms = of[order].astype(np.int32), -impact[order], terms[order]
        #: No posting of a document is weaker than that of a term it has once.
        self.least = SCALE // (1000 + 20 * lengths)
        depths = np.sort(impact)[::-1][[len(impact) * k // 64 for k in (1, 2, 4, 8, 16, 32, 48)]] if len(impact) else []
        self.depths = [*sorted({int(d) for d in depths}, reverse=True), 0]

    def best(self, terms: np.ndarray, weights: np.ndarray, count: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that can be among the best ``count``, given that many with ``floor`` or more."""
        first, last = np.searchsorted(self.terms, terms), np.searchsorted(self.terms, terms, "right")
        score, met = np.zeros(len(self.docs), np.int64), np.zeros(len(self.docs), np.int64)
        able = np.ones(len(self.docs), bool)
        for depth in self.depths:
            upto = np.array([a + self.falling[a:b].searchsorted(-depth, "right") for a, b in zip(first, last, strict=True)])
            of, falling = (np.concatenate([part[a:b] for a, b in zip(first, upto, strict=True)]) for part in (self.of, self.falling))
            weight = np.repeat(weights, upto - first)
            first, use = upto, able[of]
            of, weight = of[use], weight[use]
            np.subtract.at(score, of, weight * falling[use])
            np.add.at(met, of, weight)
            # Terms not met yet add less than the weight they have left, at this depth, unless
            # even a single occurrence would have been read by now.
            left = np.where(self.least < depth, (int(weights.sum()) - met) * depth, 0)
            if len(score) > count:
                floor = max(floor, int(np.partition(score, -count)[-count]))
            able &= score + left >= max(floor, 1)
            if not (left[able] > 0).any():
                break
        chosen = np.flatnonzero(able)
        return self.docs[chosen], score[chosen]


def strongest(docs: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((docs, -scores))[:count]
    return docs[order], scores[order]


def rank_block(docs: DataFrame, wanted: pa.Table, count: int, id_col: str, text_col: str) -> DataFrame:
    """The best documents of every task for each ``item`` of ``wanted``, with their ``score``."""
    spark = docs.sparkSession
    names = wanted["item"].combine_chunks().dictionary_encode("encode")
    order = np.argsort(names.indices.to_numpy(), kind="stable")
    items = np.searchsorted(names.indices.to_numpy()[order], np.arange(len(names.dictionary) + 1))
    terms, term_of = np.unique(wanted["term"].to_numpy()[order], return_inverse=True)
    postings = materialize(document_postings(docs, terms, id_col, text_col), "postings")
    total, words = postings.agg(F.count("*"), F.sum("n")).first()
    holders = np.zeros(len(terms), np.int64)
    counts = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holders[counts["term"].to_numpy()] = counts["count"].to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    shared = spark.sparkContext.broadcast((items, term_of, weight))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, term_of, weight = shared.value
        none = np.zeros(0, np.int64)
        found = [(none, none)] * (len(items) - 1)
        for held in blocks(batches):
            n = held["n"].to_numpy()
            sizes, back = np.unique(n, return_inverse=True)
            lengths = np.array([LEAST_LENGTH + LEAST_LENGTH * int(size) * total // words for size in sizes], np.int64)[back]
            lists = held["terms"].combine_chunks()
            of = np.repeat(np.arange(len(n)), lists.value_lengths().to_numpy())
            block = Postings(held["doc"].fill_null(-1 << 63).to_numpy(), lengths, of, lists.flatten().to_numpy(),
                             held["times"].combine_chunks().flatten().to_numpy().astype(np.int64))
            for i, (old_docs, old_scores) in enumerate(found):
                mine = term_of[items[i]:items[i + 1]]
                floor = int(old_scores[-1]) if len(old_scores) == count else 0
                docs, scores = block.best(mine, weight[mine], count, floor)
                found[i] = strongest(np.append(old_docs, docs), np.append(old_scores, scores), count)
        place = np.repeat(np.arange(len(found)), [len(docs) for docs, _ in found])
        docs, scores = (np.concatenate(part) for part in zip(*found, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(docs), pa.array(scores)], ["place", "doc", "score"])

    places = spark.createDataFrame(pa.table({"place": np.arange(len(names.dictionary)), "item": names.dictionary}))
    return postings.mapInArrow(rank, "place long, doc long, score long").join(places, "place").select("item", "doc", "score")


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together until they have ``HELD_POSTINGS``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows + len(batch.column(2).flatten())
        if size >= HELD_POSTINGS:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``count`` documents with the highest score above 0 for every item: its id, ``rank``, the document's id and ``score``.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII, with A to Z
    lower-cased. Rare terms weigh more, and so do those that make up much of a document.
    Equal scores are ranked by id; documents without an id come first among them. Every
    row of ``docs`` is a document. Null texts have no terms, and items without terms no
    result. Item rows that share an id (null ones too) are one item.
    """
    terms = materialize(item_terms(items, item_id_col, item_text_col), "item-terms")
    # The terms of a part come to the driver and every task; hashing keeps them near BLOCK_TERMS.
    parts = math.ceil(terms.count() / BLOCK_TERMS) or 1
    found = []
    for part in range(parts):
        wanted = terms.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).toArrow()
        if wanted.num_rows:
            found.append(rank_block(docs, wanted, count, id_col, text_col))
    none = terms.limit(0).select("item", F.lit(0).cast("long").alias("doc"), F.lit(0).cast("long").alias("score"))
    found = reduce(DataFrame.unionByName, found, none)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select(F.col("item").alias(item_id_col), "rank",
                         F.when(F.col("doc") != -(2 ** 63), F.col("doc")).alias(id_col), "score")


ship_by_value(__name__)
