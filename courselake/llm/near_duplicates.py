"""Classes of near-duplicate documents by consistent weighted sampling.

Texts are weighted sets of five-word shingles. The weight rises with how often a
shingle occurs and is lower for shingles found in many documents. Samples are drawn so that
two texts share one with a probability equal to their weighted Jaccard similarity.
Texts that share a band of samples become candidates, and the similarity itself, over
their whole texts, decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselake.functions.shipping import ship_by_value
from courselake.llm.shingles import mixed, shingle_sets
from courselake.operators.components import component_labels
from courselake.session import materialize

BANDS, ROWS = 12, 4
#: Document frequencies are counted by hashed shingle in a table of this size, whatever the corpus.
FREQUENCY_SLOTS = 1 << 18
#: Damps TF-IDF weights. A low power keeps apart texts that only share one line repeated many
#: times, and keeps together groups of many copies, whose shingles are frequent for that reason.
WEIGHT_POWER = 0.05
#: Texts of a bucket that all others in it are compared with, those with most company first.
PIVOTS = 8
#: Texts of each side that are compared in one go where larger buckets are searched for open links.
BLOCK = 256
#: Share of common samples below which a pair is no candidate, over four standard errors under 0.8.
LEAST_AGREEMENT = 0.55
#: Bits of the filter that spares unwanted texts the shuffle: 8 MB, whatever the corpus.
FILTER_BITS = 1 << 26
_POOL = 1 << 13


def frequency_weights(docs: DataFrame) -> np.ndarray:
    """The rarity weight of every frequency slot, from all documents (column ``text``, binary)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, texts = np.zeros(FREQUENCY_SLOTS, np.int64), 0
        for batch in batches:
            texts += batch.num_rows
            for shingles, _ in shingle_sets(text.as_py() for text in batch.column(0)):
                slots[(shingles % np.uint64(FREQUENCY_SLOTS)).astype(np.int64)] += 1
        used = np.flatnonzero(slots)
        yield pa.RecordBatch.from_pydict({"slot": np.append(used, -1), "n": np.append(slots[used], texts)})

    counted = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    totals = dict(zip(counted["slot"], counted["n"], strict=True))
    texts = totals.pop(-1, 0) or 1
    frequency = np.ones(FREQUENCY_SLOTS)
    frequency[list(totals)] = list(totals.values())
    return (1 + np.log(np.maximum(1, texts / frequency))) ** WEIGHT_POWER


def set_weights(shingles: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return (1 + np.log(counts)) ** WEIGHT_POWER * rarity[(shingles % np.uint64(FREQUENCY_SLOTS)).astype(np.int64)]


class ConsistentSampler:
    """Draws samples from weighted sets.

    Each shingle needs three random numbers per sample that depend on nothing but the
    shingle. They come from fixed pools, each addressed by other bits of its hash.
    """

    def __init__(self, samples: int = BANDS * ROWS, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.step = rng.gamma(2, 1, (_POOL, samples)).astype(np.float32)
        self.shift = rng.random((_POOL, samples), np.float32)
        self.cost = np.log(rng.gamma(2, 1, (_POOL, samples))).astype(np.float32)

    def draw(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One hash per sample, equal in two sets exactly if they drew the same shingle at the same level."""
        best = np.full(self.step.shape[1], np.inf, np.float32)
        drawn = np.zeros(self.step.shape[1], np.uint64)
        columns = np.arange(len(best))
        for at in range(0, len(shingles), _POOL):
            part = shingles[at:at + _POOL]
            a, b, c = (((part >> np.uint64(shift)) % np.uint64(_POOL)).astype(np.int64) for shift in (0, 17, 34))
            step, shift = self.step[a], self.shift[b]
            level = np.floor(np.log(weights[at:at + _POOL]).astype(np.float32)[:, None] / step + shift)
            cost = self.cost[c] - step * (level - shift) - step
            least = np.argmin(cost, 0)
            found = cost[least, columns]
            better = found < best
            hashes = mixed(part[least] + mixed(level[least, columns].astype(np.int64).astype(np.uint64)))
            best, drawn = np.where(better, found, best), np.where(better, hashes, drawn)
        return drawn


def signatures(docs: DataFrame, rarity: Broadcast) -> DataFrame:
    """``samples`` (16 bits of each) and ``bands`` of every text; texts without words have no bands."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = ConsistentSampler()
        for batch in batches:
            samples, bands = [], []
            for shingles, counts in shingle_sets(text.as_py() for text in batch.column(2)):
                drawn = sampler.draw(shingles, set_weights(shingles, counts, rarity.value)) if len(shingles) else None
                samples.append(b"" if drawn is None else drawn.astype("<u2").tobytes())
                if drawn is None:
                    bands.append([])
                    continue
                key = np.arange(BANDS, dtype=np.uint64)
                for row in drawn.reshape(BANDS, ROWS).T:
                    key = mixed(key * np.uint64(31) + row)
                bands.append(key.astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(samples, pa.binary()),
                                              pa.array(bands, pa.list_(pa.int64()))], ["id", "node", "samples", "bands"])

    return docs.select("id", "node", "text").mapInArrow(sign, "id long, node binary, samples binary, bands array<long>")


def bucket_members(nodes: DataFrame) -> DataFrame:
    """Every text (``node``) in every bucket (``key``) of two texts or more.

    ``count`` is the size of the bucket, ``company`` the size of all buckets of the text.
    """
    members = nodes.select("node", F.explode("bands").alias("key"))
    shared = members.groupBy("key").count().where("count > 1")
    members = members.join(shared, "key")
    company = members.groupBy("node").agg(F.sum("count").alias("company"))
    return materialize(members.join(company, "node").select("key", "node", "count", "company"), "buckets")


def candidate_pairs(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs ``v``, ``u`` of distinct texts that share a band and enough samples.

    In a bucket of up to nine texts every pair is seen. In a larger one, all are paired
    with the eight texts that share most buckets: the least changed copies of a group,
    to which the others are closest. ``open_links`` finds what this leaves open.
    """
    by_company = Window.partitionBy("key").orderBy(F.desc("company"), "node")
    pivots = members.withColumn("place", F.row_number().over(by_company)).where(F.col("place") <= PIVOTS)
    pairs = members.select("key", F.col("node").alias("v")).join(pivots.select("key", F.col("node").alias("u")), "key")
    pairs = pairs.where("u != v").select(F.greatest("v", "u").alias("v"), F.least("v", "u").alias("u")).distinct()

    @F.pandas_udf("double")
    def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=float)
        x, y = (np.frombuffer(b"".join(s), "<u2").reshape(len(s), -1) for s in (a, b))
        return pd.Series((x == y).mean(1))

    samples = nodes.select(F.col("node").alias("v"), F.col("samples").alias("sv"))
    pairs = pairs.join(samples, "v").join(samples.toDF("u", "su"), "u")
    return pairs.where(agreement("sv", "su") >= LEAST_AGREEMENT).select("v", "u")


def open_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of larger buckets that hold more than one class so far.

    ``labels`` has the class (``label``) of every text ``node`` with links. ``main`` is the
    largest class of the bucket; ``blocks`` and ``other_blocks`` say into how many blocks the
    whole bucket and the texts outside that class are dealt.
    """
    large = members.where(F.col("count") > PIVOTS + 1).select("key", "node").join(labels, "node", "left")
    large = large.withColumn("label", F.coalesce("label", "node"))
    classes = large.groupBy("key", "label").count().groupBy("key").agg(
        F.max(F.struct("count", "label")).alias("main"), F.sum("count").alias("size"))
    classes = classes.where(F.col("size") > F.col("main.count")).select(
        "key", F.col("main.label").alias("main"), F.ceil(F.col("size") / BLOCK).alias("blocks"),
        F.ceil((F.col("size") - F.col("main.count")) / BLOCK).alias("other_blocks"))
    return materialize(large.join(classes, "key"), "open")


def open_links(found: DataFrame, rarity: Broadcast, threshold: float) -> DataFrame:
    """Links ``v``, ``u`` that join classes within the buckets of ``open_members``.

    ``found`` also has the ``samples`` and ``text`` of each text. Texts outside the largest
    class are compared with the whole bucket, one block of each side in a task. Within a
    class no further link matters, so a task returns at most one link per class it joins.
    """
    row, place = ["node", "label", "samples", "text"], F.xxhash64("node")
    whole = found.select("key", F.pmod(place, "blocks").alias("block"), F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)).alias("other"),
                         F.lit(False).alias("outside"), *row)
    others = found.where("label != main").select("key", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                                                 F.pmod(place, "other_blocks").alias("other"), F.lit(True).alias("outside"), *row)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("outside", ascending=False, ignore_index=True)
        samples = np.frombuffer(b"".join(rows["samples"]), "<u2").reshape(len(rows), -1)
        classes, outside = pd.factorize(rows["label"])[0], int(rows["outside"].sum())
        common = np.zeros((outside, len(rows) - outside), np.int16)
        for column in samples.T:
            common += column[:outside, None] == column[None, outside:]
        apart = classes[:outside, None] != classes[None, outside:]
        i, j = np.nonzero((common >= LEAST_AGREEMENT * samples.shape[1]) & apart)
        order = np.argsort(-common[i, j], kind="stable")
        i, j = i[order], j[order] + outside
        used = np.union1d(i, j)
        sets = {k: (x, set_weights(x, n, rarity.value)) for k, (x, n) in zip(used, shingle_sets(list(rows["text"][used])), strict=True)}
        joined, links = {}, []
        for a, b in zip(i, j, strict=True):
            one, two = classes[a], classes[b]
            while one in joined:
                one = joined[one]
            while two in joined:
                two = joined[two]
            if one != two and weighted_jaccard(*sets[a], *sets[b]) >= threshold:
                joined[one] = two
                links.append((rows["node"][a], rows["node"][b]))
        return pd.DataFrame(links, columns=["v", "u"], dtype=object)

    return whole.unionByName(others).groupBy("key", "block", "other").applyInPandas(compare, "v binary, u binary")


def weighted_jaccard(x: np.ndarray, wx: np.ndarray, y: np.ndarray, wy: np.ndarray) -> float:
    """Similarity of two sets of distinct shingles with their weights."""
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    common = np.minimum(wx[i], wy[j]).sum()
    return common / (wx.sum() + wy.sum() - common)


def mark_wanted(rows: DataFrame, wanted: DataFrame, node_col: str = "node") -> DataFrame:
    """``rows`` with ``_marked``: false only where the node is not in ``wanted`` (column ``node``).

    Hashes of the wanted nodes are marked in a bitmap of fixed size, small enough to broadcast.
    The fuller it is, the more other rows are marked too, so an exact join of those must follow.
    """
    def place(node: str) -> tuple[Column, Column]:
        slot = F.pmod(F.xxhash64(node), F.lit(FILTER_BITS))
        return F.shiftright(slot, 15), slot.bitwiseAND(F.lit((1 << 15) - 1))

    part, bit = place("node")
    marks = wanted.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_marks"))
    part, bit = place(node_col)
    byte = F.conv(F.hex(F.substring("_marks", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10)
    marked = F.getbit(byte.cast("int"), bit.bitwiseAND(F.lit(7)).cast("int")) == 1
    joined = rows.join(F.broadcast(marks), part == F.col("_part"), "left")
    return joined.withColumn("_marked", F.coalesce(marked, F.lit(False))).drop("_part", "_marks")


def similar_pairs(pairs: DataFrame, texts: DataFrame, rarity: Broadcast, threshold: float) -> DataFrame:
    """Those of ``pairs`` whose weighted Jaccard similarity is ``threshold`` or more."""
    @F.pandas_udf("double")
    def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
        found = []
        for (x, nx), (y, ny) in zip(shingle_sets(list(a)), shingle_sets(list(b)), strict=True):
            found.append(weighted_jaccard(x, set_weights(x, nx, rarity.value), y, set_weights(y, ny, rarity.value)))
        return pd.Series(found, dtype=float)

    both = pairs.join(texts.toDF("v", "tv"), "v").join(texts.toDF("u", "tu"), "u")
    return both.where(similarity("tv", "tu") >= threshold).select("v", "u")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of every document: ``id``, ``node`` (of its text), ``class``, ``class_id`` and ``class_size``.

    Documents are in one class if a chain of texts, each at least ``threshold`` similar to
    the next, joins them; equal texts always are. ``class_id`` is the smallest id in it, and
    null if it has none. Null texts count as empty. Texts without words are only alike if
    equal. Every input row gives one row; columns besides id and text are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.unhex(F.md5(text)).alias("node"), text.alias("text"))
    rarity = docs.sparkSession.sparkContext.broadcast(frequency_weights(rows))
    signed = materialize(signatures(rows, rarity), "signatures")
    nodes = materialize(signed.groupBy("node").agg(F.min("id").alias("id"), F.first("samples").alias("samples"),
                                                   F.first("bands").alias("bands")).where(F.size("bands") > 0), "texts")

    def texts_of(wanted: DataFrame) -> DataFrame:
        wanted = materialize(nodes.select("node", "id").join(wanted.distinct(), "node"), "wanted")
        likely = mark_wanted(rows, wanted).where("_marked")
        # Spark would move a semi-join below the filter, and so shuffle all texts.
        return likely.join(wanted, (likely.node == wanted.node) & likely.id.eqNullSafe(wanted.id)).select(likely.node, "text")

    members = bucket_members(nodes)
    pairs = materialize(candidate_pairs(nodes, members), "pairs")
    links = similar_pairs(pairs, texts_of(pairs.select(F.col("v").alias("node")).union(pairs.select("u"))), rarity, threshold)
    labels = component_labels(links).toDF("node", "label")
    found = open_members(members, labels)
    found = found.join(nodes.select("node", "samples"), "node").join(texts_of(found.select("node")), "node")
    left_open = materialize(open_links(found, rarity, threshold), "open-links")
    if not left_open.isEmpty():
        labels = component_labels(labels.toDF("v", "u").unionByName(left_open)).toDF("node", "label")
    classed = signed.select("id", "node").join(labels, "node", "left").select("id", "node", F.coalesce("label", "node").alias("class"))
    return classed.join(classed.groupBy("class").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size")), "class")


def keep_one_per_class(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of every near-duplicate class, that with the smallest id."""
    classes = materialize(near_duplicates(docs, threshold, id_col, text_col), "classes")
    kept = classes.groupBy("class").agg(F.min(F.struct("id", "node")).alias("kept")).select(
        F.col("kept.id").alias("_kept_id"), F.col("kept.node").alias("_kept_node"))
    node = F.unhex(F.md5(F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))))
    marked = mark_wanted(docs.withColumn("_node", node), classes.where("class_size > 1").select("node"), "_node")
    # Texts alone in their class stay where they are; only the others are shuffled.
    one = marked.where("_marked").join(
        kept, (F.col("_node") == F.col("_kept_node")) & F.col(id_col).cast("long").eqNullSafe(F.col("_kept_id"))).dropDuplicates(["_node"])
    return marked.where("not _marked").select(*docs.columns).union(one.select(*docs.columns))


ship_by_value(__name__)
