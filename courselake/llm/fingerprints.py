"""Document fingerprints from closed syncmers, in Spark's own functions only.

A text is cut into short pieces that start anew at every word, and at every character
where no words are told apart. A run of five pieces is an anchor if the smallest of its
pairs of neighbouring pieces comes first or last. That depends on the run alone, so a
passage has the same anchors, equally far apart, wherever it stands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselake.session import materialize

#: Letters of a piece, and of the longest word that is cut into pieces end to end.
PIECE, LONGEST_WORD = 4, 16
#: A letter of a word; naming ASCII first halves the time. Thai, Lao, Burmese, Khmer, Japanese and Chinese are
#: written without spaces and have none.
LETTER = r"[!-~[^\s\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3000-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]]"
#: Places in a word of at most ``LONGEST_WORD`` letters where a piece starts.
IN_WORD = "|".join(rf"(?<=(?<!{LETTER}){LETTER}{{{i}}})(?!{LETTER}{{{LONGEST_WORD - i + 1}}})" for i in range(0, LONGEST_WORD, PIECE))
#: A piece, as the first group. The next is looked for behind it in a word, else one character on.
PIECES = rf"(?=(\S{{1,{PIECE}}}))(?:(?:{IN_WORD}){LETTER}{{1,{PIECE}}}|\S)"
#: Span of ids whose documents are put in order together.
NEIGHBOURS = 500


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def anchors(text: Column) -> Column:
    """The anchors of a text, in order: ``at`` (number of its first piece) and ``hash``.

    Texts of fewer than five pieces have one anchor, the hash of all of it.
    """
    pieces = F.regexp_extract_all(text, F.lit(PIECES), F.lit(1))
    hashes = F.transform(pieces, lambda p: F.xxhash64(p))
    pairs = bind(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1))))

    def chosen(p: Column) -> Column:
        def anchor(first: Column, i: Column) -> Column:
            last = F.get(p, i + 3)
            inner = F.least(F.get(p, i + 1), F.get(p, i + 2))
            edge = (i + 4 < F.size(p)) & (F.least(first, last) <= inner)
            return F.when(edge, F.struct(i.alias("at"), F.xxhash64(first, F.get(p, i + 2), last).alias("hash")))

        return F.filter(F.transform(p, anchor), lambda a: a.isNotNull())

    whole = F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(text).alias("hash")))
    return bind(bind(pairs, chosen), lambda a: F.when(F.size(a) > 0, a).otherwise(whole))


def links(found: Column) -> Column:
    """Each anchor with the one after it and how far apart they are, as distinct hashes of 32 bits."""
    def link(anchor: Column, i: Column) -> Column:
        after = F.get(found, i + 1)
        return F.xxhash64(anchor["hash"], after["hash"], after["at"] - anchor["at"]).bitwiseAND(F.lit(0xFFFFFFFF))

    return F.array_distinct(F.transform(found, link))


def fingerprint(found: Column) -> Column:
    """Links as text, eight hexadecimal digits for each."""
    return F.array_join(F.transform(found, lambda link: F.lpad(F.hex(link), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of links two texts have in common, from 0 to 1.

    So anchors match by hash and by their place relative to each other; where in its
    text a shared passage stands, and how long the texts are, makes no difference.
    """
    return 2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (``id``, ``text``) with ``next``, the text of the following one.

    The last document is followed by the first. Documents are ordered within spans of
    ids; only the first of each span is also sent to the span before.
    """
    spans = docs.withColumn("span", F.floor(F.coalesce("id", F.lit(-(2 ** 62))) / NEIGHBOURS))
    heads = spans.groupBy("span").agg(F.min(F.coalesce("id", F.lit(-(2 ** 62)))).alias("head"))
    # One short row per span: a single task can order them.
    line = Window.orderBy("span")
    follow = materialize(heads.select("head", F.coalesce(F.lag("span").over(line), F.max("span").over(
        Window.partitionBy())).alias("before")), "span-heads")
    order = Window.partitionBy("span").orderBy("id", F.xxhash64("text"))
    first = (spans.withColumn("head", F.coalesce("id", F.lit(-(2 ** 62)))).join(follow, "head")
             .groupBy("before").agg(F.min_by("text", F.xxhash64("text")).alias("beyond")).withColumnRenamed("before", "span"))
    within = spans.withColumn("next", F.lead("text").over(order))
    return within.join(first, "span").withColumn("next", F.coalesce("next", "beyond")).drop("beyond", "span")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy of it, and say how alike they look.

    The copy's last quarter is replaced by as many characters from the start of the next
    document, or all of it. Columns: the id, ``n_chars``, ``edited_sha256``; ``anchors``, with
    their places; ``fingerprint`` and ``edited_fingerprint``, every pair of neighbouring
    anchors in eight digits; ``near_edited`` and ``near_next``, the share of these that two
    fingerprints have in common. Null texts are empty; null ids come first; rows that repeat an id follow
    each other. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    length, quarter = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - quarter), F.substring("next", F.lit(1), quarter))
    rows = with_next(rows).select(
        "id", length.cast("long").alias("n_chars"), anchors(F.col("text")).alias("own"), anchors(F.col("next")).alias("following"),
        bind(edited, lambda e: F.struct(F.sha2(e, 256).alias("sha"), anchors(e).alias("anchors"))).alias("edited"))
    rows = rows.withColumns({"links": links(F.col("own")), "edited_links": links(F.col("edited.anchors")), "next_links": links(F.col("following"))})
    return rows.select(
        F.col("id").alias(id_col), "n_chars", F.col("edited.sha").alias("edited_sha256"),
        F.col("own").alias("anchors"), fingerprint(F.col("links")).alias("fingerprint"),
        fingerprint(F.col("edited_links")).alias("edited_fingerprint"),
        likeness(F.col("links"), F.col("edited_links")).alias("near_edited"),
        likeness(F.col("links"), F.col("next_links")).alias("near_next"))
