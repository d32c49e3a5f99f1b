"""Find benchmark passages in training documents by an exact, prefix-filtered join.

An item is compared window by window. A window can only lie in a document that holds
its rarest word, so that word alone is joined; its place in the window then says where
the window would start, the document's length rules out starts that do not fit, and
the words there decide.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.functions.shipping import ship_by_value

#: Windows sent to the tasks at once; larger benchmarks are matched in several blocks.
BLOCK_WINDOWS = 200_000
#: ASCII digits, lower-cased letters and all bytes beyond ASCII; anything else separates words.
_WORD_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else b + 32 if 65 <= b < 91 else 32 for b in range(256))


def text_words(text: bytes | None) -> list[bytes]:
    """The words of UTF-8 ``text``; null has none."""
    return text.translate(_WORD_BYTES).split() if text else []


def item_windows(words: list[bytes], size: int) -> list[tuple[bytes, ...]]:
    """Runs of ``size`` words; a shorter item, unless empty, is one window."""
    return [tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def window_blocks(items: DataFrame, size: int, id_col: str, text_col: str) -> Iterator[dict[tuple[bytes, ...], set[str]]]:
    """The distinct windows of all items and the items that hold them, in bounded blocks."""
    block: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    rows = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col(text_col).cast("binary"))
    for item_id, text in rows.toLocalIterator():
        for window in item_windows(text_words(bytes(text) if text else None), size):
            block[window].add(item_id)
            if len(block) >= BLOCK_WINDOWS:
                yield dict(block)
                block = defaultdict(set)
    if block:
        yield dict(block)


def word_frequencies(docs: DataFrame, text_col: str, words: set[bytes]) -> dict[bytes, int]:
    """In how many documents each of ``words`` occurs, over all documents."""
    wanted = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, int] = defaultdict(int)
        for batch in batches:
            for text in batch.column(0):
                for word in wanted.value.intersection(text_words(text.as_py())):
                    found[word] += 1
        yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})

    counts = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "word binary, n long")
    return {bytes(word): n for word, n in counts.groupBy("word").agg(F.sum("n")).collect()}


def prefix_index(windows: dict[tuple[bytes, ...], set[str]], frequency: dict[bytes, int]) -> dict[bytes, list]:
    """Windows by their rarest word, with that word's first place in the window."""
    index = defaultdict(list)
    for window, items in windows.items():
        rarest = min(window, key=lambda word: (frequency.get(word, 0), word))
        index[rarest].append((window.index(rarest), list(window), sorted(items)))
    return dict(index)


def match_words(words: list[bytes], index: dict[bytes, list]) -> tuple[list[int], list[str]]:
    """Positions of all words inside an occurrence of an indexed window, and those windows' items."""
    hit, found = set(), set()
    if present := index.keys() & set(words):
        for at, word in enumerate(words):
            if word in present:
                for offset, window, items in index[word]:
                    start, end = at - offset, at - offset + len(window)
                    if start >= 0 and end <= len(words) and words[start:end] == window:
                        hit.update(range(start, end))
                        found.update(items)
    return sorted(hit), sorted(found)


def _matcher(docs: DataFrame, index: dict[bytes, list]) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("n_words long, hit array<int>, items array<string>")
    def match(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = text_words(text)
            rows.append((len(words), *match_words(words, shared.value)))
        return pd.DataFrame(rows, columns=["n_words", "hit", "items"])

    return match


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10, text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``overlap``: ``n_words``, ``hit`` and ``items``.

    ``hit`` has the positions of the document's words that lie in an occurrence of a
    benchmark window, ``items`` the sorted ids of the items that hold such a window. A
    null text has no words; an empty benchmark hits nothing; items without an id count
    under the empty id. An ``overlap`` column that ``docs`` already has is replaced.
    """
    text = F.col(text_col).cast("binary")
    parts = []
    for windows in window_blocks(items, window, item_id_col, item_text_col):
        frequency = word_frequencies(docs, text_col, {word for w in windows for word in w})
        parts.append(_matcher(docs, prefix_index(windows, frequency))(text))
    parts = parts or [_matcher(docs, {})(text)]
    if len(parts) == 1:
        return docs.withColumn("overlap", parts[0])
    return docs.withColumn("overlap", F.array(*parts)).withColumn("overlap", F.struct(
        F.col("overlap")[0]["n_words"].alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.col("overlap.hit")))).alias("hit"),
        F.array_sort(F.array_distinct(F.flatten(F.col("overlap.items")))).alias("items")))


ship_by_value(__name__)
