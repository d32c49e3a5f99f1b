"""Token ids of whole texts, with a memory of the ids of words already seen."""

from __future__ import annotations

import os
import re
from pathlib import Path

import numpy as np
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from courselake.functions.shipping import ship_by_value

DEFAULT_FILE = "byte_bpe_50k.json"
#: Words whose ids one Python worker remembers unless told otherwise, about 200 bytes each.
REMEMBERED_WORDS = 1_000_000
ID_TYPE = np.dtype("<u4")
#: How byte-level vocabularies write the byte of a space.
SPACE_BYTE = "\u0120"

#: A space inside a longer run of white space; such runs must stay in one piece.
_SPACE_IN_RUN = re.compile(r"\s \s")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_spec(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer's file (about 2 MB), read once and sent to every executor.

    Without ``path`` it is the 50k byte-level vocabulary in the folder TOKENIZER_DIR names.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


class WordIds(dict):
    """Ids, as packed bytes, of each word with the space before it."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.most = REMEMBERED_WORDS
        vocabulary = tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token[:1] in (" ", SPACE_BYTE)]] = True
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str if tokenizer.pre_tokenizer else lambda text: [text]
        self.ends = {end: self.encode(end) for end in ".,;:!?" if len(pieces(" a" + end)) == 2}

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE).tobytes()

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words without white space at their ends or spaces, in one call.

        Each word begins with the only one of its tokens that has a space.
        """
        joined = self.tokenizer.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)[0]
        ids = np.array(joined.ids, ID_TYPE)
        starts = np.flatnonzero(self.after_space[ids])
        if len(starts) != len(words):
            return {word: self.encode(" " + word) for word in words}
        packed, cuts = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
        return {word: packed[a:b] for word, a, b in zip(words, cuts, cuts[1:])}

    def learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words that are not remembered yet."""
        # A mark after a letter is a piece of its own, so the word may be known without it.
        marked = [word for word in words if word[-1:] in self.ends and word[-2:-1].isalpha()]
        new = words.difference(marked).union(stem for word in marked if (stem := word[:-1]) not in self)
        # White space would join that of the next word.
        alone = {word for word in new if not word or " " in word or word[0].isspace() or word[-1].isspace()}
        found = {word: self.encode(" " + word) for word in alone}
        if together := list(new - alone):
            found |= self.encode_words(together)
        for word in marked:
            stem = word[:-1]
            found[word] = (found[stem] if stem in found else self[stem]) + self.ends[word[-1]]
        if len(self) + len(found) > self.most:
            self.clear()
        self.update((word, ids) for word, ids in found.items() if len(word) <= 64)
        return found

    def text_ids(self, text: str | None) -> bytes:
        """All ids of ``text`` as little-endian unsigned 32-bit integers; null is empty.

        A byte-level vocabulary attaches a single space to the word after it and never
        merges across that place, so the pieces between single spaces encode alone.
        """
        if not text:
            return b""
        first, *words = _SINGLE_SPACE.split(text) if _SPACE_IN_RUN.search(text) else text.split(" ")
        ids = list(map(self.get, words))
        if None in ids:
            found = self.learn({word for word, known in zip(words, ids) if known is None})
            ids = [found[word] if known is None else known for word, known in zip(words, ids)]
        return self.encode(first) + b"".join(ids)


def word_ids(spec: Broadcast, remembered: int = REMEMBERED_WORDS) -> WordIds:
    """This worker's tokenizer, kept between tasks; it remembers the ids of so many words.

    Task functions arrive with fresh globals, so the object hangs on the imported
    tokenizer module, which lives as long as the worker.
    """
    kept = vars(tokenizers).setdefault("_courselake_words", {})
    key = hash(spec.value)
    if key not in kept:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = tokenizers.Tokenizer.from_str(spec.value)
        kept.clear()
        kept[key] = WordIds(tokenizer)
    kept[key].most = remembered
    return kept[key]


ship_by_value(__name__)
