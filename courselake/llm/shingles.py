"""Weighted sets of word shingles, hashed in bulk."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from courselake.functions.shipping import ship_by_value
from courselake.llm.contamination import _WORD_BYTES

_RANDOM = np.random.default_rng(20_240_601).integers(1, 2 ** 63, 256, np.uint64) | np.uint64(1)
_BASE, _STEP = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
#: Bytes of text hashed at once; a longer text is taken alone.
CHUNK_BYTES = 1 << 18


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and first byte of every word in ``text``, whose other bytes are spaces.

    A word is a polynomial over its bytes. Sums over all bytes are taken once; the odd
    base has an inverse modulo 2**64, which moves every word to the same place.
    """
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(data != 32))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    powers = np.full(len(data), _BASE, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_RANDOM[data] * powers)])
    inverse = np.full(len(data), pow(_BASE, -1, 2 ** 64), np.uint64)
    inverse[0] = 1
    np.cumprod(inverse, out=inverse)
    return mixed((total[ends] - total[starts]) * inverse[starts]), starts - 1


def shingle_sets(texts: Iterable[bytes | None], size: int = 5) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of every text, ascending, and how often each occurs.

    A shingle is ``size`` words in a row; a text of fewer words is one shingle, and one
    without words has none.
    """
    chunk, held = [], 0
    for text in texts:
        chunk.append((text or b"").translate(_WORD_BYTES))
        held += len(chunk[-1]) + 1
        if held >= CHUNK_BYTES:
            yield from _chunk_sets(chunk, size)
            chunk, held = [], 0
    yield from _chunk_sets(chunk, size)


def _chunk_sets(chunk: list[bytes], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if not chunk:
        return
    words, at = word_hashes(b" ".join(chunk))
    bounds = np.searchsorted(at, np.cumsum([0] + [len(text) + 1 for text in chunk]))
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs = runs * _STEP + words[k:k + len(runs)]
    runs = mixed(runs)
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= size:
            yield np.unique(runs[start:end - size + 1], return_counts=True)
        else:
            whole = np.zeros(min(1, end - start), np.uint64)
            for word in words[start:end]:
                whole = whole * _STEP + word
            yield mixed(whole), np.ones(len(whole), np.int64)


ship_by_value(__name__)
