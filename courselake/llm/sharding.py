"""Stable placement of rows on shards through a lookup table filled by permutations."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots per shard; shard sizes then differ by about one in this many.
SLOTS_PER_SHARD = 100


def next_prime(n: int) -> int:
    """The smallest prime not below ``n``."""
    n = max(n, 2)
    while any(n % d == 0 for d in range(2, int(n ** 0.5) + 1)):
        n += 1
    return n


def slot_table(shards: list[str], size: int | None = None) -> list[str]:
    """The shard that owns each slot.

    Every shard ranks all slots by a permutation derived from its name, and the shards
    take turns claiming their best free slot. Adding or removing a shard therefore moves
    few slots besides its own. ``size`` must be prime, which makes every step a
    permutation; by default it follows the number of shards.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards need distinct names, at least one")
    size = size or next_prime(SLOTS_PER_SHARD * len(shards))
    if next_prime(size) != size or size < len(shards):
        raise ValueError("the table's size must be a prime, no smaller than the number of shards")
    steps = []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        steps.append((int.from_bytes(digest[:8]) % size, int.from_bytes(digest[8:]) % (size - 1) + 1))
    owners: list[str | None] = [None] * size
    turn, filled = [0] * len(shards), 0
    while True:
        for i, (offset, skip) in enumerate(steps):
            while owners[slot := (offset + turn[i] * skip) % size] is not None:
                turn[i] += 1
            owners[slot] = shards[i]
            filled += 1
            if filled == size:
                return owners


def assign_shards(rows: DataFrame, shards: list[str], key_cols: list[str] | tuple[str, ...] = ("doc_id",),
                  size: int | None = None) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard``; columns of these names are replaced.

    Rows with equal keys share a shard, and so do those whose keys are all null. Where
    one key holds too many rows for one shard, name further columns in ``key_cols`` to
    spread them. The table is broadcast: its size depends on the number of shards only.
    """
    owners = slot_table(shards, size)
    table = rows.sparkSession.createDataFrame(list(enumerate(owners)), "slot long, shard string")
    keyed = rows.withColumn("slot", F.pmod(F.xxhash64(*key_cols), F.lit(len(owners)))).drop("shard")
    return keyed.join(F.broadcast(table), "slot").select(*[c for c in keyed.columns if c != "slot"], "slot", "shard")
