"""Record linkage of rated teachers to the instructor roster of the sections.

Exact matches are an equi-join of name variants to roster names. Fuzzy matching
scores ``round(200 M / T)`` where M is the number of characters matched by gestalt
(Ratcliff-Obershelp) matching of two normalized keys and T their total length.

Only names without an exact match are compared further. For a score of at least ``cutoff``
a pair of keys needs M >= (2 cutoff - 1) T / 400, and from that, in integers:

* length:  400 * min(len_a, len_b) >= (2 cutoff - 1) * T
* letters: at most len - M characters of a key are missing in the other, repeats counted
* overlap: 400 * (common bigrams - 1) >= (6 cutoff - 403) * T, with keys padded at both ends
  (matched blocks separated by d unmatched characters keep at least M + 1 - d bigrams, and
  d = T - 2M)
* edits:   200 * levenshtein(a, b) <= (201 - 2 cutoff) * T

Each key has two bitmaps of 64 bits, of its letters and of its bigrams. Both sides are dealt
into packs, and a task compares the bitmaps of one pack of each. So what is shuffled are short
keys, not what they have in common, and only pairs that pass these bounds leave a task. A key is
copied for every pack of the other side; as packs grow with the names, and their number does not,
what is shuffled grows like the names. Pairs within the edits are scored by ``difflib`` in an
Arrow-batched pandas UDF.

The higher the cutoff, the fewer pairs pass. As only the best match of a name counts, names
are first matched at high cutoffs, and lower ones are left to names that found nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from courselake.functions.names import clean_name, match_key
from courselake.functions.shipping import ship_by_value
from courselake.session import materialize

ship_by_value(__name__)

PAD_START = "\u0002"
PAD_END = "\u0003"
#: Cutoffs tried before the one asked for, highest first.
HIGH_CUTOFFS = (90, 85)
#: About how many keys of each side a task holds at most; this bounds its memory.
TEACHER_PACK = 131_072
ROSTER_PACK = 524_288
#: Pairs of keys that are worth a task of their own.
TASK_PAIRS = 1 << 26
#: Near pairs after which a task hands on what it has found.
NEAR_PAIRS = 1 << 18


def instructor_roster(instructors: DataFrame) -> DataFrame:
    """Distinct cleaned instructor names with the number of rows carrying each."""
    cleaned = instructors.select(clean_name(F.col("instructor_name")).alias("roster_name"))
    return cleaned.where(F.col("roster_name") != "").groupBy("roster_name").agg(
        F.count(F.lit(1)).alias("sections")
    )


def exact_variants(variants: DataFrame, roster: DataFrame) -> DataFrame:
    """The earliest variant of each ``id`` that is a roster name."""
    hits = variants.join(roster.select("roster_name"), variants["variant"] == roster["roster_name"], "inner")
    return hits.groupBy("id").agg(F.min(F.struct("variant_position", "roster_name")).alias("m")).select("id", "m.*")


def teacher_matches_exact(variants: DataFrame, roster: DataFrame) -> DataFrame:
    """Teachers with a variant equal to a roster name (case-sensitive), earliest variant."""
    return exact_variants(variants, roster).select("id", "roster_name", F.lit(100).alias("score"))


def gestalt_score(a: str, b: str) -> int:
    """round(200 M / T) for gestalt matching of ``a`` against ``b``; 0 if either is empty."""
    from difflib import SequenceMatcher

    if not a or not b:
        return 0
    matched = sum(block.size for block in SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks())
    return round(200 * matched / (len(a) + len(b)))


@F.pandas_udf(IntegerType())
def _gestalt_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([gestalt_score(x, y) for x, y in zip(a, b)], dtype="int32")


def _check_cutoff(cutoff: int) -> None:
    if not 68 <= cutoff <= 100:
        raise ValueError("common bigrams bound a score only for cutoffs from 68 to 100")


def _bitmap(features: Column) -> Column:
    """64 bits, of which each feature sets one."""
    return F.aggregate(features, F.lit(0).cast("long"), lambda bits, f: bits.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(f), F.lit(64)))))


def with_bitmaps(keys: DataFrame, key: str) -> DataFrame:
    """``keys`` with the ``length`` of each ``key`` and bitmaps of its ``letters`` and ``bigrams``.

    The second, third, ... time that a letter stands in a key counts as another letter.
    """
    # Columns of their own, as a lambda function would compute them again for each letter.
    prepared = keys.withColumns({"_sorted": F.array_sort(F.split(key, "")), "_padded": F.concat(F.lit(PAD_START), key, F.lit(PAD_END))})
    letters = F.transform("_sorted", lambda c, i: F.concat(c, (i - F.array_position("_sorted", c)).cast("string")))
    bigrams = F.transform(F.sequence(F.lit(1), F.length(key) + 1), lambda i: F.substring("_padded", i, 2))
    return prepared.withColumns({"length": F.length(key), "letters": _bitmap(letters), "bigrams": _bitmap(bigrams)}).drop("_sorted", "_padded")


def near_keys(teachers: pd.DataFrame, roster: pd.DataFrame, cutoff: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs whose lengths and bitmaps allow a score of ``cutoff``, in parts."""
    by_length = np.argsort(roster["length"].to_numpy(), kind="stable")
    b = roster["length"].to_numpy()[by_length].astype("int64")
    letters, bigrams = (roster[c].to_numpy()[by_length].view("uint64") for c in ("letters", "bigrams"))
    letter_bits, bigram_bits = (np.bitwise_count(bits).astype("int64") for bits in (letters, bigrams))
    t_letters, t_bigrams = (teachers[c].to_numpy().view("uint64") for c in ("letters", "bigrams"))
    alike = teachers.groupby(["length", np.bitwise_count(t_letters)]).indices
    found, pairs = [], 0
    for (a, a_bits), rows in alike.items():
        a, a_bits = int(a), int(a_bits)
        matched = -(-(a + b) * (2 * cutoff - 1) // 400)
        fits = np.flatnonzero(np.minimum(a, b) >= matched)
        if not len(fits):
            continue
        # Keys stand by length, so those that fit are neighbours.
        start, end = fits[0], fits[-1] + 1
        common = np.maximum(a_bits - a, letter_bits - b) + matched
        common = np.maximum(common, 0)[start:end].astype("uint8")
        overlap = -(-(a + b) * (6 * cutoff - 403) // 400) + 1
        for row in rows:
            near = start + np.flatnonzero(np.bitwise_count(letters[start:end] & t_letters[row]) >= common)
            most = np.maximum(int(np.bitwise_count(t_bigrams[row])) - a, bigram_bits[near] - b[near]) - 1 + overlap[near]
            near = near[np.bitwise_count(bigrams[near] & t_bigrams[row]) >= most]
            found.append((np.full(len(near), row), by_length[near]))
            pairs += len(near)
            if pairs >= NEAR_PAIRS:
                yield tuple(map(np.concatenate, zip(*found)))
                found, pairs = [], 0
    if pairs:
        yield tuple(map(np.concatenate, zip(*found)))


def pack_counts(teachers: int, roster: int, tasks: int) -> tuple[int, int]:
    """Into how many packs so many keys of each side are dealt, to be compared by ``tasks`` tasks.

    There are some pairs of packs for every task, if that many are worth it, and packs of both
    sides are about equally large, which takes the fewest copies. Only packs that would be too
    large for a task's memory are divided further.
    """
    wanted = min(4 * tasks, teachers * roster // TASK_PAIRS + 1)
    tpacks = max(round((wanted * teachers / max(roster, 1)) ** 0.5), teachers // TEACHER_PACK + 1)
    return tpacks, max(-(-wanted // tpacks), roster // ROSTER_PACK + 1)


def _each(packs: int) -> Column:
    """A copy of the row for every pack of the other side."""
    return F.explode(F.sequence(F.lit(0), F.lit(packs - 1)))


def candidate_pairs(teacher_keys: DataFrame, roster_keys: DataFrame, cutoff: int, block_by: list[str]) -> DataFrame:
    """Distinct (tkey, rkey) pairs that pass all bounds for a score of ``cutoff``."""
    tkeys = with_bitmaps(teacher_keys.select(*block_by, "tkey").distinct(), "tkey")
    if "letters" not in roster_keys.columns:
        roster_keys = with_bitmaps(roster_keys, "rkey")
    rkeys = roster_keys.select(*block_by, "rkey", "length", "letters", "bigrams").distinct()
    tasks = int(teacher_keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tpacks, rpacks = pack_counts(teacher_keys.count(), roster_keys.count(), tasks)
    together = [*block_by, "tpack", "rpack"]
    left = tkeys.select("*", F.pmod(F.hash("tkey"), F.lit(tpacks)).alias("tpack"), _each(rpacks).alias("rpack"))
    right = rkeys.select("*", F.pmod(F.hash("rkey"), F.lit(rpacks)).alias("rpack"), _each(tpacks).alias("tpack"))
    # Few bytes of keys are much work, so the number of tasks does not depend on their size.
    packs = left.unionByName(right, allowMissingColumns=True).repartition(tasks if block_by else min(tasks, tpacks * rpacks), *together)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = pd.concat(batches, ignore_index=True)
        teachers, roster = (keys[keys[key].notna()].reset_index(drop=True) for key in ("tkey", "rkey"))
        for t, r in near_keys(teachers, roster, cutoff):
            yield teachers[[*block_by, "tkey"]].take(t).reset_index(drop=True).assign(rkey=roster["rkey"].to_numpy()[r])

    schema = teacher_keys.select(*block_by, "tkey", F.lit("").alias("rkey")).schema
    near = packs.groupBy(*together).applyInPandas(compare, schema)
    edits = F.floor((F.length("tkey") + F.length("rkey")) * F.lit(201 - 2 * cutoff) / F.lit(200)).cast("int")
    return near.where(F.call_function("levenshtein", "tkey", "rkey", edits) >= 0)


def fuzzy_pairs(teacher_keys: DataFrame, roster_keys: DataFrame, cutoff: int = 80, block_by: list[str] | tuple = ()) -> DataFrame:
    """Scored (tkey, rkey) pairs with score >= cutoff.

    ``teacher_keys`` has column ``tkey`` and ``roster_keys`` column ``rkey`` (plus
    any ``block_by`` columns on both); keys must be non-empty. The roster's
    :func:`with_bitmaps` are used if it has them.
    """
    _check_cutoff(cutoff)
    block_by = list(block_by)
    candidates = candidate_pairs(teacher_keys, roster_keys, cutoff, block_by)
    scored = candidates.select(*block_by, "tkey", "rkey", _gestalt_udf("tkey", "rkey").alias("score"))
    return scored.where(F.col("score") >= cutoff)


def best_matches(variants: DataFrame, roster: DataFrame, cutoff: int = 80, block_by: list[str] | tuple = ()) -> DataFrame:
    """The best roster name of every ``id`` that has one, with its ``score``.

    An exact variant match wins with 100, and ``variant_position`` says which variant it
    was. Otherwise that is null, and the highest fuzzy score over all variants and roster
    names counts, ties to the lowest roster name, if at least ``cutoff``.
    """
    block_by = list(block_by)
    variants = materialize(variants.select("id", *block_by, "variant_position", "variant"), "variants")
    roster = materialize(roster.select(*block_by, "roster_name"), "roster")
    exact = materialize(exact_variants(variants, roster), "exact-matches")
    pending = variants.join(exact.select("id"), "id", "left_anti")
    tkeys = pending.select("id", *block_by, match_key(F.col("variant")).alias("tkey")).where(F.col("tkey") != "").distinct()
    rkeys = roster.select(*block_by, "roster_name", match_key(F.col("roster_name")).alias("rkey")).where(
        F.col("rkey") != ""
    )
    representatives = rkeys.groupBy(*block_by, "rkey").agg(F.min("roster_name").alias("roster_name"))
    representatives = materialize(with_bitmaps(representatives, "rkey"), "roster-keys")
    found = exact.withColumn("score", F.lit(100))
    for step in [*(c for c in HIGH_CUTOFFS if c > cutoff), cutoff]:
        tkeys = materialize(tkeys, "pending")
        if tkeys.isEmpty():
            break
        pairs = fuzzy_pairs(tkeys, representatives, step, block_by)
        named = pairs.join(representatives, [*block_by, "rkey"]).join(tkeys, [*block_by, "tkey"])
        fuzzy = materialize(better_matches(named.select("id", F.lit(None).cast("int").alias("variant_position"), "roster_name", "score")), "fuzzy-matches")
        found = found.unionByName(fuzzy)
        # Lower cutoffs would only add lower scores.
        tkeys = tkeys.join(fuzzy.select("id"), "id", "left_anti")
    return better_matches(found)


def better_matches(found: DataFrame) -> DataFrame:
    """The best of several matches of each ``id``."""
    order = F.struct(F.coalesce("variant_position", F.lit(2 ** 31 - 1)).alias("a"), (-F.col("score")).alias("b"), "roster_name",
                     "variant_position")
    best = found.groupBy("id").agg(F.min(order).alias("m"))
    return best.select("id", "m.variant_position", "m.roster_name", (-F.col("m.b")).cast("int").alias("score"))


def with_matches(cleaned: DataFrame, best: DataFrame, key: str = "id") -> DataFrame:
    """``id``, name, best roster name ('' if none) and score (0 if none) of every cleaned teacher."""
    found = best.select(F.col("id").alias(key), "roster_name", "score")
    return cleaned.select("id", "full_name").join(found, key, "left").select(
        "id", "full_name", F.coalesce("roster_name", F.lit("")).alias("best_course_match"),
        F.coalesce("score", F.lit(0)).cast("int").alias("match_score"))


def teacher_matches(cleaned: DataFrame, variants: DataFrame, roster: DataFrame, cutoff: int = 80,
                    block_by: list[str] | tuple = ()) -> DataFrame:
    """Best roster name and score of every cleaned teacher; an empty full name gives ('', 0)."""
    return with_matches(cleaned, best_matches(variants, roster, cutoff, block_by))


def match_confidence(matches: DataFrame) -> DataFrame:
    """One row: matches scoring at least 90, 80 to 89, below 80, and the total."""
    s = F.col("match_score")
    return matches.agg(
        F.count_if(s >= 90).alias("high"),
        F.count_if((s >= 80) & (s < 90)).alias("medium"),
        F.count_if(s < 80).alias("low"),
        F.count(F.lit(1)).alias("total"),
    )


def best_teacher_per_roster_name(matches: DataFrame, teachers: DataFrame) -> DataFrame:
    """One teacher per matched roster name: best score, most ratings, lowest id."""
    joined = matches.where(F.col("best_course_match") != "").select("id", "best_course_match", "match_score").join(
        teachers.select("id", "avg_rating", "num_ratings"), "id", "left"
    )
    key = F.struct(
        (-F.col("match_score")).alias("a"),
        (-F.coalesce(F.col("num_ratings"), F.lit(-1))).alias("b"),
        F.col("id").alias("id"),
        F.col("avg_rating").alias("avg_rating"),
        F.col("num_ratings").alias("num_ratings"),
    )
    best = joined.groupBy("best_course_match").agg(F.min(key).alias("t"))
    return best.select(
        F.col("best_course_match").alias("roster_name"),
        F.col("t.id").alias("teacher_id"),
        F.col("t.avg_rating").alias("avg_rating"),
        F.col("t.num_ratings").alias("num_ratings"),
    )


def section_instructor_ratings(instructors: DataFrame, matches: DataFrame, teachers: DataFrame) -> DataFrame:
    """Each section instructor row with the rating of the teacher matched to its name."""
    best = best_teacher_per_roster_name(matches, teachers)
    keyed = instructors.withColumn("roster_name", clean_name(F.col("instructor_name")))
    return keyed.join(best, "roster_name", "left").select(
        "term", "subject_code", "course_id", "position", "instructor_position", "instructor_name",
        "teacher_id", "avg_rating", "num_ratings",
    )


def teacher_course_ratings(ratings: DataFrame) -> DataFrame:
    """Per catalog course and term: distinct rated teachers and their mean rating."""
    rated = ratings.where(F.col("avg_rating").isNotNull() & (F.col("num_ratings") > 0)).select(
        "term", "subject_code", "course_id", "teacher_id", "avg_rating"
    ).distinct()
    return rated.groupBy("term", "subject_code", "course_id").agg(
        F.count(F.lit(1)).alias("rated_instructors"), F.avg("avg_rating").cast("double").alias("mean_rating")
    )


def distinct_instructors_approx(instructors: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct instructor names per term and subject code (HyperLogLog++)."""
    return instructors.groupBy("term", "subject_code").agg(
        F.approx_count_distinct("instructor_name", rsd).cast("bigint").alias("instructors")
    )
