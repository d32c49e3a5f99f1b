"""Teacher-to-roster matching; every name here is made up for the tests."""

import random
import re
from difflib import SequenceMatcher


from courselake.operators import linkage
from courselake.operators import teachers as teacher_ops

CLEANED_DDL = ("id string, legacy_id string, first_name string, last_name string, full_name string, "
               "department string, avg_rating double, num_ratings int, avg_difficulty double, "
               "would_take_again_percent double")


def _cleaned(spark, names):
    rows = []
    for i, full in enumerate(names):
        first, _, last = full.partition(" ")
        rows.append((f"t{i:03d}", str(i), first, last, full, "D", 4.0, 10, 3.0, 50.0))
    return spark.createDataFrame(rows, CLEANED_DDL)


def _match(spark, teachers, roster, cutoff=80):
    cleaned = _cleaned(spark, teachers)
    variants = teacher_ops.teacher_name_variants(cleaned)
    roster_df = spark.createDataFrame([(r, 1) for r in roster], "roster_name string, sections bigint")
    out = linkage.teacher_matches(cleaned, variants, roster_df, cutoff)
    return {r.id: (r.best_course_match, r.match_score) for r in out.collect()}


def test_fixture_pairs(spark):
    cases = [
        ("John Quincy Doe", ["John Doe"], ("John Doe", 100)),
        ("John Doe", ["DOE JOHN"], ("DOE JOHN", 100)),
        ("John Doe", ["Jon Doe"], ("Jon Doe", 93)),
        ("John Doe", ["Joan Doe"], ("Joan Doe", 88)),
        ("John Doe", ["Jane Doe"], ("", 0)),
        ("John Doe", ["John Quincy Doe"], ("", 0)),
    ]
    for teacher, roster, want in cases:
        assert _match(spark, [teacher], roster)["t000"] == want, teacher


def test_empty_name_gives_no_match(spark):
    assert _match(spark, [""], ["Ann Lee"])["t000"] == ("", 0)


def _key(s):
    s = "".join(ch for ch in s if not 128 <= ord(ch) <= 255)
    s = re.sub(r"(?u)\W", " ", s).lower()
    return " ".join(sorted(s.split()))


def _score(a, b):
    a, b = _key(a), _key(b)
    if not a or not b:
        return 0
    m = sum(x.size for x in SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks())
    return round(200 * m / (len(a) + len(b)))


def _variants(full):
    words = full.split(" ")
    out = [full]
    if len(words) >= 2:
        out += [f"{words[0]} {words[-1]}", f"{words[-1]}, {words[0]}"]
    if len(words) >= 3:
        out.append(f"{words[0]} {words[1][0]}. {words[-1]}")
    return list(dict.fromkeys(out)) if full else []


def _brute_force(teachers, roster, cutoff=80):
    out = {}
    for i, full in enumerate(teachers):
        variants = _variants(full)
        exact = next((v for v in variants if v in roster), None)
        if exact is not None:
            out[f"t{i:03d}"] = (exact, 100)
            continue
        best = ("", 0)
        for v in variants:
            for r in sorted(roster):
                s = _score(v, r)
                if s >= cutoff and (s > best[1] or (s == best[1] and r < best[0])):
                    best = (r, s)
        out[f"t{i:03d}"] = best
    return out


SYLLABLES = ["an", "el", "or", "ka", "mi", "ta", "ro", "be", "li", "su", "en", "do"]


def _name(rng, words):
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 3))).capitalize()
                    for _ in range(words))


def _misspell(rng, name):
    chars = list(name)
    for _ in range(rng.randint(0, 2)):
        op = rng.random()
        i = rng.randrange(len(chars))
        if op < 0.4:
            chars[i] = rng.choice("aeiourstn")
        elif op < 0.7:
            del chars[i]
        else:
            chars.insert(i, rng.choice("aeiou"))
    text = "".join(chars).strip()
    if rng.random() < 0.2:
        parts = text.split(" ")
        text = " ".join(reversed(parts)).upper()
    return text or name


def test_blocked_matching_equals_brute_force(spark):
    rng = random.Random(7)
    roster = sorted({_name(rng, rng.choice([2, 2, 3])) for _ in range(120)})
    teachers = [_misspell(rng, rng.choice(roster)) if rng.random() < 0.7 else _name(rng, rng.choice([1, 2, 3]))
                for _ in range(150)]
    teachers = [" ".join(t.split()) for t in teachers]
    got = _match(spark, teachers, roster)
    want = _brute_force(teachers, roster)
    assert got == want


def test_packs_of_keys_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(linkage, "TEACHER_PACK", 9)
    monkeypatch.setattr(linkage, "ROSTER_PACK", 14)
    rng = random.Random(11)
    roster = sorted({_key(_name(rng, 2)) for _ in range(60)})
    teachers = sorted({_key(_misspell(rng, rng.choice(roster))) for _ in range(40)})
    tkeys = spark.createDataFrame([(t,) for t in teachers], "tkey string")
    rkeys = spark.createDataFrame([(r,) for r in roster], "rkey string")
    got = sorted(map(tuple, linkage.fuzzy_pairs(tkeys, rkeys, 80).collect()))
    assert got == [(t, r, _score(t, r)) for t in teachers for r in roster if _score(t, r) >= 80]


def test_stages_write_no_more_rows_than_there_are_names(spark, monkeypatch):
    written, materialize = [], linkage.materialize

    def record(df, *purpose):
        stored = materialize(df, *purpose)
        written.append(stored.count())
        return stored

    monkeypatch.setattr(linkage, "materialize", record)
    # Names made up for the test.
    roster = ["Borlomi Pimsakn", "Quahun Torfel", "Denlevni Zukamar"]
    assert _match(spark, ["Borlomi Pimsaken"], roster)["t000"] == ("Borlomi Pimsakn", 97)
    assert max(written) <= len(roster)


def test_low_cutoffs_are_left_to_names_without_a_close_match(spark, monkeypatch):
    compared, fuzzy_pairs = {}, linkage.fuzzy_pairs

    def record(teacher_keys, roster_keys, cutoff, *more):
        compared[cutoff] = {r.tkey for r in teacher_keys.collect()}
        return fuzzy_pairs(teacher_keys, roster_keys, cutoff, *more)

    monkeypatch.setattr(linkage, "fuzzy_pairs", record)
    # Names made up for the test.
    got = _match(spark, ["Borlomi Pimsaken", "Zuka Denlevni"], ["Borlomi Pimsakn", "Quahun Torfel"])
    assert got == {"t000": ("Borlomi Pimsakn", 97), "t001": ("", 0)}
    assert compared[80] == {"denlevni zuka"}


def test_plan_has_no_cartesian_product(spark):
    cleaned = _cleaned(spark, ["Ann Lee", "Bo Kim"])
    variants = teacher_ops.teacher_name_variants(cleaned)
    roster = spark.createDataFrame([("Ann Li", 1)], "roster_name string, sections bigint")
    plan = linkage.teacher_matches(cleaned, variants, roster)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_confidence_bands(spark):
    df = spark.createDataFrame([(s,) for s in [100, 93, 88, 80, 0, 0]], "match_score int")
    row = linkage.match_confidence(df).first()
    assert (row.high, row.medium, row.low, row.total) == (2, 2, 2, 6)


def test_one_teacher_per_roster_name(spark):
    matches = spark.createDataFrame(
        [("a", "X", 90), ("b", "X", 90), ("c", "X", 85), ("d", "", 0)], "id string, best_course_match string, match_score int"
    )
    teachers = spark.createDataFrame([("a", 4.0, 5), ("b", 3.0, 9), ("c", 5.0, 99), ("d", 1.0, 1)],
                                     "id string, avg_rating double, num_ratings int")
    instructors = spark.createDataFrame(
        [("T", "S", "C", 0, 0, "X"), ("T", "S", "C", 0, 1, "X"), ("T", "S", "C", 1, 0, "Y")],
        "term string, subject_code string, course_id string, position int, instructor_position int, instructor_name string",
    )
    rows = linkage.section_instructor_ratings(instructors, matches, teachers).orderBy("position", "instructor_position").collect()
    assert [(r.teacher_id, r.num_ratings) for r in rows] == [("b", 9), ("b", 9), (None, None)]


def test_copies_of_a_key_do_not_grow_with_the_number_of_names():
    small, large = linkage.pack_counts(40_000, 1_000_000, 8), linkage.pack_counts(120_000, 3_000_000, 8)
    assert small == large
    teachers, roster = linkage.pack_counts(10_000_000, 100_000_000, 8)
    assert 10_000_000 / teachers <= linkage.TEACHER_PACK and 100_000_000 / roster <= linkage.ROSTER_PACK


def test_near_pairs_found_in_parts_are_complete(spark, monkeypatch):
    monkeypatch.setattr(linkage, "TASK_PAIRS", 100)
    monkeypatch.setattr(linkage, "NEAR_PAIRS", 3)
    rng = random.Random(5)
    roster = sorted({_key(_name(rng, 2)) for _ in range(50)})
    teachers = sorted({_key(_misspell(rng, rng.choice(roster))) for _ in range(30)})
    tkeys = spark.createDataFrame([(t,) for t in teachers], "tkey string")
    rkeys = spark.createDataFrame([(r,) for r in roster], "rkey string")
    got = sorted(map(tuple, linkage.fuzzy_pairs(tkeys, rkeys, 80).collect()))
    assert got == [(t, r, _score(t, r)) for t in teachers for r in roster if _score(t, r) >= 80]
