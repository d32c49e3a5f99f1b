"""The stored match table against matching everything anew; every name is made up for the tests."""

import random

import pytest

from courselake.operators import linkage
from courselake.operators import teachers as teacher_ops
from courselake.plans import teachers
from courselake.sinks import match_store
from tests.test_linkage import _cleaned, _misspell, _name


@pytest.fixture
def compared(monkeypatch):
    """How many names each call compares with how many roster names."""
    calls = []

    def count(variants, roster, cutoff):
        calls.append((variants.select("id").distinct().count(), roster.count()))
        return linkage.best_matches(variants, roster, cutoff)

    monkeypatch.setattr(match_store, "best_matches", count)
    return calls


def test_only_new_names_are_compared(spark, scratch, compared):
    draw = random.Random(11)
    roster = sorted({_name(draw, 2) for _ in range(80)})
    names = [" ".join(_misspell(draw, draw.choice(roster)).split()) for _ in range(60)] + ["", "Ann Lee", "Ann Lee"]

    def run(names, roster):
        compared.clear()
        cleaned, table = _cleaned(spark, names), spark.createDataFrame([(r,) for r in roster], "roster_name string")
        got = match_store.refresh_matches(cleaned, table, f"{scratch}/matches").collect()
        want = linkage.teacher_matches(cleaned, teacher_ops.teacher_name_variants(cleaned), table).collect()
        assert sorted(got) == sorted(want)
        return sorted(compared)

    distinct = len(set(names)) - 1
    assert run(names, roster) == [(distinct, len(roster))]
    assert run(names, roster) == []
    more = [f"{_name(draw, 1)} Newcomer{i}" for i in range(10)]
    assert run(names + more, roster) == [(10, len(roster))]
    # Two roster names come; one goes, and only the teachers it was the best for start anew.
    gone = next(r for r in roster if r in names)
    found = run(names + more, [r for r in roster if r != gone] + ["Ann Leeh", "Newcomer3 Zed"])
    assert found[-1][1] == 2 and found[0][0] < 5 and len(found) == 2
    assert run(names[5:], roster[:40])[0][0] < distinct
    assert run([], roster) == []


def test_exact_matches_are_not_compared_with_new_roster_names(spark, scratch, compared):
    def run(*roster):
        compared.clear()
        table = spark.createDataFrame([(r,) for r in roster], "roster_name string")
        rows = match_store.refresh_matches(_cleaned(spark, ["Ann Bea Lee", "Bo Kim"]), table, f"{scratch}/matches").collect()
        return sorted((r.full_name, r.best_course_match, r.match_score) for r in rows)

    run("Ann Lee", "Bo Kim")
    # The new name equals an earlier variant, so it is the better match.
    assert run("Ann Lee", "Bo Kim", "Ann Bea Lee", "Bo Kimm") == [("Ann Bea Lee", "Ann Bea Lee", 100), ("Bo Kim", "Bo Kim", 100)]
    assert compared == []


def test_processed_teachers(spark, data_dir, scratch):
    base = f"{data_dir}/odd"
    rows = {r.id: r for r in teachers.build_teachers(spark, base, f"{scratch}/out", f"{scratch}/matches").collect()}
    cleaned = {r.id: r for r in teachers.build_cleaned(spark, base).collect()}
    matches = {r.id: r for r in teachers.build_matches(spark, base).collect()}
    departments = {r.id: r for r in teachers.standardize_departments(spark, base).collect()}
    variants = {}
    for r in sorted(teachers.teacher_name_variants(spark, base).collect()):
        variants.setdefault(r.id, []).append(r.variant)
    assert rows.keys() == cleaned.keys() and len(rows) > 100
    for i, r in rows.items():
        c, m, d = cleaned[i], matches[i], departments[i]
        assert tuple(r) == (i, c.first_name, c.last_name, d.canonical, d.codes, variants.get(i, []), m.best_course_match, m.match_score,
                            c.avg_rating, c.num_ratings, c.avg_difficulty, c.would_take_again_percent)
    bands = spark.read.parquet(f"{scratch}/out/match_confidence").first()
    assert bands.total == len(rows) == bands.high + bands.medium + bands.low
    assert spark.read.parquet(f"{scratch}/out/teachers").count() == len(rows)
    assert not spark.read.parquet(f"{scratch}/out/rejects").isEmpty()
    again = teachers.section_instructor_ratings(spark, base, match_dir=f"{scratch}/matches").collect()
    assert sorted(again, key=repr) == sorted(teachers.section_instructor_ratings(spark, base).collect(), key=repr)
