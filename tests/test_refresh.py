"""Keyed tables that take in changes, the growing status history and the refresh of all tables."""

from datetime import datetime
from pathlib import Path

import pytest

from courselake.operators import catalog, linkage, teachers
from courselake.operators.history import last_packages, package_snapshots, package_status_history
from courselake.plans import overviews, refresh
from courselake.plans.catalog import build_courses
from courselake.plans.grades import build_course_grades
from courselake.plans.teachers import build_cleaned, build_profiles
from courselake.streaming import merge
from courselake.tables import load


def same_rows(got, want):
    want = want.select(*got.columns)
    return got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_merges_replace_keys_and_leave_older_files_alone(spark, scratch):
    def rows(*pairs):
        return spark.createDataFrame(pairs, "key string, value int")

    want, table = {}, f"{scratch}/table"
    merge.replace_keys(rows(*[(str(i), i) for i in range(1000)]), table, ["key"])
    want.update({str(i): [i] for i in range(1000)})
    first = merge.current_parts(spark, table)[1][0]
    written = {p: p.stat().st_mtime_ns for p in Path(table, first).iterdir()}
    for turn in range(20):
        new = {str(turn): [turn, -turn], str(turn + 500): [], f"new {turn % 3}": [turn]}
        merge.replace_keys(rows(*[(k, v) for k, vs in new.items() for v in vs]), table, ["key"],
                           cleared_keys=rows(*[(k, 0) for k in new]))
        want.update(new)
    old = merge.read_keyed(spark, table)
    assert sorted(map(tuple, old.collect())) == sorted((k, v) for k, vs in want.items() for v in vs)
    parts = merge.current_parts(spark, table)[1]
    assert len(parts) <= merge.MAX_PARTS and not set(parts) & set(merge.unused_parts(spark, table))
    assert written == {p: p.stat().st_mtime_ns for p in Path(table, first).iterdir()}
    count = old.count()
    merge.replace_keys(rows((None, 1)), table, ["key"])
    merge.replace_keys(rows((None, 2)), table, ["key"])
    assert old.count() == count
    assert [r.value for r in merge.read_keyed(spark, table).where("key is null").collect()] == [2]


def test_late_responses_change_the_stored_history_as_if_all_had_landed_at_once(spark, data_dir, scratch):
    base = f"{data_dir}/odd"
    want = package_status_history(package_snapshots(load(spark, base, "package_responses"), load(spark, base, "package_polls")))
    overviews.package_status_history(spark, base, scratch, since=datetime(2026, 4, 1))
    got = overviews.package_status_history(spark, base, scratch)
    assert same_rows(got, want)
    parts = merge.current_parts(spark, f"{scratch}/snapshot_states")[1]
    overviews.package_status_history(spark, base, scratch)
    again = merge.current_parts(spark, f"{scratch}/snapshot_states")[1]
    assert spark.read.parquet(f"{scratch}/snapshot_states/{(set(again) - set(parts)).pop()}").isEmpty()


@pytest.mark.parametrize("scale", ["odd"])
def test_refresh_ends_equal_to_a_build_from_all_rows(spark, data_dir, scratch, scale):
    base = f"{data_dir}/{scale}"
    start = refresh.incremental_refresh(spark, base, scratch)
    report = {r.table_name: r for r in start.collect()}
    assert len(report) == 8
    assert all(r.rows_before + r.added - r.removed == r.rows_after for r in report.values())

    responses, polls = load(spark, base, "package_responses"), load(spark, base, "package_polls")
    courses, packages = build_courses(spark, base), last_packages(responses, polls)
    instructors, cleaned = catalog.section_instructors(packages), build_cleaned(spark, base)
    matches = linkage.teacher_matches(cleaned, teachers.teacher_name_variants(cleaned), linkage.instructor_roster(instructors))
    want = {
        "course_grades": build_course_grades(spark, base), "courses": courses, "teachers": build_profiles(spark, base),
        "sections": catalog.catalog_sections(packages, courses), "section_instructors": instructors,
        "section_meetings": catalog.section_meetings(packages),
        "package_status_history": package_status_history(package_snapshots(responses, polls)),
        "teachers_cleaned": cleaned.join(matches.select("id", "best_course_match", "match_score"), "id", "left"),
    }
    tables = refresh.stored_tables(spark, scratch)
    assert tables.keys() == want.keys() == report.keys()
    for name, df in tables.items():
        assert same_rows(df, want[name]), name
        assert df.count() == report[name].rows_after
    again = refresh.incremental_refresh(spark, base, scratch).collect()
    assert all(r.added == r.removed == 0 and r.rows_before == r.rows_after for r in again)
