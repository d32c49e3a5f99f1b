"""Pair-producing jobs on the landed tables against plain-Python scans of all pairs."""

from collections import defaultdict

from courselake.functions.times import WEEKDAYS
from courselake.operators import catalog as catalog_ops
from courselake.operators import schedule
from courselake.plans import catalog, teachers
from tests.test_linkage import _brute_force


def test_teacher_matches_equal_all_pairs_scan(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    cleaned = teachers.build_cleaned(spark, base).orderBy("id").collect()
    roster = [r.roster_name for r in teachers.build_roster(spark, base).collect()]
    want = _brute_force([c.full_name for c in cleaned], roster)
    got = {r.id: (r.best_course_match, r.match_score) for r in teachers.build_matches(spark, base).collect()}
    assert {c.id: want[f"t{i:03d}"] for i, c in enumerate(cleaned)} == got


def test_instructor_conflicts_equal_all_pairs_scan(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    pk = catalog.packages(spark, base)
    meetings = catalog_ops.section_meetings(pk).collect()
    instructors = catalog_ops.section_instructors(pk).collect()
    names = defaultdict(set)
    for i in instructors:
        names[(i.term, i.subject_code, i.course_id, i.position)].add(i.instructor_name)
    slots = defaultdict(list)
    for m in meetings:
        key = (m.term, m.subject_code, m.course_id, m.position)
        for d in WEEKDAYS:
            s, e = m[f"{d}_meeting_start"], m[f"{d}_meeting_end"]
            if s is None:
                continue
            for n in names[key]:
                slots[(m.term, n, d)].append((key, s, e, m.section_id))
    want = set()
    for (term, name, day), items in slots.items():
        for i, a in enumerate(items):
            for b in items[i + 1:]:
                if a[0] == b[0] or a[2] is None or b[2] is None or not (a[1] < b[2] and b[1] < a[2]):
                    continue
                first, second = sorted([a, b], key=lambda x: x[0][1:])
                want.add((term, name, day, first[3], second[3]))
    got = schedule.instructor_schedule_conflicts(catalog_ops.section_meetings(pk), catalog_ops.section_instructors(pk))
    rows = got.collect()
    assert len(rows) == len({tuple(r) for r in rows})
    assert {tuple(r) for r in rows} == want and want
