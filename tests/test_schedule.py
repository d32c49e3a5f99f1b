"""Meeting conflicts against a brute-force pairwise check on built meetings."""

import random

from pyspark.sql import functions as F

from courselake.operators import schedule
from courselake.functions.times import WEEKDAYS

MEETING_DDL = ", ".join(
    ["term string", "subject_code string", "course_id string", "position int", "component int", "section_id string",
     "building_name string", "room string"]
    + [f"{d}_meeting_{e} int" for d in WEEKDAYS for e in ("start", "end")]
)


def _meetings(spark, seed=3, n=160):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        start = rng.randrange(8, 18) * 3600000 + rng.choice([0, 1800000, 900000])
        end = start + rng.choice([3000000, 4500000, 9000000, 0, -60000])
        days = {d: rng.random() < 0.4 for d in WEEKDAYS}
        slots = []
        for d in WEEKDAYS:
            slots += [start, end] if days[d] else [None, None]
        rows.append(("T" if i % 5 else "U", f"S{i % 3}", f"C{i % 7}", i % 4, i % 2, f"sec{i}",
                     rng.choice(["Hall", "Annex", None]), rng.choice(["1", "2"]), *slots))
    return spark.createDataFrame(rows, MEETING_DDL)


def test_room_conflicts_brute_force(spark):
    df = _meetings(spark)
    rows = df.collect()
    want = set()
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if a.building_name is None or a.room is None or (a.term, a.building_name, a.room) != (b.term, b.building_name, b.room):
                continue
            for d in WEEKDAYS:
                sa, ea, sb, eb = a[f"{d}_meeting_start"], a[f"{d}_meeting_end"], b[f"{d}_meeting_start"], b[f"{d}_meeting_end"]
                if sa is None or sb is None or not (sa < eb and sb < ea):
                    continue
                first, second = sorted([a, b], key=lambda r: (r.subject_code, r.course_id, r.position, r.component))
                want.add((d, first.section_id, second.section_id, min(ea, eb) - max(sa, sb)))
    got = {(r.weekday, r.a_section_id, r.b_section_id, r.overlap_ms) for r in schedule.room_conflicts(df).collect()}
    assert got == want and want


def test_weekday_usage(spark):
    df = _meetings(spark)
    rows = df.collect()
    want = {}
    for r in rows:
        if r.building_name is None:
            continue
        for d in WEEKDAYS:
            s, e = r[f"{d}_meeting_start"], r[f"{d}_meeting_end"]
            if s is None:
                continue
            k = (r.term, r.building_name, d)
            m, mins = want.get(k, (0, 0.0))
            want[k] = (m + 1, mins + max(e - s, 0) / 60000)
    got = {(r.term, r.building_name, r.weekday): (r.meetings, r.minutes) for r in schedule.weekday_room_usage(df).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9


def test_room_timetable_equals_a_count_of_every_minute(spark):
    """Made-up bookings in whole minutes, with shared lectures, empty times and missing rooms."""
    draw, minute = random.Random(4), 60_000
    rows = []
    for i in range(90):
        start = draw.randrange(480, 900)
        end = start + draw.choice([-5, 0, 10, 50, 50, 75])
        rows.append(("T", f"S{i % 3}", f"C{i % 40}", i, draw.choice(["H", "H", None]), draw.choice(["1", "2", "3", None]), start * minute, end * minute))
        if i % 5 == 0:
            rows.append((*rows[-1][:3], 1_000 + i, *rows[-1][4:]))
    days = {f"{d}_meeting_{e}": F.col(e) if d == "tuesday" else F.lit(None).cast("int") for d in WEEKDAYS for e in ("start", "end")}
    meetings = spark.createDataFrame(rows, "term string, subject_code string, course_id string, position int, building_name string, "
                                           "room string, start int, end int").withColumns(days).drop("start", "end")
    want = []
    for room in "123":
        booked = {(*r[:3], *r[6:]) for r in rows if r[4] == "H" and r[5] == room and r[7] > r[6]}
        load = [sum(a <= m * minute < b for *_, a, b in booked) for m in range(1_100)]
        edges = [m for m in range(1, 1_100) if (load[m] > 0) != (load[m - 1] > 0)]
        spans = list(zip(edges[::2], edges[1::2], strict=True))
        for i, (a, b) in enumerate(spans):
            inside = sum(a * minute <= s < b * minute for *_, s, _ in booked)
            want.append(("T", "H", room, "tuesday", a * minute, b * minute, inside, max(load[a:b]), spans[i + 1][0] * minute if i + 1 < len(spans) else None))
    got = schedule.room_timetable(meetings)
    assert got.columns == ["term", "building_name", "room", "weekday", "period_start", "period_end", "bookings", "peak", "free_until"]
    assert sorted(map(tuple, got.collect())) == want and len(want) > 5
