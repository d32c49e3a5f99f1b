"""Jobs on the landed tables, checked against batch builds, plain Python and exact values."""

import json
import os
import tempfile
import time
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from courselake.maintenance import upkeep
from courselake.operators import clusters, ingest
from courselake.plans import catalog, grades, teachers
from courselake.plans import exports
from courselake.sinks.section_store import read_sections, upsert_sections
from courselake.sinks.tables import current_version, read_table, removable_versions, replace_table, table_versions
from courselake.sources.catalog import latest_usable_packages
from courselake.sources.fetch import fetch_all, fetch_by_key
from courselake.streaming import jobs
from courselake.tables import load

SECTION_COLS = jobs.STREAM_SECTION_COLUMNS


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.01"


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_upsert_in_two_batches_equals_one_pass(spark, small):
    responses = load(spark, small, "package_responses")
    courses = catalog.build_courses(spark, small)
    store = tempfile.mkdtemp(prefix="store-")
    split = datetime(2026, 3, 1)
    upsert_sections(spark, store, responses.where(F.col("fetched_at") < split), courses)
    upsert_sections(spark, store, responses.where(F.col("fetched_at") >= split), courses)
    # A batch replayed after a failure changes nothing.
    upsert_sections(spark, store, responses.where(F.col("fetched_at") >= split), courses)
    assert _rows(read_sections(spark, store), SECTION_COLS) == _rows(catalog.build_sections(spark, small), SECTION_COLS)


def _feed(spark, df, order_col, slices, start_fn, stops):
    root = tempfile.mkdtemp(prefix="arrivals-")
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    span = (hi - lo).total_seconds() or 1.0
    secs = F.expr(f"timestampdiff(SECOND, timestamp_ntz'{lo.isoformat(sep=' ')}', {order_col})")
    tagged = df.withColumn("_s", F.least(F.floor(secs * slices / span), F.lit(slices - 1)))
    checkpoint = tempfile.mkdtemp(prefix="ck-")
    table = f"{tempfile.mkdtemp(prefix='tbl-')}/t"
    fed = 0
    for stop in list(stops) + [slices]:
        while fed < stop:
            tagged.where(F.col("_s") == fed).drop("_s").coalesce(1).write.parquet(f"{root}/slice-{fed:03d}")
            fed += 1
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/slice-*")
        jobs.run_to_end(start_fn(stream, table, checkpoint))
    return jobs.stored(spark, table)


def test_stream_of_sections_survives_restarts(spark, small):
    responses = load(spark, small, "package_responses")
    courses = catalog.build_courses(spark, small)
    got = _feed(spark, responses, "landed_at", 5,
                lambda s, t, c: jobs.sections_stream(s, courses, t, c), stops=(1, 3))
    assert _rows(got, SECTION_COLS) == _rows(catalog.build_sections(spark, small), SECTION_COLS)


def test_stream_of_latest_packages_matches_batch(spark, small):
    responses = load(spark, small, "package_responses")
    got = _feed(spark, responses, "landed_at", 4, jobs.latest_packages_stream, stops=(2,))
    want = latest_usable_packages(responses).select(
        "term", "subject_code", "course_id", "response_id", "fetched_at",
        F.json_array_length("body").cast("int").alias("packages"))
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_hourly_rate_stream_counts_late_rows_once(spark, small):
    responses = load(spark, small, "package_responses")
    got = _feed(spark, responses, "landed_at", 4, jobs.hourly_rate_stream, stops=(2,))
    distinct = responses.dropDuplicates(["response_id"])
    want = distinct.groupBy(F.date_trunc("hour", "fetched_at").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(~F.col("ok")).alias("failed"),
        F.count_if(F.col("ok") & F.json_array_length("body").isNotNull()).alias("usable"))
    cols = ["window_start", "responses", "failed", "usable"]
    assert _rows(got, cols) == _rows(want, cols)


def test_teacher_profile_stream_matches_batch(spark, small):
    pages = load(spark, small, "teacher_pages")
    got = _feed(spark, pages, "fetched_at", 3, jobs.teacher_profiles_stream, stops=(1,))
    want = teachers.teachers_deduped(spark, small)
    cols = ["id", "page_id", "first_name", "last_name", "department", "avg_rating", "num_ratings"]
    assert _rows(got, cols) == _rows(want, cols)


def test_crawl_chain_matches_a_walk(spark, small):
    pages = load(spark, small, "teacher_pages").collect()
    by_crawl = defaultdict(list)
    for p in pages:
        try:
            body = json.loads(p.body)
        except (TypeError, ValueError):
            continue
        if not isinstance(body, dict) or body.get("errors"):
            continue
        t = ((body.get("data") or {}).get("search") or {}).get("teachers") or {}
        if not isinstance(t.get("edges"), list):
            continue
        by_crawl[p.crawl_id].append((p, (t.get("pageInfo") or {}).get("endCursor"), len(t["edges"])))
    want = []
    for crawl, items in by_crawl.items():
        starts = sorted((i for i in items if i[0].cursor is None), key=lambda i: (i[0].fetched_at, i[0].page_id))
        seen, cur, step = set(), starts[0] if starts else None, 0
        while cur is not None and cur[0].page_id not in seen:
            seen.add(cur[0].page_id)
            want.append((crawl, step, cur[0].page_id, cur[2]))
            nxt = sorted((i for i in items if i[0].cursor is not None and i[0].cursor == cur[1]),
                         key=lambda i: (i[0].fetched_at, i[0].page_id))
            cur, step = (nxt[0] if nxt else None), step + 1
    got = ingest.teacher_crawl_chain(load(spark, small, "teacher_pages")).collect()
    assert sorted((r.crawl_id, r.step, r.page_id, r.edges) for r in got) == sorted(want)
    assert sum(r.ends for r in got) == len(by_crawl)


def test_identity_clusters_match_union_find(spark, small):
    matches = teachers.build_matches(spark, small).collect()
    cleaned = teachers.build_cleaned(spark, small).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        parent[find(a)] = find(b)

    for m in matches:
        if m.best_course_match:
            union(("teacher", m.id), ("roster", m.best_course_match))
    for c in cleaned:
        if c.full_name:
            union(("teacher", c.id), ("name", c.full_name))
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = set()
    for members in groups.values():
        visible = [m for m in members if m[0] != "name"]
        if len(visible) >= 2:
            cluster = min(n for k, n in visible if k == "teacher")
            want |= {(n, k, cluster, len(visible)) for k, n in visible}
    got = clusters.instructor_identity_clusters(spark.createDataFrame(matches), spark.createDataFrame(cleaned))
    assert {(r.node, r.kind, r.cluster, r.size) for r in got.collect()} == want


def test_purge_keeps_cutoff_and_null_dates(spark):
    table = f"{tempfile.mkdtemp(prefix='purge-')}/t"
    rows = [(1, datetime(2026, 3, 15, 23, 59)), (2, datetime(2026, 3, 16)), (3, None), (3, None), (4, datetime(2026, 5, 1))]
    replace_table(spark.createDataFrame(rows, "id int, fetched_at timestamp_ntz"), table)
    report = upkeep.purge_older_than(spark, table, "fetched_at", datetime(2026, 4, 15), 30).first()
    assert (report.deleted, report.kept) == (1, 4)
    assert sorted(r.id for r in read_table(spark, table).collect()) == [2, 3, 3, 4]


def test_backup_skips_empty_and_restore_replaces(spark, small):
    out = tempfile.mkdtemp(prefix="backup-")
    responses = load(spark, small, "package_responses")
    empty = responses.where(F.lit(False))
    report = upkeep.backup_tables(spark, {"package_responses": responses, "nothing": empty}, out, date(2026, 5, 30))
    assert {(r.table_name, r.rows, r.written) for r in report.collect()} == {
        ("package_responses", responses.count(), True), ("nothing", 0, False)}
    assert not os.path.exists(upkeep.snapshot_path(out, "nothing", date(2026, 5, 30)))
    target = f"{out}/target"
    replace_table(responses.limit(3), target)
    restored = upkeep.restore_backup(spark, out, "package_responses", date(2026, 5, 30), target)
    assert sorted(map(tuple, restored.collect())) == sorted(map(tuple, responses.collect()))


def test_table_stats_reports_errors_and_goes_on(spark, small):
    rows = upkeep.table_stats(spark, {"teacher_pages": f"{small}/teacher_pages.parquet",
                                      "missing": f"{small}/no_such_table.parquet"}).collect()
    by_name = {r.table_name: r for r in rows}
    assert by_name["teacher_pages"].row_count == load(spark, small, "teacher_pages").count()
    assert by_name["teacher_pages"].size_mib is not None and by_name["teacher_pages"].error is None
    assert by_name["missing"].row_count is None and by_name["missing"].error


def test_replace_table_twice_keeps_only_the_last_load(spark):
    table = f"{tempfile.mkdtemp(prefix='replace-')}/t"
    replace_table(spark.createDataFrame([(1,), (2,)], "x int"), table, datetime(2026, 1, 1))
    replace_table(spark.createDataFrame([(3,)], "x int"), table, datetime(2026, 2, 1))
    assert [(r.x, r.created_at) for r in read_table(spark, table).collect()] == [(3, datetime(2026, 2, 1))]


def test_superseded_versions_can_go_after_a_while(spark, scratch):
    table = f"{scratch}/t"
    rows = [(1, datetime(2026, 1, 1)), (2, datetime(2026, 5, 1))]
    first = replace_table(spark.createDataFrame(rows, "id int, fetched_at timestamp_ntz"), table)
    second = replace_table(spark.createDataFrame(rows[1:], "id int, fetched_at timestamp_ntz"), table)
    assert upkeep.purge_older_than(spark, table, "fetched_at", datetime(2026, 4, 15), 30).first().deleted == 0
    versions = table_versions(spark, table).orderBy("written_at").collect()
    assert [v.version for v in versions] == [first, second, current_version(spark, table)]
    assert [v.superseded_at for v in versions] == [versions[1].written_at, versions[2].written_at, None]
    assert all(v.size_bytes > 0 for v in versions)
    cutoff = datetime(2026, 3, 16)
    assert [r.version for r in upkeep.versions_with_old_rows(spark, table, "fetched_at", cutoff).collect()] == [first]
    now = datetime.now(UTC).replace(tzinfo=None)
    assert removable_versions(spark, table, timedelta(hours=1), now).isEmpty()
    later = now + timedelta(hours=2)
    assert {r.version for r in removable_versions(spark, table, timedelta(hours=1), later).collect()} == {first, second}


class _Flaky:
    """Transport that fails a given number of times per key (made up for the test)."""

    def __init__(self, failures):
        self.failures = failures
        self.calls = defaultdict(int)

    def __call__(self, key):
        self.calls[key["k"]] += 1
        if self.calls[key["k"]] <= self.failures.get(key["k"], 0):
            raise ConnectionError("down")
        return "[]" if key["k"] != "html" else "<html>"


def test_fetch_retries():
    got = {r["k"]: r for r in fetch_all([{"k": k} for k in ("a", "b", "html")], _Flaky({"a": 2, "b": 99}), 3, 1)}
    assert (got["a"]["ok"], got["a"]["attempts"], got["a"]["body"]) == (True, 3, "[]")
    assert (got["b"]["ok"], got["b"]["attempts"], got["b"]["body"]) == (False, 4, None) and "down" in got["b"]["error"]
    assert (got["html"]["ok"], got["html"]["attempts"]) == (False, 4)


def test_retrying_keys_hold_up_no_others():
    keys = [{"k": "slow"}, {"k": "slower"}, *({"k": str(i)} for i in range(50))]
    order = [r["k"] for r in fetch_all(keys, _Flaky({"slow": 1, "slower": 2}), 2, 300, open_requests=2)]
    assert order[-2:] == ["slow", "slower"] and len(order) == 52


def test_request_rate_holds_for_retries_too():
    starts = []

    def service(key):
        starts.append(time.monotonic())
        raise ConnectionError("down")

    assert len(list(fetch_all([{"k": i} for i in range(10)], service, 1, 1, open_requests=8, gap=0.02))) == 10
    assert len(starts) == 20 and max(starts) - min(starts) >= 0.02 * 19 * 0.95


def test_fetch_by_key_in_tasks(spark):
    keys = spark.createDataFrame([("a",), ("b",), ("a",)], "k string")
    rows = fetch_by_key(keys, ["k"], _Flaky({"b": 99}), retries=1, delay_ms=1, partitions=2).collect()
    assert sorted((r.k, r.ok, r.attempts) for r in rows) == [("a", True, 1), ("b", False, 2)]


def test_dump_round_trip_on_tables(spark, small):
    back = exports.dump_round_trip(spark, small, tempfile.mkdtemp(prefix="dump-"))
    cleaned = teachers.build_cleaned(spark, small)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, cleaned.collect()))


def test_approximate_estimators_meet_their_bounds(spark, small):
    est = teachers.distinct_instructors_approx(spark, small)
    exact = catalog.build_instructors(spark, small).groupBy("term", "subject_code").agg(
        F.countDistinct("instructor_name").alias("exact"))
    for r in est.join(exact, ["term", "subject_code"]).collect():
        assert abs(r.instructors - r.exact) <= 0.05 * r.exact
    quart = teachers.department_rating_quantiles(spark, small).collect()
    t = teachers.build_profiles(spark, small)
    from courselake.operators.teachers import standardize_departments
    rated = t.where("num_ratings > 0").join(standardize_departments(t, load(spark, small, "department_aliases")), "id")
    values = defaultdict(list)
    for r in rated.select("canonical", "avg_rating").collect():
        values[r.canonical].append(r.avg_rating)
    for r in quart:
        v = values[r.canonical]
        assert r.rated == len(v)
        for q, x in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
            assert sum(1 for y in v if y < x) <= (q + 0.01) * len(v)
            assert sum(1 for y in v if y <= x) >= (q - 0.01) * len(v)


def test_course_grades_writes_table_and_rejects(spark, small):
    out = tempfile.mkdtemp(prefix="cg-")
    df = grades.course_grades(spark, small, out)
    assert df.count() > 0
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() > 0 and set(r.reason for r in rejects.collect()) <= {"failed", "not_json", "wrong_shape"}
