"""Jobs that rate section instructors parse the package responses only once."""

import json
from datetime import datetime

import pytest

from courselake.plans import overviews, teachers, upkeep
from courselake.sources.catalog import package_elements

PROFILE = ("id string, legacy_id string, first_name string, last_name string, department string, avg_rating double, "
           "num_ratings int, avg_difficulty double, would_take_again_percent double")
INSTRUCTOR = "term string, subject_code string, course_id string, position int, instructor_position int, instructor_name string"


def test_section_ratings_build_the_instructors_once(spark, monkeypatch):
    built = []

    def build_instructors(_spark, base_dir):
        built.append(base_dir)
        # Names made up for the test.
        return spark.createDataFrame([("T", "S", "C", 0, 0, "Ann Lee"), ("T", "S", "C", 0, 1, "Bo Kim")], INSTRUCTOR)

    profiles = spark.createDataFrame([("a", "1", "Ann", "Lee", "D", 4.5, 3, 2.0, 50.0)], PROFILE)
    monkeypatch.setattr(teachers, "build_instructors", build_instructors)
    monkeypatch.setattr(teachers, "build_profiles", lambda *_: profiles)
    ratings = teachers.build_section_ratings(spark, "base").orderBy("instructor_position").collect()
    assert [(r.instructor_name, r.teacher_id, r.avg_rating) for r in ratings] == [("Ann Lee", "a", 4.5), ("Bo Kim", None, None)]
    assert built == ["base"]


class Matched(Exception):
    """Ends a job once it has handed on its instructors."""


def _responses(spark):
    # A package response made up for the test.
    body = json.dumps([{"sections": [{"instructors": [{"name": {"first": "Ann", "last": "Lee"}}]}]}])
    return spark.createDataFrame([(1, "T", "S", "C", True, body, datetime(2026, 3, 1))],
                                 "response_id long, term string, subject_code string, course_id string, ok boolean, body string, fetched_at timestamp_ntz")


def _stop_with(names):
    def stop(_spark, _base_dir, _match_dir=None, instructors=None):
        names.extend(r.instructor_name for r in instructors.collect())
        raise Matched

    return stop


def test_full_refresh_matches_with_the_packages_it_has_parsed(spark, monkeypatch):
    names = []
    monkeypatch.setattr(upkeep, "inputs", lambda *_: [None, None, _responses(spark), None])
    monkeypatch.setattr(upkeep.catalog_plans, "build_courses", lambda *_: None)
    monkeypatch.setattr(upkeep.teacher_plans, "build_matches", _stop_with(names))
    with pytest.raises(Matched):
        upkeep.full_refresh(spark, "base", run_ts=datetime(2026, 3, 2))
    assert names == ["Ann Lee"]


def test_course_guide_rates_with_the_packages_it_has_parsed(spark, monkeypatch):
    names = []
    monkeypatch.setattr(overviews, "packages", lambda *_: package_elements(_responses(spark)))
    for name in ("build_courses", "build_course_grades"):
        monkeypatch.setattr(overviews, name, lambda *_: None)
    monkeypatch.setattr(overviews.catalog_ops, "courses_with_grades", lambda *_: None)
    monkeypatch.setattr(overviews, "build_section_ratings", _stop_with(names))
    with pytest.raises(Matched):
        overviews.course_guide(spark, "base")
    assert names == ["Ann Lee"]
