"""Relational catalog tables from nested search hits and enrollment packages.

A sections row is an enrollment package; its nested ``sections`` are components,
each with its own type, capacity, instructors and meetings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselake.functions.keys import stable_uuid
from courselake.functions.names import strip_space
from courselake.functions.times import WEEKDAYS, clock_label

REQUEST_KEY = ["term", "subject_code", "course_id"]
PACKAGE_KEY = REQUEST_KEY + ["position"]

# Breadth columns and the breadth code each one holds.
BREADTHS = [
    ("social_science", "S"),
    ("humanities", "H"),
    ("biological_science", "B"),
    ("physical_science", "P"),
    ("natural_science", "N"),
    ("literature", "L"),
]

COURSE_COLUMNS = [
    "term", "course_id", "course_uuid", "subject_code", "course_designation", "course_title",
    "catalog_number", "course_description", "enrollment_prerequisites", "letters_and_science_credits",
    "full_course_designation", "minimum_credits", "maximum_credits", "general_education",
    "ethnic_studies", "social_science", "humanities", "biological_science", "physical_science",
    "natural_science", "literature", "level",
]


def leading_integer(text: Column) -> Column:
    """The leading decimal digits of a text as an integer; null without any."""
    digits = F.regexp_extract(text, r"^([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def catalog_courses(hit_rows: DataFrame, keep_null_ids: bool = False) -> DataFrame:
    """One course per (term, course_id): the first hit by (page_no, position), flattened.

    The key ``course_uuid`` is a hash of (term, subject_code, course_id), so it is the
    same on every run. Hits without a course id are left out, or count as one course
    per term with ``keep_null_ids``, for checks that report them.
    """
    hits = hit_rows if keep_null_ids else hit_rows.where(F.col("course_id").isNotNull())
    first = hits.groupBy("term", "course_id").agg(
        F.min(F.struct("page_no", "position", "hit")).alias("f")
    )
    h = F.col("f.hit")
    codes = F.coalesce(F.transform(h.getField("breadths"), lambda b: b.getField("code")), F.array())
    cols = {
        "term": F.col("term"),
        "course_id": F.col("course_id"),
        "course_uuid": stable_uuid(F.col("term"), h.getField("subject").getField("subjectCode"), F.col("course_id")),
        "subject_code": h.getField("subject").getField("subjectCode"),
        "course_designation": h.getField("courseDesignation"),
        "course_title": h.getField("title"),
        "catalog_number": leading_integer(h.getField("catalogNumber")),
        "course_description": h.getField("description"),
        "enrollment_prerequisites": h.getField("enrollmentPrerequisites"),
        "letters_and_science_credits": h.getField("lettersAndScienceCredits").getField("code"),
        "full_course_designation": h.getField("fullCourseDesignation"),
        "minimum_credits": h.getField("minimumCredits").cast("int"),
        "maximum_credits": h.getField("maximumCredits").cast("int"),
        "general_education": h.getField("generalEd").getField("code"),
        "ethnic_studies": h.getField("ethnicStudies").getField("code"),
    }
    for name, code in BREADTHS:
        cols[name] = F.when(F.array_contains(codes, F.lit(code)), F.lit(code))
    cols["level"] = F.get(h.getField("levels"), 0).getField("code")
    return first.select(*[cols[c].alias(c) for c in COURSE_COLUMNS])


def _default_text(c: Column, default: str = "UNKNOWN") -> Column:
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))


def binding_enrollment(components: Column) -> Column:
    """(capacity, enrolled) of the component with the smallest capacity above 0.

    The earliest wins a tie; without any positive capacity the first component is
    used; without components both are 0. Null counts are 0.
    """
    indexed = F.transform(
        components,
        lambda c, i: F.struct(
            F.coalesce(c.getField("enrollmentStatus").getField("capacity"), F.lit(0)).alias("capacity"),
            i.alias("pos"),
            F.coalesce(c.getField("enrollmentStatus").getField("currentlyEnrolled"), F.lit(0)).alias("enrolled"),
        ),
    )
    positive = F.array_min(F.filter(indexed, lambda s: s.getField("capacity") > 0))
    first = F.get(indexed, 0)
    zero = F.struct(F.lit(0).alias("capacity"), F.lit(0).alias("pos"), F.lit(0).alias("enrolled"))
    return F.coalesce(positive, first, zero)


SECTION_COLUMNS = [
    "term", "subject_code", "course_id", "position", "section_id", "course_uuid", "catalog_number",
    "status", "available_seats", "waitlist_total", "capacity", "enrolled", "instruction_mode",
    "is_asynchronous",
]


def flatten_sections(packages: DataFrame, *keep: str) -> DataFrame:
    """One row per package with defaults applied and the binding component's enrollment.

    Columns of ``packages`` named in ``keep`` stay.
    """
    p = F.col("pkg")
    binding = binding_enrollment(p.getField("sections"))
    status = p.getField("packageEnrollmentStatus")
    return packages.select(
        *PACKAGE_KEY,
        *keep,
        p.getField("enrollmentClassNumber").alias("section_id"),
        p.getField("catalogNumber").alias("catalog_number"),
        _default_text(status.getField("status")).alias("status"),
        F.coalesce(status.getField("availableSeats"), F.lit(0)).cast("int").alias("available_seats"),
        F.coalesce(status.getField("waitlistTotal"), F.lit(0)).cast("int").alias("waitlist_total"),
        binding.getField("capacity").cast("int").alias("capacity"),
        binding.getField("enrolled").cast("int").alias("enrolled"),
        _default_text(F.get(p.getField("sections"), 0).getField("instructionMode")).alias("instruction_mode"),
        F.coalesce(p.getField("isAsynchronous"), F.lit(False)).alias("is_asynchronous"),
    )


def catalog_sections(packages: DataFrame, courses: DataFrame) -> DataFrame:
    """The sections table: flattened packages with the catalog course key.

    ``courses`` has one row per (term, course_id), so the left join never adds rows.
    At scale it is far smaller than the packages and adaptive execution turns the
    join into a broadcast once the measured size allows it.
    """
    flat = flatten_sections(packages)
    keys = courses.select("term", "course_id", "course_uuid")
    return flat.join(keys, ["term", "course_id"], "left").select(*SECTION_COLUMNS)


def section_instructors(packages: DataFrame) -> DataFrame:
    """Instructors of each package's first component, one row per non-blank name."""
    instructors = F.get(F.col("pkg.sections"), 0).getField("instructors")
    exploded = packages.select(
        *PACKAGE_KEY,
        F.col("pkg.enrollmentClassNumber").alias("section_id"),
        F.posexplode(instructors).alias("instructor_position", "i"),
    )
    name = strip_space(
        F.concat(
            F.coalesce(F.col("i.name.first"), F.lit("")), F.lit(" "), F.coalesce(F.col("i.name.last"), F.lit(""))
        )
    )
    return exploded.select(
        *PACKAGE_KEY,
        F.col("instructor_position").cast("int"),
        "section_id",
        name.alias("instructor_name"),
    ).where(F.col("instructor_name") != "")


MEETING_COLUMNS = (
    PACKAGE_KEY
    + ["component", "section_id", "meeting_type", "meeting_number", "meeting_days", "start_time",
       "end_time", "building_name", "room", "location"]
    + [f"{d}_meeting_{e}" for d in WEEKDAYS for e in ("start", "end")]
)


def section_meetings(packages: DataFrame, offset_hours: int = -6) -> DataFrame:
    """Each component's first CLASS meeting with display times and weekday slots.

    Display times are shifted by ``offset_hours``; weekday slot columns keep the
    unshifted milliseconds. Weekend days are ignored.
    """
    comps = packages.select(
        *PACKAGE_KEY,
        F.col("pkg.enrollmentClassNumber").alias("section_id"),
        F.posexplode("pkg.sections").alias("component", "c"),
    )
    first_class = F.get(F.filter("c.classMeetings", lambda m: m.getField("meetingType") == "CLASS"), 0)
    with_meeting = comps.select("*", first_class.alias("m")).where(F.col("m").isNotNull())
    m = F.col("m")
    start = m.getField("meetingTimeStart")
    end = m.getField("meetingTimeEnd")
    building = m.getField("building")
    building_name = F.nullif(building.getField("buildingName"), F.lit(""))
    room = F.nullif(m.getField("room"), F.lit(""))
    location = F.when(
        building.isNotNull(),
        strip_space(F.concat(F.coalesce(building.getField("buildingName"), F.lit("")), F.lit(" "),
                        F.coalesce(m.getField("room"), F.lit("")))),
    )
    days = m.getField("meetingDaysList")
    cols = [
        *[F.col(c) for c in PACKAGE_KEY],
        F.col("component").cast("int").alias("component"),
        F.col("section_id"),
        F.col("c.type").alias("meeting_type"),
        m.getField("meetingOrExamNumber").cast("int").alias("meeting_number"),
        F.nullif(m.getField("meetingDays"), F.lit("")).alias("meeting_days"),
        clock_label(start, offset_hours).alias("start_time"),
        clock_label(end, offset_hours).alias("end_time"),
        building_name.alias("building_name"),
        room.alias("room"),
        location.alias("location"),
    ]
    for day in WEEKDAYS:
        on_day = F.coalesce(F.exists(days, lambda d: F.upper(d) == day.upper()), F.lit(False))
        cols.append(F.when(on_day, start).cast("int").alias(f"{day}_meeting_start"))
        cols.append(F.when(on_day, end).cast("int").alias(f"{day}_meeting_end"))
    return with_meeting.select(*cols)


def meeting_labels(packages: DataFrame, offset_hours: int = -6) -> DataFrame:
    """``<days> <start>-<end>`` of each package's first package-level meeting, else Online."""
    first = F.get(F.col("pkg.classMeetings"), 0)
    label = F.concat(
        F.coalesce(first.getField("meetingDays"), F.lit("")),
        F.lit(" "),
        F.coalesce(clock_label(first.getField("meetingTimeStart"), offset_hours), F.lit("")),
        F.lit("-"),
        F.coalesce(clock_label(first.getField("meetingTimeEnd"), offset_hours), F.lit("")),
    )
    has_meetings = F.coalesce(F.size("pkg.classMeetings"), F.lit(0)) > 0
    return packages.select(*PACKAGE_KEY, F.when(has_meetings, label).otherwise(F.lit("Online")).alias("label"))


OFFERED_STATUSES = ["OPEN", "WAITLISTED", "CLOSED"]


def offered_courses(courses: DataFrame, packages: DataFrame, term: str | None = None) -> DataFrame:
    """Catalog courses with a published package whose status is open, waitlisted or closed."""
    offered = packages.where(
        (F.col("pkg.published") == F.lit(True)) & F.col("pkg.packageEnrollmentStatus.status").isin(*OFFERED_STATUSES)
    ).select(*REQUEST_KEY)
    selected = courses if term is None else courses.where(F.col("term") == term)
    if term is not None:
        offered = offered.where(F.col("term") == term)
    kept = selected.select("term", "course_id", "subject_code").join(offered, REQUEST_KEY, "left_semi")
    return kept.select("term", "course_id", "subject_code")


def first_catalog_hits(hit_rows: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` hits of each term in response order (page, position, response id).

    Each task keeps only its own first ``n`` rows per term before the shuffle, so a
    term with many hits sends at most ``n`` rows per task.
    """
    order = ["page_no", "position", "response_id"]
    w = Window.partitionBy("term").orderBy(*order)
    pre = hit_rows.select("term", "course_id", *order).withColumn("rank", F.row_number().over(w))
    return pre.where(F.col("rank") <= n).select("term", F.col("rank").cast("int"), "course_id")


def class_schedule(courses: DataFrame, sections: DataFrame, instructors: DataFrame, meetings: DataFrame) -> DataFrame:
    """One row per section with its course's names, its instructors and its meetings, both in order."""
    names = instructors.groupBy(*PACKAGE_KEY).agg(F.array_sort(F.collect_list(F.struct("instructor_position", "instructor_name"))).alias("i"))
    times = meetings.groupBy(*PACKAGE_KEY).agg(F.array_sort(F.collect_list(F.struct(
        "component", "meeting_type", "meeting_days", "start_time", "end_time", "location"))).alias("meetings"))
    titles = courses.select("term", "course_id", "full_course_designation", "course_title")
    joined = sections.join(titles, ["term", "course_id"], "left").join(names, PACKAGE_KEY, "left").join(times, PACKAGE_KEY, "left")
    return joined.select(
        *PACKAGE_KEY, "section_id", "full_course_designation", "course_title", "status", "available_seats", "capacity", "enrolled",
        F.coalesce("i.instructor_name", F.array().cast("array<string>")).alias("instructors"),
        F.coalesce("meetings", F.array().cast(times.schema["meetings"].dataType)).alias("meetings"))


def courses_with_grades(courses: DataFrame, course_grades: DataFrame) -> DataFrame:
    """Catalog courses with the grade statistics of the same full designation."""
    per_name = course_grades.groupBy("course_name").agg(
        F.min(F.struct("course_uuid", "cumulative_gpa", "median_grade")).alias("g")
    )
    return courses.join(
        per_name, courses["full_course_designation"] == per_name["course_name"], "left"
    ).select(
        "term", "course_id", "full_course_designation",
        F.col("g.course_uuid").alias("grade_course_uuid"),
        F.col("g.cumulative_gpa").alias("cumulative_gpa"),
        F.col("g.median_grade").alias("median_grade"),
    )


def term_catalog_changes(courses: DataFrame) -> DataFrame:
    """Courses added, dropped and kept between each term and the previous one (text order).

    Each term's courses are looked up in the previous term by (term, course_id);
    dropped courses are the previous term's size minus the kept ones, so no course
    list is ever gathered in one place.
    """
    presence = courses.select("term", "course_id").distinct()
    sizes = presence.groupBy(F.col("term").alias("previous_term")).agg(F.count(F.lit(1)).alias("previous_size"))
    previous = sizes.select(
        F.col("previous_term").alias("term"),
        F.lag("previous_term").over(Window.orderBy("previous_term")).alias("previous_term"),
    ).where(F.col("previous_term").isNotNull())
    current = presence.join(previous, "term")
    in_previous = presence.select(F.col("term").alias("previous_term"), "course_id", F.lit(True).alias("in_prev"))
    flagged = current.join(in_previous, ["previous_term", "course_id"], "left")
    counts = flagged.groupBy("term", "previous_term").agg(
        F.count_if(F.col("in_prev").isNull()).alias("added"),
        F.count_if(F.col("in_prev").isNotNull()).alias("kept"),
    )
    return counts.join(sizes, "previous_term").select(
        "term", "previous_term", "added", (F.col("previous_size") - F.col("kept")).alias("dropped"), "kept"
    )


def credit_load_by_subject(courses: DataFrame) -> DataFrame:
    """Per term and subject code: courses and sums of minimum and maximum credits."""
    return courses.groupBy("term", "subject_code").agg(
        F.count(F.lit(1)).alias("courses"),
        F.sum("minimum_credits").cast("bigint").alias("min_credits"),
        F.sum("maximum_credits").cast("bigint").alias("max_credits"),
        F.count_if(F.col("maximum_credits") > F.col("minimum_credits")).alias("variable"),
    )


def seat_availability_by_subject(sections: DataFrame) -> DataFrame:
    """Per term and subject code: packages, capacity, enrollment, open share, waitlist."""
    return sections.groupBy("term", "subject_code").agg(
        F.count(F.lit(1)).alias("packages"),
        F.sum("capacity").cast("bigint").alias("capacity"),
        F.sum("enrolled").cast("bigint").alias("enrolled"),
        (F.count_if(F.col("status") == "OPEN") / F.count(F.lit(1))).cast("double").alias("open_share"),
        F.sum("waitlist_total").cast("bigint").alias("waitlisted"),
    )


def waitlist_pressure(sections: DataFrame, n: int = 100) -> DataFrame:
    """Per term, the ``n`` packages with the most waitlisted students per seat."""
    scored = sections.where(F.col("capacity") > 0).withColumn(
        "pressure", F.col("waitlist_total").cast("double") / F.col("capacity")
    )
    w = Window.partitionBy("term").orderBy(
        F.desc("pressure"), F.desc("waitlist_total"), "section_id", "subject_code", "course_id", "position"
    )
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "term", F.col("rank").cast("int"), "section_id", "subject_code", "course_id",
        "waitlist_total", "capacity", "pressure",
    )


def instructor_load(instructors: DataFrame, sections: DataFrame) -> DataFrame:
    """Per term and instructor name: distinct packages taught and their seats."""
    taught = instructors.select(*PACKAGE_KEY, "instructor_name").distinct()
    seats = sections.select(*PACKAGE_KEY, "capacity", "enrolled")
    return taught.join(seats, PACKAGE_KEY, "left").groupBy("term", "instructor_name").agg(
        F.count(F.lit(1)).alias("sections"),
        F.sum("capacity").cast("bigint").alias("capacity"),
        F.sum("enrolled").cast("bigint").alias("enrolled"),
    )
