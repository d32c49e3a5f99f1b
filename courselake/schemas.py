"""Declared schemas of the landed JSON bodies and of the CSV layouts.

Identifiers and course numbers are text so that leading zeros and letter suffixes
survive; no schema is ever inferred from the data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


HISTOGRAM = _s(
    ("aCount", LongType()),
    ("abCount", LongType()),
    ("bCount", LongType()),
    ("bcCount", LongType()),
    ("cCount", LongType()),
    ("dCount", LongType()),
    ("fCount", LongType()),
)

# One page of the grade service's course listing.
LISTING_PAGE = _s(
    (
        "results",
        ArrayType(
            _s(
                ("uuid", StringType()),
                ("number", StringType()),
                ("name", StringType()),
                ("subjects", ArrayType(_s(("abbreviation", StringType())))),
            )
        ),
    ),
    ("nextPageUrl", StringType()),
)

# One grade report of a course: an overall histogram and offerings, newest first.
GRADE_REPORT = _s(
    ("courseUuid", StringType()),
    ("cumulative", HISTOGRAM),
    ("courseOfferings", ArrayType(_s(("termCode", StringType()), ("cumulative", HISTOGRAM)))),
)

_CODE = _s(("code", StringType()))

# One course hit of a catalog search response (already typed in the landed table).
CATALOG_HIT = _s(
    ("courseId", StringType()),
    ("catalogNumber", StringType()),
    ("subject", _s(("subjectCode", StringType()))),
    ("courseDesignation", StringType()),
    ("fullCourseDesignation", StringType()),
    ("minimumCredits", IntegerType()),
    ("maximumCredits", IntegerType()),
    ("title", StringType()),
    ("description", StringType()),
    ("enrollmentPrerequisites", StringType()),
    ("generalEd", _CODE),
    ("ethnicStudies", _CODE),
    ("lettersAndScienceCredits", _CODE),
    ("breadths", ArrayType(_CODE)),
    ("levels", ArrayType(_CODE)),
)

_BUILDING = _s(("buildingName", StringType()))

MEETING = _s(
    ("meetingType", StringType()),
    ("meetingOrExamNumber", IntegerType()),
    ("meetingDays", StringType()),
    ("meetingDaysList", ArrayType(StringType())),
    ("meetingTimeStart", LongType()),
    ("meetingTimeEnd", LongType()),
    ("building", _BUILDING),
    ("room", StringType()),
)

COMPONENT = _s(
    ("type", StringType()),
    ("instructionMode", StringType()),
    ("instructors", ArrayType(_s(("name", _s(("first", StringType()), ("last", StringType())))))),
    ("enrollmentStatus", _s(("capacity", IntegerType()), ("currentlyEnrolled", IntegerType()))),
    ("classMeetings", ArrayType(MEETING)),
)

# One enrollment package; a package response body is a JSON array of these.
PACKAGE = _s(
    ("enrollmentClassNumber", StringType()),
    ("courseId", StringType()),
    ("subjectCode", StringType()),
    ("catalogNumber", StringType()),
    ("published", BooleanType()),
    ("isAsynchronous", BooleanType()),
    (
        "packageEnrollmentStatus",
        _s(("status", StringType()), ("availableSeats", IntegerType()), ("waitlistTotal", IntegerType())),
    ),
    ("classMeetings", ArrayType(MEETING)),
    ("sections", ArrayType(COMPONENT)),
)

PACKAGE_ARRAY = ArrayType(PACKAGE)

TEACHER_NODE = _s(
    ("id", StringType()),
    ("legacyId", StringType()),
    ("firstName", StringType()),
    ("lastName", StringType()),
    ("department", StringType()),
    ("avgRating", DoubleType()),
    ("numRatings", IntegerType()),
    ("avgDifficulty", DoubleType()),
    ("wouldTakeAgainPercent", DoubleType()),
    ("school", _s(("name", StringType()), ("id", StringType()))),
)

# One cursor page of the rating site's GraphQL search.
TEACHER_PAGE = _s(
    ("errors", ArrayType(_s(("message", StringType())))),
    (
        "data",
        _s(
            (
                "search",
                _s(
                    (
                        "teachers",
                        _s(
                            ("edges", ArrayType(_s(("cursor", StringType()), ("node", TEACHER_NODE)))),
                            ("pageInfo", _s(("hasNextPage", BooleanType()), ("endCursor", StringType()))),
                            ("resultCount", IntegerType()),
                        ),
                    ),
                ),
            ),
        ),
    ),
)

# CSV layout of exported teachers (values quoted, with header).
TEACHER_CSV = _s(
    ("ID", StringType()),
    ("LegacyID", StringType()),
    ("FirstName", StringType()),
    ("LastName", StringType()),
    ("Department", StringType()),
    ("AvgRating", DoubleType()),
    ("NumRatings", IntegerType()),
    ("AvgDifficulty", DoubleType()),
    ("WouldTakeAgainPercent", DoubleType()),
)

# CSV layout of exported sections.
SECTION_CSV = _s(
    ("section_id", StringType()),
    ("course_id", StringType()),
    ("subject_code", StringType()),
    ("catalog_number", StringType()),
    ("instructors", StringType()),
    ("status", StringType()),
    ("available_seats", IntegerType()),
    ("waitlist_total", IntegerType()),
    ("capacity", IntegerType()),
    ("enrolled", IntegerType()),
    ("instruction_mode", StringType()),
    ("is_asynchronous", BooleanType()),
)

# Typed teacher rows held in SQL insert dumps.
DUMP_TEACHER = _s(
    ("uid", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("department", StringType()),
    ("avg_rating", DoubleType()),
    ("num_ratings", IntegerType()),
    ("avg_difficulty", DoubleType()),
    ("would_take_again_percent", DoubleType()),
)
