"""Name cleaning and variants; the placeholder names are made up for the tests."""

from pyspark.sql import functions as F

from courselake.functions.names import clean_name, match_key, name_variants

CLEAN_CASES = [
    ("  Dr.  Jane   Roe ", "Jane Roe"),
    ("Alexandra (Alex)", "Alexandra"),
    ("Roe.,", "Roe"),
    ("J.R.", "J.R"),
    (".", ""),
    (None, ""),
    ("O'Néil", "O'Néil"),
    ("MRS Roe", "Roe"),
    ("Drew Roe", "Drew Roe"),
    ("Dr.Roe", "Dr.Roe"),
    ("Prof. Dr. Roe", "Dr. Roe"),
    ("Roe. (x)", "Roe."),
    ("Professor Ann Lee", "Ann Lee"),
    (" Ann\tLee ", "Ann Lee"),
    ("Ann ()", "Ann ()"),
    ("An(n)a", "Ana"),
    ("Dr. (Ann) Roe", "Roe"),
]


def test_clean_name_cases(spark):
    df = spark.createDataFrame([(a,) for a, _ in CLEAN_CASES], "n string")
    got = [r.c for r in df.select(clean_name(F.col("n")).alias("c")).collect()]
    assert got == [b for _, b in CLEAN_CASES]


def test_variants_in_order(spark):
    df = spark.createDataFrame([("Jane Quinn Roe",), ("Jane Roe",), ("Roe",), ("",)], "n string")
    got = [r.v for r in df.select(name_variants(F.col("n")).alias("v")).collect()]
    assert got == [
        ["Jane Quinn Roe", "Jane Roe", "Roe, Jane", "Jane Q. Roe"],
        ["Jane Roe", "Roe, Jane"],
        ["Roe"],
        [],
    ]


def test_match_key_normalizes(spark):
    df = spark.createDataFrame([("Roe, Jane",), ("DOE  JOHN",), ("O'Néil-Smith",)], "n string")
    got = [r.k for r in df.select(match_key(F.col("n")).alias("k")).collect()]
    assert got == ["jane roe", "doe john", "nil o smith"]
