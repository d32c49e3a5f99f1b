"""JSON validity tests agree with each other on unusual bodies; all bodies are made up for the tests."""

from pyspark.sql import functions as F

from courselake.functions.json import is_json, is_json_array, is_json_object, member_array_length, member_is_array

CASES = {
    # body: (valid, object, array, length of $.a.b)
    '{"a": {"b": [1, {"c": 2}, null]}}': (True, True, False, 3),
    '{"a": {"b": []}}': (True, True, False, 0),
    '{"a": {"b": "[1, 2]"}}': (True, True, False, None),
    '{"a": {"b": {"c": 1}}}': (True, True, False, None),
    '{"a": {"b": null}}': (True, True, False, None),
    '{"a": "text"}': (True, True, False, None),
    '{"x": 1, "x": 2}': (True, True, False, None),
    '[{"x": 1, "x": 2}]': (True, False, True, None),
    '5': (True, False, False, None),
    ' \n[5] ': (True, False, True, None),
    '[] junk': (False, False, False, None),
    '[]] [': (False, False, False, None),
    '[],[]': (False, False, False, None),
    '{"a": 1} {"a": 2}': (False, False, False, None),
    '': (False, False, False, None),
    None: (False, False, False, None),
    '{"a": {"b": [1': (False, False, False, None),
    '<html>busy</html>': (False, False, False, None),
}


def test_validity_of_unusual_bodies(spark):
    rows = spark.createDataFrame([(b,) for b in CASES], "body string").select(
        "body", is_json("body"), is_json_object("body"), is_json_array("body"),
        member_array_length("body", "$.a.b"), F.coalesce(member_is_array("body", "$.a.b"), F.lit(False))).collect()
    assert {r[0]: tuple(r[1:5]) for r in rows} == CASES
    assert all(r[5] == (r[4] is not None) for r in rows)
