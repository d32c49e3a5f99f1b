"""Common lines against a direct search; all texts are made up for the tests."""

import random

import pytest

from courselake.llm.lines import drop_common_lines

UPPER = {c: c + 32 for c in range(65, 91)}


def key_of(line):
    return line.strip(" \t\n\v\f\r").translate(UPPER)


def direct_search(docs, min_docs=5, min_chars=40):
    holders = {}
    for doc, text, *_ in docs:
        for line in (text or "").split("\n"):
            if len(key_of(line)) >= min_chars:
                holders.setdefault(key_of(line), set()).add(-1 if doc is None else doc)
    gone = {key: max(ids) for key, ids in holders.items() if len(ids) >= min_docs}
    found = []
    for doc, text, *_ in docs:
        lines = (text or "").split("\n")
        stay = [x for x in lines if gone.get(key_of(x), doc) in (doc, -1 if doc is None else doc)]
        found.append((doc, "\n".join(stay), len(lines) - len(stay)))
    return found


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(3)
    lines = [f"{'Menü' if i % 3 else 'Menu'} entry {i} " + "x" * draw.choice([5, 24, 25, 26, 27, 60]) for i in range(60)]
    lines += ["", " ", "\t", "É" * 40, "é" * 40]

    def text():
        picked = draw.choices(lines, k=draw.randrange(1, 12)) + [f"only here {draw.random()} " + "y" * 40]
        draw.shuffle(picked)
        return "\n".join(draw.choice(["", " ", "\r", "\v\t"]) + draw.choice([x, x.upper() if x.isascii() else x]) + draw.choice(["", "  "])
                         for x in picked)

    rows = [(i, text()) for i in range(200)]
    rows += [(None, text()), (None, text()), (300, None), (301, ""), (302, "\n"), (5, rows[5][1]), (5, rows[5][1]), (6, text()), (-4, "z" * 50 + "\n" + lines[1])]
    return [(i, t, "kept", "row", "a") for i, t in rows]


def test_lines_equal_direct_search(spark, docs):
    got = drop_common_lines(spark.createDataFrame(docs, "doc_id long, text string, kept string, row string, a string"))
    assert sorted(got.columns) == ["a", "doc_id", "kept", "n_dropped", "row", "text"]
    order = repr
    assert sorted([(r.doc_id, r.kept, r.n_dropped) for r in got.collect()], key=order) == sorted(direct_search(docs), key=order)
    assert got.agg({"n_dropped": "sum"}).first()[0] > 100


def test_lines_of_few_documents_stay(spark, docs):
    table = spark.createDataFrame(docs[:4], "doc_id long, text string, kept string, row string, a string")
    assert all(r.kept == r.text for r in drop_common_lines(table).collect())
    assert drop_common_lines(table.limit(0)).count() == 0


def test_merged_runs_hold_every_line_once(spark):
    from courselake.llm.lines import LineRuns

    index = LineRuns(spark, fan_in=2)
    for first in (0, 5, 8, 20, 3):
        index.add(spark.range(first, first + 10).selectExpr("id AS a", "id AS b", f"{first} AS doc"))
    rows = sorted(r.a for run in index.runs() for r in run.collect())
    assert rows == [*range(18), *range(20, 30)] and len(index.runs()) == 2
    index.forget()
