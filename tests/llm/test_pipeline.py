"""Each stage of the corpus pipeline on small tables; all texts are made up for the tests."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.test_text_jobs import words

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture
def tables(spark, scratch):
    """A benchmark with one long and one short item, and labels that call shouted text bad."""
    spark.createDataFrame([(1, words(50, 30)), (2, "yes")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts], COLUMNS)


def run(name, spark, docs, folder):
    got = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert got.columns == docs.columns
    return {r.doc_id: r.text for r in got.collect()}


def test_quality_stage_drops_what_resembles_bad_documents(spark, tables):
    texts = [(i, words(i, 40) + "." if i % 2 else "BUY NOW!!! " * 20 + words(i, 3)) for i in range(240)]
    kept = run("quality", spark, docs_of(spark, texts), tables)
    assert kept == {i: t for i, t in texts if i % 2}


def test_near_duplicate_stage_keeps_one_of_each_group(spark, tables):
    text = words(1, 100)
    kept = run("near duplicates", spark, docs_of(spark, [(1, text), (2, text), (3, text + " end"), (4, words(2, 100)), (5, words(3, 3))]), tables)
    assert len(kept) == 3 and {4, 5} < kept.keys()


def test_repeat_stage_leaves_other_texts_alone(spark, tables):
    passage = "é" * 3 + words(4, 40)
    texts = {1: "a \ufffd b", 2: None, 3: "", 4: passage, 5: "É" + passage + " \ufffd tail"}
    kept = run("repeated passages", spark, docs_of(spark, texts.items()), tables)
    assert {i: kept[i] for i in (1, 2, 3, 4)} == {i: texts[i] for i in (1, 2, 3, 4)}
    assert kept[5].endswith(" \ufffd tail") and len(kept[5]) < 12


def test_benchmark_stage_ignores_short_items(spark, tables):
    texts = {1: "yes " * 30, 2: "so " + words(50, 30)[10:200] + " it", 3: None}
    assert run("benchmark overlap", spark, docs_of(spark, texts.items()), tables).keys() == {1, 3}


def test_packing_stage_places_every_document(spark, tables):
    docs = docs_of(spark, [(1, words(5, 3000)), (2, None), (3, "a")])
    assert {r.doc_id for r in corpus_pipeline.pack(spark, docs, tables).collect()} == {1, 2, 3}


SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from courselake.session import build_session
from courselake.llm.quality import fit_quality, score_quality
from courselake.llm.ranking import rank_documents
from courselake.llm.whitening import whiten
spark = build_session("local[2]")
docs = spark.createDataFrame([(i, "good text" if i % 2 else "BAD!!!") for i in range(40)], "doc_id long, text string")

def importable(batches):
    import importlib.util, pandas
    for batch in batches:
        yield pandas.DataFrame({"found": [importlib.util.find_spec("courselake") is not None]})

assert not docs.mapInPandas(importable, "found boolean").where("found").count(), "workers must not find the package here"
model = fit_quality(docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS quality"))
assert score_quality(docs, model).where("score > 0.5").count() == 20
assert rank_documents(docs, docs.limit(1).selectExpr("1 AS item_id", "'good' AS text")).count() == 20
assert whiten(docs.selectExpr("array(doc_id, doc_id % 3) AS embedding")).count() == 40
print("done")
"""


def test_workers_need_not_have_the_package(scratch):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", SCRIPT, str(Path(corpus_pipeline.__file__).parent)], cwd=scratch, env=env, capture_output=True, text=True)
    assert run.stdout.strip().endswith("done"), run.stderr[-3000:]
