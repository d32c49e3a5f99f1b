"""Training-text operators against brute force and round trips; all rows are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courselake.llm.archives import CaptureIndex, read_archives, write_archives
from courselake.llm.contamination import benchmark_hits
from courselake.llm.fingerprints import compare_with_edits
from courselake.llm.near_duplicates import FREQUENCY_SLOTS, keep_one_per_class, mark_wanted, near_duplicates, open_links, open_members
from courselake.llm.packing import pack_documents, place_pieces
from courselake.llm.quality import FEATURES, AdditiveModel, fit_quality, score_quality
from courselake.llm.repeats import remove_repeats
from courselake.llm.sharding import assign_shards, slot_table
from courselake.llm.token_files import TokenFile, encode_file, read_token_files, write_token_files
from courselake.llm.url_rules import judge_urls

DOCS = "doc_id long, text string, slot string, overlap string, score string, spans string, node string"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeghilmnorstuéñ") for _ in range(draw.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and long texts, copies, a repeated row, and columns named like results."""
    long = words(1, 300)
    texts = [(1, long), (2, long), (3, long.replace(" ", "  ", 5) + " end"), (4, None), (5, ""), (6, "a\n \n b   c \t d"),
             (7, words(2, 60) + long[200:900]), (8, "x" * 3000), (9, "!!! ???"), (11, "a <|endoftext|> b<|endoftext|>\n <|endoftext|>"), (12, "<|endoftext|>"), (None, words(3, 40)), (10, words(4, 20_000)),
             (7, words(2, 60) + long[200:900]), (7, words(5, 50))]
    return spark.createDataFrame([(i, t, "s", "o", "c", "p", "n") for i, t in texts], DOCS)


def ids_of(text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(odd_docs):
    rows = sorted(read_token_files(write_token_files(odd_docs)).collect(), key=lambda r: r.start)
    want = sorted((r.doc_id if r.doc_id is not None else -1, ids_of(r.text) + [2]) for r in odd_docs.collect())
    got = sorted((r.doc_id if r.doc_id is not None else -1, np.frombuffer(r.ids, "<u4").tolist()) for r in rows)
    assert got == want
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert [r.doc_id for r in rows if r.doc_id is not None] == sorted(r.doc_id for r in rows if r.doc_id is not None)


def test_single_tokens_of_a_file():
    ids = np.random.default_rng(1).integers(0, 1 << 20, 5000) >> np.random.default_rng(2).integers(0, 20, 5000)
    file = TokenFile(encode_file([1, None], [ids[:10].astype("<u4").tobytes(), ids[10:].astype("<u4").tobytes()]))
    assert [file.token(i) for i in range(len(ids))] == ids.tolist() == file.all_ids().tolist()


def test_empty_token_file():
    assert len(TokenFile(encode_file([5], [b""])).all_ids()) == 0


def test_packing_keeps_every_token_once(odd_docs):
    rows = pack_documents(odd_docs, max_tokens=128).collect()
    total = sum(len(ids_of(r.text)) + 1 for r in odd_docs.collect())
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == total
    for pieces in by_sequence.values():
        pieces.sort()
        assert [at for at, _ in pieces] == np.cumsum([0, *(n for _, n in pieces)])[:-1].tolist()
        assert sum(n for _, n in pieces) <= 128


def test_pieces_fill_sequences():
    lengths = np.random.default_rng(3).integers(1, 500, 400)
    placed = place_pieces(lengths, 100)
    assert len({p[3] for p in placed}) == -(-lengths.sum() // 100)


def test_overlap_equals_direct_search(spark, odd_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    items = [("a", texts[10][5000:5200]), ("b", "X" * 3000), ("c", None), ("d", ""), (None, "a b")]
    hits = benchmark_hits(odd_docs, spark.createDataFrame(items, "item_id string, text string"))
    got = {r.doc_id: (r.overlap["n_words"], len(r.overlap["hit"]), r.overlap["items"]) for r in hits.collect()}
    assert got[10][1] >= 10 and got[10][2] == ["a"]
    assert got[8] == (1, 1, ["b"]) and got[6] == (4, 2, [""]) and got[4] == (0, 0, [])
    assert benchmark_hits(odd_docs, spark.createDataFrame([], "item_id string, text string")).count() == odd_docs.count()


@pytest.mark.parametrize("places", [4_000, 2])
def test_repeats_equal_direct_search(spark, odd_docs, monkeypatch, places):
    """Passages in other surroundings everywhere, at the ends of texts too; few places may be compared at once."""
    monkeypatch.setattr("courselake.llm.repeats.GROUP_PLACES", places)
    passage, draw = words(30, 50), random.Random(31)
    texts = [(words(100 + i, 9) * draw.randrange(2) + passage[draw.randrange(90):][:draw.randrange(90, 300)] + words(200 + i, 7) * draw.randrange(2)) for i in range(60)]
    docs = odd_docs.unionByName(odd_docs.where("doc_id is null")).unionByName(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"), allowMissingColumns=True)
    order = F.struct(F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))
    rows = remove_repeats(docs).withColumn("order", order).collect()
    assert len(rows) == docs.count()
    seen, want = set(), {}
    for key, text in sorted({(tuple(r.order), r.text or "") for r in rows}):
        data, gone = text.encode(), set()
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(data[at:at + 100])
        want[key] = bytes(b for i, b in enumerate(data) if i not in gone)
    for r in rows:
        assert bytes(r.kept) == want[tuple(r.order)], r.doc_id


def test_filter_keeps_every_wanted_text(spark):
    rows = spark.range(20_000).select("id", F.unhex(F.md5(F.col("id").cast("string"))).alias("node"))
    wanted = rows.where("id % 7 = 0")
    kept = {r.id for r in mark_wanted(rows, wanted.select("node")).where("_marked").collect()}
    assert kept >= set(range(0, 20_000, 7)) and len(kept) < 3_000
    assert mark_wanted(rows, wanted.limit(0)).where("_marked").isEmpty()


def test_near_duplicate_classes(odd_docs):
    rows = near_duplicates(odd_docs).collect()
    classes = {r.id: r.class_id for r in rows}
    assert len(rows) == odd_docs.count()
    assert classes[1] == classes[2] == classes[3] == 1 and classes[5] == 4 and classes[10] == 10
    kept = keep_one_per_class(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.where("doc_id in (1, 2, 3)").count() == 1 and kept.where("doc_id in (4, 5)").count() == 1


def test_large_buckets_leave_no_pair_open(spark, monkeypatch):
    """Forty texts share a bucket; thirty are one class, and alike texts outside it must still meet."""
    monkeypatch.setattr("courselake.llm.near_duplicates.BLOCK", 4)
    draw = np.random.default_rng(3)
    samples = [draw.integers(0, 60_000, 48).astype("<u2") for _ in range(40)]
    texts = [words(i, 60).encode() for i in range(40)]
    for same, other in ((35, 31), (5, 39), (33, 34)):
        samples[same] = samples[other]
        texts[same] = texts[other] + b" end" if same != 33 else texts[same]
    name = [bytes([i]) for i in range(40)]
    nodes = spark.createDataFrame([(name[i], samples[i].tobytes(), texts[i]) for i in range(40)], "node binary, samples binary, text binary")
    members = spark.createDataFrame([(7, n, 40) for n in name], "key long, node binary, count long")
    labels = spark.createDataFrame([(name[i], name[0]) for i in range(30)], "node binary, label binary")
    rarity = spark.sparkContext.broadcast(np.ones(FREQUENCY_SLOTS))
    found = open_links(open_members(members, labels).join(nodes, "node"), rarity, 0.8).collect()
    assert {frozenset((r.v[0], r.u[0])) for r in found} == {frozenset((35, 31)), frozenset((39, 5))}


def test_fingerprints(odd_docs):
    rows = compare_with_edits(odd_docs).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == odd_docs.count()
    assert by_id[1].fingerprint == by_id[2].fingerprint and by_id[1].near_next == 1
    assert by_id[10].near_edited > 0.5 > by_id[10].near_next


def test_likeness_follows_from_the_fingerprints(odd_docs):
    """All of a fingerprint counts, so two of them are enough to compare texts."""
    for r in compare_with_edits(odd_docs).collect():
        a, b = ({text[i:i + 8] for i in range(0, len(text), 8)} for text in (r.fingerprint, r.edited_fingerprint))
        assert r.near_edited == pytest.approx(2 * len(a & b) / (len(a) + len(b)))


def test_many_files_are_read_by_many_tasks(spark, odd_docs, monkeypatch):
    monkeypatch.setattr("courselake.llm.token_files.FILE_TOKENS", 300)
    files = write_token_files(odd_docs)
    assert read_token_files(files).select(F.spark_partition_id()).distinct().count() > 5 and files.count() >= 8
    monkeypatch.setattr("courselake.llm.archives.BLOCK_CAPTURES", 10)
    pages = spark.range(400).selectExpr("id AS page_id", "'http://a.org/' || id AS url", "'text ' || id AS html")
    records = read_archives(write_archives(pages))
    assert records.select(F.spark_partition_id()).distinct().count() > 5 and records.count() == 400


def test_long_texts_share_one_passage(spark):
    passage = words(20, 60)
    texts = [f"{words(21, 9_000)} {passage} {words(22, 500)}", f"{words(23, 300)} {passage} {words(24, 9_000)}"]
    rows = compare_with_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(0.002 < r.near_next < 0.02 for r in rows)
    shared = set.intersection(*({a.hash for a in r.anchors} for r in rows))
    places = [[a.at for a in r.anchors if a.hash in shared] for r in rows]
    assert len(shared) > 20 and len({a - b for a, b in zip(*places, strict=True)}) == 1


@pytest.mark.parametrize("first", [0x4E00, 0x0E01, 0x61])
def test_passages_without_spaces_at_any_offset(spark, first):
    """Made-up runs of Chinese, Thai and Latin letters, moved by zero to three letters."""
    draw = random.Random(first)
    passage = "".join(chr(first + draw.randrange(26)) for _ in range(400))
    rows = [(i, passage[:i] + passage) for i in range(4)]
    found = compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert min(r.near_next for r in found) > 0.9


def test_quality_model_learns_a_pair_of_features():
    x = np.random.default_rng(4).random((4000, len(FEATURES)))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    score = AdditiveModel().fit(x[:3000], y[:3000]).score(x[3000:])
    assert ((score > 0.5) == y[3000:]).mean() > 0.9


def test_quality_without_labels(spark, odd_docs):
    model = fit_quality(odd_docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in score_quality(odd_docs, model).collect()} == {0.5}


def test_quality_on_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    model = fit_quality(docs, labels.where("doc_id % 5 != 0"))
    scored = score_quality(docs.where("doc_id % 5 = 0"), model).join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("score") >= 0.3).cast("int").eqNullSafe(F.col("quality")).cast("int"))).first()[0] > 0.95


def test_archives_round_trip(spark):
    page = "<p>é</p>" * 30
    rows = [(3, "http://A.org/x?y", page), (1, "http://b.a.org/", page), (2, None, None), (4, "http://A.org/x?y", "short"),
            (5, "http://c.org/%20 ü\r\n", "short"), (None, "http://d.org", page)]
    directory = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: r for r in read_archives(directory).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("response", None), 5: ("response", None), None: ("response", None)}
    assert got[3].payload_bytes == len(page.encode()) and bytes(got[4].payload) == b"short" and got[5].url == rows[4][1]
    assert sorted(r["page_id"] for r in CaptureIndex(directory).find("http://a.org/x?y")) == [3, 4]


def test_shards(spark, odd_docs):
    names = [f"s{i}" for i in range(10)]
    before, after = slot_table(names), slot_table(names[:-1], len(slot_table(names)))
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != "s9")
    assert max(before.count(n) for n in names) - min(before.count(n) for n in names) <= 1 and moved < 0.25 * len(before)
    placed = assign_shards(odd_docs, names)
    assert placed.count() == odd_docs.count() and placed.where("shard is null").count() == 0


def test_url_verdicts(spark):
    rows = [("http://bad.example.org/spam/x", True)] * 30 + [("http://good.example.org/en/y", False)] * 60
    urls = ["http://bad.example.org/spam/z", "https://x.NET/a", "http://example.net/en/q", "http://a.org/fr/", "nothing", None, "http://x.net"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in judge_urls(pages, spark.createDataFrame(rows, "url string, bad boolean")).collect()}
    assert got == {0: ("bad.example.org", None, "block"), 1: ("x.net", "net/", "block"), 2: ("example.net", "example.net/en/", "allow"),
                   3: ("a.org", "org/fr/", "allow"), 4: ("", None, "allow"), 5: ("", None, "allow"), 6: ("x.net", None, "allow")}


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    for result in (pack_documents(none), read_token_files(write_token_files(none)), near_duplicates(none), remove_repeats(none),
                   compare_with_edits(none), assign_shards(none, ["a"])):
        assert result.count() == 0


def test_checksums_are_of_packed_ids(odd_docs):
    row = pack_documents(odd_docs.where("doc_id = 1")).withColumn("crc", F.crc32("ids")).first()
    assert row.crc == zlib.crc32(np.array(ids_of(odd_docs.where("doc_id = 1").first().text) + [0], "<u4").tobytes()[:4 * row.length])
