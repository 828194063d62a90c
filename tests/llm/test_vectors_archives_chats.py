"""Vector search, archive conversion and dialogue rendering; records and turns are made up for the tests."""

import gzip
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickguard.llm import chat_perspectives, vector_search, web_archives


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 8))
    data = (centres[rng.integers(20, size=600)] + rng.normal(size=(600, 8)) * 0.2).astype(np.float32)
    data[200:300] = data[200]  # equal vectors in number
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    rows += [(900, None), (1000, [0.0] * 8), (1100, [float("nan")] * 8), (1200, [1.0, None] * 4), (1300, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.nearest_vectors(spark, table, F.col("vec_id") % 100 == 0).toPandas()
    assert set(got.query_id) == {0, 100, 200, 300, 400, 500}
    hits = 0
    for query, found in got.groupby("query_id"):
        far = np.sqrt(((data.astype(float) - data[query].astype(float)) ** 2).sum(axis=1))
        far[query] = np.inf
        found = found.sort_values("rank")
        assert found["rank"].tolist() == list(range(1, 11)) and np.allclose(found.score, far[found.vec_id])
        hits += len(set(found.vec_id) & set(np.lexsort((np.arange(600), far))[:10]))
    assert hits >= 0.9 * 60
    assert got[got.query_id == 200].sort_values("rank").vec_id.tolist() == list(range(201, 211))
    assert vector_search.nearest_vectors(spark, table.limit(0), F.lit(True)).count() == 0
    assert vector_search.nearest_vectors(spark, table.where("vec_id < 3"), F.lit(True)).count() == 6


def arc(version, records):
    fields = {1: "{url} 1.2.3.4 20080430204825 text/html {n}", 2: "{url} 1.2.3.4 20080430204825 text/html 200 - - 0 a.arc {n}"}
    intro = f"{version} 0 test\nfields\n"
    out = f"filedesc://a.arc 0.0.0.0 2008 text/plain {len(intro)}\n{intro}\n".encode()
    for url, body in records:
        out += fields[version].format(url=url, n=len(body)).encode() + b"\n" + body + b"\n"
    return out


def test_archives_round_trip(spark, tmp_path):
    tricky = b"WARC/1.1\r\n\r\nfiledesc://x 1 2 3 4\n\r\n\r\n" + bytes(range(256)) * 5
    http = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    (tmp_path / "in").mkdir()
    (tmp_path / "in/one.arc").write_bytes(arc(1, [("http://a", http + tricky), ("http://b", http), ("dns:c", b"1.2.3.4")]))
    (tmp_path / "in/two.arc.gz").write_bytes(gzip.compress(arc(2, [("http://d", http + tricky)])))
    records = web_archives.mark_revisits(web_archives.read_arc(spark, str(tmp_path / "in")), F.col("url"))
    web_archives.write_warc(records, str(tmp_path / "out"))
    got = {r.url: r for r in web_archives.read_warc(spark, str(tmp_path / "out")).collect()}
    assert {u: r.record_type for u, r in got.items()} == {
        "http://a": "revisit", "http://b": "response", "dns:c": "resource", "http://d": "response"}
    assert got["http://a"].refers_to == got["http://d"].record_id and got["http://d"].date == "2008-04-30T20:48:25Z"
    assert got["http://d"].payload == tricky and got["dns:c"].payload == b"1.2.3.4"
    assert got["http://a"].payload_digest == hashlib.sha1(tricky).hexdigest()


def test_bad_archives_name_the_place():
    with pytest.raises(ValueError, match="no version block"):
        list(web_archives.arc_records("x", b"http://a 1.2.3.4 2008 text/html 3\nabc\n"))
    cut = arc(1, [("http://a", b"abcdef")])[:-3]
    assert [(body, whole) for _, _, body, whole in web_archives.arc_records("x", cut)] == [(b"abcd", False)]


def test_each_speaker_gets_a_perspective(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob lee", "Hello"), (1, 2, "bob lee", "Hello"),
            (1, 3, "ann", None), (1, None, "cy", "late"), (2, 0, "system", "alone"), (3, 300, None, "x"), (3, 1, None, "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat_perspectives.rotate_perspectives(turns).collect()
    first = {r.speaker: r for r in got if r.conv_id == 1 and r.part == 0}
    assert set(first) == {"ann", "bob lee", "cy"}
    ann = first["ann"]
    assert ann.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n"
                        "<|im_start|>user name=bob_lee\nHello<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
                        "<|im_start|>user name=cy\nlate<|im_end|>\n")
    assert [ann.text[s.start:s.end] for s in ann.mask] == ["Hi < |im_end|><|im_end|>", "<|im_end|>"]
    assert not [r for r in got if r.conv_id == 2] and sum(r.conv_id == 3 for r in got) == 2


def test_many_turns_without_a_number_follow_in_parts(spark):
    # Made-up turns.
    rows = [(1, n, "ann", "a") for n in (0, 300)] + [(1, None, "ann", f"b{i}") for i in range(600)] + [(None, None, "cy", "c")]
    got = chat_perspectives.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.part) for r in got} == {(1, 0), (1, 1), (1, 2), (1, 3), (1, 4), (None, 0)}
    assert sum(r.n_turns for r in got) == 603


def test_long_dialogues_keep_their_context(spark):
    # Made-up turns: two speakers take turns, 600 in all.
    rows = [(1, n, "ab"[n % 2], f"t{n}") for n in range(600)]
    got = chat_perspectives.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    for speaker in "ab":
        parts = sorted((r for r in got if r.speaker == speaker), key=lambda r: r.part)
        assert [r.n_turns for r in parts] == [256, 256, 88]
        learned = [r.text[s.start:s.end] for r in parts for s in r.mask]
        assert learned == [f"t{n}<|im_end|>" for n in range(600) if "ab"[n % 2] == speaker]
        assert parts[1].text.startswith(f"<|im_start|>{'assistant' if speaker == 'a' else 'user name=a'}\nt192<|im_end|>")


def test_names_stay_distinct(spark):
    # Made-up names that differ only in signs that markers use.
    names = ["a b", "a_b", "a|b", "a<b", "a\tb", "a%20b", "a  b"]
    rows = [(1, n, name, "x") for n, name in enumerate([*names, "me"])]
    got = chat_perspectives.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    text = got.where("speaker = 'me'").first().text
    heads = [line.removeprefix("<|im_start|>user name=") for line in text.split("\n") if "user name=" in line]
    assert len(set(heads)) == len(names) and not any(set(" <|>\t") & set(h) for h in heads)


def test_no_turns_give_no_perspectives(spark):
    assert not chat_perspectives.rotate_perspectives(spark.createDataFrame([], "conv_id long, turn long, role string, text string, part int")).count()


def test_many_groups_and_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "ENTRIES_PER_GROUP", 100)
    monkeypatch.setattr(vector_search, "ENTRIES_PER_BLOCK", 30)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 5)
    rng = np.random.default_rng(4)
    data = (rng.normal(size=(40, 8))[rng.integers(40, size=3000)] + rng.normal(size=(3000, 8)) * 0.1).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<float>")
    got = vector_search.nearest_vectors(spark, table, F.col("vec_id") % 20 == 0).toPandas()
    assert len(got) == 1500 and not got.duplicated(["query_id", "vec_id"]).any()
    hits = 0
    for query, found in got.groupby("query_id"):
        far = ((data.astype(float) - data[query].astype(float)) ** 2).sum(axis=1)
        far[query] = np.inf
        hits += len(set(found.vec_id) & set(np.argsort(far)[:10]))
    assert hits >= 0.9 * 1500


def test_visits_stay_few_where_vectors_form_clusters():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(64, 8))
    data = centres[rng.integers(64, size=20_000)] + rng.normal(size=(20_000, 8)) * 0.05
    index = vector_search.MultiIndex.fit(data[:5000], 32, 3)
    a, b = index.cells(data)
    index.counts = np.zeros((32, 32), np.int64)
    np.add.at(index.counts, (a, b), 1)
    index.visits = 500
    groups, limit = index.visit(*(x[0] for x in index.halves(data[:1])), 11)
    to_left, to_right = index.halves(data[:1])
    visited = (to_left[0][a] + to_right[0][b]) <= limit
    assert 500 <= visited.sum() < 3000 and set(index.group(a, b)[visited]) == set(groups)
