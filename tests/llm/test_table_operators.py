"""Archives, packing, sharding, URL filter, neighbours and components on small rows."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelwise.llm import neighbours, packing, sharding, url_filter, warc
from panelwise.llm.components import connected_components
from panelwise.session import scratch_path


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (201, 200), (201, 200)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 150), 100), 200: 200, 201: 200}


PAGES = [(1, "http://a.example/", "x" * 2000), (2, "http://a.example/é\r\nX: y", "x" * 2000), (3, None, None), (4, "", "short é"), (5, "u", "short é"), (6, "u", "y" * 2_000_000)]


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id bigint, url string, html string, digest string")
    path = scratch_path(spark, "warc-test")
    warc.write_archives(pages, path)
    got = {int(r["record_id"].split(":")[-1][:-1]): r for r in warc.read_archives(spark, path).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    for number, _, html in PAGES:
        body, row = (html or "").encode(), got[number]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(body), hashlib.sha1(body).hexdigest())
        assert bytes(row["payload"]) == (b"" if number == 1 else body)
    assert [(got[i]["record_type"], got[i]["refers_to"]) for i in (1, 2, 5)] == [("revisit", "<urn:x-page:2>"), ("response", None), ("response", None)]


def test_an_empty_table_gives_readable_archives(spark):
    path = scratch_path(spark, "warc-test")
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


def test_damaged_records_are_refused():
    record = warc.build_record(1, "u", b"body", hashlib.sha1(b"body").hexdigest(), 4, None, "2024-01-01T00:00:00Z")
    assert warc.parse_record(record)["payload"] == b"body"
    for wrong in (record[:-1], record.replace(b"body", b"b0dy"), record.replace(b"WARC/1.1", b"WARC/9"), record.replace(b"WARC-Date", b"X-Date")):
        with pytest.raises(ValueError):
            warc.parse_record(wrong)


def test_packing_places_every_character_once_without_conflicts(spark):
    rng = np.random.default_rng(2)
    rows = [(i, "é" * int(rng.integers(0, 260)), f"s{i % 9 if i % 3 else 0}", 1) for i in range(400)]
    rows += [(500 + i, "same text", f"t{i}", 1) for i in range(30)] + [(900, None, "s1", 1), (901, "", None, 1), (902, "null source", None, 1), (903, "z" * 200, "s2", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, length int")
    got = packing.packed_texts(docs, packing.pack(docs, capacity=100, group_rows=150)).toPandas()
    texts, sources = {r[0]: r[1] or "" for r in rows}, {r[0]: r[2] for r in rows}
    whole = got.sort_values("start").groupby("doc_id")["piece"].agg("".join).to_dict()
    assert whole == {i: t for i, t in texts.items() if t}
    for _, held in got.sort_values("offset").groupby("sequence"):
        assert held["offset"].tolist() == [0, *held["length"].cumsum().tolist()[:-1]] and held["length"].sum() <= 100
        named = [sources[i] for i in held["doc_id"] if sources[i]]
        assert len(set(named)) == len(named) and (held["piece"] == "same text").sum() <= 1


def test_the_tightest_sequence_without_conflict_is_taken():
    bins = packing.OpenBins(10, 3, 0)
    assert [bins.place(size, 10, [key]) for size, key in ((7, 0), (6, 1), (3, 0), (3, 1), (1, 2))] == [(0, 0), (1, 0), (1, 6), (0, 7), (1, 9)]


def test_shards_are_exact_and_repeatable(spark):
    rows = spark.createDataFrame([(i // 2, "x", 5) for i in range(203)], "doc_id bigint, slot string, _x int")
    first = sharding.shuffle_into_shards(rows, shards=7).toPandas()
    sizes = first.groupby("shard")["slot"].agg(list)
    assert sorted(map(len, sizes)) == [29] * 7 and all(sorted(s) == list(range(29)) for s in sizes)
    assert sorted(first["doc_id"]) == sorted(i // 2 for i in range(203)) and "_x" in first
    assert sharding.shuffle_into_shards(rows.filter("false")).count() == 0
    assert sharding.shuffle_into_shards(rows.limit(3), shards=7).count() == 3


def test_checksums_describe_the_texts_that_reach_the_shards(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(1, "é"), (2, None), (3, "abc")], "doc_id bigint, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    sums = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in sharding.document_shards(spark, str(tmp_path)).collect()}
    assert sums == {1: (18, zlib.crc32("é".encode())), 2: (16, 0), 3: (19, zlib.crc32(b"abc"))}
    shuffle = sharding.shuffle_into_shards
    monkeypatch.setattr(sharding, "shuffle_into_shards", lambda rows: shuffle(rows).withColumn("text", F.lit("changed")))
    assert {r["text_crc32"] for r in sharding.document_shards(spark, str(tmp_path)).collect()} == {zlib.crc32(b"changed")}


def test_counts_follow_the_hypergeometric_law():
    rng = np.random.default_rng(0)
    drawn = np.array([sharding.hypergeometric(rng, 30, 70, 20) for _ in range(20_000)])
    assert abs(drawn.mean() - 6) < 0.05 and abs(drawn.var() - 20 * 0.3 * 0.7 * 80 / 99) < 0.15
    assert sharding.hypergeometric(rng, 5, 0, 3) == 3 and sharding.hypergeometric(rng, 0, 5, 3) == 0
    assert abs(sharding.hypergeometric(rng, 10**12, 10**12, 10**6) - 500_000) < 5_000
    matrix = sharding.communication_matrix([5, 0, 17, 80], 9, 1)
    assert matrix.sum(axis=1).tolist() == [5, 0, 17, 80] and sorted(set(matrix.sum(axis=0))) == [11, 12]


def test_url_tree_goes_as_deep_as_labels_differ(spark):
    """Hosts, paths and rules are made up for this test."""
    urls = [f"http://deep.test/a/b/c/{kind}/{name}{i}" for kind in ("good", "bad") for i, name in enumerate("pqrstuvwxyz" * 2)]
    rules = [(verdict, f"deep.test/a/b/c/{kind}/{name}") for verdict, kind in (("allow", "good"), ("block", "bad")) for name in "pqrstuvwxy"]
    # No rule names the other hosts; one has the same templates as the blocked pages.
    others = ["http://else.test/a/b/c/bad/p3", "http://else.test/a/b/c/good/p3", "http://new.test/x/y", None, "deep.test/a/b/c/bad/z1"]
    pages = spark.createDataFrame(list(enumerate(urls + others)), "page_id int, url string")
    got = {r["page_id"]: r for r in url_filter.filter_urls(pages, tuple(rules)).collect()}
    learnt = {urls[i]: got[i]["verdict"] for i in range(len(urls)) if got[i]["rule"] is None}
    assert len(learnt) == 4 and all(verdict == ("block" if "/bad/" in url else "allow") for url, verdict in learnt.items())
    assert [got[len(urls) + i]["verdict"] for i in range(1, 5)] == ["allow"] * 4


def test_url_rules_and_learnt_templates(spark):
    rows = [f"https://a.example.com/de/{i}" for i in range(20)] + [f"http://spam.test/bad/{i}?q" for i in range(20)]
    special = {
        100: (None, "", "", None, "allow"),
        101: ("no scheme", "", "", None, "allow"),
        102: ("HTTP://WWW.Example.ORG/en/17#x", "www.example.org", "/en/17", "example.org/en/1", "block"),
        103: ("x://notexample.org/en/17", "notexample.org", "/en/17", "org/", "allow"),
        104: ("x://é.ÉXAMPLE.com", "é.Éxample.com", "", None, "allow"),
        105: ("http://spam.test/bad/new", "spam.test", "/bad/new", None, "block"),
        106: ("http://h/" + "a/" * 5000, "h", "/" + "a/" * 5000, None, "allow"),
    }
    table = [(i, u, "z") for i, u in enumerate(rows)] + [(i, v[0], "z") for i, v in special.items()]
    pages = spark.createDataFrame(table, "page_id bigint, url string, host string")
    rules = (*url_filter.RULES, *(("block", f"spam.test/bad/{i}") for i in range(10)))
    got = {r["page_id"]: r for r in url_filter.filter_urls(pages, rules).collect()}
    assert len(got) == len(table) and all(got[i]["verdict"] == "block" for i in range(40))
    assert {i: tuple(got[i][c] for c in ("host", "path", "rule", "verdict")) for i in special} == {i: v[1:] for i, v in special.items()}
    assert url_filter.filter_urls(pages.filter("false")).count() == 0


def test_neighbours_are_exact_on_few_vectors_and_near_on_many(spark):
    rng = np.random.default_rng(3)
    held = [[float(x) for x in v] for v in rng.normal(size=(3000, 16))]
    odd = [None, [0.0] * 16, [None, *[1.0] * 15], [float("nan")] * 16, [1.0]]
    schema = "vec_id bigint, embedding array<double>, score int"
    vectors = spark.createDataFrame([(i, v, 0) for i, v in enumerate(held + odd + [held[5]] * 3)], schema)
    got = neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 5"), query_block=7).toPandas()
    x, hits = np.array(held + [held[5]] * 3), 0
    ids = np.array([*range(3000), 3005, 3006, 3007])
    for q, found in got.groupby("query_id"):
        other = ids != q
        near, away = neighbours.nearest(ids[other], np.sqrt(((x[other] - x[ids == q][0]) ** 2).sum(axis=1)), 10)
        hits += len(set(near) & set(found["vec_id"]))
        assert found["rank"].tolist() == list(range(1, 11)) and found["score"].is_monotonic_increasing
    assert hits >= 0.9 * 10 * got["query_id"].nunique() and got["query_id"].nunique() == 31
    few = vectors.filter("vec_id < 4")
    assert neighbours.nearest_neighbours(few, few).count() == 12
    assert neighbours.nearest_neighbours(few.filter("false"), few.filter("false")).count() == 0


def test_pipeline_stages_treat_every_row_by_itself(spark, data_root):
    import corpus_pipeline

    base = os.path.join(data_root, "sf0.001")
    item = spark.read.parquet(f"{base}/benchmark.parquet").first()["text"]
    texts = [(1, "first text"), (1, "first text"), (1, item), (None, "second text"), (None, item), (None, "third text")]
    docs = spark.createDataFrame([(i, t, "en", f"s{n}", len(t)) for n, (i, t) in enumerate(texts)], "doc_id bigint, text string, lang string, source string, n_chars bigint")

    def left(rows, text="text"):
        return sorted(((r["doc_id"], r[text]) for r in rows.collect()), key=str)

    clean = sorted((t for t in texts if t[1] != item), key=str)
    assert left(corpus_pipeline.drop_contaminated(spark, docs, base)) == clean
    assert left(corpus_pipeline.pack_sequences(spark, docs.filter(F.length("text") < 20), base), "piece") == clean
    once = corpus_pipeline.drop_near_duplicates(spark, docs, base)
    assert left(once.filter(F.length("text") < 20)) == clean[1:] and once.count() == 4


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, data_root):
    import corpus_pipeline

    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, base)
        assert kept.columns == docs.columns, name
        assert stage(spark, docs.filter("false"), base).count() == 0, name
    assert corpus_pipeline.run(spark, base).select("doc_id").distinct().count() > 100
