"""Operator semantics on small rows built here (all rows are made up for the tests)."""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import functions as F

from panelwise.functions.hashing import stable_int
from panelwise.functions.timestamps import academic_period, parse_instant
from panelwise.operators import aggregate, builder, entities
from panelwise.operators.records import KEYS, latest_per_field
from panelwise.sources import forms as formdefs


def test_latest_non_null_per_field(spark):
    rows = [
        ("a", "s", "p", datetime(2024, 1, 1), "id1", 1, None),
        ("a", "s", "p", datetime(2024, 1, 3), "id2", None, "late"),
        ("a", "s", "p", datetime(2024, 1, 2), "id3", 5, "mid"),
        ("b", "s", "p", datetime(2024, 1, 1), "id4", 9, "solo"),
        ("c", "s", "p", None, "id5", 4, None),  # a null time can still win when nothing newer answered
        ("c", "s", "p", datetime(2024, 1, 1), "id6", None, "x"),
        ("d", "s", "p", datetime(2024, 1, 1), "id8", 2, None),  # tie on time: smallest id wins
        ("d", "s", "p", datetime(2024, 1, 1), "id7", 3, None),
        (None, None, None, datetime(2024, 1, 1), "id9", 6, None),  # null keys are a group of their own
        (None, None, None, datetime(2024, 2, 1), "id10", 8, None),
    ]
    df = spark.createDataFrame(
        rows, "uid string, school string, period_id string, created_at timestamp, submission_id string, x int, y string"
    ).withColumn("version", F.lit("1"))
    got = latest_per_field(df, KEYS, ["x", "y"]).select("uid", "x.value", "y.value").collect()
    got = {r[0]: (r[1], r[2]) for r in got}
    assert got == {"a": (5, "late"), "b": (9, "solo"), "c": (4, "x"), "d": (3, None), None: (8, None)}


def test_parse_and_period_do_not_depend_on_session_zone(spark):
    texts = {
        "2023-08-31T23:30:00Z": "2023-2024",  # 00:30 on 1 September in London
        "2023-08-31T10:30:00Z": "2022-2023",
        "2023-08-31 12:00": "2022-2023",
        "2023-09-01 12:00:00": "2023-2024",
        " 2023-10-15T09:00:00.123Z ": "2023-2024",
        "2024-01-10T00:30:00+01:00": "2023-2024",
        "2023-09-01": "2023-2024",
        "27/06/2022 12:49": None,
        "2023-02-30": None,
        "": None,
    }
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "raw string")
    for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = dict(
            df.select("raw", academic_period(parse_instant("raw")).alias("p"))
            .select("raw", "p")
            .collect()
        )
        assert {k: got[k] for k in texts} == texts
        assert got[None] is None
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    instant = df.filter(F.col("raw") == "2024-01-10T00:30:00+01:00").select(F.unix_seconds(parse_instant("raw"))).first()[0]
    assert instant == int(datetime(2024, 1, 9, 23, 30).timestamp() - datetime(1970, 1, 1).timestamp())


def _values(spark, rows):
    return spark.createDataFrame(
        rows,
        "uid string, school string, period_id string, variable string, form_id string, field string, value double, "
        "version string, submission_id string, created_at timestamp, d_sex string",
    )


def test_period_cells_harmonise_and_suppress(spark):
    limits = spark.createDataFrame(
        [("f", "1", "q", 1.0, 6.0), ("f", "2", "q", 0.0, 5.0), ("f", "1", "r", 1.0, 5.0)],
        "form_id string, version string, field string, min_value double, max_value double",
    )
    rows = []
    # period P1: 6 rows of version 2 and 5 rows of version 1 (rescaled 1..6 -> 0..5), sex M only
    for i in range(6):
        rows.append((f"u{i}", "s", "P1", "f__q", "f", "q", 3.0, "2", f"i{i}", None, "M"))
    for i in range(6, 11):
        rows.append((f"u{i}", "s", "P1", "f__q", "f", "q", 6.0, "1", f"i{i}", None, "M"))
    # period P2: a small cell (F has 1 row) withholds the whole slice
    for i in range(5):
        rows.append((f"u{i}", "s", "P2", "f__q", "f", "q", 2.0, "2", f"j{i}", None, "M"))
    rows.append(("z", "s", "P2", "f__q", "f", "q", 4.0, "2", "j9", None, "F"))
    # field r: version 2 has no limits, so mixing versions is incompatible
    for i in range(6):
        rows.append((f"u{i}", "s", "P1", "f__r", "f", "r", 1.0, "1" if i < 3 else "2", f"k{i}", None, None))
    out = aggregate.period_cells(_values(spark, rows), limits, ["d_sex"]).collect()
    got = {(r["variable"], r["period_id"], r["d_sex"]): (r["mean"], r["n"], r["suppressed"], r["reason"]) for r in out}
    expected_mean = (6 * 3.0 + 5 * 5.0) / 11
    assert abs(got[("f__q", "P1", "M")][0] - expected_mean) < 1e-9
    assert got[("f__q", "P1", "M")][1:] == (11, False, None)
    assert got[("f__q", "P2", None)] == (None, None, True, "small-n")
    assert got[("f__r", "P1", None)] == (None, None, True, "incompatible-version")
    assert len(got) == 3


def test_form_limits_from_xml(spark):
    # made-up form definitions: namespaced binds, entity-encoded constraints, partial bounds
    xml = (
        '<h:html xmlns="http://www.w3.org/2002/xforms" xmlns:h="http://www.w3.org/1999/xhtml"><h:head><model>'
        '<bind nodeset="/data/a" type="int" constraint=". &gt;= 0 and . &lt;= 3"/>'
        '<bind nodeset="/data/b" type="int" constraint=". &lt;= 7"/>'
        '<bind nodeset="/data/c" type="string"/>'
        '<bind nodeset="/data/g/d" type="int" constraint=". &gt;= -1.5"/>'
        "</model></h:head><h:body/></h:html>"
    )
    defs = spark.createDataFrame(
        [("f", "1", xml, datetime(2020, 1, 1), "published"), ("f", "1", xml, datetime(2020, 1, 1), "published")],
        "form_id string, version string, xml string, published_at timestamp, state string",
    )
    got = sorted(tuple(r) for r in formdefs.form_limits(defs).collect())
    assert got == [("f", "1", "a", 0.0, 3.0), ("f", "1", "b", None, 7.0), ("f", "1", "d", -1.5, None)]


def test_stable_int_matches_python(spark):
    parts = [("S1", "ABCD-0000001", "1"), ("Ünï", "x", " 2"), ("", "", "")]
    df = spark.createDataFrame(parts, "a string, b string, c string")
    got = [int(r[0]) for r in df.select(stable_int("a", "b", "c")).collect()]
    want = [int.from_bytes(hashlib.sha256("||".join(p).encode()).digest()[:8], "big") for p in parts]
    assert got == want


def test_shift_and_rescale_text(spark):
    df = spark.createDataFrame([(1, "3.0"), (2, " "), (3, "0"), (4, "2"), (5, "-1.7")], "line_no long, v string")
    shifted = dict(builder.shift_columns(df, ["v"], -1).collect())
    assert shifted == {1: "2", 2: "", 3: "-1", 4: "1", 5: "-2"}
    rescaled = dict(builder.rescale_columns(df, ["v"], 3, 4).collect())
    # 2 * 4 / 3 = 2.67 -> 3; 3 * 4 / 3 = 4; half-to-even applies on exact halves
    assert rescaled == {1: "4", 2: "", 3: "0", 4: "3", 5: "-1"}
    halves = dict(builder.rescale_columns(df, ["v"], 4, 1).collect())
    assert halves[4] == "0" and halves[1] == "1"


def test_reciprocal_edges_and_topup_laws(spark):
    schools = spark.createDataFrame([(i, f"S{i}") for i in range(1, 8)], "school_id long, name string")
    edges = spark.createDataFrame(
        [(1, 2, "geographical"), (1, 2, "geographical"), (3, 3, "statistical"), (4, 99, "statistical")],
        "school_id long, neighbor_id long, kind string",
    )
    sym = {tuple(r) for r in entities.reciprocal_edges(edges).collect()}
    assert all((b, a, k) in sym for a, b, k in sym)
    added = entities.neighbor_topup(schools, edges, seed="7")
    rows = {tuple(r) for r in added.collect()}
    assert rows == {tuple(r) for r in entities.neighbor_topup(schools, edges, seed="7").collect()}
    assert all((b, a, k) in rows for a, b, k in rows)
    assert all(a != b for a, b, _ in rows)
    present = {(a, b, k) for a, b, k in sym if a != b and b != 99}
    assert not rows & present
    final = present | rows
    for s in range(1, 8):
        for kind in ("geographical", "statistical"):
            assert len({b for a, b, k in final if a == s and k == kind}) >= 2


def test_dense_ids_are_contiguous(spark):
    df = spark.range(0, 1000).select(F.format_string("n%04d", (F.col("id") * 7919) % 1000).alias("name")).repartition(7)
    got = sorted((r["name"], r["_id"]) for r in entities.dense_ids(df, "name", F.lit(100)).collect())
    assert [i for _, i in got] == list(range(101, 1101))
    assert [n for n, _ in got] == sorted(n for n, _ in got)


def test_pair_all_is_complete(spark):
    left = spark.createDataFrame([(i,) for i in range(5)], "user_id long")
    right = spark.createDataFrame([(j,) for j in range(7)], "school_id long")
    got = {tuple(r) for r in entities.pair_all(left, right).collect()}
    assert got == {(i, j) for i in range(5) for j in range(7)}


def test_split_lines(spark):
    cols = ["uid", "wave", "school", "yearGroup", "class", "sex", "ethnicity", "d_age", "d_city", "d_country", "bw_wbeing_1", "bw_stress_1", "bw_selfest_1", "phq9_1"]
    # one made-up wide line
    df = spark.createDataFrame([(7, "U-1", "2", "S", "9", "9A", "F", "Other", "13.4", "C", "X", "3.0", "3", "4", "1")], ["line_no"] + cols)
    got = {r["form_id"]: r for r in builder.split_lines(df, ["bw_wbeing_1"], ["bw_stress_1"]).collect()}
    assert set(got) == {"wellbeing_survey", "mood_screen", "demographics"}
    wb = got["wellbeing_survey"]
    assert (wb["bw_wbeing_1"], wb["bw_stress_1"], wb["bw_selfest_1"], wb["phq9_1"]) == ("2", "4", "4", None)
    assert got["mood_screen"]["phq9_1"] == "1" and got["demographics"]["d_sex"] == "F"
    want_id = "uuid:" + hashlib.sha256("U-1||wellbeing_survey||2".encode()).hexdigest()[:32]
    assert wb["instance_id"] == want_id
