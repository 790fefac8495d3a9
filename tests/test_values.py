"""Jobs over small landed tables built here; every record is made up for the tests."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from panelwise.operators.collapse import materialize_rows
from panelwise.operators.records import all_form_records, flatten_structs, ungroup_records
from panelwise.plans import analytics, discovery, entities, manifests, published, quality, reports
from panelwise.sources.tables import SCHEMAS, WELLBEING, current_tables


def record(number: int, uid: str, when: str, school: str = "Alpha", version: str = "1", **fields) -> dict:
    sid = f"uuid:{number}"
    system = {"submission_date": when, "updated_at": None, "form_version": version, "submitter_id": 1, "review_state": None}
    return {"submission_id": sid, "meta": {"instance_id": sid}, "system": system, "uid": uid, "school": school, **fields}


def xform(field: str, low: int, high: int) -> str:
    return (
        '<h:html xmlns="http://www.w3.org/2002/xforms" xmlns:h="http://www.w3.org/1999/xhtml"><h:head><h:title>Wellbeing</h:title><model>'
        f'<bind nodeset="/data/{field}" type="int" constraint=". &gt;= {low} and . &lt;= {high}"/></model></h:head></h:html>'
    )


@pytest.fixture(scope="module")
def landed(spark) -> str:
    base = tempfile.mkdtemp(prefix="landed-")
    first = [record(i, f"p{i}", "2022-10-01T09:00:00Z", bw_wbeing_1=i % 3, bw_stress_1=3) for i in range(6)]
    later = [record(20 + i, f"p{i}", "2023-10-01T09:00:00Z", bw_wbeing_1=4) for i in range(3)]
    odd = [record(40, None, "2022-10-01", "Beta", bw_wbeing_1=1), record(41, "q", "not a time", "Beta", bw_wbeing_1=99), record(0, "p0", "2022-10-01T09:00:00Z", bw_wbeing_1=0, bw_stress_1=3)]
    forms = [{"form_id": "wellbeing_survey", "version": "1", "xml": xform("bw_wbeing_1", 0, 5), "published_at": datetime(2022, 1, 1), "state": "published"}]
    tables = {
        "wellbeing_submissions": first + later + odd,
        "screen_submissions": [record(60, "p1", "2024-10-01T09:00:00Z", phq9_1=2)],
        "demographic_submissions": [record(80 + i, f"p{i}", "2022-11-01T09:00:00Z", d_sex="F", yearGroup=7) for i in range(6)],
        "form_definitions": forms,
        "schools": [{"school_id": 5, "name": "Alpha"}, {"school_id": 6, "name": "Gamma"}, {"school_id": 7, "name": "Delta"}],
        "neighbors": [{"school_id": 5, "neighbor_id": 6, "kind": "geographical"}],
        "accounts": [{"user_id": 1, "username": "a", "is_active": True, "is_admin": True}, {"user_id": 2, "username": "b", "is_active": False, "is_admin": True}],
        "memberships": [{"user_id": 1, "school_id": 5}],
        "backdates": [{"instance_id": "uuid:1", "target_created_at": "2020-09-10T08:00:00Z", "form_id": "wellbeing_survey", "csv_file": "f"}, {"instance_id": "uuid:none", "target_created_at": "2020-09-10", "form_id": "wellbeing_survey", "csv_file": "f"}],
    }
    for table, rows in tables.items():
        full = [{name: row.get(name) for name in SCHEMAS[table].fieldNames()} for row in rows]
        schema = SCHEMAS[table].fromJson(SCHEMAS[table].jsonValue())
        spark.createDataFrame(full, schema).write.parquet(f"{base}/{table}.parquet")
    return base


def rows(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def test_series_has_gaps_for_absent_and_withheld_years(spark, landed):
    got = {(r["variable"], r["period_id"]): r["mean"] for r in reports.period_series(spark, landed).collect()}
    assert len(got) == 9
    one = {p: m for (v, p), m in got.items() if v == "wellbeing_survey__bw_wbeing_1"}
    assert one == {"2022-2023": 1.0, "2023-2024": None, "2024-2025": None}


def test_export_tells_withheld_from_missing(spark, landed):
    got = [tuple(r) for r in reports.export_result_csv(spark, landed).collect() if "Wbeing" in r["Variable"] or "wbeing" in r["Variable"]]
    assert sorted((r[1:]) for r in got) == [("2022-2023", "F", "1.00", 6), ("2023-2024", "", "SUPPRESSED", 0), ("2024-2025", "", "", 0)]


def test_answers_are_counted_per_year(spark, landed):
    got = rows(reports.freq_pivot(spark, landed).filter("variable = 'wellbeing_survey__bw_stress_1'"))
    assert got == {("wellbeing_survey__bw_stress_1", 3, "2022-2023", 6)}
    few = rows(reports.freq_pivot(spark, landed, min_n=3).filter("variable = 'wellbeing_survey__bw_wbeing_1' and answer = 4"))
    assert {r[2:] for r in few} == {("2022-2023", None), ("2023-2024", 3)}


def test_harmonising_reads_and_moves_records_once(spark, landed):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = analytics.harmonise_values(spark, landed)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan parquet [submission_id") == 1  # the reference versions reuse the shuffled records
    assert "SortMergeJoin" not in plan


def test_validation_reach_and_filters(spark, landed):
    bad = {r["submission_id"]: r["reasons"] for r in quality.validate_submissions(spark, landed).filter("form_id = 'wellbeing_survey' and not valid").collect()}
    assert bad == {"uuid:40": ["missing_uid"], "uuid:41": ["bad_created_at", "out_of_range"]}
    assert rows(quality.respondent_reach_approx(spark, landed)) == {("Alpha", "2022-2023", 6, 6), ("Alpha", "2023-2024", 3, 3)}
    kept = discovery.typed_filters(spark, landed, (discovery.Filter("bw_stress_1", "ne", 4), discovery.Filter("bw_wbeing_1", "gte", 2)))
    assert rows(kept) == {("uuid:2",), ("uuid:5",)}


def test_demographics_lead_the_analytic_rows(spark, landed):
    names = materialize_rows(all_form_records(spark, landed)).columns
    assert names[:6] == ["uid", "school", "period_id", "created_at", "yearGroup", "d_age"] and names[-1].endswith("__version")


def test_totals_are_offered_for_scales_of_several_items(spark, landed):
    totals = {r["raw_key"] for r in discovery.dimension_discovery(spark, landed).filter("raw_key like '%_total'").collect()}
    assert "bw_wbeing_total" in totals and not totals & {"bw_life_sat_total", "bw_sleep_total", "bw_appear_total"}


def test_school_sync_is_complete_and_repeatable(spark, landed):
    out = tempfile.mkdtemp(prefix="sync-") + "/tables"
    assert rows(entities.school_sync(spark, landed, out)) == {("Beta",)}
    out = current_tables(spark, out)
    schools = {r["name"]: r["school_id"] for r in spark.read.parquet(f"{out}/schools.parquet").collect()}
    assert len(set(schools.values())) == 4 and schools["Beta"] > 7
    granted = spark.read.parquet(f"{out}/memberships.parquet").select("user_id", "school_id")
    assert rows(granted) == {(1, s) for s in schools.values()}
    edges = spark.read.parquet(f"{out}/neighbors.parquet").groupBy("school_id", "kind").agg(F.countDistinct("neighbor_id").alias("n"))
    assert edges.filter("n >= 2").count() == 8
    for table in ("wellbeing_submissions", "screen_submissions", "demographic_submissions", "accounts"):
        spark.read.parquet(f"{landed}/{table}.parquet").write.parquet(f"{out}/{table}.parquet")
    again = entities.sync_school_tables(spark, out)
    assert [again[t].count() for t in ("schools", "neighbors", "memberships")] == [0, 0, 0]


def test_admins_are_granted_every_school_once(spark, landed):
    out = tempfile.mkdtemp(prefix="grants-")
    granted = entities.admin_grants(spark, landed, out)
    assert granted.count() > 0
    folder = current_tables(spark, out)
    for table in ("accounts", "schools"):
        spark.read.parquet(f"{landed}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    assert entities.admin_grants(spark, folder, out).count() == 0


def test_missing_submissions_are_added_once(spark, landed):
    out = tempfile.mkdtemp(prefix="submitted-")
    first = manifests.seed_phase_counts(spark, landed, out).agg(F.sum("existing"), F.sum("to_submit")).first()
    second = manifests.seed_phase_counts(spark, landed, out).agg(F.sum("existing"), F.sum("to_submit")).first()
    assert first[1] > 0 and tuple(second) == (first[0] + first[1], 0)
    ids = [r["submission_id"] for f in ("wellbeing", "screen", "demographic") for r in spark.read.parquet(f"{out}/{f}_submissions.parquet").collect()]
    assert len(ids) == len(set(ids)) == first[1]


def test_validation_separates_records(spark, landed):
    out = tempfile.mkdtemp(prefix="validated-") + "/tables"
    judged = quality.validate_submissions(spark, landed, out)
    reasons = {r["submission_id"]: r["reasons"] for r in judged.filter("form_id = 'wellbeing_survey'").collect()}
    assert reasons["uuid:40"] == ["missing_uid"] and reasons["uuid:41"] == ["bad_created_at", "out_of_range"] and reasons["uuid:1"] == []
    held = spark.read.parquet(f"{out}/table=quarantine")
    assert {r["submission_id"] for r in held.filter("form_id = 'wellbeing_survey'").collect()} == {name for name, why in reasons.items() if why}
    counts = {(r["form_id"], r["reason"]): r["count"] for r in quality.reason_counts(judged).collect()}
    assert counts["wellbeing_survey", "missing_uid"] == 1 and counts["wellbeing_survey", None] == len([why for why in reasons.values() if not why])


def test_questions_are_found_in_groups_of_any_depth(spark):
    """The record is made up for this test."""
    text = """{"submission_id": "a", "meta": {"instance_id": "a"}, "system": {"form_version": "1"}, "uid": "p", "school": "S",
        "page one": {"mood": {"scale": {"bw_wbeing_1": 4}}, "bw_stress_1": 2}, "tags": [{"x": 1}]}"""
    nested = spark.read.json(spark.sparkContext.parallelize([text.replace(chr(10), " ")]))
    flat = flatten_structs(nested)
    assert {"page one/mood/scale/bw_wbeing_1", "page one/bw_stress_1", "tags", "uid"} <= set(flat.columns)
    assert flat.first()["page one/mood/scale/bw_wbeing_1"] == 4
    row = ungroup_records(nested, WELLBEING).first()
    assert (row["uid"], row["school"], row["bw_wbeing_1"], row["bw_stress_1"], row["bw_sleep_1"]) == ("p", "S", 4, 2, None)


def test_backdating_rewrites_all_or_refuses(spark, landed):
    out = tempfile.mkdtemp(prefix="backdated-")
    assert manifests.apply_backdates(spark, landed, out, dry_run=True) == {"manifest_rows": 2, "matched_submissions": 1}
    manifests.apply_backdates(spark, landed, out)
    folder = current_tables(spark, out)
    changed = spark.read.parquet(f"{folder}/wellbeing_submissions.parquet")
    before = spark.read.parquet(f"{landed}/wellbeing_submissions.parquet")
    assert changed.schema.fieldNames() == before.schema.fieldNames() and changed.count() == before.count()
    assert rows(changed.exceptAll(before).select("submission_id", "system.submission_date", "system.updated_at")) == {
        ("uuid:1", "2020-09-10T08:00:00.000000Z", "2020-09-10T08:00:00.000000Z")
    }
    empty = tempfile.mkdtemp(prefix="backdates-")
    spark.createDataFrame([], SCHEMAS["backdates"]).write.parquet(f"{empty}/backdates.parquet")
    with pytest.raises(manifests.ManifestRefused):
        manifests.apply_backdates(spark, empty, out)
