"""Jobs on two schools' made-up records, against results worked out by hand."""

from __future__ import annotations

import hashlib
import tempfile
from datetime import datetime

import pytest

from panelwise.plans import analytics, builder, discovery, entities, quality, reports
from panelwise.sources.tables import SCHEMAS
from tests.test_values import record, rows, xform

WIDE = {"wave": "1", "school": "Alpha", "yearGroup": "7", "sex": "F", "bw_wbeing_1": "5", "bw_stress_1": "1", "phq9_1": "2"}


@pytest.fixture(scope="module")
def base(spark) -> str:
    when = "2022-10-01T09:00:00Z"
    wellbeing = [record(i, f"p{i}", when, bw_wbeing_1=i, bw_wbeing_2=1) for i in range(6)]
    wellbeing += [record(10, "p0", "2022-11-01T09:00:00Z", bw_wbeing_1=3)]
    wellbeing += [record(20 + i, f"q{i}", when, "Beta", "2", bw_wbeing_1=10) for i in range(5)]
    people = [record(40 + i, f"p{i}", when, yearGroup=7, d_sex="F") for i in range(6)]
    people += [record(50 + i, f"q{i}", when, "Beta", yearGroup=8, d_sex="M") for i in range(5)]
    form = {"form_id": "wellbeing_survey", "state": "published"}
    event = {"stage": "auth_assessed", "ts": 1.5, "outcome": "ok", "user_id": 1, "school_id": 5, "row_count": None, "detail": None}
    request = {"request_id": "r", "ts": datetime(2024, 1, 1), "method": "GET", "path": "/query", "raw_path": "/query", "route_name": "q", "timeline": [event, event | {"stage": "query_executed", "row_count": 3}]}
    tables = {
        "wellbeing_submissions": wellbeing,
        "screen_submissions": [record(60, "p9", "2023-10-01T09:00:00Z", phq9_1=2)],
        "demographic_submissions": people,
        "form_definitions": [form | {"version": v, "xml": xform("bw_wbeing_1", 0, high), "published_at": datetime(2022, 1, day)} for v, high, day in (("1", 5, 1), ("2", 10, 2), ("2", 10, 3))],
        "schools": [{"school_id": 5, "name": "Alpha"}, {"school_id": 6, "name": "Beta"}, {"school_id": 7, "name": "Gamma"}],
        "neighbors": [{"school_id": 5, "neighbor_id": n, "kind": kind} for n, kind in ((6, "geographical"), (6, "statistical"), (7, "statistical"))],
        "accounts": [{"user_id": 1, "username": "a", "is_active": True, "is_admin": False}],
        "memberships": [{"user_id": 1, "school_id": s} for s in (6, 5, 5, 99)],
        "request_log": [request, request],
        "wide_responses": [WIDE | {"line_no": i, "uid": f"u{i}"} for i in range(5)],
    }
    folder = tempfile.mkdtemp(prefix="landed-")
    for table, held in tables.items():
        schema = SCHEMAS[table].fromJson(SCHEMAS[table].jsonValue())
        spark.createDataFrame([{n: r.get(n) for n in schema.fieldNames()} for r in held], schema).write.parquet(f"{folder}/{table}.parquet")
    return folder


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_definitions(spark, base):
    assert rows(analytics.current_limits(spark, base)) == {("bw_wbeing_1", "wellbeing_survey", "2", 0.0, 10.0)}
    compat = analytics.version_compat(spark, base).select("old_version", "new_version", "status", "old_max", "new_max")
    assert rows(compat) == {("1", "2", "rescale", 5.0, 10.0), ("2", "1", "rescale", 10.0, 5.0)}
    book = analytics.codebook(spark, base).select("version", "field", "position", "type", "constraint", "required")
    assert rows(book) == {(v, "bw_wbeing_1", 1, "int", f". >= 0 and . <= {high}", False) for v, high in (("1", 5), ("2", 10))}
    # The second upload of version 2 brings nothing new.
    changed = quality.changed_forms(spark, base)
    assert {(r["version"], r["published_at"].day, r["changed"]) for r in changed.collect()} == {("1", 1, True), ("2", 2, True), ("2", 3, False)}


def test_stacked_records_and_periods(spark, base):
    assert rows(analytics.stack_submissions(spark, base).groupBy("form_id").count()) == {("wellbeing_survey", 12), ("mood_screen", 1), ("demographics", 11)}
    periods = {r["school"]: r["periods"] for r in analytics.observed_periods(spark, base).collect()}
    assert periods == {None: ["2022-2023", "2023-2024"], "Alpha": ["2022-2023", "2023-2024"], "Beta": ["2022-2023"]}
    names = {(r["form_id"], r["source"]): r["target"] for r in analytics.namespace_columns(spark, base).collect()}
    assert names["mood_screen", "phq9_1"] == "mood_screen__phq9_1" and names["demographics", "d_sex"] == "d_sex" and names["mood_screen", "uid"] == "uid"
    assert rows(reports.scope_school(spark, base)) == {(f"uuid:{i}",) for i in (0, 1, 2, 3, 4, 5, 10)}


def test_analytic_rows_and_totals(spark, base):
    wide = analytics.materialize_rows(spark, base).filter("uid in ('p0', 'q1', 'p9')")
    columns = ("uid", "period_id", "yearGroup", "d_sex", "wellbeing_survey__bw_wbeing_1", "wellbeing_survey__bw_wbeing_2", "mood_screen__phq9_1", "wellbeing_survey__version")
    # The later record of p0 holds a new first answer only.
    assert rows(wide.select(*columns)) == {
        ("p0", "2022-2023", 7, "F", 3.0, 1.0, None, "1"),
        ("q1", "2022-2023", 8, "M", 10.0, None, None, "2"),
        ("p9", "2023-2024", None, None, None, None, 2.0, None),
    }
    totals = analytics.derived_totals(spark, base).filter("uid in ('p0', 'p9')")
    assert rows(totals.select("uid", "wellbeing_survey__bw_wbeing_total", "wellbeing_survey__bw_stress_total")) == {("p0", 4.0, 0.0), ("p9", 0.0, 0.0)}


def test_answers_of_two_versions(spark, base):
    """Version 1 has six pupils and is the reference; the 10 of 10 of version 2 is a 5 of 5 there."""
    harmonised = analytics.harmonise_values(spark, base).filter("uid in ('p0', 'q1') and variable like '%wbeing_1'")
    assert rows(harmonised.select("uid", "raw_value", "value", "rescaled", "incompatible")) == {("p0", 3.0, 3.0, False, False), ("q1", 10.0, 5.0, True, False)}
    first, second = "wellbeing_survey__bw_wbeing_1", "wellbeing_survey__bw_wbeing_2"
    withheld = {r["variable"]: (r["versions"], r["withheld"]) for r in analytics.suppress_incompatible(spark, base).collect()}
    assert withheld == {first: (["1", "2"], False), second: (["1"], False)}
    assert rows(analytics.query_notes(spark, base)) == {(first, True, True), (second, False, False)}
    answer = {r["variable"]: r["periods"] for r in analytics.slice_response(spark, base).collect()}
    whole = answer[first]["2022-2023"]
    assert (whole["suppressed"], whole["notes"], whole["question_versions"]) == (False, ["values-rescaled"], {"1": 6, "2": 5})
    assert {(c["d_sex"], c["mean"], c["n"]) for c in whole["cells"]} == {("F", 3.0, 6), ("M", 5.0, 5)}
    single = answer["mood_screen__phq9_1"]["2023-2024"]
    assert (single["suppressed"], single["suppression_reason"], single["cells"]) == (True, "small-n", None)


def test_schools_and_their_neighbours(spark, base):
    listed = {r["school_id"]: (r["name"], sorted(r["geo"]), sorted(r["stat"])) for r in entities.list_schools(spark, base).collect()}
    assert listed == {5: ("Alpha", [6], [6, 7]), 6: ("Beta", [], []), 7: ("Gamma", [], [])}
    member = entities.user_schools_lists(spark, base).first()
    assert (member["school_ids"], member["school_names"]) == ([5, 6], ["Alpha", "Beta"])
    assert rows(entities.neighbor_coverage(spark, base)) == {(5, 1, 2, 1, True, False), (6, 0, 0, 0, True, True), (7, 0, 0, 0, True, True)}


def test_chart_tables(spark, base):
    series = reports.means_series(spark, base).select("label", "bw_wbeing_1", "bw_wbeing_2")
    assert rows(series) == {("Alpha / 7", 3.0, 1.0), ("Beta / 8", 10.0, None)}
    assert rows(reports.line_focus_split(spark, base)) == {("Alpha / F", "2022-2023", 3.0, 6), ("Beta", "2022-2023", 10.0, 5)}


def test_bars_of_one_year(spark, base):
    bars = reports.period_bars(spark, base, "2022-2023")
    assert rows(bars) == {(f"wellbeing_survey__bw_wbeing_{label}", n, mean) for label, n, mean in (("1 (d_sex=F)", 6, 3.0), ("1 (d_sex=M)", 5, 10.0), ("2 (d_sex=F)", 6, 1.0))}


def test_discovery(spark, base):
    chosen = discovery.select_variables(spark, base, ("wellbeing_survey__bw_wbeing_2", "unknown_1"), ("phq9_",))
    assert {r["raw_key"] for r in chosen.collect()} == {"bw_wbeing_2", *(f"phq9_{i}" for i in range(1, 10))}
    held = discovery.dimension_discovery(spark, base).filter("kind = 'dimension'").select("key", "type")
    assert rows(held) == {("yearGroup", "number"), ("d_age", "number"), ("d_sex", "string"), ("d_ethnicity", "string")}


def test_wide_lines(spark, base):
    order = sorted((int(sha(f"joiner||Alpha||u{i}")[:16], 16), f"u{i}") for i in range(5))
    assert rows(builder.topk_per_group(spark, base)) == {("Alpha", rank + 1, order[rank][1]) for rank in (0, 1)}
    line = {r["form_id"]: r for r in builder.split_forms(spark, base).filter("line_no = 0").collect()}
    assert {form: r["instance_id"] for form, r in line.items()} == {form: f"uuid:{sha(f'u0||{form}||1')[:32]}" for form in line}
    # A 5 of 1..7 is a 4 of 0..6, and a 1 of 0..3 is 1.33 of 0..4.
    assert (line["wellbeing_survey"]["bw_wbeing_1"], line["wellbeing_survey"]["bw_stress_1"]) == ("4", "1")
    assert (line["mood_screen"]["phq9_1"], line["demographics"]["yearGroup"], line["demographics"]["d_sex"]) == ("2", "7", "F")
