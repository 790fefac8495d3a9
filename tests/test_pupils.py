"""Jobs on pupils over the years against plain Python over the smallest tables."""

from __future__ import annotations

import os
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from panelwise.operators.records import all_form_records
from panelwise.plans import pupils
from panelwise.sources.forms import form_limits
from panelwise.sources.tables import read_table
from tests.conftest import normalise_rows


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def held(spark, tiny):
    """Every form's distinct records, the newest first, and the limits of each version's fields."""
    records = {}
    for form, df in all_form_records(spark, tiny).items():
        rows = {r["submission_id"]: r.asDict() for r in df.withColumn("at", F.unix_micros("created_at")).collect()}
        records[form] = sorted(rows.values(), key=lambda r: (r["at"] is None, -(r["at"] or 0), r["submission_id"]))
    limits = {(r["version"], r["field"]): (r["min_value"], r["max_value"]) for r in form_limits(read_table(spark, tiny, "form_definitions")).filter("form_id = 'wellbeing_survey'").collect()}
    return records, limits


def key(row):
    return None if None in (row["uid"], row["school"], row["period_id"]) else (row["uid"], row["school"], row["period_id"])


def next_year(period: str) -> str:
    return f"{int(period[:4]) + 1}-{int(period[5:]) + 1}"


def test_yearly_change(spark, tiny, held):
    records, limits = held
    latest = {}
    for row in records["wellbeing_survey"]:
        for field in [f for f in row if f.startswith("bw_") and row[f] is not None]:
            if key(row):
                latest.setdefault((*key(row), field), (row[field], row["version"]))
    pairs = defaultdict(list)
    for (uid, school, period, field), (x, before) in latest.items():
        if (uid, school, next_year(period), field) in latest:
            y, after = latest[uid, school, next_year(period), field]
            (a, b), (c, d) = (limits.get((v, field), (None, None)) for v in (before, after))
            if before != after and (a, b) != (c, d):
                if None in (a, b, c, d):
                    continue
                x = (x - a) / (b - a) * (d - c) + c if a != b else c
            pairs[school, field, period].append((x, y))
    expected = []
    for group, both in pairs.items():
        means = [statistics.fmean(side) for side in zip(*both, strict=True)] if len(both) >= 5 else [None, None]
        expected.append((*group, len(both), *means, None if means[0] is None else means[1] - means[0]))
    assert normalise_rows(pupils.yearly_change(spark, tiny).collect()) == normalise_rows(expected)


def test_pupil_flow(spark, tiny, held):
    at = {key(row) for rows in held[0].values() for row in rows if key(row)}
    last = max(period for _, _, period in at)
    expected = []
    for school, period in {(s, p) for _, s, p in at}:
        here = {u for u, s, p in at if (s, p) == (school, period)}
        before = {u for u, s, p in at if s == school and p < period}
        stayed = {u for u, s, p in at if s == school and next_year(p) == period} & here
        joined = here - before
        elsewhere = {u for u, s, p in at if s != school and p < period}
        left = here - {u for u, s, p in at if s == school and p > period}
        expected.append((school, period, len(here), len(stayed), len((here & before) - stayed), len(joined), len(joined & elsewhere), None if period == last else len(left)))
    got = pupils.pupil_flow(spark, tiny).collect()
    assert normalise_rows(got) == normalise_rows(expected)
    assert all(r["pupils"] == r["stayed"] + r["returned"] + r["joined"] for r in got)
