"""Snapshot store laws and streaming results against the batch jobs on the smallest tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from panelwise.operators.collapse import observed_periods
from panelwise.operators.records import KEYS, newest_answers, sums_by_dimensions
from panelwise.sources.tables import DEMOGRAPHICS, Form, table_path
from tests.conftest import normalise_rows


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


def _longest_method(spark, df) -> int:
    """Bytes of the longest method that Spark generates for a query."""
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
    return max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))


def test_newest_answers_of_many_fields(spark):
    """A newer record hides older answers only where it has its own, with and without a uid, over several words of bits."""
    names = [f"n{i}" for i in range(70)]
    schema = ", ".join(["uid string, school string, period_id string, version string, submission_id string, created_at timestamp", *(f"{n} int" for n in names), "t string"])
    rows = []
    for uid in ("p", None):
        for number, (day, answers) in enumerate(((1, dict.fromkeys(names, 1) | {"t": "old"}), (2, {"n0": 2, "n69": 2}), (None, {"n1": 9, "t": "undated"}))):
            created = datetime(2023, 1, day) if day else None
            rows.append((uid, "A", "2022-2023", "1", f"{uid}{number}", created, *[answers.get(n) for n in names], answers.get("t")))
    got = newest_answers(spark.createDataFrame(rows, schema), KEYS, names, ["t"]).collect()
    want = {(uid, n, 2.0 if n in ("n0", "n69") else 1.0, None, f"{uid}{int(n in ('n0', 'n69'))}") for uid in ("p", None) for n in names}
    want |= {(uid, "t", None, "old", f"{uid}0") for uid in ("p", None)}
    assert len(got) == len(want) and {(r["uid"], r["field"], r["num_value"], r["text_value"], r["submission_id"]) for r in got} == want


def _demographic_records(spark, rows):
    """Records of made-up pupils: uid, day in 2023 or None, submission id, year group, sex."""
    made = [(uid, "A", "2022-2023" if day else None, "1", sid, datetime(2023, 1, day) if day else None, None, "demographics", group, sex) for uid, day, sid, group, sex in rows]
    schema = "uid string, school string, period_id string, version string, submission_id string, created_at timestamp, updated_raw string, form_id string, yearGroup int, d_sex string"
    rest = {name: F.lit(None).cast(kind) for name, kind in DEMOGRAPHICS.fields if name not in ("yearGroup", "d_sex")}
    return spark.createDataFrame(made, schema).withColumns(rest)


def _copy(spark, tiny, table):
    target = tempfile.mkdtemp(prefix="landing-")
    spark.read.parquet(table_path(tiny, table)).write.mode("overwrite").parquet(target)
    return target


def test_precomputed_school_results_equal_single_school_queries(spark, tiny):
    from panelwise.plans import analytics

    stored = analytics.precompute_school_results(spark, tiny, store_dir=tempfile.mkdtemp(prefix="results-") + "/r")
    schools = spark.read.parquet(table_path(tiny, "schools")).select("school_id", "name").collect()
    cols = ["variable", "period_id", "d_sex", "mean", "n", "suppressed", "reason"]
    for row in schools:
        mine = stored.filter(F.col("school_id") == row["school_id"]).select(*cols)
        alone = analytics.period_query(spark, tiny, school=row["name"]).select(*cols)
        assert normalise_rows(mine.collect()) == normalise_rows(alone.collect())
    assert stored.select("school_id", "etag").distinct().count() == stored.select("school_id").distinct().count()


def test_sums_by_dimensions_equal_those_of_single_answers(spark):
    """Groups of few records give their sums without a row per answer. The pupils are made up."""
    rows = [("p", 1, "s1", 7, "F"), ("p", 2, "s2", 8, None), ("q", 1, "s3", 7, "F"), ("r", None, "s4", 9, "M"), (None, 1, "s5", 9, "M")]
    records = {"demographics": _demographic_records(spark, rows)}
    other = {"screen": _demographic_records(spark, rows).withColumn("form_id", F.lit("screen")), **records}
    form = Form("screen", "screen", (("yearGroup", DEMOGRAPHICS.schema["yearGroup"].dataType),))
    got = sums_by_dimensions(other, (form,), DEMOGRAPHICS, ["d_sex"], scope=("school",))
    assert [(r["school"], r["variable"], r["field"], r["period_id"], r["version"], r["d_sex"], r["n"], r["s"]) for r in got.collect()] == [
        ("A", "screen__yearGroup", "yearGroup", "2022-2023", "1", "F", 2, 15.0)
    ]
