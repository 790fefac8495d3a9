"""Record-level views and the per-pupil collapses behind the analytic snapshot."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.operators.records import (
    KEYS,
    collapse_groups,
    distinct_records,
    latest_of,
    latest_per_field,
    union_all,
    with_known_keys,
)
from panelwise.sources.tables import (
    DEMOGRAPHICS,
    ENVELOPE_COLUMNS,
    FORMS,
    SHARED_COLUMNS,
    WELLBEING,
    Form,
)

STACKED_FIELDS: list[tuple[str, T.DataType]] = [pair for form in FORMS for pair in form.fields]


def stack_submissions(records: dict[str, DataFrame]) -> DataFrame:
    """All forms' distinct records in one frame aligned by column name.

    Fields a record's form lacks are null; the frame carries form_id, version,
    instance_id and the parsed created and updated times.
    """
    parts = []
    for form in FORMS:
        df = distinct_records(records[form.form_id])
        cols = [
            F.col(n) if n in form.field_names else F.lit(None).cast(t).alias(n) for n, t in STACKED_FIELDS
        ]
        parts.append(
            df.select(
                "form_id",
                "version",
                F.col("submission_id").alias("instance_id"),
                "created_at",
                "updated_at",
                "uid",
                "school",
                *cols,
            )
        )
    return union_all(parts)


def parsed_times(records: dict[str, DataFrame]) -> DataFrame:
    """Per distinct record: the raw submission time text, the parsed instant and a parsed flag."""
    return union_all(
        [
            distinct_records(records[f.form_id]).select(
                "form_id",
                "submission_id",
                F.col("created_raw").alias("raw"),
                "created_at",
                F.col("created_at").isNotNull().alias("parsed"),
            )
            for f in FORMS
        ]
    )


def record_periods(records: dict[str, DataFrame]) -> DataFrame:
    """Per distinct record: created time and academic-year period."""
    return union_all(
        [
            distinct_records(records[f.form_id]).select("form_id", "submission_id", "created_at", "period_id")
            for f in FORMS
        ]
    )


def observed_periods(records: dict[str, DataFrame]) -> DataFrame:
    """Sorted distinct periods holding data: one row for the dataset (school null) and one per school."""
    return period_lists(union_all([records[f.form_id].select("school", "period_id") for f in FORMS]))


def period_lists(held: DataFrame) -> DataFrame:
    """The observed periods of rows with school and period_id.

    Distinct (school, period) pairs are found first with a partially aggregated
    group-by, so the arrays built afterwards are bounded by the number of years.
    """
    pairs = held.filter(F.col("period_id").isNotNull()).select("school", "period_id").distinct()
    per_school = (
        pairs.filter(F.col("school").isNotNull())
        .groupBy("school")
        .agg(F.array_sort(F.collect_set("period_id")).alias("periods"))
    )
    dataset = pairs.select("period_id").distinct().agg(F.array_sort(F.collect_set("period_id")).alias("periods"))
    return dataset.select(F.lit(None).cast("string").alias("school"), "periods").unionByName(per_school)


def analytic_name(form: Form, column: str) -> str:
    """Name of a form column in the analytic row: shared and demographic names stay, others get form__."""
    if column in SHARED_COLUMNS or form.demographic or column.startswith("d_"):
        return column
    return f"{form.form_id}__{column}"


def namespace_map(spark: SparkSession, forms: dict[str, T.StructType]) -> DataFrame:
    """(form_id, source, target) for every non-envelope column of each form's table schema."""
    rows = []
    for form_id, schema in forms.items():
        form = next(f for f in FORMS if f.form_id == form_id)
        for field in schema.fields:
            if field.name in ENVELOPE_COLUMNS:
                continue
            rows.append((form_id, field.name, analytic_name(form, field.name)))
        rows.append((form_id, "__version", f"{form_id}__version"))
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("form_id", "source", "target")])
    return spark.createDataFrame(rows, schema)


def collapse_demographics(records: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Per (uid, school, period_id) group, null keys included, the newest non-null value of each field."""
    fields = fields or DEMOGRAPHICS.field_names
    wide = latest_per_field(records, KEYS, fields, carry=())
    return wide.select(*KEYS, *[F.col(f)["value"].alias(f) for f in fields])


def dedupe_latest(records: DataFrame, field: str = "bw_wbeing_1") -> DataFrame:
    """Per known (uid, school, period_id), the newest record with ``field`` answered."""
    df = with_known_keys(records).filter(F.col(field).isNotNull())
    best = df.groupBy(*KEYS).agg(latest_of(F.col(field).cast("double"), "best"))
    return best.select(*KEYS, "best.value", "best.version", "best.submission_id", "best.created_at")


def materialize_rows(records: dict[str, DataFrame]) -> DataFrame:
    """One wide analytic row per (uid, school, period_id) present in any form.

    All forms are unioned with namespaced columns and collapsed in a single
    aggregation (one shuffle), instead of one collapse and join per form.
    """
    parts, outputs = [], []
    for form in FORMS:
        df = records[form.form_id]
        renamed = [F.col(n).alias(analytic_name(form, n)) for n in form.field_names]
        parts.append(df.select(*KEYS, "form_id", "version", "submission_id", "created_at", *renamed))
    stacked = union_all(parts)
    aggs = [F.max("created_at").alias("created_at")]
    for form in sorted(FORMS, key=lambda f: not f.demographic):
        for n, _ in form.fields:
            name = analytic_name(form, n)
            value = F.col(name) if form.demographic else F.col(name).cast("double")
            aggs.append(latest_of(value, name, carry=()))
            outputs.append(F.col(name)["value"].alias(name))
    for form in FORMS:
        if form.demographic:
            continue
        name = f"{form.form_id}__version"
        aggs.append(
            latest_of(F.col("version"), name, carry=(), when=(F.col("form_id") == form.form_id) & F.col("version").isNotNull())
        )
        outputs.append(F.col(name)["value"].alias(name))
    rows = collapse_groups(stacked, KEYS, aggs)
    return rows.select(*KEYS, "created_at", *outputs)


SCALE_ITEM = re.compile(r"^bw_(.+)_(\d+)$")


def wellbeing_scales(fields: list[str]) -> dict[str, list[str]]:
    """Scale name -> its items: the part between 'bw_' and the trailing '_<digits>'."""
    scales: dict[str, list[str]] = {}
    for f in fields:
        m = SCALE_ITEM.match(f)
        if m:
            scales.setdefault(m.group(1), []).append(f)
    return scales


def derived_totals(rows: DataFrame, form: Form = WELLBEING) -> DataFrame:
    """Scale totals per analytic row: sum of the scale's answered items, 0 when none are."""
    totals = []
    for scale, items in wellbeing_scales(form.field_names).items():
        expr = sum(F.coalesce(F.col(f"{form.form_id}__{i}"), F.lit(0.0)) for i in items)
        totals.append(expr.cast("double").alias(f"{form.form_id}__bw_{scale}_total"))
    return rows.select(*KEYS, *totals)


def recompute_total(records: DataFrame, items: list[str]) -> DataFrame:
    """Query-time total: each item deduplicated on its own, then summed per known key."""
    wide = latest_per_field(with_known_keys(records), KEYS, items, carry=(), cast={i: "double" for i in items}, unnamed=False)
    values = [F.col(i)["value"] for i in items]
    total = sum(F.coalesce(v, F.lit(0.0)) for v in values)
    answered = sum(F.when(v.isNotNull(), 1).otherwise(0) for v in values)
    return wide.select(*KEYS, total.cast("double").alias("total"), answered.cast("int").alias("items"))
