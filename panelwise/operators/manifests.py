"""Backdating manifests: completeness, seeding counts, presence checks and time rewrites.

A manifest names submissions by instance id; the submission tables are the
large side of every join here and are only ever joined on the id, so Spark
can use a shuffle (or adaptive broadcast of the manifest) as sizes dictate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.functions.timestamps import parse_instant


def empty_text(c: Column) -> Column:
    return c.isNull() | (c == "")


def required_fields(manifest: DataFrame) -> DataFrame:
    """Per csv_file: all rows and rows lacking instance_id or target_created_at."""
    incomplete = empty_text(F.col("instance_id")) | empty_text(F.col("target_created_at"))
    return manifest.groupBy("csv_file").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.when(incomplete, 1).otherwise(0)).cast("bigint").alias("incomplete")
    )


def normalized_instance_id(c: Column) -> Column:
    """Trimmed id; empty stays empty; 'uuid:' is prefixed unless present."""
    t = F.trim(c)
    return F.when(t.isNull() | (t == ""), F.lit("")).when(t.startswith("uuid:"), t).otherwise(F.concat(F.lit("uuid:"), t))


def seed_phase_counts(manifest: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Per manifest file: total rows, rows already present, distinct ids still to submit, empty ids."""
    # Counted per file and id first: however many rows lack an id, one row per file is joined for them.
    m = manifest.groupBy("csv_file", normalized_instance_id(F.col("instance_id")).alias("id")).agg(F.count("*").alias("n"))
    ids = existing_ids.select(F.col("submission_id").alias("id")).distinct().withColumn("present", F.lit(True))
    tagged = m.join(ids, "id", "left")
    present = F.col("present").isNotNull()
    return tagged.groupBy("csv_file").agg(
        F.sum("n").alias("total"),
        F.sum(F.when(present, F.col("n")).otherwise(0)).cast("bigint").alias("existing"),
        F.count(F.when(~present & (F.col("id") != ""), 1)).alias("to_submit"),
        F.sum(F.when(F.col("id") == "", F.col("n")).otherwise(0)).cast("bigint").alias("skipped_empty"),
    )


def new_submissions(manifest: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """One record (form_id, envelope, uid, school) without answers for every manifest id that is not submitted yet.

    Of repeated manifest rows the first in the order of their form and target time is taken.
    """
    named = manifest.withColumn("submission_id", normalized_instance_id(F.col("instance_id"))).filter("submission_id <> ''")
    row = F.min(F.struct("form_id", "target_created_at", "form_version", "uid", "school")).alias("row")
    new = named.join(existing_ids.select("submission_id"), "submission_id", "left_anti").groupBy("submission_id").agg(row)
    system = F.struct(
        F.col("row.target_created_at").alias("submission_date"),
        F.lit(None).cast("string").alias("updated_at"),
        F.col("row.form_version").alias("form_version"),
        F.lit(None).cast("bigint").alias("submitter_id"),
        F.lit(None).cast("string").alias("review_state"),
    )
    meta = F.struct(F.col("submission_id").alias("instance_id"))
    return new.select("row.form_id", "submission_id", meta.alias("meta"), system.alias("system"), "row.uid", "row.school")


def manifest_counts(manifest: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per manifest file: expected rows (non-empty id), rows found in their form's table, and match.

    ``submissions`` holds (form_id, submission_id) of all forms.
    """
    ids = submissions.select("form_id", "submission_id").distinct().withColumn("found", F.lit(True))
    m = manifest.select("csv_file", "form_id", F.col("instance_id").alias("submission_id"))
    tagged = m.join(ids, ["form_id", "submission_id"], "left")
    counted = tagged.groupBy("csv_file").agg(
        F.sum(F.when(~empty_text(F.col("submission_id")), 1).otherwise(0)).cast("bigint").alias("expected"),
        F.sum(F.when(F.col("found").isNotNull(), 1).otherwise(0)).cast("bigint").alias("actual"),
    )
    return counted.withColumn("match", F.col("expected") == F.col("actual"))


def manifest_problems(manifest: DataFrame) -> DataFrame:
    """Rows that make a rewrite refuse to run (empty or null id or target)."""
    return manifest.filter(empty_text(F.col("instance_id")) | empty_text(F.col("target_created_at")))


def backdate_plan(manifest: DataFrame, records: DataFrame) -> DataFrame:
    """Time rewrites for records whose submission_id equals a manifest instance_id exactly.

    ``records``: distinct (form_id, submission_id, created_raw, updated_at). The
    target is the greatest distinct target instant of the instance; the new
    updated time keeps an existing updated instant, else takes the target.
    """
    targets = manifest.select(
        F.col("instance_id").alias("submission_id"), parse_instant(F.col("target_created_at")).alias("target")
    ).groupBy("submission_id").agg(F.max("target").alias("new_created"))
    matched = records.join(targets, "submission_id")
    return matched.select(
        "form_id",
        "submission_id",
        F.col("created_raw").alias("old_created"),
        "new_created",
        F.coalesce(F.col("updated_at"), F.col("new_created")).alias("new_updated"),
    )
