"""Record validation, definition change detection and reach estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.operators.records import form_records, union_all, with_known_keys
from panelwise.operators.validate import validated_records
from panelwise.session import scratch_path
from panelwise.sources import forms as formdefs
from panelwise.sources.tables import FORMS, WELLBEING, read_table


def validate_submissions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checks every distinct record; returns form_id, submission_id, valid and the reasons why it is not.

    The records themselves are written under ``out_dir`` (by default a new folder of the work folder):
    valid ones to the table ``clean``, others with their reasons to ``quarantine``. Each record is checked once.
    """
    out = out_dir or scratch_path(spark, "validated")
    definitions = read_table(spark, base_dir, "form_definitions")
    limits = formdefs.form_limits(definitions)
    checked = union_all([validated_records(form_records(spark, base_dir, f), f, definitions, limits) for f in FORMS])
    table = F.when(F.size("reasons") == 0, "clean").otherwise("quarantine")
    checked.withColumn("table", table).write.mode("errorifexists").partitionBy("table", "form_id").parquet(out)
    judged = spark.read.schema("table string, form_id string, submission_id string, reasons array<string>").parquet(out)
    return judged.select("form_id", "submission_id", (F.col("table") == "clean").alias("valid"), "reasons")


def reason_counts(judged: DataFrame) -> DataFrame:
    """Records per form and reason of the result of ``validate_submissions``; valid ones count under reason null."""
    return judged.select("form_id", F.explode_outer("reasons").alias("reason")).groupBy("form_id", "reason").count()


def changed_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per definition upload: its SHA-256 digest and whether it carries content not published before."""
    defs = read_table(spark, base_dir, "form_definitions").distinct()
    d = defs.select("form_id", "version", "published_at", F.sha2("xml", 256).alias("digest"))
    first = Window.partitionBy("form_id", "version", "digest")
    return d.withColumn("changed", F.col("published_at") <= F.min("published_at").over(first)).select(
        "form_id", "version", "published_at", "digest", "changed"
    )


def respondent_reach_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct pupils (HyperLogLog++) and exact distinct records per school and year."""
    df = with_known_keys(form_records(spark, base_dir, WELLBEING)).select("submission_id", "uid", "school", "period_id")
    return df.dropDuplicates(["submission_id"]).groupBy("school", "period_id").agg(
        F.approx_count_distinct("uid", rsd).alias("pupils"), F.count("*").alias("records")
    )
