"""Jobs over the backdating manifest and the submission tables it refers to."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators import manifests as ops
from panelwise.operators.records import all_form_records, distinct_records, union_all
from panelwise.session import nothing_stored, scratch_path
from panelwise.sources.tables import FORMS, Form, read_table, table_path, write_tables


def _manifest(spark, base_dir):
    return read_table(spark, base_dir, "backdates")


def _ids(spark, base_dir) -> DataFrame:
    return union_all(
        [read_table(spark, base_dir, f.table).select(F.lit(f.form_id).alias("form_id"), "submission_id") for f in FORMS]
    )


def required_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest rows per file and how many lack the fields a rewrite needs."""
    return ops.required_fields(_manifest(spark, base_dir))


def _submitted(spark: SparkSession, out_dir: str, form: Form) -> DataFrame:
    """Records of a form that earlier runs submitted to ``out_dir``."""
    try:
        return spark.read.schema(form.schema).parquet(table_path(out_dir, form.table))
    except AnalysisException as error:
        if not nothing_stored(error):
            raise
        return spark.createDataFrame([], form.schema)


def seed_phase_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per manifest file: rows, rows already submitted, ids still to submit, empty ids; then submits those ids.

    New records are appended to the form tables under ``out_dir`` (by default a new folder of the work
    folder). What an earlier run submitted there counts as submitted, so a second run adds nothing. Rows that name no known form are never submitted.
    """
    out = out_dir or scratch_path(spark, "submitted")
    manifest = _manifest(spark, base_dir)
    existing = _ids(spark, base_dir).select("submission_id").union(union_all([_submitted(spark, out, f).select("submission_id") for f in FORMS]))
    existing = existing.distinct().checkpoint()
    counts = ops.seed_phase_counts(manifest, existing).checkpoint()
    new = ops.new_submissions(manifest, existing).checkpoint()
    for form in FORMS:
        empty = [F.lit(None).cast(kind).alias(name) for name, kind in form.fields]
        records = new.filter(F.col("form_id") == form.form_id).select("submission_id", "meta", "system", "uid", "school", *empty)
        records.write.mode("append").parquet(table_path(out, form.table))
    return counts


def manifest_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per manifest file: expected rows against submissions present in the form's table."""
    return ops.manifest_counts(_manifest(spark, base_dir), _ids(spark, base_dir))


def backdate_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The created/updated time rewrites the manifest asks for (what a run would apply)."""
    records = union_all(
        [
            distinct_records(df).select("form_id", "submission_id", "created_raw", "updated_at")
            for df in all_form_records(spark, base_dir).values()
        ]
    )
    return ops.backdate_plan(_manifest(spark, base_dir), records)


class ManifestRefused(ValueError):
    """The manifest is empty or has rows without an id or a target time."""


def apply_backdates(spark: SparkSession, base_dir: str, out_dir: str, dry_run: bool = False) -> dict[str, int] | str:
    """Refuse an empty or incomplete manifest; otherwise write the form tables with their times rewritten.

    The rewritten tables go to a new folder under ``out_dir``. It becomes the current one by a last
    small write, so readers see all updates or none (see ``current_tables``). A dry run only reports
    manifest rows and matched submissions.
    """
    manifest = _manifest(spark, base_dir)
    if manifest.isEmpty():
        raise ManifestRefused("manifest is empty")
    if not ops.manifest_problems(manifest).isEmpty():
        raise ManifestRefused("manifest rows lack instance_id or target_created_at")
    plan = backdate_submissions(spark, base_dir)
    if dry_run:
        return {"manifest_rows": manifest.count(), "matched_submissions": plan.count()}
    new = plan.select("form_id", "submission_id", *[instant_text(F.col(c)).alias(c) for c in ("new_created", "new_updated")])
    tables = {}
    for form in FORMS:
        mine = new.filter(F.col("form_id") == form.form_id).drop("form_id")
        records = read_table(spark, base_dir, form.table)
        times = {"submission_date": "new_created", "updated_at": "new_updated"}
        system = F.col("system")
        for field, column in times.items():
            system = system.withField(field, F.coalesce(column, f"system.{field}"))
        rewritten = records.join(mine, "submission_id", "left").withColumn("system", system)
        tables[form.table] = rewritten.select(records.columns)
    return write_tables(spark, out_dir, tables)


def instant_text(instant: Column) -> Column:
    """An instant as the form server writes it: ISO-8601 in UTC with microseconds."""
    return F.date_format(F.to_utc_timestamp(instant, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")

