"""Jobs on pupils over the years: yearly changes, flows, scales, school profiles, pseudonyms and the totals report."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from panelwise.operators import pupils as ops
from panelwise.operators.records import all_form_records, form_records
from panelwise.plans.snapshot import SnapshotStore, refresh
from panelwise.session import scratch_path
from panelwise.sources import forms as formdefs
from panelwise.sources.tables import DEMOGRAPHICS, WELLBEING, read_table

#: Spark hides the values of settings whose names hold the word secret.
SECRET_SETTING = "spark.panelwise.pseudonym.secret"


def _limits(spark: SparkSession, base_dir: str) -> DataFrame:
    return formdefs.form_limits(read_table(spark, base_dir, "form_definitions"))


def yearly_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of the same pupils' wellbeing answers from each academic year to the next, per school and question."""
    return ops.yearly_change(form_records(spark, base_dir, WELLBEING), _limits(spark, base_dir))


def pupil_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pupils who joined, stayed, returned or left, per school and academic year."""
    return ops.pupil_flow(all_form_records(spark, base_dir))


def scale_reliability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cronbach's alpha of each wellbeing scale per academic year and form version."""
    return ops.scale_reliability(form_records(spark, base_dir, WELLBEING), _limits(spark, base_dir))


def statistical_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each school's two nearest schools by the profiles of their pupils."""
    profiles = ops.school_profiles(form_records(spark, base_dir, DEMOGRAPHICS), read_table(spark, base_dir, "schools"))
    return ops.nearest_schools(profiles)


def pseudonymise_pupils(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """All form records with pseudonyms in place of pupil ids.

    The secret comes from the setting ``spark.panelwise.pseudonym.secret`` unless given. Without either
    a new one is drawn, and the pseudonyms cannot be linked to those of any other run.
    """
    key = secret or spark.conf.get(SECRET_SETTING, None) or secrets.token_hex()
    return ops.pseudonymise(all_form_records(spark, base_dir), key.encode())


def totals_report(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Scale totals by year group and academic year, from the published snapshot; without one it is built first."""
    store = SnapshotStore(spark, store_dir or scratch_path(spark, "snapshot"))
    if store.current_version() is None:
        refresh(spark, all_form_records(spark, base_dir), store)
    return ops.totals_report(ops.totals_of_snapshot(store.read_records()))
