"""Queries answered from a published snapshot instead of the landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators import aggregate
from panelwise.operators.records import KEYS, with_known_keys
from panelwise.plans.snapshot import SnapshotStore
from panelwise.session import work_dir
from panelwise.sources import forms as formdefs
from panelwise.sources.tables import DEMOGRAPHICS, QUESTIONNAIRE_FORMS, read_table


def snapshot_values(snapshot: DataFrame, school: str | None = None) -> DataFrame:
    """Questionnaire answers of known pupils, as the record-level queries use them.

    The snapshot holds one row per pupil, school, year and field, so nothing is collapsed again.
    """
    answers = with_known_keys(snapshot, school).filter(
        F.col("form_id").isin([f.form_id for f in QUESTIONNAIRE_FORMS]) & F.col("num_value").isNotNull()
    )
    variable = F.concat_ws("__", "form_id", "field").alias("variable")
    return answers.select(*KEYS, variable, "form_id", "field", F.col("num_value").alias("value"), "version")


def snapshot_dimensions(snapshot: DataFrame, dims: list[str], school: str | None = None) -> DataFrame:
    """One row per known pupil, school and year with its demographic values."""
    held = with_known_keys(snapshot, school).filter((F.col("form_id") == DEMOGRAPHICS.form_id) & F.col("field").isin(dims))
    kinds = {name: "text_value" if name in DEMOGRAPHICS.text_fields else "num_value" for name in dims}
    types = {name: kind.simpleString() for name, kind in DEMOGRAPHICS.fields}
    columns = [F.max(F.when(F.col("field") == d, F.col(kinds[d]))).cast(types[d]).alias(d) for d in dims]
    return held.groupBy(*KEYS).agg(*columns)


def published_period_query(
    spark: SparkSession,
    base_dir: str,
    store_dir: str,
    dims: tuple[str, ...] = ("d_sex",),
    school: str | None = None,
    min_n: int = aggregate.MIN_N,
) -> DataFrame:
    """The period query over the store's current snapshot; only form definitions come from ``base_dir``."""
    work_dir(spark)
    snapshot = SnapshotStore(spark, store_dir).read()
    values = snapshot_values(snapshot, school)
    if dims:
        values = aggregate.attach_dimensions(values, snapshot_dimensions(snapshot, list(dims), school))
    limits = formdefs.form_limits(read_table(spark, base_dir, "form_definitions"))
    return aggregate.period_cells(values, limits, list(dims), min_n)
