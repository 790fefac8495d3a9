"""Analytic-row and period-query jobs over the landed submission tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators import aggregate, collapse, versions
from panelwise.operators.records import KEYS, all_form_records, form_records, sums_by_dimensions, values_by_dimensions, variable_values
from panelwise.session import work_dir
from panelwise.sources import forms as formdefs
from panelwise.sources.tables import DEMOGRAPHICS, FORMS, QUESTIONNAIRE_FORMS, SCREEN, WELLBEING, read_table


def _records(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return all_form_records(spark, base_dir)


def _limits(spark: SparkSession, base_dir: str) -> DataFrame:
    return formdefs.form_limits(read_table(spark, base_dir, "form_definitions"))


def stack_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """All three forms' distinct records in one frame aligned by column name."""
    return collapse.stack_submissions(_records(spark, base_dir))


def parse_created_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct record's submission time text, parsed instant and a parsed flag."""
    return collapse.parsed_times(_records(spark, base_dir))


def derive_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct record's academic year in the deployment time zone."""
    return collapse.record_periods(_records(spark, base_dir))


def observed_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Academic years holding data, dataset-wide (school null) and per school."""
    return collapse.observed_periods(_records(spark, base_dir))


def namespace_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analytic column name of every form column, read from the table schemas only."""
    schemas = {f.form_id: spark.read.parquet(f"{base_dir.rstrip('/')}/{f.table}.parquet").schema for f in FORMS}
    return collapse.namespace_map(spark, schemas)


def collapse_latest_non_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demographics per (uid, school, period_id), null keys included: newest non-null value per field."""
    return collapse.collapse_demographics(form_records(spark, base_dir, DEMOGRAPHICS))


def dedupe_latest(spark: SparkSession, base_dir: str, field: str = "bw_wbeing_1") -> DataFrame:
    """Per pupil, school and year the newest wellbeing record that answered ``field``."""
    return collapse.dedupe_latest(form_records(spark, base_dir, WELLBEING), field)


def materialize_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide analytic row per pupil, school and academic year from all forms."""
    return collapse.materialize_rows(_records(spark, base_dir))


def derived_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scale totals of each analytic row (0 when no item of the scale was answered)."""
    return collapse.derived_totals(collapse.materialize_rows(_records(spark, base_dir)))


def recompute_total(spark: SparkSession, base_dir: str, scale: str = "wbeing") -> DataFrame:
    """Query-time total of one wellbeing scale from separately deduplicated items."""
    items = collapse.wellbeing_scales(WELLBEING.field_names)[scale]
    return collapse.recompute_total(form_records(spark, base_dir, WELLBEING), items)


def _values(spark, base_dir, forms=QUESTIONNAIRE_FORMS, school=None, fields=None) -> DataFrame:
    records = {f.form_id: form_records(spark, base_dir, f) for f in forms}
    return variable_values(records, forms, school=school, fields=fields, carry=("version",))


def _values_by(spark, base_dir, dims: list[str], school=None) -> DataFrame:
    """Deduplicated answers of the questionnaires with each pupil's demographic values."""
    if not dims:
        return _values(spark, base_dir, school=school)
    return values_by_dimensions(_records(spark, base_dir), QUESTIONNAIRE_FORMS, DEMOGRAPHICS, dims, school)


def overall_mean(spark: SparkSession, base_dir: str, min_n: int = aggregate.MIN_N) -> DataFrame:
    """Mean and n of every variable per academic year across all schools, withheld below min_n."""
    return aggregate.overall_mean(_values(spark, base_dir), min_n)


def cells_by_dims(spark: SparkSession, base_dir: str, dims: tuple[str, ...] = ("yearGroup", "d_sex")) -> DataFrame:
    """Mean and n of every variable per year by year group and sex (null groups kept, no suppression)."""
    v = _values_by(spark, base_dir, list(dims))
    return aggregate.cells(v, list(dims))


def suppress_small_n(spark: SparkSession, base_dir: str, dim: str = "d_sex", min_n: int = aggregate.MIN_N) -> DataFrame:
    """Per variable and year: number of cells by ``dim``, smallest n and whether the breakdown is withheld."""
    v = _values_by(spark, base_dir, [dim])
    return aggregate.small_n_status(aggregate.cells(v, [dim]), min_n)


def period_query(
    spark: SparkSession,
    base_dir: str,
    dims: tuple[str, ...] = ("d_sex",),
    school: str | None = None,
    min_n: int = aggregate.MIN_N,
) -> DataFrame:
    """Mean and n per variable and year by ``dims``, deduplicated, harmonised and suppressed."""
    work_dir(spark)
    v = _values_by(spark, base_dir, list(dims), school)
    return aggregate.period_cells(v, _limits(spark, base_dir), list(dims), min_n)


def slice_response(
    spark: SparkSession, base_dir: str, dims: tuple[str, ...] = ("d_sex",), school: str | None = None
) -> DataFrame:
    """The nested query response: per variable, per period, a slice with notes, versions and cells."""
    work_dir(spark)
    v = _values_by(spark, base_dir, list(dims), school)
    return aggregate.slice_response(v, _limits(spark, base_dir), list(dims))


def _wellbeing_values(spark, base_dir) -> DataFrame:
    return _values(spark, base_dir, forms=(WELLBEING,))


def version_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated answers per form version for each wellbeing variable and year."""
    return versions.version_counts(_wellbeing_values(spark, base_dir))


def reference_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most common form version of each wellbeing variable and year."""
    return versions.reference_versions(_wellbeing_values(spark, base_dir))


def harmonise_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated wellbeing answers mapped onto the reference version's scale within each year."""
    h = versions.harmonise(_wellbeing_values(spark, base_dir), _limits(spark, base_dir))
    return h.select(*KEYS, "variable", "version", "raw_value", "value", "rescaled", "incompatible")


def suppress_incompatible(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wellbeing variable-year slices withheld because they mix incomparable versions."""
    return versions.incompatible_slices(_wellbeing_values(spark, base_dir), _limits(spark, base_dir))


def query_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per wellbeing variable: whether any year mixes versions and whether values were rescaled."""
    return versions.query_notes(_wellbeing_values(spark, base_dir), _limits(spark, base_dir))


def form_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric answer limits of every form version from its definition XML."""
    return formdefs.form_limits(read_table(spark, base_dir, "form_definitions"))


def version_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comparability of every ordered pair of versions of each form field."""
    return formdefs.version_compat(read_table(spark, base_dir, "form_definitions"))


def current_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Limits of each field in its form's current version, one entry per field."""
    return formdefs.current_limits(read_table(spark, base_dir, "form_definitions"))


def codebook(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every question of every form version with order, type, constraint, requirement and label."""
    return formdefs.codebook(read_table(spark, base_dir, "form_definitions"))


def precompute_school_results(
    spark: SparkSession,
    base_dir: str,
    store_dir: str | None = None,
    dims: tuple[str, ...] = ("d_sex",),
    dataset_version: str | None = None,
    api_version: str = "dev",
) -> DataFrame:
    """The period query of every registered school, stored under each school query's entity tag.

    One job computes all schools: school is an extra slice key, so every
    school's slices get their own reference version, compatibility check and
    suppression. Rows are written partitioned by entity tag (the key
    'school_id=N&d=<dims>' hashed with the dataset and API versions), which is
    what a request with a matching tag reads instead of computing.
    """
    from panelwise.operators.audit import entity_tag
    from panelwise.plans.snapshot import dataset_version_table
    from panelwise.session import scratch_path

    work_dir(spark)
    schools = read_table(spark, base_dir, "schools").select("school_id", F.col("name").alias("school"))
    # Aggregated by school name first, so that only the small cells are joined on it.
    sums = sums_by_dimensions(_records(spark, base_dir), QUESTIONNAIRE_FORMS, DEMOGRAPHICS, list(dims), scope=("school",))
    vcells = sums.join(schools, "school").drop("school").checkpoint()
    flat = aggregate.cells_from_versions(vcells, _limits(spark, base_dir), list(dims), scope=("school_id",))
    version = dataset_version or dataset_version_table(spark, base_dir).first()["dataset_version"]
    key = F.concat(F.lit("school_id="), F.col("school_id").cast("string"), F.lit("&d=" + ",".join(sorted(dims))))
    out = flat.withColumn("key", key).withColumn("etag", entity_tag(key, version, api_version))
    path = store_dir or scratch_path(spark, "school-results")
    out.hint("rebalance", "etag").write.mode("errorifexists").partitionBy("etag").parquet(path)
    return spark.read.parquet(path)


def stored_result(spark: SparkSession, store_dir: str, etag: str) -> DataFrame:
    """The precomputed rows under an entity tag; only that tag's files are read. Empty if there are none."""
    return spark.read.parquet(store_dir).filter(F.col("etag") == etag)
