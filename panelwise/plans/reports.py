"""Chart- and export-shaped results: bars, series, neighbour comparison, CSV rows and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.operators import aggregate
from panelwise.operators.records import distinct_records, form_records, key_dimensions, union_all, variable_values
from panelwise.plans.analytics import period_query
from panelwise.session import work_dir
from panelwise.sources import forms as formdefs
from panelwise.sources.tables import DEMOGRAPHICS, FORMS, QUESTIONNAIRE_FORMS, WELLBEING, read_table


def _wellbeing(spark, base_dir, fields=None, school=None, schools: DataFrame | None = None) -> DataFrame:
    """Kept wellbeing answers; ``schools`` (column school) limits the records before they are collapsed."""
    records = form_records(spark, base_dir, WELLBEING)
    records = {WELLBEING.form_id: records if schools is None else records.join(schools, "school", "left_semi")}
    f = {WELLBEING.form_id: fields} if fields else None
    return variable_values(records, (WELLBEING,), school=school, fields=f, carry=())


def _dims(spark, base_dir, dims) -> DataFrame:
    return key_dimensions(form_records(spark, base_dir, DEMOGRAPHICS), dims)


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def _first_school(spark, base_dir) -> tuple[int, str]:
    row = read_table(spark, base_dir, "schools").orderBy("school_id").select("school_id", "name").first()
    return int(row["school_id"]), row["name"]


def period_bars(spark: SparkSession, base_dir: str, period: str = "2023-2024", min_n: int = aggregate.MIN_N) -> DataFrame:
    """One period's bars: per wellbeing item and sex, the mean (null when the item's breakdown is withheld)."""
    values = _wellbeing(spark, base_dir).filter(F.col("period_id") == period)
    v = aggregate.attach_dimensions(values, _dims(spark, base_dir, ["d_sex"]))
    c = aggregate.cells(v, ["d_sex"])
    smallest = F.min("n").over(Window.partitionBy("variable"))
    label = F.concat(F.col("variable"), F.lit(" (d_sex="), _text(F.col("d_sex")), F.lit(")"))
    return c.select(label.alias("label"), "n", F.when(smallest >= min_n, F.col("mean")).alias("mean"))


def means_series(spark: SparkSession, base_dir: str, items: tuple[str, ...] = ("bw_wbeing_1", "bw_wbeing_2", "bw_wbeing_3")) -> DataFrame:
    """Mean of each item per (school, yearGroup) over all periods, with a 'school / yearGroup' label."""
    values = _wellbeing(spark, base_dir, fields=list(items))
    v = aggregate.attach_dimensions(values, _dims(spark, base_dir, ["yearGroup"]))
    means = v.groupBy("school", "yearGroup").agg(
        *[F.avg(F.when(F.col("field") == i, F.col("value"))).alias(i) for i in items]
    )
    label = F.concat(F.col("school"), F.lit(" / "), _text(F.col("yearGroup")))
    return means.select(label.alias("label"), "school", "yearGroup", *items)


def line_focus_split(spark: SparkSession, base_dir: str, focus: str | None = None, item: str = "bw_wbeing_1") -> DataFrame:
    """Series over years: the focus school split by sex, every other school as one line."""
    focus = focus if focus is not None else _first_school(spark, base_dir)[1]
    values = _wellbeing(spark, base_dir, fields=[item])
    v = aggregate.attach_dimensions(values, _dims(spark, base_dir, ["d_sex"]))
    series = F.when(F.col("school") == focus, F.concat(F.col("school"), F.lit(" / "), _text(F.col("d_sex")))).otherwise(
        F.col("school")
    )
    return v.groupBy(series.alias("series"), "period_id").agg(F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n"))


def neighbor_comparison(spark: SparkSession, base_dir: str, school_id: int | None = None, item: str = "bw_wbeing_1") -> DataFrame:
    """Yearly mean of ``item`` for a focus school and its stored neighbours (both kinds)."""
    focus = school_id if school_id is not None else _first_school(spark, base_dir)[0]
    schools = read_table(spark, base_dir, "schools")
    edges = read_table(spark, base_dir, "neighbors").filter(F.col("school_id") == focus)
    ids = edges.select(F.col("neighbor_id").alias("school_id")).unionByName(
        schools.filter(F.col("school_id") == focus).select("school_id")
    ).distinct()
    group = schools.join(ids, "school_id").select("school_id", F.col("name").alias("school"))
    values = _wellbeing(spark, base_dir, fields=[item], schools=group).join(group, "school")
    return values.groupBy("school_id", F.col("school").alias("name"), "period_id").agg(
        F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n")
    ).withColumn("is_focus", F.col("school_id") == focus)


def scope_school(spark: SparkSession, base_dir: str, school_id: int | None = None) -> DataFrame:
    """Submission ids of the wellbeing records of one school (by exact name); unknown id gives none."""
    sid = school_id if school_id is not None else _first_school(spark, base_dir)[0]
    names = read_table(spark, base_dir, "schools").filter(F.col("school_id") == sid).select(F.col("name").alias("school"))
    records = read_table(spark, base_dir, WELLBEING.table).select("submission_id", "school")
    return distinct_records(records.join(names, "school")).select("submission_id")


PHASES = ("baseline", "comparison", "change")


def plain_label(name: Column) -> Column:
    """Label of a column that no form definition describes: its name as words."""
    return F.initcap(F.translate(name, "_", " "))


def column_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display labels of every analytic column key: 'Form title: question label'.

    Labels come from the current form definitions (form title and the body
    label of each field); keys without a label show their name. Keys of a
    comparison of two times (baseline_, comparison_, change_) name it in brackets.
    """
    defs = read_table(spark, base_dir, "form_definitions")
    titles = formdefs.form_titles(defs)
    current = formdefs.current_versions(defs).select("form_id", "version")
    book = formdefs.codebook(defs).join(current, ["form_id", "version"]).select("form_id", "field", "label")
    base = book.join(titles, "form_id", "left").select(
        "form_id",
        "field",
        F.when(F.col("form_id") == DEMOGRAPHICS.form_id, F.col("field")).otherwise(
            F.concat_ws("__", "form_id", "field")
        ).alias("key"),
        F.coalesce(F.col("title"), plain_label(F.col("form_id"))).alias("form_label"),
        F.coalesce(F.col("label"), plain_label(F.col("field"))).alias("field_label"),
    )
    plain = base.select(
        "key",
        F.when(F.col("key").contains("__"), F.concat_ws(": ", "form_label", "field_label"))
        .otherwise(F.col("field_label"))
        .alias("label"),
    )
    phased = plain.select(
        F.explode(F.array(*map(F.lit, PHASES))).alias("phase"), "key", "label"
    ).select(
        F.concat_ws("_", "phase", "key").alias("key"), F.format_string("%s (%s)", "label", "phase").alias("label")
    )
    return plain.unionByName(phased)


def _all_periods(spark: SparkSession, base_dir: str, variables: DataFrame) -> DataFrame:
    """Each variable with every academic year found in any form's records."""
    found = [form_records(spark, base_dir, form).select("period_id") for form in FORMS]
    years = union_all(found).filter(F.col("period_id").isNotNull()).distinct().orderBy("period_id").collect()
    return variables.withColumn("period_id", F.explode(F.array(*[F.lit(y["period_id"]) for y in years]).cast("array<string>")))


def period_series(spark: SparkSession, base_dir: str, min_n: int = aggregate.MIN_N) -> DataFrame:
    """The main chart's lines: each variable's mean in every academic year, null where absent or withheld."""
    flat = period_query(spark, base_dir, (), min_n=min_n)
    lines = _all_periods(spark, base_dir, flat.select("variable").distinct())
    return lines.join(flat.select("variable", "period_id", "mean"), ["variable", "period_id"], "left")


def freq_pivot(spark: SparkSession, base_dir: str, min_n: int = aggregate.MIN_N) -> DataFrame:
    """How many pupils gave each answer to each question, for every year in which the question was answered.

    Answers count as stored. ``n`` is null where fewer than ``min_n`` pupils gave the answer that year.
    """
    records = {form.form_id: form_records(spark, base_dir, form) for form in QUESTIONNAIRE_FORMS}
    work_dir(spark)
    kept = variable_values(records, QUESTIONNAIRE_FORMS, carry=())
    counts = kept.groupBy("variable", F.col("value").cast("int").alias("answer"), "period_id").agg(F.count("*").alias("n")).checkpoint()
    grid = counts.select("variable", "answer").distinct().join(counts.select("variable", "period_id").distinct(), "variable")
    full = grid.join(counts, ["variable", "answer", "period_id"], "left")
    return full.select("variable", "answer", "period_id", F.when(F.col("n") >= min_n, F.col("n")).alias("n"))


def export_result_csv(spark: SparkSession, base_dir: str, dims: tuple[str, ...] = ("d_sex",)) -> DataFrame:
    """Rows of the period query export: Variable, Period, dimensions, Mean (2 decimals), N.

    A withheld slice gives one row with blank dimensions, Mean 'SUPPRESSED' and
    N 0; so does a year without any answer to the variable, with a blank Mean.
    Variables carry their display label.
    """
    flat = period_query(spark, base_dir, dims)
    flat = _all_periods(spark, base_dir, flat.select("variable").distinct()).join(flat, ["variable", "period_id"], "left")
    labels = column_labels(spark, base_dir).select(F.col("key").alias("variable"), F.col("label"))
    rows = flat.join(labels, "variable", "left")
    return rows.select(
        F.coalesce(F.col("label"), F.col("variable")).alias("Variable"),
        F.col("period_id").alias("Period"),
        *[F.when(F.col("suppressed"), F.lit("")).otherwise(F.coalesce(F.col(d).cast("string"), F.lit(""))).alias(d) for d in dims],
        F.when(F.col("suppressed"), F.lit("SUPPRESSED")).when(F.col("n").isNull(), F.lit("")).otherwise(F.format_string("%.2f", "mean")).alias("Mean"),
        F.when(F.col("suppressed"), F.lit(0)).otherwise(F.coalesce("n", F.lit(0))).cast("bigint").alias("N"),
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV with a header (one folder of part files)."""
    df.write.mode("errorifexists").option("header", True).csv(path)
