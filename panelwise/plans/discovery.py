"""What can be queried: variables, dimensions, variable selection and typed filters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.operators.collapse import wellbeing_scales
from panelwise.operators.records import distinct_records, form_records
from panelwise.sources.tables import DEMOGRAPHICS, QUESTIONNAIRE_FORMS, WELLBEING, table_path

VARIABLE_PREFIXES = ("bw", "phq9")
# Columns offered as breakdown dimensions when present.
DIMENSION_COLUMNS = ("yearGroup", "class", "sex", "d_sex", "ethnicity", "d_ethnicity", "d_age", "d_city", "d_country")


def is_variable_name(name: str, prefixes: tuple[str, ...] = VARIABLE_PREFIXES) -> bool:
    parts = name.split("_")
    return len(parts) >= 2 and parts[0] in prefixes


def available_variables(spark: SparkSession, base_dir: str, with_totals: bool = False) -> list[tuple[str, str, str]]:
    """(key, raw_key, form_id) of every variable in the questionnaire tables' schemas."""
    out = []
    for form in QUESTIONNAIRE_FORMS:
        schema = spark.read.parquet(table_path(base_dir, form.table)).schema
        names = [f.name for f in schema.fields if is_variable_name(f.name)]
        out += [(f"{form.form_id}__{n}", n, form.form_id) for n in names]
        if with_totals and form is WELLBEING:
            for scale in (s for s, items in wellbeing_scales(names).items() if len(items) > 1):
                raw = f"bw_{scale}_total"
                out.append((f"{form.form_id}__{raw}", raw, form.form_id))
    return out


def dimension_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variables (with derived scale totals) and typed dimensions, from the table schemas only."""
    rows = [("variable", k, raw, form, None) for k, raw, form in available_variables(spark, base_dir, with_totals=True)]
    schema = spark.read.parquet(table_path(base_dir, DEMOGRAPHICS.table)).schema
    for field in schema.fields:
        if field.name in DIMENSION_COLUMNS:
            numeric = isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))
            rows.append(("dimension", field.name, field.name, DEMOGRAPHICS.form_id, "number" if numeric else "string"))
    return spark.createDataFrame(rows, "kind string, key string, raw_key string, form_id string, type string")


def select_variables(
    spark: SparkSession,
    base_dir: str,
    v: tuple[str, ...] = ("bw_wbeing_2", "mood_screen__phq9_1", "nope_1"),
    prefixes: tuple[str, ...] = ("wellbeing_survey__bw_stress", "bw_coping"),
) -> DataFrame:
    """Variables matching a requested name exactly or starting with a prefix (full key or raw name)."""
    available = spark.createDataFrame(available_variables(spark, base_dir), "key string, raw_key string, form_id string")
    if not v and not prefixes:
        return available
    cond = F.col("key").isin(list(v)) if v else F.lit(False)
    for p in prefixes:
        cond = cond | F.col("key").startswith(p) | F.col("raw_key").startswith(p)
    return available.filter(cond)


@dataclass(frozen=True)
class Filter:
    """One typed predicate: column op value, op in eq, ne, in, gt, lt, gte, lte."""

    column: str
    op: str
    value: object

    def to_column(self, col: Column) -> Column:
        ops = {
            "eq": lambda c, v: c == v,
            "ne": lambda c, v: c != v,
            "gt": lambda c, v: c > v,
            "lt": lambda c, v: c < v,
            "gte": lambda c, v: c >= v,
            "lte": lambda c, v: c <= v,
            "in": lambda c, v: c.isin(list(v)),
        }
        return ops[self.op](col, F.lit(self.value) if self.op != "in" else self.value)


DEFAULT_FILTERS = (
    Filter("version", "in", ("2", "3")),
    Filter("bw_stress_1", "gte", 3),
    Filter("bw_wbeing_1", "ne", 0),
    Filter("school", "ne", ""),
)


def apply_filters(df: DataFrame, filters: tuple[Filter, ...]) -> DataFrame:
    """Keep rows where every filter holds; a null operand fails every filter, ne included."""
    cond = F.lit(True)
    for f in filters:
        cond = cond & f.to_column(F.col(f.column))
    return df.filter(cond)


def typed_filters(spark: SparkSession, base_dir: str, filters: tuple[Filter, ...] = DEFAULT_FILTERS) -> DataFrame:
    """Submission ids of distinct wellbeing records passing all typed filters."""
    records = form_records(spark, base_dir, WELLBEING)
    return distinct_records(apply_filters(records, filters)).select("submission_id")
