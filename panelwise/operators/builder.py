"""Wide-export operators for building a multi-form dataset from one wide table.

Every cell of the export is text. Hash-based choices use ``stable_int`` so a
rerun makes the same choices on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.functions.hashing import record_instance_id, stable_bucket, stable_int


def line_hashes(wide: DataFrame, modulus: int = 97) -> DataFrame:
    """Per line: stable_int(school, uid, wave) and its bucket modulo ``modulus``."""
    h = stable_int("school", "uid", "wave")
    return wide.select("line_no", h.alias("h"), (h % F.lit(modulus)).cast("int").alias("bucket"))


def wellbeing_instance_ids(wide: DataFrame, form_id: str = "wellbeing_survey") -> DataFrame:
    return wide.select("line_no", record_instance_id("uid", form_id, "wave").alias("instance_id"))


def attrition_keep(school: Column | str = "school", uid: Column | str = "uid", wave: Column | str = "wave") -> Column:
    """True when a line survives the hash-based attrition rules.

    Dropped: stable_int('drop_all', school, uid) mod 97 = 0; wave 1 with
    'late_join' mod 17 = 0; wave 3 with 'early_leave' mod 19 = 0; wave 2 with
    'mid_gap' mod 29 = 0.
    """
    w = F.trim(F.col(wave) if isinstance(wave, str) else wave).cast("int")
    dropped = (
        (stable_bucket(97, F.lit("drop_all"), school, uid) == 0)
        | ((w == 1) & (stable_bucket(17, F.lit("late_join"), school, uid) == 0))
        | ((w == 3) & (stable_bucket(19, F.lit("early_leave"), school, uid) == 0))
        | ((w == 2) & (stable_bucket(29, F.lit("mid_gap"), school, uid) == 0))
    )
    return ~dropped


def hash_sample(wide: DataFrame) -> DataFrame:
    return wide.filter(attrition_keep()).select("line_no")


def index_rows(wide: DataFrame) -> DataFrame:
    """(school, uid, wave) as stored -> the greatest line_no, i.e. the last line wins."""
    return wide.groupBy("school", "uid", "wave").agg(F.max("line_no").alias("line_no"))


def _as_int(text: Column) -> Column:
    """Text number truncated toward zero; null for blank text."""
    t = F.trim(text)
    return F.when(t != "", t.cast("double").cast("bigint"))


def shift_value(text: Column, delta: int) -> Column:
    """Integer value + delta as text; blank stays empty."""
    v = _as_int(text)
    return F.when(v.isNull(), F.lit("")).otherwise((v + F.lit(delta)).cast("string"))


def rescale_value(text: Column, old_max: int, new_max: int) -> Column:
    """round_half_even(v * new_max / old_max) as integer text; blank stays empty; old_max 0 gives '0'."""
    v = _as_int(text)
    if old_max == 0:
        return F.when(v.isNull(), F.lit("")).otherwise(F.lit("0"))
    scaled = F.bround(v.cast("decimal(38,10)") * F.lit(new_max) / F.lit(old_max), 0).cast("bigint")
    return F.when(v.isNull(), F.lit("")).otherwise(scaled.cast("string"))


def shift_columns(wide: DataFrame, columns: list[str], delta: int) -> DataFrame:
    return wide.select("line_no", *[shift_value(F.col(c), delta).alias(c) for c in columns])


def rescale_columns(wide: DataFrame, columns: list[str], old_max: int, new_max: int) -> DataFrame:
    return wide.select("line_no", *[rescale_value(F.col(c), old_max, new_max).alias(c) for c in columns])


def top_per_school(wide: DataFrame, k: int = 2, tag: str = "joiner") -> DataFrame:
    """Per school the first ``k`` distinct pupils by (stable_int(tag, school, uid), uid).

    The row-number filter lets Spark keep only the top ``k`` per school in each
    map task before the shuffle, so a large school does not reach one task whole.
    """
    pupils = wide.select("school", "uid").distinct()
    order = stable_int(F.lit(tag), "school", "uid")
    w = Window.partitionBy("school").orderBy(order, F.col("uid"))
    return pupils.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "school", F.col("rank").cast("int").alias("rank"), "uid"
    )


def split_lines(wide: DataFrame, shift_items: list[str], stress_items: list[str]) -> DataFrame:
    """Each wide line as per-form records (wellbeing, mood screen, demographics), all text.

    Wellbeing items in ``shift_items`` move down by one to the 0-based range and
    ``stress_items`` are rescaled from 0..3 to 0..4 (half to even); other items
    are copied. Every record gets the deterministic instance id of its uid,
    form and wave. Fields a form lacks are null in the union.
    """
    base = ["line_no", "uid", "school", "wave"]
    wellbeing_items = [c for c in wide.columns if c.startswith("bw_")]
    wb = wide.select(
        *base,
        F.lit("wellbeing_survey").alias("form_id"),
        record_instance_id("uid", "wellbeing_survey", "wave").alias("instance_id"),
        *[
            (shift_value(F.col(c), -1) if c in shift_items else rescale_value(F.col(c), 3, 4) if c in stress_items else F.col(c)).alias(c)
            for c in wellbeing_items
        ],
    )
    screen = wide.select(
        *base,
        F.lit("mood_screen").alias("form_id"),
        record_instance_id("uid", "mood_screen", "wave").alias("instance_id"),
        *[c for c in wide.columns if c.startswith("phq9_")],
    )
    demo = wide.select(
        *base,
        F.lit("demographics").alias("form_id"),
        record_instance_id("uid", "demographics", "wave").alias("instance_id"),
        "yearGroup",
        "class",
        "d_age",
        F.col("sex").alias("d_sex"),
        F.col("ethnicity").alias("d_ethnicity"),
        "d_city",
        "d_country",
    )
    return wb.unionByName(screen, allowMissingColumns=True).unionByName(demo, allowMissingColumns=True)
