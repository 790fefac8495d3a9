"""Record validation: unusable times, missing keys, unknown versions and out-of-range answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.sources.tables import Form


def validated_records(records: DataFrame, form: Form, known_versions: DataFrame, limits: DataFrame) -> DataFrame:
    """The distinct records of ``form`` with ``reasons``: the sorted distinct reasons why each is not valid.

    Every known version is one small row with a column for each field's limits, so a record meets one join.
    """
    mine = F.col("form_id") == form.form_id
    bounds = [F.max(F.when(F.col("field") == name, F.struct("min_value", "max_value"))).alias(f"_{name}") for name in form.numeric_fields]
    versions = known_versions.filter(mine).select("version").distinct().withColumn("known", F.lit(True))
    versions = versions.join(limits.filter(mine).groupBy("version").agg(*bounds), "version", "left")
    df = records.dropDuplicates(["submission_id"]).join(versions, "version", "left")
    out_of_range = F.lit(False)
    for name in form.numeric_fields:
        bound = F.col(f"_{name}")
        out_of_range = out_of_range | F.coalesce((F.col(name) < bound["min_value"]), F.lit(False)) | F.coalesce((F.col(name) > bound["max_value"]), F.lit(False))

    def blank(c: str):
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    reasons = F.array(
        F.when(F.col("created_at").isNull(), F.lit("bad_created_at")),
        F.when(blank("uid"), F.lit("missing_uid")),
        F.when(blank("school"), F.lit("missing_school")),
        F.when(F.col("known").isNull(), F.lit("unknown_version")),
        F.when(out_of_range, F.lit("out_of_range")),
    )
    return df.select(*records.columns, F.array_sort(F.array_compact(reasons)).alias("reasons"))
