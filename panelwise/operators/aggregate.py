"""Mean and n per variable and period, by dimensions, with small-group suppression.

Aggregations group by (variable, period_id, dims...), so a large school or a
common dimension value is combined map-side before the shuffle. The cell
tables are small (variables x years x dimension values); the per-slice
minimum used for suppression is a window over that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwise.operators.records import KEYS
from panelwise.operators.versions import SLICE

MIN_N = 5


def attach_dimensions(values: DataFrame, dims: DataFrame) -> DataFrame:
    """Add each key's demographic values to its kept values (left join on the pupil key)."""
    return values.join(dims, list(KEYS), "left")


def cells(values: DataFrame, dims: list[str]) -> DataFrame:
    """Mean and n of kept values per (variable, period_id, dims...); null dimension values are cells."""
    return values.groupBy(*SLICE, *dims).agg(
        F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n")
    )


def overall_mean(values: DataFrame, min_n: int = MIN_N) -> DataFrame:
    """Per (variable, period_id): mean and n across all schools, mean withheld when n < min_n."""
    c = cells(values, [])
    suppressed = F.col("n") < min_n
    return c.select(*SLICE, F.when(~suppressed, F.col("mean")).alias("mean"), "n", suppressed.alias("suppressed"))


def small_n_status(cell_table: DataFrame, min_n: int = MIN_N) -> DataFrame:
    """Per (variable, period_id): number of observed cells, the smallest n, and suppressed."""
    return cell_table.groupBy(*SLICE).agg(
        F.count(F.lit(1)).cast("int").alias("cells"),
        F.min("n").alias("smallest_n"),
    ).withColumn("suppressed", F.col("smallest_n") < min_n)


def version_cells(values: DataFrame, dims: list[str], scope: tuple[str, ...] = ()) -> DataFrame:
    """Count and sum of kept values per (variable, period_id, form_id, field, version, dims...).

    This is the only pass over row-level values the period query needs: the
    version rescale is linear (x -> alpha * x + beta), so harmonised cell means
    follow from these per-version counts and sums.
    """
    return values.groupBy(*scope, *SLICE, "form_id", "field", "version", *dims).agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("s")
    )


def _harmonised_cells(
    vcells: DataFrame, limits: DataFrame, dims: list[str], scope: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Cells on the reference scale and the per-slice incompatibility flag, from per-version sums."""
    slice_keys = (*scope, *SLICE)
    counts = (
        vcells.filter(F.col("version").isNotNull())
        .groupBy(*slice_keys, "form_id", "field", "version")
        .agg(F.sum("n").alias("n"))
    )
    ranked = counts.withColumn(
        "rn", F.row_number().over(Window.partitionBy(*slice_keys).orderBy(F.col("n").desc(), F.col("version").asc()))
    )
    lim = limits.select("form_id", "field", "version", "min_value", "max_value")
    checked = ranked.join(lim, ["form_id", "field", "version"], "left")
    slices = checked.groupBy(*slice_keys).agg(
        F.min(F.when(F.col("rn") == 1, F.col("version"))).alias("reference"),
        F.count(F.lit(1)).alias("nv"),
        F.max(F.col("min_value").isNull() | F.col("max_value").isNull()).alias("lacks"),
    )
    ref_lim = lim.select(
        "form_id", "field", F.col("version").alias("reference"), F.col("min_value").alias("c"), F.col("max_value").alias("d")
    )
    own_lim = lim.select("form_id", "field", "version", F.col("min_value").alias("a"), F.col("max_value").alias("b"))
    v = (
        vcells.join(slices.select(*slice_keys, "reference"), list(slice_keys), "left")
        .join(own_lim, ["form_id", "field", "version"], "left")
        .join(ref_lim, ["form_id", "field", "reference"], "left")
    )
    keep = F.col("version").isNull() | (F.col("version") == F.col("reference")) | (
        F.col("a").eqNullSafe(F.col("c")) & F.col("b").eqNullSafe(F.col("d")) & F.col("a").isNotNull()
    )
    alpha = F.when(keep, F.lit(1.0)).when(F.col("a") == F.col("b"), F.lit(0.0)).otherwise(
        (F.col("d") - F.col("c")) / (F.col("b") - F.col("a"))
    )
    beta = F.when(keep, F.lit(0.0)).when(F.col("a") == F.col("b"), F.col("c")).otherwise(
        F.col("c") - F.col("a") * (F.col("d") - F.col("c")) / (F.col("b") - F.col("a"))
    )
    cells_ = v.groupBy(*slice_keys, *dims).agg(
        (F.sum(alpha * F.col("s") + beta * F.col("n")) / F.sum("n")).alias("mean"),
        F.sum("n").alias("n"),
    )
    incompatible = slices.select(*slice_keys, ((F.col("nv") > 1) & F.col("lacks")).alias("incompatible"))
    return cells_, incompatible


def period_cells(values: DataFrame, limits: DataFrame, dims: list[str], min_n: int = MIN_N) -> DataFrame:
    """The period query as a flat table.

    Published slices give one row per observed cell (suppressed false). A slice
    that mixes incomparable versions is withheld with reason
    'incompatible-version'; otherwise a slice with any cell n < min_n is
    withheld with 'small-n'. A withheld slice is one row with null dims, mean, n.

    Row-level values are aggregated once to per-version sums, which are
    checkpointed (a table of variables x years x dimension values x versions);
    reference versions, compatibility and rescaling then work on that table.
    """
    vcells = version_cells(values, dims).checkpoint(eager=True)
    return cells_from_versions(vcells, limits, dims, min_n)


def cells_from_versions(
    vcells: DataFrame, limits: DataFrame, dims: list[str], min_n: int = MIN_N, scope: tuple[str, ...] = ()
) -> DataFrame:
    """The flat period result from per-version counts and sums (see ``period_cells``).

    ``scope`` columns (e.g. school) split every slice further: each scope value
    gets its own reference version, compatibility check and suppression.
    """
    slice_keys = (*scope, *SLICE)
    c, incompatible = _harmonised_cells(vcells, limits, dims, scope)
    smallest = F.min("n").over(Window.partitionBy(*slice_keys))
    c = c.withColumn("smallest_n", smallest).join(incompatible, list(slice_keys), "left")
    reason = (
        F.when(F.coalesce(F.col("incompatible"), F.lit(False)), F.lit("incompatible-version"))
        .when(F.col("smallest_n") < min_n, F.lit("small-n"))
    )
    c = c.withColumn("reason", reason)
    published = c.filter(F.col("reason").isNull()).select(
        *slice_keys, *dims, "mean", "n", F.lit(False).alias("suppressed"), F.col("reason")
    )
    withheld = (
        c.filter(F.col("reason").isNotNull())
        .groupBy(*slice_keys)
        .agg(F.first("reason").alias("reason"))
        .select(
            *slice_keys,
            *[F.lit(None).cast(vcells.schema[d].dataType).alias(d) for d in dims],
            F.lit(None).cast("double").alias("mean"),
            F.lit(None).cast("bigint").alias("n"),
            F.lit(True).alias("suppressed"),
            "reason",
        )
    )
    return published.unionByName(withheld)


def slice_response(values: DataFrame, limits: DataFrame, dims: list[str], min_n: int = MIN_N) -> DataFrame:
    """Nested response: one row per variable, periods map to a slice struct.

    A slice carries suppressed, suppression_reason, notes, question_versions
    (version -> n) and its cells. Nesting happens last, over the small
    per-version table; cells per slice are bounded by the dimension's values.
    """
    vcells = version_cells(values, dims).checkpoint(eager=True)
    flat = cells_from_versions(vcells, limits, dims, min_n)
    counts = (
        vcells.filter(F.col("version").isNotNull())
        .groupBy(*SLICE, "form_id", "field", "version")
        .agg(F.sum("n").alias("n"))
    )
    ref = counts.withColumn(
        "rn", F.row_number().over(Window.partitionBy(*SLICE).orderBy(F.col("n").desc(), F.col("version").asc()))
    )
    lim = limits.select("form_id", "field", "version", "min_value", "max_value")
    own = ref.join(lim, ["form_id", "field", "version"], "left")
    reference = own.filter("rn = 1").select(
        *SLICE, F.col("min_value").alias("c"), F.col("max_value").alias("d")
    )
    per_slice = own.join(reference, list(SLICE)).groupBy(*SLICE).agg(
        F.max(~(F.col("min_value").eqNullSafe(F.col("c")) & F.col("max_value").eqNullSafe(F.col("d")))).alias("rescaled"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("version", "n")))).alias("question_versions"),
    )
    cell_struct = F.struct(F.col("mean"), F.col("n"), *[F.col(d) for d in dims])
    slices = flat.groupBy(*SLICE).agg(
        F.max("suppressed").alias("suppressed"),
        F.max("reason").alias("suppression_reason"),
        F.filter(F.collect_list(F.when(~F.col("suppressed"), cell_struct)), lambda x: x.isNotNull()).alias("cells"),
    )
    slices = slices.join(per_slice, list(SLICE), "left")
    slice_struct = F.struct(
        "suppressed",
        "suppression_reason",
        F.when(F.coalesce(F.col("rescaled"), F.lit(False)) & ~F.col("suppressed"), F.array(F.lit("values-rescaled")))
        .otherwise(F.array().cast("array<string>"))
        .alias("notes"),
        "question_versions",
        F.when(~F.col("suppressed"), F.col("cells")).alias("cells"),
    )
    return slices.groupBy("variable").agg(
        F.map_from_entries(F.collect_list(F.struct("period_id", slice_struct))).alias("periods")
    )
