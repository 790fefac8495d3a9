"""Places in a global order, found without bringing the rows together in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.session import work_dir


def with_positions(rows: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """The rows with their place (1, 2, ...) in the given order; rows equal in it get places in any order.

    The rows are divided into ranges and sorted within them; a row's place is its place in its range
    plus the rows of all earlier ranges, of which there are as many as shuffle partitions. Rows equal
    in all order columns fall into one range, so the last of these columns should tell rows apart.
    The rows are stored, because a repeated task could divide them otherwise.
    """
    work_dir(rows.sparkSession)
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # This number is the range's number, shifted by 33 bits, plus the row's place in the range.
    placed = ranged.withColumn(name, F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(name, 33).alias("_range")
    sizes = placed.groupBy(part).agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    earlier = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    within = F.col(name).bitwiseAND(F.lit((1 << 33) - 1))
    joined = placed.withColumn("_range", part).join(earlier, "_range")
    return joined.withColumn(name, within + F.col("_before") + 1).select(*placed.columns)
