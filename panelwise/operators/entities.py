"""Schools, accounts, memberships and neighbour edges.

Entity tables are small next to submissions, but every operator here is still
written as joins and aggregations (no driver-side loops over rows), and the
"everyone x everything" grants are produced by a bucketed equi-join whose
fan-out is spread over many tasks rather than a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwise.functions.hashing import sha256_hex
from panelwise.session import work_dir

KINDS = ("geographical", "statistical")


def pair_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every row of ``left`` with every row of ``right``, for results that are defined as all pairs.

    ``left`` rows are hashed into buckets and each ``right`` row is replicated
    once per bucket. There are four buckets per shuffle partition, so the
    product is spread over all tasks.
    """
    buckets = 4 * int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lb = left.withColumn("_bucket", F.pmod(F.xxhash64(*left.columns), F.lit(buckets)))
    rb = right.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return lb.join(rb, "_bucket").drop("_bucket")


def user_school_access(accounts: DataFrame, memberships: DataFrame, schools: DataFrame) -> DataFrame:
    """(user_id, school_id) visible: active admins see all schools, active others their memberships."""
    active = accounts.filter(F.col("is_active"))
    known = schools.select("school_id").distinct()
    admins = active.filter(F.col("is_admin")).select("user_id")
    members = (
        active.filter(~F.col("is_admin"))
        .select("user_id")
        .join(memberships.select("user_id", "school_id"), "user_id")
        .join(known, "school_id")
        .select("user_id", "school_id")
    )
    return pair_all(admins, known).select("user_id", "school_id").unionByName(members).distinct()


def user_schools_lists(accounts: DataFrame, memberships: DataFrame, schools: DataFrame) -> DataFrame:
    """Per account: sorted member school ids (existing schools only) and their names in the same order."""
    links = (
        memberships.select("user_id", "school_id")
        .distinct()
        .join(schools.select("school_id", "name"), "school_id")
    )
    per_user = links.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("school_id", "name"))).alias("s"))
    return accounts.select("user_id", "username", "is_admin").join(per_user, "user_id", "left").select(
        "user_id",
        "username",
        "is_admin",
        F.coalesce(F.col("s.school_id"), F.array().cast("array<bigint>")).alias("school_ids"),
        F.coalesce(F.col("s.name"), F.array().cast("array<string>")).alias("school_names"),
    )


def list_schools(schools: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Each school with sorted distinct geographical and statistical neighbour ids (existing schools only)."""
    known = schools.select(F.col("school_id").alias("neighbor_id"))
    edges = neighbors.select("school_id", "neighbor_id", "kind").join(known, "neighbor_id")
    lists = edges.groupBy("school_id").agg(
        *[
            F.array_sort(F.collect_set(F.when(F.col("kind") == k, F.col("neighbor_id")))).alias(k)
            for k in KINDS
        ]
    )
    empty = F.array().cast("array<bigint>")
    return schools.select("school_id", "name").join(lists, "school_id", "left").select(
        "school_id",
        "name",
        F.coalesce(F.col("geographical"), empty).alias("geo"),
        F.coalesce(F.col("statistical"), empty).alias("stat"),
    )


def reciprocal_edges(neighbors: DataFrame) -> DataFrame:
    """Distinct edges of each kind made symmetric: an edge or its reverse stored gives both."""
    e = neighbors.select("school_id", "neighbor_id", "kind")
    reverse = e.select(F.col("neighbor_id").alias("school_id"), F.col("school_id").alias("neighbor_id"), "kind")
    return e.unionByName(reverse).distinct()


def neighbor_coverage(schools: DataFrame, neighbors: DataFrame, minimum: int = 2) -> DataFrame:
    """Per school: distinct neighbours of each kind as stored, their overlap and shortfalls."""
    per_school = neighbors.groupBy("school_id").agg(
        *[F.collect_set(F.when(F.col("kind") == k, F.col("neighbor_id"))).alias(k) for k in KINDS]
    )
    g, s = F.coalesce(F.col("geographical"), F.array()), F.coalesce(F.col("statistical"), F.array())
    return schools.select("school_id").join(per_school, "school_id", "left").select(
        "school_id",
        F.size(g).cast("int").alias("geo"),
        F.size(s).cast("int").alias("stat"),
        F.size(F.array_intersect(g, s)).cast("int").alias("overlap"),
        (F.size(g) < minimum).alias("geo_short"),
        (F.size(s) < minimum).alias("stat_short"),
    )


def admin_grants(accounts: DataFrame, memberships: DataFrame, schools: DataFrame) -> DataFrame:
    """(admin user_id, school_id) pairs for every admin and school not yet in memberships."""
    admins = accounts.filter(F.col("is_admin")).select("user_id")
    grants = pair_all(admins, schools.select("school_id").distinct()).select("user_id", "school_id")
    return grants.join(memberships.select("user_id", "school_id"), ["user_id", "school_id"], "left_anti")


def dense_ids(df: DataFrame, order_col: str, start: F.Column) -> DataFrame:
    """Number rows 1.. in ``order_col`` order without a single-partition window.

    Rows are range-partitioned and sorted; each partition numbers its rows and
    adds the row count of all earlier partitions (a table with one row per
    partition), then ``start`` is added.
    """
    ordered = df.repartitionByRange(order_col).sortWithinPartitions(order_col).withColumn(
        "_part", F.spark_partition_id()
    )
    # Stored, since a second run of the sampled range partitioning could divide the rows otherwise.
    work_dir(df.sparkSession)
    local = ordered.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(order_col))).checkpoint()
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_part", "_offset")
    return (
        local.join(offsets, "_part")
        .withColumn("_id", F.col("_local") + F.col("_offset") + start)
        .drop("_part", "_local", "_offset")
    )


def missing_school_names(submission_schools: DataFrame, schools: DataFrame) -> DataFrame:
    """Distinct non-null school names in submissions that equal no schools.name exactly."""
    names = submission_schools.filter(F.col("school").isNotNull()).select(F.col("school").alias("name")).distinct()
    return names.join(schools.select("name"), "name", "left_anti")


def new_school_rows(missing: DataFrame, current_max_id: int) -> DataFrame:
    """Rows to insert for missing names: new unique ids above ``current_max_id``, size and category null."""
    numbered = dense_ids(missing, "name", F.lit(current_max_id))
    return numbered.select(
        F.col("_id").cast("bigint").alias("school_id"),
        "name",
        F.lit(None).cast("string").alias("size"),
        F.lit(None).cast("string").alias("category"),
        F.current_timestamp().alias("created_at"),
    )


def neighbor_topup(schools: DataFrame, neighbors: DataFrame, seed: str = "0", minimum: int = 2) -> DataFrame:
    """Edges to add so every school has at least min(minimum, schools - 1) neighbours of each kind.

    Start from stored edges between existing schools, made symmetric. Schools
    get dense ordinals 0..N-1. A school of degree d lacking k neighbours of a
    kind proposes k + d candidates: the ordinals own + 1 + ((h + j) mod (N - 1))
    for j = 0..k+d-1, where h = sha256(school, kind, seed). These are distinct
    and never the school itself, and at most d of them are already neighbours,
    so at least k new ones remain: one equi-join round tops every school up,
    with no cross join and no list of all pairs. Proposals are added with
    their reverse, so the result is symmetric and deterministic per seed.
    """
    spark = schools.sparkSession
    ids = schools.select("school_id").distinct()
    numbered = dense_ids(ids, "school_id", F.lit(-1)).select("school_id", F.col("_id").alias("ordinal"))
    numbered = numbered.checkpoint(eager=True)
    total = numbered.count()
    need = min(minimum, max(total - 1, 0))
    empty = spark.createDataFrame([], "school_id bigint, neighbor_id bigint, kind string")
    if need == 0:
        return empty
    known = ids.select(F.col("school_id").alias("neighbor_id"))
    present = reciprocal_edges(neighbors.join(ids, "school_id").join(known, "neighbor_id")).filter(
        F.col("school_id") != F.col("neighbor_id")
    )
    kinds = numbered.withColumn("kind", F.explode(F.array(*[F.lit(k) for k in KINDS])))
    degree = present.groupBy("school_id", "kind").agg(F.count(F.lit(1)).alias("deg"))
    short = (
        kinds.join(degree, ["school_id", "kind"], "left")
        .withColumn("deg", F.coalesce(F.col("deg"), F.lit(0)))
        .withColumn("lack", F.lit(need) - F.col("deg"))
        .filter(F.col("lack") > 0)
    )
    spread = total - 1
    h = F.conv(
        F.substring(sha256_hex(F.concat_ws("||", F.col("school_id").cast("string"), "kind", F.lit(seed))), 1, 12),
        16,
        10,
    ).cast("bigint")
    proposals = short.withColumn("j", F.explode(F.sequence(F.lit(0), F.col("lack") + F.col("deg") - 1))).withColumn(
        "cand", F.pmod(F.col("ordinal") + 1 + F.pmod(h + F.col("j"), F.lit(spread)), F.lit(total))
    )
    targets = numbered.select(F.col("ordinal").alias("cand"), F.col("school_id").alias("neighbor_id"))
    cands = proposals.join(targets, "cand").join(present, ["school_id", "neighbor_id", "kind"], "left_anti")
    w = Window.partitionBy("school_id", "kind").orderBy("j")
    picks = cands.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= F.col("lack"))
    added = reciprocal_edges(picks.select("school_id", "neighbor_id", "kind"))
    return added.join(present, ["school_id", "neighbor_id", "kind"], "left_anti")
