"""Jobs over schools, accounts, memberships and neighbour edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators import entities as ops
from panelwise.operators.records import union_all
from panelwise.session import scratch_path, work_dir
from panelwise.sources.tables import FORMS, read_table, write_tables


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def scope_user_access(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which schools each account may see."""
    return ops.user_school_access(_t(spark, base_dir, "accounts"), _t(spark, base_dir, "memberships"), _t(spark, base_dir, "schools"))


def user_schools_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account the ids and names of its member schools."""
    return ops.user_schools_lists(_t(spark, base_dir, "accounts"), _t(spark, base_dir, "memberships"), _t(spark, base_dir, "schools"))


def list_schools(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each school with its geographical and statistical neighbour ids."""
    return ops.list_schools(_t(spark, base_dir, "schools"), _t(spark, base_dir, "neighbors"))


def reciprocal_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbour edges made symmetric per kind."""
    return ops.reciprocal_edges(_t(spark, base_dir, "neighbors"))


def neighbor_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per school: neighbours of each kind as stored, their overlap and shortfalls."""
    return ops.neighbor_coverage(_t(spark, base_dir, "schools"), _t(spark, base_dir, "neighbors"))


def neighbor_sample(spark: SparkSession, base_dir: str, seed: str = "0", minimum: int = 2) -> DataFrame:
    """Edges to add so every school has at least ``minimum`` neighbours of each kind, symmetric."""
    work_dir(spark)
    return ops.neighbor_topup(_t(spark, base_dir, "schools"), _t(spark, base_dir, "neighbors"), seed, minimum)


def admin_grants(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Makes every admin a member of every school; returns the new memberships.

    The enlarged memberships table is written under ``out_dir`` (by default a new folder of the work
    folder) and found by ``current_tables``. Running again on it grants nothing.
    """
    work_dir(spark)
    memberships = _t(spark, base_dir, "memberships")
    grants = ops.admin_grants(_t(spark, base_dir, "accounts"), memberships, _t(spark, base_dir, "schools")).checkpoint()
    enlarged = memberships.unionByName(grants.withColumn("granted_at", F.current_timestamp()))
    write_tables(spark, out_dir or scratch_path(spark, "grants"), {"memberships": enlarged})
    return grants


def submission_schools(spark: SparkSession, base_dir: str) -> DataFrame:
    return union_all([_t(spark, base_dir, f.table).select("school") for f in FORMS])


def school_sync(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Registers schools that only submissions name; returns their names.

    The enlarged schools, neighbors and memberships tables and the neighbour coverage are written under
    ``out_dir`` (by default a new folder of the work folder) and become current together, see ``current_tables``.
    """
    changes = sync_school_tables(spark, base_dir)
    tables = {name: _t(spark, base_dir, name).unionByName(changes[name]) for name in ("schools", "neighbors", "memberships")}
    write_tables(spark, out_dir or scratch_path(spark, "school-sync"), tables | {"coverage": changes["coverage"]})
    return changes["schools"].select("name")


def sync_school_tables(spark: SparkSession, base_dir: str, seed: str = "0") -> dict[str, DataFrame]:
    """The full sync: new school rows, then neighbour top-up and admin grants over the enlarged set.

    Returns the rows to append (schools, neighbors, memberships) and the
    neighbour coverage after the changes. Only active admins are granted
    schools. Running it again on its own output adds nothing.
    """
    work_dir(spark)
    schools = _t(spark, base_dir, "schools")
    missing = ops.missing_school_names(submission_schools(spark, base_dir), schools)
    top = schools.agg(F.max("school_id").alias("m")).first()["m"] or 0
    new_schools = ops.new_school_rows(missing, top).checkpoint(eager=True)
    all_schools = schools.unionByName(new_schools)
    neighbors = _t(spark, base_dir, "neighbors")
    added_edges = ops.neighbor_topup(all_schools, neighbors, seed).withColumn("added_at", F.current_timestamp())
    grants = ops.admin_grants(_t(spark, base_dir, "accounts").filter("is_active"), _t(spark, base_dir, "memberships"), all_schools).withColumn(
        "granted_at", F.current_timestamp()
    )
    coverage = ops.neighbor_coverage(all_schools, neighbors.unionByName(added_edges))
    return {"schools": new_schools, "neighbors": added_edges, "memberships": grants, "coverage": coverage}
