"""Form definitions (XForm XML) as tables: answer limits, codebook, versions.

XML is parsed on the executors with Spark's ``xpath`` and ``from_xml``; entity
references are decoded by the parser. The definitions table is small and does
not grow with submissions, so its derived tables are cheap join partners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A bind's constraint text gives the lower bound as '. >= n' and the upper as '. <= n'.
MIN_BOUND = r"\.\s*>=\s*(-?\d+(?:\.\d+)?)"
MAX_BOUND = r"\.\s*<=\s*(-?\d+(?:\.\d+)?)"

BIND = "//*[local-name()='bind']"
FORM_XML_SCHEMA = (
    "head struct<title string, model struct<bind array<struct<_nodeset string, _type string, "
    "_constraint string, _required string>>>>, "
    "body struct<input array<struct<_ref string, label string>>, "
    "select1 array<struct<_ref string, label string>>, select array<struct<_ref string, label string>>>"
)


def latest_definitions(definitions: DataFrame) -> DataFrame:
    """One definition per (form_id, version): the latest published row wins."""
    return definitions.groupBy("form_id", "version").agg(
        F.max_by("xml", "published_at").alias("xml"),
        F.max("published_at").alias("published_at"),
        F.max_by("state", "published_at").alias("state"),
    )


def _bound(constraint: Column, pattern: str) -> Column:
    found = F.regexp_extract(constraint, pattern, 1)
    return F.when(found != "", found.cast("double"))


def form_limits(definitions: DataFrame) -> DataFrame:
    """(form_id, version, field, min_value, max_value) from each version's bind constraints.

    Binds are matched by local name in any namespace; the nodeset and constraint
    arrays are taken over the same node set (binds that carry a constraint), so
    they stay aligned. A bind with neither bound gives no row.
    """
    defs = latest_definitions(definitions)
    binds = defs.select(
        "form_id",
        "version",
        F.explode(
            F.arrays_zip(
                F.xpath("xml", F.lit(f"{BIND}[@constraint]/@nodeset")).alias("nodeset"),
                F.xpath("xml", F.lit(f"{BIND}[@constraint]/@constraint")).alias("constraint"),
            )
        ).alias("b"),
    )
    limits = binds.select(
        "form_id",
        "version",
        F.substring_index("b.nodeset", "/", -1).alias("field"),
        _bound(F.col("b.constraint"), MIN_BOUND).alias("min_value"),
        _bound(F.col("b.constraint"), MAX_BOUND).alias("max_value"),
    )
    return limits.filter(F.col("min_value").isNotNull() | F.col("max_value").isNotNull())


def codebook(definitions: DataFrame) -> DataFrame:
    """Every question of every form version: order, type, constraint, requirement and label."""
    doc = latest_definitions(definitions).select(
        "form_id", "version", F.from_xml("xml", FORM_XML_SCHEMA, {"ignoreNamespace": "true"}).alias("d")
    )
    binds = doc.select("form_id", "version", F.posexplode("d.head.model.bind").alias("pos", "b"))
    controls = doc.select(
        "form_id",
        "version",
        F.explode(
            F.concat(
                F.coalesce("d.body.input", F.array()),
                F.coalesce("d.body.select1", F.array()),
                F.coalesce("d.body.select", F.array()),
            )
        ).alias("c"),
    ).select("form_id", "version", F.col("c._ref").alias("nodeset"), F.col("c.label").alias("label"))
    labels = controls.groupBy("form_id", "version", "nodeset").agg(F.first("label", ignorenulls=True).alias("label"))
    rows = binds.select(
        "form_id",
        "version",
        F.col("b._nodeset").alias("nodeset"),
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("b._type").alias("type"),
        F.col("b._constraint").alias("constraint"),
        (F.col("b._required") == "true()").alias("required"),
    ).filter(F.col("nodeset").startswith("/data/") & ~F.col("nodeset").startswith("/data/meta/"))
    return rows.join(labels, ["form_id", "version", "nodeset"], "left").select(
        "form_id",
        "version",
        F.substring_index("nodeset", "/", -1).alias("field"),
        "position",
        "type",
        "constraint",
        F.coalesce(F.col("required"), F.lit(False)).alias("required"),
        "label",
    )


def form_titles(definitions: DataFrame) -> DataFrame:
    """(form_id, title) from the current definition of each form."""
    doc = current_versions(definitions).select(
        "form_id", F.from_xml("xml", FORM_XML_SCHEMA, {"ignoreNamespace": "true"}).alias("d")
    )
    return doc.select("form_id", F.col("d.head.title").alias("title"))


def current_versions(definitions: DataFrame) -> DataFrame:
    """Per form the published row with the greatest published_at (ties: greatest version text)."""
    w = Window.partitionBy("form_id").orderBy(F.col("published_at").desc(), F.col("version").desc())
    return (
        definitions.filter(F.col("state") == "published")
        .withColumn("rn", F.row_number().over(w))
        .filter("rn = 1")
        .select("form_id", "version", "xml", "published_at")
    )


def current_limits(definitions: DataFrame, demographic_form: str = "demographics") -> DataFrame:
    """Per field the limits of its form's current version; first form id wins, demographics last."""
    current = current_versions(definitions).select("form_id", "version")
    limits = form_limits(definitions).join(current, ["form_id", "version"])
    w = Window.partitionBy("field").orderBy((F.col("form_id") == demographic_form).asc(), F.col("form_id").asc())
    return (
        limits.withColumn("rn", F.row_number().over(w))
        .filter("rn = 1")
        .select("field", "form_id", "version", "min_value", "max_value")
    )


def version_compat(definitions: DataFrame) -> DataFrame:
    """For each form, ordered pair of distinct versions and field: same, rescale or incompatible."""
    versions = definitions.select("form_id", "version").distinct()
    limits = form_limits(definitions)
    fields = limits.select("form_id", "field").distinct()
    pairs = (
        versions.alias("o")
        .join(versions.alias("n"), (F.col("o.form_id") == F.col("n.form_id")) & (F.col("o.version") != F.col("n.version")))
        .select(F.col("o.form_id").alias("form_id"), F.col("o.version").alias("old_version"), F.col("n.version").alias("new_version"))
    )
    old = limits.select(
        "form_id", "field", F.col("version").alias("old_version"),
        F.col("min_value").alias("old_min"), F.col("max_value").alias("old_max"), F.lit(True).alias("in_old"),
    )
    new = limits.select(
        "form_id", "field", F.col("version").alias("new_version"),
        F.col("min_value").alias("new_min"), F.col("max_value").alias("new_max"), F.lit(True).alias("in_new"),
    )
    grid = pairs.join(fields, "form_id").join(old, ["form_id", "field", "old_version"], "left").join(
        new, ["form_id", "field", "new_version"], "left"
    )
    grid = grid.filter(F.col("in_old").isNotNull() | F.col("in_new").isNotNull())
    missing_bound = F.col("old_min").isNull() | F.col("old_max").isNull() | F.col("new_min").isNull() | F.col("new_max").isNull()
    same = (F.col("old_min") == F.col("new_min")) & (F.col("old_max") == F.col("new_max"))
    reason = (
        F.when(F.col("in_old").isNull(), "variable-not-in-old-version")
        .when(F.col("in_new").isNull(), "variable-not-in-new-version")
        .when(missing_bound, "missing-bound")
    )
    status = F.when(reason.isNotNull(), "incompatible").when(same, "same").otherwise("rescale")
    return grid.select(
        "form_id", "field", "old_version", "new_version", status.alias("status"), reason.alias("reason"),
        "old_min", "old_max", "new_min", "new_max",
    )
