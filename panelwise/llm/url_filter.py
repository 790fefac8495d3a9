"""URL filtering by rules and by a tree of path templates for every host.

Pages that a rule fits are labelled by it. The tree carries these labels over to the
others: per host, paths are cut into segments, numbers and long codes become
wildcards, and so does a level with very many different segments. Sibling branches
whose shares of blocked pages do not differ significantly are merged. The tree goes
down until no branch has both allowed and blocked pages. A template is rejected if its
share of blocked pages, smoothed by that of the branch above it and by the host's, is
high. The host's share is smoothed by that of the same template on all hosts, which
alone decides where a host has no labels.

Everything is a DataFrame expression, aggregate or join. The tree is built on
distinct templates with their counts, so a host with a large part of all pages
weighs no more than its number of different paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.session import work_dir

#: (verdict, rule) of the default rule set; a rule is a host and the beginning of a path.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
FAN_OUT = 24
SMOOTHING = 5.0
REJECT_SHARE = 0.8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path of a URL; both empty for null or a text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """Struct (size, rule, verdict) of the longest rule that fits, or null.

    A rule fits its host and all subdomains if the path starts with the rule's. The set should be
    small, up to some hundred rules, as each page is held against all of them.
    """
    fits = []
    for verdict, rule in rules:
        name, slash, start = rule.partition("/")
        same = (host == name) | host.endswith(f".{name}")
        found = F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(same & path.startswith(slash + start), found))
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def path_template(path: Column) -> Column:
    """The path's segments with numbers and codes as wildcards."""
    shape = F.regexp_replace(path, r"[0-9a-fA-F]{16,}|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4,12}){2,}", "{code}")
    return F.split(F.regexp_replace(F.regexp_replace(shape, r"[0-9]+", "{n}"), "^/", ""), "/")


def _below(level: int) -> Column:
    """The segments below a level."""
    return F.slice("parts", F.lit(level + 1), F.size("parts") + 1)


def _widen(branches: DataFrame, level: int) -> DataFrame:
    """Makes a level a wildcard below every branch that has too many different segments there."""
    above, own = F.slice("parts", 1, level - 1), F.get("parts", F.lit(level - 1))
    kinds = branches.filter(own.isNotNull()).select("host", above.alias("above"), own.alias("own")).distinct()
    wide = kinds.groupBy("host", "above").count().filter(F.col("count") > FAN_OUT).select("host", "above", F.lit(True).alias("wide"))
    parts = F.concat(above, F.array(F.lit("{any}")), _below(level))
    joined = branches.withColumn("above", above).join(wide, ["host", "above"], "left")
    return joined.withColumn("parts", F.when(F.col("wide") & own.isNotNull(), parts).otherwise(F.col("parts"))).drop("above", "wide")


def _merge(branches: DataFrame, level: int) -> DataFrame:
    """Gives siblings at a level one name if their shares of blocked pages do not differ significantly.

    Siblings, few after `_widen`, are put in the order of their shares; a new group begins where two
    neighbours differ by more than two standard errors. Branches without labels stay as they are.
    """
    above, own = F.slice("parts", 1, level - 1), F.get("parts", F.lit(level - 1))
    sums = branches.filter(own.isNotNull()).groupBy("host", above.alias("above"), own.alias("own")).agg(
        F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled")
    ).filter("labelled > 0")
    share = (F.col("blocked") + 0.5) / (F.col("labelled") + 1)
    sums = sums.withColumn("share", share).withColumn("error", F.col("share") * (1 - F.col("share")) / (F.col("labelled") + 1))
    row = Window.partitionBy("host", "above").orderBy("share", "own")
    gap = F.col("share") - F.lag("share").over(row) > 2 * F.sqrt(F.col("error") + F.lag("error").over(row))
    grouped = sums.withColumn("gap", F.coalesce(gap, F.lit(False)).cast("int")).withColumn("set", F.sum("gap").over(row))
    names = F.array_join(F.array_sort(F.collect_set("own").over(Window.partitionBy("host", "above", "set"))), "|")
    merged = grouped.select("host", "above", "own", names.alias("merged"))
    parts = F.concat(above, F.array("merged"), _below(level))
    joined = branches.withColumn("above", above).withColumn("own", own).join(merged, ["host", "above", "own"], "left")
    return joined.withColumn("parts", F.when(F.col("merged").isNotNull(), parts).otherwise(F.col("parts"))).drop("above", "own", "merged")


def _mixed(branches: DataFrame, level: int) -> DataFrame:
    """The branches down to a level that hold both allowed and blocked pages and reach further down."""
    sums = branches.groupBy("host", F.slice("parts", 1, level).alias("above")).agg(
        F.sum("blocked").alias("b"), F.sum("labelled").alias("l"), F.max(F.size("parts")).alias("depth")
    )
    return sums.filter((F.col("b") > 0) & (F.col("b") < F.col("l")) & (F.col("depth") > level))


def template_verdicts(labelled: DataFrame) -> DataFrame:
    """Rows (host, template, generalised, blocked_share) from pages (host, template, verdict or null).

    ``template`` is the array that `path_template` gives, ``generalised`` what the tree made of it.
    """
    known, blocked = F.col("verdict").isNotNull(), F.col("verdict") == "block"
    branches = labelled.groupBy("host", "template").agg(
        F.count(F.when(known, 1)).alias("labelled"), F.count(F.when(blocked, 1)).alias("blocked")
    ).withColumn("parts", F.col("template")).checkpoint()
    levels = 0
    while not _mixed(branches, levels).isEmpty():
        levels += 1
        branches = _merge(_widen(branches, levels).checkpoint(), levels).checkpoint()
    total = branches.agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("l")).first()
    # At most one half, so that no template is rejected without labelled pages of its host or its kind.
    overall = min(0.5, ((total["b"] or 0) + 0.5) / ((total["l"] or 0) + 1.0))
    alike = branches.groupBy("template").agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("l"))
    everywhere = (F.col("b") + SMOOTHING * overall) / (F.col("l") + SMOOTHING)
    branches = branches.join(alike.select("template", everywhere.alias("share")), "template").checkpoint()
    for level in range(levels + 1):
        above = F.slice("parts", 1, level)
        sums = branches.groupBy("host", above.alias("above")).agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("l"))
        branches = branches.withColumn("above", above).join(sums, ["host", "above"])
        branches = branches.withColumn("share", (F.col("b") + SMOOTHING * F.col("share")) / (F.col("l") + SMOOTHING))
        branches = branches.drop("above", "b", "l").checkpoint()
    return branches.select("host", "template", F.concat(F.lit("/"), F.array_join("parts", "/")).alias("generalised"), F.col("share").alias("blocked_share"))


def filter_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Rows (id, host, path, rule, verdict, template, blocked_share), one per page.

    The verdict is that of the longest fitting rule, else block if the page's template is rejected,
    else allow. Null URLs and texts without ``://`` have an empty host and path and are judged like
    a host of their own. Repeated ids are judged row by row; other columns are ignored.
    """
    work_dir(pages.sparkSession)
    host, path = host_and_path("url")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select("id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("template", path_template(F.col("path")))
    tree = template_verdicts(rows.select("host", "template", F.col("fit.verdict").alias("verdict")))
    learnt = F.when(F.col("blocked_share") >= REJECT_SHARE, "block").otherwise("allow")
    return rows.join(tree, ["host", "template"]).select(
        F.col("id").alias(id_col), "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", learnt).alias("verdict"), F.col("generalised").alias("template"), "blocked_share",
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return filter_urls(spark.read.parquet(f"{base_dir}/pages.parquet"))
