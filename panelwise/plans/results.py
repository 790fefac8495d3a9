"""Stored results of period queries: a request is answered from its entity tag's files, or computed once.

Layout of a cache folder::

    rows/<build>/start_of_etag=.../   result rows with their tags, in order of tags; one folder for all that begin alike
    index/                            append-only: one row per stored tag, with its build and number of rows

A build's results appear all at once, by one append to the index after their rows are written. The tag
holds the snapshot's version, so results of an older snapshot are never served for a newer one.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators import aggregate, audit
from panelwise.operators.records import all_form_records
from panelwise.plans.published import snapshot_dimensions, snapshot_values
from panelwise.plans.snapshot import SnapshotStore, refresh
from panelwise.session import nothing_stored, scratch_path, work_dir
from panelwise.sources import forms as formdefs
from panelwise.sources.tables import DEMOGRAPHICS, read_table

RESULT_SCHEMA = "variable string, period_id string, cell map<string,string>, mean double, n bigint, suppressed boolean, reason string"
RESULT_COLUMNS = tuple(column.split()[0] for column in RESULT_SCHEMA.split(", "))
INDEX_SCHEMA = "etag string, build string, rows bigint"
#: Digits of a tag that name its folder: a folder for every tag would make a build's time depend on their number.
FOLDER_DIGITS = 2


class ResultCache:
    """A folder of query results by entity tag."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def index(self) -> DataFrame:
        """One row per stored tag: etag, build and rows."""
        try:
            held = self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.root}/index")
        except AnalysisException as error:
            if not nothing_stored(error):
                raise
            return self.spark.createDataFrame([], INDEX_SCHEMA)
        # Two writers may have computed a tag at the same time; their rows are equal and one build is read.
        return held.groupBy("etag").agg(F.min(F.struct("build", "rows")).alias("first")).select("etag", "first.*")

    def get(self, etag: str) -> DataFrame | None:
        """The rows stored under a tag, read from its own folder only; None if nothing is stored."""
        found = self.index().filter(F.col("etag") == etag).first()
        if found is None:
            return None
        if not found["rows"]:
            return self.spark.createDataFrame([], RESULT_SCHEMA)
        held = self.spark.read.schema(f"etag string, {RESULT_SCHEMA}").parquet(f"{self.root}/rows/{found['build']}/start_of_etag={etag[:FOLDER_DIGITS]}")
        return held.filter(F.col("etag") == etag).select(*RESULT_COLUMNS)

    def publish(self, tags: DataFrame, results: DataFrame) -> None:
        """Store the results (etag and result columns) of all the tags; a tag without rows has an empty result."""
        build = uuid.uuid4().hex
        path = f"{self.root}/rows/{build}"
        start = F.substring("etag", 1, FOLDER_DIGITS)
        placed = results.withColumn("start_of_etag", start).hint("rebalance", "start_of_etag").sortWithinPartitions("start_of_etag", "etag")
        placed.write.mode("errorifexists").partitionBy("start_of_etag").parquet(path)
        sizes = self.spark.read.schema(f"etag string, {RESULT_SCHEMA}").parquet(path).groupBy("etag").agg(F.count("*").alias("rows"))
        entries = tags.select("etag").distinct().join(sizes, "etag", "left")
        entries = entries.select("etag", F.lit(build).alias("build"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
        entries.coalesce(1).write.mode("append").parquet(f"{self.root}/index")


def request_tags(requests: DataFrame, dataset_version: str, api_version: str = "dev") -> DataFrame:
    """The requests with their canonical ``key``, their ``etag`` (without quotes) and the parameters of the query."""
    tag = F.regexp_replace(audit.entity_tag(F.col("key"), dataset_version, api_version), '"', "")
    named = requests.withColumn("key", audit.canonical_query_key()).withColumn("etag", tag)
    school = F.element_at(F.concat(audit.query_parameter("school_id"), F.array(F.lit(None).cast("string"))), 1)
    return named.withColumns(
        {"school_id": school.try_cast("bigint"), "v": audit.query_parameter("v"), "d": audit.query_parameter("d"), "prefixes": audit.query_parameter("variable_prefix")}
    )


def _wanted(variable: Column, field: Column) -> Column:
    named = F.exists("v", lambda name: (name == variable) | (name == field))
    begins = F.exists("prefixes", lambda start: variable.startswith(start) | field.startswith(start))
    return named | begins | ((F.size("v") == 0) & (F.size("prefixes") == 0))


def compute_results(spark: SparkSession, base_dir: str, store: SnapshotStore, queries: DataFrame, min_n: int = aggregate.MIN_N) -> DataFrame:
    """Result rows (etag and result columns) of distinct school queries, all computed together.

    The snapshot's answers are summed once by school and all dimensions that any query names; each
    combination of dimensions then works on these sums. Queries of unknown schools or dimensions have no rows.
    """
    work_dir(spark)
    asked = [r["d"] for r in queries.select("d").distinct().collect()]
    combinations = [dims for dims in asked if set(dims) <= set(DEMOGRAPHICS.field_names)]
    every = sorted({name for dims in combinations for name in dims})
    snapshot = store.read()
    values = snapshot_values(snapshot)
    if every:
        values = aggregate.attach_dimensions(values, snapshot_dimensions(snapshot, every))
    schools = read_table(spark, base_dir, "schools").select("school_id", F.col("name").alias("school"))
    summed = aggregate.version_cells(values, every, scope=("school",)).join(schools, "school").drop("school").checkpoint()
    limits = formdefs.form_limits(read_table(spark, base_dir, "form_definitions"))
    # A query meets the cells of its school by variable; one that names none meets all of them.
    names = F.transform("v", lambda name: F.substring_index(name, "__", -1))
    listed = F.when((F.size("v") > 0) & (F.size("prefixes") == 0), F.array_distinct(names)).otherwise(F.array(F.lit("")))
    queries = queries.withColumn("name", F.explode(listed))
    # Few bytes make many result rows, so the number of tasks is given; Spark would choose it by the bytes.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = [spark.createDataFrame([], f"etag string, {RESULT_SCHEMA}")]
    for dims in combinations:
        keys = ["school_id", *aggregate.SLICE, "form_id", "field", "version", *dims]
        sums = summed.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
        cells = aggregate.cells_from_versions(sums, limits, dims, min_n, scope=("school_id",))
        pairs = [x for name in dims for x in (F.lit(name), F.col(name).cast("string"))]
        cells = cells.withColumn("cell", F.create_map(*pairs).cast("map<string,string>"))
        cells = cells.withColumn("field", F.substring_index("variable", "__", -1)).withColumn("name", F.explode(F.array("field", F.lit(""))))
        mine = queries.filter(F.col("d") == F.array(*map(F.lit, dims)).cast("array<string>"))
        sides = [side.repartition(tasks, "school_id", "name") for side in (mine, cells.drop(*dims))]
        met = sides[0].join(sides[1], ["school_id", "name"]).filter(_wanted(F.col("variable"), F.col("field")))
        parts.append(met.select("etag", *RESULT_COLUMNS))
    return reduce(DataFrame.unionByName, parts)


def answer_query(spark: SparkSession, base_dir: str, store_dir: str, cache_dir: str, raw_path: str) -> DataFrame:
    """The result of one school query, such as ``/query?school_id=3&v=bw_wbeing_1&d=d_sex``.

    A stored result is read and nothing is computed; else it is computed from the snapshot and stored.
    """
    store, cache = SnapshotStore(spark, store_dir), ResultCache(spark, cache_dir)
    request = request_tags(spark.createDataFrame([(raw_path,)], "raw_path string"), store.current_version() or "")
    etag = request.first()["etag"]
    held = cache.get(etag)
    if held is None:
        cache.publish(request, compute_results(spark, base_dir, store, request))
        held = cache.get(etag)
    return held


def result_reuse(spark: SparkSession, base_dir: str, store_dir: str | None = None, cache_dir: str | None = None) -> DataFrame:
    """Answer all logged query requests, each distinct one computed at most once.

    One row per request: request_id, ts, key, etag, ``served_from_store`` (its result was stored before,
    by an earlier run or an earlier request) and ``rows``, the size of its result. Without a snapshot
    folder a new snapshot is published first.
    """
    work_dir(spark)
    store = SnapshotStore(spark, store_dir or scratch_path(spark, "snapshot"))
    cache = ResultCache(spark, cache_dir or scratch_path(spark, "results"))
    if store.current_version() is None:
        refresh(spark, all_form_records(spark, base_dir), store)
    log = read_table(spark, base_dir, "request_log").filter(F.col("path").isin("/query", "/query/"))
    requests = request_tags(audit.distinct_requests(log.select("request_id", "ts", "raw_path")), store.current_version() or "").checkpoint()
    before = cache.index().select("etag", F.lit(True).alias("known")).checkpoint()
    missing = requests.join(before, "etag", "left_anti").select("etag", "school_id", "v", "d", "prefixes").dropDuplicates(["etag"]).checkpoint()
    if not missing.isEmpty():
        cache.publish(missing, compute_results(spark, base_dir, store, missing))
    first = requests.groupBy("etag").agg(F.min(F.struct("ts", "request_id")).alias("first"))
    tags = first.join(before, "etag", "left").join(cache.index().select("etag", "rows"), "etag")
    again = F.coalesce("known", F.lit(False)) | (F.struct("ts", "request_id") != F.col("first"))
    return requests.join(tags, "etag").select("request_id", "ts", "key", "etag", again.alias("served_from_store"), "rows")
