"""A uniform shuffle of rows into shards of exactly equal size.

The rows are stored with a number each, whose hash puts them into blocks. How many
rows each block sends to each shard is drawn beforehand from the law that a perfect
shuffle would follow (a multivariate hypergeometric one), so shard sizes are exact.
Each block then puts its rows in random order and deals them out by those counts,
and each shard orders what it receives at random once more. All random numbers come
from hashes and a seed, so a repeated task gives the same rows the same places.

The order within the blocks is found from the numbers alone; the rows themselves
move once, to their shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.session import numbered_rows

SHARDS = 40
BLOCK_ROWS = 500_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Number of good balls among ``draws`` taken from an urn; exact for urns of any size.

    The probabilities around the mode follow from their ratios; twenty standard deviations are kept.
    """
    low, high = max(0, draws - bad), min(draws, good)
    total = good + bad
    if low == high:
        return low
    mean = draws * good / total
    spread = 20 * np.sqrt(mean * (bad / total) * ((total - draws) / max(total - 1, 1)) + 1) + 20
    low, high = max(low, int(mean - spread)), min(high, int(mean + spread) + 1)
    k = np.arange(low, high, dtype=np.float64)
    ratio = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    chance = np.concatenate([[0.0], np.cumsum(ratio)])
    summed = np.cumsum(np.exp(chance - chance.max()))
    return low + int(np.searchsorted(summed, rng.random() * summed[-1], side="right"))


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """How many rows each block sends to each shard: rows sum to the blocks' sizes, columns differ by at most one."""
    rng = np.random.default_rng(seed)
    total = sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    out = np.zeros((len(rows), shards), dtype=np.int64)
    for b, left in enumerate(rows):
        free = sum(room)
        for s in range(shards):
            free -= room[s]
            out[b, s] = hypergeometric(rng, room[s], free, left)
            left -= out[b, s]
            room[s] -= out[b, s]
    return out


def _places(rows: DataFrame, group: list[str], order: str, name: str, blocks: int) -> DataFrame:
    """Adds each row's rank (from 0) within its group in the order of a random number from 0 to 1.

    The order is cut into ``blocks`` ranges, ranked separately and set off by the sizes of the ranges
    before, so a group of any size is spread over many tasks.
    """
    ranged = rows.withColumn("_range", F.least(F.floor(F.col(order) * blocks), F.lit(blocks - 1)).cast("int"))
    sizes = ranged.groupBy(*group, "_range").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*group, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy(*group, "_range").orderBy(order, "_row")) - 1
    return ranged.withColumn(name, rank).join(F.broadcast(sizes), [*group, "_range"]).withColumn(name, F.col(name) + F.col("_before")).drop("_range", "_before")


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 7, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows with their ``shard`` (from 0) and ``slot``, their place in it (from 0, without gaps).

    Shard sizes differ by at most one and every arrangement is equally likely. Columns named shard or slot are replaced. An empty table stays empty; shards
    may be empty if there are fewer rows than shards.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    stored = numbered_rows(rows.select(*kept), "shuffled")
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-stored.count() // block_rows))
    dealt = stored.withColumn("_block", F.pmod(F.xxhash64("_row", F.lit("block"), F.lit(seed)), F.lit(blocks)).cast("int"))
    dealt = dealt.withColumn("_draw", F.struct(F.xxhash64("_row", F.lit("within"), F.lit(seed)).alias("at"), F.col("_row").alias("row")))
    keys = dealt.select("_block", "_draw")
    sizes = {r["_block"]: r["count"] for r in keys.groupBy("_block").count().collect()}
    matrix = communication_matrix([sizes.get(b, 0) for b in range(blocks)], shards, seed)
    ends = [(b, end) for b, row in enumerate(np.cumsum(matrix, axis=1).tolist()) for end in row]
    ends = spark.createDataFrame(ends, "_block int, _rank bigint")

    # Where each block's next shard begins, so that a row finds its shard without being sorted first.
    ranked = keys.withColumn("_rank", F.row_number().over(Window.partitionBy("_block").orderBy("_draw")) - F.lit(1).cast("bigint"))
    begins = ends.join(ranked, ["_block", "_rank"], "left").groupBy("_block").agg(F.collect_list("_draw").alias("_begins"))
    sent = dealt.join(F.broadcast(begins), "_block").withColumn("shard", F.size(F.filter("_begins", lambda begin: begin <= F.col("_draw"))))
    after = F.shiftrightunsigned(F.xxhash64("_row", F.lit("after"), F.lit(seed)), 11).cast("double") * 2.0**-53
    sent = sent.select(*kept, "_row", "shard", after.alias("_order"))
    return _places(sent, ["shard"], "_order", "slot", max(1, blocks // 8)).select(*kept, "shard", F.col("slot").cast("bigint").alias("slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of the text that arrived there; row counts are at most one apart."""
    placed = shuffle_into_shards(spark.read.parquet(f"{base_dir}/documents.parquet"))
    text = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    return placed.select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
