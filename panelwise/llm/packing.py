"""Texts packed into training sequences by best fit under conflicts.

Every sequence holds ``capacity`` characters. A longer text is cut into full
sequences and a rest; the rests, largest first, go each to the open sequence with
the least room left that still fits. Two texts of one source, or two copies of one
text, never share a sequence: each open sequence carries a bitmap of the sources
and one of the duplicate clusters that it holds, and the search goes on from the
tightest sequence to the next until one has no conflict.

Rests are packed in independent groups of bounded size, dealt out by a hash of the
row, so a common source is spread over all groups. Only lengths and keys travel to
the packing tasks, never the texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CAPACITY = 8192
GROUP_ROWS = 8000


class OpenBins:
    """Open sequences in order of the room left, with bitmaps of what they hold."""

    def __init__(self, rows: int, sources: int, clusters: int):
        self.room = np.zeros(rows, dtype=np.int64)
        self.bins = np.zeros(rows, dtype=np.int64)
        self.marks = np.zeros((sources + clusters + 126) // 64 + 1, dtype=object)
        for word in range(len(self.marks)):
            self.marks[word] = np.zeros(rows, dtype=np.uint64)
        self.count = self.made = 0

    def place(self, size: int, capacity: int, keys: list[int]) -> tuple[int, int]:
        """Puts a text into the tightest sequence without a conflict; returns it and the offset there."""
        low = int(np.searchsorted(self.room[: self.count], size))
        at, step = -1, 64
        while low < self.count:
            high = min(low + step, self.count)
            held = self.bins[low:high]
            free = np.ones(high - low, dtype=bool)
            for key in keys:
                free &= (self.marks[key >> 6][held] >> np.uint64(key & 63)) & np.uint64(1) == 0
            first = int(free.argmax())
            if free[first]:
                at = low + first
                break
            low, step = high, step * 4
        if at < 0:
            chosen, room = self.made, capacity
            self.made += 1
        else:
            chosen, room = int(self.bins[at]), int(self.room[at])
            self.room[at : self.count - 1] = self.room[at + 1 : self.count]
            self.bins[at : self.count - 1] = self.bins[at + 1 : self.count]
            self.count -= 1
        for key in keys:
            self.marks[key >> 6][chosen] |= np.uint64(1 << (key & 63))
        if room > size:
            to = int(np.searchsorted(self.room[: self.count], room - size))
            self.room[to + 1 : self.count + 1] = self.room[to : self.count]
            self.bins[to + 1 : self.count + 1] = self.bins[to : self.count]
            self.room[to], self.bins[to] = room - size, chosen
            self.count += 1
        return chosen, capacity - room


def pack_group(rests: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Best-fit-decreasing of one group: rows (length, source, cluster) get a bin and an offset."""
    rests = rests.sort_values(["length", "cluster", "id"], ascending=[False, True, True], ignore_index=True)
    sources = pd.factorize(rests["source"])[0]
    repeated = rests["cluster"].duplicated(keep=False).to_numpy()
    clusters = np.full(len(rests), -1)
    clusters[repeated] = pd.factorize(rests.loc[repeated, "cluster"])[0]
    first = int(sources.max(initial=-1)) + 1
    bins = OpenBins(len(rests) + 1, first, int(clusters.max(initial=-1)) + 1)
    placed = [
        bins.place(length, capacity, [key for key in (source, first + cluster if cluster >= 0 else -1) if key >= 0])
        for length, source, cluster in zip(rests["length"].tolist(), sources.tolist(), clusters.tolist(), strict=True)
    ]
    return rests.assign(bin=[b for b, _ in placed], offset=[o for _, o in placed])


def pack(
    docs: DataFrame,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Rows (id, start, length, sequence, offset): every character of every text has one place.

    ``start`` and ``length`` cut a piece from the text, ``sequence`` names the sequence and
    ``offset`` is where the piece begins there. Null and empty texts take no room and have no row. A
    null source conflicts with nothing. Ids should be unique; repeated ones are packed row by row.
    """
    spark = docs.sparkSession
    size = F.length(text_col).cast("bigint")
    rows = docs.select(
        F.col(id_col).alias("id"), size.alias("size"), F.col(source_col).alias("source"), F.xxhash64(text_col).alias("cluster")
    ).filter("size > 0")
    whole = (
        rows.filter(F.col("size") >= capacity)
        .select("id", F.explode(F.sequence(F.lit(0), F.expr(f"size div {capacity} - 1"))).alias("part"))
        .select("id", (F.col("part") * capacity).alias("start"), F.lit(capacity).cast("bigint").alias("length"),
                F.concat_ws("-", F.lit("full"), "id", "part").alias("sequence"), F.lit(0).cast("bigint").alias("offset"))
    )
    rests = rows.withColumn("length", F.col("size") % capacity).filter("length > 0")
    groups = max(1, -(-rests.count() // group_rows))
    kind = rows.schema["id"].dataType.simpleString()

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        packed = pack_group(group, capacity)
        packed["start"] = packed["size"] - packed["length"]
        packed["sequence"] = [f"mixed-{key[0]}-{b}" for b in packed["bin"]]
        return packed[["id", "start", "length", "sequence", "offset"]]

    mixed = (
        rests.withColumn("part", F.pmod(F.xxhash64("id", "cluster", F.lit("packing")), F.lit(groups)))
        .groupBy("part")
        .applyInPandas(run, f"id {kind}, start bigint, length bigint, sequence string, offset bigint")
    )
    return whole.union(mixed).withColumnRenamed("id", id_col)


def packed_texts(
    docs: DataFrame, places: DataFrame, id_col: str = "doc_id", text_col: str = "text", kept: tuple[str, ...] = ()
) -> DataFrame:
    """The rows of `pack` with the text of every piece, after the columns ``kept`` of its document.

    ``id_col`` must tell the documents apart.
    """
    texts = docs.select(id_col, *kept, F.col(text_col).alias("whole"))
    piece = F.col("whole").substr((F.col("start") + 1).cast("int"), F.col("length").cast("int"))
    return places.join(texts, id_col).select(*kept, *places.columns, piece.alias("piece"))


def document_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document, or of each of its pieces, in the training sequences."""
    return pack(spark.read.parquet(f"{base_dir}/documents.parquet"))
