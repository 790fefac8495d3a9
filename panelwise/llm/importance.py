"""Resampling towards a target: draws the documents whose words are most like those of a target collection.

Runs of one to three words are counted in hashed buckets, in the documents and in the target. A bucket's
gain is the log of how much more often the target uses it, and a document's weight is the sum of the
gains of its runs, looked up in an array. Adding Gumbel noise to the weights and taking the highest sums
draws documents without replacement, with probabilities in proportion to their weights' exponentials.

The cutoff for a given share is found without sorting all documents: a quantile sketch brackets it,
exact counts outside the bracket prove it right or widen it, and only the bracket is sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm import words as w
from panelwise.operators.ordering import with_positions
from panelwise.session import work_dir

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
#: Error of the quantile sketch, and so about half the share of the documents that is sorted.
SKETCH_ERROR = 0.002
_SHORT_WORD = 32

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Digits, letters and everything beyond ASCII.
_INSIDE = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122))


def _shifted(state: np.ndarray, table: np.ndarray) -> np.ndarray:
    """CRC registers after the zero bytes that ``table`` stands for."""
    out = table[0][state & np.uint32(255)]
    for place in (1, 2, 3):
        out = out ^ table[place][(state >> np.uint32(8 * place)) & np.uint32(255)]
    return out


def _zero_tables() -> list[np.ndarray]:
    """What 1, 2, 4, 8 ... zero bytes make of each byte of a CRC-32 register."""
    ones = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        ones = np.where(ones & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0)) ^ (ones >> np.uint32(1))
    tables = [np.stack([ones, *(np.arange(256, dtype=np.uint32) << np.uint32(8 * place) for place in (0, 1, 2))])]
    while len(tables) < 31:
        tables.append(np.stack([_shifted(row, tables[-1]) for row in tables[-1]]))
    return tables


_ZEROS = _zero_tables()


def _after_zeros(state: np.ndarray, count: np.ndarray) -> np.ndarray:
    for bit in range(int(count.max(initial=0)).bit_length()):
        state = np.where((count >> bit) & 1, _shifted(state, _ZEROS[bit]), state)
    return state


def _word_registers(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 register after each word, from a register of zero; letter by letter for all words at once."""
    order = np.argsort(-lengths, kind="stable")
    begins, sizes = starts[order], lengths[order]
    out = np.zeros(len(order), dtype=np.uint32)
    long = int(np.searchsorted(-sizes, -_SHORT_WORD))
    for i in range(long):
        out[i] = zlib.crc32(data[begins[i] : begins[i] + sizes[i]].tobytes(), 0xFFFFFFFF) ^ 0xFFFFFFFF
    for at in range(int(sizes[long:].max(initial=0))):
        live = slice(long, int(np.searchsorted(-sizes, -at)))
        state = out[live]
        out[live] = _ZEROS[0][0][(state ^ data[begins[live] + at]) & np.uint32(255)] ^ (state >> np.uint32(8))
    back = np.empty_like(out)
    back[order] = out
    return back


def word_runs(chunk: w.Chunk, buckets: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For runs of one, two and three words: each run's bucket and text; also the words of each text.

    The checksum of a run follows from those of its words, since appending bytes is linear in the register.
    """
    lowered = _LOWER[chunk.data]
    starts, ends = w.runs(chunk, _INSIDE[lowered])
    offsets = np.searchsorted(starts, chunk.bounds)
    counts, lengths = np.diff(offsets), ends - starts
    text = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(starts)) - offsets[:-1][text]
    own = _word_registers(lowered, starts, lengths)
    state, out = np.full(len(own), 0xFFFFFFFF, dtype=np.uint32), []
    for size in (1, 2, 3):
        state = _after_zeros(state, lengths) ^ own
        real = nth >= size - 1
        out.append((~state[real] % np.uint32(buckets), text[real]))
        # The next word continues from here, after a space.
        spaced = _ZEROS[0][0][(state ^ np.uint32(32)) & np.uint32(255)] ^ (state >> np.uint32(8))
        state = np.concatenate([spaced[:1], spaced[:-1]])
    return out, counts


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """Rows (bucket, n): the runs of one to three words in all texts; each task sends its sums only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for chunk in w.chunks(batch.column(0), lower=False):
                for bucket, _ in word_runs(chunk, buckets)[0]:
                    total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col(text_col).cast("string")).mapInArrow(run, "bucket bigint, n bigint")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """A thousand times the log of each bucket's smoothed share in the target over that in the documents, rounded down."""
    held = []
    for texts in (docs, target):
        counts = np.zeros(buckets, dtype=np.int64)
        found = bucket_counts(texts, text_col, buckets).toPandas()
        counts[found["bucket"]] = found["n"]
        held.append([float(n) for n in counts])
    all_s, all_t = sum(held[0]) + buckets, sum(held[1]) + buckets
    ratios = ((t + 1) * all_s / ((s + 1) * all_t) for s, t in zip(*held, strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def score_documents(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED) -> DataFrame:
    """Rows (id, n_words, n_features, weight, score): the sum of a text's gains, and that plus noise fixed by seed and id."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in w.chunks(batch.column(1), lower=False):
                found, counts = word_runs(chunk, len(shared.value))
                weight, runs = np.zeros(len(chunk), dtype=np.int64), np.zeros(len(chunk), dtype=np.int64)
                for bucket, text in found:
                    summed = np.concatenate([[0], np.cumsum(shared.value[bucket])])
                    bounds = np.searchsorted(text, np.arange(len(chunk) + 1))
                    weight += np.diff(summed[bounds])
                    runs += np.diff(bounds)
                ids = batch.column(0).slice(chunk.first, len(chunk))
                yield pa.RecordBatch.from_arrays([ids, pa.array(counts), pa.array(runs), pa.array(weight)], ["id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    scored = texts.mapInArrow(run, f"id {kind}, n_words bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return scored.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).withColumnRenamed("id", id_col)


def highest(scored: DataFrame, wanted: int, error: float = SKETCH_ERROR, score_col: str = "score", ties: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """The ``wanted`` rows of the highest scores, of equal ones those first by ``ties``, and all other rows.

    ``scored`` must be stored, since it is read several times. Scores must not be null, and the last of
    the ``ties`` must tell all rows apart.
    """
    score, total = F.col(score_col), scored.count()
    if not 0 < wanted < total:
        return (scored, scored.limit(0)) if wanted > 0 else (scored.limit(0), scored)
    margin = 2 * error
    while True:
        shares = [max(0.0, 1 - wanted / total - margin), min(1.0, 1 - wanted / total + margin)]
        low, high = scored.approxQuantile(score_col, shares, error)
        if margin >= 1:
            low, high = scored.agg(F.min(score), F.max(score)).first()
        above, inside = scored.agg(F.count_if(score > high), F.count_if(score.between(low, high))).first()
        if above < wanted <= above + inside:
            break
        margin *= 2
    bracket = with_positions(scored.filter(score.between(low, high)), score.desc(), *ties, name="_place")
    first = F.col("_place") <= wanted - above
    taken = scored.filter(score > high).unionByName(bracket.filter(first).drop("_place"))
    return taken, scored.filter(score < low).unionByName(bracket.filter(~first).drop("_place"))


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """One row per document: its id, n_words, n_features, weight, score and ``rank``.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred, rounded down, are
    drawn: those of the highest scores, of equal ones those of smaller ids. They are ranked 1, 2, ... in
    this order; all others have a null rank. Null and empty texts weigh 0 and are never drawn. Rows of
    repeated ids are documents of their own; null ids come first and share their noise. Without a target
    text the weights only even out the documents' own words. Other columns are ignored.
    """
    work_dir(docs.sparkSession)
    gains = bucket_gains(docs, target, text_col, buckets)
    scored = score_documents(docs, gains, id_col, text_col, seed).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    able = scored.filter(F.col("n_words") >= least_words)
    taken, others = highest(able, able.count() * percent // 100, ties=(id_col, "_row"))
    ranked = with_positions(taken, F.col("score").desc(), id_col, "_row", name="rank")
    others = others.unionByName(scored.filter(F.col("n_words") < least_words)).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(others).drop("_row")


def document_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, and which of them are drawn as most like the benchmark's items."""
    docs, target = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
