"""Near-duplicate texts by DartMinHash signatures, banded joins and exact verification.

Every text is a weighted set of five-word shingles. A Poisson process, fixed by
hashes, throws darts at each element's region: one axis is weight, the other the
dart's time, and each dart names one coordinate of the signature. The earliest
dart below the element's weight wins its coordinate, so two texts agree in a
coordinate with a probability equal to their weighted Jaccard similarity. Long
texts are full after a few early darts per thousand elements, which makes the
cost about linear in the text and independent of the signature's length.

Equal texts are reduced to one representative before the join. Within a bucket
of few texts all pairs are compared; in a larger one every text is compared with
the bucket's most central texts first, which joins most of the bucket to one group.
Only the texts left outside that group then meet the whole bucket, and of these
pairs only those whose differences from a central text allow them to be similar.
So no link that could join two groups is missed, and two texts of one group are
hardly ever compared. Links count only if the exact similarity of the two shingle
sets reaches the threshold.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm import words as w
from panelwise.llm.components import connected_components
from panelwise.session import numbered_rows, work_dir

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS = 30
ROWS = 5
SMALL_BUCKET = 12
HUBS = 4
#: Up to so many ids (16 bytes each in a task's memory) are sent to the texts instead of moving the texts.
BROADCAST_IDS = 1_000_000

_FIRST_WIDTH = 1 / 16
_CELL = 0.75
_BLOCK = 1 << 18


def _layer(number: int) -> tuple[float, float, int]:
    """Start, cell width and number of cells of a layer of dart times; each layer ends four times later."""
    if number == 0:
        return 0.0, _FIRST_WIDTH, 1
    start, end = _FIRST_WIDTH * 4 ** (number - 1), _FIRST_WIDTH * 4**number
    cells = max(1, round((end - start) / _CELL))
    return start, (end - start) / cells, cells


def _poisson_steps(mean: float) -> np.ndarray:
    """Cumulative probabilities of 0, 1, 2 ... darts in a cell."""
    terms = [np.exp(-mean)]
    while len(terms) < 12:
        terms.append(terms[-1] * mean / len(terms))
    return np.cumsum(terms)


def dart_signatures(
    elements: np.ndarray, offsets: np.ndarray, size: int, weights: np.ndarray | None = None, seed: int = 1
) -> np.ndarray:
    """Signatures of sets of hashed elements: one row of `size` numbers per set.

    ``weights`` are positive and default to 1; repeated elements of weight 1 count once. A set
    without elements gets a row of the largest number.
    """
    sets = len(offsets) - 1
    empty = np.uint64(2**64 - 1)
    out = np.full((sets, size), empty, dtype=np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(offsets))
    slab = np.zeros(len(elements), dtype=np.uint64)
    share = np.ones(len(elements))
    if weights is not None:
        # An element of weight 2.3 covers slabs 0 and 1 wholly and three tenths of slab 2.
        tall = np.ceil(weights).astype(np.int64)
        source = np.repeat(np.arange(len(elements)), tall)
        slab = (np.arange(len(source)) - np.repeat(np.cumsum(tall) - tall, tall)).astype(np.uint64)
        share = np.minimum(1.0, weights[source] - slab)
        elements, owner = elements[source], owner[source]
    keys = w.mix(elements + slab * np.uint64(0xA0761D6478BD642F), seed)
    number = 0
    while len(keys):
        start, width, cells = _layer(number)
        steps = _poisson_steps(width)
        salts = w.mix(np.arange(cells, dtype=np.uint64), number + 17)
        block = max(1, _BLOCK // cells)
        for low in range(0, len(keys), block):
            cast = w.mix((keys[low : low + block, None] ^ salts).reshape(-1))
            darts = np.searchsorted(steps, (cast >> np.uint64(11)) * 2.0**-53, side="right")
            hit = np.repeat(np.arange(len(cast)), darts)
            nth = np.arange(len(hit)) - np.repeat(np.cumsum(darts) - darts, darts)
            element = low + hit // cells
            # The mark orders darts by time; its low half tells apart darts of nearly equal time.
            dart = w.mix(cast[hit] + nth.astype(np.uint64))
            place = w.mix(dart, 3)
            below = (place >> np.uint64(40)) * 2.0**-24 < share[element]
            dart, place, element, cell = dart[below], place[below], element[below], hit[below] % cells
            time = (start + width * (cell + (dart >> np.uint64(32)) * 2.0**-32)).astype(np.float32)
            mark = (time.view(np.uint32).astype(np.uint64) << np.uint64(32)) | (dart & np.uint64(0xFFFFFFFF))
            coordinate = ((place & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
            np.minimum.at(out.reshape(-1), owner[element] * size + coordinate, mark)
        number += 1
        left = (out == empty).any(axis=1)[owner]
        keys, owner, share = keys[left], owner[left], share[left]
    return out


def _signature_batches(batches: Iterator[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in w.chunks(batch.column(1)):
            found = w.words(chunk)
            runs, offsets = w.shingles(found, SHINGLE_WORDS)
            signed = dart_signatures(runs, offsets, bands * rows).reshape(len(chunk), bands, rows)
            keys = np.zeros((len(chunk), bands), dtype=np.uint64)
            for r in range(rows):
                keys = w.mix(keys + signed[:, :, r], r)
            keys = w.mix(keys + np.arange(bands, dtype=np.uint64), 99).view(np.int64)
            full = np.diff(offsets) > 0
            lists = pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(full * bands)]).astype(np.int32), pa.array(keys[full].reshape(-1))
            )
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, len(chunk)), lists], ["id", "keys"])


def _similar_batches(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Keeps pairs (a, b, text_a, text_b) whose sets of shingles are similar enough."""

    def sets(column: pa.Array) -> Iterator[np.ndarray]:
        for chunk in w.chunks(column):
            runs, offsets = w.shingles(w.words(chunk), SHINGLE_WORDS)
            for i in range(len(chunk)):
                yield np.unique(runs[offsets[i] : offsets[i + 1]])

    for batch in batches:
        keep = np.zeros(batch.num_rows, dtype=bool)
        for i, (a, b) in enumerate(zip(sets(batch.column(2)), sets(batch.column(3)), strict=True)):
            if min(len(a), len(b)) >= threshold * max(len(a), len(b)):
                both = np.concatenate([a, b])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep[i] = shared >= threshold * (len(both) - shared)
        yield batch.select([0, 1]).filter(pa.array(keep))


def _shared_buckets(keyed: DataFrame) -> DataFrame:
    """Rows (key, id, n) of all buckets with more than one id; n is the bucket's size."""
    entries = keyed.select("id", F.explode("keys").alias("key"))
    return entries.join(entries.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"), "key")


def candidate_pairs(keyed: DataFrame, small: int = SMALL_BUCKET, hubs: int = HUBS) -> DataFrame:
    """Pairs (a, b), a < b, to compare first, from rows (id, keys).

    Buckets of up to ``small`` ids give all their pairs. In larger ones each id meets the most
    central id of each of ``hubs`` parts of the bucket; an id is central if its buckets are large,
    as those of the least edited copy are.
    """
    entries = _shared_buckets(keyed)
    few = entries.filter(F.col("n") <= small).groupBy("key").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    close = few.select(F.explode("ids").alias("a"), "ids").select("a", F.explode("ids").alias("b")).filter("a < b")

    many = entries.filter(F.col("n") > small)
    central = many.groupBy("id").agg(F.sum("n").alias("weight"))
    parts = (
        many.join(central, "id")
        .groupBy("key", F.pmod(F.xxhash64("id"), F.lit(hubs)).alias("part"))
        .agg(F.max(F.struct("weight", "id")).alias("top"))
    )
    tops = parts.select("key", F.col("top.id").alias("hub"))
    wide = many.join(tops, "key").filter("id <> hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
    return close.union(wide).distinct()


def _texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts with the given ids; more than BROADCAST_IDS ids are joined by a shuffle."""
    ids = ids.distinct().checkpoint()
    return texts.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id", "left_semi")


def _shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, runs): the distinct shingles of each text."""
    for batch in batches:
        for chunk in w.chunks(batch.column(1)):
            runs, offsets = w.shingles(w.words(chunk), SHINGLE_WORDS)
            sets = [np.unique(runs[low:high]) for low, high in itertools.pairwise(offsets)]
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, len(chunk)), lists], ["id", "runs"])


def _differences(runs: DataFrame, met: DataFrame) -> DataFrame:
    """How each text differs from its centre: rows (id, centre, size, more, less, more_shared, less_shared).

    ``met`` holds distinct (id, centre), ``runs`` the shingles of them all. ``more`` shingles are only
    in the text, ``less`` only in the centre. The shared ones are those that set at least one more text
    apart from the same centre.
    """
    centre = runs.select(F.col("id").alias("centre"), F.col("runs").alias("usual"))
    both = met.join(runs, "id").join(centre, "centre")
    apart = both.select("id", "centre", F.size("runs").alias("size"), F.array_except("runs", "usual").alias("more"), F.array_except("usual", "runs").alias("less"))
    apart = apart.checkpoint()
    each = apart.select("id", "centre", F.explode("more").alias("run"), F.lit(1).alias("added")).union(
        apart.select("id", "centre", F.explode("less").alias("run"), F.lit(0).alias("added"))
    )
    alone = each.groupBy("centre", "run").agg(F.min("id").alias("id"), F.min("added").alias("added"), F.count("*").alias("n"))
    alone = alone.filter("n = 1").groupBy("id", "centre").agg(F.sum("added").alias("x"), F.sum(1 - F.col("added")).alias("y"))
    sizes = apart.withColumns({"more": F.size("more"), "less": F.size("less")}).join(alone, ["id", "centre"], "left")
    more, less = F.col("more") - F.coalesce("x", F.lit(0)), F.col("less") - F.coalesce("y", F.lit(0))
    return sizes.select("id", "centre", "size", "more", "less", more.alias("more_shared"), less.alias("less_shared"))


def remaining_pairs(keyed: DataFrame, texts: DataFrame, roots: DataFrame, threshold: float, small: int = SMALL_BUCKET) -> DataFrame:
    """Pairs (a, b), a < b, of the larger buckets that could still join two groups.

    ``roots`` holds the groups found so far as (node, root). Every id outside its bucket's largest
    group meets the bucket's ids of all other groups, if their differences from one text of that
    largest group, the centre, allow it: two texts differ in every shingle that sets just one of them
    apart from the centre. Differences that no other text has are such, so counts rule out nearly all
    pairs of texts that were edited independently, and no pair that is similar enough.
    """
    many = _shared_buckets(keyed).filter(F.col("n") > small)
    many = many.join(roots, many["id"] == roots["node"], "left").select("key", "id", "n", F.coalesce("root", "id").alias("root"))
    parts = many.groupBy("key", "root").agg(F.count("*").alias("n"))
    main = parts.groupBy("key").agg(F.max(F.struct("n", "root"))["root"].alias("main"), F.count("*").alias("groups")).filter("groups > 1")
    weights = many.groupBy("root", "id").agg(F.sum("n").alias("weight"))
    centres = weights.groupBy(F.col("root").alias("main")).agg(F.max(F.struct("weight", "id"))["id"].alias("centre"))
    mixed = many.join(main.join(centres, "main").select("key", "main", "centre"), "key").drop("n").checkpoint()

    met = mixed.select("id", "centre").distinct().checkpoint()
    schema = f"id {texts.schema['id'].dataType.simpleString()}, runs array<bigint>"
    runs = _texts_of(texts, met.select(F.explode(F.array("id", "centre")).alias("id"))).mapInArrow(_shingle_batches, schema)
    # Two texts are similar enough if they differ in at most this share of the sum of their sizes.
    slack = (1 - threshold) / (1 + threshold)
    apart, shared = F.col("more") + F.col("less"), F.col("more_shared") + F.col("less_shared")
    near = apart <= slack * (2 * F.col("size") - F.col("more") + F.col("less")) + 1e-6
    # Unlike the centre, a text may still resemble another one, unless too many differences are its own.
    far = ~near & (apart - shared <= (1 / threshold - 1) * F.col("size") + 1e-6)
    # A text that resembles one unlike the centre has hardly fewer shared differences than ones of its own.
    partner = 2 * shared - apart >= slack * (F.col("less") - F.col("more")) - 1e-6
    outside = F.col("root") != F.col("main")
    able = mixed.join(_differences(runs.checkpoint(), met), ["id", "centre"])
    able = able.withColumns({"near": outside & near, "far": outside & far, "partner": partner})
    # Stored, so that the join has a shuffle of its own, whose tasks Spark can split for a very large bucket.
    able = able.filter("near or far or partner").checkpoint()

    x, y = able.filter("far").alias("x"), able.filter("partner").alias("y")
    common = F.least("x.more_shared", "y.more_shared") + F.least("x.less_shared", "y.less_shared")
    differ = F.col("x.more") + F.col("x.less") + F.col("y.more") + F.col("y.less") - 2 * common
    close = differ <= slack * (F.col("x.size") + F.col("y.size")) + 1e-6
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.root") != F.col("y.root")) & close)
    pairs = pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).union(able.filter("near").select("id", "centre"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def group_roots(texts: DataFrame, threshold: float = THRESHOLD, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Rows (id, root) for texts (id, text), whose ids are unique and not null: root is the smallest id of the group."""
    work_dir(texts.sparkSession)
    digest = F.when(F.length(F.trim("text")) > 0, F.unhex(F.md5("text"))).otherwise(F.encode(F.concat(F.lit("id:"), F.col("id").cast("string")), "utf-8"))
    marked = texts.select("id", digest.alias("digest"))
    # Stored, so that the join has a shuffle of its own, whose tasks Spark can split for a text with very many copies.
    firsts = marked.groupBy("digest").agg(F.min("id").alias("first")).checkpoint()
    members = marked.join(firsts, "digest").select("id", "first").checkpoint()
    distinct = texts.join(members.filter("id = first").select("id"), "id", "left_semi")

    schema = f"id {texts.schema['id'].dataType.simpleString()}, keys array<bigint>"
    keyed = distinct.mapInArrow(partial(_signature_batches, bands=bands, rows=rows), schema).checkpoint()
    kind = texts.schema["id"].dataType.simpleString()

    def links(pairs: DataFrame) -> DataFrame:
        pairs = pairs.checkpoint()
        paired = _texts_of(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")))
        with_texts = pairs.join(paired.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
            paired.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"
        )
        return with_texts.select("a", "b", "text_a", "text_b").mapInArrow(
            partial(_similar_batches, threshold=threshold), f"a {kind}, b {kind}"
        )

    roots = connected_components(links(candidate_pairs(keyed)))
    roots = connected_components(roots.toDF("a", "b").union(links(remaining_pairs(keyed, texts, roots, threshold))))
    return members.join(roots, members["first"] == roots["node"], "left").select("id", F.coalesce("root", "first").alias("root"))


def _groups(stored: DataFrame, id_col: str, text_col: str, **limits: float) -> tuple[DataFrame, DataFrame]:
    """Rows (id, _row, root) of numbered texts, and for every root its group's ``first`` (unnamed, id, _row)."""
    roots = group_roots(stored.select(F.col("_row").alias("id"), F.col(text_col).alias("text")), **limits)
    named = stored.select(F.col(id_col).alias("id"), "_row").join(roots.withColumnRenamed("id", "_row"), "_row").checkpoint()
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "_row")).alias("first")
    return named, named.groupBy("root").agg(first).checkpoint()


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """One row per document: its id and ``group_id``, the smallest id of its group.

    Documents belong together if a chain of links joins them; a link is an equal text or two sets
    of lower-cased five-word shingles with a Jaccard similarity of at least ``threshold``. Texts of
    fewer than five words have one shingle. Null and empty texts equal nothing and stay alone. Rows
    with repeated or null ids are documents of their own; a group without any id has a null
    ``group_id``. Other columns are ignored.
    """
    stored = numbered_rows(docs.select(id_col, text_col), "near-duplicates")
    named, firsts = _groups(stored, id_col, text_col, threshold=threshold, bands=bands, rows=rows)
    return named.join(firsts, "root").select(F.col("id").alias(id_col), F.col("first.id").alias("group_id"))


def first_of_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One whole row of every group of near-duplicates: that of the smallest id, and of equal ids any one."""
    stored = numbered_rows(docs, "near-duplicates")
    _, firsts = _groups(stored, id_col, text_col)
    return stored.join(firsts.select("first._row"), "_row", "left_semi").select(docs.columns)


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{base_dir}/documents.parquet"))
