"""Benchmark passages in training texts, found by spaced seeds and verified with substitutions.

A seed is a mask over eight neighbouring words: some count, the others are
ignored, so a hit survives replaced words. The hashes of all masked windows of the
benchmark meet those of the training texts; around each hit the two texts are laid
side by side and compared word by word. A document is contaminated if thirteen
words in a row of an item (or the whole of a shorter one) reappear in it with at
most a fifth of them replaced. Items of fewer than thirteen words have masks over
their whole length.

The benchmark is read in blocks of bounded size and each block is shipped to the
tasks, so the training texts are never shuffled and no passage, however common,
gathers its documents in one task.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm import words as w

MASKS = ("##.##.##", "###.#.##", "#.####.#", "###..###")
WINDOW = 13
EQUAL_SHARE = 0.8
BLOCK_CHARACTERS = 8_000_000
_FILTER_BITS = 22


def whole_masks(size: int) -> list[str]:
    """Masks over a whole short item: each ignores as many fifths of it as words may be replaced."""
    fifths = [place * 5 // size for place in range(size)]
    replaced = int((1 - EQUAL_SHARE) * size + 1e-9)
    return ["".join("." if f in gone else "#" for f in fifths) for gone in itertools.combinations(range(5), replaced)]


def masked_hash(hashes: np.ndarray, at: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the words that the mask keeps, at each of the given positions."""
    total = np.full(len(at), int("1" + mask.replace("#", "1").replace(".", "0"), 2), dtype=np.uint64)
    for place, mark in enumerate(mask):
        if mark == "#":
            total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[at + place]
    return w.mix(total)


def seed_hashes(hashes: np.ndarray, offsets: np.ndarray, masks: tuple[str, ...] = MASKS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask the word positions where it fits into one text, and the hash of the words it keeps."""
    end = np.repeat(offsets[1:], np.diff(offsets))
    for span, alike in itertools.groupby(masks, len):
        at = np.flatnonzero(np.arange(len(hashes)) + span <= end)
        for mask in alike:
            yield at, masked_hash(hashes, at, mask)


@dataclass
class SeedIndex:
    """Masked windows of some benchmark items, sorted by hash."""

    items: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray
    places: np.ndarray
    known: np.ndarray
    masks: tuple[str, ...]

    @classmethod
    def of(cls, items: list, texts: list[str]) -> SeedIndex:
        parts = [w.words(c, punctuation=True) for c in w.chunks(pa.array(texts, type=pa.large_string()))]
        hashes = np.concatenate([p.hashes for p in parts])
        offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.offsets) for p in parts]))])
        sizes = np.diff(offsets)
        short = [m for size in np.unique(sizes[(sizes > 0) & (sizes < WINDOW)]).tolist() for m in whole_masks(size)]
        found = list(seed_hashes(hashes, offsets))
        for mask in short:
            at = offsets[:-1][sizes == len(mask)]
            found.append((at, masked_hash(hashes, at, mask)))
        keys, places = np.concatenate([k for _, k in found]), np.concatenate([p for p, _ in found])
        order = np.argsort(keys, kind="stable")
        known = np.zeros(1 << _FILTER_BITS, dtype=bool)
        known[keys >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(np.array(items), hashes, offsets, keys[order], places[order], known, (*MASKS, *short))

    def overlaps(self, found: w.Words) -> tuple[np.ndarray, ...]:
        """Verified overlaps: text, item number, first word in the text, length in words, equal words."""
        starts = []
        for at, keys in seed_hashes(found.hashes, found.offsets, self.masks):
            maybe = self.known[keys >> np.uint64(64 - _FILTER_BITS)]
            at, keys = at[maybe], keys[maybe]
            low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
            many = high - low
            hit = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - low, many)
            place = self.places[hit]
            item = np.searchsorted(self.offsets, place, side="right") - 1
            starts.append(np.stack([np.repeat(at, many) - (place - self.offsets[item]), item, np.repeat(at, many)]))
        start, item, at = np.concatenate(starts, axis=1)
        text = np.searchsorted(found.offsets, at, side="right") - 1
        laid = np.unique(np.stack([text, item, start]), axis=1)
        text, item, start = laid
        out = [np.zeros((5, 0), dtype=np.int64)]
        size = np.diff(self.offsets)[item]
        block = np.cumsum(size) // (1 << 20)
        for b in np.unique(block):
            mine = block == b
            out.append(self._compare(found, text[mine], item[mine], start[mine]))
        return tuple(np.concatenate(out, axis=1))

    def _compare(self, found: w.Words, text: np.ndarray, item: np.ndarray, start: np.ndarray) -> np.ndarray:
        size = np.diff(self.offsets)[item]
        ends = np.cumsum(size)
        inner = np.arange(ends[-1]) - np.repeat(ends - size, size)
        place = np.repeat(start, size) + inner
        inside = (place >= np.repeat(found.offsets[text], size)) & (place < np.repeat(found.offsets[text + 1], size))
        equal = inside & (found.hashes[np.where(inside, place, 0)] == self.hashes[np.repeat(self.offsets[item], size) + inner])
        running = np.concatenate([[0], np.cumsum(equal)])
        window = np.minimum(size, WINDOW)
        wide = np.repeat(window, size)
        fits = inner + wide <= np.repeat(size, size)
        first = np.flatnonzero(fits)
        good = running[first + wide[first]] - running[first] >= EQUAL_SHARE * wide[first] - 1e-9
        first = first[good]
        owner = np.searchsorted(ends, first, side="right")
        hit, begin = np.unique(owner, return_index=True)
        last = first[np.append(begin[1:], len(first)) - 1] + window[hit] if len(hit) else first
        # Replaced words at either edge do not belong to the passage.
        same = np.flatnonzero(equal)
        begin = same[np.searchsorted(same, first[begin])] if len(hit) else first
        last = same[np.searchsorted(same, last) - 1] + 1 if len(hit) else last
        return np.stack([text[hit], item[hit], place[begin] - found.offsets[text[hit]], last - begin, running[last] - running[begin]])


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, limit: int) -> Iterator[SeedIndex]:
    """Indexes over consecutive items of about ``limit`` characters; an item is never divided."""
    items, texts, size = [], [], 0
    for row in benchmark.select(id_col, text_col).filter(F.length(text_col) > 0).toLocalIterator():
        items.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= limit:
            yield SeedIndex.of(items, texts)
            items, texts, size = [], [], 0
    if items:
        yield SeedIndex.of(items, texts)


def contaminated_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Rows (id, item, first_word, words, equal_words): where a document repeats a benchmark item.

    Words are lower-cased and ASCII punctuation is ignored. Null and empty texts
    match nothing. Repeated rows are reported each; other
    columns are ignored. Documents without a match have no row.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType
    schema = f"id {kinds[0]}, item {kinds[1].simpleString()}, first_word bigint, words bigint, equal_words bigint"

    def search(index: SeedIndex) -> DataFrame:
        shared = spark.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in w.chunks(batch.column(1)):
                    text, item, first, size, equal = shared.value.overlaps(w.words(chunk, punctuation=True))
                    names = pa.array(shared.value.items[item].tolist(), type=pa.int64() if kinds[1].typeName() == "long" else None)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(text + chunk.first)), names, *map(pa.array, (first, size, equal))],
                        ["id", "item", "first_word", "words", "equal_words"],
                    )

        return texts.mapInArrow(run, schema)

    found = None
    for index in benchmark_blocks(benchmark, item_col, item_text_col, block_characters):
        found = search(index) if found is None else found.union(search(index))
    found = spark.createDataFrame([], schema) if found is None else found
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item and the place."""
    return contaminated_passages(
        spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet")
    )
