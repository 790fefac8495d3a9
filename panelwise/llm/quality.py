"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. The field weighs a line's own features, those of the
lines before and after it, and how labels follow each other; forward-backward gives
each line's probability of being bad. Their mean, weighted by the lengths of the
lines, decides about the document. Features are the shares of capitals, digits and
symbols, repeated words and lines, and lengths, each in a few steps; they are
computed on the bytes of whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm import words as w
from panelwise.llm.toxicity import calibrate, held_out, training_sample

TRAINING_ROWS = 3000
KEEP_SCORE = 0.7
STEPS = 8
_KINDS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:'?-\"()",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~",
}
FEATURES = (*_KINDS, "length", "words", "word_length", "doubled", "distinct", "repeated")


@dataclass
class Lines:
    """Non-empty lines of a chunk of texts: their features, lengths in bytes, and each text's lines."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def read_lines(chunk: w.Chunk) -> Lines:
    """Features of every line that has a word."""
    found = w.words(chunk)
    breaks = np.union1d(np.flatnonzero(chunk.data == 10) + 1, chunk.bounds)
    line = np.searchsorted(breaks, found.starts, side="right") - 1
    used, first = np.unique(line, return_index=True)
    starts, ends = breaks[used], np.append(breaks, len(chunk.data))[used + 1]
    lengths = np.maximum(ends - starts, 1)
    columns = []
    for letters in _KINDS.values():
        table = np.zeros(256, dtype=bool)
        table[list(letters)] = True
        running = np.concatenate([[0], np.cumsum(table[chunk.data], dtype=np.int64)])
        columns.append((running[ends] - running[starts]) / lengths)
    counts = np.diff(np.append(first, len(line)))
    owner = np.repeat(np.arange(len(used)), counts)
    same = np.zeros(len(line))
    same[1:] = (found.hashes[1:] == found.hashes[:-1]) & (line[1:] == line[:-1])
    # Distinct words of a line are counted on sorted hashes that carry the line's number in their top half.
    marks = np.sort((owner.astype(np.uint64) << np.uint64(32)) | (found.hashes & np.uint64(0xFFFFFFFF)))
    fresh = np.ones(len(marks), dtype=bool)
    fresh[1:] = marks[1:] != marks[:-1]
    distinct = np.bincount((marks[fresh] >> np.uint64(32)).astype(np.int64), minlength=len(used))
    text = np.searchsorted(chunk.bounds, starts, side="right") - 1
    whole = w.mix(np.add.reduceat(found.hashes, first) if len(first) else found.hashes)
    _, back, copies = np.unique(w.mix(whole + text.astype(np.uint64)), return_inverse=True, return_counts=True)
    letters = np.bincount(owner, weights=found.ends - found.starts, minlength=len(used))
    columns += [np.log1p(lengths), np.log1p(counts), letters / counts, np.bincount(owner, weights=same, minlength=len(used)) / counts]
    columns += [distinct / counts, np.log(copies[back]) if len(used) else np.zeros(0)]
    return Lines(np.stack(columns, axis=1), lengths, np.searchsorted(text, np.arange(len(chunk) + 1)))


@dataclass
class LineField:
    """Weights of the field; features are read in steps between the given cuts."""

    cuts: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros((3, len(FEATURES), STEPS)))
    links: np.ndarray = field(default_factory=lambda: np.array([[0.5, -0.5], [-0.5, 0.5]]))
    scale: tuple[float, float] = (1.0, 0.0)

    def steps(self, lines: Lines) -> np.ndarray:
        return np.stack([np.searchsorted(self.cuts[f], lines.features[:, f]) for f in range(len(FEATURES))], axis=1)

    def marginals(self, steps: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is bad, and the expected number of each pair of labels."""
        own, before, after = (self.weights[k][np.arange(len(FEATURES)), steps].sum(axis=1) for k in range(3))
        counts = np.diff(offsets)
        first, last = offsets[:-1][counts > 0], offsets[1:][counts > 0] - 1
        push = own.copy()
        push[1:] += before[:-1]
        push[first] -= np.where(first > 0, before[first - 1], 0)
        push[:-1] += after[1:]
        push[last] -= np.where(last + 1 < len(own), after[np.minimum(last + 1, len(own) - 1)], 0)
        order = np.argsort(-counts[counts > 0], kind="stable")
        first, last, size = first[order], last[order], counts[counts > 0][order]
        (a, b), (c, d) = self.links
        forward, backward = push.copy(), np.zeros(len(push))
        for t in range(1, int(size.max(initial=0))):
            live = int(np.searchsorted(-size, -t))
            here = first[:live] + t
            odds = forward[here - 1]
            forward[here] += np.logaddexp(b, odds + d) - np.logaddexp(a, odds + c)
            here = last[:live] - t
            odds = backward[here + 1] + push[here + 1]
            backward[here] = np.logaddexp(c, odds + d) - np.logaddexp(a, odds + b)
        inner = np.ones(len(push), dtype=bool)
        inner[last] = False
        at = np.flatnonzero(inner)
        left, right = forward[at], backward[at + 1] + push[at + 1]
        pairs = np.stack([a + 0 * left, b + right, c + left, d + left + right])
        pairs = np.exp(pairs - pairs.max(axis=0))
        return 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50))), (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2)

    def badness(self, lines: Lines) -> np.ndarray:
        """Length-weighted log odds of each text's lines being bad; 0 for a text without lines."""
        bad, _ = self.marginals(self.steps(lines), lines.offsets)
        mass, total = (np.concatenate([[0.0], np.cumsum(x)]) for x in (lines.lengths * bad, lines.lengths))
        share = (np.diff(mass[lines.offsets]) + 0.5) / (np.diff(total[lines.offsets]) + 1.0)
        return np.log(share / (1 - share))


def _gather(texts: pd.Series) -> Lines:
    parts = [read_lines(c) for c in w.chunks(pa.array(texts, type=pa.large_string()), lower=False)]
    offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.offsets) for p in parts]))])
    return Lines(np.concatenate([p.features for p in parts]), np.concatenate([p.lengths for p in parts]), offsets)


def train(texts: pd.Series, good: pd.Series, share: float, rounds: int = 3, steps: int = 60) -> LineField:
    """Fit on labelled whole texts; ``share`` is that of good texts among all.

    Lines first inherit the label of their text. Later rounds keep as bad only those lines of bad
    texts that the field finds suspicious, and the worst line of each. Without both labels every
    text gets the share of good ones.
    """
    truth = good.to_numpy(dtype=np.int64)
    back = np.arange(len(truth)) % 5 == 4
    if len(set(truth[back])) < 2 or len(set(truth[~back])) < 2:
        return LineField(np.zeros((len(FEATURES), STEPS - 1)), scale=(0.0, float(np.log(share / (1 - share)))))
    lines = _gather(texts[~back])
    spread = np.linspace(0, 1, STEPS + 1)[1:-1]
    chain = LineField(np.stack([np.quantile(np.unique(lines.features[:, f].round(6)), spread) for f in range(len(FEATURES))]))
    codes, counts = chain.steps(lines), np.diff(lines.offsets)
    owner = np.repeat(np.arange(len(counts)), counts)
    bad_text = 1 - truth[~back][owner]
    label = bad_text.astype(float)
    weight = 1.0 / len(owner)
    inner = owner[1:] == owner[:-1]
    slots = codes + np.arange(len(FEATURES)) * STEPS
    for number in range(rounds):
        moment, size = [np.zeros_like(chain.weights), np.zeros((2, 2))], [np.zeros_like(chain.weights), np.zeros((2, 2))]
        seen = np.array([[((label[:-1] == i) & (label[1:] == j) & inner).sum() for j in (0, 1)] for i in (0, 1)])
        for step in range(1, steps + 1):
            bad, pairs = chain.marginals(codes, lines.offsets)
            error = label - bad
            pulls = error, np.append(np.where(inner, error[1:], 0), 0), np.insert(np.where(inner, error[:-1], 0), 0, 0)
            slope = np.stack([np.bincount(slots.reshape(-1), np.repeat(e, len(FEATURES)), len(FEATURES) * STEPS) for e in pulls])
            slopes = slope.reshape(chain.weights.shape) * weight - 1e-4 * chain.weights, (seen - pairs) * weight - 1e-4 * chain.links
            for k, now in enumerate((chain.weights, chain.links)):
                moment[k] = 0.9 * moment[k] + 0.1 * slopes[k]
                size[k] = 0.99 * size[k] + 0.01 * slopes[k] ** 2
                now += 0.1 * (moment[k] / (1 - 0.9**step)) / (np.sqrt(size[k] / (1 - 0.99**step)) + 1e-8)
        if number + 1 < rounds:
            bad, _ = chain.marginals(codes, lines.offsets)
            worst = np.zeros(len(counts))
            np.maximum.at(worst, owner, bad)
            label = bad_text * ((bad > 0.3) | (bad == worst[owner])).astype(float)
    chain.scale = calibrate(-chain.badness(_gather(texts[back])), truth[back], share)
    return chain


def score_quality(docs: DataFrame, chain: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, score): how likely each whole text is good, from 0 to 1.

    Null texts and texts without words are judged as if half of them were bad. Repeated ids are
    scored row by row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slope, offset = shared.value.scale
        for batch in batches:
            for chunk in w.chunks(batch.column(1), lower=False):
                odds = offset - slope * shared.value.badness(read_lines(chunk))
                score = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, len(chunk)), pa.array(score)], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score and whether it is good enough (predicted)."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    sample, share = training_sample(docs, spark.read.parquet(f"{base_dir}/labels.parquet"), "quality", TRAINING_ROWS)
    scored = score_quality(docs, train(sample["text"], sample["label"], share))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
