"""Quality rules for whole documents: plain counts, and the share of lines that are content.

A linear-chain conditional random field labels the lines of a document as content or boilerplate. Its
most likely labelling, found by the Viterbi algorithm, decides: a document stays if enough of it is
content. Documents that are too short or repeat themselves too much go without being asked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm import words as w
from panelwise.llm.quality import FEATURES, Lines, read_lines
from panelwise.llm.toxicity import training_sample

LEAST_WORDS = 50
MOST_REPEATED = 50
LEAST_CONTENT = 0.5
TRAINING_ROWS = 2000
SYMBOLS = b"#*$%&|<>"
STEPS = 8
CHAIN = 50
#: So many lines of one document follow each other in the chains that the field learns from.
PIECE = 10
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_CODES = w.mix(np.arange(1, 257, dtype=np.uint64), 41)


def _totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def _copies(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash how often its text has it, and whether it is the first such one."""
    _, first, back, counts = np.unique(w.mix(hashes + text.astype(np.uint64)), return_index=True, return_inverse=True, return_counts=True)
    fresh = np.zeros(len(hashes), dtype=bool)
    fresh[first] = True
    return counts[back] if len(hashes) else counts, fresh


def count_rules(chunk: w.Chunk) -> dict[str, np.ndarray]:
    """The counts of every text of a chunk.

    Words lie between ASCII white space. ``word_chars`` are their code points, ``n_symbols`` the marks
    ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier one, and
    ``n_repeat_words`` the words in runs of three that the text has twice or more.
    """
    found, bounds = w.words(chunk), chunk.bounds
    texts = np.arange(len(chunk))
    marked = np.zeros(256, dtype=bool)
    marked[list(SYMBOLS)] = True
    in_words = np.zeros(len(chunk.data) + 1, dtype=np.int64)
    np.add.at(in_words, found.starts, 1)
    np.add.at(in_words, found.ends, -1)
    letters = (np.cumsum(in_words)[:-1] > 0) & ((chunk.data & 0xC0) != 0x80)

    breaks = np.unique(np.concatenate([np.flatnonzero(chunk.data == 10) + 1, bounds]))
    used = np.unique(np.searchsorted(breaks, found.starts, side="right") - 1)
    starts, ends = breaks[used], np.append(breaks, len(chunk.data))[used + 1]
    ends = ends - (chunk.data[ends - 1] == 10) if len(used) else ends
    text = np.searchsorted(bounds, starts, side="right") - 1
    _, fresh = _copies(w.span_hash(chunk.running_hash(_CODES[chunk.data]), starts, ends), text)

    runs, run_bounds = w.shingles(found, 3)
    owner = np.repeat(texts, np.diff(run_bounds))
    times, _ = _copies(runs, owner)
    place = (np.arange(len(runs)) - run_bounds[:-1][owner] + found.offsets[:-1][owner])[times > 1]
    covered = np.zeros(len(found.hashes), dtype=bool)
    for step in range(3):
        covered[place + step] = True
    lines = np.searchsorted(text, np.arange(len(chunk) + 1))
    counts = (np.diff(found.offsets), _totals(letters, bounds), _totals(marked[chunk.data], bounds), _totals(~fresh, lines), _totals(covered, found.offsets))
    return dict(zip(COUNTS, counts, strict=True))


@dataclass
class ContentField:
    """Weights of the field: for each label and each step of each feature, and for each pair of neighbouring labels."""

    cuts: np.ndarray
    weights: np.ndarray
    links: np.ndarray

    def scores(self, lines: Lines) -> np.ndarray:
        """How much each line by itself speaks for content (column 0) and for boilerplate (column 1)."""
        return self.weights[:, feature_slots(lines, self.cuts)].sum(axis=2).T

    def boilerplate(self, lines: Lines) -> np.ndarray:
        """The most likely labelling of all texts: whether each line is boilerplate. Advances all texts line by line."""
        own = self.scores(lines)
        counts = np.diff(lines.offsets)
        order = np.argsort(-counts, kind="stable")
        first, size = lines.offsets[:-1][order], counts[order]
        best, came = own.copy(), np.zeros(own.shape, dtype=np.int8)
        for t in range(1, int(size.max(initial=0))):
            here = first[: int(np.searchsorted(-size, -t))] + t
            ways = best[here - 1][:, :, None] + self.links
            came[here] = ways.argmax(axis=1)
            best[here] += ways.max(axis=1)
        label = np.zeros(len(own), dtype=np.int8)
        last = first + size - 1
        label[last[size > 0]] = best[last[size > 0]].argmax(axis=1)
        for t in range(1, int(size.max(initial=0))):
            here = last[: int(np.searchsorted(-size, -t))] - t
            label[here] = came[here + 1, label[here + 1]]
        return label == 1

    def content_share(self, lines: Lines) -> np.ndarray:
        """The share of each text's bytes that lies in lines of content; 0 for a text without words."""
        held, total = (_totals(x, lines.offsets) for x in (lines.lengths * ~self.boilerplate(lines), lines.lengths))
        return held / np.maximum(total, 1)


def feature_slots(lines: Lines, cuts: np.ndarray) -> np.ndarray:
    """The numbers of the weights that apply to each line: one for each feature, by the step its value falls in."""
    steps = [np.searchsorted(cuts[f], lines.features[:, f]) + f * STEPS for f in range(len(FEATURES))]
    return np.stack(steps, axis=1)


def _marginals(own: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For chains of equal length (chain, line, label): each label's probability, and the expected pairs of labels."""
    forward, backward = own.copy(), np.zeros_like(own)
    for t in range(1, own.shape[1]):
        forward[:, t] += np.logaddexp(forward[:, t - 1, :1] + links[0], forward[:, t - 1, 1:] + links[1])
    for t in range(own.shape[1] - 2, -1, -1):
        ahead = backward[:, t + 1] + own[:, t + 1]
        backward[:, t] = np.logaddexp(links[:, 0] + ahead[:, :1], links[:, 1] + ahead[:, 1:])
    whole = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])[:, None, None]
    pairs = forward[:, :-1, :, None] + links + (backward + own)[:, 1:, None, :] - whole[..., None]
    return np.exp(forward + backward - whole), np.exp(pairs).sum(axis=(0, 1))


def train(texts: pd.Series, good: pd.Series, steps: int = 150, seed: int = 3) -> ContentField:
    """Fit on whole texts labelled good (1) or not (0) by climbing the likelihood of their lines' labels.

    All lines take their text's label. Since these never change within a text, the chains to learn from
    are put together from pieces of several texts, as pages mix menus and articles. Without both labels
    every line is content.
    """
    parts = [read_lines(chunk) for chunk in w.chunks(pa.array(texts, type=pa.large_string()), lower=False)]
    features = np.concatenate([p.features for p in parts]) if parts else np.zeros((0, len(FEATURES)))
    counts = np.concatenate([np.diff(p.offsets) for p in parts]) if parts else np.zeros(0, dtype=np.int64)
    label = np.repeat(1 - good.to_numpy(dtype=np.int64), counts)
    chain = ContentField(np.zeros((len(FEATURES), STEPS - 1)), np.zeros((2, len(FEATURES) * STEPS)), np.zeros((2, 2)))
    if len(set(label)) < 2 or len(label) < CHAIN:
        return chain
    spread = np.linspace(0, 1, STEPS + 1)[1:-1]
    chain.cuts = np.stack([np.quantile(np.unique(column.round(6)), spread) for column in features.T])
    # Pieces of texts in random order; both labels get about as many lines.
    rng = np.random.default_rng(seed)
    pieces = np.arange(len(label) // PIECE) * PIECE
    bad = label[pieces] == 1
    few = max(1, min(bad.sum(), (~bad).sum()))
    pieces = rng.permutation(np.concatenate([rng.permutation(pieces[side])[: 3 * few] for side in (bad, ~bad)]))
    pieces = np.resize(pieces, -(-len(pieces) // (CHAIN // PIECE)) * (CHAIN // PIECE))
    lines = (pieces[:, None] + np.arange(PIECE)).reshape(-1, CHAIN)
    slots = feature_slots(Lines(features, np.zeros(0), np.zeros(0)), chain.cuts)[lines]
    truth = np.eye(2)[label[lines]]
    seen = np.einsum("cti,ctj->ij", truth[:, :-1], truth[:, 1:])
    moment, size = [0.0, 0.0], [0.0, 0.0]
    for step in range(1, steps + 1):
        likely, pairs = _marginals(np.moveaxis(chain.weights[:, slots].sum(axis=3), 0, 2), chain.links)
        error = truth - likely
        pull = np.stack([np.bincount(slots.reshape(-1), np.repeat(error[..., k].reshape(-1), len(FEATURES)), len(FEATURES) * STEPS) for k in (0, 1)])
        slopes = pull / lines.size - 1e-4 * chain.weights, (seen - pairs) / lines.size - 1e-4 * chain.links
        for k, now in enumerate((chain.weights, chain.links)):
            moment[k] = 0.9 * moment[k] + 0.1 * slopes[k]
            size[k] = 0.99 * size[k] + 0.01 * slopes[k] ** 2
            now += 0.1 * (moment[k] / (1 - 0.9**step)) / (np.sqrt(size[k] / (1 - 0.99**step)) + 1e-8)
    return chain


def apply_rules(
    docs: DataFrame,
    field: ContentField,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_words: int = LEAST_WORDS,
    most_repeated: int = MOST_REPEATED,
    least_content: float = LEAST_CONTENT,
) -> DataFrame:
    """One row per document: its id, the counts, ``content_share``, ``base_failed`` and ``kept``.

    A document fails the base rules if it has fewer than ``least_words`` words or if more than
    ``most_repeated`` in a hundred of them are repeated; it is kept if it passes and at least
    ``least_content`` of it is content. Null and empty texts have zero counts and fail. Repeated ids are
    judged row by row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in w.chunks(batch.column(1), lower=False):
                counts = count_rules(chunk)
                share = shared.value.content_share(read_lines(chunk))
                ids = batch.column(0).slice(chunk.first, len(chunk))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, counts.values()), pa.array(share)], ["id", *COUNTS, "content_share"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    columns = ", ".join(f"{name} bigint" for name in COUNTS)
    judged = texts.mapInArrow(run, f"id {kind}, {columns}, content_share double")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * most_repeated)
    judged = judged.withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= least_content)).withColumnRenamed("id", id_col)


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The counts of every document and whether it is kept."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    sample, _ = training_sample(docs, spark.read.parquet(f"{base_dir}/labels.parquet"), "quality", TRAINING_ROWS)
    return apply_rules(docs, train(sample["text"], sample["label"])).select("doc_id", *COUNTS, "base_failed", "kept", "content_share")
