"""Toxicity scores from averaged subword embeddings and a linear softmax.

A text is cut into passages of four words. A passage is the bag of its
character n-grams; their embeddings are averaged and a softmax layer tells toxic
from clean. Embeddings and layer are trained together in numpy. A misspelt or
unseen word shares most of its n-grams with the known one and so its vectors. A
text's score is that of its worst passage, so a few insults weigh the same in a
short remark and in a long article. A passage of few n-grams is averaged as if
empty ones filled it up, so that one odd word at a text's end does not decide.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm import words as w

GRAMS = (3, 4, 5)
BUCKETS = 1 << 17
DIMENSIONS = 8
PASSAGE_WORDS = 4
LEAST_GRAMS = 40
PATIENCE = 2e-2
TRAINING_ROWS = 3000
REJECT_SCORE = 0.3
#: Texts are cut into n-grams in chunks of about so many bytes; each byte takes some hundred bytes meanwhile.
CHUNK_BYTES = 1 << 17


@dataclass
class SubwordModel:
    """Embeddings of hashed n-grams and the softmax layer over their average."""

    embeddings: np.ndarray
    layer: np.ndarray
    bias: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)

    def margins(self) -> np.ndarray:
        """Each n-gram's share in the difference between the toxic and the clean logit."""
        return (self.embeddings @ (self.layer[:, 1] - self.layer[:, 0])).astype(np.float32)


def subwords(chunk: w.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash buckets of all n-grams, the bounds of each passage's n-grams, and each text's passages.

    N-grams are bytes of lower-cased text; they may take in one separator on either side of a word,
    but never span two words.
    """
    found = w.words(chunk, punctuation=True)
    counts = np.diff(found.offsets)
    nth = np.arange(len(found.hashes)) - np.repeat(found.offsets[:-1], counts)
    opens = nth % PASSAGE_WORDS == 0
    passages = np.concatenate([[0], np.cumsum(opens)])[found.offsets]
    # Words written one after another with a separator between them: the bytes that n-grams are cut from.
    lengths = found.ends - found.starts
    begins = np.concatenate([[0], np.cumsum(lengths + 1)]) + 1
    source = np.arange(begins[-1] - 1) - np.repeat(begins[:-1] - 1, lengths + 1) + np.repeat(found.starts - 1, lengths + 1)
    plain = chunk.data[np.maximum(source, 0)]
    plain[begins[:-1] - 1] = 32
    plain = np.append(plain, np.uint8(32))
    running = chunk.running_hash(_CODES[plain])
    last = np.repeat(begins[1:] - 1, lengths + 1)
    at = np.arange(len(last))
    ids = np.zeros((len(at), len(GRAMS)), dtype=np.uint32)
    real = np.zeros(ids.shape, dtype=bool)
    for g, n in enumerate(GRAMS):
        real[:, g] = at + n <= last + 1
        ends = np.minimum(at + n, len(plain))
        hashed = w.span_hash(running, at, ends) * np.uint64(0xE7037ED1A0B428DB)
        ids[:, g] = hashed >> np.uint64(64 - BUCKETS.bit_length() + 1)
    sizes = np.concatenate([[0], np.cumsum(real.sum(axis=1))])
    bounds = np.append(sizes[begins[:-1][opens] - 1], sizes[-1])
    return ids[real], bounds, passages


_CODES = w.mix(np.arange(1, 257, dtype=np.uint64), 23)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    running = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return running[bounds[1:]] - running[bounds[:-1]]


def _logits(model: SubwordModel, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Log odds of each passage, twenty thousand passages at a time."""
    margins, out = model.margins(), []
    for low in range(0, len(bounds) - 1, 20_000):
        part = bounds[low : low + 20_001]
        out.append(_sums(margins[ids[part[0] : part[-1]]], part - part[0]) / np.maximum(np.diff(part), LEAST_GRAMS))
    return np.concatenate([*out, np.zeros(0)]) + model.bias[1] - model.bias[0]


def worst_logits(texts: pa.Array, model: SubwordModel) -> np.ndarray:
    """The highest logit among each text's passages; a text without words gets that of an empty passage."""
    bias, out = model.bias[1] - model.bias[0], []
    for chunk in w.chunks(texts, CHUNK_BYTES):
        ids, bounds, passages = subwords(chunk)
        logit = _logits(model, ids, bounds)
        worst = np.full(len(chunk), bias)
        full = np.flatnonzero(np.diff(passages))
        if len(full):
            worst[full] = np.maximum.reduceat(logit, passages[full])
        out.append(worst)
    return np.concatenate(out) if out else np.zeros(0)


def usual_logits(texts: pa.Array, model: SubwordModel, least: float) -> np.ndarray:
    """The median logit of each text's passages above ``least``; the highest one where none is.

    Scores calibrated on it catch texts with a single insult as well as those with many.
    """
    out = []
    for chunk in w.chunks(texts, CHUNK_BYTES):
        ids, bounds, passages = subwords(chunk)
        logit = _logits(model, ids, bounds)
        for low, high in zip(passages[:-1], passages[1:], strict=True):
            mine = logit[low:high]
            raised = mine[mine > least]
            out.append(np.median(raised) if len(raised) else mine.max(initial=-10.0))
    return np.array(out)


def calibrate(logits: np.ndarray, truth: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and offset that turn logits into the log odds of label 1, given its share among all texts."""
    weight = np.where(truth == 1, share / max(truth.mean(), 1e-9), (1 - share) / max(1 - truth.mean(), 1e-9))
    spread = logits.std() + 1e-9
    x = np.stack([(logits - logits.mean()) / spread, np.ones(len(logits))])
    fit = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(fit @ x, -30, 30)))
        slope = x @ (weight * (truth - p)) - 0.01 * fit
        fit = fit + np.linalg.solve((x * (weight * p * (1 - p))) @ x.T + 0.01 * np.eye(2), slope).clip(-2, 2)
    return float(fit[0] / spread), float(fit[1] - fit[0] * logits.mean() / spread)


def train(texts: pd.Series, toxic: pd.Series, share: float | None = None, epochs: int = 3, rounds: int = 3, seed: int = 5) -> SubwordModel:
    """Fit on labelled whole texts; ``share`` is that of toxic texts overall, by default as among these.

    Passages first inherit the label of their text. Later rounds keep as toxic only the passages
    that the model finds suspicious, and the worst one of each toxic text; of the clean ones they take
    those that the model finds most suspicious and as many others at random. A fifth of the texts is
    kept back to calibrate the scores. Without both labels every text gets the share of toxic ones.
    """
    rng = np.random.default_rng(seed)
    model = SubwordModel(rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)), rng.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2))
    every = toxic.to_numpy(dtype=np.int64)
    share = (every.sum() + 1e-3) / (len(every) + 2e-3) if share is None else share
    back = np.arange(len(every)) % 5 == 4
    if len(set(every[back])) < 2 or len(set(every[~back])) < 2:
        model.scale = (0.0, float(np.log(share / (1 - share))))
        return model
    kept_back, texts, truth = texts[back], texts[~back], every[~back]
    parts, offset, owners = [], 0, []
    for chunk in w.chunks(pa.array(texts, type=pa.large_string()), CHUNK_BYTES):
        ids, bounds, passages = subwords(chunk)
        parts.append((ids, np.diff(bounds)))
        owners.append(np.repeat(np.arange(len(chunk)) + offset, np.diff(passages)))
        offset += len(chunk)
    owner = np.concatenate(owners)
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([sizes for _, sizes in parts]))])
    ids, end = np.empty(bounds[-1], dtype=np.uint32), bounds[-1]
    while parts:  # each part is freed once it is copied, so the n-grams are held only once
        part = parts.pop()[0]
        ids[end - len(part) : end] = part
        end -= len(part)
    size = np.maximum(np.diff(bounds), LEAST_GRAMS)
    label = truth[owner]
    slopes = np.full(BUCKETS, PATIENCE)
    chosen = np.flatnonzero((label == 1) | (rng.random(len(label)) < 0.2))
    for number in range(rounds):
        for _ in range(epochs):
            for picked in np.array_split(rng.permutation(chosen), max(1, len(chosen) // 2048, min(60, len(chosen) // 64))):
                lengths = np.diff(bounds)[picked]
                ends = np.cumsum(lengths)
                take = np.arange(ends[-1]) - np.repeat(ends - lengths - bounds[picked], lengths)
                held = ids[take]
                delta = model.layer[:, 1] - model.layer[:, 0]
                logit = _sums((model.embeddings @ delta)[held], np.append(0, ends)) / size[picked] + model.bias[1]
                error = (1 / (1 + np.exp(-logit)) - label[picked]) * np.where(label[picked] == 1, 2.0, 1.0)
                pull = np.bincount(held, weights=np.repeat(error / size[picked], lengths), minlength=BUCKETS)
                slopes += pull * pull
                averaged = pull @ model.embeddings
                # Each n-gram has a step of its own, so rare insults learn as fast as common words.
                model.embeddings -= 0.5 * (pull / np.sqrt(slopes))[:, None] * delta / (np.linalg.norm(delta) + 1e-9)
                model.layer[:, 1] -= 0.02 * averaged
                model.layer[:, 0] += 0.02 * averaged
                model.bias[1] -= 0.05 * error.mean()
        if number + 1 < rounds:
            logit = _logits(model, ids, bounds)
            worst = np.full(len(truth), -np.inf)
            np.maximum.at(worst, owner, logit)
            label = truth[owner] * ((logit > 0) | (logit == worst[owner]))
            hard = logit > np.quantile(logit[label == 0], 0.95)
            chosen = np.flatnonzero((label == 1) | hard | (rng.random(len(label)) < 0.05))
    kept_back = pa.array(kept_back, type=pa.large_string())
    worst = worst_logits(kept_back, model)
    typical = usual_logits(kept_back, model, np.quantile(worst[every[back] == 0], 0.99))
    model.scale = calibrate(np.where(every[back] == 1, typical, worst), every[back], share)
    return model


def _scores(texts: pa.Array, model: SubwordModel) -> np.ndarray:
    slope, offset = model.scale
    return 1 / (1 + np.exp(-np.clip(slope * worst_logits(texts, model) + offset, -50, 50)))


def score_toxicity(docs: DataFrame, model: SubwordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, score): how likely each whole text is toxic, from 0 to 1.

    Null, empty and wordless texts get the model's score of an empty passage. Repeated ids are
    scored row by row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(batch.column(1), shared.value))], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, model: SubwordModel, limit: float = REJECT_SCORE, text_col: str = "text") -> DataFrame:
    """The rows whose text scores below ``limit``; each is judged by itself, whatever its id."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(batch.schema.get_field_index(text_col)), shared.value) < limit))

    return docs.mapInArrow(run, docs.schema)


def held_out(id_col: str | Column = "doc_id") -> Column:
    """The quarter of the documents whose labels are never learnt from."""
    return F.crc32(F.col(id_col).cast("string") if isinstance(id_col, str) else id_col) % 4 == 2


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[DataFrame, float]:
    """At most ``rows`` labelled whole texts (text, label, order), half of them of each label if there are enough.

    Also the share of label 1 among all labelled rows. Rows are picked by a hash of their id, never
    from the held-out quarter; ``order`` puts them in the same order every time.
    """
    known = labels.filter(F.col(label).isin(0, 1) & ~held_out()).select("doc_id", F.col(label).alias("label"))
    order = F.xxhash64("doc_id")
    picked = known.filter("label = 1").orderBy(order).limit(rows // 2).union(known.filter("label = 0").orderBy(order).limit(rows // 2))
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    share = known.agg(F.avg("label")).first()[0]
    sample = texts.select(F.coalesce("text", F.lit("")).alias("text"), "label", order.alias("order"))
    return sample, min(max(share or 0.0, 1e-3), 1 - 1e-3)


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[pd.DataFrame, float]:
    """`labelled_sample` in the driver's memory, in order."""
    sample, share = labelled_sample(docs, labels, label, rows)
    return sample.toPandas().sort_values("order"), share


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> SubwordModel:
    """Model learnt from a bounded sample of the labelled documents.

    One task trains it, so the driver receives the model only, neither texts nor n-grams. Without
    labelled documents every text gets the same score.
    """
    sample, share = labelled_sample(docs, labels, "toxic", rows)

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(frames)
        if held:
            texts = pd.concat(held).sort_values("order")
            yield pd.DataFrame({"model": [pickle.dumps(train(texts["text"], texts["label"], share))]})

    fitted = sample.repartition(1).mapInPandas(fit, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else train(pd.Series([], dtype=str), pd.Series([], dtype=int), share)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and whether it is rejected (predicted)."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT_SCORE).cast("int").alias("predicted"))
