"""Personal data in whole texts: exact patterns, and further spans by weak supervision.

E-mail and IP addresses, payment cards and phone numbers with a country code are
found by fixed patterns. Other candidates (long numbers, numbers with separators,
written-out addresses, long keys) are judged by labelers that vote or abstain: the
candidate's pattern, a gazetteer of words that announce such data, and the
candidate's surroundings. Expectation-maximisation estimates how reliable each
labeler is from the votes alone, and the resulting probabilities train the final
classifier, a logistic regression over the shape of a span.

Votes and shapes are counted over all texts; only the table of distinct
combinations, whose number is bounded by their few values, reaches the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
OTHER_KINDS = ("number", "address", "key")
ACCEPT = 0.5

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")

_NUMBER = re.compile(r"[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+")
_WRITTEN = re.compile(r"(?<![\w.])[\w.+-]{1,64} ?[(\[] ?at ?[)\]] ?\w[\w-]{0,63}(?: ?[(\[] ?dot ?[)\]] ?| ?\. ?)\w{2,63}")
_SIGN = re.compile(r"at ?[)\]]")
_KEY = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+")

#: Words that announce personal data when they stand just before it, in the languages of the corpus.
GAZETTEER = frozenset(
    "account api auth bank born call card carte cell clave compte contact credential cuenta email fax iban key konto mail "
    "mobile móvil nummer número numéro passport passwd password phone schlüssel secret ssn tarjeta tel telefon teléfono "
    "téléphone token".split()
)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the exact patterns, by kind and start; positions are code points."""
    out, last = [], 0
    for found in _DOMAIN.finditer(text):
        # The local part is the run of allowed characters before the sign; no character is read twice.
        start = found.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            out.append((0, start, found.end()))
            last = found.end()
    if not _DIGITS.search(text):
        return out
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            out.append((1, found.start(), found.end()))
    for found in _CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            out.append((2, found.start(), found.end()))
    for found in _PHONE.finditer(text):
        if 9 <= sum(map(len, _DIGITS.findall(found[0]))) <= 15:
            out.append((3, found.start(), found.end()))
    return out


def candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, tuple, tuple]]:
    """Other candidates (kind, start, end, votes, shape) by start, longer ones first; they may overlap.

    Those that touch a base span are left out, but for a key that reaches beyond it: the base span
    is then only a part of the secret. A vote is 1 for personal data, 0 against and -1 for no opinion.
    """
    spans = [(4, m) for m in _NUMBER.finditer(text)] if _DIGITS.search(text) else []
    spans += [(5, m) for m in _WRITTEN.finditer(text)] if _SIGN.search(text) else []
    spans += [(6, m) for m in _KEY.finditer(text)] if spans or _DIGITS.search(text) else []
    held = sorted((start, end) for _, start, end in taken)
    at = 0
    for kind, found in sorted(spans, key=lambda s: (s[1].start(), -s[1].end(), s[0])):
        start, end = found.span()
        while at < len(held) and held[at][1] <= start:
            at += 1
        cover = at
        while kind == 6 and cover < len(held) and held[cover][0] <= start and held[cover][1] < end:
            cover += 1
        if cover < len(held) and held[cover][0] < (start + 1 if kind == 6 else end):
            continue
        said, before, after = found[0], text[max(0, start - 24) : start], text[end : end + 2]
        digits = sum(map(len, _DIGITS.findall(said)))
        grouped = digits < len(said)
        announced = bool(GAZETTEER & set(re.findall(r"\w+", before.lower())[-2:]))
        pattern = int(13 <= digits <= 19 or 9 <= digits <= 12 and grouped) if kind == 4 else 1 if kind == 5 or len(said) >= 32 else -1
        opened = before.rstrip(" \"'")[-1:] in (":", "=")
        around = 1 if opened else 0 if re.search(r"[\w$€£#/]$", before) or re.match(r"[\w%€$/]", after) else -1
        yield kind, start, end, (pattern, 1 if announced else -1, around), (kind, min(len(said) // 4, 12), min(digits // 3, 8), int(grouped), int(announced), int(opened))


def count_votes(docs: DataFrame, text_col: str = "text") -> pd.DataFrame:
    """How often each combination of votes and shape occurs in all texts.

    A candidate within a longer one, like the digits of a key, counts as 0: it is judged, but not learnt from.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[tuple, int] = {}
            for text in batch.column(0):
                text, last = text.as_py() or "", 0
                for _, _, end, votes, shape in candidates(text, base_spans(text)):
                    counts[votes, shape] = counts.get((votes, shape), 0) + (end > last)
                    last = max(last, end)
            keys = list(counts)
            arrays = [[k[0] for k in keys], [k[1] for k in keys], [counts[k] for k in keys]]
            kinds = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(a, type=t) for a, t in zip(arrays, kinds, strict=True)], ["votes", "shape", "n"])

    counted = docs.select(text_col).mapInArrow(run, "votes array<bigint>, shape array<bigint>, n bigint")
    return counted.groupBy("votes", "shape").agg(F.sum("n").alias("n")).orderBy("votes", "shape").toPandas()


def estimate(votes: np.ndarray, n: np.ndarray, steps: int = 50) -> tuple[np.ndarray, np.ndarray, float]:
    """Expectation-maximisation over combinations of votes, each seen ``n`` times.

    Returns the probability that a combination marks personal data, each labeler's estimated rate of
    saying yes (of data, of other text), and the share of data among the candidates. Rates start
    from labelers that are better than chance and keep a prior of a few imagined votes for it.
    """
    yes, no = np.full(votes.shape[1], 0.8), np.full(votes.shape[1], 0.2)
    share, belief = 0.5, np.zeros(len(votes))
    said = votes >= 0
    for _ in range(steps):
        odds = np.log(share / (1 - share)) + np.where(said, np.where(votes == 1, np.log(yes / no), np.log((1 - yes) / (1 - no))), 0).sum(axis=1)
        belief = 1 / (1 + np.exp(-odds))
        for rate, part, prior in ((yes, belief, 8.0), (no, 1 - belief, 2.0)):
            mass = (n * part)[:, None] * said
            rate[:] = ((mass * (votes == 1)).sum(axis=0) + prior) / (mass.sum(axis=0) + 10)
        share = ((n * belief).sum() + 1) / (n.sum() + 2)
    return belief, np.stack([yes, no]), float(share)


def shape_features(shapes: np.ndarray) -> np.ndarray:
    """One column for each value of each part of a shape."""
    sizes = (len(BASE_KINDS) + len(OTHER_KINDS), 13, 9, 2, 2, 2)
    return np.concatenate([np.eye(size)[shapes[:, i]] for i, size in enumerate(sizes)], axis=1)


def fit_classifier(counted: pd.DataFrame) -> dict[tuple, float]:
    """Probability of personal data for every shape that occurs in the texts."""
    if not len(counted):
        return {}
    votes, shapes = np.array(counted["votes"].tolist()), np.array(counted["shape"].tolist())
    n = counted["n"].to_numpy(dtype=float)
    belief, _, _ = estimate(votes, n)
    x, weight = shape_features(shapes), n / n.sum()
    fit = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ fit))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(fit))
        fit += np.linalg.solve(curve, x.T @ (weight * (belief - p)) - 1e-3 * fit).clip(-3, 3)
    return dict(zip(map(tuple, shapes.tolist()), (1 / (1 + np.exp(-x @ fit))).tolist(), strict=True))


def spans(text: str, chances: dict[tuple, float], accept: float = ACCEPT) -> list[tuple[int, int, int]]:
    """All spans (kind, start, end) of a text: the base ones and the accepted candidates.

    Every candidate is judged; an accepted one that lies within another accepted one is not listed.
    """
    found, widest, last = base_spans(text), [], 0
    accepted = [(k, s, e) for k, s, e, _, shape in candidates(text, found) if chances.get(shape, 0.0) >= accept]
    for kind, start, end in accepted:
        if end > last:
            widest.append((kind, start, end))
            last = end
    return found + sorted(widest)


def _write(found: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{(BASE_KINDS + OTHER_KINDS)[kind]}:{start}:{end}" for kind, start, end in found)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, base, spans, n_email, n_ip, n_card, n_phone), one per text.

    ``base`` and ``spans`` list kind:start:end by kind and start, the first without the spans that
    the classifier added. Null counts as empty; a text without personal data has empty lists. Other
    columns are ignored.
    """
    chances = docs.sparkSession.sparkContext.broadcast(fit_classifier(count_votes(docs, text_col)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = [spans(text.as_py() or "", chances.value) for text in batch.column(1)]
            base = [[s for s in found if s[0] < len(BASE_KINDS)] for found in every]
            counts = [pa.array([sum(s[0] == kind for s in found) for found in base], type=pa.int64()) for kind in range(4)]
            texts = [pa.array(list(map(_write, found)), type=pa.string()) for found in (base, every)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *texts, *counts], ["id", "base", "spans", *(f"n_{k}" for k in BASE_KINDS)])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, base string, spans string, " + ", ".join(f"n_{k} bigint" for k in BASE_KINDS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows with every span of personal data replaced by its kind in angle brackets; null stays null."""
    chances = docs.sparkSession.sparkContext.broadcast(fit_classifier(count_votes(docs, text_col)))

    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        parts, last = [], 0
        for kind, start, end in sorted(spans(text, chances.value), key=lambda s: (s[1], -s[2], s[0])):
            if end > last:
                parts += [text[last:start], f"<{(BASE_KINDS + OTHER_KINDS)[kind]}>"] if start >= last else []
                last = end
        return "".join(parts) + text[last:] if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = pa.array([clean(text.as_py()) for text in batch.column(at)], type=batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(run, docs.schema)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and digest of the exact patterns, and all spans, for every document."""
    found = find_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select("doc_id", *(f"n_{k}" for k in BASE_KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")
