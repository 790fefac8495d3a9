"""Resampling towards a target against a plain version, on made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from panelwise.llm import importance

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
BUCKETS = 500


def runs_of(text: str | None) -> list[int]:
    words = WORD.findall((text or "").encode().lower().decode())
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % BUCKETS for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_scores(docs: list[tuple], target: list[str | None]) -> list[tuple]:
    """Rows (id, runs, weight, score, words) of the documents."""
    source, wanted = (Counter(b for text in texts for b in runs_of(text)) for texts in ([t for _, t in docs], target))
    all_s, all_t = sum(source.values()) + BUCKETS, sum(wanted.values()) + BUCKETS
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * all_s / ((source[b] + 1) * all_t))) for b in range(BUCKETS)]
    rows = []
    for name, text in docs:
        mark = int(hashlib.sha256(f"42:{'' if name is None else name}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in runs_of(text))
        noise = math.floor(-1000 * math.log(-math.log((mark + 0.5) / 2**32)))
        rows.append((name, len(runs_of(text)), weight, weight + noise, len(WORD.findall((text or "").lower()))))
    return rows


def made_up_texts(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    words = ["über", "Haus", "x1", "Tree", "don't", "naïve", "ß", "y" * 50, "und", "the", "日本"]
    return [rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(count)]


@pytest.mark.parametrize("percent", [5, 60, 100, 0])
def test_sample_equals_plain_version(spark, percent):
    texts = [*made_up_texts(150, 1), None, "", "!!", "word " * 20_000, "z" * 100_000]
    docs = list(enumerate(texts)) + [(7, texts[7]), (None, texts[8])]
    target = made_up_texts(5, 2)
    table = spark.createDataFrame([(i, t, 0, 0, "s") for i, t in docs], "doc_id int, text string, rank int, bucket int, score string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.resample(table, wanted, percent=percent, buckets=BUCKETS).collect()
    expected = plain_scores(docs, target)
    shown = sorted((str(r["doc_id"]), r["n_features"], r["weight"], r["score"]) for r in got)
    assert shown == sorted((str(r[0]), *r[1:4]) for r in expected)
    able = sorted((r for r in expected if r[4] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0]))
    drawn = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, len(able) * percent // 100 + 1))
    assert [r["doc_id"] for r in drawn] == [r[0] for r in able[: len(drawn)]]


def test_cutoff_among_equal_scores(spark):
    rows = spark.range(2000).selectExpr("id", "cast(id % 3 as bigint) as score").checkpoint()
    taken, others = importance.highest(rows, 700, ties=("id",))
    got = {r["id"] for r in taken.collect()}
    assert got == {i for i in range(2000) if i % 3 == 2} | {i for i in range(102) if i % 3 == 1}
    assert others.count() == 1300


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert importance.resample(docs, docs).collect() == []
