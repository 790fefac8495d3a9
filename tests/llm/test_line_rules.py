"""Line labels and document counts against plain versions, on made-up texts."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from panelwise.llm import line_rules
from panelwise.llm.quality import FEATURES, Lines

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    triples = list(zip(words, words[1:], words[2:], strict=False))
    often = Counter(triples)
    repeated = {i + step for i, triple in enumerate(triples) if often[triple] > 1 for step in range(3)}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def article(rng: random.Random, size: int) -> str:
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(size)]
    return ".\n".join(" ".join(words[i : i + 12]).capitalize() for i in range(0, size, 12))


def menu(rng: random.Random, size: int) -> str:
    return "\n".join(" | ".join("".join(rng.choices("ABCDEFG", k=4)) for _ in range(3)) for _ in range(size))


@pytest.fixture(scope="module")
def field():
    rng = random.Random(1)
    texts = [article(rng, 200) for _ in range(30)] + [menu(rng, 40) for _ in range(30)]
    return line_rules.train(pd.Series(texts), pd.Series([1] * 30 + [0] * 30))


def test_labelling_is_the_most_likely_one():
    rng = np.random.default_rng(0)
    field = line_rules.ContentField(np.tile(np.linspace(0, 1, line_rules.STEPS - 1), (len(FEATURES), 1)), rng.normal(size=(2, len(FEATURES) * line_rules.STEPS)), rng.normal(size=(2, 2)) * 2)
    sizes = [0, 1, 7, 3, 0, 9]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    lines = Lines(rng.random((offsets[-1], len(FEATURES))), np.ones(offsets[-1]), offsets)
    own, got = field.scores(lines), field.boilerplate(lines)
    for low, high in itertools.pairwise(offsets):
        labellings = itertools.product((0, 1), repeat=int(high - low))
        best = max(labellings, key=lambda y: sum(own[low + t, k] for t, k in enumerate(y)) + sum(field.links[a, b] for a, b in itertools.pairwise(y)))
        assert got[low:high].tolist() == [bool(k) for k in best]


def test_expected_labels_equal_those_of_all_labellings():
    rng = np.random.default_rng(2)
    own, links = rng.normal(size=(1, 4, 2)), rng.normal(size=(2, 2))
    likely, pairs = line_rules._marginals(own, links)
    ways = list(itertools.product((0, 1), repeat=4))
    mass = np.exp([sum(own[0, t, k] for t, k in enumerate(y)) + sum(links[a, b] for a, b in itertools.pairwise(y)) for y in ways])
    mass /= mass.sum()
    assert np.allclose(likely[0, :, 1], [sum(m for m, y in zip(mass, ways, strict=True) if y[t]) for t in range(4)])
    assert np.isclose(pairs[0, 1], sum(m * sum((a, b) == (0, 1) for a, b in itertools.pairwise(y)) for m, y in zip(mass, ways, strict=True)))


def test_counts_and_verdicts(spark, field):
    rng = random.Random(5)
    good, bad = article(rng, 300), menu(rng, 60)
    odd = [None, "", "\n \n", "a b c a b c", "é ü\x0bß\n\né ü\x0bß\n", "a\n a\na", "x" * 100_000, "so " * 30_000, "日本 # <b> $\xa0%"]
    texts = [good, bad, f"{menu(rng, 3)}\n{good}", f"{bad}\n{bad}\n{article(rng, 24)}", good, *odd]
    docs = spark.createDataFrame([(i // 2, t, "k", 0) for i, t in enumerate(texts)], "doc_id int, text string, kept string, n_words int").coalesce(1)
    got = line_rules.apply_rules(docs, field).collect()
    assert [tuple(r)[1:6] for r in got] == [plain_counts(t) for t in texts]
    assert [r["kept"] for r in got] == [True, False, True, False, True] + [False] * len(odd)
    assert all(r["base_failed"] == (r["n_words"] < 50 or 2 * r["n_repeat_words"] > r["n_words"]) for r in got)
    assert line_rules.apply_rules(docs.limit(0), field).count() == 0


def test_without_labels_all_lines_are_content():
    plain = line_rules.train(pd.Series([], dtype=str), pd.Series([], dtype=int))
    only_good = line_rules.train(pd.Series(["a b\nc"] * 3), pd.Series([1] * 3))
    for field in (plain, only_good):
        lines = Lines(np.ones((2, len(FEATURES))), np.ones(2), np.array([0, 2]))
        assert field.content_share(lines).tolist() == [1.0]
