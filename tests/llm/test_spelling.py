"""Spelling variants against a plain comparison of all pairs, on made-up words."""

from __future__ import annotations

import itertools
import random

import pytest

from panelwise.llm import spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words(count: int, letters: str, seed: int, start: str = "") -> list[str]:
    rng = random.Random(seed)
    return sorted({start + "".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(count)})


@pytest.mark.parametrize("letters", ["ab", "abcdé", "a"])
def test_composed_automata_accept_just_the_pairs_one_edit_apart(letters):
    words = made_up_words(300, letters, 4)
    expected = {(i, j) for i, j in itertools.combinations(range(len(words)), 2) if one_edit(words[i], words[j])}
    assert {tuple(sorted(pair)) for pair in spelling.one_edit_pairs(words)} == expected


def test_acceptor_shares_endings_and_numbers_words():
    machine = spelling.Acceptor(["tap", "taps", "top", "tops"])
    assert len(machine.arcs) == 5
    state, place = machine.start, 0
    for letter in "top":
        state, passed = machine.arcs[state][letter]
        place += passed
    assert machine.final[state] and place == 2
    assert spelling.one_edit_pairs([]) == set()


def test_words_that_begin_alike_are_divided_without_losing_pairs(spark):
    words = made_up_words(150, "abc", 9, start="aa") + made_up_words(60, "ab", 2) + ["aab" * 40, "aab" * 40 + "a"]
    words = sorted(set(words))
    table = spark.createDataFrame([(word, len(word)) for word in words], "word string, n bigint")
    found = [(r["word"], r["other"]) for r in spelling.near_words(table, part_words=10).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {pair for pair in itertools.permutations(words, 2) if one_edit(*pair)}


def test_variants_lead_to_the_usual_form(spark):
    counts = {"banana": 1000, "banama": 100, "bamama": 10, "cherry": 7, "cherrx": 7, "éCLAIR": 6, "plums": 50, "rareword": 4}
    texts = [" ".join([word] * n) for word, n in counts.items()]
    texts += [None, "", "12 34", "x" * 100_000, "Cherry-CHERRY's"]
    docs = spark.createDataFrame([(i, t, "w", 1) for i, t in enumerate(texts)], "doc_id int, text string, word string, n int")
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    assert got == {
        "banana": (None, "banana", 1000, 1, None),
        "banama": ("banana", "banana", 100, 2, 1000),
        "bamama": ("banama", "banana", 10, 1, 100),
        "cherry": (None, "cherry", 9, 1, None),
        "cherrx": (None, "cherrx", 7, 1, None),
        "éclair": (None, "éclair", 6, 0, None),
    }
    assert spelling.spelling_variants(docs.limit(0)).collect() == []
