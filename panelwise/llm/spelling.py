"""Spelling variants: which words of a collection differ by one letter, and which of them is the usual form.

The words are the language of an acceptor, an automaton without loops that is as small as
possible. Composing it with a transducer that makes exactly one edit, and with the acceptor
again, leaves an automaton whose paths are just the pairs of words one edit apart; every path is
read off once.

The acceptor is never built as a whole. Words are divided by the state that their first letters
lead to, and a state with too many words is divided again by the next letter, so every part fits
into a task, however many words begin alike. Each part is composed and enumerated by itself. What
is left are pairs whose edit falls on the letters that divide them; the rest of two such words is
equal, so they meet in a join on it.
"""

from __future__ import annotations

import itertools
import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.session import work_dir

LETTERS = re.compile("[a-zÀ-ÿ]+")
LEAST_LENGTH = 6
LEAST_COUNT = 5
DOMINANCE = 5
#: Words that one task composes at a time, and letters by which words are divided at first.
PART_WORDS = 5000
FIRST_LETTERS = 2
_HELD_WORDS = 200_000


def word_counts(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Rows (word, n) for all runs of Latin letters that are long and frequent enough; A to Z are lower-cased.

    Counts are summed within each task first, so a very frequent word is one row per task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # Lower-casing the bytes leaves accented letters as they are.
                lowered = (text.as_py() or "").encode().lower().decode()
                counts.update(word for word in LETTERS.findall(lowered) if len(word) >= least_length)
                if len(counts) > _HELD_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    counts = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


class Acceptor:
    """The smallest automaton that accepts just the given sorted words.

    Every arc leads to a state of a smaller number and carries how many words it passes over, so
    that the numbers along a path add up to the word's place in the list.
    """

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self.size: list[int] = []
        self._known: dict[tuple, int] = {}
        # States along the last word: whether a word ends there, and the arcs to finished states.
        path: list[tuple[list[bool], dict[str, int]]] = [([False], {})]
        last = ""
        for word in itertools.chain(words, [""]):
            shared = len(os.path.commonprefix([last, word]))
            while len(path) > shared + 1:
                state = self._finish(*path.pop())
                path[-1][1][last[len(path) - 1]] = state
            path += [([False], {}) for _ in range(len(word) - shared)]
            path[-1][0][0] |= bool(word)
            last = word
        self.start = self._finish(*path.pop())

    def _finish(self, ends: list[bool], letters: dict[str, int]) -> int:
        """The number of the state with these arcs; states that accept the same endings are one."""
        key = (ends[0], *letters.items())
        if key not in self._known:
            passed, arcs = int(ends[0]), {}
            for letter, state in letters.items():
                arcs[letter] = (state, passed)
                passed += self.size[state]
            self._known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(ends[0])
            self.size.append(passed)
        return self._known[key]


def one_edit_pairs(words: list[str]) -> set[tuple[int, int]]:
    """Places of all pairs of the sorted distinct words that one inserted, deleted or replaced letter tells apart."""
    machine = Acceptor(words)
    arcs, final = machine.arcs, machine.final
    # Before the edit both sides are in one state. An edit takes them to two: by different letters, or only one side moves.
    edits = [[*itertools.combinations(steps.values(), 2), *((step, (state, 0)) for step in steps.values())] for state, steps in enumerate(arcs)]
    after: dict[tuple[int, int], list] = {}
    todo = [(x[0], y[0]) for edit in edits for x, y in edit]
    while todo:
        pair = todo.pop()
        if pair not in after:
            left, right = arcs[pair[0]], arcs[pair[1]]
            after[pair] = [(left[letter], right[letter]) for letter in left.keys() & right.keys()]
            todo += [(x[0], y[0]) for x, y in after[pair]]

    # Only what leads to an accepted pair is kept. Arcs lead to smaller numbers, so those come first.
    for pair in sorted(after):
        after[pair] = [(x, y) for x, y in after[pair] if (x[0], y[0]) in after]
        if not after[pair] and not (final[pair[0]] and final[pair[1]]):
            del after[pair]
    open_states: set[int] = set()
    for state, steps in enumerate(arcs):
        edits[state] = [(x, y) for x, y in edits[state] if (x[0], y[0]) in after]
        if edits[state] or any(target in open_states for target, _ in steps.values()):
            open_states.add(state)

    found = set()
    before = [(machine.start, 0)]
    while before:
        state, place = before.pop()
        before += [(target, place + passed) for target, passed in arcs[state].values() if target in open_states]
        edited = [(x, y, place, place) for x, y in edits[state]]
        while edited:
            (a, i), (b, j), left, right = edited.pop()
            left, right = left + i, right + j
            if final[a] and final[b]:
                found.add((left, right))
            edited += [(x, y, left, right) for x, y in after[a, b]]
    return found


def _compose(part: pa.Table) -> pa.Table:
    """Rows (word, other, other_n) of a part's pairs, each in both directions."""
    part = part.sort_by("word")
    pairs = one_edit_pairs(part.column("word").to_pylist())
    left = pa.array([i for pair in pairs for i in pair], pa.int64())
    right = pa.array([i for pair in pairs for i in reversed(pair)], pa.int64())
    words = part.column("word").combine_chunks()
    return pa.table({"word": words.take(left), "other": words.take(right), "other_n": part.column("n").combine_chunks().take(right)})


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """Rows (word, other, other_n) for every ordered pair of the distinct words (word, n) that are one edit apart."""
    work_dir(words.sparkSession)
    undivided = words.select("word", "n", F.lit(FIRST_LETTERS).alias("depth"))
    parts = undivided.limit(0).withColumn("state", F.lit(""))
    while True:
        placed = undivided.withColumn("state", F.expr("substring(word, 1, depth)"))
        crowded = placed.groupBy("state").agg(F.count("*").alias("size")).filter(F.col("size") > part_words)
        placed = placed.join(crowded, "state", "left").checkpoint()
        parts = parts.unionByName(placed.filter("size is null").drop("size"))
        undivided = placed.filter("size is not null").select("word", "n", (F.col("depth") + 1).alias("depth"))
        if undivided.isEmpty():
            break
    within = parts.select("word", "n", "state").groupBy("state").applyInArrow(_compose, "word string, other string, other_n bigint")

    # Words that differ in letter `at`, one of those that divide them: one of them, or both, lack it in `rest`.
    split = parts.select("word", "n", F.explode(F.expr("sequence(0, depth - 1)")).alias("at"))
    letter = F.expr("substring(word, at + 1, 1)")
    lacking = split.filter(F.length("word") > F.col("at")).withColumn("rest", F.expr("concat(substring(word, 1, at), substring(word, at + 2))"))
    entries = lacking.union(split.withColumn("rest", F.col("word"))).withColumn("letter", letter)
    x, y = entries.alias("x"), entries.alias("y")
    met = x.join(y, (F.col("x.at") == F.col("y.at")) & (F.col("x.rest") == F.col("y.rest")) & (F.col("x.letter") != F.col("y.letter")))
    return within.union(met.select("x.word", F.col("y.word").alias("other"), F.col("y.n").alias("other_n")))


def _last_forms(forms: DataFrame) -> DataFrame:
    """Rows (word, root) for rows (word, form): the word that the forms lead to. Each step doubles the way covered."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = moved.checkpoint()
        roots = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return roots


def spelling_variants(
    docs: DataFrame,
    text_col: str = "text",
    least_length: int = LEAST_LENGTH,
    least_count: int = LEAST_COUNT,
    dominance: int = DOMINANCE,
    part_words: int = PART_WORDS,
) -> DataFrame:
    """One row per word of the texts: word, form, root, n, n_near and form_n.

    ``n`` counts the word in all rows, repeated ones included, and ``n_near`` the words one edit away.
    ``form`` is the most frequent of those (of equally frequent ones the first in code-point order) if
    it is at least ``dominance`` times as frequent as the word, else null; ``form_n`` is its count.
    ``root`` follows the forms to the last one and is the word itself where there is none. Null and
    empty texts have no words, and an empty table gives an empty result; other columns are ignored.
    """
    work_dir(docs.sparkSession)
    words = word_counts(docs, text_col, least_length, least_count).checkpoint()
    best = F.min(F.struct((-F.col("other_n")).alias("order"), F.col("other").alias("word"))).alias("best")
    near = near_words(words, part_words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    joined = words.join(near, "word", "left")
    leads = -F.col("best.order") >= F.col("n") * dominance
    variants = joined.select(
        "word", F.when(leads, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(leads, -F.col("best.order")).alias("form_n"),
    ).checkpoint()
    roots = _last_forms(variants.filter("form is not null"))
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
