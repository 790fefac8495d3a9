"""Near-duplicates, decontamination, toxicity, quality and personal data on small made-up texts."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelwise.llm import decontamination, near_duplicates, personal_data, quality, toxicity
from panelwise.llm import words as w

DOCS = "doc_id bigint, text string, source string, id int, keys string"


def frame(spark, texts):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "s", 0, "k") for i, t in enumerate(texts)], DOCS)


def prose(seed: int, size: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefghijklm"), rng.integers(2, 8))) for _ in range(size)]


def similarity(a: str, b: str) -> float:
    def sets(t: str) -> set:
        words = t.lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    return len(sets(a) & sets(b)) / len(sets(a) | sets(b))


def test_words_match_plain_splitting():
    texts = ["Ein  Wort\n zwei", None, "", "a", "É É x", "   ", "tail\t"]
    chunk = next(w.chunks(pa.array(texts)))
    found = w.words(chunk)
    assert np.diff(found.offsets).tolist() == [len((t or "").split()) for t in texts]
    assert found.hashes[found.offsets[4]] == found.hashes[found.offsets[4] + 1]
    assert len(set(found.hashes.tolist())) == len({x for t in texts for x in (t or "").lower().split()})


def test_signatures_estimate_weighted_similarity():
    a = np.arange(1, 301, dtype=np.uint64)
    b = np.arange(101, 401, dtype=np.uint64)
    signed = near_duplicates.dart_signatures(np.concatenate([a, b]), np.array([0, 300, 600]), 3000)
    assert abs((signed[0] == signed[1]).mean() - 0.5) < 0.04
    weights = np.concatenate([np.full(5, 1.0), np.array([0.5, 1, 2, 1, 3])])
    signed = near_duplicates.dart_signatures(np.tile(a[:5], 2), np.array([0, 5, 10]), 3000, weights)
    assert abs((signed[0] == signed[1]).mean() - 4.5 / 8) < 0.04


def test_groups_equal_brute_force(spark):
    texts = [None, "", "  ", "short", "Short", "x " * 30_000]
    for seed in range(6):
        base = prose(seed, 120)
        for edits in (0, 0, 1, 2, 4, 9, 20):
            copy = list(base)
            for at in np.random.default_rng(seed * 100 + edits).choice(120, edits, replace=False):
                copy[at] = f"edit{seed}x{edits}x{at}"
            texts.append(" ".join(copy))
    got = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(frame(spark, texts)).collect()}
    want = {i: i for i in range(len(texts))}
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (texts[a] or "").strip() and (texts[b] or "").strip() and similarity(texts[a], texts[b]) >= 0.8:
            low, high = sorted((want[a], want[b]))
            want = {i: low if g == high else g for i, g in want.items()}
    assert got == want


def test_a_large_group_of_copies_is_one_group(spark):
    base = prose(9, 200)
    texts = [" ".join(base[:i] + [f"edit{i}"] + base[i + 1 :]) for i in range(100)] + [" ".join(prose(10, 200))]
    groups = [r["group_id"] for r in near_duplicates.near_duplicate_groups(frame(spark, texts)).orderBy("doc_id").collect()]
    assert groups == [0] * 100 + [100]


def test_links_between_rare_variants_of_a_large_group_count(spark):
    base = prose(11, 200)

    def edit(words: list[str], places: range, name: str) -> list[str]:
        return [f"{name}{i}" if i in places else word for i, word in enumerate(words)]

    texts = [edit(base, range(i, i + 1), "copy") for i in range(60)]
    for i in range(10):
        near = edit(base, range(10 + i, 200, 60), f"near{i}x")
        texts += [near, edit(near, range(40 + i, 200, 50), f"far{i}x")]
    texts = [" ".join(t) for t in texts]
    assert similarity(texts[60], texts[61]) >= 0.8 > max(similarity(t, texts[61]) for t in texts[:60])
    groups = near_duplicates.near_duplicate_groups(frame(spark, texts)).select("group_id").distinct().collect()
    assert [r["group_id"] for r in groups] == [0]


def test_edited_texts_outside_a_large_group_meet_only_where_they_may_be_similar(spark):
    base, texts = prose(14, 200), []
    for i in range(120):
        rng = np.random.default_rng(i)
        edits = int(rng.integers(1, 3) if i < 60 else rng.integers(5, 8))
        places = set(rng.choice(np.arange(3, 197), edits, replace=False).tolist())
        copy = [f"copy{i}x{j}" if j in places else word for j, word in enumerate(base)]
        texts.append(copy)
        if i % 20 == 19:  # a text that is similar to this copy alone
            texts.append([word for j, word in enumerate(copy) if j not in (50, 51, 120)])
    texts = [" ".join(t) for t in texts]
    links = {(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if similarity(texts[a], texts[b]) >= 0.8}
    first = [(a, b) for a, b in links if a == 0]
    roots = spark.createDataFrame([(b, 0) for _, b in first] + [(0, 0)], "node bigint, root bigint")
    rows = frame(spark, texts).select(F.col("doc_id").alias("id"), "text")
    keyed = rows.select("id", F.array(F.lit(1).cast("bigint")).alias("keys"))
    pairs = {tuple(r) for r in near_duplicates.remaining_pairs(keyed, rows, roots, 0.8).collect()}

    def groups(edges: set[tuple[int, int]]) -> list[int]:
        root = list(range(len(texts)))
        for a, b in edges:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
        return root

    assert groups(set(first) | (pairs & links)) == groups(links)
    assert len(pairs) < 3 * len(texts)


def test_rows_with_repeated_or_null_ids_are_grouped_each(spark):
    one, two = " ".join(prose(12, 40)), " ".join(prose(13, 40))
    rows = [(5, one), (5, one), (5, two), (3, one), (None, one), (None, "alone"), (None, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = [tuple(r) for r in near_duplicates.near_duplicate_groups(docs).collect()]
    assert sorted(found, key=str) == sorted([(5, 3), (5, 3), (5, 5), (3, 3), (None, 3), *[(None, None)] * 3], key=str)
    kept = [tuple(r) for r in near_duplicates.first_of_groups(docs).collect()]
    assert sorted(kept, key=str) == sorted([(3, one), (5, two), (None, "alone"), (None, ""), (None, None)], key=str)


def test_no_documents(spark):
    empty = frame(spark, ["x"]).filter("false")
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert decontamination.contaminated_passages(empty, empty.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert personal_data.find_personal_data(empty).count() == 0
    assert personal_data.redact(empty).columns == empty.columns


def test_passages_are_found_despite_replaced_words(spark):
    item, short = prose(1, 30), prose(2, 6)
    changed = [f"new{i}" if i % 8 == 7 else x for i, x in enumerate(item)]
    texts = [
        " ".join(prose(3, 50) + item + prose(4, 20)),
        " ".join([*changed, *prose(5, 9)]).upper(),
        ", ".join(prose(6, 500) + item[5:20]),
        " ".join(item[:9] + prose(7, 40)),
        " ".join(short + prose(8, 30)),
        None,
        "",
    ]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(short)), (9, None), (10, "")], "item_id bigint, text string")
    for size in (10, 10_000_000):
        found = decontamination.contaminated_passages(frame(spark, texts), bench, block_characters=size).orderBy("doc_id").collect()
        assert [(r["doc_id"], r["item_id"], r["first_word"]) for r in found] == [(0, 7, 50), (1, 7, 0), (2, 7, 500), (4, 8, 0)]
        assert found[0]["words"] == found[0]["equal_words"] == 30


def test_passages_are_found_despite_any_two_replaced_words(spark):
    item, long = prose(20, 13), prose(21, 59)
    texts = [" ".join("new" if i in gone else x for i, x in enumerate(item)) for gone in itertools.combinations(range(13), 2)]
    texts.append(" ".join("new" if i % 9 > 6 else x for i, x in enumerate(long)))
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(long))], "item_id bigint, text string")
    found = decontamination.contaminated_passages(frame(spark, texts), bench).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [*((i, 1) for i in range(78)), (78, 2)]


def test_short_items_are_found_whole(spark):
    items, texts, want = [prose(30 + size, size) for size in range(1, 13)], [], []
    for number, item in enumerate(items):
        for gone in itertools.combinations(range(len(item)), len(item) // 5):
            want.append((len(texts), number))
            texts.append(" ".join(["before", *("new" if i in gone else x for i, x in enumerate(item)), "after"]))
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string")
    found = decontamination.contaminated_passages(frame(spark, texts), bench).collect()
    assert set(want) <= {(r["doc_id"], r["item_id"]) for r in found}


@pytest.fixture(scope="module")
def labelled() -> tuple[list[str], list[int]]:
    """Made-up remarks; the rude ones hold an invented insult with changing endings."""
    texts, labels = [], []
    for seed in range(500):
        words = prose(1000 + seed, 12 + seed % 90)
        if seed % 3 == 0:
            for at in range(3, len(words), 9):
                words[at] = "zwurpo" + "rst nk la ei".split()[seed % 4]
        texts.append(" ".join(words))
        labels.append(int(seed % 3 == 0))
    return texts, labels


def test_toxicity_generalises_to_unseen_endings(spark, labelled):
    model = toxicity.train(pd.Series(labelled[0]), pd.Series(labelled[1]))
    clean = [" ".join(prose(5000 + i, 40)) for i in range(40)]
    rude = ["zwurpoquist", "zwurpow", "zwurpoffel"]
    toxic = [" ".join(prose(6000 + i, 400) + [x for n, r in enumerate(rude * 2) for x in (r, *prose(7000 + 6 * i + n, 6))]) for i in range(40)]
    scored = toxicity.score_toxicity(frame(spark, [*clean, *toxic, None, "", "!?"]), model).orderBy("doc_id").toPandas()["score"]
    assert (scored[:40] < 0.3).mean() >= 0.9 and (scored[40:80] >= 0.3).mean() >= 0.9
    assert scored[80:].between(0, 1).all() and scored[80:].nunique() == 1


def test_models_without_both_labels_give_the_share(spark):
    model = toxicity.train(pd.Series(["a b", "c"]), pd.Series([0, 0]), 0.2)
    assert toxicity.score_toxicity(frame(spark, ["x", None]), model).toPandas()["score"].round(3).tolist() == [0.2, 0.2]
    chain = quality.train(pd.Series(["a b", "c"]), pd.Series([1, 1]), 0.7)
    assert quality.score_quality(frame(spark, ["x", None]), chain).toPandas()["score"].round(3).tolist() == [0.7, 0.7]


def test_chain_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    chain = quality.LineField(np.zeros((len(quality.FEATURES), quality.STEPS - 1)))
    chain.weights = rng.normal(size=chain.weights.shape) / 3
    chain.links = rng.normal(size=(2, 2))
    steps = rng.integers(0, quality.STEPS, (7, len(quality.FEATURES)))
    offsets = np.array([0, 4, 4, 5, 7])
    got, pairs = chain.marginals(steps, offsets)
    scores = [chain.weights[k][np.arange(len(quality.FEATURES)), steps].sum(axis=1) for k in range(3)]
    want, expected = np.zeros(7), np.zeros((2, 2))
    for low, high in itertools.pairwise(offsets):
        push = [scores[0][i] + (scores[1][i - 1] if i > low else 0) + (scores[2][i + 1] if i + 1 < high else 0) for i in range(low, high)]
        mass = {y: np.exp(np.dot(y, push) + sum(chain.links[p] for p in itertools.pairwise(y))) for y in itertools.product((0, 1), repeat=high - low)}
        for y, m in mass.items():
            want[low:high] += np.array(y) * m / sum(mass.values())
            for p in itertools.pairwise(y):
                expected[p] += m / sum(mass.values())
    assert np.allclose(got, want) and np.allclose(pairs, expected)


def test_quality_tells_junk_lines_from_prose(spark):
    def text(seed: int, junk: bool) -> str:
        lines = [" ".join(prose(seed * 50 + i, 12)) + "." for i in range(8)]
        return "\n".join(["$$$ ### " * 8 if junk and i > 1 else line for i, line in enumerate(lines)])

    known = pd.Series([text(i, i % 2 == 0) for i in range(200)])
    chain = quality.train(known, pd.Series([i % 2 for i in range(200)]), 0.5)
    fresh = frame(spark, [text(900 + i, i % 2 == 0) for i in range(20)] + [None, "", "\n\n"])
    scored = quality.score_quality(fresh, chain).orderBy("doc_id").toPandas()["score"]
    assert ((scored[:20] >= 0.5) == (np.arange(20) % 2 == 1)).all()
    assert scored[20:].between(0, 1).all()


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """The exact patterns, each by one plain regular expression. Only for comparison."""
    out = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ips = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    out += [(1, *m.span()) for m in ips if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        out += [(2, *m.span())] if 13 <= len(digits) <= 19 and personal_data.luhn(digits) else []
    phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    return out + [(3, *m.span()) for m in phones if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_base_spans_equal_plain_patterns():
    rng = np.random.default_rng(4)
    pieces = ["4111111111111111", "411111111111111", "1.2.3.4", "255", ".", "256", "+1 234 567 890", " ", "-", "a@b.c", "@", "0", "+", "é", "x"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces, rng.integers(0, 9)))
        assert personal_data.base_spans(text) == plain_spans(text), text


def test_personal_data_is_listed_and_redacted(spark):
    # Addresses, numbers and the key are made up for the test.
    key = "9f3a" * 10
    texts = ["é mail me@x.example.com or 4111 1111 1111 1111", f'token = "{key}" and 10.0.0.1', "call +1 (212) 555-0100 now", None, "", "nothing"] * 3
    found = personal_data.find_personal_data(frame(spark, texts)).orderBy("doc_id").collect()
    assert found[0]["base"] == "email:7:23,card:27:46" and (found[0]["n_email"], found[0]["n_card"]) == (1, 1)
    assert found[1]["base"] == "ip:55:63" and found[1]["spans"] == "ip:55:63,key:9:49"
    assert [found[i]["spans"] for i in (3, 4, 5)] == ["", "", ""]
    clean = [r["text"] for r in personal_data.redact(frame(spark, texts)).orderBy("doc_id").collect()[:6]]
    assert clean == ["é mail <email> or <card>", 'token = "<key>" and <ip>', "call <phone> now", None, "", "nothing"]


def test_keys_that_begin_with_digits_are_redacted_whole(spark):
    # The keys are made up for the test; the second begins like a payment card.
    keys = ["186661156f" * 4, "4111111111111111" + "c0de" * 6, "9f3a" * 10]
    texts = [f'token = "{key}" end' for key in keys] * 3
    found = personal_data.find_personal_data(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r["spans"] for r in found[:3]] == ["key:9:49", "card:9:25,key:9:49", "key:9:49"]
    clean = personal_data.redact(frame(spark, texts)).select("text").distinct().collect()
    assert [r["text"] for r in clean] == ['token = "<key>" end']


def test_reliabilities_are_recovered_from_votes():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.4
    votes = np.stack([np.where(rng.random(len(truth)) < right, truth, ~truth) for right in (0.95, 0.8, 0.7)], axis=1).astype(int)
    rows, n = np.unique(votes, axis=0, return_counts=True)
    _, rates, share = personal_data.estimate(rows, n.astype(float), steps=500)
    assert np.abs(rates[0] - [0.95, 0.8, 0.7]).max() < 0.05 and abs(share - 0.4) < 0.05


def test_addresses_are_found_in_time_linear_in_the_text():
    """The addresses are made up for this test."""
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    pieces = ["a@b.c", "@x.y", "é@x.y", " ", "a.b%c@d-e.f.g", "@", "q@q", "x@y.z@u.v", ".@a.b", "\n"]
    rng = np.random.default_rng(4)
    for _ in range(300):
        text = "".join(rng.choice(pieces, rng.integers(0, 9)))
        assert [s[1:] for s in personal_data.base_spans(text) if s[0] == 0] == [m.span() for m in pattern.finditer(text)]
    # Reading back to the last address from each of these signs would take hours.
    assert personal_data.base_spans("\u00a0@x.y" * 400_000) == []


def test_toxicity_is_learnt_in_a_task_from_labelled_rows_only(spark):
    rows = [(i, f"you utter blockhead {i}" if i % 2 else f"the river runs past the mill {i}", i % 2) for i in range(120)]
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows] + [(500, None), (None, "x")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows] + [(500, None)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    sample, share = toxicity.training_sample(docs, labels, "toxic", toxicity.TRAINING_ROWS)
    same = toxicity.train(sample["text"], sample["label"], share)
    np.testing.assert_allclose(model.embeddings, same.embeddings, atol=1e-6)
    none = toxicity.fit_toxicity(docs.filter("false"), labels.filter("false"))
    assert none.scale[0] == 0.0
