"""Hard negatives, quality rules and spelling variants against brute force.

All texts, words and vectors here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.llm import hard_negatives, quality_rules, spelling_variants

ODD_TEXTS = [None, "", " \n\t ", "one", "a b c a b c", "x # y", "Same line\nsame line\nSame line\n\n", "é漢 " * 400, "w" * 40_000]


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


@pytest.mark.parametrize("cell_words", [1, 40, 1 << 14])
def test_near_words_match_all_pairs(spark, cell_words):
    rng = random.Random(1)
    counts = {"".join(rng.choices("abcé", k=rng.randint(1, 6))): rng.randint(1, 40) for _ in range(400)} | {"z" * 5000: 3, "z" * 5001: 9}
    frame = spark.createDataFrame([*counts.items(), (None, 5), ("", 7)], "word string, n long")
    found = {r["word"]: r for r in spelling_variants.group_variants(frame, cell_words=cell_words).collect()}
    assert found.keys() == counts.keys()
    forms = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        assert (found[word]["n"], found[word]["n_near"], found[word]["form"]) == (n, len(near), forms[word])
        assert found[word]["form_n"] == counts.get(forms[word])
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word]["root"] == root


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Hello HELLO, hello-Éa 12ab"), (2, None), (3, "")], "doc_id long, text string")
    words = [r["word"] for r in spelling_variants.letter_runs(docs).collect()]
    assert sorted(words) == ["ab", "hello", "hello", "hello", "Éa"]
    assert [tuple(r) for r in spelling_variants.count_words(spelling_variants.letter_runs(docs)).collect()] == [("hello", 3)]
    assert spelling_variants.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_curve_visits_neighbours():
    for axes, bits in ((2, 4), (3, 3)):
        grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes, indexing="ij"), -1).reshape(-1, axes)
        place = hard_negatives.hilbert_position(grid, bits)
        assert sorted(place) == list(range(len(grid)))
        assert (np.abs(np.diff(grid[np.argsort(place)], axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("block_rows", [16, 4096])
def test_negatives_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", block_rows)
    monkeypatch.setattr(hard_negatives, "GROUP_ZONES", 4)
    rng = np.random.default_rng(2)
    centres = rng.integers(-40, 40, (6, 12))
    vectors = centres[rng.integers(0, 6, 300)] + rng.integers(-9, 9, (300, 12))
    vectors[50:60] = vectors[0]  # ties
    labels = rng.integers(0, 3, 300)
    rows = [(k, int(labels[k]), vectors[k].tolist()) for k in range(300)]
    odd = [(0, int(labels[0]), vectors[0].tolist()), (None, 1, [1] * 12), (900, None, [1] * 12), (910, 1, None), (920, 1, []), (930, 1, [5])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<long>")
    found = hard_negatives.mine_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    expected = []
    for a in range(0, 300, 10):
        scores = vectors @ vectors[a]
        order = [int(i) for i in np.lexsort((np.arange(300), -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            expected += [(a, p, k + 1, i, int(scores[p]), int(scores[i])) for k, i in enumerate(fits[:5])]
    assert sorted(tuple(r) for r in found) == sorted(expected) and len(expected) > 100
    assert hard_negatives.mine_negatives(frame.limit(0), F.lit(True)).count() == 0


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    covered = {k + i for k, w in enumerate(windows) if windows.count(w) > 1 for i in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(4)
    texts = [*ODD_TEXTS, *(" ".join(rng.choices("ab", k=rng.randint(3, 60))) for _ in range(40))]
    good = [" ".join(rng.choices(["calm", "river", "stone", "cloud", "field", "letter", "music"], k=70)) for _ in range(150)]
    bad = [" ".join(rng.choices(["WIN!!", "CASH!!", "NOW$$", "CLICK", "###", "FREE", "&&"], k=70)) for _ in range(60)]
    texts += good + bad
    docs = spark.createDataFrame([*enumerate(texts), (None, good[0])], "doc_id long, text string")
    first = len(texts) - 210
    labels = spark.createDataFrame([(k, True) for k in range(first, first + 100)] + [(first, True), (None, True), (first + 160, False)],
                                   "doc_id long, trusted boolean")
    found = {r["doc_id"]: r for r in quality_rules.judge_documents(docs, labels).collect()}
    assert len(found) == len(texts) + 1
    for k, text in enumerate(texts):
        row, counts = found[k], counted(text)
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == counts, text
        assert row["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (row["base_failed"] and row["kept"])
    judged = [k for k in range(first, len(texts)) if not found[k]["base_failed"]]
    kept = [k for k in judged if found[k]["kept"]]
    assert {k for k in judged if k >= first + 150}.isdisjoint(kept) and len(kept) > 0.9 * sum(k < first + 150 for k in judged)
    untaught = quality_rules.judge_documents(docs, labels.limit(0)).collect()
    assert all(r["kept"] != r["base_failed"] for r in untaught)
    assert quality_rules.judge_documents(docs.limit(0), labels).count() == 0


def test_every_trusted_document_teaches_however_long_the_list(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame([(k, " ".join(rng.choices("abcdefgh", k=60))) for k in range(100)], "doc_id long, text string")
    labels = spark.range(50).selectExpr("id AS doc_id", "true AS trusted")
    others = spark.range(1000, 401_000).selectExpr("id AS doc_id", "true AS trusted")  # labels of texts stored elsewhere
    few, many = (sorted(map(tuple, quality_rules.judge_documents(docs, x).collect())) for x in (labels, labels.union(others)))
    assert [row[:-1] for row in few] == [row[:-1] for row in many]
    assert all(abs(a[-1] - b[-1]) < 1e-9 for a, b in zip(few, many))
