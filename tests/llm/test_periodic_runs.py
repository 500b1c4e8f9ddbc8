"""Periodic runs against trying every start and period."""

import random

import numpy as np
import pytest

from ratelens.llm import periodic_runs
from ratelens.llm.suffix_tree import SuffixTree


def plain_runs(words, min_length, exponent):
    found = []
    for period in range(1, len(words) // exponent + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            smallest = all(words[at : at + length - q] != words[at + q : at + length] for q in range(1, period))
            if end > at and length >= max(min_length, exponent * period) and smallest:
                found.append((at, length, period))
            at = end + 1
    return sorted(found)


def looping_words(rng, letters="abc"):
    words = []
    for _ in range(rng.randrange(4)):
        words += rng.choices(letters, k=rng.randrange(6))
        words += rng.choices(letters, k=rng.randrange(1, 5)) * rng.randrange(1, 8)
    return words


def test_suffixes_are_ranked_and_compared():
    rng = random.Random(1)
    for _ in range(300):
        symbols = [rng.randrange(1, 4) for _ in range(rng.randrange(1, 25))] + [0]
        tree, places = SuffixTree(np.array(symbols)), range(len(symbols))
        assert np.argsort(tree.rank).tolist() == sorted(places, key=lambda i: symbols[i:])
        one, other = np.array([(i, j) for i in places for j in places if i != j]).T
        for i, j, got in zip(one, other, tree.common(one, other), strict=True):
            assert symbols[i : i + got] == symbols[j : j + got] and symbols[i + got] != symbols[j + got]


@pytest.mark.parametrize("tree_words", [1, 30, 1 << 16])
@pytest.mark.parametrize(("min_length", "exponent"), [(6, 4), (1, 2), (9, 3)])
def test_runs_match_all_starts_and_periods(monkeypatch, tree_words, min_length, exponent):
    monkeypatch.setattr(periodic_runs, "TREE_WORDS", tree_words)
    rng = random.Random(tree_words)
    for _ in range(200):
        texts = [looping_words(rng) for _ in range(3)]
        bounds = np.cumsum([0, *map(len, texts)])
        got = periodic_runs._slice_runs(np.array([ord(w) for t in texts for w in t], np.uint64), bounds, min_length, exponent)
        expected = [(start + bounds[i], n, p) for i, t in enumerate(texts) for start, n, p in plain_runs(t, min_length, exponent)]
        assert list(map(tuple, got)) == expected


def test_texts_are_collapsed(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "one", "go " * 9, "a  b\ta b a b a b\n end ", "x\xa0y " * 5 + "x"]
    texts += [" ".join(looping_words(rng, ["ärger", "b", "cc"])) for _ in range(60)] * 2
    rows = [(i, text, {"k": text}, "kept") for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, extra map<string, string>, runs string").repartition(3)
    got = {row["doc_id"]: row for row in periodic_runs.collapse_periodic_runs(table).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words, 6, 4)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert [tuple(run) for run in got[i]["runs"]] == runs
        assert got[i]["extra"] == {"k": text}
        assert (got[i]["text"] or "").encode().split() == [word for at, word in enumerate(words) if at not in gone]
        if not runs:
            assert got[i]["text"] == text
    assert got[5]["text"] == "a  b\tend "
    assert periodic_runs.collapse_periodic_runs(table.limit(0)).count() == 0
