"""Periodic runs against a search of all starts and periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from martlet.llm.periodic_runs import find_periodic_runs, find_runs
from tests.llm.conftest import table


def plain_runs(words, periods=4, least=6):
    """Every stretch for every period, smallest period first."""
    found, seen = [], set()
    for p in range(1, len(words) // periods + 1):
        start = 0
        while start + p < len(words):
            end = start + p
            while end < len(words) and words[end] == words[end - p]:
                end += 1
            if end - start >= max(least, periods * p) and (start, end) not in seen:
                seen.add((start, end))
                found.append((start, end - start, p))
            start = end - p + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapsed(words, runs):
    away = {i for start, length, p in runs for i in range(start + p, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in away)


def made_up(rng):
    """Words with planted repetitions, also nested and side by side."""
    words = []
    for _ in range(rng.randrange(1, 6)):
        unit = [rng.choice("abc") for _ in range(rng.randrange(1, 9))]
        if rng.random() < 0.3:
            unit = unit[:2] * rng.randrange(1, 6) + ["d"]
        words += unit * rng.randrange(1, 7) + unit[: rng.randrange(len(unit) + 1)]
        words += [rng.choice("abcde") for _ in range(rng.randrange(4))]
    return words


def test_all_runs_are_found(spark, odd_rows):
    rng = random.Random(8)
    texts = [made_up(rng) for _ in range(600)]
    texts += [["x"] * n for n in (5, 6, 7, 5000)]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts, 100)]
    found = {r["doc_id"]: r for r in find_periodic_runs(table(spark, rows)).collect()}
    for i, words in enumerate(texts[:-1], 100):
        runs = plain_runs(words)
        assert [tuple(r) for r in found[i]["runs"]] == runs, words
        assert found[i]["collapsed"] == plain_collapsed(words, runs)
        assert found[i]["n_words"] == len(words)
    assert found[99 + len(texts)]["runs"] == [(0, 5000, 1)] and found[99 + len(texts)]["collapsed"] == "x"


def test_runs_do_not_cross_texts():
    words, lengths = np.array([1, 2] * 6), np.array([6, 0, 6])
    assert not np.concatenate(list(find_runs(words, lengths, 4, 6))).size
    assert np.concatenate(list(find_runs(words, np.array([12]), 4, 6))).tolist() == [[0, 12, 2]]
    with pytest.raises(ValueError):
        next(find_runs(words, lengths, 2, 6))


def test_odd_rows_and_an_empty_table(spark, odd_rows):
    found = find_periodic_runs(table(spark, odd_rows))
    assert found.count() == len(odd_rows)
    assert all(r["runs"] == [] for r in found.collect())
    by_id = {r["doc_id"]: (r["n_words"], r["collapsed"]) for r in found.collect()}
    assert by_id[1] == by_id[2] == by_id[3] == (0, "") and by_id[4] == (2, "same text")
    assert by_id[5] == (30_000, odd_rows[-1][1])
    assert find_periodic_runs(table(spark, odd_rows).limit(0)).collect() == []
    spaced = table(spark, [(1, "a\x0bb\x1cc d\n e")])
    assert find_periodic_runs(spaced).first()["collapsed"] == "a b\x1cc d e"
