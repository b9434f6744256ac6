"""Near-duplicate groups against all pairs compared one by one."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlet.llm import near_duplicates as near
from martlet.llm.components import connected_components
from martlet.llm.near_duplicates import _parity, near_duplicates, without_near_duplicates
from martlet.llm.texts import among, stored, without
from tests.llm.conftest import prose, table


def _groups(rows, size):
    """The smallest id reachable over pairs with a similarity of 0.8."""
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in sets}


def _edited(text, changes, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10_000)}"
    return " ".join(words)


@pytest.mark.parametrize("crowded", [near.CROWDED, 1])
def test_groups_match_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(near, "CROWDED", crowded)
    base = prose(7, 150)
    texts = [base, base.upper(), "a b", "A B", "a", *(_edited(base, n % 7, n) for n in range(30)), *(prose(n, 60) for n in range(9, 20))]
    rows = [*enumerate(texts), (900, None), (901, ""), (902, "  \n")]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(table(spark, rows), 4).collect()}
    assert found == _groups(rows, 4)


def _from_template(template, i, own):
    """The template with a passage of ``own`` words that no other text has, at one end or the other."""
    passage = " ".join(f"t{i}x{k}" for k in range(own))
    return f"{passage} {template}" if i % 2 else f"{template} {passage}"


def test_texts_just_below_the_threshold_are_not_compared_with_each_other(spark, monkeypatch):
    """Texts share 87 of 100 shingles with each other, a similarity of 0.77; a few have a near copy of their own."""
    compared = []
    plain = near._by_rare_shingles
    monkeypatch.setattr(near, "_by_rare_shingles", lambda *args: compared.append(plain(*args)) or compared[-1])
    monkeypatch.setattr(near, "CROWDED", 20)
    template = prose(3, 90, 100_000)
    texts = [_from_template(template, i, 13) for i in range(120)]
    texts += [f"{text} more" if i % 2 else f"more {text}" for i, text in enumerate(texts[:10])]
    found = near_duplicates(table(spark, enumerate(texts)), 4).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i if i < 120 else i - 120 for i in range(130)}
    assert len(compared) == 1 and compared[0].count() <= 130


def test_odd_rows_stay_and_repeated_ones_go(spark, odd_rows):
    docs = table(spark, odd_rows)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    expected = {(i, text) for i, text in odd_rows}
    assert sorted(kept.select("doc_id", "text").collect(), key=str) == sorted(expected, key=str)
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r["node"]: r["root"] for r in found} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}
    assert len(found) == 71


def test_slot_parity_never_exceeds_the_shingles_that_differ():
    rng = np.random.default_rng(3)
    for n in [0, 1, 30, 200, 3000]:
        left, extra = (np.unique(rng.integers(0, 1 << 64, k, dtype=np.uint64)) for k in (n, 40))
        right = np.unique(np.concatenate([left[n // 9 :], extra]))
        differ = _parity(left) ^ _parity(right)
        assert np.unpackbits(differ.view(np.uint8)).sum() <= len(np.setxor1d(left, right))


def test_few_rows_are_shuffled_for_many_keys(spark):
    keys, rows = spark.range(300_000).select(F.col("id").alias("key")), spark.range(290_000, 400_000)
    found = among(rows, F.col("id"), keys)
    assert found.where("id < 300000").count() == 10_000
    assert found.count() < 10_000 + 5_000
    assert without(rows, F.col("id"), keys).agg(F.min("id"), F.count("*")).first()[:] == (300_000, 100_000)


def test_whole_sets_are_only_kept_for_texts_that_may_be_linked(spark, monkeypatch):
    columns = []
    monkeypatch.setattr(near, "stored", lambda df, *args, **kwargs: columns.append(df.columns) or stored(df, *args, **kwargs))
    texts = [prose(n, 60, 100_000) for n in range(5)]
    assert near_duplicates(table(spark, enumerate(texts))).where("kept").count() == 5
    assert columns and not any("shingles" in names for names in columns)
