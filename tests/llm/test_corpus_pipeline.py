"""Each stage of the corpus pipeline on documents of which it must drop or change some."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martlet.llm.texts import held_out
from tests.llm.conftest import prose
from tests.llm.test_jobs import write_tables

PASSAGE = prose(7000, 30)
COPY = prose(7001, 80)
ODD = [(1, None), (2, ""), (3, " \n"), (None, "a text without an id")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with insults (made up for the test), near copies, a benchmark passage and an address."""
    rng, rows, labels = random.Random(3), [], []
    for i in range(100, 500):
        words, toxic = prose(i, 50).split(), i % 4 == 0
        for _ in range(5 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["idiot", "moron", "blockhead"]))
        rows.append((i, " ".join(words)))
        labels.append((i, 1, int(toxic)))
    rows += [(1000, COPY), (1001, COPY), (1002, f"{COPY} end"), (1003, f"{prose(8, 40)} {PASSAGE}"), (1004, f"{prose(9, 40)} me@mail.example")]
    rows += [*ODD, (1000, COPY)]
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), rows, [("a", PASSAGE)], labels)


def by_stage(spark, folder, name):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert kept.columns == docs.columns
    rows = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert all(row in rows for row in ODD)
    return rows, [(r["doc_id"], r["text"]) for r in docs.collect()]


def test_toxic_documents_go(spark, folder):
    rows, _ = by_stage(spark, folder, "toxicity")
    kept = {i for i, _ in rows}
    fresh = spark.range(100, 500).where(held_out(F.col("id"))).collect()
    wrong = [r["id"] for r in fresh if (r["id"] in kept) == (r["id"] % 4 == 0)]
    assert len(wrong) <= 0.03 * len(fresh)
    assert {1000, 1001, 1002, 1003, 1004} <= kept


def test_one_of_each_group_stays(spark, folder):
    rows, before = by_stage(spark, folder, "near duplicates")
    assert [i for i, _ in rows if i in (1000, 1001, 1002)] == [1000]
    assert len(rows) == len(before) - 3


def test_documents_with_passages_go(spark, folder):
    rows, before = by_stage(spark, folder, "contamination")
    assert sorted(rows, key=str) == sorted((row for row in before if row[0] != 1003), key=str)


def test_addresses_are_replaced(spark, folder):
    rows, before = by_stage(spark, folder, "personal data")
    expected = [(i, text and text.replace("me@mail.example", "[EMAIL]")) for i, text in before]
    assert sorted(rows, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_results_are_read_without_python_processes(spark, folder, tokenizers, capsys, name):
    """Texts go to Python in small batches only while a stage runs, not when its result is written."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    dict(corpus_pipeline.STAGES)[name](spark, docs, folder).explain()
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan or "FileScan" in plan
    assert "Python" not in plan and "ExistingRDD" not in plan


def test_all_stages_in_order(spark, folder, tokenizers):
    packed = corpus_pipeline.run(spark, folder).collect()
    ids = [r["doc_id"] for r in packed]
    assert {1, 2, 3, None, 1000, 1004} <= set(ids) and not {1001, 1002, 1003} & set(ids)
    assert ids.count(1000) == 1
    used = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(used.values()) <= 4096
