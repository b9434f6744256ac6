"""Benchmark passages in documents against a search in the plain word lists."""

from __future__ import annotations

from martlet.llm import contamination
from martlet.llm.contamination import find_contamination, without_contamination, words_covered
from tests.llm.conftest import prose, table

ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"


def test_passages_short_items_and_proximity(spark, odd_rows, monkeypatch):
    rows = [
        (10, f"before {ITEM} after"), (11, f"x {ITEM.upper().replace(' ', ', ')}! {ITEM}"), (12, " ".join(ITEM.split()[:9])),
        (13, ITEM.replace("epsilon", "epsilon word")), (14, "say TINY item now"), (15, "other nameless item"), *odd_rows,
    ]
    items = [("a", ITEM), ("b", "tiny item"), ("c", None), ("d", "..."), ("e", prose(1, 40)), ("a", "nowhere to be found"), (None, "other NAMELESS item")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for passages in (contamination.PASSAGES, 3):  # a segment's passages at once, then in several parts
        monkeypatch.setattr(contamination, "PASSAGES", passages)
        found = find_contamination(table(spark, rows), benchmark).select("*", words_covered("ranges").alias("hit")).collect()
        assert len(found) == len(rows)
        by_id = {r["doc_id"]: (r["n_words"], r["hit"], r["items"], r["near_items"]) for r in found}
        assert by_id[10] == (14, 12, ["a"], [])
        assert by_id[11] == (25, 24, ["a"], [])
        assert by_id[12] == (9, 0, [], [])
        assert by_id[13] == (13, 0, [], ["a"])
        assert by_id[14] == (4, 2, ["b"], [])
        assert by_id[15] == (3, 3, [], [])
        assert by_id[5] == (30_000, 40, ["e"], [])
        assert by_id[1] == by_id[2] == by_id[3] == (0, 0, [], [])


def test_a_word_alone_in_the_last_document_is_no_proximity_match(spark):
    rest = ITEM.replace("alpha ", "")
    docs = table(spark, [(1, f"{rest} {rest}"), (2, "some other text with alpha")]).coalesce(1)
    found = find_contamination(docs, spark.createDataFrame([("a", ITEM)], "item_id string, text string")).collect()
    assert {r["doc_id"]: r["near_items"] for r in found}[2] == []


def test_clean_documents_stay(spark, odd_rows):
    docs = table(spark, [(10, ITEM), *odd_rows])
    benchmark = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    kept = without_contamination(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(kept.select("doc_id", "text").collect(), key=str) == sorted(odd_rows, key=str)
    assert without_contamination(docs, benchmark.limit(0)).count() == len(odd_rows) + 1
    assert find_contamination(docs.limit(0), benchmark).count() == 0


def test_equal_to_a_search_in_word_lists(spark):
    """Few distinct words, so passages overlap, repeat and nearly match all over the documents."""
    docs = [(i, prose(i, 300 + 7 * i, vocabulary=4)) for i in range(40)]
    items = [(f"item{i}", prose(100 + i, 3 + i, vocabulary=4)) for i in range(12)]
    found = find_contamination(table(spark, docs), spark.createDataFrame(items, "item_id string, text string"), window=5)
    actual = {r["doc_id"]: (r["hit"], r["items"]) for r in found.select("*", words_covered("ranges").alias("hit")).collect()}
    for doc_id, text in docs:
        words, hit, names = text.split(), set(), set()
        for name, item in items:
            item = item.split()
            for passage in (item[i : i + 5] for i in range(max(1, len(item) - 4))):
                for start in range(len(words) - len(passage) + 1):
                    if words[start : start + len(passage)] == passage:
                        hit.update(range(start, start + len(passage)))
                        names.add(name)
        assert actual[doc_id] == (len(hit), sorted(names))
