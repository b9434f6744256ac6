"""The corpus jobs over small table folders: their columns against plain Python, and empty tables."""

from __future__ import annotations

import hashlib
import re

import pytest

from martlet.llm import jobs
from tests.llm.conftest import prose
from tests.llm.test_learned import plain_spans

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text: str) -> str:
    """A-Z in lower case, other letters as they are."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def write_tables(spark, folder, rows, items=(), labels=(), pages=()) -> str:
    """Table files as the jobs read them."""
    documents = [(i, text, "en", "web", len(text or "")) for i, text in rows]
    for name, data, schema in [
        ("documents", documents, DOCUMENTS), ("benchmark", items, "item_id string, text string"),
        ("labels", labels, "doc_id long, quality int, toxic int"), ("pages", pages, "page_id long, url string, html string"),
    ]:
        spark.createDataFrame(list(data), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_contamination_columns(spark, tmp_path):
    items = [(f"item{i}", prose(50 + i, 4 + 3 * i, vocabulary=30)) for i in range(6)] + [("É1", "Größe ÉTÉ 7")]
    rows = [(i, f"{prose(i, 40)}, {items[i % 7][1].upper() if i % 3 else ''}! {prose(i + 99, 5)}") for i in range(30)]
    rows += [(90, None), (91, ""), (92, "größe Été 7"), (93, "so größe ÉTÉ 7, twice: grÖße")]
    found = jobs.find_contamination(spark, write_tables(spark, tmp_path, rows, items)).collect()
    actual = {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) for r in found}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        words, hit, names = WORD.findall(lowered(text or "")), set(), set()
        for name, item in items:
            item = WORD.findall(lowered(item))
            for passage in (item[i : i + 10] for i in range(max(1, len(item) - 9))):
                for start in range(len(words) - len(passage) + 1):
                    if words[start : start + len(passage)] == passage:
                        hit.update(range(start, start + len(passage)))
                        names.add(name)
        assert actual[doc_id] == (len(words), len(hit), len(names), sha256(",".join(sorted(names))), bool(hit)), text
    assert sum(r["contaminated"] for r in found) > 10


def test_personal_data_columns(spark, tmp_path):
    # Addresses and numbers are made up or reserved for examples.
    rows = [
        (1, "é a@b.example, 192.0.2.1 and 192.0.2.2"), (2, "call +1 (555) 010-9999 or pay with 4111 1111 1111 1111"),
        (3, "nothing 1.2.3"), (4, None), (5, ""), (6, "+4111111111111111 x@y.example.org"),
    ]
    found = {r["doc_id"]: r for r in jobs.find_personal_data(spark, write_tables(spark, tmp_path, rows)).collect()}
    for doc_id, text in rows:
        spans, row = plain_spans(text or ""), found[doc_id]
        assert row["base_sha256"] == sha256(spans)
        assert [row[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [
            sum(s.startswith(kind) for s in spans.split(",")) for kind in ("email", "ip", "card", "phone")
        ]
        assert set(filter(None, spans.split(","))) <= set(row["spans"].split(","))


def test_near_duplicate_columns(spark, tmp_path):
    rows = []
    for i in range(12):
        words = prose(i, 60).split()
        rows += [(100 * i + k, " ".join(words[:at] + ["new"] * (k > 0) + words[at:])) for k, at in enumerate((0, 20, 40))]
    rows += [(1, "too short"), (2, "Too  short"), (3, None), (4, " \n")]
    found = jobs.find_near_duplicates(spark, write_tables(spark, tmp_path, rows)).collect()
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text or ""))
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:  # smallest id spreads over links, one step at a time
        spread = {
            i: min([component[i], *(component[j] for j in sets if a & sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]))])
            for i, a in sets.items()
        }
        if spread == component:
            break
        component = spread
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(s), component[i], component[i] == i) for i, s in sets.items()
    }
    assert sum(not r["kept"] for r in found) > 10


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), [])


@pytest.mark.parametrize("job", [
    jobs.find_contamination, jobs.check_quality, jobs.identify_languages, jobs.find_personal_data, jobs.score_toxicity,
    jobs.assign_shards, jobs.find_near_duplicates, jobs.find_licences, jobs.judge_urls, jobs.group_spellings,
])
def test_empty_tables_give_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


@pytest.mark.parametrize("job", [jobs.count_tokens, jobs.pack_sequences])
def test_empty_tables_have_no_tokens(spark, empty, tokenizers, job):
    assert job(spark, empty).collect() == []
