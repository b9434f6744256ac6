"""Languages, toxicity and personal data: held-out accuracy, and spans against plain patterns."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from martlet.llm.languages import best_labels, identify_languages
from martlet.llm.personal_data import estimate, find_personal_data, listed, redacted
from martlet.llm.texts import bounded_sample
from martlet.llm.toxicity import classify_toxicity
from tests.llm.conftest import table

SOUNDS = {"en": ["the", "ing", "th", "ou", "er"], "fr": ["eau", "que", "le", "é", "oi"], "ru": ["ов", "ст", "на", "ый", "про"]}


def _text(lang, words, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_languages_and_spans(spark, odd_rows):
    rows = [(i, _text(lang, 40, i), lang) for i, lang in enumerate(["en", "fr", "ru"] * 40, 100)]
    mixed = _text("fr", 30, 901) + " " + _text("en", 60, 902)
    rows += [(900, mixed, None), (901, "1234 !?", "en"), *((i, t, None) for i, t in odd_rows if i in (1, 2, 3))]
    found = {r["doc_id"]: r for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[:120])
    assert found[900]["lang_pred"] == "en" and [s["lang"] for s in found[900]["spans"]] == ["fr", "en"]
    cut = found[900]["spans"][1]["start"]
    assert abs(cut - len(mixed) + len(_text("en", 60, 902))) < 12
    assert {(found[i]["lang_pred"], found[i]["score"]) for i in (901, 1, 2, 3)} == {("und", 0.0)}
    none = identify_languages(spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string"))
    assert none.first()["lang_pred"] == "und"


def test_copies_do_not_fill_a_sample(spark):
    rows = spark.range(10_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "copy").otherwise(F.hex("id")).alias("text"))
    sample = bounded_sample(rows, F.struct("doc_id", "text"), 1000)
    assert 850 < sample.count() < 1150
    assert 500 < sample.where("text = 'copy'").count() < 830


def test_labels_are_the_best_path():
    rng = np.random.default_rng(5)
    lengths = np.array([3, 0, 6, 1])
    scores = rng.normal(size=(10, 3)).astype(np.float32) * 3
    picked, start = best_labels(scores, lengths, 2.0), 0
    for n in lengths:
        part = scores[start : start + n]
        paths = np.array(np.meshgrid(*[range(3)] * n)).reshape(n, -1).T if n else np.zeros((1, 0), int)
        value = lambda path: part[np.arange(n), path].sum() - 2.0 * np.count_nonzero(np.diff(path))
        assert np.isclose(value(picked[start : start + n].astype(int)), max(map(value, paths)), atol=1e-4)
        start += n


def test_labels_of_more_than_128_languages():
    scores = np.zeros((4, 200), np.float32)
    scores[:2, 150], scores[2:, 199] = 9, 9
    assert best_labels(scores, np.array([4]), 2.0).tolist() == [150, 150, 199, 199]


def test_toxicity_on_held_out_documents(spark, odd_rows):
    rng = random.Random(2)
    rows, labels = list(odd_rows), []
    for i in range(100, 700):
        words, toxic = _text("en", 50, i).split(), i % 4 == 0
        for _ in range(4 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["idiot", "moron", "Loser", "blockhead"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    found = classify_toxicity(table(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    truth = dict(labels)
    held = [r for r in found if r["held_out"] and r["doc_id"] in truth]
    assert len(held) > 50 and sum(r["predicted"] == truth[r["doc_id"]] for r in held) >= 0.97 * len(held)
    unlabelled = classify_toxicity(table(spark, rows[:3]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r["score"] for r in unlabelled.collect()] == [0.0] * 3


# Addresses and numbers below are made up or reserved for examples.
CASES = {
    "mail a.b@mail.example.com, ü x@y": "email:5:25",
    "at 192.0.2.17 not 300.1.1.1 nor 1.2.3": "ip:3:13",
    "card 4111 1111 1111 1111 or 4111 1111 1111 1112": "card:5:24",
    "call +1 (555) 010-9999 now": "phone:5:22",
    "b@c.example.d@e.example.com": "email:0:13",
    "8" * 30_000 + " a@b.example": "email:30001:30012",
}


def test_personal_data_spans(spark, odd_rows):
    rows = [*enumerate(CASES, 10), *odd_rows]
    strict = F.filter("spans", lambda s: s["strict"])
    found = {r["doc_id"]: r["s"] for r in find_personal_data(table(spark, rows)).select("doc_id", listed(strict).alias("s")).collect()}
    assert [found[i] for i in range(10, 16)] == list(CASES.values())
    assert {found[i] for i, _ in odd_rows} == {""}


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def plain_spans(text):
    """Valid matches of each pattern, searched one after the other."""
    out = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            valid = {
                "email": True, "ip": kind != "ip" or all(int(part) <= 255 for part in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15,
            }
            if valid[kind]:
                out.append((m.start(), k, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for _, _, s in sorted(out))


def test_strict_spans_equal_plain_patterns(spark):
    """Random texts, and one with more matches than are handled at a time; all numbers are made up."""
    rng = random.Random(9)
    pieces = ["1.2.3.4", "300.1.1.1", "a@b.example", "@", ".", "+49 (30) 1234567", "4111 1111 1111 1111", "79927398713", " ", "-", "é", "9", "\n", "x"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 25))) for _ in range(800)]
    texts.append(" ".join(f"{i % 256}.7.{i % 311}.1, u{i}@mail.example;" for i in range(3000)))
    strict = F.filter("spans", lambda s: s["strict"])
    found = {r["doc_id"]: r["s"] for r in find_personal_data(table(spark, enumerate(texts))).select("doc_id", listed(strict).alias("s")).collect()}
    for i, text in enumerate(texts):
        assert found[i] == plain_spans(text), text[:200]


def test_many_spans_are_redacted(spark):
    text = "é " + "; ".join(f"10.0.{i % 256}.1 or a{i}@mail.example" for i in range(700)) + " end"
    expected = "é " + "; ".join(["[IP] or [EMAIL]"] * 700) + " end"
    assert redacted(table(spark, [(1, text)])).first()["text"] == expected


def test_secrets_are_found(spark):
    # Made-up secrets for the test.
    texts = [f'token = "{i:08x}aaaabbbbccccdddd0123456789abcdef"' for i in range(20)] + ["key: see the list of interesting-things"]
    found = find_personal_data(table(spark, enumerate(texts))).select("doc_id", listed(F.col("spans")).alias("s")).collect()
    assert {r["doc_id"]: r["s"] for r in found} == {i: "secret:9:49" if i < 20 else "" for i in range(21)}


def test_no_documents_hold_no_personal_data(spark):
    assert find_personal_data(table(spark, [(1, None)]).limit(0)).collect() == []
    assert redacted(table(spark, [(1, None)]).limit(0)).collect() == []


def test_redaction_keeps_rows_and_columns(spark, odd_rows):
    docs = table(spark, [(10, "é a@b.example 192.0.2.1."), *odd_rows])
    found = redacted(docs)
    assert found.columns == docs.columns
    expected = [(10, "é [EMAIL] [IP]."), *odd_rows]
    assert sorted(found.select("doc_id", "text").collect(), key=str) == sorted(expected, key=str)


def test_labeler_reliability_is_found_from_agreement():
    counts = {}
    rng = random.Random(4)
    for _ in range(5000):
        right = rng.random() < 0.5
        votes = tuple((1 if right else -1) * (1 if rng.random() < p else -1) for p in (0.95, 0.9, 0.5))
        counts[votes] = counts.get(votes, 0) + 1
    found = estimate(counts)
    assert found[1, 1, -1] > 0.9 and found[-1, -1, 1] < 0.1
