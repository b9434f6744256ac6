"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from martlet.llm import spelling
from martlet.llm.spelling import affected, decompose, group_spellings
from tests.llm.conftest import table

SYLLABLES = ["ti", "on", "er", "ing", "a", "é", "th"]


def variants(word):
    """All words one letter away, of the letters that the test uses."""
    letters = sorted(set("".join(SYLLABLES)) | {"x", "É"})
    out = {word[:i] + word[i + 1 :] for i in range(len(word))}
    out |= {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    out |= {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in letters}
    return out - {word}


def plain_groups(texts):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate(lower)))
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in variants(w) if v in n] for w in n}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-n[v], v), default=None)
        if best and n[best] >= 5 * n[w]:
            form[w] = best
    rows = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return rows


def made_up_texts():
    """Words of a few syllables with slips of one letter, some far more frequent than others."""
    rng = random.Random(3)
    words = ["".join(rng.choices(SYLLABLES, k=rng.randrange(3, 8))) for _ in range(400)]
    for word in words[:200]:
        words.append(rng.choice(sorted(variants(word))))
        words.append(rng.choice(sorted(variants(words[-1]))))
    texts = []
    for i, word in enumerate(words):
        texts.append(f"{word.upper() if i % 7 == 0 else word.capitalize()}, " * rng.choice([3, 5, 6, 30, 160, 900]))
    return texts


@pytest.mark.parametrize("long_list", [spelling.LONG_LIST, 3])
def test_all_variants_are_found(spark, odd_rows, monkeypatch, long_list):
    monkeypatch.setattr(spelling, "LONG_LIST", long_list)
    texts = made_up_texts()
    rows = [*enumerate(texts, 100), *odd_rows, (6, "ab" * 40_000 + " x" * 4), (7, ("ab" * 2_000 + " ") * 5)]
    found = group_spellings(table(spark, rows))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows_found = [tuple(r) for r in found.collect()]
    expected = plain_groups([*texts, ("ab" * 2_000 + " ") * 5])
    assert len(rows_found) == len(expected) and set(rows_found) == expected
    assert sum(r[1] is not None for r in rows_found) > 50 and any(r[1] not in (None, r[2]) for r in rows_found)


def test_one_letter_leaves_a_gram_in_place():
    rng = random.Random(4)
    for _ in range(2000):
        word = "".join(rng.choices("ab", k=rng.randrange(6, 14)))
        other = rng.choice(sorted(variants(word)))
        shorter, longer = sorted([word, other], key=len)
        longest = min(spelling.LONGEST, (len(shorter) + 2) // 2)
        frequent = {"".join(rng.choices("^ab", k=rng.randrange(2, 7))) for _ in range(40)}
        a, b = decompose(shorter, longest, frequent), decompose(longer, longest, frequent)
        shared = {g for g in a if g in b or (len(shorter) < len(longer) and (g[0] + 1, g[1]) in b)}
        assert len(shared) >= max(1, len(a) - affected(a, longest))


def test_empty_tables_have_no_words(spark, odd_rows):
    assert group_spellings(table(spark, odd_rows).limit(0)).collect() == []
    assert group_spellings(table(spark, odd_rows)).collect() == []
    with pytest.raises(ValueError):
        group_spellings(table(spark, odd_rows), least_letters=1)
