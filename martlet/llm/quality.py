"""Quality rules applied as a short-circuit cascade.

A document is rejected by the first rule that it fails, and later rules do
not look at it.  Which order is cheapest depends on the corpus, so every
rule's cost and selectivity are measured on a sample first and the rules run
by rejections per second.  The order changes the time only, not the verdict.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.texts import as_bytes, bounded_sample, text_function

SAMPLE_DOCUMENTS = 2_000
MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\r\x0b\x0c"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_ASCII_NOT_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """Words that lie in a window of ``size`` words found at least twice."""
    runs = len(words) - size + 1
    if runs < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    window = ids[:runs]
    for i in range(1, size):  # renumbered each time, so the product never overflows
        window = np.unique(window * len(number) + ids[i : i + runs], return_inverse=True)[1]
    repeated = np.flatnonzero(np.bincount(window)[window] > 1)
    covered = np.zeros(len(words), bool)
    for i in range(size):
        covered[repeated + i] = True
    return int(covered.sum())


class Text:
    """A text with the measures that rules share, each computed when first asked for."""

    def __init__(self, data: bytes, characters: int):
        self.data, self.characters = data, characters

    @cached_property
    def words(self) -> list[bytes]:
        """Runs of characters other than ASCII white space."""
        return self.data.split()

    @cached_property
    def word_chars(self) -> int:
        """Characters in words."""
        return self.characters - len(self.data) + len(self.data.translate(None, SPACE))

    @cached_property
    def n_symbols(self) -> int:
        """Characters that prose seldom has."""
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines with at least one word."""
        return [line for line in self.data.split(b"\n") if line.strip(SPACE)]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in three-word windows that occur again."""
        return repeated_window_words(self.words)

    @cached_property
    def base_failed(self) -> bool:
        """Too short, or mostly repetition."""
        n = len(self.words)
        return n < MIN_WORDS or 100 * self.n_repeat_words > 50 * n


@dataclass(frozen=True)
class Rule:
    """Rejects texts for which ``fails`` is true."""

    name: str
    fails: Callable[[Text], bool]


def _mostly_capitals(text: Text) -> bool:
    letters = text.data.translate(None, _ASCII_NOT_LETTERS)
    return 2 * (len(letters) - len(letters.translate(None, _UPPER))) > len(letters)


def _few_words_with_letters(text: Text) -> bool:
    with_letter = sum(1 for w in text.words if w.translate(None, _ASCII_NOT_LETTERS))
    return with_letter < 0.8 * len(text.words)


def _one_word_dominates(text: Text) -> bool:
    return max(Counter(text.words).values(), default=0) > 0.3 * len(text.words)


RULES = (
    Rule("symbols", lambda t: t.n_symbols > 0.1 * len(t.words)),
    Rule("word length", lambda t: not 2 * len(t.words) <= t.word_chars <= 15 * len(t.words)),
    Rule("duplicate lines", lambda t: t.n_dup_lines > 0.3 * len(t.lines)),
    Rule("capitals", _mostly_capitals),
    Rule("words without letters", _few_words_with_letters),
    Rule("one word", _one_word_dominates),
)


def _texts(texts: pa.Array) -> list[Text]:
    return [Text(*x) for x in zip(as_bytes(texts), pc.fill_null(pc.utf8_length(texts), 0).to_pylist())]


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample: int = SAMPLE_DOCUMENTS) -> list[Rule]:
    """``rules`` by rejections per second on about ``sample`` documents that pass the base rules, best first."""

    def measure(texts: pa.Array) -> pa.Array:
        rows = []
        for text in _texts(texts):
            row = []
            for rule in () if text.base_failed else rules:
                fresh = Text(text.data, text.characters)
                began = time.perf_counter()
                failed = rule.fails(fresh)
                row.append({"seconds": time.perf_counter() - began, "failed": int(failed)})
            rows.append(row)
        return pa.array(rows, pa.list_(pa.struct([("seconds", pa.float64()), ("failed", pa.int64())])))

    measured = text_function(measure, "array<struct<seconds:double,failed:long>>")
    totals = (
        bounded_sample(docs.select("text"), "text", sample)
        .select(F.posexplode(measured("text")).alias("rule", "m"))
        .groupBy("rule").agg(F.sum("m.failed").alias("failed"), F.sum("m.seconds").alias("seconds")).collect()
    )
    gain = {row["rule"]: row["failed"] / max(row["seconds"], 1e-9) for row in totals}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain.get(i, 0.0))]


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def quality_checker(rules: Sequence[Rule]):
    """A Spark function of a text column: the base measures and the cascade's verdict."""
    kind = pa.struct([*((m, pa.int64()) for m in MEASURES), ("base_failed", pa.bool_()), ("kept", pa.bool_())])

    def check(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                {
                    "n_words": len(t.words), "word_chars": t.word_chars, "n_symbols": t.n_symbols,
                    "n_dup_lines": t.n_dup_lines, "n_repeat_words": t.n_repeat_words, "base_failed": t.base_failed,
                    "kept": not t.base_failed and not any(rule.fails(t) for rule in rules),
                }
                for t in _texts(texts)
            ],
            kind,
        )

    return text_function(check, f"struct<{','.join(f'{m}:long' for m in MEASURES)},base_failed:boolean,kept:boolean>")


def check_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measures and verdict of every document.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under 50 words, or over half of them repeated) and
    ``kept`` (passes the base rules and all ``rules``).  A null or empty text
    has no words and fails.  Other columns are not read.
    """
    check = quality_checker(order_rules(docs, rules))
    return docs.select("doc_id", check("text").alias("q")).select("doc_id", "q.*")
