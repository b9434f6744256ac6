"""Periodic runs of words: passages that repeat themselves over and over.

For each power of two, every word position gets a number that names the
factor of that many words starting there; two names of one size make a name of
the next.  Where a factor comes again within twice its length, the distance to
its next occurrence is proposed as a period.  Inside a run these occurrences
form arithmetic progressions, so positions side by side that propose the same
period are one run, and its end follows from the last of them.

A run of period p shows at the smallest power of two that is no less than p:
there a factor holds a whole period, so its next occurrence in the run is
exactly p words on.  This needs runs of three periods or more, and finds each
of them once.  Names of factors that occur once in a text are dropped on the
way, so ordinary prose costs little more than counting its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martlet.llm.texts import as_bytes, text_function

ONCE = -1  # names a factor that occurs once


class WordNumbers(dict):
    """Numbers words in the order of their first appearance."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _named(positions: np.ndarray, keys: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions in order of their factor, the factors' names, and whether the next position has the same one."""
    order = np.argsort(keys, kind="stable")
    positions, keys = positions[order], keys[order]
    same = np.append(keys[1:] == keys[:-1], False)
    names = np.cumsum(np.append(0, ~same[:-1])) if len(keys) else keys
    repeated = same & np.append(texts[positions[1:]] == texts[positions[:-1]], False)
    return positions, np.where(repeated | np.append(False, repeated[:-1]), names, ONCE), same


def find_runs(words: np.ndarray, lengths: np.ndarray, periods: int, least: int) -> Iterator[np.ndarray]:
    """Runs in several texts side by side: arrays of (start, length, period), start counted over all texts.

    ``words`` holds the number of each word, text after text, and ``lengths``
    the texts' word counts.  A run has at least ``periods`` periods (3 or
    more) and ``least`` words.
    """
    if periods < 3:
        raise ValueError("runs of fewer than three periods are not found")
    texts = np.repeat(np.arange(len(lengths)), lengths)
    live, keys, size = np.arange(len(words)), words.astype(np.int64), 1
    longest = int(lengths.max(initial=0))
    while len(live) and size < 2 * longest // periods + 2:
        ordered, names, same = _named(live, keys, texts)
        at = np.flatnonzero(same)
        at = at[texts[ordered[at]] == texts[ordered[at + 1]]]
        start, period = ordered[at], ordered[at + 1] - ordered[at]
        near = (period <= size) & (2 * period > size)
        start, period = start[near], period[near]
        order = np.argsort(start)
        start, period = start[order], period[order]
        first = np.flatnonzero((np.diff(start, prepend=-2) != 1) | (np.diff(period, prepend=0) != 0))
        last = np.append(first[1:], len(start)) - 1
        length = start[last] - start[first] + period[first] + size if len(start) else start
        found = np.column_stack([start[first], length, period[first]])
        yield found[(length >= least) & (length >= periods * period[first])]

        name_at = np.full(len(words) + size, ONCE, np.int64)
        name_at[ordered] = names
        live = np.flatnonzero((name_at[: len(words)] != ONCE) & (name_at[size:] != ONCE))
        live = live[texts[live] == texts[live + size]]
        keys = name_at[live] * len(words) + name_at[live + size]
        size *= 2


RUNS = "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


def run_finder(periods: int, least: int):
    """A Spark function of a text column: its word count, its runs, and the text with each run cut to one period."""

    def find(texts: pa.Array) -> pa.Array:
        split = [text.split() for text in as_bytes(texts)]
        lengths = np.array([len(words) for words in split], np.int64)
        numbers = WordNumbers()
        words = np.fromiter((numbers[w] for words in split for w in words), np.int64, lengths.sum())
        ends = np.cumsum(lengths)
        found = np.concatenate([np.empty((0, 3), np.int64), *find_runs(words, lengths, periods, least)])
        found = found[np.lexsort((found[:, 2], found[:, 0]))]
        owner = np.searchsorted(ends, found[:, 0], "right")
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, found[:, 0] + found[:, 2], 1)
        np.add.at(change, found[:, 0] + found[:, 1], -1)
        dropped = np.cumsum(change)[:-1] > 0
        found[:, 0] -= (ends - lengths)[owner]
        collapsed = []
        for text, end in zip(split, ends):
            away = dropped[end - len(text) : end]
            kept = text if not away.any() else [text[i] for i in np.flatnonzero(~away)]
            collapsed.append(b" ".join(kept))
        edges = np.searchsorted(owner, np.arange(len(split) + 1)).astype(np.int32)
        runs = pa.StructArray.from_arrays([pa.array(column) for column in found.T], ["start", "length", "period"])
        columns = [
            pa.array(lengths), pa.ListArray.from_arrays(pa.array(edges), runs), pa.array(collapsed, pa.binary()).cast(pa.string())
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])

    return text_function(find, RUNS)


def find_periodic_runs(docs: DataFrame, periods: int = 4, least: int = 6) -> DataFrame:
    """Passages of every document that repeat a group of words at least ``periods`` times in a row.

    Words are split at ASCII white space and compared exactly.  A run is a
    longest stretch of words in which words ``period`` apart are equal, for
    the smallest such period; it has at least ``periods`` (3 or more) times as
    many words as its period, and at least ``least``.  The last repetition may
    be incomplete, and runs may overlap.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``runs`` (an
    array of structs ``start``, counted in words from 0, ``length`` and
    ``period``, in order of start and period) and ``collapsed``, the words
    that are left when each run keeps only its first period, joined by single
    spaces.  A null, empty or blank text has no words and no runs, and is
    empty when collapsed.  Repeated rows stay; other columns are not read.
    """
    find = run_finder(periods, least)
    return docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")
