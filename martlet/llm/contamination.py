"""Benchmark passages in training documents, found through a positional index.

The index is a table of postings: for each segment of a few thousand
documents and each benchmark word, the places of that word.  A passage is
looked up from its rarest word on: only segments with that word are searched,
and there the places of the next rarest words, shifted by their distance in
the passage, are intersected with what is left, which is mostly nothing after
the first few.  Allowing every word to be a few places off gives proximity
matches by the same intersection.

Passages, like postings, are rows of a table, so neither documents nor
benchmark pass through the Spark driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.texts import SLOTS, as_bytes, lists, release_memory, slices, stored, temporary_tables, without

WINDOW = 10
NEAR = 2  # places that each word of a proximity match may be off
PASSAGES = 100_000  # passages that one task looks up in a segment
_ROW = 32  # a place is the document's row in its segment, shifted by so many bits, plus the word's number

_SEPARATORS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
_WORDS = _SEPARATORS.lower()

MATCH = "segment long, row long, passage binary, exact boolean, ranges array<struct<first:long,last:long>>"
INDEX = "segment long, row long, doc_id {doc_id}, n_words long, word binary, places array<long>"


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and other characters beyond ASCII; A-Z in lower case."""
    return text.translate(_WORDS).split()


def passages_of(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """All runs of ``size`` words of each item, joined by spaces; a shorter item is one run."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text")):
                words = words_of((text.as_py() or "").encode())
                starts = range(max(1, len(words) - size + 1) if words else 0)
                for part in (starts[i : i + PASSAGES] for i in range(0, len(starts), PASSAGES)):
                    runs = pa.array([b" ".join(words[start : start + size]) for start in part], pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array([item] * len(part), pa.string()), runs], ["item_id", "passage"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return items.mapInArrow(cut, "item_id string, passage binary").distinct()


def with_words(passages: DataFrame) -> DataFrame:
    """A row for each word of each passage: ``passage``, ``shift`` (the word's number) and ``word``."""
    words = F.split(F.col("passage").cast("string"), " ")
    return passages.select("passage", F.posexplode(words).alias("shift", "word")).withColumn("word", F.col("word").cast("binary"))


class _Numbers(dict):
    """Numbers words in the order in which they come; -1 for those whose slot is not wanted."""

    def __init__(self, wanted: np.ndarray):
        self.wanted = wanted
        self.names: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        if self.wanted[zlib.crc32(word) % SLOTS]:
            self.names.append(word)
            number = len(self.names) - 1
        else:
            number = -1
        self[word] = number
        return number


def build_index(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Postings of the ``word``s in all documents, and a row for each document, as one stored table.

    A document's row has ``segment``, ``row``, ``doc_id`` and ``n_words``; a
    posting has ``segment``, ``word`` and ``places``.  Words are told apart by
    one of ``SLOTS`` hash slots, so the tasks get a filter of fixed size and
    the index may hold some words that were not asked for.
    """
    wanted = np.zeros(SLOTS, bool)
    wanted[[row[0] for row in words.select(F.crc32("word") % SLOTS).distinct().collect()]] = True

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text")):
                words = [words_of(text) for text in as_bytes(texts)]
                lengths = np.array([len(w) for w in words], np.int64)
                numbers = _Numbers(wanted)
                ids = np.fromiter((numbers[w] for text in words for w in text), np.int64, int(lengths.sum()))
                names = pa.array(numbers.names, pa.binary())
                rows = np.repeat(np.arange(len(words)), lengths)
                place = (rows << _ROW) + np.arange(len(ids)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                order = np.argsort(ids, kind="stable")[np.count_nonzero(ids < 0) :]
                present, sizes = np.unique(ids[order], return_counts=True)
                n, m, segment = len(words), len(present), next(segments)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n + m, segment)),
                        pa.concat_arrays([pa.array(np.arange(n)), pa.nulls(m, pa.int64())]),
                        pa.concat_arrays([batch.column("doc_id").slice(done, n), pa.nulls(m, batch.column("doc_id").type)]),
                        pa.concat_arrays([pa.array(lengths), pa.nulls(m, pa.int64())]),
                        pa.concat_arrays([pa.nulls(n, pa.binary()), names.take(pa.array(present))]),
                        pa.concat_arrays([pa.nulls(n, pa.list_(pa.int64())), lists(place[order], sizes)]),
                    ],
                    ["segment", "row", "doc_id", "n_words", "word", "places"],
                )
                done += n
            release_memory()

    schema = INDEX.format(doc_id=docs.schema["doc_id"].dataType.simpleString())
    return stored(docs.select("doc_id", "text").mapInArrow(index, schema), "postings")


def places_of(window: list[tuple[bytes, int]], places: dict[bytes, np.ndarray], off: int = 0) -> np.ndarray:
    """Where a window starts, given its words with their distance from the start, rarest first."""
    first, shift = window[0]
    starts = places.get(first, np.empty(0, np.int64)) - shift
    for word, shift in window[1:]:
        if not len(starts):
            break
        there = places.get(word)
        if there is None:
            return starts[:0]
        wanted = starts + shift
        at = np.searchsorted(there, wanted - off)
        starts = starts[np.abs(there[np.minimum(at, len(there) - 1)] - wanted) <= off]
    return starts


def planned(passages: DataFrame, postings: DataFrame) -> DataFrame:
    """Each passage whose words all occur in the index, with its rarest ``word`` and all ``shifts``, rarest word first."""
    totals = postings.groupBy("word").agg(F.sum(F.size("places")).alias("n"))
    ordered = F.array_sort(F.collect_list(F.struct("n", "shift", "word")))
    return (
        with_words(passages.select("passage").distinct()).join(totals, "word", "left")
        .groupBy("passage").agg(ordered.alias("order"), F.count_if(F.col("n").isNull()).alias("unknown"))
        .where("unknown = 0").select("passage", F.col("order")[0]["word"].alias("word"), F.col("order.shift").alias("shifts"))
    )


def _look_up(postings: DataFrame, passages: DataFrame, near: int) -> DataFrame:
    """Where passages occur.

    Per segment and document, a row without ``passage`` has the word ranges of
    exact matches; a row for each passage tells whether it matches exactly or
    only by proximity.  A segment in which very many passages could occur is
    searched in several parts, each with its own copy of the postings.
    """
    plans = stored(planned(passages, postings), "searches")
    possible = plans.join(postings.select("segment", "word"), "word").drop("word")
    parts = possible.groupBy("segment").agg(F.ceil(F.count("*") / PASSAGES).alias("parts"))
    part = F.pmod(F.xxhash64("passage"), F.col("parts"))
    searches = possible.join(parts, "segment").select(F.col("segment").alias("segment"), part.alias("part"), "passage", "shifts")
    copies = postings.join(parts, "segment").select(
        F.col("segment").alias("segment"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "word", "places"
    )

    def match(searches: pd.DataFrame, segment: pd.DataFrame) -> pd.DataFrame:
        places = dict(zip(map(bytes, segment["word"]), segment["places"]))
        found: dict[tuple[int, bytes], bool] = {}
        ranges: dict[int, list[tuple[int, int]]] = {}
        for passage, shifts in zip(searches["passage"], searches["shifts"]):
            words = passage.split(b" ")
            order = [(words[shift], shift) for shift in shifts.tolist()]
            close = places_of(order, places, near)
            for start in close.tolist():
                found.setdefault((start + order[0][1] >> _ROW, passage), False)
            for start in places_of(order, places).tolist() if len(close) else ():
                first = start & (1 << _ROW) - 1
                found[start >> _ROW, passage] = True
                ranges.setdefault(start >> _ROW, []).append((first, first + len(order)))
        rows = [(row, passage, exact, []) for (row, passage), exact in found.items()]
        rows += [(row, None, None, [{"first": a, "last": b} for a, b in merged(r)]) for row, r in ranges.items()]
        matches = pd.DataFrame(rows, columns=["row", "passage", "exact", "ranges"])
        matches.insert(0, "segment", searches["segment"].iloc[0] if len(searches) else 0)
        return matches

    key = ["segment", "part"]
    return searches.groupBy(*key).cogroup(copies.groupBy(*key)).applyInPandas(match, MATCH)


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``ranges`` (end exclusive) without overlaps."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, near: int = NEAR) -> DataFrame:
    """Benchmark passages in every document.

    ``benchmark`` has ``item_id`` and ``text``.  An item's passages are its
    runs of ``window`` words; an item of fewer words is one passage.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``items``
    (sorted ids of the items with a passage in the document), ``ranges`` (the
    words in these passages: first and last, end exclusive) and ``near_items``
    (items of which a passage occurs with words up to ``near`` places off,
    but none exactly).  Null and empty texts have no words and match nothing;
    so do items without words.  Items that share an id count as one; passages of
    items without an id are in ``ranges`` only.  Other columns are not read.
    """
    passages = stored(passages_of(benchmark, window), "passages")
    index = build_index(docs, with_words(passages))
    matches = _look_up(index.where("word is not null"), passages, near)
    exact = F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id"))))
    by_document = (
        matches.join(passages, "passage", "left").groupBy("segment", "row")
        .agg(exact.alias("items"), F.flatten(F.collect_list("ranges")).alias("ranges"), F.collect_set("item_id").alias("all"))
        .select("segment", "row", "items", "ranges", F.array_sort(F.array_except("all", "items")).alias("near_items"))
    )
    documents = index.where("word is null").select("segment", "row", "doc_id", "n_words")
    return documents.join(by_document, ["segment", "row"], "left").select(
        "doc_id", "n_words",
        *(F.coalesce(c, F.array().cast(by_document.schema[c].dataType)).alias(c) for c in ("items", "ranges", "near_items")),
    )


def words_covered(ranges: str) -> Column:
    """Number of words that lie in at least one of the ranges."""
    places = F.flatten(F.transform(ranges, lambda r: F.sequence(r["first"], r["last"] - 1)))
    return F.size(F.array_distinct(places)).cast("long")


def without_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without those that hold a passage of the benchmark; all columns are returned.

    Whether a document goes depends on its text alone, so rows without or with
    repeated ids are told apart.
    """
    text = F.md5(F.col("text").cast("binary"))
    with temporary_tables(docs.sparkSession):
        found = find_contamination(docs.select(text.alias("doc_id"), "text"), benchmark, window, near=0)
        hit = found.where((F.size("ranges") > 0) & F.col("doc_id").isNotNull())
        dropped = stored(hit.select(F.col("doc_id").alias("key")).distinct(), "contaminated", lasting=True)
    return without(docs, F.coalesce(text, F.lit("")), dropped)
