"""Spelling variants: words of a corpus that are one letter away from each other.

The search joins words on grams of variable length.  A gram starts at every
letter; while it is frequent it grows, to at most half a word, and grams that
lie inside an earlier one are left out.  So a gram tells much about a word
even where many words are built from the same few syllables.  The dictionary
of frequent grams has a fixed bound on its size, whatever the corpus.

One letter more, less or different changes few grams of a word: no more than
end in any stretch as long as the longest gram (``affected``).  All others are
the same in both words, so two such words share at least one gram among the
``affected + 1`` rarest of each.  Only the lists of these are merged, by place
in the word, and the pairs that meet are verified.  Lists that are long all the
same are joined on the words with each letter left out in turn instead, which
finds the same pairs without comparing all with all.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.texts import as_bytes, slices, stored

# Runs of A-Z, a-z and the letters from U+00C0 to U+00FF, as UTF-8 in lower case.
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")

SHORTEST, LONGEST = 2, 8  # letters of a gram
DICTIONARY = 250_000  # bound on frequent grams
LONG_LIST = 200  # words with the same gram at the same place that are still compared with each other
KEPT_WORDS = 500_000  # distinct words counted by a task before it passes them on


def count_words(docs: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """How often each word occurs: ``word`` and ``n``, for words of enough letters and occurrences.

    Words are runs of Latin letters (A-Z and U+00C0 to U+00FF), with A-Z in
    lower case.  A null text has none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def passed_on() -> pa.RecordBatch:
            words = pa.array(list(seen), pa.binary()).cast(pa.string())
            counts = pa.array(list(seen.values()), pa.int64())
            keep = pc.greater_equal(pc.utf8_length(words), least_letters)
            seen.clear()
            return pa.RecordBatch.from_arrays([words, counts], ["word", "n"]).filter(keep)

        for batch in batches:
            for part in slices(batch.column(0)):
                for text in as_bytes(part):
                    seen.update(LETTERS.findall(text.lower()))
                if len(seen) > KEPT_WORDS:
                    yield passed_on()
        yield passed_on()

    partial = docs.select("text").mapInArrow(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _all_grams(words: pa.Array) -> pa.Array:
    """The different grams of each word, with its start and end marked, that may have to grow."""
    out = []
    for word in words.to_pylist():
        marked = f"^{word}$"
        most = min(LONGEST, len(marked) // 2)
        out.append(list({marked[i : i + size] for size in range(SHORTEST, most) for i in range(len(marked) - size)}))
    return pa.array(out, pa.list_(pa.string()))


def frequent_grams(words: DataFrame) -> set[str]:
    """Grams that occur in so many words that they should grow; at most about ``DICTIONARY``."""
    letters = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    many = max(LONG_LIST // 4, letters * (LONGEST - SHORTEST) // DICTIONARY)
    grams = words.select(F.explode(F.arrow_udf(_all_grams, "array<string>")("word")).alias("gram"))
    return {row["gram"] for row in grams.groupBy("gram").count().where(F.col("count") > many).select("gram").toLocalIterator()}


def decompose(word: str, longest: int, frequent: set[str]) -> list[tuple[int, str]]:
    """The grams of a word as (start, gram); none lies inside an earlier one."""
    marked = f"^{word}$"
    grams, covered = [], 0
    for start in range(len(marked) - SHORTEST + 1):
        end = start + SHORTEST
        while end < len(marked) and end - start < longest and marked[start:end] in frequent:
            end += 1
        if end > covered:
            grams.append((start, marked[start:end]))
            covered = end
    return grams


def affected(grams: list[tuple[int, str]], longest: int) -> int:
    """The most grams that one letter more, less or different can change.

    A letter at ``p`` changes grams that contain it.  A changed gram ends
    before ``p + longest`` and may newly cover, or no longer cover, those that
    end there.  So no gram is concerned that ends outside of these places.
    """
    ends = [start + len(gram) for start, gram in grams]
    most = first = 0
    for i, end in enumerate(ends):
        while end - ends[first] >= longest:
            first += 1
        most = max(most, i - first + 1)
    return most


def rarest(word: str, longest: int, frequent: set[str]) -> list[tuple[int, str]]:
    """The grams of which any word one letter away shares at least one, at the same place or one further."""
    grams = decompose(word, longest, frequent)
    order = sorted(grams, key=lambda g: (g[1] in frequent, xxhash.xxh3_64_intdigest(g[1]), g[1], g[0]))
    return order[: affected(grams, longest) + 1]


def _list_keys(frequent: set[str]):
    """A Spark function of a word: the lists that it is in, and whether as the shorter word of a pair.

    Words are compared once by the length of the shorter one, which both take
    into the key, and which bounds their grams to half of it.
    """

    def keys(words: pa.Array) -> pa.Array:
        out = []
        for word in words.to_pylist():
            found = []
            for shorter in (len(word), len(word) - 1):
                longest = min(LONGEST, (shorter + 2) // 2)
                if longest < SHORTEST:
                    continue
                home = shorter == len(word)
                for start, gram in rarest(word, longest, frequent):
                    for place in (start,) if home else (start, start - 1):
                        key = xxhash.xxh3_64_intdigest(f"{shorter}:{place}:{gram}") - (1 << 63)
                        found.append({"key": key, "home": home})
            out.append(found)
        return pa.array(out, pa.list_(pa.struct([("key", pa.int64()), ("home", pa.bool_())])))

    return F.arrow_udf(keys, "array<struct<key:long,home:boolean>>")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (``word``, ``n``; each once) that differ by one letter inserted, deleted or replaced.

    Returns ``word``, ``n``, ``near`` and ``near_n``, each pair in both orders.
    """
    listed = stored(
        words.select("word", "n", F.explode(_list_keys(frequent_grams(words))("word")).alias("at")).select("word", "n", "at.*"),
        "gram-lists",
    )
    long = listed.groupBy("key").count().where(F.col("count") > LONG_LIST).select("key", F.lit(True).alias("long"))
    place = F.sequence(F.lit(1), F.length("word"))
    letter_out = F.transform(
        place, lambda p: F.xxhash64(F.concat(F.substring("word", 1, p - 1), F.substring("word", p + 1, F.length("word"))))
    )
    parts = F.when(F.col("long"), F.array_distinct(F.concat(letter_out, F.array(F.xxhash64("word"))))).otherwise(F.array(F.lit(0)))
    lists = listed.join(long, "key", "left").select("key", "word", "n", "home", F.explode(parts.cast("array<long>")).alias("part"))
    a, b = lists.where("home").alias("a"), lists.alias("b")
    met = a.join(
        b,
        (F.col("a.key") == F.col("b.key")) & (F.col("a.part") == F.col("b.part"))
        & ((F.length("a.word") < F.length("b.word")) | (F.col("a.word") < F.col("b.word")))
        & (F.levenshtein("a.word", "b.word", 1) == 1),
    ).select(F.struct("a.word", "a.n").alias("a"), F.struct("b.word", "b.n").alias("b"))
    both = met.distinct().select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    return both.select("p.a.word", "p.a.n", F.col("p.b.word").alias("near"), F.col("p.b.n").alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """For each ``word`` the last one reached over ``form``; each round doubles the steps taken."""
    now = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(
            now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "roots",
        )
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        now = moved.select("word", "root")


def group_spellings(docs: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Words of the corpus with the more common spelling of which they may be a variant.

    Words are runs of Latin letters in lower case (see ``count_words``) of at
    least ``least_letters`` letters and ``least_count`` occurrences in all
    texts.  Two are near if one letter inserted, deleted or replaced turns one
    into the other.  The form of a word is its most frequent near word, the
    first in code-point order among equals, if it is at least ``times`` as
    frequent as the word.

    Returns one row per word: ``word``, ``form`` (or null), ``root`` (the last
    word reached over forms, or the word itself), ``n``, ``n_near`` and
    ``form_n`` (or null).  Null texts have no words; repeated rows count each
    time; without any word the result is empty.  Other columns than ``text``
    are not read.
    """
    if least_letters < SHORTEST:
        raise ValueError("shorter words have no grams")
    words = stored(count_words(docs, least_letters, least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    nearest = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    formed = stored(
        words.join(nearest, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(-F.col("best.order") >= times * F.col("n"), F.struct("best.form", (-F.col("best.order")).alias("n"))).alias("to"),
        ),
        "forms",
    )
    roots = _roots(formed.where("to is not null").select("word", "to.form"))
    return formed.join(roots, "word", "left").select(
        "word", "to.form", F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("to.n").alias("form_n")
    )
