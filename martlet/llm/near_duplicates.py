"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct word shingles.  One pass over the texts
computes minima of random hash functions over each set and keeps

* a key per band of minima: sets that share a key are candidates;
* the low bits of all minima, packed: the share of equal bits, corrected for
  chance, estimates the similarity of a candidate pair from a few bytes;
* for each of 512 slots, whether an odd number of shingles fall in it: two
  sets differ in at least as many shingles as in slots, which rules out most
  pairs of short texts that are just below the threshold, and never a link.

Remaining pairs are confirmed on the hashes of all their shingles.  These are
larger than the texts, so they are computed again for the few texts in such
pairs instead of being stored for all.

Documents with equal sets form a class and are compared once.  In each band
the classes that share a key are first compared with one of them only, so a
group of n near copies costs n comparisons.  Classes that share a key and
still lie in different components are then compared with each other, so no
link between different components is missed.  Where very many of them share a
key, they are matched on their rarest shingles instead: two similar sets share
one of these, while texts that only have a template in common do not.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.components import connected_components
from martlet.llm.texts import WordHashes, among, as_bytes, lists, stored, temporary_tables, text_function, without

BANDS, ROWS = 32, 5  # two sets of similarity 0.8 share no key with a chance of 3 in a million
MINIMA = BANDS * ROWS
LOW_BITS = 2  # bits kept of each minimum
WORDS_PACKED = MINIMA * LOW_BITS // 64
SLACK = 0.2  # five standard deviations of the estimate from the packed bits
CROWDED = 100  # unlinked classes with the same key that are still compared with each other
FREQUENCY_BITS = 20  # bits of a shingle's hash by which its frequency is looked up
PARITY_BITS = 9  # bits of a shingle's hash that choose its slot

_RANDOM = np.random.default_rng(20240229)
_TIMES = _RANDOM.integers(1, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLUS = _RANDOM.integers(0, 1 << 63, MINIMA, dtype=np.uint64)
_MIX = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

PACKED = [f"bits{i}" for i in range(WORDS_PACKED)]
PARITY = [f"odd{i}" for i in range(2**PARITY_BITS // 64)]
SKETCH = [*PACKED, *PARITY]
SIGNATURE = (
    "n_shingles long, digest long, keys array<long>, " + ", ".join(f"{c} long" for c in SKETCH)
)
SetsOf = Callable[[DataFrame], DataFrame]  # from hashes of texts to the shingles of their classes
SIGNATURE = f"struct<{SIGNATURE.replace(' long', ':long').replace(' array', ':array')}>"


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; fewer words are one run."""
    n = min(size, len(words))
    if not n:
        return words
    runs = len(words) - n + 1
    total = np.full(runs, n, np.uint64)
    for i in range(n):
        total += words[i : i + runs] * _MIX[i]
    total ^= total >> np.uint64(31)
    return np.unique(total * _MIX[size])


def _minima(shingles: np.ndarray) -> np.ndarray:
    least = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 256):
        hashed = shingles[start : start + 256, None] * _TIMES
        hashed += _PLUS
        np.minimum(least, hashed.min(axis=0), out=least)
    return least


def _parity(shingles: np.ndarray) -> np.ndarray:
    slots = (shingles >> np.uint64(64 - PARITY_BITS)).astype(np.int64)
    odd = np.bincount(slots, minlength=2**PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _digest(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "big", signed=True)


def shingle_sets(shingle_words: int):
    """A Spark function of a text column that gives the hashes of a text's distinct shingles, and their digest."""
    known = WordHashes()

    def find(texts: pa.Array) -> pa.Array:
        sets = [shingle_hashes(known.of(text.lower().split()), shingle_words) for text in as_bytes(texts)]
        shingles = np.concatenate([*sets, np.empty(0, np.uint64)])
        columns = [pa.array(map(_digest, sets), pa.int64()), lists(shingles.view(np.int64), [len(s) for s in sets])]
        return pa.StructArray.from_arrays(columns, ["digest", "shingles"])

    return text_function(find, "struct<digest:long,shingles:array<long>>")


def signature(shingle_words: int):
    """A Spark function of a text column that gives a document's signature (see the module)."""
    known = WordHashes()

    def sign(texts: pa.Array) -> pa.Array:
        sets = [shingle_hashes(known.of(text.lower().split()), shingle_words) for text in as_bytes(texts)]
        minima = np.array([_minima(s) for s in sets], np.uint64).reshape(len(sets), MINIMA)
        keys = (minima.reshape(-1, BANDS, ROWS) * _MIX[:ROWS]).sum(axis=2, dtype=np.uint64) + _MIX[:BANDS]
        low = (minima & np.uint64(2**LOW_BITS - 1)).reshape(len(sets), WORDS_PACKED, -1)
        packed = (low << np.arange(0, 64, LOW_BITS, dtype=np.uint64)).sum(axis=2, dtype=np.uint64).view(np.int64)
        parity = np.array([_parity(s) for s in sets], np.int64).reshape(len(sets), len(PARITY))
        columns = [
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array(map(_digest, sets), pa.int64()),
            lists(keys.view(np.int64).ravel(), [BANDS] * len(sets)),
            *(pa.array(column) for column in np.hstack([packed, parity]).T),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "keys", *SKETCH])

    return text_function(sign, SIGNATURE)


def estimated_similarity(left: str, right: str) -> Column:
    """Similarity of two sets from their packed bits, corrected for bits that agree by chance."""
    differ = F.lit(0)
    for name in PACKED:
        x = F.col(f"{left}.{name}").bitwiseXOR(F.col(f"{right}.{name}"))
        either = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555))
        differ = differ + F.bit_count(either)
    chance = 0.5**LOW_BITS
    return (1 - differ / MINIMA - chance) / (1 - chance)


def _may_reach(percent: int) -> Column:
    """Whether the sizes, slots and packed bits of the classes ``l`` and ``r`` allow a similarity of ``percent``."""
    fewer, more = F.least("l.n_shingles", "r.n_shingles"), F.greatest("l.n_shingles", "r.n_shingles")
    differ = F.lit(0)
    for name in PARITY:
        differ = differ + F.bit_count(F.col(f"l.{name}").bitwiseXOR(F.col(f"r.{name}")))
    return (
        (100 * fewer >= percent * more)
        & ((100 + percent) * differ <= (100 - percent) * (fewer + more))
        & (estimated_similarity("l", "r") >= percent / 100 - SLACK)
    )


def _similar(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes (a, b) that may reach the threshold."""
    return (
        pairs.join(classes.alias("l"), F.col("a") == F.col("l.digest"))
        .join(classes.alias("r"), F.col("b") == F.col("r.digest"))
        .where(_may_reach(percent))
        .select(*_as_pair())
    )


def _sets(docs: DataFrame, shingle_words: int, texts: DataFrame) -> DataFrame:
    """The shingles of the classes that have a text whose hash is in ``texts`` (``key``), and of a few others."""
    found = among(docs.select("text"), F.xxhash64("text"), texts)
    # A digest that is never null lets Spark add no filter on it, which would hash all texts before the lookup.
    digest = F.coalesce("s.digest", F.lit(0).cast("long")).alias("digest")
    return found.select(shingle_sets(shingle_words)("text").alias("s")).select(digest, "s.shingles").dropDuplicates(["digest"])


def _confirmed(pairs: DataFrame, sets_of: SetsOf, percent: int) -> DataFrame:
    """Pairs (a, b) whose whole sets reach the threshold."""
    sets = sets_of(pairs.select(F.explode(F.array("text_a", "text_b")).alias("key")))
    both = F.size(F.array_intersect("l.shingles", "r.shingles"))
    return (
        pairs.join(sets.alias("l"), F.col("a") == F.col("l.digest"))
        .join(sets.alias("r"), F.col("b") == F.col("r.digest"))
        .where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are linked by near-equal texts.

    Two documents are linked if their sets of distinct shingles of
    ``shingle_words`` words (split at white space, A-Z in lower case) have a
    Jaccard similarity of at least ``percent`` percent.  A text with fewer
    words is one shingle.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` reachable over links) and
    ``kept`` (true where they are equal).  A null, empty or blank text has no
    shingles and no links.  Rows with a null ``doc_id`` take part; their
    component is that of the other rows, or null.  Other columns of ``docs``
    are not read.  ``docs`` is read several times, so it should be stored.
    """
    sign, sets_of = signature(shingle_words), partial(_sets, docs, shingle_words)
    signed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), sign("text").alias("s"))
    signed = stored(signed.select("doc_id", "text_hash", "s.*"), "signatures")
    filled = signed.where("n_shingles > 0")
    classes = stored(
        filled.groupBy("digest").agg(
            F.min("doc_id").alias("first_doc"), *(F.first(c).alias(c) for c in ["n_shingles", "text_hash", *SKETCH])
        ),
        "classes",
    )
    keyed = filled.select("digest", F.explode("keys").alias("key"))
    centres = keyed.groupBy("key").agg(F.min("digest").alias("centre"), F.max("digest").alias("last"))
    members = stored(
        keyed.join(centres.where("centre <> last"), "key").select("key", "digest", "centre").distinct(), "members"
    )
    stars = members.where("digest <> centre").select(F.col("digest").alias("a"), F.col("centre").alias("b")).distinct()
    links = stored(_confirmed(stored(_similar(stars, classes, percent), "stars"), sets_of, percent), "links")
    roots = stored(connected_components(links, "a", "b"), "roots")

    rest = _between_components(members, roots, classes, sets_of, percent)
    more = stored(_confirmed(stored(rest, "rest"), sets_of, percent), "links")
    if not more.isEmpty():
        roots = stored(connected_components(links.union(more), "a", "b"), "roots")

    grouped = classes.select("digest", "first_doc").join(roots, F.col("digest") == F.col("node"))
    first_docs = grouped.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    linked = grouped.join(first_docs, "root").select("digest", "component_id")
    labels = (
        classes.select("digest", "first_doc")
        .join(linked, "digest", "left")
        .select("digest", F.coalesce("component_id", "first_doc").alias("component_id"))
    )
    return (
        signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
        .join(labels, "digest", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest ``doc_id``.

    Texts without words all stay.  Of rows that are equal in ``doc_id`` and
    text one stays.  All columns are returned.
    """
    text = F.md5(F.col("text").cast("binary"))
    keyed = docs.select(F.struct("doc_id", text.alias("text")).alias("doc_id"), "text")
    with temporary_tables(docs.sparkSession):
        groups = stored(near_duplicates(keyed, shingle_words, percent), "groups", lasting=True)
    groups = groups.select("n_shingles", "kept", F.concat_ws(":", F.col("doc_id.doc_id").cast("string"), "doc_id.text").alias("key"))
    dropped = groups.where("not kept").select("key")
    repeated = groups.where("kept and n_shingles > 0").groupBy("key").count().where("count > 1").select("key")
    key = F.concat_ws(":", F.col("doc_id").cast("string"), text)
    rest = without(docs, key, dropped.union(repeated))
    if repeated.isEmpty():
        return rest
    again = docs.select(F.struct("*").alias("row"), key.alias("key")).join(repeated, "key").dropDuplicates(["key"])
    return rest.union(again.select("row.*"))


def _between_components(members: DataFrame, roots: DataFrame, classes: DataFrame, sets_of: SetsOf, percent: int) -> DataFrame:
    """Candidate pairs that share a key but lie in different components so far.

    A pair comes from the smallest key that it shares, so each comes once;
    pairs from crowded keys may come a second time.
    """
    placed = (
        members.select("key", "digest")
        .join(roots, F.col("digest") == F.col("node"), "left")
        .select("key", "digest", F.coalesce("root", "digest").alias("root"))
    )
    in_key = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
    mixed = stored(in_key.where("low <> high").select("key", "n"), "mixed-keys")
    open_members = placed.join(mixed.where(F.col("n") <= CROWDED), "key", "left_semi")
    packed = (
        open_members.join(open_members.groupBy("digest").agg(F.collect_list("key").alias("keys")), "digest")
        .join(classes.drop("first_doc"), "digest")
        .select("key", "keys", "root", "digest", "n_shingles", "text_hash", *SKETCH)
    )
    pairs = packed.alias("l").join(
        packed.alias("r"),
        (F.col("l.key") == F.col("r.key"))
        & (F.col("l.root") < F.col("r.root"))
        & _may_reach(percent)
        & (F.col("l.key") == F.array_min(F.array_intersect("l.keys", "r.keys"))),
    ).select(*_as_pair())
    if mixed.where(F.col("n") > CROWDED).isEmpty():
        return pairs
    crowd = stored(placed.join(mixed.where(F.col("n") > CROWDED), "key", "left_semi").select("digest", "root").distinct(), "crowd")
    return pairs.union(_by_rare_shingles(crowd, classes, sets_of, percent))


def _as_pair() -> list[Column]:
    return [
        F.col("l.digest").alias("a"), F.col("r.digest").alias("b"),
        F.col("l.n_shingles").alias("n_a"), F.col("r.n_shingles").alias("n_b"),
        F.col("l.text_hash").alias("text_a"), F.col("r.text_hash").alias("text_b"),
    ]


def _rarest(counts: np.ndarray, percent: int):
    """A Spark function of a set: the shingles that a similar set may lack, and one more, rarest first.

    Those that no other set can have are counted but left out.
    """

    def pick(sets: pa.Array) -> pa.Array:
        out = []
        for values in sets:
            shingles = values.values.to_numpy()
            often = counts[shingles.view(np.uint64) >> np.uint64(64 - FREQUENCY_BITS)]
            order = np.lexsort((shingles, often))[: len(shingles) * (100 - percent) // 100 + 1]
            out.append([{"place": int(i), "shingle": int(shingles[k])} for i, k in enumerate(order) if often[k] > 1])
        return pa.array(out, pa.list_(pa.struct([("place", pa.int32()), ("shingle", pa.int64())])))

    return F.arrow_udf(pick, "array<struct<place:int,shingle:long>>")


def _by_rare_shingles(crowd: DataFrame, classes: DataFrame, sets_of: SetsOf, percent: int) -> DataFrame:
    """Candidate pairs among the classes in ``crowd`` (``digest``, ``root``) that share one of their rarest shingles.

    Of n shingles a set shares at least ``percent`` percent with a similar one,
    and more if that one is no smaller.  So if all are put in order of their
    frequency, one of the few that it may lack, or the next, is shared.
    """
    texts = crowd.join(classes, "digest").select(F.col("text_hash").alias("key"))
    sets = stored(sets_of(texts).join(crowd, "digest"), "crowd-sets")
    slot = F.shiftrightunsigned("shingle", 64 - FREQUENCY_BITS).alias("slot")
    counted = sets.select(F.explode("shingles").alias("shingle")).groupBy(slot).count().where("count > 1").toPandas()
    counts = np.ones(2**FREQUENCY_BITS, np.int32)  # by slot, so the table has the same size whatever the corpus
    counts[counted["slot"]] = counted["count"].clip(upper=2**31 - 1)
    size = F.col("n_shingles")
    placed = stored(
        sets.join(classes.drop("first_doc"), "digest")
        .select("digest", "root", "n_shingles", "text_hash", *SKETCH, _rarest(counts, percent)("shingles").alias("rarest"))
        .select("*", F.inline("rarest")).withColumn("rarest", F.col("rarest.shingle")).withColumn("as_smaller", F.col("place") <= size - F.ceil(size * (2 * percent) / (100 + percent))),
        "rare-shingles",
    )
    order = F.struct("l.n_shingles", "l.digest") < F.struct("r.n_shingles", "r.digest")
    return placed.where("as_smaller").alias("l").join(
        placed.alias("r"),
        (F.col("l.shingle") == F.col("r.shingle")) & order & (F.col("l.root") != F.col("r.root")) & _may_reach(percent)
        & (F.col("l.shingle") == F.array_intersect("l.rarest", "r.rarest")[0]),  # once for each pair
    ).select(*_as_pair())
