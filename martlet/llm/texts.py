"""Shared parts of the text operators: bounded slices, hashed words, stored tables.

Python code on the executors works on slices of a few megabytes of text,
whatever the number of rows in an Arrow batch, so a batch of very long texts
needs no more memory than one of short texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.session import run_dir

SLICE_BYTES = 2 << 20  # text handled at a time by Python code
SLOTS = 1 << 18  # bound on the rows of a broadcast filter
BATCH_BYTES = 8 << 20  # text on its way between Spark and Python at a time
KNOWN_WORDS = 50_000  # distinct words whose hashes a task remembers


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``texts`` in consecutive slices of about ``max_bytes``; a longer text is a slice's last."""
    if not len(texts):
        return
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    block = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], len(texts))):
        yield texts.slice(start, end - start)


def release_memory() -> None:
    """Give memory that Arrow no longer uses back to the system.

    Spark keeps its Python processes for later tasks, which would otherwise
    run beside the memory that earlier ones needed at their peak.
    """
    pa.default_memory_pool().release_unused()


def text_function(function: Callable[[pa.Array], pa.Array], returns: str) -> Callable[..., Column]:
    """A Spark function of one text column from a function of Arrow string arrays.

    Only the text travels to Python; the row's other columns stay in the JVM.
    """

    @F.arrow_udf(returns)
    def apply(texts: pa.Array) -> pa.Array:
        parts = pa.concat_arrays([function(part) for part in slices(texts)] or [function(texts)])
        release_memory()
        return parts

    return apply


def as_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return pc.fill_null(texts, "").cast(pa.binary()).to_pylist()


class WordHashes(dict):
    """Remembers the 64-bit hash of each word (bytes) it was asked for."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        """The hash of every word, in order."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def lists(values: np.ndarray, lengths: list[int] | np.ndarray) -> pa.ListArray:
    """An Arrow list array whose rows take ``lengths`` consecutive ``values`` each."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


_TEMPORARY: ContextVar[str | None] = ContextVar("folder of temporary tables", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Within this block ``stored`` tables go to a folder that is removed at its end.

    Results that are read later must be stored with ``lasting``.
    """
    folder = run_dir(spark, "temporary")
    token = _TEMPORARY.set(folder)
    try:
        yield
    finally:
        _TEMPORARY.reset(token)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Within this block Arrow batches hold about ``BATCH_BYTES``, however long the texts are."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, str(BATCH_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def stored(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back.

    Later steps then start from files, which survive a lost executor, instead
    of computing ``df`` again.
    """
    folder = None if lasting else _TEMPORARY.get()
    path = f"{folder}/{name}-{uuid.uuid4().hex[:12]}" if folder else run_dir(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _looked_up(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """``rows`` (as ``row``) with their ``key`` and whether it is ``listed``: true for all in ``keys`` and few others.

    Each of at most ``SLOTS`` broadcast rows holds 64 bits, and a key sets one
    of them, so even millions of keys leave most other rows unlisted.
    """
    hashed = F.xxhash64("key")
    slot, bit = F.pmod(hashed, F.lit(SLOTS)).alias("slot"), F.shiftrightunsigned(hashed, 58).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    masks = keys.select(slot, mask.alias("mask")).groupBy("slot").agg(F.bit_or("mask").alias("mask"))
    keyed = rows.select(F.struct("*").alias("row"), key.alias("key")).select("*", slot, bit.alias("bit"))
    listed = F.coalesce(F.getbit("mask", F.col("bit")) == 1, F.lit(False))
    return keyed.join(F.broadcast(masks), "slot", "left").select("row", "key", listed.alias("listed"))


def among(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` is in ``keys`` (one column, ``key``), and a few others; nothing is shuffled."""
    return _looked_up(rows, key, keys).where("listed").select("row.*")


def without(rows: DataFrame, key: Column, dropped: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` is not among those in ``dropped`` (one column, ``key``).

    Only rows that may be dropped are shuffled for an exact look; whole texts
    of the others stay where they are.
    """
    keyed = _looked_up(rows, key, dropped)
    sure = keyed.where("not listed").select("row.*")
    return sure.union(keyed.where("listed").join(dropped, "key", "left_anti").select("row.*"))


def bounded_sample(rows: DataFrame, key: Column | str, max_rows: int) -> DataFrame:
    """About ``max_rows`` of ``rows``, chosen by a hash of ``key``; all of them if they are no more.

    Rows with the same ``key`` are chosen together, so it should tell rows apart.
    """
    n = rows.count()
    if n <= max_rows:
        return rows
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1_000_000 * max_rows / n))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
