"""Best-fit packing of documents into training sequences of a fixed length.

Packing is planned on the histogram of piece lengths, which has at most one
row per length whatever the size of the corpus.  The plan says, for each
length, which ranks go to which places; pieces are then numbered within their
length and take their places by a join.
"""

from __future__ import annotations

import bisect
import os
import zlib
from codecs import charmap_decode
from functools import cached_property
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Model
from tokenizers.pre_tokenizers import ByteLevel

from martlet.llm.texts import stored, text_function

KNOWN_WORDS = 300_000  # distinct words whose tokens a task remembers
RANK_GROUPS = 64  # pieces of one length are numbered in so many groups side by side

PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"
PLAN = ["length", "first_rank", "last_rank", "first_sequence", "per_sequence", "first_offset"]


class WordTokens(dict):
    """Token ids (little-endian unsigned 32-bit) of words, each encoded once while it is remembered.

    The tokenizer file is read when the first word is asked for.
    """

    def __init__(self, path: str):
        super().__init__()
        self.path = path

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    @cached_property
    def model(self) -> Model:
        return self.tokenizer.model

    @cached_property
    def letters(self) -> str:
        """How the model writes each byte of a letter of Latin-1."""
        level, table = ByteLevel(add_prefix_space=False, use_regex=False), ["\ufffe"] * 256
        for letter in filter(str.isalpha, map(chr, range(256))):
            for byte, written in zip(letter.encode(), level.pre_tokenize_str(letter)[0][0]):
                table[byte] = written
        return "".join(table)

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(punctuation)
        last = stem[-1:] if stem != word and "<" not in word else ""
        if last.isalpha() and last <= "\xff":
            value = self[word] = self[stem] + self[word[len(stem) :]]
            return value
        if word.isascii() and word.isalpha():
            ids = [t.id for t in self.model.tokenize(word.lower())]
        elif word.isalpha() and max(word) <= "\xff":
            ids = [t.id for t in self.model.tokenize(charmap_decode(word.lower().encode(), "strict", self.letters)[0])]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        value = self[word] = np.array(ids, "<u4").tobytes()
        return value

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each whole text.

        The tokenizer puts text in lower case and never joins characters
        across white space, nor a letter with the marks after it.  So the
        tokens of a text are those of its words and marks in order, and each
        different word of ``texts`` is looked up once.
        """
        if len(self) > KNOWN_WORDS:
            self.clear()
        split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.string()))
        chunks = split.flatten().dictionary_encode()
        words = chunks.dictionary
        # Special tokens such as <|endoftext|> are only known as they are written.
        words = pc.if_else(pc.match_substring(words, "<"), words, pc.ascii_lower(words))
        found = list(map(self.__getitem__, words.to_numpy(zero_copy_only=False)))
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(lengths) - lengths

        order = chunks.indices.to_numpy()
        taken = lengths[order]
        ends = np.concatenate([[0], np.cumsum(taken)])
        places = np.repeat(starts[order] - ends[:-1], taken) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(found), "<u4")[places]
        bounds = ends[np.concatenate([[0], np.cumsum(split.value_lengths().to_numpy())])]
        return [ids[start:end] for start, end in zip(bounds[:-1], bounds[1:])]


def pieces_of(tokenizer: str, end_id: int, sequence_length: int):
    """A Spark function of a text column: the text's pieces with length and checksum of their token ids."""
    known = WordTokens(tokenizer)

    def cut(texts: pa.Array) -> pa.Array:
        end, step = np.array([end_id], "<u4").tobytes(), 4 * sequence_length
        rows = []
        for encoded in known.encode(texts):
            ids = encoded.tobytes() + end
            rows.append([
                {"piece": i, "start": at // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                for i, at in enumerate(range(0, len(ids), step))
                for part in [ids[at : at + step]]
            ])
        kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
        return pa.array(rows, pa.list_(kind))

    return text_function(cut, PIECES)


def plan_packing(histogram: dict[int, int], sequence_length: int) -> list[tuple]:
    """Places for ``histogram[length]`` pieces of each length, longest first, each where it fits best.

    Sequences with equal room are planned together.  A row of the plan gives
    the ranks from ``first_rank`` to ``last_rank`` of a length to consecutive
    sequences from ``first_sequence``, ``per_sequence`` to each, the first at
    ``first_offset``.
    """
    plan: list[tuple] = []
    rooms: list[int] = []  # sorted: room left in the groups below
    groups: dict[int, list[tuple[int, int]]] = {}  # room: (first sequence, how many)
    used = 0

    def add(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in groups:
                bisect.insort(rooms, room)
                groups[room] = []
            groups[room].append((first, count))

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[at]
            else:
                room = sequence_length
                first, count = used, -(-left // (sequence_length // length))
                used += count
            each = room // length
            full = min(count, left // each)
            if full:
                plan.append((length, rank, rank + full * each - 1, first, each, sequence_length - room))
                add(room - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < count:
                if left:
                    plan.append((length, rank, rank + left - 1, first + full, left, sequence_length - room))
                    add(room - left * length, first + full, 1)
                    full, left = full + 1, 0
                add(room, first + full, count - full)
    return plan


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0; a frequent length is numbered in groups side by side."""
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_GROUPS)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = grouped.groupBy("length", "part").count()
    offsets = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    # At most RANK_GROUPS rows for each length up to the sequence length.
    return (
        grouped.withColumn("rank", F.row_number().over(within) - 1)
        .join(F.broadcast(offsets), ["length", "part"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        .drop("part", "before")
    )


def pack(
    docs: DataFrame, tokenizer: str | None = None, sequence_length: int = 4096, end_id: int = 1
) -> DataFrame:
    """Pack every document into sequences of at most ``sequence_length`` tokens.

    ``tokenizer`` is a tokenizer file that every executor can read (by default
    the 49k word tokenizer in the folder ``TOKENIZER_DIR``).  A document is
    its token ids followed by ``end_id``.  Only a document longer than a
    sequence is cut, into full pieces and a last one.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset``
    (its place in the sequence; places have no gaps).  A null or empty text is
    the end token alone.  Repeated rows are packed as often as they occur.
    Other columns are not read.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cut = pieces_of(path, end_id, sequence_length)
    pieces = stored(docs.select("doc_id", F.explode(cut("text")).alias("p")).select("doc_id", "p.*"), "pieces")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    # From an Arrow table Spark makes a data frame without starting Python processes on the executors.
    places = np.array(plan_packing(histogram, sequence_length), np.int64).reshape(-1, len(PLAN))
    plan = docs.sparkSession.createDataFrame(pa.table(dict(zip(PLAN, places.T))))
    ranked = _ranked(pieces)
    # The plan's size depends on the number of different lengths, not on the corpus.
    placed = ranked.join(F.broadcast(plan), "length").where(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
    nth = F.col("rank") - F.col("first_rank")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).cast("long").alias("offset"),
    )
