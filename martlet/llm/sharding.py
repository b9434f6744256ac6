"""Shards of near-equal size, each a contiguous range of documents.

Documents are range-partitioned by id.  The byte totals of the partitions,
summed up in order, tell where each partition starts in the whole corpus, so
every document's position in bytes is known without ordering all documents in
one place.  Cutting these positions at equal targets gives the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.texts import stored


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put all documents into ``shards`` contiguous shards of near-equal bytes.

    A document's size is the UTF-8 length of its text (0 for null) plus 1.
    Shard sizes differ from the mean by no more than the largest document.

    Returns one row per row of ``docs``: ``doc_id``, ``size``, ``text_crc32``
    (unsigned; of the empty text for null), ``law`` (``bytes``), ``shard``
    (from 0), ``slot`` (place in the shard, gapless from 0) and
    ``grown_shard`` (null: contiguous shards move when one is added).
    Documents are in order of ``doc_id``, null first; repeated rows lie side by
    side.  With fewer documents than shards some shards stay empty.  Other
    columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    sized = stored(
        docs.select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), F.monotonically_increasing_id().alias("tie"),
        ),
        "sizes",
    )
    order = ["doc_id", "text_crc32", "tie"]
    ranged = stored(
        sized.repartitionByRange(_partitions(docs), *order).withColumn("part", F.spark_partition_id()), "ranges"
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each partition
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    running = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.sum("size").over(running) - F.col("size") / 2
    placed = (
        ranged.join(F.broadcast(starts), "part")
        .withColumn("shard", F.floor(middle * shards / F.col("total")).cast("int"))
        .withColumn("place", F.col("rows_before") + F.row_number().over(Window.partitionBy("part").orderBy(*order)))
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("place") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
