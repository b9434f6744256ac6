"""An idempotent keyed-upsert sink for streaming aggregates.

A streaming aggregation in ``update`` mode emits, per micro-batch, the new
full value of every key that changed.  ``KeyedUpsertSink`` merges those rows
into a stored table, of which only the buckets with changed keys are
rewritten.  Each merge records its epoch; a replayed epoch is skipped, so
restarts never apply a batch twice.  Progress and aggregation state live in
the query's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martlet.sources.merge_store import Batch, MergeStore, newest

LAST_EPOCH = "last epoch"


class KeyedUpsertSink:
    """Upserts micro-batches into the table under ``store``."""

    def __init__(self, store: str, keys: Sequence[str]):
        self.store = store
        self.keys = list(keys)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        table = MergeStore(batch.sparkSession, self.store, self.keys)
        merged = table.current().batches.get(LAST_EPOCH)
        if merged is None or merged.source_rows < epoch:
            table.merge(batch, newest, {LAST_EPOCH: Batch(epoch)})

    def read(self, spark: SparkSession) -> DataFrame:
        """The published table."""
        return MergeStore(spark, self.store, self.keys).read()
