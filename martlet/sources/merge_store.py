"""A stored table that is kept current by merging batches of changes into it.

The rows are spread over a fixed number of buckets by a hash of their key.  A
merge reads and rewrites only the buckets that the changes fall into; the files
of all others stay as they are.  A commit names the files of every bucket and
the batches that are in them.  It is written last and as a whole, so a merge
that fails leaves the table as it was, and a batch that is named there is never
merged twice.  One writer at a time is assumed; readers may read at any time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.session import shared_dir
from martlet.sources import fs

BUCKETS = 32  # of a new store; choose it so that a bucket holds about 200 MB

BUCKET = "merge_bucket"
NEW = "merge_is_new"

_COMMIT_SCHEMA = "kind string, name string, size long, path string"


@dataclass(frozen=True)
class Batch:
    """A merged batch: how many source rows it had, and where its own rows are kept, if they are."""

    source_rows: int
    path: str | None = None


@dataclass(frozen=True)
class Commit:
    """The state of a store after a merge."""

    number: int = 0
    buckets: int = BUCKETS
    files: Mapping[int, str] = field(default_factory=dict)
    batches: Mapping[str, Batch] = field(default_factory=dict)


class MergeStore:
    """The table under ``folder`` with one row per combination of ``keys`` (nulls are values)."""

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str], buckets: int = BUCKETS):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keys = list(keys)
        self.buckets = buckets

    def current(self) -> Commit:
        """The newest complete commit; number 0 when nothing was merged yet."""
        commits = f"{self.folder}/commits"
        for name in reversed(fs.list_subdirs(self.spark, commits)):
            if fs.exists(self.spark, f"{commits}/{name}/_SUCCESS"):
                rows = self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{commits}/{name}").collect()
                files = {int(r["name"]): r["path"] for r in rows if r["kind"] == "bucket" and r["path"]}
                buckets = sum(r["kind"] == "bucket" for r in rows)
                batches = {r["name"]: Batch(r["size"], r["path"]) for r in rows if r["kind"] == "batch"}
                return Commit(int(name[1:13]), buckets, files, batches)
        return Commit(buckets=self.buckets)

    def read(self, commit: Commit | None = None) -> DataFrame:
        """The table as of ``commit``, by default the newest one."""
        files = (commit or self.current()).files
        if not files:
            raise ValueError(f"nothing was merged into {self.folder}")
        return self.spark.read.parquet(*files.values())

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, list[str]], DataFrame],
        batches: Mapping[str, Batch],
    ) -> Commit:
        """Merge ``changes`` and record ``batches`` as merged.

        ``combine`` gets the stored rows of the buckets concerned together
        with the changes, marked by the boolean column ``NEW``, and the columns
        to group them by.  It returns these columns and the table's others,
        one row per key.  Only bucket numbers reach the Spark driver.
        """
        before = self.current()
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(before.buckets)).cast("int").alias(BUCKET)
        rows = changes.select("*", bucket, F.lit(True).alias(NEW))
        untouched = before.files
        if before.files:
            shared_dir(self.spark)
            rows = rows.checkpoint()  # read for its buckets and again for its rows
            touched = {r[0] for r in rows.select(BUCKET).distinct().collect()}
            untouched = {b: path for b, path in before.files.items() if b not in touched}
            if stored := [before.files[b] for b in touched if b in before.files]:
                old = self.spark.read.parquet(*stored)
                rows = old.select("*", bucket, F.lit(False).alias(NEW)).unionByName(rows.select(*old.columns, BUCKET, NEW))
        merged = combine(rows.repartition(before.buckets, BUCKET), [BUCKET, *self.keys])
        path = f"{self.folder}/rows/{before.number + 1:012d}-{uuid.uuid4().hex[:8]}"
        merged.select(BUCKET, *changes.columns).write.partitionBy(BUCKET).parquet(path)
        names = [name for name in fs.list_subdirs(self.spark, path) if name.startswith(f"{BUCKET}=")]
        files = {**untouched, **{int(name.split("=")[1]): f"{path}/{name}" for name in names}}
        after = Commit(before.number + 1, before.buckets, files, {**before.batches, **batches})
        self._write(after)
        return after

    def _write(self, commit: Commit) -> None:
        rows = [("bucket", str(b), None, commit.files.get(b)) for b in range(commit.buckets)]
        rows += [("batch", name, batch.source_rows, batch.path) for name, batch in commit.batches.items()]
        path = f"{self.folder}/commits/c{commit.number:012d}-{uuid.uuid4().hex[:8]}"
        self.spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1).write.parquet(path)


def newest(rows: DataFrame, by: list[str]) -> DataFrame:
    """Combine by replacing: changed rows take the place of stored ones with their key."""
    rest = [c for c in rows.columns if c not in (*by, NEW)]
    best = F.max_by(F.struct(*rest), NEW).alias("best")
    return rows.groupBy(*by).agg(best).select(*by, "best.*")
