"""The corpus jobs: each applies one operator to whole tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import (
    contamination,
    languages,
    licences,
    near_duplicates,
    packing,
    periodic_runs,
    personal_data,
    quality,
    sharding,
    spelling,
    token_counts,
    toxicity,
    url_reputation,
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of ten words of the benchmark, and how many words are affected."""
    found = contamination.find_contamination(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = contamination.words_covered("ranges")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def check_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough to train on."""
    return quality.check_quality(_documents(spark, folder))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return languages.identify_languages(_documents(spark, folder)).drop("spans")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds e-mail addresses, IP addresses, card or phone numbers, or secrets."""
    found = personal_data.find_personal_data(_documents(spark, folder))
    found = found.withColumn("strict", F.filter("spans", lambda s: s["strict"]))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [
        F.size(F.filter(kinds, lambda k: k == i)).cast("long").alias(f"n_{kind}")
        for i, kind in enumerate(personal_data.KINDS[:4])
    ]
    secret = personal_data.KINDS.index("secret")
    digest = F.sha2(personal_data.listed(F.col("strict")), 256).alias("base_sha256")
    secrets = F.size(F.filter("spans", lambda s: s["kind"] == secret)).cast("long").alias("n_secret")
    return found.select("doc_id", *counts, digest, personal_data.listed(F.col("spans")).alias("spans"), secrets)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity.classify_toxicity(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Which of eight shards of near-equal bytes each document goes to."""
    return sharding.assign_shards(_documents(spark, folder))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, and which exceed a context of 4096."""
    return token_counts.count_tokens(_documents(spark, folder))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes in training sequences of 4096 tokens."""
    return packing.pack(_documents(spark, folder))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, on shingles of four words."""
    return near_duplicates.near_duplicates(_documents(spark, folder), shingle_words=4)


def find_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are licence texts or carry a licence notice."""
    return licences.find_licences(_documents(spark, folder)).withColumn("notices", F.array_join("notices", ","))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, by rules on addresses and the reputation of hosts."""
    return url_reputation.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))


def summarise_runs(docs: DataFrame) -> DataFrame:
    """How much each document repeats itself: its periodic runs, the longest one, and digests of all.

    ``runs_sha256`` covers a line ``start,length,period`` per run and
    ``collapsed_sha256`` the text with each run cut to its first period.  A
    document without runs has nulls for the longest one.
    """
    line = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    found = periodic_runs.find_periodic_runs(docs).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words",
    )


def group_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The words of the documents and the more common spellings of which they may be variants."""
    return spelling.group_spellings(_documents(spark, folder))
