"""Toxicity scores from gradient-boosted trees over dense text features.

The features are rates, so they mean the same for short and long texts:
lexicon words, lexicon words near a second-person word, capitals, punctuation
and disguised spelling.  One lexicon is a short list of insults.  A second one
is learned: the word beginnings that labelled toxic texts have far more often
than others, in any language and with any ending.  Isotonic
regression on documents that the trees did not see turns their margin into a
probability.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.texts import as_bytes, bounded_sample, held_out, stored, temporary_tables, text_function, without

TRAINING_DOCUMENTS = 20_000  # bound on the labelled documents that a model learns from
LEARNED_STEMS = 200  # bound on the learned lexicon
STEM_LETTERS = (4, 6)
NEAR = 5  # words between a lexicon word and a second-person word

INSULTS = """idiot moron stupid loser scum trash clown pathetic worthless disgusting dumb ugly hate fool jerk
bastard bitch shit fuck asshole crap retard freak pig garbage vermin liar coward""".split()
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine tu te toi ton ta vous votre usted ti tus".split()

_LETTERS = {c: chr(c).lower() for c in range(128) if chr(c).isalpha()}
_PLAIN = bytes(ord(_LETTERS.get(c, " ")) if c < 128 else c for c in range(256))
# Digits and signs that stand for letters in disguised spelling.
_DISGUISE = {ord(a): b for a, b in zip("013457@$!", "oieastasi")}
_UNMASKED = bytes(ord(_LETTERS.get(c) or _DISGUISE.get(c) or " ") if c < 128 else c for c in range(256))
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_MARKS = b"!?*#$%&@"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model; without ``trees`` every text gets the ``share`` of toxic labels."""

    stems: frozenset[bytes]
    share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _features(text: bytes, insults: frozenset[bytes], learned: re.Pattern[bytes], person: frozenset[bytes]) -> list[float]:
    plain = b" " + text.translate(_PLAIN)
    words, stems = plain.split(), len(learned.findall(plain))
    n, size = max(1, len(words)), max(1, len(text))
    at = [i for i, w in enumerate(words) if w in insults]
    near = sum(1 for i in at if not person.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]))
    unmasked = sum(map(insults.__contains__, text.translate(_UNMASKED).split())) - len(at)
    letters = max(1, sum(map(len, words)))
    return [
        len(at) / n,
        float(np.log1p(len(at))),
        stems / n,
        float(np.log1p(stems)),
        near / n,
        (size - len(text.translate(None, _CAPITALS))) / letters,
        (size - len(text.translate(None, _MARKS))) / size,
        max(0, unmasked) / n,
        float(np.log1p(len(words))),
    ]


def feature_function(stems: frozenset[bytes]):
    """A Spark function of a text column that gives its dense features."""
    learned = re.compile(b" (?:" + b"|".join(map(re.escape, sorted(stems))) + b")" if stems else b"(?!)")
    insults, person = frozenset(w.encode() for w in INSULTS), frozenset(w.encode() for w in SECOND_PERSON)

    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([_features(t, insults, learned, person) for t in as_bytes(texts)], pa.list_(pa.float64()))

    return text_function(measure, "array<double>")


def learn_stems(sample: DataFrame, max_stems: int = LEARNED_STEMS) -> frozenset[bytes]:
    """Word beginnings that toxic texts have six standard deviations more often than by chance."""
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic:
        return frozenset()
    share = toxic / total
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    stems = [F.transform(F.filter(words, lambda w: F.length(w) >= min(STEM_LETTERS)), lambda w: F.substring(w, 1, n)) for n in STEM_LETTERS]
    counted = (
        sample.select("toxic", F.explode(F.array_distinct(F.concat(*stems))).alias("stem"))
        .groupBy("stem").agg(F.count("*").alias("n"), F.sum("toxic").alias("hits"))
        .withColumn("z", (F.col("hits") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1e-9))
        .where((F.col("hits") >= max(3, toxic / 50)) & (F.col("z") > 6))
    )
    return frozenset(row["stem"].encode() for row in counted.orderBy(F.desc("z"), "stem").limit(max_stems).collect())


def learn_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit a model on all rows of ``labelled``, with ``text`` and ``toxic`` (0 or 1)."""
    sample = stored(labelled.select("text", F.col("toxic").cast("double").alias("toxic")), "toxicity-sample")
    share = sample.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
    learned = learn_stems(sample)
    measure = feature_function(learned)
    rows = stored(
        sample.select("toxic", measure("text").alias("x"), (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("calibrate")),
        "toxicity-features",
    ).select("toxic", "calibrate", array_to_vector("x").alias("features"))
    fit, calibrate = rows.where("not calibrate"), rows.where("calibrate")
    if any(part.select("toxic").distinct().count() < 2 for part in (fit, calibrate)):
        return ToxicityModel(learned, share)
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=7).fit(fit)
    margins = (  # one row per margin, as equal ones are fitted in one task
        trees.transform(calibrate).groupBy(vector_to_array("rawPrediction")[1].alias("margin"))
        .agg(F.avg("toxic").alias("toxic"), F.count("*").cast("double").alias("n"))
    )
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="margin", predictionCol="score", weightCol="n").fit(margins)
    return ToxicityModel(learned, share, trees, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with its ``score`` from 0 to 1.

    Only the column ``text`` is used; a null text counts as empty.  The row is
    nested so that its columns cannot clash with those of the model.
    """
    rows = docs.select(F.struct("*").alias("row"))
    if model.trees is None or model.calibration is None:
        return rows.select("row", F.lit(model.share).alias("score"))
    measured = rows.select("row", array_to_vector(feature_function(model.stems)("row.text")).alias("features"))
    margins = model.trees.transform(measured).select("row", vector_to_array("rawPrediction")[1].alias("margin"))
    return model.calibration.transform(margins).select("row", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def learn_from_labels(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` (``doc_id``, ``toxic``) covers, without the held-out fifth.

    Of more than ``max_documents`` labels about that many are used.  They are
    chosen by their ids, so copies of a text are chosen one by one, and
    before any document is read.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    labelled = docs.select("doc_id", "text").join(bounded_sample(known, "doc_id", max_documents), "doc_id")
    with temporary_tables(docs.sparkSession):
        return learn_toxicity(labelled)


def without_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that are more likely toxic than harmless; all columns are returned.

    A null text is harmless.  Texts are scored here, in small batches, and not
    when the result is read, so its reader needs no memory for them.
    """
    model, text = learn_from_labels(docs, labels), F.md5(F.col("text").cast("binary"))
    scored = score_toxicity(docs.where("text is not null").select(text.alias("key"), "text"), model)
    dropped = stored(scored.where("score >= 0.5").select("row.key").distinct(), "toxic", lasting=True)
    return without(docs, F.coalesce(text, F.lit("")), dropped)


def classify_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document for toxicity with a model learned from ``labels``.

    Returns one row per row of ``docs``: ``doc_id``, ``held_out`` (its label
    was not learned from), ``score`` (0 to 1) and ``predicted`` (1 from a
    score of 0.5).  Empty and null texts are scored as texts without words.
    Without labels of both kinds all texts get the share of toxic labels.
    """
    scored = score_toxicity(docs.select("doc_id", "text"), learn_from_labels(docs, labels))
    return scored.select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
