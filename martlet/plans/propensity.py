"""How likely a call is to end in a subscription, learned from earlier calls.

The model is a logistic regression on what the bank knows before it dials.
All attributes are categories or bands, so calls that agree in all of them are
counted together first: the regression then sees every call, but works on a
table that grows with the distinct combinations and not with the calls.

The economic indicators and the month are left out.  They take values after
the cutoff that no earlier call had, which would shift all probabilities.  The
call's duration is known only once it has ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.columns import conversion_flag
from martlet.session import run_dir

CUTOFF = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
NEVER_CONTACTED = 999  # value of ``pdays`` without an earlier campaign's contact
CATEGORIES = ["job", "marital", "education", "default", "housing", "loan", "contact", "day_of_week", "poutcome"]
HASHED_FEATURES = 1 << 12


def _band(column: str, width: int, last: int) -> Column:
    """Number of the band of ``width`` values that ``column`` falls in, from 0 to ``last``."""
    return F.greatest(F.lit(0), F.least(F.floor(F.col(column) / width), F.lit(last)))


def known_before_call() -> list[Column]:
    """The attributes to learn from, as texts; a missing one is a category of its own."""
    bands = {
        "age": F.when(F.col("age").between(17, 100), _band("age", 10, 8)),
        "campaign": _band("campaign", 1, 8),
        "previous": _band("previous", 1, 5),
        "pdays": F.when(F.col("pdays") != NEVER_CONTACTED, _band("pdays", 7, 4)),
    }
    named = {name: F.lower(F.trim(F.col(name))) for name in CATEGORIES} | bands
    return [F.coalesce(value.cast("string"), F.lit("missing")).alias(f"known_{name}") for name, value in named.items()]


def learn_propensity(calls: DataFrame) -> PipelineModel | float:
    """A model fitted to ``calls`` and their outcome ``y``.

    Without both outcomes among the calls there is nothing to tell apart; the
    result is then the one probability that fits them all (a half if there
    are no calls).
    """
    path = run_dir(calls.sparkSession, "propensity")  # also names the folder for checkpoints
    known = calls.select(*known_before_call())
    counted = (
        calls.select(*known_before_call(), conversion_flag("y").alias("won"))
        .groupBy(*known.columns, "won").agg(F.count("*").cast("double").alias("calls"))
        .withColumn("won", F.col("won").cast("double"))
        .checkpoint()
    )
    won, total = counted.agg(F.sum(F.col("won") * F.col("calls")), F.sum("calls")).first()
    if not won or won == total:
        return ((won or 0) + 1) / ((total or 0) + 2)
    hasher = FeatureHasher(inputCols=known.columns, outputCol="features", numFeatures=HASHED_FEATURES)
    # An equal penalty on all coefficients keeps rare categories near the average.
    regression = LogisticRegression(
        labelCol="won", weightCol="calls", probabilityCol="chances", regParam=1e-4, standardization=False, maxIter=30
    )
    # A fitted model holds its training summary and with it the session, which cannot be
    # sent to tasks once any job has observed metrics in it.  A stored model has none.
    regression.fit(hasher.transform(counted)).save(path)
    return PipelineModel([hasher, LogisticRegressionModel.load(path)])


def score_calls(calls: DataFrame, model: PipelineModel | float) -> DataFrame:
    """``source_file``, ``source_line``, ``client_ref`` and ``probability`` of every row of ``calls``."""
    line = ["source_file", "source_line", "client_ref"]
    if isinstance(model, float):
        return calls.select(*line, F.lit(model).alias("probability"))
    scored = model.transform(calls.select(*line, *known_before_call()))
    return scored.select(*line, vector_to_array("chances")[1].alias("probability"))


def propensity(calls: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Learn from the calls before ``cutoff`` and score those from then on."""
    model = learn_propensity(calls.where(F.col("contacted_at") < F.lit(cutoff)))
    return score_calls(calls.where(F.col("contacted_at") >= F.lit(cutoff)), model)
