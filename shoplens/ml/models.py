"""Holdout split, regression learners, scoring and error measures for monthly units."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.regression import (
    GBTRegressionModel, GBTRegressor, LinearRegression, LinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.ml.encoders import LABEL
from shoplens.session import settings
from shoplens.sources.schemas import MONTHLY_KEYS

DEFAULT_SEED = 42
HOLDOUT_SHARE = 0.3
_BUCKETS = 10_000
# Boosting keeps every row in memory with one number per slot, some ten times its size in a file, and a
# task holds all rows that it has read.  Small parts of the files keep the tasks small at any table size.
TRAINING_READS = {"spark.sql.files.maxPartitionBytes": "16m"}


def holdout_flag(seed: int = DEFAULT_SEED, share: float = HOLDOUT_SHARE) -> Column:
    """True for holdout rows: a hash of the three keys and the seed, so the split depends on
    nothing else (not the label, the row order or the partitioning) and repeats exactly."""
    h = F.xxhash64(*[F.col(k) for k in MONTHLY_KEYS], F.lit(seed))
    return F.pmod(h, F.lit(_BUCKETS)) < int(round(share * _BUCKETS))


def split(df: DataFrame, seed: int = DEFAULT_SEED, share: float = HOLDOUT_SHARE):
    """(training rows, holdout rows) of ``df``; every row lands on exactly one side."""
    flag = holdout_flag(seed, share)
    return df.where(~flag), df.where(flag)


@dataclass(frozen=True)
class BoostedSettings:
    """Squared-error boosted regression trees: 3 rounds, depth 5, 32 bins, step 0.1."""

    max_iter: int = 3
    max_depth: int = 5
    max_bins: int = 32
    step_size: float = 0.1
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class LinearSettings:
    """Least squares with an intercept and an elastic-net penalty."""

    max_iter: int = 30
    reg_param: float = 0.3
    elastic_net_param: float = 0.8


def train_boosted(train: DataFrame, s: BoostedSettings = BoostedSettings()) -> GBTRegressionModel:
    learner = GBTRegressor(featuresCol="features", labelCol=LABEL, predictionCol="prediction",
                           maxIter=s.max_iter, maxDepth=s.max_depth, maxBins=s.max_bins,
                           stepSize=s.step_size, lossType="squared", seed=s.seed)
    with settings(train.sparkSession, TRAINING_READS):
        return learner.fit(train)


@dataclass
class LinearFit:
    """A fitted linear model with the training diagnostics captured at fit time.

    A model loaded from disk has no training summary, so the diagnostics are
    kept here as plain values when the model is fitted.
    """

    model: LinearRegressionModel
    iterations: int
    objective_history: list[float] = field(default_factory=list)
    training_rmse: float | None = None
    training_r2: float | None = None


def train_linear(train: DataFrame, s: LinearSettings = LinearSettings()) -> LinearFit:
    model = LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol="prediction",
                             maxIter=s.max_iter, regParam=s.reg_param,
                             elasticNetParam=s.elastic_net_param, fitIntercept=True).fit(train)
    summary = model.summary
    return LinearFit(model, int(summary.totalIterations), [float(v) for v in summary.objectiveHistory],
                     float(summary.rootMeanSquaredError), float(summary.r2))


def rmse(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """One row: number of rows and root mean squared error of ``prediction`` against the label."""
    err = F.col(LABEL) - F.col(prediction)
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse"))


def score(model, rows: DataFrame) -> DataFrame:
    """Keys, label and an unclipped prediction for every row."""
    return model.transform(rows).select(*MONTHLY_KEYS, LABEL, "prediction")


def load_boosted(path: str) -> GBTRegressionModel:
    return GBTRegressionModel.load(path)


def load_linear(path: str) -> LinearRegressionModel:
    return LinearRegressionModel.load(path)
