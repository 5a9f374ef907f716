"""Supervised model training and holdout evaluation."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.shaping import cached
from lodgeflow.sources.outputs import Table
from lodgeflow.sources.summary import report_figures

log = logging.getLogger(__name__)

HOLD_OUT_ONE_IN = 5

# Number of hashed features for words and traits. None is dropped, but hash collisions are possible.
HASHED_FEATURES = 1 << 18


@dataclass(frozen=True)
class SupervisedLearner:
    """A supervised model's pipeline, prediction expression and evaluation function.

    ``pipeline`` builds the stages for the training set, and ``prediction`` converts their output
    into the column ``output``. ``prior`` is the fallback prediction for an empty training set.
    ``evaluate`` returns named metrics for the holdout set.
    """

    name: str
    pipeline: Callable[[DataFrame], Pipeline]
    output: str
    prediction: Column
    prior: float
    evaluate: Callable[[DataFrame], dict]

    def run(
        self, examples: DataFrame, keep_columns: list[str], target: Table
    ) -> DataFrame:
        """Train and save the model, then return its predictions for every example.

        ``examples`` has the pipeline's inputs and a ``label``, null where unknown. ``keep_columns``
        are passed through to the output and must start with the key. Rows are held out by a hash
        of the key, so the split is deterministic and independent of the label. The predictions are
        written to ``target``, along with ``model`` and ``quality``.
        """
        spark = examples.sparkSession
        in_holdout_bucket = (
            F.pmod(F.xxhash64(F.lit("hold out"), keep_columns[0]), HOLD_OUT_ONE_IN) == 0
        )
        split_df = examples.withColumn(
            "held_out", F.isnotnull("label") & in_holdout_bucket
        )
        with cached(split_df), target.commit() as output_dir:
            scored_df = self._predict(split_df, f"{output_dir}/model")
            output_df = scored_df.select(*keep_columns, "held_out", self.output)
            output_df.write.parquet(f"{output_dir}/rows")
            saved_df = spark.read.schema(output_df.schema).parquet(f"{output_dir}/rows")
            metrics = report_figures(spark, self.name, **self.evaluate(saved_df))
            metrics.write.parquet(f"{output_dir}/quality")
        return saved_df

    def _predict(self, examples: DataFrame, model_path: str) -> DataFrame:
        train_df = examples.filter("label IS NOT NULL AND NOT held_out")
        if train_df.isEmpty():
            log.warning(
                "%s: no labelled rows to learn from; predicting %s",
                self.name,
                self.prior,
            )
            return examples.withColumn(self.output, F.lit(self.prior))
        self.pipeline(train_df).fit(train_df).save(model_path)
        scored_df = PipelineModel.load(model_path).transform(examples)
        return scored_df.withColumn(self.output, self.prediction)


def build_ridge_regression(train_df: DataFrame, prior_rows: float) -> LinearRegression:
    """Build a ridge regression with an iterative solver that supports any number of features.

    The L2 penalty equals ``prior_rows`` pseudo-observations in which a feature has no effect, so a
    rare feature is regularized equally at any dataset size. Spark scales the penalty by the
    label's standard deviation.
    """
    num_rows, label_stddev = train_df.agg(F.count("*"), F.stddev_pop("label")).first()
    penalty = prior_rows * label_stddev / num_rows
    return LinearRegression(
        solver="l-bfgs", regParam=penalty, standardization=False, maxIter=60, tol=1e-4
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
