"""Multinomial logistic regression training and scoring with MLlib."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gatelag.operators.encoding import VECTOR_COLUMN, Encoder, TrainingData
from gatelag.schema import LOGISTIC_REGRESSION
from gatelag.sources import storage, workspace


@dataclass(frozen=True)
class LogisticSettings:
    """Settings for minimising weighted log loss plus `penalty` / 2 times the squared coefficients."""

    key: ClassVar[str] = LOGISTIC_REGRESSION
    # Feature vectors stay sparse, so no row limit is needed. Each iteration blocks on all its tasks.
    max_rows: ClassVar[None] = None
    rows_per_task: ClassVar[int] = 100_000

    penalty: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-4

    def fit(self, training_data: TrainingData) -> "Logistic":
        """Fit on all rows. MLlib averages the loss, so the penalty is divided by the row count."""
        estimator = LogisticRegression(
            featuresCol=VECTOR_COLUMN,
            weightCol="weight",
            family="multinomial",
            regParam=self.penalty / training_data.row_count,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        # MLlib reads its input twice before caching it. Persist to avoid sorting and encoding twice.
        train_df = training_data.rows.persist()
        try:
            model = estimator.fit(train_df)
        finally:
            train_df.unpersist()
        summary = model.summary
        if model.numClasses == 2:
            # A binary summary holds the session, which tasks cannot serialise. Reload to drop it.
            model_path = workspace.create_unique_location(
                training_data.rows.sparkSession, "two-class-model"
            )
            model.save(model_path)
            model = LogisticRegressionModel.load(model_path)
        objective = summary.objectiveHistory[-1] * training_data.row_count
        return Logistic(model, objective, summary.totalIterations)

    def load(self, spark: SparkSession, location: str) -> "Logistic":
        """Load a model written by `Logistic.save`."""
        return Logistic(LogisticRegressionModel.read().session(spark).load(location))


@dataclass(frozen=True)
class Logistic:
    """A fitted logistic regression and its convergence statistics (None for a loaded model)."""

    fitted: LogisticRegressionModel
    objective: float | None = None
    iterations: int | None = None

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the coefficients in MLlib format, overwriting any existing model."""
        storage.require_replaceable(spark, location, "{data,metadata}")
        self.fitted.write().session(spark).overwrite().save(location)

    def with_probabilities(self, flights_df: DataFrame, encoder: Encoder) -> DataFrame:
        """Add a `probability` array column with one entry per class seen in training."""
        disabled_outputs = {
            self.fitted.rawPredictionCol: "",
            self.fitted.predictionCol: "",
        }
        scored_df = self.fitted.transform(encoder.encode(flights_df), disabled_outputs)
        return scored_df.withColumn(
            "probability", vector_to_array(col("probability"))
        ).drop(VECTOR_COLUMN)
