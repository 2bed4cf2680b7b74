"""Logistic regression on a few discrete features, stored as a table of weights."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from speclink.operators.checkpoints import materialize
from speclink.operators.joins import union_by_name
from speclink.sources.tables import read_table, write_table

_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], label: str, l2_penalty: float = 1.0
    ) -> LogisticModel:
        """Fit a model that predicts the boolean ``label`` from non-null numeric or boolean features.

        Rows are pre-aggregated by feature values and label, so the cost of an iteration doesn't grow with the data.
        One all-zero example of each class is added, which keeps the model defined for any input.
        ``l2_penalty`` is divided by the example count, so it acts as a fixed prior regardless of data size.
        """
        examples = df.select(
            array(*(expr(f"double({name})") for name in features)).alias("values"),
            label,
        )
        pseudo_examples = df.sparkSession.range(2, numPartitions=1).selectExpr(
            f"array_repeat(0D, {len(features)}) AS values", f"id = 1 AS {label}"
        )
        counts = materialize(
            union_by_name(examples, pseudo_examples).groupBy("values", label).count()
        )
        estimator = LogisticRegression(
            weightCol="count",
            regParam=l2_penalty / counts.agg(F.sum("count")).first()[0],
            standardization=False,
        )
        training_columns = {
            "features": array_to_vector(col("values")),
            "label": col(label).cast("double"),
        }
        model = estimator.fit(counts.withColumns(training_columns))
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    def score(self) -> Column:
        """Return an expression that computes the predicted probability from the feature columns."""
        terms = "".join(
            f" + ({weight!r}D) * double({name})"
            for name, weight in self.weights.items()
        )
        return expr(f"1 / (1 + exp(-(({self.intercept!r}D){terms})))")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table with ``feature`` and ``weight`` columns."""
        weights = {_INTERCEPT: self.intercept, **self.weights}
        write_table(
            spark.createDataFrame(
                pa.table({"feature": list(weights), "weight": list(weights.values())})
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        """Load a model written by ``save``."""
        weights = dict(read_table(spark, path).collect())
        return cls(weights.pop(_INTERCEPT), weights)
