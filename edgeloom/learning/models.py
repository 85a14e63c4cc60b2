"""Linear models that learn from the rows with a ``label`` and predict for all rows.

Features are SQL expressions. One that is null, NaN or infinite counts as missing, and the model
learns a separate weight for that, so every row gets a prediction. A label that must not be learned
from is set to null by the caller, before any feature is derived from it.

MLlib fits the weights, and they are applied as plain SQL, which stays inside generated code.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.errors import GraphError
from edgeloom.functions.values import finite_or_null, weighted_sum
from edgeloom.plans.scratch import materialize_with_metrics

MAX_CLASSES = 256
_REG_PARAM = 1e-3
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-4


def collect_classes(rows: DataFrame) -> list[Any]:
    """The distinct values of ``label`` in order. More than ``MAX_CLASSES`` are refused."""
    found = (
        rows.select("label").dropna().distinct().orderBy("label").take(MAX_CLASSES + 1)
    )
    if len(found) > MAX_CLASSES:
        raise GraphError(f"a label may have at most {MAX_CLASSES} different values")
    return [row.label for row in found]


def predict_class(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """``id`` and the likeliest ``prediction`` for a label that counts classes from 0."""
    examples = _TrainingData.of(rows, features)
    if examples.lowest == examples.highest:
        return examples.predict(
            f"int({'NULL' if examples.lowest is None else examples.lowest})"
        )
    model = _fit_logistic(examples, "multinomial")
    margins = map(
        examples.margin, model.coefficientMatrix.toArray(), model.interceptVector
    )
    options = ", ".join(
        f"({margin} AS margin, {i} AS class)" for i, margin in enumerate(margins)
    )
    return examples.predict(f"greatest({options}).class")


def predict_probability(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """``id`` and, as ``prediction``, the probability that its boolean label is true."""
    examples = _TrainingData.of(rows, features)
    if examples.lowest == examples.highest:
        return examples.predict_constant(0.5)
    model = _fit_logistic(examples, "binomial")
    margin = examples.margin(model.coefficients, model.intercept)
    return examples.predict(f"1 / (1 + exp(-{margin}))")


def predict_value(
    rows: DataFrame, features: Sequence[str], default: float = 0.0
) -> DataFrame:
    """``id`` and a ``prediction`` within the labels' range, or ``default`` without any label."""
    examples = _TrainingData.of(rows, features)
    if examples.lowest == examples.highest:
        return examples.predict_constant(default)
    model = LinearRegression(solver="normal", regParam=_REG_PARAM).fit(
        examples.labelled()
    )
    value = examples.margin(model.coefficients, model.intercept)
    lowest = f"{examples.lowest!r}D"
    highest = f"{examples.highest!r}D"
    return examples.predict(f"least(greatest({value}, {lowest}), {highest})")


@dataclass(frozen=True)
class _TrainingData:
    """Stored rows of ``id``, ``label`` and non-null inputs, and the range of the known labels."""

    rows: DataFrame
    lowest: float | None
    highest: float | None

    @classmethod
    def of(cls, rows: DataFrame, features: Sequence[str]) -> _TrainingData:
        """Give each feature two inputs: its value, and whether that is missing."""
        numbers = range(len(features))
        stored, found = materialize_with_metrics(
            rows.selectExpr("id", "label", *(f"{features[i]} AS f{i}" for i in numbers))
            .selectExpr(
                "id", "label", *(f"{finite_or_null(f'f{i}')} AS f{i}" for i in numbers)
            )
            .selectExpr(
                "id",
                "double(label) AS label",
                *(f"coalesce(f{i}, 0) AS value{i}" for i in numbers),
                *(f"double(f{i} IS NULL) AS missing{i}" for i in numbers),
            ),
            lowest="min(label)",
            highest="max(label)",
        )
        return cls(stored, **found)

    @property
    def inputs(self) -> list[str]:
        """The names of the input columns."""
        return self.rows.columns[2:]

    def labelled(self) -> DataFrame:
        """The rows to learn from, in the form that MLlib takes."""
        vector = array_to_vector(F.expr(f"array({', '.join(self.inputs)})"))
        return self.rows.filter("label IS NOT NULL").select(
            "label", vector.alias("features")
        )

    def margin(self, weights: Iterable[float], intercept: float) -> str:
        """SQL for a linear function of the inputs."""
        return weighted_sum([*weights, intercept], [*self.inputs, "1"])

    def predict(self, value: str) -> DataFrame:
        """``id`` and a SQL value as ``prediction``."""
        return self.rows.selectExpr("id", f"{value} AS prediction")

    def predict_constant(self, default: float) -> DataFrame:
        """Predict the only label that is known, or ``default`` if none is."""
        return self.predict(
            f"{float(default if self.lowest is None else self.lowest)!r}D"
        )


def _fit_logistic(examples: _TrainingData, family: str) -> LogisticRegressionModel:
    """Iterate until the loss settles, and warn if it doesn't."""
    model = LogisticRegression(
        family=family, regParam=_REG_PARAM, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    ).fit(examples.labelled())
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        warnings.warn(
            f"the fit hasn't converged in {_MAX_ITERATIONS} iterations", stacklevel=3
        )
    return model
