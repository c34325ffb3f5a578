"""Logistic regression on sparse features, trained with MLlib and scored with NumPy on executors."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from threadtiers.llm.batches import Columns, map_batches
from threadtiers.plans.lineage import spooled

_EXAMPLE_SCHEMA = StructType().add("features", VectorUDT()).add("target", "double")
_EXAMPLES_PER_TASK = 5_000
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, sorted by row and then by column."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
    ) -> Self:
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        flat_indices, counts = np.unique(
            rows.astype(np.int64) * shape[1] + columns, return_counts=True
        )
        return cls(shape, *np.divmod(flat_indices, shape[1]), counts.astype(float))

    def as_vectors(self) -> pa.Array:
        """Convert the rows to an Arrow array of MLlib sparse vectors."""
        n_rows, n_columns = self.shape
        offsets = self.rows.searchsorted(np.arange(n_rows + 1))
        type_field, size_field, indices_field, values_field = fields = list(
            to_arrow_type(VectorUDT())
        )
        arrays = [
            pa.array(np.zeros(n_rows, np.int8), type_field.type),
            pa.array(np.full(n_rows, n_columns), size_field.type),
            pa.ListArray.from_arrays(
                offsets, self.columns.astype(np.int32), indices_field.type
            ),
            pa.ListArray.from_arrays(offsets, self.values, values_field.type),
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)


@dataclass(frozen=True)
class LogisticModel:
    weights: np.ndarray
    bias: float

    def probabilities(self, features: SparseRows) -> np.ndarray:
        products = features.values * self.weights[features.columns]
        margins = self.bias + np.bincount(features.rows, products, features.shape[0])
        return np.round(0.5 + 0.5 * np.tanh(margins / 2), 6)


def fit_logistic(
    labelled_df: DataFrame,
    extract_features: Callable[[pa.Array], SparseRows],
    n_features: int,
    prior_variance: float,
) -> LogisticModel:
    """Fit a model of the ``target`` probability of each ``text``, with a Gaussian weight prior.

    If there are no features or the target is constant, the model predicts the smoothed mean target.
    """

    def featurise(batch: pa.RecordBatch) -> Columns:
        return {
            "features": extract_features(batch["text"]).as_vectors(),
            "target": batch["target"],
        }

    if n_features:
        labelled_df = spooled(
            map_batches(labelled_df, featurise, _EXAMPLE_SCHEMA), "examples"
        )
    has_variance = F.min("target") < F.max("target")
    n, target_sum, has_variance = labelled_df.agg(
        count("*"), F.sum("target"), has_variance
    ).first()
    if not (n_features and has_variance):
        target_sum = target_sum or 0
        return LogisticModel(
            np.zeros(n_features), math.log((target_sum + 1) / (n - target_sum + 1))
        )

    # Expand each soft target into a positive and a negative example, weighted by probability.
    weighted_labels = stack(lit(2), lit(1.0), "target", lit(0.0), 1 - col("target"))
    train_df = labelled_df.coalesce(math.ceil(n / _EXAMPLES_PER_TASK))
    model = LogisticRegression(
        weightCol="weight",
        regParam=1 / (prior_variance * n),
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    ).fit(
        train_df.select("features", weighted_labels.alias("label", "weight")).where(
            "weight > 0"
        )
    )
    return LogisticModel(model.coefficients.toArray(), model.intercept)
