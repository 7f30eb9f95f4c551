"""L2-regularized logistic regression using Newton's method.

Survey weights in the thousands make the regularization weak, and a feature's one-hot indicators are collinear.
On such data MLlib's L-BFGS needs hundreds of passes over the records; Newton's method needs about fifteen.
The per-record cost of a pass is quadratic in the vector length, which the cardinality limit keeps small.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.codes import CODES_COLUMN, VectorLayout
from cohortlab.functions.columns import array_literal
from cohortlab.functions.numbers import logistic
from cohortlab.operators.matrix import RowMatrix
from cohortlab.operators.training import PROBABILITY, Examples
from cohortlab.schema import TARGET, WEIGHT

# Fitting stops when another step would reduce the objective by less than this fraction.
TOLERANCE = 1e-6

# Relative damping added to the Hessian's diagonal to keep it invertible however large the weights are.
DAMPING = 1e-12


@dataclass(frozen=True)
class LinearClassifier:
    coefficients: Sequence[float]
    intercept: float

    importances: ClassVar[None] = None

    def score(self, encoded_df: DataFrame, layout: VectorLayout) -> DataFrame:
        """Add the predicted probability of class 1, looking up only the active slot's coefficient per one-hot feature."""
        *coef_blocks, frequency_coefs = np.split(
            self.coefficients, np.cumsum([layout.numbers, *layout.indicators])
        )
        numeric_coefs, *slot_coefs = (block.tolist() for block in coef_blocks)
        numerics, slots, frequencies = layout.blocks()
        terms = F.concat(
            F.zip_with(
                F.concat(numerics, frequencies),
                array_literal([*numeric_coefs, *frequency_coefs], "double"),
                _apply_coefficient,
            ),
            F.zip_with(
                slots, array_literal(slot_coefs, "array<double>"), _get_slot_coefficient
            ),
        )
        log_odds = F.aggregate(
            terms, F.lit(self.intercept), lambda acc, term: acc + term
        )
        return encoded_df.withColumn(PROBABILITY, logistic(log_odds))

    def save(self, path: str) -> dict:
        """Return the parameters. They fully describe the model, so nothing is written to ``path``."""
        return asdict(self)

    @classmethod
    def load(cls, spark: SparkSession, path: str, parameters: dict) -> LinearClassifier:
        return cls(**parameters)


@dataclass(frozen=True)
class Logistic:
    """Minimizes half the coefficients' squared L2 norm (excluding the intercept) plus ``c`` times the weighted logistic loss."""

    c: float = 1.0
    max_iterations: int = 1000
    balanced: bool = True
    name: str = "Logistic Regression"

    def fit(self, examples: Examples) -> LinearClassifier:
        bias_label_weight = F.array(
            F.lit(1.0), F.col(TARGET).cast("double"), F.col(WEIGHT) * self.c
        )
        with RowMatrix.packed(
            examples.frame.select(
                F.concat(CODES_COLUMN, bias_label_weight).alias("example")
            )
        ) as matrix:
            *coefficients, intercept = self._minimize(matrix, examples.layout).tolist()
        return LinearClassifier(coefficients, intercept)

    def _minimize(self, matrix: RowMatrix, layout: VectorLayout) -> np.ndarray:
        """Run Newton's method with one data pass per iteration, halving any step that increases the objective."""
        num_coefs = layout.width + 1
        penalty_mask = np.append(np.ones(layout.width), 0.0)
        best_coefs = np.zeros(num_coefs)
        best_objective = np.inf
        step = np.zeros(num_coefs)
        for _ in range(self.max_iterations):
            trial_coefs = best_coefs - step
            totals = matrix.sum(
                partial(_compute_loss_and_derivatives, layout, trial_coefs),
                (num_coefs + 2, num_coefs),
            )
            objective = totals[0, 0] + penalty_mask @ trial_coefs**2 / 2
            if objective > best_objective * (1 + TOLERANCE):
                step /= 2
                continue
            best_coefs = trial_coefs
            best_objective = objective
            gradient = totals[1] + penalty_mask * best_coefs
            hessian = totals[2:] + np.diag(penalty_mask)
            step = np.linalg.solve(
                hessian + DAMPING * np.diag(1 + hessian.diagonal()), gradient
            )
            if gradient @ step / 2 <= TOLERANCE * (objective + 1e-3):
                break
        return best_coefs


def _apply_coefficient(value: Column, coefficient: Column) -> Column:
    return value * coefficient


def _get_slot_coefficient(slot: Column, coefficients: Column) -> Column:
    return F.zeroifnull(F.get(coefficients, slot.cast("int")))


def _compute_loss_and_derivatives(
    layout: VectorLayout, coefficients: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the stacked loss (repeated to fill a row), gradient and Hessian for rows of ``[*codes, 1, label, weight]``."""
    features = layout.expand(rows[:, :-2])
    labels = rows[:, -2]
    weights = rows[:, -1]
    log_odds = features @ coefficients
    loss_if_positive = np.logaddexp(0, -log_odds)
    loss_if_negative = np.logaddexp(0, log_odds)
    loss = weights @ np.where(labels == 1, loss_if_positive, loss_if_negative)
    gradient = (weights * (np.exp(-loss_if_positive) - labels)) @ features
    scaled_features = (
        features
        * np.sqrt(weights * np.exp(-loss_if_positive - loss_if_negative))[:, None]
    )
    return np.vstack(
        [np.full_like(gradient, loss), gradient, scaled_features.T @ scaled_features]
    )
