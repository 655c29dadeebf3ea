"""Class-balanced logistic regression with an L2 penalty, on unscaled features.

Models are fitted with Newton's method: each table scan aggregates the loss, gradient and Hessian.
This converges in about ten scans, compared with about fifty for MLlib's quasi-Newton solver,
and any number of models trained on subsets of the same table can share those scans.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from scorekit.functions.sql import array, literal, quote_identifier
from scorekit.models.training import SingleClassError, TrainingSet
from scorekit.operators.sampling import balanced_class_weights
from scorekit.runtime.matrices import aggregate_arrays

_MAX_SCANS = 200
# Once a step's predicted improvement is below this, the remaining error in any margin is of a similar size.
_CONVERGENCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LogisticModel:
    """Scores rows with a native SQL expression, which avoids Python UDF overhead and supports streaming."""

    feature_names: Sequence[str]
    coefficients: Sequence[float]
    intercept: float

    def with_probability(self, features_df: DataFrame) -> DataFrame:
        terms = f"zip_with(features, {array(map(literal, self.coefficients))}, (x, w) -> x * w)"
        margin = f"aggregate({terms}, {literal(self.intercept)}, (total, term) -> total + term)"
        return features_df.selectExpr("*", f"1 / (1 + exp(-{margin})) AS probability")


@dataclass(frozen=True)
class Variant:
    """The training subset for one model: a list of ``features`` and a SQL row filter, ``where``."""

    features: Sequence[str]
    where: str = "true"


def train_logistic(examples: TrainingSet, penalty: float = 1.0) -> LogisticModel:
    """Minimise the class-balanced sum of log losses plus ``penalty / 2`` times the sum of squared coefficients.

    Coefficients are penalised on the original feature scale. The intercept is not penalised.
    """
    (model,) = train_logistic_variants(
        examples, [Variant(examples.feature_names)], penalty
    )
    return model


def train_logistic_subsets(
    examples: TrainingSet, subsets: Sequence[str]
) -> list[LogisticModel]:
    """Run :func:`train_logistic` on the rows matching each SQL predicate, sharing scans across models."""
    return train_logistic_variants(
        examples, [Variant(examples.feature_names, subset) for subset in subsets]
    )


def train_logistic_variants(
    examples: TrainingSet, variants: Sequence[Variant], penalty: float = 1.0
) -> list[LogisticModel]:
    """Run :func:`train_logistic` for each variant, sharing scans across models."""
    membership = array(f"int({variant.where})" for variant in variants)
    train_df = examples.rows.selectExpr(
        "features", quote_identifier(examples.label), membership
    )
    totals = aggregate_arrays(train_df, _variant_totals)
    if totals is None:
        raise SingleClassError("there are no rows to train on")
    solvers = [
        _NewtonSolver(
            index,
            [*map(examples.feature_names.index, variant.features)],
            totals[index],
            penalty,
        )
        for index, variant in enumerate(variants)
    ]
    for _ in range(_MAX_SCANS):
        active_solvers = [solver for solver in solvers if not solver.is_done]
        if not active_solvers:
            return [
                solver.model(variant.features)
                for solver, variant in zip(solvers, variants)
            ]
        sums = aggregate_arrays(train_df, partial(_compute_batch_terms, active_solvers))
        for solver, solver_sums in zip(
            active_solvers,
            np.split(sums, np.cumsum([s.n_terms for s in active_solvers])),
        ):
            solver.update(solver_sums)
    raise RuntimeError(f"logistic regression did not converge in {_MAX_SCANS} scans")


def _variant_totals(x: np.ndarray, y: np.ndarray, membership: np.ndarray) -> np.ndarray:
    """Return each variant's row count, negative count and positive count, followed by its feature sums."""
    return membership.T @ np.column_stack([np.ones(len(y)), y == 0, y == 1, x])


class _NewtonSolver:
    """Newton's method state for one model. Features are centred, and weight 0 is the intercept."""

    def __init__(
        self, variant_index: int, columns: list[int], totals: np.ndarray, penalty: float
    ):
        n_rows, n_negative, n_positive = totals[:3]
        if n_negative + n_positive != n_rows or not np.isfinite(totals).all():
            raise ValueError(
                "logistic regression needs a 0/1 label and features without gaps"
            )
        if not n_negative or not n_positive:
            raise SingleClassError("logistic regression needs both classes")
        self._variant = variant_index
        self._columns = columns
        self._centre = totals[3:][columns] / n_rows
        self._class_weights = np.array(balanced_class_weights((n_negative, n_positive)))
        self._penalties = np.r_[0, np.full(len(columns), penalty)]
        self._weights, self._step = np.zeros((2, len(columns) + 1))
        self._loss = np.inf
        self.n_terms = 1 + len(self._weights) + len(self._weights) ** 2
        self.is_done = False

    def terms(self, x: np.ndarray, y: np.ndarray, membership: np.ndarray) -> np.ndarray:
        """Return a batch's loss, gradient and Hessian at the trial weights as one flat array. Runs on executors."""
        row_indices = np.flatnonzero(membership[:, self._variant])
        design = np.column_stack(
            [np.ones(len(row_indices)), x[row_indices][:, self._columns] - self._centre]
        )
        label = y[row_indices]
        sample_weight = self._class_weights[y[row_indices].astype(int)]
        margin = design @ (self._weights + self._step)
        softplus = np.logaddexp(0, margin)
        probability = np.exp(margin - softplus)
        weighted_design = (
            design * np.sqrt(sample_weight * probability * np.exp(-softplus))[:, None]
        )
        loss = sample_weight @ (softplus - label * margin)
        gradient = (sample_weight * (probability - label)) @ design
        return np.r_[loss, gradient, (weighted_design.T @ weighted_design).ravel()]

    def update(self, sums: np.ndarray) -> None:
        """Accept the trial step and compute the next one, or halve the step if the loss increased."""
        trial_weights = self._weights + self._step
        n_weights = len(self._weights)
        loss = sums[0] + self._penalties @ trial_weights**2 / 2
        if loss > self._loss * (1 + 1e-12):
            self._step = self._step / 2
            return
        gradient = sums[1 : n_weights + 1] + self._penalties * trial_weights
        hessian = sums[n_weights + 1 :].reshape(n_weights, n_weights) + np.diag(
            self._penalties
        )
        # Scale the Hessian to a unit diagonal, since feature scales span many orders of magnitude.
        scale = 1 / np.sqrt(np.diag(hessian))
        self._step = (
            -scale
            * np.linalg.lstsq(hessian * np.outer(scale, scale), scale * gradient)[0]
        )
        self._weights, self._loss = trial_weights, loss
        self.is_done = -gradient @ self._step < _CONVERGENCE_TOLERANCE

    def model(self, feature_names: Sequence[str]) -> LogisticModel:
        intercept, *coefficients = (self._weights + self._step).tolist()
        return LogisticModel(
            list(feature_names),
            coefficients,
            intercept - float(self._centre @ coefficients),
        )


def _compute_batch_terms(
    searches: Sequence[_NewtonSolver], *batch: np.ndarray
) -> np.ndarray:
    return np.concatenate([solver.terms(*batch) for solver in searches])
