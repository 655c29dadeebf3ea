"""Bayesian ridge regression from a moment matrix (MacKay, "Bayesian Interpolation", 1992)."""

import numpy as np

# Shape and rate of the vague gamma priors on the weight and noise precisions.
_PRIOR = 1e-6
_MAX_ITERATIONS = 300
_TOLERANCE = 1e-3


def bayesian_ridge(moments: np.ndarray, target: int) -> np.ndarray:
    """Return the regression weights that predict column ``target`` of a matrix X from its other columns.

    ``moments`` is X'X, where column 0 of X is all ones. Weight 0 is the intercept and weight
    ``target`` is 0. The L2 penalty is chosen automatically by maximising the marginal likelihood.
    """
    n_rows = moments[0, 0]
    means = moments[0] / n_rows
    centred_moments = moments - n_rows * np.outer(means, means)
    predictors = [column for column in range(1, len(moments)) if column != target]
    gram = centred_moments[np.ix_(predictors, predictors)]
    xty = centred_moments[predictors, target]
    total_sum_squares = max(centred_moments[target, target], 0.0)

    penalty = total_sum_squares / n_rows + np.finfo(float).eps
    coefficients = np.full(len(predictors), np.inf)
    for _ in range(_MAX_ITERATIONS):
        inverse = _penalised_inverse(gram, penalty)
        previous = coefficients
        coefficients = inverse @ xty
        if np.abs(coefficients - previous).sum() < _TOLERANCE:
            break
        effective_dof = max(len(predictors) - penalty * np.trace(inverse), 0.0)
        residual_sum_squares = max(
            total_sum_squares
            - 2 * coefficients @ xty
            + coefficients @ gram @ coefficients,
            0.0,
        )
        weight_precision = (effective_dof + 2 * _PRIOR) / (
            coefficients @ coefficients + 2 * _PRIOR
        )
        noise_precision = (max(n_rows - effective_dof, 0.0) + 2 * _PRIOR) / (
            residual_sum_squares + 2 * _PRIOR
        )
        penalty = weight_precision / noise_precision

    weights = np.zeros(len(moments))
    weights[predictors] = coefficients
    weights[0] = means[target] - coefficients @ means[predictors]
    return weights


def _penalised_inverse(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Return the inverse of ``gram + penalty * I``.

    Features range from amounts in the millions to fractions below one, so the matrix is first scaled
    to a unit diagonal. A small diagonal jitter keeps it invertible when columns are exact duplicates.
    """
    scale = 1 / np.sqrt(np.maximum(np.diag(gram), 0) + penalty)
    scaled_gram = gram * np.outer(scale, scale)
    np.fill_diagonal(scaled_gram, 1 + 1e-10)
    return np.linalg.inv(scaled_gram) * np.outer(scale, scale)
