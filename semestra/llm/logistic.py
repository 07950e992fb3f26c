"""In-memory logistic regression with probability calibration."""

from typing import NamedTuple

import numpy as np

from semestra.llm.arrays import sigmoid

_NUM_FOLDS = 4
_MAX_ITERATIONS = 30


class LinearModel(NamedTuple):
    """A linear model that predicts log-odds from features."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        return features @ self.weights + self.bias


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> LinearModel:
    """Minimise log loss plus a ridge penalty using Newton's method. Targets must be in [0, 1]."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([*[penalty] * features.shape[1], 1e-3])
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probabilities = sigmoid(design_matrix @ coefficients)
        gradient = design_matrix.T @ (probabilities - targets) + ridge @ coefficients
        weighted_matrix = (
            design_matrix * np.sqrt(probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(weighted_matrix.T @ weighted_matrix + ridge, gradient)
        coefficients -= step
        if gradient @ step < 1e-3:
            break
    return LinearModel(coefficients[:-1], coefficients[-1])


def calibrate(scores: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit Platt scaling to one or more score columns, using smoothed labels as targets."""
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    return fit_logistic(scores, targets, penalty=1)


def fit_calibrated(
    features: np.ndarray, labels: np.ndarray, num_calibration_rows: int, penalty: float
) -> tuple[LinearModel, np.ndarray]:
    """Fit on all rows and calibrate by cross-validation on the first ``num_calibration_rows``.

    Returns the calibrated model and the calibrated out-of-fold log-odds of the calibration rows.
    """
    folds = np.full(len(labels), -1)
    folds[np.argsort(labels[:num_calibration_rows], kind="stable")] = (
        np.arange(num_calibration_rows) % _NUM_FOLDS
    )
    oof_log_odds = np.empty((num_calibration_rows, 1))
    for fold in range(_NUM_FOLDS):
        model = fit_logistic(features[folds != fold], labels[folds != fold], penalty)
        oof_log_odds[folds[:num_calibration_rows] == fold, 0] = model.log_odds(
            features[folds == fold]
        )
    model = fit_logistic(features, labels, penalty)
    calibrator = calibrate(oof_log_odds, labels[:num_calibration_rows])
    slope = calibrator.weights[0]
    return LinearModel(
        slope * model.weights, slope * model.bias + calibrator.bias
    ), calibrator.log_odds(oof_log_odds)
