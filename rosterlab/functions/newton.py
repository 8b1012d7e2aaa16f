"""Newton's method for logistic regression on dense arrays, run inside Spark tasks.

Parameters are the intercept followed by the coefficients. The objective is the summed log loss
plus an L2 penalty of half the sum of squared coefficients; the intercept is not regularized.
"""

import numpy as np

# A fit has converged when every parameter update is smaller than this.
TOLERANCE = 1e-8
MAX_STEPS = 200
# Accept a step unless it increases the objective by more than rounding error.
LOSS_TOLERANCE_FACTOR = 1 + 1e-10


def compute_newton_steps(
    params: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
) -> np.ndarray:
    """Return the Newton steps to subtract from the parameters of one model or a batch of models.

    `gradients` and `hessians` cover the log loss only; the L2 penalty is added here.
    """
    penalty_mask = np.ones(params.shape[-1])
    penalty_mask[0] = 0.0
    total_gradients = gradients + penalty_mask * params
    return np.linalg.solve(
        hessians + np.diag(penalty_mask), total_gradients[..., None]
    )[..., 0]


def fit_block(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the fitted parameters for one block of rows, which must contain both classes."""
    design = np.column_stack([np.ones(len(labels)), features])
    trial_params = best_params = np.zeros(design.shape[1])
    best_loss = np.inf
    for _ in range(MAX_STEPS):
        logits = design @ trial_params
        softplus = np.logaddexp(0.0, logits)
        loss = (softplus - labels * logits).sum() + trial_params[1:] @ trial_params[
            1:
        ] / 2
        if loss > best_loss * LOSS_TOLERANCE_FACTOR:
            trial_params = (trial_params + best_params) / 2
            continue
        probs = np.exp(logits - softplus)
        hessian = (design.T * (probs * (1 - probs))) @ design
        step = compute_newton_steps(trial_params, design.T @ (probs - labels), hessian)
        best_params = trial_params
        best_loss = loss
        trial_params = trial_params - step
        if np.abs(step).max() < TOLERANCE:
            return trial_params
    raise ArithmeticError(f"logistic regression did not converge in {MAX_STEPS} steps")
