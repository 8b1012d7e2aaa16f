"""Per-block partial aggregates for training multiple boom models, computed inside Spark tasks.

A block has one column per example. Its rows are the earlier season's points per game, the other
features, and the later season's points per game. `models` has one row per model, starting with its
replacement levels for the two seasons. Results also have one row per model.
"""

import numpy as np


def compute_moments(block: np.ndarray, models: np.ndarray, margin: float) -> np.ndarray:
    """Return the example count, boom count, feature means and feature variances, in that order."""
    counts = np.full(len(models), block.shape[1]), _compute_boom_labels(
        block, models, margin
    ).sum(1)
    variances = np.tile(block[:-1].var(1), (len(models), 1))
    return np.column_stack([*counts, _get_feature_means(block, models), variances])


def compute_loss_derivatives(
    block: np.ndarray, models: np.ndarray, margin: float
) -> np.ndarray:
    """Return the log loss, gradient and flattened Hessian for each model.

    Each row of `models` holds the replacement levels, feature means, feature scales and trial
    parameters, in that order.
    """
    n_params, features = len(block), block[:-1]
    means, scales, trial_params = np.split(
        models[:, 2:], [n_params - 1, 2 * n_params - 2], axis=1
    )
    design = np.vstack(
        [np.ones(block.shape[1]), features - features.mean(1, keepdims=True)]
    )
    # Each model's inputs are a linear transform of the shared design matrix, so only the
    # aggregates need transforming.
    transforms = np.tile(np.eye(n_params), (len(models), 1, 1))
    transforms[:, 1:, 0] = _get_feature_means(block, models) - means
    transforms[:, 1:] /= scales[..., None]

    labels = _compute_boom_labels(block, models, margin)
    logits = np.einsum("mi,mij->mj", trial_params, transforms) @ design
    softplus = np.maximum(logits, 0) + np.log1p(np.exp(-np.abs(logits)))
    probs = np.exp(logits - softplus)
    gradients = np.einsum("mij,mj->mi", transforms, (probs - labels) @ design.T)
    outer_products = (design[:, None] * design).reshape(n_params * n_params, -1)
    raw_hessians = ((probs * (1 - probs)) @ outer_products.T).reshape(
        -1, n_params, n_params
    )
    hessians = (transforms @ raw_hessians @ transforms.transpose(0, 2, 1)).reshape(
        len(models), -1
    )
    return np.column_stack([(softplus - labels * logits).sum(1), gradients, hessians])


def _get_feature_means(block: np.ndarray, models: np.ndarray) -> np.ndarray:
    means = np.tile(block[:-1].mean(1), (len(models), 1))
    means[:, 0] -= models[:, 0]
    return means


def _compute_boom_labels(
    block: np.ndarray, models: np.ndarray, margin: float
) -> np.ndarray:
    vor_gain = (block[-1] - models[:, 1:2]) - (block[0] - models[:, :1])
    return np.rint(vor_gain * 1e9) / 1e9 > margin
