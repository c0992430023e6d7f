"""Minimum-norm least squares, solved from sufficient statistics aggregated in Spark.

With an intercept and an indicator for every level, the design matrix is rank deficient. MLlib does not specify
which solution it returns, so coefficient rankings would be arbitrary. The minimum-norm solution is unique.

The levels of the highest-cardinality categorical column are absorbed as fixed effects. Given the other
coefficients, a level's effect follows from its group means, so the cost is linear in the number of levels.
"""

import numpy as np

# Eigenvalues of the standardised features below this fraction of the largest indicate collinearity.
_COLLINEARITY_TOLERANCE = 1e-12


def solve_min_norm(
    gram: np.ndarray, group_sums: np.ndarray, group_sizes: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Solve for the intercept, the feature coefficients and the fixed effect of each level.

    ``gram`` is the Gram matrix of the target (first column) and the features. ``group_sums`` holds one row of
    column sums per level, and ``group_sizes`` holds the row counts. The last entry of each is for the rows
    without a level, a group that may be empty.
    """
    group_means = (
        group_sums / np.maximum(group_sizes, 1)[:, None] * (group_sizes > 0)[:, None]
    )
    within_scatter = gram - group_sums.T @ group_means
    # Rows without a level are the reference group, which fixes the intercept. If there are none, the effects sum to 0.
    baseline = group_means[-1] if group_sizes[-1] else group_means[:-1].mean(axis=0)
    offsets = group_means[:-1] - baseline

    corrected_ss = gram.diagonal() - group_sums.sum(axis=0) * (
        group_sums.sum(axis=0) / group_sizes.sum()
    )
    varying_idx = 1 + np.flatnonzero(corrected_ss[1:] > 0)
    scales = np.sqrt(corrected_ss[varying_idx])
    eigvals, eigvecs = np.linalg.eigh(
        within_scatter[np.ix_(varying_idx, varying_idx)] / np.outer(scales, scales)
    )
    eigvecs /= scales[:, None]
    is_nonzero = eigvals > _COLLINEARITY_TOLERANCE * eigvals.max(initial=1.0)
    initial_coefs = eigvecs[:, is_nonzero] @ (
        eigvecs[:, is_nonzero].T @ within_scatter[varying_idx, 0] / eigvals[is_nonzero]
    )

    # Minimise the joint norm of the coefficients and effects over the null space, which leaves the fit unchanged.
    null_basis, _ = np.linalg.qr(eigvecs[:, ~is_nonzero])
    joint_null_basis = np.vstack([null_basis, -offsets[:, varying_idx] @ null_basis])
    initial_solution = np.concatenate(
        [initial_coefs, offsets[:, 0] - offsets[:, varying_idx] @ initial_coefs]
    )
    coefficients = np.zeros(len(gram))
    coefficients[varying_idx] = (
        initial_coefs
        - null_basis
        @ np.linalg.lstsq(joint_null_basis, initial_solution, rcond=None)[0]
    )
    return (
        float(baseline[0] - baseline @ coefficients),
        coefficients[1:],
        offsets[:, 0] - offsets @ coefficients,
    )
