"""Moments of a table against NumPy, where plain sums of squares would lose all digits."""

import numpy as np
import pytest

from test_lloyd import points_frame
from vorona.operators.pca import fit_moments


def test_moments_keep_their_digits(spark):
    rng = np.random.default_rng(8)
    X = rng.normal(size=(5000, 4)) @ rng.normal(size=(4, 4)) * [1, 1e-3, 1e6, 1] + [1e8, 3, -1e12, 0]
    X = np.column_stack([X, np.full(len(X), 0.1)])
    df, cols = points_frame(spark, X)
    for parts in (1, 13):
        got = fit_moments(df.repartition(parts), cols)
        cov = np.cov((X - X[0]).T, bias=True)
        scale = np.sqrt(np.outer(np.diag(cov), np.diag(cov)))
        assert got.n == len(X) and got.std[4] == 0 and got.mean[4] == 0.1
        assert np.allclose(got.mean, X[0] + (X - X[0]).mean(axis=0), rtol=1e-14)
        assert np.all(np.abs(got.cov - cov) <= 1e-9 * scale)
    with pytest.raises(ValueError):
        fit_moments(df.where("false"), cols)
