"""Standardized wallet feature space, with PCA projections and outlier scores.

Spark aggregates the wallets into a mean vector and a covariance matrix, whose size depends only on
the number of features. The linear algebra runs on the driver and is applied as column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslens.analytics.profiles import WALLET_FEATURES
from oddslens.sources.storage import materialize

# A standard deviation below this is rounding error, so the feature is treated as constant.
_CONSTANT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class FeatureSpace:
    """Log1p-transformed wallet features, standardized to mean 0 and variance 1 (0 if constant)."""

    wallets: DataFrame
    names: Sequence[str]
    covariance: np.ndarray

    @classmethod
    def of(
        cls, features: DataFrame, feature_cols: Sequence[str] = WALLET_FEATURES
    ) -> FeatureSpace:
        """Build the feature space, dropping wallets that are missing any of the features."""
        log_cols = [
            F.log1p(F.greatest(name, F.lit(0))).alias(name) for name in feature_cols
        ]
        wallets = materialize(
            features.dropna(subset=list(feature_cols)).select("proxy_wallet", *log_cols)
        )
        mean, covariance = _compute_moments(wallets, feature_cols)
        stddev = np.sqrt(np.diag(covariance))
        scale = np.divide(
            1,
            stddev,
            out=np.zeros(len(feature_cols)),
            where=stddev > _CONSTANT_TOLERANCE,
        )
        scaled_cols = [
            ((F.col(name) - feature_mean) * factor).alias(name)
            for name, feature_mean, factor in zip(
                feature_cols, mean.tolist(), scale.tolist()
            )
        ]
        scaled_covariance = covariance * np.outer(scale, scale)
        return cls(
            wallets.select("proxy_wallet", *scaled_cols),
            feature_cols,
            scaled_covariance,
        )

    def along(self, direction: np.ndarray) -> Column:
        """Return the dot product of each wallet's feature vector with `direction`."""
        terms = [
            f"`{name}` * {weight!r}D"
            for name, weight in zip(self.names, direction.tolist())
        ]
        return F.expr(" + ".join(terms))


def _compute_moments(
    wallets: DataFrame, feature_cols: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    pairs = combinations_with_replacement(feature_cols, 2)
    row = wallets.agg(
        *map(F.avg, feature_cols), *[F.covar_pop(x, y) for x, y in pairs]
    ).first()
    values = np.array([value or 0.0 for value in row])
    upper = np.zeros((len(feature_cols), len(feature_cols)))
    upper[np.triu_indices(len(feature_cols))] = values[len(feature_cols) :]
    return values[: len(feature_cols)], upper + np.triu(upper, 1).T


def principal_components(space: FeatureSpace, n_components: int = 3) -> DataFrame:
    """Project each wallet onto the top principal components, as `pc1`, `pc2`, ...

    Each component's largest-magnitude loading is made positive, so plots do not flip between runs.
    """
    _, eigenvectors = np.linalg.eigh(space.covariance)
    axes = [
        axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in eigenvectors.T[::-1][:n_components]
    ]
    coordinates = [
        space.along(axis).alias(f"pc{i}") for i, axis in enumerate(axes, start=1)
    ]
    return space.wallets.select("proxy_wallet", *coordinates)


def outlier_scores(space: FeatureSpace, ridge: float = 0.01) -> DataFrame:
    """Return each wallet's squared Mahalanobis distance from the mean.

    `ridge` regularizes the covariance so that nearly collinear features do not dominate the score.
    """
    regularized_covariance = space.covariance + ridge * np.eye(len(space.names))
    whitening = np.linalg.inv(np.linalg.cholesky(regularized_covariance))
    score = sum(F.pow(space.along(direction), 2) for direction in whitening)
    return space.wallets.select("proxy_wallet", score.alias("score"))
